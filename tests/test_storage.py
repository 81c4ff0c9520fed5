"""Tests for the workspace and versioned tables."""

import re
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from segue import workspace
from segue.sources import folders, versioned
from segue.sources.versioned import VersionedTable
from tests.support import make_df, rows

KEY_VALUE_SCHEMA = "key bigint, value string"


def fake_cluster_session(conf: dict) -> SimpleNamespace:
    """Return a stub of a SparkSession running on a cluster."""
    checkpoint_dirs = []
    context = SimpleNamespace(
        master="yarn",
        setCheckpointDir=checkpoint_dirs.append,
        getCheckpointDir=lambda: checkpoint_dirs[0] if checkpoint_dirs else None,
    )
    return SimpleNamespace(sparkContext=context, conf=conf)


def test_cluster_requires_checkpoint_dir():
    assert (
        workspace.get_shared_folder(
            fake_cluster_session({"spark.checkpoint.dir": "hdfs:///shared"})
        )
        == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_folder(fake_cluster_session({}))


def test_materialize_records_metrics_and_is_idempotent(spark):
    materialized_df, metrics = workspace.materialize_with_metrics(
        make_df(spark, KEY_VALUE_SCHEMA, [(1, "abcd"), (2, None)]), top=F.max("key")
    )
    assert (workspace.get_measured_size(materialized_df), metrics) == (
        (2, 36),
        {"top": 2},
    )
    assert workspace.materialize(materialized_df) is materialized_df


def test_loop_state_retains_only_latest_checkpoint(spark):
    state = workspace.LoopState("countdown")
    numbers = spark.range(5)
    for _ in range(3):
        numbers, _ = state.renew(numbers.selectExpr("id - 1 AS id").filter("id >= 0"))
    assert rows(numbers) == [(0,), (1,)]
    assert (
        len(
            list(
                Path(urlparse(workspace.get_shared_folder(spark)).path).glob(
                    "countdown-*"
                )
            )
        )
        == 1
    )


@pytest.fixture
def table(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), ["key"])
    table.replace(make_df(spark, KEY_VALUE_SCHEMA, [(1, "a"), (2, "b")]))
    return table


def test_upserts_deletes_and_time_travel(spark, table):
    table.upsert(make_df(spark, KEY_VALUE_SCHEMA, [(2, None), (3, "c")]), "first")
    table.upsert(
        make_df(spark, KEY_VALUE_SCHEMA, [(3, "again")]),
        "second",
        removed=make_df(spark, "key bigint", [(1,), (3,)]),
    )
    assert rows(table.read()) == [(2, None), (3, "again")]
    assert rows(table.read(version=1)) == [(1, "a"), (2, None), (3, "c")]
    assert rows(table.keys_changed_since(1)) == [(1,), (3,)]
    assert rows(table.keys_changed_since(2)) == []


def test_upsert_with_duplicate_tag_is_noop(spark, table):
    table.upsert(make_df(spark, KEY_VALUE_SCHEMA, [(1, "once")]), "batch")
    table.upsert(make_df(spark, KEY_VALUE_SCHEMA, [(1, "twice")]), "batch")
    assert rows(table.read()) == [(1, "once"), (2, "b")]


def test_failed_write_is_not_committed_and_can_be_retried(spark, table):
    failing_df = spark.range(4, numPartitions=4).selectExpr(
        "id AS key", "if(id = 3, raise_error('stop'), 'x') AS value"
    )
    with pytest.raises(Exception, match="stop"):
        table.upsert(failing_df, "batch")
    assert rows(table.read()) == [(1, "a"), (2, "b")]
    table.upsert(make_df(spark, KEY_VALUE_SCHEMA, [(1, "retried")]), "batch")
    assert rows(table.read()) == [(1, "retried"), (2, "b")]


@pytest.mark.parametrize(
    ("rewrite_share", "read_from"),
    [(0.1, {"3.snapshot"}), (100, {"0.snapshot", "3.digest"})],
)
def test_compaction_rewrites_snapshot_only_above_threshold(
    spark, table, tmp_path, rewrite_share, read_from
):
    reopened = VersionedTable(
        spark, str(tmp_path), ["key"], max_pending=3, rewrite_share=rewrite_share
    )
    reopened.upsert(
        make_df(spark, KEY_VALUE_SCHEMA, [(3, "c")]),
        "first",
        removed=make_df(spark, "key bigint", [(1,)]),
    )
    for key in (3, 4, 5):
        reopened.upsert(
            make_df(spark, KEY_VALUE_SCHEMA, [(key, "new")]), f"batch-{key}"
        )
    assert rows(table.read()) == [(2, "b"), (3, "new"), (4, "new"), (5, "new")]
    assert {
        re.search(r"/0+(\d\.\w+)", file)[1] for file in table.read().inputFiles()
    } == read_from | {"4.changes"}
    assert rows(table.keys_changed_since(2)) == [(4,), (5,)]


def test_replace_marks_all_keys_as_changed(spark, table):
    table.replace(make_df(spark, KEY_VALUE_SCHEMA, [(5, "e")]), "reload")
    assert rows(table.keys_changed_since(0)) == [(1,), (2,), (5,)]


def test_point_lookup_reads_only_matching_bucket(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "32")
    VersionedTable(session, str(tmp_path), ["key"]).replace(
        session.range(2000).selectExpr("id AS key", "'v' AS value")
    )
    files = list(tmp_path.glob("0/*/bucket=*/*.parquet"))
    prunable_files = [
        file for file in files if 7 not in pq.read_table(file)["key"].to_pylist()
    ]
    for file in prunable_files:
        file.write_text("deliberately destroyed for the test")
    assert (len(files), len(prunable_files)) == (32, 31)
    assert rows(
        VersionedTable(spark, str(tmp_path), ["key"]).lookup(
            make_df(spark, "key int", [(7,)])
        )
    ) == [(7, "v")]


def test_full_version_directories_are_not_relisted(spark, table, monkeypatch):
    monkeypatch.setattr(versioned, "_VERSIONS_PER_SHELF", 2)
    for batch_id in range(4):
        table.upsert(
            make_df(spark, KEY_VALUE_SCHEMA, [(1, str(batch_id))]), f"batch-{batch_id}"
        )
    assert table.latest.version == 4
    listed_dirs = []
    list_children = folders.finished_children
    monkeypatch.setattr(
        folders,
        "finished_children",
        lambda *args: listed_dirs.append(args[1][-1]) or list_children(*args),
    )
    assert rows(table.read()) == [(1, "3"), (2, "b")]
    assert listed_dirs == ["2", "3"]
