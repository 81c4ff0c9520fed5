"""Tests for the file pipeline, from JSON ingestion to submission export."""

import gzip
import json
from pathlib import Path

import pytest

from segue import Settings, cli
from segue.jobs.files import ingest_folders, submit_folders
from segue.operators.quality import audit_lists
from segue.plans import staged
from segue.sources import deliveries
from segue.sources.submission import parse_submission, read_submission, write_submission
from segue.sources.tables import store_table
from tests import odd_rows
from tests.support import (
    assert_tables_equal,
    run_reference_query,
    entry,
    make_df,
    latest_delivered_tables,
    playlist,
    rows,
    write_files,
)

VALID_JSON = '{"playlists": [{"pid": 1, "name": "caf\\u00e9\\n"}]}'

# Synthetic, deliberately malformed JSON documents.
MALFORMED_JSON = [
    VALID_JSON[:-1],
    VALID_JSON[:-2],
    VALID_JSON[:30],
    VALID_JSON + "}",
    VALID_JSON + " x",
    VALID_JSON + VALID_JSON,
    f"{VALID_JSON},{VALID_JSON}",
    VALID_JSON + "]}",
    VALID_JSON.replace('"', "'"),
    '{"playlists": [{"pid": 1},]}',
    '{"n": NaN, "playlists": []}',
    '{"playlists": [{"pid": 01}]}',
    '{"note": "a\nb", "playlists": []}',
    '{"playlists": [{"pid": 1}]}], "x": [1',
    '{"playlists": [{"pid": 1}]}], "closed": true} junk',
    VALID_JSON + ', {"seal": ""}]} junk',
    '{}], "documents": [{}, ' + VALID_JSON,
]


@pytest.fixture
def folders(tmp_path):
    tables = odd_rows.tables()
    return [
        write_files(tmp_path / name, tables[name])
        for name in ("slice_files", "query_files")
    ]


@pytest.fixture(scope="module")
def expected_lines(odd_dir):
    return run_reference_query(
        "submission_from_stored_scores", odd_dir, **latest_delivered_tables(odd_dir)
    )


def read_exported_text(directory: Path) -> str:
    return "".join(part.read_text() for part in sorted(directory.glob("part-*")))


def test_malformed_json_quarantines_entire_file(spark):
    files = make_df(spark, "slice_files", [(body, body) for body in MALFORMED_JSON])
    assert rows(deliveries.explode_playlists(files), "file_name", "status") == sorted(
        (body, "malformed") for body in MALFORMED_JSON
    )


def test_ingest_quarantines_invalid_input_and_overwrites_previous_output(
    spark, tmp_path
):
    mixed_json = json.dumps(
        {"playlists": [None, {"name": "no id"}, playlist(2, [None, entry("t", "a")])]}
    )
    files = {
        "a b+%41.json": VALID_JSON,
        "b.json": mixed_json,
        "c.json": "",
        "d.json": " ",
        "e.json": "{}",
        "f.json": VALID_JSON[:9],
    }
    deliveries.ingest(
        make_df(spark, "slice_files", [("earlier.json", VALID_JSON)]),
        f"{tmp_path}/table",
    )
    input_dir = write_files(tmp_path / "in", files.items())
    ingested_df = deliveries.ingest(
        deliveries.read_files(spark, input_dir), f"{tmp_path}/table"
    )

    assert rows(
        deliveries.filter_valid_playlists(ingested_df),
        "file_name",
        "idx",
        "pid",
        "name",
        "tracks.album_uri",
    ) == [
        ("a b+%41.json", 0, 1, "café\n", None),
        ("b.json", 2, 2, None, [None, "a"]),
    ]
    assert rows(deliveries.set_aside(ingested_df), "file_name", "status") == [
        ("b.json", "no_pid"),
        ("b.json", "no_pid"),
        ("c.json", "empty"),
        ("d.json", "empty"),
        ("e.json", "no_playlists"),
        ("f.json", "malformed"),
    ]


def test_ingest_returns_every_playlist_with_a_pid(spark, folders, odd_dir):
    columns = ["role", "file_name", "idx", "pid", "name", "num_samples"]
    delivered = (
        run_reference_query("delivered_playlists", odd_dir).select(columns).to_pylist()
    )
    expected = {
        tuple(record.values()) for record in delivered if record["pid"] is not None
    }
    actual = rows(ingest_folders(spark, *folders), *columns)
    assert (set(actual), len(actual)) == (expected, len(expected))


def test_ingest_counts_all_entries_and_lists_non_null_tracks(spark, tmp_path):
    records = [
        playlist(1, ["b", None, entry(None, "album"), "a", "b"]),
        playlist(2, None),
        playlist(3, []),
    ]
    input_dir = write_files(
        tmp_path, [("a.json", json.dumps({"seal": {"own": 1}, "playlists": records}))]
    )
    corpus_df = ingest_folders(spark, input_dir, input_dir).filter("role = 'corpus'")
    assert rows(corpus_df, "pid", "n_entries", "track_list") == [
        (1, 5, "b,a,b"),
        (2, 0, ""),
        (3, 0, ""),
    ]


def test_compressed_files_can_be_read(spark, tmp_path):
    (tmp_path / "a.json.gz").write_bytes(gzip.compress(VALID_JSON.encode()))
    assert rows(deliveries.read_files(spark, str(tmp_path))) == [
        ("a.json.gz", VALID_JSON)
    ]


def test_export_is_sorted_numerically_across_part_files(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.files.maxPartitionBytes", "200")
    ranked_df = session.range(-20, 120).selectExpr(
        "id AS pid", "stack(2, 2, 'a', 1, 'z') AS (pos, track_uri)"
    )
    write_submission(ranked_df.limit(1), str(tmp_path), "earlier")
    write_submission(ranked_df, str(tmp_path), "the header")

    lines = ["the header", *(f"{pid}, z, a" for pid in range(-20, 120))]
    assert len(list(tmp_path.glob("part-*"))) > 1
    assert read_exported_text(tmp_path).splitlines() == lines
    assert rows(read_submission(session, str(tmp_path))) == list(
        enumerate(lines, start=1)
    )


def test_writers_overwrite_only_previous_output_of_same_format(spark, tmp_path):
    ranked_df = make_df(spark, "pid bigint, pos int, track_uri string", [(1, 1, "a")])
    (tmp_path / "notes.txt").write_text("mine")
    for _ in range(2):
        table = store_table(ranked_df, f"{tmp_path}/table")
    for path in (tmp_path, tmp_path / "notes.txt", tmp_path / "table"):
        with pytest.raises(FileExistsError):
            write_submission(ranked_df, str(path))
    with pytest.raises(FileExistsError):
        store_table(ranked_df, str(tmp_path))
    assert (rows(table), (tmp_path / "notes.txt").read_text()) == (
        [(1, 1, "a")],
        "mine",
    )


def test_audit_detects_every_violation_type(spark, tmp_path):
    # Synthetic, deliberately invalid submission.
    text = (
        "header\n1, b, c\n2, a, b\n3, b, b\n4, b, zz\n5, b\n5, c\n7, b, c\nnonsense\n"
    )
    submission_df = parse_submission(
        read_submission(spark, write_files(tmp_path, [("part-0.txt", text)]))
    )
    queries = make_df(
        spark, "query_playlists", [playlist(pid, "a") for pid in range(1, 7)]
    )
    assert rows(
        audit_lists(
            submission_df,
            queries,
            make_df(spark, "playlists", [playlist(1, "a b c")]),
            k=2,
        )
    ) == [
        (None, False, 1, 0, 0, 0, 0, False),
        (1, True, 1, 2, 0, 0, 0, True),
        (2, True, 1, 2, 0, 1, 0, False),
        (3, True, 1, 2, 1, 0, 0, False),
        (4, True, 1, 2, 0, 0, 1, False),
        (5, True, 2, 2, 0, 0, 0, False),
        (6, True, 0, 0, 0, 0, 0, False),
        (7, False, 1, 2, 0, 0, 0, False),
    ]


def test_interrupted_run_resumes_from_completed_stages(
    spark, folders, tmp_path, monkeypatch, expected_lines
):
    original_store_table = staged.store_table

    def fail_on_title_scores(table, path):
        if not path.endswith("title_scores"):
            return original_store_table(table, path)
        write_files(Path(path), [("part-0.parquet", "half written")])
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(staged, "store_table", fail_on_title_scores)
        submit_folders(spark, *folders, f"{tmp_path}/out")
    marker_mtimes = {
        marker: marker.stat().st_mtime_ns
        for marker in tmp_path.glob("out/stages/*/*/_SUCCESS")
    }
    assert {"corpus", "queries", "factors", "neighborhood_scores"} <= {
        marker.parent.name for marker in marker_mtimes
    }

    assert_tables_equal(
        submit_folders(spark, *folders, f"{tmp_path}/out"), expected_lines
    )
    assert {
        marker: marker.stat().st_mtime_ns for marker in marker_mtimes
    } == marker_mtimes


def test_changed_input_or_settings_invalidate_stored_stages(spark, tmp_path):
    def write_input(subdir, name, *playlists):
        return write_files(
            tmp_path / subdir, [(name, json.dumps({"playlists": playlists}))]
        )

    corpus_dir = write_input("corpus", "1.json", playlist(1, "a b c"))
    queries_dir = write_input("queries", "q.json", playlist(9, "a"))
    paths = (corpus_dir, queries_dir, f"{tmp_path}/stages", f"{tmp_path}/text")
    staged.run_stages(spark, *paths, "first", Settings(list_length=1))
    assert read_exported_text(tmp_path / "text") == "first\n9, b\n"

    write_input("corpus", "2.json", playlist(2, "a c"))
    options = [
        arg
        for pair in zip(["--corpus", "--queries", "--store", "--output"], paths)
        for arg in pair
    ]
    cli.main(["submit", *options, "--header", "second", "--list-length", "1"])
    assert read_exported_text(tmp_path / "text") == "second\n9, c\n"


def test_cli_runs_job(spark, odd_dir, tmp_path):
    options = [
        "--data",
        odd_dir,
        "--store",
        str(tmp_path),
        "--output",
        f"{tmp_path}/out",
    ]
    cli.main(["run", "track_rarity_factors", *options])
    for table in ("out", "rarity_factors"):
        assert_tables_equal(
            spark.read.parquet(f"{tmp_path}/{table}"),
            run_reference_query("track_rarity_factors", odd_dir),
        )
