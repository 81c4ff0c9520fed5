"""Tests that streaming results match batch results regardless of arrival order or interruptions."""

import random
import threading
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from segue import Recommender, Settings
from segue.jobs import streams
from segue.jobs.common import read_corpus_and_queries
from segue.jobs.files import upsert_new_files
from segue.plans.index import CorpusIndex
from segue.settings import ALL_DIVISORS
from segue.sources import folders
from segue.sources.tables import read_table, stream_table
from segue.sources.versioned import VersionedTable
from segue.streaming.corpus import RevisionUpserts, SliceIngest
from segue.streaming.counts import LiveFactors, TrendingTracks
from segue.streaming.sessions import SessionSuggestions
from tests import odd_rows
from tests.support import (
    make_arrow_table,
    assert_tables_equal,
    run_reference_query,
    latest_delivered_tables,
    playlist,
    rows,
    write_data_dir,
    write_files,
)


class FileStreamSource:
    """A data directory in which one table is a landing directory for incoming Parquet files."""

    def __init__(self, data_dir: Path, table: str, **static_tables: list):
        self.data_dir = str(data_dir)
        self._table = table
        self._inbox = data_dir / f"{table}.parquet"
        self._inbox.mkdir(parents=True)
        for name, records in static_tables.items():
            pq.write_table(
                make_arrow_table(name, records), data_dir / f"{name}.parquet"
            )

    def deliver(self, records: list) -> None:
        pq.write_table(
            make_arrow_table(self._table, records),
            self._inbox / f"{len(list(self._inbox.iterdir()))}.parquet",
        )


def stop_after_first_upsert(patch: pytest.MonkeyPatch) -> None:
    original_upsert = VersionedTable.upsert

    def upsert_then_fail(*args, **kwargs):
        original_upsert(*args, **kwargs)
        raise InterruptedError("stopped for the test")

    patch.setattr(VersionedTable, "upsert", upsert_then_fail)


@pytest.mark.parametrize(
    ("name", "table"),
    [
        ("stream_recommendations", "query_playlists"),
        ("stream_revision_upserts", "playlist_revisions"),
        ("stream_rarity_factors", "track_adds"),
        ("stream_trending_tracks", "track_adds"),
        ("stream_artist_affinity", "track_adds"),
        ("stream_session_suggestions", "track_adds"),
    ],
)
def test_recovers_from_mid_batch_failure_with_out_of_order_and_duplicate_rows(
    spark, odd_dir, tmp_path, monkeypatch, name, table
):
    tables = odd_rows.tables()
    records = random.Random(5).sample(tables[table], len(tables[table]))
    source = FileStreamSource(tmp_path / "data", table, playlists=tables["playlists"])

    def run_stream():
        return getattr(streams, name)(spark, source.data_dir, f"{tmp_path}/out")

    source.deliver(records[: len(records) // 2 + 3])
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped for the test"
    ):
        stop_after_first_upsert(patch)
        run_stream()
    source.deliver(records[len(records) // 2 :])
    assert_tables_equal(run_stream(), run_reference_query(name, odd_dir))


def test_ingest_handles_slices_in_reverse_order(spark, odd_dir, tmp_path, monkeypatch):
    files = sorted(odd_rows.tables()["slice_files"], reverse=True)
    input_dir = write_files(tmp_path / "in", files[:4])
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped for the test"
    ):
        stop_after_first_upsert(patch)
        upsert_new_files(spark, input_dir, str(tmp_path))
    write_files(tmp_path / "in", files[4:])

    columns = ["pid", "file_name", "name"]
    corpus = upsert_new_files(spark, input_dir, str(tmp_path))
    assert_tables_equal(
        corpus.select(*columns),
        latest_delivered_tables(odd_dir)["playlists"].select(columns),
    )
    unreadable_files = (
        SliceIngest(spark, f"{tmp_path}/slice_ingest", input_dir)
        .set_aside()
        .filter("status != 'no_pid'")
    )
    assert rows(unreadable_files, "status") == [("empty",)] * 3 + [
        ("malformed",),
        ("no_playlists",),
    ]

    write_files(tmp_path / "in", [("zero bytes+.json", "")])
    upsert_new_files(spark, input_dir, str(tmp_path))
    empty_files = (
        SliceIngest(spark, f"{tmp_path}/slice_ingest", input_dir)
        .set_aside()
        .filter("status = 'empty'")
    )
    assert rows(empty_files, "file_name")[3:] == [("zero bytes+.json",)]


def test_late_event_merges_two_sessions_in_running_stream(spark, tmp_path):
    def make_add_event(add_id, track_uri, minutes):
        event_time = odd_rows.START + timedelta(minutes=minutes)
        return {
            "add_id": add_id,
            "pid": 9,
            "track_uri": track_uri,
            "added_at": event_time,
            "received_at": event_time,
        }

    corpus = [
        playlist(pid, tracks) for pid, tracks in enumerate(["a x", "a x", "b y", "b y"])
    ]
    source = FileStreamSource(tmp_path / "data", "track_adds", playlists=corpus)
    stream = SessionSuggestions(
        spark, f"{tmp_path}/out", read_table(spark, source.data_dir, "playlists")
    )
    query = stream.start(stream_table(spark, source.data_dir, "track_adds"))

    def process_events(*events):
        source.deliver(events)
        query.processAllAvailable()
        return rows(
            stream.result().selectExpr("hour(session_start)", "pos", "track_uri")
        )

    try:
        assert process_events(
            make_add_event(1, "a", 0), make_add_event(2, "b", 60)
        ) == [(0, 1, "x"), (1, 1, "y")]
        assert process_events(make_add_event(3, "x", 30)) == [(0, 1, "y")]
    finally:
        query.stop()


def test_micro_batch_lists_table_versions_once(spark, odd_dir, tmp_path, monkeypatch):
    stream = RevisionUpserts(
        spark, str(tmp_path), read_table(spark, odd_dir, "playlists")
    )
    listed_dirs = []
    list_children = folders.finished_children

    def record_batch_listing(session, directory):
        if threading.current_thread() is not threading.main_thread():
            listed_dirs.append(directory)
        return list_children(session, directory)

    monkeypatch.setattr(folders, "finished_children", record_batch_listing)
    stream.catch_up(stream_table(spark, odd_dir, "playlist_revisions"))
    assert stream.corpus.table.latest.version == 1
    assert listed_dirs.count(f"{tmp_path}/corpus/0") == 1


def test_watermark_evicts_state_without_changing_result(spark, tmp_path):
    tables = odd_rows.tables()
    later_events = [
        event
        | {
            "add_id": event["add_id"] + 1000,
            "added_at": odd_rows.START + timedelta(days=60),
        }
        | {"received_at": odd_rows.START + timedelta(days=60)}
        for event in tables["track_adds"][:8]
    ]
    full_data_dir = write_data_dir(
        tmp_path / "whole",
        playlists=tables["playlists"],
        track_adds=tables["track_adds"] + later_events,
    )
    source = FileStreamSource(tmp_path / "data", "track_adds")
    source.deliver(tables["track_adds"])
    source.deliver(later_events)
    playlists = read_table(spark, full_data_dir, "playlists")
    for name, stream in {
        "stream_trending_tracks": TrendingTracks(
            spark, f"{tmp_path}/trends", horizon="7 days"
        ),
        "stream_rarity_factors": LiveFactors(
            spark, f"{tmp_path}/factors", playlists, horizon="7 days"
        ),
    }.items():
        query = stream.start(
            stream_table(spark, source.data_dir, "track_adds"), availableNow=True
        )
        query.awaitTermination()
        assert_tables_equal(stream.result(), run_reference_query(name, full_data_dir))
        assert all(
            state.numRowsTotal <= 3 * len(later_events)
            for state in query.lastProgress.stateOperators
        )


def test_warns_about_rows_dropped_by_watermark(spark, tmp_path):
    def make_add_event(add_id, days):
        event_time = odd_rows.START + timedelta(days=days)
        return {
            "add_id": add_id,
            "pid": 9,
            "track_uri": "a",
            "added_at": event_time,
            "received_at": event_time,
        }

    source = FileStreamSource(tmp_path / "data", "track_adds")
    stream = TrendingTracks(spark, f"{tmp_path}/out", horizon="1 day")
    source.deliver([make_add_event(1, 30)])
    stream.catch_up(stream_table(spark, source.data_dir, "track_adds"))
    source.deliver([make_add_event(2, 0)])
    with pytest.warns(UserWarning, match="1 rows came later"):
        stream.catch_up(stream_table(spark, source.data_dir, "track_adds"))


def test_index_serves_all_signals_without_corpus(
    spark, odd_dir, no_corpus_dir, tmp_path
):
    def open_index(data_dir):
        recommender = Recommender(
            read_table(spark, data_dir, "playlists"), Settings(divisors=ALL_DIVISORS)
        )
        return CorpusIndex(spark, str(tmp_path), recommender)

    open_index(odd_dir)
    _, queries = read_corpus_and_queries(spark, odd_dir)
    assert_tables_equal(
        open_index(no_corpus_dir).recommend(queries),
        run_reference_query("recommend_all_signals", odd_dir),
    )
