"""Tests that bulk query batches produce the same recommendations as small batches."""

import random

import pytest

from segue import Recommender, Settings
from segue.jobs.recommendations import recommend_tracks
from segue.operators import neighborhood
from segue.plans import bulk, handover
from tests.support import (
    assert_tables_equal,
    run_reference_query,
    make_df,
    playlist,
    rows,
    shuffled_bytes,
    shuffled_rows,
)


def test_bulk_narrow_queries_do_not_shuffle_individual_votes(spark):
    rng = random.Random(1)
    tracks = [f"t{n}" for n in range(3000)]
    corpus = [
        playlist(pid, [f"s{pid}", *rng.sample(tracks, 100)], "chill")
        for pid in range(50)
    ]
    queries = make_df(
        spark, "query_playlists", [playlist(pid, f"s{pid % 50}") for pid in range(2000)]
    )
    result = Recommender(
        make_df(spark, "playlists", corpus), Settings(pool_size=5, list_length=3)
    ).recommend(queries)
    assert max(shuffled_rows(result)) < 10_000
    assert len(result.collect()) == 3 * 2000


@pytest.mark.parametrize("narrow_votes", [100, 10**9])
def test_narrow_and_broad_queries_match_reference(
    strained, odd_dir, monkeypatch, narrow_votes
):
    monkeypatch.setattr(bulk, "MIN_QUERIES", 1)
    monkeypatch.setattr(bulk, "NARROW_VOTES", narrow_votes)
    monkeypatch.setattr(neighborhood, "_SMALL_JOB_IN_HITS", 0)
    monkeypatch.delattr(Recommender, "signals")
    assert_tables_equal(
        recommend_tracks(strained, odd_dir),
        run_reference_query("recommend_tracks", odd_dir),
    )


def test_bulk_batch_with_empty_corpus_returns_no_recommendations(
    spark, no_corpus_dir, monkeypatch
):
    monkeypatch.setattr(bulk, "MIN_QUERIES", 1)
    assert recommend_tracks(spark, no_corpus_dir).collect() == []


@pytest.mark.parametrize("pid", [None, 1])
def test_null_or_duplicate_pids_are_not_bulk_eligible(spark, monkeypatch, pid):
    monkeypatch.setattr(bulk, "MIN_QUERIES", 1)
    valid, invalid = (
        make_df(spark, "playlists", [playlist(1, "a"), playlist(other_pid, "b")])
        for other_pid in (2, pid)
    )
    assert bulk.is_bulk_eligible(valid, valid, Settings())
    assert not bulk.is_bulk_eligible(
        invalid, valid, Settings()
    ) and not bulk.is_bulk_eligible(valid, invalid, Settings())


def test_classify_lines_does_not_shuffle_valid_lines(strained):
    lines = [(pid + 1, f"{pid}, a, b") for pid in range(2000)] + [
        (3000, "7, c"),
        (3001, "9999, a"),
        (3002, None),
    ]
    classified_df = handover.classify_lines(
        make_df(strained, "submission_lines", lines), strained.range(2000).toDF("pid")
    )
    rejected = [(3000, "repeated_pid"), (3001, "unknown_pid"), (3002, "bad_pid")]
    assert rows(classified_df, "line_no", "status") == [
        *((line_no, "ok") for line_no in range(1, 2001)),
        *rejected,
    ]
    assert max(shuffled_rows(classified_df)) < 500


def test_compare_lists_does_not_shuffle_track_uris(strained):
    positions_df = strained.range(100 * 50).selectExpr(
        "id div 50 AS pid", "int(id % 50 + 1) AS pos", "id"
    )
    submitted_df = positions_df.selectExpr(
        "pid", "pos", "lpad(pos, 400, 't') AS track_uri"
    )
    recomputed_df = positions_df.selectExpr(
        "pid", "pos", "lpad(if(pos <= 10, pos, 100 + id), 400, 't') AS track_uri"
    )
    comparison_df = handover.compare_lists(
        submitted_df, recomputed_df, strained.range(100).toDF("pid"), 50
    )
    assert (
        rows(comparison_df, "n_given", "n_fresh", "n_shared", "first_difference")
        == [(50, 50, 10, 11)] * 100
    )
    assert max(shuffled_bytes(comparison_df)) < 2 * positions_df.count() * 100


@pytest.mark.parametrize("coded_tracks", [0, 2, 100])
def test_compare_lists_is_independent_of_track_encoding(
    spark, monkeypatch, coded_tracks
):
    def make_ranking(*lists):
        records = [
            (pid, pos, track)
            for pid, tracks in enumerate(lists)
            for pos, track in enumerate(tracks, 1)
        ]
        return make_df(spark, "pid bigint, pos int, track_uri string", records)

    monkeypatch.setattr(handover, "_CODED_TRACKS", coded_tracks)
    submitted_df = make_ranking("abc", "abd", "Ab", "", "")
    recomputed_df = make_ranking("abc", "adxy", "ac", "xy", "")
    queries = spark.range(5).toDF("pid")
    assert rows(handover.compare_lists(submitted_df, recomputed_df, queries, 4)) == [
        (0, 3, 3, 3, None, 1),
        (1, 3, 4, 2, 2, pytest.approx((1 + 1 / 2 + 2 / 3 + 2 / 4) / 4)),
        (2, 2, 2, 0, 1, 0),
        (3, 0, 2, 0, 1, 0),
        (4, 0, 0, 0, None, 1),
    ]
    assert rows(handover.compare_lists(make_ranking(), recomputed_df, queries, 4))[
        1
    ] == (1, 0, 4, 0, 1, 0)
