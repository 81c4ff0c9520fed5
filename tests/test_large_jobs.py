"""Tests that the shuffle-reducing plans for large jobs return the same results as the baseline plans."""

import random

import pytest

from segue import Recommender, Settings
from segue.operators import neighborhood
from segue.operators.extension import TrackCandidates, top_candidates, decode_candidates
from segue.operators.scores import to_exact_votes, aggregate_signals
from segue.operators.structure import detect_track_communities
from segue.plans.recommender import build_score_table
from segue.plans.staged import StageStore, load_or_build_scores
from segue.settings import ALL_DIVISORS
from tests.support import (
    assert_tables_equal,
    entry,
    make_df,
    playlist,
    rows,
    shuffled_rows,
)


@pytest.fixture(scope="module")
def hit_batch(spark):
    """Return a corpus of about 1,000 tracks and 40 queries whose only seed co-occurs with all of them."""
    rng = random.Random(1)
    popular_track = entry("hit", "hits", "a1")
    other_tracks = [
        entry(f"t{n}", "hits" if n < 9 else None, f"a{n // 9}") for n in range(1000)
    ]
    corpus = [
        playlist(
            pid, [popular_track] * (1 + pid % 7) + rng.sample(other_tracks, 50), "chill"
        )
        for pid in range(80)
    ]
    queries = [
        playlist(pid, [popular_track, popular_track], "chill" if pid == 0 else None)
        for pid in range(40)
    ]
    return make_df(spark, "playlists", corpus), make_df(
        spark, "query_playlists", queries
    )


def test_large_job_plan_combines_all_signals_without_shuffling_every_vote(
    hit_batch, monkeypatch
):
    settings = Settings(pool_size=10, divisors=ALL_DIVISORS)
    baseline = build_score_table(*hit_batch, settings).toArrow()
    monkeypatch.setattr(neighborhood, "_SMALL_JOB_IN_HITS", 0)
    optimized_df = build_score_table(*hit_batch, settings)
    assert max(shuffled_rows(optimized_df)) < baseline.num_rows / 4
    assert_tables_equal(optimized_df, baseline)


def test_recommend_diverse_prunes_candidates_before_shuffle(hit_batch, monkeypatch):
    playlists, queries = hit_batch
    recommender = Recommender(
        playlists, Settings(list_length=3, divisors={"neighborhood": 1})
    )
    baseline = rows(recommender.recommend_diverse(queries, per_artist=1))
    monkeypatch.setattr(neighborhood, "_SMALL_JOB_IN_HITS", 0)
    assert rows(recommender.recommend_diverse(queries, per_artist=1)) == baseline
    assert max(shuffled_rows(recommender.recommend_diverse(queries))) < 10_000


def test_blending_shuffles_stored_scores_once(spark, hit_batch, tmp_path):
    stages = StageStore(spark, str(tmp_path))
    for signal in Settings().divisors:
        stages.get(
            f"{signal}_scores",
            lambda: make_df(
                spark, "pid bigint, track_uri string, weight int", [(1, "a", 2)]
            ),
        )
    tables = load_or_build_scores(stages, Recommender(hit_batch[0]), hit_batch[1])
    blended_df = aggregate_signals(
        {f"s{i}": to_exact_votes(table) for i, (table, _) in enumerate(tables)}
    )
    assert rows(blended_df) == [(1, "a", 2, 2, 2)]
    assert shuffled_rows(blended_df) == [1, 1, 1]


@pytest.mark.parametrize("lane_members", [1, 100])
def test_top_candidates_applies_playlist_and_seed_set_exclusions_for_any_partitioning(
    spark, lane_members
):
    corpus = [
        playlist(pid, tracks)
        for pid, tracks in enumerate(["a b x y"] * 2 + ["b z"] * 2)
    ]
    candidates = TrackCandidates(make_df(spark, "playlists", corpus), numerator=4).table
    keys = ["pid", "visit"]
    seeds = make_df(
        spark,
        "pid int, visit int, track_uri string",
        [(1, 1, "a"), (1, 1, "b"), (1, 2, "z"), (2, 1, "a")],
    )
    exclusions = candidates.filter("track_uri = 'x'").selectExpr("1 AS pid", "id")
    result = decode_candidates(
        top_candidates(seeds, keys, candidates, 2, exclusions, lane_members),
        keys,
        candidates,
    )
    expected = [
        (1, 1, 1, "y", 6),
        (1, 1, 2, "z", 2),
        (1, 2, 1, "b", 4),
        (2, 1, 1, "b", 4),
        (2, 1, 2, "x", 4),
    ]
    assert rows(result) == expected


def test_salting_hub_votes_does_not_change_communities(spark):
    rng = random.Random(5)
    playlists = make_df(
        spark,
        "playlists",
        [playlist(pid, rng.sample("abcdefghijklmnop", 3)) for pid in range(50)],
    )
    salted, unsalted = (
        rows(detect_track_communities(playlists, 2, hub_degree))
        for hub_degree in (2, 100)
    )
    assert salted == unsalted
    assert 1 < len({community for _, community, _ in unsalted}) < len(unsalted)
