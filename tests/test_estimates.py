"""Tests for the approximate jobs. Size limits are lowered where the sample data is too small to reach the defaults."""

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import settings
from segue.jobs import estimates
from segue.operators.corpus import Corpus
from segue.operators.neighbor_sampling import recommend_from_sample
from segue.operators.playlist_search import find_nearest_playlists
from segue.operators.popularity import popular_pool
from segue.operators.rarity import rarity_factors
from segue.operators.sketches import (
    estimate_occurrence_counts,
    estimate_playlist_counts,
    build_playlist_sketches,
)
from segue.sources.tables import read_table
from tests import accuracy
from tests.support import (
    make_df,
    playlist,
    read_records,
    rows,
    sample_dir,
    get_track_uris,
    write_data_dir,
)


@pytest.fixture(params=["sample", "odd"])
def data_dir(request, odd_dir):
    return odd_dir if request.param == "odd" else sample_dir("sf0.01")


def test_playlist_counts_from_daily_sketches(spark, data_dir, tmp_path):
    accuracy.check_playlist_counts(
        estimates.approx_rarity_factors(spark, data_dir, str(tmp_path)).toArrow(),
        data_dir,
    )
    assert (tmp_path / "daily_sketches" / "day=2024-03-09").is_dir()


def test_sketch_size_is_bounded_for_popular_track(spark):
    playlist_tracks = spark.range(600_000).selectExpr(
        "id % 400000 AS pid", "'hit' AS track_uri", "id div 200000 AS day"
    )
    sketches = build_playlist_sketches(playlist_tracks, "day")
    assert max(len(row.sketch) for row in sketches.collect()) < 10_000
    assert estimate_playlist_counts(sketches).first().n_playlists == pytest.approx(
        400_000, rel=0.05
    )


def test_popular_pool(spark, data_dir):
    accuracy.check_popular_pool(
        estimates.approx_popular_tracks(spark, data_dir).toArrow(),
        data_dir,
        100_000,
        750,
    )


def test_popular_pool_with_fewer_counters_than_tracks(spark):
    counts = estimate_occurrence_counts(
        read_table(spark, sample_dir("sf0.01"), "playlists").repartition(3), 500
    )
    accuracy.check_popular_pool(
        popular_pool(counts, 100).toArrow(), sample_dir("sf0.01"), 500, 100
    )


def test_neighborhood_top(spark, data_dir):
    accuracy.check_neighborhood_capture(
        estimates.approx_neighborhood_top(spark, data_dir).toArrow(), data_dir
    )


def test_neighborhood_top_with_many_popular_tracks(spark):
    result = estimates.approx_neighborhood_top(spark, sample_dir("sf0.1")).toArrow()
    accuracy.check_neighborhood_capture(result, sample_dir("sf0.1"))


@pytest.mark.parametrize("with_devotee", [False, True])
def test_neighborhood_top_for_popular_track_with_weak_cooccurrence(
    spark, tmp_path, with_devotee
):
    rng = random.Random(1)
    corpus = [
        playlist(pid, ["hit", *map(str, rng.sample(range(20_000), 10))])
        for pid in range(20_000)
    ]
    corpus += [
        playlist(-1, ["hit"] * 300 + [f"own{i}" for i in range(30)])
    ] * with_devotee
    data_dir = write_data_dir(
        tmp_path, playlists=corpus, query_playlists=[playlist(1, "hit")]
    )
    accuracy.check_neighborhood_capture(
        estimates.approx_neighborhood_top(spark, data_dir).toArrow(), data_dir
    )


def test_sampling_is_accurate_for_popular_track_with_strong_cooccurrence(spark):
    corpus = [
        playlist(pid, ["hit", *(f"one in {n}" for n in (2, 3, 5, 40) if pid % n == 0)])
        for pid in range(30_000)
    ]
    playlists = make_df(
        spark, "playlists", [*corpus, playlist(-1, ["hit"] + ["repeated"] * 8000)]
    )
    queries = make_df(spark, "query_playlists", [playlist(1, "hit")])
    actual = rows(
        recommend_from_sample(
            Corpus(playlists, 10_000), queries, rarity_factors(playlists, 30_000), k=4
        )
    )
    assert [track for _, _, track, _ in actual] == [
        "one in 2",
        "one in 3",
        "repeated",
        "one in 5",
    ]
    weights = [weight for *_, weight in actual]
    assert weights == pytest.approx([15_000, 10_000, 8000, 6000], rel=0.15)
    assert weights != pytest.approx([15_000, 10_000, 8000, 6000], rel=1e-4)


def test_neighborhood_top_when_only_seed_is_in_every_playlist(spark, tmp_path):
    corpus = read_records(sample_dir("sf0.1"), "playlists")
    corpus_with_seed = [
        playlist(record["pid"], ["hit", *get_track_uris(record)]) for record in corpus
    ]
    data_dir = write_data_dir(
        tmp_path, playlists=corpus_with_seed, query_playlists=[playlist(1, "hit")]
    )
    accuracy.check_neighborhood_capture(
        estimates.approx_neighborhood_top(spark, data_dir).toArrow(), data_dir
    )


def test_similar_playlists(spark, data_dir):
    result = estimates.approx_similar_playlists(spark, data_dir).toArrow()
    assert accuracy.similar_playlist_recall(result, data_dir) >= 0.9


def test_similar_playlists_with_bucketed_popular_tracks(strained):
    result = find_nearest_playlists(
        read_table(strained, sample_dir("sf0.01"), "playlists"), bucket_size=25
    ).toArrow()
    assert accuracy.similar_playlist_recall(result, sample_dir("sf0.01")) >= 0.9


def test_similar_playlists_without_rare_tracks(spark, tmp_path):
    rng = random.Random(2)
    incidence = np.zeros((6000, 150))
    for row in incidence:
        row[rng.sample(range(150), 20)] = 1
    corpus = [
        playlist(pid, map(str, np.flatnonzero(row)))
        for pid, row in enumerate(incidence)
    ]
    actual = estimates.approx_similar_playlists(
        spark, write_data_dir(tmp_path, playlists=corpus)
    ).toPandas()

    exact_similarity = incidence * 1e6 / incidence.sum(axis=0) @ incidence.T
    np.fill_diagonal(exact_similarity, 0)
    np.testing.assert_allclose(
        actual.similarity, exact_similarity[actual.pid, actual.other_pid], rtol=1e-9
    )
    top_k_thresholds = np.partition(exact_similarity, -10, axis=1)[:, -10]
    assert (
        not actual.duplicated(["pid", "other_pid"]).any()
        and actual.groupby("pid").size().max() == 10
    )
    assert (
        actual.similarity >= top_k_thresholds[actual.pid] * (1 - 1e-9)
    ).sum() >= 0.9 * 60_000


def test_playlists_repeating_a_popular_track_are_matched_across_buckets(
    spark, tmp_path
):
    corpus = [playlist(pid, "hit other") for pid in range(200)] + [
        playlist(-n, ["hit"] * n) for n in range(3, 15)
    ]
    data_dir = write_data_dir(tmp_path, playlists=corpus)
    result = find_nearest_playlists(
        read_table(spark, data_dir, "playlists"), bucket_size=20
    ).toArrow()
    assert accuracy.similar_playlist_recall(result, data_dir) == 1
