"""Tests for the recommender on a dataset small enough to verify by hand."""

import math
from dataclasses import replace

import pytest
from pyspark.errors import PySparkException

from segue import Recommender, Settings
from segue.jobs.common import read_corpus_and_queries
from segue.operators import neighborhood
from segue.operators.corpus import Corpus
from segue.operators.rarity import rarity_factors
from segue.operators.scores import Blend, tally, aggregate_unseen_signals
from tests.support import (
    assert_tables_equal,
    run_reference_query,
    entry,
    final_plan,
    make_df,
    playlist,
    rows,
    shuffled_rows,
)

TRACK_METADATA = {
    "t1": ("al1", "ar1"),
    "t2": ("al1", "ar1"),
    "t3": ("al1", "ar1"),
    "t4": ("al2", "ar1"),
    "t5": ("al3", "ar2"),
    "t6": ("al3", "ar2"),
    "t9": ("al3", "ar2"),
    "t7": ("al4", "ar3"),
}
CORPUS = [
    (1, "Running Songs", "t1 t2 t3"),
    (2, "run run RUN", "t1 t1 t4"),
    (3, "Chill", "t2 t5"),
    (4, "my chill songs!", "t1 t5 t6"),
    (5, "Party", "t7"),
    (6, "Running", ""),
]
QUERIES = [
    (101, "Runs", "t1 t2"),
    (102, "chill chill song", ""),
    (103, None, "t5 t5"),
    (104, "DJ", "t6 t9"),
    (105, None, ""),
]
SETTINGS = Settings(
    numerator=6,
    pool_size=5,
    list_length=4,
    divisors={"neighborhood": 1, "title": 4, "popularity": 4},
)
VOTES_SCHEMA = "pid bigint, track_uri string, weight double"


def table(spark, records):
    playlists = [
        playlist(pid, [entry(t, *TRACK_METADATA[t]) for t in tracks.split()], name)
        for pid, name, tracks in records
    ]
    return make_df(spark, "query_playlists", playlists)


def format_track_weights(df, order_by="track_uri"):
    """Map each query pid to its tracks, formatted as space-separated ``track=weight`` pairs."""
    tracks_by_pid = {}
    for row in sorted(df.collect(), key=lambda row: row[order_by]):
        tracks_by_pid.setdefault(row.pid, []).append(
            f"{row.track_uri}={float(row.weight):g}"
        )
    return {pid: " ".join(tracks) for pid, tracks in tracks_by_pid.items()}


@pytest.fixture(scope="module")
def recommender(spark):
    return Recommender(table(spark, CORPUS), SETTINGS)


@pytest.fixture(scope="module")
def queries(spark):
    return table(spark, QUERIES)


@pytest.mark.parametrize(
    ("signal", "expected"),
    [
        (
            "neighborhood",
            {
                101: "t1=15 t2=8 t3=5 t4=4 t5=5 t6=2",
                103: "t1=6 t2=6 t5=12 t6=6",
                104: "t1=6 t5=6 t6=6",
            },
        ),
        ("title", {101: "t1=7 t2=1 t3=1 t4=3", 102: "t1=2 t2=2 t3=1 t5=2 t6=1"}),
        (
            "popularity",
            {101: "t3=3 t4=3 t5=4", 103: "t1=4 t2=3 t3=2 t4=2"}
            | dict.fromkeys([102, 104, 105], "t1=4 t2=3 t3=1 t4=1 t5=3"),
        ),
        ("album", {101: "t1=5 t2=5 t3=5", 103: "t5=6 t6=6"}),
        ("artist", {101: "t1=5 t2=5 t3=5 t4=5", 103: "t5=6 t6=6"}),
    ],
)
def test_signal_scores(recommender, queries, signal, expected):
    assert format_track_weights(tally(recommender.votes(signal, queries))) == expected


def test_recommendations_exclude_seeds_and_break_ties_by_uri(recommender, queries):
    assert format_track_weights(recommender.recommend(queries), "pos") == {
        101: "t3=6 t5=6 t4=5.5 t6=2",
        102: "t1=1.5 t2=1.25 t5=1.25 t3=0.5",
        103: "t1=7 t2=6.75 t6=6 t3=0.5",
        104: "t1=7 t5=6.75 t2=0.75 t3=0.25",
        105: "t1=1 t2=0.75 t5=0.75 t3=0.25",
    }


def test_album_and_artist_signals_can_be_enabled(spark, queries):
    settings = replace(
        SETTINGS, divisors={**SETTINGS.divisors, "album": 1, "artist": 1}
    )
    actual = format_track_weights(
        Recommender(table(spark, CORPUS), settings).recommend(queries), "pos"
    )
    assert (actual[101], actual[103]) == (
        "t3=16 t4=10.5 t5=6 t6=2",
        "t6=18 t1=7 t2=6.75 t3=0.5",
    )


def test_recommendations_are_independent_of_query_batch_and_row_order(spark):
    shuffled_recommender = Recommender(
        table(spark, CORPUS[::-1]).repartition(5), SETTINGS
    )
    assert format_track_weights(
        shuffled_recommender.recommend(table(spark, QUERIES[:1])), "pos"
    ) == {101: "t3=6 t5=6 t4=5.5 t6=2"}


def test_external_tables_use_own_divisors_and_thirds_tie_exactly(
    spark, recommender, queries
):
    thirds = make_df(
        spark,
        VOTES_SCHEMA,
        [(105, "a", 1.0), (105, "z", 2.0), (105, None, 9.0), (999, "a", 9.0)],
    )
    sixths = make_df(
        spark,
        VOTES_SCHEMA,
        [(105, "a", 4.0), (105, "z", 1.0), (105, "z", 1.0), (105, "t2", -6.0)],
    )
    actual = format_track_weights(
        recommender.recommend(queries, extra=[(thirds, 3), (sixths, 6)]), "pos"
    )
    assert actual[105] == "a=1 t1=1 z=1 t5=0.75"
    assert 999 not in actual


def test_fixed_point_sums_stay_exact_beyond_64_bits(spark):
    corpus = make_df(
        spark, "playlists", [playlist(1, ["seed"] * 900 + ["a"] * 900 + ["b"] * 900)]
    )
    queries = make_df(spark, "query_playlists", [playlist(7, ["seed"] * 900)])
    one_millionth = make_df(spark, VOTES_SCHEMA, [(7, "b", 0.000001)])
    ranked = Recommender(corpus).recommend(queries, extra=[(one_millionth, 1)])
    assert rows(ranked, "pos", "track_uri", "weight") == [
        (1, "b", 900**3 * 1e6 + 1),
        (2, "a", 900**3 * 1e6 + 1),
    ]


def test_chunking_playlists_preserves_scores(recommender, queries):
    chunked_corpus = Corpus(recommender.playlists, piece_length=2)
    chunked_votes = neighborhood.neighborhood_votes(
        chunked_corpus, queries, recommender.factors
    )
    assert rows(chunked_corpus.long_playlists, "pid") == [(1,), (2,), (4,)]
    assert format_track_weights(tally(chunked_votes)) == format_track_weights(
        tally(recommender.votes("neighborhood", queries))
    )


def test_aggregating_hot_seeds_separately_preserves_scores(strained, odd_dir):
    playlists, queries = read_corpus_and_queries(strained, odd_dir)
    corpus = Corpus(playlists, piece_length=8)
    votes = neighborhood.neighborhood_votes(
        corpus, queries, rarity_factors(playlists), hit_pairs=50
    )
    assert "seed_uri" in final_plan(votes)
    assert_tables_equal(
        tally(votes), run_reference_query("neighborhood_scores", odd_dir)
    )


@pytest.mark.parametrize("max_hits", [2, 100])
def test_large_job_aggregates_votes_within_partitions(spark, max_hits):
    corpus = [
        playlist(pid, ["hit", "hit", f"s{pid % 3}", *(f"t{pid + i}" for i in range(5))])
        for pid in range(60)
    ]
    query_records = [
        playlist(pid, ["hit", "s0", "s0", f"t{pid % 2}"]) for pid in range(30)
    ]
    playlists = make_df(spark, "playlists", corpus)
    queries = make_df(spark, "query_playlists", query_records)
    inputs = Corpus(playlists), queries, rarity_factors(playlists, exact=True)
    external_votes = make_df(
        spark,
        "pid bigint, track_uri string, weight int",
        [(1, "t9", 4), (1, "t9", 1), (2, "new", 3)],
    )
    small_job_df, large_job_df = (
        aggregate_unseen_signals(
            {
                "neighborhood": neighborhood.neighborhood_votes(*inputs, *limits),
                "outside": external_votes,
            },
            queries,
        )
        for limits in [(), (50, max_hits)]
    )
    expected = rows(small_job_df)
    assert rows(large_job_df) == expected
    assert max(shuffled_rows(large_job_df)) < len(expected) / 4


def test_blend_accepts_high_precision_divisors_and_raises_instead_of_rounding(
    spark, queries
):
    settings = replace(
        SETTINGS, divisors={"neighborhood": 0.7310585786, "title": 3.1415926535}
    )
    recommender = Recommender(table(spark, CORPUS), settings)
    ranked = recommender.recommend(
        queries, extra=[(make_df(spark, VOTES_SCHEMA, [(101, "x", 9e12)]), 1)]
    )
    expected = [
        9e12,
        5 / 0.7310585786 + 1 / 3.1415926535,
        5 / 0.7310585786,
        4 / 0.7310585786 + 3 / 3.1415926535,
    ]
    assert [
        weight for _, weight in rows(ranked.filter("pid = 101"), "pos", "weight")
    ] == pytest.approx(expected)

    with pytest.raises(PySparkException, match="OUT_OF_RANGE"):
        recommender.recommend(
            queries, extra=[(make_df(spark, VOTES_SCHEMA, [(101, "x", 9e15)]), 1)]
        ).collect()
    with pytest.raises(ValueError, match="too many digits"):
        Blend({"a": math.pi, "b": math.e, "c": math.sqrt(2), "d": 1})


def test_unrelated_divisor_preserves_ties(spark, queries):
    tables = [[(105, "a", 1.0), (105, "z", 2.0)], [(105, "a", 1.0)], [(101, "x", 1.0)]]
    extra = [
        (make_df(spark, VOTES_SCHEMA, votes), divisor)
        for votes, divisor in zip(tables, (3, 3, 7))
    ]
    ranked = (
        Recommender(table(spark, CORPUS))
        .recommend(queries, extra)
        .filter("pid = 105 AND pos > 7")
    )
    assert rows(ranked, "pos", "track_uri", "weight") == [
        (8, "a", 2 / 3),
        (9, "z", 2 / 3),
    ]


def test_extreme_external_weights_rank_correctly(spark, queries):
    votes = [
        (105, "a", 2 * 10**16),
        (105, "b", 2 * 10**16 + 1),
        *[(105, "c", 2**63 - 1), (105, "d", -(2**63))] * 2,
    ]
    extra = [(make_df(spark, "pid bigint, track_uri string, weight bigint", votes), 1)]
    ranked = (
        Recommender(table(spark, CORPUS))
        .recommend(queries, extra)
        .filter("pid = 105 AND length(track_uri) = 1")
    )
    assert rows(ranked, "pos", "track_uri") == [(1, "c"), (2, "b"), (3, "a"), (11, "d")]


@pytest.mark.parametrize(
    "wrong",
    [
        {"numerator": 0},
        {"list_length": 2.5},
        {"divisors": {}},
        {"divisors": {"mood": 1}},
        {"divisors": {"title": 0}},
    ],
)
def test_invalid_settings_are_rejected(wrong):
    with pytest.raises(ValueError):
        Settings(**wrong)
