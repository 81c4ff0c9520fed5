"""Tests for jobs on a corpus small enough to verify every row by hand.

Track ``s`` appears in two playlists, so its rarity factor is 500,000. By occurrence count, ``a`` ranks first
(500 points), ``s`` ranks second, and ``b``, ``c`` and ``d`` tie for the next rank.
"""

import math

import pytest

from segue.jobs import evaluation, recommendations, titles
from tests.support import entry, playlist, rows, write_data_dir

S = entry("s", "X", "Q")
A = entry("a", None, "R")
B = entry("b", None, "R")
C, D = entry("c"), entry("d", "X", "T")
CORPUS = [
    playlist(1, [S, A, A], "Summer songs"),
    playlist(2, [S, B], "the summer"),
    playlist(3, [A, C], "xmas xmas"),
    playlist(4, [D], "Christmas"),
]


@pytest.fixture
def run(spark, tmp_path):
    def run_job(job, *queries, corpus=CORPUS, **tables):
        return rows(
            job(
                spark,
                write_data_dir(
                    tmp_path, playlists=corpus, query_playlists=queries, **tables
                ),
            )
        )

    return run_job


def test_fallback_uses_title_only_when_no_seed_is_known(run):
    queries = (
        playlist(7, "s", "xmas"),
        playlist(8, "unknown", "christmas"),
        playlist(9, "d", "xmas"),
    )
    actual = run(recommendations.recommend_with_fallback, *queries)
    assert [f"{pid} {track} {source}" for pid, _, track, source in actual] == [
        "7 a neighborhood",
        "7 b neighborhood",
        "7 c popularity",
        "7 d popularity",
        "8 d title",
        "8 a popularity",
        "8 s popularity",
        "8 b popularity",
        "8 c popularity",
        "9 a popularity",
        "9 s popularity",
        "9 b popularity",
        "9 c popularity",
    ]


def test_lexicon_replaces_once_and_drops_stop_words(run):
    lexicon = [("the", None), ("xmas", "Christmas"), ("yule", "xmas")]
    queries = playlist(7, None, "The XMAS christmas"), playlist(8, None, "yule")
    assert run(titles.title_scores_with_lexicon, *queries, title_lexicon=lexicon) == [
        (7, "a", 2),
        (7, "c", 2),
        (7, "d", 1),
    ]


def test_diversify_limits_each_artist_to_five_tracks_and_exempts_null_artists(run):
    tracks = [entry(f"r{i}", None, "R") for i in range(8)] + [
        entry(f"x{i}") for i in range(6)
    ]
    corpus = [playlist(1, tracks), playlist(2, [entry("r7", None, "P")])]
    actual = run(
        recommendations.diversify_recommendations, playlist(7, "r0"), corpus=corpus
    )
    assert actual == [
        (7, 1, "r7", "P", 1_000_001),
        *((7, 1 + i, f"r{i}", "R", 1_000_000.998) for i in range(1, 6)),
        *((7, 7 + i, f"x{i}", None, 1_000_000.998) for i in range(6)),
    ]


def test_explanations_report_top_contributing_seed_and_term(run):
    assert run(
        evaluation.explain_recommendations, playlist(7, "s c", "xmas summer")
    ) == [
        (7, 1, "a", "c", 1_000_000, "summer", 0.5),
        (7, 2, "b", "s", 500_000, "summer", 0.25),
        (7, 3, "d", None, None, None, None),
    ]


def test_tuning_selects_smallest_album_weight_that_ranks_holdout_first(run):
    """Seeds score ``a`` 2,000,000 and ``b`` 1,000,000. ``d`` scores 1,000,000 times the album weight; ``b`` wins the tie."""
    actual = run(
        evaluation.tune_blend_weights, playlist(7, [S, S]), holdout_tracks=[(7, "d")]
    )
    assert actual == [
        (
            album_weight,
            artist_weight,
            rank == 1,
            pytest.approx(1 / math.log2(rank + 1)),
            (album_weight, artist_weight) == (4, 0),
        )
        for album_weight, rank in {0: 4, 0.25: 3, 1: 3, 4: 1}.items()
        for artist_weight in (0, 0.25, 1, 4)
    ]


def test_scenario_metrics_are_averaged_over_queries(run):
    """Both seeded queries with holdout tracks return a, b, c, d. The third query ranks d first on its title match."""
    queries = (
        playlist(7, "s"),
        playlist(8, "s s", " "),
        playlist(9, None, "christmas"),
        playlist(10, "s"),
    )
    holdout = [(7, "b"), (7, "s"), (8, "unknown"), (9, "d"), (9, "d")]
    assert run(evaluation.evaluate_by_scenario, *queries, holdout_tracks=holdout) == [
        (False, 1, 2, 0, 1, pytest.approx(1 / math.log2(3) / 2), (0 + 51) / 2),
        (True, 0, 1, 1, 1, 1, 0),
    ]
