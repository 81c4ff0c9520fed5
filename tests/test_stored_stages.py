"""Tests that jobs reuse the stored outputs of upstream jobs without modifying them."""

from pathlib import Path

import pytest

from segue import cli
from segue.jobs import recommendations, signals, titles
from tests.support import (
    assert_tables_equal,
    run_reference_query,
    entry,
    make_df,
    playlist,
    rows,
    write_data_dir,
)


def get_part_file_mtimes(directory: Path) -> dict[Path, int]:
    return {file: file.stat().st_mtime_ns for file in directory.rglob("part-*")}


@pytest.fixture(scope="module")
def store(spark, odd_dir, tmp_path_factory):
    """Write the rarity factors, then every score table, to one directory."""
    store_dir = tmp_path_factory.mktemp("store")
    factors = signals.track_rarity_factors(spark, odd_dir, str(store_dir))
    mtimes_before = get_part_file_mtimes(store_dir)
    for job in (
        signals.neighborhood_scores,
        signals.album_scores,
        signals.artist_scores,
    ):
        job(spark, odd_dir, str(store_dir))
    titles.title_scores(spark, odd_dir, str(store_dir))
    signals.popularity_scores(spark, odd_dir, str(store_dir))
    return store_dir, factors, mtimes_before


def test_scoring_jobs_do_not_rewrite_factor_table(store, odd_dir):
    store_dir, factors, mtimes_before = store
    assert get_part_file_mtimes(store_dir / "rarity_factors") == mtimes_before != {}
    assert_tables_equal(factors, run_reference_query("track_rarity_factors", odd_dir))


def test_export_requires_only_stored_scores(spark, store, odd_dir, no_corpus_dir):
    lines = recommendations.submission_from_stored_scores(
        spark, no_corpus_dir, str(store[0])
    )
    assert_tables_equal(
        lines, run_reference_query("submission_from_stored_scores", odd_dir)
    )


def test_scoring_accepts_external_and_stale_factors(spark, tmp_path):
    factors = make_df(
        spark,
        "track_uri string, n_playlists bigint, factor double",
        [("a", 4, 2.5), ("gone", 1, 10.0)],
    )
    factors.write.parquet(f"{tmp_path}/factors")
    data_dir = write_data_dir(
        tmp_path / "data",
        playlists=[
            playlist(1, [entry("a", "X"), entry("b", "X")]),
            playlist(2, "new c"),
        ],
        query_playlists=[
            playlist(9, [entry("a", "X"), entry("gone", "X"), entry("new", "X")])
        ],
    )
    assert rows(
        signals.score_with_stored_factors(
            spark, data_dir, factors_path=f"{tmp_path}/factors"
        )
    ) == [
        ("album", 9, "a", 12.5),
        ("album", 9, "b", 12.5),
        ("neighborhood", 9, "a", 2.5),
        ("neighborhood", 9, "b", 2.5),
    ]


def test_stored_feeds_are_reblended_without_being_rewritten(spark, tmp_path):
    scores = [
        (1, "a", "radio", 1),
        (1, "a", "editorial", 1),
        (1, "z", "radio", 2),
        (1, "m", "acoustic", 7),
        (1, "held", "radio", 9),
        (-3, "x", "radio", -1),
        (5, "x", "other", 1),
        (5, "x", "radio", None),
    ]
    data_dir = write_data_dir(
        tmp_path / "data", extra_scores=scores, query_playlists=[playlist(1, "held")]
    )
    assert rows(
        recommendations.reblend_score_tables(spark, data_dir, str(tmp_path), "head")
    ) == [
        ("retuned", 1, "head"),
        ("retuned", 2, "-3, x"),
        ("retuned", 3, "1, m, a, z"),
        ("standard", 1, "head"),
        ("standard", 2, "-3, x"),
        ("standard", 3, "1, z, a, m"),
    ]

    mtimes_before = get_part_file_mtimes(tmp_path / "feeds")
    table_args = [
        "--table",
        f"{tmp_path}/feeds/radio",
        "2",
        "--table",
        f"{tmp_path}/feeds/editorial",
        "0.5",
    ]
    path_args = [
        "--queries",
        f"{data_dir}/query_playlists.parquet",
        "--output",
        f"{tmp_path}/text",
    ]
    cli.main(["blend", *table_args, *path_args, "--header", "again"])
    assert (
        "".join(
            part.read_text() for part in sorted(get_part_file_mtimes(tmp_path / "text"))
        )
        == "again\n-3, x\n1, a, z\n"
    )
    assert get_part_file_mtimes(tmp_path / "feeds") == mtimes_before
