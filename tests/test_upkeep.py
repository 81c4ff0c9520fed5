import pyarrow.compute as pc
import pytest

from segue.jobs import upkeep
from segue.plans.upkeep import StoredCorpus, StoredFactors, StoredLists
from segue.sources.tables import read_table
from tests.support import assert_tables_equal, run_reference_query, make_df, rows


@pytest.fixture(scope="module")
def revised(odd_dir):
    return run_reference_query("winning_versions", odd_dir).filter(~pc.field("deleted"))


def test_replaying_revision_log_leaves_corpus_and_factors_unchanged(
    spark, odd_dir, tmp_path, revised
):
    assert upkeep.refresh_rarity_factors(spark, odd_dir, str(tmp_path)).count() > 0
    assert upkeep.refresh_rarity_factors(spark, odd_dir, str(tmp_path)).count() == 0

    corpus = StoredCorpus(spark, f"{tmp_path}/corpus")
    factors = StoredFactors(spark, f"{tmp_path}/factors", corpus)
    assert corpus.table.keys_changed_since(1).count() == 0
    assert_tables_equal(
        factors.table.read(),
        run_reference_query("track_rarity_factors", odd_dir, playlists=revised),
    )


def test_factor_refresh_handles_multiple_out_of_order_merges(
    spark, odd_dir, tmp_path, revised
):
    corpus = StoredCorpus(spark, f"{tmp_path}/corpus")
    corpus.start_from(read_table(spark, odd_dir, "playlists"))
    factors = StoredFactors(spark, f"{tmp_path}/factors", corpus)
    factors.start()
    revisions = read_table(spark, odd_dir, "playlist_revisions")
    corpus.merge(revisions.filter("revision_id >= 20"))
    corpus.merge(revisions.filter("revision_id < 20"))

    assert_tables_equal(
        factors.refresh(), run_reference_query("refresh_rarity_factors", odd_dir)
    )
    tracks_by_pid = {
        row["pid"]: row["tracks"] for row in corpus.playlists().toArrow().to_pylist()
    }
    assert tracks_by_pid == {row["pid"]: row["tracks"] for row in revised.to_pylist()}


def test_refresh_returns_diff_between_old_and_new_recommendations(
    spark, odd_dir, tmp_path, revised
):
    def get_positions(recommendations):
        return {
            (row["pid"], row["track_uri"]): row["pos"]
            for row in recommendations.to_pylist()
        }

    new_recommendations = run_reference_query(
        "recommend_tracks", odd_dir, playlists=revised
    )
    old = get_positions(run_reference_query("recommend_tracks", odd_dir))
    new = get_positions(new_recommendations)
    expected = {
        (
            *key,
            old.get(key),
            new.get(key),
            "added" if key not in old else "moved" if key in new else "removed",
        )
        for key in old | new
        if old.get(key) != new.get(key)
    }
    changes = rows(upkeep.refresh_recommendations(spark, odd_dir, str(tmp_path)))
    assert (set(changes), len(changes)) == (expected, len(expected))
    assert_tables_equal(
        StoredLists(spark, f"{tmp_path}/recommendations").table.read(),
        new_recommendations,
    )


def test_refresh_retry_returns_changes_after_post_commit_failure(
    spark, tmp_path, monkeypatch
):
    def make_recommendations(*tracks):
        return make_df(
            spark,
            "pid bigint, pos int, track_uri string",
            [(1, *row) for row in enumerate(tracks, start=1)],
        )

    def commit_then_fail(*args):
        original_replace(*args)
        raise InterruptedError

    stored_lists = StoredLists(spark, str(tmp_path))
    stored_lists.start(lambda: make_recommendations("a", "b"))
    assert (
        rows(stored_lists.renew(make_recommendations("a", "b"), corpus_version=0)) == []
    )
    original_replace = stored_lists.table.replace
    monkeypatch.setattr(stored_lists.table, "replace", commit_then_fail)
    with pytest.raises(InterruptedError):
        stored_lists.renew(make_recommendations("b", "c"), corpus_version=1)
    assert rows(
        StoredLists(spark, str(tmp_path)).renew(
            make_recommendations("b", "c"), corpus_version=1
        )
    ) == [
        (1, "a", 1, None, "removed"),
        (1, "b", 2, 1, "moved"),
        (1, "c", None, 2, "added"),
    ]
