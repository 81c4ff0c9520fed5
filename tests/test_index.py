"""Tests for the streaming corpus index: stored fields and per-batch shuffle volume."""

from segue import Recommender
from segue.plans.index import CorpusIndex
from segue.sources.versioned import VersionedTable
from tests.support import entry, make_df, playlist, rows, shuffled_rows


def test_index_prunes_unused_album_and_artist_fields(spark, tmp_path):
    corpus = make_df(
        spark,
        "playlists",
        [playlist(1, [entry("a", "album", "artist"), None, entry("a")], "chill")],
    )
    CorpusIndex(spark, str(tmp_path), Recommender(corpus))
    stored_df = VersionedTable(spark, f"{tmp_path}/playlists", ["pid"]).read()
    assert rows(stored_df) == [(1, "chill", [("a",), (None,), ("a",)])]


def test_rough_lookup_returns_latest_rows_without_shuffling_table(strained, tmp_path):
    table = VersionedTable(strained, str(tmp_path), ["pid"])
    table.replace(strained.range(5000).selectExpr("id AS pid", "'old' AS name"))
    keys = strained.range(3).selectExpr("int(id) AS pid")
    assert max(shuffled_rows(table.rough_lookup(keys)), default=0) < 1000
    table.upsert(
        make_df(strained, "pid bigint, name string", [(1, "new"), (7, "new")]), "rename"
    )
    assert rows(table.rough_lookup(keys)) == [(0, "old"), (1, "new"), (2, "old")]
