"""Tests for reading a stored corpus that has pending revisions."""

from segue.operators.sieve import bloom_anti_join
from segue.plans.upkeep import StoredCorpus
from tests.odd_rows import START
from tests.support import make_df, playlist, rows, shuffled_rows


def test_unrevised_playlists_are_not_shuffled(strained, tmp_path):
    corpus = StoredCorpus(strained, str(tmp_path))
    corpus.start_from(
        make_df(
            strained, "playlists", [playlist(pid, "a b", "old") for pid in range(3000)]
        )
    )
    revisions = [
        playlist(pid, "c", "new", revision_id=pid, modified_at=START, deleted=pid == 0)
        for pid in (0, 1, -1)
    ]
    corpus.merge(make_df(strained, "playlist_revisions", revisions))
    expected = [(-1, "new"), (1, "new"), *((pid, "old") for pid in range(2, 3000))]
    assert rows(corpus.playlists(), "pid", "name") == expected
    assert max(shuffled_rows(corpus.playlists())) < 500


def test_bloom_anti_join_matches_anti_join_with_nulls_and_duplicates(strained):
    df = make_df(
        strained,
        "a bigint, b string",
        [(1, "x"), (1, "x"), (1, "y"), (None, "x"), (2, None), (3, "x")] * 2,
    )
    keys = make_df(
        strained, "a int, b string", [(1, "x"), (1, "x"), (None, "x"), (2, None)]
    )
    assert rows(bloom_anti_join(df, keys)) == rows(df.join(keys, ["a", "b"], "anti"))
