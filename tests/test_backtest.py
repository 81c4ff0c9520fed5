"""Tests for the shuffle overhead that the backtest adds to playlist extension."""

from segue.operators.extension import backtest_last_track
from tests.support import make_df, playlist, rows, shuffled_rows


def test_corpus_membership_check_shuffles_only_held_out_tracks(spark):
    corpus = [playlist(pid, [f"t{pid}-{n}" for n in range(200)]) for pid in range(20)]
    corpus += [
        playlist(20, "a b c"),
        playlist(21, "a b d"),
        playlist(22, "a b"),
        playlist(23, "e t0-0"),
    ]
    backtest_df = backtest_last_track(make_df(spark, "playlists", corpus))
    unseen_rows = [(pid, f"t{pid}-199", False, None) for pid in range(20)]
    unseen_rows += [(20, "c", False, None), (21, "d", False, None)]
    assert rows(backtest_df) == [
        *unseen_rows,
        (22, "b", True, 1),
        (23, "t0-0", True, None),
    ]
    assert max(shuffled_rows(backtest_df)) < 1000
