"""Tests that compressed batches reduce shuffle volume and give the same results as uncompressed rows."""

import random

import numpy as np
import pyarrow as pa
from segue.operators import extension
from tests.support import make_df, playlist, rows, shuffled_rows


def test_large_corpus_shuffles_candidates_in_compressed_batches(spark, monkeypatch):
    rng = random.Random(2)
    tracks = [f"t{n}" for n in range(60)]
    corpus = [
        playlist(pid, rng.choices(tracks, k=6)) for pid in [*range(300), 0, None, None]
    ]
    candidates = extension.TrackCandidates(make_df(spark, "playlists", corpus))
    baseline = rows(candidates.for_corpus(10))
    monkeypatch.setattr(extension, "PLAIN_OFFERS", 0)
    assert rows(candidates.for_corpus(10)) == baseline
    assert max(shuffled_rows(candidates.for_corpus(10))) < len(corpus) / 4
