"""Array kernels for near-duplicate detection: shingling, sketching and exact Jaccard matching within a block."""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from segue.llm.arrays import GOLDEN_GAMMA, mix64, row_indices, row_sums, run_offsets
from segue.llm.spans import split_words

_EMPTY_SLOT = np.iinfo(np.uint64).max
_ROUND_SHIFT = np.uint64(48)


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct shingle hashes of each text and their row offsets.

    A text with fewer than ``width`` words counts as one shingle.
    """
    words = split_words(pc.ascii_lower(texts))
    hashes = words.hashes()
    rows = row_indices(words.offsets)
    shingles = hashes.copy()
    lengths = np.ones(len(hashes), np.int32)
    for shift in range(1, width):
        same_row = rows[shift:] == rows[:-shift]
        np.copyto(
            shingles[:-shift],
            shingles[:-shift] * GOLDEN_GAMMA + hashes[shift:],
            where=same_row,
        )
        lengths[:-shift] += same_row
    is_complete = lengths == np.minimum(np.diff(words.offsets), width)[rows]
    shingles = mix64(shingles[is_complete])
    rows = rows[is_complete]
    row_range = np.arange(len(texts) + 1)
    for start, end in pairwise(np.searchsorted(rows, row_range).tolist()):
        shingles[start:end].sort()
    unique_indices = run_offsets(rows, shingles)[:-1]
    return shingles[unique_indices], np.searchsorted(rows[unique_indices], row_range)


def fast_sketches(elements: np.ndarray, offsets: np.ndarray, size: int) -> np.ndarray:
    """Compute a sketch of ``size`` bins per set using fast similarity sketching (Dahlgaard, Knudsen and Thorup, 2017).

    In each of the first ``size`` rounds, every element is hashed to a bin and a value. The next ``size`` rounds assign
    all elements to each bin in turn, so no bin stays empty. A bin keeps the minimum value from its earliest round, and
    a set is finished once all its bins are filled. The probability that two sets match in a bin equals their Jaccard
    similarity, and the number of matches is as concentrated as with independent MinHash values.
    """
    sketches = np.full((len(offsets) - 1, size), _EMPTY_SLOT)
    rows, first_round = row_indices(offsets), 0
    while len(rows):
        # Later rounds never overwrite earlier ones, so rounds can be batched for small sets.
        rounds = np.arange(
            first_round, min(first_round * 3 // 2 + 1, 2 * size), dtype=np.uint64
        )[:, None]
        hashed = mix64(elements + (rounds + np.uint64(1)) * GOLDEN_GAMMA)
        bins = (hashed & np.uint64(2**32 - 1)) * np.uint64(size) >> np.uint64(32)
        np.copyto(bins, rounds % np.uint64(size), where=rounds >= size)
        values = rounds << _ROUND_SHIFT | hashed >> (np.uint64(64) - _ROUND_SHIFT)
        np.minimum.at(
            sketches.reshape(-1),
            (rows * size + bins.view(np.int64)).ravel(),
            values.ravel(),
        )
        has_empty_bins = (sketches.max(axis=1) == _EMPTY_SLOT)[rows]
        elements = elements[has_empty_bins]
        rows = rows[has_empty_bins]
        first_round = first_round + len(rounds)
    return sketches


def compute_band_keys(sketches: np.ndarray, bands: int) -> np.ndarray:
    """Return one hash per LSH band of each sketch, salted by position so that different bands do not share keys."""
    salted = mix64(
        sketches + np.arange(sketches.shape[1], dtype=np.uint64) * GOLDEN_GAMMA
    )
    return salted.reshape(len(sketches), bands, -1).sum(axis=2)


def find_connected_components(
    elements: np.ndarray, offsets: np.ndarray, threshold_percent: int
) -> np.ndarray:
    """Return the smallest set index in each set's connected component.

    Two sets share an edge if their Jaccard similarity is at least ``threshold_percent``. A graph search from each
    unvisited set computes intersections using bitmaps of the shared elements. It skips sets that are already visited
    or that have too many unique elements to meet the threshold.
    """
    sizes = np.diff(offsets)
    roots = np.arange(len(offsets) - 1)
    _, element_ids, element_counts = np.unique(
        elements, return_inverse=True, return_counts=True
    )
    is_shared = (element_counts > 1)[element_ids]
    bit_indices = (np.cumsum(element_counts > 1) - 1)[element_ids[is_shared]]
    bitmaps = np.zeros(
        (len(sizes), np.count_nonzero(element_counts > 1) // 64 + 1), np.uint64
    )
    flat_indices = row_indices(offsets)[is_shared] * bitmaps.shape[1] + (
        bit_indices >> 6
    )
    np.add.at(
        bitmaps.reshape(-1),
        flat_indices,
        np.uint64(1) << (bit_indices & 63).view(np.uint64),
    )

    unvisited = np.flatnonzero(
        100 * row_sums(is_shared, offsets) >= threshold_percent * np.maximum(sizes, 1)
    )
    while len(unvisited):
        root, unvisited = unvisited[0], unvisited[1:]
        frontier = [root]
        while frontier and len(unvisited):
            current = frontier.pop()
            nonzero_cols = np.flatnonzero(bitmaps[current])
            overlap = np.bitwise_count(
                bitmaps[np.ix_(unvisited, nonzero_cols)]
                & bitmaps[current, nonzero_cols]
            ).sum(1, np.int64)
            is_match = 100 * overlap >= threshold_percent * (
                sizes[current] + sizes[unvisited] - overlap
            )
            roots[unvisited[is_match]] = root
            frontier.extend(unvisited[is_match])
            unvisited = unvisited[~is_match]
    return roots
