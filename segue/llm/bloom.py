"""A blocked Bloom filter (Putze, Sanders and Singler, 2007), built with Spark and probed on executors.

All bits of a key lie in one 64-bit block, so a probe is one memory access and a build is a ``bit_or`` grouped by block.
The filter is capped at 64 MB. Exceeding its capacity raises the false positive rate but never causes false negatives.
"""

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_BLOCKS = 1 << 23

_BIT_SHIFTS = range(0, 36, 6)
_BLOCK_SHIFT = 36
_MIN_BLOCKS = 1 << 17


class BloomFilter:
    """Bloom filter over a single-column DataFrame. Keys must be uniform 64-bit hashes such as ``xxhash64``."""

    def __init__(self, hashes: DataFrame, max_blocks: int = MAX_BLOCKS):
        n_blocks = min(max(hashes.count(), _MIN_BLOCKS), max_blocks)
        key = F.col(hashes.columns[0])
        bit_masks = (
            F.call_function("shiftleft", F.lit(1).cast("long"), _bit_index(key, shift))
            for shift in _BIT_SHIFTS
        )
        by_block = hashes.groupBy(
            (F.shiftrightunsigned(key, _BLOCK_SHIFT) % n_blocks)
            .cast("int")
            .alias("block")
        )
        nonempty_blocks = by_block.agg(
            F.bit_or(reduce(lambda acc, mask: acc.bitwiseOR(mask), bit_masks)).alias(
                "bits"
            )
        ).toArrow()
        blocks = np.zeros(n_blocks, np.int64)
        blocks[nonempty_blocks["block"].to_numpy()] = nonempty_blocks["bits"].to_numpy()
        self._blocks = hashes.sparkSession.sparkContext.broadcast(
            blocks.view(np.uint64)
        )

    def probe(self, hashes: np.ndarray) -> np.ndarray:
        """Return the indices of the hashes that may be in the filter. Runs inside a Spark task."""
        blocks = self._blocks.value
        hashes = hashes.view(np.uint64)
        block_bits = blocks.take(
            (hashes >> np.uint64(_BLOCK_SHIFT)).astype(np.uint32)
            % np.uint32(len(blocks))
        )
        candidates = np.flatnonzero(block_bits != 0)
        for shift in _BIT_SHIFTS:
            bit_indices = (hashes[candidates] >> np.uint64(shift)) & np.uint64(63)
            candidates = candidates[
                (block_bits[candidates] >> bit_indices) & np.uint64(1) == 1
            ]
        return candidates

    def might_contain(self, hash_col: Column) -> Column:
        @F.arrow_udf("boolean")
        def bloom_probe(hashes: pa.Array) -> pa.Array:
            is_candidate = np.zeros(len(hashes), bool)
            is_candidate[self.probe(hashes.to_numpy())] = True
            return pa.array(is_candidate)

        return bloom_probe(hash_col)


def _bit_index(key: Column, shift: int) -> Column:
    return F.shiftrightunsigned(key, shift).bitwiseAND(63).cast("int")
