"""Stupid-backoff n-gram scoring (Brants et al., 2007) that joins the model table instead of loading it into memory.

1. Documents are hash-partitioned into *batches*. Each batch is exploded into n-grams and pre-aggregated, so it emits
   even the most frequent n-gram only once.
2. The count table of each order is partitioned into *shards* by n-gram hash. The n-grams that a batch sends to one
   shard are shuffled as a single packed row (a *block*), at four to five bytes each.
3. Each shard sums its counts and joins the totals to the requested n-grams.
4. The responses are shuffled back to their batch, which applies backoff per word and sums the scores per document.

Batches and shards grow in number, not in size. Beyond a few thousand of them, step 2 takes several *hops*: a *relay*
aggregates one hash range for a bounded number of senders and splits it into subranges, and responses follow the same
route in reverse. This keeps rows packed and prevents a hot n-gram from sending rows from every batch to one task.

No n-gram is pruned. Keys are hashes wide enough that fewer than one n-gram in a million collides with another, for
corpora of up to 10^13 words.
"""

import math
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from segue.llm.arrays import row_indices, positions_in_row, row_sums, run_offsets
from segue.llm.frames import ROW_BYTES, text_udf, sanitize_text
from segue.llm.spans import split_words, hash_windows
from segue.llm.storable import Storable
from segue.llm.varints import pack, pack_sorted, unpack, unpack_sorted

BATCH_BYTES = 8 << 20
MAX_FAN_OUT = 4096

# The sender of a block is a batch at the first hop, and a relay at later hops.
_BLOCK_SCHEMA = "n int, shard bigint, sender bigint, keys binary, counts binary"
_RESPONSE_SCHEMA = "n int, shard bigint, sender bigint, counts binary"
_SHUFFLE_KEYS = ("n", "shard", "relay")
_SCORE_SCHEMA = "doc_id bigint, n_words bigint, n_backoffs bigint, n_unknown bigint, log10_score double"


@dataclass(frozen=True)
class ShardLayout(Storable):
    """Partitioning metadata for count table lookups; each of the ``hops`` splits a hash range into ``fan`` subranges."""

    order: int
    n_words: int
    fan: int
    hops: int

    @property
    def n_shards(self) -> int:
        return self.fan**self.hops

    @property
    def key_bits(self) -> int:
        return min(max(self.n_words.bit_length() + 20, 48), 64)


@dataclass(frozen=True)
class NgramModel:
    """A count table ``(n, shard, keys, counts)`` and its layout."""

    table: DataFrame
    layout: ShardLayout

    def save(self, path: str) -> None:
        """Write the model to a new directory. The layout is written last, so a partial write cannot be loaded."""
        self.table.write.parquet(f"{path}/counts")
        self.layout.save(self.table.sparkSession, f"{path}/layout")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "NgramModel":
        return cls(
            spark.read.parquet(f"{path}/counts"),
            ShardLayout.load(spark, f"{path}/layout"),
        )


def count_ngrams(
    docs: DataFrame,
    order: int = 3,
    batch_bytes: int = BATCH_BYTES,
    max_fan: int = MAX_FAN_OUT,
) -> NgramModel:
    """Count all n-grams of up to ``order`` words across ``docs``, after ASCII lowercasing."""

    def aggregate_shard(blocks: pa.Table) -> pa.Table:
        keys, totals, _, _ = _sum_shard(blocks)
        offsets = np.array([0, len(keys)])
        packed = {"keys": pack_sorted(keys, offsets), "counts": pack(totals, offsets)}
        return pa.table({"n": blocks["n"][:1], "shard": blocks["shard"][:1], **packed})

    batches, layout = _batch_documents(docs, order, batch_bytes, max_fan)
    shards = _route_blocks(batches, layout)[-1].groupBy("n", "shard")
    return NgramModel(
        shards.applyInArrow(
            aggregate_shard, "n int, shard bigint, keys binary, counts binary"
        ),
        layout,
    )


def score_documents(
    docs: DataFrame,
    model: NgramModel | None = None,
    order: int = 3,
    backoff: float = 0.4,
    batch_bytes: int = BATCH_BYTES,
    max_fan: int = MAX_FAN_OUT,
) -> DataFrame:
    """Return ``(doc_id, n_words, n_backoffs, n_unknown, log10_score, perplexity)`` per row, ignoring other columns.

    A word's score is the count of the longest known n-gram ending in it, divided by the count of that n-gram's context
    and multiplied by ``backoff`` for each context word dropped. An unknown word backs off once more and has count 1.

    Without a ``model``, scoring is leave-one-out: each row uses the counts of all *other* rows up to ``order``, since
    its own n-grams would always match. Duplicate texts and rows therefore raise each other's scores. A text that is
    null or has no words gets score 0 and a null perplexity.

    Each task holds the n-grams of about ``batch_bytes`` of text from at most ``max_fan`` senders; neither setting
    affects the results. A model trained on less text than ``docs`` is replicated to bound the load on each shard replica.
    """
    batches, docs_layout = _batch_documents(docs, order, batch_bytes, max_fan)
    leave_one_out = model is None
    layout = docs_layout if leave_one_out else model.layout
    *relay_stages, shard_blocks = _route_blocks(batches, layout)
    if not leave_one_out:
        max_replica_id = F.lit((docs_layout.n_shards - 1) // layout.n_shards).cast(
            "long"
        )
        replicas = model.table.withColumn(
            "relay", F.explode(F.sequence(F.lit(0), max_replica_id))
        )
        shard_blocks = shard_blocks.drop("counts").unionByName(
            replicas, allowMissingColumns=True
        )

    responses = shard_blocks.groupBy(*_SHUFFLE_KEYS).applyInArrow(
        _join_shard, _RESPONSE_SCHEMA
    )
    for blocks in reversed(relay_stages):
        relay_key_exprs = ("n", f"shard div {layout.fan} AS shard", "sender AS relay")
        parts = responses.selectExpr(
            *relay_key_exprs, "shard AS part", "counts"
        ).groupBy(*_SHUFFLE_KEYS)
        responses = (
            blocks.groupBy(*_SHUFFLE_KEYS)
            .cogroup(parts)
            .applyInArrow(_distribute_responses, _RESPONSE_SCHEMA)
        )

    def compute_scores(batch: pa.Table, responses: pa.Table) -> pa.Table:
        return _score_batch(batch, responses, layout, backoff, leave_one_out)

    scores = batches.cogroup(responses.groupBy("sender")).applyInArrow(
        compute_scores, _SCORE_SCHEMA
    )
    return scores.withColumn(
        "perplexity", F.pow(10.0, -F.try_divide("log10_score", "n_words"))
    )


def _batch_documents(
    docs: DataFrame, order: int, batch_bytes: int, max_fan: int
) -> tuple[GroupedData, ShardLayout]:
    """Group documents by ``batch`` and choose a layout for their counts, with at least one shard per batch."""
    if order < 1 or max_fan < 2:
        raise ValueError("order must be positive, and max_fan at least 2")
    docs = docs.select(F.col("doc_id").cast("long"), sanitize_text().alias("text"))
    word_count = text_udf(
        lambda texts: pa.array(np.diff(split_words(texts).offsets)), "bigint"
    )
    n_bytes, n_words = docs.agg(
        F.sum(F.octet_length("text") + ROW_BYTES), F.sum(word_count("text"))
    ).first()
    n_batches = math.ceil((n_bytes or 1) / batch_bytes)
    hops = next(hops for hops in count(1) if max_fan**hops >= n_batches)
    fan_out = next(fan_out for fan_out in count(1) if fan_out**hops >= n_batches)
    batch_id = F.pmod(F.xxhash64("doc_id", "text"), F.lit(n_batches))
    return docs.withColumn("batch", batch_id).groupBy("batch"), ShardLayout(
        order, n_words or 0, fan_out, hops
    )


def _route_blocks(batches: GroupedData, layout: ShardLayout) -> list[DataFrame]:
    """Return each hop's blocks with their destination ``relay``; the last hop's blocks are keyed by final shard."""

    def count_batch_ngrams(batch: pa.Table) -> pa.Table:
        hashes, offsets = _hash_words(batch)
        block_tables = []
        for n in range(1, layout.order + 1):
            keys, counts = np.unique(
                _hash_ngrams(hashes, offsets, n, layout)[1], return_counts=True
            )
            block_tables.append(
                _split_into_blocks(
                    keys, counts, n, batch["batch"][0].as_py(), layout, 1
                )
            )
        return pa.concat_tables(block_tables)

    def relay_blocks(blocks: DataFrame, hop: int) -> DataFrame:
        def merge_blocks(group: pa.Table) -> pa.Table:
            keys, totals, _, _ = _sum_shard(group)
            return _split_into_blocks(
                keys,
                totals,
                group["n"][0].as_py(),
                group["relay"][0].as_py(),
                layout,
                hop,
            )

        return blocks.groupBy(*_SHUFFLE_KEYS).applyInArrow(merge_blocks, _BLOCK_SCHEMA)

    relay_id = F.expr(f"sender div {layout.fan}")
    stages = [
        batches.applyInArrow(count_batch_ngrams, _BLOCK_SCHEMA).withColumn(
            "relay", relay_id
        )
    ]
    for hop in range(2, layout.hops + 1):
        stages.append(relay_blocks(stages[-1], hop).withColumn("relay", relay_id))
    return stages


def _split_into_blocks(
    keys: np.ndarray,
    counts: np.ndarray,
    n: int,
    sender: int,
    layout: ShardLayout,
    hop: int,
) -> pa.Table:
    """Partition sorted, distinct n-gram keys and their counts into one block per hash range at ``hop``."""
    shards = (keys >> np.uint64(layout.key_bits - 32)) * np.uint64(
        layout.fan**hop
    ) >> np.uint64(32)
    offsets = run_offsets(shards)
    shards = shards[offsets[:-1]].view(np.int64)
    routing_columns = {
        "n": np.full(len(shards), n, np.int32),
        "shard": shards,
        "sender": np.full(len(shards), sender),
    }
    return pa.table(
        {
            **routing_columns,
            "keys": pack_sorted(keys, offsets),
            "counts": pack(counts, offsets),
        }
    )


def _sum_shard(
    blocks: pa.Table,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return a shard's distinct keys, their total counts, the inverse index of the input keys, and the block offsets."""
    keys, offsets = unpack_sorted(blocks["keys"].combine_chunks())
    distinct_keys, inverse = np.unique(keys, return_inverse=True)
    has_count = np.repeat(blocks["counts"].is_valid().to_numpy(), np.diff(offsets))
    totals = np.zeros(len(distinct_keys), np.uint64)
    np.add.at(
        totals,
        inverse[has_count],
        unpack(blocks["counts"].combine_chunks().drop_null())[0],
    )
    return distinct_keys, totals, inverse, offsets


def _join_shard(blocks: pa.Table) -> pa.Table:
    """Return the total counts for each sender's block in key order, so the keys need not be shuffled back."""
    _, totals, inverse, offsets = _sum_shard(blocks)
    responses = blocks.select(["n", "shard", "sender"]).append_column(
        "counts", pack(totals[inverse], offsets)
    )
    return responses.filter(responses["sender"].is_valid())


def _distribute_responses(blocks: pa.Table, parts: pa.Table) -> pa.Table:
    """Map the responses received by a relay back to the blocks it aggregated."""
    _, _, inverse, offsets = _sum_shard(blocks)
    totals, _ = unpack(parts.sort_by("part")["counts"].combine_chunks())
    return blocks.select(["n", "shard", "sender"]).append_column(
        "counts", pack(totals[inverse], offsets)
    )


def _score_batch(
    batch: pa.Table,
    responses: pa.Table,
    layout: ShardLayout,
    backoff: float,
    leave_one_out: bool,
) -> pa.Table:
    hashes, offsets = _hash_words(batch)
    rows = row_indices(offsets)
    lengths = np.diff(offsets)
    context_counts = np.maximum(layout.n_words - lengths * leave_one_out, 1).astype(
        float
    )[rows]
    ratios = 1 / context_counts
    matched_order = np.zeros(len(hashes), np.int8)
    responses = responses.sort_by("shard")
    for n in range(1, layout.order + 1):
        starts, keys = _hash_ngrams(hashes, offsets, n, layout)
        totals = unpack(
            responses["counts"].filter(pc.equal(responses["n"], n)).combine_chunks()
        )[0].view(np.int64)
        counts = np.zeros(len(hashes))
        counts[starts] = _lookup_counts(keys, rows[starts], totals, leave_one_out)
        known = np.flatnonzero((counts > 0) & (counts <= context_counts))
        ratios[known + n - 1], matched_order[known + n - 1] = (
            counts[known] / context_counts[known],
            n,
        )
        context_counts = counts

    n_backoffs = row_sums(
        np.minimum(positions_in_row(offsets) + 1, layout.order) - matched_order, offsets
    )
    score = row_sums(np.log10(ratios), offsets, float) + n_backoffs * math.log10(
        backoff
    )
    count_columns = {
        "n_words": lengths,
        "n_backoffs": n_backoffs,
        "n_unknown": row_sums(matched_order == 0, offsets),
    }
    return pa.table({"doc_id": batch["doc_id"], **count_columns, "log10_score": score})


def _lookup_counts(
    keys: np.ndarray, rows: np.ndarray, totals: np.ndarray, leave_one_out: bool
) -> np.ndarray:
    """Look up the count of each n-gram occurrence, given the ``totals`` of the distinct keys in ascending key order."""
    sort_indices = np.argsort(keys)
    ranks = row_indices(run_offsets(keys[sort_indices]))
    sorted_counts = totals[ranks]
    if leave_one_out:
        sort_indices = np.sort(ranks << 32 | sort_indices) & 0xFFFFFFFF
        in_doc_counts = np.diff(run_offsets(ranks, rows[sort_indices]))
        sorted_counts -= np.repeat(in_doc_counts, in_doc_counts)
    counts = np.empty(len(keys), np.int64)
    counts[sort_indices] = sorted_counts
    return counts


def _hash_words(batch: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    words = split_words(pc.ascii_lower(batch["text"].combine_chunks()))
    return words.hashes(), words.offsets


def _hash_ngrams(
    hashes: np.ndarray, offsets: np.ndarray, n: int, layout: ShardLayout
) -> tuple[np.ndarray, np.ndarray]:
    starts, keys = hash_windows(hashes, offsets, "1" * n)
    return starts, keys >> np.uint64(64 - layout.key_bits)
