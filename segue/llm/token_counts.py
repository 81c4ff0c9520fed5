"""Exact SentencePiece token counts using a two-tier map-side lookup.

Merges never cross into a word's leading space, so a text's token count is the sum of the token counts of its
*pre-tokens* (a run of spaces and the following word). Counts are looked up in a broadcast table of the most frequent
pre-tokens, then in a per-worker cache, before falling back to the encoder. Data is never shuffled by pre-token: to
find the frequent ones, each task emits one fixed-size summary. Pre-tokens are compared by their 64-bit hashes.
"""

import re
from collections.abc import Iterable, Iterator
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from segue.llm.arrays import to_binary_array, to_list_array, from_binary_array, row_sums
from segue.llm.frames import (
    limit_arrow_batch_size,
    text_slices,
    text_udf,
    sanitize_text,
)
from segue.llm.spans import Spans
from segue.operators.partitioning import task_count

_SPACE_MARKER = "▁"
_CACHE_SLOTS = 1 << 22
_MERGE_FAN_IN = 32
_SUMMARY_SCHEMA = "summary array<struct<hash: bigint, piece: binary, count: bigint>>"


def find_frequent_pre_tokens(docs: DataFrame, size: int = 1 << 16) -> list[bytes]:
    """Return the approximate top ``size`` pre-tokens across all texts, in ascending order of frequency."""

    def summarize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        texts = (
            batch["text"][text_slice]
            for batch in batches
            for text_slice in text_slices(batch["text"], 1 << 21)
        )
        return _merge_counts(map(_count_pre_tokens, texts), size)

    def merge_summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _merge_counts(
            (summary.values for batch in batches for summary in batch["summary"]), size
        )

    limit_arrow_batch_size()
    summaries = docs.select(sanitize_text().alias("text")).mapInArrow(
        summarize_partition, _SUMMARY_SCHEMA
    )
    n_partitions = task_count(docs.sparkSession)
    while n_partitions:
        n_partitions //= _MERGE_FAN_IN
        summaries = summaries.repartition(n_partitions + 1).mapInArrow(
            merge_summaries, _SUMMARY_SCHEMA
        )
    return (
        summaries.toArrow()["summary"]
        .combine_chunks()
        .flatten()
        .field("piece")
        .to_pylist()
    )


def count_tokens(
    docs: DataFrame,
    model_path: str,
    frequent: list[bytes] | None = None,
    limit: int = 4096,
) -> DataFrame:
    """Add ``n_bytes``, ``n_tokens`` (excluding special tokens) and ``over_limit``; null text counts as empty.

    Executors do not need access to ``model_path``. ``frequent`` only affects performance; passing an earlier
    result of :func:`find_frequent_pre_tokens` saves a scan of the texts.
    """
    model = Path(model_path).read_bytes()
    _validate_tokenizer(SentencePieceProcessor(model_proto=model))
    counter = _TokenCounter(
        docs.sparkSession,
        model,
        find_frequent_pre_tokens(docs) if frequent is None else frequent,
    )
    n_bytes = F.octet_length(sanitize_text()).cast("long")
    with_counts = docs.withColumns(
        {
            "n_bytes": n_bytes,
            "n_tokens": text_udf(counter.count, "bigint")(sanitize_text()),
        }
    )
    return with_counts.withColumn("over_limit", F.col("n_tokens") > limit)


class _TokenCounter:
    """Token counter backed by a broadcast lookup table and a per-worker cache.

    Both tiers are direct-mapped tables. Each slot stores a hash with its low byte replaced by the token count.
    """

    def __init__(self, spark: SparkSession, model: bytes, frequent: list[bytes]):
        data, byte_offsets = from_binary_array(pa.array(frequent, pa.binary()))
        table = np.zeros(1 << max(len(frequent).bit_length() + 1, 8), np.uint64)
        lengths = _encoded_lengths(SentencePieceProcessor(model_proto=model), frequent)
        _store(
            table,
            Spans(
                data, byte_offsets[:-1], byte_offsets[1:], np.array([0, len(frequent)])
            ).hashes(),
            lengths,
        )
        # Each worker deserializes a broadcast only once, so a cache stored in the dict persists across tasks.
        self._shared = spark.sparkContext.broadcast((model, table, {}))

    @cached_property
    def _encoder(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self._shared.value[0])

    def count(self, texts: pa.Array) -> pa.Array:
        _, table, worker_state = self._shared.value
        if not worker_state:
            worker_state["cache"] = np.zeros(_CACHE_SLOTS, np.uint64)
        pre_tokens = _pre_tokenize(texts)
        hashes = pre_tokens.hashes()
        lengths = _lookup_cached_lengths(table, hashes)
        misses = np.flatnonzero(lengths == 0)
        lengths[misses] = _lookup_cached_lengths(worker_state["cache"], hashes[misses])
        misses = misses[lengths[misses] == 0]
        new_hashes, first_indices, inverse = np.unique(
            hashes[misses], return_index=True, return_inverse=True
        )
        new_lengths = _encoded_lengths(
            self._encoder, pre_tokens.pieces(misses[first_indices])
        )
        _store(worker_state["cache"], new_hashes, new_lengths)
        lengths[misses] = new_lengths[inverse]
        return pa.array(row_sums(lengths, pre_tokens.offsets))


def _pre_tokenize(texts: pa.Array) -> Spans:
    """Split before each space, unless it follows another space or a byte that could end the model's space marker."""
    texts = texts.cast(pa.binary())
    prefixed = pc.if_else(
        pc.equal(texts, b""), texts, pc.binary_join_element_wise(b"", texts, b" ")
    )
    data, byte_offsets = from_binary_array(prefixed)
    is_boundary = np.append(data == ord(" "), True)
    is_boundary[1:-1] &= (data[:-1] != ord(" ")) & (
        data[:-1] != _SPACE_MARKER.encode()[-1]
    )
    is_boundary[byte_offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return Spans(
        data, boundaries[:-1], boundaries[1:], np.searchsorted(boundaries, byte_offsets)
    )


def _encoded_lengths(
    encoder: SentencePieceProcessor, pre_tokens: list[bytes]
) -> np.ndarray:
    """Return the token count of each pre-token.

    The leading space is stripped because the encoder adds it back. It does not do so for empty input, so a lone
    space is explicitly counted as one token.
    """
    encoded = (
        encoder.encode([piece[1:].decode() for piece in pre_tokens], num_threads=1)
        if pre_tokens
        else []
    )
    return np.maximum(np.fromiter(map(len, encoded), np.int64, len(pre_tokens)), 1)


def _lookup_cached_lengths(table: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    slots = table[hashes.view(np.int64) & len(table) - 1]
    return np.where(slots ^ hashes < 256, slots.view(np.int64) & 255, 0)


def _store(table: np.ndarray, hashes: np.ndarray, lengths: np.ndarray) -> None:
    hashes = hashes.view(np.int64)[lengths < 256]
    lengths = lengths[lengths < 256]
    table.view(np.int64)[hashes & len(table) - 1] = hashes & ~255 | lengths


def _count_pre_tokens(texts: pa.Array) -> pa.StructArray:
    pre_tokens = _pre_tokenize(texts)
    hashes, first_indices, counts = np.unique(
        pre_tokens.hashes().view(np.int64), return_index=True, return_counts=True
    )
    pieces = to_binary_array(
        pre_tokens.data, np.append(pre_tokens.starts, len(pre_tokens.data))
    ).take(first_indices)
    summary = pa.StructArray.from_arrays(
        [hashes, pieces, counts], ["hash", "piece", "count"]
    )
    return summary.filter(pc.less(pc.binary_length(pieces), 256))


def _merge_counts(
    partial_counts: Iterable[pa.StructArray], size: int
) -> Iterator[pa.RecordBatch]:
    """Merge partial counts incrementally, keeping the top ``size`` at each step, and yield the result as one row."""
    summary = None
    for partial in partial_counts:
        combined = partial if summary is None else pa.concat_arrays([summary, partial])
        hashes, first_indices, inverse = np.unique(
            combined.field("hash").to_numpy(), return_index=True, return_inverse=True
        )
        counts = np.bincount(inverse, combined.field("count").to_numpy()).astype(
            np.int64
        )
        top_indices = np.argsort(counts)[-size:]
        columns = [
            hashes[top_indices],
            combined.field("piece").take(first_indices[top_indices]),
            counts[top_indices],
        ]
        summary = pa.StructArray.from_arrays(columns, fields=list(partial.type))
    if summary is not None:
        yield pa.record_batch(
            {"summary": to_list_array(summary, np.array([0, len(summary)]))}
        )


def _validate_tokenizer(encoder: SentencePieceProcessor) -> None:
    pieces = (encoder.id_to_piece(i) for i in range(encoder.get_piece_size()))
    crosses_words = any(
        re.search(f"[^{_SPACE_MARKER}]{_SPACE_MARKER}", piece) for piece in pieces
    )
    sample_text = " a  b\n ﬁ "
    if crosses_words or encoder.normalize(sample_text) != f" {sample_text}".replace(
        " ", _SPACE_MARKER
    ):
        raise ValueError(
            "the model must prefix a space, leave texts as they are, and have no piece that spans words"
        )
