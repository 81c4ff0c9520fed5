"""Detect benchmark contamination in training documents, allowing for word substitutions.

A *spaced seed* (Ma, Tromp and Li, 2002) hashes the words at a mask's 1 positions and ignores those at its 0 positions.
The masks are lossless: for any placement of the allowed substitutions in a window, at least one mask avoids them all.
Document seeds are prefiltered with a Bloom filter and joined to the benchmark seeds, then each hit is verified by
comparing the surrounding words. Only hits are shuffled, and the benchmark may be of any size.

A *hot* seed, such as a common question prefix, occurs in many items with different contexts. Joining its hits to all
of them would be quadratic, so both sides rehash the surrounding windows with one mask per placement of the
substitutions. These *variant* hashes match only for a leak, and each joins to at most one benchmark row.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from segue.llm.arrays import (
    GOLDEN_GAMMA,
    from_list_array,
    matrix_to_list_array,
    mix64,
    row_indices,
    gather_context,
)
from segue.llm.bloom import BloomFilter
from segue.llm.frames import (
    DOCUMENT_KEY,
    document_key,
    flat_map_texts,
    unique_column_name,
    join_by_document_key,
)
from segue.llm.spans import split_normalized_words, hash_windows
from segue.operators.joins import sized_join, skew_join
from segue.workspace import materialize, get_measured_size

_VARIANTS_PER_CALL = 1 << 20


@dataclass(frozen=True)
class OverlapConfig:
    """Defines a leak as ``words`` consecutive words of a benchmark item with at most ``substitutions`` replaced.

    Case and punctuation are ignored. Items shorter than ``words`` must match exactly and in full, and items shorter
    than the shortest of the ``masks`` are too short to detect and never match. A seed is hot if it occurs in more
    than ``stock_contexts`` distinct benchmark contexts; this threshold does not affect results.
    """

    words: int = 13
    substitutions: int = 2
    masks: tuple[str, ...] = ("1111111", "111010111", "111010000111")
    stock_contexts: int = 16

    def __post_init__(self) -> None:
        placements = [
            {shift + i for i, bit in enumerate(mask) if bit == "1"}
            for mask in self.masks
            for shift in range(self.words - len(mask) + 1)
        ]
        for substituted in combinations(range(self.words), self.substitutions):
            if not any(placement.isdisjoint(substituted) for placement in placements):
                raise ValueError(
                    f"the masks would miss an overlap with substitutions at {substituted}"
                )

    @property
    def reach(self) -> np.ndarray:
        """Word offsets, relative to a seed's first word, spanning all windows that can contain the seed."""
        return np.arange(min(map(len, self.masks)) - self.words, self.words)

    def variant_masks(self) -> tuple[np.ndarray, np.ndarray]:
        """Return a binary mask matrix with one column per match pattern, and each pattern's length in words."""
        short_patterns = [
            (length, ()) for length in range(min(map(len, self.masks)), self.words)
        ]
        patterns = short_patterns + [
            (self.words, substituted)
            for substituted in combinations(range(self.words), self.substitutions)
        ]
        masks = [
            [i < length and i not in substituted for length, substituted in patterns]
            for i in range(self.words)
        ]
        return np.array(masks, np.uint64), np.array([length for length, _ in patterns])


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, overlap: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Annotate ``docs`` with their overlap with the ``(item_id, text)`` items in ``benchmark``.

    Adds ``contaminated``, ``n_leaked_words``, ``leaked_spans`` (zero-based word ranges) and ``first_item`` (the
    smallest leaked item id). Null texts on either side never match, duplicate items count once, and an empty
    benchmark flags no documents.
    """
    leaks = (
        _find_verified_leaks(docs, benchmark, overlap)
        .groupBy("key")
        .agg(
            F.expr(
                "sort_array(array_distinct(flatten(collect_set(sequence(start, end - 1))))) AS words"
            ),
            F.min("item_id").alias("first_item"),
        )
    )
    first_words_expr = "filter(words, (word, i) -> NOT get(words, i - 1) <=> word - 1)"
    last_words_expr = "filter(words, (word, i) -> NOT get(words, i + 1) <=> word + 1)"
    spans_expr = f"zip_with({first_words_expr}, {last_words_expr}, (first, last) -> struct(first AS start, last + 1 AS end)) AS leaked_spans"
    annotated_docs = join_by_document_key(
        docs,
        leaks.selectExpr(
            "key", "bigint(size(words)) AS n_leaked_words", spans_expr, "first_item"
        ),
    )
    return annotated_docs.withColumns(
        {
            "contaminated": F.col("n_leaked_words").isNotNull(),
            "n_leaked_words": F.coalesce("n_leaked_words", F.lit(0)),
            "leaked_spans": F.coalesce("leaked_spans", F.array()),
        }
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, overlap: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Drop the documents that :func:`find_leaks` would flag and return the rest unchanged."""
    join_key = unique_column_name(docs, "key")
    contaminated_keys = (
        _find_verified_leaks(docs, benchmark, overlap)
        .select(F.col("key").alias(join_key))
        .distinct()
    )
    return sized_join(
        docs.withColumn(join_key, document_key()), contaminated_keys, join_key, "anti"
    ).drop(join_key)


def _find_verified_leaks(
    docs: DataFrame, benchmark: DataFrame, overlap: OverlapConfig
) -> DataFrame:
    """Return ``(key, item_id, start, end)`` for each verified hit."""
    # Deduplicate passages shared by several items, such as instructions, keeping the smallest item id.
    item_seeds = _extract_seeds(
        benchmark, F.col("item_id").cast("long"), "bigint", overlap
    ).groupBy("seed", "context")
    item_seeds = materialize(
        item_seeds.agg(F.min("key")).toDF("seed", "item_context", "item_id")
    )
    context_counts = item_seeds.groupBy("seed").count()
    hot_seeds = materialize(
        context_counts.filter(F.col("count") > overlap.stock_contexts).select("seed")
    )
    hits = _extract_seeds(
        docs,
        document_key(),
        DOCUMENT_KEY,
        overlap,
        BloomFilter(item_seeds.select("seed")),
    )
    if not get_measured_size(hot_seeds).rows:
        return _find_leaks_by_comparison(hits, item_seeds, overlap)
    hits = materialize(hits)
    rare_seed_leaks = _find_leaks_by_comparison(
        hits, skew_join(item_seeds, hot_seeds, "seed", "anti"), overlap
    )
    hot_hits, hot_item_seeds = (
        skew_join(df, hot_seeds, "seed", "semi") for df in (hits, item_seeds)
    )
    return rare_seed_leaks.unionByName(
        _find_leaks_by_variants(hot_hits, hot_item_seeds, overlap)
    )


def _find_leaks_by_comparison(
    hits: DataFrame, item_seeds: DataFrame, overlap: OverlapConfig
) -> DataFrame:
    pairs = skew_join(hits, item_seeds, "seed", costly=True).drop("seed")
    schema = f"key {DOCUMENT_KEY}, item_id bigint, start int, end int"
    return pairs.mapInArrow(
        lambda batches: (_verify(batch, overlap) for batch in batches), schema
    )


def _find_leaks_by_variants(
    hits: DataFrame, item_seeds: DataFrame, overlap: OverlapConfig
) -> DataFrame:
    item_contexts = item_seeds.selectExpr(
        "item_id AS key", "0 AS position", "item_context AS context"
    )
    item_variants = materialize(
        _generate_variants(item_contexts, "bigint", overlap)
        .groupBy("variant")
        .agg(F.min("key").alias("item_id"))
    )
    doc_variants = _generate_variants(
        hits, DOCUMENT_KEY, overlap, BloomFilter(item_variants.select("variant"))
    )
    return skew_join(doc_variants, item_variants, "variant", costly=True).drop(
        "variant"
    )


def _extract_seeds(
    texts: DataFrame,
    key: Column,
    key_type: str,
    overlap: OverlapConfig,
    bloom_filter: BloomFilter | None = None,
) -> DataFrame:
    """Extract each seed with its position and surrounding word hashes, zero-padded outside the text."""

    def extract_batch_seeds(batch: pa.Array, keys: pa.Array) -> pa.RecordBatch:
        words = split_normalized_words(batch)
        hashes = words.hashes()
        starts, seeds = map(
            np.concatenate,
            zip(*(hash_windows(hashes, words.offsets, mask) for mask in overlap.masks)),
        )
        if bloom_filter is not None:
            candidates = bloom_filter.probe(seeds)
            starts = starts[candidates]
            seeds = seeds[candidates]
        rows = row_indices(words.offsets)[starts]
        context = matrix_to_list_array(
            gather_context(hashes.view(np.int64), words.offsets, starts, overlap.reach)
        )
        location = {
            "key": keys.take(rows),
            "position": (starts - words.offsets[rows]).astype(np.int32),
        }
        return pa.record_batch(
            {**location, "seed": seeds.view(np.int64), "context": context}
        )

    return flat_map_texts(
        texts,
        key,
        extract_batch_seeds,
        f"key {key_type}, position int, seed bigint, context array<bigint>",
    )


def _generate_variants(
    seeds: DataFrame,
    key_type: str,
    overlap: OverlapConfig,
    bloom_filter: BloomFilter | None = None,
) -> DataFrame:
    """Return ``(key, variant, start, end)`` for the windows around each seed; pass ``bloom_filter`` for documents only.

    Benchmark items match by full windows or in their entirety, but a document can contain a short item anywhere.
    """
    masks, lengths = overlap.variant_masks()
    position_salts = np.arange(overlap.words, dtype=np.uint64) * GOLDEN_GAMMA
    slice_size = max(_VARIANTS_PER_CALL // masks.size, 1)

    def hash_variants(batch: pa.RecordBatch) -> pa.RecordBatch:
        context = (
            from_list_array(batch["context"])[0]
            .reshape(-1, len(overlap.reach))
            .view(np.uint64)
        )
        windows = sliding_window_view(context, overlap.words, axis=1)
        variants = mix64(
            mix64(windows + position_salts) @ masks + lengths.view(np.uint64)
        )
        is_valid = lengths <= np.logical_and.accumulate(windows != 0, axis=2).sum(
            axis=2, keepdims=True
        )
        if bloom_filter is None:
            is_valid &= (
                lengths
                == np.minimum(np.count_nonzero(context, axis=1), overlap.words)[
                    :, None, None
                ]
            )
            selected = np.flatnonzero(is_valid)
        else:
            selected = np.flatnonzero(is_valid)[bloom_filter.probe(variants[is_valid])]
        row_idx, window_idx, pattern_idx = np.unravel_index(selected, is_valid.shape)
        start = batch["position"].to_numpy()[row_idx] + overlap.reach[window_idx]
        span = {
            "start": start.astype(np.int32),
            "end": (start + lengths[pattern_idx]).astype(np.int32),
        }
        return pa.record_batch(
            {
                "key": batch["key"].take(row_idx),
                "variant": variants.take(selected).view(np.int64),
                **span,
            }
        )

    def process_in_slices(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (
            hash_variants(batch.slice(offset, slice_size))
            for batch in batches
            for offset in range(0, len(batch), slice_size)
        )

    return seeds.mapInArrow(
        process_in_slices, f"key {key_type}, variant bigint, start int, end int"
    )


def _verify(pairs: pa.RecordBatch, overlap: OverlapConfig) -> pa.RecordBatch:
    """Return the hits whose context satisfies ``overlap``, with the word range covered by the matching windows."""
    doc_context, item_context = (
        from_list_array(pairs[column])[0].reshape(-1, len(overlap.reach))
        for column in ("context", "item_context")
    )
    in_item = item_context != 0
    word_costs = np.where(
        in_item & (doc_context != 0),
        doc_context != item_context,
        overlap.substitutions + 1,
    )
    window_costs = sliding_window_view(word_costs, overlap.words, axis=1).sum(axis=2)
    covered = np.zeros_like(in_item)
    for shift, is_match in enumerate((window_costs <= overlap.substitutions).T):
        covered[is_match, shift : shift + overlap.words] = True
    is_short_item_match = (in_item.sum(axis=1) < overlap.words) & (
        (doc_context == item_context) | ~in_item
    ).all(axis=1)
    covered[is_short_item_match] = in_item[is_short_item_match]

    start = pairs["position"].to_numpy() + overlap.reach[covered.argmax(axis=1)]
    span = {
        "start": start.astype(np.int32),
        "end": (start + covered.sum(axis=1)).astype(np.int32),
    }
    return pa.record_batch(
        {"key": pairs["key"], "item_id": pairs["item_id"], **span}
    ).filter(covered.any(axis=1))
