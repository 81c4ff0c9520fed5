"""Quality filters based on text length, repetition and the fraction of text that is not boilerplate.

A conditional random field (CRF) labels each line as content or boilerplate. Training is weakly supervised and needs no
line-level labels: a line counts as boilerplate if its document is labeled low quality, or if it makes up a small
part of its document (a *minor* line) and also appears in unrelated documents.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from segue.llm.arrays import (
    to_struct_array,
    from_list_array,
    matrix_to_list_array,
    row_indices,
    positions_in_row,
    row_sums,
    run_offsets,
)
from segue.llm.bloom import BloomFilter
from segue.llm.frames import (
    document_key,
    flat_map_texts,
    hash_sample,
    text_udf,
    sanitize_text,
    with_struct_fields,
)
from segue.llm.line_crf import LineModel, fit_line_model
from segue.llm.spans import Spans, split_lines, split_words, hash_windows
from segue.llm.text_statistics import REPEAT_WINDOW, PassageStats, mark_duplicates
from segue.operators.joins import sized_join
from segue.workspace import materialize

_N_FEATURES = PassageStats.N_FEATURES + 5
_MINOR_LINE_SHARE = 0.25
_CHAIN_LINES = 256
_METRICS_SCHEMA = (
    "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, "
    "n_lines bigint, boilerplate_lines array<int>, content_share double"
)


def fit_boilerplate_model(
    docs: DataFrame,
    labels: DataFrame,
    sample_lines: int = 100_000,
    min_families: int = 5,
) -> LineModel:
    """Fit the line model on at most ``sample_lines`` lines from the documents in ``labels (doc_id, quality)``.

    Line frequencies are computed over all of ``docs``. A line is frequent if it appears as a minor line (under a
    quarter of the document's words) in at least ``min_families`` document families. A family is identified by a MinHash
    value, so near duplicates usually count once. Null labels are ignored, and the lowest label is used if a document
    has several. With no labels, the model classifies every line as content.
    """
    doc_labels = (
        labels.dropna(subset=["doc_id", "quality"])
        .groupBy("doc_id")
        .agg(F.min("quality").alias("quality"))
    )
    line_counts = docs.select(
        "doc_id", F.size(F.split(sanitize_text(), "\n")).alias("n_lines")
    )
    labeled_docs = materialize(sized_join(line_counts, doc_labels, "doc_id"))
    n_docs, n_lines = labeled_docs.agg(F.count("*"), F.sum("n_lines")).first()
    fraction = max(sample_lines / n_lines, 100 / n_docs) if n_docs else 1
    sampled_labels = materialize(
        hash_sample(labeled_docs, F.col("doc_id"), fraction)
        .select("doc_id", "quality")
        .distinct()
    )

    id_hash = F.xxhash64(F.col("doc_id").cast("long"))
    candidate_docs = docs.filter(
        BloomFilter(sampled_labels.select(id_hash.alias("id"))).might_contain(id_hash)
    )
    schema = "doc_id bigint, text_hash bigint, number bigint, line bigint, is_minor boolean, features array<double>"
    lines = sized_join(
        flat_map_texts(candidate_docs, document_key(), _extract_training_lines, schema),
        sampled_labels,
        "doc_id",
    )
    sort_cols = ["text_hash", "doc_id", "number"]
    lines = materialize(
        lines.dropDuplicates(sort_cols).orderBy(sort_cols).limit(sample_lines)
    )

    minor_lines = flat_map_texts(
        docs, F.col("doc_id"), _extract_minor_lines, "line bigint, family bigint"
    ).distinct()
    frequent_lines = (
        minor_lines.groupBy("line").count().filter(F.col("count") >= min_families)
    )
    is_boilerplate = F.expr("quality = 0 OR is_minor AND count IS NOT NULL").alias(
        "is_boilerplate"
    )
    sample = (
        sized_join(lines, frequent_lines, "line", "left")
        .select(*sort_cols, "features", is_boilerplate)
        .toArrow()
    )
    sample = sample.sort_by([(name, "ascending") for name in sort_cols])

    # CRF chains are processed in lockstep, so split long texts into chunks to keep the chains short.
    text_hash, doc_id, line_number = (sample[name].to_numpy() for name in sort_cols)
    chain_offsets = run_offsets(text_hash, doc_id, line_number // _CHAIN_LINES)
    features = from_list_array(sample["features"].combine_chunks())[0].reshape(
        -1, _N_FEATURES
    )
    return fit_line_model(features, sample["is_boilerplate"].to_numpy(), chain_offsets)


def apply_quality_rules(
    docs: DataFrame,
    model: LineModel,
    min_words: int = 10,
    max_repeat_percent: int = 20,
    min_content_share: float = 0.5,
) -> DataFrame:
    """Add quality metrics and filter flags to ``docs`` in a map-only pass over whole texts.

    * ``n_words``, ``word_chars``: number of words and of code points in those words.
    * ``n_symbols``: number of ``#*$%&|<>`` characters.
    * ``n_lines``, ``n_dup_lines``: number of non-blank lines and of those that duplicate an earlier line.
    * ``n_repeat_words``: number of words covered by a 5-gram that occurs more than once.
    * ``base_failed``: whether the text has too few words or too many repeated words.
    * ``boilerplate_lines``: zero-based indices of the boilerplate lines among the non-blank lines.
    * ``content_share``: fraction of word characters outside boilerplate lines.
    * ``kept``: whether the base rules pass and ``content_share`` is at least ``min_content_share``.

    Null or blank texts get zero for every metric and are not kept.
    """

    def compute_metrics(texts: pa.Array) -> pa.Array:
        words = split_words(texts)
        hashes = words.hashes()
        doc_stats, (lines, line_stats, features) = PassageStats(
            words, hashes, words.offsets
        ), _extract_line_features(words, hashes)
        is_boilerplate = model.decode(features, lines.offsets)
        boilerplate_indices = positions_in_row(lines.offsets)[is_boilerplate].astype(
            np.int32
        )
        boilerplate_offsets = np.searchsorted(
            np.flatnonzero(is_boilerplate), lines.offsets
        ).astype(np.int32)
        content_chars = row_sums(line_stats.word_chars * ~is_boilerplate, lines.offsets)
        return to_struct_array(
            n_words=doc_stats.n_words,
            word_chars=doc_stats.word_chars,
            n_symbols=doc_stats.n_symbols,
            n_dup_lines=row_sums(
                mark_duplicates(_expand_to_line_breaks(lines).hashes(), lines.offsets),
                lines.offsets,
            ),
            n_repeat_words=doc_stats.n_repeat_words,
            n_lines=np.diff(lines.offsets),
            boilerplate_lines=pa.ListArray.from_arrays(
                boilerplate_offsets, boilerplate_indices
            ),
            content_share=content_chars / np.maximum(doc_stats.word_chars, 1),
        )

    with_metrics = with_struct_fields(
        docs, text_udf(compute_metrics, _METRICS_SCHEMA)(sanitize_text())
    )
    failed = (F.col("n_words") < min_words) | (
        100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words")
    )
    has_enough_content = F.col("content_share") >= min_content_share
    return with_metrics.withColumns(
        {"base_failed": failed, "kept": ~failed & has_enough_content}
    )


def _extract_line_features(
    words: Spans, hashes: np.ndarray
) -> tuple[Spans, PassageStats, np.ndarray]:
    """Return the line spans, their statistics, and a matrix of passage features and in-document context features."""
    lines, word_offsets = split_lines(words)
    line_stats = PassageStats(words, hashes, word_offsets)
    line_number = positions_in_row(lines.offsets)
    share = _word_shares(words, lines, word_offsets)
    is_last = line_number + 1 == np.diff(lines.offsets)[row_indices(lines.offsets)]
    context_features = [
        line_number == 0,
        is_last,
        mark_duplicates(lines.hashes(), lines.offsets),
        share,
        share < _MINOR_LINE_SHARE,
    ]
    return (
        lines,
        line_stats,
        np.column_stack([line_stats.features(), *context_features]),
    )


def _extract_training_lines(texts: pa.Array, keys: pa.Array) -> pa.RecordBatch:
    words = split_words(texts)
    lines, _, features = _extract_line_features(words, words.hashes())
    doc_id, text_hash = keys.take(row_indices(lines.offsets)).flatten()
    key_cols = {
        "doc_id": doc_id,
        "text_hash": text_hash,
        "number": positions_in_row(lines.offsets),
    }
    line_cols = {
        "line": lines.hashes().view(np.int64),
        "is_minor": features[:, -1] > 0,
        "features": matrix_to_list_array(features),
    }
    return pa.record_batch(key_cols | line_cols)


def _extract_minor_lines(texts: pa.Array, _: pa.Array) -> pa.RecordBatch:
    """Return each minor line's hash and ``family``, the document's MinHash, which near duplicates tend to share."""
    words = split_words(texts)
    lines, word_offsets = split_lines(words)
    window_starts, window_hashes = hash_windows(
        words.hashes(), words.offsets, "1" * REPEAT_WINDOW
    )
    min_hashes = np.full(len(texts), np.iinfo(np.int64).max)
    np.minimum.at(
        min_hashes,
        row_indices(words.offsets)[window_starts],
        window_hashes.view(np.int64),
    )
    is_minor = _word_shares(words, lines, word_offsets) < _MINOR_LINE_SHARE
    line_hashes = lines.hashes().view(np.int64)
    return pa.record_batch(
        {
            "line": line_hashes[is_minor],
            "family": min_hashes[row_indices(lines.offsets)[is_minor]],
        }
    )


def _word_shares(words: Spans, lines: Spans, word_offsets: np.ndarray) -> np.ndarray:
    return np.diff(word_offsets) / np.diff(words.offsets)[row_indices(lines.offsets)]


def _expand_to_line_breaks(lines: Spans) -> Spans:
    breaks = np.concatenate([[-1], np.flatnonzero(lines.data == ord("\n"))])
    next_break = np.searchsorted(breaks, lines.starts)
    return Spans(
        lines.data, breaks[next_break - 1] + 1, breaks[next_break], lines.offsets
    )
