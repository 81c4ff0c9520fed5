"""Deduplication of repeated runs of lines using winnowing (Schleimer, Wilkerson and Aiken, 2003).

1. Sliding *windows* just long enough to count as a run are taken over the line hashes of each text. The minimum hash
   in each window is a *fingerprint*, so two texts that share a run are guaranteed to share a fingerprint.
2. Positions are joined on fingerprint; fingerprints that occur only once are dropped.
3. Each match is extended left and right to the bounds of the windows that selected it. Positions are compared by
   grouping on the extended hash, not pairwise, so cost stays linear even for a line in a third of all documents.
4. All but the first occurrence of an extended match are removed. Overlapping matches cover runs of any length.

Lines are compared by 64-bit hashes.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from segue.llm.arrays import (
    to_list_array,
    to_struct_array,
    matrix_to_list_array,
    row_indices,
    positions_in_row,
    run_offsets,
    gather_context,
)
from segue.llm.frames import (
    DOCUMENT_KEY,
    document_key,
    flat_map_texts,
    text_udf,
    unique_column_name,
    sanitize_text,
    join_by_document_key,
)
from segue.llm.spans import WHITESPACE, split_lines, split_words
from segue.operators.joins import skew_join
from segue.workspace import materialize

_FINGERPRINT_SCHEMA = (
    f"key {DOCUMENT_KEY}, line int, fingerprint bigint, context array<bigint>, "
    "reaches array<struct<before: int, after: int>>"
)


def remove_repeated_lines(
    docs: DataFrame, min_lines: int = 3, min_words: int = 50
) -> DataFrame:
    """Remove duplicate runs of lines from ``text`` and add ``removed_lines`` and ``n_removed_lines`` columns.

    A run is ``min_lines`` consecutive lines, or fewer if they contain at least ``min_words`` words. Comparison ignores
    leading and trailing whitespace. Blank lines are skipped in both matching and the zero-based ``removed_lines``
    numbering, and are dropped only when they lie between removed lines.

    The first occurrence by ``doc_id`` (nulls first), text hash and position is kept, so runs repeated within a text
    are also removed, and the first occurrence of a line never is. Rows with the same id and text count as one document
    and get the same result. Texts with no removed lines, including nulls, are returned unchanged.
    """
    joined = join_by_document_key(
        docs, _find_repeated_lines(docs, min_lines, min_words)
    )
    line_numbers = F.coalesce("removed_lines", F.array())
    removal_columns = {
        "removed_lines": line_numbers,
        "n_removed_lines": F.size(line_numbers).cast("long"),
    }
    return joined.withColumns(
        {"text": _text_without(F.col("removed_lines")), **removal_columns}
    )


def drop_repeated_lines(
    docs: DataFrame,
    min_lines: int = 3,
    min_words: int = 50,
    length_column: str | None = None,
) -> DataFrame:
    """Deduplicate like :func:`remove_repeated_lines`, but add no columns and drop rows that lose all their words.

    If given, ``length_column`` is updated with the new character count of each modified text.
    """
    removed_column = unique_column_name(docs, "removed_lines")
    joined = join_by_document_key(
        docs,
        _find_repeated_lines(docs, min_lines, min_words).toDF("key", removed_column),
    )
    line_numbers = F.col(removed_column)
    n_lines = F.regexp_count(sanitize_text(), F.lit(r"\S[^\n]*"))
    deduplicated = joined.filter(
        line_numbers.isNull() | (F.size(line_numbers) < n_lines)
    ).withColumn("text", _text_without(line_numbers))
    if length_column:
        deduplicated = deduplicated.withColumn(
            length_column,
            F.when(line_numbers.isNull(), F.col(length_column)).otherwise(
                F.length("text")
            ),
        )
    return deduplicated.drop(removed_column)


def _find_repeated_lines(docs: DataFrame, min_lines: int, min_words: int) -> DataFrame:
    """Return ``(key, removed_lines)`` for each document that repeats an earlier run."""
    if min(min_lines, min_words) < 1:
        raise ValueError("a run needs at least one line and one word")

    def winnow(texts: pa.Array, keys: pa.Array) -> pa.RecordBatch:
        return _winnow(texts, keys, min_lines, min_words)

    fingerprints = materialize(
        flat_map_texts(docs, document_key(), winnow, _FINGERPRINT_SCHEMA)
    )
    repeated_fingerprints = (
        fingerprints.groupBy("fingerprint")
        .count()
        .filter("count > 1")
        .select("fingerprint")
    )
    matches = skew_join(
        fingerprints, repeated_fingerprints, "fingerprint", "semi"
    ).selectExpr("*", "inline(reaches)")
    extended_matches = materialize(
        matches.selectExpr(
            f"xxhash64(slice(context, {min_lines} - before, before + 1 + after)) AS run",
            "struct(key, line - before AS first, line + after AS last) AS place",
        )
    )
    originals = extended_matches.groupBy("run").agg(
        F.min("place").alias("original"), F.count("*").alias("copies")
    )
    duplicates = (
        skew_join(extended_matches, originals.filter("copies > 1"), "run")
        .filter("place != original")
        .select("place.*")
    )
    return duplicates.groupBy("key").agg(
        F.expr(
            "sort_array(array_distinct(flatten(collect_set(sequence(first, last))))) AS removed_lines"
        )
    )


def _winnow(
    texts: pa.Array, keys: pa.Array, min_lines: int, min_words: int
) -> pa.RecordBatch:
    """Return one row per fingerprint, with the surrounding line hashes and the extent of each window that selected it."""
    lines, word_offsets = split_lines(split_words(texts))
    hashes = lines.hashes().view(np.int64)
    rows = row_indices(lines.offsets)
    windows = []
    for length in range(1, min_lines + 1):
        starts = np.flatnonzero(
            np.arange(len(hashes)) + length <= lines.offsets[rows + 1]
        )
        if length < min_lines:
            starts = starts[
                word_offsets[starts + length] - word_offsets[starts] >= min_words
            ]
        min_positions = hashes[starts[:, None] + np.arange(length)].argmin(axis=1)
        windows.append(
            np.column_stack(
                [starts + min_positions, min_positions, length - 1 - min_positions]
            )
        )
    windows = np.concatenate(windows).astype(np.int32)
    selected, before, after = windows[np.argsort(windows[:, 0], kind="stable")].T.copy()
    offsets = run_offsets(selected)
    selected = selected[offsets[:-1]]
    return pa.record_batch(
        {
            "key": keys.take(rows[selected]),
            "line": positions_in_row(lines.offsets)[selected].astype(np.int32),
            "fingerprint": hashes[selected],
            "context": matrix_to_list_array(
                gather_context(
                    hashes, lines.offsets, selected, np.arange(1 - min_lines, min_lines)
                )
            ),
            "reaches": to_list_array(
                to_struct_array(before=before, after=after), offsets
            ),
        }
    )


def _text_without(numbers: Column) -> Column:
    """Remove the lines listed in ``numbers`` from ``text``; where ``numbers`` is null, the text stays in the JVM."""

    def remove_lines(texts: pa.Array, line_numbers: pa.Array) -> pa.Array:
        return pa.array(
            map(_without_lines, texts.to_pylist(), line_numbers.to_pylist()),
            pa.string(),
        )

    cleaned_text = text_udf(remove_lines, "string")(
        F.when(numbers.isNull(), "").otherwise(sanitize_text()), numbers
    )
    return F.when(numbers.isNull(), F.col("text")).otherwise(cleaned_text)


def _without_lines(text: str, numbers: list[int] | None) -> str:
    to_remove = set(numbers or ())
    kept_lines = []
    next_line_number = 0
    for line in text.split("\n"):
        has_word = bool(line.strip(WHITESPACE))
        if next_line_number not in to_remove or not (
            has_word or next_line_number - 1 in to_remove
        ):
            kept_lines.append(line)
        next_line_number += has_word
    return "\n".join(kept_lines)
