"""Jobs that run the text operators on a directory of Parquet tables.

The input tables are ``documents (doc_id, text, ...)``, ``labels (doc_id, quality)``, ``benchmark (item_id, text)`` and
``pages (page_id, url)``. Vocabulary files are read from ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``.
"""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from segue.llm.byte_bpe import ByteBpe
from segue.llm.decontamination import find_leaks
from segue.llm.language_model import score_documents
from segue.llm.line_dedup import remove_repeated_lines
from segue.llm.near_duplicates import SimilarityConfig, find_duplicate_groups
from segue.llm.quality_classifier import (
    QualityModel,
    classify_quality,
    fit_quality_model,
)
from segue.llm.quality_rules import apply_quality_rules, fit_boilerplate_model
from segue.llm.secret_scan import BASE_RULES, find_secrets
from segue.llm.token_counts import count_tokens
from segue.llm.url_filter import classify_urls
from segue.sources.tables import read_table

# Equivalent DuckDB SQL queries, each in a file named after its job.
SQL_FOLDER = Path(__file__).with_name("sql")

# Maps a host and path prefix to the verdict for matching pages.
URL_RULES = {
    "org/": "allow",
    "example.org/es/": "block",
    "example.org/en/1": "block",
    "com/fr/": "allow",
    "com/de/": "block",
}


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents transitively at 80% four-word shingle similarity and keep the first of each cluster."""
    return find_duplicate_groups(
        read_table(spark, data_dir, "documents"), SimilarityConfig(shingle_words=4)
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a leave-one-out stupid-backoff trigram model."""
    return score_documents(read_table(spark, data_dir, "documents"))


def score_document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the quality of each document, holding out 20% of the labels from training."""
    docs = read_table(spark, data_dir, "documents")
    scored = classify_quality(
        docs, train_quality_model(docs, read_table(spark, data_dir, "labels"))
    )
    return scored.select(
        "doc_id", _is_held_out().alias("held_out"), "score", "predicted"
    )


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count bytes and SentencePiece tokens per document, and flag documents with more than 4,096 tokens."""
    model_path = resolve_vocabulary_path("piece_bpe_32k.model", tokenizer_dir)
    counts = count_tokens(read_table(spark, data_dir, "documents"), model_path)
    return counts.select("doc_id", "n_bytes", "n_tokens", "over_limit")


def evaluate_url_rules(
    spark: SparkSession, data_dir: str, blocklist: DataFrame | None = None
) -> DataFrame:
    """Allow or block each page using the URL rules and a blocklist, which defaults to the ``blocked_urls (url)`` table."""
    blocklist = (
        read_table(spark, data_dir, "blocked_urls") if blocklist is None else blocklist
    )
    classified = classify_urls(
        read_table(spark, data_dir, "pages").select("page_id", "url"),
        URL_RULES,
        blocklist,
    )
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "canonical_url", "listed"
    )


def find_benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain 13 consecutive words of a benchmark item, allowing up to two substitutions."""
    leaks = find_leaks(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return leaks.select(
        "doc_id", "contaminated", "n_leaked_words", "first_item", "leaked_spans"
    )


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document with byte-level BPE, returning digests of the token ids and decoded bytes."""
    codec = ByteBpe(
        spark, resolve_vocabulary_path("byte_bpe_50k.tiktoken", tokenizer_dir)
    )
    return codec.encode(
        read_table(spark, data_dir, "documents"), ["packed_ids", "decoded_bytes"]
    ).selectExpr(
        "doc_id",
        "length(packed_ids) div 4 AS n_tokens",
        "sha2(packed_ids, 256) AS ids_sha256",
        "sha2(decoded_bytes, 256) AS decoded_sha256",
    )


def find_secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find credentials in each document, with counts and a digest of the base rule matches."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    base_kinds = [rule.kind for rule in BASE_RULES]
    return find_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def deduplicate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove runs of three lines or fifty words that already occurred earlier in the corpus."""
    deduplicated = remove_repeated_lines(read_table(spark, data_dir, "documents"))
    return deduplicated.select("doc_id", "text", "n_removed_lines", "removed_lines")


def evaluate_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mark documents as kept if they are long enough, are not repetitive, and consist mostly of content lines."""
    docs = read_table(spark, data_dir, "documents")
    evaluated = apply_quality_rules(
        docs, fit_boilerplate_model(docs, read_table(spark, data_dir, "labels"))
    )
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return evaluated.select(
        "doc_id", *count_columns, "base_failed", "kept", "content_share"
    )


def train_quality_model(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Train the quality model with documents labelled good as positive examples, excluding held-out labels."""
    return fit_quality_model(
        docs, labels.filter((F.col("quality") == 1) & ~_is_held_out())
    )


def resolve_vocabulary_path(name: str, tokenizer_dir: str | None = None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def _is_held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
