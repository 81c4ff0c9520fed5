"""Turn raw documents into token ids: quality filtering, line dedup, near-dedup, decontamination and tokenization.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory. Every stage except the last
preserves its input columns. Null text is treated as empty, and an empty corpus produces an empty result. Rows with the
same id and text are treated identically until near-dedup keeps one of them. See ``segue.llm`` for operator details.
"""

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from segue.llm.byte_bpe import ByteBpe
from segue.llm.decontamination import drop_contaminated
from segue.llm.frames import sanitize_text
from segue.llm.jobs import train_quality_model, resolve_vocabulary_path
from segue.llm.line_dedup import drop_repeated_lines
from segue.llm.near_duplicates import drop_near_duplicates
from segue.llm.quality_classifier import drop_low_quality
from segue.sources.folders import finished_children
from segue.sources.tables import read_table, store_table
from segue.workspace import new_scratch_path


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on ``docs`` and ``labels`` and drop rejected rows; a no-op without positive labels."""
    return drop_low_quality(
        docs, train_quality_model(docs, read_table(spark, sf_dir, "labels"))
    )


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove previously seen line sequences, drop documents emptied as a result, and update ``n_chars`` if present."""
    return drop_repeated_lines(
        docs, length_column="n_chars" if "n_chars" in docs.columns else None
    )


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the lowest id in each near-duplicate cluster. Documents without words are not clustered."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a passage from the ``benchmark`` table."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents with byte-level BPE.

    Returns ``(doc_id, ids, n_tokens, round_trips)``, where ``round_trips`` is true if the ids decode back to the text.
    """
    tokenizer = ByteBpe(spark, resolve_vocabulary_path("byte_bpe_50k.tiktoken"))
    round_trips = (F.col("decoded_bytes") == sanitize_text().cast("binary")).alias(
        "round_trips"
    )
    encoded = tokenizer.encode(docs, ["ids", "decoded_bytes"])
    return encoded.select(
        "doc_id", "ids", F.size("ids").cast("long").alias("n_tokens"), round_trips
    )


STAGES = [
    ("quality_classifier", filter_quality),
    ("line_dedup", deduplicate_lines),
    ("near_dedup", deduplicate_documents),
    ("decontamination", decontaminate),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, checkpointing each stage's output to ``output_dir``.

    ``output_dir`` defaults to a new scratch path in the shared workspace. Reusing it with the same input tables resumes
    an interrupted run after its last completed stage. Each attempt writes to its own timestamped directory, so nothing
    is overwritten, and a checkpoint is reused only if it is newer than its input.
    """
    docs = read_table(spark, sf_dir, "documents")
    base_dir = output_dir or new_scratch_path(spark, "corpus")
    attempt_id = ""
    for name, stage in STAGES:
        checkpoints = [
            child
            for child in finished_children(spark, f"{base_dir}/{name}")
            if child > attempt_id
        ]
        attempt_id = checkpoints[-1] if checkpoints else str(time.time_ns())
        path = f"{base_dir}/{name}/{attempt_id}"
        docs = (
            spark.read.parquet(path)
            if checkpoints
            else store_table(stage(spark, docs, sf_dir), path)
        )
    return docs
