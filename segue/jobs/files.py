"""Jobs that read directories of raw JSON files instead of Parquet tables."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from segue.concurrency import run_concurrently
from segue.functions import lists
from segue.jobs.common import union_with_role, resolve_output_dir
from segue.plans.staged import run_stages
from segue.settings import Settings
from segue.sources import deliveries
from segue.sources.submission import DEFAULT_HEADER, read_submission
from segue.streaming.corpus import SliceIngest


def ingest_folders(
    spark: SparkSession, corpus_dir: str, query_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest corpus and query files into tables, quarantine unreadable input, and summarize the loaded playlists."""
    base_dir = resolve_output_dir(spark, output_dir)

    def ingest_source(source_dir: str, table_name: str) -> DataFrame:
        ingested = deliveries.ingest(
            deliveries.read_files(spark, source_dir), f"{base_dir}/{table_name}"
        )
        return deliveries.filter_valid_playlists(ingested).select(
            "file_name", "idx", "pid", "name", "num_samples", *lists.summary()
        )

    actions = partial(ingest_source, corpus_dir, "delivered_corpus"), partial(
        ingest_source, query_dir, "delivered_queries"
    )
    return union_with_role(*run_concurrently(spark, *actions))


def submit_folders(
    spark: SparkSession,
    corpus_dir: str,
    query_dir: str,
    output_dir: str | None = None,
    header: str = DEFAULT_HEADER,
    settings: Settings | None = None,
) -> DataFrame:
    """Build a submission from corpus and query files, resuming any interrupted run, and return its lines."""
    base_dir = resolve_output_dir(spark, output_dir)
    run_stages(
        spark,
        corpus_dir,
        query_dir,
        f"{base_dir}/stages",
        f"{base_dir}/submission",
        header,
        settings,
    )
    return read_submission(spark, f"{base_dir}/submission")


def upsert_new_files(
    spark: SparkSession, corpus_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert newly arrived files into the corpus table and return a summary of each playlist in it."""
    stream = SliceIngest(
        spark, f"{resolve_output_dir(spark, output_dir)}/slice_ingest", corpus_dir
    )
    corpus = stream.catch_up(deliveries.stream_files(spark, corpus_dir))
    return corpus.select("pid", "file_name", "name", *lists.summary())
