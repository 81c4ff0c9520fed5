"""Resumable, staged pipeline from JSON input folders to the exported submission."""

import hashlib
from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from segue.concurrency import run_concurrently
from segue.operators.joins import union_all
from segue.operators.scores import Blend, partition_by_track, to_exact_votes, tally
from segue.plans.recommender import Recommender, compute_corpus_factors, rank_signals
from segue.settings import LIST_LENGTH, Settings
from segue.sources import deliveries, folders
from segue.sources.submission import DEFAULT_HEADER, write_submission
from segue.sources.tables import store_table


class StageStore:
    """Stores stages as named Parquet tables in one folder. Completed stages are reused; others are rebuilt."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self.folder = folder

    def get(self, name: str, build_fn: Callable[[], DataFrame]) -> DataFrame:
        path = f"{self.folder}/{name}"
        if folders.is_write_complete(self._spark, path):
            return self._spark.read.parquet(path)
        return store_table(build_fn(), path)


def run_stages(
    spark: SparkSession,
    corpus_folder: str,
    query_folder: str,
    work_folder: str,
    output_path: str,
    header: str = DEFAULT_HEADER,
    settings: Settings | None = None,
) -> str:
    """Ingest both folders, store the rarity factors and per-signal scores, and export the blended recommendations.

    Unreadable files and playlists without a pid remain in the ``corpus_delivered`` and
    ``queries_delivered`` stages; use :func:`segue.sources.deliveries.set_aside` to list them.

    Returns the staging folder, a subfolder of ``work_folder`` named with a fingerprint of the input files
    and settings, so a run only resumes from stages with matching inputs. The divisors are excluded from
    the fingerprint, so changing their values reruns only the export.
    """
    settings = settings or Settings()
    sources = {"corpus": corpus_folder, "queries": query_folder}
    listings = {
        source: deliveries.FileListing(spark, folder)
        for source, folder in sources.items()
    }
    stages = StageStore(
        spark, f"{work_folder}/{_fingerprint(sources, listings, settings)}"
    )

    def load_source(source: str) -> DataFrame:
        def build_raw() -> DataFrame:
            return deliveries.explode_playlists(listings[source].bodies())

        def build_deduplicated() -> DataFrame:
            return deliveries.deduplicate_playlists(
                deliveries.filter_valid_playlists(
                    stages.get(f"{source}_delivered", build_raw)
                )
            )

        return stages.get(source, build_deduplicated)

    playlists, queries = run_concurrently(
        spark, *(partial(load_source, source) for source in sources)
    )
    factors = stages.get("factors", lambda: compute_corpus_factors(playlists, settings))
    recommender = Recommender(playlists, settings, factors=factors)
    export_scores(
        load_or_build_scores(stages, recommender, queries),
        queries,
        output_path,
        header,
        settings.list_length,
    )
    return stages.folder


def load_or_build_scores(
    stages: StageStore, recommender: Recommender, queries: DataFrame
) -> list[tuple[DataFrame, float]]:
    """Return the stored score table and divisor for each enabled signal, building only the missing tables.

    The scores are already aggregated, so they skip map-side aggregation and are partitioned directly for blending.
    """

    def get_scores_and_count(signal: str) -> tuple[DataFrame, int]:
        table = stages.get(
            f"{signal}_scores", lambda: tally(recommender.votes(signal, queries))
        )
        return table, table.count()

    divisors = recommender.settings.divisors
    tables, row_counts = zip(
        *run_concurrently(
            queries.sparkSession,
            *(partial(get_scores_and_count, signal) for signal in divisors),
        )
    )
    return [
        (partition_by_track(table, sum(row_counts)), divisor)
        for table, divisor in zip(tables, divisors.values())
    ]


def export_scores(
    tables: Sequence[tuple[DataFrame | str, float]],
    queries: DataFrame,
    output_path: str,
    header: str = DEFAULT_HEADER,
    list_length: int = LIST_LENGTH,
) -> None:
    """Blend score tables, given as ``(DataFrame or Parquet path, divisor)`` pairs, and export the recommendations.

    No corpus is required and the tables are not modified. ``queries`` is only used to exclude each pid's seed tracks.
    """
    reader = queries.sparkSession.read
    score_dfs = [
        reader.parquet(table) if isinstance(table, str) else table
        for table, _ in tables
    ]
    signals = {
        f"table_{index}": to_exact_votes(df) for index, df in enumerate(score_dfs)
    }
    blend = Blend({name: divisor for name, (_, divisor) in zip(signals, tables)})
    write_submission(
        rank_signals(signals, blend, queries, list_length), output_path, header
    )


def _fingerprint(
    sources: Mapping[str, str],
    listings: Mapping[str, deliveries.FileListing],
    settings: Settings,
) -> str:
    digests = union_all(
        listing.files.selectExpr(f"xxhash64('{source}', *) AS d")
        for source, listing in listings.items()
    )
    file_summary = digests.selectExpr("count(*)", "bit_xor(d)").first()
    stage_settings = (
        settings.numerator,
        settings.pool_size,
        settings.list_length,
        settings.clean_titles,
    )
    return hashlib.sha256(
        repr((*sources.values(), *file_summary, *stage_settings)).encode()
    ).hexdigest()[:16]
