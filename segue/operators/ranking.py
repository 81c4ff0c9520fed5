"""Top-k selection and row numbering that avoid processing an entire group in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from segue.functions.weights import weight_desc_sort_keys
from segue.operators.joins import sized_join, skew_join
from segue.operators.partitioning import task_count
from segue.workspace import materialize

LIST_SEPARATOR = ", "


def top_k(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    k: int,
    place: str = "pos",
) -> DataFrame:
    """Return the first ``k`` rows per group, sorted by ``order_by`` and numbered from 1 in the column named by ``place``.

    Each group is split first, and only the top ``k`` rows of each split are shuffled to a single task.
    Up to its window group limit threshold, Spark applies this limit automatically on the map side. A larger
    ``k`` uses a salted first pass.
    """

    def limit_per_group(
        input_df: DataFrame, *partition_cols: Column | str
    ) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy(*order_by)
        )
        return input_df.withColumn(place, row_number).filter(F.col(place) <= k)

    spark = df.sparkSession
    if k > int(spark.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")):
        df = limit_per_group(
            df, *keys, F.pmod(F.xxhash64(*df.columns), task_count(spark))
        )
    return limit_per_group(df, *keys)


def top_tracks(
    scores: DataFrame, k: int, by: str = "weight", keys: Sequence[str] = ("pid",)
) -> DataFrame:
    """Return each query's ``k`` highest-scoring tracks with their position ``pos``, breaking ties by ascending URI."""
    return top_k(scores, keys, [*weight_desc_sort_keys(scores, by), "track_uri"], k)


def max_row_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the greatest ``order_by`` values in each group, treating null as the smallest value."""
    return top_k(
        df, keys, [F.desc(column) for column in order_by], 1, place="_first"
    ).drop("_first")


def top_with_ties(scores: DataFrame, k: int) -> DataFrame:
    """Return each query's scores with ``rank <= k``; equal weights share a rank and leave gaps.

    Any number of tracks can tie, so ranks are computed on the distinct weights, of which at most
    ``k`` per query are needed, and then joined back.
    """
    scores = materialize(scores)
    weight_counts = top_k(
        scores.groupBy("pid", "weight").count(), ["pid"], [F.desc("weight")], k
    )
    preceding_window = (
        Window.partitionBy("pid")
        .orderBy(F.desc("weight"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    ranks = (
        weight_counts.withColumn(
            "rank", F.coalesce(F.sum("count").over(preceding_window), F.lit(0)) + 1
        )
        .filter(F.col("rank") <= k)
        .select("pid", "weight", F.col("rank").cast("int"))
    )
    return skew_join(scores, ranks, ["pid", "weight"]).select(*scores.columns, "rank")


def collect_track_lists(ranked: DataFrame, *aggregates: Column) -> DataFrame:
    """Collect the output of :func:`top_tracks` into one row ``(pid, n_tracks, track_list, *aggregates)`` per query."""
    sorted_uris = F.sort_array(F.collect_list(F.struct("pos", "track_uri")))[
        "track_uri"
    ]
    return ranked.groupBy("pid").agg(
        F.count("*").cast("int").alias("n_tracks"),
        F.array_join(sorted_uris, LIST_SEPARATOR).alias("track_list"),
        *aggregates
    )


def number_rows(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Assign consecutive zero-based row numbers, sorted by ``order_by``."""
    range_partitioned = df.orderBy(*order_by).withColumn(
        "_range", F.spark_partition_id()
    )
    return number_runs(range_partitioned, ["_range"], output_col).drop("_range")


def number_runs(df: DataFrame, run_keys: Sequence[str], output_col: str) -> DataFrame:
    """Number rows from 0, assuming rows with equal ``run_keys`` form one contiguous sorted run in one partition.

    Runs are numbered in key order. The single-partition sort handles only one row per run.
    """
    with_row_ids = materialize(df.withColumn("_row", F.monotonically_increasing_id()))
    runs = with_row_ids.groupBy(*run_keys).agg(
        F.min("_row").alias("_first"), F.count("*").alias("_length")
    )
    start_index = F.sum("_length").over(Window.orderBy(*run_keys)) - F.col("_length")
    offsets = runs.select(*run_keys, (start_index - F.col("_first")).alias("_shift"))
    return sized_join(with_row_ids, offsets, run_keys).select(
        *df.columns, F.expr("_row + _shift").alias(output_col)
    )
