"""The popularity signal: rank-based points for the most frequent tracks not already in a query."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from segue.functions import lists
from segue.operators.entries import occurrences
from segue.operators.partitioning import repartition_by_keys
from segue.settings import LIST_LENGTH, POOL_SIZE


def occurrence_counts(playlists: DataFrame) -> DataFrame:
    """Return ``(track_uri, n_occurrences)``, including repeats within a playlist."""
    return (
        occurrences(playlists)
        .groupBy("track_uri")
        .agg(F.count("*").alias("n_occurrences"))
    )


def popular_pool(counts: DataFrame, pool_size: int = POOL_SIZE) -> DataFrame:
    """Return ``(pos, track_uri, n)`` for the top tracks by ``n_occurrences``, breaking ties by ascending URI."""
    pool = counts.orderBy(F.desc("n_occurrences"), "track_uri").limit(pool_size)
    return (
        pool.selectExpr(
            "sort_array(collect_list(struct(-n_occurrences AS minus_n, track_uri))) AS pool"
        )
        .selectExpr("posexplode(pool) AS (place, track)")
        .selectExpr("place + 1 AS pos", "track.track_uri", "-track.minus_n AS n")
    )


def popularity_votes(
    queries: DataFrame,
    pool: DataFrame,
    max_points: int = LIST_LENGTH,
    expected_rows: float = 0,
) -> DataFrame:
    """Votes ``(pid, track_uri, weight)`` from a :func:`popular_pool`, at most one per query and track.

    The pool is ranked per query after its own tracks are removed. Rank 1 earns ``top_points`` and each
    further rank one less, down to 1; equal counts share a rank. The pool, whose size is a setting, reaches
    the tasks as a single array. The votes lie by ``pid``, as widely as a stage that ``grows_to`` so many rows.
    """
    pool_array = pool.agg(F.collect_list(F.struct("track_uri", "n"))).scalar()
    rank = F.rank().over(Window.partitionBy("pid").orderBy(F.desc("n")))
    return (
        repartition_by_keys(
            queries.select("pid", lists.track_set().alias("held")),
            "pid",
            grows_to=expected_rows,
        )
        .select("pid", "held", F.inline(pool_array))
        .filter("NOT array_contains(held, track_uri)")
        .select("pid", "track_uri", (max_points + 1 - rank).alias("weight"))
        .filter("weight > 0")
    )
