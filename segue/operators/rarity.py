"""Rarity factors (inverse playlist frequency): a shared rare track indicates more similarity than a popular one."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from segue.functions.weights import exact_rarity, rarity
from segue.operators.entries import memberships
from segue.settings import NUMERATOR


def playlist_counts(playlists: DataFrame) -> DataFrame:
    """Return ``(track_uri, n_playlists)``: the number of playlists containing each track."""
    return (
        memberships(playlists)
        .groupBy("track_uri")
        .agg(F.count("*").alias("n_playlists"))
    )


def track_counts(playlists: DataFrame) -> DataFrame:
    """Return ``(track_uri, n_occurrences, n_playlists)`` using one scan and one shuffle."""
    all_and_distinct_uris = "array(tracks.track_uri, array_distinct(tracks.track_uri))"
    return (
        playlists.selectExpr(
            f"posexplode({all_and_distinct_uris}) AS (is_set, track_uris)"
        )
        .selectExpr("is_set", "explode(track_uris) AS track_uri")
        .filter("track_uri IS NOT NULL")
        .groupBy("track_uri")
        .agg(
            F.expr("sum(1 - is_set) AS n_occurrences"),
            F.expr("sum(is_set) AS n_playlists"),
        )
    )


def with_factor(
    counts: DataFrame, numerator: int = NUMERATOR, exact: bool = False
) -> DataFrame:
    """Add ``factor = numerator / n_playlists`` as a double, or as a decimal with scale 6 if ``exact`` is set."""
    return counts.withColumn(
        "factor", (exact_rarity if exact else rarity)("n_playlists", numerator)
    )


def with_both_factor_types(factors: DataFrame) -> DataFrame:
    """Convert stored factors of either type and any numerator to a double ``factor`` and a decimal ``exact_factor``."""
    if isinstance(factors.schema["factor"].dataType, DecimalType):
        return factors.withColumns(
            {"factor": F.col("factor").cast("double"), "exact_factor": F.col("factor")}
        )
    return factors.withColumn(
        "exact_factor", exact_rarity("n_playlists", "round(factor * n_playlists)")
    )


def rarity_factors(
    playlists: DataFrame, numerator: int = NUMERATOR, exact: bool = False
) -> DataFrame:
    """Return ``(track_uri, n_playlists, factor)`` for every track in the corpus."""
    return with_factor(playlist_counts(playlists), numerator, exact)
