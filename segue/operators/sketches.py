"""Compact, mergeable sketches for estimating distinct playlist counts, frequent tracks and weight percentiles."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from segue.functions.kernels import frequent_values
from segue.functions.time import utc_day
from segue.operators.entries import occurrences

# 2**13 HyperLogLog registers: at most 8 KB per sketch and a standard error of about 1.1%.
_HLL_LG_CONFIG_K = 13


def build_playlist_sketches(playlist_tracks: DataFrame, *group_cols: str) -> DataFrame:
    """``(*per, track_uri, sketch)``: a summary of the distinct pids among rows ``(pid, track_uri)``."""
    valid_tracks = playlist_tracks.filter("track_uri IS NOT NULL")
    return valid_tracks.groupBy(*group_cols, "track_uri").agg(
        F.hll_sketch_agg("pid", _HLL_LG_CONFIG_K).alias("sketch")
    )


def build_daily_playlist_sketches(add_events: DataFrame) -> DataFrame:
    """Run :func:`build_playlist_sketches` on track-add events, grouped by the UTC ``day`` they were received."""
    return build_playlist_sketches(
        add_events.withColumn("day", utc_day("received_at")), "day"
    )


def estimate_playlist_counts(sketches: DataFrame) -> DataFrame:
    """Merge each track's sketches to estimate ``(track_uri, n_playlists)``; a pid in several sketches counts once."""
    estimate = F.hll_sketch_estimate(F.hll_union_agg("sketch"))
    return sketches.groupBy("track_uri").agg(
        F.greatest(estimate, F.lit(1)).alias("n_playlists")
    )


def estimate_occurrence_counts(
    playlists: DataFrame, n_counters: int = 100_000
) -> DataFrame:
    """Estimate ``(track_uri, n_occurrences)`` for frequent tracks, with error at most total entries / ``n_counters``.

    Each task keeps ``n_counters`` counters regardless of track cardinality, and Spark sums the retained counters.
    """
    unit_counts = occurrences(playlists).selectExpr("track_uri AS value", "1L AS n")
    partial_counts = unit_counts.mapInArrow(
        lambda batches: frequent_values(batches, n_counters), unit_counts.schema
    )
    return partial_counts.groupBy(F.col("value").alias("track_uri")).agg(
        F.expr("greatest(sum(n), 1) AS n_occurrences")
    )


def estimate_signal_percentiles(
    scores: DataFrame,
    signals: Sequence[str],
    percentiles: Sequence[int] = (10, 50, 90, 99),
    accuracy: int = 5000,
) -> DataFrame:
    """Estimate ``(signal_name, percentile, n, weight)`` per signal column, with rank error at most ``n / accuracy``."""
    fractions = [percentile / 100 for percentile in percentiles]
    summaries = (
        F.struct(
            F.lit(signal).alias("signal_name"),
            F.count(signal).alias("n"),
            F.percentile_approx(
                F.col(signal).cast("double"), fractions, accuracy
            ).alias("weights"),
        )
        for signal in signals
    )
    return (
        scores.agg(F.array(*summaries).alias("summaries"))
        .select(F.inline("summaries"))
        .select("signal_name", "n", F.posexplode("weights").alias("place", "weight"))
        .select(
            "signal_name",
            F.lit(list(percentiles))[F.col("place")].alias("percentile"),
            "n",
            "weight",
        )
    )
