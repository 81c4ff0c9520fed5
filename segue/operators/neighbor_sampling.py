"""Approximate neighbourhood recommendations, using a sample of neighbours sized to meet a target error.

Each query has a sampling threshold, ``unit``. A neighbour whose maximum contribution to one track, including
duplicates, reaches the threshold is always included. Other neighbours are sampled with probability proportional to
that contribution and weighted by the inverse probability. An estimate of ``n`` times the threshold then has a relative
standard error below ``1 / sqrt(n)``. If a query's last ranked track misses the target error, the query is resampled
with a lower threshold, if necessary until all neighbours are included. Sampling is skipped if no seed appears in
more playlists than the initial sample size.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from segue.operators.corpus import Corpus
from segue.operators.joins import sized_join, skew_join, union_all
from segue.operators.neighborhood import (
    top_unseen_tracks,
    neighbor_votes,
    weighted_seeds,
)
from segue.settings import LIST_LENGTH
from segue.workspace import materialize, get_measured_size

_HASH_RANGE = 2**53

# Rough estimate; only affects the initial sample size.
_ENTRIES_PER_PLAYLIST = 30


def recommend_from_sample(
    corpus: Corpus,
    queries: DataFrame,
    factors: DataFrame,
    k: int = LIST_LENGTH,
    relative_error: float = 0.05,
) -> DataFrame:
    """Return the approximate top ``k`` unseen tracks per query as ``(pid, pos, track_uri, weight)``.

    Each weight is accurate to roughly ``relative_error``.
    """
    required_units = relative_error**-2
    initial_sample_size = k * required_units / _ENTRIES_PER_PLAYLIST
    seeds = materialize(weighted_seeds(queries, factors))
    hot_seed_weight = F.expr(
        f"sum(if(n_playlists > {initial_sample_size}, weight * n_playlists, 0))"
    )
    pending = materialize(
        seeds.groupBy(F.col("query_pid").alias("pid")).agg(
            (hot_seed_weight / initial_sample_size).alias("unit"),
            F.min("weight").alias("lightest"),
        )
    )
    results = []
    while not results or get_measured_size(pending).rows:
        active_seeds = (
            skew_join(
                seeds, pending.selectExpr("pid AS query_pid"), "query_pid", "semi"
            )
            if results
            else seeds
        )
        ranked = materialize(
            top_unseen_tracks(_sampled_votes(corpus, active_seeds, pending), queries, k)
        )
        max_thresholds = ranked.filter(F.col("pos") == k).select(
            "pid", (F.col("weight") / required_units).alias("allowed")
        )
        thresholds = pending.join(max_thresholds, "pid", "left").fillna(0, "allowed")
        unconverged = thresholds.filter("unit > greatest(allowed, lightest)")
        pending = materialize(
            unconverged.selectExpr("pid", "allowed / 2 AS unit", "lightest")
        )
        results.append(sized_join(ranked, pending, "pid", "anti"))
    return union_all(results)


def _sampled_votes(
    corpus: Corpus, seeds: DataFrame, thresholds: DataFrame
) -> DataFrame:
    """Sample neighbour votes and weight them by their inverse inclusion probability.

    All queries use the same hash of ``voter``, so sampling is deterministic and a lower threshold yields a superset.
    """
    max_repeats = F.size("track_uris") - F.size(F.array_distinct("track_uris")) + 1
    votes = neighbor_votes(corpus, seeds, most_repeats=max_repeats)
    probability = F.expr("least(1d, try_divide(weight * most_repeats, unit))")
    sampled = skew_join(votes, thresholds, "pid").withColumn("chance", probability)
    sampled = sampled.filter(
        F.pmod(F.xxhash64("voter"), _HASH_RANGE) / _HASH_RANGE < F.col("chance")
    )
    return sampled.selectExpr("pid", "track_uris", "weight / chance AS weight")
