"""Offline experiments that compute the signals once, then evaluate them by scenario or across blends."""

import itertools
import math
from collections.abc import Sequence
from dataclasses import replace
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from segue.concurrency import run_concurrently
from segue.functions import lists
from segue.functions.text import is_blank
from segue.operators.attributes import ATTRIBUTE_KINDS, resolve_primary_attributes
from segue.operators.evaluation import GroundTruth
from segue.operators.joins import skew_join
from segue.operators.ranking import top_tracks
from segue.operators.scores import Blend
from segue.plans.recommender import Recommender
from segue.settings import ALL_DIVISORS, SIGNALS, Settings
from segue.workspace import materialize

WEIGHT_GRID = (0, 0.25, 1, 4)
MANY_SEEDS_THRESHOLD = 10
SEED_COUNT_BINS = [0, 1, 5, 10, 25, 100]


def prepare(
    recommender: Recommender, queries: DataFrame, holdout: DataFrame
) -> tuple[DataFrame, GroundTruth]:
    """Build the recommender's candidates and the ground truth concurrently."""
    candidates, ground_truth = run_concurrently(
        queries.sparkSession,
        lambda: recommender.candidates(queries),
        lambda: GroundTruth(holdout, queries, recommender.settings.list_length),
    )
    return candidates, ground_truth


def by_scenario(
    recommender: Recommender,
    queries: DataFrame,
    holdout: DataFrame,
    page_size: int = 10,
) -> DataFrame:
    """Return mean metrics grouped by ``has_title`` and ``min_seeds``, the query's binned count of distinct tracks.

    Besides ``r_precision`` and ``ndcg``, this reports ``artist_precision``, the share of ground truth artists in
    the top R positions (R being the number of ground truth tracks), and ``clicks``, the number of pages before the
    first hit. For a list with no hits, ``clicks`` is the page count plus one.
    """
    candidates, ground_truth = prepare(recommender, queries, holdout)
    ranked = materialize(recommender.best(candidates).select("pid", "pos", "track_uri"))
    artists = (
        resolve_primary_attributes(recommender.playlists, ("artist",))
        .select("track_uri", "artist_uri")
        .dropna()
    )
    min_seeds = F.array_max(
        F.filter(
            F.lit(SEED_COUNT_BINS),
            lambda bin_edge: bin_edge <= F.size(lists.track_set()),
        )
    )
    scenarios = queries.select(
        "pid",
        (~is_blank(F.col("name"))).alias("has_title"),
        min_seeds.alias("min_seeds"),
    )
    max_clicks = math.ceil(recommender.settings.list_length / page_size) + 1
    return (
        ground_truth.judge(ranked)
        .join(
            ground_truth.artist_precision(ranked, materialize(artists)), "pid", "left"
        )
        .join(scenarios, "pid")
        .groupBy("has_title", "min_seeds")
        .agg(
            F.expr("count(*) AS n_queries"),
            F.expr("avg(r_precision) AS r_precision"),
            F.expr("avg(artist_precision) AS artist_precision"),
            F.expr("avg(ndcg) AS ndcg"),
            F.expr(
                f"avg(coalesce((first_hit - 1) div {page_size}, {max_clicks})) AS clicks"
            ),
        )
    )


def compare_signals(
    playlists: DataFrame,
    queries: DataFrame,
    holdout: DataFrame,
    settings: Settings | None = None,
) -> DataFrame:
    """Return ``(variant, seed_band, n_queries, r_precision, ndcg)``: mean metrics by variant and seed count band.

    The variants are each signal alone, the ``blend`` configured in ``settings``, and ``all`` signals.
    """
    settings = settings or Settings()
    all_divisors = {**ALL_DIVISORS, **settings.divisors}
    variants = {signal: {signal: 1} for signal in SIGNALS} | {
        "blend": settings.divisors,
        "all": all_divisors,
    }
    candidates, ground_truth = prepare(
        Recommender(playlists, replace(settings, divisors=all_divisors)),
        queries,
        holdout,
    )
    ranked = _rank_variants(
        candidates, [Blend(divisors) for divisors in variants.values()], settings
    )

    n_seeds = F.size(lists.track_set())
    band = (
        F.when(n_seeds == 0, "none")
        .when(n_seeds < MANY_SEEDS_THRESHOLD, "few")
        .otherwise("many")
    )
    return (
        _evaluate_variants(ranked, ground_truth, len(variants))
        .join(queries.select("pid", band.alias("seed_band")), "pid")
        .groupBy(F.lit(list(variants))[F.col("variant")].alias("variant"), "seed_band")
        .agg(
            F.count("*").alias("n_queries"),
            F.avg("r_precision").alias("r_precision"),
            F.avg("ndcg").alias("ndcg"),
        )
    )


def tune_attribute_weights(
    playlists: DataFrame,
    queries: DataFrame,
    holdout: DataFrame,
    grid: Sequence[float] = WEIGHT_GRID,
    settings: Settings | None = None,
) -> DataFrame:
    """Run a grid search over the album and artist weights.

    Returns ``(album_weight, artist_weight, r_precision, ndcg, is_best)`` for every pair of weights in ``grid``.
    A weight multiplies its signal, and 0 disables it. The best pair has the highest mean ``ndcg``;
    ties go to the smaller weights.
    """
    settings = settings or Settings()
    fixed_divisors = {
        signal: divisor
        for signal, divisor in settings.divisors.items()
        if signal not in ATTRIBUTE_KINDS
    }
    weight_pairs = list(itertools.product(sorted(grid), repeat=len(ATTRIBUTE_KINDS)))
    blends = [
        Blend(
            fixed_divisors
            | {
                kind: 1 / Fraction(str(weight))
                for kind, weight in zip(ATTRIBUTE_KINDS, pair)
                if weight
            }
        )
        for pair in weight_pairs
    ]
    recommender = Recommender(
        playlists,
        replace(settings, divisors=fixed_divisors | dict.fromkeys(ATTRIBUTE_KINDS, 1)),
    )
    candidates, ground_truth = prepare(recommender, queries, holdout)
    pruned_candidates = _prune_candidates(
        materialize(candidates), blends[0], blends[-1], settings
    )
    metrics = _evaluate_variants(
        _rank_variants(pruned_candidates, blends, settings), ground_truth, len(blends)
    )
    mean_metrics = metrics.groupBy("variant").agg(
        F.avg("r_precision").alias("r_precision"), F.avg("ndcg").alias("ndcg")
    )

    weights = F.lit([[float(weight) for weight in pair] for pair in weight_pairs])
    variants = playlists.sparkSession.range(1, numPartitions=1).select(
        F.posexplode(weights).alias("variant", "pair")
    )
    rank = F.row_number().over(Window.orderBy(F.round("ndcg", 9).desc(), "variant"))
    return variants.join(mean_metrics, "variant", "left").select(
        *(
            F.col("pair")[index].alias(f"{kind}_weight")
            for index, kind in enumerate(ATTRIBUTE_KINDS)
        ),
        "r_precision",
        "ndcg",
        (rank == 1).alias("is_best"),
    )


def _prune_candidates(
    candidates: DataFrame, min_blend: Blend, max_blend: Blend, settings: Settings
) -> DataFrame:
    """Drop candidates that cannot reach the top k under any blend between ``min_blend`` and ``max_blend``.

    Scores never decrease as weights grow, so a track can be dropped if its score under ``max_blend`` is below
    the k-th best score under ``min_blend``.
    """
    cutoff_tracks = min_blend.best(candidates, settings.list_length).filter(
        F.col("pos") == settings.list_length
    )
    with_cutoff = skew_join(
        candidates, cutoff_tracks.selectExpr("pid", "weight AS bar"), "pid", "left"
    )
    meets_cutoff = F.col("bar").isNull() | (max_blend.weight >= F.col("bar"))
    return (
        with_cutoff.withColumn("points", max_blend.points)
        .filter(meets_cutoff)
        .drop("bar", "points")
    )


def _rank_variants(
    candidates: DataFrame, blends: Sequence[Blend], settings: Settings
) -> DataFrame:
    """Rank the top tracks for all blends in one pass; ``variant`` is the index into ``blends``."""
    points = F.array(*(F.when(blend.applies, blend.points) for blend in blends))
    scored = candidates.select(
        "pid", "track_uri", F.posexplode(points).alias("variant", "points")
    )
    return top_tracks(
        scored.filter("points IS NOT NULL"),
        settings.list_length,
        "points",
        ("pid", "variant"),
    )


def _evaluate_variants(
    ranked: DataFrame, ground_truth: GroundTruth, n_variants: int
) -> DataFrame:
    """Compute each variant's metrics for every query with ground truth; a list with no hits scores 0."""
    query_variants = ground_truth.sizes.selectExpr(
        "pid", f"explode(sequence(0, {n_variants - 1})) AS variant"
    )
    return query_variants.join(
        ground_truth.judge_hits(ranked, ["variant"]), ["pid", "variant"], "left"
    ).fillna(0)
