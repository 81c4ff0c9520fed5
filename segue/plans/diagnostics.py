"""Diagnostic reports for a recommender: signal coverage, explanations and popularity bias.

Coverage and explanations require the neighbourhood and title signals to be enabled.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from segue.concurrency import run_concurrently
from segue.functions.weights import weight_desc_sort_keys
from segue.operators import neighborhood, titles
from segue.operators.joins import sized_join, skew_join
from segue.operators.ranking import top_k
from segue.plans.recommender import Recommender
from segue.workspace import materialize_and_select, materialize


def compute_signal_coverage(recommender: Recommender, queries: DataFrame) -> DataFrame:
    """Count each query's known seeds, candidates, and recommendations with a neighbourhood or title score.

    A recommended track with neither score counts as *filler*.
    """
    candidates = materialize(recommender.candidates(queries))
    is_filler = "neighborhood IS NULL AND title IS NULL"
    recommendation_stats = (
        recommender.best(candidates)
        .groupBy("pid")
        .agg(
            F.expr("count(*) AS n_listed"),
            F.expr("count(neighborhood) AS n_neighborhood"),
            F.expr("count(title) AS n_title"),
            F.expr(f"count_if({is_filler}) AS n_filler"),
            F.expr(f"min(pos) FILTER (WHERE {is_filler}) AS first_filler"),
        )
    )
    seeds = neighborhood.weighted_seeds(queries, recommender.factors).selectExpr(
        "query_pid AS pid"
    )
    report = (
        queries.select("pid")
        .join(
            seeds.groupBy("pid").agg(F.count("*").alias("n_known_seeds")), "pid", "left"
        )
        .join(
            candidates.groupBy("pid").agg(F.count("*").alias("n_candidates")),
            "pid",
            "left",
        )
        .join(recommendation_stats, "pid", "left")
    )
    return report.fillna(
        0, [column for column in report.columns if column.startswith("n_")]
    )


def explain(recommender: Recommender, queries: DataFrame) -> DataFrame:
    """Return each recommended track with its top contributing seed and title term, and their contributions."""
    ranked, seeds, terms = run_concurrently(
        queries.sparkSession,
        lambda: materialize(
            recommender.recommend(queries).select("pid", "pos", "track_uri")
        ),
        lambda: materialize(neighborhood.weighted_seeds(queries, recommender.factors)),
        lambda: recommender.query_terms(queries),
    )

    def find_top_contributors(
        kind: str, query_weights: DataFrame, strengths: DataFrame, divisor: float
    ) -> DataFrame:
        """Return the seed or term that contributes most to each recommendation.

        ``query_weights`` holds ``(pid, cause, weight)``; ``strengths`` holds the corpus's
        ``(cause, track_uri, strength)``.
        """
        query_strengths = skew_join(
            strengths.toDF("cause", "track_uri", "strength"),
            query_weights,
            "cause",
            costly=True,
        )
        recommended = sized_join(query_strengths, ranked, ["pid", "track_uri"])
        contributions = recommended.withColumn("given", F.expr("weight * strength"))
        top_contributors = top_k(
            contributions,
            ["pid", "pos"],
            [*weight_desc_sort_keys(contributions, "given"), "cause"],
            1,
            place="first",
        )
        scaled_weight = F.col("given").cast("double") / float(divisor)
        return top_contributors.select(
            "pid",
            "pos",
            F.col("cause").alias(f"top_{kind}"),
            scaled_weight.alias(f"{kind}_weight"),
        )

    top_seeds = find_top_contributors(
        "seed",
        materialize_and_select(
            seeds, "query_pid AS pid", "track_uri AS cause", "weight"
        ),
        neighborhood.count_cooccurrences(
            recommender.corpus, seeds, among=ranked.select("track_uri").distinct()
        ),
        recommender.settings.divisors["neighborhood"],
    )
    top_terms = find_top_contributors(
        "term",
        materialize_and_select(
            terms, "query_pid AS pid", "term AS cause", "1 AS weight"
        ),
        titles.compute_term_track_weights(
            recommender.playlists,
            titles.filter_vocabulary(recommender.vocabulary, terms),
        ),
        recommender.settings.divisors["title"],
    )
    return ranked.join(top_seeds, ["pid", "pos"], "left").join(
        top_terms, ["pid", "pos"], "left"
    )


def compute_exposure(recommender: Recommender, queries: DataFrame) -> DataFrame:
    """Compare each popularity band's share of recommendation slots with its share of corpus entries.

    A track's ``band`` is its playlist count, rounded down to a power of two.
    """
    slot_counts = (
        recommender.recommend(queries)
        .groupBy("track_uri")
        .agg(F.count("*").alias("slots"))
    )
    bands = (
        recommender.factors.join(slot_counts, "track_uri", "left")
        .groupBy(F.expr("shiftleft(1L, length(bin(n_playlists)) - 1) AS band"))
        .agg(
            F.expr("count(*) AS n_tracks"),
            F.expr("count(slots) AS n_recommended"),
            F.expr("coalesce(sum(slots), 0) AS n_slots"),
            F.expr("sum(n_occurrences) AS n_entries"),
        )
    )
    # An unpartitioned window is safe because there are at most 63 bands.
    all_bands = Window.partitionBy()
    return (
        bands.withColumn(
            "slot_share", F.try_divide("n_slots", F.sum("n_slots").over(all_bands))
        )
        .withColumn(
            "entry_share", F.try_divide("n_entries", F.sum("n_entries").over(all_bands))
        )
        .drop("n_entries")
    )
