"""Validate and repair a submission exported by another system, and compare it with fresh recommendations."""

from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from segue.operators.joins import sized_join, skew_join, union_all
from segue.operators.ranking import top_k
from segue.operators.scores import exclude_seeds
from segue.operators.sieve import with_bloom_flag, bloom_prefilter, bloom_anti_join
from segue.plans.recommender import Recommender
from segue.sources.submission import parse_lines
from segue.workspace import materialize_and_select, materialize

# Maximum number of tracks to dictionary-encode for a comparison. Affects only shuffle size, not the result.
_CODED_TRACKS = 50_000


def classify_lines(lines: DataFrame, queries: DataFrame) -> DataFrame:
    """Parse lines with :func:`parse_lines` and add a ``status``, which is ``ok`` for the first line of each query.

    The other statuses are ``bad_pid`` (including headers and blank lines), ``unknown_pid`` and ``repeated_pid``.
    Lines are long, so validation uses only line numbers and pids to avoid shuffling the valid lines.
    """
    indexed_lines = materialize(
        lines.select("line_no", "line", F.monotonically_increasing_id().alias("_row"))
    )
    parsed = parse_lines(indexed_lines, "_row")
    pids = materialize(parsed.select("_row", "line_no", "pid"))
    first_lines = (
        pids.groupBy("pid")
        .agg(F.min("line_no").alias("first"))
        .join(queries, "pid", "semi")
    )
    status = """CASE WHEN pid IS NULL THEN 'bad_pid' WHEN first IS NULL THEN 'unknown_pid'
                     WHEN line_no > first THEN 'repeated_pid' ELSE 'ok' END AS status"""
    classified = skew_join(pids, first_lines, "pid", "left").selectExpr("_row", status)
    invalid = materialize(classified.filter("status != 'ok'"))
    valid = bloom_anti_join(parsed, materialize_and_select(invalid, "_row")).withColumn(
        "status", F.lit("ok")
    )
    return valid.unionByName(
        sized_join(
            bloom_prefilter(parsed, F.array("_row"), invalid, "_row"), invalid, "_row"
        )
    ).drop("_row")


def extract_submitted_tracks(classified_lines: DataFrame) -> DataFrame:
    """Return ``(pid, pos, track_uri)`` from each query's valid line, keeping the first occurrence of each track."""
    tracks = classified_lines.filter("status = 'ok'").selectExpr(
        "pid", "posexplode(array_distinct(track_uris))"
    )
    return tracks.selectExpr("pid", "pos + 1 AS pos", "col AS track_uri")


def repair_lists(
    submitted: DataFrame, queries: DataFrame, recommender: Recommender
) -> DataFrame:
    """Drop unknown tracks and seeds from the submitted lists, then pad them with fresh recommendations.

    Returns ``(pid, pos, track_uri, is_added)``. Only queries with incomplete lists are scored.
    """
    k = recommender.settings.list_length
    known_tracks = skew_join(
        submitted,
        materialize_and_select(recommender.factors, "track_uri"),
        "track_uri",
        "semi",
        costly=True,
    )
    valid_tracks = materialize(
        top_k(exclude_seeds(known_tracks, queries), ["pid"], ["pos"], k, "place")
    )
    incomplete_queries = materialize(
        sized_join(
            queries,
            valid_tracks.filter(F.col("place") == k).select("pid"),
            "pid",
            "anti",
        )
    )
    fresh = recommender.recommend(incomplete_queries).join(
        valid_tracks, ["pid", "track_uri"], "anti"
    )
    combined = union_all(
        [
            valid_tracks.withColumn("is_added", F.lit(False)),
            fresh.withColumn("is_added", F.lit(True)),
        ]
    )
    ranked = top_k(combined.drop("place"), ["pid"], ["is_added", "pos"], k, "place")
    return ranked.selectExpr("pid", "place AS pos", "track_uri", "is_added")


def compare_lists(
    submitted: DataFrame, fresh: DataFrame, queries: DataFrame, k: int
) -> DataFrame:
    """Return ``(pid, n_given, n_fresh, n_shared, first_difference, overlap)`` per query for two top-``k`` rankings.

    ``overlap`` is the average overlap: the fraction of the top ``d`` tracks common to both lists, averaged over all
    depths ``d``. A shared track contributes ``1 / d`` at each depth from the later of its two positions onward,
    which sums to a difference of harmonic numbers.
    """
    positions = (
        _encode_rankings(
            *(ranking.filter(F.col("pos") <= k) for ranking in (submitted, fresh))
        )
        .repartition("pid")
        .groupBy("pid", "code", "track_uri")
        .agg(
            F.expr("max(pos) FILTER (WHERE is_given) AS given"),
            F.expr("max(pos) FILTER (WHERE NOT is_given) AS fresh"),
            F.max("pos").alias("later"),
        )
    )
    harmonic = ", ".join(
        f"{total}d"
        for total in accumulate((1 / depth for depth in range(1, k + 1)), initial=0)
    )
    is_shared = "given IS NOT NULL AND fresh IS NOT NULL"
    comparison = positions.groupBy("pid").agg(
        F.expr("int(count(given)) AS n_given"),
        F.expr("int(count(fresh)) AS n_fresh"),
        F.expr(
            "min(least(given, fresh)) FILTER (WHERE given IS DISTINCT FROM fresh) AS first_difference"
        ),
        F.expr(f"sort_array(collect_list(later) FILTER (WHERE {is_shared})) AS shared"),
        F.max("later").alias("length"),
    )
    total = "aggregate(shared, 0d, (total, later) -> total + (harmonic[length] - harmonic[later - 1]))"
    metrics = comparison.selectExpr("*", f"array({harmonic}) AS harmonic").selectExpr(
        "pid",
        "n_given",
        "n_fresh",
        "size(shared) AS n_shared",
        "first_difference",
        f"if(first_difference IS NULL, 1d, {total} / length) AS overlap",
    )
    defaults = {"n_given": 0, "n_fresh": 0, "n_shared": 0, "overlap": 1.0}
    return queries.select("pid").join(metrics, "pid", "left").fillna(defaults)


def _encode_rankings(submitted: DataFrame, fresh: DataFrame) -> DataFrame:
    """Union both rankings as ``(pid, pos, is_given, code, track_uri)``, replacing most URIs with an integer ``code``.

    The most frequently submitted tracks are dictionary-encoded. A fresh track that the Bloom filter shows was never
    submitted cannot match, so its code is its negated position. All other tracks keep their URI, so comparisons
    within a query remain exact.
    """
    counts = materialize(submitted.groupBy("track_uri").count())
    frequent_tracks = counts.orderBy(F.desc("count"), "track_uri").limit(_CODED_TRACKS)
    codes = materialize(
        frequent_tracks.select(
            "track_uri", F.monotonically_increasing_id().alias("code")
        )
    )
    rankings = [
        submitted.withColumns({"is_given": F.lit(True), "may_match": F.lit(True)}),
        with_bloom_flag(fresh, counts, "track_uri", "may_match").withColumn(
            "is_given", F.lit(False)
        ),
    ]
    return (
        union_all(rankings)
        .join(F.broadcast(codes), "track_uri", "left")
        .withColumn("code", F.expr("if(may_match, code, -pos)"))
        .selectExpr(
            "pid",
            "pos",
            "is_given",
            "code",
            "if(code IS NULL, track_uri, NULL) AS track_uri",
        )
    )
