"""Level-wise (Apriori-style) mining of frequent track itemsets up to a maximum size.

FP-growth would enumerate frequent itemsets of every size, and just a few copies of one long playlist produce
exponentially many.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from segue.functions import lists
from segue.operators.joins import skew_join
from segue.operators.partitioning import repartition_by_keys
from segue.operators.similarity import shared_playlists
from segue.workspace import materialize


def frequent_track_sets(
    playlists: DataFrame,
    max_size: int = 4,
    support_divisor: int = 200,
    min_playlists: int = 5,
) -> DataFrame:
    """Return ``(track_set, n_tracks, n_playlists, lift)`` for frequent itemsets of two to ``max_size`` tracks.

    An itemset is frequent if it appears in at least ``1 / support_divisor`` of the non-empty playlists and in at
    least ``min_playlists``. ``lift`` is the ratio of its support to that expected if tracks were independent.

    Each playlist is represented by projections ``(prefix, rest)``: a frequent itemset it contains and the tracks
    that sort after it. Before a prefix is extended, ``rest`` is pruned to its known frequent extensions, so only
    viable candidates are counted.
    """
    n_non_empty = playlists.filter(F.size(lists.track_uris()) > 0).count()
    min_support = max(min_playlists, -(-n_non_empty // support_divisor))
    tracks = shared_playlists(playlists, lists.track_set(), min_support)

    pairs = tracks.pairs().filter("id < other_id")
    current_level = materialize(
        pairs.selectExpr(
            "array(id) AS prefix", "other_id AS last", "overlap AS n_playlists"
        )
    )
    projections = _extend_prefixes(
        tracks.groups.selectExpr(
            "array() AS prefix", "sort_array(ids) AS rest", "weight"
        )
    )
    frequent_itemsets = current_level
    for _ in range(2, max_size):
        # Extensions per prefix are bounded by the frequent track count: `support_divisor` times mean playlist length.
        extensions = (
            current_level.groupBy("prefix")
            .agg(F.collect_list("last").alias("allowed"))
            .filter("size(allowed) > 1")
        )
        pruned = skew_join(projections, extensions, "prefix").withColumn(
            "rest", F.array_intersect("rest", "allowed")
        )
        deduplicated = (
            pruned.filter("size(rest) > 1")
            .groupBy("prefix", "rest")
            .agg(F.sum("weight").alias("weight"))
        )
        projections = _extend_prefixes(materialize(repartition_by_keys(deduplicated)))
        candidates = projections.selectExpr("prefix", "explode(rest) AS last", "weight")
        support_counts = candidates.groupBy("prefix", "last").agg(
            F.sum("weight").alias("n_playlists")
        )
        current_level = materialize(
            support_counts.filter(F.col("n_playlists") >= min_support)
        )
        frequent_itemsets = frequent_itemsets.union(current_level)

    members = frequent_itemsets.selectExpr(
        "*", "explode(array_append(prefix, last)) AS id"
    )
    expected_support = f"aggregate(tracks, 1d, (share, track) -> share * track.support / {n_non_empty})"
    return (
        skew_join(members, tracks.catalog, "id")
        .groupBy("prefix", "last", "n_playlists")
        .agg(F.expr("sort_array(collect_list(struct(item, support))) AS tracks"))
        .selectExpr(
            "array_join(tracks.item, ',') AS track_set",
            "size(tracks) AS n_tracks",
            "bigint(n_playlists) AS n_playlists",
            f"n_playlists / {n_non_empty} / {expected_support} AS lift",
        )
    )


def _extend_prefixes(projections: DataFrame) -> DataFrame:
    """Extend ``prefix`` with each track in ``rest`` except the last; the tracks after it become the new ``rest``."""
    return (
        projections.selectExpr("*", "posexplode(rest) AS (place, id)")
        .filter("place + 1 < size(rest)")
        .selectExpr(
            "concat(prefix, array(id)) AS prefix",
            "slice(rest, place + 2, size(rest)) AS rest",
            "weight",
        )
    )
