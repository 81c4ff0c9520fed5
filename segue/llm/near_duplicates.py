"""Near-duplicate document detection using MinHash sketches, LSH banding and exact Jaccard verification.

1. Sketch each text once. Documents with identical shingle sets are represented by the one with the smallest id.
2. Representatives that match in a band share an LSH bucket. The member with the most bucket collisions overall is the
   bucket's *leader*. Buckets with the same leader form a *candidate cluster*, so each shingle set is shuffled once or
   twice rather than once per band or candidate pair.
3. Verify each cluster that fits in one block on its full shingle sets in a single task. The task returns a spanning
   forest instead of all matching pairs.
4. For larger clusters, first prune members that cannot match and resolve those connected to the leader or to a few
   *pivots* close to it, in linear time. Compare the remaining members in tiles of two blocks, skipping comparisons
   that the triangle inequality rules out.
5. Merge the spanning forests into connected components.

Bucket sizes are not capped, so banding is the only source of false negatives: with the defaults, a pair exactly at the
threshold is missed about once in two million. Shingles are compared by their 64-bit hashes.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from segue.llm.arrays import (
    to_list_array,
    to_struct_array,
    from_list_array,
    matrix_to_list_array,
    mix64,
    row_sums,
)
from segue.llm.bloom import BloomFilter
from segue.llm.frames import document_key, text_udf, unique_column_name, sanitize_text
from segue.llm.shingles import (
    compute_band_keys,
    fast_sketches,
    find_connected_components,
    shingle_sets,
)
from segue.operators.joins import sized_join, skew_join
from segue.operators.ranking import top_k
from segue.operators.sieve import bloom_prefilter
from segue.operators.structure import connected_roots
from segue.workspace import (
    materialize_and_select,
    materialize,
    materialize_with_metrics,
    get_measured_size,
)

_SETS_PER_BLOCK = 1000
_MAX_PIVOTS = 100
_MAX_SKETCH_SIZE = 4096


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH settings for near-duplicate detection.

    Two documents match if their sets of ``shingle_words``-word shingles, after ASCII lowercasing, have a Jaccard
    similarity of at least ``percent`` percent. The number of bands, each with ``band_rows`` rows, is chosen to keep the
    false negative rate within ``miss_rate``; low thresholds are cheaper with fewer rows per band. A task holds at most
    two blocks of about ``block_shingles`` shingles each. The block size does not affect results.
    """

    shingle_words: int = 5
    percent: int = 80
    miss_rate: float = 5e-7
    band_rows: int = 6
    block_shingles: int = 500_000

    def __post_init__(self) -> None:
        if min(self.shingle_words, self.band_rows, self.block_shingles) < 1:
            raise ValueError("sizes must be positive")
        if not (0 < self.percent < 100 and 0 < self.miss_rate < 1):
            raise ValueError(
                "percent must lie between 0 and 100, and miss_rate between 0 and 1"
            )
        if self.bands * self.band_rows > _MAX_SKETCH_SIZE:
            raise ValueError(
                f"this threshold would take {self.bands} bands; choose fewer band_rows"
            )

    @property
    def bands(self) -> int:
        return math.ceil(
            math.log(self.miss_rate)
            / math.log1p(-((self.percent / 100) ** self.band_rows))
        )


def find_duplicate_groups(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Group near-duplicate documents and return ``(doc_id, n_shingles, component_id, kept)`` for every row.

    The smallest id in each group is its ``component_id`` and identifies the document that is kept.

    A text shorter than the shingle width counts as one shingle. Null or blank texts never match. Rows with a null id
    are excluded from matching and kept with a null component. Rows with the same id are a single graph node, so
    duplicate rows get the same result. Other columns are ignored.
    """
    return _find_keyed_groups(docs, config).drop("key")


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the rows kept by :func:`find_duplicate_groups`, with their original columns.

    Rows with the same id and text are deduplicated. If their other columns differ, a row hash breaks the tie.
    """
    key_col = unique_column_name(docs, "key")
    key_counts = (
        _find_keyed_groups(docs, config)
        .groupBy(F.col("key").alias(key_col), "kept")
        .count()
    )
    duplicate_keys, metrics = materialize_with_metrics(
        key_counts.filter("NOT kept OR count > 1"), repeated=F.count_if("kept")
    )
    keyed_docs = docs.withColumn(key_col, document_key())
    unique_docs = sized_join(keyed_docs, duplicate_keys, key_col, "anti").drop(key_col)
    if not metrics["repeated"]:
        return unique_docs
    exact_duplicates = sized_join(
        keyed_docs, duplicate_keys.filter("kept"), key_col, "semi"
    ).select(F.struct("*").alias("row"))
    deduplicated = exact_duplicates.groupBy(F.col("row")[key_col]).agg(
        F.expr("min_by(row, xxhash64(string(row))) AS row")
    )
    return unique_docs.union(deduplicated.select("row.*").drop(key_col))


def _find_keyed_groups(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Compute the result of :func:`find_duplicate_groups`, including each row's ``key``."""
    docs = docs.select(
        document_key().alias("key"),
        F.col("doc_id").cast("long"),
        sanitize_text().alias("text"),
    )
    sketches = materialize(
        docs.select("key", _sketch(config).alias("sketch")).select("key", "sketch.*")
    )
    sketches = sketches.withColumn("doc_id", F.col("key.id"))
    is_eligible = F.expr("n_shingles > 0 AND doc_id IS NOT NULL")
    representatives = materialize(
        sketches.filter(is_eligible)
        .groupBy("digest", "n_shingles")
        .agg(F.min("doc_id").alias("doc_id"), F.first("buckets").alias("buckets"))
    )
    roots = materialize(
        connected_roots(
            _find_verified_edges(
                docs, _build_candidate_clusters(representatives), config
            )
        )
    )
    min_ids = skew_join(
        roots, roots.groupBy("root").agg(F.min("node").alias("least")), "root"
    )
    labeled = sized_join(
        representatives, min_ids.selectExpr("node AS doc_id", "least"), "doc_id", "left"
    )
    component_ids = labeled.selectExpr(
        "digest", "coalesce(least, doc_id) AS component_id"
    )

    rows = sketches.select(
        "key",
        "doc_id",
        "n_shingles",
        F.when(is_eligible, F.col("digest")).alias("digest"),
    )
    component = F.coalesce("component_id", "doc_id")
    result_cols = [
        component.alias("component_id"),
        component.eqNullSafe(F.col("doc_id")).alias("kept"),
    ]
    return skew_join(rows, component_ids, "digest", "left").select(
        "key", "doc_id", "n_shingles", *result_cols
    )


def _sketch(config: SimilarityConfig) -> Column:
    """Return a struct column with the shingle set's size, 128-bit digest and LSH bucket keys."""

    def sketch_batch(texts: pa.Array) -> pa.Array:
        shingles, offsets = shingle_sets(texts, config.shingle_words)
        sketches = fast_sketches(shingles, offsets, config.bands * config.band_rows)
        high, low = (
            row_sums(hashes.view(np.int64), offsets)
            for hashes in (shingles, mix64(shingles))
        )
        buckets = matrix_to_list_array(
            compute_band_keys(sketches, config.bands).view(np.int64)
        )
        return to_struct_array(
            n_shingles=np.diff(offsets),
            digest=to_struct_array(high=high, low=low),
            buckets=buckets,
        )

    return_type = "n_shingles bigint, digest struct<high: bigint, low: bigint>, buckets array<bigint>"
    return text_udf(sketch_batch, return_type)("text")


def _build_candidate_clusters(representatives: DataFrame) -> DataFrame:
    """Return ``(leader, doc_id, n_shingles)`` rows such that documents in the same bucket share a leader."""
    entries = representatives.select(
        "doc_id", "n_shingles", F.explode("buckets").alias("bucket")
    )
    bucket_sizes = materialize(entries.groupBy("bucket").count().filter("count > 1"))
    may_collide = BloomFilter(bucket_sizes.select("bucket")).might_contain(
        F.col("bucket")
    )
    collisions = skew_join(
        entries.filter(may_collide), bucket_sizes, "bucket", costly=True
    )
    collisions = materialize(
        collisions.withColumn(
            "company", F.sum("count").over(Window.partitionBy("doc_id"))
        ).drop("count")
    )
    leaders = collisions.groupBy("bucket").agg(
        F.expr("min(struct(-company, doc_id)).doc_id AS leader")
    )
    return (
        skew_join(collisions, leaders, "bucket")
        .select("leader", "doc_id", "n_shingles")
        .distinct()
    )


def _find_verified_edges(
    docs: DataFrame, clusters: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return edges ``(a, b)`` with the same connectivity as all matching pairs within each cluster."""

    def shingle_batch(texts: pa.Array) -> pa.Array:
        shingles, offsets = shingle_sets(texts, config.shingle_words)
        return to_list_array(shingles.view(np.int64), offsets)

    clusters = materialize(clusters)
    large_clusters = (
        clusters.groupBy("leader")
        .agg(_required_block_count(config).alias("blocks"))
        .filter("blocks > 1")
    )
    clusters, metrics = materialize_with_metrics(
        skew_join(clusters, large_clusters, "leader", "left"), crowded=F.count("blocks")
    )
    ids = materialize(clusters.select("doc_id").distinct())
    texts = sized_join(
        bloom_prefilter(docs, F.array("doc_id"), ids, "doc_id"), ids, "doc_id", "semi"
    )
    doc_shingles = materialize(
        texts.select(
            "doc_id", text_udf(shingle_batch, "array<bigint>")("text").alias("set")
        )
    )

    edges = _forests(
        sized_join(doc_shingles, clusters.filter("blocks IS NULL"), "doc_id").groupBy(
            "leader"
        ),
        config,
    )
    if metrics["crowded"]:
        members = sized_join(
            doc_shingles,
            clusters.filter("blocks IS NOT NULL").select("leader", "doc_id"),
            "doc_id",
        )
        members = members.selectExpr(
            "*",
            "bigint(size(set)) AS n_shingles",
            "xxhash64(leader, doc_id, set) AS member",
        )
        edges = edges.union(_find_large_cluster_edges(materialize(members), config))
    return edges


def _find_large_cluster_edges(
    members: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return the edges of clusters that do not fit in one block.

    Members are binned into *rings* by Jaccard distance from the leader, with the maximum match distance as the bin
    width. Ring 0 matches the leader, and matches can only occur within a ring or between adjacent rings. Members
    known to be connected to the leader are marked ``settled`` and are never compared with each other.
    """
    leaders = (
        members.filter("doc_id = leader")
        .groupBy("leader")
        .agg(F.max("set").alias("center"))
    )
    intersection_size = F.size(F.array_intersect("set", "center")).cast("long")
    overlaps = skew_join(
        _drop_isolated_members(members, config), leaders, "leader"
    ).withColumn("common", intersection_size)
    overlaps = overlaps.withColumn(
        "either", F.size("set") + F.size("center") - F.col("common")
    )
    ring = F.expr(
        f"int(greatest(100 * (either - common) - 1, 0) div ({100 - config.percent} * either))"
    )
    binned_members, metrics = materialize_with_metrics(
        overlaps.select(*members.columns, "private", ring.alias("ring")),
        outside=F.expr("count_if(ring > 0)"),
    )
    edges = binned_members.filter("ring = 0").select("doc_id", "leader")
    if not metrics["outside"]:
        return edges

    connected = materialize(_find_pivot_connected_members(binned_members, config))
    edges = edges.union(connected.select("doc_id", "leader"))
    if get_measured_size(connected).rows == metrics["outside"]:
        return edges

    flagged = sized_join(
        binned_members,
        materialize_and_select(connected, "member", "true AS reached"),
        "member",
        "left",
    )
    zone = F.expr("struct(ring, ring = 0 OR reached IS NOT NULL AS settled)")
    candidates = _assign_blocks(flagged, zone, config).select(
        "*", F.explode("blocks").alias("other", "other_blocks")
    )
    candidates = candidates.filter(
        "abs(other.ring - ring) <= 1 AND NOT (other.settled AND zone.settled)"
    )
    candidates = candidates.withColumn(
        "other_block", F.expr("explode(sequence(0L, other_blocks - 1))")
    )
    tile = F.expr(
        "sort_array(array(struct(zone, block), struct(other AS zone, other_block AS block)))"
    )
    tiles = candidates.select("leader", tile.alias("tile"), "doc_id", "set").groupBy(
        "leader", "tile"
    )
    return edges.union(_forests(tiles, config))


def _drop_isolated_members(members: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Drop members that cannot match, and add ``private``, the number of shingles no other cluster member has.

    Unique shingles on either side lower a pair's similarity, and every member has at least the cluster's minimum
    count, which gives an upper bound on similarity. This prunes pages that share only a template.
    """
    member_shingles = members.select(
        "leader", "member", F.explode("set").alias("shingle")
    )
    member_bounds = member_shingles.groupBy(F.xxhash64("leader", "shingle")).agg(
        F.min("member").alias("member"), F.max("member").alias("last")
    )
    unique_counts = (
        member_bounds.filter("member = last")
        .groupBy("member")
        .agg(F.count("*").alias("private"))
    )
    with_counts = sized_join(members, unique_counts, "member", "left").fillna(
        {"private": 0}
    )
    min_counts = with_counts.groupBy("leader").agg(F.min("private").alias("fewest"))
    may_match = (
        f"100 * (n_shingles - private) >= {config.percent} * (n_shingles + fewest)"
    )
    return skew_join(with_counts, min_counts, "leader").filter(may_match)


def _find_pivot_connected_members(
    binned_members: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return the ring 1 members that are connected to a pivot through matches within their block.

    Pivots are the ring 0 members with the fewest unique shingles, limited to one block.
    """

    def filter_connected(group: pa.Table) -> pa.Table:
        roots = find_connected_components(
            *from_list_array(group["set"].combine_chunks()), config.percent
        )
        is_pivot = group["ring"].to_numpy() == 0
        return group.select(["leader", "doc_id", "member"]).filter(
            np.isin(roots, roots[is_pivot]) & ~is_pivot
        )

    with_blocks = _assign_blocks(
        binned_members.filter("ring <= 1"), F.col("ring"), config
    )
    pivots = top_k(
        with_blocks.filter("ring = 0 AND map_contains_key(blocks, 1)"),
        ["leader"],
        ["private", "member"],
        _MAX_PIVOTS,
    )
    pivots = pivots.filter(f"(pos - 1) * n_shingles < {config.block_shingles}")
    pivots = pivots.withColumn("block", F.expr("explode(sequence(0L, blocks[1] - 1))"))
    columns = ["leader", "block", "doc_id", "member", "ring", "set"]
    groups = (
        with_blocks.filter("ring = 1")
        .select(columns)
        .union(pivots.select(columns))
        .groupBy("leader", "block")
    )
    return groups.applyInArrow(
        filter_connected, "leader bigint, doc_id bigint, member bigint"
    )


def _assign_blocks(
    members: DataFrame, zone: Column, config: SimilarityConfig
) -> DataFrame:
    """Hash-partition each ``zone`` of a cluster, adding a ``block`` index and a ``blocks`` map of block counts by zone."""
    members = members.withColumn("zone", zone)
    zones = members.groupBy("leader", "zone").agg(
        _required_block_count(config).alias("blocks")
    )
    block_counts = zones.groupBy("leader").agg(
        F.expr("map_from_entries(collect_list(struct(zone, blocks))) AS blocks")
    )
    return skew_join(members, block_counts, "leader").withColumn(
        "block", F.expr("pmod(member, blocks[zone])")
    )


def _required_block_count(config: SimilarityConfig) -> Column:
    total_size = F.sum(
        F.greatest("n_shingles", F.lit(config.block_shingles // _SETS_PER_BLOCK))
    )
    return F.least(F.ceil(total_size / config.block_shingles), F.count("*"))


def _forests(groups: GroupedData, config: SimilarityConfig) -> DataFrame:
    """Build a spanning forest per size-bounded group, linking each matched member to its component's smallest id."""

    def build_forest(group: pa.Table) -> pa.Table:
        group = group.sort_by("doc_id")
        ids = group["doc_id"].to_numpy()
        roots = ids[
            find_connected_components(
                *from_list_array(group["set"].combine_chunks()), config.percent
            )
        ]
        return pa.table({"a": ids[ids != roots], "b": roots[ids != roots]})

    return groups.applyInArrow(build_forest, "a bigint, b bigint")
