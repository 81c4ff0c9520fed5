"""Item-based recommendations for any number of track sets, using a table of similar tracks.

Each track contributes a short, fixed list of candidates, so the cost is linear in the number of entries. This
scales to the whole corpus, whereas the neighbourhood signal is intended for a batch of queries.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from segue.functions import lists
from segue.functions.kernels import best_totals, lane_parcels
from segue.functions.weights import MILLION, rarity_in_millionths
from segue.operators.entries import memberships, occurrences
from segue.operators.joins import keyed_join, skew_join, union_all
from segue.operators.partitioning import (
    group_by_shard,
    shard_count,
    repartition_by_keys,
)
from segue.operators.ranking import top_k
from segue.operators.sieve import bloom_prefilter
from segue.operators.similarity import (
    SIMILAR_TRACKS,
    closest_by_cosine,
    shared_playlists,
)
from segue.settings import NUMERATOR
from segue.workspace import (
    materialize_and_select,
    materialize,
    materialize_with_metrics,
    get_measured_size,
)

# Number of member tracks per group whose candidates are aggregated in one task.
MEMBERS_PER_SHARD = 20_000

# Compression is not worthwhile up to this many candidates across the corpus.
PLAIN_OFFERS = 5_000_000


class TrackCandidates:
    """Each corpus track's candidates: similar tracks, weighted by its rarity factor times their shared playlist count.

    No weight exceeds the numerator, so millions of them can be summed in 64-bit fixed point (millionths).

    Attributes:
        table: ``(track_uri, id, n_playlists, factor, others, counts)``, where ``others`` lists the ids of the similar
            tracks. Each similar track also has its own row, and ids are assigned in URI order.
    """

    def __init__(self, playlists: DataFrame, numerator: int = NUMERATOR):
        tracks = shared_playlists(playlists, lists.track_set())
        # A null count excludes the candidate, and every track excludes itself.
        candidates = closest_by_cosine(tracks, as_lists=True).selectExpr(
            "id",
            "bigint(support) AS n_playlists",
            "array_append(other_id, id) AS others",
            f"array_append(CAST(overlap AS array<{tracks.weight_type}>), {tracks.weight_type}(NULL)) AS counts",
        )
        with_uris = keyed_join(
            candidates,
            materialize_and_select(tracks.catalog, "id", "item AS track_uri"),
            "id",
        )
        factor = rarity_in_millionths("n_playlists", numerator).alias("factor")
        self.table, metrics = materialize_with_metrics(
            with_uris.select(
                "track_uri", "id", "n_playlists", factor, "others", "counts"
            ),
            offers=F.expr("sum(n_playlists * size(others))"),
            members=F.sum("n_playlists"),
        )
        self._n_offers = metrics["offers"] or 0
        self._n_members = metrics["members"] or 1
        self._playlists = playlists

    def for_corpus(self, k: int) -> DataFrame:
        """Return the top ``k`` unseen tracks for each corpus playlist as ``(pid, pos, track_uri, weight)``.

        A playlist fits in one row, so its candidates are aggregated and ranked in one task and never shuffled as
        individual rows. For a large corpus, they are compressed before the shuffle.
        """
        lookup = materialize_and_select(
            self.table, "track_uri", "factor", "others", "counts"
        )
        shares = self.table.select("track_uri", F.col("n_playlists") / self._n_members)
        candidates = keyed_join(
            memberships(self._playlists), lookup, "track_uri", shares=shares
        ).drop("track_uri")
        use_shards = self._n_offers > PLAIN_OFFERS and isinstance(
            candidates.schema["pid"].dataType, IntegralType
        )
        rank_candidates = self._best_in_lanes if use_shards else self._best_in_rows
        return decode_candidates(rank_candidates(candidates, k), ["pid"], self.table)

    def _best_in_rows(self, candidates: DataFrame, k: int) -> DataFrame:
        scores = (
            repartition_by_keys(candidates, "pid", grows_to=self._n_offers)
            .selectExpr(
                "pid", "factor", "inline(arrays_zip(others, counts)) AS (id, n)"
            )
            .groupBy("pid", "id")
            .agg(
                F.expr("sum(factor * n) AS weight"),
                F.expr("bool_or(n IS NULL) AS is_vetoed"),
            )
            .filter("NOT is_vetoed")
        )
        return top_k(scores, ["pid"], [F.desc("weight"), "id"], k)

    def _best_in_lanes(self, df: DataFrame, k: int) -> DataFrame:
        n_shards = shard_count(df.sparkSession, self._n_offers)
        dtypes = dict(self.table.dtypes + df.dtypes)
        annotated = df.selectExpr(
            "*", "tinyint(pid IS NOT NULL) AS has_pid", "size(others) AS length"
        )
        packed_schema = ", ".join(
            ["lane int", *(f"{name} binary" for name in annotated.columns)]
        )
        sharded = annotated.withColumn("lane", F.pmod(F.hash("pid"), F.lit(n_shards)))
        return group_by_shard(
            sharded.mapInArrow(lane_parcels, packed_schema), n_shards
        ).applyInArrow(
            lambda shard: best_totals(shard, k),
            f"pid {dtypes['pid']}, pos int, id {dtypes['id']}, weight bigint",
        )


def top_candidates(
    members: DataFrame,
    keys: Sequence[str],
    offers: DataFrame,
    k: int,
    barred: DataFrame,
    members_per_shard: int = MEMBERS_PER_SHARD,
) -> DataFrame:
    """Return the top ``k`` unseen tracks for each track set as ``(*keys, pos, id, weight)``.

    ``members`` defines the sets as distinct ``(*keys, track_uri)`` rows, and ``offers`` contains rows of
    :attr:`TrackCandidates.table`. ``barred`` has the ``id`` of additional tracks to exclude, plus a subset of ``keys``
    that identifies the group they apply to. Candidates are shuffled once by group, as arrays, then aggregated,
    filtered and truncated within the task. A group with many members is split into shards by candidate id.
    """
    members = materialize(members)
    group_keys = barred.drop("id").columns
    shard_counts = members.groupBy(*group_keys).agg(
        F.ceil(F.count("*") / members_per_shard).alias("n_lanes")
    )
    large_groups = materialize(shard_counts.filter("n_lanes > 1"))
    candidates = skew_join(
        members,
        materialize_and_select(offers, "track_uri", "factor", "others", "counts"),
        "track_uri",
    )
    exclusions = barred.selectExpr(
        *group_keys, "array(id) AS others", "array(int(NULL)) AS counts"
    )
    sharded = (
        skew_join(
            union_all([candidates.drop("track_uri"), exclusions]),
            large_groups,
            group_keys,
            "left",
        )
        .fillna({"n_lanes": 1})
        .withColumn(
            "lane",
            F.expr("explode(array_distinct(transform(others, id -> id % n_lanes)))"),
        )
    )
    scores = (
        repartition_by_keys(
            sharded,
            *group_keys,
            "lane",
            grows_to=get_measured_size(members).rows * SIMILAR_TRACKS,
        )
        .selectExpr(
            *keys,
            "lane",
            "n_lanes",
            "factor",
            "inline(arrays_zip(others, counts)) AS (id, n)",
        )
        .filter("id % n_lanes = lane")
        .groupBy(*keys, "lane", "id", F.expr("factor IS NULL AS is_bar"))
        .agg(
            F.expr("sum(factor * n) AS weight"),
            F.expr("bool_or(n IS NULL) AS is_vetoed"),
        )
        .withColumn(
            "is_barred",
            F.bool_or("is_bar").over(Window.partitionBy(*group_keys, "lane", "id")),
        )
        .filter("NOT is_vetoed AND NOT is_barred")
        .select(*keys, "id", "weight")
    )
    return top_k(scores, keys, [F.desc("weight"), "id"], k).select(
        *keys, "pos", "id", "weight"
    )


def decode_candidates(
    ranked: DataFrame, keys: Sequence[str], uri_lookup: DataFrame
) -> DataFrame:
    """Decode ranked ids and fixed-point weights (millionths) into ``(*keys, pos, track_uri, weight)``.

    ``uri_lookup`` maps ``id`` to ``track_uri``.
    """
    with_uris = skew_join(
        ranked, materialize_and_select(uri_lookup, "track_uri", "id"), "id", costly=True
    )
    return with_uris.selectExpr(
        *keys, "pos", "track_uri", f"weight / {MILLION} AS weight"
    )


def extend_playlists(playlists: DataFrame, k: int = 10) -> DataFrame:
    """Recommend ``k`` additional tracks for every corpus playlist as ``(pid, pos, track_uri, weight)``."""
    return TrackCandidates(playlists).for_corpus(k)


def backtest_last_track(playlists: DataFrame, k: int = 10) -> DataFrame:
    """Return ``(pid, hidden_track, known, pos)``: how :func:`extend_playlists` ranks each held-out last track.

    For every playlist with at least two distinct tracks, all occurrences of the last track are held out, and the rest
    is used for training. ``known`` indicates whether the track is still in the training data and so can be recommended.
    """
    holdout_track = F.when(
        F.size(F.array_distinct("uris")) > 1, F.try_element_at("uris", F.lit(-1))
    )
    train = materialize(
        playlists.select("pid", lists.track_uris().alias("uris"))
        .withColumn("hidden_track", holdout_track)
        .withColumn("track_uri", F.expr("array_except(uris, array(hidden_track))"))
        .selectExpr("pid", "hidden_track", "arrays_zip(track_uri) AS tracks")
    )
    holdout = train.filter("hidden_track IS NOT NULL").selectExpr(
        "pid", "hidden_track AS track_uri"
    )
    prefiltered = bloom_prefilter(
        occurrences(train),
        F.array("track_uri"),
        holdout.select("track_uri"),
        "track_uri",
    )
    known_tracks = prefiltered.selectExpr("track_uri", "true AS known").distinct()
    return (
        skew_join(holdout, known_tracks, "track_uri", "left")
        .join(extend_playlists(train, k), ["pid", "track_uri"], "left")
        .selectExpr(
            "pid", "track_uri AS hidden_track", "known IS NOT NULL AS known", "pos"
        )
    )
