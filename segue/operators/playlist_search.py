"""Approximate nearest neighbour search over all playlists in the corpus.

The similarity measure is the same as for the neighbourhood signal and is dominated by rare tracks, so all playlists
that share a rare track are compared. Playlists that share a common track are hashed into buckets and compared only
within each bucket, which bounds the work per entry regardless of track popularity. The few playlists that repeat
such a track most often (``is_champion``) can gain the most similarity from it and are replicated to all its buckets.

Bucketing alone is not enough for playlists without rare tracks, so recall is estimated against an exact search for a
small sample of playlists. While recall is below the target, another round sorts the playlists containing each track
by weighted MinHashes of their other tracks, which groups similar playlists, and computes their exact similarities.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from segue.concurrency import run_concurrently
from segue.functions.kernels import nearest_in_runs
from segue.operators.cooccurrence import Cooccurrence
from segue.operators.entries import drop_track_attributes, occurrences
from segue.operators.joins import keyed_join, sized_join, skew_join
from segue.operators.partitioning import repartition_by_keys, task_count
from segue.operators.ranking import top_k
from segue.operators.rarity import rarity_factors
from segue.settings import NUMERATOR
from segue.workspace import materialize_and_select, materialize, get_measured_size

_BUCKETS_PER_ROUND = 32
_MIN_HASHES = 4
_ROUNDING_TOLERANCE = 1e-9


def find_nearest_playlists(
    playlists: DataFrame,
    k: int = 10,
    target_recall: float = 0.95,
    sample_size: int = 300,
    bucket_size: int = 200,
    numerator: int = NUMERATOR,
) -> DataFrame:
    """Return ``(pid, other_pid, similarity)`` for the approximate ``k`` nearest neighbours of each playlist.

    Only neighbour selection is approximate; each similarity covers all shared tracks. The search continues until it
    reaches ``target_recall`` on ``sample_size`` sampled playlists, so ``bucket_size`` only sets the work per round.
    """
    factors = materialize(
        rarity_factors(playlists, numerator).withColumn(
            "track", F.monotonically_increasing_id()
        )
    )
    repeat_counts = (
        occurrences(repartition_by_keys(drop_track_attributes(playlists), "pid"))
        .groupBy("pid", "track_uri")
        .agg(F.count("*").alias("times"))
    )
    playlist_tracks = materialize(
        skew_join(repeat_counts, factors, "track_uri")
        .filter("n_playlists > 1")
        .withColumn("n_buckets", F.ceil(F.col("n_playlists") / bucket_size))
        .withColumn("bucket", F.expr("pmod(xxhash64(pid, track_uri), n_buckets)"))
        .drop("track_uri", "n_playlists")
    )
    neighbors, thresholds = run_concurrently(
        playlists.sparkSession,
        lambda: _best(_find_neighbors_by_shared_buckets(playlist_tracks, k), k),
        lambda: _compute_exact_thresholds(playlist_tracks, k, sample_size),
    )
    vectors = _build_vectors(playlist_tracks)
    n_rounds = 0
    while _measure_recall(neighbors, thresholds) < target_recall:
        vectors = materialize(vectors)
        n_rounds = n_rounds + 1
        candidates = neighbors.union(
            _find_neighbors_by_content(vectors, k, bucket_size, n_rounds)
        )
        neighbors = _best(
            candidates.groupBy("pid", "other_pid").agg(
                F.max("similarity").alias("similarity")
            ),
            k,
        )
    return neighbors


def _best(pairs: DataFrame, k: int) -> DataFrame:
    return materialize(
        top_k(pairs, ["pid"], [F.desc("similarity"), "other_pid"], k).drop("pos")
    )


def _compute_exact_thresholds(
    playlist_tracks: DataFrame, k: int, sample_size: int
) -> DataFrame:
    """Return ``(pid, wanted, bar)``: the size and minimum similarity of each sampled playlist's exact top ``k``."""
    sample_pids = (
        playlist_tracks.select("pid")
        .distinct()
        .orderBy(F.xxhash64("pid"))
        .limit(sample_size)
    )
    sample_tracks = sized_join(playlist_tracks, sample_pids, "pid", "semi").selectExpr(
        "pid", "track", "times * factor AS weight"
    )
    matches = skew_join(
        playlist_tracks.selectExpr("pid AS other_pid", "track", "times"),
        sample_tracks,
        "track",
    ).filter("pid != other_pid")
    nearest = _best(
        matches.groupBy("pid", "other_pid").agg(
            F.expr("sum(times * weight) AS similarity")
        ),
        k,
    )
    return materialize(
        nearest.groupBy("pid").agg(
            F.count("*").alias("wanted"), F.min("similarity").alias("bar")
        )
    )


def _measure_recall(neighbors: DataFrame, thresholds: DataFrame) -> float:
    n_correct = (
        sized_join(neighbors, thresholds, "pid")
        .filter(F.col("similarity") >= F.col("bar") * (1 - _ROUNDING_TOLERANCE))
        .count()
    )
    n_expected = thresholds.agg(F.sum("wanted")).first()[0]
    return n_correct / n_expected if n_expected else 1


def _build_vectors(playlist_tracks: DataFrame) -> DataFrame:
    """Build a sparse vector (``tracks``, ``values``) per playlist; the dot product of two is their similarity.

    The ``held`` column contains the same entries as an array of structs.
    """
    return (
        playlist_tracks.groupBy("pid")
        .agg(
            F.expr(
                "collect_list(struct(track, factor, times * sqrt(factor) AS value)) AS h"
            )
        )
        .selectExpr("pid", "h.track AS tracks", "h.value AS values", "h AS held")
    )


def _find_neighbors_by_content(
    vectors: DataFrame, k: int, bucket_size: int, seed: int
) -> DataFrame:
    """Resample each playlist's tracks and find its nearest neighbours among nearby playlists in MinHash order."""

    def build_sample_expr(salt: int | str, count: int) -> str:
        # Weighted sampling with exponential keys, consistent across playlists; rarer tracks are more likely picks.
        sample_key = (
            f"-ln((pmod(xxhash64(t.track, {salt}), {2**52}) + 1) / {2**52}) / t.factor"
        )
        return f"slice(sort_array(transform(held, t -> struct({sample_key} AS time, t.track))).track, 1, {count})"

    entries = vectors.withColumn(
        "track", F.expr(f"explode({build_sample_expr(seed, _BUCKETS_PER_ROUND)})")
    )
    other_tracks = F.expr(
        f"array_remove({build_sample_expr(f'track, {seed}', _MIN_HASHES + 1)}, track)"
    )
    signature = F.transform(
        other_tracks, lambda other: F.xxhash64(other, "track", F.lit(seed))
    )
    with_sort_keys = entries.withColumns(
        {"company": signature, "lot": F.xxhash64("pid", "track", F.lit(seed))}
    ).drop("held")
    sort_keys = ["track", "company", "lot"]
    sorted_entries = with_sort_keys.repartitionByRange(
        task_count(vectors.sparkSession), *sort_keys
    ).sortWithinPartitions(sort_keys)
    schema = "pid bigint, other_pid bigint, similarity double"
    return sorted_entries.mapInArrow(
        lambda batches: nearest_in_runs(batches, bucket_size, k), schema
    )


def _find_neighbors_by_shared_buckets(playlist_tracks: DataFrame, k: int) -> DataFrame:
    """Return each playlist's top ``2 * k`` candidates by bucket overlap, with their exact similarity."""
    common_tracks = playlist_tracks.filter("n_buckets > 1")
    top_repeaters = materialize(
        top_k(
            common_tracks.filter("times > 1"),
            ["track"],
            [F.desc("times"), "pid"],
            k + 1,
        )
    )
    cooccurrence = Cooccurrence(_build_buckets(playlist_tracks, top_repeaters))
    candidates = cooccurrence.named(cooccurrence.closest(2 * k))
    pairs = candidates.selectExpr(
        "item AS pid", "other_item AS other_pid", "overlap AS similarity"
    )
    flagged_tracks = sized_join(
        common_tracks,
        materialize_and_select(top_repeaters, "pid", "track", "true AS is_champion"),
        ["pid", "track"],
        "left",
    )
    return _add_missed_tracks(pairs, flagged_tracks)


def _build_buckets(playlist_tracks: DataFrame, top_repeaters: DataFrame) -> DataFrame:
    """Return ``(items, times, is_guest, weight)`` for each bucket of each track; ``is_guest`` marks replicas."""
    columns = ("track", "factor", "pid", "times")
    originals = playlist_tracks.selectExpr(*columns, "bucket", "false AS is_guest")
    replicas = top_repeaters.selectExpr(
        *columns, "explode(array_remove(sequence(0, n_buckets - 1), bucket))", "true"
    )
    return (
        originals.union(replicas)
        .groupBy("track", "bucket", "factor")
        .agg(F.expr("collect_list(struct(pid, times, is_guest)) AS holders"))
        .selectExpr(
            "holders.pid AS items",
            "holders.times",
            "holders.is_guest",
            "factor AS weight",
        )
    )


def _add_missed_tracks(pairs: DataFrame, common_tracks: DataFrame) -> DataFrame:
    """Add to each pair's similarity the shared common tracks for which the playlists were in different buckets.

    Each playlist's track arrays are shuffled to its few candidates. The reverse join order would shuffle a copy
    of a long playlist for every playlist that selected it.
    """
    grouped = common_tracks.groupBy("pid").agg(
        F.expr("collect_list(struct(track, times, factor, bucket, is_champion)) AS h")
    )
    track_arrays = materialize(
        grouped.select(
            "pid", "h.track", "h.times", "h.factor", "h.bucket", "h.is_champion"
        )
    )
    own_arrays = materialize_and_select(
        track_arrays,
        "pid",
        "track",
        *(f"CAST({name} AS array<int>) AS {name}" for name in ("times", "bucket")),
    )
    other_arrays = materialize_and_select(
        track_arrays,
        *(f"{column} AS other_{column}" for column in track_arrays.columns),
    )
    pairs = materialize(pairs)
    key_frequencies = pairs.groupBy("other_pid").agg(
        F.count("*") / max(get_measured_size(pairs).rows, 1)
    )
    joined = keyed_join(
        keyed_join(pairs, own_arrays, "pid", "left"),
        other_arrays,
        "other_pid",
        "left",
        shares=key_frequencies,
    )

    indices = "struct(array_position(track, t) - 1 AS own, array_position(other_track, t) - 1 AS other)"
    shared_indices = f"transform(array_intersect(track, other_track), t -> {indices})"
    already_counted = (
        "bucket[at.own] = other_bucket[at.other] OR other_is_champion[at.other]"
    )
    missed_weight = f"if({already_counted}, 0, times[at.own] * other_times[at.other] * other_factor[at.other])"
    exact_similarity = f"coalesce(aggregate({shared_indices}, similarity, (total, at) -> total + {missed_weight}), similarity)"
    return joined.selectExpr("pid", "other_pid", f"{exact_similarity} AS similarity")
