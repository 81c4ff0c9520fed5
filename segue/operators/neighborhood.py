"""The neighbourhood signal: corpus playlists that share seeds with a query vote for their other tracks.

Weights inherit the data type of the input rarity factors, so exact factors give exact scores. If the input has
both ``factor`` and ``exact_factor`` columns, the votes have both ``weight`` and ``exact_weight``.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from segue.functions.weights import weight_desc_sort_keys
from segue.operators.corpus import Corpus
from segue.operators.entries import occurrences, explode_tracks
from segue.operators.joins import skew_join
from segue.operators.ranking import top_tracks, top_k
from segue.operators.scores import (
    partition_by_track,
    tally,
    aggregate_unseen_signals,
    weight_columns,
)
from segue.operators.sieve import lookup_join
from segue.settings import LIST_LENGTH
from segue.workspace import (
    materialize_and_select,
    materialize,
    materialize_with_metrics,
    get_measured_size,
)

MAX_HOT_TRACKS = 10_000

_SMALL_JOB_IN_HITS = 20

# Estimated score rows per query-playlist pair; only affects the number of tasks.
_SCORES_PER_PAIR = 5


def weighted_seeds(queries: DataFrame, factors: DataFrame) -> DataFrame:
    """``(query_pid, track_uri, n_playlists, weight)`` per known seed: its occurrences times its factor."""
    seeds = (
        occurrences(queries)
        .groupBy("pid", "track_uri")
        .agg(F.count("*").alias("times"))
    )
    prefixes = [
        name.removesuffix("factor")
        for name in factors.columns
        if name.endswith("factor")
    ]
    return lookup_join(seeds, factors, "track_uri").selectExpr(
        "pid AS query_pid",
        "track_uri",
        "n_playlists",
        *(f"times * {p}factor AS {p}weight" for p in prefixes),
    )


def find_neighbors(held: DataFrame, seeds: DataFrame) -> DataFrame:
    """Return ``(query_pid, pid, n_shared, similarity)`` for each query-playlist pair with a track in common.

    ``held`` contains the corpus occurrences ``(pid, track_uri)``. ``similarity`` sums the seed weight of every match.
    """
    return (
        skew_join(held, seeds, "track_uri")
        .groupBy("query_pid", "pid")
        .agg(
            F.count_distinct("track_uri").alias("n_shared"),
            F.sum("weight").alias("similarity"),
        )
    )


def count_cooccurrences(
    corpus: Corpus, tracks: DataFrame, among: DataFrame | None = None
) -> DataFrame:
    """Return ``(seed_uri, track_uri, strength)``: the product of both tracks' occurrence counts, summed over playlists.

    ``tracks`` contains the seeds. ``among``, if given, restricts the co-occurring tracks that are counted.
    """
    tracks = materialize_and_select(tracks, "track_uri")
    corpus = corpus.holding(tracks)
    seed_matches = skew_join(corpus.occurrences(), tracks, "track_uri", "semi")
    seed_counts = seed_matches.groupBy("pid", F.col("track_uri").alias("seed_uri")).agg(
        F.count("*").alias("times")
    )
    cooccurrences = corpus.pass_to_tracks(seed_counts)
    if among is not None:
        cooccurrences = skew_join(
            cooccurrences, among, "track_uri", "semi", costly=True
        )
    return cooccurrences.groupBy("seed_uri", "track_uri").agg(
        F.sum("times").alias("strength")
    )


def neighbor_votes(
    corpus: Corpus, seeds: DataFrame, grows_to: int = 0, **extra_columns: Column
) -> DataFrame:
    """Votes ``(pid, track_uris, weight)`` with their ``voter``: a neighbour gives its similarity to each entry."""
    seeds, weight_cols = materialize(seeds), weight_columns(seeds)
    corpus = corpus.holding(seeds, grows_to)
    matches = skew_join(corpus.occurrences(), seeds, "track_uri").groupBy(
        "query_pid", "pid"
    )
    neighbors = matches.agg(
        *(F.sum(name).alias(name) for name in weight_cols)
    ).withColumn("voter", F.col("pid"))
    votes = corpus.with_tracks(neighbors, **extra_columns)
    return votes.selectExpr(
        "query_pid AS pid", "track_uris", *weight_cols, "voter", *extra_columns
    )


def neighborhood_votes(
    corpus: Corpus,
    queries: DataFrame,
    factors: DataFrame,
    hit_pairs: int = 100_000,
    max_hot_tracks: int = MAX_HOT_TRACKS,
) -> DataFrame:
    """Compute the votes of all neighbours for every query.

    A job with many times ``hit_pairs`` query-playlist pairs has too many votes to shuffle. In that case, the
    ``max_hot_tracks`` seeds that produce the most pairs are treated as hot tracks. Each entry is shuffled once by
    track, along with the hot tracks of its playlist. Co-occurrences are then counted and joined to the queries, so
    these votes are generated in the partition that aggregates them. Tracks in at least ``hit_pairs`` playlists are
    pre-aggregated before the shuffle. Both strategies produce the same totals.
    """
    factors = materialize(factors)
    seeds, metrics = materialize_with_metrics(
        weighted_seeds(queries, factors), pairs=F.sum("n_playlists")
    )
    n_pairs = metrics["pairs"] or 0
    if n_pairs < _SMALL_JOB_IN_HITS * hit_pairs:
        return neighbor_votes(corpus, seeds).drop("voter")

    n_scores = n_pairs * _SCORES_PER_PAIR
    hot_tracks = _index_hot_tracks(seeds, max_hot_tracks)
    skewed_tracks = materialize(
        factors.filter(F.col("n_playlists") >= hit_pairs).select("track_uri")
    )

    def shuffle_by_track(
        df: DataFrame, preaggregate: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        if get_measured_size(skewed_tracks).rows:
            aggregated = preaggregate(skew_join(df, skewed_tracks, "track_uri", "semi"))
            df = skew_join(df, skewed_tracks, "track_uri", "anti").unionByName(
                aggregated
            )
        return partition_by_track(df, n_scores)

    def preaggregate_counts(df: DataFrame) -> DataFrame:
        return _count_hot_track_cooccurrences(df).selectExpr(
            "track_uri", "array(hit) AS hits", "strength"
        )

    weight_cols = weight_columns(seeds)
    hot_index = F.broadcast(hot_tracks.withColumnRenamed("track_uri", "seed_uri"))
    hot_seeds = skew_join(seeds, hot_tracks, "track_uri").selectExpr(
        "query_pid AS pid", "track_uri AS seed_uri", *weight_cols
    )
    cooccurrences = _count_hot_track_cooccurrences(
        shuffle_by_track(
            _collect_hot_tracks_per_entry(
                corpus.holding(hot_tracks, n_pairs), hot_index
            ),
            preaggregate_counts,
        )
    )
    hot_votes = skew_join(
        cooccurrences.join(hot_index, "hit").drop("hit"),
        hot_seeds,
        "seed_uri",
        costly=True,
    )
    votes = hot_votes.selectExpr(
        "pid", "track_uri", *(f"{name} * strength AS {name}" for name in weight_cols)
    )
    if get_measured_size(hot_tracks).rows == max_hot_tracks:
        other_votes = neighbor_votes(
            corpus, skew_join(seeds, hot_tracks, "track_uri", "anti"), n_scores
        ).drop("voter")
        votes = votes.unionByName(shuffle_by_track(explode_tracks(other_votes), tally))
    return partition_by_track(votes, n_scores)


def recommend_from_nearest(
    corpus: Corpus,
    queries: DataFrame,
    factors: DataFrame,
    n_neighbors: int,
    k: int = LIST_LENGTH,
) -> DataFrame:
    """Return :func:`top_unseen_tracks` from each query's nearest neighbours only; ties go to the smaller pid."""
    seeds = materialize(weighted_seeds(queries, factors))
    corpus = corpus.holding(seeds)
    neighbors = find_neighbors(corpus.occurrences(), seeds)
    nearest = top_k(
        neighbors,
        ["query_pid"],
        [*weight_desc_sort_keys(neighbors, "similarity"), "pid"],
        n_neighbors,
    )
    votes = corpus.with_tracks(nearest).selectExpr(
        "query_pid AS pid", "track_uris", "similarity AS weight"
    )
    return top_unseen_tracks(votes, queries, k)


def top_unseen_tracks(votes: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """Return ``(pid, pos, track_uri, weight)``: each query's top ``k`` tracks by vote weight, excluding its seeds."""
    scores = aggregate_unseen_signals({"weight": votes}, queries)
    return top_tracks(scores, k).selectExpr(
        "pid", "pos", "track_uri", "double(weight) AS weight"
    )


def _index_hot_tracks(seeds: DataFrame, limit: int) -> DataFrame:
    """Return ``(hit, track_uri)``: a zero-based index of the seeds that produce the most query-playlist pairs."""
    pair_counts = seeds.groupBy("track_uri").agg(F.sum("n_playlists").alias("pairs"))
    hot_tracks = pair_counts.orderBy(F.desc("pairs"), "track_uri").limit(limit)
    return materialize(
        hot_tracks.selectExpr(
            "posexplode(sort_array(collect_list(track_uri))) AS (hit, track_uri)"
        )
    )


def _collect_hot_tracks_per_entry(corpus: Corpus, hot_index: DataFrame) -> DataFrame:
    """Return ``(track_uri, hits, strength)`` per entry, with its playlist's hot track indices, including duplicates."""
    hot_occurrences = (
        corpus.occurrences()
        .withColumnRenamed("track_uri", "seed_uri")
        .join(hot_index, "seed_uri")
    )
    hot_track_lists = hot_occurrences.groupBy("pid").agg(
        F.sort_array(F.collect_list("hit")).alias("hits")
    )
    return corpus.pass_to_tracks(hot_track_lists).selectExpr(
        "track_uri", "hits", "1L AS strength"
    )


def _count_hot_track_cooccurrences(meetings: DataFrame) -> DataFrame:
    """Return ``(track_uri, hit, strength)``: the equivalent of :func:`count_cooccurrences` for indexed hot tracks."""
    exploded = meetings.selectExpr("track_uri", "explode(hits) AS hit", "strength")
    return exploded.groupBy("track_uri", "hit").agg(F.sum("strength").alias("strength"))
