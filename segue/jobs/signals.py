"""Jobs that compute the individual scoring signals and their intermediate tables.

Jobs that need rarity factors read them from ``factors_path`` (default: the table in ``output_dir``) and never overwrite
them. They write factors only if ``output_dir`` has none yet; use :func:`track_rarity_factors` to recompute them.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from segue.concurrency import run_concurrently
from segue.jobs.common import (
    union_with_role,
    read_corpus_and_queries,
    resolve_output_dir,
)
from segue.operators import attributes, neighborhood, popularity, rarity
from segue.operators.corpus import Corpus
from segue.operators.entries import entries, occurrences
from segue.operators.joins import union_all
from segue.operators.scores import tally
from segue.plans.recommender import build_score_table
from segue.plans.staged import StageStore
from segue.plans.upkeep import StoredCorpus
from segue.settings import ALL_DIVISORS, Settings
from segue.sources.tables import read_table, store_table
from segue.workspace import materialize


def playlist_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode corpus and query playlists into one row per entry, with its zero-based position.

    Returns ``(role, pid, pos, track_uri, album_uri, artist_uri)``; duplicates and null entries are preserved.
    """
    return union_with_role(*map(entries, read_corpus_and_queries(spark, data_dir)))


def track_rarity_factors(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute each track's rarity factor from its playlist count and store the factors for the scoring jobs.

    Returns ``(track_uri, n_playlists, factor)``; duplicates within a playlist count once.
    """
    factors = rarity.rarity_factors(read_table(spark, data_dir, "playlists"))
    return store_table(
        factors, f"{resolve_output_dir(spark, output_dir)}/rarity_factors"
    )


def neighbor_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the similarity between queries and corpus playlists from the rarity of their shared tracks.

    Returns ``(query_pid, pid, n_shared, similarity)`` for every pair with a track in common.
    """
    playlists, queries = read_corpus_and_queries(spark, data_dir)
    seeds = neighborhood.weighted_seeds(queries, rarity.rarity_factors(playlists))
    return neighborhood.find_neighbors(occurrences(playlists), seeds)


def neighborhood_scores(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    factors_path: str | None = None,
) -> DataFrame:
    """Score tracks from the playlists that share a query's seeds and store the untruncated scores.

    Returns ``(pid, track_uri, weight)``, seeds included. Duplicate counts multiply across the query, match and vote.
    The stored table also includes ``exact_weight``, which is used to blend recommendations.
    """
    return _scoring_job("neighborhood", spark, data_dir, output_dir, factors_path)


def popular_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the candidate pool of the 750 most frequent tracks.

    Returns ``(pos, track_uri, n)``, where ``n`` includes duplicates within a playlist.
    """
    return popularity.popular_pool(
        popularity.occurrence_counts(read_table(spark, data_dir, "playlists"))
    )


def popularity_scores(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute and store rank-based scores for the popular tracks not already in each query.

    Returns ``(pid, track_uri, weight)`` with 500 points for rank 1; tracks tied on frequency get equal points.
    """
    queries = read_table(spark, data_dir, "query_playlists")
    scores = popularity.popularity_votes(queries, popular_tracks(spark, data_dir))
    return store_table(
        scores, f"{resolve_output_dir(spark, output_dir)}/popularity_scores"
    )


def seed_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rarity sum and seed share of each album and artist that recurs among a query's seeds.

    Returns ``(pid, kind, uri, n, factor_sum, share)``; seeds missing from the corpus are ignored.
    """
    playlists, queries = read_corpus_and_queries(spark, data_dir)
    return attributes.with_seed_share(
        attributes.compute_affinities(queries, rarity.rarity_factors(playlists)),
        queries,
    )


def attribute_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each album and artist in the corpus to its tracks.

    Returns distinct ``(kind, uri, track_uri)`` rows.
    """
    return attributes.catalog(read_table(spark, data_dir, "playlists"))


def album_scores(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    factors_path: str | None = None,
) -> DataFrame:
    """Score the tracks of each album that appears at least twice in a query and store the scores.

    Returns ``(pid, track_uri, weight)``, seeds included; each track gets the sum of the album's seed rarity factors.
    """
    return _scoring_job("album", spark, data_dir, output_dir, factors_path)


def artist_scores(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    factors_path: str | None = None,
) -> DataFrame:
    """Score the tracks of each artist that appears at least twice in a query and store the scores.

    Returns ``(pid, track_uri, weight)``, seeds included; each track gets the sum of the artist's seed rarity factors.
    """
    return _scoring_job("artist", spark, data_dir, output_dir, factors_path)


def score_with_stored_factors(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    factors_path: str | None = None,
) -> DataFrame:
    """Compute neighborhood, album and artist scores on the revised corpus using the stored pre-revision factors.

    Returns ``(signal_name, pid, track_uri, weight)``. Any seed with a stored factor counts, regardless of revisions.
    """
    output_root = resolve_output_dir(spark, output_dir)
    playlists, queries = read_corpus_and_queries(spark, data_dir)
    factors = materialize(_stored_factors(playlists, output_root, factors_path))
    corpus = StoredCorpus(spark, f"{output_root}/corpus")
    corpus.start_from(playlists)
    corpus.merge(read_table(spark, data_dir, "playlist_revisions"))
    revised_playlists = corpus.playlists()

    def score_signal(signal: str) -> DataFrame:
        return _store_scores(
            signal, revised_playlists, queries, factors, output_root
        ).selectExpr(f"'{signal}' AS signal_name", "*")

    return union_all(
        run_concurrently(
            spark,
            *(
                partial(score_signal, signal)
                for signal in ("neighborhood", *attributes.ATTRIBUTE_KINDS)
            ),
        )
    )


def blend_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute untruncated blended scores, seeds included, with their neighborhood, title and popularity components.

    Returns ``(pid, track_uri, neighborhood, title, popularity, weight)``; a signal without a score is null.
    """
    return build_score_table(*read_corpus_and_queries(spark, data_dir), Settings())


def blend_all_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute untruncated blended scores and all five components, with the album and artist signals enabled.

    Returns the columns of :func:`blend_scores`, with ``album`` and ``artist`` before ``weight``.
    """
    return build_score_table(
        *read_corpus_and_queries(spark, data_dir), Settings(divisors=ALL_DIVISORS)
    )


def _scoring_job(
    signal: str,
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    factors_path: str | None,
) -> DataFrame:
    output_root = resolve_output_dir(spark, output_dir)
    playlists, queries = read_corpus_and_queries(spark, data_dir)
    return _store_scores(
        signal,
        playlists,
        queries,
        _stored_factors(playlists, output_root, factors_path),
        output_root,
    )


def _stored_factors(
    playlists: DataFrame, output_root: str, factors_path: str | None
) -> DataFrame:
    spark = playlists.sparkSession
    if factors_path is not None:
        return spark.read.parquet(factors_path)
    return StageStore(spark, output_root).get(
        "rarity_factors", lambda: rarity.rarity_factors(playlists)
    )


def _store_scores(
    signal: str,
    playlists: DataFrame,
    queries: DataFrame,
    factors: DataFrame,
    output_root: str,
) -> DataFrame:
    if signal == "neighborhood":
        votes = neighborhood.neighborhood_votes(
            Corpus(playlists), queries, rarity.with_both_factor_types(factors)
        )
    else:
        votes = attributes.attribute_votes(playlists, queries, factors, (signal,))[
            signal
        ]
    return store_table(tally(votes), f"{output_root}/{signal}_scores").drop(
        "exact_weight"
    )
