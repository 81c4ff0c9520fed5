"""Cheaper, approximate versions of the exact jobs."""

from pyspark.sql import DataFrame, SparkSession

from segue.jobs.common import read_corpus_and_queries, resolve_output_dir
from segue.operators import rarity, sketches
from segue.operators.corpus import Corpus
from segue.operators.entries import occurrences
from segue.operators.neighbor_sampling import recommend_from_sample
from segue.operators.playlist_search import find_nearest_playlists
from segue.operators.popularity import popular_pool
from segue.plans.recommender import build_score_table
from segue.settings import ALL_DIVISORS, SIGNALS, Settings
from segue.sources.tables import read_table, store_table


def approx_rarity_factors(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate rarity factors for the corpus and ``track_adds`` from sketches stored per track and day.

    Returns ``(track_uri, n_playlists, factor)``. Counts are typically accurate to about 1%.
    """
    base_dir = resolve_output_dir(spark, output_dir)
    corpus_sketches = sketches.build_playlist_sketches(
        occurrences(read_table(spark, data_dir, "playlists"))
    )
    daily_sketches = sketches.build_daily_playlist_sketches(
        read_table(spark, data_dir, "track_adds")
    )
    all_sketches = store_table(
        corpus_sketches, f"{base_dir}/corpus_sketches"
    ).unionByName(
        store_table(
            daily_sketches, f"{base_dir}/daily_sketches", partition_by=["day"]
        ).drop("day")
    )
    return rarity.with_factor(sketches.estimate_playlist_counts(all_sketches))


def approx_popular_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the popularity pool in bounded memory, without counting every long-tail track.

    Returns ``(pos, track_uri, n)``, where the error in ``n`` is at most 1/100,000 of the total entry count.
    """
    return popular_pool(
        sketches.estimate_occurrence_counts(read_table(spark, data_dir, "playlists"))
    )


def approx_neighborhood_top(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the top 500 neighborhood tracks per query by sampling the playlists of popular seeds.

    Returns ``(pid, track_uri, pos, weight)``. Each query's sample grows until its weights are accurate to about 5%.
    """
    playlists, queries = read_corpus_and_queries(spark, data_dir)
    recommendations = recommend_from_sample(
        Corpus(playlists), queries, rarity.rarity_factors(playlists)
    )
    return recommendations.select("pid", "track_uri", "pos", "weight")


def approx_similar_playlists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each playlist's ten approximate nearest neighbors without comparing all pairs that share a popular track.

    Returns ``(pid, other_pid, similarity)``. Neighbor selection is approximate, but the similarities are exact.
    """
    return find_nearest_playlists(read_table(spark, data_dir, "playlists"))


def approx_signal_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each signal's weight percentiles to help choose divisors that put the signals on a common scale.

    Returns ``(signal_name, percentile, n, weight)`` for the 10th, 50th, 90th and 99th percentiles.
    """
    scores = build_score_table(
        *read_corpus_and_queries(spark, data_dir), Settings(divisors=ALL_DIVISORS)
    )
    return sketches.estimate_signal_percentiles(scores, SIGNALS)
