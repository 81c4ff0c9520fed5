"""Offline evaluation and diagnostics for recommendations."""

from pyspark.sql import DataFrame, SparkSession

from segue.jobs.common import read_corpus_and_queries
from segue.operators import extension
from segue.plans import diagnostics, experiments
from segue.plans.recommender import Recommender
from segue.sources.tables import read_table


def evaluate_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each query's recommendations against ``holdout_tracks``.

    Returns ``(pid, n_truth, n_hits, r_precision, ndcg, first_hit)`` for queries that have holdout tracks.
    """
    playlists, queries = read_corpus_and_queries(spark, data_dir)
    recommender = Recommender(playlists)
    candidates, ground_truth = experiments.prepare(
        recommender, queries, read_table(spark, data_dir, "holdout_tracks")
    )
    return ground_truth.judge(recommender.best(candidates))


def evaluate_by_scenario(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean ranking metrics grouped by title presence and seed count.

    Returns ``(has_title, min_seeds, n_queries, r_precision, artist_precision, ndcg, clicks)``. ``artist_precision``
    credits artist matches, and ``clicks`` counts the result pages before the first hit.
    """
    playlists, queries = read_corpus_and_queries(spark, data_dir)
    return experiments.by_scenario(
        Recommender(playlists), queries, read_table(spark, data_dir, "holdout_tracks")
    )


def compare_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each individual signal and both blends on queries with no, few or many seeds.

    Returns ``(variant, seed_band, n_queries, r_precision, ndcg)``. An empty recommendation list scores 0.
    """
    holdout = read_table(spark, data_dir, "holdout_tracks")
    return experiments.compare_signals(
        *read_corpus_and_queries(spark, data_dir), holdout
    )


def tune_blend_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a grid search for the best album and artist weights.

    Returns ``(album_weight, artist_weight, r_precision, ndcg, is_best)`` for all pairs of 0, 0.25, 1 and 4.
    """
    holdout = read_table(spark, data_dir, "holdout_tracks")
    return experiments.tune_attribute_weights(
        *read_corpus_and_queries(spark, data_dir), holdout
    )


def signal_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which signals contribute to each query's list and whether it is short or padded with popular tracks.

    Returns ``(pid, n_known_seeds, n_candidates, n_listed, n_neighborhood, n_title, n_filler, first_filler)``.
    """
    playlists, queries = read_corpus_and_queries(spark, data_dir)
    return diagnostics.compute_signal_coverage(Recommender(playlists), queries)


def explain_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the seed track and title term that contribute most to each recommendation.

    Returns ``(pid, pos, track_uri, top_seed, seed_weight, top_term, term_weight)``, with nulls where no seed or term
    contributed.
    """
    playlists, queries = read_corpus_and_queries(spark, data_dir)
    return diagnostics.explain(Recommender(playlists), queries)


def recommendation_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the catalog coverage and popularity bias of the recommendations.

    Returns ``(band, n_tracks, n_recommended, n_slots, slot_share, entry_share)``, with tracks bucketed by playlist
    count in powers of two.
    """
    playlists, queries = read_corpus_and_queries(spark, data_dir)
    return diagnostics.compute_exposure(Recommender(playlists), queries)


def backtest_last_track(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold out each playlist's last track and check whether it is recommended. No labels are required.

    Returns ``(pid, hidden_track, known, pos)``. ``pos`` is null unless the track is in the top ten recommendations.
    """
    return extension.backtest_last_track(read_table(spark, data_dir, "playlists"))
