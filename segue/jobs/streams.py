"""Streaming jobs that process all currently available input files, stop, and return the resulting state.

Rerunning a job with the same ``output_dir`` processes only new files. To run a stream
continuously, call ``start`` on its class in :mod:`segue.streaming`.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from segue.functions import lists
from segue.jobs.common import resolve_output_dir
from segue.plans.recommender import Recommender
from segue.sources.tables import read_table, stream_table
from segue.streaming.answers import QueryRecommendationStream
from segue.streaming.corpus import RevisionUpserts
from segue.streaming.counts import ArtistAffinity, LiveFactors, TrendingTracks
from segue.streaming.sessions import SessionSuggestions


def stream_recommendations(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Generate recommendations once for each incoming query playlist.

    Returns ``(pid, n_tracks, track_list)`` with the same recommendations as the main job; a list may be empty.
    """
    recommender = Recommender(read_table(spark, data_dir, "playlists"))
    stream = QueryRecommendationStream(
        spark, f"{resolve_output_dir(spark, output_dir)}/query_answers", recommender
    )
    return stream.catch_up(stream_table(spark, data_dir, "query_playlists"))


def stream_revision_upserts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert possibly late or duplicate revisions into the stored corpus, keeping deletions as tombstones.

    Returns ``(pid, revision_id, modified_at, deleted, name, track_list)`` for the latest version of each playlist.
    """
    playlists = read_table(spark, data_dir, "playlists")
    stream = RevisionUpserts(
        spark, f"{resolve_output_dir(spark, output_dir)}/revision_upserts", playlists
    )
    is_active = ~F.col("deleted")
    return stream.catch_up(stream_table(spark, data_dir, "playlist_revisions")).select(
        "pid",
        "revision_id",
        "modified_at",
        "deleted",
        F.when(is_active, F.col("name")).alias("name"),
        F.when(is_active, lists.track_list()).alias("track_list"),
    )


def stream_rarity_factors(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update rarity factors and popularity counts as tracks are added to playlists.

    Returns ``(track_uri, n_occurrences, n_playlists, factor)`` over the corpus and all add events so far.
    """
    playlists = read_table(spark, data_dir, "playlists")
    stream = LiveFactors(
        spark, f"{resolve_output_dir(spark, output_dir)}/live_factors", playlists
    )
    return stream.catch_up(stream_table(spark, data_dir, "track_adds"))


def stream_trending_tracks(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain a trending pool of the 750 most added tracks per three-day window.

    Returns ``(window_start, pos, track_uri, n)``; events that arrive more than a day late are dropped.
    """
    stream = TrendingTracks(
        spark, f"{resolve_output_dir(spark, output_dir)}/trending_tracks"
    )
    return stream.catch_up(stream_table(spark, data_dir, "track_adds"))


def stream_artist_affinity(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Detect when a playlist reaches the affinity threshold for an artist as tracks are added.

    Returns ``(pid, artist_uri, n, factor_sum, reached_at)``, where ``reached_at`` is the time of the second add event.
    """
    playlists = read_table(spark, data_dir, "playlists")
    stream = ArtistAffinity(
        spark, f"{resolve_output_dir(spark, output_dir)}/artist_affinity", playlists
    )
    return stream.catch_up(stream_table(spark, data_dir, "track_adds"))


def stream_session_suggestions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Suggest five tracks after each session of additions to a playlist.

    Returns ``(pid, session_start, pos, track_uri, weight)``; an inactivity gap of over 30 minutes closes a session.
    """
    playlists = read_table(spark, data_dir, "playlists")
    stream = SessionSuggestions(
        spark, f"{resolve_output_dir(spark, output_dir)}/session_suggestions", playlists
    )
    return stream.catch_up(stream_table(spark, data_dir, "track_adds"))
