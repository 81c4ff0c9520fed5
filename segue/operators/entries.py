"""Flattened views of playlists. A playlist is one row with a unique ``pid`` and a ``tracks`` array."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def drop_track_attributes(playlists: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Drop the album and artist fields from ``tracks`` to reduce shuffle and storage size."""
    return playlists.selectExpr(
        "pid", *passthrough_columns, "arrays_zip(tracks.track_uri) AS tracks"
    )


def entries(playlists: DataFrame) -> DataFrame:
    """Return one ``(pid, pos, track_uri, album_uri, artist_uri)`` row per array element, including nulls."""
    exploded = playlists.select("pid", F.posexplode("tracks").alias("pos", "entry"))
    return exploded.select("pid", "pos", "entry.*")


def occurrences(playlists: DataFrame) -> DataFrame:
    """One row ``(pid, track_uri)`` per occurrence of a track in a playlist."""
    return playlists.selectExpr("pid", "explode(tracks.track_uri) AS track_uri").filter(
        "track_uri IS NOT NULL"
    )


def memberships(playlists: DataFrame) -> DataFrame:
    """The distinct pairs ``(pid, track_uri)``; repeats are dropped inside each row, without a shuffle."""
    pairs = playlists.selectExpr(
        "pid", "explode(array_distinct(tracks.track_uri)) AS track_uri"
    )
    return pairs.filter("track_uri IS NOT NULL")


def explode_tracks(track_lists: DataFrame) -> DataFrame:
    """Explode the ``track_uris`` array into one row per non-null ``track_uri``."""
    exploded = track_lists.withColumn("track_uri", F.explode("track_uris")).drop(
        "track_uris"
    )
    return exploded.filter("track_uri IS NOT NULL")


def transitions(playlists: DataFrame, distance: int = 1) -> DataFrame:
    """One row ``(pid, track_uri, next_uri)`` for every two different tracks that lie ``distance`` places apart."""
    shifted = playlists.selectExpr(
        "pid",
        "tracks.track_uri AS track_uri",
        f"slice(tracks.track_uri, {distance + 1}, array_size(tracks.track_uri)) AS next_uri",
    )
    return shifted.selectExpr("pid", "inline(arrays_zip(track_uri, next_uri))").filter(
        "track_uri != next_uri"
    )
