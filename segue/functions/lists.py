"""Column expressions for a playlist's ``tracks`` column, an array of nullable entries."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def track_uris() -> Column:
    """Return the track URIs in playlist order, keeping duplicates and dropping nulls. The array is never null."""
    return F.expr("coalesce(array_compact(tracks.track_uri), array())")


def track_set() -> Column:
    """Return the playlist's distinct track URIs. The array is never null."""
    return F.array_distinct(track_uris())


def entry_count() -> Column:
    """Return the number of entries, including nulls, or 0 if the array is null."""
    return F.expr("coalesce(array_size(tracks), 0)")


def track_list() -> Column:
    """Return the playlist's track URIs as a comma-separated string."""
    return F.array_join(track_uris(), ",")


def summary() -> tuple[Column, Column]:
    """Return the ``n_entries`` and ``track_list`` columns that summarize a playlist in reports."""
    return entry_count().alias("n_entries"), track_list().alias("track_list")
