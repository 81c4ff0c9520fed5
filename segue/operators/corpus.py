"""Corpus partitioning for fan-out joins, which propagate playlist-level rows to each track of the playlist."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from segue.concurrency import computed_once
from segue.functions import text
from segue.operators.entries import explode_tracks
from segue.operators.joins import sized_join
from segue.operators.partitioning import repartition_by_keys
from segue.operators.sieve import bloom_prefilter
from segue.workspace import materialize, materialize_with_metrics, get_measured_size

CHUNK_LENGTH = 2000


class CorpusStats:
    """Corpus-wide statistics used for scoring, computed with one scan and one shuffle.

    Attributes:
        tracks: ``(track_uri, n_occurrences, n_playlists)``.
        tokens: the distinct ``token`` values of the playlist titles.
        longest: the maximum length among playlists with at least one track.
    """

    def __init__(self, playlists: DataFrame):
        key_arrays = F.array(
            "tracks.track_uri",
            F.array_distinct("tracks.track_uri"),
            text.tokens("name"),
        )
        key_counts, metrics = materialize_with_metrics(
            playlists.select(F.posexplode(key_arrays).alias("part", "keys"))
            .selectExpr(
                "part", "if(part = 0, size(keys), 0) AS length", "explode(keys) AS key"
            )
            .filter("key IS NOT NULL")
            .groupBy(F.expr("part = 2 AS is_token"), "key")
            .agg(
                *map(
                    F.expr,
                    (
                        "count_if(part = 0) AS n",
                        "count_if(part = 1) AS n_sets",
                        "max(length) AS length",
                    ),
                )
            ),
            longest=F.max("length"),
        )
        tracks = key_counts.filter("NOT is_token")
        self.tracks = tracks.selectExpr(
            "key AS track_uri", "n AS n_occurrences", "n_sets AS n_playlists"
        )
        self.tokens = key_counts.filter("is_token").selectExpr("key AS token")
        self.longest: int = metrics["longest"] or 0


class Corpus:
    """Playlists whose track lists are shuffled once by ``pid``; use :meth:`holding` to filter before the shuffle.

    The shuffle moves one row per playlist, so hot tracks cannot skew it. Joins, per-playlist aggregations and the
    fan-out to tracks then run within each partition. A very long playlist is a neighbour of nearly every query,
    so playlists longer than ``piece_length`` are split into chunks and distributed across tasks. Finding them
    requires a scan, unless ``longest`` is given and within that limit. ``grows_to`` is the estimated row count
    after the fan-out; a large value increases the number of partitions.
    """

    def __init__(
        self,
        playlists: DataFrame,
        piece_length: int = CHUNK_LENGTH,
        longest: int | None = None,
        grows_to: int = 0,
    ):
        self.playlists = playlists
        self._piece_length = piece_length
        self._known_longest = longest
        self._grows_to = grows_to
        track_lists = playlists.selectExpr("pid", "tracks.track_uri AS track_uris")
        self._lists = track_lists.filter("pid IS NOT NULL AND size(track_uris) > 0")
        self._last_piece = f"(size(track_uris) - 1) div {piece_length}"

    def holding(self, tracks: DataFrame, grows_to: int = 0) -> "Corpus":
        """Bloom-filter the scan to playlists containing any of ``tracks``; a few false positives may remain."""
        matching_playlists = bloom_prefilter(
            self.playlists, F.col("tracks.track_uri"), tracks, "track_uri"
        )
        return Corpus(matching_playlists, self._piece_length, self.longest, grows_to)

    @computed_once
    def longest(self) -> int:
        """An upper bound on the number of entries in a playlist."""
        if self._known_longest is not None:
            return self._known_longest
        return self._lists.agg(F.max(F.size("track_uris"))).first()[0] or 0

    @computed_once
    def long_playlists(self) -> DataFrame:
        """``(pid, last_piece)`` for the playlists that are split into chunks; usually empty."""
        return materialize(
            self._lists.selectExpr("pid", f"{self._last_piece} AS last_piece").filter(
                "last_piece > 0"
            )
        )

    def occurrences(self) -> DataFrame:
        """One row ``(pid, track_uri)`` per occurrence of a track."""
        return explode_tracks(self._laid_out().drop("piece"))

    def with_tracks(
        self, playlist_rows: DataFrame, **extra_columns: Column
    ) -> DataFrame:
        """Replace each row's ``pid`` with the playlist's ``track_uris``; a split playlist yields one row per chunk.

        ``extra_columns`` are expressions over ``track_uris``, evaluated once per track list and added to the result.
        """
        join_keys = ["pid"]
        if self._is_cut():
            join_keys.append("piece")
            with_last_chunk = sized_join(
                playlist_rows, self.long_playlists, "pid", "left"
            )
            chunk_index = F.expr("explode(sequence(0, coalesce(last_piece, 0)))")
            playlist_rows = with_last_chunk.withColumn("piece", chunk_index).drop(
                "last_piece"
            )
        return playlist_rows.join(
            self._laid_out().withColumns(extra_columns).hint("merge"), join_keys
        ).drop(*join_keys)

    def pass_to_tracks(self, playlist_rows: DataFrame) -> DataFrame:
        """Repeat each row for every track occurrence in its playlist, replacing ``pid`` with ``track_uri``."""
        return explode_tracks(self.with_tracks(playlist_rows))

    def _is_cut(self) -> bool:
        return (
            self.longest > self._piece_length
            and get_measured_size(self.long_playlists).rows > 0
        )

    def _laid_out(self) -> DataFrame:
        if not self._is_cut():
            return repartition_by_keys(self._lists, "pid", grows_to=self._grows_to)
        indexed = self._lists.withColumn(
            "piece", F.expr(f"explode(sequence(0, {self._last_piece}))")
        )
        chunk = F.expr(
            f"slice(track_uris, piece * {self._piece_length} + 1, {self._piece_length})"
        )
        return repartition_by_keys(
            indexed.withColumn("track_uris", chunk),
            "pid",
            "piece",
            grows_to=self._grows_to,
        )
