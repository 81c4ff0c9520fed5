"""Streaming aggregations over track-add events: rarity, trends and artist affinity.

``horizon`` sets the watermark that bounds each stream's state; see :func:`segue.streaming.base.deduplicate_adds`.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from segue.functions.time import utc_day
from segue.operators import rarity
from segue.operators.entries import memberships
from segue.operators.joins import skew_join
from segue.operators.ranking import top_tracks, top_k
from segue.settings import NUMERATOR, POOL_SIZE
from segue.streaming.base import TableStream, deduplicate_adds
from segue.workspace import materialize_and_select, materialize


class LiveFactors(TableStream):
    """Incrementally maintains ``(track_uri, n_occurrences, n_playlists, factor)``, initialized from ``playlists``.

    A second table stores the known playlist-track pairs, so only the first add of a track to a playlist
    increments ``n_playlists``. Each batch looks up and writes only the playlists and tracks it contains.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        playlists: DataFrame,
        numerator: int = NUMERATOR,
        horizon: str | None = None,
    ):
        super().__init__(spark, folder)
        self._playlists = playlists
        self._numerator = numerator
        self._horizon = horizon
        self._factors = self.open_table("factors", ["track_uri"])
        self._pairs = self.open_table("pairs", ["pid", "track_uri"])

    def prepare(self, source_df: DataFrame) -> DataFrame:
        self._pairs.start_from(lambda: memberships(self._playlists))
        self._factors.start_from(
            lambda: rarity.with_factor(
                rarity.track_counts(self._playlists), self._numerator
            )
        )
        return deduplicate_adds(
            source_df.filter("track_uri IS NOT NULL"), self._horizon
        ).select("pid", "track_uri")

    def apply(self, batch_df: DataFrame, tag: str) -> None:
        add_counts = materialize(batch_df.groupBy("pid", "track_uri").count())
        pairs = materialize_and_select(add_counts, "pid", "track_uri")
        new_pairs = materialize(
            pairs.join(self._pairs.lookup(pairs), ["pid", "track_uri"], "anti")
        )

        existing_factors = self._factors.lookup(
            add_counts.select("track_uri").distinct()
        )
        counts = (
            existing_factors.select("track_uri", "n_occurrences", "n_playlists")
            .union(add_counts.selectExpr("track_uri", "count", "0"))
            .union(new_pairs.selectExpr("track_uri", "0", "1"))
            .groupBy("track_uri")
            .agg(
                F.sum("n_occurrences").alias("n_occurrences"),
                F.sum("n_playlists").alias("n_playlists"),
            )
        )
        # Write the pairs last: a replay must still see them as new until the factors are committed.
        self._factors.upsert(rarity.with_factor(counts, self._numerator), tag)
        self._pairs.upsert(new_pairs, tag)

    def result(self) -> DataFrame:
        return self._factors.read()


class TrendingTracks(TableStream):
    """Maintains ``(window_start, pos, track_uri, n)``: the most added tracks in windows sliding by one UTC day.

    Adds are windowed by event (device) time and dropped if received more than ``max_delay_hours`` later. The result
    includes windows that are still open.
    """

    output_mode = "update"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        pool_size: int = POOL_SIZE,
        window_days: int = 3,
        max_delay_hours: int = 24,
        horizon: str | None = None,
    ):
        super().__init__(spark, folder)
        self._pool_size = pool_size
        self._window = f"{window_days} days"
        self._max_delay_hours = max_delay_hours
        self._horizon = horizon
        self._pools = self.open_table("pools", ["window_start", "pos"])

    def prepare(self, source_df: DataFrame) -> DataFrame:
        self._pools.create_if_missing(
            "window_start date, pos int, track_uri string, n bigint"
        )
        # Use epoch microseconds: adding an interval to a timestamp would depend on DST in the session time zone.
        delay_micros = F.unix_micros("received_at") - F.unix_micros("added_at")
        on_time_df = source_df.filter("track_uri IS NOT NULL").filter(
            delay_micros <= self._max_delay_hours * 3600 * 10**6
        )
        if self._horizon is not None:
            on_time_df = on_time_df.withWatermark(
                "added_at", f"{self._horizon} {self._max_delay_hours} hours"
            )
        return (
            on_time_df.dropDuplicates(["add_id", "added_at"])
            .groupBy(F.window("added_at", self._window, "1 day"), "track_uri")
            .agg(F.count("*").alias("n"))
            .select(utc_day("window.start").alias("window_start"), "track_uri", "n")
        )

    def apply(self, batch_df: DataFrame, tag: str) -> None:
        # Counts never decrease, so a track can enter a pool only in a batch that increases its count.
        existing_pools = self._pools.lookup(
            batch_df.select("window_start").distinct()
        ).select(*batch_df.columns)
        counts = (
            existing_pools.union(batch_df)
            .groupBy("window_start", "track_uri")
            .agg(F.max("n").alias("n"))
        )
        self._pools.upsert(
            top_tracks(counts, self._pool_size, "n", ["window_start"]), tag
        )

    def result(self) -> DataFrame:
        return self._pools.read()


class ArtistAffinity(TableStream):
    """Maintains ``(pid, artist_uri, n, factor_sum, reached_at)`` for artists added to a playlist at least twice.

    Only tracks present in ``playlists`` are counted. ``reached_at`` is the event (device) time of the second add. The
    two earliest timestamps are stored per playlist and artist, so a late event can still update it.
    """

    _KEY = ["pid", "artist_uri"]

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        playlists: DataFrame,
        numerator: int = NUMERATOR,
        horizon: str | None = None,
    ):
        super().__init__(spark, folder)
        self._factors = self.open_table("factors", ["track_uri"])
        self._factors.start_from(
            lambda: rarity.rarity_factors(playlists, numerator).select(
                "track_uri", "factor"
            )
        )
        self._horizon = horizon
        self._tallies = self.open_table("tallies", self._KEY)

    def prepare(self, source_df: DataFrame) -> DataFrame:
        self._tallies.create_if_missing(
            "pid bigint, artist_uri string, n bigint, factor_sum double, earliest array<timestamp_ltz>"
        )
        valid_df = source_df.dropna(subset=["track_uri", "artist_uri", "added_at"])
        return deduplicate_adds(valid_df, self._horizon).select(
            "add_id", *self._KEY, "track_uri", "added_at"
        )

    def apply(self, batch_df: DataFrame, tag: str) -> None:
        factors = self._factors.lookup(batch_df.select("track_uri").distinct())
        increments = skew_join(batch_df, factors, "track_uri").selectExpr(
            *self._KEY, "1L AS n", "factor AS factor_sum", "array(added_at) AS earliest"
        )
        combined = materialize(
            increments.unionByName(
                self._tallies.lookup(batch_df.select(*self._KEY).distinct())
            )
        )
        sums = combined.groupBy(*self._KEY).agg(
            F.sum("n").alias("n"), F.sum("factor_sum").alias("factor_sum")
        )
        first_two = top_k(
            combined.select(*self._KEY, F.explode("earliest").alias("at")),
            self._KEY,
            ["at"],
            2,
        )
        earliest_times = first_two.groupBy(*self._KEY).agg(
            F.sort_array(F.collect_list("at")).alias("earliest")
        )
        self._tallies.upsert(sums.join(earliest_times, self._KEY), tag)

    def result(self) -> DataFrame:
        repeat_artists = self._tallies.read().filter("n >= 2")
        return repeat_artists.selectExpr(
            *self._KEY, "n", "factor_sum", "get(earliest, 1) AS reached_at"
        )
