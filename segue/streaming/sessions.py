"""Sessionize track-add events and suggest tracks for each playlist session."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from segue.operators.entries import memberships
from segue.operators.extension import TrackCandidates, top_candidates, decode_candidates
from segue.operators.joins import sized_join, skew_join
from segue.streaming.base import TableStream
from segue.workspace import materialize_and_select, materialize

_SESSION_KEYS = ["pid", "session_start"]
_SLOT_KEYS = ["pid", "slot"]


class SessionSuggestions(TableStream):
    """Maintains ``(pid, session_start, pos, track_uri, weight)``: new tracks similar to those added in each session.

    A session ends after more than ``gap_minutes`` of inactivity. Late events are never dropped and can move a session's
    start or merge two sessions. The adds are therefore stored in a table, and each batch recomputes
    the affected sessions and retracts their previous suggestions. The required corpus data is written
    to lookup tables on the first run.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        playlists: DataFrame,
        k: int = 5,
        gap_minutes: int = 30,
    ):
        super().__init__(spark, folder)
        self._playlists = playlists
        self._k = k
        self._gap_micros = gap_minutes * 60 * 10**6
        self._offers = self.open_table("offer_lists", ["track_uri"])
        self._names = self.open_table("track_names", ["id"])
        self._held = self.open_table("held_ids", ["pid", "id"])
        self._adds = self.open_table("adds", [*_SLOT_KEYS, "added_at", "track_uri"])
        self._suggestions = self.open_table("suggestions", [*_SESSION_KEYS, "pos"])

    def prepare(self, source_df: DataFrame) -> DataFrame:
        adds = source_df.select(
            "pid", self._slot("added_at").alias("slot"), "added_at", "track_uri"
        ).dropna()
        self._offers.start_from(lambda: TrackCandidates(self._playlists).table)
        track_ids = self._offers.read().select("id", "track_uri")
        self._names.start_from(lambda: track_ids)
        self._held.start_from(
            lambda: skew_join(
                memberships(self._playlists), track_ids, "track_uri"
            ).select("pid", "id")
        )
        self._adds.create_if_missing(adds.schema)
        self._suggestions.create_if_missing(
            "pid bigint, session_start timestamp_ltz, pos int, track_uri string, weight double"
        )
        return adds

    def apply(self, batch_df: DataFrame, tag: str) -> None:
        self._adds.upsert(batch_df.distinct(), tag)
        pids = materialize(batch_df.select("pid").distinct())
        slots = self._touched_sessions(self._adds.lookup(pids), batch_df)

        adds = self._adds.lookup(materialize_and_select(slots, *_SLOT_KEYS))
        session_tracks = materialize(
            skew_join(adds, slots, _SLOT_KEYS, costly=True)
            .select(*_SESSION_KEYS, "track_uri")
            .distinct()
        )
        candidates = self._offers.lookup(session_tracks.select("track_uri").distinct())
        top_k_df = materialize(
            top_candidates(
                session_tracks,
                _SESSION_KEYS,
                candidates,
                self._k,
                barred=self._held.lookup(pids),
            )
        )
        suggestions = decode_candidates(
            top_k_df,
            _SESSION_KEYS,
            self._names.lookup(top_k_df.select("id").distinct()),
        )

        existing_suggestions = self._suggestions.lookup(pids).withColumn(
            "slot", self._slot("session_start")
        )
        stale_suggestions = sized_join(
            existing_suggestions,
            materialize_and_select(slots, *_SLOT_KEYS),
            _SLOT_KEYS,
            "semi",
        )
        self._suggestions.upsert(suggestions, tag, removed=stale_suggestions)

    def result(self) -> DataFrame:
        return self._suggestions.read()

    def _touched_sessions(
        self, history_df: DataFrame, batch_df: DataFrame
    ) -> DataFrame:
        """Return ``(pid, slot, session_start)`` for all slots of the sessions that have an add in ``batch_df``.

        A slot is a tumbling window as long as the session gap, so all its adds belong to one session. Sessionizing
        slots instead of events limits the work to a few dozen rows per playlist per day, regardless of event volume.
        """
        slots = (
            history_df.withColumn("is_new", F.lit(False))
            .unionByName(batch_df.withColumn("is_new", F.lit(True)))
            .groupBy(*_SLOT_KEYS)
            .agg(
                F.min("added_at").alias("first"),
                F.max("added_at").alias("last"),
                F.max("is_new").alias("is_new"),
            )
        )
        playlist_window = Window.partitionBy("pid").orderBy("slot")
        idle_micros = F.unix_micros("first") - F.unix_micros(
            F.lag("last").over(playlist_window)
        )
        return materialize(
            slots.withColumn(
                "opening",
                F.when(
                    idle_micros.isNull() | (idle_micros > self._gap_micros),
                    F.col("first"),
                ),
            )
            .withColumn("session_start", F.max("opening").over(playlist_window))
            .withColumn(
                "is_touched", F.max("is_new").over(Window.partitionBy(*_SESSION_KEYS))
            )
            .filter("is_touched")
            .select(*_SLOT_KEYS, "session_start")
        )

    def _slot(self, timestamp_col: str) -> Column:
        micros = F.unix_micros(timestamp_col)
        return micros - F.pmod(micros, self._gap_micros)
