"""Incrementally update the stored corpus, rarity factors and recommendations from a change log."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from segue.functions.weights import rarity
from segue.operators.entries import memberships
from segue.operators.ranking import max_row_per_group
from segue.operators.rarity import rarity_factors
from segue.settings import NUMERATOR
from segue.sources.tables import store_table
from segue.sources.versioned import VersionedTable
from segue.workspace import materialize_and_select, materialize, get_measured_size

_VERSION_COLUMNS = ("pid", "revision_id", "modified_at", "deleted", "name", "tracks")


def select_newer_rows(
    table: VersionedTable, updates: DataFrame, order_cols: list[str]
) -> DataFrame:
    """Return the latest update per pid by ``order_cols``, if it is newer than the stored row or the pid is new."""
    latest = materialize(max_row_per_group(updates, ["pid"], order_cols))
    stored = table.lookup(latest.select("pid")).select(
        "pid", F.struct(*order_cols).alias("stored")
    )
    is_newer = F.col("stored").isNull() | (F.struct(*order_cols) > F.col("stored"))
    return latest.join(stored, "pid", "left").filter(is_newer).select(*updates.columns)


class StoredCorpus:
    """The latest revision of each playlist. Tombstones prevent late-arriving older revisions from undoing deletes.

    Revisions are ordered by ``modified_at``, with null treated as oldest. Ties go to the higher ``revision_id``;
    rows from the initial load have none, so they have the lowest precedence in a tie.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.table = VersionedTable(spark, path, ["pid"])

    def start_from(self, playlists: DataFrame) -> None:
        """Initialize the table with ``playlists`` if it does not exist."""
        if self.table.latest is None:
            initial_rows = playlists.selectExpr(
                "*", "bigint(NULL) AS revision_id", "false AS deleted"
            )
            self.table.replace(initial_rows.select(*_VERSION_COLUMNS))

    def merge(self, revisions: DataFrame) -> None:
        """Upsert newer revisions, regardless of input order. No table version is created if none are newer."""
        updates = select_newer_rows(
            self.table,
            revisions.select(*_VERSION_COLUMNS),
            ["modified_at", "revision_id"],
        )
        if get_measured_size(updates := materialize(updates)).rows:
            self.table.upsert(updates, tag=f"merge-{self.table.latest.version + 1}")

    def playlists(self, version: int | None = None) -> DataFrame:
        """Return the playlists that are not deleted."""
        return self.table.scan(version).filter("NOT deleted").drop("deleted")


class StoredFactors:
    """Rarity factors maintained incrementally from a :class:`StoredCorpus`.

    Each version is tagged with its source corpus version, so a refresh picks up all unprocessed
    changes, even if the job stopped between the merge and the refresh.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        corpus: StoredCorpus,
        numerator: int = NUMERATOR,
    ):
        self.table = VersionedTable(spark, path, ["track_uri"])
        self._corpus = corpus
        self._numerator = numerator

    def start(self) -> None:
        """Initialize the table from the current corpus version if it does not exist."""
        if self.table.latest is None:
            version = self._corpus.table.latest.version
            self.table.replace(
                rarity_factors(self._corpus.playlists(version), self._numerator),
                str(version),
            )

    def refresh(self) -> DataFrame:
        """Update the factors to the latest corpus version, processing only the playlists that changed.

        Returns ``(track_uri, old_playlists, new_playlists, factor)`` for the tracks whose playlist count changed.
        """
        version = self._corpus.table.latest.version
        deltas = materialize(self._gains(int(self.table.latest.tag), version))
        stored = self.table.lookup(materialize_and_select(deltas, "track_uri"))
        counts = deltas.join(stored, "track_uri", "left").selectExpr(
            "track_uri",
            "coalesce(n_playlists, 0) AS old_playlists",
            "old_playlists + gain AS new_playlists",
        )
        changes = materialize(
            counts.withColumn("factor", rarity("new_playlists", self._numerator))
        )
        upserts = changes.filter("new_playlists > 0").selectExpr(
            "track_uri", "new_playlists AS n_playlists", "factor"
        )
        self.table.upsert(
            upserts, str(version), removed=changes.filter("new_playlists = 0")
        )
        return changes

    def _gains(self, old_version: int, new_version: int) -> DataFrame:
        changed_pids = materialize(self._corpus.table.keys_changed_since(old_version))

        def get_signed_memberships(version: int, sign: int) -> DataFrame:
            playlists = self._corpus.table.lookup(changed_pids, version).filter(
                "NOT deleted"
            )
            return memberships(playlists).withColumn("sign", F.lit(sign))

        signed_memberships = get_signed_memberships(old_version, -1).union(
            get_signed_memberships(new_version, 1)
        )
        return (
            signed_memberships.groupBy("track_uri")
            .agg(F.sum("sign").alias("gain"))
            .filter("gain != 0")
        )


class StoredLists:
    """The most recently published recommendations ``(pid, pos, track_uri, ...)`` and their change log.

    Each version is tagged with its source corpus version. Its diff is written to ``changes/VERSION`` before
    the version is committed, so a job interrupted at any point can still return the diff when rerun.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.table = VersionedTable(spark, path, ["pid", "pos"])
        self._spark = spark
        self._path = path

    def start(self, build_fn: Callable[[], DataFrame], corpus_version: int = 0) -> None:
        """Initialize the table with the result of ``build_fn`` if it does not exist."""
        self.table.start_from(build_fn, str(corpus_version))

    def renew(self, recommendations: DataFrame, corpus_version: int) -> DataFrame:
        """Store ``recommendations`` unless already at ``corpus_version``; return the latest :func:`diff_lists` rows."""
        if self.table.latest.tag != str(corpus_version):
            recommendations = materialize(recommendations)
            store_table(
                diff_lists(self.table.read(), recommendations),
                self._changes_to(self.table.latest.version + 1),
            )
            self.table.replace(recommendations, str(corpus_version))
        if self.table.latest.version == 0:
            return diff_lists(recommendations.limit(0), recommendations.limit(0))
        return self._spark.read.parquet(self._changes_to(self.table.latest.version))

    def _changes_to(self, version: int) -> str:
        return f"{self._path}/changes/{version}"


def diff_lists(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """``(pid, track_uri, old_pos, new_pos, change)`` for the tracks that were added, removed or moved."""
    old_positions = old_df.selectExpr("pid", "track_uri", "pos AS old_pos")
    new_positions = new_df.selectExpr("pid", "track_uri", "pos AS new_pos")
    change_sql = "CASE WHEN old_pos IS NULL THEN 'added' WHEN new_pos IS NULL THEN 'removed' ELSE 'moved' END"
    return (
        old_positions.join(new_positions, ["pid", "track_uri"], "full")
        .filter("old_pos IS DISTINCT FROM new_pos")
        .withColumn("change", F.expr(change_sql))
    )
