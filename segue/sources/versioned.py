"""Crash-safe upserts on plain Parquet: the table stays readable if a job fails at any point."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from segue.operators.joins import sized_join, skew_join
from segue.operators.partitioning import task_count
from segue.operators.ranking import max_row_per_group
from segue.operators.sieve import bloom_prefilter, bloom_anti_join
from segue.sources import folders
from segue.sources.tables import store_table
from segue.workspace import materialize_with_metrics

_VERSIONS_PER_SHELF = 100

# Every bucket count divides this value, so hashing the keys once gives their buckets in every commit.
_MAX_BUCKETS = 1 << 14


class Commit(NamedTuple):
    """A commit directory: a full ``snapshot``, the ``changes`` of one upsert, or a ``digest`` of compacted changes."""

    version: int
    kind: str
    buckets: int
    tag: str


class VersionedTable:
    """A keyed merge-on-read table stored as a snapshot plus later changes, with one Parquet directory per version.

    An upsert writes only the changed rows. A commit becomes visible once its write completes, so partial writes are
    never read. Nothing is ever deleted, so earlier versions stay readable. Concurrent writers are not supported.

    Snapshots and digests are partitioned by a hash bucket of the first key column, about one per shuffle partition,
    and sorted by key. A :meth:`lookup` reads only the buckets of its keys.

    Every write has a ``tag`` that identifies its origin, such as a micro-batch. An upsert whose tag is
    already committed is a no-op, which makes replays after a failure idempotent.

    Args:
        max_pending: number of pending commits that triggers compaction into one digest.
        rewrite_share: ratio of pending bytes to snapshot bytes at which compaction writes a new snapshot instead.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str],
        max_pending: int = 32,
        rewrite_share: float = 0.1,
    ):
        self._spark = spark
        self._path = path
        self._key = list(key)
        self._max_pending = max_pending
        self._rewrite_share = rewrite_share
        self._schema: StructType | None = None
        self._known: list[Commit] = []
        self._is_held = False

    @contextmanager
    def held(self) -> Iterator[None]:
        """Cache the commit listing for the duration of the block. No other writer may commit in the meantime."""
        self._commits()
        self._is_held = True
        try:
            yield
        finally:
            self._is_held = False

    @property
    def latest(self) -> Commit | None:
        """The latest completed commit, or None if the table does not exist yet."""
        return max(self._commits(), default=None)

    def create_if_missing(self, schema: StructType | str) -> None:
        """Create an empty table with ``schema`` if the table does not exist."""
        fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        null_columns = (
            F.lit(None).cast(field.dataType).alias(field.name) for field in fields
        )
        self.start_from(lambda: self._spark.range(0).select(*null_columns))

    def start_from(
        self, build_df: Callable[[], DataFrame], tag: str = "initial"
    ) -> None:
        """Initialize the table with the result of ``build_df`` if the table does not exist."""
        if self.latest is None:
            self.replace(build_df(), tag)

    def replace(self, df: DataFrame, tag: str = "initial") -> None:
        """Write ``df`` as a new snapshot version, creating the table if needed. The schema is fixed at creation."""
        latest = self.latest
        if latest is None:
            # Store the schema separately: an empty partitioned write leaves no file to infer it from.
            self._schema = store_table(df.limit(0), f"{self._path}/columns").schema
        self._store_in_buckets(df, latest.version + 1 if latest else 0, "snapshot", tag)

    def upsert(self, df: DataFrame, tag: str, removed: DataFrame | None = None) -> None:
        """Delete the keys in ``removed``, then insert or update the rows of ``df``, whose keys must be unique."""
        snapshot, pending = self._parts()
        if any(commit.tag == tag for commit in self._known):
            return
        commit = Commit(max([snapshot, *pending]).version + 1, "changes", 0, tag)
        changes = df.withColumn("_present", F.lit(True))
        if removed is not None:
            tombstones = removed.select(*self._key, F.lit(False).alias("_present"))
            changes = changes.unionByName(tombstones, allowMissingColumns=True)
        self._store(changes.withColumn("_version", F.lit(commit.version)), commit)
        if len(pending) + 1 >= self._max_pending:
            self._compact(snapshot, [*pending, commit])

    def read(self, version: int | None = None) -> DataFrame:
        """Read the table as of ``version``, which defaults to the latest."""
        return self._rows(version, lambda df: df)

    def scan(self, version: int | None = None) -> DataFrame:
        """Like :meth:`read`, but for wide rows: prefilter on the changed keys to avoid shuffling unchanged rows."""
        return self._rows(version, lambda df: df, sifted=True)

    def lookup(self, keys: DataFrame, version: int | None = None) -> DataFrame:
        """Return the rows matching ``keys``, which must include the first key column and may include the others."""
        keys, metrics = materialize_with_metrics(
            keys, buckets=F.collect_set(self._bucket(_MAX_BUCKETS))
        )
        join = sized_join if set(keys.columns) == set(self._key) else skew_join
        return self._rows(
            version, lambda df: join(df, keys, keys.columns, "semi"), metrics["buckets"]
        )

    def rough_lookup(self, keys: DataFrame) -> DataFrame:
        """Bloom-filter the scan to rows whose first key column is in ``keys``. May return false positives."""
        keys, metrics = materialize_with_metrics(
            keys, buckets=F.collect_set(self._bucket(_MAX_BUCKETS))
        )
        bucket_key = self._key[0]
        values = F.array(F.col(bucket_key).try_cast(keys.schema[bucket_key].dataType))
        return self._rows(
            None,
            lambda df: bloom_prefilter(df, values, keys, bucket_key),
            metrics["buckets"],
        )

    def keys_changed_since(self, version: int) -> DataFrame:
        """Return the distinct keys whose rows may differ between ``version`` and the latest version."""
        later_commits = [
            commit for commit in self._commits() if commit.version > version
        ]
        upserts = [commit for commit in later_commits if commit.kind == "changes"]
        if not later_commits:
            return self.read().select(*self._key).limit(0)
        was_replaced = len(upserts) < later_commits[-1].version - version
        changed_df = (
            self.read(version).union(self.read())
            if was_replaced
            else self._load(upserts)
        )
        return changed_df.select(*self._key).distinct()

    def _rows(
        self,
        version: int | None,
        filter_rows: Callable[[DataFrame], DataFrame],
        buckets: list[int] | None = None,
        sifted: bool = False,
    ) -> DataFrame:
        snapshot, pending = self._parts(version)
        df = filter_rows(self._load([snapshot], buckets))
        if pending:
            changes = filter_rows(self._load(pending, buckets))
            unchanged = (
                bloom_anti_join(df, changes.select(*self._key))
                if sifted
                else df.join(changes, self._key, "anti")
            )
            df = unchanged.unionByName(self._newest(changes).filter("_present"))
        return df.select(*self._schema.fieldNames())

    def _compact(self, snapshot: Commit, pending: list[Commit]) -> None:
        snapshot_bytes, *pending_bytes = (
            folders.total_bytes(self._spark, self._folder(commit))
            for commit in [snapshot, *pending]
        )
        if sum(pending_bytes) >= self._rewrite_share * snapshot_bytes:
            self._store_in_buckets(
                self.read(), pending[-1].version, "snapshot", pending[-1].tag
            )
        else:
            self._store_in_buckets(
                self._newest(self._load(pending)),
                pending[-1].version,
                "digest",
                pending[-1].tag,
            )

    def _newest(self, changes: DataFrame) -> DataFrame:
        return max_row_per_group(changes, self._key, ["_version", "_present"])

    def _store_in_buckets(
        self, df: DataFrame, version: int, kind: str, tag: str
    ) -> None:
        buckets = min(1 << (task_count(self._spark) - 1).bit_length(), _MAX_BUCKETS)
        # Rebalancing splits a bucket skewed by a hot key across several tasks.
        bucketed_df = df.withColumn("bucket", self._bucket(buckets)).hint(
            "rebalance", "bucket"
        )
        self._store(
            bucketed_df.sortWithinPartitions("bucket", *self._key),
            Commit(version, kind, buckets, tag),
        )

    def _store(self, df: DataFrame, commit: Commit) -> None:
        store_table(
            df, self._folder(commit), partition_by=["bucket"] if commit.buckets else []
        )
        self._known = [*self._known, commit]

    def _bucket(self, buckets: int) -> Column:
        key_field = self._fields()[self._key[0]]
        return F.pmod(
            F.xxhash64(F.col(key_field.name).cast(key_field.dataType)), F.lit(buckets)
        ).cast("int")

    def _fields(self) -> StructType:
        if self._schema is None:
            self._schema = self._spark.read.parquet(f"{self._path}/columns").schema
        return self._schema

    def _load(
        self, commits: list[Commit], buckets: list[int] | None = None
    ) -> DataFrame:
        read_schema = (
            StructType(list(self._fields()))
            .add("_present", "boolean")
            .add("_version", "integer")
        )

        def build_path_glob(commit: Commit) -> str:
            if not commit.buckets:
                return self._folder(commit)
            selected_buckets = (
                ["*"]
                if buckets is None
                else sorted({bucket % commit.buckets for bucket in buckets})
            )
            # Pruned buckets are never listed. The success marker is not read, but ensures the glob always matches.
            names = [
                folders.SUCCESS_MARKER,
                *(f"bucket={bucket}" for bucket in selected_buckets),
            ]
            return f"{self._folder(commit)}/{{{','.join(names)}}}"

        return self._spark.read.schema(read_schema).parquet(
            *map(build_path_glob, commits)
        )

    def _parts(self, version: int | None = None) -> tuple[Commit, list[Commit]]:
        """Return the latest snapshot as of ``version`` and its pending commits (latest digest and later changes)."""
        snapshot, pending = None, []
        for commit in self._commits():
            if version is not None and commit.version > version:
                break
            if commit.kind == "snapshot":
                snapshot, pending = commit, []
            else:
                pending = [commit] if commit.kind == "digest" else [*pending, commit]
        if snapshot is None:
            raise FileNotFoundError(f"there is no table at {self._path}")
        return snapshot, pending

    def _commits(self) -> list[Commit]:
        """List completed commits across the numbered shard directories. Shards known to be full are not relisted."""
        if self._is_held:
            return self._known
        shard = self._known[-1].version // _VERSIONS_PER_SHELF if self._known else 0
        commits = [
            commit
            for commit in self._known
            if commit.version < shard * _VERSIONS_PER_SHELF
        ]
        while names := folders.finished_children(self._spark, f"{self._path}/{shard}"):
            parts = (name.split(".", 3) for name in names)
            commits += sorted(
                Commit(int(version), kind, int(buckets), tag)
                for version, kind, buckets, tag in parts
            )
            shard += 1
        self._known = commits
        return commits

    def _folder(self, commit: Commit) -> str:
        shard = commit.version // _VERSIONS_PER_SHELF
        return f"{self._path}/{shard}/{commit.version:010d}.{commit.kind}.{commit.buckets}.{commit.tag}"
