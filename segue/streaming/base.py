"""Shared streaming infrastructure: one folder for tables and checkpoints, and exactly-once writes."""

import warnings
from abc import ABC, abstractmethod
from collections.abc import Iterator, Sequence
from contextlib import ExitStack, contextmanager
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from segue.operators.partitioning import task_count
from segue.sources.versioned import VersionedTable
from segue.workspace import materialize

_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)
_start_lock = Lock()


class TableStream(ABC):
    """Base class for streaming queries that incrementally update stored tables.

    The tables and the query's checkpoint are stored in ``folder``, so a new instance on the same folder resumes
    where the previous one stopped. Spark then replays the uncommitted batch with the same tag, which
    :class:`VersionedTable` applies at most once.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self.tables: list[VersionedTable] = []

    def open_table(self, name: str, key: Sequence[str]) -> VersionedTable:
        """Open a table and register it in :attr:`tables`, so its versions are listed only once per batch."""
        self.tables.append(VersionedTable(self.spark, f"{self.folder}/{name}", key))
        return self.tables[-1]

    def start(self, source_df: DataFrame, **trigger: str | bool) -> StreamingQuery:
        """Start the query on ``source_df``, passing ``trigger`` to ``DataStreamWriter.trigger``."""
        writer = (
            self.prepare(source_df)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .foreachBatch(self._take)
        )
        with _stream_defaults(self.spark):
            return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self, source_df: DataFrame) -> DataFrame:
        """Process all data currently available in ``source_df``, stop, and return :meth:`result`.

        Warns if the ``horizon`` watermark dropped any late rows.
        """
        query = self.start(source_df, availableNow=True)
        query.awaitTermination()
        state_operators = (
            operator
            for progress in query.recentProgress
            for operator in progress.stateOperators
        )
        if dropped := sum(
            operator.numRowsDroppedByWatermark for operator in state_operators
        ):
            warnings.warn(
                f"{dropped} rows came later than the horizon and were dropped",
                stacklevel=2,
            )
        return self.result()

    @abstractmethod
    def prepare(self, source_df: DataFrame) -> DataFrame:
        """Create any missing tables and return the stream whose micro-batches are passed to :meth:`apply`."""

    @abstractmethod
    def apply(self, batch_df: DataFrame, tag: str) -> None:
        """Write one micro-batch to the tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the main table."""

    def _take(self, batch_df: DataFrame, batch_id: int) -> None:
        with ExitStack() as stack:
            for table in self.tables:
                stack.enter_context(table.held())
            # Materializing reads the batch exactly once and commits its streaming state, even if the upsert is skipped.
            self.apply(materialize(batch_df), f"batch-{batch_id}")


def deduplicate_adds(adds: DataFrame, horizon: str | None) -> DataFrame:
    """Drop duplicate events from a stream of track adds.

    Without ``horizon``, every id stays in state and no row is dropped as late. If the source is out of
    ``received_at`` order by at most a known interval, e.g. ``"7 days"``, pass it as the watermark delay so that old
    ids expire. Later rows are dropped and counted as ``numRowsDroppedByWatermark`` in the query progress.
    """
    if horizon is None:
        return adds.dropDuplicates(["add_id"])
    return adds.withWatermark("received_at", horizon).dropDuplicates(
        ["add_id", "received_at"]
    )


@contextmanager
def _stream_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset session configs while a starting query copies them.

    State grows with the input, so it is stored on disk in RocksDB rather than on the heap.
    """
    defaults = {
        "spark.sql.streaming.stateStore.providerClass": _ROCKSDB_PROVIDER,
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
        "spark.sql.shuffle.partitions": str(task_count(spark)),
    }
    with _start_lock:
        unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
        for key in unset_keys:
            spark.conf.set(key, defaults[key])
        try:
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)
