"""Streams that update the corpus from incoming JSON files or a change log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from segue.plans.upkeep import StoredCorpus, select_newer_rows
from segue.sources import deliveries
from segue.sources.tables import store_table
from segue.streaming.base import TableStream
from segue.workspace import materialize, get_measured_size


class SliceIngest(TableStream):
    """Upserts the latest record for each playlist that :func:`deliveries.stream_files` reads from ``inbox``.

    Records are ordered by file name, then position in the file, regardless of arrival order. Unreadable files and
    playlists without an id are quarantined under ``set_aside`` in the stream's folder. A zero-byte file triggers a
    batch in Spark but produces no row, so each batch lists ``inbox`` to detect such files.
    """

    def __init__(self, spark: SparkSession, folder: str, inbox: str):
        super().__init__(spark, folder)
        self._inbox = inbox
        self._playlists = self.open_table("playlists", ["pid"])
        self._zero_byte_files = self.open_table("zero_byte_files", ["file_name"])

    def prepare(self, source_df: DataFrame) -> DataFrame:
        exploded_df = deliveries.explode_playlists(source_df)
        self._playlists.create_if_missing(
            deliveries.filter_valid_playlists(exploded_df).schema
        )
        self._zero_byte_files.create_if_missing("file_name string, batch string")
        return exploded_df

    def apply(self, batch_df: DataFrame, tag: str) -> None:
        empty_files = deliveries.FileListing(self.spark, self._inbox).zero_byte_files()
        known_empty_files = self._zero_byte_files.read().filter(F.col("batch") != tag)
        empty_files = materialize(
            empty_files.join(known_empty_files, "file_name", "anti")
        )
        rejected_df = deliveries.set_aside(batch_df).unionByName(
            deliveries.explode_playlists(empty_files)
        )
        store_table(rejected_df, f"{self.folder}/set_aside/batch={tag}")
        self._playlists.upsert(
            select_newer_rows(
                self._playlists,
                deliveries.filter_valid_playlists(batch_df),
                ["file_name", "idx"],
            ),
            tag,
        )
        if get_measured_size(empty_files).rows:
            self._zero_byte_files.upsert(
                empty_files.select("file_name", F.lit(tag).alias("batch")), tag
            )

    def result(self) -> DataFrame:
        return self._playlists.read()

    def set_aside(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/set_aside")


class RevisionUpserts(TableStream):
    """Merges a stream of playlist revisions into a :class:`StoredCorpus` initialized from ``playlists``.

    The table is the only state, so no revision is dropped as late. The result includes tombstones for deletions.
    """

    def __init__(self, spark: SparkSession, folder: str, playlists: DataFrame):
        super().__init__(spark, folder)
        self.corpus = StoredCorpus(spark, f"{folder}/corpus")
        self.tables.append(self.corpus.table)
        self._playlists = playlists

    def prepare(self, source_df: DataFrame) -> DataFrame:
        self.corpus.start_from(self._playlists)
        return source_df

    def apply(self, batch_df: DataFrame, tag: str) -> None:
        self.corpus.merge(batch_df)

    def result(self) -> DataFrame:
        return self.corpus.table.read()
