"""Ingest raw playlists from folders of files that each contain one JSON document.

A document looks like ``{"playlists": [{"pid": 1, "name": "...", "num_samples": 2, "tracks": [...]}]}`` and
may span multiple lines. Unknown fields are ignored. A malformed file is rejected entirely. As usual in Spark,
files whose names start with ``_`` or ``.`` are skipped, which is useful for in-progress uploads.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from segue.functions.text import is_blank
from segue.operators.ranking import max_row_per_group
from segue.sources import folders
from segue.sources.tables import TRACKS_TYPE, store_table
from segue.workspace import materialize

PLAYLIST_SCHEMA = (
    f"pid: bigint, name: string, num_samples: bigint, tracks: {TRACKS_TYPE}"
)

# Spark's JSON parser stops after the first value. Wrapping the body in two sentinels forces a full parse, so
# trailing content is flagged as malformed. The sentinels contain the body's hash, so the body cannot forge them.
_ENVELOPE_SQL = """concat('{"documents": [{"seal": "', seal, '"}, ', body, ', {"seal": "', seal, '"}]}')"""
_ENVELOPE_SCHEMA = f"documents array<struct<seal: string, playlists: array<struct<{PLAYLIST_SCHEMA}>>>>, damage string"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "damage",
}

_COMPRESSED_SUFFIX_PATTERN = r"\.(bz2|deflate|gz|lz4|snappy|zst)\z"


class FileListing:
    """A snapshot listing of the files in a folder or matching a glob pattern.

    Attributes:
        files: ``(file_name, length, modified_at)`` for each non-empty file; file contents are not read.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark, self._folder = spark, folder
        self._scan = spark.read.format("binaryFile").load(folder)
        self._names = folders.get_input_paths(self._scan).select(
            _decode_file_name("substring_index(path, '/', -1)")
        )
        self.files = self._scan.select(
            _decode_file_name(),
            "length",
            F.col("modificationTime").alias("modified_at"),
        )

    def zero_byte_files(self) -> DataFrame:
        """Return ``(file_name, body)`` for zero-byte files, which Spark's file scans and streams skip."""
        return self._names.join(self.files, "file_name", "anti").withColumn(
            "body", F.lit("")
        )

    def bodies(self) -> DataFrame:
        """Return ``(file_name, body)`` per file. Decompression requires the text source, which relists the files."""
        if self._names.filter(
            F.col("file_name").rlike(_COMPRESSED_SUFFIX_PATTERN)
        ).isEmpty():
            contents = self._scan.select(
                _decode_file_name(), F.col("content").cast("string").alias("body")
            )
        else:
            contents = _select_name_and_body(
                self._spark.read.text(self._folder, wholetext=True)
            )
        return contents.unionByName(self.zero_byte_files())


def read_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read ``(file_name, body)`` for every file in a folder or matching a glob pattern."""
    return FileListing(spark, folder).bodies()


def stream_files(spark: SparkSession, folder: str, **options: str) -> DataFrame:
    """Stream ``(file_name, body)`` for each non-empty file as it arrives; files must be added atomically."""
    return _select_name_and_body(
        spark.readStream.options(**options).text(folder, wholetext=True)
    )


def parse_files(files: DataFrame) -> DataFrame:
    """Parse each file into ``(file_name, status, playlists)``; ``playlists`` is null unless ``status`` is ``ok``.

    The other statuses are ``empty``, ``malformed`` and ``no_playlists``.
    """
    envelope = F.from_json(
        F.expr(_ENVELOPE_SQL), _ENVELOPE_SCHEMA, _STRICT_JSON_OPTIONS
    )
    has_valid_sentinels = "size(documents) = 3 AND get(documents, 0).seal = seal AND get(documents, 2).seal = seal"
    status_sql = f"""CASE WHEN is_empty THEN 'empty'
                      WHEN damage IS NOT NULL OR ({has_valid_sentinels}) IS NOT TRUE THEN 'malformed'
                      WHEN documents[1].playlists IS NULL THEN 'no_playlists'
                      ELSE 'ok' END"""
    return (
        files.withColumn("seal", F.hex(F.xxhash64("body")))
        .select(
            "file_name",
            "seal",
            is_blank(F.col("body")).alias("is_empty"),
            F.inline(F.array(envelope)),
        )
        .withColumn("status", F.expr(status_sql))
        .selectExpr(
            "file_name",
            "status",
            "if(status = 'ok', documents[1].playlists, NULL) AS playlists",
        )
    )


def explode_playlists(files: DataFrame) -> DataFrame:
    """Return one row ``(file_name, idx, pid, name, num_samples, tracks, status)`` per playlist or unreadable file.

    ``idx`` is the playlist's position in its file. A playlist without a pid has the status ``no_pid``.
    """
    return (
        parse_files(files)
        .selectExpr(
            "file_name", "status", "posexplode_outer(playlists) AS (idx, playlist)"
        )
        .filter("status != 'ok' OR idx IS NOT NULL")
        .withColumn(
            "status",
            F.expr("if(status = 'ok' AND playlist.pid IS NULL, 'no_pid', status)"),
        )
        .select("file_name", "idx", "playlist.*", "status")
    )


def ingest(files: DataFrame, path: str) -> DataFrame:
    """Overwrite ``path`` with the output of :func:`explode_playlists` in a single pass, partitioned by status."""
    return store_table(explode_playlists(files), path, partition_by=["status"])


def filter_valid_playlists(exploded_df: DataFrame) -> DataFrame:
    return exploded_df.filter("status = 'ok'").drop("status")


def set_aside(exploded_df: DataFrame) -> DataFrame:
    """Return the rejected records: unreadable files and playlists without a pid."""
    return exploded_df.filter("status != 'ok'")


def deduplicate_playlists(playlists: DataFrame) -> DataFrame:
    """Deduplicate valid playlists by pid, keeping the last by file name and then by position in the file."""
    return max_row_per_group(playlists, ["pid"], ["file_name", "idx"])


def audit_files(files: DataFrame) -> DataFrame:
    """Return each file's ``status`` and its counts of playlists that lack a pid, are superseded or are usable."""
    parsed = materialize(
        parse_files(files).selectExpr("file_name", "status", "playlists.pid AS pids")
    )
    usable_counts = (
        parsed.selectExpr("file_name", "explode(pids) AS pid")
        .filter("pid IS NOT NULL")
        .groupBy("pid")
        .agg(F.max("file_name").alias("file_name"))
        .groupBy("file_name")
        .agg(F.count("*").alias("n_usable"))
    )
    file_stats = parsed.selectExpr(
        "file_name",
        "status",
        "bigint(array_size(pids)) AS n_playlists",
        "bigint(array_size(filter(pids, pid -> pid IS NULL))) AS n_without_pid",
    )
    return (
        file_stats.join(usable_counts, "file_name", "left")
        .fillna(0)
        .selectExpr(
            *file_stats.columns,
            "n_playlists - n_without_pid - n_usable AS n_superseded",
            "n_usable",
        )
    )


def _select_name_and_body(files: DataFrame) -> DataFrame:
    return files.select(_decode_file_name(), F.col("value").alias("body"))


def _decode_file_name(encoded_expr: str = "_metadata.file_name") -> Column:
    # Spark percent-encodes file names. Escape literal plus signs so url_decode does not turn them into spaces.
    return F.expr(f"url_decode(replace({encoded_expr}, '+', '%2B')) AS file_name")
