"""Read and write Parquet tables. Each table in a data folder is a file or folder named ``NAME.parquet``."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from segue.sources import folders

TRACKS_TYPE = "array<struct<track_uri: string, album_uri: string, artist_uri: string>>"

# Explicit schemas avoid a schema inference pass and are required for streaming reads.
SCHEMAS = {
    "playlists": f"pid bigint, name string, modified_at timestamp_ltz, tracks {TRACKS_TYPE}",
    "query_playlists": f"pid bigint, name string, num_samples bigint, tracks {TRACKS_TYPE}",
    "bulk_queries": f"pid bigint, name string, num_samples bigint, tracks {TRACKS_TYPE}",
    "submission_lines": "line_no bigint, line string",
    "holdout_tracks": "pid bigint, track_uri string",
    "slice_files": "file_name string, body string",
    "query_files": "file_name string, body string",
    "playlist_revisions": (
        "revision_id bigint, pid bigint, deleted boolean, name string, "
        f"modified_at timestamp_ltz, received_at timestamp_ltz, tracks {TRACKS_TYPE}"
    ),
    "track_adds": (
        "add_id bigint, pid bigint, track_uri string, album_uri string, artist_uri string, "
        "added_at timestamp_ltz, received_at timestamp_ltz"
    ),
    "extra_scores": "pid bigint, track_uri string, feed string, weight bigint",
    "title_lexicon": "word string, replacement string",
}

# Regardless of session config, overwrite the whole table and write the _SUCCESS marker that resumed runs check for.
_WRITE_OPTIONS = {
    "partitionOverwriteMode": "static",
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "true",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    reader = spark.read.schema(SCHEMAS[name]) if name in SCHEMAS else spark.read
    return reader.parquet(f"{data_dir}/{name}.parquet")


def stream_table(
    spark: SparkSession, data_dir: str, name: str, **options: str
) -> DataFrame:
    """Read the table as a file stream; ``options`` such as ``maxFilesPerTrigger`` control the ingestion rate."""
    reader = spark.readStream.schema(SCHEMAS[name]).options(**options)
    if folders.is_folder(spark, f"{data_dir}/{name}.parquet"):
        return reader.parquet(f"{data_dir}/{name}.parquet")
    # The streaming file source requires a folder or a glob, so match a single file with a one-alternative glob.
    return reader.parquet(f"{data_dir}/{{{name}.parquet}}")


def store_table(
    frame: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write ``frame`` as a Parquet table, overwriting previous output, and return the stored copy.

    Raises ``FileExistsError`` if ``path`` contains anything other than previous Parquet output.
    """
    folders.require_replaceable(frame.sparkSession, path, "parquet")
    frame.write.mode("overwrite").options(**_WRITE_OPTIONS).partitionBy(
        *partition_by
    ).parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)
