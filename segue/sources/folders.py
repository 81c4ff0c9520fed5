"""Filesystem operations not exposed by the DataFrame API, for any Hadoop-compatible storage."""

import re

from pyspark.sql import DataFrame, SparkSession

SUCCESS_MARKER = "_SUCCESS"


def is_write_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether ``folder`` contains the ``_SUCCESS`` marker of a completed write."""
    fs, marker_path = _get_filesystem_and_path(spark, f"{folder}/{SUCCESS_MARKER}")
    return fs.exists(marker_path)


def finished_children(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of the subfolders of ``folder`` that contain a ``_SUCCESS`` marker."""
    fs, marker_glob = _get_filesystem_and_path(spark, f"{folder}/*/{SUCCESS_MARKER}")
    return sorted(
        status.getPath().getParent().getName()
        for status in fs.globStatus(marker_glob) or ()
    )


def get_input_paths(df: DataFrame) -> DataFrame:
    """Return the ``path`` of each input file of ``df``, including empty files. The listing stays in the JVM."""
    spark, jvm = df.sparkSession, df.sparkSession._jvm
    paths = jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
        df._jdf.inputFiles()
    )
    paths_dataset = spark._jsparkSession.createDataset(
        paths, jvm.org.apache.spark.sql.Encoders.STRING()
    )
    return DataFrame(paths_dataset.toDF(), spark).toDF("path")


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.isDirectory(hadoop_path)


def require_replaceable(spark: SparkSession, path: str, extension: str) -> None:
    """Raise ``FileExistsError`` if ``path`` contains anything but the output of a Spark ``extension`` write."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return
    escaped_path = re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)
    output_globs = (
        f"part-*.{extension}*,*=*,{SUCCESS_MARKER},_temporary,.spark-staging-*,.*.crc"
    )
    _, pattern = _get_filesystem_and_path(spark, f"{escaped_path}/{{{output_globs}}}")
    if len(fs.globStatus(pattern) or ()) < len(fs.listStatus(hadoop_path)):
        raise FileExistsError(
            f"{path} holds more than earlier output of this kind, so it is not replaced"
        )


def total_bytes(spark: SparkSession, folder: str) -> int:
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    return fs.getContentSummary(hadoop_path).getLength()


def remove_scratch_folder(spark: SparkSession, scratch_folder: str) -> None:
    """Recursively delete a scratch folder created by the current run."""
    fs, hadoop_path = _get_filesystem_and_path(spark, scratch_folder)
    fs.delete(hadoop_path, True)


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
