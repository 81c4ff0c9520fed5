"""Read and write submissions: a header, then one line ``pid, track, track, ...`` per query in ascending pid order.

A submission is a folder of part files that form the full text when concatenated in file name order.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from segue.operators.ranking import LIST_SEPARATOR, collect_track_lists, number_runs
from segue.sources import folders

DEFAULT_HEADER = "team_info,main,example,team@example.com"

_WHITESPACE = " \t\n\v\f\r"


def write_submission(
    ranked: DataFrame, path: str, header: str = DEFAULT_HEADER
) -> None:
    """Write ranked rows ``(pid, pos, track_uri)``, overwriting a previous export; raise if ``path`` has other data."""
    folders.require_replaceable(ranked.sparkSession, path, "txt")
    lines = collect_track_lists(ranked).select(
        "pid", F.concat_ws(LIST_SEPARATOR, "pid", "track_list").alias("line")
    )
    header_df = ranked.sparkSession.range(1, numPartitions=1).select(
        F.lit(header).alias("line")
    )
    sorted_lines = lines.unionByName(header_df, allowMissingColumns=True).orderBy(
        F.asc_nulls_first("pid")
    )
    sorted_lines.select("line").write.mode("overwrite").text(path)


def read_submission(spark: SparkSession, path: str) -> DataFrame:
    """Read a submission as ``(line_no, line)``, with 1-based line numbers."""
    lines = spark.read.text(path, lineSep="\n").select(
        "value", "_metadata.file_name", "_metadata.file_block_start"
    )
    numbered_lines = number_runs(lines, ["file_name", "file_block_start"], "number")
    return numbered_lines.selectExpr("number + 1 AS line_no", "value AS line")


def parse_lines(lines: DataFrame, *passthrough_cols: str) -> DataFrame:
    """``(line_no, line, pid, track_uris, *carried)`` for lines ``(line_no, line)``, which any system may have written.

    Fields lie between commas, without the white space around them, and empty tracks are skipped. ``pid`` is null
    unless the first field is a 64-bit integer in ASCII digits, perhaps after a minus sign.
    """
    fields = F.transform(
        F.split(F.coalesce("line", F.lit("")), ","),
        lambda field: F.btrim(field, F.lit(_WHITESPACE)),
    )
    pid_field = F.col("fields")[0]
    return lines.select(
        "line_no", "line", *passthrough_cols, F.explode(F.array(fields)).alias("fields")
    ).select(
        "line_no",
        "line",
        F.when(pid_field.rlike(r"^-?[0-9]+\z"), pid_field.try_cast("long")).alias(
            "pid"
        ),
        F.expr("array_remove(slice(fields, 2, size(fields)), '') AS track_uris"),
        *passthrough_cols,
    )


def parse_submission(lines: DataFrame) -> DataFrame:
    """The lists in the result of :func:`read_submission`, as ``(pid, track_uris)``; an unreadable pid is null.

    Unlike :func:`parse_lines` this forgives nothing, so it also gives back URIs that are empty or have white space.
    """
    fields = lines.filter("line_no > 1").select(
        F.split("line", LIST_SEPARATOR).alias("fields")
    )
    return fields.selectExpr(
        "try_cast(fields[0] AS bigint) AS pid",
        "slice(fields, 2, size(fields)) AS track_uris",
    )
