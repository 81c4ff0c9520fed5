"""Jobs that audit, repair and compare ``submission_lines``, an external system's submission for ``bulk_queries``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from segue.jobs.common import resolve_output_dir
from segue.operators.quality import audit_lists
from segue.operators.ranking import collect_track_lists
from segue.plans import handover
from segue.plans.recommender import Recommender
from segue.sources.submission import DEFAULT_HEADER, parse_lines, write_submission
from segue.sources.tables import read_table, store_table
from segue.workspace import materialize


def audit_submission_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate that an external submission has exactly one complete list of known, non-seed tracks per query.

    Returns the same columns as ``audit_submission``. Lines with an unparsable pid are counted under a null pid.
    """
    playlists, queries, lines = _read_inputs(spark, data_dir)
    data_lines = parse_lines(lines).filter("line_no > 1 OR pid IS NOT NULL")
    return audit_lists(data_lines, queries, playlists)


def repair_submission(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    header: str = DEFAULT_HEADER,
) -> DataFrame:
    """Keep an external submission's valid tracks, pad short lists with new recommendations, and export the result.

    Returns ``(pid, n_kept, n_added, track_list)`` for every query. The submission is written to ``repaired`` under
    ``output_dir``, and unused lines are quarantined in ``set_aside``.
    """
    base_dir = resolve_output_dir(spark, output_dir)
    playlists, queries, lines = _read_inputs(spark, data_dir)
    lines = handover.classify_lines(lines, queries)
    store_table(
        lines.filter("status != 'ok'").select("line_no", "line", "status"),
        f"{base_dir}/set_aside",
    )
    repaired = materialize(
        handover.repair_lists(
            handover.extract_submitted_tracks(lines), queries, Recommender(playlists)
        )
    )
    write_submission(repaired, f"{base_dir}/repaired", header)

    track_lists = collect_track_lists(
        repaired, F.expr("int(count_if(is_added)) AS n_added")
    )
    summary = track_lists.selectExpr(
        "pid", "n_tracks - n_added AS n_kept", "n_added", "track_list"
    )
    return (
        queries.select("pid")
        .join(summary, "pid", "left")
        .fillna({"n_kept": 0, "n_added": 0, "track_list": ""})
    )


def compare_submission(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each query's list in an external submission with newly computed recommendations.

    Returns ``(pid, n_given, n_fresh, n_shared, first_difference, overlap)``. Identical lists have an overlap of 1.
    """
    playlists, queries, lines = _read_inputs(spark, data_dir)
    recommender = Recommender(playlists)
    submitted = handover.extract_submitted_tracks(
        handover.classify_lines(lines, queries)
    )
    return handover.compare_lists(
        submitted,
        recommender.recommend(queries),
        queries,
        recommender.settings.list_length,
    )


def _read_inputs(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return [
        read_table(spark, data_dir, name)
        for name in ("playlists", "bulk_queries", "submission_lines")
    ]
