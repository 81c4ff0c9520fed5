"""Data quality reports for the input data and the exported submission."""

from pyspark.sql import DataFrame, SparkSession

from segue.jobs.common import (
    union_with_role,
    read_corpus_and_queries,
    resolve_output_dir,
)
from segue.operators import attributes, quality
from segue.plans.recommender import Recommender
from segue.sources import deliveries, folders, submission
from segue.sources.tables import read_table


def audit_playlist_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each input JSON file is readable and how many of its playlists are usable.

    Returns ``(role, file_name, status, n_playlists, n_without_pid, n_superseded, n_usable)``. A playlist is
    superseded if its pid appears again later in the same file or in a later file.
    """
    return union_with_role(
        *(
            deliveries.audit_files(read_table(spark, data_dir, name))
            for name in ("slice_files", "query_files")
        )
    )


def validate_playlists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find data quality problems in corpus and query playlists that would silently change or drop scores.

    Returns ``(role, pid, problem, n)`` for each problem found. Valid playlists produce no rows.
    """
    playlists, queries = read_corpus_and_queries(spark, data_dir)
    return union_with_role(
        quality.find_playlist_problems(playlists),
        quality.find_query_problems(queries, playlists),
    )


def corpus_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile corpus size, sparsity and skew to help choose the rarity numerator and popularity pool size.

    Returns one row with counts of playlists, entries, pairs, tracks, albums and artists, the popularity extremes,
    and the median playlist length.
    """
    return quality.profile_corpus(read_table(spark, data_dir, "playlists"))


def resolve_track_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the primary album and artist for each track.

    Returns ``(track_uri, album_uri, artist_uri, n_albums, n_artists)``. Counts above 1 indicate conflicting metadata.
    """
    return attributes.resolve_primary_attributes(
        read_table(spark, data_dir, "playlists")
    )


def audit_submission(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate that the exported submission has exactly one complete list of known, non-seed tracks per query.

    Reads the submission under ``output_dir``. If none exists, the default recommendations are exported first.

    Returns ``(pid, is_query, n_lines, n_tracks, n_repeats, n_seeds, n_unknown, is_valid)``.
    """
    playlists, queries = read_corpus_and_queries(spark, data_dir)
    path = f"{resolve_output_dir(spark, output_dir)}/submission"
    if not folders.is_folder(spark, path):
        submission.write_submission(Recommender(playlists).recommend(queries), path)
    exported_lists = submission.parse_submission(
        submission.read_submission(spark, path)
    )
    return quality.audit_lists(exported_lists, queries, playlists)
