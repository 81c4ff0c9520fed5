"""Data quality checks and profiling for pipeline inputs and outputs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from segue.functions import lists
from segue.functions.text import is_blank
from segue.operators.attributes import extract_track_attributes
from segue.operators.entries import memberships, occurrences, explode_tracks
from segue.operators.joins import sized_join, skew_join, union_all
from segue.operators.rarity import track_counts
from segue.settings import LIST_LENGTH


def find_playlist_problems(playlists: DataFrame) -> DataFrame:
    """Return ``(pid, problem, n)`` for the data quality problems that can affect any playlist."""

    def count_tracks_missing(field: str) -> Column:
        return F.expr(
            f"array_size(filter(tracks, e -> e.track_uri IS NOT NULL AND e.{field} IS NULL))"
        )

    n_tracks = F.size(lists.track_uris())
    return _unpivot_problem_counts(
        playlists,
        no_title=is_blank(F.col("name")),
        no_tracks=lists.entry_count() == 0,
        null_track=lists.entry_count() - n_tracks,
        null_album=count_tracks_missing("album_uri"),
        null_artist=count_tracks_missing("artist_uri"),
        repeated_track=n_tracks - F.size(lists.track_set()),
    )


def find_query_problems(queries: DataFrame, playlists: DataFrame) -> DataFrame:
    """Run :func:`find_playlist_problems` and flag seeds not in the corpus and a wrong or missing ``num_samples``."""
    seed_counts = occurrences(queries).groupBy("pid", "track_uri").count()
    corpus_tracks = occurrences(playlists).select("track_uri").distinct()
    known_seeds = sized_join(
        corpus_tracks,
        occurrences(queries).select("track_uri").distinct(),
        "track_uri",
        "semi",
    )
    unknown_counts = (
        skew_join(seed_counts, known_seeds, "track_uri", "anti")
        .groupBy("pid")
        .agg(F.sum("count").alias("seeds"))
    )
    return (
        find_playlist_problems(queries)
        .union(
            _unpivot_problem_counts(
                queries,
                wrong_num_samples=~F.col("num_samples").eqNullSafe(lists.entry_count()),
            )
        )
        .union(_unpivot_problem_counts(unknown_counts, unknown_seed=F.col("seeds")))
    )


def audit_lists(
    exported: DataFrame, queries: DataFrame, playlists: DataFrame, k: int = LIST_LENGTH
) -> DataFrame:
    """Check lists ``(pid, track_uris)`` before they are handed over; one row per pid in them or in the queries.

    A pid ``is_valid`` if it names a query and has one line with ``k`` distinct corpus tracks that are no seeds.
    """
    exported_tracks = (
        explode_tracks(exported)
        .groupBy("pid", "track_uri")
        .agg(F.count("*").alias("times"))
    )
    corpus_tracks = (
        occurrences(playlists).selectExpr("track_uri", "true AS is_known").distinct()
    )
    seeds = memberships(queries).withColumn("is_seed", F.lit(True))
    flagged_tracks = sized_join(
        skew_join(exported_tracks, corpus_tracks, "track_uri", "left"),
        seeds,
        ["pid", "track_uri"],
        "left",
    )
    audit_inputs = [
        flagged_tracks,
        exported.selectExpr("pid", "true AS is_line"),
        queries.selectExpr("pid", "true AS is_query"),
    ]
    report = (
        union_all(audit_inputs)
        .groupBy("pid")
        .agg(
            F.expr("count(is_query) > 0 AS is_query"),
            F.expr("count(is_line) AS n_lines"),
            F.expr("coalesce(sum(times), 0) AS n_tracks"),
            F.expr("coalesce(sum(times - 1), 0) AS n_repeats"),
            F.expr("count(is_seed) AS n_seeds"),
            F.expr("count(track_uri) - count(is_known) AS n_unknown"),
        )
    )
    is_valid = f"is_query AND n_lines = 1 AND n_tracks = {k} AND n_repeats + n_seeds + n_unknown = 0"
    return report.withColumn("is_valid", F.expr(is_valid))


def profile_corpus(playlists: DataFrame) -> DataFrame:
    """Return one row of corpus size, sparsity and skew metrics, ignoring entries with a null track."""
    # The median is exact: its aggregate keeps one counter per distinct length, not the rows.
    playlist_stats = playlists.select(
        F.size(lists.track_uris()).alias("length")
    ).selectExpr(
        "count(*) AS n_playlists",
        "count_if(length = 0) AS n_empty",
        "median(length) AS median_length",
    )
    track_stats = track_counts(playlists).selectExpr(
        "coalesce(sum(n_occurrences), 0) AS n_entries",
        "coalesce(sum(n_playlists), 0) AS n_pairs",
        "count(*) AS n_tracks",
        "count_if(n_playlists = 1) AS n_single_tracks",
        "max(n_playlists) AS max_track_playlists",
    )
    attribute_stats = (
        extract_track_attributes(playlists)
        .select("kind", "uri")
        .distinct()
        .selectExpr(
            "count_if(kind = 'album') AS n_albums",
            "count_if(kind = 'artist') AS n_artists",
        )
    )
    all_stats = union_all([playlist_stats, track_stats, attribute_stats])
    metrics = (
        "n_playlists",
        "n_empty",
        "n_entries",
        "n_pairs",
        "n_tracks",
        "n_albums",
        "n_artists",
        "n_single_tracks",
        "max_track_playlists",
        "median_length",
    )
    return all_stats.selectExpr(*(f"max({metric}) AS {metric}" for metric in metrics))


def _unpivot_problem_counts(df: DataFrame, **problems: Column) -> DataFrame:
    problem_structs = (
        F.struct(F.lit(name).alias("problem"), n.cast("long").alias("n"))
        for name, n in problems.items()
    )
    return df.select("pid", F.inline(F.array(*problem_structs))).filter("n > 0")
