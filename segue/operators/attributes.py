"""The album and artist catalog derived from the corpus, and the signals built on it.

Throughout this module, ``kind`` is ``"album"`` or ``"artist"``, and ``uri`` identifies the album or artist.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from segue.operators.joins import skew_join
from segue.operators.sieve import lookup_join
from segue.workspace import materialize

ATTRIBUTE_KINDS = ("album", "artist")
MIN_SEEDS = 2


def extract_track_attributes(
    playlists: DataFrame, kinds: tuple[str, ...] = ATTRIBUTE_KINDS
) -> DataFrame:
    """``(pid, track_uri, kind, uri)`` for every entry that names both a track and that attribute."""
    return _unpivot_attributes(playlists, kinds).filter("uri IS NOT NULL")


def catalog(playlists: DataFrame) -> DataFrame:
    """Return the distinct ``(kind, uri, track_uri)`` rows."""
    return (
        extract_track_attributes(playlists)
        .select("kind", "uri", "track_uri")
        .distinct()
    )


def resolve_primary_attributes(
    playlists: DataFrame, kinds: tuple[str, ...] = ATTRIBUTE_KINDS
) -> DataFrame:
    """Return each track's most frequent ``album_uri`` and ``artist_uri``, with ``n_albums`` and ``n_artists``.

    Ties are broken by the smallest URI. If a track never has the attribute, its URI is null and its count is 0.
    """
    counts = (
        _unpivot_attributes(playlists, kinds)
        .groupBy("track_uri", "kind", "uri")
        .agg(F.count("*").alias("n"))
    )
    filter_clauses = {
        kind: f"FILTER (WHERE kind = '{kind}' AND uri IS NOT NULL)" for kind in kinds
    }
    return counts.groupBy("track_uri").agg(
        *(
            F.expr(f"min_by(uri, struct(-n, uri)) {filter_clauses[kind]} AS {kind}_uri")
            for kind in kinds
        ),
        *(F.expr(f"count(*) {filter_clauses[kind]} AS n_{kind}s") for kind in kinds),
    )


def compute_affinities(
    queries: DataFrame, factors: DataFrame, kinds: tuple[str, ...] = ATTRIBUTE_KINDS
) -> DataFrame:
    """Return ``(pid, kind, uri, n, factor_sum)`` for the albums and artists that recur among a query's seeds.

    Only seeds present in the corpus are counted, including duplicates.
    """
    seeds = (
        extract_track_attributes(queries, kinds)
        .groupBy("pid", "kind", "uri", "track_uri")
        .agg(F.count("*").alias("times"))
    )
    return (
        lookup_join(seeds, factors, "track_uri")
        .groupBy("pid", "kind", "uri")
        .agg(F.sum("times").alias("n"), F.expr("sum(times * factor) AS factor_sum"))
        .filter(F.col("n") >= MIN_SEEDS)
    )


def with_seed_share(affinity: DataFrame, queries: DataFrame) -> DataFrame:
    """Add ``share``: ``n`` divided by the query's declared ``num_samples``, or null if that is null or 0."""
    joined = affinity.join(queries.select("pid", "num_samples"), "pid")
    return joined.select(
        *affinity.columns, F.try_divide("n", "num_samples").alias("share")
    )


def attribute_votes(
    playlists: DataFrame,
    queries: DataFrame,
    factors: DataFrame,
    kinds: tuple[str, ...] = ATTRIBUTE_KINDS,
) -> dict[str, DataFrame]:
    """Votes ``(pid, track_uri, weight)`` by kind: a recurring album or artist gives its rarity sum to each track.

    All kinds share one scan of the corpus.
    """
    join_keys = ["kind", "uri"]
    affinities = materialize(
        compute_affinities(queries, factors, kinds).select(
            "pid", *join_keys, F.col("factor_sum").alias("weight")
        )
    )
    matched_entries = skew_join(
        extract_track_attributes(playlists, kinds), affinities, join_keys, "semi"
    )
    votes = skew_join(
        materialize(matched_entries.select(*join_keys, "track_uri").distinct()),
        affinities,
        join_keys,
    )
    return {
        kind: votes.filter(F.col("kind") == kind).select("pid", "track_uri", "weight")
        for kind in kinds
    }


def _unpivot_attributes(playlists: DataFrame, kinds: tuple[str, ...]) -> DataFrame:
    # Zip only the required fields to allow nested column pruning; exploding whole structs would read every field.
    fields = ", ".join(f"tracks.{field}_uri" for field in ("track", *kinds))
    attribute_structs = ", ".join(
        f"named_struct('kind', '{kind}', 'uri', {kind}_uri)" for kind in kinds
    )
    entries = playlists.selectExpr("pid", f"inline(arrays_zip({fields}))").filter(
        "track_uri IS NOT NULL"
    )
    return entries.selectExpr("pid", "track_uri", f"inline(array({attribute_structs}))")
