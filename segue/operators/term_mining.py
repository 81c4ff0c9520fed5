"""Title term mining: top tracks, related terms and spelling variants derived from the corpus."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from segue.functions.weights import weight_desc_sort_keys
from segue.operators import titles
from segue.operators.joins import sized_join, skew_join
from segue.operators.partitioning import repartition_by_keys
from segue.operators.ranking import top_tracks, top_k
from segue.settings import LIST_LENGTH
from segue.workspace import materialize_and_select, materialize


def top_tracks_by_term(
    playlists: DataFrame, vocabulary: DataFrame, k: int = LIST_LENGTH
) -> DataFrame:
    """Return ``(term, pos, track_uri, weight)``: the title signal's top ``k`` tracks for each single-term query."""
    ranked = top_tracks(
        titles.compute_term_track_weights(playlists, vocabulary), k, keys=["term"]
    )
    return ranked.select("term", "pos", "track_uri", "weight")


def count_titles_per_term(playlists: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Return ``(term, n_titles)``: the number of titles containing each term."""
    return (
        titles.count_title_terms(playlists, vocabulary)
        .groupBy("term")
        .agg(F.count("*").alias("n_titles"))
    )


def find_related_terms(
    playlists: DataFrame,
    query_terms: DataFrame,
    k: int = 5,
    profile_size: int = 100,
    min_titles: int = 3,
) -> DataFrame:
    """Return ``(term, pos, other_term, n_shared, jaccard)``: the ``k`` most similar terms for each query term.

    Terms are ranked by the Jaccard similarity of their profiles, the sets of their top ``profile_size`` tracks.
    Candidates must appear in at least ``min_titles`` titles. Profiles are joined on ``track_uri``, so terms with no
    tracks in common are never compared.
    """
    vocabulary = materialize(titles.build_vocabulary(playlists))
    size = F.count("*").over(Window.partitionBy("term")).alias("size")
    profiles = materialize(
        top_tracks_by_term(playlists, vocabulary, profile_size).select(
            "term", "track_uri", size
        )
    )
    frequent_terms = count_titles_per_term(playlists, vocabulary).filter(
        F.col("n_titles") >= min_titles
    )
    candidate_profiles = profiles.join(frequent_terms, "term", "semi").selectExpr(
        "term AS other_term", "track_uri", "size AS other_size"
    )
    overlaps = (
        skew_join(
            repartition_by_keys(candidate_profiles, "other_term"),
            profiles.join(query_terms, "term", "semi"),
            "track_uri",
        )
        .filter("term != other_term")
        .groupBy("term", "other_term")
        .agg(
            F.expr("count(*) AS n_shared"),
            F.expr("count(*) / (max(size + other_size) - count(*)) AS jaccard"),
        )
    )
    ranked = top_k(overlaps, ["term"], [F.desc("jaccard"), "other_term"], k)
    return ranked.select("term", "pos", "other_term", "n_shared", "jaccard")


def find_spelling_variants(
    playlists: DataFrame,
    vocabulary: DataFrame,
    query_terms: DataFrame,
    min_common: int = 5,
) -> DataFrame:
    """Return ``(term, correction, n_term, n_correction)``: rare terms at edit distance 1 from a common term.

    A term is common if it appears in at least ``min_common`` corpus titles. Both corpus terms and ``query_terms``
    are checked. The most frequent correction is chosen, with ties broken lexicographically.

    To avoid pairwise comparisons, each common term is indexed by itself and by every pattern with one character
    replaced by a wildcard. Rare terms join to this index on their single-edit patterns. The index keeps only the
    best common term per pattern, so each lookup matches at most one row.
    """
    corpus_counts = count_titles_per_term(playlists, vocabulary)
    term_counts = (
        corpus_counts.union(query_terms.selectExpr("term", "0"))
        .groupBy("term")
        .agg(F.sum("n_titles").alias("n"))
    )
    terms = materialize(term_counts.withColumn("length", F.length("term")))
    common_terms = terms.filter(F.col("n") >= min_common)
    candidate_lengths = common_terms.selectExpr(
        "explode(sequence(length - 1, length + 1)) AS length"
    ).distinct()
    rare_terms = skew_join(
        terms.filter(F.col("n") < min_common), candidate_lengths, "length", "semi"
    )

    # The wildcard is a space, which never occurs in a term. A position past the end leaves the term unchanged.
    substitution = (
        "if(place > length, term, overlay(term PLACING ' ' FROM place FOR 1))"
    )
    insertion = "overlay(term PLACING ' ' FROM place FOR 0)"
    deletion = "overlay(term PLACING '' FROM place FOR 1)"

    def generate_patterns(df: DataFrame, *edits: str) -> DataFrame:
        positions = df.selectExpr("*", "explode(sequence(1, length + 1)) AS place")
        return positions.selectExpr(
            "term", "n", f"explode(array({', '.join(edits)})) AS spelling"
        )

    pattern_index = (
        generate_patterns(common_terms, substitution)
        .groupBy("spelling")
        .agg(F.expr("min(struct(-n AS minus_n, term)) AS best"))
    )
    return (
        generate_patterns(rare_terms, substitution, insertion, deletion)
        .join(pattern_index, "spelling")
        .groupBy("term", "n")
        .agg(F.min("best").alias("best"))
        .selectExpr(
            "term",
            "best.term AS correction",
            "n AS n_term",
            "-best.minus_n AS n_correction",
        )
    )


def spell_corrected_title_votes(
    playlists: DataFrame, query_terms: DataFrame
) -> DataFrame:
    """Compute title votes after correcting corpus and query terms with :func:`find_spelling_variants`."""
    vocabulary = materialize(titles.build_vocabulary(playlists))
    corrections = materialize_and_select(
        find_spelling_variants(playlists, vocabulary, query_terms), "term", "correction"
    )

    def apply_corrections(df: DataFrame) -> DataFrame:
        joined = skew_join(df, corrections, "term", "left")
        return joined.withColumn("term", F.coalesce("correction", "term")).drop(
            "correction"
        )

    return titles.compute_title_votes(
        playlists,
        apply_corrections(vocabulary),
        materialize(apply_corrections(query_terms).distinct()),
    )


def suggest_terms(
    playlists: DataFrame, neighbors: DataFrame, query_terms: DataFrame, k: int = 3
) -> DataFrame:
    """Return ``(pid, pos, term, weight)``: the top terms in neighbours' titles that the query's title lacks.

    ``neighbors`` has columns ``(query_pid, pid, similarity)``; each neighbour votes once for each of its terms.
    """
    corpus_terms = titles.count_title_terms(
        playlists, titles.build_vocabulary(playlists)
    )
    votes = neighbors.join(corpus_terms.hint("merge"), "pid")
    totals = votes.groupBy("query_pid", "term").agg(F.sum("similarity").alias("weight"))
    new_terms = sized_join(totals, query_terms, ["query_pid", "term"], "anti")
    ranked = top_k(
        new_terms,
        ["query_pid"],
        [*weight_desc_sort_keys(new_terms, "weight"), "term"],
        k,
    )
    return ranked.selectExpr(
        "query_pid AS pid", "pos", "term", "double(weight) AS weight"
    )
