"""The title signal: corpus playlists whose titles share word stems with a query vote for their tracks.

A *token* is a lower-cased piece of a title, and a *term* is a token's stem if it is long enough to match
on. A *vocabulary* maps tokens to terms, so that each distinct token is stemmed once.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from segue.functions import text
from segue.functions.stemming import stem
from segue.operators.entries import explode_tracks
from segue.operators.joins import fits_broadcast, sized_join, skew_join
from segue.operators.partitioning import repartition_by_keys
from segue.operators.sieve import bloom_prefilter
from segue.workspace import materialize

MIN_TERM_LENGTH = 3


def with_clean_titles(playlists: DataFrame) -> DataFrame:
    return playlists.withColumn("name", text.cleaned("name"))


def title_tokens(playlists: DataFrame) -> DataFrame:
    """Return ``(pid, pos, token)`` for every token of every title."""
    return playlists.select(
        "pid", F.posexplode(text.tokens("name")).alias("pos", "token")
    )


def stem_tokens(playlists: DataFrame) -> DataFrame:
    """Return ``(token, stem, n)``: each distinct token with its stem and occurrence count."""
    counts = title_tokens(playlists).groupBy("token").agg(F.count("*").alias("n"))
    return counts.select("token", stem("token").alias("stem"), "n")


def build_vocabulary(
    playlists: DataFrame, lexicon: DataFrame | None = None
) -> DataFrame:
    """Return ``(token, term)`` for each distinct token that maps to a term.

    ``lexicon`` has columns ``(word, replacement)``. A token in the lexicon is replaced before stemming, or
    dropped as a stop word if its replacement is null.
    """
    return with_term(title_tokens(playlists).select("token").distinct(), lexicon)


def title_terms(playlists: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Return ``(pid, pos, token, term)`` for every title token in the vocabulary."""
    return skew_join(title_tokens(playlists), vocabulary, "token").select(
        "pid", "pos", "token", "term"
    )


def count_title_terms(playlists: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Return ``(pid, term, times)``: the term frequencies of each title."""
    terms = repartition_by_keys(
        title_terms(playlists, vocabulary).select("pid", "term"), "pid"
    )
    return terms.groupBy("pid", "term").agg(F.count("*").alias("times"))


def query_terms(queries: DataFrame, lexicon: DataFrame | None = None) -> DataFrame:
    """Return the distinct ``(query_pid, term)`` pairs, materialized. A word repeated in a query counts once."""
    terms = with_term(title_tokens(queries), lexicon)
    return materialize(terms.selectExpr("pid AS query_pid", "term").distinct())


def filter_vocabulary(vocabulary: DataFrame, query_terms_df: DataFrame) -> DataFrame:
    """Keep the tokens that map to a term from :func:`query_terms`; all others can be dropped at the scan."""
    return sized_join(vocabulary, query_terms_df, "term", "semi")


def compute_title_overlaps(
    playlists: DataFrame, vocabulary: DataFrame, query_terms_df: DataFrame
) -> DataFrame:
    """Return ``(query_pid, pid, overlap)``: how often a query's terms occur in each matching corpus title."""
    counts = count_title_terms(playlists, filter_vocabulary(vocabulary, query_terms_df))
    matches = skew_join(counts, query_terms_df, "term", costly=True)
    return matches.groupBy("query_pid", "pid").agg(F.sum("times").alias("overlap"))


def compute_term_track_weights(
    playlists: DataFrame, vocabulary: DataFrame
) -> DataFrame:
    """``(term, track_uri, weight)``: occurrences in the title times occurrences in the list, summed.

    A title and its list share a row, so with a vocabulary that can be broadcast no list is shuffled. With a larger
    one, only the lists whose titles have one of its tokens are.
    """
    vocabulary = materialize(vocabulary)
    tokenized = playlists.select(
        "pid",
        text.tokens("name").alias("tokens"),
        F.col("tracks.track_uri").alias("track_uris"),
    )
    tokenized = tokenized.withColumn("token", F.explode(F.array_distinct("tokens")))
    if not fits_broadcast(vocabulary):
        tokenized = bloom_prefilter(tokenized, F.array("token"), vocabulary, "token")
    token_counts = tokenized.withColumn(
        "times", F.expr("size(tokens) - size(array_remove(tokens, token))")
    ).drop("tokens")
    votes = explode_tracks(skew_join(token_counts, vocabulary, "token"))
    return votes.groupBy("term", "track_uri").agg(F.sum("times").alias("weight"))


def compute_title_votes(
    playlists: DataFrame, vocabulary: DataFrame, query_terms_df: DataFrame
) -> DataFrame:
    """Votes ``(pid, track_uri, weight)``, one per term of a query and track found under that term.

    The corpus is summed per term before the queries come in. A title word on a third of all playlists is
    thus expanded once, however many queries use it, and no query is ever paired with a playlist.
    """
    weights = compute_term_track_weights(
        playlists, filter_vocabulary(vocabulary, query_terms_df)
    )
    return skew_join(weights, query_terms_df, "term", costly=True).selectExpr(
        "query_pid AS pid", "track_uri", "weight"
    )


def with_term(tokens: DataFrame, lexicon: DataFrame | None) -> DataFrame:
    """Add a ``term`` column derived from ``token``, dropping rows that have no term."""
    words = tokens.withColumn("word", F.col("token"))
    if lexicon is not None:
        replacements = lexicon.selectExpr(
            "word AS token", "replacement", "true AS is_listed"
        )
        words = (
            skew_join(tokens, replacements, "token", "left")
            .filter("is_listed IS NULL OR replacement IS NOT NULL")
            .withColumn("word", F.expr("coalesce(lower(replacement), token)"))
        )
    # Wrap the stem in a generator so it is evaluated once; a plain column would be inlined into every filter.
    stemmed = words.select(
        *tokens.columns, F.explode(F.array(stem("word"))).alias("term")
    )
    return stemmed.filter(F.length("term") >= MIN_TERM_LENGTH)
