"""Playlist title jobs: cleaning, term extraction, scoring, synonym mining and spelling correction."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from segue.functions import text
from segue.jobs.common import (
    union_with_role,
    read_corpus_and_queries,
    resolve_output_dir,
)
from segue.operators import neighborhood, term_mining, titles
from segue.operators.entries import occurrences
from segue.operators.rarity import rarity_factors
from segue.operators.scores import tally
from segue.plans.recommender import Recommender
from segue.settings import Settings
from segue.sources.tables import read_table, store_table
from segue.workspace import materialize

_TITLES_ALONE = Settings(divisors={"title": 1})


def clean_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lowercase titles and remove repost markers, links, punctuation and non-ASCII characters.

    Returns ``(role, pid, cleaned)``; whitespace and null titles are preserved.
    """
    cleaned_title = text.cleaned("name").alias("cleaned")
    return union_with_role(
        *(
            df.select("pid", cleaned_title)
            for df in read_corpus_and_queries(spark, data_dir)
        )
    )


def title_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each title into ordered lowercase tokens, without stemming or filtering.

    Returns ``(role, pid, pos, token)``; splits on ASCII whitespace only and preserves punctuation.
    """
    return union_with_role(
        *map(titles.title_tokens, read_corpus_and_queries(spark, data_dir))
    )


def stem_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the English stem and frequency of each distinct title token.

    Returns ``(token, stem, n)`` over the corpus and queries combined.
    """
    return titles.stem_tokens(_read_all_titles(spark, data_dir))


def title_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize and stem each title, preserving order and dropping stems too short for matching.

    Returns ``(role, pid, pos, token, term)``; ``pos`` is assigned before filtering, so it may have gaps.
    """
    vocabulary = materialize(titles.build_vocabulary(_read_all_titles(spark, data_dir)))
    return union_with_role(
        *(
            titles.title_terms(df, vocabulary)
            for df in read_corpus_and_queries(spark, data_dir)
        )
    )


def title_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the term occurrences in each corpus title that match a query's title.

    Returns ``(query_pid, pid, overlap)`` for positive overlaps; duplicate terms count on the corpus side only.
    """
    playlists, queries = read_corpus_and_queries(spark, data_dir)
    return titles.compute_title_overlaps(
        playlists, titles.build_vocabulary(playlists), titles.query_terms(queries)
    )


def title_scores(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score tracks from the playlists that share title terms with a query and store the untruncated scores.

    Returns ``(pid, track_uri, weight)``, where ``weight`` sums term overlap times track occurrences over playlists.
    """
    playlists, queries = read_corpus_and_queries(spark, data_dir)
    scores = tally(Recommender(playlists, _TITLES_ALONE).votes("title", queries))
    return store_table(scores, f"{resolve_output_dir(spark, output_dir)}/title_scores")


def title_scores_cleaned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute title scores on cleaned titles, so that punctuation and links do not prevent matches.

    Returns ``(pid, track_uri, weight)``; an entirely non-ASCII title matches nothing.
    """
    playlists, queries = read_corpus_and_queries(spark, data_dir)
    return tally(
        Recommender(playlists, replace(_TITLES_ALONE, clean_titles=True)).votes(
            "title", queries
        )
    )


def title_scores_with_lexicon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute title scores after removing stop words and normalizing synonyms with ``title_lexicon``.

    Returns ``(pid, track_uri, weight)``. The lexicon is applied once per token, before stemming.
    """
    playlists, queries = read_corpus_and_queries(spark, data_dir)
    lexicon = read_table(spark, data_dir, "title_lexicon")
    return tally(
        Recommender(playlists, _TITLES_ALONE, lexicon=lexicon).votes("title", queries)
    )


def title_scores_with_spelling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute title scores after spell-correcting rare terms in the corpus and queries.

    Returns ``(pid, track_uri, weight)``, using the same corrections as :func:`title_spelling_variants`.
    """
    playlists, queries = read_corpus_and_queries(spark, data_dir)
    return tally(
        term_mining.spell_corrected_title_votes(playlists, titles.query_terms(queries))
    )


def term_top_tracks(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store a lookup table of the top 500 tracks per title term, for serving title-only playlists.

    Returns ``(term, pos, track_uri, weight)``.
    """
    playlists = read_table(spark, data_dir, "playlists")
    lookup = term_mining.top_tracks_by_term(
        playlists, titles.build_vocabulary(playlists)
    )
    return store_table(
        lookup, f"{resolve_output_dir(spark, output_dir)}/term_top_tracks"
    )


def related_title_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find five likely synonyms in the corpus for each query term, based on shared tracks.

    Returns ``(term, pos, other_term, n_shared, jaccard)``, comparing each term's top 100 tracks.
    """
    playlists, queries = read_corpus_and_queries(spark, data_dir)
    return term_mining.find_related_terms(playlists, titles.query_terms(queries))


def title_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map rare title terms to a common term at edit distance 1, so that misspelled titles can match.

    Returns ``(term, correction, n_term, n_correction)``; a term is common if it appears in at least five corpus titles.
    """
    playlists, queries = read_corpus_and_queries(spark, data_dir)
    return term_mining.find_spelling_variants(
        playlists, titles.build_vocabulary(playlists), titles.query_terms(queries)
    )


def suggest_title_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest three new title terms for each query from the titles of playlists that share its tracks.

    Returns ``(pid, pos, term, weight)``, where each neighbor contributes its similarity to each of its terms.
    """
    playlists, queries = read_corpus_and_queries(spark, data_dir)
    seeds = neighborhood.weighted_seeds(queries, rarity_factors(playlists, exact=True))
    neighbors = neighborhood.find_neighbors(occurrences(playlists), seeds)
    return term_mining.suggest_terms(playlists, neighbors, titles.query_terms(queries))


def _read_all_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    playlists, queries = read_corpus_and_queries(spark, data_dir)
    return playlists.select("pid", "name").union(queries.select("pid", "name"))
