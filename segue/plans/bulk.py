"""Bulk scoring for batches of thousands of queries, most of which match only a small part of the corpus.

These queries share few seeds and candidates, so map-side aggregation and top-k pruning save little. Instead, track
URIs are encoded as integer IDs, and the votes of a *narrow* query are packed into arrays and shuffled once, to the
task that aggregates them and takes the top k. A *broad* query has too many votes for one task and uses the standard
scoring path.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from segue.concurrency import run_concurrently
from segue.operators import neighborhood, popularity, titles
from segue.operators.corpus import Corpus
from segue.operators.entries import occurrences
from segue.operators.joins import keyed_join, sized_join, skew_join
from segue.operators.partitioning import repartition_by_keys
from segue.operators.ranking import number_rows
from segue.operators.sieve import lookup_join
from segue.settings import DEFAULT_DIVISORS, Settings
from segue.workspace import (
    materialize_and_select,
    materialize,
    materialize_with_metrics,
    get_measured_size,
)

# Minimum batch size that justifies the cost of encoding the corpus.
MIN_QUERIES = 2000

# A query is broad if its estimated vote count exceeds this threshold.
NARROW_VOTES = 500_000

# Integer IDs are compact, so this many count as one ordinary row when sizing partitions.
_NUMBERS_PER_ROW = 4

Part = tuple[DataFrame, dict[str, DataFrame]]


def is_bulk_eligible(
    playlists: DataFrame, queries: DataFrame, settings: Settings
) -> bool:
    """Return whether the batch is large enough, uses the default signals, and both inputs have unique pids.

    Pids must be unique because track lists are regrouped by pid after encoding.
    """
    if (
        settings.divisors.keys() != DEFAULT_DIVISORS.keys()
        or queries.count() < MIN_QUERIES
    ):
        return False
    return all(
        df.selectExpr("count(DISTINCT pid) = count(*)").first()[0]
        for df in (queries, playlists)
    )


class EncodedCorpus:
    """A corpus with ``track_uri`` encoded as an integer ID. IDs preserve URI order, so ties break the same way.

    ``factors`` must have a row for every track of ``playlists``.
    """

    def __init__(self, playlists: DataFrame, factors: DataFrame):
        tracks, track_metrics = materialize_with_metrics(
            number_rows(factors, ["track_uri"], "id"), entries=F.sum("n_occurrences")
        )
        id_expr = "int(id)" if get_measured_size(tracks).rows < 2**31 else "id"
        n_entries = track_metrics["entries"] or 1
        self._names = materialize_and_select(tracks, "track_uri", f"{id_expr} AS id")
        self._factors = materialize_and_select(
            tracks, f"{id_expr} AS track_uri", "n_occurrences", "n_playlists", "factor"
        )

        shares = tracks.select("track_uri", F.col("n_occurrences") / n_entries)
        entries = keyed_join(
            occurrences(playlists), self._names, "track_uri", shares=shares
        )
        lists, length_metrics = materialize_with_metrics(
            _collect_track_ids(playlists, entries, n_entries),
            longest=F.max(F.array_size("track_uri")),
            meetings=F.sum(F.pow(F.array_size("track_uri"), 2)),
        )
        self._corpus = Corpus(
            _as_playlists(lists), longest=length_metrics["longest"] or 0
        )
        self._votes_per_neighbor = (length_metrics["meetings"] or 0) / n_entries

    def signals(
        self,
        queries: DataFrame,
        vocabulary: DataFrame,
        query_terms: DataFrame,
        settings: Settings,
    ) -> list[Part]:
        """Return ``(encoded queries, votes by signal)`` for the narrow queries and, if there are any, the broad ones.

        ``vocabulary`` is the corpus vocabulary; ``query_terms`` comes from :func:`segue.operators.titles.query_terms`.
        """

        def encode_queries() -> tuple[DataFrame, DataFrame]:
            known_entries = lookup_join(occurrences(queries), self._names, "track_uri")
            encoded = _as_playlists(
                materialize(_collect_track_ids(queries, known_entries))
            )
            return encoded, materialize(
                neighborhood.weighted_seeds(encoded, self._factors)
            )

        def compute_term_weights() -> DataFrame:
            terms = titles.filter_vocabulary(vocabulary, query_terms)
            return materialize(
                titles.compute_term_track_weights(self._corpus.playlists, terms)
            )

        (batch, seeds), weights = run_concurrently(
            queries.sparkSession, encode_queries, compute_term_weights
        )
        vote_estimates, vote_metrics = materialize_with_metrics(
            self._loads(seeds, query_terms, weights),
            narrow_votes=F.expr("sum(if(is_broad, 0, votes))"),
            any_broad=F.max("is_broad"),
        )
        broad_pids = materialize(vote_estimates.filter("is_broad").select("query_pid"))
        n_votes = vote_metrics["narrow_votes"] or 0
        pool = popularity.popular_pool(self._factors, settings.pool_size)

        def build_narrow_part() -> Part:
            narrow_queries = sized_join(
                batch,
                materialize_and_select(broad_pids, "query_pid AS pid"),
                "pid",
                "anti",
            )
            narrow_seeds, narrow_terms = (
                skew_join(df, broad_pids, "query_pid", "anti")
                for df in (seeds, query_terms)
            )
            seed_votes = neighborhood.neighbor_votes(
                self._corpus, narrow_seeds, int(n_votes / _NUMBERS_PER_ROW)
            )
            return repartition_by_keys(narrow_queries, "pid", grows_to=n_votes), {
                "neighborhood": repartition_by_keys(
                    seed_votes.drop("voter"), "pid", grows_to=n_votes
                ),
                "title": repartition_by_keys(
                    _packed_title_votes(weights, narrow_terms), "pid", grows_to=n_votes
                ),
                "popularity": popularity.popularity_votes(
                    narrow_queries, pool, settings.list_length, n_votes
                ),
            }

        def build_broad_part() -> Part:
            broad_queries = sized_join(
                batch,
                materialize_and_select(broad_pids, "query_pid AS pid"),
                "pid",
                "semi",
            )
            title_votes = skew_join(
                weights, skew_join(query_terms, broad_pids, "query_pid", "semi"), "term"
            )
            return broad_queries, {
                "neighborhood": neighborhood.neighborhood_votes(
                    self._corpus, broad_queries, self._factors
                ),
                "title": title_votes.selectExpr(
                    "query_pid AS pid", "track_uri", "weight"
                ),
                "popularity": popularity.popularity_votes(
                    broad_queries, pool, settings.list_length
                ),
            }

        return run_concurrently(
            queries.sparkSession,
            build_narrow_part,
            *[build_broad_part] * bool(vote_metrics["any_broad"]),
        )

    def named(self, df: DataFrame) -> DataFrame:
        """Decode the integer IDs in ``track_uri`` back to URIs."""
        encoded = df.withColumnRenamed("track_uri", "id")
        return skew_join(encoded, self._names, "id", costly=True).select(*df.columns)

    def _loads(
        self, seeds: DataFrame, query_terms: DataFrame, weights: DataFrame
    ) -> DataFrame:
        """Return ``(query_pid, votes, is_broad)``: each query's estimated vote count from its seeds and title."""
        seed_estimates = seeds.select(
            "query_pid",
            (F.col("n_playlists") * self._votes_per_neighbor).alias("votes"),
        )
        title_estimates = skew_join(
            query_terms, weights.groupBy("term").count(), "term"
        ).select("query_pid", "count")
        vote_estimates = (
            seed_estimates.union(title_estimates)
            .groupBy("query_pid")
            .agg(F.sum("votes").alias("votes"))
        )
        return vote_estimates.withColumn("is_broad", F.col("votes") > NARROW_VOTES)


def _collect_track_ids(
    playlists: DataFrame, entries: DataFrame, n_entries: int = 0
) -> DataFrame:
    """Return ``(pid, name, track_uri)`` for every playlist, where ``track_uri`` is an unordered array of track IDs."""
    partitioned = repartition_by_keys(
        entries.select("pid", "id"), "pid", grows_to=n_entries / _NUMBERS_PER_ROW
    )
    lists = partitioned.groupBy("pid").agg(F.collect_list("id").alias("track_uri"))
    return playlists.select("pid", "name").join(lists.hint("merge"), "pid", "left")


def _as_playlists(lists: DataFrame) -> DataFrame:
    return lists.selectExpr("pid", "name", "arrays_zip(track_uri) AS tracks")


def _packed_title_votes(weights: DataFrame, query_terms: DataFrame) -> DataFrame:
    """Votes ``(pid, track_uris, weight)`` for queries whose terms have few enough tracks to fit in a row."""
    query_terms = materialize(query_terms)
    matched_weights = skew_join(
        weights, query_terms.select("term").distinct(), "term", "semi"
    )
    packed_weights = matched_weights.groupBy("term", "weight").agg(
        F.collect_list("track_uri").alias("track_uris")
    )
    return skew_join(packed_weights, query_terms, "term", costly=True).selectExpr(
        "query_pid AS pid", "track_uris", "weight"
    )
