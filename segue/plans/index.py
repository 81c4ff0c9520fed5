"""An inverted index over the corpus, so that a small batch of queries reads only the matching playlists."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from segue.concurrency import run_concurrently
from segue.operators import attributes, titles
from segue.operators.entries import memberships
from segue.operators.joins import union_all
from segue.plans.recommender import Recommender
from segue.sources.versioned import VersionedTable
from segue.workspace import materialize


class CorpusIndex:
    """A recommender's corpus and counts, stored as keyed tables under ``index_dir``. Missing tables are built.

    *Postings* map the hash of a track, title term, album or artist to the playlists that contain it. Albums and
    artists are indexed only if their signals are enabled, so an index supports only the signals it was built for.
    """

    def __init__(self, spark: SparkSession, index_dir: str, recommender: Recommender):
        self._recommender = recommender
        self._kinds = tuple(
            kind
            for kind in attributes.ATTRIBUTE_KINDS
            if kind in recommender.settings.divisors
        )
        self._playlists = VersionedTable(spark, f"{index_dir}/playlists", ["pid"])
        self._postings = VersionedTable(spark, f"{index_dir}/postings", ["clue", "pid"])
        self._factors = VersionedTable(spark, f"{index_dir}/factors", ["track_uri"])
        self._pool = VersionedTable(spark, f"{index_dir}/pool", ["track_uri"])

        corpus = recommender.playlists
        pool_size = recommender.settings.pool_size
        fields = ", ".join(f"tracks.{field}_uri" for field in ("track", *self._kinds))
        builders = {
            self._playlists: lambda: corpus.selectExpr(
                "pid", "name", f"arrays_zip({fields}) AS tracks"
            ),
            self._postings: lambda: self._clues(
                corpus, titles.title_terms(corpus, recommender.vocabulary)
            ),
            self._factors: lambda: recommender.factors,
            self._pool: lambda: recommender.factors.orderBy(
                F.desc("n_occurrences"), "track_uri"
            ).limit(pool_size),
        }
        run_concurrently(
            spark,
            *(partial(table.start_from, build) for table, build in builders.items()),
        )

    def recommend(self, queries: DataFrame) -> DataFrame:
        """Return the same recommendations as :meth:`Recommender.recommend`, using index lookups."""

        def load_matching_playlists() -> DataFrame:
            lookup_keys = self._clues(
                queries, self._recommender.query_terms(queries).toDF("pid", "term")
            )
            postings = self._postings.lookup(lookup_keys.select("clue").distinct())
            # False positives are harmless: a playlist that matches no query contributes no votes.
            return materialize(
                self._playlists.rough_lookup(postings.select("pid").distinct())
            )

        def load_required_factors() -> DataFrame:
            seed_factors = self._factors.lookup(
                memberships(queries).select("track_uri").distinct()
            )
            return materialize(seed_factors.unionByName(self._pool.read()).distinct())

        playlists, factors = run_concurrently(
            queries.sparkSession, load_matching_playlists, load_required_factors
        )
        return self._recommender.over(playlists, factors).recommend(queries)

    def _clues(self, playlists: DataFrame, terms: DataFrame) -> DataFrame:
        key_sources = {"track_uri": memberships(playlists), "term": terms}
        if self._kinds:
            key_sources["uri"] = attributes.extract_track_attributes(
                playlists, self._kinds
            )
        return union_all(
            df.select(F.xxhash64(column).alias("clue"), "pid")
            for column, df in key_sources.items()
        )
