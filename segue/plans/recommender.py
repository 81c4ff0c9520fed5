"""Generate ranked track recommendations for a batch of incomplete playlists from a corpus."""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from segue.concurrency import computed_once, run_concurrently
from segue.functions.weights import weight_desc_sort_keys
from segue.operators import attributes, neighborhood, popularity, rarity, titles
from segue.operators.corpus import CorpusStats, Corpus
from segue.operators.joins import skew_join, union_all
from segue.operators.ranking import top_tracks, top_k
from segue.operators.scores import (
    Blend,
    to_exact_votes,
    tally,
    aggregate_signals,
    aggregate_unseen_signals,
    get_partition_size_hint,
)
from segue.plans import bulk
from segue.settings import Settings
from segue.workspace import materialize

# Sample 1 in N tracks to compute the lower-bound weight used to prune candidates in recommend_diverse.
_THRESHOLD_TRACKS = 32


class Recommender:
    """Recommends tracks for query playlists from a single corpus.

    Corpus and queries are DataFrames with a unique ``pid``, a ``name`` and an array ``tracks`` of
    ``(track_uri, album_uri, artist_uri)``. Results that depend only on the corpus are computed lazily and
    cached for reuse across batches. A query's recommendations never depend on the other queries in its batch.

    With the default signals the corpus is scanned three times: once for its statistics, and then per batch once for
    the playlists that contain a seed track and once for those that share a title term.

    Args:
        lexicon: stop words and synonyms for titles, as rows ``(word, replacement)``.
        factors: precomputed output of :func:`compute_corpus_factors`, to avoid recomputing it.
    """

    def __init__(
        self,
        playlists: DataFrame,
        settings: Settings | None = None,
        *,
        lexicon: DataFrame | None = None,
        factors: DataFrame | None = None,
    ):
        self.settings = settings or Settings()
        self.playlists = self._with_titles(playlists)
        self.blend = Blend(self.settings.divisors)
        self.lexicon = lexicon
        self._stored_factors = factors

    @computed_once
    def census(self) -> CorpusStats | None:
        """Corpus statistics, or None if track counts are not needed (precomputed factors or title signal only)."""
        needs_track_counts = self._stored_factors is None and set(
            self.settings.divisors
        ) != {"title"}
        return CorpusStats(self.playlists) if needs_track_counts else None

    @computed_once
    def corpus(self) -> Corpus:
        return Corpus(self.playlists, longest=self.census and self.census.longest)

    @computed_once
    def factors(self) -> DataFrame:
        """Track rarity factors; see :func:`compute_corpus_factors`."""
        if self._stored_factors is not None:
            return self._stored_factors
        counts = (
            self.census.tracks if self.census else rarity.track_counts(self.playlists)
        )
        return materialize(
            rarity.with_factor(counts, self.settings.numerator, exact=True)
        )

    @computed_once
    def vocabulary(self) -> DataFrame:
        """The ``(token, term)`` mapping for the corpus titles."""
        if self.census:
            return materialize(titles.with_term(self.census.tokens, self.lexicon))
        return materialize(titles.build_vocabulary(self.playlists, self.lexicon))

    @computed_once
    def numbered(self) -> bulk.EncodedCorpus:
        return bulk.EncodedCorpus(self.playlists, self.factors)

    def over(self, playlists: DataFrame, factors: DataFrame) -> "Recommender":
        """Return a copy of this recommender restricted to subsets of its :attr:`playlists` and :attr:`factors`."""
        subset_recommender = Recommender(
            playlists, self.settings, lexicon=self.lexicon, factors=factors
        )
        # These titles are already cleaned, and cleaning is not idempotent.
        subset_recommender.playlists = playlists
        return subset_recommender

    def query_terms(self, queries: DataFrame) -> DataFrame:
        return titles.query_terms(self._with_titles(queries), self.lexicon)

    def votes(self, signal: str, queries: DataFrame) -> DataFrame:
        """Return the unscaled votes for one signal, including seed tracks; see :mod:`segue.operators.scores`."""
        if signal == "neighborhood":
            return neighborhood.neighborhood_votes(self.corpus, queries, self.factors)
        if signal == "title":
            inputs = run_concurrently(
                queries.sparkSession,
                lambda: self.vocabulary,
                lambda: self.query_terms(queries),
            )
            return titles.compute_title_votes(self.playlists, *inputs)
        if signal == "popularity":
            pool = popularity.popular_pool(self.factors, self.settings.pool_size)
            return popularity.popularity_votes(queries, pool, self.settings.list_length)
        if signal in attributes.ATTRIBUTE_KINDS:
            return attributes.attribute_votes(
                self.playlists, queries, self.factors, (signal,)
            )[signal]
        raise ValueError(f"unknown signal {signal!r}")

    def signals(self, queries: DataFrame) -> dict[str, DataFrame]:
        """Return the votes for each enabled signal, keyed by signal name."""
        kinds = tuple(
            name
            for name in self.settings.divisors
            if name in attributes.ATTRIBUTE_KINDS
        )
        other_signals = [name for name in self.settings.divisors if name not in kinds]
        votes_by_signal, *other_votes = run_concurrently(
            queries.sparkSession,
            lambda: (
                attributes.attribute_votes(self.playlists, queries, self.factors, kinds)
                if kinds
                else {}
            ),
            *(partial(self.votes, name, queries) for name in other_signals),
        )
        votes_by_signal.update(zip(other_signals, other_votes))
        return {name: votes_by_signal[name] for name in self.settings.divisors}

    def candidates(self, queries: DataFrame) -> DataFrame:
        """Return one row per query and scored track, excluding seed tracks, with a column per signal."""
        return aggregate_unseen_signals(self.signals(queries), queries)

    def best(self, candidates: DataFrame) -> DataFrame:
        """Return the top :meth:`candidates` for each query, with their rank ``pos`` and blended ``weight``."""
        return self.blend.best(candidates, self.settings.list_length)

    def recommend(
        self, queries: DataFrame, extra: Sequence[tuple[DataFrame, float]] = ()
    ) -> DataFrame:
        """Return the top unseen tracks for each query as ``(pid, pos, track_uri, weight)``.

        ``extra`` blends in any number of external score tables ``(pid, track_uri, weight)``, each with its divisor.
        Batches of thousands of queries with the default signals use :mod:`segue.plans.bulk`, with identical results.
        """
        if (
            not extra
            and self._stored_factors is None
            and bulk.is_bulk_eligible(self.playlists, queries, self.settings)
        ):
            return self._recommend_in_bulk(queries)
        signals = self.signals(queries)
        divisors = dict(self.settings.divisors)
        for index, (votes, divisor) in enumerate(extra):
            totals = tally(to_exact_votes(votes))
            signals[f"extra_{index}"] = skew_join(
                totals, queries.select("pid"), "pid", "semi", costly=True
            )
            divisors[f"extra_{index}"] = divisor
        return rank_signals(
            signals, Blend(divisors), queries, self.settings.list_length
        )

    def recommend_with_fallback(self, queries: DataFrame) -> DataFrame:
        """Return ``(pid, pos, track_uri, source)`` using a fallback chain of signals instead of a blend.

        Each query is scored from its seed tracks, or from its title if none of them appear in the corpus.
        Popular tracks fill the remaining positions.
        """
        seeded_pids = (
            neighborhood.weighted_seeds(queries, self.factors)
            .selectExpr("query_pid AS pid")
            .distinct()
        )
        queries_by_signal = {
            "neighborhood": queries,
            "title": queries.join(seeded_pids, "pid", "anti"),
            "popularity": queries,
        }
        votes = run_concurrently(
            queries.sparkSession,
            *(partial(self.votes, *args) for args in queries_by_signal.items()),
        )
        signals = dict(zip(queries_by_signal, votes))
        source = F.coalesce(
            *(F.when(F.col(name).isNotNull(), name) for name in signals)
        )
        candidates = aggregate_unseen_signals(signals, queries).select(
            "pid",
            "track_uri",
            source.alias("source"),
            F.coalesce(*signals).alias("weight"),
        )
        sort_keys = [
            F.col("source") == "popularity",
            *weight_desc_sort_keys(candidates, "weight"),
            "track_uri",
        ]
        ranked = top_k(candidates, ["pid"], sort_keys, self.settings.list_length)
        return ranked.select("pid", "pos", "track_uri", "source")

    def recommend_diverse(self, queries: DataFrame, per_artist: int = 5) -> DataFrame:
        """Return lists ``(pid, pos, track_uri, artist_uri, weight)`` with at most ``per_artist`` tracks per artist.

        Each track is attributed to its most frequent artist; tracks with no artist are not capped.

        Large jobs first rank a sample of the tracks. If the sample fills a list, its last weight is a lower bound
        on the true cutoff, so only candidates at or above that threshold are shuffled.
        """
        artists = attributes.resolve_primary_attributes(
            self.playlists, ("artist",)
        ).select("track_uri", "artist_uri")
        artists, signals = run_concurrently(
            queries.sparkSession,
            partial(materialize, artists),
            partial(self.signals, queries),
        )

        def rank_with_artist_cap(df: DataFrame) -> DataFrame:
            with_artists = skew_join(
                df, artists, "track_uri", "left", costly=True
            ).withColumn(
                "uncredited_track", F.expr("if(artist_uri IS NULL, track_uri, NULL)")
            )
            capped = top_tracks(
                with_artists,
                per_artist,
                "points",
                keys=("pid", "artist_uri", "uncredited_track"),
            )
            return top_tracks(capped, self.settings.list_length, "points")

        candidates = aggregate_unseen_signals(signals, queries).select(
            "pid", "track_uri", self.blend.points.alias("points")
        )
        if get_partition_size_hint(*signals.values()):
            ranked_sample = rank_with_artist_cap(
                candidates.filter(
                    F.pmod(F.xxhash64("track_uri"), _THRESHOLD_TRACKS) == 0
                )
            )
            thresholds = ranked_sample.filter(
                F.col("pos") == self.settings.list_length
            ).selectExpr("pid", "points AS bar")
            candidates = (
                skew_join(candidates, thresholds, "pid", "left")
                .filter("bar IS NULL OR points >= bar")
                .drop("bar")
            )
        return rank_with_artist_cap(candidates).select(
            "pid", "pos", "track_uri", "artist_uri", self.blend.weight.alias("weight")
        )

    def _recommend_in_bulk(self, queries: DataFrame) -> DataFrame:
        corpus, vocabulary, query_terms = run_concurrently(
            queries.sparkSession,
            lambda: self.numbered,
            lambda: self.vocabulary,
            lambda: self.query_terms(queries),
        )
        batches = corpus.signals(queries, vocabulary, query_terms, self.settings)
        ranked_batches = (
            rank_signals(signals, self.blend, batch, self.settings.list_length)
            for batch, signals in batches
        )
        return corpus.named(union_all(ranked_batches))

    def _with_titles(self, playlists: DataFrame) -> DataFrame:
        return (
            titles.with_clean_titles(playlists)
            if self.settings.clean_titles
            else playlists
        )


def compute_corpus_factors(playlists: DataFrame, settings: Settings) -> DataFrame:
    """Compute exact rarity factors as ``(track_uri, n_occurrences, n_playlists, factor)``."""
    return rarity.with_factor(
        rarity.track_counts(playlists), settings.numerator, exact=True
    )


def build_score_table(
    playlists: DataFrame, queries: DataFrame, settings: Settings
) -> DataFrame:
    """Return all scored query-track pairs, including seeds, with a column per signal and the blended ``weight``.

    No ranking is performed, so the factors are plain doubles and are not truncated.
    """
    factors = materialize(
        rarity.with_factor(rarity.track_counts(playlists), settings.numerator)
    )
    scores = aggregate_signals(
        Recommender(playlists, settings, factors=factors).signals(queries)
    )
    weight = sum(
        F.coalesce(signal, F.lit(0)) / float(divisor)
        for signal, divisor in settings.divisors.items()
    )
    columns = (
        F.col(name).cast("int") if name == "popularity" else name
        for name in scores.columns
    )
    return scores.select(*columns, weight.alias("weight"))


def rank_signals(
    signals: Mapping[str, DataFrame], blend: Blend, queries: DataFrame, list_length: int
) -> DataFrame:
    """Blend raw votes or stored scores and return the top unseen tracks as ``(pid, pos, track_uri, weight)``."""
    candidates = aggregate_unseen_signals(signals, queries)
    return blend.best(candidates, list_length).select(
        "pid", "pos", "track_uri", "weight"
    )
