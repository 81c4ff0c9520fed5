"""Jobs that produce ranked recommendations."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from segue.concurrency import run_concurrently
from segue.jobs.common import read_corpus_and_queries, resolve_output_dir
from segue.operators import neighborhood, ranking
from segue.operators.baskets import suggest_items
from segue.operators.corpus import Corpus
from segue.operators.joins import union_all
from segue.operators.rarity import rarity_factors
from segue.operators.scores import exclude_seeds, tally, filter_valid_votes
from segue.plans.recommender import Recommender
from segue.plans.staged import StageStore, export_scores, load_or_build_scores
from segue.settings import ALL_DIVISORS, LIST_LENGTH, Settings
from segue.sources.submission import DEFAULT_HEADER, read_submission
from segue.sources.tables import read_table

# Score divisor for each external feed, keyed by blend name.
FEED_BLENDS = {
    "standard": {"radio": 1, "editorial": 4, "acoustic": 500},
    "retuned": {"radio": 3, "editorial": 3, "acoustic": 7},
}


def recommend_tracks(
    spark: SparkSession, data_dir: str, settings: Settings | None = None
) -> DataFrame:
    """Recommend up to 500 unseen tracks per query from the neighborhood, title and popularity signals (main job).

    Returns ``(pid, pos, track_uri, weight)``. ``pos`` starts at 1 for the top track; ties are broken by ascending URI.
    """
    playlists, queries = read_corpus_and_queries(spark, data_dir)
    return Recommender(playlists, settings).recommend(queries)


def recommend_all_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend tracks with the album and artist signals also enabled.

    Returns ``(pid, pos, track_uri, weight)``. Both signals are added unscaled.
    """
    return recommend_tracks(spark, data_dir, Settings(divisors=ALL_DIVISORS))


def recommend_with_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend from seed tracks, fall back to the title if no seed is known, and pad with popular tracks.

    Returns ``(pid, pos, track_uri, source)``, where ``source`` is the signal that produced the recommendation.
    """
    playlists, queries = read_corpus_and_queries(spark, data_dir)
    return Recommender(playlists).recommend_with_fallback(queries)


def recommend_with_extra_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend tracks with the external scores in ``extra_scores`` added to the default signals.

    Returns ``(pid, pos, track_uri, weight)``. External scores can introduce tracks that are not in the corpus.
    """
    playlists, queries = read_corpus_and_queries(spark, data_dir)
    return Recommender(playlists).recommend(
        queries, extra=[(read_table(spark, data_dir, "extra_scores"), 1)]
    )


def diversify_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend tracks, limiting each list to five tracks per artist.

    Returns ``(pid, pos, track_uri, artist_uri, weight)``. Lower-ranked candidates fill the vacated positions.
    """
    playlists, queries = read_corpus_and_queries(spark, data_dir)
    return Recommender(playlists).recommend_diverse(queries)


def nearest_neighbor_recommendations(
    spark: SparkSession, data_dir: str, n_neighbors: int = 100
) -> DataFrame:
    """Recommend from only each query's nearest playlists, a cheaper version of the neighborhood signal.

    Returns ``(pid, pos, track_uri, weight)``. Queries without neighbors produce no rows.
    """
    playlists, queries = read_corpus_and_queries(spark, data_dir)
    factors = rarity_factors(playlists, exact=True)
    return neighborhood.recommend_from_nearest(
        Corpus(playlists), queries, factors, n_neighbors
    )


def recommend_basket_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten additional parts for each customer's latest order, using the neighborhood method on ``lineitem``.

    Returns ``(custkey, pos, partkey, weight)``.
    """
    line_items = read_table(spark, data_dir, "lineitem").selectExpr(
        "l_orderkey AS basket", "l_partkey AS item"
    )
    orders = read_table(spark, data_dir, "orders").filter("o_custkey IS NOT NULL")
    latest_orders = ranking.max_row_per_group(
        orders, ["o_custkey"], ["o_orderdate", "o_orderkey"]
    )
    recommendations = suggest_items(
        line_items,
        latest_orders.selectExpr("o_custkey AS query", "o_orderkey AS basket"),
    )
    return recommendations.selectExpr(
        "query AS custkey", "pos", "item AS partkey", "weight"
    )


def submission_from_stored_scores(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    header: str = DEFAULT_HEADER,
) -> DataFrame:
    """Blend the three score tables in ``output_dir`` into a submission, computing only the missing tables.

    Returns ``(line_no, line)``: the header, then one line per query in ascending pid order.
    """
    base_dir = resolve_output_dir(spark, output_dir)
    playlists, queries = read_corpus_and_queries(spark, data_dir)
    score_tables = load_or_build_scores(
        StageStore(spark, base_dir), Recommender(playlists), queries
    )
    export_scores(score_tables, queries, f"{base_dir}/submission", header)
    return read_submission(spark, f"{base_dir}/submission")


def reblend_score_tables(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    header: str = DEFAULT_HEADER,
    blends: Mapping[str, Mapping[str, float]] = FEED_BLENDS,
) -> DataFrame:
    """Store each feed in ``extra_scores`` once and export one submission per blend, without reading the corpus.

    Returns ``(blend, line_no, line)``. Pids with no matching query are also exported.
    """
    base_dir = resolve_output_dir(spark, output_dir)
    scores = read_table(spark, data_dir, "extra_scores")
    queries = read_table(spark, data_dir, "query_playlists")
    stage_store = StageStore(spark, f"{base_dir}/feeds")

    def store_feed(feed: str) -> tuple[str, DataFrame]:
        return feed, stage_store.get(
            feed, lambda: filter_valid_votes(scores.filter(scores.feed == feed))
        )

    def export_blend(name: str) -> DataFrame:
        path = f"{base_dir}/blends/{name}"
        export_scores(
            [(feed_tables[feed], divisor) for feed, divisor in blends[name].items()],
            queries,
            path,
            header,
        )
        return read_submission(spark, path).select(F.lit(name).alias("blend"), "*")

    feed_tables = dict(
        run_concurrently(
            spark,
            *(partial(store_feed, feed) for feed in set().union(*blends.values())),
        )
    )
    return union_all(
        run_concurrently(spark, *(partial(export_blend, name) for name in blends))
    )


def exclude_seed_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter out rows of ``extra_scores`` whose track is already in the query playlist.

    Returns ``(pid, track_uri, feed, weight)``. Other rows are unchanged, including duplicates and rows with nulls.
    """
    return exclude_seeds(
        read_table(spark, data_dir, "extra_scores"),
        read_table(spark, data_dir, "query_playlists"),
    )


def top_scores_with_ties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum ``extra_scores`` by query and track and keep the top 500 ranks per query, including ties.

    Returns ``(pid, track_uri, weight, rank)``. Ties can give a query more than 500 rows.
    """
    return ranking.top_with_ties(
        tally(filter_valid_votes(read_table(spark, data_dir, "extra_scores"))),
        LIST_LENGTH,
    )


def ranked_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum ``extra_scores`` by query and track and collect up to 500 tracks per query, highest score first.

    Returns ``(pid, n_tracks, track_list)``, with the tracks separated by a comma and a space.
    """
    total_scores = tally(
        filter_valid_votes(read_table(spark, data_dir, "extra_scores"))
    )
    return ranking.collect_track_lists(ranking.top_tracks(total_scores, LIST_LENGTH))
