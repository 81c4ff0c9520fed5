"""Neighbourhood-based recommendations for shopping baskets, computed for all customers in one batch.

With as many queries as baskets, a pairwise join is quadratic as soon as one item appears in a large share
of the baskets, or one basket contains a large share of the items. The score is therefore summed in three parts:

* A *light* item, whose baskets have few lines in total, is joined to its queries with those lines in one array.
* A *heavy* item gets a co-occurrence list, aggregated once for all the queries that contain it.
* A *bulk* basket is its own list, weighted by each query's similarity to that basket.

Candidates are generated only from the head of each list. An upper bound verifies for each query that the tails
cannot change its top k, and queries that fail this check are retried with longer heads. The result is exact.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from segue.concurrency import run_concurrently
from segue.functions.weights import MILLION, rarity_in_millionths
from segue.operators.joins import SkewedJoinSide, sized_join, skew_join, union_all
from segue.operators.partitioning import repartition_by_keys
from segue.operators.ranking import top_k
from segue.settings import NUMERATOR
from segue.workspace import materialize, materialize_with_metrics, get_measured_size

_HEAD_GROWTH_FACTOR = 8
_LIST_KEYS = ["is_bulk", "source"]


def suggest_items(
    line_items: DataFrame,
    queries: DataFrame,
    k: int = 10,
    numerator: int = NUMERATOR,
    *,
    bulk_lines: int = 200,
    light_lines: int = 500,
    head_length: int = 100,
) -> DataFrame:
    """Return the top ``k`` items not already in each query's basket, as ``(query, pos, item, weight)``.

    Args:
        line_items: ``(basket, item)`` rows; duplicates are counted.
        queries: ``(query, basket)`` rows identifying the baskets to recommend items for, one per query.
        bulk_lines: line count above which a basket is bulk. Like the next two, this never changes the result.
        light_lines: maximum total line count across an item's regular (non-bulk) baskets for it to be light.
        head_length: number of entries initially read from each list.
    """
    spark = line_items.sparkSession
    line_items = line_items.filter("item IS NOT NULL")
    lines_by_basket = SkewedJoinSide(line_items, "basket")
    large_baskets = (
        line_items.groupBy("basket")
        .count()
        .filter(F.col("count") > bulk_lines)
        .select("basket")
    )
    bulk_ids, queries = run_concurrently(
        spark, lambda: materialize(large_baskets), lambda: materialize(queries)
    )
    regular_lines = repartition_by_keys(
        lines_by_basket.join(bulk_ids, "anti"), "basket"
    )
    baskets = materialize(
        regular_lines.groupBy("basket").agg(F.collect_list("item").alias("items"))
    )
    bulk_item_counts = materialize(
        lines_by_basket.join(bulk_ids, "semi")
        .groupBy("basket", "item")
        .agg(F.count("*").alias("times"))
    )
    # Weights are in millionths. They can overflow 64 bits only with bulk baskets or unusual settings.
    fits_in_bigint = (
        not get_measured_size(bulk_ids).rows
        and numerator * MILLION * bulk_lines**3 < 2**63
    )
    rarity_factor = rarity_in_millionths("n_baskets", numerator).cast(
        "bigint" if fits_in_bigint else "decimal(38, 0)"
    )
    item_stats = materialize(
        _item_statistics(baskets, bulk_item_counts, light_lines).withColumn(
            "factor", rarity_factor
        )
    )

    postings = SkewedJoinSide(
        baskets.selectExpr("basket", "explode(items) AS item", "items"), "item"
    )
    heavy_items = materialize(item_stats.filter("is_heavy").select("item"))
    light_item_arrays = (
        postings.join(heavy_items, "anti")
        .groupBy("item")
        .agg(F.flatten(F.collect_list("items")).alias("items"))
    )
    lists = (
        _lists(postings.join(heavy_items, "semi"), bulk_item_counts)
        if get_measured_size(heavy_items).rows or get_measured_size(bulk_ids).rows
        else None
    )

    def answer(query_lines: DataFrame, are_small: bool) -> DataFrame:
        lines_with_stats = skew_join(query_lines, item_stats, "item", costly=True)
        seeds = lines_with_stats.selectExpr(
            "query", "item", "is_heavy", "reach", "times * factor AS weight"
        )
        return _TopKSearch(
            light_item_arrays, lists, bulk_item_counts, k, are_small
        ).answer(seeds, head_length)

    small_query_lines = queries.join(baskets, "basket").selectExpr(
        "query", "explode(items) AS item", "1L AS times"
    )
    results = [answer(small_query_lines, are_small=True)]
    if get_measured_size(bulk_ids).rows:
        results.append(
            answer(skew_join(bulk_item_counts, queries, "basket"), are_small=False)
        )
    return union_all(results).selectExpr(
        "query", "pos", "item", f"double(weight) / {MILLION} AS weight"
    )


def _item_statistics(
    baskets: DataFrame, bulk_item_counts: DataFrame, light_lines: int
) -> DataFrame:
    """Return ``(item, n_baskets, reach, is_heavy)``, where ``reach`` counts the lines in the item's regular baskets."""
    regular_occurrences = baskets.selectExpr(
        "items", "posexplode(items) AS (place, item)"
    ).selectExpr(
        "item",
        "int(array_position(items, item) = place + 1) AS is_first",
        "size(items) AS reach",
    )
    return (
        regular_occurrences.union(bulk_item_counts.selectExpr("item", "1", "0"))
        .groupBy("item")
        .agg(F.sum("is_first").alias("n_baskets"), F.sum("reach").alias("reach"))
        .withColumn("is_heavy", F.col("reach") > light_lines)
    )


def _lists(heavy_postings: DataFrame, bulk_item_counts: DataFrame) -> DataFrame:
    """Return heavy-item co-occurrence counts and bulk-basket item counts as ``(is_bulk, source, item, value)``."""
    cooccurrences = (
        heavy_postings.selectExpr("item AS source", "explode(items) AS item")
        .groupBy("source", "item")
        .count()
    )
    heavy_item_lists = cooccurrences.selectExpr(
        "false AS is_bulk", "source", "item", "count AS value"
    )
    return materialize(
        heavy_item_lists.union(
            bulk_item_counts.selectExpr("true", "basket", "item", "times")
        )
    )


class _TopKSearch:
    """Top-k search for queries given as seed rows ``(query, item, is_heavy, reach, weight)``.

    If ``are_small`` is true, each query has a bounded number of votes (score contributions), which are summed and
    ranked in one task without a further shuffle. The votes of bulk queries are also partitioned by item.
    """

    def __init__(
        self,
        light_item_arrays: DataFrame,
        lists: DataFrame | None,
        bulk_item_counts: DataFrame,
        k: int,
        are_small: bool,
    ):
        self._packed = light_item_arrays
        self._lists = lists
        self._in_bulk = bulk_item_counts
        self._k = k
        self._are_small = are_small

    def answer(self, seeds: DataFrame, head_length: int) -> DataFrame:
        seeds, metrics = materialize_with_metrics(
            seeds, votes=F.expr(f"sum(if(is_heavy, {head_length}, reach))")
        )
        n_votes = metrics["votes"] or 0
        if self._lists is None:
            return self._best(self._candidates(seeds, n_votes))
        top_entries = materialize(
            top_k(self._lists, _LIST_KEYS, [F.desc("value"), "item"], head_length + 1)
        )
        heads = materialize(top_entries.filter(F.col("pos") <= head_length))
        list_weights = materialize(self._draws(seeds))
        tail_weights = materialize(
            skew_join(
                list_weights, top_entries.filter(F.col("pos") > head_length), _LIST_KEYS
            )
        )

        # Generate candidates from the heads, then look up their tail contributions to avoid expanding the tails.
        heads_by_value = heads.groupBy(*_LIST_KEYS, "value").agg(
            F.collect_list("item").alias("items")
        )
        head_votes = skew_join(list_weights, heads_by_value, _LIST_KEYS).selectExpr(
            "query", "items", "weight * value AS weight"
        )
        candidates = materialize(self._candidates(seeds, n_votes, head_votes))
        lookups = skew_join(
            candidates.select("query", "item"),
            tail_weights.select("query", *_LIST_KEYS, "weight"),
            "query",
        )
        tails = sized_join(self._lists, heads, [*_LIST_KEYS, "item"], "anti")
        tail_matches = skew_join(lookups, tails, [*_LIST_KEYS, "item"], costly=True)
        tail_votes = tail_matches.selectExpr("query", "item", "weight * value")
        scores = (
            candidates.union(tail_votes)
            .groupBy("query", "item")
            .agg(F.sum("weight").alias("weight"))
        )
        ranked = materialize(self._best(scores))

        unverified_queries = materialize(self._unproven(ranked, tail_weights))
        if get_measured_size(unverified_queries).rows == 0:
            return ranked
        retry_results = self.answer(
            skew_join(seeds, unverified_queries, "query", "semi"),
            head_length * _HEAD_GROWTH_FACTOR,
        )
        return sized_join(ranked, unverified_queries, "query", "anti").unionByName(
            retry_results
        )

    def _draws(self, seeds: DataFrame) -> DataFrame:
        """Return the weight of each list for each query, as ``(query, is_bulk, source, weight)``."""
        heavy_weights = seeds.filter("is_heavy").selectExpr(
            "query", "false AS is_bulk", "item AS source", "weight"
        )
        bulk_weights = skew_join(seeds, self._in_bulk, "item").selectExpr(
            "query", "true", "basket", "weight * times"
        )
        return (
            heavy_weights.union(bulk_weights)
            .groupBy("query", *_LIST_KEYS)
            .agg(F.sum("weight").alias("weight"))
        )

    def _candidates(
        self, seeds: DataFrame, n_votes: int, *extra_votes: DataFrame
    ) -> DataFrame:
        """Sum light-item votes and ``extra_votes`` into ``(query, item, weight)``, excluding each query's seed items."""
        light_votes = seeds.filter("NOT is_heavy").join(
            self._packed.hint("merge"), "item"
        )
        exclusions = seeds.selectExpr("query", "array(item) AS items", "true AS is_own")
        votes = union_all(
            [light_votes.select("query", "items", "weight"), *extra_votes, exclusions]
        )
        return (
            (
                repartition_by_keys(votes, "query", grows_to=n_votes)
                if self._are_small
                else votes
            )
            .withColumn("item", F.explode("items"))
            .groupBy("query", "item")
            .agg(F.sum("weight").alias("weight"), F.max("is_own").alias("is_own"))
            .filter("is_own IS NULL")
            .drop("is_own")
        )

    def _best(self, scores: DataFrame) -> DataFrame:
        return top_k(scores, ["query"], [F.desc("weight"), "item"], self._k)

    def _unproven(self, ranked: DataFrame, tail_weights: DataFrame) -> DataFrame:
        """Return the queries whose top k could still include an item that appears only in the tails.

        Such an item has a weight of at most ``ceiling``, and can reach that bound only if ``item >= least_item``.
        """
        bounds = tail_weights.groupBy("query").agg(
            F.expr("sum(weight * value) AS ceiling"), F.max("item").alias("least_item")
        )
        is_verified = "coalesce(weight > ceiling OR (weight = ceiling AND item < least_item), false)"
        kth_results = ranked.filter(F.col("pos") == self._k)
        return (
            bounds.join(kth_results, "query", "left")
            .filter(f"NOT {is_verified}")
            .select("query")
        )
