import random

import pytest
from pyspark.sql import functions as F

from segue.functions.weights import EXACT_DECIMAL_TYPE
from segue.operators.joins import (
    Resident,
    get_broadcast_limit,
    keyed_join,
    sized_join,
    skew_join,
)
from segue.operators.ranking import top_tracks, number_rows, top_k, top_with_ties
from tests.support import final_plan, make_df, rows


def skewed_df(spark):
    """Build 3,000 rows: a third with key 0, a third with null keys and a third with unique keys."""
    return spark.range(3000).selectExpr(
        "CASE id % 3 WHEN 0 THEN 0L WHEN 1 THEN id END AS key", "id"
    )


def lookup_df(spark):
    return make_df(
        spark,
        "key bigint, label string",
        [(0, "a"), (0, "b"), (1, "c"), (None, "d"), (-1, "e")],
    )


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_join_matches_unsalted_join(strained, how):
    salted_df = skew_join(
        skewed_df(strained), lookup_df(strained), "key", how, costly=how == "left"
    )
    assert rows(salted_df) == rows(
        skewed_df(strained).join(lookup_df(strained), "key", how)
    )


def test_salting_spreads_hot_and_null_keys(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "32")
    joined_df = skew_join(skewed_df(session), lookup_df(session), "key", "left")
    partition_sizes = [
        n for _, n in joined_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert max(partition_sizes) < sum(partition_sizes) / 8


def test_cached_join_side_is_not_reshuffled(strained):
    with Resident(skewed_df(strained), "key") as cached:
        cached.join(lookup_df(strained))
        second_join_df = cached.join(lookup_df(strained))
        assert rows(second_join_df) == rows(
            skewed_df(strained).join(lookup_df(strained), "key")
        )
        cached_side_plan = (
            final_plan(second_join_df)
            .partition("SortMergeJoin")[2]
            .partition("InMemoryTableScan")[0]
        )
    assert "Exchange" not in cached_side_plan


def test_sized_join_broadcasts_only_within_threshold(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "2kb")
    oversized_df = make_df(
        session, "key bigint, label array<string>", [(0, ["x" * 3000])]
    )
    assert get_broadcast_limit(session) == 2048
    assert "BroadcastHashJoin" in final_plan(
        sized_join(skewed_df(session), lookup_df(session), "key")
    )
    assert "BroadcastHashJoin" not in final_plan(
        sized_join(skewed_df(session), oversized_df, "key")
    )


@pytest.mark.parametrize("k", [3, 1200])
def test_top_k_below_and_above_group_limit(spark, k):
    df = spark.range(5000).selectExpr("id < 4990 AS is_big_group", "id")
    expected = [(False, pos + 1, 4999 - pos) for pos in range(min(k, 10))]
    expected += [(True, pos + 1, 4989 - pos) for pos in range(k)]
    assert (
        rows(
            top_k(df, ["is_big_group"], [F.desc("id")], k), "is_big_group", "pos", "id"
        )
        == expected
    )


def test_decimal_weights_are_ranked_at_full_precision(spark):
    weights_desc = [
        "900000000000000000.000002",
        "900000000000000000.000001",
        "1",
        "0.999999",
        "0",
        "-0.5",
        "-1",
        "-1.5",
    ]
    scores = make_df(
        spark, "track_uri string", [(weight,) for weight in sorted(weights_desc)]
    )
    ranked_df = top_tracks(
        scores.selectExpr(
            "1 AS pid",
            "track_uri",
            f"CAST(track_uri AS {EXACT_DECIMAL_TYPE}) AS weight",
        ),
        9,
    )
    assert [track for _, track in rows(ranked_df, "pos", "track_uri")] == weights_desc


def test_top_with_ties_keeps_all_rows_tied_at_cutoff(spark):
    weights = {"a": 9, "b": 5, "c": 5, "d": 0, "e": 0, "f": 0, "g": -1}
    scores = make_df(
        spark,
        "pid bigint, track_uri string, weight bigint",
        [(1, *pair) for pair in weights.items()],
    )
    assert dict(rows(top_with_ties(scores, 4), "track_uri", "rank")) == {
        "a": 1,
        "b": 2,
        "c": 2,
        "d": 4,
        "e": 4,
        "f": 4,
    }


def test_rows_are_numbered_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    values = random.Random(1).sample(range(10_000), 500)
    numbered_df = number_rows(
        make_df(session, "value int", [(value,) for value in values]), ["value"], "n"
    )
    assert rows(numbered_df, "n", "value") == list(enumerate(sorted(values)))


@pytest.mark.parametrize("is_skewed", [False, True])
def test_keyed_join_does_not_sort(strained, is_skewed):
    right_df = strained.range(0, 3000, 2).selectExpr("id AS key", "-id AS value")
    key_shares = (
        make_df(strained, "key bigint, share double", [(0, 1 / 3)])
        if is_skewed
        else None
    )
    joined_df = keyed_join(
        skewed_df(strained), right_df, "key", "left", shares=key_shares
    )
    assert rows(joined_df) == rows(skewed_df(strained).join(right_df, "key", "left"))
    assert "Sort" not in final_plan(joined_df)
