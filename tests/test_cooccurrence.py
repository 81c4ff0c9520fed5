"""Compare the blocked and pruned searches with brute force, using limits low enough to cover every code path."""

import itertools
import random
from collections import Counter

import pytest

from segue.operators.baskets import suggest_items
from tests.support import make_df, rows


def brute_force_suggestions(baskets: list[list[int]], k: int) -> list[tuple]:
    basket_counts = Counter(item for basket in baskets for item in set(basket))
    expected = []
    for query_id, query_items in enumerate(baskets):
        weights = Counter()
        for basket in baskets:
            similarity = sum(
                10**12 // basket_counts[item] * basket.count(item)
                for item in query_items
            )
            for item in basket:
                weights[item] += similarity
        top_items = sorted(
            (-weight, item)
            for item, weight in weights.items()
            if weight and item not in query_items
        )[:k]
        expected += [
            (query_id, pos, item, -weight / 10**6)
            for pos, (weight, item) in enumerate(top_items, start=1)
        ]
    return expected


@pytest.mark.parametrize(
    "limits",
    [
        {"bulk_lines": 8, "light_lines": 15, "head_length": 2},
        {"bulk_lines": 500, "light_lines": 0, "head_length": 5},
    ],
)
def test_basket_suggestions_match_brute_force_regardless_of_limits(spark, limits):
    rng = random.Random(4)
    baskets = [
        [0] * (i % 3 == 0) + rng.choices(range(50), k=rng.randrange(1, 5))
        for i in range(70)
    ]
    baskets += [rng.choices(range(60), k=70), list(range(40, 70)), [0], [69], [99]]
    lines = make_df(
        spark,
        "basket bigint, item bigint",
        [(b, item) for b, items in enumerate(baskets) for item in items],
    )
    queries = spark.range(len(baskets) + 1).selectExpr("id AS query", "id AS basket")
    assert rows(suggest_items(lines, queries, 3, **limits)) == brute_force_suggestions(
        baskets, 3
    )
