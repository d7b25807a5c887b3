"""Tests that distributed medians, running totals and product pairs match brute-force results."""

import random
import statistics
from collections import Counter
from itertools import accumulate, combinations

import pytest
from pyspark.sql import functions as F

from cartcast.operators import affinity
from cartcast.operators.ranking import compute_exact_medians, with_running_total
from cartcast.schema import BIGINT, DOUBLE, make_schema
from cartcast.session import create_small_df
from tests.comparison import assert_rows


def test_medians_are_exact(spark):
    rng = random.Random(1)
    columns = {
        "even": [1.0, 2.0, 3.0, 10.0],
        "odd": [-5.0, 0.0, 1e300],
        "one_hot_value": [7.0] * 300 + [rng.uniform(-1e6, 1e6) for _ in range(200)],
        "tie_at_the_middle": [1.0] * 250 + [2.0] * 250,
        "crowded": [-1 + rng.random() * 1e-9 for _ in range(500)],
        "spread": [rng.gauss(0, 1e4) for _ in range(499)],
        "nothing": [],
    }
    padded = [values + [None] * (500 - len(values)) for values in columns.values()]
    df = create_small_df(
        spark, zip(*padded, strict=True), make_schema(**dict.fromkeys(columns, DOUBLE))
    )

    expected = {
        name: statistics.median(values) for name, values in columns.items() if values
    }
    assert compute_exact_medians(df, list(columns)) == expected


def test_running_total_accumulates_across_blocks(spark):
    rng = random.Random(2)
    rows, expected = [], []
    for group, size in enumerate([1, 5, 300]):
        positions = sorted(rng.sample(range(-1_000, 1_000), size))
        amounts = [rng.randint(-9, 9) for _ in positions]
        for position, amount, total in zip(
            positions, amounts, accumulate(amounts), strict=True
        ):
            rows.append((group, position, amount))
            expected.append((group, position, amount, total))
    df = create_small_df(
        spark, rows, make_schema(team=BIGINT, place=BIGINT, amount=BIGINT)
    )

    block = F.floor(F.col("place") / 16)
    assert_rows(
        with_running_total(df, "team", "place", block, "amount", "total"), expected
    )


@pytest.mark.parametrize(
    ("min_baskets", "ordinary_lines"), [(4, 1_000), (4, 6), (1, 6), (25, 6), (3, 1)]
)
def test_product_pairs_are_exact_across_support_and_basket_size_thresholds(
    spark, monkeypatch, min_baskets, ordinary_lines
):
    monkeypatch.setattr(
        affinity, "MAX_KEYS_TO_BROADCAST", 50
    )  # The last test case exceeds this limit
    rng = random.Random(3)
    orders = [rng.choices([*range(12), None], k=rng.randint(1, 6)) for _ in range(120)]
    orders += [rng.choices(range(40), k=rng.randint(7, 60)) for _ in range(12)]
    orders += (
        [list(range(100, 110))] * 4 + [list(range(200, 210))] * 3 + [[5] * 500, [None]]
    )
    rows = [
        (order_id, product)
        for order_id, products in enumerate(orders)
        for product in products
    ]
    lines_df = create_small_df(
        spark, rows, make_schema(order_id=BIGINT, product_id=BIGINT)
    )

    baskets = [basket for order in orders if (basket := sorted(set(order) - {None}))]
    item_counts = Counter(product for basket in baskets for product in basket)
    pair_counts = Counter(
        pair for basket in baskets for pair in combinations(basket, 2)
    )
    expected = [
        (
            a,
            b,
            count,
            item_counts[a],
            item_counts[b],
            count * len(baskets) / (item_counts[a] * item_counts[b]),
        )
        for (a, b), count in pair_counts.items()
        if count >= min_baskets
    ]
    assert_rows(
        affinity.find_frequent_product_pairs(lines_df, min_baskets, ordinary_lines),
        expected,
    )
