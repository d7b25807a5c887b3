"""Test that aggregated pairs stay partitioned by user and skewed users' lines are pre-aggregated."""

import re
from collections import Counter

import pytest

from cartcast.jobs import backtest, datasets
from cartcast.operators import user_buckets
from cartcast.operators.labels import with_label, with_target_flag
from cartcast.operators.user_buckets import UserBuckets
from cartcast.plans.features_sql import FINAL_DATASET_SQL
from cartcast.sources.shop import Shop
from tests.comparison import assert_matches_sql, get_physical_plan


def get_shuffle_keys(df):
    """Return the key columns of each shuffle in the physical plan, last shuffle first."""
    exchanges = re.findall(
        r"Exchange hashpartitioning\((.*?), \d+\)", get_physical_plan(df)
    )
    return [re.findall(r"(\w+)#", keys) for keys in exchanges]


@pytest.fixture
def shop(spark, configure, odd_dir):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    return Shop.in_folder(spark, odd_dir)


def test_order_count_join_does_not_shuffle_bucketed_pairs(spark, shop):
    tables_before = spark.catalog.listTables("default")
    pairs_df = datasets.build_feature_tables(shop)["up_features"]
    assert "Bucketed: true" in get_physical_plan(pairs_df)
    assert "Exchange" not in get_physical_plan(pairs_df).split("FileScan")[0]
    assert spark.catalog.listTables("default") == tables_before


def test_label_join_shuffles_labels_instead_of_pairs(shop):
    labelled_df = with_label(
        datasets.aggregate_history_totals(shop), shop.target_lines, shop.orders
    )
    assert get_shuffle_keys(labelled_df)[:3] == [
        ["user_id"],
        ["order_id"],
        ["order_id"],
    ]


def test_skewed_user_lines_are_preaggregated_before_shuffle_by_user(
    shop, odd_dir, monkeypatch
):
    assert UserBuckets.measure(shop.orders, shop.history_lines).is_even
    monkeypatch.setattr(user_buckets, "ROWS_PER_BUCKET", 1_000)
    assert get_shuffle_keys(datasets.aggregate_history_totals(shop))[:2] == [
        ["user_id"],
        ["user_id", "product_id"],
    ]
    assert_matches_sql(datasets.final_dataset(shop), FINAL_DATASET_SQL, odd_dir)


@pytest.mark.parametrize(
    ("order_id", "is_even", "is_counted_singly"),
    [("id", True, False), ("id % 40", True, True), ("id % 2", False, True)],
)
def test_counts_per_order_only_when_order_id_ranges_are_skewed(
    spark, monkeypatch, order_id, is_even, is_counted_singly
):
    group_keys = []
    original_count = user_buckets._rows_and_largest_group

    def record_group_key(df, key):
        group_keys.append(key)
        return original_count(df, key)

    monkeypatch.setattr(user_buckets, "_rows_and_largest_group", record_group_key)
    monkeypatch.setattr(user_buckets, "ROWS_PER_BUCKET", 1_000)
    orders_df = spark.range(2_000).selectExpr("id AS order_id", "id DIV 10 AS user_id")
    lines_df = spark.range(2_000).selectExpr(f"{order_id} AS order_id")
    assert UserBuckets.measure(orders_df, lines_df) == UserBuckets(4, is_even)
    assert ("order_id" in group_keys) == is_counted_singly


@pytest.mark.parametrize("parts", [3, 11])
def test_rolled_back_lines_are_shuffled_by_order_once_and_not_sorted(shop, parts):
    totals_df = datasets.aggregate_history_totals(
        backtest.roll_back_last_order(shop, parts), UserBuckets(parts, True)
    )
    assert get_shuffle_keys(totals_df) == [
        ["user_id"],
        ["order_id"],
        ["order_id"],
        ["order_id"],
    ]
    assert "Sort" not in get_physical_plan(totals_df)
    expected_df = datasets.aggregate_history_totals(
        backtest.roll_back_last_order(shop), UserBuckets(parts, False)
    )
    assert Counter(totals_df.collect()) == Counter(expected_df.collect())


def test_bucketed_pairs_use_shuffled_hash_joins(shop):
    dataset_df = datasets.final_dataset(shop)
    flagged_df = with_target_flag(
        dataset_df, shop.target_lines, shop.orders, in_buckets=True
    )
    assert (
        re.findall(r"(\w+Join) \[user_id", get_physical_plan(flagged_df))
        == ["ShuffledHashJoin"] * 2
    )
    expected_df = with_target_flag(dataset_df, shop.target_lines, shop.orders)
    assert Counter(flagged_df.collect()) == Counter(expected_df.collect())


def test_rolled_back_target_lines_are_filtered_before_shuffle(shop):
    rolled_back_shop = backtest.roll_back_last_order(shop)
    plan_above_scan = get_physical_plan(rolled_back_shop.target_lines).split(
        "FileScan"
    )[0]
    assert "BroadcastHashJoin" in plan_above_scan.split("Exchange")[-1]
    expected_df = shop.history_lines.exceptAll(rolled_back_shop.history_lines)
    assert Counter(rolled_back_shop.target_lines.collect()) == Counter(
        expected_df.collect()
    )
