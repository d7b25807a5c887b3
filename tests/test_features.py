"""Tests for features and labels on the four-user dataset, compared with hand-computed values."""

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from cartcast.jobs import datasets
from cartcast.jobs.pair_refresh import PairFeatureTable
from cartcast.operators import cleaning
from cartcast.operators.features import build_pair_features, build_user_habit_features
from cartcast.plans import features
from cartcast.schema import ORDER_LINES_SCHEMA, ORDERS_SCHEMA, PAIR_KEYS
from cartcast.session import create_small_df
from cartcast.sources.shop import Shop
from tests.comparison import assert_rows
from tests.shops import lines

EXPECTED_USER_FEATURES = [
    (1, 4, 8.0, 1.5, 0.5, 8, 0, 1, 1),  # Ties resolve to the smaller value
    (2, 3, 15.0, 1.0, 1 / 3, 20, 5, 2, 3),
    (3, 1, None, 0.0, None, 12, 6, None, None),  # No order history
    (
        4,
        3,
        3.0,
        1 / 3,
        0.0,
        10,
        0,
        None,
        None,
    ),  # Mode is null: two empty orders vs. one order line
]


def test_user_features(spark, four_users_dir):
    assert_rows(features.user_features(spark, four_users_dir), EXPECTED_USER_FEATURES)


def test_habit_features_match_first_four_user_features(spark, four_users_dir):
    shop = Shop.in_folder(spark, four_users_dir)
    assert_rows(
        build_user_habit_features(shop.orders, shop.history_lines),
        [row[:5] for row in EXPECTED_USER_FEATURES],
    )


def test_empty_orders_are_grouped_under_null_product_id(spark, four_users_dir):
    assert_rows(
        features.product_features(spark, four_users_dir),
        [(10, 4, 0.5, 2), (11, 2, 0.0, 2), (12, 4, 0.5, 2), (None, 5, None, 4)],
    )


def test_dataset_labels_only_previously_purchased_products(spark, four_users_dir):
    dataset_df = datasets.final_dataset(Shop.in_folder(spark, four_users_dir))
    columns = ["label", "up_times_bought", "up_avg_cart_pos", "orders_since_last_buy"]
    assert_rows(
        dataset_df.select(
            *PAIR_KEYS, *columns, "up_order_rate", "product_unique_users"
        ),
        [
            (1, 10, 1, 3, 4 / 3, 1, 0.75, 2),
            (1, 11, 0, 1, 2.0, 3, 0.25, 2),
            (1, 12, 0, 2, 1.5, 1, 0.5, 2),
            (2, 10, 0, 1, 2.0, 1, 1 / 3, 2),
            (2, 12, 0, 2, 1.0, 1, 2 / 3, 2),
            (4, 11, 1, 1, 1.0, 1, 1 / 3, 2),
            *[
                (user_id, None, 0, None, None, None, None, None)
                for user_id in (1, 2, 3, 4)
            ],
        ],
    )


def test_model_input_fills_missing_favorites_with_minus_one(spark, four_users_dir):
    pairs_df = features.model_input(spark, four_users_dir).filter("user_id = 4")
    assert_rows(
        pairs_df.select("favorite_department", "favorite_aisles"), [(-1.0, -1.0)]
    )


@pytest.mark.parametrize("gap", [None, float("nan")])
def test_missing_value_in_model_input_fails_job(spark, gap):
    df = spark.range(3).withColumn(
        "rate", F.when(F.col("id") == 1, F.lit(gap)).otherwise(0.5)
    )
    with pytest.raises(SparkRuntimeException, match="null or NaN"):
        cleaning.assert_no_missing_values(df).collect()
    assert (
        cleaning.assert_no_missing_values(
            cleaning.fill_defaults(df, {"rate": 0.0})
        ).count()
        == 3
    )


def test_incremental_merge_is_idempotent_and_matches_full_rebuild(
    spark, four_users_dir, tmp_path
):
    shop = Shop.in_folder(spark, four_users_dir)
    all_orders_df = shop.orders.union(
        create_small_df(spark, [(105, 1, "prior", 5, 0, 8, 1.0)], ORDERS_SCHEMA)
    )
    new_lines_df = create_small_df(
        spark, lines(105, (13, None), (14, 0), (None, 1)), ORDER_LINES_SCHEMA
    )

    table = PairFeatureTable(spark, str(tmp_path))
    table.build(shop.orders, shop.history_lines)
    table.merge_delivery(1, shop.orders, shop.target_lines)
    table.merge_delivery(2, all_orders_df, new_lines_df)
    reopened_table = PairFeatureTable(spark, str(tmp_path))
    reopened_table.build(shop.orders, shop.history_lines)
    reopened_table.merge_delivery(1, all_orders_df, shop.target_lines)

    all_lines_df = shop.history_lines.union(shop.target_lines).union(new_lines_df)
    rebuilt_df = build_pair_features(
        all_orders_df, datasets.aggregate_product_totals(all_lines_df, all_orders_df)
    )
    assert_rows(reopened_table.read(2).drop("merge_action"), rebuilt_df.collect())
    upserted_df = reopened_table.read(2).filter("merge_action <> 'unchanged'")
    assert_rows(
        upserted_df.select(*PAIR_KEYS, "merge_action"),
        [(1, 13, "updated"), (1, 14, "inserted")],
    )
