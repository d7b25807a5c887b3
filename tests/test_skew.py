"""Tests that AQE splits skewed joins when one key has a third of the rows and auto-broadcast is off."""

import pytest
from pyspark.sql import functions as F

from cartcast.operators.events import with_event_clock
from cartcast.operators.features import count_orders_per_user
from cartcast.operators.history import build_order_history
from cartcast.operators.joins import join_lookup
from cartcast.operators.predictions import answer_requests, filter_latest_slot
from cartcast.stores import feature_store
from tests.comparison import get_physical_plan

ROW_COUNT = 60_000


@pytest.fixture(autouse=True)
def as_if_tables_were_huge(configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        }
    )


def make_skewed_key():
    return F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id"))


def count_skew_joins(df, expected_rows):
    assert len(df.collect()) == expected_rows
    return get_physical_plan(df).count("skew=true")


def test_aggregated_lookup_uses_skew_join_for_hot_user(spark):
    orders_df = (
        spark.range(ROW_COUNT)
        .select(F.xxhash64("id"), make_skewed_key())
        .toDF("order_id", "user_id")
    )
    assert (
        count_skew_joins(
            join_lookup(orders_df, count_orders_per_user(orders_df), ["user_id"]),
            ROW_COUNT,
        )
        == 1
    )


def test_large_batch_feature_lookup_uses_skew_join_for_hot_user(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(feature_store, "MAX_KEYS_TO_BROADCAST", 1_000)
    monkeypatch.setattr(feature_store, "READ_WHOLE_BELOW_BYTES", 0)
    users_df = spark.range(ROW_COUNT).select("id", "id").toDF("user_id", "total_orders")
    collection = feature_store.Collection.write(
        users_df, str(tmp_path / "users"), ["user_id"], buckets=4
    )
    items_df = (
        spark.range(ROW_COUNT)
        .select(F.xxhash64("id"), make_skewed_key())
        .toDF("message_id", "user_id")
    )
    enriched_df = join_lookup(items_df, collection.covering(items_df), collection.keys)

    assert count_skew_joins(enriched_df, ROW_COUNT) == 1
    assert "LeftSemi" not in get_physical_plan(enriched_df)


def test_order_history_uses_skew_join_for_large_order(spark):
    orders_df = spark.range(ROW_COUNT).toDF("order_id")
    lines_df = spark.range(ROW_COUNT).select(
        make_skewed_key().alias("order_id"), F.xxhash64("id").alias("item")
    )
    empty_order_count = ROW_COUNT // 3 - 1
    assert (
        count_skew_joins(
            build_order_history(orders_df, lines_df), ROW_COUNT + empty_order_count
        )
        == 1
    )


def test_event_clock_uses_skew_join_for_hot_order_number(spark):
    orders_df = spark.range(ROW_COUNT).select(
        F.xxhash64("id").alias("order_id"),
        make_skewed_key().alias("user_id"),
        (F.col("id") % 3).cast("int").alias("order_number"),
        F.lit(9).alias("order_hour_of_day"),
        F.lit(1.0).alias("days_since_prior_order"),
    )
    assert count_skew_joins(with_event_clock(orders_df, orders_df), ROW_COUNT) == 1


def test_answer_requests_uses_two_skew_joins_for_hot_user(spark):
    timestamp = F.timestamp_seconds(F.col("id") % 3)
    requests_df = spark.range(ROW_COUNT).select(
        F.xxhash64("id").alias("request_id"),
        make_skewed_key().alias("user_id"),
        timestamp.alias("requested_at"),
    )
    predictions_df = spark.range(ROW_COUNT).select(
        F.col("id").alias("user_id"),
        timestamp.alias("written_at"),
        F.array("id").alias("predictions"),
    )
    assert (
        count_skew_joins(answer_requests(requests_df, predictions_df), ROW_COUNT) == 2
    )


def test_older_slots_are_filtered_before_shuffle(spark):
    items_df = spark.range(ROW_COUNT).select(
        make_skewed_key().alias("user_id"), F.col("id").alias("written_at")
    )
    pre_shuffle_plan = get_physical_plan(filter_latest_slot(items_df)).split(
        "Exchange"
    )[-1]
    assert "WindowGroupLimit" in pre_shuffle_plan


def test_large_batch_prefilter_keeps_all_matches_with_few_false_positives(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(feature_store, "MAX_KEYS_TO_BROADCAST", 1_000)
    monkeypatch.setattr(feature_store, "READ_WHOLE_BELOW_BYTES", 0)
    keys = ["user_id", "product_id"]
    pairs_df = spark.range(ROW_COUNT).selectExpr("id DIV 30", "id % 30").toDF(*keys)
    collection = feature_store.Collection.write(
        pairs_df, str(tmp_path / "pairs"), keys, buckets=4
    )
    items_df = spark.range(ROW_COUNT // 30).selectExpr("int(id)", "7").toDF(*keys)
    prefiltered_rows = collection.covering(items_df).collect()

    assert set(items_df.collect()) <= set(prefiltered_rows)
    assert len(set(prefiltered_rows)) == len(prefiltered_rows) < ROW_COUNT // 20
