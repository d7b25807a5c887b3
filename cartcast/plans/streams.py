"""Streaming jobs that replay the archived ``order_messages`` until all messages are processed."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from cartcast.jobs import datasets
from cartcast.operators import features
from cartcast.operators.statistics import count_table_rows
from cartcast.schema import PAIR_KEYS
from cartcast.sources.scratch import materialize, new_scratch_path
from cartcast.sources.shop import Shop, get_input_path
from cartcast.sources.topics import MessageLog
from cartcast.stores.batch_tables import BatchTable
from cartcast.stores.feature_store import (
    Collection,
    FeatureStore,
    FeatureVersion,
    compute_bucket_count,
)
from cartcast.streaming import intake, monitors, scoring
from cartcast.streaming.replay import replay_with_restart
from cartcast.streaming.runner import AVAILABLE_NOW


def open_message_archive(
    spark: SparkSession, data_dir: str, **limits: int
) -> MessageLog:
    """Open ``order_messages`` as a topic; ``limits`` override its default rate limits."""
    return MessageLog(spark, get_input_path(data_dir, "order_messages"), **limits)


def read_message_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``order_messages`` as a stream of size-limited micro-batches."""
    return open_message_archive(spark, data_dir).in_bounded_files().stream()


def build_rule_scorer(spark: SparkSession, data_dir: str) -> scoring.Scorer:
    """Build the rule-based baseline scorer from the purchase history in ``data_dir``."""
    shop = Shop.in_folder(spark, data_dir)
    totals = datasets.aggregate_product_totals(shop.history_lines, shop.orders)
    pairs = features.build_pair_features(shop.orders, totals)
    rule_features = pairs.select(*PAIR_KEYS, "up_times_bought", "orders_since_last_buy")
    path = new_scratch_path(spark, "pairs")
    num_buckets = compute_bucket_count(shop.history_lines.count())
    return scoring.make_baseline_scorer(
        Collection.write(rule_features, path, PAIR_KEYS, num_buckets)
    )


def stream_basket_items(spark: SparkSession, data_dir: str, **limits: int) -> DataFrame:
    """Explode the stream of order messages into one row per ordered product."""
    items = BatchTable(spark, new_scratch_path(spark, "items"), intake.ITEM_SCHEMA)
    job = partial(intake.start_item_log, table=items)
    replay_with_restart(open_message_archive(spark, data_dir, **limits), job)
    return items.read()


def stream_rejected_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine messages that cannot be fully scored, instead of dropping their whole batch."""
    quarantine = intake.open_quarantine(spark, new_scratch_path(spark, "quarantine"))
    messages = read_message_stream(spark, data_dir)
    intake.start_quarantine(messages, quarantine, AVAILABLE_NOW).awaitTermination()
    return quarantine.read()


def stream_distinct_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the stream to one event per order, since producers may resend messages."""
    orders = intake.open_distinct_orders(spark, new_scratch_path(spark, "orders"))
    job = partial(intake.start_distinct_orders, orders=orders)
    replay_with_restart(open_message_archive(spark, data_dir), job)
    return orders.read()


def stream_product_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute running purchase totals per product from the order history and the stream."""
    shop = Shop.in_folder(spark, data_dir)
    monitor = monitors.ProductTotalsMonitor(spark, new_scratch_path(spark, "totals"))
    monitor.start_from(shop.orders, shop.history_lines)
    replay_with_restart(open_message_archive(spark, data_dir), monitor.follow)
    return monitor.read()


def stream_approx_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the approximate distinct count of ordering users per hour."""
    monitor = monitors.ActiveUsersMonitor(
        spark, new_scratch_path(spark, "active-users")
    )
    monitor.follow(
        read_message_stream(spark, data_dir), AVAILABLE_NOW
    ).awaitTermination()
    return monitor.read()


def stream_cold_start_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitor how many streamed items would fall back to default feature values."""
    shop = Shop.in_folder(spark, data_dir)
    totals = datasets.aggregate_product_totals(shop.history_lines, shop.orders)
    pairs = materialize(totals.select(*PAIR_KEYS), "pairs")
    known_keys = {
        "user_features": shop.orders.select("user_id").distinct(),
        "product_features": pairs.select("product_id").distinct(),
        "up_features": pairs,
    }
    bucket_counts = {
        name: compute_bucket_count(row_count)
        for name, row_count in count_table_rows(known_keys).items()
    }
    key_lookup = FeatureVersion.write(
        known_keys, new_scratch_path(spark, "keys"), bucket_counts
    )

    monitor = monitors.ColdStartMonitor(spark, new_scratch_path(spark, "cold-starts"))
    messages = read_message_stream(spark, data_dir)
    monitor.follow(messages, key_lookup, AVAILABLE_NOW).awaitTermination()
    return monitor.read()


def stream_enrich_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each streamed item with the 17 model features, using defaults for missing values."""
    shop = Shop.in_folder(spark, data_dir)
    store = FeatureStore(spark, new_scratch_path(spark, "features"))
    store.publish(datasets.build_feature_tables(shop))

    enriched = BatchTable(
        spark, new_scratch_path(spark, "items"), scoring.ENRICHED_ITEM_SCHEMA
    )
    messages = read_message_stream(spark, data_dir)
    intake.start_item_log(
        messages, enriched, store.current().enrich, AVAILABLE_NOW
    ).awaitTermination()
    return enriched.read()


def stream_scores_with_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every streamed item exactly once across a job restart."""
    scores = BatchTable(
        spark, new_scratch_path(spark, "scores"), scoring.SCORED_ITEM_SCHEMA
    )
    scorer = build_rule_scorer(spark, data_dir)
    job = partial(intake.start_item_log, table=scores, extend=scorer)
    replay_with_restart(open_message_archive(spark, data_dir), job)
    return scores.read()
