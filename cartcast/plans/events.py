"""Queries that build, publish, decode and ingest order events."""

from pyspark.sql import DataFrame, SparkSession

from cartcast.jobs import order_events
from cartcast.jobs.absorb import append_new_orders
from cartcast.operators.events import (
    decode_events,
    count_late_messages,
    with_event_clock,
)
from cartcast.operators.ranking import top_n_rows
from cartcast.operators.topic_health import compute_consumer_backlog, find_offset_gaps
from cartcast.schema import ORDER_EVENT_SCHEMA
from cartcast.sources.scratch import new_scratch_path
from cartcast.sources.shop import Shop, read_input
from cartcast.sources.topics import MESSAGES_PER_BATCH, JsonLinesFolder
from cartcast.sources.warehouse import FolderWarehouse
from cartcast.streaming.runner import TRIGGER_SECONDS


def order_event_clock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each order's relative event time from the user's cumulative days between orders."""
    orders = Shop.in_folder(spark, data_dir).orders
    return with_event_clock(orders, orders).select(
        "order_id", "user_id", "order_number", "cumulative_days", "timestamp_hour"
    )


def publish_order_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each user's last order as a JSON event and read the messages back."""
    shop = Shop.in_folder(spark, data_dir)
    topic = JsonLinesFolder(spark, new_scratch_path(spark, "topic"))
    order_events.publish_orders(shop.orders, shop.target_lines, topic)
    return decode_events(topic.read()).select(*ORDER_EVENT_SCHEMA.names, "payload")


def replay_order_events(
    spark: SparkSession, data_dir: str, count: int = order_events.REPLAY_EVENT_COUNT
) -> DataFrame:
    """Replay the earliest ``count`` order events and read them back with their replay position."""
    shop = Shop.in_folder(spark, data_dir)
    topic = JsonLinesFolder(spark, new_scratch_path(spark, "topic"))
    order_events.replay_earliest_orders(shop.orders, shop.target_lines, topic, count)
    replayed_events = decode_events(topic.read()).select(*ORDER_EVENT_SCHEMA.names)
    return top_n_rows(
        replayed_events, count, "replay_position", *order_events.REPLAY_SORT_COLUMNS
    )


def decode_order_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode raw messages into typed events, tolerating incomplete, mistyped or malformed JSON."""
    events = decode_events(read_input(spark, data_dir, "order_messages"))
    return events.select("message_id", "well_formed", *ORDER_EVENT_SCHEMA.names)


def message_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the late messages a consumer would drop at each allowed-lateness threshold."""
    return count_late_messages(read_input(spark, data_dir, "order_messages"))


def topic_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the offset ranges dropped by the broker, which a live consumer silently skips."""
    return find_offset_gaps(read_input(spark, data_dir, "topic_log"))


def topic_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute consumer lag at 200 messages every 7 seconds, to help tune the batch limit."""
    records = read_input(spark, data_dir, "topic_log")
    return compute_consumer_backlog(records, MESSAGES_PER_BATCH, TRIGGER_SECONDS)


def absorb_streamed_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append streamed orders to a copy of the order history and return the new order lines."""
    shop = Shop.in_folder(spark, data_dir)
    warehouse = FolderWarehouse.scratch(spark)
    table_names = "basket_orders", "order_products_prior", "order_products_train"
    warehouse.replace_all({name: shop.read(name) for name in table_names})
    messages = read_input(spark, data_dir, "order_messages")
    append_new_orders(messages, warehouse, new_scratch_path(spark, "journal"))

    updated_shop = Shop(warehouse.read)
    new_orders = updated_shop.orders.join(shop.orders, "order_id", "left_anti")
    order_columns = (
        "user_id",
        "eval_set",
        "order_number",
        "order_dow",
        "order_hour_of_day",
    )
    return new_orders.join(updated_shop.history_lines, "order_id").select(
        "order_id", "product_id", *order_columns, "add_to_cart_order", "reordered"
    )
