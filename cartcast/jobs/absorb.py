"""Append streamed orders to the stored order history for the next feature build."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartcast.functions.clock import period_start
from cartcast.operators.cleaning import drop_null_keys
from cartcast.operators.events import decode_events
from cartcast.operators.history import join_lines_to_orders
from cartcast.operators.joins import join_lookup, union_all
from cartcast.operators.ranking import with_running_total
from cartcast.schema import DOUBLE, INT, ORDER_LINES_SCHEMA, ORDERS_SCHEMA, PAIR_KEYS
from cartcast.sources.scratch import materialize
from cartcast.sources.shop import Shop
from cartcast.sources.warehouse import FolderWarehouse, Warehouse
from cartcast.stores.commits import CommitLog

log = logging.getLogger(__name__)

PLANNED, APPENDED = "planned", "appended"
APPEND_KEYS = {
    "basket_orders": ["order_id"],
    "order_products_prior": ["order_id", "product_id"],
}

# Number each user's new orders in time buckets of this size to avoid skew from very active users.
NUMBERING_BUCKET_SECONDS = 60


def append_new_orders(
    messages: DataFrame, warehouse: Warehouse, journal_path: str
) -> int:
    """Append new orders and their lines, and return the number of messages that added no order.

    The two tables cannot be appended to atomically, and an order present in either one no longer
    counts as new. Rows are therefore staged in a write-ahead journal, and each run first completes
    any append left pending by the previous run.
    """
    journal = CommitLog(warehouse.spark, journal_path)
    _apply_pending_append(journal, warehouse)

    shop = Shop(warehouse.read)
    orders = materialize(
        _assign_order_numbers(_filter_new_orders(messages, shop), shop), "new-orders"
    )
    staged_tables = orders.select(*ORDERS_SCHEMA.names), _build_order_lines(
        orders, shop
    )
    with journal.commit(PLANNED) as folder:
        staging = FolderWarehouse(warehouse.spark, folder)
        staging.replace_all(dict(zip(APPEND_KEYS, staged_tables, strict=True)))
    _apply_pending_append(journal, warehouse)

    skipped_count = messages.count() - orders.count()
    log.info("Messages that added no order: %d", skipped_count)
    return skipped_count


def _apply_pending_append(journal: CommitLog, warehouse: Warehouse) -> None:
    last_commit = journal.head()
    if last_commit.tag == PLANNED:
        staging = FolderWarehouse(warehouse.spark, last_commit.folder)
        with journal.commit(APPENDED, last_commit):
            for name, keys in APPEND_KEYS.items():
                staged_rows, stored_keys = staging.read(name), warehouse.read(
                    name
                ).select(*keys)
                matched_keys = stored_keys.join(staged_rows, keys, "left_semi")
                warehouse.append(
                    name, staged_rows.join(matched_keys, keys, "left_anti")
                )
        journal.remove_own([last_commit.folder])


def _filter_new_orders(messages: DataFrame, shop: Shop) -> DataFrame:
    """Return each order's earliest message, if it has a user and a product and is not yet stored."""
    payload_columns = ["user_id", "products", "order_dow", "order_hour_of_day"]
    first_message = F.min(
        F.struct(
            F.struct("arrived_at", "message_id").alias("arrival"), *payload_columns
        )
    )
    incoming_orders = materialize(
        drop_null_keys(decode_events(messages), ["order_id"])
        .groupBy("order_id")
        .agg(first_message.alias("first"))
        .select("order_id", "first.*")
        .filter(F.isnotnull("user_id") & F.exists("products", F.isnotnull)),
        "sent-orders",
    )
    tables = shop.orders, shop.history_lines, shop.target_lines
    stored_ids = union_all(table.select("order_id") for table in tables)
    matched_ids = stored_ids.join(incoming_orders, "order_id", "left_semi").distinct()
    return materialize(
        incoming_orders.join(matched_ids, "order_id", "left_anti"), "unknown-orders"
    )


def _assign_order_numbers(new_orders: DataFrame, shop: Shop) -> DataFrame:
    time_bucket = period_start(F.col("arrival.arrived_at"), NUMBERING_BUCKET_SECONDS)
    with_increment = new_orders.withColumn("one", F.lit(1))
    ranked_orders = with_running_total(
        with_increment, "user_id", "arrival", time_bucket, "one", "place"
    )
    max_order_numbers = shop.orders.groupBy("user_id").agg(
        F.max("order_number").alias("highest")
    )
    return join_lookup(ranked_orders, max_order_numbers, ["user_id"]).withColumns(
        {
            "eval_set": F.lit("prior"),
            "order_number": (F.zeroifnull("highest") + F.col("place")).cast(INT),
            "days_since_prior_order": F.lit(None).cast(DOUBLE),
        }
    )


def _build_order_lines(orders: DataFrame, shop: Shop) -> DataFrame:
    exploded = orders.select(
        "*", F.posexplode("products").alias("position", "product_id")
    )
    lines = (
        drop_null_keys(exploded, ["product_id"])
        .groupBy("order_id", "order_number", *PAIR_KEYS)
        .agg((F.min("position") + 1).alias("add_to_cart_order"))
    )
    earlier_orders = join_lookup(
        shop.orders, orders.select("user_id").distinct(), ["user_id"], "inner"
    )
    earlier_lines = join_lines_to_orders(
        union_all([shop.history_lines, shop.target_lines]), earlier_orders
    )
    purchases = union_all(
        df.select(*PAIR_KEYS, "order_number") for df in (earlier_lines, lines)
    )
    first_purchases = purchases.groupBy(*PAIR_KEYS).agg(
        F.min("order_number").alias("first_bought")
    )
    reordered = (F.col("order_number") > F.col("first_bought")).cast(INT)
    return (
        join_lookup(lines, first_purchases, PAIR_KEYS)
        .withColumn("reordered", reordered)
        .select(*ORDER_LINES_SCHEMA.names)
    )
