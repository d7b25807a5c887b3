"""Build order events from the order tables, encode them as JSON and decode raw messages."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartcast.functions.arithmetic import sum_or_zero
from cartcast.functions.clock import MICROS_PER_SECOND
from cartcast.functions.json_text import (
    is_well_formed,
    parse_typed_field,
    parse_raw_fields,
)
from cartcast.operators.cleaning import drop_null_keys, with_column_no_pushdown
from cartcast.operators.history import join_lines_to_orders
from cartcast.operators.joins import join_lookup
from cartcast.operators.ranking import with_running_total
from cartcast.schema import ORDER_EVENT_SCHEMA

# Splits the 32-bit order numbers into at most 65,536 blocks of at most 65,536 numbers.
ORDER_NUMBER_BLOCK_BITS = 16

# Arrival delay thresholds compared in the lateness report.
LATENESS_THRESHOLDS_SECONDS = [1, 7, 60, 600, 3_600, 14_400]


def with_event_clock(df: DataFrame, orders: DataFrame) -> DataFrame:
    """Add per-user relative time columns to ``df``, a subset of ``orders``.

    ``cumulative_days`` is the running total of days between the user's orders up to the row's
    order number, and ``timestamp_hour`` is that total in hours plus the hour of day. Both are
    relative to the user's first order, so they are not event time and must not drive a watermark.
    """
    order_keys = ["user_id", "order_number"]
    order_gaps = orders.groupBy(*order_keys).agg(
        sum_or_zero("days_since_prior_order").alias("days")
    )
    block_id = F.shiftright("order_number", ORDER_NUMBER_BLOCK_BITS)
    running_totals = with_running_total(
        order_gaps, "user_id", "order_number", block_id, "days", "cumulative_days"
    )
    timestamp_hour = F.col("cumulative_days") * 24 + F.col("order_hour_of_day")
    return join_lookup(df, running_totals.drop("days"), order_keys).withColumn(
        "timestamp_hour", timestamp_hour
    )


def select_event_orders(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Select orders with a weekday, an hour and at least one product, adding ``timestamp_hour``."""
    orders_with_time = drop_null_keys(orders, ["order_dow", "order_hour_of_day"])
    non_empty_order_ids = (
        drop_null_keys(lines, ["product_id"]).select("order_id").distinct()
    )
    return with_event_clock(
        orders_with_time.join(non_empty_order_ids, "order_id", "left_semi"), orders
    )


def build_events(event_orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Build one event per order from ``select_event_orders``, with its products in cart order."""
    cart_sort_key = F.struct(
        F.isnull("add_to_cart_order"), "add_to_cart_order", "product_id"
    )
    return (
        join_lines_to_orders(drop_null_keys(lines, ["product_id"]), event_orders)
        .groupBy(
            "order_id", "user_id", "order_dow", "order_hour_of_day", "timestamp_hour"
        )
        .agg(
            F.sort_array(F.collect_list(cart_sort_key))["product_id"].alias("products")
        )
        .select(*ORDER_EVENT_SCHEMA.names)
    )


def encode_events(events: DataFrame) -> DataFrame:
    """Serialize each event's six fields as a JSON object in a ``payload`` column."""
    return events.select(
        F.to_json(F.struct(*ORDER_EVENT_SCHEMA.names)).alias("payload")
    )


def decode_events(messages: DataFrame) -> DataFrame:
    """Parse batch or streaming messages, adding ``well_formed`` and the six event fields.

    A field is null if it is missing or has the wrong type. All fields are null unless the payload
    is a single complete JSON object.
    """
    parsed_df = with_column_no_pushdown(
        messages, "fields", parse_raw_fields(F.col("payload"), ORDER_EVENT_SCHEMA)
    )
    raw_fields = F.col("fields")
    return parsed_df.select(
        *messages.columns,
        is_well_formed(raw_fields).alias("well_formed"),
        *(
            parse_typed_field(raw_fields, field.name, field.dataType).alias(field.name)
            for field in ORDER_EVENT_SCHEMA
        ),
    )


def explode_basket_items(events: DataFrame) -> DataFrame:
    """Explode decoded messages into one row per item to score, dropping null users and products."""
    items = events.select(
        "message_id",
        "sent_at",
        "arrived_at",
        "order_id",
        "user_id",
        F.posexplode_outer("products").alias("basket_position", "product_id"),
    )
    return drop_null_keys(items, ["user_id", "product_id"])


def find_rejected_messages(events: DataFrame) -> DataFrame:
    """Return decoded messages that can't be fully scored, with the reason and lost item count."""
    item_count = F.zeroifnull(F.array_size("products"))
    null_item_count = item_count - F.zeroifnull(
        F.array_size(F.array_compact("products"))
    )
    reason = (
        F.when(~F.col("well_formed"), "malformed")
        .when(F.isnull("user_id"), "no_user")
        .when(item_count == 0, "no_products")
        .when(null_item_count > 0, "null_product")
    )
    lost_item_count = F.when(F.isnull("user_id"), item_count).otherwise(null_item_count)
    return events.select(
        "message_id",
        reason.alias("reason"),
        lost_item_count.alias("lost_items"),
        "payload",
    ).filter(F.isnotnull("reason"))


def count_late_messages(messages: DataFrame) -> DataFrame:
    """Count the messages whose send-to-arrival delay exceeds each lateness threshold."""
    delay_micros = F.unix_micros("arrived_at") - F.unix_micros("sent_at")
    late_counts = (
        F.struct(
            F.lit(seconds).alias("wait_seconds"),
            F.count_if(delay_micros > seconds * MICROS_PER_SECOND).alias(
                "later_messages"
            ),
        )
        for seconds in LATENESS_THRESHOLDS_SECONDS
    )
    summary_df = messages.agg(
        F.array(*late_counts).alias("waits"), F.count("*").alias("message_count")
    )
    return summary_df.select(F.inline("waits"), "message_count").withColumn(
        "later_share", F.try_divide("later_messages", "message_count")
    )
