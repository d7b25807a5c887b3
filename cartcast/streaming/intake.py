"""Order stream ingestion: log items, quarantine rejected messages and deduplicate orders."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import ArrayType

from cartcast.operators.cleaning import drop_null_keys
from cartcast.operators.events import (
    explode_basket_items,
    decode_events,
    find_rejected_messages,
)
from cartcast.schema import BIGINT, BOOLEAN, INT, STRING, TIMESTAMP, make_schema
from cartcast.sources.topics import FolderTopic, Topic
from cartcast.stores.batch_tables import BatchTable, KeyedTable
from cartcast.streaming.runner import (
    TRIGGER_SECONDS,
    cached,
    skip_backlog,
    start_stream,
)

ITEM_SCHEMA = make_schema(
    message_id=BIGINT,
    basket_position=INT,
    order_id=BIGINT,
    user_id=BIGINT,
    product_id=BIGINT,
    arrived_at=TIMESTAMP,
)
REJECTED_MESSAGE_SCHEMA = make_schema(
    message_id=BIGINT, reason=STRING, lost_items=INT, payload=STRING
)
TAILED_EVENT_SCHEMA = make_schema(
    batch_id=BIGINT,
    message_id=BIGINT,
    arrived_at=TIMESTAMP,
    well_formed=BOOLEAN,
    order_id=BIGINT,
    user_id=BIGINT,
    products=ArrayType(BIGINT),
)
DISTINCT_ORDER_SCHEMA = make_schema(
    order_id=BIGINT,
    message_id=BIGINT,
    arrived_at=TIMESTAMP,
    user_id=BIGINT,
    products=ArrayType(BIGINT),
    message_count=BIGINT,
)


def start_item_log(
    messages: DataFrame,
    table: BatchTable,
    extend: Callable[[DataFrame], DataFrame] | None = None,
    every: int | None = TRIGGER_SECONDS,
) -> StreamingQuery:
    """Append every ordered product to a table exactly once.

    ``extend`` may add columns to each batch of items, such as features or scores.
    """

    def append_batch(items: DataFrame, batch_id: int) -> None:
        if extend is None:
            table.add(batch_id, items)
        else:
            with cached(items):
                table.add(batch_id, extend(items))

    return start_stream(
        explode_basket_items(decode_events(messages)),
        append_batch,
        table.checkpoint,
        every,
    )


def start_tail(
    messages: DataFrame, table: BatchTable, every: int | None = TRIGGER_SECONDS
) -> StreamingQuery:
    """Append each decoded message to a table with its batch id, to monitor a live topic."""

    def append_batch(events: DataFrame, batch_id: int) -> None:
        table.add(batch_id, events.withColumn("batch_id", F.lit(batch_id).cast(BIGINT)))

    return start_stream(decode_events(messages), append_batch, table.checkpoint, every)


def tail_live_topic(
    topic: Topic, table: BatchTable, every: int | None = TRIGGER_SECONDS
) -> StreamingQuery:
    """Tail a live topic from its latest offset, without failing on data loss.

    Each batch reads 200 messages from a broker, or the oldest unprocessed file from a folder. In
    the latter case the producer must also write at the live rate.
    """
    if isinstance(topic, FolderTopic):
        topic = topic.at_live_rate()
        skip_backlog(topic, table.checkpoint)
    return start_tail(topic.stream(), table, every)


def open_quarantine(spark: SparkSession, path: str) -> BatchTable:
    """Open the dead-letter table of messages that could not be fully scored."""
    return BatchTable(spark, path, REJECTED_MESSAGE_SCHEMA)


def start_quarantine(
    messages: DataFrame, quarantine: BatchTable, every: int | None = TRIGGER_SECONDS
) -> StreamingQuery:
    """Quarantine every message that can't be fully scored, with its reason and payload."""
    return start_stream(
        find_rejected_messages(decode_events(messages)),
        lambda rejected_df, batch_id: quarantine.add(batch_id, rejected_df),
        quarantine.checkpoint,
        every,
    )


def open_distinct_orders(spark: SparkSession, path: str) -> KeyedTable:
    """Open the table that holds each order's first message and message count."""
    return KeyedTable(
        spark, path, DISTINCT_ORDER_SCHEMA, ["order_id"], _deduplicate_orders
    )


def start_distinct_orders(
    messages: DataFrame, orders: KeyedTable, every: int | None = TRIGGER_SECONDS
) -> StreamingQuery:
    """Deduplicate the stream to one event per order.

    Duplicates can arrive arbitrarily late, so no watermark could safely evict an order from
    streaming state. The table on shared storage holds the state instead; the stream is stateless.
    """

    def upsert_batch(events: DataFrame, batch_id: int) -> None:
        orders.add(
            batch_id, _deduplicate_orders(events.withColumn("message_count", F.lit(1)))
        )

    keyed_events = drop_null_keys(decode_events(messages), ["order_id"])
    events = keyed_events.select(
        "order_id", "message_id", "arrived_at", "user_id", "products"
    )
    return start_stream(events, upsert_batch, orders.checkpoint, every)


def _deduplicate_orders(events: DataFrame) -> DataFrame:
    first_message = F.min(F.struct("arrived_at", "message_id", "user_id", "products"))
    return (
        events.groupBy("order_id")
        .agg(
            first_message.alias("first"), F.sum("message_count").alias("message_count")
        )
        .select("order_id", "first.*", "message_count")
    )
