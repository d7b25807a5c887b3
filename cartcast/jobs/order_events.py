"""Jobs that publish existing orders to the order topic as events."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartcast.operators.events import build_events, encode_events, select_event_orders
from cartcast.sources.scratch import materialize
from cartcast.sources.topics import Topic

log = logging.getLogger(__name__)

REPLAY_EVENT_COUNT = 1_000
REPLAY_SORT_COLUMNS = ["timestamp_hour", "order_id"]


def publish_orders(orders: DataFrame, order_lines: DataFrame, topic: Topic) -> None:
    """Publish one JSON message for each order that has order lines."""
    topic.send(
        encode_events(
            build_events(select_event_orders(orders, order_lines), order_lines)
        )
    )


def replay_earliest_orders(
    orders: DataFrame,
    order_lines: DataFrame,
    topic: Topic,
    max_events: int = REPLAY_EVENT_COUNT,
) -> int:
    """Replay the earliest events in order to test the stream; return their distinct user count."""
    sorted_df = select_event_orders(orders, order_lines).orderBy(*REPLAY_SORT_COLUMNS)
    earliest_df = materialize(sorted_df.limit(max_events), "earliest-orders")
    topic.send(
        encode_events(
            build_events(earliest_df, order_lines).orderBy(*REPLAY_SORT_COLUMNS)
        )
    )
    event_count, user_count = earliest_df.agg(
        F.count("*"), F.count_distinct("user_id")
    ).first()
    log.info("Replayed %d orders of %d users", event_count, user_count)
    return user_count
