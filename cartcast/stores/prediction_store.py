"""Storage for prediction lists, written by the scoring stream and read by serving."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from cartcast.functions.clock import period_start
from cartcast.operators.predictions import (
    TTL_SECONDS,
    LIST_KEY,
    to_serving_format,
    expiry_time,
    filter_latest_slot,
    merge_lists,
)
from cartcast.schema import BIGINT, DOUBLE, INT, TIMESTAMP, make_schema
from cartcast.stores.batch_tables import KeyedTable

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)

LIST_ENTRY_SCHEMA = make_schema(
    arrived_at=TIMESTAMP,
    message_id=BIGINT,
    basket_position=INT,
    product_id=BIGINT,
    reorder_probability=DOUBLE,
)
STORED_LIST_SCHEMA = make_schema(
    user_id=BIGINT, written_at=TIMESTAMP, entries=ArrayType(LIST_ENTRY_SCHEMA)
)


class PredictionStore(KeyedTable):
    """Stores each user's latest list or, with ``keep_replaced``, every list until it is purged.

    Replaced lists are only needed for point-in-time queries. Open a store with the same setting
    it was written with.
    """

    def __init__(self, spark: SparkSession, path: str, keep_replaced: bool = False):
        keys, merge_fn = (
            (LIST_KEY, merge_lists)
            if keep_replaced
            else (["user_id"], _merge_latest_lists)
        )
        super().__init__(spark, path, STORED_LIST_SCHEMA, keys, merge_fn)
        self.keep_replaced = keep_replaced

    def lists(self) -> DataFrame:
        """Return all stored lists, even expired ones, with ``expires_at`` and ``predictions``."""
        return to_serving_format(self.read())

    def last_write(self) -> datetime:
        """Return the latest ``written_at``, or the Unix epoch if the store is empty."""
        (micros,) = self.read().agg(F.unix_micros(F.max("written_at"))).first()
        return EPOCH + timedelta(microseconds=micros or 0)

    def purge(self, as_of: datetime) -> None:
        """Keep only each user's latest list, and only if it expires after ``as_of``.

        Superseded folders are deleted if this instance wrote them. Those from earlier runs stay
        on disk but are no longer read; see ``superseded_folders``. If a batch is written
        concurrently, one of the two writes fails and no list is lost.
        """
        is_live = expiry_time(F.col("written_at")) > F.lit(as_of)
        self.rewrite(lambda df: filter_latest_slot(df.filter(is_live)))
        self._log.remove_own(self.superseded_folders())


def _merge_latest_lists(parts: DataFrame) -> DataFrame:
    return merge_lists(filter_latest_slot(parts))


class LiveIntervalStore:
    """Tracks the intervals in which each user had a live list, even after the lists are purged.

    A list can't expire between two writes in the same clock hour, so it is enough to store the
    first and last write per user and hour, regardless of the order in which they are read.
    """

    def __init__(self, spark: SparkSession, path: str):
        schema = make_schema(
            user_id=BIGINT, hour=TIMESTAMP, first=TIMESTAMP, last=TIMESTAMP
        )
        self._table = KeyedTable(
            spark, path, schema, ["user_id", "hour"], _aggregate_hourly_bounds
        )

    def add(self, batch_id: int, writes_df: DataFrame) -> None:
        """Record the ``user_id`` and ``written_at`` of a batch's rows."""
        written_at = F.col("written_at")
        span_columns = {
            "hour": period_start(written_at, TTL_SECONDS),
            "first": written_at,
            "last": written_at,
        }
        self._table.add(
            batch_id, _aggregate_hourly_bounds(writes_df.withColumns(span_columns))
        )

    def report(self, store: PredictionStore) -> DataFrame:
        """Return one row per continuous live interval, with its last list unless ``removed``."""
        user_window = Window.partitionBy("user_id").orderBy("hour")
        is_new_interval = F.col("first") >= expiry_time(F.lag("last").over(user_window))
        intervals_df = (
            self._table.read()
            .withColumn("after_lapse", is_new_interval)
            .withColumn("stay", F.count_if("after_lapse").over(user_window))
            .groupBy("user_id", "stay")
            .agg(
                F.min("first").alias("stored_at"),
                expiry_time(F.max("last")).alias("expires_at"),
            )
        )
        is_removed = F.isnull("predictions").alias("removed")
        return intervals_df.join(
            store.lists(), ["user_id", "expires_at"], "left"
        ).select("user_id", "stored_at", "expires_at", is_removed, "predictions")


def _aggregate_hourly_bounds(spans: DataFrame) -> DataFrame:
    bounds = F.min("first").alias("first"), F.max("last").alias("last")
    return spans.groupBy("user_id", "hour").agg(*bounds)
