"""Running metrics over the order stream.

Messages can arrive arbitrarily late and must still be counted, so no query here uses a watermark.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cartcast.functions.clock import period_start
from cartcast.operators.cleaning import drop_null_keys
from cartcast.operators.events import explode_basket_items, decode_events
from cartcast.operators.history import join_lines_to_orders
from cartcast.operators.joins import join_lookup
from cartcast.operators.statistics import value_counts
from cartcast.schema import BIGINT, TIMESTAMP, make_schema
from cartcast.stores.batch_tables import KeyedTable, merge_by_sum, merge_by_max_version
from cartcast.stores.feature_store import FeatureVersion
from cartcast.streaming.runner import TRIGGER_SECONDS, cached, start_stream

HOUR_SECONDS = 3_600
COLD_START_WINDOW_SECONDS = 600
USER_SKETCH_BITS = 14

# Maps each feature collection to the column that counts the items with no match in it.
UNKNOWN_COUNT_COLUMNS = {
    "user_features": "unknown_user_items",
    "product_features": "unknown_product_items",
    "up_features": "unknown_pair_items",
}


class ProductTotalsMonitor:
    """Tracks historical and streamed purchase counts per product."""

    def __init__(self, spark: SparkSession, path: str):
        schema = make_schema(
            product_id=BIGINT, history_purchases=BIGINT, streamed_purchases=BIGINT
        )
        self._table = KeyedTable(
            spark, path, schema, ["product_id"], merge_by_sum(["product_id"])
        )

    def start_from(self, orders: DataFrame, history_lines: DataFrame) -> None:
        """Seed a new table with the historical totals; an existing table is left unchanged."""
        purchases = join_lines_to_orders(
            drop_null_keys(history_lines, ["product_id"]), orders
        )
        totals = value_counts(purchases, "product_id", "history_purchases")
        self._table.start_from(
            totals.withColumn("streamed_purchases", F.lit(0).cast(BIGINT))
        )

    def follow(
        self, messages: DataFrame, every: int | None = TRIGGER_SECONDS
    ) -> StreamingQuery:
        """Add streamed items to the totals, applying each batch exactly once."""

        def upsert_batch(items: DataFrame, batch_id: int) -> None:
            counts = value_counts(items, "product_id", "streamed_purchases")
            self._table.add(
                batch_id, counts.withColumn("history_purchases", F.lit(0).cast(BIGINT))
            )

        products = explode_basket_items(decode_events(messages)).select("product_id")
        return start_stream(products, upsert_batch, self._table.checkpoint, every)

    def read(self) -> DataFrame:
        """Return the historical, streamed and total purchase counts per product."""
        total = F.col("history_purchases") + F.col("streamed_purchases")
        return self._table.read().withColumn("total_purchases", total)


class ActiveUsersMonitor:
    """Tracks message counts and approximate distinct users per hour of ``sent_at``."""

    def __init__(self, spark: SparkSession, path: str):
        schema = make_schema(
            hour_start=TIMESTAMP, message_count=BIGINT, approx_users=BIGINT
        )
        merge_fn = merge_by_max_version(["hour_start"], "message_count")
        self._table = KeyedTable(spark, path, schema, ["hour_start"], merge_fn)

    def follow(
        self, messages: DataFrame, every: int | None = TRIGGER_SECONDS
    ) -> StreamingQuery:
        """Aggregate the stream. State is one fixed-size HLL sketch per hour at any volume."""
        approx_users = F.hll_sketch_estimate(
            F.hll_sketch_agg("user_id", USER_SKETCH_BITS)
        )
        hourly_df = (
            drop_null_keys(decode_events(messages), ["user_id"])
            .groupBy(period_start(F.col("sent_at"), HOUR_SECONDS).alias("hour_start"))
            .agg(
                F.count("*").alias("message_count"), approx_users.alias("approx_users")
            )
        )

        def upsert_batch(updates_df: DataFrame, batch_id: int) -> None:
            if self._table.has(batch_id):
                updates_df.count()  # A replayed batch must still update the streaming state
            self._table.add(batch_id, updates_df)

        return start_stream(
            hourly_df, upsert_batch, self._table.checkpoint, every, output_mode="update"
        )

    def read(self) -> DataFrame:
        """Return the metrics for every hour seen so far."""
        return self._table.read()


class ColdStartMonitor:
    """Counts items per window that get default features; a rising share means stale features."""

    def __init__(self, spark: SparkSession, path: str):
        count_fields = dict.fromkeys(
            ["item_count", *UNKNOWN_COUNT_COLUMNS.values()], BIGINT
        )
        schema = make_schema(window_start=TIMESTAMP, **count_fields)
        self._table = KeyedTable(
            spark, path, schema, ["window_start"], merge_by_sum(["window_start"])
        )

    def follow(
        self,
        messages: DataFrame,
        features: FeatureVersion,
        every: int | None = TRIGGER_SECONDS,
    ) -> StreamingQuery:
        """Count the streamed items that are missing from the given feature version."""

        def upsert_batch(items: DataFrame, batch_id: int) -> None:
            with cached(items):
                self._table.add(batch_id, _count_cold_start_items(items, features))

        items = explode_basket_items(decode_events(messages)).select(
            "sent_at", "user_id", "product_id"
        )
        return start_stream(items, upsert_batch, self._table.checkpoint, every)

    def read(self) -> DataFrame:
        """Return the counts and the share of unknown pairs for every window seen so far."""
        cold_share = F.col("unknown_pair_items") / F.col("item_count")
        return self._table.read().withColumn("cold_share", cold_share)


def _count_cold_start_items(items: DataFrame, features: FeatureVersion) -> DataFrame:
    flagged_df = items
    for name, collection in features.collections.items():
        known_keys_df = collection.covering(items).select(
            *collection.keys, F.lit(True).alias(name)
        )
        flagged_df = join_lookup(flagged_df, known_keys_df, collection.keys)
    window_start = period_start(F.col("sent_at"), COLD_START_WINDOW_SECONDS)
    return flagged_df.groupBy(window_start.alias("window_start")).agg(
        F.count("*").alias("item_count"),
        *(
            F.count_if(F.isnull(name)).alias(count_col)
            for name, count_col in UNKNOWN_COUNT_COLUMNS.items()
        ),
    )
