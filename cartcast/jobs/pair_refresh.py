"""Incremental refresh of the user-product pair features without rescanning the order history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartcast.jobs.datasets import aggregate_product_totals
from cartcast.operators.features import (
    count_orders_per_user,
    with_pair_stats,
    with_recency,
)
from cartcast.operators.joins import union_all
from cartcast.operators.key_filter import KeyBloomFilter
from cartcast.operators.user_buckets import choose_bucket_count
from cartcast.schema import BIGINT, DOUBLE, INT, PAIR_KEYS, PAIR_FEATURES, make_schema
from cartcast.sources.scratch import materialize
from cartcast.stores.batch_tables import KeyedTable, merge_by_max_version

HISTORY_DELIVERY_ID = 0
ADDITIVE_COLUMNS = [
    "line_count",
    "reordered_sum",
    "reordered_count",
    "cart_position_sum",
    "cart_position_count",
]
STORED_PAIR_SCHEMA = make_schema(
    user_id=BIGINT,
    product_id=BIGINT,
    up_times_bought=BIGINT,
    up_reorder_rate=DOUBLE,
    up_avg_cart_pos=DOUBLE,
    up_last_order=INT,
    orders_since_last_buy=BIGINT,
    up_order_rate=DOUBLE,
    **dict.fromkeys(ADDITIVE_COLUMNS, BIGINT),
    last_order=INT,
    total_orders=BIGINT,
    first_delivery=BIGINT,
    last_delivery=BIGINT,
)


class PairFeatureTable:
    """Pair features, stored with the running sums and counts needed for incremental updates."""

    def __init__(self, spark: SparkSession, path: str):
        merge_fn = merge_by_max_version(PAIR_KEYS, "line_count", "total_orders")
        self._table = KeyedTable(spark, path, STORED_PAIR_SCHEMA, PAIR_KEYS, merge_fn)

    def build(self, orders: DataFrame, history_lines: DataFrame) -> None:
        """Initialize the table from the order history; an existing table is left unchanged."""
        totals_df = _aggregate_delivery_totals(
            HISTORY_DELIVERY_ID, orders, history_lines
        )
        self._table.start_from(_with_features(totals_df, orders))

    def merge_delivery(
        self, delivery_id: int, orders: DataFrame, order_lines: DataFrame
    ) -> None:
        """Upsert a batch of new order lines. Ids increase from 1; a duplicate id is ignored.

        ``orders`` holds all orders to date. If a buyer's order count has grown, their other pairs
        are rewritten too, since recency and order rate have changed.
        """
        if self._table.has(delivery_id):
            return
        updates_df = materialize(
            _aggregate_delivery_totals(delivery_id, orders, order_lines), "delivery"
        )
        buyers_df = materialize(updates_df.select("user_id").distinct(), "buyers")
        buyer_ids_df = buyers_df.select(F.col("user_id").cast(BIGINT))
        existing_df = KeyBloomFilter.of(buyer_ids_df, buyers_df.count()).possible(
            self._table.read()
        )
        combined_df = union_all([existing_df, updates_df])
        num_buckets = choose_bucket_count(orders.sparkSession, combined_df.count())
        merged_df = (
            combined_df.repartition(num_buckets, "user_id")
            .groupBy(*PAIR_KEYS)
            .agg(
                *(F.sum(name).alias(name) for name in ADDITIVE_COLUMNS),
                F.max("last_order").alias("last_order"),
                F.min("first_delivery").alias("first_delivery"),
                F.max("last_delivery").alias("last_delivery"),
                F.max("total_orders").alias("orders_before"),
            )
        )
        has_changed = (F.col("last_delivery") == delivery_id) | (
            F.col("total_orders") != F.col("orders_before")
        )
        buyer_pairs_df = merged_df.join(buyers_df, "user_id", "left_semi")
        self._table.add(
            delivery_id, _with_features(buyer_pairs_df, orders).filter(has_changed)
        )

    def features(self) -> DataFrame:
        """Return the six features of every pair."""
        return self._table.read().select(*PAIR_KEYS, *PAIR_FEATURES)

    def read(self, delivery_id: int) -> DataFrame:
        """Return the six features of every pair, with the latest delivery's ``merge_action``."""
        merge_action = (
            F.when(F.col("first_delivery") == delivery_id, "inserted")
            .when(F.col("last_delivery") == delivery_id, "updated")
            .otherwise("unchanged")
        )
        return self._table.read().select(
            *PAIR_KEYS, *PAIR_FEATURES, merge_action.alias("merge_action")
        )


def _aggregate_delivery_totals(
    delivery_id: int, orders: DataFrame, order_lines: DataFrame
) -> DataFrame:
    delivery_id_col = F.lit(delivery_id).cast(BIGINT)
    return aggregate_product_totals(order_lines, orders).withColumns(
        {"first_delivery": delivery_id_col, "last_delivery": delivery_id_col}
    )


def _with_features(totals_df: DataFrame, orders: DataFrame) -> DataFrame:
    return with_recency(with_pair_stats(totals_df), count_orders_per_user(orders))
