"""Exploratory reports on order timing, order frequency and sales by department and aisle."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartcast.functions.arithmetic import sum_or_zero
from cartcast.functions.clock import weekday_name
from cartcast.operators.cleaning import drop_null_keys
from cartcast.operators.features import count_orders_per_user, pooled_mean
from cartcast.operators.history import (
    compute_basket_totals,
    join_lines_to_orders,
    with_department,
    with_aisle_and_department,
)
from cartcast.operators.joins import cross_join_summaries
from cartcast.operators.ranking import with_row_number
from cartcast.operators.statistics import value_counts

BUYER_COUNT_RSD = 0.02


def compute_overview(
    orders: DataFrame,
    history_lines: DataFrame,
    target_lines: DataFrame,
    products: DataFrame,
) -> DataFrame:
    """Return a one-row summary of row counts and key metrics, scanning each table once."""
    order_stats = count_orders_per_user(orders).agg(
        sum_or_zero("total_orders").alias("order_rows"),
        F.count("*").alias("user_count"),
        F.avg("total_orders").alias("mean_orders_per_user"),
    )
    history_stats = compute_basket_totals(history_lines).agg(
        sum_or_zero("line_count").alias("prior_rows"),
        pooled_mean("reordered").alias("reorder_rate"),
        F.avg("basket_size").alias("mean_basket_size"),
    )
    return cross_join_summaries(
        order_stats,
        history_stats,
        target_lines.agg(F.count("*").alias("train_rows")),
        products.agg(F.count("*").alias("product_rows")),
    ).select(
        "order_rows",
        "prior_rows",
        "train_rows",
        "product_rows",
        "user_count",
        "mean_orders_per_user",
        "reorder_rate",
        "mean_basket_size",
    )


def orders_by_weekday(orders: DataFrame) -> DataFrame:
    """Count orders per weekday and add the day name."""
    return value_counts(orders, "order_dow", "order_count").select(
        "order_dow", weekday_name(F.col("order_dow")).alias("day_name"), "order_count"
    )


def count_orders_by_hour(orders: DataFrame) -> DataFrame:
    """Count orders per hour; ``is_peak`` flags the busiest hour, with ties going to the earliest."""
    hour = F.col("order_hour_of_day")
    counts = value_counts(orders, "order_hour_of_day", "order_count")
    ranked_df = with_row_number(
        counts, "place", hour.isNull(), F.desc("order_count"), hour
    )
    return ranked_df.withColumn(
        "is_peak", (F.col("place") == 1) & hour.isNotNull()
    ).drop("place")


def count_orders_by_gap(orders: DataFrame) -> DataFrame:
    """Count orders by days since the user's previous order, excluding nulls."""
    gap_col = "days_since_prior_order"
    return value_counts(drop_null_keys(orders, [gap_col]), gap_col, "order_count")


def count_frequent_users(orders: DataFrame, order_threshold: int) -> DataFrame:
    """Count users with more than ``order_threshold`` orders, along with the total user count."""
    return count_orders_per_user(orders).agg(
        F.count_if(F.col("total_orders") > order_threshold).alias("frequent_users"),
        F.count("*").alias("user_count"),
    )


def compute_department_reorder_rate(
    lines: DataFrame, products: DataFrame, departments: DataFrame
) -> DataFrame:
    """Rank departments by reorder rate, the share of their lines that are repeat purchases.

    Lines are pre-aggregated by product, so only catalog-sized tables are joined.
    """
    reorder_rates = (
        with_department(
            _aggregate_line_totals(lines, "product_id"), products, departments
        )
        .filter(F.isnotnull("department"))
        .groupBy("department")
        .agg(
            F.sum("line_count").alias("line_count"),
            pooled_mean("reordered").alias("reorder_rate"),
        )
    )
    return with_row_number(
        reorder_rates, "rate_rank", F.desc_nulls_last("reorder_rate"), "department"
    )


def compute_aisle_reorder_rate(
    orders: DataFrame, lines: DataFrame, products: DataFrame, aisles: DataFrame
) -> DataFrame:
    """Return each aisle's line count, exact distinct buyer count and reorder rate.

    Aisles with no sales have zero counts and a null rate.
    """
    purchases = with_aisle_and_department(join_lines_to_orders(lines, orders), products)
    aisle_stats = (
        _aggregate_line_totals(purchases, "aisle_id", "user_id")
        .groupBy("aisle_id")
        .agg(
            F.sum("line_count").alias("line_count"),
            F.count("*").alias("buyer_count"),
            pooled_mean("reordered").alias("reorder_rate"),
        )
    )
    return aisles.join(aisle_stats, "aisle_id", "left").fillna(
        {"line_count": 0, "buyer_count": 0}
    )


def estimate_product_buyers(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Return each product's line count and approximate distinct buyer count.

    The aggregation shuffles HyperLogLog sketches instead of user IDs.
    """
    return (
        join_lines_to_orders(drop_null_keys(lines, ["product_id"]), orders)
        .groupBy("product_id")
        .agg(
            F.count("*").alias("line_count"),
            F.approx_count_distinct("user_id", BUYER_COUNT_RSD).alias("approx_buyers"),
        )
    )


def compute_basket_sizes(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Return each order's user and basket size; an order without lines has size 0."""
    joined_df = orders.join(compute_basket_totals(lines), "order_id", "left")
    return joined_df.select(
        "order_id", "user_id", F.zeroifnull("basket_size").alias("basket_size")
    )


def _aggregate_line_totals(lines: DataFrame, *keys: str) -> DataFrame:
    return lines.groupBy(*keys).agg(
        F.count("*").alias("line_count"),
        F.sum("reordered").alias("reordered_sum"),
        F.count("reordered").alias("reordered_count"),
    )
