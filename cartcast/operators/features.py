"""The 17 features of the reorder model, derived from orders and purchase totals.

These features count all of a user's orders, including the last one. See ``profiles`` for the
variant that excludes the last order.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartcast.functions.arithmetic import sum_or_zero
from cartcast.operators.history import compute_basket_totals, with_aisle_and_department
from cartcast.operators.joins import join_lookup
from cartcast.operators.ranking import aggregate_modes_and_sums
from cartcast.schema import (
    MODEL_FEATURES,
    PAIR_KEYS,
    PAIR_FEATURES,
    PRODUCT_FEATURES,
    USER_FEATURES,
)


def count_orders_per_user(orders: DataFrame) -> DataFrame:
    """Count each user's orders as ``total_orders``."""
    return orders.groupBy("user_id").agg(F.count("*").alias("total_orders"))


def build_user_habit_features(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Build the four user features that don't depend on which products were bought.

    They need only order-level aggregates, so they are much cheaper to compute than all eight.
    """
    return (
        orders.join(compute_basket_totals(lines), "order_id", "left")
        .groupBy("user_id")
        .agg(
            F.count("*").alias("total_orders"),
            F.avg("days_since_prior_order").alias("avg_days_between_orders"),
            (sum_or_zero("basket_size") / F.count("*")).alias("avg_basket_size"),
            pooled_mean("reordered").alias("overall_reorder_rate"),
        )
    )


def user_features(
    orders: DataFrame, totals: DataFrame, products: DataFrame
) -> DataFrame:
    """Build each user's order count, order interval, basket size, reorder rate and four favorites.

    ``totals`` holds the purchase totals of the order history and includes every user.
    """
    days_since_prior = F.col("days_since_prior_order")
    order_stats = aggregate_modes_and_sums(
        orders,
        key="user_id",
        favorites={"favorite_hour": "order_hour_of_day", "favorite_day": "order_dow"},
        sums={
            "total_orders": F.lit(1),
            "gap_sum": days_since_prior,
            "gap_count": days_since_prior.isNotNull().cast("int"),
        },
        weight="total_orders",
    )
    purchase_stats = aggregate_modes_and_sums(
        with_aisle_and_department(totals, products),
        key="user_id",
        favorites={
            "favorite_department": "department_id",
            "favorite_aisles": "aisle_id",
        },
        sums={
            "line_count": F.col("line_count"),
            "item_count": F.when(F.isnull("product_id"), 0).otherwise(
                F.col("line_count")
            ),
            "reordered_sum": F.col("reordered_sum"),
            "reordered_count": F.col("reordered_count"),
        },
        weight="line_count",
    )
    means = {
        "avg_days_between_orders": F.try_divide("gap_sum", "gap_count"),
        "avg_basket_size": F.try_divide("item_count", "total_orders"),
        "overall_reorder_rate": F.try_divide("reordered_sum", "reordered_count"),
    }
    return (
        order_stats.join(purchase_stats, "user_id")
        .withColumns(means)
        .select("user_id", *USER_FEATURES)
    )


def pooled_mean(measure: str) -> Column:
    """Compute a group's mean from pre-aggregated ``<measure>_sum`` and ``<measure>_count``."""
    return F.try_divide(F.sum(f"{measure}_sum"), F.sum(f"{measure}_count"))


def build_product_profile(totals: DataFrame) -> DataFrame:
    """Compute purchase count, reorder rate, exact buyer count and mean cart position by product."""
    return totals.groupBy("product_id").agg(
        F.sum("line_count").alias("product_total_orders"),
        pooled_mean("reordered").alias("product_reorder_rate"),
        F.count("*").alias("product_unique_users"),
        pooled_mean("cart_position").alias("product_avg_cart_position"),
    )


def build_product_features(totals: DataFrame) -> DataFrame:
    """Build the three product profile features used by the reorder model."""
    return build_product_profile(totals).select("product_id", *PRODUCT_FEATURES)


def with_pair_stats(totals: DataFrame) -> DataFrame:
    """Add each pair's purchase count, reorder rate, mean cart position and last order number."""
    return totals.withColumns(
        {
            "up_times_bought": F.col("line_count"),
            "up_reorder_rate": F.try_divide("reordered_sum", "reordered_count"),
            "up_avg_cart_pos": F.try_divide("cart_position_sum", "cart_position_count"),
            "up_last_order": F.col("last_order"),
        }
    )


def with_recency(pairs: DataFrame, users: DataFrame) -> DataFrame:
    """Join the user columns and add the two pair features that depend on ``total_orders``."""
    return join_lookup(pairs, users, ["user_id"]).withColumns(
        {
            "orders_since_last_buy": F.col("total_orders") - F.col("up_last_order"),
            "up_order_rate": F.try_divide("up_times_bought", "total_orders"),
        }
    )


def build_pair_features(orders: DataFrame, totals: DataFrame) -> DataFrame:
    """Build the six frequency and recency features for each user-product pair."""
    return with_recency(with_pair_stats(totals), count_orders_per_user(orders)).select(
        *PAIR_KEYS, *PAIR_FEATURES
    )


def assemble_dataset(
    labelled_pairs: DataFrame, users: DataFrame, products: DataFrame
) -> DataFrame:
    """Join user and product features to labelled pairs, giving two keys, a label and 17 features.

    A null ``product_id`` represents a user's empty orders. Such rows keep only their user features.
    """
    joined = join_lookup(with_recency(labelled_pairs, users), products, ["product_id"])
    has_product = F.col("product_id").isNotNull()
    masked_features = {name: F.when(has_product, F.col(name)) for name in PAIR_FEATURES}
    return joined.withColumns(masked_features).select(
        *PAIR_KEYS, "label", *MODEL_FEATURES
    )
