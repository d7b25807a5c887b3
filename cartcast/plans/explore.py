"""Exploratory data analysis queries for the shop tables."""

from pyspark.sql import DataFrame, SparkSession

from cartcast.operators import affinity, explore
from cartcast.operators.history import get_user_lines, with_department
from cartcast.operators.statistics import describe_table, summarize_tables, value_counts
from cartcast.plans.features import label_candidates
from cartcast.sources.shop import Shop


def explore_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report table row counts and key order metrics."""
    shop = Shop.in_folder(spark, data_dir)
    return explore.compute_overview(
        shop.orders, shop.history_lines, shop.target_lines, shop.products
    )


def describe_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics for every column of orders, history lines and products."""
    shop = Shop.in_folder(spark, data_dir)
    table_names = ["basket_orders", "order_products_prior", "products"]
    return summarize_tables(
        {name: shop.read(name) for name in table_names}, describe_table
    )


def orders_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders per day of the week, including the day name."""
    return explore.orders_by_weekday(Shop.in_folder(spark, data_dir).orders)


def orders_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders per hour of the day and flag the peak hour."""
    return explore.count_orders_by_hour(Shop.in_folder(spark, data_dir).orders)


def orders_by_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders by the number of days since the user's previous order."""
    return explore.count_orders_by_gap(Shop.in_folder(spark, data_dir).orders)


def frequent_user_count(
    spark: SparkSession, data_dir: str, more_than: int = 20
) -> DataFrame:
    """Count the users whose order count exceeds ``more_than``."""
    return explore.count_frequent_users(
        Shop.in_folder(spark, data_dir).orders, more_than
    )


def basket_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the products in each order, the input to a user's mean basket size."""
    shop = Shop.in_folder(spark, data_dir)
    return explore.compute_basket_sizes(shop.orders, shop.history_lines)


def class_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the class balance of ``eval_set``, target-line ``reordered`` flags and ``label``."""
    shop = Shop.in_folder(spark, data_dir)
    tables_by_column = {
        "eval_set": shop.orders,
        "reordered": shop.target_lines,
        "label": label_candidates(spark, data_dir),
    }
    return summarize_tables(
        {
            column: value_counts(rows, column)
            for column, rows in tables_by_column.items()
        },
        lambda counts: counts.select(
            counts[0].cast("string").alias("value_text"), "row_count"
        ),
        "column_name",
    )


def lines_with_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich history lines with the department name for department-level analysis."""
    shop = Shop.in_folder(spark, data_dir)
    return with_department(shop.history_lines, shop.products, shop.departments)


def department_reorder_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank departments by reorder rate."""
    shop = Shop.in_folder(spark, data_dir)
    return explore.compute_department_reorder_rate(
        shop.history_lines, shop.products, shop.departments
    )


def aisle_reorder_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report purchases, distinct buyers and reorder rate per aisle."""
    shop = Shop.in_folder(spark, data_dir)
    return explore.compute_aisle_reorder_rate(
        shop.orders, shop.history_lines, shop.products, shop.aisles
    )


def approx_product_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct buyers per product, avoiding the shuffle of an exact distinct count."""
    shop = Shop.in_folder(spark, data_dir)
    return explore.estimate_product_buyers(shop.orders, shop.history_lines)


def user_order_lines(spark: SparkSession, data_dir: str, user_id: int = 1) -> DataFrame:
    """Return all history lines for the given user."""
    shop = Shop.in_folder(spark, data_dir)
    return get_user_lines(shop.history_lines, shop.orders, user_id)


def products_bought_together(
    spark: SparkSession, data_dir: str, min_baskets: int = 10
) -> DataFrame:
    """Find product pairs that co-occur in at least ``min_baskets`` baskets, with their lift."""
    lines = Shop.in_folder(spark, data_dir).history_lines
    return affinity.find_frequent_product_pairs(lines, min_baskets)
