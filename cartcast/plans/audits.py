"""Data quality audits for the shop tables and the datasets derived from them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartcast.jobs import datasets
from cartcast.jobs.trials import FEATURE_SETS
from cartcast.operators import audits, statistics
from cartcast.operators.cleaning import prepare_model_input
from cartcast.operators.joins import union_all
from cartcast.schema import HISTORY_FEATURES, MODEL_FEATURES
from cartcast.sources.shop import Shop

PERCENTILES = [1, 25, 50, 75, 99]

# Keys that the feature pipeline assumes are unique, as (table, key columns).
UNIQUE_KEYS = [
    ("basket_orders", ["order_id"]),
    ("basket_orders", ["user_id", "order_number"]),
    ("order_products_prior", ["order_id", "product_id"]),
    ("order_products_train", ["order_id", "product_id"]),
    ("products", ["product_id"]),
]

# Each entry is (child table, foreign key column, parent table).
FOREIGN_KEYS = [
    ("order_products_prior", "order_id", "basket_orders"),
    ("order_products_prior", "product_id", "products"),
    ("order_products_train", "order_id", "basket_orders"),
    ("order_products_train", "product_id", "products"),
    ("products", "aisle_id", "aisles"),
    ("products", "department_id", "departments"),
]


def duplicate_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count repeated keys in the tables that the feature build joins."""
    shop = Shop.in_folder(spark, data_dir)
    return union_all(
        audits.count_duplicate_keys(shop.read(table), keys).select(
            F.lit(table).alias("table_name"),
            F.lit(",".join(keys)).alias("key_columns"),
            "*",
        )
        for table, keys in UNIQUE_KEYS
    )


def dangling_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orphan rows that reference a missing order, product, aisle or department."""
    shop = Shop.in_folder(spark, data_dir)
    return union_all(
        audits.count_orphan_keys(shop.read(table), shop.read(parent), key).select(
            F.lit(table).alias("table_name"), F.lit(key).alias("key_column"), "*"
        )
        for table, key, parent in FOREIGN_KEYS
    )


def users_without_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find users with no purchase history from which to compute a reorder rate."""
    shop = Shop.in_folder(spark, data_dir)
    return audits.find_users_without_history(shop.orders, shop.history_lines)


def reordered_flag_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find history lines whose ``reordered`` flag is inconsistent with the user's purchases."""
    shop = Shop.in_folder(spark, data_dir)
    return audits.find_invalid_reordered_flags(shop.orders, shop.history_lines)


def dataset_null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nulls in each column of the labelled dataset before and after cleaning."""
    return audits.count_nulls_by_cleaning_stage(
        datasets.final_dataset(Shop.in_folder(spark, data_dir))
    )


def distinct_feature_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct feature vectors and total rows for each candidate feature set."""
    dataset = datasets.build_history_only_dataset(Shop.in_folder(spark, data_dir))
    return audits.count_distinct_feature_rows(dataset, FEATURE_SETS)


def feature_label_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the history-only features by their correlation with the label to detect leakage."""
    dataset = datasets.build_history_only_dataset(Shop.in_folder(spark, data_dir))
    return statistics.compute_label_correlations(dataset, HISTORY_FEATURES)


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, quartiles and tail percentiles of all model features in one pass."""
    model_input = prepare_model_input(
        datasets.final_dataset(Shop.in_folder(spark, data_dir))
    )
    quantiles = statistics.compute_approx_quantiles(
        model_input.select(*MODEL_FEATURES), PERCENTILES
    )
    return quantiles.withColumnRenamed("column_name", "feature")
