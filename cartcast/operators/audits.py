"""Data quality audits that report issues without modifying or rejecting data."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from cartcast.functions.arithmetic import sum_or_zero
from cartcast.operators.cleaning import drop_null_keys, fill_defaults
from cartcast.operators.features import build_user_habit_features
from cartcast.operators.history import join_lines_to_orders
from cartcast.operators.joins import join_lookup
from cartcast.operators.statistics import (
    map_positions_to_names,
    aggregate_per_column,
    value_counts,
)
from cartcast.schema import BIGINT, FEATURE_DEFAULTS, PAIR_KEYS, STRING, make_schema
from cartcast.session import create_small_df


def count_duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return a one-row summary of total rows, distinct keys, duplicate rows and duplicated keys."""
    return (
        df.groupBy(*keys)
        .agg(F.count("*").alias("copies"))
        .agg(
            sum_or_zero("copies").alias("row_count"),
            F.count("*").alias("distinct_keys"),
            sum_or_zero(F.col("copies") - 1).alias("surplus_rows"),
            F.count_if(F.col("copies") > 1).alias("repeated_keys"),
        )
    )


def count_orphan_keys(child_df: DataFrame, parent_df: DataFrame, key: str) -> DataFrame:
    """Return a one-row summary of rows whose foreign key is null or missing from the parent.

    The parent's keys must be unique. Rows are aggregated by key before the join, so hot keys do
    not cause skew.
    """
    parent_keys = parent_df.select(key, F.lit(True).alias("known"))
    is_orphan = F.isnotnull(key) & F.isnull("known")
    rows_per_key = F.col("copies")
    return (
        value_counts(child_df, key, "copies")
        .join(parent_keys, key, "left")
        .agg(
            sum_or_zero(rows_per_key).alias("row_count"),
            sum_or_zero(F.when(F.isnull(key), rows_per_key)).alias("null_rows"),
            sum_or_zero(F.when(is_orphan, rows_per_key)).alias("dangling_rows"),
            F.count_if(is_orphan).alias("dangling_keys"),
        )
    )


def find_users_without_history(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Return users with no non-null ``reordered`` flag, and therefore no reorder rate."""
    user_features = build_user_habit_features(orders, lines)
    return user_features.filter(F.isnull("overall_reorder_rate")).select(
        "user_id", "total_orders"
    )


def find_invalid_reordered_flags(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Return lines whose ``reordered`` flag is null or inconsistent with the user's order history.

    A single aggregation finds each user-product pair's first order and whether any of its flags
    is invalid. Only those few pairs are joined back to their lines.
    """
    purchases = join_lines_to_orders(drop_null_keys(lines, ["product_id"]), orders)
    reordered = F.col("reordered")
    order_number = F.col("order_number")
    first_order = F.col("first_order")
    invalid_pairs = (
        purchases.groupBy(*PAIR_KEYS)
        .agg(
            F.min(order_number).alias("first_order"),
            F.min(F.when(~reordered.eqNullSafe(0), order_number)).alias(
                "first_not_new"
            ),
            F.max(F.when(~reordered.eqNullSafe(1), order_number)).alias(
                "last_not_repeat"
            ),
        )
        .filter(
            (F.col("first_not_new") == first_order)
            | (F.col("last_not_repeat") > first_order)
        )
    )
    return (
        join_lookup(purchases, invalid_pairs, PAIR_KEYS, "inner")
        .withColumn("expected_flag", (order_number > first_order).cast("int"))
        .filter(~reordered.eqNullSafe(F.col("expected_flag")))
        .select(
            "order_id",
            "user_id",
            "order_number",
            "product_id",
            "reordered",
            "expected_flag",
        )
    )


def count_distinct_feature_rows(
    dataset: DataFrame, feature_sets: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Count total rows and distinct feature vectors per feature set, treating nulls as equal.

    A model can memorize a small number of distinct vectors, which inflates its holdout metrics.
    """
    set_names = list(feature_sets)

    def mask_unless_in_set(feature: str) -> Column:
        set_indices = [
            i for i, name in enumerate(set_names) if feature in feature_sets[name]
        ]
        return F.when(F.col("position").isin(set_indices), F.col(feature))

    counts = (
        dataset.withColumn("position", F.explode(F.lit(list(range(len(set_names))))))
        .groupBy(
            "position",
            *map(mask_unless_in_set, sorted(set().union(*feature_sets.values())))
        )
        .count()
        .groupBy("position")
        .agg(F.sum("count").alias("total_rows"), F.count("*").alias("distinct_rows"))
    )
    return map_positions_to_names(counts, set_names, "feature_set").fillna(0)


def count_nulls_by_cleaning_stage(dataset: DataFrame) -> DataFrame:
    """Count nulls per column and in total at each cleaning stage.

    The stages are the raw dataset, the rows with a product, and those rows with defaults filled.
    """
    is_candidate = F.isnotnull("product_id")

    def build_null_counts(field: StructField) -> dict[str, Column]:
        was_null = F.col("raw")[field.name].isNull()
        return {
            "raw_nulls": F.count_if(was_null),
            "candidate_nulls": F.count_if(is_candidate & was_null),
            "cleaned_nulls": F.count_if(is_candidate & F.isnull(field.name)),
        }

    filled_df = fill_defaults(
        dataset.withColumn("raw", F.struct("*")), FEATURE_DEFAULTS
    )
    counts = aggregate_per_column(filled_df, build_null_counts, dataset.schema)
    return (
        counts.rollup("column_name")
        .agg(*(F.sum(stage).alias(stage) for stage in counts.columns[1:]))
        .fillna({"column_name": "total"})
    )


def reconcile_counts(
    spark: SparkSession,
    stored_counts: Mapping[str, int],
    expected_counts: Mapping[str, int],
) -> DataFrame:
    """Return one row per check with both counts, their difference and whether they match."""
    checks = create_small_df(
        spark,
        [(name, count, expected_counts[name]) for name, count in stored_counts.items()],
        make_schema(check_name=STRING, stored_count=BIGINT, expected_count=BIGINT),
    )
    difference = F.col("stored_count") - F.col("expected_count")
    return checks.withColumns({"difference": difference, "agrees": difference == 0})
