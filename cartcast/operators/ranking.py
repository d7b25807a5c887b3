"""Ranking, running totals, medians and modes without sorting a large table or group in one task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartcast.functions.arithmetic import log_scale_bucket


def with_row_number(
    report: DataFrame, output_col: str, *order_by: Column | str
) -> DataFrame:
    """Add a 1-based row number to a small, already aggregated report."""
    return report.withColumn(output_col, F.row_number().over(Window.orderBy(*order_by)))


def top_n_rows(
    df: DataFrame, n: int, output_col: str, *order_by: Column | str
) -> DataFrame:
    """Return the top ``n`` rows, numbered from 1. Each task emits only its local top ``n``."""
    return with_row_number(df.orderBy(*order_by).limit(n), output_col, *order_by)


def with_running_total(
    df: DataFrame,
    group_col: str,
    order_col: str,
    bucket: Column,
    value_col: str,
    output_col: str,
) -> DataFrame:
    """Add the cumulative sum of ``value_col`` within each group, including the current row.

    ``df`` must have one row per group and ``order_col`` value, and ``bucket`` must split those
    values into consecutive ranges. Each bucket is summed separately and offset by the total of
    the preceding buckets, so a group of any size is spread across many tasks.
    """
    bucketed = df.withColumn("block", bucket)
    preceding_window = (
        Window.partitionBy(group_col)
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    bucket_offsets = (
        bucketed.groupBy(group_col, "block")
        .agg(F.sum(value_col).alias("block_total"))
        .select(
            group_col,
            "block",
            F.sum("block_total").over(preceding_window).alias("carried"),
        )
        .filter(F.isnotnull("carried"))
    )
    running_window = (
        Window.partitionBy(group_col, "block")
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    total = F.sum(value_col).over(running_window) + F.coalesce("carried", F.lit(0))
    return bucketed.join(bucket_offsets, [group_col, "block"], "left").select(
        *df.columns, total.alias(output_col)
    )


def compute_exact_medians(df: DataFrame, columns: Sequence[str]) -> dict[str, float]:
    """Compute the exact median of each column that has non-null values.

    For an even count, this is the mean of the two middle values. Spark's built-in ``median``
    collects all distinct values of a column in one task. Here the value counts stay distributed,
    and a running total locates the middle ranks.
    """
    values = F.array(*(F.col(name).cast("double") for name in columns))
    value_counts = (
        df.select(F.posexplode(values).alias("column", "value"))
        .filter(F.col("value").isNotNull())
        .groupBy("column", "value")
        .agg(F.count("*").alias("copies"))
    )
    non_null_counts = value_counts.groupBy("column").agg(F.sum("copies").alias("size"))
    bucket = log_scale_bucket(F.col("value"))
    cumulative_counts = with_running_total(
        value_counts, "column", "value", bucket, "copies", "up_to"
    )
    count_below = F.col("up_to") - F.col("copies")
    medians = (
        cumulative_counts.join(
            F.broadcast(non_null_counts), "column"
        )  # Small: one row per column
        .filter(F.col("size").between(2 * count_below, 2 * F.col("up_to")))
        .groupBy("column")
        .agg(F.avg("value"))
    )
    return {columns[index]: median for index, median in medians.collect()}


def aggregate_modes_and_sums(
    df: DataFrame,
    key: str,
    favorites: Mapping[str, str],
    sums: Mapping[str, Column],
    weight: str,
) -> DataFrame:
    """Compute weighted modes and sums per key in a single pass.

    ``favorites`` maps output names to the columns to take the mode of, which must share a type.
    ``sums`` maps output names to the expressions to sum, and ``weight`` names the sum used as
    each value's frequency. Null counts as a value; ties go to the smallest value, nulls last.
    Both aggregations combine on the map side, so a skewed key shuffles only a few rows.
    """
    value_totals = (
        df.select(
            "*", F.posexplode(F.array(*favorites.values())).alias("contest", "value")
        )
        .groupBy(key, "contest", "value")
        .agg(*(F.sum(expr).alias(name) for name, expr in sums.items()))
    )
    column_index = F.col("contest")
    sort_key = F.struct(-F.col(weight), F.isnull("value"), "value")
    return value_totals.groupBy(key).agg(
        *(F.sum(F.when(column_index == 0, F.col(name))).alias(name) for name in sums),
        *(
            F.min(F.when(column_index == index, sort_key))["value"].alias(name)
            for index, name in enumerate(favorites)
        ),
    )
