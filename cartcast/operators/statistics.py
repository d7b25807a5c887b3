"""Generic summary statistics, each computed in a single pass over the table."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StructField, StructType

from cartcast.operators.joins import union_all
from cartcast.operators.ranking import with_row_number
from cartcast.schema import INT, STRING, make_schema
from cartcast.session import create_small_df

QUANTILE_ACCURACY = 2_500


def aggregate_per_column(
    rows: DataFrame,
    build_aggs: Callable[[StructField], Mapping[str, Column]],
    columns: StructType | None = None,
) -> DataFrame:
    """Return one row per column, with ``column_name`` and the aggregates from ``build_aggs``."""
    summaries = (
        F.struct(
            F.lit(field.name).alias("column_name"),
            *(agg_expr.alias(name) for name, agg_expr in build_aggs(field).items()),
        )
        for field in columns or rows.schema
    )
    return rows.agg(F.array(*summaries).alias("summaries")).select(
        F.inline("summaries")
    )


def summarize_tables(
    tables: Mapping[str, DataFrame],
    summarize: Callable[[DataFrame], DataFrame],
    name_column: str = "table_name",
) -> DataFrame:
    """Summarize each table and union the results, with the table name as the first column."""
    return union_all(
        summarize(rows).select(F.lit(name).alias(name_column), "*")
        for name, rows in tables.items()
    )


def map_positions_to_names(
    report: DataFrame, names: Sequence[str], name_column: str
) -> DataFrame:
    """Replace ``position`` with the name at that index; unmatched names get a row of nulls."""
    schema = make_schema(position=INT, **{name_column: STRING})
    names_df = create_small_df(report.sparkSession, enumerate(names), schema)
    return names_df.join(report, "position", "left").drop("position")


def count_table_rows(tables: Mapping[str, DataFrame]) -> dict[str, int]:
    """Count the rows of each table in a single job."""
    return dict(summarize_tables(tables, lambda rows: rows.agg(F.count("*"))).collect())


def value_counts(rows: DataFrame, column: str, name: str = "row_count") -> DataFrame:
    """Count the occurrences of each value in a column, including null."""
    return rows.groupBy(column).agg(F.count("*").alias(name))


def label_counts(dataset: DataFrame) -> dict[int, int]:
    """Return the row counts for labels 0 and 1."""
    counts = dataset.agg(
        *(F.count_if(F.col("label") == label) for label in (0, 1))
    ).first()
    return dict(enumerate(counts))


def count_nulls(rows: DataFrame) -> DataFrame:
    """Return the ``null_count`` of each column."""
    return aggregate_per_column(
        rows, lambda field: {"null_count": F.count_if(F.isnull(field.name))}
    )


def get_nonzero_null_counts(rows: DataFrame) -> dict[str, int]:
    """Return null counts for the columns that contain nulls."""
    return {name: count for name, count in count_nulls(rows).collect() if count}


def column_types(rows: DataFrame) -> DataFrame:
    """Return each column's position and data type, along with the table's row count."""
    return aggregate_per_column(
        rows,
        lambda field: {
            "column_position": F.lit(rows.columns.index(field.name) + 1),
            "data_type": F.lit(field.dataType.simpleString()),
            "row_count": F.count("*"),
        },
    )


def control_totals(rows: DataFrame) -> DataFrame:
    """Compute per-column control totals for reconciling a load.

    The totals are the row count, the null count and the sum of numeric values or string lengths.
    """

    def build_aggs(field: StructField) -> dict[str, Column]:
        value_or_length = (
            F.col(field.name) if _is_numeric(field) else F.length(field.name)
        )
        return {
            "row_count": F.count("*"),
            "null_count": F.count_if(F.isnull(field.name)),
            "value_sum": F.sum(value_or_length.cast("double")),
        }

    return aggregate_per_column(rows, build_aggs)


def describe_table(rows: DataFrame) -> DataFrame:
    """Compute the count, mean, sample standard deviation, min and max of each column.

    Unlike ``describe``, this returns numeric statistics as numbers rather than strings.
    """

    def build_aggs(field: StructField) -> dict[str, Column]:
        numeric_col = F.lit(None).cast("double")
        text_col = F.lit(None).cast("string")
        if _is_numeric(field):
            numeric_col = F.col(field.name).cast("double")
        else:
            text_col = F.col(field.name).cast("string")
        return {
            "value_count": F.count(field.name),
            "mean_value": F.avg(numeric_col),
            "stddev_value": F.stddev_samp(numeric_col),
            "min_number": F.min(numeric_col),
            "max_number": F.max(numeric_col),
            "min_text": text_col if _is_numeric(field) else F.min(text_col),
            "max_text": text_col if _is_numeric(field) else F.max(text_col),
        }

    return aggregate_per_column(rows, build_aggs)


def compute_approx_quantiles(rows: DataFrame, percentiles: Sequence[int]) -> DataFrame:
    """Estimate percentiles for each column, with a relative rank error of at most 1/2,500."""
    probabilities = [percentile / 100 for percentile in percentiles]
    estimates = aggregate_per_column(
        rows,
        lambda field: {
            "row_count": F.count("*"),
            "estimates": F.percentile_approx(
                field.name, probabilities, QUANTILE_ACCURACY
            ),
        },
    )
    percentile_cols = F.posexplode(F.lit(list(percentiles))).alias(
        "position", "percent_point"
    )
    return estimates.select("*", percentile_cols).select(
        "column_name",
        "percent_point",
        "row_count",
        F.get("estimates", "position").alias("estimate"),
    )


def compute_label_correlations(
    dataset: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Rank features by absolute Pearson correlation with the label.

    The correlation is null if the feature or the label is constant. A value close to 1 usually
    indicates label leakage.
    """
    values = F.array(*(F.col(name).cast("double") for name in features))
    both_vary = (F.min("value") < F.max("value")) & (F.min("label") < F.max("label"))
    correlations_by_position = (
        dataset.select("label", F.posexplode(values).alias("position", "value"))
        .filter(F.isnotnull("value"))
        .groupBy("position")
        .agg(
            F.when(both_vary, F.sqrt(F.regr_r2("label", "value"))).alias(
                "abs_correlation"
            )
        )
    )
    correlations = map_positions_to_names(correlations_by_position, features, "feature")
    correlation_desc = F.desc_nulls_last("abs_correlation")
    return with_row_number(
        correlations, "correlation_rank", correlation_desc, "feature"
    )


def _is_numeric(field: StructField) -> bool:
    return isinstance(field.dataType, NumericType)
