"""Null handling and type casting that prepare feature tables for use as model input."""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartcast.operators.ranking import compute_exact_medians
from cartcast.schema import FEATURE_DEFAULTS


def drop_null_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Drop rows with a null in any key column."""
    return df.filter(~reduce(or_, map(F.isnull, keys)))


def with_column_no_pushdown(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add an expensive column, such as parsed text, without downstream filters recomputing it.

    Predicate pushdown inlines an expression into every filter that uses it, but the optimizer
    cannot push those filters through a generator.
    """
    return df.select("*", F.explode(F.array(expr)).alias(name))


def cast_to_double(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Cast the given columns to double, keeping their names and positions."""
    return df.withColumns({name: F.col(name).cast("double") for name in columns})


def fill_defaults(df: DataFrame, defaults: Mapping[str, float]) -> DataFrame:
    """Cast the columns in ``defaults`` to double and fill nulls and NaNs with their default."""
    return cast_to_double(df, list(defaults)).fillna(dict(defaults))


def fill_medians(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Cast the columns to double and impute nulls with each column's exact median.

    An all-null column stays null. The input is scanned twice, so pass a materialized DataFrame.
    """
    return cast_to_double(df, columns).fillna(compute_exact_medians(df, columns))


def prepare_model_input(dataset: DataFrame) -> DataFrame:
    """Drop labelled rows without a product and fill missing values in the 17 features."""
    return fill_defaults(drop_null_keys(dataset, ["product_id"]), FEATURE_DEFAULTS)


def assert_no_missing_values(df: DataFrame) -> DataFrame:
    """Add a lazy assertion to a numeric DataFrame that fails on any null or NaN.

    The check runs as part of whichever job reads the result, so it needs no extra scan.
    """
    has_missing = reduce(or_, (F.isnull(name) | F.isnan(name) for name in df.columns))
    return df.filter(
        F.assert_true(~has_missing, "A null or NaN is left in the model input").isNull()
    )
