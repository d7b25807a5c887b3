"""Feature standardization (z-score scaling)."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def compute_mean_and_stddev(
    df: DataFrame, columns: Sequence[str]
) -> dict[str, tuple[float, float]]:
    """Compute each column's mean and population standard deviation, both 0 if it has no values.

    Constant columns are detected by comparing min and max. Floating-point error can leave their
    standard deviation slightly above 0, and dividing by it would hugely inflate any other value.
    """

    def build_stats_expr(name: str) -> Column:
        when_constant = F.when(
            F.min(name) == F.max(name), F.array(F.min(name), F.lit(0.0))
        )
        return when_constant.otherwise(F.array(F.avg(name), F.stddev_pop(name)))

    stats_row = df.agg(*map(build_stats_expr, columns)).first()
    return {
        name: (mean or 0.0, stddev or 0.0)
        for name, (mean, stddev) in zip(columns, stats_row, strict=True)
    }


def standardize(
    df: DataFrame, columns: Sequence[str], fitted_on: DataFrame
) -> DataFrame:
    """Standardize columns using the mean and population standard deviation of ``fitted_on``.

    Pass the training set as ``fitted_on`` to avoid leakage from test rows. Constant columns are
    only centered. This differs from MLlib's scaler, which uses the sample standard deviation.
    """
    return df.withColumns(
        {
            name: (F.col(name) - mean) / (stddev or 1.0)
            for name, (mean, stddev) in compute_mean_and_stddev(
                fitted_on, columns
            ).items()
        }
    )
