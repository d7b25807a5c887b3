"""Mergeable quantile sketches stored as tables of counts in logarithmic bins.

Implements DDSketch (Masson, Rim and Lee, 2019). A sketch's size depends on the value range, not the
row count. Merging sums the counts, so unlike Spark's sample-based sketches it is lossless and
order-independent.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

RELATIVE_ERROR = 0.005
GAMMA = (1 + RELATIVE_ERROR) / (1 - RELATIVE_ERROR)

# Values at or below this threshold go in the null bin, which represents zero.
ZERO_THRESHOLD = 1e-6


def build_sketches(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Build one sketch of a non-negative column per key, as rows of keys, ``bin`` and ``count``."""
    bin_index = F.when(
        F.col(value_col) > ZERO_THRESHOLD, F.ceil(F.log(value_col) / math.log(GAMMA))
    )
    return (
        df.filter(F.isnotnull(value_col)).groupBy(*keys, bin_index.alias("bin")).count()
    )


def merge_sketches(sketches_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge sketches by ``keys``, to roll up finer-grained groups or combine several batches."""
    return sketches_df.groupBy(*keys, "bin").agg(F.sum("count").alias("count"))


def estimate_quantiles(
    sketches_df: DataFrame, keys: Sequence[str], quantiles: Mapping[str, float]
) -> DataFrame:
    """Return each key's value ``count`` and named quantiles, accurate to ``RELATIVE_ERROR``."""
    key_window = Window.partitionBy(*keys)
    cumulative_df = sketches_df.withColumns(
        {
            "up_to": F.sum("count").over(key_window.orderBy(F.asc_nulls_first("bin"))),
            "total": F.sum("count").over(key_window),
            "value": F.coalesce(
                2 * F.pow(F.lit(GAMMA), "bin") / (1 + GAMMA), F.lit(0.0)
            ),
        }
    )
    return cumulative_df.groupBy(*keys).agg(
        F.sum("count").alias("count"),
        *(
            F.min(
                F.when(F.col("up_to") >= quantile * F.col("total"), F.col("value"))
            ).alias(name)
            for name, quantile in quantiles.items()
        ),
    )
