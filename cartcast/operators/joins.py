"""Join and union helpers that stay parallel under key skew.

No join here forces a broadcast. Spark broadcasts a side whose measured size is under the
session's threshold; otherwise it shuffles, and adaptive query execution (AQE) splits skewed
partitions.
"""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

UNBOUNDED_PARTITIONS = 2**31 - 1

# An ID-only table may be broadcast once its row count is known to be within this limit.
MAX_KEYS_TO_BROADCAST = 2_000_000


def join_lookup(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a possibly skewed DataFrame to a lookup table with one row per join key.

    AQE splits a skewed partition only if both sides come directly from a shuffle, which is not
    true of a lookup that was just aggregated by the same keys. Coalescing to an unbounded number
    of partitions merges none, but forces the planner to add that shuffle on the lookup side.
    """
    return df.join(lookup.coalesce(UNBOUNDED_PARTITIONS), list(keys), how)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def cross_join_summaries(*summaries: DataFrame) -> DataFrame:
    """Combine the columns of several single-row summaries into one row."""
    unioned = union_all(summaries)
    return unioned.agg(*(F.max(name).alias(name) for name in unioned.columns))
