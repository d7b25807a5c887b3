"""Bucket user-product pairs by user so that downstream per-user steps avoid another shuffle."""

import math
from collections.abc import Callable
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartcast.functions.arithmetic import sum_or_zero
from cartcast.session import run_concurrently
from cartcast.sources.scratch import materialize_bucketed

ROWS_PER_BUCKET = 1_000_000
MIN_ROWS_PER_BUCKET = 50_000
ORDER_RANGE_BITS = 6


def choose_bucket_count(spark: SparkSession, row_count: int) -> int:
    """Return a bucket count that bounds bucket size and, given enough rows, uses all cores."""
    parallelism = min(
        spark.sparkContext.defaultParallelism, row_count // MIN_ROWS_PER_BUCKET
    )
    return max(2, parallelism, math.ceil(row_count / ROWS_PER_BUCKET))


@dataclass(frozen=True)
class UserBuckets:
    """Bucketing strategy whose bucket count scales with the input to bound per-task memory.

    ``is_even`` rules out skew: no order or user can have more lines than the target bucket size.
    """

    count: int
    is_even: bool

    @classmethod
    def measure(cls, orders: DataFrame, lines: DataFrame) -> Self:
        """Choose the bucket count and check for skew, reading one key column from each input.

        Lines are first counted per range of order IDs, which is cheaper and gives an upper bound on
        the lines per order. Exact per-order counts are computed only if that bound is inconclusive.
        """
        spark = orders.sparkSession
        id_range = F.shiftright("order_id", ORDER_RANGE_BITS)
        (order_count, max_user_orders), (line_count, max_order_lines) = (
            run_concurrently(
                spark,
                lambda: _rows_and_largest_group(orders, "user_id"),
                lambda: _rows_and_largest_group(
                    lines.select(id_range.alias("ids")), "ids"
                ),
            )
        )
        if max_user_orders <= ROWS_PER_BUCKET < max_user_orders * max_order_lines:
            _, max_order_lines = _rows_and_largest_group(lines, "order_id")
        is_even = max_user_orders * max(max_order_lines, 1) <= ROWS_PER_BUCKET
        return cls(choose_bucket_count(spark, order_count + line_count), is_even)

    @property
    def even_parts(self) -> int | None:
        """The partition count for distributing whole orders evenly, or None if skew is possible."""
        return self.count if self.is_even else None

    def reduce(
        self, lines: DataFrame, aggregate_pairs: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Aggregate lines to one row per user and product, partitioned by user.

        Without skew, lines are repartitioned by user first. Otherwise they are aggregated before
        repartitioning, so a hot user sends at most one row per product to its bucket.
        """
        if self.is_even:
            return aggregate_pairs(lines.repartition(self.count, "user_id"))
        return aggregate_pairs(lines).repartition(self.count, "user_id")

    def store(self, pairs: DataFrame, purpose: str) -> DataFrame:
        """Materialize the pairs as a scratch table bucketed by ``user_id``."""
        return materialize_bucketed(pairs, purpose, "user_id", self.count)


def _rows_and_largest_group(rows: DataFrame, key: str) -> tuple[int, int]:
    total, largest = (
        rows.groupBy(key).count().agg(sum_or_zero("count"), F.max("count")).first()
    )
    return total, largest or 0
