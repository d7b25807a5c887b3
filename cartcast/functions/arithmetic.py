"""Safe division, aggregation and bucketing expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

BLOCKS_PER_LOG_UNIT = 16_384


def ratio_or_zero(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator / denominator``, or 0 if the denominator is 0 or either is null."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def sum_or_zero(column: Column | str) -> Column:
    """Return the sum of a group, or 0 if it has no non-null values."""
    return F.coalesce(F.sum(column), F.lit(0))


def log_scale_bucket(value: Column) -> Column:
    """Return an order-preserving bucket ID for a value of any magnitude.

    The logarithmic scale needs no pass over the data to find boundaries, so bucket
    assignment is deterministic across task retries.
    """
    return F.floor(F.signum(value) * F.log1p(F.abs(value)) * BLOCKS_PER_LOG_UNIT)


def threshold_index_inclusive(score: Column, num_steps: int) -> Column:
    """Return the largest ``k`` such that ``k / num_steps <= score``.

    ``floor(score * num_steps)`` can be off by one for scores exactly on a threshold: in
    floating point, 0.29 * 100 is just below 29.
    """
    nearest = F.rint(score * num_steps)
    return (
        F.when(score >= nearest / num_steps, nearest).otherwise(nearest - 1).cast("int")
    )


def threshold_index_exclusive(score: Column, num_steps: int) -> Column:
    """Return the largest ``k`` such that ``k / num_steps < score``."""
    nearest = F.rint(score * num_steps)
    return (
        F.when(score > nearest / num_steps, nearest).otherwise(nearest - 1).cast("int")
    )
