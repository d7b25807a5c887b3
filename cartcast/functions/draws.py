"""Deterministic pseudo-random numbers derived from hashed row keys."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

SEED = 42


def deterministic_uniform(salt: str, keys: Sequence[str], seed: int = SEED) -> Column:
    """Return a uniform value in [0, 1) determined by the salt, the seed and the row's keys.

    Unlike ``rand(seed)``, the result is stable across repartitioning and task retries.
    Different salts give independent values, so a split is not biased by an earlier sample.
    """
    row_hash = F.xxhash64(F.lit(salt), F.lit(seed), *keys)
    return F.shiftrightunsigned(row_hash, 11) / float(2**53)
