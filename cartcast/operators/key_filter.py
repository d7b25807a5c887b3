"""Bloom filter pruning of rows that can't match a join, applied before the shuffle."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartcast.operators.joins import MAX_KEYS_TO_BROADCAST

KEYS_PER_WORD = 4
BITS_PER_KEY = 4


@dataclass(frozen=True)
class KeyBloomFilter:
    """A Bloom filter stored as a table of 64-bit words that is always small enough to broadcast.

    There are no false negatives. The false positive rate is about 1 in 200, and higher once the
    word count reaches its cap, so an exact join must follow. Keys are hashed, so the filtered
    DataFrame must use the same data types for its key columns.
    """

    words: DataFrame
    word_count: int
    keys: Sequence[str]

    @classmethod
    def of(cls, keys: DataFrame, key_count: int) -> Self:
        """Build a filter from a table of key columns with about ``key_count`` distinct rows."""
        word_count = min(1 + key_count // KEYS_PER_WORD, MAX_KEYS_TO_BROADCAST)
        word_index, mask = _bloom_word_and_mask(keys.columns, word_count)
        words = keys.groupBy(word_index.alias("_word")).agg(
            F.bit_or(mask).alias("_bits")
        )
        return cls(words, word_count, keys.columns)

    def possible(self, df: DataFrame) -> DataFrame:
        """Return all rows with a matching key, plus a few false positives."""
        return self._join(df, "inner").select(*df.columns)

    def ruled_out(self, df: DataFrame) -> DataFrame:
        """Return the rows that definitely don't match: the exact complement of ``possible``."""
        return self._join(df, "left_anti")

    def _join(self, df: DataFrame, how: str) -> DataFrame:
        word_index, mask = _bloom_word_and_mask(self.keys, self.word_count)
        might_contain = (word_index == F.col("_word")) & (
            F.col("_bits").bitwiseAND(mask) == mask
        )
        return df.join(F.broadcast(self.words), might_contain, how)


def semi_join_keys(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Semi join to a materialized key table, pruning most unmatched rows before the shuffle."""
    matched, _ = split_by_keys(df, keys)
    return matched


def split_by_keys(df: DataFrame, keys: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split into (matched, unmatched) by a materialized key table, shuffling few unmatched rows."""
    key_filter = KeyBloomFilter.of(keys, keys.count())
    # Use an outer join: the optimizer would push a semi or anti join below the Bloom filter.
    flagged_keys = keys.distinct().withColumn("_listed", F.lit(True))
    candidates = key_filter.possible(df).join(flagged_keys, keys.columns, "left")
    matched = candidates.filter(F.isnotnull("_listed")).select(*df.columns)
    false_positives = candidates.filter(F.isnull("_listed")).select(*df.columns)
    return matched, key_filter.ruled_out(df).unionByName(false_positives)


def _bloom_word_and_mask(keys: Sequence[str], word_count: int) -> tuple[Column, Column]:
    key_hash = F.xxhash64(*keys)
    one = F.lit(1).cast("bigint")
    bit_offsets = (
        F.shiftright(key_hash, 6 * n).bitwiseAND(63).cast("int")
        for n in range(BITS_PER_KEY)
    )
    mask = reduce(
        Column.bitwiseOR,
        (F.call_function("shiftleft", one, offset) for offset in bit_offsets),
    )
    return F.pmod(F.shiftright(key_hash, 6 * BITS_PER_KEY), F.lit(word_count)), mask
