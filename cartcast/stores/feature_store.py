"""Versioned feature tables, partitioned and sorted for key lookups."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartcast.operators.audits import count_duplicate_keys
from cartcast.operators.cleaning import drop_null_keys, fill_defaults
from cartcast.operators.joins import MAX_KEYS_TO_BROADCAST, join_lookup
from cartcast.operators.key_filter import KeyBloomFilter
from cartcast.operators.statistics import summarize_tables
from cartcast.schema import FEATURE_DEFAULTS, FEATURE_TABLE_KEYS
from cartcast.session import map_concurrently
from cartcast.sources import filesystem
from cartcast.stores.commits import CommitLog

BUCKET_COLUMN = "bucket"
ROWS_PER_BUCKET = 1_000_000
MAX_BUCKETS = 16_384
MAX_KEYS_IN_FILTER = 4_096
READ_WHOLE_BELOW_BYTES = 8 * 2**20


@dataclass(frozen=True)
class Collection:
    """A lookup table partitioned by hash bucket of the first key, with files sorted by key."""

    stored: DataFrame
    keys: Sequence[str]
    buckets: int
    size_bytes: int

    @classmethod
    def open(cls, spark: SparkSession, path: str, keys: Sequence[str]) -> Self:
        """Open a collection that was written with the given key columns."""
        (layout_dir,) = filesystem.list_names(spark, path)
        buckets = int(layout_dir.removesuffix("-buckets"))
        stored_df = spark.read.parquet(f"{path}/{layout_dir}")
        return cls(stored_df, keys, buckets, filesystem.get_total_bytes(spark, path))

    @classmethod
    def write(cls, df: DataFrame, path: str, keys: Sequence[str], buckets: int) -> Self:
        """Write ``df`` to a new path and open the result. A single bucket needs no shuffle."""
        folder = f"{path}/{buckets}-buckets"
        if buckets == 1:
            df.sortWithinPartitions(*keys).write.parquet(f"{folder}/{BUCKET_COLUMN}=0")
        else:
            bucketed_df = df.withColumn(
                BUCKET_COLUMN, _hash_bucket(keys[0], buckets)
            ).hint("rebalance", BUCKET_COLUMN)
            bucketed_df.sortWithinPartitions(BUCKET_COLUMN, *keys).write.parquet(
                folder, partitionBy=BUCKET_COLUMN
            )
        return cls.open(df.sparkSession, path, keys)

    @property
    def entries(self) -> DataFrame:
        """All keys and their features, without the bucket column."""
        return self.stored.drop(BUCKET_COLUMN)

    def lookup(self, request_df: DataFrame) -> DataFrame:
        """Return exactly the entries whose key is in ``request_df``, which is read repeatedly."""
        keys = self._distinct_keys(request_df)
        matched_df = self._if_few(keys, keys.count())
        return matched_df or join_lookup(self.entries, keys, self.keys, "left_semi")

    def covering(self, request_df: DataFrame) -> DataFrame:
        """Return the cheapest superset of the entries needed for a join with ``request_df``.

        A small collection is returned in full. If there are too many keys to broadcast, a Bloom
        filter is used instead, so the join's shuffle scales with the batch, not the collection.
        """
        if self.size_bytes < READ_WHOLE_BELOW_BYTES:
            return self.entries
        keys = self._distinct_keys(request_df)
        key_count = keys.count()
        return self._if_few(keys, key_count) or self._possible_entries(keys, key_count)

    def _possible_entries(self, keys: DataFrame, key_count: int) -> DataFrame:
        cast_keys = (
            F.col(key).try_cast(self.stored.schema[key].dataType) for key in self.keys
        )
        return KeyBloomFilter.of(keys.select(*cast_keys), key_count).possible(
            self.entries
        )

    def _distinct_keys(self, request_df: DataFrame) -> DataFrame:
        return drop_null_keys(request_df.select(*self.keys), self.keys).distinct()

    def _if_few(self, keys: DataFrame, key_count: int) -> DataFrame | None:
        """Look up entries with a broadcast semi join, or return None if there are too many keys."""
        if key_count > MAX_KEYS_TO_BROADCAST:
            return None
        return self._entries_near(keys).join(
            F.broadcast(keys), list(self.keys), "left_semi"
        )

    def _entries_near(self, keys: DataFrame) -> DataFrame:
        """Prune buckets and row groups by the first key, if it has few enough distinct values."""
        first_key = self.keys[0]
        key_buckets_df = keys.select(
            first_key, _hash_bucket(first_key, self.buckets)
        ).distinct()
        key_buckets = key_buckets_df.take(MAX_KEYS_IN_FILTER + 1)
        if len(key_buckets) > MAX_KEYS_IN_FILTER:
            return self.entries
        ids = {id_ for id_, _ in key_buckets}
        buckets = {bucket for _, bucket in key_buckets}
        pruned_df = self.stored.filter(_isin_ids(BUCKET_COLUMN, buckets)).drop(
            BUCKET_COLUMN
        )
        return pruned_df.filter(_isin_ids(first_key, ids))


def compute_bucket_count(row_count: int, rows_per_bucket: int | None = None) -> int:
    """Return the number of buckets for a collection of at most ``row_count`` rows."""
    return min(1 + row_count // (rows_per_bucket or ROWS_PER_BUCKET), MAX_BUCKETS)


def _isin_ids(column: str, ids: set[int]) -> Column:
    """Build an ``IN`` predicate, avoiding the JVM call per id that ``isin`` makes."""
    return (
        F.expr(f"{column} IN ({', '.join(f'{id_:d}' for id_ in ids)})")
        if ids
        else F.lit(False)
    )


def _hash_bucket(key: str, buckets: int) -> Column:
    return F.pmod(F.xxhash64(F.col(key).cast("bigint")), F.lit(buckets))


@dataclass(frozen=True)
class FeatureVersion:
    """One published version of the user, product and pair collections."""

    collections: Mapping[str, Collection]

    @classmethod
    def write(
        cls, tables: Mapping[str, DataFrame], folder: str, buckets: Mapping[str, int]
    ) -> Self:
        """Write the three feature tables to a new folder."""

        def write_collection(name: str) -> Collection:
            keys = FEATURE_TABLE_KEYS[name]
            return Collection.write(
                tables[name], f"{folder}/{name}", keys, buckets[name]
            )

        spark = tables["user_features"].sparkSession
        return cls(
            map_concurrently(
                spark, write_collection, {name: name for name in FEATURE_TABLE_KEYS}
            )
        )

    def enrich(self, items: DataFrame) -> DataFrame:
        """Join the 17 model features to items, filling missing values with training defaults."""
        enriched_df = items
        for collection in self.collections.values():
            enriched_df = join_lookup(
                enriched_df, collection.covering(items), collection.keys
            )
        return fill_defaults(enriched_df, FEATURE_DEFAULTS)


class FeatureStore:
    """Versioned storage for the three feature tables.

    Each version is published atomically, and a stream stays pinned to the version it started
    with, so it never mixes old and new features.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._log = CommitLog(spark, path)

    def publish(
        self, tables: Mapping[str, DataFrame], rows_per_bucket: int = ROWS_PER_BUCKET
    ) -> dict[str, int]:
        """Replace all three collections, dropping rows with null keys, and return the row counts.

        Fails on duplicate keys, in which case the previous version stays current.
        """
        entries = keyed_entries(tables)
        row_counts = validate_and_count_entries(entries)
        buckets = {
            name: compute_bucket_count(count, rows_per_bucket)
            for name, count in row_counts.items()
        }
        with self._log.commit("features") as folder:
            FeatureVersion.write(entries, folder, buckets)
        return row_counts

    def current(self) -> FeatureVersion:
        """Return the latest published version."""
        folder = self._log.latest().folder
        return FeatureVersion(
            {
                name: Collection.open(self.spark, f"{folder}/{name}", keys)
                for name, keys in FEATURE_TABLE_KEYS.items()
            }
        )


def keyed_entries(tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Drop rows with a null in any key column from the three feature tables."""
    return {
        name: drop_null_keys(tables[name], keys)
        for name, keys in FEATURE_TABLE_KEYS.items()
    }


def validate_and_count_entries(tables: Mapping[str, DataFrame]) -> dict[str, int]:
    """Return the row count of each feature table, raising ``ValueError`` on duplicate keys."""
    key_dfs = {
        name: df.select(*FEATURE_TABLE_KEYS[name]) for name, df in tables.items()
    }
    audits = summarize_tables(
        key_dfs, lambda df: count_duplicate_keys(df, df.columns)
    ).collect()
    for audit in audits:
        if audit.repeated_keys:
            raise ValueError(
                f"{audit.table_name} has {audit.repeated_keys} repeated keys"
            )
    return {audit.table_name: audit.row_count for audit in audits}
