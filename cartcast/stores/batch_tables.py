"""Parquet tables with idempotent, exactly-once micro-batch writes."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cartcast.operators.key_filter import split_by_keys
from cartcast.session import create_small_df
from cartcast.sources import filesystem
from cartcast.stores.commits import EMPTY_COMMIT, Commit, CommitLog

COMPACT_AFTER_BATCHES = 64
FILTER_FROM_BYTES = 2**20
SNAPSHOT_CHANGE_RATIO = 0.25

MergeFunction = Callable[[DataFrame], DataFrame]


class BatchTable:
    """An append-only table that ignores batch IDs it has already committed.

    Each commit records the ranges of committed batch IDs, so an append reads only the head commit.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self.spark = spark
        self.schema = schema
        self._log = CommitLog(spark, path)

    @property
    def checkpoint(self) -> str:
        """The checkpoint location for the streaming query that writes to this table.

        Batch IDs restart with each new checkpoint, so the table and its checkpoint must be kept
        or deleted together.
        """
        return f"{self._log.root}/checkpoint"

    def exists(self) -> bool:
        """Return whether the table has any commits."""
        return self._log.head() is not EMPTY_COMMIT

    def has(self, batch_id: int) -> bool:
        """Return whether the batch has been committed."""
        return _contains_batch(self._log.head(), batch_id)

    def add(self, batch_id: int, batch_df: DataFrame) -> None:
        """Append a batch unless it has already been committed."""
        head = self._log.head()
        if not _contains_batch(head, batch_id):
            self._write(
                f"batch-{batch_id}",
                batch_df,
                head,
                batches=_add_batch_to_ranges(head, batch_id),
            )

    def read(self) -> DataFrame:
        """Read the current table version; later batches don't affect the returned DataFrame."""
        return self._scan(self._log.commits())

    def _write(self, tag: str, df: DataFrame, parent: Commit, **state: object) -> None:
        with self._log.commit(tag, parent, **state) as data_dir:
            df.select(*self.schema.names).write.parquet(data_dir)

    def _scan(self, commits: Sequence[Commit]) -> DataFrame:
        if not commits:
            return create_small_df(self.spark, [], self.schema)
        return self.spark.read.schema(self.schema).parquet(
            *(commit.folder for commit in commits)
        )


def _contains_batch(commit: Commit, batch_id: int) -> bool:
    return any(
        first <= batch_id <= last for first, last in commit.state.get("batches", [])
    )


def _add_batch_to_ranges(commit: Commit, batch_id: int) -> list[list[int]]:
    ranges: list[list[int]] = []
    for first, last in sorted([*commit.state.get("batches", []), [batch_id, batch_id]]):
        if ranges and ranges[-1][1] + 1 == first:
            first = ranges.pop()[0]
        ranges.append([first, last])
    return ranges


class KeyedTable(BatchTable):
    """A merge-on-read table that upserts batches to keep one row per key.

    Each batch must have unique keys and is written unchanged as a delta, so write cost doesn't
    depend on table size. On read, ``merge`` reduces the rows for each key to one. Once there are
    ``compact_after`` deltas, they are compacted into a single delta, or into a new snapshot if
    their size is at least a quarter of the previous snapshot's.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        keys: Sequence[str],
        merge: MergeFunction,
        compact_after: int = COMPACT_AFTER_BATCHES,
    ):
        super().__init__(spark, path, schema)
        self.keys = list(keys)
        self._merge = merge
        self._compact_after = compact_after

    def add(self, batch_id: int, batch_df: DataFrame) -> None:
        """Upsert a batch unless it has already been committed, then compact if needed."""
        super().add(batch_id, batch_df)
        head = self._log.head()
        if len(_get_delta_commit_numbers(head)) < self._compact_after:
            return
        snapshot, deltas = self._parts(head)
        if self._bytes(deltas) >= SNAPSHOT_CHANGE_RATIO * self._bytes(snapshot):
            self._write_snapshot(self._as_of(head), head)
        else:
            merged_df = self._merge(self._scan(deltas))
            self._write("merged", merged_df, head, first_change=head.number + 1)

    def start_from(self, df: DataFrame) -> None:
        """Write the initial snapshot, or do nothing if the table already exists."""
        if not self.exists():
            self._write_snapshot(df, EMPTY_COMMIT)

    def rewrite(self, transform: Callable[[DataFrame], DataFrame]) -> None:
        """Overwrite the table with ``transform`` applied to it; fail on a concurrent commit."""
        head = self._log.head()
        self._write_snapshot(transform(self._as_of(head)), head)

    def read(self) -> DataFrame:
        """Return one row per key. Snapshot rows with no matching delta bypass the merge.

        A large snapshot is split with a map-side key filter, so few of its rows are shuffled.
        """
        return self._as_of(self._log.head())

    def superseded_folders(self) -> list[str]:
        """List the data directories that are no longer read, which a retention job may delete."""
        head = self._log.head()
        snapshot_dirs = {commit.folder for commit in self._parts(head)[0]}
        older_dirs = self._log.folders_before(_get_delta_commit_numbers(head).start)
        return [folder for folder in older_dirs if folder not in snapshot_dirs]

    def _write_snapshot(self, df: DataFrame, parent: Commit) -> None:
        commit_number = parent.number + 1
        self._write(
            "snapshot",
            df,
            parent,
            snapshot=commit_number,
            first_change=commit_number + 1,
        )

    def _as_of(self, head: Commit) -> DataFrame:
        snapshot, deltas = self._parts(head)
        if len(snapshot + deltas) <= 1:
            return self._scan(snapshot + deltas)
        delta_df = self._scan(deltas)
        if not snapshot:
            return self._merge(delta_df).select(*self.schema.names)
        snapshot_df = self._scan(snapshot)
        delta_keys_df = delta_df.select(*self.keys)
        if self._bytes(snapshot) >= max(FILTER_FROM_BYTES, self._bytes(deltas)):
            matched_df, unmatched_df = split_by_keys(snapshot_df, delta_keys_df)
        else:
            matched_df = snapshot_df.join(delta_keys_df, self.keys, "left_semi")
            unmatched_df = snapshot_df.join(delta_keys_df, self.keys, "left_anti")
        merged_df = self._merge(matched_df.unionByName(delta_df))
        return unmatched_df.unionByName(merged_df).select(*self.schema.names)

    def _parts(self, head: Commit) -> tuple[list[Commit], list[Commit]]:
        """Return the latest snapshot commit, if any, and the delta commits to apply to it."""
        snapshot = (
            [self._log.get(head.state["snapshot"])] if "snapshot" in head.state else []
        )
        return snapshot, [
            self._log.get(number) for number in _get_delta_commit_numbers(head)
        ]

    def _bytes(self, commits: Sequence[Commit]) -> int:
        return sum(
            filesystem.get_total_bytes(self.spark, commit.folder) for commit in commits
        )


def _get_delta_commit_numbers(head: Commit) -> range:
    return range(head.state.get("first_change", 0), head.number + 1)


def merge_by_max_version(keys: Sequence[str], *version_cols: str) -> MergeFunction:
    """Return a merge function that keeps the row with the highest ``version_cols`` per key."""

    def merge(df: DataFrame) -> DataFrame:
        latest_row = F.max_by(F.struct(*df.columns), F.struct(*version_cols)).alias(
            "winner"
        )
        return df.groupBy(*keys).agg(latest_row).select("winner.*")

    return merge


def merge_by_sum(keys: Sequence[str]) -> MergeFunction:
    """Return a merge function that sums all non-key columns per key."""

    def merge(df: DataFrame) -> DataFrame:
        value_cols = [name for name in df.columns if name not in keys]
        return df.groupBy(*keys).agg(*(F.sum(name).alias(name) for name in value_cols))

    return merge
