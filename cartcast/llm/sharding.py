"""Shuffle a corpus into shards with a two-pass external shuffle, using built-in Spark SQL functions.

The first pass partitions records by a seeded hash into buckets that fit in a task's memory. The
second shuffles each bucket with Fisher-Yates. The concatenated buckets form a uniformly random
permutation of the corpus, which is split into shards with balanced row counts. The texts are sent
over the network once, and there is no global sort.
"""

import math
from collections.abc import Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartcast.functions.draws import SEED
from cartcast.llm.corpus import drop_null_ids, text_or_empty
from cartcast.llm.steps import stored
from cartcast.operators.ranking import with_running_total

BUCKET_BYTES = 32 << 20

# Memory overhead per record, excluding its text.
RECORD_BYTES = 200
BUCKETS_PER_BLOCK = 4096


def shuffle_into_shards(
    docs_df: DataFrame,
    shards: int,
    seed: int = SEED,
    bucket_bytes: int = BUCKET_BYTES,
    keys: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Assign each row a zero-based ``shard`` and a contiguous, zero-based ``slot`` within it.

    Shard row counts differ by at most one. The order depends on the rows and the arguments, not on
    the input partitioning, so task retries are deterministic. Rows are bucketed by ``keys``, so
    duplicate texts do not cause skew. Null texts and duplicate rows get slots like any other row,
    but rows with equal keys share a bucket: add ``epoch`` to the keys when sharding a mixture.
    """
    if shards < 1:
        raise ValueError("shards must be at least 1")
    docs_df = drop_null_ids(docs_df).drop("shard", "slot")
    record_size = F.octet_length(text_or_empty()).cast("long") + RECORD_BYTES
    num_rows, total_bytes = docs_df.agg(F.count("*"), F.sum(record_size)).first()
    num_buckets = max(shards, math.ceil((total_bytes or 0) / bucket_bytes))

    bucketed_df = docs_df.select(
        F.pmod(F.xxhash64(F.lit(seed), *keys), F.lit(num_buckets))
        .cast("int")
        .alias("bucket"),
        F.struct("*").alias("record"),
    )

    def compare_records(left: Column, right: Column) -> Column:
        a, b = (
            F.struct(*(r[name].alias(name) for name in [*keys, "text"]))
            for r in (left, right)
        )
        return F.when(a < b, -1).when(a > b, 1).otherwise(0)

    # Spark's shuffle() is Fisher-Yates, seeded with the seed plus the partition id (the bucket here).
    sorted_records = F.array_sort(F.collect_list("record"), compare_records)
    shuffled_df = (
        bucketed_df.repartitionById(num_buckets, "bucket")
        .groupBy("bucket")
        .agg(sorted_records.alias("records"))
        .select("bucket", F.shuffle("records", seed).alias("records"))
    )
    positioned_df = (
        shuffled_df.join(_compute_bucket_offsets(bucketed_df), "bucket")
        .select("first", F.posexplode("records").alias("place", "record"))
        .select("record", (F.col("first") + F.col("place")).alias("position"))
        .withColumn("shard", F.expr(f"position * {shards} div {max(num_rows, 1)}"))
    )
    shard_start = F.expr(f"(shard * {num_rows} + {shards - 1}) div {shards}")
    return positioned_df.select(
        "record.*",
        F.col("shard").cast("int"),
        (F.col("position") - shard_start).alias("slot"),
    )


def write_shards(
    docs_df: DataFrame, path: str, shards: int, **options: Any
) -> DataFrame:
    """Write the shuffled corpus to a new directory, partitioned by shard, and read it back.

    Each bucket is written in slot order by the task that shuffled it. ``options`` are passed to
    ``shuffle_into_shards``.
    """
    sharded_df = shuffle_into_shards(docs_df, shards, **options)
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )
    return docs_df.sparkSession.read.schema(sharded_df.schema).parquet(path)


def _compute_bucket_offsets(bucketed_df: DataFrame) -> DataFrame:
    """Return the global offset of each bucket's ``first`` record, reading only the key columns."""
    bucket_sizes_df = stored(bucketed_df.groupBy("bucket").count(), "bucket_sizes")
    block_id = F.floor(F.col("bucket") / BUCKETS_PER_BLOCK)
    end_offsets_df = with_running_total(
        bucket_sizes_df.withColumn("all", F.lit(0)),
        "all",
        "bucket",
        block_id,
        "count",
        "end",
    )
    start_offsets_df = end_offsets_df.select(
        "bucket", (F.col("end") - F.col("count")).alias("first")
    )
    return stored(start_offsets_df, "bucket_starts")
