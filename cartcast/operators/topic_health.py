"""Topic health metrics derived from the broker log: offset gaps and consumer lag."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartcast.functions.clock import period_start

OFFSETS_PER_BLOCK = 1 << 20


def find_offset_gaps(
    records: DataFrame, block_size: int = OFFSETS_PER_BLOCK
) -> DataFrame:
    """Return one row per range of missing offsets between two records of a topic partition.

    ``resumed_at`` is the arrival time of the first record after the gap, or the earliest arrival
    if that offset is duplicated. Offsets are sorted within blocks, and each block is joined to the
    previous block's last offset, so even a heavily skewed partition is spread over many tasks.
    """
    offsets = (
        records.withColumn("block", F.expr(f"log_offset div {block_size}"))
        .repartition("partition_id", "block")
        .groupBy("partition_id", "block", "log_offset")
        .agg(F.min("arrived_at").alias("resumed_at"))
    )
    partition_window = Window.partitionBy("partition_id").orderBy("block")
    previous_block_ends = (
        offsets.groupBy("partition_id", "block")
        .agg(F.max("log_offset").alias("last"))
        .select(
            "partition_id",
            "block",
            F.lag("last").over(partition_window).alias("carried"),
        )
    )
    block_window = Window.partitionBy("partition_id", "block").orderBy("log_offset")
    first_missing = F.coalesce("previous", "carried") + 1
    return (
        offsets.withColumn("previous", F.lag("log_offset").over(block_window))
        .join(previous_block_ends, ["partition_id", "block"])
        .select(
            "partition_id",
            first_missing.alias("first_missing_offset"),
            (F.col("log_offset") - first_missing).alias("dropped_records"),
            "resumed_at",
        )
        .filter(F.col("dropped_records") > 0)
    )


def compute_consumer_backlog(
    records: DataFrame, batch_limit: int, every: int
) -> DataFrame:
    """Compute the backlog of a consumer that reads ``batch_limit`` records every ``every`` seconds.

    Returns one row per time slot with arrivals. ``waiting`` is the backlog at the end of the slot,
    and ``lag_seconds`` is the time from then until the batch that reads its last record. The
    backlog is the maximum excess of arrivals over capacity since any earlier slot. The
    unpartitioned window sorts only per-slot counts, so its size depends on the log's time span,
    not on its volume.
    """
    slots = records.groupBy(
        period_start(F.col("arrived_at"), every).alias("slot_start")
    ).agg(F.count("*").alias("arrived"))
    window = Window.orderBy("slot_start").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    capacity = F.expr(f"unix_seconds(slot_start) div {every}") * batch_limit
    min_prior_excess = F.min(F.col("excess") - F.col("arrived")).over(window)
    return (
        slots.withColumn("excess", F.sum("arrived").over(window) - capacity)
        .select(
            "slot_start",
            "arrived",
            (F.col("excess") - min_prior_excess).alias("waiting"),
        )
        .withColumn("lag_seconds", F.expr(f"(waiting - 1) div {batch_limit}") * every)
    )
