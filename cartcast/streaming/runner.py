"""Helpers for running ``foreachBatch`` streaming queries."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from cartcast.sources import filesystem
from cartcast.sources.topics import FolderTopic

TRIGGER_SECONDS = 7
ALL_FILES = 2**31 - 1

# Pass as ``every`` to use the available-now trigger: process all available data, then stop.
AVAILABLE_NOW = None

BatchHandler = Callable[[DataFrame, int], None]


def start_stream(
    stream_df: DataFrame,
    handle_batch: BatchHandler,
    checkpoint: str,
    every: int | None = TRIGGER_SECONDS,
    output_mode: str = "append",
) -> StreamingQuery:
    """Trigger a micro-batch every ``every`` seconds, resuming from the checkpoint.

    An error in the handler stops the query before the batch is committed, so a restart replays
    that batch with the same batch id.
    """
    writer = stream_df.writeStream.foreachBatch(handle_batch).outputMode(output_mode)
    if every is AVAILABLE_NOW:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=f"{every} seconds")
    return writer.option("checkpointLocation", checkpoint).start()


def skip_backlog(topic: FolderTopic, checkpoint: str) -> None:
    """Make a new file stream start after the latest message, as a Kafka stream does.

    Existing files are marked as processed without being read. A stream that already has a
    checkpoint resumes from it as usual.
    """
    if not filesystem.exists(topic.spark, checkpoint):
        backlog_df = replace(topic, files_per_batch=ALL_FILES).stream()
        start_stream(
            backlog_df, lambda batch, batch_id: None, checkpoint, AVAILABLE_NOW
        ).awaitTermination()


@contextmanager
def cached(batch: DataFrame) -> Iterator[DataFrame]:
    """Persist a micro-batch for reuse within the block, and unpersist it on exit."""
    try:
        yield batch.persist()
    finally:
        batch.unpersist()
