"""Replay archived messages through a streaming job, including a restart from its checkpoint."""

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql.streaming import StreamingQuery

from cartcast.sources.topics import MessageLog
from cartcast.streaming.runner import AVAILABLE_NOW

# Starts a query on a stream of messages; takes the trigger interval in seconds as ``every``.
StreamingJob = Callable[..., StreamingQuery]

# The first batch triggers immediately, so with this interval a job runs exactly one batch.
CENTURY_SECONDS = 100 * 365 * 86_400
POLL_SECONDS = 0.05


def replay_with_restart(archive: MessageLog, job: StreamingJob) -> None:
    """Run one single-file batch, stop the job, then restart it from its checkpoint to catch up."""
    topic = archive.in_bounded_files(least_files=2)
    initial_query = job(
        replace(topic, files_per_batch=1).stream(), every=CENTURY_SECONDS
    )
    try:
        while not initial_query.awaitTermination(POLL_SECONDS):
            if initial_query.lastProgress or initial_query.status["message"].startswith(
                "Waiting"
            ):
                break
    finally:
        initial_query.stop()
    job(topic.stream(), every=AVAILABLE_NOW).awaitTermination()
