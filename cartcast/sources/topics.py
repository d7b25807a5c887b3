"""Kafka and file-based implementations of the order topic.

Every implementation exposes messages as ``message_id``, ``sent_at``, ``arrived_at`` and
``payload``, so the streaming jobs don't depend on the transport.
"""

from abc import ABC, abstractmethod
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from cartcast.schema import MESSAGES_SCHEMA
from cartcast.sources.scratch import new_scratch_path

# Default rate limits per micro-batch: one million messages from files, 200 from a live topic.
FILES_PER_BATCH = 100
MESSAGES_PER_FILE = 10_000
MESSAGES_PER_BATCH = 200

LINE_NUMBER_BITS = 20
KAFKA_OFFSET_BITS = 48


class Topic(ABC):
    """Interface for producing and consuming messages."""

    @abstractmethod
    def send(self, messages_df: DataFrame) -> None:
        """Append messages to the topic."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read all messages currently in the topic as a batch DataFrame."""

    @abstractmethod
    def stream(self) -> DataFrame:
        """Read the topic as a rate-limited streaming DataFrame."""


@dataclass(frozen=True)
class FolderTopic(Topic):
    """A topic backed by the files in a directory.

    Each micro-batch reads at most ``files_per_batch`` files, oldest first, and ``send`` writes at
    most ``messages_per_file`` messages per file. With ``tolerate_loss``, a stream skips files that
    retention deleted before they were read; otherwise it fails.
    """

    spark: SparkSession
    path: str
    files_per_batch: int = FILES_PER_BATCH
    messages_per_file: int = MESSAGES_PER_FILE
    tolerate_loss: bool = False

    def at_live_rate(self) -> Self:
        """Return a copy with broker-like settings: 200 messages per batch, data loss tolerated."""
        return replace(
            self,
            files_per_batch=1,
            messages_per_file=MESSAGES_PER_BATCH,
            tolerate_loss=True,
        )

    def _appender(self, df: DataFrame) -> DataFrameWriter:
        return df.write.mode("append").option(
            "maxRecordsPerFile", self.messages_per_file
        )

    def _stream_reader(self) -> DataStreamReader:
        return self.spark.readStream.options(
            maxFilesPerTrigger=self.files_per_batch,
            ignoreMissingFiles=self.tolerate_loss,
        )


class MessageLog(FolderTopic):
    """A Parquet archive of a topic that preserves the broker's message IDs and timestamps."""

    def send(self, messages_df: DataFrame) -> None:
        self._appender(messages_df.select(*MESSAGES_SCHEMA.names)).parquet(self.path)

    def read(self) -> DataFrame:
        return self.spark.read.schema(MESSAGES_SCHEMA).parquet(self.path)

    def stream(self) -> DataFrame:
        # The file source requires a directory or glob; using a glob also supports a single file.
        parent, separator, name = self.path.rstrip("/").rpartition("/")
        return (
            self._stream_reader()
            .schema(MESSAGES_SCHEMA)
            .parquet(f"{parent}{separator}{{{name}}}")
        )

    def in_bounded_files(self, least_files: int = 1) -> Self:
        """Return this archive, or a rewritten copy if its files are too large or too few.

        A stream can't split a file across micro-batches, so a file with more than
        ``messages_per_file`` messages would bypass the rate limit.
        """
        messages_df = self.read()
        if messages_df.filter(
            F.col("_metadata.row_index") >= self.messages_per_file
        ).isEmpty():
            if len(messages_df.inputFiles()) >= least_files:
                return self
            messages_df = messages_df.repartition(least_files)
        archive_copy = replace(self, path=new_scratch_path(self.spark, "topic"))
        archive_copy.send(messages_df)
        return archive_copy


class JsonLinesFolder(FolderTopic):
    """A topic backed by UTF-8 text files with one payload per line.

    Each file must be small enough to read whole. The arrival time is the file's modification time,
    and message IDs combine a hash of the file name with the line number.
    """

    def send(self, messages_df: DataFrame) -> None:
        self._appender(messages_df.select("payload")).text(self.path)

    def read(self) -> DataFrame:
        return _parse_text_files(self.spark.read.text(self.path, wholetext=True))

    def stream(self) -> DataFrame:
        return _parse_text_files(self._stream_reader().text(self.path, wholetext=True))


def _parse_text_files(files_df: DataFrame) -> DataFrame:
    file_name_hash = F.shiftrightunsigned(
        F.xxhash64("_metadata.file_name"), LINE_NUMBER_BITS + 2
    )
    lines_df = files_df.select(
        F.shiftleft(file_name_hash, LINE_NUMBER_BITS).alias("first_id"),
        F.col("_metadata.file_modification_time").alias("sent_at"),
        F.posexplode(F.split(F.regexp_replace("value", r"\r?\n\z", ""), r"\r?\n")),
    )
    return lines_df.select(
        (F.col("first_id") + F.col("pos")).alias("message_id"),
        "sent_at",
        F.col("sent_at").alias("arrived_at"),
        F.col("col").alias("payload"),
    )


@dataclass(frozen=True)
class KafkaTopic(Topic):
    """A Kafka topic. Requires the Spark Kafka connector on the classpath.

    A new stream starts from the latest offsets, or the earliest if ``from_newest`` is false. It
    skips messages that the broker has deleted instead of failing on data loss.
    """

    spark: SparkSession
    servers: str
    name: str
    messages_per_batch: int = MESSAGES_PER_BATCH
    from_newest: bool = True

    def send(self, messages_df: DataFrame) -> None:
        writer = messages_df.select(F.col("payload").alias("value")).write.format(
            "kafka"
        )
        writer.option("kafka.bootstrap.servers", self.servers).option(
            "topic", self.name
        ).save()

    def read(self) -> DataFrame:
        reader = self.spark.read.format("kafka").options(**self._subscription())
        return parse_kafka_records(reader.load())

    def stream(self) -> DataFrame:
        reader = self.spark.readStream.format("kafka").options(**self.stream_options())
        return parse_kafka_records(reader.load())

    def stream_options(self) -> dict[str, str]:
        """Return the Kafka source options for a streaming read."""
        return {
            **self._subscription(),
            "startingOffsets": "latest" if self.from_newest else "earliest",
            "maxOffsetsPerTrigger": str(self.messages_per_batch),
            "failOnDataLoss": "false",
        }

    def _subscription(self) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.servers, "subscribe": self.name}


def parse_kafka_records(records_df: DataFrame) -> DataFrame:
    """Convert Kafka records to the message schema.

    The message ID combines partition and offset. A Kafka record has only one timestamp, which is
    used for both ``sent_at`` and ``arrived_at``.
    """
    partition_prefix = F.shiftleft(F.col("partition").cast("bigint"), KAFKA_OFFSET_BITS)
    return records_df.select(
        (partition_prefix + F.col("offset")).alias("message_id"),
        F.col("timestamp").alias("sent_at"),
        F.col("timestamp").alias("arrived_at"),
        F.col("value").cast("string").alias("payload"),
    )


def open_topic(
    spark: SparkSession,
    uri: str,
    batch_limit: int | None = None,
    from_newest: bool = True,
) -> Topic:
    """Open the topic at ``kafka://SERVERS/TOPIC``, ``archive:FOLDER`` or a JSON Lines directory.

    ``batch_limit`` is the maximum number of messages (Kafka) or files (otherwise) per micro-batch.
    ``from_newest`` applies only to Kafka.
    """
    if uri.startswith("kafka://"):
        servers, name = uri.removeprefix("kafka://").split("/")
        return KafkaTopic(
            spark, servers, name, batch_limit or MESSAGES_PER_BATCH, from_newest
        )
    topic_cls = MessageLog if uri.startswith("archive:") else JsonLinesFolder
    return topic_cls(
        spark, uri.removeprefix("archive:"), batch_limit or FILES_PER_BATCH
    )
