"""Helpers for materializing and joining the intermediate tables of multi-step operators."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from cartcast.sources.scratch import new_scratch_path

SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(df: DataFrame, step_name: str) -> DataFrame:
    """Checkpoint a step's result as Parquet in the shared scratch directory and read it back.

    This truncates the lineage, so later steps survive the loss of any executor. The step's shuffle
    files are cleaned up immediately, so a job only needs enough disk for its largest step.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, step_name)
    with _shuffle_cleanup_enabled(spark):
        df.write.parquet(path, compression="zstd")
    return spark.read.schema(df.schema).parquet(path)


def never_broadcast(results_df: DataFrame) -> DataFrame:
    """Hint a shuffle hash join for a table of per-document results, regardless of its size.

    The table grows with the corpus, and its arrays take far more memory than the compressed files
    that Spark bases its size estimate on. A hash join also avoids sorting the texts.
    """
    return results_df.hint("shuffle_hash")


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    previous_value = spark.conf.get(SHUFFLE_CLEANUP_CONF)
    spark.conf.set(SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_CONF, previous_value)
