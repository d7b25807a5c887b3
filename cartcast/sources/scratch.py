"""Scratch storage that is shared by all executors and survives executor loss."""

import tempfile
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from cartcast.sources.filesystem import make_temporary_folder, qualify_path

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, which MLlib's checkpoints then use as well.

    A local session without the setting gets a temporary folder. On a cluster such a folder would
    exist on one machine only, so there the setting is required.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="cartcast-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, name: str) -> str:
    """Return a unique path under the checkpoint directory that is deleted on application exit."""
    return (
        f"{make_temporary_folder(spark, get_checkpoint_dir(spark), 'cartcast-')}/{name}"
    )


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write a DataFrame to scratch storage as Parquet and read it back.

    This truncates the lineage without relying on executor-local storage. It also gives the planner
    accurate size statistics, so the table is broadcast in joins if and only if it is small.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def materialize_bucketed(df: DataFrame, name: str, key: str, buckets: int) -> DataFrame:
    """Like ``materialize``, but bucket by ``key`` so joins and aggregations on it avoid a shuffle.

    Spark reads bucketing metadata from the catalog, so the table is registered there until it has
    been resolved, then dropped.
    """
    spark = df.sparkSession
    table = f"spark_catalog.default.cartcast_{uuid4().hex}"
    writer = df.repartition(buckets, key).write.bucketBy(buckets, key).sortBy(key)
    writer.saveAsTable(
        table, format="parquet", path=qualify_path(spark, new_scratch_path(spark, name))
    )
    try:
        return spark.table(table).toDF(*df.columns)
    finally:
        spark.sql(f"DROP TABLE {table}")


def checkpoint_df(df: DataFrame) -> DataFrame:
    """Like ``materialize``, but preserve partitioning and sort order within partitions."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()
