"""Corpus readers and column expressions shared by several operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartcast.sources.shop import get_input_path

WORD = r"[^\x20\x09-\x0D]+"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``documents`` table from ``data_dir``."""
    return spark.read.parquet(get_input_path(data_dir, "documents"))


def read_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``embeddings`` table from ``data_dir``."""
    return spark.read.parquet(get_input_path(data_dir, "embeddings"))


def drop_null_ids(docs: DataFrame) -> DataFrame:
    """Drop rows with a null ``doc_id``."""
    return docs.filter(F.col("doc_id").isNotNull())


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by the empty string."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, dropping null ids and replacing null text with ``""``."""
    return drop_null_ids(docs).select(
        F.col("doc_id").cast("long"), text_or_empty().alias("text")
    )


def text_digest() -> Column:
    """Return a 128-bit hash of ``text``, used to group duplicates without shuffling the text."""
    return F.unhex(F.substring(F.sha2(text_or_empty(), 256), 1, 32))


def words(text: Column) -> Column:
    """Split ``text`` into words on ASCII whitespace."""
    return F.regexp_extract_all(text, F.lit(WORD), 0)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row and pass it to ``body``.

    Spark otherwise re-evaluates an expression referenced in a lambda for every array element.
    """
    return F.transform(F.array(value), lambda x: body(x))[0]


def join_doc_results(docs: DataFrame, results: DataFrame) -> DataFrame:
    """Left join ``results``, which must have at most one row per ``doc_id``, onto ``docs``."""
    result_cols = [name for name in results.columns if name != "doc_id"]
    base_docs = drop_null_ids(docs).drop(*result_cols)
    return base_docs.join(results, "doc_id", "left")
