"""Queries that run the corpus operators with production settings on the tables in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartcast.llm.corpus import read_documents, read_embeddings, text_or_empty, words
from cartcast.llm.jaccard_join import JaccardJoin
from cartcast.llm.line_dedup import drop_template_lines
from cartcast.llm.mixing import Recipe, select_mixture
from cartcast.llm.neighbours import VectorIndex
from cartcast.llm.packing import pack_documents
from cartcast.llm.quality import evaluate_quality
from cartcast.llm.sharding import write_shards
from cartcast.llm.substring_dedup import remove_repeated_passages
from cartcast.llm.suffix_dedup import remove_repeated_bytes
from cartcast.sources.scratch import new_scratch_path

NUM_SHARDS = 24
QUERY_ID_STRIDE = 50

# Sources are named src0 to src19. The mixture upweights curated sources relative to web crawls.
DOMAIN_SOURCES = {
    "web": range(0, 12),
    "books": range(12, 17),
    "encyclopedias": range(17, 20),
}
TRAINING_MIXTURE = Recipe(
    domains={
        f"src{n}": domain
        for domain, source_ids in DOMAIN_SOURCES.items()
        for n in source_ids
    },
    domain_weights={"web": 5.0, "books": 3.0, "encyclopedias": 2.0},
    lang_weights={"en": 3.0, "de": 1.0, "es": 1.0, "fr": 1.0},
    max_epochs=2,
)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each document against the quality thresholds for its language and source."""
    return evaluate_quality(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        F.array_join("outliers", ",").alias("outliers"),
    )


def shard_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents as 24 shuffled shards with balanced row counts and return a manifest."""
    shards_df = write_shards(
        read_documents(spark, data_dir), new_scratch_path(spark, "shards"), NUM_SHARDS
    )
    text_bytes = text_or_empty().cast("binary")
    id_size = 8
    return shards_df.select(
        "doc_id",
        (F.length(text_bytes).cast("long") + id_size).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def passage_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-word windows that also occur in an earlier document, and hash the remaining text."""
    deduplicated_df = remove_repeated_passages(read_documents(spark, data_dir))
    return deduplicated_df.withColumn("kept", words(text_or_empty())).select(
        "doc_id",
        (F.size("kept") + _removed_length()).alias("n_words"),
        _removed_length().alias("n_removed"),
        F.sha2(F.concat_ws(" ", "kept"), 256).alias("kept_sha256"),
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select documents and epochs for a corpus-sized mixture according to the target weights."""
    return select_mixture(read_documents(spark, data_dir), TRAINING_MIXTURE)


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack the documents into sequences of 2,048 tokens and return the position of each piece."""
    pieces_df = pack_documents(read_documents(spark, data_dir))
    return pieces_df.withColumn("ids", F.crc32("ids")).withColumnRenamed(
        "ids", "ids_crc32"
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of documents with Jaccard similarity >= 0.75 on 5-word shingles."""
    return JaccardJoin(read_documents(spark, data_dir)).components()


def repeated_byte_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove every 200-byte substring that repeats in the corpus, and hash the remaining bytes."""
    return remove_repeated_bytes(read_documents(spark, data_dir)).select(
        "doc_id",
        (F.length("kept_bytes") + _removed_length()).alias("n_bytes"),
        _removed_length().alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the five nearest neighbours of each id that is a multiple of 50."""
    embeddings_df = read_embeddings(spark, data_dir)
    queries_df = embeddings_df.filter(F.col("vec_id") % QUERY_ID_STRIDE == 0)
    return VectorIndex.build(embeddings_df).nearest(queries_df)


def boilerplate_free_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines whose template occurs in at least five texts; return the texts and removed lines."""
    return drop_template_lines(read_documents(spark, data_dir)).select(
        "doc_id",
        "text",
        F.size("dropped_lines").cast("long").alias("n_removed"),
        F.col("dropped_lines.line").alias("removed_lines"),
        F.col("dropped_lines.template").alias("templates"),
    )


def _removed_length() -> Column:
    zero = F.lit(0).cast("long")
    return F.aggregate("removed", zero, lambda acc, span: acc + span.end - span.start)
