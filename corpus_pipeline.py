"""Turn raw documents into packed training sequences: filter, deduplicate, mix and pack.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All
but the last return only the columns of ``documents``. Rows with a null id are dropped, null text is
treated as empty, and an empty input produces an empty result.
"""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartcast.llm.corpus import WORD, read_documents
from cartcast.llm.jaccard_join import drop_near_duplicates
from cartcast.llm.line_dedup import TemplateRules, drop_template_lines
from cartcast.llm.mixing import mix_sources
from cartcast.llm.packing import pack_documents
from cartcast.llm.quality import filter_quality
from cartcast.llm.queries import TRAINING_MIXTURE
from cartcast.llm.steps import stored

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")

# Count near-duplicates of an article as one document, so its lines aren't removed as boilerplate.
# The next stage then keeps a single copy.
LINE_RULES = TemplateRules(spare_near_copies=True)

# Limit to one epoch, because repeating documents would undo the deduplication.
RECIPE = replace(TRAINING_MIXTURE, corpus_share=0.8, max_epochs=1)


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents, such as empty ones. Duplicate rows pass or fail together."""
    return filter_quality(docs).select(*DOCUMENT_COLUMNS)


def drop_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove recurring template lines, and drop documents left with no words as a result."""
    has_dropped_lines = F.size("dropped_lines") > 0
    n_chars = F.when(has_dropped_lines, F.length("text").cast("long")).otherwise(
        F.col("n_chars")
    )
    return (
        drop_template_lines(docs, LINE_RULES)
        .filter(~has_dropped_lines | F.col("text").rlike(WORD))
        .withColumn("n_chars", n_chars)
        .select(*DOCUMENT_COLUMNS)
    )


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate repeated rows and exact or near-duplicate texts, keeping the lowest id."""
    return drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample whole documents to match the target domain, language and source weights."""
    return mix_sources(docs, RECIPE).select(*DOCUMENT_COLUMNS)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack all rows; return one row per segment with its token ids and checksum."""
    return pack_documents(docs).withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("quality_rules", keep_good_documents),
    ("line_dedup", drop_boilerplate),
    ("jaccard_join", keep_one_per_group),
    ("source_mixing", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents`` in ``sf_dir``, materializing each result as Parquet."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
