"""Small test corpora. All text is synthetic."""

import random
import re
from collections.abc import Iterable, Sequence

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartcast.schema import BIGINT, STRING, make_schema
from cartcast.session import create_small_df

DOCUMENT_SCHEMA = make_schema(doc_id=BIGINT, text=STRING, lang=STRING, source=STRING)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "  Two  words \n",
    "naïve café 日本語 😀 no break em space next\u0085line nul\0byte unit\x1fsep",
    "x" * 3_000,
    "la " * 400,
]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(
    num_words: int, seed: int, alphabet: str = "abcdefghé", lengths: range = range(3, 8)
) -> str:
    """Generate ``num_words`` random words separated by spaces."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.choice(lengths))) for _ in range(num_words)
    )


def apply_random_edits(text: str, num_edits: int, seed: int) -> str:
    """Return the text with words randomly replaced, inserted or deleted."""
    rng, words = random.Random(seed), text.split(" ")
    for edit_index in range(num_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + rng.randint(0, 1)] = [
            f"edit{seed}x{edit_index}"
        ] * rng.randint(0, 1)
    return " ".join(words)


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a three-partition DataFrame from ``(doc_id, text[, lang, source])`` rows."""
    padded_rows = [(*row, "en", "src0")[:4] if len(row) == 2 else row for row in rows]
    return create_small_df(spark, padded_rows, DOCUMENT_SCHEMA).coalesce(3)


def with_conflicting_columns(docs: DataFrame, column_names: str) -> DataFrame:
    """Add map columns, which can't be sorted or grouped, under names operators use internally."""
    return docs.withColumns(
        dict.fromkeys(column_names.split(), F.create_map(F.lit("a"), F.lit(1)))
    )


def load_texts(data_dir: str) -> dict[int, str]:
    table = pq.read_table(f"{data_dir}/documents.parquet").to_pydict()
    return dict(zip(table["doc_id"], table["text"], strict=True))
