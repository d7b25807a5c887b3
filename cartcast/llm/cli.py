"""Prepare a text corpus: each command reads a Parquet table and writes to a new folder."""

import argparse
import json
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartcast.llm.jaccard_join import drop_near_duplicates
from cartcast.llm.line_dedup import TemplateRules, drop_template_lines
from cartcast.llm.mixing import Recipe, mix_sources
from cartcast.llm.neighbours import Search, VectorIndex
from cartcast.llm.packing import Packing, assemble_sequences, pack_documents
from cartcast.llm.quality import QualityRules, filter_quality
from cartcast.llm.secret_scan import scan_secrets
from cartcast.llm.sharding import write_shards
from cartcast.llm.substring_dedup import remove_repeated_passages
from cartcast.llm.suffix_dedup import remove_repeated_bytes
from cartcast.session import session_builder
from cartcast.sources import filesystem


def quality(docs: DataFrame, output: str, **rules: float) -> None:
    """Keep the documents that are no outliers of their language and source."""
    filter_quality(docs, QualityRules(**rules)).write.parquet(output)


def secrets(docs: DataFrame, output: str) -> None:
    """List the kind and place of every credential, without repeating it."""
    scan_secrets(docs).select("doc_id", F.inline("secrets")).write.parquet(output)


def boilerplate(docs: DataFrame, output: str, **rules: int) -> None:
    """Drop the lines whose template recurs across documents."""
    drop_template_lines(docs, TemplateRules(**rules)).write.parquet(output)


def near_duplicates(docs: DataFrame, output: str, **settings: float) -> None:
    """Keep one document of each group of copies and near copies."""
    drop_near_duplicates(docs, **settings).write.parquet(output)


def passages(docs: DataFrame, output: str, **settings: int) -> None:
    """Cut out the passages that an earlier document has too."""
    remove_repeated_passages(docs, **settings).write.parquet(output)


def repeats(docs: DataFrame, output: str, **settings: int) -> None:
    """Cut out every occurrence of a long byte string that occurs twice."""
    remove_repeated_bytes(docs, **settings).drop("kept_bytes").write.parquet(output)


def mix(docs: DataFrame, output: str, recipe: Path) -> None:
    """Mix the sources by a recipe: a JSON file of weights, budget and epochs."""
    mix_sources(docs, Recipe(**json.loads(recipe.read_text("utf-8")))).write.parquet(
        output
    )


def pack(
    docs: DataFrame, output: str, tokenizer: str | None = None, **settings: int
) -> None:
    """Tokenize the documents and fill training sequences with similar ones."""
    packing = Packing(**settings)
    assemble_sequences(pack_documents(docs, packing, tokenizer), packing).write.parquet(
        output
    )


def shard(docs: DataFrame, output: str, shards: int, **settings: int) -> None:
    """Shuffle the documents, or the epochs of a mixture, into shards of equal row counts."""
    keys = [name for name in ("doc_id", "epoch") if name in docs.columns]
    write_shards(docs, output, shards, keys=keys, **settings)


def index(vectors: DataFrame, output: str, **settings: float) -> None:
    """Index embeddings once, for any number of searches."""
    VectorIndex.build(vectors, Search(**settings)).save(output)


def search(queries: DataFrame, output: str, index_folder: str) -> None:
    """Find the nearest indexed vectors to each embedding."""
    VectorIndex.load(queries.sparkSession, index_folder).nearest(queries).write.parquet(
        output
    )


def build_parser() -> argparse.ArgumentParser:
    """One command per operator. A setting that is left out keeps the operator's default."""
    parser = argparse.ArgumentParser(prog="python -m cartcast.llm", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(job: Callable[..., None], **settings: type) -> argparse.ArgumentParser:
        name = job.__name__.replace("_", "-")
        added = commands.add_parser(name, help=job.__doc__, description=job.__doc__)
        added.add_argument("input", help="a Parquet file or folder")
        added.add_argument("output", help="a folder that doesn't exist yet")
        for setting, kind in settings.items():
            flag = f"--{setting.replace('_', '-')}"
            added.add_argument(flag, type=kind, default=argparse.SUPPRESS)
        added.set_defaults(job=job)
        return added

    command(quality, min_words=int, fence=float)
    command(secrets)
    command(boilerplate, min_documents=int).add_argument(
        "--spare-near-copies", action="store_true"
    )
    command(near_duplicates, threshold=float, shingle_words=int)
    command(passages, window=int)
    command(repeats, depth=int)
    command(mix).add_argument("--recipe", type=Path, required=True)
    command(pack, tokenizer=str, sequence_length=int, end_id=int)
    command(shard, seed=int, bucket_bytes=int).add_argument(
        "--shards", type=int, required=True
    )
    command(index, neighbours=int, sample_size=int, target_recall=float)
    command(search).add_argument("--index", dest="index_folder", required=True)
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    """Run one command. An existing output is refused before any work is done."""
    parser = build_parser()
    settings = vars(parser.parse_args(arguments))
    job = settings.pop("job")
    source = settings.pop("input")
    spark = session_builder("cartcast-corpus").getOrCreate()
    if filesystem.exists(spark, settings["output"]):
        parser.error(f"{settings['output']} already exists")
    job(spark.read.parquet(source), **settings)
