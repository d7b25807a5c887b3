"""Build per-document shingle sets and find the shingles shared between documents.

A shingle is a 64-bit hash of consecutive words, with A to Z lower-cased. Most shingles occur once
in a corpus and only contribute to set sizes. A single shuffle of packed arrays finds the rest.
"""

import math
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartcast.llm.arrays import (
    counts_to_bounds,
    run_start_mask,
    chunk_batches,
    find_word_spans,
    to_text_buffer,
    sum_by_group,
    lists,
    mix64,
    bounds_to_group_ids,
    concat_ranges,
    runs,
    hash_sequences,
    hash_spans,
    to_struct_list_array,
    align_batches_to_groups,
    hash_windows,
)

# Target bytes of text per pack (a chunk of rows processed together) and shingles per bucket.
PACK_BYTES = 6 << 20
BUCKET_SHINGLES = 1 << 20

# A shingle is hot if its per-pack counts sum to at least HOT_IN_CORPUS. Only packs where it occurs
# at least HOT_SHINGLE_MIN_PACK_COUNT times contribute to the sum.
HOT_SHINGLE_MIN_PACK_COUNT = 4
HOT_IN_CORPUS = 1024
MAX_HOT_SHINGLES = 1 << 20

PROFILES_SCHEMA = (
    "doc_id long, n_shingles long, digest struct<high: long, low: long>, "
    "frequent array<struct<shingle: long, count: long>>"
)
PACKS_SCHEMA = "bucket int, shingles array<long>, doc_ids array<long>"
SHARED_SHINGLES_SCHEMA = "doc_id long, shingle long, count long, is_hot boolean"


class HotShingles(NamedTuple):
    """Sorted shingles frequent enough to skew a partition, with lower bounds on their counts."""

    shingles: np.ndarray
    counts: np.ndarray

    def counts_of(self, shingles: np.ndarray) -> np.ndarray:
        """Return the count of each shingle, or 0 if it is not hot."""
        if not len(self.shingles):
            return np.zeros(len(shingles), np.int64)
        indices = np.searchsorted(self.shingles, shingles) % len(self.shingles)
        return np.where(self.shingles[indices] == shingles, self.counts[indices], 0)


def profile_shingle_sets(texts_df: DataFrame, width: int) -> DataFrame:
    """Return the size (``n_shingles``) and ``digest`` of each row's shingle set.

    The first row of each pack also lists the shingles that are ``frequent`` in the pack.
    """
    return texts_df.mapInArrow(partial(_profile_batches, width=width), PROFILES_SCHEMA)


def find_shared_shingles(
    texts_df: DataFrame, profiles_df: DataFrame, width: int
) -> DataFrame:
    """Return one row per document and shared shingle, with the ``count`` of rows containing it.

    Hot shingles are partitioned by document instead of by value to avoid skew. Their count is a
    lower bound and is the same for every occurrence.
    """
    hot_table = (
        profiles_df.select(F.inline("frequent"))
        .groupBy("shingle")
        .agg(F.sum("count").alias("count"))
        .filter(F.col("count") >= HOT_IN_CORPUS)
        .orderBy(F.desc("count"), "shingle")
        .limit(MAX_HOT_SHINGLES)
        .toArrow()
        .sort_by("shingle")
    )
    hot = HotShingles(hot_table["shingle"].to_numpy(), hot_table["count"].to_numpy())
    (total_shingles,) = profiles_df.agg(F.sum("n_shingles")).first()
    buckets = max(1, math.ceil((total_shingles or 0) / BUCKET_SHINGLES))
    num_partitions = min(
        buckets, int(texts_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    return (
        texts_df.mapInArrow(
            partial(_pack_shingles_by_bucket, width=width, hot=hot, buckets=buckets),
            PACKS_SCHEMA,
        )
        .repartitionById(num_partitions, "bucket")
        .sortWithinPartitions("bucket")
        .mapInArrow(partial(_count, hot=hot), SHARED_SHINGLES_SCHEMA)
    )


def build_shingle_sets(
    batch: pa.RecordBatch, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingles in one flat array, along with the per-text bounds."""
    chunk_results = [
        _build_chunk_shingle_sets(chunk["text"], width)
        for chunk in chunk_batches([batch], "text")
    ]
    shingles, set_sizes = map(np.concatenate, zip(*chunk_results, strict=True))
    return shingles.view(np.int64), counts_to_bounds(set_sizes)


def _build_chunk_shingle_sets(
    text_column: pa.Array, width: int
) -> tuple[np.ndarray, np.ndarray]:
    texts = to_text_buffer(text_column)
    texts.data[texts.data - np.uint8(ord("A")) < 26] += ord("a") - ord("A")
    words = find_word_spans(texts)
    word_hashes = hash_spans(texts.data, words.starts, words.ends)
    first_words = words.bounds[:-1]
    word_counts = np.diff(words.bounds)
    shingle_counts = np.maximum(word_counts - width + 1, word_counts > 0)
    bounds = counts_to_bounds(shingle_counts)
    padded_hashes = np.append(word_hashes, np.zeros(width, np.uint64))
    shingles = hash_windows(padded_hashes, width)[
        concat_ranges(first_words, shingle_counts)
    ]

    short_rows = np.flatnonzero((word_counts > 0) & (word_counts < width))
    short_hashes = word_hashes[
        concat_ranges(first_words[short_rows], word_counts[short_rows])
    ]
    shingles[bounds[short_rows]] = mix64(
        hash_sequences(short_hashes, counts_to_bounds(word_counts[short_rows]))
    )

    for row_shingles in np.split(shingles, bounds[1:-1]):
        row_shingles.sort()
    is_first = run_start_mask(shingles, bounds_to_group_ids(bounds))
    return shingles[is_first], sum_by_group(is_first.astype(np.int64), bounds)


def _profile_batches(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    for pack in chunk_batches(batches, "text", PACK_BYTES):
        shingles, bounds = build_shingle_sets(pack, width)
        rehashed = mix64(shingles.view(np.uint64)).view(np.int64)
        digest_parts = [sum_by_group(shingles, bounds), sum_by_group(rehashed, bounds)]
        shingles.sort()
        starts, ends = runs(shingles)
        frequent_runs = np.flatnonzero(ends - starts >= HOT_SHINGLE_MIN_PACK_COUNT)
        yield pa.record_batch(
            {
                "doc_id": pack["doc_id"],
                "n_shingles": np.diff(bounds),
                "digest": pa.StructArray.from_arrays(digest_parts, ["high", "low"]),
                "frequent": to_struct_list_array(
                    np.zeros_like(frequent_runs),
                    len(pack),
                    shingle=shingles[starts[frequent_runs]],
                    count=ends[frequent_runs] - starts[frequent_runs],
                ),
            }
        )


def _pack_shingles_by_bucket(
    batches: Iterator[pa.RecordBatch], width: int, hot: HotShingles, buckets: int
) -> Iterator[pa.RecordBatch]:
    for pack in chunk_batches(batches, "text", PACK_BYTES):
        shingles, bounds = build_shingle_sets(pack, width)
        doc_ids = np.repeat(pack["doc_id"].to_numpy(), np.diff(bounds))
        partition_keys = shingles.view(np.uint64).copy()
        is_hot = hot.counts_of(shingles) > 0
        partition_keys[is_hot] = mix64(doc_ids[is_hot].view(np.uint64))
        bucket_ids = (partition_keys % np.uint64(buckets)).astype(
            np.min_scalar_type(buckets)
        )
        order = np.argsort(bucket_ids, kind="stable")
        starts, _ = runs(bucket_ids[order])
        bucket_bounds = np.append(starts, len(order))
        yield pa.record_batch(
            {
                "bucket": bucket_ids[order[starts]].astype(np.int32),
                "shingles": lists(bucket_bounds, shingles[order]),
                "doc_ids": lists(bucket_bounds, doc_ids[order]),
            }
        )


def _count(
    batches: Iterator[pa.RecordBatch], hot: HotShingles
) -> Iterator[pa.RecordBatch]:
    bucket_slices = (
        batch.slice(start, end - start)
        for batch in batches
        for start, end in zip(*runs(batch["bucket"].to_numpy()), strict=True)
    )
    return (
        _count_bucket_shingles(packs, hot)
        for packs in align_batches_to_groups(bucket_slices, "bucket")
    )


def _count_bucket_shingles(packs: pa.RecordBatch, hot: HotShingles) -> pa.RecordBatch:
    shingles, doc_ids = (
        packs[name].flatten().to_numpy() for name in ("shingles", "doc_ids")
    )
    order = np.argsort(shingles)
    starts, ends = runs(shingles[order])
    local_counts = ends - starts
    hot_counts = hot.counts_of(shingles[order[starts]])
    shared = np.flatnonzero((local_counts > 1) | (hot_counts > 0))
    run_ids = np.repeat(shared, local_counts[shared])
    indices = order[concat_ranges(starts[shared], local_counts[shared])]
    doc_order = np.argsort(doc_ids[indices], kind="stable")
    run_ids = run_ids[doc_order]
    indices = indices[doc_order]
    is_first = run_start_mask(
        doc_ids[indices], run_ids
    )  # Duplicate rows emit the same shingles again
    run_ids = run_ids[is_first]
    indices = indices[is_first]
    is_hot = hot_counts[run_ids] > 0
    return pa.record_batch(
        {
            "doc_id": doc_ids[indices],
            "shingle": shingles[indices],
            "count": np.where(is_hot, hot_counts[run_ids], local_counts[run_ids]),
            "is_hot": is_hot,
        }
    )
