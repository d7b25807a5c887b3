"""Remove repeated byte strings using a depth-limited MSD radix sort of the corpus's suffixes.

Suffixes only need to be sorted by their first ``depth`` bytes: those that still share a group at
that depth are exactly the repeated windows. The sort starts at the most significant digit and drops
each suffix as soon as it is the only one in its group.

The first digit, used as the Spark partition key, is an *anchor*: a content-defined substring of the
window. Equal windows have equal anchors, as do runs of adjacent suffixes, which are shuffled
together as one slice of text. Only slices whose anchor occurs more than once are shuffled. All
later digits are the suffixes' own bytes, so hash collisions cannot cause false matches.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartcast.llm.arrays import (
    BYTE_MASKS,
    CHUNK_BYTES,
    GOLDEN_RATIO_64,
    TextBuffer,
    run_start_mask,
    chunk_batches,
    find_covered_spans,
    uint64_view,
    to_text_buffer,
    iter_remaining_segments,
    runs,
    sliding_argmin,
    hash_spans,
    to_struct_list_array,
    find_true_runs,
    align_batches_to_groups,
    window_starts,
)
from cartcast.llm.corpus import join_doc_results, select_id_and_text, let, text_or_empty
from cartcast.llm.steps import stored

DEPTH_BYTES = 200
ANCHOR_FRACTION = 0.4

# An anchor with more slices than this is skewed and is split by the next digit before sorting.
SLICES_PER_BUCKET = 2048

# Periodic text repeats the same anchor; its suffixes are grouped into slices of about this many.
PERIODIC_RUN = 256

SPANS_TYPE = "array<struct<start: long, end: long>>"
RUNS_SCHEMA = "id long, start int, end int, anchor long, occurrences int"


def remove_repeated_bytes(
    docs_df: DataFrame,
    depth: int = DEPTH_BYTES,
    max_bucket_slices: int = SLICES_PER_BUCKET,
) -> DataFrame:
    """Remove every ``depth``-byte string that occurs more than once in the corpus.

    All occurrences are removed, including overlapping ones and those within the same document.
    ``removed`` lists the removed byte spans and ``kept_bytes`` holds the exact remaining bytes.
    ``text`` is the same content without any partially removed characters. Null texts and texts
    under ``depth`` bytes are unchanged. A duplicate row counts as another occurrence.
    """
    starts_df = find_repeated_suffixes(docs_df, depth, max_bucket_slices)
    doc_ranges_df = starts_df.groupBy("doc_id").agg(
        F.collect_list(F.struct("start", "end")).alias("removed")
    )

    @F.arrow_udf(f"struct<text: string, kept: binary, spans: {SPANS_TYPE}>")
    def remove_spans(texts: pa.Array, window_runs: pa.Array) -> pa.Array:
        batch = pa.record_batch({"text": texts, "runs": window_runs})
        return pa.concat_arrays(
            [
                _remove_byte_spans(chunk, depth)
                for chunk in chunk_batches([batch], "text")
            ]
        )

    # Only send texts with spans to remove to the Python UDF.
    affected_text = F.when(F.isnotnull("removed"), text_or_empty()).otherwise("")
    result = F.col("removed")
    has_removals = F.size(result.spans) > 0
    return (
        join_doc_results(docs_df, stored(doc_ranges_df, "repeated_suffixes"))
        .withColumn("removed", remove_spans(affected_text, "removed"))
        .withColumns(
            {
                "kept_bytes": F.when(has_removals, result.kept).otherwise(
                    text_or_empty().cast("binary")
                ),
                "text": F.when(has_removals, result.text).otherwise(F.col("text")),
                "removed": result.spans,
            }
        )
    )


def find_repeated_suffixes(
    docs_df: DataFrame,
    depth: int = DEPTH_BYTES,
    max_bucket_slices: int = SLICES_PER_BUCKET,
) -> DataFrame:
    """Return byte ranges, ``start`` to ``end``, of suffixes that share a ``depth``-byte prefix."""
    if depth < 1:
        raise ValueError("depth must be at least 1")
    texts_df = select_id_and_text(docs_df).select(
        F.col("doc_id").alias("id"),
        F.col("text").cast("binary").alias("data"),
        F.lit(False).alias("copied"),
    )
    anchor_bytes = max(1, int(ANCHOR_FRACTION * depth))
    return _sort_and_match_suffixes(
        texts_df, depth, anchor_bytes, max_bucket_slices
    ).withColumnRenamed("id", "doc_id")


def _sort_and_match_suffixes(
    texts_df: DataFrame, depth: int, anchor_bytes: int, max_bucket_slices: int
) -> DataFrame:
    """Find repeated suffixes, treating a text flagged as ``copied`` as several identical texts."""
    find_runs = partial(_find_anchor_runs, depth=depth, anchor_bytes=anchor_bytes)
    suffix_runs_df = stored(texts_df.mapInArrow(find_runs, RUNS_SCHEMA), "suffix_runs")
    buckets_df = stored(
        suffix_runs_df.groupBy("anchor")
        .agg(
            F.sum("occurrences").alias("total"),
            (F.count("*") > max_bucket_slices).alias("crowded"),
        )
        .filter(F.col("total") > 1),
        "anchors",
    )
    slices_df = _extract_slices(
        texts_df, suffix_runs_df.join(buckets_df, "anchor"), depth
    )
    matches_df = _sort_buckets(slices_df.filter(~F.col("crowded")), depth)
    if buckets_df.filter("crowded").isEmpty():
        return matches_df

    # Deduplicate the slices of skewed buckets so each is sorted once, and partition by full window.
    skewed_df = slices_df.filter("crowded")
    distinct_df = stored(
        skewed_df.groupBy("anchor", "data")
        .agg(((F.count("*") > 1) | F.bool_or("copied")).alias("copied"))
        .withColumns({"id": F.monotonically_increasing_id(), "start": F.lit(0)}),
        "crowded_slices",
    )
    if anchor_bytes < depth:
        slice_matches_df = _sort_and_match_suffixes(
            distinct_df.select("id", "data", "copied"), depth, depth, max_bucket_slices
        )
    else:
        slice_matches_df = _sort_buckets(distinct_df, depth)
    content_matches_df = distinct_df.join(
        _merge_adjacent_ranges(slice_matches_df), "id"
    ).select("data", "found")
    return matches_df.unionByName(
        _to_text_offsets(
            skewed_df.join(stored(content_matches_df, "crowded_repeats"), "data")
        )
    )


def _merge_adjacent_ranges(ranges_df: DataFrame) -> DataFrame:
    """Collect each id's disjoint ranges into an array, merging adjacent ones."""

    def unshared_bounds(bounds_col: str, opposite_col: str) -> Column:
        return F.sort_array(F.array_except(bounds_col, opposite_col)).alias(bounds_col)

    return (
        ranges_df.groupBy("id")
        .agg(F.collect_list("start").alias("start"), F.collect_list("end").alias("end"))
        .select("id", unshared_bounds("start", "end"), unshared_bounds("end", "start"))
        .select("id", F.arrays_zip("start", "end").alias("found"))
    )


def _extract_slices(
    texts_df: DataFrame, suffix_runs_df: DataFrame, depth: int
) -> DataFrame:
    """Extract the bytes covered by the windows of each run of suffixes."""
    runs_by_id_df = suffix_runs_df.groupBy("id").agg(
        F.sort_array(
            F.collect_set(F.struct("start", "end", "anchor", "crowded"))
        ).alias("runs")
    )

    def build_slices(data: Column) -> Column:
        def build_slice(run: Column) -> Column:
            slice_bytes = F.substring(
                data, run.start + 1, run.end - run.start + depth - 1
            )
            return F.struct(run.start, run.anchor, run.crowded, slice_bytes)

        return F.transform("runs", build_slice)

    slice_cols = F.inline(let(F.col("data"), build_slices)).alias(
        "start", "anchor", "crowded", "data"
    )
    joined_df = texts_df.join(stored(runs_by_id_df, "shared_runs"), "id")
    return stored(joined_df.select("id", "copied", slice_cols), "slices")


def _sort_buckets(slices_df: DataFrame, depth: int) -> DataFrame:
    partitioned_df = (
        slices_df.select("anchor", "id", "start", "copied", "data")
        .repartition("anchor")
        .sortWithinPartitions("anchor")
    )
    schema = f"id long, start int, found {SPANS_TYPE}"
    matches_df = partitioned_df.mapInArrow(partial(_sort_slices, depth=depth), schema)
    return stored(_to_text_offsets(matches_df), "equal_suffixes")


def _to_text_offsets(slices_df: DataFrame) -> DataFrame:
    """Convert the ``found`` ranges from slice-relative to text-relative offsets."""
    return slices_df.select(
        "id", F.col("start").alias("origin"), F.inline("found")
    ).select(
        "id",
        *((F.col("origin") + F.col(name)).alias(name) for name in ("start", "end")),
    )


def find_equal_suffixes(
    data: np.ndarray, suffixes: np.ndarray, buckets: np.ndarray, depth: int
) -> np.ndarray:
    """Return the suffixes that share a ``depth``-byte prefix within their bucket, in sorted order.

    Each pass sorts the groups by their next eight bytes, splits them where those bytes differ and
    drops singleton groups. The suffixes of a bucket must be contiguous.
    """
    digits = uint64_view(data, ">")
    suffixes = suffixes.copy()
    is_group_start = run_start_mask(buckets)
    for offset in range(0, depth, 8):
        digit = digits[suffixes + offset] >> np.uint64(8 * max(0, offset + 8 - depth))
        group_ids = np.cumsum(is_group_start)
        needs_sort = np.zeros(len(group_ids) + 1, bool)
        needs_sort[group_ids[run_start_mask(digit) & ~is_group_start]] = True
        unsorted = np.flatnonzero(needs_sort[group_ids])
        order = unsorted[np.lexsort((digit[unsorted], group_ids[unsorted]))]
        suffixes[unsorted], digit[unsorted] = suffixes[order], digit[order]
        is_group_start |= run_start_mask(digit)
        has_match = ~(is_group_start & np.append(is_group_start, True)[1:])
        suffixes = suffixes[has_match]
        is_group_start = is_group_start[has_match]
    return suffixes


def _sort_slices(
    batches: Iterator[pa.RecordBatch], depth: int
) -> Iterator[pa.RecordBatch]:
    """Sort the suffixes of whole buckets. Duplicate slices are sorted once and marked repeated."""
    for chunk in align_batches_to_groups(chunk_batches(batches, "data"), "anchor"):
        encoded = chunk["data"].dictionary_encode()
        dict_indices = encoded.indices.to_numpy()
        data, bounds = to_text_buffer(encoded.dictionary)
        anchors = np.zeros(len(bounds) - 1, np.int64)
        anchors[dict_indices] = chunk["anchor"].to_numpy()
        has_duplicates = (
            np.bincount(
                dict_indices, 1 + chunk["copied"].to_numpy(zero_copy_only=False)
            )
            > 1
        )

        suffixes, slice_ids = window_starts(bounds, depth)
        is_repeated = np.zeros(len(data), bool)
        is_repeated[suffixes[has_duplicates[slice_ids]]] = True
        is_repeated[find_equal_suffixes(data, suffixes, anchors[slice_ids], depth)] = (
            True
        )
        starts, ends = find_true_runs(is_repeated)
        if depth == 1:  # Runs can only cross slice boundaries at depth 1
            starts = np.flatnonzero(is_repeated)
            ends = starts + 1
        rows = np.searchsorted(bounds, starts, "right") - 1
        matches = to_struct_list_array(
            rows, len(anchors), start=starts - bounds[rows], end=ends - bounds[rows]
        )
        yield chunk.select(["id", "start"]).append_column(
            "found", matches.take(dict_indices)
        )


def _find_anchor_runs(
    batches: Iterator[pa.RecordBatch], depth: int, anchor_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Find runs of consecutive suffixes sharing an anchor, with its occurrences (capped at 2)."""
    for chunk in chunk_batches(batches, "data"):
        texts = to_text_buffer(chunk["data"])
        has_duplicates = chunk["copied"].to_numpy(zero_copy_only=False)
        suffix_count, block_size = texts.bounds[-1] - depth + 1, CHUNK_BYTES // 8
        if suffix_count < 1:
            continue
        block_results = [
            _find_runs_in_range(
                texts,
                block_start,
                min(block_start + block_size, suffix_count),
                depth,
                anchor_bytes,
            )
            for block_start in range(0, suffix_count, block_size)
        ]
        rows, starts, ends, positions, anchors = map(
            np.concatenate, zip(*block_results, strict=True)
        )
        run_starts, run_ends = runs(
            rows, anchors, (positions - texts.bounds[rows]) // PERIODIC_RUN
        )
        anchor_repeats = positions[run_starts] != positions[run_ends - 1]
        yield pa.record_batch(
            {
                "id": chunk["id"].take(rows[run_starts]),
                "start": starts[run_starts].astype(np.int32),
                "end": ends[run_ends - 1].astype(np.int32),
                "anchor": anchors[run_starts].view(np.int64),
                "occurrences": (
                    1 + (anchor_repeats | has_duplicates[rows[run_starts]])
                ).astype(np.int32),
            }
        )


def _find_runs_in_range(
    texts: TextBuffer, start: int, end: int, depth: int, anchor_bytes: int
) -> tuple[np.ndarray, ...]:
    """Return each run's row, range, anchor position and hash for suffixes in ``[start, end)``."""
    data, bounds = texts
    num_candidates = depth - anchor_bytes + 1
    prefixes = (
        uint64_view(data)[start : end + num_candidates - 1]
        & BYTE_MASKS[min(anchor_bytes, 8)]
    )
    anchor_offsets = sliding_argmin(prefixes * GOLDEN_RATIO_64, num_candidates)
    is_run_start = run_start_mask(anchor_offsets)
    text_boundaries = np.concatenate([bounds, bounds - depth + 1]) - start
    is_run_start[
        text_boundaries[
            (text_boundaries >= 0) & (text_boundaries < len(anchor_offsets))
        ]
    ] = True
    run_bounds = np.append(np.flatnonzero(is_run_start) + start, end)
    rows = np.searchsorted(bounds, run_bounds[:-1], "right") - 1
    fits_in_text = run_bounds[:-1] + depth <= bounds[rows + 1]
    rows = rows[fits_in_text]
    starts = run_bounds[:-1][fits_in_text]
    ends = run_bounds[1:][fits_in_text]
    positions = anchor_offsets[starts - start] + start
    anchors = hash_spans(data, positions, positions + anchor_bytes)
    return rows, starts - bounds[rows], ends - bounds[rows], positions, anchors


def _remove_byte_spans(chunk: pa.RecordBatch, depth: int) -> pa.StructArray:
    texts = to_text_buffer(chunk["text"])
    rows, starts, ends = find_covered_spans(chunk["runs"], np.diff(texts.bounds), depth)
    row_offsets = texts.bounds[rows]
    remaining_segments = list(
        iter_remaining_segments(texts, rows, row_offsets + starts, row_offsets + ends)
    )
    decoded_texts = [
        "".join(segment.decode(errors="ignore") for segment in segments)
        for segments in remaining_segments
    ]
    return pa.StructArray.from_arrays(
        [
            pa.array(decoded_texts, pa.string()),
            pa.array(
                [b"".join(segments) for segments in remaining_segments], pa.binary()
            ),
            to_struct_list_array(rows, len(chunk), start=starts, end=ends),
        ],
        ["text", "kept", "spans"],
    )
