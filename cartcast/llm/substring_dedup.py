"""Remove passages that also occur in an earlier document, using level-wise length doubling.

A window of words can only be a duplicate if its n-grams are. Each window is first represented by a
short n-gram, its minimizer, which is chosen by content so that equal windows select the same one.
Windows whose n-gram occurs in no other document are pruned. The remaining n-grams are doubled in
length and counted again, until every candidate has been pruned or has reached the full length.

Adjacent windows usually share a minimizer, so the first level counts about one key per twenty
words, and later levels only read the text segments that still contain candidates.
"""

from collections.abc import Iterator, Sequence
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartcast.llm.arrays import (
    CHUNK_BYTES,
    chunk_batches,
    find_covered_spans,
    find_word_spans,
    to_text_buffer,
    iter_remaining_segments,
    runs,
    sliding_argmin,
    hash_spans,
    to_struct_list_array,
    extract_byte_spans,
    hash_windows,
    window_starts,
)
from cartcast.llm.corpus import (
    join_doc_results,
    select_id_and_text,
    text_digest,
    text_or_empty,
)
from cartcast.llm.steps import stored

WINDOW_WORDS = 50
FIRST_LENGTH = 13
END_OF_TEXT = 2**31 - 1

SPANS_TYPE = "array<struct<start: long, end: long>>"
PROBES_SCHEMA = "doc_id long, offset int, probes array<struct<key: long, seal: int, start: int, end: int>>"
SEGMENTS_SCHEMA = "doc_id long, offset int, text binary"


def remove_repeated_passages(
    docs_df: DataFrame, window: int = WINDOW_WORDS, seed_length: int = FIRST_LENGTH
) -> DataFrame:
    """Remove the words of every window that also occurs in a document with a smaller id.

    ``removed`` lists the removed spans as word offsets; the rest of ``text`` keeps its whitespace.
    Windows are matched against the original input, and repeats within a document are kept. Null
    texts and texts shorter than a window are unchanged. Rows with the same id count as one
    document: they are not duplicates of each other, and the removals apply to each of them.
    """
    starts_df = find_repeated_window_starts(docs_df, window, seed_length)
    doc_ranges_df = starts_df.groupBy("doc_id").agg(
        F.collect_list(F.struct("start", "end")).alias("removed")
    )

    @F.arrow_udf(f"struct<text: binary, spans: {SPANS_TYPE}>")
    def remove_spans(texts: pa.Array, window_runs: pa.Array) -> pa.Array:
        batch = pa.record_batch({"text": texts, "runs": window_runs})
        return pa.concat_arrays(
            [
                _remove_word_spans(chunk, window)
                for chunk in chunk_batches([batch], "text")
            ]
        )

    # Only send texts with spans to remove to the Python UDF.
    affected_text = F.when(F.isnotnull("removed"), text_or_empty()).otherwise("")
    result = F.col("removed")
    return (
        join_doc_results(docs_df, stored(doc_ranges_df, "repeated_windows"))
        .withColumn("removed", remove_spans(affected_text, "removed"))
        .withColumn(
            "text",
            F.when(F.size(result.spans) > 0, result.text.cast("string")).otherwise(
                F.col("text")
            ),
        )
        .withColumn("removed", result.spans)
    )


def find_repeated_window_starts(
    docs_df: DataFrame, window: int = WINDOW_WORDS, seed_length: int = FIRST_LENGTH
) -> DataFrame:
    """Return word ranges, ``start`` to ``end``, where windows seen in earlier documents start.

    Full windows are compared by 96-bit hashes. Exact duplicates of an earlier text, however many,
    are excluded from counting and each get a single range that extends to the end of the text.
    """
    if min(window, seed_length) < 1:
        raise ValueError("window lengths must be at least 1")
    texts_df = select_id_and_text(docs_df)
    duplicates_df = _find_exact_duplicates(texts_df)
    duplicate_ranges_df = duplicates_df.select(
        "doc_id", F.lit(0).alias("start"), F.lit(END_OF_TEXT).alias("end")
    )

    segments_df = texts_df.select("doc_id", F.lit(0).alias("offset"), "text")
    lengths = [min(seed_length, window)]
    while True:
        probe_lists_df = segments_df.mapInArrow(
            partial(_build_probes, lengths=lengths, window=window), PROBES_SCHEMA
        )
        if len(lengths) == 1:
            probe_lists_df = probe_lists_df.join(duplicates_df, "doc_id", "left_anti")
        probes_df = stored(
            probe_lists_df.select("doc_id", "offset", F.inline("probes")), "probes"
        )
        repeated_keys_df = stored(
            probes_df.groupBy("key", "seal")
            .agg(F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id"))
            .filter(F.col("first_id") < F.col("last_id"))
            .drop("last_id"),
            "repeated_probes",
        )
        if repeated_keys_df.isEmpty():
            return duplicate_ranges_df
        candidates_df = probes_df.join(repeated_keys_df, ["key", "seal"])
        if lengths[-1] == window:
            doc_offset_cols = [
                (F.col("offset") + F.col(name)).alias(name) for name in ("start", "end")
            ]
            repeats_df = candidates_df.filter(F.col("doc_id") > F.col("first_id"))
            return duplicate_ranges_df.unionByName(
                repeats_df.select("doc_id", *doc_offset_cols)
            )
        segments_df = _build_candidate_segments(segments_df, candidates_df, window)
        lengths = [*lengths, min(2 * lengths[-1], window)]


def _find_exact_duplicates(texts_df: DataFrame) -> DataFrame:
    digests_df = stored(
        texts_df.select("doc_id", text_digest().alias("digest")), "digests"
    )
    originals_df = (
        digests_df.groupBy("digest")
        .agg(F.min("doc_id").alias("first_id"), F.count("*").alias("copies"))
        .filter(F.col("copies") > 1)
    )
    duplicates_df = digests_df.join(stored(originals_df, "originals"), "digest")
    return stored(
        duplicates_df.filter(F.col("doc_id") > F.col("first_id")).select("doc_id"),
        "copies",
    )


def _build_candidate_segments(
    segments_df: DataFrame, candidates_df: DataFrame, window: int
) -> DataFrame:
    candidate_runs_df = candidates_df.groupBy("doc_id", "offset").agg(
        F.collect_list(F.struct("start", "end")).alias("runs")
    )
    joined_df = segments_df.join(
        stored(candidate_runs_df, "surviving_windows"), ["doc_id", "offset"]
    )
    return stored(
        joined_df.mapInArrow(partial(_trim_segments, window=window), SEGMENTS_SCHEMA),
        "stretches",
    )


def _build_probes(
    batches: Iterator[pa.RecordBatch], lengths: Sequence[int], window: int
) -> Iterator[pa.RecordBatch]:
    """Emit one hash for each run of windows that share an n-gram of ``lengths[-1]`` words."""
    for chunk in chunk_batches(batches, "text"):
        texts = to_text_buffer(chunk["text"])
        words = find_word_spans(texts)
        starts, rows = window_starts(words.bounds, window)
        if not len(starts):
            continue
        word_hashes = hash_spans(texts.data, words.starts, words.ends)
        seed_hashes = hash_windows(word_hashes, lengths[0])
        positions = seed_positions = sliding_argmin(
            seed_hashes, window - lengths[0] + 1
        )[starts]
        for prev_length, next_length in pairwise(lengths):
            can_extend_right = positions + next_length <= starts + window
            positions = np.where(
                can_extend_right,
                positions,
                np.maximum(positions + prev_length - next_length, starts),
            )

        keys = (
            seed_hashes if len(lengths) == 1 else hash_windows(word_hashes, lengths[-1])
        )
        run_starts, run_ends = runs(positions)
        # Before the last level, a hash collision only costs extra work. At the last level it would
        # be a false match, so the seed hash extends the key.
        check_hashes = seed_hashes[seed_positions[run_starts]].astype(np.int32) * (
            lengths[-1] == window
        )
        start_offsets = (starts[run_starts] - words.bounds[rows[run_starts]]).astype(
            np.int32
        )
        probes = to_struct_list_array(
            rows[run_starts],
            len(chunk),
            key=keys[positions[run_starts]].view(np.int64),
            seal=check_hashes,
            start=start_offsets,
            end=start_offsets + (run_ends - run_starts).astype(np.int32),
        )
        yield chunk.select(["doc_id", "offset"]).append_column("probes", probes)


def _trim_segments(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Trim segments to the text covered by their remaining candidate windows."""
    for chunk in chunk_batches(batches, "text", 4 * CHUNK_BYTES):
        texts = to_text_buffer(chunk["text"])
        words = find_word_spans(texts)
        rows, starts, ends = find_covered_spans(
            chunk["runs"], np.diff(words.bounds), window
        )
        first_words = words.bounds[rows] + starts
        last_words = words.bounds[rows] + ends - 1
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"].take(rows),
                "offset": (chunk["offset"].to_numpy()[rows] + starts).astype(np.int32),
                "text": extract_byte_spans(
                    texts.data, words.starts[first_words], words.ends[last_words]
                ),
            }
        )


def _remove_word_spans(chunk: pa.RecordBatch, window: int) -> pa.StructArray:
    """Remove each span of words along with its leading whitespace."""
    texts = to_text_buffer(chunk["text"])
    words = find_word_spans(texts)
    rows, starts, ends = find_covered_spans(
        chunk["runs"], np.diff(words.bounds), window
    )
    first_words = words.bounds[rows] + starts
    last_words = words.bounds[rows] + ends - 1
    byte_starts = np.where(starts > 0, words.ends[first_words - 1], texts.bounds[rows])
    cleaned_texts = [
        b"".join(segments)
        for segments in iter_remaining_segments(
            texts, rows, byte_starts, words.ends[last_words]
        )
    ]
    spans = to_struct_list_array(rows, len(chunk), start=starts, end=ends)
    return pa.StructArray.from_arrays(
        [pa.array(cleaned_texts, pa.binary()), spans], ["text", "spans"]
    )
