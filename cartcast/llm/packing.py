"""Pack documents into training sequences, placing similar documents next to each other.

Each document's hashed token counts are projected to a few dimensions and mapped to a Hilbert curve
key. Documents are range-sorted by that key, and their concatenated token ids are split into
sequences. Only the last sequence needs padding. The sort shuffles only keys and lengths; the token
ids are computed once and shuffled once.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartcast.functions.draws import SEED
from cartcast.llm.arrays import (
    to_binary_array,
    counts_to_bounds,
    chunk_batches,
    to_text_buffer,
    mix64,
    concat_ranges,
)
from cartcast.llm.corpus import select_id_and_text
from cartcast.llm.steps import stored
from cartcast.llm.tokens import BatchTokenizer, default_tokenizer_file
from cartcast.operators.ranking import with_running_total

# Larger batches share more tokenization work across repeated words, but use more memory.
TOKENIZE_BATCH_BYTES = 32 << 20
KEY_BITS = 62

ENCODED_SCHEMA = "doc_id long, curve_key long, doc_tokens long, ids binary"
PIECES_SCHEMA = (
    "doc_id long, start long, length long, ids binary, doc_tokens long, "
    "sequence_id long, offset long, curve_key long"
)


@dataclass(frozen=True)
class Packing:
    """Configuration for the sequence length, end-of-document token id and Hilbert curve projection.

    Tokens are hashed into ``features`` buckets, whose counts are projected to ``dimensions`` values.
    """

    sequence_length: int = 2048
    end_id: int = 1
    features: int = 1024
    dimensions: int = 6
    seed: int = SEED


def pack_documents(
    docs_df: DataFrame, packing: Packing = Packing(), tokenizer_file: str | None = None
) -> DataFrame:
    """Return one row per document piece, with its token ``ids`` as little-endian 32-bit integers.

    A piece covers ``length`` of the document's ``doc_tokens`` tokens, beginning at ``start``, and is
    placed at ``offset`` in sequence ``sequence_id``. A null or empty text yields only the
    end-of-document token, and a long text spans several sequences. Ties on the curve key are broken
    by document id. Duplicate rows are all packed next to each other, so pack a mixture one epoch at
    a time. The tokenizer file is read on the driver and sent to the tasks.
    """
    definition = Path(tokenizer_file or default_tokenizer_file()).read_text("utf-8")
    encode = partial(_encode_documents, definition=definition, packing=packing)
    encoded_df = stored(
        select_id_and_text(docs_df)
        .withColumn("text", F.make_valid_utf8("text"))
        .mapInArrow(encode, ENCODED_SCHEMA)
        .withColumn("row", F.monotonically_increasing_id()),
        "token_ids",
    )
    positioned_df = encoded_df.join(
        _with_token_offsets(encoded_df).hint("shuffle_hash"), "row"
    )
    return positioned_df.mapInArrow(
        partial(_split_at_sequence_boundaries, length=packing.sequence_length),
        PIECES_SCHEMA,
    )


def assemble_sequences(pieces_df: DataFrame, packing: Packing = Packing()) -> DataFrame:
    """Return one row per sequence with its zero-padded ``ids``, token count and ``documents``."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "length", "doc_id", "ids"))
    )
    concatenated_ids = F.aggregate(
        "parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    return (
        pieces_df.groupBy("sequence_id")
        .agg(sorted_pieces.alias("parts"), F.sum("length").alias("n_tokens"))
        .select(
            "sequence_id",
            F.rpad(concatenated_ids, 4 * packing.sequence_length, F.lit(b"\0")).alias(
                "ids"
            ),
            "n_tokens",
            F.transform("parts", lambda part: part.dropFields("ids")).alias(
                "documents"
            ),
        )
    )


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert curve index of each row of grid coordinates (Skilling, 2004)."""
    axes = cells.T.astype(np.int64)
    levels = [1 << bit for bit in range(bits - 1, 0, -1)]
    # From coarse to fine, undo the reflections and swaps that orient each sub-cube.
    for level in levels:
        for axis in axes:
            is_upper_half = (axis & level) != 0
            swap_mask = np.where(is_upper_half, 0, (axes[0] ^ axis) & (level - 1))
            axes[0] ^= np.where(is_upper_half, level - 1, swap_mask)
            axis ^= swap_mask
    # The interleaved bits are now the key's Gray code.
    keys = np.zeros(len(cells), np.int64)
    for bit in range(bits - 1, -1, -1):
        for axis in axes:
            keys = (keys << 1) | (((axis >> bit) ^ keys) & 1)
    return keys


def _encode_documents(
    batches: Iterator[pa.RecordBatch], definition: str, packing: Packing
) -> Iterator[pa.RecordBatch]:
    """Tokenize texts and compute their curve keys. Token ids are 16-bit if the vocabulary fits."""
    tokenizer = BatchTokenizer(definition)
    vocab_size = max(len(tokenizer.token_bytes), packing.end_id + 1)
    id_dtype = np.dtype("<u2" if vocab_size <= 1 << 16 else "<u4")
    token_to_feature = (
        mix64(np.arange(vocab_size, dtype=np.uint64)) % packing.features
    ).astype(np.intp)
    shape = packing.features, packing.dimensions
    projection = np.random.default_rng(packing.seed).standard_normal(shape)
    bits = KEY_BITS // packing.dimensions

    def project_tokens(ids: np.ndarray) -> np.ndarray:
        # Taking square roots gives a unit vector and keeps common tokens from dominating.
        frequencies = np.bincount(
            token_to_feature[ids], minlength=packing.features
        ) / len(ids)
        return np.sqrt(frequencies) @ projection

    for chunk in chunk_batches(batches, "text", TOKENIZE_BATCH_BYTES):
        encoded = tokenizer.encode(chunk["text"])
        documents = [np.append(ids, packing.end_id).astype(id_dtype) for ids in encoded]
        points = np.array(list(map(project_tokens, documents)))
        token_counts = list(map(len, documents))
        # The coordinates are roughly standard normal, and this approximates their CDF.
        cells = (1 + np.tanh(0.85 * points)) / 2 * ((1 << bits) - 1)
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "curve_key": hilbert_keys(cells, bits),
                "doc_tokens": token_counts,
                "ids": to_binary_array(
                    np.concatenate(documents), counts_to_bounds(token_counts)
                ),
            }
        )


def _with_token_offsets(encoded_df: DataFrame) -> DataFrame:
    """Return each row's global token offset in Hilbert curve order.

    The range partitions are materialized because their sampled bounds would change on recomputation.
    """
    partitioned_df = stored(
        encoded_df.select(
            F.struct("curve_key", "doc_id", "row").alias("place"), "doc_tokens"
        )
        .repartitionByRange("place")
        .withColumns({"range": F.spark_partition_id(), "curve": F.lit(0)}),
        "curve_ranges",
    )
    end_offsets_df = with_running_total(
        partitioned_df, "curve", "place", F.col("range"), "doc_tokens", "end"
    )
    return end_offsets_df.select(
        "place.row", (F.col("end") - F.col("doc_tokens")).alias("position")
    )


def _split_at_sequence_boundaries(
    batches: Iterator[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    """Split documents wherever the global token offset reaches a multiple of the sequence length."""
    for chunk in chunk_batches(batches, "ids"):
        doc_starts = chunk["position"].to_numpy()
        doc_lengths = chunk["doc_tokens"].to_numpy()
        data, bounds = to_text_buffer(chunk["ids"])
        ids = data[: bounds[-1]].view(f"<u{bounds[1] // doc_lengths[0]}").astype("<u4")
        piece_counts = (
            (doc_starts + doc_lengths - 1) // length - doc_starts // length + 1
        )
        row_indices = np.repeat(np.arange(len(piece_counts)), piece_counts)
        sequence_ids = concat_ranges(doc_starts // length, piece_counts)
        piece_starts = np.maximum(sequence_ids * length, doc_starts[row_indices])
        piece_lengths = (
            np.minimum(
                (sequence_ids + 1) * length, (doc_starts + doc_lengths)[row_indices]
            )
            - piece_starts
        )
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"].take(row_indices),
                "start": piece_starts - doc_starts[row_indices],
                "length": piece_lengths,
                "ids": to_binary_array(ids, counts_to_bounds(piece_lengths)),
                "doc_tokens": doc_lengths[row_indices],
                "sequence_id": sequence_ids,
                "offset": piece_starts % length,
                "curve_key": chunk["curve_key"].take(row_indices),
            }
        )
