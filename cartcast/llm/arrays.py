"""Vectorized helpers for Arrow text batches: chunking, word splitting, hashing and windowing."""

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes of text processed at a time. Bounds a task's memory use and keeps the arrays in CPU cache.
CHUNK_BYTES = 1 << 19

# The odd multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))

BYTE_MASKS = np.array([(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64)


class TextBuffer(NamedTuple):
    """Concatenated texts plus 8 zero bytes; text ``i`` is ``data[bounds[i]:bounds[i + 1]]``."""

    data: np.ndarray
    bounds: np.ndarray


class WordSpans(NamedTuple):
    """Byte spans of words; text ``i`` contains words ``bounds[i]`` up to ``bounds[i + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray


def chunk_batches(
    batches: Iterable[pa.RecordBatch], column: str, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches by row into non-empty chunks with about ``chunk_bytes`` of ``column`` each."""
    for batch in batches:
        lengths = pc.binary_length(batch[column]).to_numpy()
        for start, end in zip(
            *runs(counts_to_bounds(lengths)[:-1] // chunk_bytes), strict=True
        ):
            yield batch.slice(start, end - start)


def align_batches_to_groups(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by ``key`` so that no group spans two batches."""
    pending: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        keys = batch[key].to_numpy()
        last_group_start = int(np.searchsorted(keys, keys[-1]))
        if last_group_start or (pending and pending[0][key][0].as_py() != keys[0]):
            yield pa.concat_batches([*pending, batch.slice(0, last_group_start)])
            pending = []
        pending.append(batch.slice(last_group_start))
    if pending:
        yield pa.concat_batches(pending)


def to_text_buffer(texts: pa.Array) -> TextBuffer:
    """Copy a string or binary array into a ``TextBuffer``. The array must not contain nulls."""
    texts = texts.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = texts.buffers()
    bounds = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    data = np.zeros(bounds[-1] - bounds[0] + 8, np.uint8)
    data[:-8] = np.frombuffer(data_buffer or b"", np.uint8)[bounds[0] : bounds[-1]]
    return TextBuffer(data, bounds - bounds[0])


def find_word_spans(texts: TextBuffer) -> WordSpans:
    """Split the texts on ASCII whitespace and return the byte span of each word."""
    data = texts.data[: texts.bounds[-1] + 1]
    in_word = (data != 0x20) & (data - np.uint8(0x09) > 0x0D - 0x09)
    in_word[-1] = False
    continues_word = np.zeros_like(in_word)
    continues_word[1:] = in_word[1:] & in_word[:-1]
    continues_word[texts.bounds] = False
    starts = np.flatnonzero(in_word & ~continues_word)
    ends = np.flatnonzero(in_word[:-1] & ~continues_word[1:]) + 1
    return WordSpans(starts, ends, np.searchsorted(starts, texts.bounds))


def uint64_view(data: np.ndarray, byte_order: str = "<") -> np.ndarray:
    """Return a strided view of the uint64 that starts at each byte offset."""
    return np.ndarray(len(data) - 7, f"{byte_order}u8", data, strides=(1,))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to 64-bit integers."""
    values = values ^ (values >> np.uint64(30))
    values *= MIX_MULTIPLIERS[0]
    values ^= values >> np.uint64(27)
    values *= MIX_MULTIPLIERS[1]
    values ^= values >> np.uint64(31)
    return values


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each byte span. Spans must be non-empty."""
    blocks, lengths = uint64_view(data), ends - starts
    hashes = mix64(blocks[starts] & BYTE_MASKS[np.minimum(lengths, 8)])
    long_spans = np.flatnonzero(lengths > 8)
    if len(long_spans):
        tail_counts = (lengths[long_spans] - 1) // 8
        offsets = 8 * (concat_ranges(np.zeros_like(tail_counts), tail_counts) + 1)
        span_ids = np.repeat(long_spans, tail_counts)
        tail_blocks = (
            blocks[starts[span_ids] + offsets]
            & BYTE_MASKS[np.minimum(lengths[span_ids] - offsets, 8)]
        )
        tail_blocks = mix64(
            mix64(tail_blocks) + offsets.view(np.uint64) * GOLDEN_RATIO_64
        )
        hashes[long_spans] += np.add.reduceat(
            tail_blocks, counts_to_bounds(tail_counts)[:-1]
        )
    return mix64(hashes + lengths.view(np.uint64) * GOLDEN_RATIO_64)


def hash_windows(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash each sliding window of ``length`` hashes by recursively combining its two halves."""
    if length == 1:
        return hashes
    half_hashes = hash_windows(hashes, (length + 1) // 2)
    shift = length // 2
    return mix64(half_hashes[:-shift] * GOLDEN_RATIO_64 + half_hashes[shift:])


def hash_sequences(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return an order-sensitive hash of each group of consecutive hashes."""
    positions = concat_ranges(np.zeros_like(bounds[:-1]), np.diff(bounds))
    return sum_by_group(
        mix64(hashes + positions.view(np.uint64) * GOLDEN_RATIO_64), bounds
    )


def sliding_argmin(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the index of the minimum in each sliding window of ``width`` hashes.

    Only the upper 32 bits are compared, and ties go to the leftmost hash. The selection depends
    only on a window's contents, so identical windows select the same hash, and adjacent windows
    usually select the same index (winnowing: Schleimer et al., 2003).
    """
    index_mask = np.uint64(0xFFFFFFFF)
    minima = (hashes & ~index_mask) | np.arange(len(hashes), dtype=np.uint64)
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        minima = np.minimum(minima[:-step], minima[step:])
        current_width += step
    return (minima & index_mask).view(np.int64)


def window_starts(bounds: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and group id of every window that fits within a single group."""
    counts = np.maximum(np.diff(bounds) - length + 1, 0)
    return concat_ranges(bounds[:-1], counts), np.repeat(np.arange(len(counts)), counts)


def counts_to_bounds(counts: np.ndarray) -> np.ndarray:
    """Convert group sizes to offsets: the start of each group, then the end of the last one."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def bounds_to_group_ids(bounds: np.ndarray) -> np.ndarray:
    """Return the group id of each element."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def sum_by_group(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum the integers in each group; an empty group sums to 0."""
    prefix_sums = np.zeros(len(values) + 1, values.dtype)
    np.cumsum(values, out=prefix_sums[1:])
    return np.diff(prefix_sums[bounds])


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + count)`` for each start and count."""
    bounds = counts_to_bounds(counts)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], counts)


def run_start_mask(*keys: np.ndarray) -> np.ndarray:
    """Flag the first element and each element that differs from its predecessor in any key."""
    is_run_start = np.zeros(len(keys[0]), bool)
    is_run_start[:1] = True
    for key in keys:
        is_run_start[1:] |= key[1:] != key[:-1]
    return is_run_start


def runs(*keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end of each run of consecutive elements that are equal in all keys."""
    bounds = np.append(np.flatnonzero(run_start_mask(*keys)), len(keys[0]))
    return bounds[:-1], bounds[1:]


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end of each run of true values."""
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return edges[::2], edges[1::2]


def get_list_bounds(list_array: pa.Array) -> np.ndarray:
    """Return a list array's offsets into its flattened values, treating null lists as empty."""
    return counts_to_bounds(pc.list_value_length(list_array).fill_null(0).to_numpy())


def find_covered_spans(
    window_runs: pa.Array, row_lengths: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge each row's windows into maximal spans and return each span's row, start and end.

    ``window_runs`` lists, for each row, ranges of window start positions from ``start`` to
    ``end``. Windows that extend past the row's length are ignored.
    """
    row_ids = bounds_to_group_ids(get_list_bounds(window_runs))
    flat_runs = window_runs.flatten()
    starts = flat_runs.field("start").to_numpy()
    ends = np.minimum(
        flat_runs.field("end").to_numpy(), row_lengths[row_ids] - window + 1
    )
    row_offsets = counts_to_bounds(row_lengths + 1)[row_ids]
    order = np.flatnonzero(starts < ends)
    order = order[np.argsort((row_offsets + starts)[order])]
    row_ids = row_ids[order]
    starts = starts[order]
    row_offsets = row_offsets[order]
    max_ends = np.maximum.accumulate(row_offsets + ends[order] + window - 1)
    group_starts, group_ends = runs(
        np.cumsum(row_offsets + starts > np.append(-1, max_ends)[:-1])
    )
    return (
        row_ids[group_starts],
        starts[group_starts].astype(np.int64),
        max_ends[group_ends - 1] - row_offsets[group_starts],
    )


def iter_remaining_segments(
    texts: TextBuffer, row_ids: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> Iterator[list[bytes]]:
    """Yield each text's segments left after removing the given sorted spans of ``texts.data``."""
    cut_points = np.column_stack([starts, ends]).ravel().tolist()
    cut_bounds = (2 * np.searchsorted(row_ids, np.arange(len(texts.bounds)))).tolist()
    for row_id, (start, end) in enumerate(pairwise(texts.bounds.tolist())):
        edges = [start, *cut_points[cut_bounds[row_id] : cut_bounds[row_id + 1]], end]
        yield [
            texts.data[a:b].tobytes()
            for a, b in zip(edges[::2], edges[1::2], strict=True)
        ]


def extract_byte_spans(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.Array:
    """Copy the given byte spans into an Arrow binary array."""
    spans = zip(starts.tolist(), ends.tolist(), strict=True)
    return pa.array([data[start:end].tobytes() for start, end in spans], pa.binary())


def to_binary_array(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Return a zero-copy Arrow binary array with the bytes of each group of consecutive values."""
    offsets = (bounds * values.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, buffers)


def lists(bounds: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Build an Arrow list array with one list per group of consecutive values."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def to_struct_list_array(
    row_ids: np.ndarray, row_count: int, **fields: np.ndarray
) -> pa.ListArray:
    """Build one list of structs per row from field arrays sorted by ``row_ids``."""
    structs = pa.StructArray.from_arrays(
        list(map(pa.array, fields.values())), list(fields)
    )
    return lists(np.searchsorted(row_ids, np.arange(row_count + 1)), structs)
