"""Vectorized batch inference for decision tree ensembles."""

from collections.abc import Iterable, Iterator, Mapping, Sequence

import numpy
import pyarrow

# A tree is a leaf value or [feature, threshold, left, right]; values <= threshold go left.
Tree = float | list

# Maps each internal node ID to its split feature and the last bin that goes left.
Splits = Mapping[int, tuple[int, int]]

ROOT_NODE_ID = 1  # during training, the children of node n are 2n and 2n + 1
LEAVES_PER_WORD = 32
ROWS_PER_CHUNK = 256
MIN_ROWS_PER_RUN = 8


def to_matrix(vectors: pyarrow.ListArray, width: int) -> numpy.ndarray:
    """Convert equal-length arrays to the rows of a matrix, raising on any null or NaN."""
    matrix = vectors.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)
    if numpy.isnan(matrix).any():
        raise ValueError("A null or NaN is left in the model input")
    return matrix


def find_leaf_indices(
    splits: Splits,
    leaf_ids: Iterable[int],
    bins: Mapping[int, numpy.ndarray],
    row_count: int,
) -> numpy.ndarray:
    """Return the 1-based index of each row's leaf in ``leaf_ids``, or 0 if it is not listed."""
    index_by_leaf = {leaf_id: index for index, leaf_id in enumerate(leaf_ids, start=1)}
    leaf_indices = numpy.zeros(row_count, numpy.min_scalar_type(len(index_by_leaf)))
    stack = [(ROOT_NODE_ID, numpy.ones(row_count, bool))]
    while stack:
        node_id, row_mask = stack.pop()
        if node_id in splits:
            feature, last_bin = splits[node_id]
            left_mask = row_mask & (bins[feature] <= last_bin)
            stack += [(2 * node_id + 1, row_mask ^ left_mask), (2 * node_id, left_mask)]
        elif node_id in index_by_leaf:
            leaf_indices += row_mask.view(numpy.uint8) * leaf_indices.dtype.type(
                index_by_leaf[node_id]
            )
    return leaf_indices


class TreeEnsemble:
    """An additive tree ensemble evaluated with leaf bitmasks.

    Each feature value maps to a bitmask of the leaves that remain reachable. Intersecting the
    masks of all features identifies the single leaf that a row reaches in each tree.
    """

    def __init__(self, trees: Sequence[Tree], width: int):
        words = []
        self._large_trees = []
        self._last_words = []
        for tree in trees:
            leaves = list(
                _iter_leaf_bounds(tree, [-numpy.inf] * width, [numpy.inf] * width)
            )
            offsets = range(0, len(leaves), LEAVES_PER_WORD)
            words += [leaves[offset : offset + LEAVES_PER_WORD] for offset in offsets]
            self._last_words.append(len(words) - 1)
            if len(offsets) > 1:
                self._large_trees.append(slice(len(words) - len(offsets), len(words)))

        # Each word has a trailing slot with value 0, used for rows whose leaf is in another word.
        self._values = numpy.zeros((len(words), LEAVES_PER_WORD + 1))
        bounds = numpy.full((2, width, len(words), LEAVES_PER_WORD), numpy.inf)
        for word, leaves in enumerate(words):
            for bit, (value, *leaf_bounds) in enumerate(leaves):
                self._values[word, bit], bounds[:, :, word, bit] = value, leaf_bounds

        self._cuts, self._allowed = [], []
        for lower, upper in zip(*bounds, strict=True):
            self._cuts.append(numpy.unique(upper[upper < numpy.inf]))
            bin_edges = numpy.append(self._cuts[-1], numpy.inf)[:, None, None]
            masks = numpy.packbits(
                (lower < bin_edges) & (bin_edges <= upper), axis=2, bitorder="little"
            )
            self._allowed.append(masks.view("<u4")[:, :, 0])

    def totals(self, rows: numpy.ndarray) -> numpy.ndarray:
        """Return each row's leaf values summed over all trees."""
        totals = numpy.empty(len(rows))
        for chunk, values in self._word_values(rows):
            totals[chunk] = values.sum(axis=1)
        return totals

    def running_totals(
        self, rows: numpy.ndarray
    ) -> Iterator[tuple[slice, numpy.ndarray]]:
        """Yield each chunk's row slice and its rows' cumulative sums after every tree."""
        for chunk, values in self._word_values(rows):
            sums = values.cumsum(axis=1)
            yield chunk, (
                sums.take(self._last_words, axis=1) if self._large_trees else sums
            )

    def totals_and_changes(
        self, rows: numpy.ndarray, baseline_values: Sequence[float]
    ) -> tuple[numpy.ndarray, numpy.ndarray]:
        """Return each row's total and its change when each feature is replaced by its baseline.

        The changes are indexed by feature and row. A row moves to a leaf that is reachable with
        the baseline value and was excluded only by the feature's original value.
        """
        ((_, baseline_masks),) = self._in_parts(
            numpy.tile(baseline_values, (ROWS_PER_CHUNK, 1))
        )
        totals = numpy.empty(len(rows))
        deltas = numpy.empty(rows.shape[::-1])
        row_indices, word_indices = numpy.indices(
            (ROWS_PER_CHUNK, len(self._values))
        ).reshape(2, -1)
        for chunk, feature_masks in self._in_parts(rows):
            matches_all = numpy.full_like(feature_masks[0], 2**LEAVES_PER_WORD - 1)
            matches_all_but_one = matches_all.copy()
            for mask in feature_masks:
                matches_all_but_one &= mask
                matches_all_but_one |= matches_all
                matches_all &= mask
            values = self._leaf_values(matches_all)
            totals[chunk] = values.sum(axis=1)
            for word_slice in self._large_trees:
                values[:, word_slice] = values[:, word_slice].sum(axis=1, keepdims=True)
            for feature, (mask, baseline_mask) in enumerate(
                zip(feature_masks, baseline_masks, strict=True)
            ):
                new_leaf_mask = numpy.invert(mask, out=mask)
                new_leaf_mask &= matches_all_but_one
                new_leaf_mask &= baseline_mask[: len(mask)]
                changed_indices = numpy.flatnonzero(new_leaf_mask != 0)
                delta = self._leaf_values(
                    new_leaf_mask.take(changed_indices),
                    word_indices.take(changed_indices),
                )
                delta -= values.take(changed_indices)
                deltas[feature, chunk] = numpy.bincount(
                    row_indices.take(changed_indices), delta, len(mask)
                )
        return totals, deltas

    def _word_values(
        self, rows: numpy.ndarray
    ) -> Iterator[tuple[slice, numpy.ndarray]]:
        """Yield leaf values indexed by row and word, in chunks that fit the CPU cache."""
        (shared_table, run_indices), *lookups = self._lookups(rows.T.copy())
        for start in range(0, len(rows), ROWS_PER_CHUNK):
            chunk = slice(start, start + ROWS_PER_CHUNK)
            leaf_masks = shared_table.take(run_indices[chunk], axis=0)
            for table, bins in lookups:
                leaf_masks &= table.take(bins[chunk], axis=0)
            yield chunk, self._leaf_values(leaf_masks)

    def _lookups(
        self, columns: numpy.ndarray
    ) -> list[tuple[numpy.ndarray, numpy.ndarray]]:
        """Build leaf bitmask lookup tables, each paired with every row's index into it.

        Features that rarely change between consecutive rows, such as user features across one
        user's pairs, share the first table, which has one entry per run of rows.
        """
        has_changed = numpy.ones(columns.shape, bool)
        has_changed[:, 1:] = columns[:, 1:] != columns[:, :-1]
        has_long_runs = has_changed.sum(axis=1) * MIN_ROWS_PER_RUN <= columns.shape[1]
        is_run_start = has_changed[has_long_runs].any(axis=0)
        is_run_start[:1] = True
        shared_table = numpy.full(
            (is_run_start.sum(), len(self._values)),
            2**LEAVES_PER_WORD - 1,
            numpy.uint32,
        )
        lookups = [(shared_table, is_run_start.cumsum() - 1)]
        for feature, (table, thresholds) in enumerate(
            zip(self._allowed, self._cuts, strict=True)
        ):
            if has_long_runs[feature]:
                shared_table &= table.take(
                    thresholds.searchsorted(columns[feature, is_run_start]), axis=0
                )
            else:
                lookups.append((table, thresholds.searchsorted(columns[feature])))
        return lookups

    def _in_parts(self, rows: numpy.ndarray) -> Iterator[tuple[slice, numpy.ndarray]]:
        """Yield leaf bitmasks by feature, row and word, in chunks that fit the CPU cache."""
        bins = [
            thresholds.searchsorted(column)
            for thresholds, column in zip(self._cuts, rows.T, strict=True)
        ]
        mask_buffer = numpy.empty(
            (len(bins), ROWS_PER_CHUNK, len(self._values)), numpy.uint32
        )
        for start in range(0, len(rows), ROWS_PER_CHUNK):
            chunk = slice(start, min(start + ROWS_PER_CHUNK, len(rows)))
            chunk_masks = mask_buffer[:, : chunk.stop - start]
            for table, feature_bins, target in zip(
                self._allowed, bins, chunk_masks, strict=True
            ):
                table.take(feature_bins[chunk], axis=0, out=target, mode="clip")
            yield chunk, chunk_masks

    def _leaf_values(
        self, leaf_masks: numpy.ndarray, word_indices: numpy.ndarray | None = None
    ) -> numpy.ndarray:
        word_indices = (
            numpy.arange(len(self._values)) if word_indices is None else word_indices
        )
        return self._values.take(
            word_indices * (LEAVES_PER_WORD + 1) + numpy.bitwise_count(leaf_masks - 1)
        )


def _iter_leaf_bounds(
    tree: Tree, lower: list[float], upper: list[float]
) -> Iterator[tuple]:
    """Yield each leaf's value with its exclusive lower and inclusive upper bound per feature."""
    if not isinstance(tree, list):
        yield tree, lower, upper
        return
    feature, threshold, left, right = tree
    left_upper, right_lower = list(upper), list(lower)
    left_upper[feature] = min(threshold, upper[feature])
    right_lower[feature] = max(threshold, lower[feature])
    yield from _iter_leaf_bounds(left, lower, left_upper)
    yield from _iter_leaf_bounds(right, right_lower, upper)
