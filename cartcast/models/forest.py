"""Random forest for binary labels, trained from label histograms with one Spark job per level.

Each tree uses a bootstrap sample of all rows. A row's sample weight is derived from a hash of its
key, so the samples are never materialized and the forest is independent of the partitioning.
"""

import math
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from functools import partial

import numpy
import pyarrow
from pyspark.ml import Model
from pyspark.ml.functions import vector_to_array
from pyspark.ml.param import Param, Params
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from cartcast.functions.draws import deterministic_uniform
from cartcast.models.trees import (
    ROOT_NODE_ID,
    Tree,
    TreeEnsemble,
    to_matrix,
    find_leaf_indices,
)
from cartcast.schema import PAIR_KEYS
from cartcast.sources.scratch import materialize

MAX_BINS = 32
THRESHOLD_SAMPLE_ROWS = 10_000
ROWS_PER_RECORD = 128
ROWS_PER_BLOCK = 2**17
MIN_ROWS_FOR_JOINT_HISTOGRAM = 4_000
MAX_NODES_TO_SEARCH = 4

# Inverse CDF of Poisson(1): maps a 16-bit hash to a row's count in a bootstrap sample.
POISSON_COUNT_TABLE = numpy.searchsorted(
    numpy.cumsum([2**16 / math.e / math.factorial(k) for k in range(12)]),
    numpy.arange(2**16) + 0.5,
).astype(numpy.uint8)

# Hash values above which a row's bootstrap count increases by one.
POISSON_THRESHOLDS = numpy.repeat(
    numpy.arange(2**16 - 1), numpy.diff(POISSON_COUNT_TABLE)
).tolist()

SPLIT_SCHEMA = "tree long, node long, feature long, last_bin long, shares array<double>"


class ForestModel(Model, DefaultParamsReadable, DefaultParamsWritable):
    """Adds ``prediction``: the class 1 probability for ``features``, averaged over all trees."""

    trees = Param(Params._dummy(), "trees", "the trees as nested lists")
    width = Param(Params._dummy(), "width", "the number of features")

    def probability(self, values: Column) -> Column:
        """Return the mean class 1 probability for a feature array column."""
        trees = self.getOrDefault(self.trees)
        num_features = self.getOrDefault(self.width)
        forest = TreeEnsemble(trees, num_features)
        tree_count = len(trees)

        @F.arrow_udf("double")
        def predict_probability(vectors: pyarrow.Array) -> pyarrow.Array:
            return pyarrow.array(
                forest.totals(to_matrix(vectors, num_features)) / tree_count
            )

        return predict_probability(values)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.withColumn(
            "prediction", self.probability(vector_to_array("features"))
        )


@dataclass
class GrowingTree:
    """A tree's training state: splits, class 1 probabilities and open nodes' candidate features."""

    multiplier: numpy.uint32
    open_nodes: dict[int, list[int]]
    splits: dict[int, tuple[int, int]] = field(default_factory=dict)
    shares: dict[int, float] = field(default_factory=dict)

    def label_counts(
        self, codes: numpy.ndarray, row_hashes: numpy.ndarray
    ) -> numpy.ndarray:
        """Count a block's bootstrap-sampled rows by open node, candidate feature, bin and label."""
        tree_hashes = (row_hashes * self.multiplier >> 16).astype(numpy.uint16)
        sample_counts = sum(
            (tree_hashes > threshold).view(numpy.uint8)
            for threshold in POISSON_THRESHOLDS
        )
        splits = {
            node: (feature, 2 * split_bin + 1)
            for node, (feature, split_bin) in self.splits.items()
        }
        leaf_indices = find_leaf_indices(
            splits, self.open_nodes, dict(enumerate(codes)), len(row_hashes)
        )
        node_rows = _group_rows_by_node(
            leaf_indices * (sample_counts > 0), len(self.open_nodes)
        )
        counts = []
        for rows, candidates in zip(node_rows, self.open_nodes.values(), strict=True):
            weights = sample_counts.take(rows).astype(float)
            counts += _compute_weighted_histograms(
                [codes[feature].take(rows) for feature in candidates], weights
            )
        return numpy.concatenate(counts, dtype=float)

    def grown(self, thresholds: list[numpy.ndarray], node: int = ROOT_NODE_ID) -> Tree:
        """Return the fitted subtree rooted at ``node``."""
        if node not in self.splits:
            return self.shares[node]
        feature, split_bin = self.splits[node]
        children = (self.grown(thresholds, child) for child in (2 * node, 2 * node + 1))
        return [feature, float(thresholds[feature][split_bin]), *children]


def _group_rows_by_node(
    leaf_indices: numpy.ndarray, num_nodes: int
) -> list[numpy.ndarray]:
    """Group row indices by 1-based leaf index. With many nodes, one sort beats a scan per node."""
    if num_nodes <= MAX_NODES_TO_SEARCH:
        return [numpy.flatnonzero(leaf_indices == i + 1) for i in range(num_nodes)]
    order = leaf_indices.argsort(kind="stable")
    offsets = leaf_indices.searchsorted(
        numpy.arange(num_nodes, dtype=leaf_indices.dtype), "right", order
    )
    return numpy.split(order, offsets)[1:]


def _compute_weighted_histograms(
    columns: list[numpy.ndarray], weights: numpy.ndarray
) -> list[numpy.ndarray]:
    """Return a weighted histogram per column. Large inputs are counted two columns at a time."""
    histograms, num_codes = [], 2 * MAX_BINS
    while len(weights) >= MIN_ROWS_FOR_JOINT_HISTOGRAM and len(columns) > 1:
        first, second, *columns = columns
        joint_codes = (first * numpy.uint16(num_codes) + second).astype(numpy.intp)
        joint_hist = numpy.bincount(joint_codes, weights, num_codes**2).reshape(
            num_codes, num_codes
        )
        histograms += [joint_hist.sum(axis=1), joint_hist.sum(axis=0)]
    return histograms + [
        numpy.bincount(column, weights, num_codes) for column in columns
    ]


def fit_forest(
    train_df: DataFrame,
    row_count: int,
    num_trees: int,
    depth: int,
    min_leaf_rows: int,
    seed: int,
) -> ForestModel:
    """Fit a random forest using Gini impurity and sqrt(num_features) candidate features per node."""
    thresholds = _thresholds(train_df, row_count, seed)
    row_hash = F.shiftright(
        F.xxhash64(F.lit("bootstrap"), F.lit(seed), *PAIR_KEYS), 32
    ).cast("int")
    hashed_df = train_df.select("values", "label", row_hash.alias("draw"))
    binned_df = hashed_df.mapInArrow(
        partial(_bin_features, thresholds), "cells binary, draws binary"
    )
    binned_df = materialize(binned_df, "binned")

    rng = numpy.random.default_rng(seed)
    num_features = len(thresholds)

    def sample_features() -> list[int]:
        return rng.permutation(num_features)[
            : math.ceil(math.sqrt(num_features))
        ].tolist()

    multipliers = rng.integers(2**32, size=num_trees, dtype=numpy.uint32) | 1
    trees = [
        GrowingTree(multiplier, {ROOT_NODE_ID: sample_features()})
        for multiplier in multipliers
    ]
    for level in range(max(depth, 1)):
        active_trees = {
            tree_id: tree for tree_id, tree in enumerate(trees) if tree.open_nodes
        }
        if not active_trees:
            break
        best_splits = _find_level_splits(binned_df, active_trees, min_leaf_rows)
        for tree in trees:
            tree.open_nodes = {}
        for tree_id, node, feature, split_bin, probabilities in best_splits:
            tree, children = trees[tree_id], (2 * node, 2 * node + 1)
            tree.shares.update(zip((node, *children), probabilities, strict=True))
            if feature is not None and level < depth:
                tree.splits[node] = feature, split_bin
                impure_children = (
                    child for child in children if 0 < tree.shares[child] < 1
                )
                tree.open_nodes.update(
                    {child: sample_features() for child in impure_children}
                )
    return ForestModel()._set(
        trees=[tree.grown(thresholds) for tree in trees], width=num_features
    )


def _find_level_splits(
    binned_df: DataFrame, saplings: Mapping[int, GrowingTree], min_leaf_rows: int
) -> list[Row]:
    """Count labels per partition, aggregate by tree, and collect each open node's best split."""

    def choose_tree_splits(partial_counts: pyarrow.Table) -> pyarrow.Table:
        return _choose_splits(partial_counts, saplings, min_leaf_rows)

    counts_df = binned_df.mapInArrow(
        partial(_count_labels, saplings), "tree long, counts binary"
    )
    return sorted(
        counts_df.groupBy("tree")
        .applyInArrow(choose_tree_splits, SPLIT_SCHEMA)
        .collect()
    )


def _thresholds(df: DataFrame, row_count: int, seed: int) -> list[numpy.ndarray]:
    """Compute approximately equal-frequency bin edges for each feature from a bounded sample."""
    sample_df = df.filter(
        deterministic_uniform("bins", PAIR_KEYS, seed)
        < THRESHOLD_SAMPLE_ROWS / row_count
    )
    thresholds = []
    for column in numpy.array(
        [row[0] for row in sample_df.select("values").collect()], float
    ).T:
        values, counts = numpy.unique(column, return_counts=True)
        cum_counts = counts.cumsum()
        bin_ends = list(range(len(values) - 1))
        if len(values) > MAX_BINS:
            bin_ends, rows_binned = [], 0
            for remaining_bins in range(MAX_BINS, 1, -1):
                bin_end = cum_counts.searchsorted(
                    rows_binned + (len(column) - rows_binned) / remaining_bins
                )
                bin_ends.append(min(bin_end, len(values) - 2))
                rows_binned = cum_counts[bin_end]
        thresholds.append(numpy.unique((values[:-1] / 2 + values[1:] / 2)[bin_ends]))
    return thresholds


def _bin_features(
    thresholds: list[numpy.ndarray], batches: Iterator[pyarrow.RecordBatch]
) -> Iterator[pyarrow.RecordBatch]:
    """Encode each feature value as one byte: ``2 * bin + label``.

    Many rows are packed into each record because per-record overhead dominates the read cost.
    """
    for batch in filter(len, batches):
        columns = to_matrix(batch["values"], len(thresholds)).T
        bins = numpy.column_stack(list(map(numpy.searchsorted, thresholds, columns)))
        codes = (2 * bins + batch["label"].to_numpy()[:, None]).astype(numpy.uint8)
        yield pyarrow.record_batch(
            {
                "cells": _pack_records(codes),
                "draws": _pack_records(batch["draw"].to_numpy()),
            }
        )


def _pack_records(rows: numpy.ndarray) -> list[bytes]:
    offsets = range(0, len(rows), ROWS_PER_RECORD)
    return [rows[offset : offset + ROWS_PER_RECORD].tobytes() for offset in offsets]


def _coalesce_batches(
    batches: Iterator[pyarrow.RecordBatch],
) -> Iterator[pyarrow.RecordBatch]:
    buffer = []
    for batch in filter(len, batches):
        buffer.append(batch)
        if sum(map(len, buffer)) * ROWS_PER_RECORD >= ROWS_PER_BLOCK:
            yield pyarrow.concat_batches(buffer)
            buffer = []
    if buffer:
        yield pyarrow.concat_batches(buffer)


def _count_labels(
    saplings: Mapping[int, GrowingTree], batches: Iterator[pyarrow.RecordBatch]
) -> Iterator[pyarrow.RecordBatch]:
    """Aggregate a partition into one row of label counts per tree, regardless of its size."""
    totals = {}
    for block in _coalesce_batches(batches):
        row_hashes = numpy.frombuffer(
            b"".join(block["draws"].to_pylist()), numpy.uint32
        )
        packed = numpy.frombuffer(b"".join(block["cells"].to_pylist()), numpy.uint8)
        codes = packed.reshape(len(row_hashes), -1).T.copy()
        for tree_id, tree in saplings.items():
            totals[tree_id] = totals.get(tree_id, 0) + tree.label_counts(
                codes, row_hashes
            )
    if totals:
        counts = [total.tobytes() for total in totals.values()]
        yield pyarrow.record_batch({"tree": list(totals), "counts": counts})


def _choose_splits(
    partial_counts: pyarrow.Table,
    saplings: Mapping[int, GrowingTree],
    min_leaf_rows: int,
) -> pyarrow.Table:
    """Return each open node's best split and the class 1 probabilities of the node and children.

    The feature is null if no split has a positive gain.
    """
    tree_id = partial_counts["tree"][0].as_py()
    nodes = saplings[tree_id].open_nodes
    counts = sum(
        numpy.frombuffer(blob.as_buffer()) for blob in partial_counts["counts"]
    )
    left = counts.reshape(len(nodes), -1, MAX_BINS, 2).cumsum(axis=2)
    parent = numpy.broadcast_to(left[:, :, -1:], left.shape)
    class_counts = numpy.stack([parent, left, parent - left]).reshape(
        3, len(nodes), -1, 2
    )
    sizes = class_counts.sum(axis=3)
    probabilities = class_counts[..., 1] / numpy.maximum(sizes, 1)
    gains = sizes[1] * sizes[2] * (probabilities[1] - probabilities[2]) ** 2
    gains[sizes.min(axis=0) < min_leaf_rows] = 0

    node_idx = numpy.arange(len(nodes))
    best_idx = gains.argmax(axis=1)
    features = numpy.array(list(nodes.values()))[node_idx, best_idx // MAX_BINS]
    return pyarrow.table(
        {
            "tree": [tree_id] * len(nodes),
            "node": list(nodes),
            "feature": pyarrow.array(features, mask=gains[node_idx, best_idx] == 0),
            "last_bin": best_idx % MAX_BINS,
            "shares": probabilities[:, node_idx, best_idx].T.tolist(),
        }
    )
