"""Histogram-based gradient boosting for large datasets, stored in blocks of one byte per feature.

Binning, loss, splits and leaf values match MLlib's ``GBTClassifier``, and the result is an MLlib
model. Each tree level runs one Spark job, which aggregates residuals by node, feature and bin.
Only the smaller child of a split is aggregated; its sibling is derived by histogram subtraction.
Models trained on the same rows share the blocks and the jobs.
"""

import gc
import math
import time
from collections.abc import Iterable, Iterator, Mapping, Sequence
from functools import partial
from itertools import islice
from operator import add
from typing import NamedTuple

import numpy
import pyarrow
from pyspark import RDD, StorageLevel
from pyspark.ml.classification import GBTClassificationModel
from pyspark.sql import DataFrame, Row, SparkSession

from cartcast.models.mllib_trees import TreeNode, to_mllib_model
from cartcast.models.trees import ROOT_NODE_ID, Splits, to_matrix, find_leaf_indices
from cartcast.session import run_concurrently
from cartcast.sources.scratch import get_checkpoint_dir

ROWS_PER_BLOCK = 2**16
ROWS_PER_TASK = 4_000_000
BLOCKS_PER_BATCH = 8
MAX_SUMS_TO_FETCH = 128
TREES_PER_CHECKPOINT = 25
MAX_OBJECTS_TO_SEARCH = 20_000

# Two features are packed into each 16-bit word as first_bin * WORD_BASE + second_bin.
WORD_BASE = 64

# Packed words indexed by (feature pair, row), and current margins indexed by (model, row). The
# label is stored in the second slot of the last word.
Block = tuple[numpy.ndarray, numpy.ndarray]

# Maps each model index to its current tree's splits and the nodes that need histograms next.
HistogramRequests = Mapping[int, tuple[Splits, Sequence[int]]]


class BoostingParams(NamedTuple):
    """Hyperparameters that can vary between models trained on the same blocks."""

    trees: int
    depth: int
    learning_rate: float
    min_leaf_rows: int

    def weight(self, iteration: int) -> float:
        """Return the tree weight for a 1-based boosting iteration."""
        return 1.0 if iteration == 1 else self.learning_rate


def fit_boosted_trees(
    train_df: DataFrame,
    row_count: int,
    thresholds: Sequence[numpy.ndarray],
    model_params: Sequence[BoostingParams],
) -> list[tuple[GBTClassificationModel, float]]:
    """Fit one model per parameter set on the ``values`` and ``label`` columns of all rows.

    Each model is independent of the input partitioning and of the other models. It is returned
    with its idle time: the seconds spent on passes that only served other models.
    """
    spark = train_df.sparkSession
    get_checkpoint_dir(spark)
    # Residuals lie in [-4, 4]. Quantizing them to multiples of this unit makes their sums exact.
    unit = 2.0 ** (row_count.bit_length() - 51)
    shape = len(thresholds), max(map(len, thresholds)) + 1
    max_trees = max(settings.trees for settings in model_params)
    fitted_trees = [[] for _ in model_params]
    idle_seconds = numpy.zeros(len(model_params))
    cached_rdds = [
        _persist_blocks(
            _build_binned_blocks(train_df, row_count, thresholds, len(model_params))
        )
    ]
    try:
        for iteration in range(1, max_trees + 1):
            if iteration % TREES_PER_CHECKPOINT == 0 and iteration < max_trees:
                cached_rdds[-1].checkpoint()
            trees = {
                model_idx: _GrowingTree(thresholds, settings)
                for model_idx, settings in enumerate(model_params)
                if iteration <= settings.trees
            }
            while active_trees := {
                model_idx: tree for model_idx, tree in trees.items() if tree.wanted
            }:
                start_time = time.monotonic()
                _grow_tree_levels(
                    active_trees, cached_rdds[-1], shape, unit, iteration == 1
                )
                is_idle = [
                    model_idx not in active_trees
                    for model_idx in range(len(model_params))
                ]
                idle_seconds[is_idle] += time.monotonic() - start_time
            for model_idx, tree in trees.items():
                fitted_trees[model_idx].append(tree.nodes)
            if len(cached_rdds) > 1:
                cached_rdds.pop(0).unpersist()
            updates = {
                model_idx: (tree.splits, tree.steps(iteration))
                for model_idx, tree in trees.items()
            }
            cached_rdds.append(
                _persist_blocks(cached_rdds[-1].map(partial(_update_margins, updates)))
            )
    finally:
        for blocks in cached_rdds:
            blocks.unpersist()
    build_model = partial(_build_gbt_model, spark, len(thresholds))
    build_tasks = (
        partial(build_model, *args)
        for args in zip(model_params, fitted_trees, strict=True)
    )
    return list(
        zip(run_concurrently(spark, *build_tasks), idle_seconds.tolist(), strict=True)
    )


def _build_gbt_model(
    spark: SparkSession,
    width: int,
    settings: BoostingParams,
    trees: Sequence[Mapping[int, TreeNode]],
) -> GBTClassificationModel:
    return to_mllib_model(
        spark,
        trees,
        [settings.weight(iteration) for iteration in range(1, settings.trees + 1)],
        width,
        maxIter=settings.trees,
        maxDepth=settings.depth,
        stepSize=float(settings.learning_rate),
        minInstancesPerNode=settings.min_leaf_rows,
    )


def _persist_blocks(blocks: RDD) -> RDD:
    return blocks.persist(StorageLevel.MEMORY_AND_DISK_DESER)


def _build_binned_blocks(
    train_df: DataFrame,
    row_count: int,
    thresholds: Sequence[numpy.ndarray],
    model_count: int,
) -> RDD:
    """Bin the rows and pack them into blocks, partitioned so that tasks run in full waves."""
    num_cores = train_df.sparkSession.sparkContext.defaultParallelism
    num_waves = math.ceil(row_count / (num_cores * ROWS_PER_TASK))
    num_partitions = min(num_cores * num_waves, math.ceil(row_count / ROWS_PER_BLOCK))
    width = len(thresholds)
    word_count = len(thresholds) // 2 + 1

    def encode_batches(
        batches: Iterator[pyarrow.RecordBatch],
    ) -> Iterator[pyarrow.RecordBatch]:
        for batch in filter(len, batches):
            columns = to_matrix(batch["values"], width).T
            labels = batch["label"].to_numpy()
            if ((labels != 0) & (labels != 1)).any():
                raise ValueError("A label is neither 0 nor 1")
            bins = numpy.zeros((2 * word_count, len(batch)), numpy.uint16)
            bins[:width], bins[-1] = (
                list(map(numpy.searchsorted, thresholds, columns)),
                labels,
            )
            yield pyarrow.record_batch(
                {"table": [(bins[::2] * WORD_BASE + bins[1::2]).tobytes()]}
            )

    encoded_df = train_df.select("values", "label").mapInArrow(
        encode_batches, "table binary"
    )
    pack_partition = partial(_pack_blocks, word_count, model_count)
    return encoded_df.repartition(num_partitions).rdd.mapPartitions(pack_partition)


def _pack_blocks(
    word_count: int, model_count: int, tables: Iterable[Row]
) -> Iterator[Block]:
    def build_block(chunks: list[numpy.ndarray]) -> Block:
        words = numpy.hstack(chunks)
        return words, numpy.zeros((model_count, words.shape[1]))

    buffer = []
    for (table,) in tables:
        buffer.append(numpy.frombuffer(table, numpy.uint16).reshape(word_count, -1))
        if sum(chunk.shape[1] for chunk in buffer) >= ROWS_PER_BLOCK:
            yield build_block(buffer)
            buffer = []
    if buffer:
        yield build_block(buffer)


class _GrowingTree:
    """A regression tree grown level by level from the histograms of the nodes in ``wanted``."""

    def __init__(self, thresholds: Sequence[numpy.ndarray], settings: BoostingParams):
        self.splits = {}
        self.nodes = {}
        self.wanted = [ROOT_NODE_ID]
        self._thresholds = thresholds
        self._settings = settings
        self._parents = {}

    def add_level(self, histograms: Iterable[numpy.ndarray]) -> None:
        """Split the requested nodes and their siblings wherever the gain is positive."""
        node_histograms = dict(zip(self.wanted, histograms, strict=True))
        if self.splits:
            node_histograms |= {
                node ^ 1: self._parents[node // 2] - node_histograms[node]
                for node in self.wanted
            }
        else:
            self.nodes[ROOT_NODE_ID] = _make_leaf(node_histograms[ROOT_NODE_ID][:, 0])
        self._parents, self.wanted = node_histograms, []
        if self._settings.depth:
            for node, histogram in node_histograms.items():
                self._split(node, histogram)

    def steps(self, iteration: int) -> dict[int, float]:
        """Return each leaf's margin update, weighted for the given boosting iteration."""
        weight = self._settings.weight(iteration)
        leaves = self.nodes.keys() - self.splits.keys()
        return {leaf: weight * self.nodes[leaf].value for leaf in leaves}

    def _split(self, node: int, histogram: numpy.ndarray) -> None:
        gain, feature, split_bin = _find_best_split(
            histogram, self._settings.min_leaf_rows
        )
        if gain > 0:
            nodes = self.nodes
            threshold = self._thresholds[feature][split_bin]
            self.splits[node] = feature, split_bin
            nodes[node] = nodes[node]._replace(
                feature=feature, threshold=threshold, gain=gain
            )
            nodes[2 * node] = _make_leaf(histogram[:, feature, : split_bin + 1])
            nodes[2 * node + 1] = _make_leaf(histogram[:, feature, split_bin + 1 :])
            if node.bit_length() < self._settings.depth:
                self.wanted.append(
                    min(2 * node, 2 * node + 1, key=lambda child: nodes[child].rows)
                )


def _grow_tree_levels(
    trees: Mapping[int, _GrowingTree],
    blocks: RDD,
    shape: tuple[int, int],
    unit: float,
    is_first: bool,
) -> None:
    """Grow every tree by one level in a single Spark job.

    The first iteration fits the labels; later ones fit the negative gradient of the log loss.
    """
    requests = {
        model_idx: (dict(tree.splits), tree.wanted) for model_idx, tree in trees.items()
    }
    partials_rdd = blocks.mapPartitions(
        partial(_compute_task_histograms, requests, shape, unit, is_first)
    )
    can_collect = blocks.getNumPartitions() <= MAX_SUMS_TO_FETCH
    stack_stats = partial(numpy.stack, axis=1)
    total = (
        sum(map(stack_stats, partials_rdd.collect()))
        if can_collect
        else partials_rdd.map(stack_stats).treeReduce(add)
    )
    histograms = iter(total)
    for tree in trees.values():
        tree.add_level(islice(histograms, len(tree.wanted)))


def _make_leaf(bin_stats: numpy.ndarray) -> TreeNode:
    row_count, residual_sum = bin_stats.sum(axis=1)
    return TreeNode(int(row_count), float(residual_sum / row_count))


def _find_best_split(
    histogram: numpy.ndarray, min_leaf_rows: int
) -> tuple[float, int, int]:
    """Return the largest variance reduction, with its feature and last left bin (first on ties)."""
    left = histogram.cumsum(axis=2)
    counts, sums = numpy.stack([left, left[:, :, -1:] - left], axis=1)
    means = sums / numpy.maximum(counts, 1)
    gains = counts.prod(axis=0) * ((means[0] - means[1]) / counts.sum(axis=0)) ** 2
    gains[counts.min(axis=0) < min_leaf_rows] = 0
    return float(gains.max()), *divmod(int(gains.argmax()), gains.shape[1])


def _unpack_bins(words: numpy.ndarray, feature: int) -> numpy.ndarray:
    word = words[feature // 2]
    return (word & WORD_BASE - 1 if feature % 2 else word // WORD_BASE).astype(
        numpy.uint8
    )


def _get_leaf_indices(
    splits: Splits, leaves: Iterable[int], words: numpy.ndarray
) -> numpy.ndarray:
    bins = {feature: _unpack_bins(words, feature) for feature in dict(splits.values())}
    return find_leaf_indices(splits, leaves, bins, words.shape[1])


def _compute_task_histograms(
    wanted: HistogramRequests,
    shape: tuple[int, int],
    unit: float,
    is_first: bool,
    blocks: Iterable[Block],
) -> Iterator[tuple[numpy.ndarray, numpy.ndarray]]:
    """Compute all requested node histograms, ordered by model, in one pass over a partition."""

    def compute_histograms(
        model_idx: int, batch: Iterable[Block]
    ) -> tuple[numpy.ndarray, numpy.ndarray]:
        model_blocks = ((words, margins[model_idx]) for words, margins in batch)
        return next(
            _compute_model_histograms(
                *wanted[model_idx], shape, unit, is_first, model_blocks
            )
        )

    block_iter = iter(blocks)
    batches = (
        iter(lambda: list(islice(block_iter, BLOCKS_PER_BATCH)), [])
        if len(wanted) > 1
        else [block_iter]
    )
    sums = numpy.zeros((sum(len(nodes) for _, nodes in wanted.values()), *shape))
    counts = sums.astype(numpy.uint32)
    for batch in batches:
        batch_counts, batch_sums = zip(
            *(compute_histograms(model_idx, batch) for model_idx in wanted), strict=True
        )
        counts += numpy.concatenate(batch_counts)
        sums += numpy.concatenate(batch_sums)
    yield counts, sums


def _compute_model_histograms(
    splits: Splits,
    nodes: Sequence[int],
    shape: tuple[int, int],
    unit: float,
    is_first: bool,
    blocks: Iterable[Block],
) -> Iterator[tuple[numpy.ndarray, numpy.ndarray]]:
    """Yield row counts and residual sums by node, feature and bin, given one model's margins."""
    # Workers run garbage collection after each task. Freeze loaded modules to avoid rescanning them.
    if len(gc.get_objects()) > MAX_OBJECTS_TO_SEARCH:
        gc.collect()
        gc.freeze()

    # Build a joint histogram for the two features in each word, then marginalize along each axis.
    # A cell's real part holds the row count, and its imaginary part the quantized residual sum.
    width, bin_count = shape
    joint_hists = numpy.zeros(
        (math.ceil(width / 2), len(nodes), bin_count, WORD_BASE), complex
    )
    cells_per_node = numpy.min_scalar_type(joint_hists[0].size).type(
        bin_count * WORD_BASE
    )
    for words, margins in blocks:
        if splits:
            leaf_indices = _get_leaf_indices(splits, nodes, words)
            row_indices = numpy.flatnonzero(leaf_indices != 0)
            words = (
                words.take(row_indices, axis=1)
                + (leaf_indices.take(row_indices) - 1) * cells_per_node
            )
            margins = margins.take(row_indices)
        signed_labels = 2.0 * _unpack_bins(words, -1) - 1
        residuals = (
            signed_labels
            if is_first
            else 4 * signed_labels / (1 + numpy.exp(2 * signed_labels * margins))
        )
        increments = numpy.empty(len(residuals), complex)
        increments.real, increments.imag = 1, numpy.rint(residuals * (1 / unit))
        for joint_hist, cell_indices in zip(
            joint_hists, words[: len(joint_hists)], strict=True
        ):
            numpy.add.at(
                joint_hist.ravel(), cell_indices.astype(numpy.intp), increments
            )

    marginals = numpy.stack(
        [joint_hists.sum(axis=3), joint_hists.sum(axis=2)[..., :bin_count]], axis=1
    )
    histograms = marginals.reshape(-1, len(nodes), bin_count)[:width].swapaxes(0, 1)
    yield histograms.real.astype(numpy.uint32), histograms.imag * unit


def _update_margins(
    trees: Mapping[int, tuple[Splits, Mapping[int, float]]], block: Block
) -> Block:
    """Return the block with each model's new tree predictions added to that model's margins."""
    words, margins = block[0], block[1].copy()
    for model_idx, (splits, leaf_values) in trees.items():
        margins[model_idx] += numpy.take(
            [0.0, *leaf_values.values()], _get_leaf_indices(splits, leaf_values, words)
        )
    return words, margins
