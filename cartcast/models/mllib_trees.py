"""MLlib compatibility for tree models: matching bin edges and the same saved model format."""

import json
import time
from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple
from uuid import uuid4

import numpy
import pyarrow
from pyspark.ml.classification import GBTClassificationModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartcast.models.trees import Tree, TreeEnsemble, to_matrix
from cartcast.sources.scratch import new_scratch_path

MAX_BINS = 32
MIN_THRESHOLD_SAMPLE_ROWS = 10_000

TREE_METADATA_SCHEMA = "treeID int, metadata string, weights double"
NODE_DATA_SCHEMA = """
    treeID int,
    nodeData struct<
        id int, prediction double, impurity double, impurityStats array<double>, rawCount long,
        gain double, leftChild int, rightChild int,
        split struct<featureIndex int, leftCategoriesOrThreshold array<double>, numCategories int>
    >
"""


class TreeNode(NamedTuple):
    """A node's training row count and mean target value, plus its split for internal nodes."""

    rows: int
    value: float
    feature: int = -1
    threshold: float | None = None
    gain: float = -1.0


def compute_mllib_thresholds(
    sorted_df: DataFrame, row_count: int, seed: int
) -> list[numpy.ndarray]:
    """Return MLlib's bin edges per feature in ``values``, for this partitioning and row order."""
    spark, sample_df = sorted_df.sparkSession, sorted_df.select("values")
    fraction = min(MIN_THRESHOLD_SAMPLE_ROWS / row_count, 1.0)
    if fraction < 1:
        # Sample in the JVM: Python's samplers would pick different rows and so change the trees.
        sample_seed = spark._jvm.org.apache.spark.util.random.XORShiftRandom(
            seed
        ).nextInt()
        sample_jrdd = sample_df._jdf.javaRDD().sample(False, fraction, sample_seed)
        sample_df = DataFrame(
            spark._jsparkSession.createDataFrame(sample_jrdd, sample_df._jdf.schema()),
            spark,
        )
    columns = numpy.array([values for (values,) in sample_df.collect()], float).T
    return [_compute_bin_edges(column, fraction * row_count) for column in columns]


def _compute_bin_edges(column: numpy.ndarray, expected_rows: float) -> numpy.ndarray:
    """Return midpoints that form equal-frequency bins, counting any sample shortfall as zeros."""
    values, counts = numpy.unique(column[column != 0], return_counts=True)
    zero_count = expected_rows - counts.sum()
    if zero_count > 1e-6:
        zero_idx = values.searchsorted(0)
        values = numpy.insert(values, zero_idx, 0)
        counts = numpy.insert(counts * 1.0, zero_idx, zero_count)
    midpoints = (values[:-1] + values[1:]) / 2
    if len(midpoints) < MAX_BINS:
        return midpoints
    cum_counts = counts.cumsum()
    stride = expected_rows / MAX_BINS
    edges, target = [], stride
    for midpoint, cum_count, next_cum_count in zip(
        midpoints, cum_counts[:-1], cum_counts[1:], strict=True
    ):
        if abs(cum_count - target) < abs(next_cum_count - target):
            edges.append(midpoint)
            target += stride
    return numpy.array(edges)


def to_mllib_model(
    spark: SparkSession,
    trees: Sequence[Mapping[int, TreeNode]],
    weights: Sequence[float],
    width: int,
    **model_params: float,
) -> GBTClassificationModel:
    """Convert trees to an MLlib model that loads with plain Spark. Node impurity is set to NaN."""

    def build_metadata(class_name: str, params: Mapping, **extra_metadata: int) -> str:
        return json.dumps(
            {
                "class": f"org.apache.spark.ml.{class_name}",
                "timestamp": int(time.time() * 1000),
                "sparkVersion": spark.version,
                "uid": uuid4().hex,
                "paramMap": params,
                "defaultParamMap": {"impurity": "variance"},
                **extra_metadata,
            }
        )

    extra_metadata = {"numFeatures": width, "numTrees": len(trees)}
    model_metadata = build_metadata(
        "classification.GBTClassificationModel", model_params, **extra_metadata
    )
    tree_metadata = [
        (
            tree_id,
            build_metadata("regression.DecisionTreeRegressionModel", {}),
            float(weight),
        )
        for tree_id, weight in enumerate(weights)
    ]
    node_rows = [
        (tree_id, row)
        for tree_id, nodes in enumerate(trees)
        for row in _build_node_rows(nodes)
    ]

    path = new_scratch_path(spark, "boosted")
    spark.createDataFrame([(model_metadata,)], "value string").coalesce(1).write.text(
        f"{path}/metadata"
    )
    spark.createDataFrame(tree_metadata, TREE_METADATA_SCHEMA).coalesce(
        1
    ).write.parquet(f"{path}/treesMetadata")
    spark.createDataFrame(node_rows, NODE_DATA_SCHEMA).coalesce(1).write.parquet(
        f"{path}/data"
    )
    return GBTClassificationModel.load(path)


def _build_node_rows(nodes: Mapping[int, TreeNode]) -> list[tuple]:
    """Build MLlib node rows in preorder. A node ID's binary digits encode its path from the root."""
    mllib_ids = {node: mllib_id for mllib_id, node in enumerate(sorted(nodes, key=bin))}
    node_rows = []
    for node, mllib_id in mllib_ids.items():
        row_count, value, feature, threshold, gain = nodes[node]
        children = mllib_ids.get(2 * node, -1), mllib_ids.get(2 * node + 1, -1)
        split = feature, [] if threshold is None else [float(threshold)], -1
        impurity_stats = [float(row_count), row_count * value, numpy.nan]
        node_rows.append(
            (
                mllib_id,
                value,
                numpy.nan,
                impurity_stats,
                row_count,
                gain,
                *children,
                split,
            )
        )
    return node_rows


def extract_weighted_trees(
    spark: SparkSession, classifier: GBTClassificationModel
) -> list[Tree]:
    """Read the trees from MLlib's saved node table, weighted so that they sum to the margin."""
    path = new_scratch_path(spark, "trees")
    classifier.save(path)
    node_rows = (
        spark.read.parquet(f"{path}/data").select("treeID", "nodeData").collect()
    )
    nodes = {(tree_id, node.id): node for tree_id, node in node_rows}
    weights = classifier.treeWeights

    def build_subtree(tree_id: int, node_id: int) -> Tree:
        node = nodes[tree_id, node_id]
        if node.leftChild < 0:
            return node.prediction * weights[tree_id]
        (threshold,) = node.split.leftCategoriesOrThreshold
        children = build_subtree(tree_id, node.leftChild), build_subtree(
            tree_id, node.rightChild
        )
        return [node.split.featureIndex, threshold, *children]

    return [build_subtree(tree_id, 0) for tree_id in range(len(weights))]


def build_gbt_probability_udf(
    spark: SparkSession, classifier: GBTClassificationModel
) -> Callable[[Column], Column]:
    """Return a vectorized UDF that maps a feature array to the model's class 1 probability."""
    num_features = classifier.numFeatures
    ensemble = TreeEnsemble(extract_weighted_trees(spark, classifier), num_features)

    @F.arrow_udf("double")
    def predict_probability(values: pyarrow.Array) -> pyarrow.Array:
        return pyarrow.array(
            1 / (1 + numpy.exp(-2 * ensemble.totals(to_matrix(values, num_features))))
        )

    return predict_probability
