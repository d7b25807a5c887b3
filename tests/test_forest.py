"""Tests for the random forest, compared with row-by-row tree traversal."""

import numpy
import pytest
from pyspark.sql import functions as F

from cartcast.functions.draws import deterministic_uniform
from cartcast.models import forest
from cartcast.models.learners import Forest
from cartcast.models.reorder_model import ReorderModel
from cartcast.models.trees import TreeEnsemble
from cartcast.schema import PAIR_KEYS


def make_random_tree(rng, depth, width):
    if depth == 0 or rng.random() < 0.1:
        return rng.normal()
    children = (make_random_tree(rng, depth - 1, width) for _ in range(2))
    return [int(rng.integers(width)), float(rng.integers(9)), *children]


def traverse_tree(tree, row):
    while isinstance(tree, list):
        tree = tree[2] if row[tree[0]] <= tree[1] else tree[3]
    return tree


def test_ensemble_totals_match_tree_traversal():
    rng = numpy.random.default_rng(1)
    trees = [make_random_tree(rng, depth, 4) for depth in (0, 1, 5, 6, 8, 8)]
    rows = rng.integers(-1, 10, (300, 5)).astype(float)
    rows[:3, 0] = numpy.inf, -numpy.inf, numpy.nan
    expected = [sum(traverse_tree(tree, row) for tree in trees) for row in rows]
    numpy.testing.assert_allclose(
        TreeEnsemble(trees, 5).totals(rows), expected, atol=1e-12
    )


def test_bootstrap_weights_have_unit_mean_and_variance():
    assert forest.POISSON_COUNT_TABLE.mean() == pytest.approx(1, abs=1e-3)
    assert forest.POISSON_COUNT_TABLE.var() == pytest.approx(1, abs=1e-3)


def test_forest_learns_rule_without_checkpointing_input(spark, tmp_path, monkeypatch):
    pairs_df = spark.range(20_000, numPartitions=2).select("id", "id").toDF(*PAIR_KEYS)
    pairs_df = pairs_df.withColumns(
        {name: F.floor(deterministic_uniform(name, PAIR_KEYS) * 9) for name in "xy"}
    )
    pairs_df = pairs_df.withColumn("label", F.expr("int(x > 2 AND y < 5)"))
    monkeypatch.setattr(
        type(pairs_df), "checkpoint", lambda df: pytest.fail("rows were copied")
    )
    ReorderModel.fit(Forest(trees=5, depth=3), pairs_df, ["x", "y"]).save(
        spark, str(tmp_path)
    )

    model = ReorderModel.load(spark, str(tmp_path))
    assert len(model.classifier.getOrDefault("trees")) == 5
    outcomes_df = (
        model.score(pairs_df).select("label", "reorder_probability").distinct()
    )
    assert sorted(outcomes_df.collect()) == [(0, 0.0), (1, 1.0)]


@pytest.mark.parametrize("depth", [0, 2, 5])
def test_label_counts_match_row_by_row_traversal(depth):
    rng = numpy.random.default_rng(depth)
    bin_label_codes = rng.integers(
        2 * forest.MAX_BINS, size=(5, 20_000), dtype=numpy.uint8
    )
    row_seeds = rng.integers(2**32, size=20_000, dtype=numpy.uint32)
    splits = {
        node: (node % 5, int(rng.integers(forest.MAX_BINS)))
        for node in range(1, 2**depth)
    }
    open_nodes = {
        node: [node % 5, 3, 1] for node in range(2**depth, 2 * 2**depth) if node % 7
    }

    expected = {node: numpy.zeros((3, 2 * forest.MAX_BINS)) for node in open_nodes}
    for row, weight in zip(
        bin_label_codes.T.tolist(),
        forest.POISSON_COUNT_TABLE[row_seeds * 77 >> 16],
        strict=True,
    ):
        node = 1
        while node in splits:
            node = 2 * node + (row[splits[node][0]] // 2 > splits[node][1])
        for i, feature in enumerate(open_nodes.get(node, [])):
            expected[node][i, row[feature]] += weight
    actual = forest.GrowingTree(numpy.uint32(77), open_nodes, splits).label_counts(
        bin_label_codes, row_seeds
    )
    numpy.testing.assert_array_equal(actual, numpy.ravel(list(expected.values())))


def test_repeated_feature_values_are_looked_up_once_per_consecutive_run():
    rng = numpy.random.default_rng(2)
    trees = [make_random_tree(rng, depth, 4) for depth in (0, 3, 5, 8)]
    rows = rng.integers(-1, 10, (600, 4)).astype(float)
    ensemble = TreeEnsemble(trees, 4)
    rows[:, 0], rows[:, 2] = rows[:20, 0].repeat(30), rows[:30, 2].repeat(20)

    (per_run_lookup, _), *per_row_lookups = ensemble._lookups(rows.T)
    assert len(per_run_lookup) <= 40 and len(per_row_lookups) == 2
    expected = [sum(traverse_tree(tree, row) for tree in trees) for row in rows]
    numpy.testing.assert_allclose(ensemble.totals(rows), expected, atol=1e-12)
    permutation = rng.permutation(len(rows))
    assert (
        ensemble.totals(rows[permutation]) == ensemble.totals(rows)[permutation]
    ).all()
    assert ensemble.totals(rows[:0]).size == 0
