"""Tests for single-pass feature importance, compared with rescoring all pairs per ablated feature."""

import numpy
import pytest
from pyspark.sql import functions as F

from cartcast.functions.draws import deterministic_uniform
from cartcast.jobs import training
from cartcast.models.learners import Boosting
from cartcast.models.reorder_model import ReorderModel
from cartcast.models.trees import TreeEnsemble
from cartcast.schema import FINAL_DATASET, MODEL_FEATURES, PAIR_KEYS
from cartcast.sources.warehouse import FolderWarehouse
from tests.comparison import spark_to_pandas
from tests.test_forest import make_random_tree, traverse_tree


def test_ablation_deltas_match_tree_traversal():
    rng = numpy.random.default_rng(2)
    trees = [make_random_tree(rng, depth, 4) for depth in (0, 1, 5, 6, 8, 8)]
    rows = rng.integers(-1, 10, (300, 5)).astype(float)
    baseline_values = [4.0, 4.5, -3.0, 20.0, 1.0]
    totals, deltas = TreeEnsemble(trees, 5).totals_and_changes(rows, baseline_values)
    for feature_idx, baseline_value in enumerate(baseline_values):
        ablated_rows = numpy.where(numpy.arange(5) == feature_idx, baseline_value, rows)
        expected = [
            sum(traverse_tree(tree, row) for tree in trees) for row in ablated_rows
        ]
        numpy.testing.assert_allclose(
            totals + deltas[feature_idx], expected, atol=1e-12
        )


def test_score_shifts_match_mean_ablation_without_rescoring(
    spark, tmp_path, monkeypatch
):
    features = MODEL_FEATURES[:3]
    warehouse = FolderWarehouse.scratch(spark)
    pairs_df = spark.range(2_000, numPartitions=2).select("id", "id").toDF(*PAIR_KEYS)
    pairs_df = pairs_df.withColumns(
        {name: deterministic_uniform(name, PAIR_KEYS) for name in MODEL_FEATURES}
    )
    label = deterministic_uniform("label", PAIR_KEYS) < F.col(features[0]) * F.col(
        features[1]
    )
    warehouse.replace(FINAL_DATASET, pairs_df.withColumn("label", label.cast("int")))
    pairs_df = warehouse.read(FINAL_DATASET)
    model = ReorderModel.fit(Boosting(trees=3, depth=4), pairs_df, features)
    model.save(spark, str(tmp_path))

    scored_pdf = spark_to_pandas(model.score(pairs_df), PAIR_KEYS)
    expected = {}
    for name in features:
        ablated_df = model.score(
            pairs_df.withColumn(name, F.lit(float(scored_pdf[name].mean())))
        )
        shifts = (
            spark_to_pandas(ablated_df, PAIR_KEYS).reorder_probability
            - scored_pdf.reorder_probability
        )
        expected[name] = shifts.abs().mean()

    monkeypatch.setattr(
        ReorderModel, "score", lambda *_: pytest.fail("copies were scored")
    )
    importance_df = training.compute_feature_importance(warehouse, str(tmp_path))
    actual = dict(importance_df.select("feature", "mean_score_shift").collect())
    assert actual == pytest.approx(expected, rel=1e-9)
