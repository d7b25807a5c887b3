"""Tests for block-based gradient boosting, compared with MLlib's row-based implementation."""

import logging

import numpy
import pytest
from pyspark import RDD
from pyspark.errors import PythonException
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from cartcast.functions.draws import deterministic_uniform
from cartcast.jobs.training import compare_boosted
from cartcast.models import boosting, learners
from cartcast.models.learners import Boosting
from cartcast.models.losses import compute_staged_log_losses
from cartcast.models.reorder_model import ReorderModel
from cartcast.schema import FINAL_DATASET, MODEL_FEATURES, PAIR_KEYS
from cartcast.sources.warehouse import FolderWarehouse
from tests.comparison import spark_to_pandas

FEATURES = ["smooth", "steps", "sparse", "signed", "constant"]


def make_synthetic_pairs(spark, num_rows):
    smooth, steps, sparse, signed = (
        deterministic_uniform(name, PAIR_KEYS) for name in FEATURES[:4]
    )
    columns = (
        smooth,
        F.floor(steps * 7),
        F.greatest(sparse - 0.6, F.lit(0)),
        signed - 0.5,
        F.lit(3),
    )
    label = (
        deterministic_uniform("label", PAIR_KEYS)
        < (smooth * steps + sparse * signed) / 2
    )
    pairs_df = (
        spark.range(num_rows, numPartitions=2)
        .select("id", F.col("id") % 11)
        .toDF(*PAIR_KEYS)
    )
    return pairs_df.withColumns(
        dict(zip(FEATURES, columns, strict=True), label=label.cast("int"))
    )


def score_pairs(model, pairs_df):
    return spark_to_pandas(model.score(pairs_df), PAIR_KEYS).reorder_probability


def use_small_blocks(monkeypatch):
    monkeypatch.setattr(learners, "MIN_ROWS_FOR_BLOCKS", 0)
    monkeypatch.setattr(boosting, "ROWS_PER_BLOCK", 1_000)
    monkeypatch.setattr(boosting, "TREES_PER_CHECKPOINT", 2)


@pytest.mark.parametrize("count", [3_000, 30_000])
def test_block_training_matches_mllib(spark, monkeypatch, tmp_path, count):
    pairs_df = make_synthetic_pairs(spark, count)
    learner = Boosting(trees=4, depth=4, learning_rate=0.3)
    expected = ReorderModel.fit(learner, pairs_df, FEATURES)
    use_small_blocks(monkeypatch)
    ReorderModel.fit(learner, pairs_df, FEATURES).save(spark, str(tmp_path))
    actual = ReorderModel.load(spark, str(tmp_path))

    numpy.testing.assert_allclose(
        score_pairs(actual, pairs_df), score_pairs(expected, pairs_df), atol=1e-9
    )
    importances = (
        model.classifier.featureImportances.toArray() for model in (actual, expected)
    )
    numpy.testing.assert_allclose(*importances, atol=1e-9)


def test_large_input_uses_block_training_on_all_rows(spark, monkeypatch):
    monkeypatch.setattr(
        GBTClassifier, "fit", lambda *_: pytest.fail("rows were not packed")
    )
    model = ReorderModel.fit(
        Boosting(trees=1, depth=0), make_synthetic_pairs(spark, 200_000), FEATURES
    )
    (mean_signed_label,) = (
        make_synthetic_pairs(spark, 200_000).agg(F.avg(2 * F.col("label") - 1)).first()
    )
    expected = (1 + numpy.tanh(mean_signed_label)) / 2
    numpy.testing.assert_allclose(
        score_pairs(model, make_synthetic_pairs(spark, 5)), expected, rtol=1e-12
    )


def test_model_is_independent_of_block_size_and_partitioning(spark, monkeypatch):
    pairs_df = make_synthetic_pairs(spark, 12_000)
    learner = Boosting(trees=3, depth=2)
    monkeypatch.setattr(learners, "MIN_ROWS_FOR_BLOCKS", 0)
    large_block_model = ReorderModel.fit(learner, pairs_df, FEATURES)
    use_small_blocks(monkeypatch)
    monkeypatch.setattr(boosting, "MAX_SUMS_TO_FETCH", 1)
    small_block_model = ReorderModel.fit(learner, pairs_df.repartition(13), FEATURES)
    assert score_pairs(large_block_model, pairs_df).equals(
        score_pairs(small_block_model, pairs_df)
    )


@pytest.mark.parametrize(
    ("column", "value", "complaint"),
    [("label", 2, "neither 0 nor 1"), ("steps", None, "null")],
)
def test_fit_rejects_invalid_rows(spark, monkeypatch, column, value, complaint):
    use_small_blocks(monkeypatch)
    invalid_col = F.when(F.col("user_id") == 5, value).otherwise(F.col(column))
    pairs_df = make_synthetic_pairs(spark, 100).withColumn(column, invalid_col)
    with pytest.raises(PythonException, match=complaint):
        ReorderModel.fit(Boosting(trees=1, depth=1), pairs_df, FEATURES)


def test_vectorized_scores_match_mllib(spark, monkeypatch):
    pairs_df = make_synthetic_pairs(spark, 6_000)
    model = ReorderModel.fit(
        Boosting(trees=3, depth=6), pairs_df.where("user_id < 4000"), FEATURES
    )
    mllib_df = model.stages.transform(pairs_df).withColumn(
        "chance", vector_to_array("probability")[1]
    )
    expected = spark_to_pandas(
        mllib_df.select(*PAIR_KEYS, "chance", "prediction"), PAIR_KEYS
    )
    monkeypatch.setattr(
        GBTClassificationModel, "transform", lambda *_: pytest.fail("row by row")
    )
    actual = spark_to_pandas(model.score(pairs_df), PAIR_KEYS)

    numpy.testing.assert_allclose(
        actual.reorder_probability, expected.chance, rtol=1e-12
    )
    assert (actual.prediction == expected.prediction).all()
    assert model.score(pairs_df.where("user_id < 0")).collect() == []


@pytest.mark.parametrize(("width", "depth"), [(1, 0), (4, 2), (5, 7)])
def test_task_aggregates_blocks_into_one_exact_histogram(width, depth):
    rng = numpy.random.default_rng(width)
    quantization_step = 2.0**-30
    bins = numpy.zeros((width // 2 * 2 + 2, 3_000), numpy.uint16)
    bins[:width], bins[-1] = (
        rng.integers(33, size=(width, 3_000)),
        rng.random(3_000) < 0.4,
    )
    packed_bins = bins[::2] * boosting.WORD_BASE + bins[1::2]
    margins = rng.normal(size=3_000)
    splits = {
        node: (node % width, int(rng.integers(32))) for node in range(1, 2**depth)
    }
    nodes = list(range(2**depth, 2 * 2**depth, 2))

    expected = numpy.zeros((2, len(nodes), width, 33))
    residuals = (
        numpy.rint(2 * (2.0 * bins[-1] - 1 - numpy.tanh(margins)) / quantization_step)
        * quantization_step
    )
    for row, residual in zip(bins.T.tolist(), residuals, strict=True):
        node = 1
        while node in splits:
            node = 2 * node + (row[splits[node][0]] > splits[node][1])
        if node in nodes:
            expected[:, nodes.index(node), range(width), row[:width]] += [
                [1],
                [residual],
            ]
    blocks = zip(numpy.hsplit(packed_bins, 3), numpy.split(margins, 3), strict=True)
    (actual,) = boosting._compute_model_histograms(
        splits, nodes, (width, 33), quantization_step, False, blocks
    )
    numpy.testing.assert_array_equal(actual, expected)


def test_vectorized_log_losses_match_mllib(spark, monkeypatch):
    pairs_df = make_synthetic_pairs(spark, 6_000)
    split_dfs = pairs_df.where("user_id < 4000"), pairs_df.where("user_id >= 4000")
    model = ReorderModel.fit(Boosting(trees=3, depth=6), split_dfs[0], FEATURES)
    deviances = [
        model.classifier.evaluateEachIteration(model.with_vectors(df))
        for df in split_dfs
    ]
    monkeypatch.delattr(GBTClassificationModel, "evaluateEachIteration")
    *actual, empty_df_losses = compute_staged_log_losses(
        model, *split_dfs, pairs_df.where("user_id < 0")
    )

    numpy.testing.assert_allclose(actual, numpy.divide(deviances, 2), rtol=1e-12)
    numpy.testing.assert_array_equal(empty_df_losses, [numpy.nan] * 3)


@pytest.mark.parametrize("other_seed", [42, 7])
def test_fit_all_matches_individual_fits(spark, monkeypatch, other_seed):
    use_small_blocks(monkeypatch)
    monkeypatch.setattr(boosting, "ROWS_PER_BLOCK", 12_000)
    pairs_df = make_synthetic_pairs(spark, 12_000)
    candidates = {
        "deep": Boosting(trees=2, depth=4, learning_rate=0.3),
        "long": Boosting(trees=4, depth=2, min_leaf_rows=900, seed=other_seed),
    }
    joint_models = ReorderModel.fit_all(candidates, pairs_df, FEATURES, 12_000)
    for name, learner in candidates.items():
        individual_model = ReorderModel.fit(learner, pairs_df, FEATURES)
        assert score_pairs(joint_models[name], pairs_df).equals(
            score_pairs(individual_model, pairs_df)
        )


@pytest.mark.parametrize("block_count", [0, 1, 20])
def test_single_pass_computes_histograms_for_all_models(block_count):
    rng = numpy.random.default_rng(block_count)
    common_args = ((3, 33), 2.0**-30, False)
    bins = rng.integers(33, size=(block_count, 4, 100), dtype=numpy.uint16)
    bins[:, -1] %= 2
    packed_bins = bins[:, ::2] * boosting.WORD_BASE + bins[:, 1::2]
    margins = rng.normal(size=(block_count, 3, 100))
    trees_by_model = {
        0: ({1: (0, 9), 2: (2, 20), 3: (1, 4)}, [5, 6]),
        2: ({1: (1, 15)}, [2]),
    }

    per_model_histograms = [
        next(
            boosting._compute_model_histograms(
                *tree,
                *common_args,
                zip(packed_bins, margins[:, model_idx], strict=True),
            )
        )
        for model_idx, tree in trees_by_model.items()
    ]
    (actual,) = boosting._compute_task_histograms(
        trees_by_model, *common_args, zip(packed_bins, margins, strict=True)
    )
    numpy.testing.assert_array_equal(
        actual, numpy.concatenate(per_model_histograms, axis=1)
    )


def test_compare_boosted_shares_data_passes_across_models(
    spark, monkeypatch, caplog, tmp_path
):
    collected_rdds, original_collect = [], RDD.collect

    def spy_collect(rdd):
        collected_rdds.append(rdd)
        return original_collect(rdd)

    use_small_blocks(monkeypatch)
    monkeypatch.setattr(RDD, "collect", spy_collect)
    caplog.set_level(logging.INFO, "cartcast")
    features = {name: F.col(FEATURES[i % 4]) for i, name in enumerate(MODEL_FEATURES)}
    warehouse = FolderWarehouse.scratch(spark)
    warehouse.replace(
        FINAL_DATASET, make_synthetic_pairs(spark, 6_000).withColumns(features)
    )
    candidates = {
        "deep": Boosting(trees=2, depth=3),
        "compact": Boosting(trees=2, depth=2),
    }
    compare_boosted(warehouse, str(tmp_path), candidates)

    assert len(collected_rdds) == 2 * 3
    assert all(f"Fitted {learner}" in caplog.text for learner in candidates.values())
    assert ReorderModel.load(spark, str(tmp_path)).classifier.getMaxDepth() == 2
