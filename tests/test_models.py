"""Tests for model training and scoring, checked on holdout data or against an exact solution."""

import numpy
import pytest
from pyspark.sql import functions as F

from cartcast.functions.draws import deterministic_uniform
from cartcast.jobs import backtest, datasets, training, trials
from cartcast.models.learners import Boosting, Forest, Logistic
from cartcast.models.reorder_model import ReorderModel
from cartcast.models.segments import segment_users
from cartcast.operators.cleaning import prepare_model_input
from cartcast.plans import models
from cartcast.plans.features_sql import (
    HISTORY_ONLY_DATASET_SQL,
    LABELLED_CANDIDATES_SQL,
    MODEL_INPUT_SQL,
    USER_FEATURES_SQL,
)
from cartcast.schema import (
    FINAL_DATASET,
    HABIT_FEATURES,
    HISTORY_FEATURES,
    MODEL_FEATURES,
    PAIR_KEYS,
)
from cartcast.sources.shop import Shop
from cartcast.sources.warehouse import FolderWarehouse
from tests import shops
from tests.comparison import (
    assert_binomial,
    assert_same_rows,
    spark_to_pandas,
    sql_to_pandas,
)

SMALL_BOOSTING_CONFIG = Boosting(trees=8, depth=3)


@pytest.fixture(scope="module")
def history_only(medium_dir):
    return sql_to_pandas(HISTORY_ONLY_DATASET_SQL, medium_dir, PAIR_KEYS).fillna(0)


@pytest.fixture(scope="module")
def candidates(medium_dir):
    candidates_sql = f"""
        SELECT m.*, has_target FROM ({MODEL_INPUT_SQL}) m
        JOIN ({LABELLED_CANDIDATES_SQL}) USING (user_id, product_id)
    """
    return sql_to_pandas(candidates_sql, medium_dir, PAIR_KEYS)


@pytest.fixture(scope="module")
def warehouse(spark, medium_dir):
    scratch_warehouse = FolderWarehouse.scratch(spark)
    scratch_warehouse.replace(
        FINAL_DATASET, datasets.final_dataset(Shop.in_folder(spark, medium_dir))
    )
    return scratch_warehouse


def compute_auc(labels, scores):
    positives = labels.sum()
    negatives = (1 - labels).sum()
    rank_sum = scores.rank()[labels == 1].sum()
    return (rank_sum - positives * (positives + 1) / 2) / (positives * negatives)


def solve_logistic(dataset, is_train):
    """Fit an L2-regularized logistic regression with Newton's method.

    Return the exact weights (intercept last) and the predicted probability for every row.
    """
    raw = dataset[HISTORY_FEATURES]
    scaled = (raw - raw[is_train].mean()) / raw[is_train].std(ddof=0)
    design_matrix = scaled.assign(intercept=1.0).to_numpy()
    x = design_matrix[is_train]
    y = dataset.label.to_numpy()[is_train]
    penalty = numpy.diag([1.0] * len(HISTORY_FEATURES) + [0.0])
    weights = numpy.zeros(x.shape[1])
    for _ in range(30):
        probs = 1 / (1 + numpy.exp(-x @ weights))
        hessian = (x.T * probs * (1 - probs)) @ x + penalty
        weights -= numpy.linalg.solve(hessian, x.T @ (probs - y) + penalty @ weights)
    return weights, 1 / (1 + numpy.exp(-design_matrix @ weights))


def test_odds_ratios_match_exact_solution(spark, medium_dir, history_only):
    ratios = dict(models.logistic_coefficients(spark, medium_dir).collect())
    weights, _ = solve_logistic(history_only, numpy.full(len(history_only), True))
    expected = dict(
        zip([*HISTORY_FEATURES, "intercept"], numpy.exp(weights), strict=True)
    )
    assert ratios == pytest.approx(expected, rel=2e-3)


def test_odds_ratios_are_null_without_positives(spark, tmp_path):
    unlabelled_dir = shops.write_dataset(
        tmp_path, {**shops.FOUR_USER_DATASET, "order_products_train": []}
    )
    ratios = dict(models.logistic_coefficients(spark, unlabelled_dir).collect())
    assert ratios == dict.fromkeys([*HISTORY_FEATURES, "intercept"])


def test_logistic_model_is_fitted_on_train_split_only(spark, medium_dir, history_only):
    scored = spark_to_pandas(models.train_logistic_model(spark, medium_dir), PAIR_KEYS)
    _, expected = solve_logistic(history_only, (scored.side == "train").to_numpy())

    assert scored.label.equals(history_only.label)
    numpy.testing.assert_allclose(scored.reorder_probability, expected, atol=2e-3)
    assert (scored.prediction == (scored.reorder_probability > 0.5)).all()


def test_random_forest_auc_beats_purchase_count_baseline(
    spark, medium_dir, history_only
):
    scored = spark_to_pandas(models.train_random_forest(spark, medium_dir), PAIR_KEYS)
    test = scored.join(history_only.up_times_bought)[scored.side == "test"]

    assert scored.reorder_probability.between(0, 1).all()
    assert compute_auc(test.label, test.reorder_probability) > compute_auc(
        test.label, test.up_times_bought
    )


def test_trial_models_beat_baseline(spark, medium_dir, history_only):
    report = spark_to_pandas(models.compare_trial_models(spark, medium_dir), ["model"])
    holdout_count = report.tp + report.fp + report.fn + report.tn

    assert list(report.index) == ["forest", "logistic"]
    assert (report.train_rows + holdout_count == len(history_only)).all()
    assert (report.dataset_rows == len(history_only)).all()
    assert (report.score_auc > report.baseline_auc).all()
    assert (report.accuracy >= (report.tn + report.fp) / holdout_count - 0.01).all()


def test_feature_ablation(spark, medium_dir, history_only):
    report = spark_to_pandas(models.feature_ablation(spark, medium_dir), ["experiment"])
    holdout_counts = (history_only.label.value_counts() + 2) // 5
    feature_counts = {
        "all": 14,
        "always_one": 0,
        "no_suspects": 3,
        "sample": 14,
        "single": 1,
    }

    assert report.feature_count.to_dict() == feature_counts
    assert report.test_rows["sample"] == 200
    assert (report.test_rows.drop("sample") == holdout_counts.sum()).all()
    assert report.accuracy["always_one"] == pytest.approx(
        holdout_counts[1] / holdout_counts.sum()
    )
    model_accuracies = report.accuracy[["all", "no_suspects", "single"]]
    assert (model_accuracies >= holdout_counts[0] / holdout_counts.sum() - 0.01).all()


def test_serving_model_is_evaluated_on_holdout_rows(spark, medium_dir, candidates):
    result = spark_to_pandas(
        models.train_reorder_model(spark, medium_dir, SMALL_BOOSTING_CONFIG), PAIR_KEYS
    )
    balanced = result[result.side != "dropped"]
    is_test = result.side == "test"
    test = result.join(candidates.up_order_rate)[is_test]

    assert result.label.equals(candidates.label)
    assert balanced.label.sum() == result.label.sum()
    assert_binomial((balanced.label == 0).sum(), (result.label == 0).sum(), 0.065)
    assert_binomial(len(test), len(balanced), 0.2)
    assert result.reorder_probability.notna().equals(is_test)
    assert compute_auc(test.label, test.reorder_probability) > compute_auc(
        test.label, test.up_order_rate
    )


def test_model_scores_are_unchanged_after_save_and_load(spark, warehouse, tmp_path):
    training.train_serving_model(warehouse, str(tmp_path), Boosting(trees=1, depth=1))
    latest_model = training.train_serving_model(
        warehouse, str(tmp_path), SMALL_BOOSTING_CONFIG
    ).model
    before = spark_to_pandas(
        latest_model.score(prepare_model_input(warehouse.read(FINAL_DATASET))),
        PAIR_KEYS,
    )
    after = spark_to_pandas(
        training.score_candidates(warehouse, str(tmp_path)), PAIR_KEYS
    )

    assert after.equals(before[after.columns])
    assert ReorderModel.load(spark, str(tmp_path)).features == MODEL_FEATURES


def test_evaluation_row_counts_match_downsampled_dataset(
    warehouse, candidates, tmp_path
):
    row = training.train_and_evaluate(
        warehouse, str(tmp_path), SMALL_BOOSTING_CONFIG
    ).first()
    holdout_count = row.tp + row.fp + row.fn + row.tn

    assert [row.negatives, row.positives] == list(
        candidates.label.value_counts().sort_index()
    )
    assert_binomial(row.kept_negatives, row.negatives, 0.12)
    assert row.train_rows + holdout_count == row.positives + row.kept_negatives
    assert row.accuracy > max(row.tp + row.fn, row.tn + row.fp) / holdout_count


def test_model_comparison_saves_selected_model(spark, warehouse, tmp_path):
    learners = {
        "deep": Boosting(trees=3, depth=5),
        "compact": Boosting(trees=5, depth=3),
    }
    report = spark_to_pandas(
        training.compare_boosted(warehouse, str(tmp_path), learners), ["model"]
    )

    assert report.baseline_auc["deep"] == pytest.approx(report.baseline_auc["compact"])
    assert (report.score_auc > report.baseline_auc).all()
    assert ReorderModel.load(spark, str(tmp_path)).classifier.getNumTrees == 5


def test_model_comparison_reuses_train_row_count(warehouse, tmp_path, monkeypatch):
    recorded_counts = []
    original_fit = ReorderModel.fit

    def fit_spy(learner, train, features, row_count):
        recorded_counts.append((row_count, train.count()))
        return original_fit(learner, train, features, row_count)

    monkeypatch.setattr(ReorderModel, "fit", fit_spy)
    learners = {
        "deep": Boosting(trees=1, depth=2),
        "compact": Boosting(trees=1, depth=1),
    }
    report = training.compare_boosted(warehouse, str(tmp_path), learners).collect()
    assert recorded_counts == [(row.train_rows, row.train_rows) for row in report]


def test_learning_curve_train_loss_decreases(warehouse):
    curve = spark_to_pandas(
        training.compute_learning_curve(warehouse, SMALL_BOOSTING_CONFIG), ["trees"]
    )

    assert list(curve.index) == list(range(1, SMALL_BOOSTING_CONFIG.trees + 1))
    assert curve.train_loss.is_monotonic_decreasing
    assert (curve.holdout_loss < numpy.log(2)).all()
    assert list(curve.index[curve.is_best]) == [curve.holdout_loss.idxmin()]


@pytest.mark.parametrize(
    "learner", [Boosting(trees=2, depth=2), Forest(trees=3, depth=2)]
)
def test_fit_does_not_depend_on_parallelism(spark, learner):
    pairs_df = spark.range(90_000).select("id", "id").toDF(*PAIR_KEYS)
    pairs_df = pairs_df.withColumn("x", deterministic_uniform("x", PAIR_KEYS))
    pairs_df = pairs_df.withColumn(
        "label", (deterministic_uniform("label", PAIR_KEYS) < F.col("x")).cast("int")
    )
    spark_conf = spark.sparkContext._jsc.sc().conf()
    scores = []
    try:
        for cores in (2, 4):
            spark_conf.set("spark.default.parallelism", str(cores))
            assert spark.sparkContext.defaultParallelism == cores
            model = ReorderModel.fit(learner, pairs_df.repartition(cores), ["x"])
            scores.append(
                sorted(model.score(pairs_df.where("user_id < 500")).collect())
            )
    finally:
        spark_conf.remove("spark.default.parallelism")
    assert_same_rows(*scores)


def test_constant_feature_does_not_affect_odds_or_segments(spark, history_only):
    pairs_df = spark.createDataFrame(
        history_only.reset_index().assign(favorite_day=7.0)[:3_000]
    )
    assert (
        dict(trials.compute_odds_ratios(pairs_df.repartition(7)).collect())[
            "favorite_day"
        ]
        == 1.0
    )

    users_df = spark.range(1_000, numPartitions=7).select(
        "id", F.col("id") % 2, F.lit(7.0)
    )
    segmented_df = segment_users(
        users_df.toDF("user_id", "odd", "day"), ["odd", "day"], segments=2
    )
    assert spark_to_pandas(segmented_df, ["user_id"]).distance.max() < 1e-9


def test_feature_importance_detects_label_leakage(spark, warehouse, tmp_path):
    leaky_warehouse = FolderWarehouse.scratch(spark)
    dataset_df = warehouse.read(FINAL_DATASET).where("user_id % 4 = 0")
    leaky_warehouse.replace(
        FINAL_DATASET, dataset_df.withColumn("favorite_day", F.col("label"))
    )
    training.train_serving_model(
        leaky_warehouse, str(tmp_path), Boosting(trees=3, depth=1)
    )
    top_feature, *others = sorted(
        training.compute_feature_importance(leaky_warehouse, str(tmp_path)).collect()
    )

    assert (
        top_feature[:3] == (1, "favorite_day", 1.0)
        and top_feature.mean_score_shift > 0.01
    )
    assert [(row.split_gain, row.mean_score_shift) for row in others] == [(0, 0)] * 16


def test_rollback_uses_second_to_last_order_as_target(spark, four_users_dir):
    past_tables = backtest.roll_back_last_order(Shop.in_folder(spark, four_users_dir))
    order_ids = sorted(row.order_id for row in past_tables.orders.collect())
    assert order_ids == [101, 102, 103, 201, 202, 401, 402]
    assert sorted(row.order_id for row in past_tables.history_lines.collect()) == [
        101,
        101,
        102,
        102,
        201,
    ]
    assert sorted(row.order_id for row in past_tables.target_lines.collect()) == [
        103,
        103,
        202,
        202,
        402,
    ]


def test_backtest_model_beats_baseline_out_of_time(spark, medium_dir, candidates):
    result = models.backtest_reorder_model(spark, medium_dir, SMALL_BOOSTING_CONFIG)
    result = spark_to_pandas(result, ["period", *PAIR_KEYS])
    present = result.loc["present"]
    columns = ["label", *MODEL_FEATURES]

    numpy.testing.assert_allclose(
        present[columns], candidates[candidates.has_target][columns]
    )
    assert result.loc["past"].reorder_probability.isna().all()
    baseline_auc = compute_auc(present.label, present.up_order_rate)
    assert compute_auc(present.label, present.reorder_probability) > baseline_auc


def test_backtest_is_empty_without_both_classes(spark, empty_dir):
    assert models.backtest_reorder_model(spark, empty_dir).collect() == []


def test_fit_raises_on_empty_dataset(warehouse):
    with pytest.raises(ValueError, match="no rows"):
        ReorderModel.fit(
            Logistic(), warehouse.read(FINAL_DATASET).limit(0), MODEL_FEATURES
        )


def test_recommendations_match_or_beat_most_bought_baseline(
    spark, medium_dir, candidates
):
    recs = spark_to_pandas(
        models.recommend_next_basket(spark, medium_dir), PAIR_KEYS
    ).join(candidates)
    ranked_by_user = recs.sort_values("product_rank").groupby("user_id")
    most_bought = candidates.sort_values(
        "up_times_bought", ascending=False, kind="stable"
    )
    hits = recs[recs.side == "test"].groupby("user_id").label.sum()
    baseline_hits = (
        most_bought.groupby("user_id").head(10).groupby("user_id").label.sum()
    )

    assert ranked_by_user.size().equals(
        candidates.groupby("user_id").size().clip(upper=10)
    )
    assert ranked_by_user.reorder_probability.is_monotonic_decreasing.all()
    assert (ranked_by_user.side.nunique() == 1).all()
    assert ((recs.side != "unlabelled") == recs.has_target).all()
    assert hits.sum() >= baseline_hits[hits.index].sum()


def test_forecast_matches_totals_and_beats_flat_rate_baseline(
    spark, medium_dir, candidates
):
    forecast = spark_to_pandas(
        models.forecast_product_reorders(spark, medium_dir), ["product_id"]
    )
    actual = forecast.actual_reorders
    baseline = forecast.labelled_users * actual.sum() / forecast.labelled_users.sum()

    assert (actual == candidates.groupby("product_id").label.sum()).all()
    assert (
        forecast.labelled_users == candidates.groupby("product_id").has_target.sum()
    ).all()
    assert forecast.expected_reorders.between(0, forecast.candidate_users).all()
    assert forecast.expected_labelled.sum() == pytest.approx(actual.sum(), rel=0.01)
    assert (forecast.expected_labelled - actual).abs().sum() < (
        baseline - actual
    ).abs().sum()


def test_one_segment_per_user_when_fewer_users_than_segments(
    spark, four_users_dir, empty_dir
):
    result = spark_to_pandas(
        models.user_habit_segments(spark, four_users_dir), ["user_id"]
    )
    assert sorted(result.segment) == [0, 1, 2, 3]
    assert (result.distance == 0).all()
    assert models.user_habit_segments(spark, empty_dir).isEmpty()


def test_segmentation_converges_to_compact_clusters(spark, medium_dir):
    result = spark_to_pandas(models.user_habit_segments(spark, medium_dir), ["user_id"])
    habits = sql_to_pandas(USER_FEATURES_SQL, medium_dir, ["user_id"])[
        HABIT_FEATURES
    ].fillna(0)
    points = (habits - habits.mean()) / habits.std(ddof=0)
    centroids = points.groupby(result.segment).mean()
    distances = numpy.linalg.norm(
        points.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )

    assert list(centroids.index) == list(range(8))
    numpy.testing.assert_allclose(
        result.distance, distances[range(len(points)), result.segment]
    )
    assert (distances.argmin(axis=1) == result.segment).mean() >= 0.97
    assert (result.distance**2).sum() <= 0.5 * (points**2).sum().sum()
