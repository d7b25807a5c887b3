"""Tests for classification metrics, compared with hand-computed values, brute force and MLlib's evaluators."""

import random

from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.sql import functions as F

from cartcast.functions.scores import predicted_label
from cartcast.operators import metrics
from cartcast.operators.statistics import compute_label_correlations
from cartcast.schema import DOUBLE, INT, make_schema
from cartcast.session import create_small_df
from tests.comparison import assert_rows

POSITIVE_SCORES = [0.9, 0.7, 0.4, 0.3]
NEGATIVE_SCORES = [0.6, 0.5, 0.4, 0.2, 0.1, 0.1]


def make_scored_df(spark, positive_scores, negative_scores):
    rows = [(1, score) for score in positive_scores] + [
        (0, score) for score in negative_scores
    ]
    df = create_small_df(spark, rows, make_schema(label=INT, score=DOUBLE))
    return df.withColumn("prediction", predicted_label(F.col("score")))


def test_confusion_counts_and_evaluation_metrics(spark):
    scored_df = make_scored_df(spark, POSITIVE_SCORES, NEGATIVE_SCORES)
    evaluator_input_df = scored_df.withColumn(
        "prediction", F.col("prediction").cast("double")
    )
    weighted_f1 = MulticlassClassificationEvaluator(metricName="f1").evaluate(
        evaluator_input_df
    )

    assert_rows(metrics.count_outcomes(scored_df), [(2, 1, 2, 5)])
    expected = (10, 0.7, 5 / 7, 5 / 6, 4 / 7, weighted_f1, 0.4)
    assert_rows(metrics.compute_evaluation_metrics(scored_df), [expected])


def test_missing_class_is_reported_and_auc_is_null(spark):
    scored_df = make_scored_df(spark, [], [0.1, 0.2])
    assert_rows(
        metrics.build_classification_report(scored_df),
        [
            ("0", 1.0, 1.0, 1.0, 2),
            ("1", 0.0, 0.0, 0.0, 0),
            ("macro avg", 0.5, 0.5, 0.5, 2),
            ("weighted avg", 1.0, 1.0, 1.0, 2),
        ],
    )
    assert_rows(metrics.compute_roc_auc(scored_df, {"auc": "score"}), [(0, 2, None)])


def test_auc_matches_brute_force_pairwise_comparison(spark):
    rng = random.Random(4)

    def generate_scores(count, mean):
        tied = [rng.choice([0.0, 0.25, 0.5]) for _ in range(count)]
        nearly_tied = [0.5 + rng.random() * 1e-12 for _ in range(count)]
        return tied + nearly_tied + [rng.gauss(mean, 50) for _ in range(count)]

    positive_scores = generate_scores(60, 20)
    negative_scores = generate_scores(140, 0)
    u_statistic = sum(
        (pos > neg) + (pos == neg) / 2
        for pos in positive_scores
        for neg in negative_scores
    )
    auc_df = metrics.compute_roc_auc(
        make_scored_df(spark, positive_scores, negative_scores), {"auc": "score"}
    )
    assert_rows(auc_df, [(180, 420, u_statistic / (180 * 420))])


def test_score_equal_to_threshold_is_predicted_negative(spark):
    boundary_scores = [percent / 100 for percent in range(101)]
    sweep_df = metrics.sweep_thresholds(
        make_scored_df(spark, boundary_scores, [0.29]), "score"
    )
    assert_rows(
        sweep_df.select("threshold_percent", "tp", "fp", "fn", "tn", "is_best"),
        [(t, 100 - t, int(t < 29), t + 1, int(t >= 29), t == 1) for t in range(1, 100)],
    )


def test_score_on_band_boundary_falls_in_higher_band(spark):
    scored_df = make_scored_df(spark, [3 / 10, 1.0], [0.0, 0.39, 0.8999999999999999])
    bands_df = metrics.compute_score_calibration(scored_df, "score").select(
        "score_band", "observed_rate"
    )
    assert_rows(bands_df, [(0, 0.0), (3, 0.5), (8, 0.0), (9, 1.0)])


def test_correlation_is_null_when_feature_or_label_is_constant(spark):
    features = ["leak", "constant", "only_positives", "single", "weak"]
    rows = [
        (1, 0.0, 0.1, 1.0, 5.0, 2.0),
        (1, 0.0, 0.1, 2.0, None, 0.0),
        (0, 1.0, 0.1, None, None, 0.0),
    ]
    dataset_df = create_small_df(
        spark, rows, make_schema(label=INT, **dict.fromkeys(features, DOUBLE))
    )
    assert_rows(
        compute_label_correlations(dataset_df, features),
        [
            ("leak", 1.0, 1),
            ("weak", 0.5, 2),
            ("constant", None, 3),
            ("only_positives", None, 4),
            ("single", None, 5),
        ],
    )
