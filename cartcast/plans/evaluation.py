"""Scoring and evaluation queries for the rule-based frequency and recency baseline."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartcast.jobs import datasets
from cartcast.operators import metrics
from cartcast.operators.labels import get_target_pairs
from cartcast.operators.ranking import top_n_rows
from cartcast.schema import PAIR_KEYS
from cartcast.sources.shop import Shop


def baseline_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every candidate pair with the rule-based baseline that models are compared against."""
    return datasets.compute_baseline_scores(Shop.in_folder(spark, data_dir))


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the scored pairs per true label and prediction."""
    return metrics.compute_confusion_matrix(baseline_scores(spark, data_dir))


def evaluation_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report accuracy, precision, recall and F1, plus the accuracy of always predicting 1."""
    return metrics.compute_evaluation_metrics(baseline_scores(spark, data_dir))


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report precision, recall, F1 and support per class, with macro and weighted averages."""
    return metrics.build_classification_report(baseline_scores(spark, data_dir))


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact area under the ROC curve for both scores and binary predictions."""
    score_columns = {"score_auc": "score", "prediction_auc": "prediction"}
    return metrics.compute_roc_auc(baseline_scores(spark, data_dir), score_columns)


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate a range of decision thresholds and flag the one with the highest F1."""
    return metrics.sweep_thresholds(baseline_scores(spark, data_dir), "score")


def score_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the mean score with the observed reorder rate in each score bin."""
    return metrics.compute_score_calibration(baseline_scores(spark, data_dir), "score")


def basket_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each user's predicted products with all the products in their target order."""
    shop = Shop.in_folder(spark, data_dir)
    target_pairs = get_target_pairs(shop.target_lines, shop.orders)
    return metrics.compute_basket_accuracy(
        datasets.compute_baseline_scores(shop), target_pairs
    )


def prediction_preview(spark: SparkSession, data_dir: str, rows: int = 20) -> DataFrame:
    """Return the first ``rows`` scored pairs with their actual and predicted labels."""
    preview = top_n_rows(
        baseline_scores(spark, data_dir), rows, "row_position", *PAIR_KEYS
    )
    label_columns = F.col("label").alias("actual"), F.col("prediction").alias(
        "predicted"
    )
    return preview.select("row_position", *PAIR_KEYS, *label_columns)
