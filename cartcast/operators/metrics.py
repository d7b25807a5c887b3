"""Exact classification metrics over rows with a 0/1 ``label`` and a prediction or score."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartcast.functions.arithmetic import (
    log_scale_bucket,
    ratio_or_zero,
    threshold_index_exclusive,
    threshold_index_inclusive,
    sum_or_zero,
)
from cartcast.operators.joins import cross_join_summaries, union_all
from cartcast.operators.ranking import with_row_number

# Maps each outcome to its (label, prediction); 1 is the positive class.
OUTCOMES = {"tp": (1, 1), "fp": (0, 1), "fn": (1, 0), "tn": (0, 0)}


def compute_confusion_matrix(scored: DataFrame) -> DataFrame:
    """Count the rows for each observed combination of label and prediction."""
    return scored.groupBy("label", "prediction").agg(F.count("*").alias("pair_count"))


def count_outcomes(scored: DataFrame) -> DataFrame:
    """Return one row of ``tp``, ``fp``, ``fn`` and ``tn``, the inputs to the metrics below."""
    return scored.agg(
        *(
            F.count_if(
                (F.col("label") == label) & (F.col("prediction") == prediction)
            ).alias(name)
            for name, (label, prediction) in OUTCOMES.items()
        )
    )


def support(label: int) -> Column:
    """Return the number of rows whose true class is ``label``."""
    return F.col("tp") + F.col("fn") if label else F.col("tn") + F.col("fp")


def predicted_count(label: int) -> Column:
    """Return the number of rows whose predicted class is ``label``."""
    return F.col("tp") + F.col("fp") if label else F.col("tn") + F.col("fn")


def total() -> Column:
    """Return the total row count."""
    return support(0) + support(1)


def accuracy() -> Column:
    """Return the fraction of predictions that are correct."""
    return ratio_or_zero(_correct_count(0) + _correct_count(1), total())


def precision(label: int) -> Column:
    """Return the fraction of predictions of ``label`` that are correct."""
    return ratio_or_zero(_correct_count(label), predicted_count(label))


def recall(label: int) -> Column:
    """Return the fraction of rows of class ``label`` that are predicted correctly."""
    return ratio_or_zero(_correct_count(label), support(label))


def f1(label: int) -> Column:
    """Return the harmonic mean of precision and recall for ``label``."""
    return ratio_or_zero(
        2 * _correct_count(label), predicted_count(label) + support(label)
    )


def macro_mean(measure: Callable[[int], Column]) -> Column:
    """Average a metric equally over both classes. Macro recall is the AUC of 0/1 predictions."""
    return (measure(0) + measure(1)) / 2


def weighted_mean(measure: Callable[[int], Column]) -> Column:
    """Average a metric over both classes, weighted by support."""
    return ratio_or_zero(measure(0) * support(0) + measure(1) * support(1), total())


def _correct_count(label: int) -> Column:
    return F.col("tp" if label else "tn")


def compute_evaluation_metrics(scored: DataFrame) -> DataFrame:
    """Return one row of summary metrics, including the accuracy of always predicting a reorder."""
    return (
        count_outcomes(scored)
        .select(summary_metrics_struct().alias("headline"))
        .select("headline.*")
    )


def summary_metrics_struct() -> Column:
    """Build a struct of summary metrics from the outcome counts."""
    return F.struct(
        total().alias("pair_count"),
        accuracy().alias("accuracy"),
        precision(0).alias("precision_0"),
        recall(0).alias("recall_0"),
        f1(1).alias("f1_1"),
        weighted_mean(f1).alias("weighted_f1"),
        ratio_or_zero(support(1), total()).alias("always_one_accuracy"),
    )


def build_classification_report(scored: DataFrame) -> DataFrame:
    """Report precision, recall, F1 and support per class, with macro and weighted averages."""
    return count_outcomes(scored).select(F.inline(classification_report_array()))


def classification_report_array() -> Column:
    """Build the classification report from the outcome counts, as an array of structs."""

    def build_report_row(
        name: str, summarize: Callable[[Callable], Column], row_count: Column
    ) -> Column:
        return F.struct(
            F.lit(name).alias("report_row"),
            summarize(precision).alias("precision_value"),
            summarize(recall).alias("recall_value"),
            summarize(f1).alias("f1_value"),
            row_count.alias("support"),
        )

    return F.array(
        build_report_row("0", lambda measure: measure(0), support(0)),
        build_report_row("1", lambda measure: measure(1), support(1)),
        build_report_row("macro avg", macro_mean, total()),
        build_report_row("weighted avg", weighted_mean, total()),
    )


def compute_roc_auc(scored: DataFrame, score_columns: Mapping[str, str]) -> DataFrame:
    """Return one row with the class counts and the exact ROC AUC of each score column.

    ``score_columns`` maps output names to score columns. The AUC is the fraction of
    positive-negative pairs that are concordant (the positive scores higher), with ties counting
    half; it is null if a class is absent. Pairs are counted within narrow score buckets and then
    across buckets, so no task has to sort all scores and the result is not approximated.
    """
    score_array = F.array(
        *(F.col(column).cast("double") for column in score_columns.values())
    )
    per_score = _count_by_class(
        scored.select("label", F.posexplode(score_array).alias("curve", "score")),
        "curve",
        "score",
    ).withColumns(
        {
            "block": log_scale_bucket(F.col("score")),
            "wins": F.col("positives") * 0.5 * F.col("negatives"),
        }
    )
    per_bucket = _sum_concordant_pairs(per_score, ["curve", "block"], "score")
    per_curve = _sum_concordant_pairs(per_bucket, ["curve"], "block")

    curve = F.col("curve")
    auc = F.try_divide("wins", F.col("positives").cast("double") * F.col("negatives"))
    return per_curve.agg(
        sum_or_zero(F.when(curve == 0, F.col("positives"))).alias("positives"),
        sum_or_zero(F.when(curve == 0, F.col("negatives"))).alias("negatives"),
        *(
            F.max(F.when(curve == index, auc)).alias(name)
            for index, name in enumerate(score_columns)
        ),
    )


def against_baseline(scored: DataFrame, baseline: str) -> DataFrame:
    """Return one row of outcome counts, model AUC and the AUC of the ``baseline`` feature alone."""
    auc_summary = compute_roc_auc(
        scored, {"score_auc": "reorder_probability", "baseline_auc": baseline}
    )
    return cross_join_summaries(count_outcomes(scored), auc_summary)


def _sum_concordant_pairs(
    class_counts: DataFrame, group_cols: list[str], order_col: str
) -> DataFrame:
    """Sum counts per group, adding each row's positives times all lower negatives to ``wins``."""
    preceding_window = (
        Window.partitionBy(*group_cols)
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    negatives_below = F.zeroifnull(F.sum("negatives").over(preceding_window)).cast(
        "double"
    )
    return (
        class_counts.withColumn(
            "wins", F.col("wins") + F.col("positives") * negatives_below
        )
        .groupBy(*group_cols)
        .agg(*(F.sum(name).alias(name) for name in ("positives", "negatives", "wins")))
    )


def _count_by_class(scored: DataFrame, *keys: Column | str) -> DataFrame:
    return scored.groupBy(*keys).agg(
        F.count_if(F.col("label") == 1).alias("positives"),
        F.count_if(F.col("label") == 0).alias("negatives"),
    )


def sweep_thresholds(scored: DataFrame, score_col: str) -> DataFrame:
    """Compute outcome counts and F1 for predicting 1 strictly above each threshold from 1% to 99%.

    A single pass buckets each row by the highest threshold it exceeds. The outcomes are then
    cumulative sums over those hundred buckets.
    """
    percent = F.col("threshold_percent")
    counts = _count_by_class(
        scored,
        threshold_index_exclusive(F.col(score_col), 100).alias("threshold_percent"),
    )
    thresholds = scored.sparkSession.range(1, 100, numPartitions=1).select(
        F.col("id").cast("int").alias("threshold_percent"),
        F.lit(True).alias("is_listed"),
    )
    above_window = Window.orderBy(percent.desc())
    below_window = above_window.rangeBetween(1, Window.unboundedFollowing)
    outcomes = (
        union_all([counts, thresholds])
        .withColumns(
            {
                "tp": F.zeroifnull(F.sum("positives").over(above_window)),
                "fp": F.zeroifnull(F.sum("negatives").over(above_window)),
                "fn": F.zeroifnull(F.sum("positives").over(below_window)),
                "tn": F.zeroifnull(F.sum("negatives").over(below_window)),
            }
        )
        .filter("is_listed")
        .select(percent, *OUTCOMES, f1(1).alias("f1"))
    )
    ranked = with_row_number(outcomes, "place", F.desc("f1"), percent)
    return ranked.withColumn("is_best", F.col("place") == 1).drop("place")


def compute_score_calibration(scored: DataFrame, score_col: str) -> DataFrame:
    """Compare the mean score with the observed reorder rate in ten equal-width score bins."""
    score_band = F.least(threshold_index_inclusive(F.col(score_col), 10), F.lit(9))
    return scored.groupBy(score_band.alias("score_band")).agg(
        F.count("*").alias("pair_count"),
        F.count_if(F.col("label") == 1).alias("positives"),
        F.avg(score_col).alias("mean_score"),
        F.avg("label").alias("observed_rate"),
    )


def compute_basket_accuracy(scored: DataFrame, target_pairs: DataFrame) -> DataFrame:
    """Evaluate the predicted products against the full last basket, per user in ``target_pairs``.

    Pair-level metrics cover only previously purchased products. Here ``first_purchases``, which
    no reorder model can predict, also count as false negatives.
    """
    is_predicted = F.col("prediction") == 1
    is_bought = F.col("label") == 1
    prediction_counts = scored.groupBy("user_id").agg(
        F.count_if(is_bought).alias("reorders"),
        F.count_if(is_predicted).alias("predicted_products"),
        F.count_if(is_predicted & is_bought).alias("hits"),
    )
    baskets = target_pairs.groupBy("user_id").agg(F.count("*").alias("basket_products"))
    basket_size = F.col("basket_products")
    return (
        baskets.join(prediction_counts, "user_id", "left")
        .fillna(0)
        .select(
            "user_id",
            basket_size,
            (basket_size - F.col("reorders")).alias("first_purchases"),
            "predicted_products",
            "hits",
            (2 * F.col("hits") / (basket_size + F.col("predicted_products"))).alias(
                "f1"
            ),
        )
    )
