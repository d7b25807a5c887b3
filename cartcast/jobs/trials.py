"""Trial models on the history-only features, and experiments that detect label leakage.

Every function takes a stored table of labelled pairs with no missing values in its 14 features.
"""

import logging
from collections.abc import Sequence
from functools import partial

import numpy
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartcast.models.learners import Forest, Learner, Logistic
from cartcast.models.reorder_model import ReorderModel
from cartcast.operators import metrics
from cartcast.operators.joins import union_all
from cartcast.operators.sampling import (
    exact_split,
    get_test_set,
    random_split,
    sample_n_rows,
    exact_split_with_train_count,
    get_train_set,
)
from cartcast.operators.scaling import compute_mean_and_stddev
from cartcast.operators.statistics import summarize_tables, count_table_rows
from cartcast.schema import DOUBLE, HISTORY_FEATURES, PAIR_KEYS, STRING, make_schema
from cartcast.session import map_concurrently, run_concurrently, create_small_df
from cartcast.sources.scratch import materialize

log = logging.getLogger(__name__)

DEBUG_SAMPLE_ROWS = 1_000
SCORED_COLUMNS = [*PAIR_KEYS, "label", "side", "reorder_probability", "prediction"]

# Coefficients of correlated features converge much more slowly than the predicted probabilities.
CONVERGED_LOGISTIC = Logistic(tolerance=1e-11)

# Ablation sets: all features, only those not suspected of leakage, and the simplest feature alone.
FEATURE_SETS = {
    "all": HISTORY_FEATURES,
    "no_suspects": ["up_times_bought", "up_avg_cart_pos", "median_days_between_orders"],
    "single": ["up_times_bought"],
}


def fit_and_score(
    learner: Learner,
    split_df: DataFrame,
    feature_cols: Sequence[str],
    train_count: int | None = None,
) -> DataFrame:
    """Fit a model on the training set and score every row of ``split_df``."""
    return ReorderModel.fit(
        learner, get_train_set(split_df), feature_cols, train_count
    ).score(split_df)


def run_logistic_trial(pairs_df: DataFrame) -> DataFrame:
    """Fit a logistic regression on a stratified split, score all pairs and log test metrics."""
    split_df, train_count = exact_split_with_train_count(
        pairs_df, PAIR_KEYS, by_label=True
    )
    return _materialize_and_log_metrics(
        fit_and_score(Logistic(), split_df, HISTORY_FEATURES, train_count)
    )


def run_forest_trial(pairs_df: DataFrame) -> DataFrame:
    """Fit a random forest on a random split, score all pairs and log test metrics."""
    return _materialize_and_log_metrics(
        fit_and_score(Forest(), random_split(pairs_df, PAIR_KEYS), HISTORY_FEATURES)
    )


def _materialize_and_log_metrics(scored_df: DataFrame) -> DataFrame:
    materialized_df = materialize(scored_df.select(*SCORED_COLUMNS), "scores")
    outcomes_df = metrics.count_outcomes(get_test_set(materialized_df))
    report_rows, summary = outcomes_df.select(
        metrics.classification_report_array(), metrics.summary_metrics_struct()
    ).first()
    for row in [*report_rows, summary]:
        log.info("Test side: %s", row.asDict())
    return materialized_df


def compare_trials(pairs_df: DataFrame) -> DataFrame:
    """Fit a logistic regression and a random forest on one split; return their holdout metrics."""
    split_df = random_split(pairs_df, PAIR_KEYS)
    learners = {"logistic": Logistic(), "forest": Forest()}
    row_counts = count_table_rows(
        {"dataset_rows": split_df, "train_rows": get_train_set(split_df)}
    )

    def score_holdout(learner: Learner) -> DataFrame:
        holdout_df = get_test_set(
            fit_and_score(learner, split_df, HISTORY_FEATURES, row_counts["train_rows"])
        )
        return materialize(
            holdout_df.select(*SCORED_COLUMNS, "up_times_bought"), "holdout"
        )

    holdouts = map_concurrently(pairs_df.sparkSession, score_holdout, learners)
    compare_to_baseline = partial(metrics.against_baseline, baseline="up_times_bought")
    return summarize_tables(holdouts, compare_to_baseline, "model").select(
        "model",
        *(
            F.lit(row_counts[name]).cast("bigint").alias(name)
            for name in ("dataset_rows", "train_rows")
        ),
        *metrics.OUTCOMES,
        metrics.accuracy().alias("accuracy"),
        "score_auc",
        "baseline_auc",
    )


def compute_odds_ratios(pairs_df: DataFrame) -> DataFrame:
    """Return each feature's reorder odds ratio for an increase of one standard deviation.

    The 'intercept' row holds the odds at the feature means. All are null if a class is absent.
    """
    column_stats = compute_mean_and_stddev(pairs_df, [*HISTORY_FEATURES, "label"])
    positive_rate, _ = column_stats.pop("label")
    odds_ratios = dict.fromkeys([*HISTORY_FEATURES, "intercept"])
    if 0 < positive_rate < 1:
        classifier = ReorderModel.fit(
            CONVERGED_LOGISTIC, pairs_df, HISTORY_FEATURES
        ).classifier
        weights = classifier.coefficients.toArray()
        means, stddevs = numpy.array(list(column_stats.values())).T
        log_odds = [*(weights * stddevs), classifier.intercept + weights @ means]
        odds_ratios = dict(zip(odds_ratios, numpy.exp(log_odds), strict=True))
    return create_small_df(
        pairs_df.sparkSession,
        odds_ratios.items(),
        make_schema(term=STRING, odds_ratio=DOUBLE),
    )


def run_ablation(pairs_df: DataFrame) -> DataFrame:
    """Return holdout accuracy for each feature set, a small sample and a constant baseline.

    A sharp drop in accuracy when features are removed indicates that they leak the label.
    """
    split_df = exact_split(pairs_df, PAIR_KEYS, by_label=True)

    def run_experiment(
        name: str, df: DataFrame, feature_cols: Sequence[str]
    ) -> DataFrame:
        return _summarize_experiment(
            name, len(feature_cols), fit_and_score(Logistic(), df, feature_cols)
        )

    def run_sample_experiment() -> DataFrame:
        sample_df = materialize(
            sample_n_rows(pairs_df, PAIR_KEYS, DEBUG_SAMPLE_ROWS), "sample"
        )
        return run_experiment(
            "sample",
            exact_split(sample_df, PAIR_KEYS, by_label=False),
            HISTORY_FEATURES,
        )

    experiments = [
        partial(run_experiment, name, split_df, feature_cols)
        for name, feature_cols in FEATURE_SETS.items()
    ]
    baseline_df = _summarize_experiment(
        "always_one", 0, split_df.withColumn("prediction", F.lit(1))
    )
    return union_all(
        [
            *run_concurrently(
                pairs_df.sparkSession, *experiments, run_sample_experiment
            ),
            baseline_df,
        ]
    )


def _summarize_experiment(
    name: str, feature_count: int, scored_df: DataFrame
) -> DataFrame:
    return metrics.count_outcomes(get_test_set(scored_df)).select(
        F.lit(name).alias("experiment"),
        F.lit(feature_count).alias("feature_count"),
        metrics.total().alias("test_rows"),
        metrics.predicted_count(1).alias("predicted_ones"),
        metrics.accuracy().alias("accuracy"),
    )
