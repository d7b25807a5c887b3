"""Jobs that train gradient-boosted reorder models on the stored labelled dataset.

Classes are balanced before the train/test split. Holdout metrics therefore describe the balanced
data, and the predicted probabilities rank pairs well but overestimate the true reorder rate.
"""

import logging
from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartcast.functions.arithmetic import ratio_or_zero
from cartcast.models.importance import compute_mean_score_shifts
from cartcast.models.learners import Boosting
from cartcast.models.losses import compute_staged_log_losses
from cartcast.models.reorder_model import ReorderModel
from cartcast.operators import metrics
from cartcast.operators.cleaning import prepare_model_input, assert_no_missing_values
from cartcast.operators.joins import cross_join_summaries
from cartcast.operators.sampling import (
    balance_classes,
    get_test_set,
    is_held_out,
    random_split,
    get_train_set,
)
from cartcast.operators.scaling import compute_mean_and_stddev
from cartcast.operators.statistics import summarize_tables
from cartcast.schema import (
    BOOLEAN,
    DOUBLE,
    FINAL_DATASET,
    INT,
    MODEL_FEATURES,
    PAIR_KEYS,
    STRING,
    make_schema,
)
from cartcast.session import map_concurrently, create_small_df
from cartcast.sources.scratch import materialize
from cartcast.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

BALANCED_DATASET = "balanced_dataset"

# Fraction of negative pairs retained when downsampling for the serving and trial models.
SERVING_NEGATIVE_FRACTION = 0.065
TRIAL_NEGATIVE_FRACTION = 0.12

SERVING_MODEL = Boosting(trees=200, depth=5)
QUICK_MODEL = Boosting(trees=50, depth=5)
CANDIDATE_MODELS = {
    "deep": Boosting(trees=100, depth=6, learning_rate=0.3),
    "compact": Boosting(trees=100, depth=5, learning_rate=0.1),
}


@dataclass(frozen=True)
class TrainingRun:
    """A fitted model with its train/test split and scored holdout set."""

    model: ReorderModel
    split: DataFrame
    holdout: DataFrame


def write_balanced_dataset(
    pairs_df: DataFrame, warehouse: Warehouse, negative_fraction: float
) -> tuple[DataFrame, int]:
    """Overwrite the balanced dataset and log its label counts.

    Returns the stored dataset and the number of training rows in its random split.
    """
    warehouse.replace(
        BALANCED_DATASET,
        assert_no_missing_values(balance_classes(pairs_df, negative_fraction)),
    )
    balanced_df = warehouse.read(BALANCED_DATASET)
    # Avoid an Observation on the write: after one, Spark 4.1 can't serialize fitted logistic models.
    count_exprs = (F.count_if(F.col("label") == label) for label in (0, 1))
    *label_counts, train_count = balanced_df.agg(
        *count_exprs, F.count_if(~is_held_out(PAIR_KEYS))
    ).first()
    log.info("Label counts of %s: %s", BALANCED_DATASET, dict(enumerate(label_counts)))
    return balanced_df, train_count


def train_serving_model(
    warehouse: Warehouse, model_path: str, learner: Boosting = SERVING_MODEL
) -> TrainingRun:
    """Train, evaluate and save the model that the scoring stream loads."""
    pairs_df = prepare_model_input(warehouse.read(FINAL_DATASET))
    balanced_df, train_count = write_balanced_dataset(
        pairs_df, warehouse, SERVING_NEGATIVE_FRACTION
    )
    run = _fit_and_score(learner, random_split(balanced_df, PAIR_KEYS), train_count)
    metrics_df = metrics.count_outcomes(run.holdout).select(
        metrics.f1(1).alias("f1"),
        metrics.macro_mean(metrics.recall).alias("prediction_auc"),
        ratio_or_zero(metrics.support(1), metrics.total()).alias("positive_share"),
    )
    log.info("Holdout: %s", metrics_df.first().asDict())
    run.model.save(warehouse.spark, model_path)
    return run


def score_candidates(warehouse: Warehouse, model_path: str) -> DataFrame:
    """Score every pair in the stored dataset with the saved model, keeping its label."""
    model = ReorderModel.load(warehouse.spark, model_path)
    scored_df = model.score(prepare_model_input(warehouse.read(FINAL_DATASET)))
    return scored_df.select(*PAIR_KEYS, "label", "reorder_probability", "prediction")


def train_and_evaluate(
    warehouse: Warehouse, model_path: str, learner: Boosting = QUICK_MODEL
) -> DataFrame:
    """Train and save a model, and return one row of dataset sizes and holdout metrics."""
    pairs_df = prepare_model_input(warehouse.read(FINAL_DATASET))
    run = _fit_and_score(learner, _build_trial_split(pairs_df))
    run.model.save(warehouse.spark, model_path)

    is_negative = F.col("label") == 0
    counts_df = cross_join_summaries(
        pairs_df.agg(
            F.count_if(~is_negative).alias("positives"),
            F.count_if(is_negative).alias("negatives"),
        ),
        run.split.agg(
            F.count_if(is_negative).alias("kept_negatives"),
            F.count_if(F.col("side") == "train").alias("train_rows"),
        ),
        metrics.count_outcomes(run.holdout),
    )
    return counts_df.withColumns(
        {
            "accuracy": metrics.accuracy(),
            "precision_0": metrics.precision(0),
            "recall_0": metrics.recall(0),
            "weighted_f1": metrics.weighted_mean(metrics.f1),
        }
    )


def compare_boosted(
    warehouse: Warehouse,
    model_path: str,
    candidates: Mapping[str, Boosting] = CANDIDATE_MODELS,
    model_to_save: str = "compact",
) -> DataFrame:
    """Fit all candidates on one split, save ``model_to_save`` and return metrics per model."""
    split_df = _build_trial_split(prepare_model_input(warehouse.read(FINAL_DATASET)))
    train_count = get_train_set(split_df).count()
    models = ReorderModel.fit_all(
        candidates, get_train_set(split_df), MODEL_FEATURES, train_count
    )
    models[model_to_save].save(warehouse.spark, model_path)

    def score_holdout(model: ReorderModel) -> DataFrame:
        eval_cols = "label", "prediction", "reorder_probability", "up_order_rate"
        return materialize(
            model.score(get_test_set(split_df)).select(*eval_cols), "holdout"
        )

    holdouts = map_concurrently(warehouse.spark, score_holdout, models)
    compare_to_baseline = partial(metrics.against_baseline, baseline="up_order_rate")
    return summarize_tables(holdouts, compare_to_baseline, "model").select(
        "model",
        F.lit(train_count).cast("bigint").alias("train_rows"),
        *metrics.OUTCOMES,
        metrics.f1(1).alias("f1"),
        metrics.macro_mean(metrics.recall).alias("prediction_auc"),
        "score_auc",
        "baseline_auc",
    )


def compute_learning_curve(
    warehouse: Warehouse, learner: Boosting = SERVING_MODEL
) -> DataFrame:
    """Return the mean train and holdout log loss after each tree, from one fit of the full model.

    ``is_best`` marks the number of trees with the lowest holdout loss.
    """
    pairs_df = prepare_model_input(warehouse.read(FINAL_DATASET))
    split_df = _build_trial_split(pairs_df, SERVING_NEGATIVE_FRACTION)
    model = ReorderModel.fit(learner, get_train_set(split_df), MODEL_FEATURES)
    train_losses, holdout_losses = compute_staged_log_losses(
        model, get_train_set(split_df), get_test_set(split_df)
    )
    best_step = holdout_losses.index(min(holdout_losses))
    return create_small_df(
        warehouse.spark,
        [
            (step + 1, train_losses[step], holdout_losses[step], step == best_step)
            for step in range(len(train_losses))
        ],
        make_schema(trees=INT, train_loss=DOUBLE, holdout_loss=DOUBLE, is_best=BOOLEAN),
    )


def compute_feature_importance(warehouse: Warehouse, model_path: str) -> DataFrame:
    """Rank the saved model's features, reporting two measures of importance.

    ``split_gain`` is a feature's share of the total gain from tree splits during training.
    ``mean_score_shift`` is how much the stored pairs' scores change when the feature is replaced
    by its mean. A feature that dominates both measures may indicate label leakage.
    """
    model = ReorderModel.load(warehouse.spark, model_path)
    pairs_df = prepare_model_input(warehouse.read(FINAL_DATASET))
    means = {
        name: mean
        for name, (mean, _) in compute_mean_and_stddev(pairs_df, model.features).items()
    }
    score_shifts = compute_mean_score_shifts(model, pairs_df, means)
    gains = dict(
        zip(model.features, model.classifier.featureImportances.toArray(), strict=True)
    )
    ranked_features = enumerate(sorted(gains, key=gains.get, reverse=True), start=1)
    return create_small_df(
        warehouse.spark,
        [
            (rank, name, gains[name], score_shifts.get(name))
            for rank, name in ranked_features
        ],
        make_schema(
            importance_rank=INT,
            feature=STRING,
            split_gain=DOUBLE,
            mean_score_shift=DOUBLE,
        ),
    )


def _build_trial_split(
    pairs_df: DataFrame, negative_fraction: float = TRIAL_NEGATIVE_FRACTION
) -> DataFrame:
    balanced_df = assert_no_missing_values(balance_classes(pairs_df, negative_fraction))
    return materialize(random_split(balanced_df, PAIR_KEYS), "split")


def _fit_and_score(
    learner: Boosting, split_df: DataFrame, train_count: int | None = None
) -> TrainingRun:
    model = ReorderModel.fit(
        learner, get_train_set(split_df), MODEL_FEATURES, train_count
    )
    return TrainingRun(
        model, split_df, materialize(model.score(get_test_set(split_df)), "holdout")
    )
