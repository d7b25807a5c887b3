"""Model training, evaluation and batch scoring."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartcast.jobs import backtest, datasets, next_order, training, trials
from cartcast.models.learners import Boosting
from cartcast.models.segments import segment_users
from cartcast.operators.cleaning import prepare_model_input
from cartcast.operators.features import build_user_habit_features
from cartcast.operators.joins import union_all
from cartcast.operators.labels import with_target_flag
from cartcast.operators.sampling import is_kept_by_downsampling, get_train_set
from cartcast.schema import FINAL_DATASET, HABIT_FEATURES
from cartcast.sources.scratch import materialize, new_scratch_path
from cartcast.sources.shop import Shop
from cartcast.sources.warehouse import FolderWarehouse, Warehouse


def train_reorder_model(
    spark: SparkSession, data_dir: str, learner: Boosting = training.SERVING_MODEL
) -> DataFrame:
    """Train and save the serving model; return each pair's split assignment and the test scores."""
    warehouse = _build_warehouse_with_final_dataset(spark, data_dir)
    run = training.train_serving_model(
        warehouse, new_scratch_path(spark, "model"), learner
    )
    pairs = prepare_model_input(warehouse.read(FINAL_DATASET))
    dropped = pairs.filter(~is_kept_by_downsampling(training.SERVING_NEGATIVE_FRACTION))
    splits = [
        run.holdout,
        get_train_set(run.split),
        dropped.withColumn("side", F.lit("dropped")),
    ]
    return union_all(splits).select(*trials.SCORED_COLUMNS)


def score_with_saved_model(
    spark: SparkSession, data_dir: str, learner: Boosting = training.SERVING_MODEL
) -> DataFrame:
    """Train and save the serving model, then reload it and score all candidate pairs."""
    warehouse = _build_warehouse_with_final_dataset(spark, data_dir)
    model_path = new_scratch_path(spark, "model")
    training.train_serving_model(warehouse, model_path, learner)
    return training.score_candidates(warehouse, model_path)


def train_and_evaluate_boosted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a 50-tree boosted model and return its holdout metrics and confusion matrix counts."""
    warehouse = _build_warehouse_with_final_dataset(spark, data_dir)
    return training.train_and_evaluate(warehouse, new_scratch_path(spark, "model"))


def compare_boosted_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare a deep and a compact boosted model on the same split, and save the compact one."""
    warehouse = _build_warehouse_with_final_dataset(spark, data_dir)
    return training.compare_boosted(warehouse, new_scratch_path(spark, "model"))


def boosting_learning_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute training and holdout loss per boosting iteration, to tune the number of trees."""
    return training.compute_learning_curve(
        _build_warehouse_with_final_dataset(spark, data_dir)
    )


def backtest_reorder_model(
    spark: SparkSession, data_dir: str, learner: Boosting = training.SERVING_MODEL
) -> DataFrame:
    """Train on point-in-time features from one order earlier and score the subsequent orders."""
    return backtest.backtest(Shop.in_folder(spark, data_dir), learner)


def model_feature_importance(
    spark: SparkSession, data_dir: str, learner: Boosting = training.SERVING_MODEL
) -> DataFrame:
    """Train and save the serving model, and rank its 17 features by importance."""
    warehouse = _build_warehouse_with_final_dataset(spark, data_dir)
    model_path = new_scratch_path(spark, "model")
    training.train_serving_model(warehouse, model_path, learner)
    return training.compute_feature_importance(warehouse, model_path)


def train_logistic_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a logistic regression on a stratified split and score every pair."""
    return trials.run_logistic_trial(_load_history_only_input(spark, data_dir))


def train_random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a random forest of 100 trees and score every pair."""
    return trials.run_forest_trial(_load_history_only_input(spark, data_dir))


def compare_trial_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare a logistic regression with a random forest on the history-only dataset."""
    return trials.compare_trials(_load_history_only_input(spark, data_dir))


def logistic_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the reorder odds ratio for each history-only feature."""
    return trials.compute_odds_ratios(_load_history_only_input(spark, data_dir))


def feature_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check for label leakage by refitting on feature subsets and comparing with a constant baseline."""
    return trials.run_ablation(_load_history_only_input(spark, data_dir))


def recommend_next_basket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's top 10 previously purchased products by reorder probability."""
    return next_order.recommend_products(_build_flagged_model_input(spark, data_dir))


def forecast_product_reorders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast how many past buyers will reorder each product, for inventory planning."""
    return next_order.forecast_reorders(_build_flagged_model_input(spark, data_dir))


def user_habit_segments(
    spark: SparkSession, data_dir: str, num_segments: int = 8
) -> DataFrame:
    """Cluster users into segments by shopping habits."""
    shop = Shop.in_folder(spark, data_dir)
    return segment_users(
        build_user_habit_features(shop.orders, shop.history_lines),
        HABIT_FEATURES,
        num_segments,
    )


def _build_warehouse_with_final_dataset(
    spark: SparkSession, data_dir: str
) -> Warehouse:
    warehouse = FolderWarehouse.scratch(spark)
    warehouse.replace(
        FINAL_DATASET, datasets.final_dataset(Shop.in_folder(spark, data_dir))
    )
    return warehouse


def _load_history_only_input(spark: SparkSession, data_dir: str) -> DataFrame:
    return datasets.build_history_only_input(Shop.in_folder(spark, data_dir))


def _build_flagged_model_input(spark: SparkSession, data_dir: str) -> DataFrame:
    shop = Shop.in_folder(spark, data_dir)
    pairs = prepare_model_input(datasets.final_dataset(shop))
    flagged = with_target_flag(pairs, shop.target_lines, shop.orders, in_buckets=True)
    return materialize(flagged, "model-input")
