"""Deterministic samples and train/test splits of the history lines and labelled datasets."""

from pyspark.sql import DataFrame, SparkSession

from cartcast.jobs import datasets
from cartcast.jobs.feature_tables import LINE_SAMPLE_FRACTION
from cartcast.jobs.training import SERVING_NEGATIVE_FRACTION, write_balanced_dataset
from cartcast.jobs.trials import DEBUG_SAMPLE_ROWS
from cartcast.operators import sampling
from cartcast.operators.cleaning import prepare_model_input
from cartcast.operators.scaling import standardize
from cartcast.schema import HISTORY_FEATURES, PAIR_KEYS
from cartcast.sources.scratch import materialize
from cartcast.sources.shop import Shop
from cartcast.sources.warehouse import FolderWarehouse


def sample_history_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic 10% sample of the history lines."""
    lines = Shop.in_folder(spark, data_dir).history_lines
    return sampling.sample_fraction(lines, LINE_SAMPLE_FRACTION)


def sample_dataset_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic sample of exactly 1,000 labelled rows for model debugging."""
    dataset = datasets.build_history_only_dataset(Shop.in_folder(spark, data_dir))
    return sampling.sample_n_rows(dataset, PAIR_KEYS, DEBUG_SAMPLE_ROWS)


def balance_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a dataset with all positive pairs and downsampled negative pairs."""
    pairs = prepare_model_input(datasets.final_dataset(Shop.in_folder(spark, data_dir)))
    balanced, _ = write_balanced_dataset(
        pairs, FolderWarehouse.scratch(spark), SERVING_NEGATIVE_FRACTION
    )
    return balanced


def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Randomly split the labelled pairs 80/20 into train and test sets."""
    return sampling.random_split(_load_labelled_pairs(spark, data_dir), PAIR_KEYS)


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the labelled pairs, holding out exactly 20% of each class."""
    pairs = materialize(_load_labelled_pairs(spark, data_dir), "pairs")
    return sampling.exact_split(pairs, PAIR_KEYS, by_label=True)


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize the train and test sets using the train set's means and standard deviations."""
    pairs = datasets.build_history_only_input(Shop.in_folder(spark, data_dir))
    split = sampling.random_split(pairs, PAIR_KEYS)
    scaled = standardize(
        split, HISTORY_FEATURES, fitted_on=sampling.get_train_set(split)
    )
    return scaled.select(*PAIR_KEYS, "label", "side", *HISTORY_FEATURES)


def _load_labelled_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return datasets.aggregate_history_only_totals(
        Shop.in_folder(spark, data_dir)
    ).select(*PAIR_KEYS, "label")
