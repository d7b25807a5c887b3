"""Tests that samples and train/test splits are unbiased, preserve row data and are deterministic."""

from collections import Counter

import numpy
import pytest
from pyspark.sql import functions as F

from cartcast.operators import sampling as operators
from cartcast.operators.scaling import standardize
from cartcast.plans import features, sampling
from cartcast.plans.features_sql import (
    FINAL_DATASET_SQL,
    HISTORY_ONLY_DATASET_SQL,
    MODEL_INPUT_SQL,
)
from cartcast.schema import HISTORY_FEATURES, PAIR_KEYS
from cartcast.sources.scratch import materialize
from cartcast.sources.shop import Shop
from tests.comparison import (
    assert_binomial,
    assert_rows,
    get_physical_plan,
    spark_to_pandas,
    sql_to_pandas,
)


@pytest.fixture(scope="module")
def history_only(medium_dir):
    return sql_to_pandas(HISTORY_ONLY_DATASET_SQL, medium_dir, PAIR_KEYS)


def make_labelled_pairs(spark, positives, negatives):
    return spark.range(positives + negatives).select(
        F.floor(F.col("id") / 7).alias("user_id"),
        (F.col("id") % 7).alias("product_id"),
        (F.col("id") < positives).cast("int").alias("label"),
    )


@pytest.mark.parametrize(
    "draw",
    [
        lambda df: operators.sample_fraction(df, 0.3),
        lambda df: operators.sample_n_rows(df, PAIR_KEYS, 50),
        lambda df: operators.balance_classes(df, 0.1),
        lambda df: operators.random_split(df, PAIR_KEYS),
        lambda df: operators.exact_split(df, PAIR_KEYS, by_label=True),
    ],
    ids=["fraction", "count", "balance", "random_split", "exact_split"],
)
def test_sampling_does_not_depend_on_partitioning(spark, draw):
    pairs_df = make_labelled_pairs(spark, 100, 900)
    assert_rows(draw(pairs_df.repartition(13)), draw(pairs_df.coalesce(1)).collect())


def test_splitting_is_independent_of_balancing(spark):
    balanced_df = operators.balance_classes(
        make_labelled_pairs(spark, 0, 100_000), 0.065
    )
    test_df = operators.get_test_set(operators.random_split(balanced_df, PAIR_KEYS))
    assert_binomial(test_df.count(), balanced_df.count(), 0.2)


@pytest.mark.parametrize(
    ("positives", "negatives", "held_out"),
    [(0, 0, []), (2, 3, [(0, 1)]), (8, 500_002, [(1, 2), (0, 100_000)])],
)
def test_exact_split_holds_out_20_percent_of_each_class(
    spark, positives, negatives, held_out
):
    split_df = operators.exact_split(
        make_labelled_pairs(spark, positives, negatives), PAIR_KEYS, by_label=True
    )
    assert_rows(operators.get_test_set(split_df).groupBy("label").count(), held_out)


def test_sample_history_lines(spark, medium_dir):
    population = Counter(Shop.in_folder(spark, medium_dir).history_lines.collect())
    sample = Counter(sampling.sample_history_lines(spark, medium_dir).collect())

    assert sample <= population
    assert_binomial(sample.total(), population.total(), 0.1)
    sampled_counts = Counter(line.product_id for line in sample.elements())
    for product_id, count in Counter(
        line.product_id for line in population.elements()
    ).most_common(5):
        assert_binomial(sampled_counts[product_id], count, 0.1)


def test_duplicate_rows_are_sampled_independently(spark):
    duplicates_df = spark.range(20_000).select(F.lit(1).alias("order_id"))
    materialized_df = materialize(duplicates_df, "copies")
    for df in (duplicates_df, materialized_df):
        assert_binomial(operators.sample_fraction(df, 0.1).count(), 20_000, 0.1)
    assert "Exchange" not in get_physical_plan(
        operators.sample_fraction(materialized_df, 0.1)
    )


def test_sample_dataset_rows(spark, medium_dir, history_only):
    sample = spark_to_pandas(sampling.sample_dataset_rows(spark, medium_dir), PAIR_KEYS)

    assert len(sample) == 1_000
    numpy.testing.assert_allclose(sample, history_only.loc[sample.index])
    assert_binomial(sample.label.sum(), 1_000, history_only.label.mean())
    lower_half = history_only.index[: len(history_only) // 2]
    assert_binomial(sample.index.isin(lower_half).sum(), 1_000, 0.5)


def test_balance_classes_downsamples_only_negatives(spark, medium_dir):
    balanced = spark_to_pandas(sampling.balance_classes(spark, medium_dir), PAIR_KEYS)
    full = sql_to_pandas(MODEL_INPUT_SQL, medium_dir, PAIR_KEYS)

    numpy.testing.assert_allclose(balanced, full.loc[balanced.index])
    assert balanced.label.sum() == full.label.sum()
    assert_binomial((balanced.label == 0).sum(), (full.label == 0).sum(), 0.065)


def test_holdout_split(spark, medium_dir, history_only):
    split = spark_to_pandas(sampling.holdout_split(spark, medium_dir), PAIR_KEYS)

    assert split.label.equals(history_only.label)
    for _, assignments in split.groupby("label").side:
        assert_binomial((assignments == "test").sum(), len(assignments), 0.2)


def test_stratified_split(spark, medium_dir, history_only):
    split = spark_to_pandas(sampling.stratified_split(spark, medium_dir), PAIR_KEYS)

    assert split.label.equals(history_only.label)
    for _, assignments in split.groupby("label").side:
        assert (assignments == "test").sum() == (len(assignments) + 2) // 5
    for key in PAIR_KEYS:
        lower_half = split.sort_index(level=key).side[: len(split) // 2]
        assert_binomial((lower_half == "test").sum(), len(lower_half), 0.2)


def test_standardization_is_fitted_on_train_split_only(spark, medium_dir, history_only):
    scaled = spark_to_pandas(
        sampling.standardize_features(spark, medium_dir), PAIR_KEYS
    )
    raw = history_only[HISTORY_FEATURES].fillna(0)
    train = raw[scaled.side == "train"]

    expected = (raw - train.mean()) / train.std(ddof=0)
    numpy.testing.assert_allclose(scaled[HISTORY_FEATURES], expected, atol=1e-9)


@pytest.mark.parametrize("partitions", [5, 7, 11])
def test_constant_column_is_centred_but_not_scaled(spark, partitions):
    train_df = spark.range(1_000, numPartitions=partitions).select(
        F.lit(7.0).alias("day")
    )
    test_df = spark.range(1).select(F.lit(8.0).alias("day"))
    assert standardize(test_df, ["day"], fitted_on=train_df).first().day == 1.0


def test_sampled_dataset_uses_same_sample_for_all_features(spark, medium_dir):
    sampled = spark_to_pandas(
        features.build_sampled_dataset(spark, medium_dir), PAIR_KEYS
    )
    full = sql_to_pandas(FINAL_DATASET_SQL, medium_dir, PAIR_KEYS)
    pairs = sampled.dropna(subset="up_times_bought")
    by_product = pairs.groupby("product_id")
    by_user = sampled.groupby("user_id")

    assert by_user.total_orders.first().equals(
        full.groupby("user_id").total_orders.first()
    )
    assert pairs.label.equals(full.label.loc[pairs.index])
    assert (pairs.up_times_bought <= full.up_times_bought.loc[pairs.index]).all()
    assert (
        by_product.product_total_orders.first() == by_product.up_times_bought.sum()
    ).all()
    assert (by_product.product_unique_users.first() == by_product.size()).all()
    items_per_user = by_user.avg_basket_size.first() * by_user.total_orders.first()
    numpy.testing.assert_allclose(items_per_user, by_user.up_times_bought.sum())
    assert_binomial(sampled.up_times_bought.sum(), full.up_times_bought.sum(), 0.1)
