"""Test that the precomputed row counts passed to model training match the actual counts."""

import logging

import pytest

from cartcast.jobs.training import write_balanced_dataset
from cartcast.operators.sampling import (
    random_split,
    exact_split_with_train_count,
    get_train_set,
)
from cartcast.operators.statistics import label_counts
from cartcast.schema import PAIR_KEYS
from cartcast.sources.warehouse import FolderWarehouse


def pairs(spark, num_positives, num_negatives):
    return spark.range(num_positives + num_negatives).selectExpr(
        "id AS user_id", "id % 7 AS product_id", f"int(id < {num_positives}) AS label"
    )


@pytest.mark.parametrize(
    ("positives", "by_label", "expected"),
    [(50, True, 120), (2, False, 82), (2, True, None), (0, True, None)],
)
def test_split_returns_train_count_only_if_all_rows_were_counted(
    spark, positives, by_label, expected
):
    split_df, train_count = exact_split_with_train_count(
        pairs(spark, positives, 100), PAIR_KEYS, by_label
    )
    assert train_count == expected
    assert train_count in (None, get_train_set(split_df).count())


@pytest.mark.parametrize(("positives", "negatives"), [(100, 900), (0, 0)])
def test_write_balanced_dataset_reports_train_and_label_counts(
    spark, caplog, positives, negatives
):
    caplog.set_level(logging.INFO, "cartcast")
    pairs_df = pairs(spark, positives, negatives).distinct()
    warehouse = FolderWarehouse.scratch(spark)
    for negative_fraction in (0.3, 0.6):
        balanced_df, train_count = write_balanced_dataset(
            pairs_df, warehouse, negative_fraction
        )
        assert (
            train_count == get_train_set(random_split(balanced_df, PAIR_KEYS)).count()
        )
        assert str(label_counts(balanced_df)) in caplog.messages[-1]
