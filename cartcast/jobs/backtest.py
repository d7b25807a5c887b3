"""Backtest the reorder model by training on earlier orders and evaluating on later ones."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartcast.jobs.datasets import final_dataset
from cartcast.jobs.training import SERVING_MODEL, SERVING_NEGATIVE_FRACTION
from cartcast.models.learners import Boosting
from cartcast.models.reorder_model import ReorderModel
from cartcast.operators import metrics
from cartcast.operators.cleaning import prepare_model_input
from cartcast.operators.history import anti_join_orders
from cartcast.operators.joins import join_lookup, union_all
from cartcast.operators.key_filter import semi_join_keys
from cartcast.operators.labels import with_target_flag
from cartcast.operators.sampling import balance_classes
from cartcast.operators.statistics import label_counts
from cartcast.operators.user_buckets import UserBuckets
from cartcast.schema import DOUBLE, MODEL_FEATURES, PAIR_KEYS
from cartcast.session import run_concurrently
from cartcast.sources.scratch import materialize
from cartcast.sources.shop import Shop

log = logging.getLogger(__name__)


def roll_back_last_order(shop: Shop, num_partitions: int | None = None) -> Shop:
    """Return the shop tables with each user's last order removed and the previous one as target.

    Pass the ``num_partitions`` of the downstream history join to shuffle the lines only once.
    """
    earlier_orders = (
        _flag_last_order(shop.orders).filter("NOT is_last").select(*shop.orders.columns)
    )
    orders = materialize(earlier_orders, "rewound-orders")
    last_orders = _flag_last_order(orders).filter("is_last").select("order_id")
    target_orders = materialize(last_orders, "target-orders")
    return shop.with_tables(
        basket_orders=orders,
        order_products_prior=anti_join_orders(
            shop.history_lines, target_orders, num_partitions
        ),
        order_products_train=semi_join_keys(shop.history_lines, target_orders),
    )


def backtest(shop: Shop, learner: Boosting = SERVING_MODEL) -> DataFrame:
    """Train on the 'past' ``period``, score the 'present' one, and return the model input of both.

    The present period covers users whose last basket is known; its AUC and F1 are logged.
    Scoring is skipped if the balanced training set is missing a class.
    """
    # Rolling back only removes rows, so buckets sized for the present period also fit the past.
    buckets = UserBuckets.measure(shop.orders, shop.history_lines)
    past_df, all_present_df = run_concurrently(
        shop.spark,
        lambda: prepare_model_input(
            final_dataset(roll_back_last_order(shop, buckets.even_parts), buckets)
        ),
        lambda: prepare_model_input(final_dataset(shop, buckets)),
    )
    flagged_df = with_target_flag(
        all_present_df, shop.target_lines, shop.orders, in_buckets=True
    )
    present_df = flagged_df.filter("has_target")
    train_df = materialize(
        balance_classes(past_df, SERVING_NEGATIVE_FRACTION), "balanced-past"
    )
    class_counts = label_counts(train_df).values()
    if all(class_counts):
        model = ReorderModel.fit(learner, train_df, MODEL_FEATURES, sum(class_counts))
        present_df = materialize(model.score(present_df), "present")
        metrics_df = metrics.against_baseline(present_df, "up_order_rate")
        report = metrics_df.select(
            "score_auc", "baseline_auc", metrics.f1(1).alias("f1")
        )
        log.info("Present rows: %s", report.first().asDict())
    past_columns = {
        "period": F.lit("past"),
        "reorder_probability": F.lit(None).cast(DOUBLE),
    }
    combined_df = union_all(
        [
            past_df.withColumns(past_columns),
            present_df.withColumn("period", F.lit("present")),
        ]
    )
    return combined_df.select(
        "period", *PAIR_KEYS, "label", *MODEL_FEATURES, "reorder_probability"
    )


def _flag_last_order(orders: DataFrame) -> DataFrame:
    max_order_numbers = orders.groupBy("user_id").agg(
        F.max("order_number").alias("highest")
    )
    is_last = F.col("order_number") == F.col("highest")
    return (
        join_lookup(orders, max_order_numbers, ["user_id"])
        .withColumn("is_last", is_last)
        .drop("highest")
    )
