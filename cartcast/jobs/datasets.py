"""Build labelled datasets from the shop tables."""

import logging
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartcast.functions.scores import baseline_score, predicted_label
from cartcast.operators import features
from cartcast.operators.cleaning import drop_null_keys, fill_defaults, fill_medians
from cartcast.operators.history import (
    join_lines_to_orders,
    build_order_history,
    filter_by_eval_set,
    purchase_totals,
)
from cartcast.operators.labels import candidate_pairs, with_label
from cartcast.operators.profiles import HistoryProfiles, build_user_profile
from cartcast.operators.ranking import compute_exact_medians
from cartcast.operators.statistics import get_nonzero_null_counts
from cartcast.operators.user_buckets import UserBuckets
from cartcast.schema import HISTORY_FEATURES, PAIR_KEYS, PRODUCT_PROFILE_FEATURES
from cartcast.session import run_concurrently
from cartcast.sources.scratch import materialize
from cartcast.sources.shop import Shop

log = logging.getLogger(__name__)


def aggregate_history_totals(
    shop: Shop, buckets: UserBuckets | None = None
) -> DataFrame:
    """Aggregate purchase totals over all orders, counting empty orders under a null product."""
    buckets = buckets or UserBuckets.measure(shop.orders, shop.history_lines)
    history = build_order_history(shop.orders, shop.history_lines, buckets.even_parts)
    return buckets.reduce(history, purchase_totals)


def get_history_pairs(shop: Shop) -> DataFrame:
    """Return the user-product pairs that appear in ``aggregate_history_totals``."""
    buckets = UserBuckets.measure(shop.orders, shop.history_lines)
    history = build_order_history(shop.orders, shop.history_lines, buckets.even_parts)
    return buckets.reduce(history, candidate_pairs)


def aggregate_product_totals(
    lines: DataFrame, orders: DataFrame, buckets: UserBuckets | None = None
) -> DataFrame:
    """Aggregate purchase totals over lines that have a product ID and match one of ``orders``."""
    buckets = buckets or UserBuckets.measure(orders, lines)
    purchases = join_lines_to_orders(
        drop_null_keys(lines, ["product_id"]), orders, buckets.even_parts
    )
    return buckets.reduce(purchases, purchase_totals)


def build_feature_tables(shop: Shop) -> dict[str, DataFrame]:
    """Return the user, product and pair feature tables by name, aggregating the history once."""
    buckets = UserBuckets.measure(shop.orders, shop.history_lines)
    totals = buckets.store(aggregate_history_totals(shop, buckets), "totals")
    return {
        "user_features": features.user_features(shop.orders, totals, shop.products),
        "product_features": features.build_product_features(totals),
        "up_features": features.build_pair_features(shop.orders, totals),
    }


def final_dataset(shop: Shop, buckets: UserBuckets | None = None) -> DataFrame:
    """Return each historical user-product pair with its label and 17 features, nulls unfilled."""
    buckets = buckets or UserBuckets.measure(shop.orders, shop.history_lines)
    labelled_totals = with_label(
        aggregate_history_totals(shop, buckets), shop.target_lines, shop.orders
    )
    totals = buckets.store(labelled_totals, "totals")
    user_features, product_features = run_concurrently(
        shop.spark,
        lambda: materialize(
            features.user_features(shop.orders, totals, shop.products), "users"
        ),
        lambda: materialize(features.build_product_features(totals), "products"),
    )
    # Bucketing bounds the users per task, and a shuffle hash join avoids sorting all pairs.
    pairs = features.with_pair_stats(totals)
    return features.assemble_dataset(
        pairs, user_features.hint("shuffle_hash"), product_features
    )


def compute_baseline_scores(shop: Shop) -> DataFrame:
    """Return each historical user-product pair with its label, baseline score and prediction."""
    totals = aggregate_product_totals(shop.history_lines, shop.orders)
    pairs = features.with_pair_stats(with_label(totals, shop.target_lines, shop.orders))
    return (
        features.with_recency(pairs, features.count_orders_per_user(shop.orders))
        .select(*PAIR_KEYS, "label", baseline_score().alias("score"))
        .withColumn("prediction", predicted_label(F.col("score")))
    )


def aggregate_history_only_totals(
    shop: Shop, buckets: UserBuckets | None = None
) -> DataFrame:
    """Aggregate purchase totals over 'prior' orders only, with labels from 'train' orders only."""
    totals = aggregate_product_totals(
        shop.history_lines, filter_by_eval_set(shop.orders, "prior"), buckets
    )
    return with_label(
        totals, shop.target_lines, filter_by_eval_set(shop.orders, "train")
    )


def build_history_only_profiles(shop: Shop) -> HistoryProfiles:
    """Compute pair, user and product statistics over the 'prior' orders."""
    user_profile = build_user_profile(
        filter_by_eval_set(shop.orders, "prior"), shop.history_lines
    )
    buckets = UserBuckets.measure(shop.orders, shop.history_lines)
    totals, users = run_concurrently(
        shop.spark,
        lambda: buckets.store(aggregate_history_only_totals(shop, buckets), "totals"),
        lambda: materialize(user_profile, "users"),
    )
    return HistoryProfiles(
        features.with_pair_stats(totals), users, features.build_product_profile(totals)
    )


def build_history_only_dataset(shop: Shop) -> DataFrame:
    """Return each pair in the 'prior' orders with its label and the 14 history-only features.

    Null pair reorder rates are filled with 0, and null cart positions with the median.
    """
    profiles = build_history_only_profiles(shop)
    products, medians = run_concurrently(
        shop.spark,
        lambda: materialize(profiles.products, "products"),
        lambda: compute_exact_medians(profiles.pairs, ["up_avg_cart_pos"]),
    )
    dataset = replace(profiles, products=products).of_known_pairs()
    return dataset.fillna({"up_reorder_rate": 0.0, **medians})


def build_history_only_input(shop: Shop) -> DataFrame:
    """Materialize the history-only dataset as model input: features as doubles, nulls as 0."""
    filled_df = fill_defaults(
        build_history_only_dataset(shop), dict.fromkeys(HISTORY_FEATURES, 0.0)
    )
    return materialize(filled_df, "model-input")


def build_target_basket_features(shop: Shop) -> DataFrame:
    """Return the lines of the 'train' orders enriched with the 14 history-only features.

    A first-time purchase has no history, so its counts are filled with 0, and its cart position
    and product features with the median over these lines. Missing user features stay null.
    """
    lines = join_lines_to_orders(
        shop.target_lines, filter_by_eval_set(shop.orders, "train")
    )
    purchases = lines.select(*shop.target_lines.columns, "user_id")
    enriched_df = materialize(
        build_history_only_profiles(shop).of_rows(purchases), "target-lines"
    )
    filled_df = fill_medians(
        enriched_df, ["up_avg_cart_pos", *PRODUCT_PROFILE_FEATURES]
    ).fillna(0, ["up_times_bought", "up_reorder_rate", "up_last_order"])
    log.info(
        "Nulls before filling: %s; after: %s",
        get_nonzero_null_counts(enriched_df),
        get_nonzero_null_counts(filled_df),
    )
    return filled_df
