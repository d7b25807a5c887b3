"""Tests that sketch-based estimates stay within their documented error bounds."""

from cartcast.plans import audits, explore, streams
from cartcast.plans.features_sql import MODEL_INPUT_SQL, PRODUCT_FEATURES_SQL
from cartcast.plans.streams_sql import EXACT_ACTIVE_USERS_SQL
from cartcast.schema import MODEL_FEATURES, PAIR_KEYS
from tests.comparison import spark_to_pandas, sql_to_pandas


def test_buyer_estimates(spark, medium_dir):
    estimates = spark_to_pandas(
        explore.approx_product_buyers(spark, medium_dir), ["product_id"]
    )
    products_sql = f"FROM ({PRODUCT_FEATURES_SQL}) WHERE product_id IS NOT NULL"
    exact = sql_to_pandas(products_sql, medium_dir, ["product_id"])

    assert estimates.line_count.equals(exact.product_total_orders)
    error = (estimates.approx_buyers - exact.product_unique_users).abs()
    assert (error <= (0.05 * exact.product_unique_users).clip(lower=2)).mean() >= 0.99
    assert (error <= (0.15 * exact.product_unique_users).clip(lower=5)).all()
    assert estimates.approx_buyers.min() >= 1


def test_quantile_estimates(spark, medium_dir):
    estimates = audits.approx_feature_quantiles(spark, medium_dir).collect()
    exact = sql_to_pandas(MODEL_INPUT_SQL, medium_dir, PAIR_KEYS)
    rank_tolerance = 0.001 * len(exact) + 1

    assert len(estimates) == len(MODEL_FEATURES) * len(audits.PERCENTILES)
    for feature, percentile, row_count, estimate in estimates:
        values = exact[feature]
        rank = percentile / 100 * len(exact)
        assert row_count == len(exact)
        assert (values == estimate).any()
        assert (values < estimate).sum() <= rank + rank_tolerance
        assert (values <= estimate).sum() >= rank - rank_tolerance


def test_active_user_estimates(spark, medium_dir):
    estimates = spark_to_pandas(
        streams.stream_approx_active_users(spark, medium_dir), ["hour_start"]
    )
    exact = sql_to_pandas(EXACT_ACTIVE_USERS_SQL, medium_dir, ["hour_start"])

    assert estimates.message_count.to_dict() == exact.message_count.to_dict()
    error = (estimates.approx_users - exact.users).abs()
    assert (error <= (0.05 * exact.users).clip(lower=3)).all()
