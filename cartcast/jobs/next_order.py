"""Next-order predictions: top-N recommendations per user and a demand forecast per product.

Both jobs train only on users whose last order is known. Classes are not rebalanced, so the
probabilities stay calibrated and can be summed into expected counts.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartcast.functions.arithmetic import sum_or_zero
from cartcast.jobs.trials import fit_and_score
from cartcast.models.learners import Logistic
from cartcast.operators.sampling import random_split
from cartcast.schema import MODEL_FEATURES

NUM_RECOMMENDATIONS = 10
RANKING_MODEL = Logistic(tolerance=1e-6)

# Long-tailed features that must be log-scaled to be useful to a linear model.
COUNT_FEATURES = [
    "total_orders",
    "product_total_orders",
    "product_unique_users",
    "up_times_bought",
    "up_last_order",
    "orders_since_last_buy",
]


def recommend_products(
    pairs_df: DataFrame, length: int = NUM_RECOMMENDATIONS
) -> DataFrame:
    """Return each user's top ``length`` products, given stored model input with ``has_target``.

    20% of the labelled users are held out (``side`` = 'test') to evaluate the recommendations.
    Spark applies the rank limit before the shuffle, so no task sorts all of a user's products.
    """
    split_col = F.when(F.col("has_target"), F.col("side")).otherwise("unlabelled")
    scored_df = _predict_reorder_probabilities(
        random_split(pairs_df, ["user_id"]).withColumn("side", split_col)
    )
    rank_window = Window.partitionBy("user_id").orderBy(
        F.desc("reorder_probability"), "product_id"
    )
    return (
        scored_df.withColumn("product_rank", F.row_number().over(rank_window))
        .filter(F.col("product_rank") <= length)
        .select("user_id", "product_rank", "side", "product_id", "reorder_probability")
    )


def forecast_reorders(pairs_df: DataFrame) -> DataFrame:
    """Forecast how many past buyers will reorder each product.

    Takes the same input as ``recommend_products``. For validation, ``expected_labelled`` covers
    only the users for whom ``actual_reorders`` is known.
    """
    is_labelled = F.col("has_target")
    probability = F.col("reorder_probability")
    split_col = F.when(is_labelled, "train").otherwise("unlabelled")
    return (
        _predict_reorder_probabilities(pairs_df.withColumn("side", split_col))
        .groupBy("product_id")
        .agg(
            F.count("*").alias("candidate_users"),
            F.count_if(is_labelled).alias("labelled_users"),
            F.count_if(F.col("label") == 1).alias("actual_reorders"),
            F.sum(probability).alias("expected_reorders"),
            sum_or_zero(F.when(is_labelled, probability)).alias("expected_labelled"),
        )
    )


def _predict_reorder_probabilities(split_df: DataFrame) -> DataFrame:
    log_scaled_cols = {name: F.asinh(name) for name in COUNT_FEATURES}
    return fit_and_score(
        RANKING_MODEL, split_df.withColumns(log_scaled_cols), MODEL_FEATURES
    )
