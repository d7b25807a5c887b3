"""Label generation: whether a previously purchased product is in the user's last order."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartcast.operators.cleaning import drop_null_keys
from cartcast.operators.history import join_lines_to_orders
from cartcast.operators.joins import join_lookup
from cartcast.schema import PAIR_KEYS


def candidate_pairs(history: DataFrame) -> DataFrame:
    """Return the distinct user-product pairs in ``history``."""
    return history.select(*PAIR_KEYS).distinct()


def get_target_pairs(target_lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Return the distinct user-product pairs in each user's last basket."""
    return candidate_pairs(
        join_lines_to_orders(drop_null_keys(target_lines, ["product_id"]), orders)
    )


def with_label(
    pairs: DataFrame, target_lines: DataFrame, orders: DataFrame
) -> DataFrame:
    """Add ``label`` to distinct pairs: 1 if the product is in the user's target lines, else 0.

    The join key is ``user_id``, as for the user feature joins, so the pairs are shuffled at most
    once for all of them. Products are deduplicated within each user's basket.
    """
    basket = F.collect_list("product_id").alias("_basket")
    baskets = get_target_pairs(target_lines, orders).groupBy("user_id").agg(basket)
    is_bought = F.array_contains("_basket", F.col("product_id"))
    return join_lookup(pairs, baskets, ["user_id"]).select(
        *PAIR_KEYS,
        *pairs.drop(*PAIR_KEYS).columns,
        F.when(is_bought, 1).otherwise(0).alias("label")
    )


def with_target_flag(
    df: DataFrame, target_lines: DataFrame, orders: DataFrame, in_buckets: bool = False
) -> DataFrame:
    """Add ``has_target``: whether the user's last basket is known.

    If it is unknown, a label of 0 is not a true negative. Set ``in_buckets`` when ``df`` is
    bucketed by user: this bounds the users per task, so a shuffle hash join can avoid the sort.
    """
    target_users = (
        join_lines_to_orders(target_lines, orders).select("user_id").distinct()
    )
    if in_buckets:
        target_users = target_users.hint("shuffle_hash")
    flagged = join_lookup(
        df, target_users.withColumn("has_target", F.lit(True)), ["user_id"]
    )
    return flagged.fillna({"has_target": False})
