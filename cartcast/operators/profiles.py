"""The 14 history-only features, which exclude the target order to avoid leakage."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartcast.operators.history import compute_basket_totals
from cartcast.operators.joins import join_lookup
from cartcast.schema import HISTORY_FEATURES, PAIR_KEYS, PAIR_STATS


def build_user_profile(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Compute each user's order count, order intervals, basket size and most frequent order times.

    Orders without lines are excluded. The median and modes keep one counter per distinct
    interval, hour or weekday and are partially aggregated on the map side, so their state stays
    small however many orders a user has.
    """
    return (
        orders.join(compute_basket_totals(lines), "order_id")
        .groupBy("user_id")
        .agg(
            F.count("*").alias("total_orders"),
            F.avg("days_since_prior_order").alias("avg_days_between_orders"),
            F.median("days_since_prior_order").alias("median_days_between_orders"),
            F.avg("basket_size").alias("avg_basket_size"),
            F.mode("order_hour_of_day", deterministic=True).alias("favorite_hour"),
            F.mode("order_dow", deterministic=True).alias("favorite_day"),
        )
    )


@dataclass(frozen=True)
class HistoryProfiles:
    """History-only statistics for labelled pairs, users and products."""

    pairs: DataFrame
    users: DataFrame
    products: DataFrame

    def of_known_pairs(self) -> DataFrame:
        """Return every pair in the history with its label and 14 features, before imputation."""
        return self._widen(self.pairs).select(*PAIR_KEYS, "label", *HISTORY_FEATURES)

    def of_rows(self, df: DataFrame) -> DataFrame:
        """Add the 14 features to user-product rows; features missing from the history are null."""
        with_stats = join_lookup(
            df, self.pairs.select(*PAIR_KEYS, *PAIR_STATS), PAIR_KEYS
        )
        return self._widen(with_stats).select(*df.columns, *HISTORY_FEATURES)

    def _widen(self, df: DataFrame) -> DataFrame:
        return join_lookup(
            join_lookup(df, self.users, ["user_id"]), self.products, ["product_id"]
        )
