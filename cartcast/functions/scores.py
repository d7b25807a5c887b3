"""Rule-based baseline score for model comparison, and score thresholding."""

from pyspark.sql import Column
from pyspark.sql import functions as F

DECISION_THRESHOLD = 0.5


def baseline_score() -> Column:
    """Return ``purchases / (purchases + orders since last purchase + 1)``; 0 for an unseen pair."""
    times_bought = F.col("up_times_bought")
    orders_since_last_buy = F.greatest("orders_since_last_buy", F.lit(0))
    return F.coalesce(
        times_bought / (times_bought + orders_since_last_buy + 1), F.lit(0.0)
    )


def predicted_label(score: Column) -> Column:
    """Return 1 if the score is strictly above the decision threshold, otherwise 0."""
    return (score > DECISION_THRESHOLD).cast("int")
