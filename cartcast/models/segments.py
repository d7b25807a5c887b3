"""User segmentation with k-means clustering."""

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartcast.functions.draws import SEED
from cartcast.models.learners import checkpoint_deterministically
from cartcast.operators.cleaning import fill_defaults
from cartcast.operators.scaling import standardize
from cartcast.sources.scratch import materialize

MAX_ITERATIONS = 100
CONVERGENCE_TOLERANCE = 0.01


def segment_users(
    users: DataFrame, feature_cols: Sequence[str], segments: int, seed: int = SEED
) -> DataFrame:
    """Return each user's ``segment`` and ``distance`` to its centroid, on standardized features."""
    filled_df = materialize(
        fill_defaults(users, dict.fromkeys(feature_cols, 0.0)), "habits"
    )
    user_count = filled_df.count()
    if user_count == 0:
        return filled_df.select(
            "user_id", F.lit(0).alias("segment"), F.lit(0.0).alias("distance")
        )
    scaled_df = standardize(filled_df, feature_cols, fitted_on=filled_df)
    assembler = VectorAssembler(inputCols=list(feature_cols), outputCol="features")
    assembled_df = checkpoint_deterministically(
        assembler.transform(scaled_df), ["user_id"], user_count
    )
    kmeans = KMeans(
        k=segments,
        seed=seed,
        maxIter=MAX_ITERATIONS,
        tol=CONVERGENCE_TOLERANCE,
        predictionCol="segment",
    )
    clustered_df = kmeans.fit(assembled_df).transform(assembled_df)

    centroids = clustered_df.groupBy("segment").agg(
        F.array(*map(F.avg, feature_cols)).alias("mean")
    )
    squared_diffs = (
        (F.col(name) - F.col("mean")[i]) ** 2 for i, name in enumerate(feature_cols)
    )
    return clustered_df.join(
        F.broadcast(centroids), "segment"
    ).select(  # one centroid per segment
        "user_id", "segment", F.sqrt(sum(squared_diffs)).alias("distance")
    )
