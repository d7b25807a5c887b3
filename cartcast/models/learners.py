"""Supported classifiers, with their hyperparameters and training logic."""

import math
from collections.abc import Collection, Sequence
from dataclasses import dataclass
from typing import Protocol

from pyspark.ml import Model
from pyspark.ml.classification import GBTClassifier, LogisticRegression
from pyspark.sql import DataFrame

from cartcast.functions.draws import SEED
from cartcast.models.boosting import BoostingParams, fit_boosted_trees
from cartcast.models.forest import fit_forest
from cartcast.models.logistic import fit_logistic_newton
from cartcast.models.mllib_trees import compute_mllib_thresholds
from cartcast.schema import PAIR_KEYS
from cartcast.sources.scratch import checkpoint_df

MIN_ROWS_PER_TASK = 20_000
MAX_ROWS_PER_TASK = 2_000_000
MAX_SMALL_TASKS = 64

# A block-based pass is cheaper per row than an MLlib pass but has more startup overhead.
MIN_ROWS_FOR_BLOCKS = 200_000

# Below this row count, MLlib can cheaply cache the data and make many passes over it.
MIN_ROWS_FOR_NEWTON = 1_000_000


def get_num_training_partitions(row_count: int) -> int:
    """Return the number of partitions to use for the training data.

    Training makes many short passes, so scheduling overhead dominates if tasks are too small.
    MLlib samples per partition, so the count must not depend on the cluster size.
    """
    target_parallelism = min(MAX_SMALL_TASKS, row_count // MIN_ROWS_PER_TASK)
    return max(2, target_parallelism, math.ceil(row_count / MAX_ROWS_PER_TASK))


def checkpoint_deterministically(
    df: DataFrame, keys: Sequence[str], row_count: int
) -> DataFrame:
    """Checkpoint in balanced, sorted partitions so that MLlib's sampling is reproducible."""
    return checkpoint_df(_repartition_and_sort(df, keys, row_count))


def _repartition_and_sort(
    df: DataFrame, keys: Sequence[str], row_count: int
) -> DataFrame:
    return df.repartition(
        get_num_training_partitions(row_count), *keys
    ).sortWithinPartitions(*keys)


class Learner(Protocol):
    """A set of hyperparameters that can fit a model."""

    def fit(self, train_df: DataFrame, row_count: int) -> Model:
        """Fit a model on ``row_count`` pairs with a ``label`` column.

        Features are provided both as the ``features`` vector and as the cheaper ``values`` array.
        """


@dataclass(frozen=True)
class Boosting:
    """Gradient-boosted trees. Training takes one pass over the data per tree level.

    Large datasets are packed into blocks first. This produces the same trees as MLlib, except that
    ties between splits go to the first candidate, whereas in MLlib they depend on rounding error.
    """

    trees: int
    depth: int
    learning_rate: float = 0.1
    min_leaf_rows: int = 20
    seed: int = SEED

    def fit(self, train_df: DataFrame, row_count: int) -> Model:
        if row_count >= MIN_ROWS_FOR_BLOCKS:
            ((model, _),) = fit_on_shared_blocks([self], train_df, row_count)
            return model
        return GBTClassifier(
            maxIter=self.trees,
            maxDepth=self.depth,
            stepSize=self.learning_rate,
            minInstancesPerNode=self.min_leaf_rows,
            seed=self.seed,
        ).fit(
            checkpoint_deterministically(train_df.drop("values"), PAIR_KEYS, row_count)
        )


def can_share_blocks(learners: Collection[Boosting], row_count: int) -> bool:
    """Return whether all learners would build identical blocks for this row count."""
    return (
        row_count >= MIN_ROWS_FOR_BLOCKS
        and len({learner.seed for learner in learners}) == 1
    )


def fit_on_shared_blocks(
    learners: Collection[Boosting], train_df: DataFrame, row_count: int
) -> list[tuple[Model, float]]:
    """Jointly fit learners that share a seed, returning each model with its idle seconds."""
    (seed,) = {learner.seed for learner in learners}
    thresholds = compute_mllib_thresholds(
        _repartition_and_sort(train_df, PAIR_KEYS, row_count), row_count, seed
    )
    model_params = [
        BoostingParams(
            learner.trees, learner.depth, learner.learning_rate, learner.min_leaf_rows
        )
        for learner in learners
    ]
    return fit_boosted_trees(train_df, row_count, thresholds, model_params)


@dataclass(frozen=True)
class Forest:
    """A random forest whose leaves store the class 1 probability.

    MLlib's forests cache a sample count per row and tree, several times the size of the data
    itself. This implementation stores one byte per feature on disk and scans it once per level.
    """

    trees: int = 100
    depth: int = 6
    min_leaf_rows: int = 5
    seed: int = SEED

    def fit(self, train_df: DataFrame, row_count: int) -> Model:
        return fit_forest(
            train_df, row_count, self.trees, self.depth, self.min_leaf_rows, self.seed
        )


@dataclass(frozen=True)
class Logistic:
    """L2-regularized logistic regression on features standardized over the training data.

    Minimizes the summed loss plus ``penalty / 2`` times the squared norm of the standardized
    weights. MLlib standardizes internally, but uses the sample standard deviation and averages the
    loss. Rescaling the penalty corrects for both, and the fitted model accepts unscaled features.

    MLlib caches the data for its many passes. On large datasets, Newton's method reaches the same
    minimum in a few passes without caching.
    """

    penalty: float = 1.0
    tolerance: float = 1e-8
    max_iterations: int = 500

    def fit(self, train_df: DataFrame, row_count: int) -> Model:
        if row_count >= MIN_ROWS_FOR_NEWTON:
            solver_params = self.penalty, self.tolerance, self.max_iterations
            if model := fit_logistic_newton(train_df, row_count, *solver_params):
                return model
        return LogisticRegression(
            family="binomial",
            regParam=self.penalty * (row_count - 1) / row_count**2,
            tol=self.tolerance,
            maxIter=self.max_iterations,
        ).fit(train_df.coalesce(get_num_training_partitions(row_count)))
