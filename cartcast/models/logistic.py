"""Logistic regression for large datasets using Newton's method, with few passes and no caching.

Each pass is one Spark job that aggregates the loss, gradient and Hessian over all rows. A bounded
sample is used only as a warm start, so it does not affect the optimum.
"""

from collections.abc import Callable, Iterator
from functools import partial
from operator import add

import numpy
import pyarrow
from pyspark.ml import Model
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import DenseVector
from pyspark.ml.param import Param, Params
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartcast.functions.draws import deterministic_uniform
from cartcast.models.trees import to_matrix
from cartcast.schema import PAIR_KEYS

ROWS_FOR_START = 50_000
MAX_ITERATIONS = 30
MAX_FINAL_STEP_SIZE = 1e-3
MAX_SUMS_TO_FETCH = 1_024


class LogisticModel(Model, DefaultParamsReadable, DefaultParamsWritable):
    """Adds ``prediction``: the class 1 probability for ``features``."""

    weights = Param(
        Params._dummy(), "weights", "one weight per feature, then the intercept"
    )

    @property
    def coefficients(self) -> DenseVector:
        """The feature weights on the original, unstandardized scale."""
        return DenseVector(self.getOrDefault(self.weights)[:-1])

    @property
    def intercept(self) -> float:
        """The log odds when all features are 0."""
        return self.getOrDefault(self.weights)[-1]

    def probability(self, values: Column) -> Column:
        """Return the class 1 probability for a feature array column."""
        terms = (
            values[i] * float(weight) for i, weight in enumerate(self.coefficients)
        )
        log_odds = sum(terms) + self.intercept
        is_missing = F.isnull(log_odds) | F.isnan(log_odds)
        missing_error = F.raise_error("A null or NaN is left in the model input")
        return F.when(is_missing, missing_error).otherwise(1 / (1 + F.exp(-log_odds)))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.withColumn(
            "prediction", self.probability(vector_to_array("features"))
        )


def fit_logistic_newton(
    train_df: DataFrame,
    row_count: int,
    penalty: float,
    tolerance: float,
    max_iterations: int,
) -> LogisticModel | None:
    """Minimize the summed loss plus ``penalty / 2`` times the squared standardized weight norm.

    Return None if the method is unsuitable: a class is very rare, or the solver does not converge.
    """
    sample_df = train_df.filter(
        deterministic_uniform("start", PAIR_KEYS) < ROWS_FOR_START / row_count
    )
    sample_table = (
        sample_df.select("values", "label").limit(2 * ROWS_FOR_START).toArrow()
    )
    labels = sample_table["label"].to_numpy()
    if set(labels) != {0, 1}:
        return None
    values = (
        sample_table["values"].combine_chunks().flatten().to_numpy(zero_copy_only=False)
    )
    if not numpy.isfinite(values).all():
        return None
    sample_matrix = numpy.vstack([values.reshape(len(labels), -1).T, labels])
    sample_matrix = sample_matrix[:, numpy.lexsort(sample_matrix)]
    columns = sample_matrix[:-1]
    labels = sample_matrix[-1]

    # Centring on the median maps a constant feature to exactly 0; the mean may add rounding error.
    centres = numpy.median(columns, axis=1, keepdims=True)
    scales = (columns - centres).std(axis=1, keepdims=True)
    scales[scales == 0] = 1
    input_df = train_df.select("values", "label")

    def compute_full_stats(weights: numpy.ndarray) -> numpy.ndarray:
        partials_rdd = input_df.mapInArrow(
            partial(_compute_partition_stats, centres, scales, weights), "sums binary"
        ).rdd
        stats_rdd = partials_rdd.map(
            lambda row: numpy.frombuffer(row.sums).reshape(-1, len(weights))
        )
        return stats_rdd.treeReduce(
            add, 1 if stats_rdd.getNumPartitions() <= MAX_SUMS_TO_FETCH else 2
        )

    compute_sample_stats = partial(
        _compute_newton_stats, (columns - centres) / scales, labels
    )
    weights = numpy.zeros(len(columns) + 1)
    for compute_stats, iteration_limit in (compute_sample_stats, MAX_ITERATIONS), (
        compute_full_stats,
        min(max_iterations, MAX_ITERATIONS),
    ):
        weights = _run_damped_newton(
            compute_stats, weights, penalty, tolerance, iteration_limit
        )
        if weights is None:
            return None
    coefficients = weights[:-1] / scales[:, 0]
    intercept = weights[-1] - coefficients @ centres[:, 0]
    return LogisticModel()._set(weights=[*coefficients.tolist(), float(intercept)])


def _run_damped_newton(
    compute_stats: Callable[[numpy.ndarray], numpy.ndarray],
    weights: numpy.ndarray,
    penalty: float,
    tolerance: float,
    max_iterations: int,
) -> numpy.ndarray | None:
    """Run Newton's method with step halving until the relative improvement is within tolerance."""
    step = numpy.zeros_like(weights)
    best_loss = numpy.inf
    for _ in range(max_iterations):
        candidate = weights + step
        *hessian, gradient, sums, sum_squares, (loss, *_) = compute_stats(candidate)
        l2_penalties = penalty * (sum_squares / sums[-1] - (sums / sums[-1]) ** 2)
        loss += l2_penalties @ candidate**2 / 2
        if not numpy.isfinite(loss):
            return None
        if loss > best_loss:
            step /= 2
            continue
        weights = candidate
        best_loss = loss
        gradient = gradient + l2_penalties * candidate
        is_active = sum_squares > 0
        step = numpy.zeros_like(weights)
        penalized_hessian = (hessian + numpy.diag(l2_penalties))[
            numpy.ix_(is_active, is_active)
        ]
        norms = numpy.sqrt(sum_squares[is_active])
        solution, *_ = numpy.linalg.lstsq(
            penalized_hessian / numpy.outer(norms, norms), gradient[is_active] / norms
        )
        step[is_active] = -solution / norms
        # Also check the step size: a rare feature's weight can keep changing after the loss plateaus.
        if (
            -gradient @ step / 2 <= tolerance * loss
            and numpy.abs(step).max() <= MAX_FINAL_STEP_SIZE
        ):
            return weights + step
    return None


def _compute_newton_stats(
    columns: numpy.ndarray, labels: numpy.ndarray, weights: numpy.ndarray
) -> numpy.ndarray:
    """Stack the Hessian, gradient, column sums, column sums of squares and loss, in that order."""
    design_matrix = numpy.vstack([columns, numpy.ones(len(labels))])
    log_odds = weights @ design_matrix
    softplus = numpy.maximum(log_odds, 0) + numpy.log1p(numpy.exp(-numpy.abs(log_odds)))
    probabilities = numpy.exp(log_odds - softplus)
    return numpy.vstack(
        [
            design_matrix * (probabilities * (1 - probabilities)) @ design_matrix.T,
            design_matrix @ (probabilities - labels),
            design_matrix.sum(axis=1),
            numpy.einsum("ij,ij->i", design_matrix, design_matrix),
            numpy.full(len(design_matrix), (softplus - labels * log_odds).sum()),
        ]
    )


def _compute_partition_stats(
    centres: numpy.ndarray,
    scales: numpy.ndarray,
    weights: numpy.ndarray,
    batches: Iterator[pyarrow.RecordBatch],
) -> Iterator[pyarrow.RecordBatch]:
    """Aggregate a partition into one row of Newton statistics, regardless of its size."""
    stats = numpy.zeros((len(weights) + 4, len(weights)))
    for batch in filter(len, batches):
        columns = to_matrix(batch["values"], len(centres)).T.copy()
        labels = batch["label"].to_numpy(zero_copy_only=False)
        if ((labels != 0) & (labels != 1)).any():
            raise ValueError("A label is neither 0 nor 1")
        stats += _compute_newton_stats((columns - centres) / scales, labels, weights)
    yield pyarrow.record_batch({"sums": [stats.tobytes()]})
