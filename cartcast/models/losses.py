"""Staged log loss of a boosted model, evaluated after each boosting iteration."""

import math
from collections.abc import Iterator

import numpy
import pyarrow
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartcast.models.mllib_trees import extract_weighted_trees
from cartcast.models.reorder_model import ReorderModel, features_to_array
from cartcast.models.trees import TreeEnsemble, to_matrix


def compute_staged_log_losses(
    model: ReorderModel, *eval_dfs: DataFrame
) -> list[list[float]]:
    """Return the mean log loss after each tree for each DataFrame of labelled pairs.

    All trees are evaluated in a single pass per DataFrame. An empty DataFrame gives NaN losses.
    """
    weighted_trees = extract_weighted_trees(eval_dfs[0].sparkSession, model.classifier)
    num_features = len(model.features)
    tree_count = len(weighted_trees)
    ensemble = TreeEnsemble(weighted_trees, num_features)

    def sum_losses(
        batches: Iterator[pyarrow.RecordBatch],
    ) -> Iterator[pyarrow.RecordBatch]:
        pair_count, losses = 0, numpy.zeros(tree_count)
        for batch in filter(len, batches):
            labels = batch["label"].to_numpy()
            pair_count += len(batch)
            for row_slice, margins in ensemble.running_totals(
                to_matrix(batch["values"], num_features)
            ):
                # A margin is half the log odds of class 1; convert to the wrong class's log odds.
                log_odds = margins * (2.0 - 4 * labels[row_slice, None])
                losses += numpy.maximum(log_odds, 0).sum(axis=0)
                losses += numpy.log1p(numpy.exp(-numpy.abs(log_odds))).sum(axis=0)
        yield pyarrow.record_batch({"pairs": [pair_count], "losses": [losses]})

    def compute_mean_losses(df: DataFrame) -> list[float]:
        labelled_df = df.select(
            features_to_array(model.features).alias("values"), "label"
        )
        partial_sums_df = labelled_df.mapInArrow(
            sum_losses, "pairs long, losses array<double>"
        )
        loss_sum_exprs = (
            F.expr(f"sum(losses[{tree_id}])") for tree_id in range(tree_count)
        )
        pair_count, *losses = partial_sums_df.agg(
            F.sum("pairs"), *loss_sum_exprs
        ).first()
        return [loss / pair_count if pair_count else math.nan for loss in losses]

    return [compute_mean_losses(df) for df in eval_dfs]
