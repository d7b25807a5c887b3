"""Feature importance for boosted models: the score change from replacing one feature at a time."""

from collections.abc import Iterator, Mapping

import numpy
import pyarrow
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartcast.models.mllib_trees import extract_weighted_trees
from cartcast.models.reorder_model import ReorderModel
from cartcast.models.trees import TreeEnsemble


def compute_mean_score_shifts(
    model: ReorderModel, pairs_df: DataFrame, baseline_values: Mapping[str, float]
) -> dict[str, float]:
    """Return the mean absolute score change when each feature is set to its baseline value.

    All features are evaluated in a single pass. The result is empty if there are no pairs.
    """
    features = model.features
    ensemble = TreeEnsemble(
        extract_weighted_trees(pairs_df.sparkSession, model.classifier), len(features)
    )
    replacements = [baseline_values[name] for name in features]

    def sum_score_shifts(
        batches: Iterator[pyarrow.RecordBatch],
    ) -> Iterator[pyarrow.RecordBatch]:
        for batch in filter(len, batches):
            rows = numpy.array([column.to_numpy() for column in batch.columns], float).T
            margins, deltas = ensemble.totals_and_changes(rows, replacements)
            # The model's probability is (1 + tanh(margin)) / 2.
            shifts = (
                numpy.abs(numpy.tanh(margins + deltas) - numpy.tanh(margins)).sum(
                    axis=1
                )
                / 2
            )
            pair_counts = [len(rows)] * len(features)
            yield pyarrow.record_batch(
                {"feature": features, "shift": shifts, "pairs": pair_counts}
            )

    partial_sums_df = pairs_df.select(*features).mapInArrow(
        sum_score_shifts, "feature string, shift double, pairs long"
    )
    return dict(
        partial_sums_df.groupBy("feature")
        .agg(F.sum("shift") / F.sum("pairs"))
        .collect()
    )
