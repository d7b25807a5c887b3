"""A fitted reorder classifier bundled with its ordered feature columns."""

import logging
import time
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import Self

from pyspark.ml import Model, PipelineModel
from pyspark.ml.classification import GBTClassificationModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartcast.functions.scores import predicted_label
from cartcast.models.forest import ForestModel
from cartcast.models.learners import (
    Boosting,
    Learner,
    fit_on_shared_blocks,
    can_share_blocks,
)
from cartcast.models.logistic import LogisticModel
from cartcast.models.mllib_trees import build_gbt_probability_udf
from cartcast.schema import PAIR_KEYS
from cartcast.session import map_concurrently
from cartcast.stores.commits import CommitLog

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ReorderModel:
    """Predicts the probability that a user's next order contains a given product."""

    stages: PipelineModel

    @classmethod
    def fit(
        cls,
        learner: Learner,
        train_df: DataFrame,
        feature_cols: Sequence[str],
        row_count: int | None = None,
    ) -> Self:
        """Fit on labelled user-product pairs with no missing features and log the training time.

        Pass ``row_count`` if it is already known to avoid an extra scan.
        """
        start_time = time.monotonic()
        if row_count is None:
            row_count = train_df.count()
        if row_count == 0:
            raise ValueError("There are no rows to train on")
        assembler, assembled_df = _assemble_training_data(train_df, feature_cols)
        classifier = learner.fit(assembled_df, row_count)
        _log_fit(learner, row_count, time.monotonic() - start_time)
        return cls(PipelineModel([assembler, classifier]))

    @classmethod
    def fit_all(
        cls,
        learners: Mapping[str, Boosting],
        train_df: DataFrame,
        feature_cols: Sequence[str],
        row_count: int,
    ) -> dict[str, Self]:
        """Fit every learner and return the models by name, equivalent to calling ``fit`` on each.

        On large datasets the learners share passes over the data. Each model's logged training
        time then excludes the passes it did not take part in.
        """
        if not can_share_blocks(learners.values(), row_count):
            fit_args = train_df, feature_cols, row_count
            return map_concurrently(
                train_df.sparkSession,
                lambda learner: cls.fit(learner, *fit_args),
                learners,
            )
        start_time = time.monotonic()
        assembler, assembled_df = _assemble_training_data(train_df, feature_cols)
        fit_results = fit_on_shared_blocks(learners.values(), assembled_df, row_count)
        models = {}
        for name, (classifier, idle_seconds) in zip(learners, fit_results, strict=True):
            _log_fit(
                learners[name], row_count, time.monotonic() - start_time - idle_seconds
            )
            models[name] = cls(PipelineModel([assembler, classifier]))
        return models

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load the latest model version saved under ``path``."""
        return cls(PipelineModel.load(CommitLog(spark, path).latest().folder))

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model as a new version under ``path``, keeping earlier versions."""
        with CommitLog(spark, path).commit("model") as version_dir:
            self.stages.save(version_dir)

    @property
    def features(self) -> list[str]:
        """The feature column names, in the order the model expects."""
        return self.stages.stages[0].getInputCols()

    @property
    def classifier(self) -> Model:
        """The fitted classifier, which takes the assembled feature vector."""
        return self.stages.stages[-1]

    def with_vectors(self, df: DataFrame) -> DataFrame:
        """Add the assembled ``features`` vector column."""
        return self.stages.stages[0].transform(df)

    def score(self, df: DataFrame) -> DataFrame:
        """Add ``reorder_probability`` and a 0/1 ``prediction`` to batch or streaming input."""
        if isinstance(self.classifier, GBTClassificationModel):
            scored_df = df
            probability = self._boosted_probability(features_to_array(self.features))
        elif isinstance(self.classifier, ForestModel | LogisticModel):
            scored_df = df
            probability = self.classifier.probability(features_to_array(self.features))
        else:
            scored_df = self.stages.transform(df)
            probability = vector_to_array("probability")[1]
        return scored_df.select(
            *df.columns, probability.alias("reorder_probability")
        ).withColumn("prediction", predicted_label(F.col("reorder_probability")))

    @cached_property
    def _boosted_probability(self) -> Callable[[Column], Column]:
        return build_gbt_probability_udf(SparkSession.active(), self.classifier)


def features_to_array(feature_cols: Sequence[str]) -> Column:
    """Combine the feature columns into a single array of doubles."""
    return F.array(*(F.col(name).cast("double") for name in feature_cols))


def _assemble_training_data(
    train_df: DataFrame, feature_cols: Sequence[str]
) -> tuple[VectorAssembler, DataFrame]:
    assembler = VectorAssembler(inputCols=list(feature_cols), outputCol="features")
    feature_array = features_to_array(feature_cols).alias("values")
    return assembler, assembler.transform(train_df).select(
        *PAIR_KEYS, "label", "features", feature_array
    )


def _log_fit(learner: Learner, row_count: int, elapsed_seconds: float) -> None:
    log.info("Fitted %s on %d rows in %.1f s", learner, row_count, elapsed_seconds)
