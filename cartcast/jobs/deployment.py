"""Orchestrate the pipeline from order tables to served predictions under one storage root."""

import logging
from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cartcast.jobs.feature_tables import build_features, publish_features
from cartcast.jobs.pair_refresh import PairFeatureTable
from cartcast.jobs.training import SERVING_MODEL, train_serving_model
from cartcast.models.learners import Boosting
from cartcast.models.reorder_model import ReorderModel
from cartcast.operators.predictions import lookup_predictions
from cartcast.sources.shop import Shop
from cartcast.sources.warehouse import Warehouse
from cartcast.stores.batch_tables import BatchTable
from cartcast.stores.commits import CommitLog
from cartcast.stores.document_store import DocumentStore
from cartcast.stores.feature_store import FeatureStore
from cartcast.stores.prediction_store import PredictionStore
from cartcast.streaming.intake import open_quarantine
from cartcast.streaming.runner import AVAILABLE_NOW, TRIGGER_SECONDS
from cartcast.streaming.scoring import make_model_scorer, start_scoring

log = logging.getLogger(__name__)

BUILT, REFRESHED = "built", "refreshed"


@dataclass(frozen=True)
class Deployment:
    """A pipeline deployment: a warehouse for batch tables and a root path for the model and stores.

    Stages exchange data only through storage, so each can also run in a separate process.
    """

    warehouse: Warehouse
    root: str

    @property
    def model_path(self) -> str:
        """The directory containing the serving model's versions."""
        return f"{self.root}/model"

    @property
    def feature_store(self) -> FeatureStore:
        """The store of published features."""
        return FeatureStore(self.warehouse.spark, f"{self.root}/features")

    @property
    def predictions(self) -> PredictionStore:
        """The store of each user's latest predictions."""
        return PredictionStore(self.warehouse.spark, f"{self.root}/predictions")

    @property
    def quarantine(self) -> BatchTable:
        """The table of messages rejected during scoring.

        It is kept under the prediction store because the two share batch IDs.
        """
        return open_quarantine(
            self.warehouse.spark, f"{self.root}/predictions/quarantine"
        )

    @property
    def running_pairs(self) -> PairFeatureTable:
        """The pair feature table, updated incrementally from deliveries between full builds."""
        return PairFeatureTable(self.warehouse.spark, f"{self.root}/pairs")

    @property
    def _pair_updates(self) -> CommitLog:
        return CommitLog(self.warehouse.spark, f"{self.root}/pair-updates")

    def build_features(self, shop: Shop, labelled_users_only: bool = False) -> None:
        """Build the feature tables and the labelled dataset in the warehouse."""
        with self._pair_updates.commit(BUILT):
            build_features(shop, self.warehouse, labelled_users_only)

    def refresh_pairs(self, shop: Shop, delivery_id: int, lines: DataFrame) -> None:
        """Merge a delivery of new order lines into the incremental pair features."""
        with self._pair_updates.commit(REFRESHED):
            self.running_pairs.build(shop.orders, shop.history_lines)
            self.running_pairs.merge_delivery(delivery_id, shop.orders, lines)

    def publish(self, destination: DocumentStore | None = None) -> None:
        """Publish the features, using the incremental pair features if newer than the full build."""
        is_refreshed = self._pair_updates.head().tag == REFRESHED
        pair_features = self.running_pairs.features() if is_refreshed else None
        publish_features(
            self.warehouse, destination or self.feature_store, pair_features
        )

    def start_scoring(
        self,
        messages: DataFrame,
        every: int | None = TRIGGER_SECONDS,
        purge_every: int | None = None,
    ) -> StreamingQuery:
        """Score a stream with the latest model and features; restart it to load newer versions."""
        model = ReorderModel.load(self.warehouse.spark, self.model_path)
        scorer = make_model_scorer(self.feature_store.current(), model)
        store = self.predictions
        return start_scoring(
            messages, scorer, store, self.quarantine, every, purge_every
        )

    def answer(self, users: DataFrame, as_of: datetime) -> DataFrame:
        """Return each user's predictions if unexpired at ``as_of``, otherwise an explicit miss."""
        return lookup_predictions(users, self.predictions.lists(), F.lit(as_of))

    def prepare(
        self, shop: Shop, run_id: int = 1, learner: Boosting = SERVING_MODEL
    ) -> None:
        """Run the batch stages: build the features, train the model and publish the features.

        Rerunning with the same ``run_id`` skips stages that have already completed.
        """
        stages: dict[str, Callable[[], object]] = {
            "features": lambda: self.build_features(shop),
            "training": lambda: train_serving_model(
                self.warehouse, self.model_path, learner
            ),
            "publication": self.publish,
        }
        completed_stages = CommitLog(self.warehouse.spark, f"{self.root}/runs")
        for name, stage in stages.items():
            if completed_stages.has(f"{name}-{run_id}"):
                log.info("Run %d has already finished its %s stage", run_id, name)
                continue
            with completed_stages.commit(f"{name}-{run_id}"):
                stage()

    def run_all(
        self,
        shop: Shop,
        messages: DataFrame,
        run_id: int = 1,
        learner: Boosting = SERVING_MODEL,
    ) -> None:
        """Run the batch stages, then score the stream until it has caught up.

        An interrupted run can be restarted without data loss or duplicate processing.
        """
        self.prepare(shop, run_id, learner)
        self.start_scoring(messages, AVAILABLE_NOW).awaitTermination()
