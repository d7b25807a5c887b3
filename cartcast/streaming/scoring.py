"""Score the order stream and maintain each user's prediction list."""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cartcast.functions.arithmetic import sum_or_zero
from cartcast.functions.scores import baseline_score
from cartcast.models.reorder_model import ReorderModel
from cartcast.operators.events import (
    explode_basket_items,
    decode_events,
    find_rejected_messages,
)
from cartcast.operators.joins import join_lookup
from cartcast.operators.predictions import (
    expiry_time,
    collect_prediction_lists,
    filter_latest_slot,
    with_write_slot,
)
from cartcast.schema import BIGINT, DOUBLE, INT, MODEL_FEATURES, PAIR_KEYS, make_schema
from cartcast.stores.batch_tables import BatchTable
from cartcast.stores.feature_store import Collection, FeatureVersion
from cartcast.stores.prediction_store import PredictionStore, LiveIntervalStore
from cartcast.streaming.runner import TRIGGER_SECONDS, cached, start_stream

log = logging.getLogger(__name__)

ITEM_KEYS = {
    "message_id": BIGINT,
    "basket_position": INT,
    "user_id": BIGINT,
    "product_id": BIGINT,
}
ENRICHED_ITEM_SCHEMA = make_schema(**ITEM_KEYS, **dict.fromkeys(MODEL_FEATURES, DOUBLE))
SCORED_ITEM_SCHEMA = make_schema(**ITEM_KEYS, reorder_probability=DOUBLE)

# Adds ``reorder_probability`` to a batch of items, preserving the other columns.
Scorer = Callable[[DataFrame], DataFrame]


def make_model_scorer(features: FeatureVersion, model: ReorderModel) -> Scorer:
    """Return a scorer that applies a fitted model using the given feature version."""
    return lambda items: model.score(features.enrich(items))


def make_baseline_scorer(pair_features: Collection) -> Scorer:
    """Return a scorer that applies the fixed frequency-and-recency heuristic, without a model."""

    def score(items: DataFrame) -> DataFrame:
        enriched_df = join_lookup(items, pair_features.covering(items), PAIR_KEYS)
        return enriched_df.withColumn("reorder_probability", baseline_score())

    return score


def start_scoring(
    messages: DataFrame,
    scorer: Scorer,
    store: PredictionStore,
    quarantine: BatchTable | None = None,
    every: int | None = TRIGGER_SECONDS,
    purge_every: int | None = None,
    stays: LiveIntervalStore | None = None,
) -> StreamingQuery:
    """Score the products of incoming orders and upsert them into the store as lists.

    Messages and entries that can't be scored are skipped. If ``quarantine`` is given, they are
    also written there and their counts are logged.

    With ``purge_every`` the stream enforces the TTL itself, using the store's latest write as the
    current time. It skips lists that have already expired, and every ``purge_every`` batches it
    deletes expired and replaced lists to reclaim storage. ``stays`` records the intervals in which
    each user had a live list.
    """

    def upsert_batch(events: DataFrame, batch_id: int) -> None:
        items = with_write_slot(explode_basket_items(events))
        if stays:
            stays.add(batch_id, items)
        if purge_every:
            items = items.filter(
                expiry_time(F.col("written_at")) > F.lit(store.last_write())
            )
        if not store.keep_replaced:
            items = filter_latest_slot(
                items
            )  # Don't score items superseded within this batch
        with cached(items):
            store.add(batch_id, collect_prediction_lists(scorer(items)))
        if purge_every and (batch_id + 1) % purge_every == 0:
            store.purge(store.last_write())

    def quarantine_and_upsert_batch(events: DataFrame, batch_id: int) -> None:
        with cached(events):
            _quarantine_rejected(find_rejected_messages(events), quarantine, batch_id)
            upsert_batch(events, batch_id)

    handle_batch = upsert_batch if quarantine is None else quarantine_and_upsert_batch
    return start_stream(decode_events(messages), handle_batch, store.checkpoint, every)


def _quarantine_rejected(
    rejected_df: DataFrame, quarantine: BatchTable, batch_id: int
) -> None:
    if quarantine.has(batch_id):
        return
    observation = Observation()
    metrics = F.count("*").alias("messages"), sum_or_zero("lost_items").alias("items")
    quarantine.add(batch_id, rejected_df.observe(observation, *metrics))
    log.info("Batch %d could not score: %s", batch_id, observation.get)
