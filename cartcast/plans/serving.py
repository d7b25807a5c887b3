"""Scoring the order stream into prediction lists and serving requests from them."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartcast.jobs.deployment import Deployment
from cartcast.jobs.training import SERVING_MODEL
from cartcast.models.learners import Boosting
from cartcast.operators import predictions
from cartcast.operators.cleaning import drop_null_keys
from cartcast.operators.events import explode_basket_items, decode_events
from cartcast.plans.streams import (
    open_message_archive,
    read_message_stream,
    build_rule_scorer,
)
from cartcast.sources.scratch import materialize, new_scratch_path
from cartcast.sources.shop import Shop, read_input
from cartcast.sources.warehouse import FolderWarehouse
from cartcast.stores.prediction_store import PredictionStore, LiveIntervalStore
from cartcast.streaming.replay import replay_with_restart
from cartcast.streaming.runner import AVAILABLE_NOW
from cartcast.streaming.scoring import start_scoring


def stream_prediction_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate scored items into one prediction list per user and 7-second tumbling window."""
    return _build_store_with_history(spark, data_dir).lists().drop("expires_at")


def stream_upsert_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert prediction lists, keeping only the latest list for each user."""
    store = PredictionStore(spark, new_scratch_path(spark, "predictions"))
    job = partial(start_scoring, scorer=build_rule_scorer(spark, data_dir), store=store)
    replay_with_restart(open_message_archive(spark, data_dir), job)
    return store.lists()


def expire_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purge superseded and expired lists as of the store's last write, and return the rest."""
    store = _build_store_with_history(spark, data_dir)
    as_of = store.last_write()
    store.purge(as_of)
    remaining_ttl = predictions.remaining_ttl_seconds(F.lit(as_of)).alias(
        "seconds_left"
    )
    return store.lists().select("user_id", "expires_at", remaining_ttl, "predictions")


def stream_expiring_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the stream while purging expired lists; return the intervals when each user had a live list."""
    store = PredictionStore(spark, new_scratch_path(spark, "predictions"))
    live_intervals = LiveIntervalStore(spark, new_scratch_path(spark, "stays"))
    scorer = build_rule_scorer(spark, data_dir)
    job = partial(
        start_scoring, scorer=scorer, store=store, purge_every=1, stays=live_intervals
    )
    replay_with_restart(open_message_archive(spark, data_dir), job)
    return live_intervals.report(store)


def prediction_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each user's latest list as a cache key and JSON value, then decode the export."""
    store = _build_prediction_store(spark, data_dir, keep_replaced=False)
    payloads = materialize(predictions.encode_payloads(store.lists()), "cache-export")
    return predictions.decode_payloads(payloads)


def serve_prediction_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each logged request to the list that was live at request time, or mark it as a miss."""
    requests = read_input(spark, data_dir, "prediction_requests").distinct()
    return predictions.answer_requests(
        requests, _build_store_with_history(spark, data_dir).lists()
    )


def request_hit_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hourly request hit rate, to check whether the prediction TTL is long enough."""
    requests = read_input(spark, data_dir, "prediction_requests").distinct()
    items = explode_basket_items(
        decode_events(open_message_archive(spark, data_dir).read())
    )
    return predictions.compute_hit_rates(requests, predictions.with_write_slot(items))


def score_order_stream(
    spark: SparkSession, data_dir: str, learner: Boosting = SERVING_MODEL, **limits: int
) -> DataFrame:
    """Score the order stream with the saved model and explode each user's latest list into rows."""
    deployment = _create_deployment(spark)
    deployment.prepare(Shop.in_folder(spark, data_dir), learner=learner)
    replay_with_restart(
        open_message_archive(spark, data_dir, **limits), deployment.start_scoring
    )

    entries = F.posexplode("predictions").alias("list_position", "entry")
    return (
        deployment.predictions.lists()
        .select("user_id", "expires_at", entries)
        .select("user_id", "list_position", "entry.*", "expires_at")
    )


def reorder_end_to_end(
    spark: SparkSession, data_dir: str, learner: Boosting = SERVING_MODEL
) -> DataFrame:
    """Run the full pipeline from the order tables and return a response for each requesting user."""
    deployment = _create_deployment(spark)
    messages = read_message_stream(spark, data_dir)
    deployment.run_all(Shop.in_folder(spark, data_dir), messages, learner=learner)

    requests = read_input(spark, data_dir, "prediction_requests")
    users = drop_null_keys(requests, ["user_id"]).select("user_id").distinct()
    return deployment.answer(users, deployment.predictions.last_write()).select(
        "user_id",
        "found",
        F.col("predictions.product_id").alias("product_ids"),
        F.col("predictions.reorder_probability").alias("probabilities"),
    )


def _build_store_with_history(spark: SparkSession, data_dir: str) -> PredictionStore:
    return _build_prediction_store(spark, data_dir, keep_replaced=True)


def _build_prediction_store(
    spark: SparkSession, data_dir: str, keep_replaced: bool
) -> PredictionStore:
    store = PredictionStore(
        spark, new_scratch_path(spark, "predictions"), keep_replaced
    )
    messages = read_message_stream(spark, data_dir)
    start_scoring(
        messages, build_rule_scorer(spark, data_dir), store, every=AVAILABLE_NOW
    ).awaitTermination()
    return store


def _create_deployment(spark: SparkSession) -> Deployment:
    return Deployment(
        FolderWarehouse.scratch(spark), new_scratch_path(spark, "deployment")
    )
