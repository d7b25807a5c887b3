"""The command line: one command per job, for a scheduler or a person to call."""

import argparse
import logging
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import UTC, datetime
from pkgutil import resolve_name

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartcast.jobs import feature_tables, ingest, order_events, training
from cartcast.jobs.absorb import append_new_orders
from cartcast.jobs.deployment import Deployment
from cartcast.models.learners import Boosting
from cartcast.operators.predictions import encode_payloads
from cartcast.schema import BIGINT, ORDER_LINES_SCHEMA, STRING, make_schema
from cartcast.session import session_builder, create_small_df
from cartcast.sources.shop import Shop
from cartcast.sources.topics import FolderTopic, open_topic
from cartcast.sources.warehouse import CatalogWarehouse, FolderWarehouse
from cartcast.stores.batch_tables import BatchTable
from cartcast.stores.document_store import DocumentStore
from cartcast.streaming.intake import TAILED_EVENT_SCHEMA, tail_live_topic
from cartcast.streaming.runner import AVAILABLE_NOW, TRIGGER_SECONDS, skip_backlog

MAX_DISPLAY_ROWS = 100

Options = argparse.Namespace
Command = Callable[[SparkSession, Options], DataFrame | None]


def ingest_export(spark: SparkSession, options: Options) -> DataFrame:
    """Load a folder of CSV files into the six shop tables."""
    return ingest.ingest_export(
        options.source, _build_deployment(spark, options).warehouse
    )


def build_features(spark: SparkSession, options: Options) -> None:
    """Build the three feature tables and the labelled dataset from the shop tables."""
    deployment = _build_deployment(spark, options)
    deployment.build_features(Shop(deployment.warehouse.read), options.labelled_only)


def build_sample(spark: SparkSession, options: Options) -> None:
    """Build the same datasets in another folder, from a sample of the history lines."""
    shop = Shop(_build_deployment(spark, options).warehouse.read)
    destination = FolderWarehouse(spark, options.destination)
    feature_tables.build_sampled_features(shop, destination, options.fraction)


def refresh_pairs(spark: SparkSession, options: Options) -> DataFrame:
    """Merge a Parquet delivery of new order lines into the pair features to be published next."""
    deployment = _build_deployment(spark, options)
    lines = spark.read.schema(ORDER_LINES_SCHEMA).parquet(options.lines)
    deployment.refresh_pairs(
        Shop(deployment.warehouse.read), options.delivery_id, lines
    )
    return deployment.running_pairs.read(options.delivery_id)


def absorb(spark: SparkSession, options: Options) -> None:
    """Append a topic's new orders to the stored history, for the next feature build."""
    messages = open_topic(spark, options.topic).read()
    append_new_orders(
        messages,
        _build_deployment(spark, options).warehouse,
        f"{options.root}/absorbed",
    )


def train(spark: SparkSession, options: Options) -> None:
    """Train, evaluate and save the serving model."""
    deployment = _build_deployment(spark, options)
    training.train_serving_model(
        deployment.warehouse, deployment.model_path, _build_learner(options)
    )


def score_batch(spark: SparkSession, options: Options) -> DataFrame:
    """Score every pair of the labelled dataset with the saved model."""
    deployment = _build_deployment(spark, options)
    return training.score_candidates(deployment.warehouse, deployment.model_path)


def explain_model(spark: SparkSession, options: Options) -> DataFrame:
    """Rank the features by how much the saved model relies on them."""
    deployment = _build_deployment(spark, options)
    return training.compute_feature_importance(
        deployment.warehouse, deployment.model_path
    )


def publish(spark: SparkSession, options: Options) -> None:
    """Publish the feature tables for the scoring stream, or through a connector."""
    settings = dict(option.split("=", 1) for option in options.option)
    outside = DocumentStore(spark, options.format, settings) if options.format else None
    _build_deployment(spark, options).publish(outside)


def send_orders(spark: SparkSession, options: Options) -> None:
    """Send the users' last orders to a topic as events."""
    shop = Shop(_build_deployment(spark, options).warehouse.read)
    topic = open_topic(spark, options.topic)
    if options.live and isinstance(topic, FolderTopic):
        topic = topic.at_live_rate()
    if options.earliest is None:
        order_events.publish_orders(shop.orders, shop.target_lines, topic)
    else:
        order_events.replay_earliest_orders(
            shop.orders, shop.target_lines, topic, options.earliest
        )


def score_stream(spark: SparkSession, options: Options) -> None:
    """Score a topic into the prediction store, resuming where the last run stopped."""
    deployment = _build_deployment(spark, options)
    from_newest = options.from_newest or not options.catch_up
    topic = open_topic(spark, options.topic, options.batch_limit, from_newest)
    if options.from_newest and isinstance(topic, FolderTopic):
        topic = replace(topic, tolerate_loss=True)
        skip_backlog(topic, deployment.predictions.checkpoint)
    every = AVAILABLE_NOW if options.catch_up else options.every
    deployment.start_scoring(
        topic.stream(), every, options.purge_every
    ).awaitTermination()


def tail(spark: SparkSession, options: Options) -> None:
    """Join a running topic at its newest message and record 200 messages every 7 seconds."""
    table = BatchTable(spark, options.destination, TAILED_EVENT_SCHEMA)
    tail_live_topic(open_topic(spark, options.topic), table).awaitTermination()


def answer(spark: SparkSession, options: Options) -> DataFrame:
    """Look up the live predictions of some users."""
    users = create_small_df(spark, zip(options.user_ids), make_schema(user_id=BIGINT))
    return _require_scored_deployment(spark, options).answer(users, options.at)


def export_cache(spark: SparkSession, options: Options) -> DataFrame:
    """List the live predictions as keys and JSON values for a cache."""
    store = _require_scored_deployment(spark, options).predictions
    return encode_payloads(store.lists(), F.lit(options.at))


def purge(spark: SparkSession, options: Options) -> DataFrame:
    """Drop replaced and lapsed lists from the store; list the folders it no longer reads."""
    store = _require_scored_deployment(spark, options).predictions
    store.purge(options.at)
    return create_small_df(
        spark, zip(store.superseded_folders()), make_schema(superseded_folder=STRING)
    )


def run_all(spark: SparkSession, options: Options) -> None:
    """Build, train, publish, and score a topic until caught up; a stopped run can be repeated."""
    deployment = _build_deployment(spark, options)
    messages = open_topic(
        spark, options.topic, options.batch_limit, from_newest=False
    ).stream()
    deployment.run_all(
        Shop(deployment.warehouse.read),
        messages,
        options.run_id,
        _build_learner(options),
    )


def inventory(spark: SparkSession, options: Options) -> DataFrame:
    """List the warehouse's tables, columns and row counts."""
    return feature_tables.describe_warehouse_tables(
        _build_deployment(spark, options).warehouse
    )


def reconcile(spark: SparkSession, options: Options) -> DataFrame:
    """Compare the feature tables' sizes with what the shop tables lead one to expect."""
    warehouse = _build_deployment(spark, options).warehouse
    return feature_tables.reconcile_features(Shop(warehouse.read), warehouse)


def migrate(spark: SparkSession, options: Options) -> DataFrame:
    """Copy the feature datasets from one folder to another."""
    source = FolderWarehouse(spark, options.source)
    return feature_tables.migrate_features(
        source, FolderWarehouse(spark, options.destination)
    )


def query(spark: SparkSession, options: Options) -> DataFrame:
    """Run a ready-made query, such as explore.orders_by_hour, on a folder of Parquet tables."""
    return options.name(spark, options.data_dir)


def build_parser() -> argparse.ArgumentParser:
    """The commands and their options."""
    deployed = argparse.ArgumentParser(add_help=False)
    deployed.add_argument(
        "--root", required=True, help="folder of the model and the stores"
    )
    deployed.add_argument(
        "--namespace", help="keep tables here instead of in ROOT/warehouse"
    )
    reporting = argparse.ArgumentParser(add_help=False)
    reporting.add_argument(
        "--output", help="write the whole result to this new Parquet folder"
    )
    boosted = argparse.ArgumentParser(add_help=False)
    boosted.add_argument("--trees", type=int, default=training.SERVING_MODEL.trees)
    boosted.add_argument("--depth", type=int, default=training.SERVING_MODEL.depth)
    on_topic = argparse.ArgumentParser(add_help=False)
    on_topic.add_argument(
        "topic", help="a folder, archive:FOLDER or kafka://SERVERS/TOPIC"
    )
    consuming = argparse.ArgumentParser(add_help=False, parents=[on_topic])
    consuming.add_argument(
        "--batch-limit", type=int, help="most files or Kafka messages per batch"
    )
    timed = argparse.ArgumentParser(add_help=False)
    timed.add_argument(
        "--at", type=_moment, default=datetime.now(UTC), help="ISO time, else now"
    )

    parser = argparse.ArgumentParser(prog="cartcast", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(
        command: Command, *shared: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        name = command.__name__.replace("_", "-")
        summary = command.__doc__
        options = commands.add_parser(
            name, parents=shared, help=summary, description=summary
        )
        options.set_defaults(command=command)
        return options

    add(ingest_export, deployed, reporting).add_argument("source")
    options = add(build_features, deployed)
    options.add_argument(
        "--labelled-only", action="store_true", help="skip users without labels"
    )
    options = add(build_sample, deployed)
    options.add_argument("destination")
    options.add_argument(
        "--fraction", type=float, default=feature_tables.LINE_SAMPLE_FRACTION
    )
    options = add(refresh_pairs, deployed, reporting)
    options.add_argument("delivery_id", type=int)
    options.add_argument("lines")
    add(train, deployed, boosted)
    add(score_batch, deployed, reporting)
    add(explain_model, deployed, reporting)
    options = add(publish, deployed)
    options.add_argument(
        "--format", help="a Spark connector, such as json, for an outside store"
    )
    options.add_argument(
        "--option",
        action="append",
        default=[],
        help="its KEY=VALUE; {collection} names the table",
    )
    options = add(send_orders, deployed, on_topic)
    options.add_argument("--earliest", type=int, help="send only this many events")
    options.add_argument(
        "--live", action="store_true", help="write files of 200 events, for tail"
    )
    options = add(score_stream, deployed, consuming)
    options.add_argument(
        "--every", type=int, default=TRIGGER_SECONDS, help="seconds per batch"
    )
    options.add_argument(
        "--catch-up", action="store_true", help="stop once the topic is read"
    )
    options.add_argument(
        "--from-newest", action="store_true", help="skip the topic's backlog"
    )
    options.add_argument(
        "--purge-every", type=int, help="drop lapsed lists every so many batches"
    )
    add(tail, on_topic).add_argument("destination")
    add(absorb, deployed, on_topic)
    add(answer, deployed, timed, reporting).add_argument(
        "user_ids", type=int, nargs="+"
    )
    add(export_cache, deployed, timed, reporting)
    add(purge, deployed, timed, reporting)
    options = add(run_all, deployed, consuming, boosted)
    options.add_argument(
        "--run-id", type=int, required=True, help="repeat an id to resume its run"
    )
    add(inventory, deployed, reporting)
    add(reconcile, deployed, reporting)
    options = add(migrate, reporting)
    options.add_argument("source")
    options.add_argument("destination")
    options = add(query, reporting)
    options.add_argument("name", type=_ready_made_query)
    options.add_argument("data_dir")
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    """Run one command."""
    options = build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("cartcast").setLevel(logging.INFO)

    result = options.command(session_builder().getOrCreate(), options)
    if result is None:
        return
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(MAX_DISPLAY_ROWS, truncate=False)


def _build_deployment(spark: SparkSession, options: Options) -> Deployment:
    if options.namespace:
        return Deployment(CatalogWarehouse(spark, options.namespace), options.root)
    return Deployment(FolderWarehouse(spark, f"{options.root}/warehouse"), options.root)


def _require_scored_deployment(spark: SparkSession, options: Options) -> Deployment:
    """A mistyped root must not pass for a store in which nobody has a prediction."""
    deployment = _build_deployment(spark, options)
    if not deployment.predictions.exists():
        raise SystemExit(f"No stream has been scored under {options.root}")
    return deployment


def _build_learner(options: Options) -> Boosting:
    return replace(training.SERVING_MODEL, trees=options.trees, depth=options.depth)


def _moment(text: str) -> datetime:
    moment = datetime.fromisoformat(text)
    return moment if moment.tzinfo else moment.replace(tzinfo=UTC)


def _ready_made_query(name: str) -> Callable[[SparkSession, str], DataFrame]:
    try:
        module, function = name.split(".")
        return resolve_name(f"cartcast.plans.{module}:{function}")
    except (ValueError, ImportError, AttributeError) as error:
        raise argparse.ArgumentTypeError(
            f"cartcast.plans has no query {name}"
        ) from error
