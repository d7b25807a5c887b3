"""End-to-end pipeline tests, from source tables or CSV files to served predictions."""

import csv
from datetime import timedelta

import pytest

from cartcast import cli
from cartcast.jobs import deployment as stages
from cartcast.jobs.absorb import append_new_orders
from cartcast.jobs.deployment import Deployment
from cartcast.jobs.training import BALANCED_DATASET
from cartcast.models.learners import Boosting
from cartcast.models.reorder_model import ReorderModel
from cartcast.plans import serving
from cartcast.plans.serving_sql import LATEST_LISTS_SQL, UNEXPIRED_LISTS_SQL
from cartcast.plans.streams import open_message_archive
from cartcast.plans.streams_sql import ENRICHED_ITEMS_SQL
from cartcast.schema import BIGINT, DERIVED_TABLES, SHOP_TABLE_SCHEMAS, make_schema
from cartcast.session import create_small_df
from cartcast.sources.shop import Shop
from cartcast.sources.topics import KafkaTopic
from cartcast.sources.warehouse import FolderWarehouse
from cartcast.stores.commits import CommitLog
from cartcast.stores.feature_store import FeatureStore
from cartcast.stores.prediction_store import PredictionStore
from tests.comparison import assert_matches_sql, assert_rows, run_sql
from tests.shops import FOUR_USER_DATASET

SMALL_BOOSTING_CONFIG = Boosting(trees=3, depth=3)


def test_each_requested_user_gets_unexpired_predictions_or_cache_miss(spark, odd_dir):
    responses_df = serving.reorder_end_to_end(spark, odd_dir, SMALL_BOOSTING_CONFIG)
    expected_sql = f"""
        SELECT user_id, predictions IS NOT NULL AS found,
               [entry.product_id FOR entry IN predictions] AS product_ids
        FROM (SELECT DISTINCT user_id FROM prediction_requests WHERE user_id IS NOT NULL)
        LEFT JOIN ({UNEXPIRED_LISTS_SQL}) USING (user_id)
    """
    assert_matches_sql(responses_df.drop("probabilities"), expected_sql, odd_dir)


def test_stream_scoring_keeps_latest_predictions_per_user(spark, odd_dir):
    entries_df = serving.score_order_stream(spark, odd_dir, SMALL_BOOSTING_CONFIG)
    expected_sql = f"""
        SELECT user_id, (generate_subscripts(predictions, 1) - 1)::INT AS list_position,
               unnest([entry.product_id FOR entry IN predictions]) AS product_id, expires_at
        FROM ({LATEST_LISTS_SQL})
    """
    assert_matches_sql(entries_df.drop("reorder_probability"), expected_sql, odd_dir)


def test_interrupted_run_resumes_and_matches_batch_scores(
    spark, small_dir, tmp_path, monkeypatch
):
    deployment = Deployment(FolderWarehouse.scratch(spark), str(tmp_path))
    shop = Shop.in_folder(spark, small_dir)
    topic = open_message_archive(spark, small_dir)

    def raise_interrupted(*args):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(stages, "publish_features", raise_interrupted)
        deployment.run_all(shop, topic.stream(), learner=SMALL_BOOSTING_CONFIG)
    for _ in range(2):
        deployment.run_all(shop, topic.stream(), learner=SMALL_BOOSTING_CONFIG)

    join_keys = ["message_id", "basket_position"]
    stream_scores_df = deployment.predictions.read().selectExpr("inline(entries)")
    enriched_df = spark.createDataFrame(run_sql(ENRICHED_ITEMS_SQL, small_dir))
    batch_scores_df = ReorderModel.load(spark, deployment.model_path).score(enriched_df)
    expected_df = batch_scores_df.join(stream_scores_df, join_keys, "left_semi").select(
        *join_keys, "reorder_probability"
    )
    assert stream_scores_df.count() > 0
    assert_rows(
        stream_scores_df.select(*join_keys, "reorder_probability"),
        expected_df.collect(),
    )
    assert len(CommitLog(spark, deployment.model_path).commits()) == 1


def test_cli_runs_pipeline_from_csv_ingestion_to_serving(
    spark, four_users_dir, tmp_path
):
    for table, schema in SHOP_TABLE_SCHEMAS.items():
        with open(tmp_path / f"{table}.csv", "w", newline="") as file:
            csv.writer(file).writerows([schema.names, *FOUR_USER_DATASET[table]])

    def run_cli(*args):
        cli.main(
            [*map(str, args), "--root", str(tmp_path / "root"), "--namespace", "grocer"]
        )

    def run_and_read_output(command, *args):
        run_cli(command, *args, "--output", tmp_path / command)
        return spark.read.parquet(str(tmp_path / command))

    run_cli("ingest-export", tmp_path)
    run_cli("build-features")
    run_cli("train", "--trees", 1)
    run_cli("publish")
    run_cli("send-orders", tmp_path / "topic", "--earliest", 2)
    run_cli("score-stream", tmp_path / "topic", "--catch-up")
    prediction_store = PredictionStore(spark, str(tmp_path / "root" / "predictions"))
    last_write_time = prediction_store.last_write()

    responses_df = run_and_read_output(
        "answer", 1, 3, 4, "--at", last_write_time.isoformat()
    )
    products_df = responses_df.select("user_id", "predictions.product_id")
    assert_rows(products_df, [(1, None), (3, [11]), (4, [11])])
    table_names = {row.table_name for row in run_and_read_output("inventory").collect()}
    assert table_names == {*SHOP_TABLE_SCHEMAS, *DERIVED_TABLES, BALANCED_DATASET}
    increment_path = f"{four_users_dir}/order_products_train.parquet"
    assert (
        run_and_read_output("refresh-pairs", 1, increment_path)
        .filter("merge_action = 'inserted'")
        .count()
        == 2
    )
    item_df = create_small_df(
        spark, [(1, 10)], make_schema(user_id=BIGINT, product_id=BIGINT)
    )
    feature_store = FeatureStore(spark, str(tmp_path / "root" / "features"))
    assert feature_store.current().enrich(item_df).first().up_times_bought == 3
    run_cli("publish")
    assert feature_store.current().enrich(item_df).first().up_times_bought == 4
    run_cli("absorb", f"archive:{four_users_dir}/order_messages.parquet")
    assert (
        spark.table("grocer.basket_orders").count()
        == len(FOUR_USER_DATASET["basket_orders"]) + 5
    )
    cache_export_df = run_and_read_output(
        "export-cache", "--at", (last_write_time + timedelta(minutes=10)).isoformat()
    )
    assert_rows(
        cache_export_df.drop("payload"),
        [("prediction:3", 3_000), ("prediction:4", 3_000)],
    )
    assert run_and_read_output("purge", "--at", "2999-01-01").count() == 1
    assert prediction_store.lists().count() == 0


@pytest.mark.parametrize(
    ("command", "offsets"),
    [
        ("score-stream", "latest"),
        ("score-stream --catch-up", "earliest"),
        ("score-stream --catch-up --from-newest", "latest"),
        ("run-all --run-id 1", "earliest"),
    ],
)
def test_kafka_catch_up_defaults_to_earliest_offsets(
    spark, tmp_path, monkeypatch, command, offsets
):
    def exit_with_starting_offsets(topic):
        raise SystemExit(topic.stream_options()["startingOffsets"])

    monkeypatch.setattr(KafkaTopic, "stream", exit_with_starting_offsets)
    with pytest.raises(SystemExit, match=offsets):
        cli.main(
            [
                *command.split(),
                "--root",
                str(tmp_path),
                "kafka://broker.invalid:9092/orders",
            ]
        )


def test_append_new_orders_recovers_from_failure_between_table_writes(
    spark, four_users_dir, tmp_path, monkeypatch
):
    shop = Shop.in_folder(spark, four_users_dir)
    warehouse = FolderWarehouse.scratch(spark)
    warehouse.replace_all({name: shop.read(name) for name in SHOP_TABLE_SCHEMAS})
    messages_df = open_message_archive(spark, four_users_dir).read()
    original_append = warehouse.append

    def append_then_fail(name, df):
        original_append(name, df)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(warehouse, "append", append_then_fail)
        append_new_orders(messages_df, warehouse, str(tmp_path))
    assert (
        append_new_orders(messages_df, warehouse, str(tmp_path)) == messages_df.count()
    )

    updated_shop = Shop(warehouse.read)
    appended_df = updated_shop.orders.join(
        updated_shop.history_lines.exceptAll(shop.history_lines), "order_id"
    )
    assert_rows(
        appended_df.select(
            "user_id", "order_number", "product_id", "add_to_cart_order", "reordered"
        ),
        [
            (1, 5, 10, 1, 1),
            (1, 5, 13, 2, 1),
            (1, 6, 10, 1, 1),
            (1, 7, 11, 2, 1),
            (2, 4, 12, 1, 1),
            (99, 1, 10, 1, 0),
        ],
    )


def test_answer_command_fails_on_uninitialized_root(spark, tmp_path):
    with pytest.raises(SystemExit, match="No stream has been scored"):
        cli.main(["answer", "--root", str(tmp_path), "1"])


def test_query_command_runs_predefined_queries_by_name(spark, four_users_dir, capsys):
    cli.main(["query", "explore.orders_by_weekday", four_users_dir])
    assert "Saturday" in capsys.readouterr().out
    with pytest.raises(SystemExit):
        cli.main(["query", "explore.no_such_query", four_users_dir])
