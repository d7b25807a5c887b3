"""Test that streaming results are independent of batching, ordering, restarts and failures."""

import json
import logging
import re
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from cartcast.models.learners import Boosting
from cartcast.operators.predictions import lookup_predictions
from cartcast.plans import serving, streams
from cartcast.plans.serving_sql import LATEST_LISTS_SQL
from cartcast.schema import BIGINT, INT, MESSAGES_SCHEMA, STRING, TIMESTAMP, make_schema
from cartcast.session import create_small_df
from cartcast.sources.topics import MessageLog, parse_kafka_records, open_topic
from cartcast.stores import feature_store
from cartcast.stores.batch_tables import BatchTable
from cartcast.stores.prediction_store import PredictionStore, LiveIntervalStore
from cartcast.streaming import intake, monitors, scoring
from cartcast.streaming.runner import AVAILABLE_NOW, skip_backlog
from tests.comparison import assert_rows, get_physical_plan, run_sql
from tests.shops import FOUR_USER_DATASET, at, message, write_dataset

MESSAGES_BY_ID = {
    message[0]: message for message in FOUR_USER_DATASET["order_messages"]
}
EXPECTED_SCORES = [
    (1, 0, 1, 10, 0.6),
    (1, 1, 1, 13, 0.0),
    (2, 0, 1, 10, 0.6),
    (3, 0, 2, 12, 0.5),
    (4, 0, 99, 10, 0.0),
    (9, 1, 1, 11, 0.2),
]


@pytest.fixture(scope="module")
def scorer(spark, four_users_dir):
    return streams.build_rule_scorer(spark, four_users_dir)


@pytest.fixture
def topic(spark, tmp_path):
    return MessageLog(spark, str(tmp_path / "topic"), files_per_batch=1)


@pytest.fixture
def store(spark, tmp_path):
    return PredictionStore(spark, str(tmp_path / "predictions"))


def send_messages(topic, *message_ids):
    """Send the given messages from the four-user dataset as one file, forming one micro-batch."""
    topic.send(
        create_small_df(
            topic.spark, map(MESSAGES_BY_ID.get, message_ids), MESSAGES_SCHEMA
        ).coalesce(1)
    )


def catch_up(job, topic):
    job(topic.stream(), every=AVAILABLE_NOW).awaitTermination()


def run_with_injected_failure(job, topic, after_storing: bool):
    """Run a job and make it fail just before or just after its first batch write."""
    original_add = BatchTable.add

    def failing_add(table, batch_id, df):
        if after_storing:
            original_add(table, batch_id, df)
        raise OSError("storage went away")

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(BatchTable, "add", failing_add)
        with pytest.raises(StreamingQueryException, match="storage went away"):
            catch_up(job, topic)


def get_predicted_products(store):
    return store.lists().select("user_id", "predictions.product_id")


@pytest.mark.parametrize("after_storing", [False, True])
def test_items_are_scored_exactly_once_after_failure(
    spark, topic, scorer, tmp_path, after_storing
):
    scores_table = BatchTable(
        spark, str(tmp_path / "scores"), scoring.SCORED_ITEM_SCHEMA
    )
    job = partial(intake.start_item_log, table=scores_table, extend=scorer)
    send_messages(topic, 1, 3, 5, 7, 9)
    run_with_injected_failure(job, topic, after_storing)
    send_messages(topic, 2, 4, 6, 8, 10)
    catch_up(job, topic)

    assert_rows(scores_table.read(), EXPECTED_SCORES)


def test_sketch_state_is_idempotent_on_batch_replay(spark, topic, tmp_path):
    monitor = monitors.ActiveUsersMonitor(spark, str(tmp_path / "active"))
    send_messages(topic, 1, 3)
    run_with_injected_failure(monitor.follow, topic, after_storing=True)
    send_messages(topic, 2, 4)
    catch_up(monitor.follow, topic)

    assert_rows(monitor.read().drop("hour_start"), [(4, 3)])


def test_slot_is_merged_across_batches_and_never_overwrites_newer_slot(
    topic, scorer, store
):
    job = partial(scoring.start_scoring, scorer=scorer, store=store)
    send_messages(topic, 2, 3)
    send_messages(topic, 1, 10)
    catch_up(job, topic)
    assert_rows(get_predicted_products(store), [(1, [10, 13, 10]), (2, [12])])

    send_messages(topic, 9)
    send_messages(topic, 1)
    catch_up(job, topic)
    assert_rows(get_predicted_products(store), [(1, [11]), (2, [12])])


def test_predictions_expire_one_hour_after_their_slot(spark, topic, scorer, store):
    send_messages(topic, *MESSAGES_BY_ID)
    catch_up(partial(scoring.start_scoring, scorer=scorer, store=store), topic)
    users_df = create_small_df(spark, zip([1, 2, 3, None]), make_schema(user_id=BIGINT))

    def get_hit_user_ids(seconds):
        responses = lookup_predictions(
            users_df, store.lists(), F.lit(at(seconds))
        ).collect()
        assert all(
            (response.message is None) == response.found for response in responses
        )
        return {response.user_id for response in responses if response.found}

    assert store.last_write() == at(1_806)
    assert [
        get_hit_user_ids(3_606),
        get_hit_user_ids(3_607),
        get_hit_user_ids(5_406),
    ] == [{1, 2}, {1}, set()]
    for _ in range(2):
        store.purge(at(3_607))
        assert_rows(get_predicted_products(store), [(1, [11])])


def test_purge_deletes_only_folders_from_current_run(
    spark, topic, scorer, store, tmp_path
):
    send_messages(topic, 1, 3)
    catch_up(partial(scoring.start_scoring, scorer=scorer, store=store), topic)
    restarted_store = PredictionStore(spark, str(tmp_path / "predictions"))
    send_messages(topic, 9)
    catch_up(
        partial(scoring.start_scoring, scorer=scorer, store=restarted_store), topic
    )
    restarted_store.purge(at(3_607))

    (remaining_folder,) = restarted_store.superseded_folders()
    assert "batch-0" in remaining_folder
    assert_rows(get_predicted_products(store), [(1, [11])])


def test_invalid_messages_are_quarantined_and_counted(
    spark, topic, scorer, store, tmp_path, caplog
):
    quarantine = intake.open_quarantine(spark, str(tmp_path / "quarantine"))
    job = partial(
        scoring.start_scoring, scorer=scorer, store=store, quarantine=quarantine
    )
    send_messages(topic)
    send_messages(topic, 1, 2, 3, 4)
    send_messages(topic, 5, 6, 7, 8, 9, 10)
    with caplog.at_level(logging.INFO, "cartcast"):
        catch_up(job, topic)

    assert_rows(get_predicted_products(store), [(1, [11]), (2, [12]), (99, [10])])
    assert_rows(
        quarantine.read().drop("payload"),
        [
            (5, "no_products", 0),
            (6, "malformed", 0),
            (7, "no_user", 2),
            (8, "null_product", 1),
            (9, "null_product", 1),
            (10, "no_products", 0),
        ],
    )
    assert "{'messages': 0, 'items': 0}" in caplog.text
    assert "{'messages': 6, 'items': 4}" in caplog.text


def test_tail_skips_backlog_and_consumes_new_messages(spark, topic, tmp_path):
    tail_table = BatchTable(spark, str(tmp_path / "tail"), intake.TAILED_EVENT_SCHEMA)
    send_messages(topic, 1)
    send_messages(topic, 2)
    skip_backlog(topic, tail_table.checkpoint)
    send_messages(topic, 3)
    skip_backlog(topic, tail_table.checkpoint)

    query = intake.start_tail(topic.stream(), tail_table, every=1)
    try:
        send_messages(topic, 4)
        query.processAllAvailable()
    finally:
        query.stop()
    assert_rows(tail_table.read().select("message_id"), [(3,), (4,)])


def test_tail_tolerates_data_loss(spark, tmp_path):
    topic = MessageLog(
        spark, str(tmp_path / "topic"), files_per_batch=1, tolerate_loss=True
    )
    tail_table = BatchTable(spark, str(tmp_path / "tail"), intake.TAILED_EVENT_SCHEMA)
    job = partial(intake.start_tail, table=tail_table)
    send_messages(topic, 1)
    run_with_injected_failure(job, topic, after_storing=False)
    for file in (tmp_path / "topic").glob("*.parquet"):
        file.unlink()
    send_messages(topic, 2)
    catch_up(job, topic)

    assert_rows(tail_table.read().select("message_id"), [(2,)])


def make_single_product_orders(count):
    return [
        message(n, n, f'{{"user_id": {n}, "products": [10]}}') for n in range(count)
    ]


def test_live_tail_consumes_200_messages_every_7_seconds_in_order(spark, tmp_path):
    topic = MessageLog(spark, str(tmp_path / "topic")).at_live_rate()
    tail_table = BatchTable(spark, str(tmp_path / "tail"), intake.TAILED_EVENT_SCHEMA)
    send_messages(topic, 9)
    query = intake.tail_live_topic(topic, tail_table)
    try:
        topic.send(
            create_small_df(
                spark, make_single_product_orders(450), MESSAGES_SCHEMA
            ).coalesce(1)
        )
        while not tail_table.has(3):
            assert not query.awaitTermination(0.2)
    finally:
        query.stop()

    batches_df = tail_table.read().select("message_id", "batch_id")
    assert_rows(batches_df, [(n, 1 + n // 200) for n in range(450)])
    trigger_times = [
        file.stat().st_mtime
        for file in (tmp_path / "tail").glob("checkpoint/offsets/[13]")
    ]
    assert max(trigger_times) - min(trigger_times) > 6


@pytest.mark.parametrize(
    "query",
    [
        streams.stream_basket_items,
        partial(serving.score_order_stream, learner=Boosting(1, 1)),
    ],
    ids=["items", "scores"],
)
def test_batch_size_stays_bounded_as_archive_grows(
    spark, tmp_path_factory, monkeypatch, query
):
    batch_sizes, original_add = [], BatchTable.add

    def record_batch_size(table, batch_id, df):
        batch_sizes.append(df.count())
        original_add(table, batch_id, df)

    monkeypatch.setattr(BatchTable, "add", record_batch_size)
    for message_count in (13, 130):
        tables = {
            **FOUR_USER_DATASET,
            "order_messages": make_single_product_orders(message_count),
        }
        data_dir = write_dataset(tmp_path_factory.mktemp("archive"), tables)
        result_df = query(spark, data_dir, files_per_batch=6, messages_per_file=10)
        assert_rows(
            result_df.select("user_id", "product_id"),
            [(n, 10) for n in range(message_count)],
        )
        assert max(batch_sizes) < message_count
    assert max(batch_sizes) == 60


def test_folder_topic_preserves_line_order_and_duplicates(
    spark, scorer, store, tmp_path
):
    baskets = [
        (1, [10, 11]),
        (1, [10, 11]),
        *((2, [product_id]) for product_id in range(2, 7)),
    ]
    payloads = [
        [json.dumps({"user_id": user_id, "products": basket})]
        for user_id, basket in baskets
    ]
    topic = open_topic(spark, str(tmp_path / "lines"))
    topic.send(
        create_small_df(spark, payloads, make_schema(payload=STRING)).coalesce(1)
    )
    catch_up(partial(scoring.start_scoring, scorer=scorer, store=store), topic)

    assert_rows(
        get_predicted_products(store), [(1, [10, 11, 10, 11]), (2, [2, 3, 4, 5, 6])]
    )


def test_stream_purges_expired_predictions_and_reclaims_storage(
    spark, topic, scorer, store, tmp_path
):
    interval_store = LiveIntervalStore(spark, str(tmp_path / "stays"))
    job = partial(
        scoring.start_scoring,
        scorer=scorer,
        store=store,
        purge_every=1,
        stays=interval_store,
    )
    send_messages(topic, 1, 3, 9)
    next_hour_message = message(11, 3_605, '{"user_id": 2, "products": [10]}')
    topic.send(create_small_df(spark, [next_hour_message], MESSAGES_SCHEMA).coalesce(1))
    send_messages(topic, 4)
    catch_up(job, topic)

    assert_rows(get_predicted_products(store), [(1, [11]), (2, [10])])
    assert len(list((tmp_path / "predictions").glob("0*"))) == 1
    start_seconds = int(at(0).timestamp())
    elapsed_cols = [
        F.unix_seconds(name) - start_seconds for name in ("stored_at", "expires_at")
    ]
    assert_rows(
        interval_store.report(store).select("user_id", *elapsed_cols, "removed"),
        [
            (1, 7, 5_406, False),
            (2, 7, 3_607, True),
            (2, 3_612, 7_212, False),
            (99, 7, 3_607, True),
        ],
    )


@pytest.mark.parametrize(
    "query", [streams.stream_scores_with_restart, streams.stream_cold_start_rates]
)
def test_small_batch_prunes_bucket_partitions(
    spark, four_users_dir, monkeypatch, query
):
    plans, original_add = [], BatchTable.add

    def record_plan(table, batch_id, df):
        plans.append(get_physical_plan(df))
        original_add(table, batch_id, df)

    monkeypatch.setattr(BatchTable, "add", record_plan)
    monkeypatch.setattr(feature_store, "ROWS_PER_BUCKET", 1)
    monkeypatch.setattr(feature_store, "READ_WHOLE_BELOW_BYTES", 0)
    query(spark, four_users_dir)
    bucket_filter_pattern = r"PartitionFilters: \[[^]]*bucket#\d+ (?:IN \(|= )([\d,]+)"
    assert set(re.findall(bucket_filter_pattern, "".join(plans))) - {"0"}


def test_cache_entries_match_latest_predictions(spark, odd_dir):
    entries = serving.prediction_payloads(spark, odd_dir).toArrow().to_pylist()
    latest_rows = run_sql(LATEST_LISTS_SQL, odd_dir).to_pylist()
    expected = {row["user_id"]: row["predictions"] for row in latest_rows}

    assert len(entries) == len(expected)
    for entry in entries:
        assert entry["cache_key"] == f"prediction:{entry['user_id']}"
        assert (
            json.loads(entry["payload"])
            == entry["predictions"]
            == expected[entry["user_id"]]
        )
        assert entry["ttl_seconds"] == 3_600


def test_kafka_stream_starts_at_latest_offset(spark):
    assert open_topic(spark, "kafka://broker.invalid:9092/orders").stream_options() == {
        "kafka.bootstrap.servers": "broker.invalid:9092",
        "subscribe": "orders",
        "startingOffsets": "latest",
        "maxOffsetsPerTrigger": "200",
        "failOnDataLoss": "false",
    }


def test_kafka_records_get_distinct_message_ids(spark):
    schema = make_schema(
        partition=INT, offset=BIGINT, timestamp=TIMESTAMP, value=STRING
    )
    records_df = create_small_df(
        spark, [(0, 5, at(0), "{}"), (1, 5, at(0), None)], schema
    )
    messages_df = parse_kafka_records(
        records_df.withColumn("value", F.encode("value", "UTF-8"))
    )

    assert messages_df.schema.simpleString() == MESSAGES_SCHEMA.simpleString()
    assert_rows(
        messages_df.select("message_id", "payload"), [(5, "{}"), (2**48 + 5, None)]
    )
