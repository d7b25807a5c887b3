"""Tests for scratch storage, warehouses, batch tables and the feature store."""

import json
from functools import partial
from pathlib import Path
from types import SimpleNamespace
from unittest.mock import Mock

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from cartcast.jobs.feature_tables import migrate_features
from cartcast.operators.joins import MAX_KEYS_TO_BROADCAST
from cartcast.plans.storage import publish_feature_documents
from cartcast.plans.storage_sql import DOCUMENT_FIELDS_SQL
from cartcast.plans.streams import stream_enrich_features
from cartcast.plans.streams_sql import ENRICHED_ITEMS_SQL
from cartcast.schema import (
    BIGINT,
    DERIVED_TABLES,
    FEATURE_TABLE_KEYS,
    PAIR_KEYS,
    make_schema,
)
from cartcast.session import run_concurrently, create_small_df
from cartcast.sources import filesystem
from cartcast.sources.scratch import materialize, get_checkpoint_dir
from cartcast.sources.warehouse import CatalogWarehouse, FolderWarehouse
from cartcast.stores import feature_store
from cartcast.stores.batch_tables import BatchTable, KeyedTable, merge_by_sum
from cartcast.stores.commits import MARKERS_PER_PAGE, CommitLog
from cartcast.stores.document_store import DocumentStore
from cartcast.stores.feature_store import MAX_KEYS_IN_FILTER, Collection, FeatureStore
from tests.comparison import assert_matches_sql, assert_rows, get_physical_plan

COUNTS_SCHEMA = make_schema(key=BIGINT, amount=BIGINT)


@pytest.fixture
def counts(spark):
    return lambda *rows: create_small_df(spark, rows, COUNTS_SCHEMA)


def test_scratch_tables_are_written_to_checkpoint_dir(spark):
    files = materialize(spark.range(5), "numbers").inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )


def test_list_names_handles_special_characters_in_paths(spark, tmp_path):
    directory = tmp_path / "a, b"
    assert filesystem.list_names(spark, str(directory)) == []
    directory.mkdir()
    assert filesystem.list_names(spark, str(directory)) == []
    for name in ["plain", "x,y}", "100%"]:
        (directory / name).touch()
    assert filesystem.list_names(spark, str(directory)) == ["100%", "plain", "x,y}"]


def test_missing_checkpoint_dir_raises_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=spark_context))


@pytest.mark.parametrize("kind", [FolderWarehouse, CatalogWarehouse])
def test_warehouse_overwrites_tables_and_lists_only_own_tables(spark, counts, kind):
    warehouse = kind.scratch(spark)
    kind.scratch(spark).replace("elsewhere", spark.range(1))
    spark.range(1).createOrReplaceTempView("only_a_view")
    warehouse.replace_all({"sales": spark.range(9), "empty": counts()})
    warehouse.replace("sales", counts((1, 2)))

    assert warehouse.names() == ["empty", "sales"]
    assert_rows(warehouse.read("sales"), [(1, 2)])
    assert warehouse.read("empty").schema == COUNTS_SCHEMA


def test_migration_overwrites_destination_and_preserves_source(spark, counts):
    source = FolderWarehouse.scratch(spark)
    destination = FolderWarehouse.scratch(spark)
    source.replace_all(dict.fromkeys(DERIVED_TABLES, counts((1, None))))
    destination.replace("user_features_v2", spark.range(9))

    with pytest.raises(ValueError, match="within the destination"):
        migrate_features(
            source, FolderWarehouse(spark, source.root.removeprefix("file:") + "/")
        )
    migrate_features(source, destination)
    assert_rows(destination.read("user_features_v2"), [(1, None)])
    assert_rows(source.read("user_features"), [(1, None)])


def test_commit_log_preserves_order_across_pages(spark, tmp_path):
    writer = CommitLog(spark, str(tmp_path))
    reader = CommitLog(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        reader.latest()
    tags = [f"write-{i}" for i in range(MARKERS_PER_PAGE + 2)]
    for tag in tags:
        with writer.commit(tag):
            pass
    assert [commit.tag for commit in reader.commits()] == tags


def test_commit_fails_on_concurrent_write_conflict(spark, tmp_path):
    slow_writer = CommitLog(spark, str(tmp_path))
    fast_writer = CommitLog(spark, str(tmp_path))
    with pytest.raises(RuntimeError, match="Another writer"):
        with slow_writer.commit("slow"), fast_writer.commit("quick"):
            pass
    assert [commit.tag for commit in slow_writer.commits()] == ["quick"]


def test_snapshot_racing_with_batch_commit_loses_no_data(
    spark, counts, tmp_path, monkeypatch
):
    open_table = partial(
        KeyedTable, spark, str(tmp_path), COUNTS_SCHEMA, ["key"], merge_by_sum(["key"])
    )
    stream_writer = open_table()
    maintenance_writer = open_table()
    stream_writer.add(0, counts((1, 1)))
    original_claim = filesystem.claim

    def claim_after_concurrent_rewrite(*args):
        monkeypatch.undo()
        maintenance_writer.rewrite(lambda df: df)
        return original_claim(*args)

    monkeypatch.setattr(filesystem, "claim", claim_after_concurrent_rewrite)
    with pytest.raises(RuntimeError, match="Another writer"):
        stream_writer.add(1, counts((2, 1)))
    assert not stream_writer.has(1)

    def add_batch_during_rewrite(df):
        stream_writer.add(1, counts((2, 1)))
        return df

    with pytest.raises(RuntimeError, match="Another writer"):
        maintenance_writer.rewrite(add_batch_during_rewrite)
    assert_rows(maintenance_writer.read(), [(1, 1), (2, 1)])


def test_exactly_one_concurrent_claim_succeeds(spark, tmp_path):
    for attempt in range(10):
        path = str(tmp_path / str(attempt))
        acquired = run_concurrently(
            spark, *(partial(filesystem.claim, spark, path, x) for x in "012345")
        )
        assert sum(acquired) == 1 and filesystem.read_claim(spark, path) == str(
            acquired.index(True)
        )


def test_batch_lookup_reads_only_latest_commit_marker(
    spark, counts, tmp_path, monkeypatch
):
    for batch_id in [0, 1, 5, 3, 2]:
        BatchTable(spark, str(tmp_path), COUNTS_SCHEMA).add(batch_id, counts())
    read_claim_spy = Mock(wraps=filesystem.read_claim)
    monkeypatch.setattr(filesystem, "read_claim", read_claim_spy)
    reopened_table = BatchTable(spark, str(tmp_path), COUNTS_SCHEMA)

    assert [batch_id for batch_id in range(7) if reopened_table.has(batch_id)] == [
        0,
        1,
        2,
        3,
        5,
    ]
    assert read_claim_spy.call_count == 1


def test_batch_write_is_atomic_and_idempotent(spark, counts, tmp_path):
    table = BatchTable(spark, str(tmp_path), COUNTS_SCHEMA)
    failing_col = F.when(F.col("id") == 99, F.raise_error("disk full")).otherwise(
        F.col("id")
    )
    with pytest.raises(SparkRuntimeException, match="disk full"):
        table.add(
            0,
            spark.range(100).select(
                F.col("id").alias("key"), failing_col.alias("amount")
            ),
        )
    assert_rows(table.read(), [])

    table.add(0, counts((1, 1)))
    table.add(0, counts((1, 1)))
    table.add(1, counts((1, 2)))
    assert_rows(table.read(), [(1, 1), (1, 2)])


def test_compaction_is_transparent_to_readers(spark, counts, tmp_path):
    table = KeyedTable(
        spark,
        str(tmp_path),
        COUNTS_SCHEMA,
        ["key"],
        merge_by_sum(["key"]),
        compact_after=2,
    )
    table.start_from(counts((-1, 100), (-2, 5)))
    initial_df = table.read()
    for batch_id in [0, 1, 2, 3, 4, 0, 4]:
        table.add(batch_id, counts((-1, 1), (batch_id, 1)))

    assert_rows(table.read(), [(-1, 105), (-2, 5), *[(key, 1) for key in range(5)]])
    assert_rows(initial_df, [(-1, 100), (-2, 5)])
    active_dirs = {Path(file).parent.name for file in table.read().inputFiles()}
    superseded_dirs = {Path(directory).name for directory in table.superseded_folders()}
    assert superseded_dirs and not superseded_dirs & active_dirs


def test_small_deltas_do_not_rewrite_large_snapshot(spark, counts, tmp_path):
    table = KeyedTable(
        spark,
        str(tmp_path),
        COUNTS_SCHEMA,
        ["key"],
        merge_by_sum(["key"]),
        compact_after=2,
    )
    table.start_from(spark.range(50_000).select("id", "id").toDF("key", "amount"))
    snapshot_files = set(table.read().inputFiles())
    for batch_id in range(3):
        table.add(batch_id, counts((1, 10), (-1, 1)))

    assert_rows(table.read().filter("key < 3"), [(-1, 3), (0, 0), (1, 31), (2, 2)])
    assert snapshot_files < set(table.read().inputFiles())
    assert len(table.superseded_folders()) == 4


def make_feature_tables(spark, ids):
    df = create_small_df(spark, [(key, key) for key in ids], COUNTS_SCHEMA).toDF(
        *PAIR_KEYS
    )
    return {name: df.select(*keys) for name, keys in FEATURE_TABLE_KEYS.items()}


def test_publish_replaces_previous_version_and_rejects_duplicate_keys(spark, tmp_path):
    store = FeatureStore(spark, str(tmp_path))
    row_counts = store.publish(
        make_feature_tables(spark, [1, 2, None]), rows_per_bucket=1
    )
    assert row_counts == dict.fromkeys(FEATURE_TABLE_KEYS, 2)
    previous_version = store.current()
    store.publish(make_feature_tables(spark, []))
    with pytest.raises(ValueError, match="repeated keys"):
        store.publish(make_feature_tables(spark, [4, 4]))

    assert_rows(store.current().collections["up_features"].entries, [])
    assert_rows(previous_version.collections["up_features"].entries, [(1, 1), (2, 2)])


@pytest.mark.parametrize(
    ("users", "prunes_buckets", "broadcasts_keys"),
    [
        (0, False, False),
        (2, True, True),
        (MAX_KEYS_IN_FILTER + 1, False, True),
        (MAX_KEYS_TO_BROADCAST // 2 + 1, False, False),
    ],
)
def test_lookup_returns_exactly_the_requested_keys(
    spark, configure, tmp_path, users, prunes_buckets, broadcasts_keys
):
    def make_pairs(user_count, product_ids):
        user_col = F.col("id").alias("user_id")
        return spark.range(user_count).select(
            user_col, F.explode(F.lit(product_ids)).alias("product_id")
        )

    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    collection = Collection.write(
        make_pairs(1_000, [1, 2]), str(tmp_path / "pairs"), PAIR_KEYS, buckets=16
    )
    matched_df = collection.lookup(make_pairs(users, [2, 2, 3]))

    assert_rows(matched_df, [(user_id, 2) for user_id in range(min(users, 1_000))])
    assert (
        "PartitionFilters: [bucket" in get_physical_plan(matched_df)
    ) == prunes_buckets
    assert ("BroadcastExchange" in get_physical_plan(matched_df)) == broadcasts_keys


def test_enrichment_matches_sql_when_collections_exceed_full_scan_threshold(
    spark, odd_dir, monkeypatch
):
    monkeypatch.setattr(feature_store, "READ_WHOLE_BELOW_BYTES", 0)
    assert_matches_sql(
        stream_enrich_features(spark, odd_dir), ENRICHED_ITEMS_SQL, odd_dir
    )


def test_document_fields_match_source_table_columns(spark, odd_dir):
    documents_df = publish_feature_documents(spark, odd_dir)
    assert_matches_sql(documents_df.drop("document"), DOCUMENT_FIELDS_SQL, odd_dir)
    for row in documents_df.drop("collection_name").toArrow().to_pylist():
        document = json.loads(row.pop("document"))
        expected = {
            name: repr(value) for name, value in row.items() if value is not None
        }
        assert {name: repr(value) for name, value in document.items()} == expected


def test_stored_documents_are_compressed(spark, small_dir):
    documents_df = publish_feature_documents(spark, small_dir)
    stored_bytes = sum(
        filesystem.get_total_bytes(spark, file) for file in documents_df.inputFiles()
    )
    assert stored_bytes < documents_df.agg(F.sum(F.length("document"))).first()[0] / 5


def test_document_store_overwrites_collections_and_rejects_duplicate_keys(
    spark, tmp_path
):
    store = DocumentStore(spark, "orc", {"path": f"{tmp_path}/{{collection}}"})
    store.publish(make_feature_tables(spark, [1, 2, 3]))
    assert store.publish(make_feature_tables(spark, [4, None])) == dict.fromkeys(
        FEATURE_TABLE_KEYS, 1
    )
    with pytest.raises(ValueError, match="repeated keys"):
        store.publish(make_feature_tables(spark, [5, 5]))

    assert_rows(spark.read.orc(str(tmp_path / "up_features")), [(4, 4)])
    with pytest.raises(ValueError, match="replace one another"):
        DocumentStore(spark, "orc", {"path": str(tmp_path)})
