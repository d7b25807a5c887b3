"""Tests that large tables are pre-filtered map-side before joining a batch, without losing matches."""

import pytest
from pyspark.sql import functions as F

from cartcast.operators import key_filter
from cartcast.operators.key_filter import split_by_keys
from cartcast.schema import BIGINT, make_schema
from cartcast.stores import batch_tables
from cartcast.stores.batch_tables import KeyedTable, merge_by_sum
from tests.comparison import assert_rows, get_physical_plan


@pytest.mark.parametrize("most_words", [1, 20, 1_000])
def test_split_by_keys_is_exact_regardless_of_filter_saturation(
    spark, monkeypatch, most_words
):
    monkeypatch.setattr(key_filter, "MAX_KEYS_TO_BROADCAST", most_words)
    df = spark.range(2_000).select(F.nullif(F.col("id"), F.lit(0)).alias("key"))
    matched_df, unmatched_df = split_by_keys(
        df, df.union(df).filter("key IS NULL OR key % 5 = 0")
    )
    assert_rows(matched_df, [(key,) for key in range(5, 2_000, 5)])
    assert_rows(unmatched_df, [(None,), *((key,) for key in range(2_000) if key % 5)])


def test_most_of_a_large_snapshot_is_read_without_a_shuffle(
    spark, configure, tmp_path, monkeypatch
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(batch_tables, "FILTER_FROM_BYTES", 0)
    schema = make_schema(key=BIGINT, amount=BIGINT)
    table = KeyedTable(spark, str(tmp_path), schema, ["key"], merge_by_sum(["key"]))
    table.start_from(spark.range(5_000).selectExpr("id AS key", "1L AS amount"))
    table.add(1, spark.range(4_990, 5_010).selectExpr("id AS key", "2L AS amount"))

    assert "Exchange" not in get_physical_plan(table.read()).split("FileScan")[0]
    assert_rows(
        table.read(),
        [(key, (key < 5_000) + 2 * (key >= 4_990)) for key in range(5_010)],
    )
