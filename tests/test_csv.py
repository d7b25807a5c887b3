"""Tests for CSV parsing. All records, including the malformed ones, are synthetic."""

import csv
import io
import random

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from cartcast.functions.csv_text import split_fields, cast_field, unquote
from cartcast.jobs.ingest import ingest_export
from cartcast.schema import BIGINT, DOUBLE, INT, STRING, make_schema
from cartcast.session import create_small_df
from cartcast.sources.csv_export import read_csv, write_csv_lines
from cartcast.sources.warehouse import FolderWarehouse
from tests.comparison import assert_rows


def make_edge_case_records() -> dict[str, list[str]]:
    """Return a mapping from lines written by Python's CSV writer to their three field values."""
    rng = random.Random(5)
    records = [
        [
            "".join(rng.choices("a ,\"\\#'é\U0001f955", k=rng.randint(0, 5)))
            for _ in range(3)
        ]
        for _ in range(1_500)
    ]
    records.append(['x",' * 20_000, "", "end"])
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="\n").writerows(records)
    return dict(zip(buffer.getvalue().splitlines(), records, strict=True))


def test_split_and_unquote_recover_original_fields(spark):
    records = make_edge_case_records()
    lines_df = create_small_df(spark, zip(records), make_schema(line=STRING))
    fields = F.transform(split_fields(F.col("line")), unquote)
    assert_rows(lines_df.select("line", fields), list(records.items()))


def test_csv_lines_round_trip_through_part_files(spark, tmp_path):
    records = make_edge_case_records()
    schema = make_schema(first=STRING, second=STRING, third=STRING)
    lines_df = create_small_df(
        spark, zip(records), make_schema(line_text=STRING)
    ).repartition(5)
    write_csv_lines(lines_df, str(tmp_path / "parts"), schema)

    expected = [[field or None for field in fields] for fields in records.values()]
    assert_rows(read_csv(spark, str(tmp_path / "parts"), schema), expected)


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_cast_field_accepts_only_in_range_decimal_numbers(spark, configure, ansi):
    configure({"spark.sql.ansi.enabled": ansi})
    cases = [
        (" 007 ", 7, 7, 7.0),
        ("+3", 3, 3, 3.0),
        ("-2147483649", None, -2_147_483_649, -2_147_483_649.0),
        ("9223372036854775808", None, None, 2.0**63),
        ("0" * 40 + "1", 1, 1, 1.0),
        ("1.0", None, None, 1.0),
        ("-.5e1", None, None, -5.0),
        *[
            (text, None, None, None)
            for text in ["", "-", "1d", "NaN", "Infinity", "1e999", "0x1"]
        ],
    ]
    input_df = create_small_df(
        spark, [case[:1] for case in cases], make_schema(text=STRING)
    )
    cast_cols = [
        cast_field(F.col("text"), data_type) for data_type in (INT, BIGINT, DOUBLE)
    ]
    assert_rows(input_df.select("text", *cast_cols), cases)


def test_types_are_inferred_without_a_schema(spark, tmp_path):
    (tmp_path / "products.csv").write_text(
        'id,name,price\n14,"Pan 9"", Oval, Steel",3.5\n'
    )
    assert_rows(read_csv(spark, str(tmp_path)), [(14, 'Pan 9", Oval, Steel', 3.5)])


def test_incomplete_export_writes_no_tables(spark, tmp_path):
    (tmp_path / "aisles.csv").write_text("aisle_id,aisle\n1,milk\n")
    warehouse = FolderWarehouse.scratch(spark)
    with pytest.raises(AnalysisException, match="basket_orders"):
        ingest_export(str(tmp_path), warehouse)
    assert warehouse.names() == []
