"""Line-level validation and type inference for CSV exports before they are loaded."""

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StructType

from cartcast.functions.csv_text import (
    DECIMAL,
    INTEGER,
    is_blank,
    is_plain_record,
    split_fields,
    cast_field,
    unquote,
)
from cartcast.operators.cleaning import with_column_no_pushdown
from cartcast.schema import BIGINT

# Column types from narrowest to widest; each can hold all values of those before it.
TYPE_WIDENING_ORDER = ["int", "bigint", "double", "string"]


def filter_data_lines(export_lines: DataFrame) -> DataFrame:
    """Return the data lines, excluding headers and blank lines."""
    return export_lines.filter((F.col("line_no") > 1) & ~is_blank(F.col("line_text")))


def find_malformed_records(
    export_lines: DataFrame, schemas: Mapping[str, StructType]
) -> DataFrame:
    """Return records that would lose data under their table's schema, with the ``reason``."""

    def apply_per_table(rule: Callable[[StructType], Column]) -> Column:
        table_name = F.col("table_name")
        return F.coalesce(
            *(F.when(table_name == name, rule(schemas[name])) for name in schemas)
        )

    line = F.col("line_text")
    candidate_lines = filter_data_lines(export_lines).filter(
        ~apply_per_table(partial(is_plain_record, line))
    )
    reason = apply_per_table(partial(_malformed_reason, F.col("fields")))
    return (
        with_column_no_pushdown(
            candidate_lines, "fields", F.transform(split_fields(line), unquote)
        )
        .select(*export_lines.columns, reason.alias("reason"))
        .filter(F.isnotnull("reason"))
    )


def _malformed_reason(fields: Column, schema: StructType) -> Column:
    reason = F.when(F.size(fields) < len(schema), "too_few_fields")
    reason = reason.when(F.size(fields) > len(schema), "too_many_fields")
    for position, schema_field in enumerate(schema):
        if isinstance(schema_field.dataType, NumericType):
            text = F.get(fields, position)
            cast_failed = (text != "") & cast_field(
                text, schema_field.dataType
            ).isNull()
            reason = reason.when(cast_failed, "bad_number")
    return reason


def infer_column_types(export_lines: DataFrame) -> DataFrame:
    """Infer the narrowest type that holds all values of each column in each table's header."""
    fields = F.posexplode_outer(split_fields(F.col("line_text"))).alias(
        "position", "field"
    )
    text = unquote(F.col("field"))
    headers = (
        export_lines.filter(F.col("line_no") == 1)
        .groupBy("table_name")
        .agg(F.min_by("line_text", F.struct("file_name", "line_id")).alias("line_text"))
        .select("table_name", fields)
    )
    type_ranks = (
        filter_data_lines(export_lines)
        .select("table_name", fields)
        .filter(text != "")
        .groupBy("table_name", "position")
        .agg(F.max(_required_type_rank(text)).alias("width"))
    )
    inferred_type = F.coalesce(
        F.get(F.lit(TYPE_WIDENING_ORDER), "width"), F.lit("string")
    )
    return headers.join(type_ranks, ["table_name", "position"], "left").select(
        "table_name",
        (F.col("position") + 1).alias("column_position"),
        text.alias("column_name"),
        inferred_type.alias("inferred_type"),
    )


def _required_type_rank(text: Column) -> Column:
    type_rank = TYPE_WIDENING_ORDER.index
    sign_bits = F.shiftright(
        text.try_cast(BIGINT), 31
    )  # 0 or -1 if the value fits in 32 bits
    integer_rank = (
        F.when(sign_bits.isin(0, -1), type_rank("int"))
        .when(sign_bits.isNotNull(), type_rank("bigint"))
        .otherwise(type_rank("double"))
    )
    return (
        F.when(text.rlike(INTEGER), integer_rank)
        .when(text.rlike(DECIMAL), type_rank("double"))
        .otherwise(type_rank("string"))
    )
