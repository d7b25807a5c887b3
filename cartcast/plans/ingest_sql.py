"""DuckDB SQL for ingesting and validating the CSV export."""

from pyspark.sql.types import StructField

from cartcast.schema import DOUBLE, SHOP_TABLE_SCHEMAS, STRING

_INTEGER_PATTERN = r"' *[+-]?\d+ *'"
_DECIMAL_PATTERN = r"' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *'"

_SPLIT_LINES_SQL = """
    SELECT *, [
        CASE WHEN f LIKE '"%"' THEN replace(f[2:-2], '""', '"') ELSE f END
        FOR f IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1)
    ] AS fields
    FROM export_lines
"""
_RECORDS_SQL = f"FROM ({_SPLIT_LINES_SQL}) WHERE line_no > 1 AND trim(line_text) <> ''"


def _parse_field_sql(position: int, column: StructField) -> str:
    raw_expr = f"nullif(fields[{position}], '')"
    if column.dataType == STRING:
        return raw_expr
    pattern = _DECIMAL_PATTERN if column.dataType == DOUBLE else _INTEGER_PATTERN
    cast_expr = f"TRY_CAST(trim({raw_expr}) AS {column.dataType.simpleString()})"
    return f"CASE WHEN regexp_full_match({raw_expr}, {pattern}) THEN {cast_expr} END"


def _load_table_sql(table: str) -> str:
    columns = enumerate(SHOP_TABLE_SCHEMAS[table], start=1)
    select_list = ", ".join(
        f"{_parse_field_sql(position, column)} AS {column.name}"
        for position, column in columns
    )
    return f"SELECT {select_list} FROM records WHERE table_name = '{table}'"


def _control_totals_sql(table: str, column: StructField) -> str:
    value_expr = f"length({column.name})" if column.dataType == STRING else column.name
    return f"""
    SELECT '{table}' AS table_name, '{column.name}' AS column_name, count(*) AS row_count,
           count(*) - count({column.name}) AS null_count, sum({value_expr})::DOUBLE AS value_sum
    FROM ({_load_table_sql(table)})
    """


def _malformed_reason_sql(table: str) -> str:
    schema = SHOP_TABLE_SCHEMAS[table]
    has_parse_error = " OR ".join(
        f"(fields[{position}] <> '' AND {_parse_field_sql(position, column)} IS NULL)"
        for position, column in enumerate(schema, start=1)
    )
    return f"""
    SELECT * EXCLUDE (fields),
           CASE WHEN len(fields) < {len(schema)} THEN 'too_few_fields'
                WHEN len(fields) > {len(schema)} THEN 'too_many_fields'
                WHEN {has_parse_error} THEN 'bad_number' END AS reason
    FROM records WHERE table_name = '{table}'
    """


LOADED_TOTALS_SQL = (
    f"WITH records AS MATERIALIZED ({_RECORDS_SQL})"
    + " UNION ALL ".join(
        _control_totals_sql(table, column)
        for table, schema in SHOP_TABLE_SCHEMAS.items()
        for column in schema
    )
)

PRODUCT_CATALOG_SQL = f"WITH records AS ({_RECORDS_SQL}) {_load_table_sql('products')}"

MALFORMED_RECORDS_SQL = f"""
WITH records AS MATERIALIZED ({_RECORDS_SQL})
FROM ({" UNION ALL ".join(map(_malformed_reason_sql, SHOP_TABLE_SCHEMAS))}) WHERE reason IS NOT NULL
"""

INFERRED_SCHEMA_SQL = f"""
WITH headers AS (
    SELECT table_name, generate_subscripts(fields, 1) AS place, unnest(fields) AS column_name
    FROM (SELECT table_name, arg_min(fields, file_name) AS fields
          FROM ({_SPLIT_LINES_SQL}) WHERE line_no = 1 GROUP BY table_name)
),
cells AS (
    SELECT *, regexp_full_match(text, {_INTEGER_PATTERN}) AS is_integer
    FROM (SELECT table_name, generate_subscripts(fields, 1) AS place, unnest(fields) AS text
          FROM ({_RECORDS_SQL}))
    WHERE text <> ''
)
SELECT table_name, place::INT AS column_position, column_name,
       CASE WHEN count(text) = 0 THEN 'string'
            WHEN bool_and(is_integer AND TRY_CAST(trim(text) AS INT) IS NOT NULL) THEN 'int'
            WHEN bool_and(is_integer AND TRY_CAST(trim(text) AS BIGINT) IS NOT NULL) THEN 'bigint'
            WHEN bool_and(regexp_full_match(text, {_DECIMAL_PATTERN})) THEN 'double'
            ELSE 'string' END AS inferred_type
FROM headers LEFT JOIN cells USING (table_name, place)
GROUP BY table_name, place, column_name
"""
