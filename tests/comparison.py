"""Helpers to run DuckDB SQL over a data directory and compare results, ignoring row order."""

import math
from pathlib import Path

import duckdb
import pandas
import pyarrow
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema


def run_sql(sql: str, data_dir: str) -> pyarrow.Table:
    """Run a DuckDB query over the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')"
            )
        return connection.sql(sql).to_arrow_table()


def sql_to_pandas(sql: str, data_dir: str, index: list[str]) -> pandas.DataFrame:
    """Run a query and return a pandas DataFrame indexed and sorted by ``index``."""
    return _to_indexed_pandas(run_sql(sql, data_dir), index)


def spark_to_pandas(df: DataFrame, index: list[str]) -> pandas.DataFrame:
    """Convert a Spark DataFrame to pandas, indexed and sorted by ``index``."""
    return _to_indexed_pandas(df.toArrow(), index)


def _to_indexed_pandas(table: pyarrow.Table, index: list[str]) -> pandas.DataFrame:
    pandas_df = table.to_pandas().set_index(index).sort_index()
    assert pandas_df.index.is_unique
    return pandas_df


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert equal column names, types and rows, with float tolerance for summation order."""
    assert_same_table(df.toArrow(), run_sql(sql, data_dir))


def assert_same_table(actual: pyarrow.Table, expected: pyarrow.Table) -> None:
    assert _get_schema_string(actual) == _get_schema_string(expected)
    assert_same_rows(
        map(dict.values, actual.to_pylist()), map(dict.values, expected.to_pylist())
    )


def assert_rows(df: DataFrame, expected: list[tuple]) -> None:
    assert_same_rows(df.collect(), expected)


def assert_same_rows(actual, expected) -> None:
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    assert len(actual) == len(expected), f"{actual[:20]} != {expected[:20]}"
    for actual_row, expected_row in zip(actual, expected, strict=True):
        assert actual_row == expected_row or _is_close(
            actual_row, expected_row
        ), f"{actual_row} != {expected_row}"


def assert_binomial(successes: int, trials: int, probability: float) -> None:
    """Assert that ``successes`` is within five standard deviations of the binomial mean."""
    assert abs(successes - trials * probability) <= 5 * math.sqrt(
        trials * probability * (1 - probability)
    )


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as text. After an action on ``df``, this is the final AQE plan."""
    return df._jdf.queryExecution().simpleString()


def _get_schema_string(table: pyarrow.Table) -> str:
    return from_arrow_schema(table.schema).simpleString()


def _sort_key(value):
    if value is None:
        return (0,)
    if isinstance(value, float):
        return (1, float(f"{value:.8g}"))
    if isinstance(value, dict):
        value = tuple(value.values())
    return (
        1,
        tuple(map(_sort_key, value)) if isinstance(value, list | tuple) else value,
    )


def _is_close(found, wanted) -> bool:
    if isinstance(found, dict) and isinstance(wanted, dict):
        return _is_close(list(found.items()), list(wanted.items()))
    if isinstance(found, list | tuple) and isinstance(wanted, list | tuple):
        return len(found) == len(wanted) and all(map(_is_close, found, wanted))
    if isinstance(found, float) and isinstance(wanted, int | float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return found == wanted
