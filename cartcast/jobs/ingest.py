"""Jobs that ingest the shop's CSV export into typed tables."""

from collections.abc import Iterable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartcast.operators.csv_checks import filter_data_lines
from cartcast.operators.statistics import control_totals, summarize_tables
from cartcast.schema import SHOP_TABLE_SCHEMAS
from cartcast.session import run_concurrently
from cartcast.sources.csv_export import read_csv, get_table_glob, write_csv_lines
from cartcast.sources.warehouse import Warehouse


def ingest_export(source_dir: str, warehouse: Warehouse) -> DataFrame:
    """Overwrite the six shop tables from a CSV directory and return their stored control totals.

    If any table has no input file, the job fails before overwriting anything.
    """
    warehouse.replace_all(
        {
            name: read_csv(warehouse.spark, get_table_glob(source_dir, name), schema)
            for name, schema in SHOP_TABLE_SCHEMAS.items()
        }
    )
    return summarize_tables(warehouse.read_all(SHOP_TABLE_SCHEMAS), control_totals)


def unpack_export(export_df: DataFrame, output_dir: str, tables: Iterable[str]) -> None:
    """Restore an export archived as one row per CSV line to a directory of CSV files."""

    def unpack_table(table: str) -> None:
        lines_df = filter_data_lines(export_df).filter(F.col("table_name") == table)
        write_csv_lines(lines_df, f"{output_dir}/{table}", SHOP_TABLE_SCHEMAS[table])

    run_concurrently(
        export_df.sparkSession, *(partial(unpack_table, table) for table in tables)
    )
