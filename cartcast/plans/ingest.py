"""Ingestion and validation of the CSV export archived in ``export_lines``."""

from pyspark.sql import DataFrame, SparkSession

from cartcast.jobs.ingest import ingest_export, unpack_export
from cartcast.operators.csv_checks import find_malformed_records, infer_column_types
from cartcast.schema import PRODUCTS_SCHEMA, SHOP_TABLE_SCHEMAS
from cartcast.sources.csv_export import read_csv, get_table_glob
from cartcast.sources.scratch import new_scratch_path
from cartcast.sources.shop import read_input
from cartcast.sources.warehouse import CatalogWarehouse


def ingest_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the export into six typed catalog tables and return their control totals."""
    export_dir = new_scratch_path(spark, "export")
    unpack_export(
        read_input(spark, data_dir, "export_lines"), export_dir, SHOP_TABLE_SCHEMAS
    )
    return ingest_export(export_dir, CatalogWarehouse.scratch(spark))


def ingest_product_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the exported products, preserving quoted names and parsing IDs as integers."""
    export_dir = new_scratch_path(spark, "export")
    unpack_export(read_input(spark, data_dir, "export_lines"), export_dir, ["products"])
    return read_csv(spark, get_table_glob(export_dir, "products"), PRODUCTS_SCHEMA)


def infer_csv_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each exported column's type from all of its values."""
    return infer_column_types(read_input(spark, data_dir, "export_lines"))


def csv_damaged_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the malformed records that lose data on load, so they can be fixed upstream."""
    return find_malformed_records(
        read_input(spark, data_dir, "export_lines"), SHOP_TABLE_SCHEMAS
    )
