"""Publishing, migrating and reconciling the feature tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartcast.jobs import datasets, feature_tables
from cartcast.operators.joins import union_all
from cartcast.operators.statistics import summarize_tables
from cartcast.schema import (
    FEATURE_TABLE_KEYS,
    MODEL_FEATURES,
    PAIR_KEYS,
    SHOP_TABLE_SCHEMAS,
)
from cartcast.session import run_concurrently
from cartcast.sources.scratch import new_scratch_path
from cartcast.sources.shop import Shop
from cartcast.sources.warehouse import CatalogWarehouse, FolderWarehouse
from cartcast.stores.document_store import COLLECTION_PLACEHOLDER, DocumentStore
from cartcast.stores.feature_store import FeatureStore


def publish_feature_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the three feature tables to the feature store and read back every entry."""
    shop = Shop.in_folder(spark, data_dir)
    warehouse = FolderWarehouse.scratch(spark)
    store = FeatureStore(spark, new_scratch_path(spark, "features"))
    warehouse.replace_all(datasets.build_feature_tables(shop))
    feature_tables.publish_features(warehouse, store)

    published = {
        name: collection.entries
        for name, collection in store.current().collections.items()
    }
    entries = summarize_tables(published, _pack_feature_values, "collection_name")
    return entries.select("collection_name", *PAIR_KEYS, "feature_values")


def _pack_feature_values(entries: DataFrame) -> DataFrame:
    feature_columns = [name for name in entries.columns if name not in PAIR_KEYS]
    feature_array = F.array(*(F.col(name).cast("double") for name in feature_columns))
    return entries.withColumn("feature_values", feature_array).drop(*feature_columns)


def publish_feature_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the three feature tables as JSON documents, then read them back and parse them."""
    warehouse = FolderWarehouse.scratch(spark)
    warehouse.replace_all(
        datasets.build_feature_tables(Shop.in_folder(spark, data_dir))
    )
    root = new_scratch_path(spark, "documents")
    # Compress the output: field names repeat in every document and account for most of its size.
    options = {"path": f"{root}/{COLLECTION_PLACEHOLDER}", "compression": "gzip"}
    feature_tables.publish_features(warehouse, DocumentStore(spark, "json", options))

    def read_documents(name: str) -> DataFrame:
        fields = F.from_json("value", warehouse.read(name).schema).alias("fields")
        parsed = spark.read.text(f"{root}/{name}").select(
            F.col("value").alias("document"), fields
        )
        return parsed.select(
            F.lit(name).alias("collection_name"), "document", "fields.*"
        )

    documents = union_all(map(read_documents, FEATURE_TABLE_KEYS))
    return documents.select("collection_name", *PAIR_KEYS, "document", *MODEL_FEATURES)


def migrate_feature_datasets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the feature datasets to another warehouse and return control totals for the copies."""
    source = FolderWarehouse.scratch(spark)
    feature_tables.build_features(Shop.in_folder(spark, data_dir), source)
    return feature_tables.migrate_features(source, FolderWarehouse.scratch(spark))


def warehouse_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the shop and feature tables to one catalog namespace and return their schemas and row counts."""
    shop = Shop.in_folder(spark, data_dir)
    warehouse = CatalogWarehouse.scratch(spark)
    run_concurrently(
        spark,
        lambda: warehouse.replace_all(
            {name: shop.read(name) for name in SHOP_TABLE_SCHEMAS}
        ),
        lambda: feature_tables.build_features(shop, warehouse),
    )
    return feature_tables.describe_warehouse_tables(warehouse)


def reconcile_feature_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the stored feature tables' row counts against the source tables."""
    shop = Shop.in_folder(spark, data_dir)
    warehouse = FolderWarehouse.scratch(spark)
    feature_tables.build_features(shop, warehouse)
    return feature_tables.reconcile_features(shop, warehouse)
