"""Jobs that build, validate, migrate and publish the feature tables."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartcast.jobs import datasets
from cartcast.operators import features
from cartcast.operators.audits import count_duplicate_keys, reconcile_counts
from cartcast.operators.cleaning import drop_null_keys
from cartcast.operators.labels import with_label, with_target_flag
from cartcast.operators.sampling import sample_fraction
from cartcast.operators.statistics import (
    column_types,
    control_totals,
    label_counts,
    get_nonzero_null_counts,
    summarize_tables,
    count_table_rows,
)
from cartcast.schema import DERIVED_TABLES, FEATURE_TABLE_KEYS, FINAL_DATASET
from cartcast.sources.shop import Shop
from cartcast.sources.warehouse import FolderWarehouse, Warehouse
from cartcast.stores.document_store import DocumentStore
from cartcast.stores.feature_store import FeatureStore

log = logging.getLogger(__name__)

LINE_SAMPLE_FRACTION = 0.1
HISTORY_ONLY_DATASET = "history_only_dataset"


def build_features(
    shop: Shop, warehouse: Warehouse, labelled_users_only: bool = False
) -> dict[str, int]:
    """Overwrite the three feature tables and the labelled dataset, and return their row counts.

    Users whose last order is withheld get label 0 for every product. ``labelled_users_only``
    excludes them from the dataset; their purchases still contribute to the features.
    """
    warehouse.replace_all(datasets.build_feature_tables(shop))
    users_df, products_df, pairs_df = warehouse.read_all(FEATURE_TABLE_KEYS).values()
    if labelled_users_only:
        pairs_df = with_target_flag(pairs_df, shop.target_lines, shop.orders).filter(
            "has_target"
        )
    labelled_df = with_label(pairs_df, shop.target_lines, shop.orders)
    warehouse.replace(
        FINAL_DATASET, features.assemble_dataset(labelled_df, users_df, products_df)
    )

    row_counts = count_table_rows(warehouse.read_all(DERIVED_TABLES))
    log.info("Rows written: %s", row_counts)
    return row_counts


def build_sampled_features(
    shop: Shop, warehouse: Warehouse, fraction: float = LINE_SAMPLE_FRACTION
) -> dict[str, int]:
    """Run ``build_features`` on a reproducible sample of the history lines, for quick trials."""
    sample_df = sample_fraction(shop.history_lines, fraction)
    row_counts = build_features(
        shop.with_tables(order_products_prior=sample_df), warehouse
    )
    duplicate_counts = count_duplicate_keys(
        warehouse.read("user_features"), ["user_id"]
    ).first()
    log.info("Repeated user keys: %d", duplicate_counts.repeated_keys)
    return row_counts


def write_history_only_dataset(shop: Shop, warehouse: Warehouse) -> DataFrame:
    """Overwrite the history-only dataset, log its label and null counts, and return it."""
    warehouse.replace(HISTORY_ONLY_DATASET, datasets.build_history_only_dataset(shop))
    df = warehouse.read(HISTORY_ONLY_DATASET)
    log.info(
        "Label counts: %s; nulls that remain: %s",
        label_counts(df),
        get_nonzero_null_counts(df),
    )
    return df


def publish_features(
    warehouse: Warehouse,
    store: FeatureStore | DocumentStore,
    pairs_df: DataFrame | None = None,
) -> dict[str, int]:
    """Publish the warehouse's feature tables to a serving store and return the entry counts.

    If given, ``pairs_df`` holds newer pair features to publish instead of the stored ones.
    """
    tables = warehouse.read_all(FEATURE_TABLE_KEYS)
    entry_counts = store.publish(
        tables if pairs_df is None else {**tables, "up_features": pairs_df}
    )
    log.info("Entries published: %s", entry_counts)
    return entry_counts


def migrate_features(
    source: FolderWarehouse, destination: FolderWarehouse
) -> DataFrame:
    """Copy the four derived tables to another warehouse, plus a v2 copy of the user features.

    Returns the control totals of the five copies.
    """
    if f"{source.root}/".startswith(f"{destination.root}/"):
        raise ValueError(f"The source {source.root} lies within the destination")
    destination.replace_all(source.read_all(DERIVED_TABLES))
    destination.replace("user_features_v2", destination.read("user_features"))
    copied_tables = destination.read_all([*DERIVED_TABLES, "user_features_v2"])
    return summarize_tables(copied_tables, control_totals, "dataset_name")


def describe_warehouse_tables(warehouse: Warehouse) -> DataFrame:
    """Return every column of every warehouse table, with its type and the table's row count."""
    tables = warehouse.read_all(warehouse.names())
    if not tables:
        raise LookupError("The warehouse holds no tables")
    if FINAL_DATASET in tables:
        log.info(
            "Label counts of %s: %s", FINAL_DATASET, label_counts(tables[FINAL_DATASET])
        )
    return summarize_tables(tables, column_types)


def reconcile_features(shop: Shop, warehouse: Warehouse) -> DataFrame:
    """Reconcile the feature tables' counts with the counts expected from the source tables."""
    actual_counts = count_table_rows(warehouse.read_all(DERIVED_TABLES))
    expected_counts = count_table_rows(
        {
            "user_features": shop.orders.select("user_id").distinct(),
            "product_features": shop.products,
            "up_features": datasets.get_history_pairs(shop),
            "history_lines": shop.history_lines,
        }
    )
    purchases_df = drop_null_keys(warehouse.read("up_features"), ["product_id"])
    actual_counts["history_lines"] = (
        purchases_df.agg(F.sum("up_times_bought")).first()[0] or 0
    )
    expected_counts[FINAL_DATASET] = expected_counts["up_features"]
    return reconcile_counts(shop.spark, actual_counts, expected_counts)
