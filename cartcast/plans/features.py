"""Feature tables and labelled datasets."""

from pyspark.sql import DataFrame, SparkSession

from cartcast.jobs import datasets, feature_tables
from cartcast.jobs.pair_refresh import PairFeatureTable
from cartcast.operators import cleaning, features, history, labels, profiles
from cartcast.operators.joins import join_lookup
from cartcast.schema import FINAL_DATASET, INPUT_TABLE_SCHEMAS
from cartcast.sources.scratch import new_scratch_path
from cartcast.sources.shop import Shop, get_input_path
from cartcast.sources.warehouse import CatalogWarehouse, FolderWarehouse


def order_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each order to its history lines and their aisle and department."""
    shop = Shop.in_folder(spark, data_dir)
    return history.with_aisle_and_department(
        history.build_order_history(shop.orders, shop.history_lines), shop.products
    )


def target_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join the target lines (the label source) to their orders; unmatched lines get a null user."""
    shop = Shop.in_folder(spark, data_dir)
    return join_lookup(shop.target_lines, shop.orders, ["order_id"])


def user_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's order count, order interval, basket size, reorder rate and favourites."""
    shop = Shop.in_folder(spark, data_dir)
    return features.user_features(
        shop.orders, datasets.aggregate_history_totals(shop), shop.products
    )


def product_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's purchase count, reorder rate and distinct user count."""
    return features.build_product_features(
        datasets.aggregate_history_totals(Shop.in_folder(spark, data_dir))
    )


def user_product_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute purchase frequency, cart position and recency for each user-product pair."""
    shop = Shop.in_folder(spark, data_dir)
    return features.build_pair_features(
        shop.orders, datasets.aggregate_history_totals(shop)
    )


def label_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each previously purchased product by whether it is in the user's target basket."""
    shop = Shop.in_folder(spark, data_dir)
    labelled = labels.with_label(
        datasets.get_history_pairs(shop), shop.target_lines, shop.orders
    )
    flagged = labels.with_target_flag(labelled, shop.target_lines, shop.orders)
    return flagged.select("user_id", "product_id", "label", "has_target")


def build_final_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the three feature tables and the labelled dataset to the catalog; return the dataset."""
    warehouse = CatalogWarehouse.scratch(spark)
    for name in (
        "basket_orders",
        "order_products_prior",
        "order_products_train",
        "products",
    ):
        warehouse.register(
            name, get_input_path(data_dir, name), INPUT_TABLE_SCHEMAS[name]
        )
    feature_tables.build_features(Shop(warehouse.read), warehouse)
    return warehouse.read(FINAL_DATASET)


def build_labelled_users_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the dataset without users whose target basket is withheld, as their labels are always 0."""
    warehouse = FolderWarehouse.scratch(spark)
    shop = Shop.in_folder(spark, data_dir)
    feature_tables.build_features(shop, warehouse, labelled_users_only=True)
    return warehouse.read(FINAL_DATASET)


def build_sampled_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the datasets in a folder warehouse from a 10% sample of the history lines, to cut cost."""
    warehouse = FolderWarehouse.scratch(spark)
    feature_tables.build_sampled_features(Shop.in_folder(spark, data_dir), warehouse)
    return warehouse.read(FINAL_DATASET)


def model_input(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the labelled dataset and return the 17 numeric features in model input order."""
    dataset = datasets.final_dataset(Shop.in_folder(spark, data_dir))
    return cleaning.assert_no_missing_values(cleaning.prepare_model_input(dataset))


def refresh_pair_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally upsert the target orders into the stored pair features, avoiding a full rebuild."""
    shop = Shop.in_folder(spark, data_dir)
    table = PairFeatureTable(spark, new_scratch_path(spark, "pairs"))
    table.build(shop.orders, shop.history_lines)
    table.merge_delivery(1, shop.orders, shop.target_lines)
    return table.read(1)


def user_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute user profile features from non-empty prior orders only."""
    shop = Shop.in_folder(spark, data_dir)
    return profiles.build_user_profile(
        history.filter_by_eval_set(shop.orders, "prior"), shop.history_lines
    )


def product_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute product profile features from prior orders only."""
    shop = Shop.in_folder(spark, data_dir)
    prior_orders = history.filter_by_eval_set(shop.orders, "prior")
    return features.build_product_profile(
        datasets.aggregate_product_totals(shop.history_lines, prior_orders)
    )


def build_history_only_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a labelled dataset whose 14 features exclude the target order, to prevent leakage."""
    return feature_tables.write_history_only_dataset(
        Shop.in_folder(spark, data_dir), FolderWarehouse.scratch(spark)
    )


def target_basket_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join history-only features to the target lines, imputing values for first-time purchases."""
    return datasets.build_target_basket_features(Shop.in_folder(spark, data_dir))
