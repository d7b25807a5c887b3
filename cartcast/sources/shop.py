"""Accessors for the shop's input tables."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property, partial
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from cartcast.schema import INPUT_TABLE_SCHEMAS


def get_input_path(data_dir: str, name: str) -> str:
    """Return the Parquet path of an input table in ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table from ``data_dir`` with its declared schema."""
    return spark.read.schema(INPUT_TABLE_SCHEMAS[name]).parquet(
        get_input_path(data_dir, name)
    )


@dataclass
class Shop:
    """The order, order line and product catalog tables, each loaded lazily on first access.

    Use ``Shop(warehouse.read)`` to read them from a warehouse.
    """

    read: Callable[[str], DataFrame]

    @classmethod
    def in_folder(cls, spark: SparkSession, data_dir: str) -> Self:
        """Create an instance backed by the ``<table>.parquet`` datasets in ``data_dir``."""
        return cls(partial(read_input, spark, data_dir))

    def with_tables(self, **overrides: DataFrame) -> Self:
        """Return a copy with the given tables overridden."""
        return type(self)(
            lambda name: overrides[name] if name in overrides else self.read(name)
        )

    @property
    def spark(self) -> SparkSession:
        """The SparkSession that the tables belong to."""
        return self.orders.sparkSession

    @cached_property
    def orders(self) -> DataFrame:
        """One row per order."""
        return self.read("basket_orders")

    @cached_property
    def history_lines(self) -> DataFrame:
        """Order lines excluding each user's last order, used to compute features."""
        return self.read("order_products_prior")

    @cached_property
    def target_lines(self) -> DataFrame:
        """Order lines from each user's last order, where available, used to derive labels."""
        return self.read("order_products_train")

    @cached_property
    def products(self) -> DataFrame:
        """One row per product, with its aisle and department."""
        return self.read("products")

    @cached_property
    def aisles(self) -> DataFrame:
        """One row per aisle."""
        return self.read("aisles")

    @cached_property
    def departments(self) -> DataFrame:
        """One row per department."""
        return self.read("departments")
