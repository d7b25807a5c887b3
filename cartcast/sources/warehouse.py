"""Table storage backed by a catalog namespace or by Parquet directories."""

from abc import ABC, abstractmethod
from collections.abc import Iterable, Mapping
from functools import partial
from typing import Self
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cartcast.session import run_concurrently
from cartcast.sources import filesystem
from cartcast.sources.scratch import new_scratch_path

SESSION_CATALOG = "spark_catalog"


class Warehouse(ABC):
    """Interface that batch jobs use to read and write tables by name."""

    def __init__(self, spark: SparkSession):
        self.spark = spark

    @abstractmethod
    def names(self) -> list[str]:
        """List the names of the existing tables."""

    @abstractmethod
    def read(self, name: str) -> DataFrame:
        """Read a table by name."""

    @abstractmethod
    def replace(self, name: str, df: DataFrame) -> None:
        """Create a table, or overwrite its schema and data."""

    @abstractmethod
    def append(self, name: str, df: DataFrame) -> None:
        """Append rows to a table. ``df`` must have the table's columns."""

    def read_all(self, names: Iterable[str]) -> dict[str, DataFrame]:
        """Read multiple tables and return them keyed by name."""
        return {name: self.read(name) for name in names}

    def replace_all(self, tables: Mapping[str, DataFrame]) -> None:
        """Overwrite multiple independent tables concurrently."""
        run_concurrently(
            self.spark, *(partial(self.replace, *table) for table in tables.items())
        )


class FolderWarehouse(Warehouse):
    """A warehouse with one Parquet directory per table, under a root path on any file system."""

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark)
        self.root = filesystem.qualify_path(spark, root)

    @classmethod
    def scratch(cls, spark: SparkSession) -> Self:
        """Create an empty warehouse in scratch storage."""
        return cls(spark, new_scratch_path(spark, "warehouse"))

    def names(self) -> list[str]:
        names = filesystem.list_names(self.spark, self.root)
        return [name for name in names if not name.startswith(("_", "."))]

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.root}/{name}")

    def replace(self, name: str, df: DataFrame) -> None:
        df.write.parquet(f"{self.root}/{name}", mode="overwrite")

    def append(self, name: str, df: DataFrame) -> None:
        df.write.parquet(f"{self.root}/{name}", mode="append")


class CatalogWarehouse(Warehouse):
    """A warehouse backed by a catalog namespace, given as ``name`` or ``catalog.name``."""

    def __init__(self, spark: SparkSession, namespace: str):
        super().__init__(spark)
        self.namespace = namespace

    @classmethod
    def scratch(cls, spark: SparkSession) -> Self:
        """Create a warehouse in a new namespace located in scratch storage."""
        namespace = f"cartcast_{uuid4().hex}"
        location = new_scratch_path(spark, "namespace")
        spark.sql(
            f"CREATE NAMESPACE {namespace} LOCATION {{location}}", location=location
        )
        return cls(spark, namespace)

    def names(self) -> list[str]:
        tables_df = self.spark.sql(
            "SHOW TABLES IN IDENTIFIER(?)", args=[self.namespace]
        )
        return sorted(
            table.tableName for table in tables_df.collect() if not table.isTemporary
        )

    def read(self, name: str) -> DataFrame:
        return self.spark.table(f"{self.namespace}.{name}")

    def replace(self, name: str, df: DataFrame) -> None:
        """Create or replace a table, atomically if the catalog supports it (e.g. Iceberg)."""
        self.spark.sql(
            "CREATE NAMESPACE IF NOT EXISTS IDENTIFIER(?)", args=[self.namespace]
        )
        table = f"{self.namespace}.{name}"
        if self._catalog() == SESSION_CATALOG:
            df.write.saveAsTable(table, format="parquet", mode="overwrite")
        else:
            df.writeTo(table).createOrReplace()

    def append(self, name: str, df: DataFrame) -> None:
        df.select(*self.read(name).columns).write.insertInto(f"{self.namespace}.{name}")

    def register(self, name: str, path: str, schema: StructType) -> None:
        """Register existing Parquet data as an external table without copying it."""
        location = filesystem.qualify_path(self.spark, path)
        self.spark.catalog.createTable(
            f"{self.namespace}.{name}", location, "parquet", schema
        )

    def _catalog(self) -> str:
        catalog, separator, _ = self.namespace.partition(".")
        return catalog if separator else self.spark.catalog.currentCatalog()
