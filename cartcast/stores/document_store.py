"""Publish feature tables to an external store through any Spark connector."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cartcast.session import map_concurrently
from cartcast.stores.feature_store import validate_and_count_entries, keyed_entries

COLLECTION_PLACEHOLDER = "{collection}"


@dataclass(frozen=True)
class DocumentStore:
    """An external store defined by a Spark connector's ``format`` and ``options``.

    ``{collection}`` in an option value is replaced with the table name. For example, use format
    ``"json"`` with options ``{"path": "/exports/{collection}"}``.
    """

    spark: SparkSession
    format: str
    options: Mapping[str, str]

    def __post_init__(self) -> None:
        if not any(COLLECTION_PLACEHOLDER in value for value in self.options.values()):
            raise ValueError(
                f"Without {COLLECTION_PLACEHOLDER} in an option the tables replace one another"
            )

    def publish(self, tables: Mapping[str, DataFrame]) -> dict[str, int]:
        """Overwrite each collection with the rows whose key columns are all non-null.

        Return each collection's row count, read back from the store. Duplicate keys cause a failure
        before anything is written.
        """
        entries = keyed_entries(tables)
        validate_and_count_entries(entries)

        def overwrite_and_count(name: str) -> int:
            entries[name].write.save(
                format=self.format, mode="overwrite", **self._options(name)
            )
            return self.read(name, entries[name].schema).count()

        return map_concurrently(
            self.spark, overwrite_and_count, {name: name for name in entries}
        )

    def read(self, name: str, schema: StructType) -> DataFrame:
        """Read the documents in a collection with the given schema."""
        return self.spark.read.load(
            format=self.format, schema=schema, **self._options(name)
        )

    def _options(self, name: str) -> dict[str, str]:
        return {
            key: value.replace(COLLECTION_PLACEHOLDER, name)
            for key, value in self.options.items()
        }
