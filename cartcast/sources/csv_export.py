"""Read and write the shop's CSV export: one or more files per table, each with a header."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cartcast.functions.csv_text import cast_field
from cartcast.schema import STRING, make_schema

# The low 33 bits of monotonically_increasing_id() hold the row index within the partition.
ROW_IN_PARTITION_MASK = 2**33 - 1


def get_table_glob(source: str, table: str) -> str:
    """Return a glob matching ``<table>.csv``, ``<table>-*.csv`` or a directory of part files."""
    return f"{source.rstrip('/')}/{{{table}.csv,{table}-*.csv,{table}}}"


def read_csv(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read CSV columns by position, setting missing, empty or unparsable fields to null.

    No records are dropped. Quotes are escaped by doubling and backslashes are literal. With Spark's
    default escape character, a value such as ``"Pan 9"", Steel"`` would be split across columns.
    Without a schema, column names come from the header and types are inferred in an extra pass.
    """
    reader = spark.read.options(header=True, escape='"', mode="PERMISSIVE")
    if schema is None:
        return reader.csv(path, inferSchema=True)
    string_schema = make_schema(**dict.fromkeys(schema.names, STRING))
    return reader.csv(path, string_schema).select(
        *(
            cast_field(F.col(field.name), field.dataType).alias(field.name)
            for field in schema
        )
    )


def write_csv_lines(records_df: DataFrame, path: str, schema: StructType) -> None:
    """Write raw ``line_text`` records unchanged to a directory of CSV part files.

    Each task prepends the header to its own part file, so no shuffle is needed and a table
    exported as a single large file is still written in parallel.
    """
    is_first_row = (
        F.monotonically_increasing_id().bitwiseAND(ROW_IN_PARTITION_MASK) == 0
    )
    header = F.when(is_first_row, ",".join(schema.names))
    lines_df = records_df.select(F.concat_ws("\n", header, "line_text"))
    lines_df.write.option("maxRecordsPerFile", 0).text(path)
