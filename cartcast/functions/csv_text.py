"""Expressions for splitting CSV lines and parsing their numeric fields."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, IntegralType, StringType, StructType

INTEGER = r"\A *[+-]?[0-9]+ *\z"
DECIMAL = r"\A *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? *\z"
CSV_FIELD_PATTERN = r'("[^"]*+(?:""[^"]*+)*+"|[^,]*+),'

# Patterns, by data type, for field values that are guaranteed to load without data loss.
SIMPLE_FIELD_PATTERNS = {
    "int": "[0-9]{0,9}+",
    "bigint": "[0-9]{0,18}+",
    "double": r"[0-9]{0,18}+(\.[0-9]++)?",
    "string": '[^,"]*+',
}


def is_blank(line: Column) -> Column:
    """Check whether a line contains only whitespace. Spark's CSV reader skips such lines."""
    return ~line.rlike(r"[^\x00-\x20]")


def is_plain_record(line: Column, schema: StructType) -> Column:
    """Check whether a line matches the schema, with no quotes and numbers too short to overflow.

    This is a fast-path check that most lines pass.
    """
    field_patterns = (
        SIMPLE_FIELD_PATTERNS[field.dataType.simpleString()] for field in schema
    )
    return line.rlike(r"\A" + ",".join(field_patterns) + r"\z")


def split_fields(line: Column) -> Column:
    """Split a line into fields, preserving quotes. Empty fields become empty strings."""
    quoted_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(CSV_FIELD_PATTERN), 1
    )
    return F.when(line.contains('"'), quoted_fields).otherwise(F.split(line, ","))


def unquote(field: Column) -> Column:
    """Strip the enclosing quotes from a quoted field and unescape its doubled quotes."""
    unescaped = F.replace(
        field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    is_quoted = field.startswith('"') & field.endswith('"') & (F.length(field) > 1)
    return F.when(is_quoted, unescaped).otherwise(field)


def cast_field(text: Column, data_type: DataType) -> Column:
    """Cast a field to ``data_type``, returning null for malformed or overflowing numbers.

    Strings are returned unchanged. Numbers are validated because a plain cast would also
    accept literals such as ``NaN`` and suffixes such as ``1d``.
    """
    if isinstance(data_type, StringType):
        return text
    if isinstance(data_type, IntegralType):
        return F.when(text.rlike(INTEGER), text.try_cast(data_type))
    number = text.try_cast(data_type)
    return F.when(text.rlike(DECIMAL) & (F.abs(number) < float("inf")), number)
