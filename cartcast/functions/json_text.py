"""Strict parsing of JSON objects with numeric fields, where a bad field does not affect others.

``from_json`` alone is too lenient: it ignores trailing text after the first value, and a type
mismatch can corrupt neighbouring fields. Fields are therefore parsed as strings first and then
cast individually.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

from cartcast.schema import STRING, make_schema

CORRUPT_RECORD_COLUMN = "syntax_error"
STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": CORRUPT_RECORD_COLUMN,
}
STRING_BODY = r'(?:[^"\\]++|\\.)*+'
NAME_OR_STRING_VALUE = rf'("{STRING_BODY}"\s*+:)|("){STRING_BODY}"'


def parse_raw_fields(text: Column, schema: StructType) -> Column:
    """Return a struct with the raw JSON text of each schema field; see ``is_well_formed``.

    String values are emptied first, since ``"7"`` would otherwise be indistinguishable from ``7``.
    A typical message has no string values and ends at its only closing brace, so it takes a fast
    path straight to the parser.
    """
    is_simple = text.rlike(r"\A\{[^}]*+\}\z") & ~text.rlike(r':\s*+"')
    sanitized = F.regexp_replace(text, NAME_OR_STRING_VALUE, "$1$2$2")
    json_object = F.when(is_simple, text).when(_is_single_object(text), sanitized)
    raw_schema = make_schema(
        **dict.fromkeys([*schema.names, CORRUPT_RECORD_COLUMN], STRING)
    )
    return F.from_json(json_object, raw_schema, STRICT_JSON_OPTIONS)


def is_well_formed(raw_fields: Column) -> Column:
    """Check whether ``parse_raw_fields`` found exactly one complete JSON object."""
    return raw_fields.isNotNull() & raw_fields[CORRUPT_RECORD_COLUMN].isNull()


def parse_typed_field(raw_fields: Column, name: str, data_type: DataType) -> Column:
    """Parse a field from ``parse_raw_fields`` as a number or numeric array, or null if invalid.

    No type coercion is applied: neither ``"7"`` nor ``7.0`` is accepted as an integer.
    """
    text = F.when(is_well_formed(raw_fields), raw_fields[name])
    if isinstance(data_type, ArrayType):
        return F.from_json(text, data_type)
    return text.try_cast(data_type)


def _is_single_object(text: Column) -> Column:
    """Check whether the text is a single JSON object with no trailing content.

    The text is wrapped in an array, followed by its own hash as a sentinel. The sentinel parses
    as the second element only if the text contains exactly one value.
    """
    sentinel = F.xxhash64(text).cast("string")
    wrapped = F.concat(F.lit("["), text, F.lit(","), sentinel, F.lit("]"))
    second_element = F.get(
        F.from_json(wrapped, "array<string>", STRICT_JSON_OPTIONS), 1
    )
    return text.rlike(r"\A\s*\{") & (second_element == sentinel)
