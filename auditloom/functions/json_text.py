"""Strict parsing of JSON objects from untrusted text, and JSON serialization of records.

Parsing returns a struct with one variant per requested field. Variants preserve the JSON type,
so the number 7 stays distinct from the string "7".
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from auditloom.functions.columns import ColumnOrName, as_column, quoted

_BASE64_PATTERN = r"\A(?:[A-Za-z0-9+/]{4})*+(?:[A-Za-z0-9+/]{2}[A-Za-z0-9+/=]=)?\z"
_DECIMAL_PATTERN = r"\A[+-]?(?=\.?[0-9])[0-9]*+\.?[0-9]*+(?:[eE][+-]?[0-9]++)?\z"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "_malformed",
}


def parse_first_object(
    text: ColumnOrName, field_names: Iterable[str], field_type: str = "variant"
) -> Column:
    """Parse the JSON object that starts at the first ``{``, ignoring surrounding text."""
    schema = ", ".join(f"{quoted(name)} {field_type}" for name in field_names)
    start = F.instr(text, "{")
    json_str = F.when(start > 0, F.substr(text, start))
    return F.from_json(json_str, f"{schema}, _malformed string", _STRICT_JSON_OPTIONS)


def is_parsed(parsed: ColumnOrName) -> Column:
    """Check whether `parse_first_object` returned a valid object."""
    parsed = as_column(parsed)
    return parsed.isNotNull() & parsed["_malformed"].isNull()


def is_single_json_value(text: ColumnOrName, opening_char: str) -> Column:
    """Check whether the text is one JSON object ("{") or array ("["), ignoring outer whitespace.

    Spark stops parsing after the first value, so the text is wrapped once in an array and once in
    an object: no trailing content is valid in both.
    """
    text = as_column(text)
    valid_in_array = F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1
    valid_in_object = (
        F.array_size(F.json_object_keys(F.concat(F.lit('{"":'), text, F.lit("}")))) == 1
    )
    has_opening_char = text.rlike(r"\A[ \t\r\n]*" + re.escape(opening_char))
    return F.coalesce(has_opening_char & valid_in_array & valid_in_object, F.lit(False))


def text_member(variant: Column) -> Column:
    """Return the variant as a string if it is a JSON string, else null."""
    return F.when(F.schema_of_variant(variant) == "STRING", variant.cast("string"))


def integer_member(variant: Column) -> Column:
    """Return the variant as a bigint if it is a JSON integer that fits in 64 bits, else null."""
    return F.when(F.schema_of_variant(variant) == "BIGINT", variant.cast("bigint"))


def number_member(variant: Column) -> Column:
    """Return the variant as a double if it is a JSON number, else null."""
    return F.when(F.schema_of_variant(variant) != "STRING", number_like_member(variant))


def number_like_member(variant: Column) -> Column:
    """Return the variant as a double if it is a JSON number or a numeric string, else null."""
    text = variant.cast("string")
    is_number = (F.schema_of_variant(variant) == "DOUBLE") | text.rlike(
        _DECIMAL_PATTERN
    )
    return F.when(is_number, text.cast("double"))


def get_json_field(text: ColumnOrName, field_name: str) -> Column:
    """Return a field of the first JSON object as JSON text, or null if it is missing or null.

    The field is parsed separately because a variant cannot hold an object with duplicate keys.
    Such a value falls back to string parsing, which preserves all of its keys.
    """
    variant = parse_first_object(text, [field_name])[field_name]
    serialized = F.when(~F.is_variant_null(variant), F.to_json(variant))
    return F.coalesce(
        serialized, parse_first_object(text, [field_name], "string")[field_name]
    )


def decode_base64(payload: ColumnOrName) -> Column:
    """Decode standard, padded base64 to a UTF-8 string, returning null for invalid input."""
    payload = as_column(payload)
    return F.when(
        payload.rlike(_BASE64_PATTERN),
        F.try_validate_utf8(F.unbase64(payload).cast("string")),
    )


def to_json_object(fields: Mapping[str, ColumnOrName]) -> Column:
    """Serialize fields to a single-line JSON object, preserving field order and nulls."""
    columns = (as_column(value).alias(name) for name, value in fields.items())
    return F.to_json(F.struct(*columns), {"ignoreNullFields": "false"})
