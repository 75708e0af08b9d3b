"""String cleaning and formatting expressions."""

from __future__ import annotations

import string
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from auditloom.functions.columns import ColumnOrName, as_column

TABLE_SCHEME = "table://"

_TRIMMED_TEXT_PATTERN = r"(?sU)\S(?:.*\S)?"


def trimmed(text: ColumnOrName) -> Column:
    """Strip leading and trailing Unicode whitespace; Spark's `trim` only strips spaces."""
    text = as_column(text)
    has_visible_ascii_ends = text.between("!", "~") & F.substring(text, -1, 1).between(
        "!", "~"
    )
    return F.when(has_visible_ascii_ends, text).otherwise(
        F.regexp_extract(text, _TRIMMED_TEXT_PATTERN, 0)
    )


def is_blank(text: ColumnOrName) -> Column:
    """Check whether the string is empty or only whitespace; null for null input."""
    text = as_column(text)
    return ~text.between("!", "~") & ~text.rlike(r"(?U)\S")


def null_if_empty(text: ColumnOrName) -> Column:
    """Replace empty strings with null."""
    return F.nullif(text, F.lit(""))


def trim_to_null(text: ColumnOrName) -> Column:
    """Trim the string, returning null if the result is empty."""
    return null_if_empty(trimmed(text))


def normalize_whitespace(text: ColumnOrName) -> Column:
    """Trim the string and collapse consecutive whitespace to a single space."""
    return F.trim(F.regexp_replace(text, r"(?U)\s+", " "))


def split_semicolon_list(text: ColumnOrName) -> Column:
    """Split a semicolon-delimited string into an array of trimmed, non-empty values."""
    return F.regexp_extract_all(text, F.lit(r"(?U)[^;\s](?:[^;]*[^;\s])?"), 0)


def ascii_lower(text: ColumnOrName) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def fill_null(value: ColumnOrName, default: object) -> Column:
    """Replace null with the literal `default`."""
    return F.coalesce(value, F.lit(default))


def file_name(path: ColumnOrName) -> Column:
    """Return the last segment of a path."""
    return F.substring_index(path, "/", -1)


def source_name(source: ColumnOrName) -> Column:
    """Return the last segment of a path or of a qualified ``table://`` name."""
    is_table = as_column(source).startswith(TABLE_SCHEME)
    return F.when(is_table, F.substring_index(source, ".", -1)).otherwise(
        file_name(source)
    )


def to_sql_literal(value: ColumnOrName) -> Column:
    """Format a value as a SQL string literal for rule conditions, doubling embedded quotes."""
    return F.concat(F.lit("'"), F.replace(value, F.lit("'"), F.lit("''")), F.lit("'"))


def format_labelled_lines(values: Mapping[str, ColumnOrName]) -> Column:
    """Format values as ``label: value`` lines, skipping null and empty values."""
    lines = (
        F.concat(F.lit(f"{label}: "), null_if_empty(as_column(value).cast("string")))
        for label, value in values.items()
    )
    return F.concat_ws("\n", *lines)


def plain_number(number: ColumnOrName) -> Column:
    """Format a double without scientific notation or trailing zeros: 100, 97.5, 0.00001."""
    number = as_column(number)
    text = F.abs(number).cast("string")
    digits = F.regexp_replace(text, r"\.|0*E.*", "")
    integer_length = F.substring_index(text, "E", -1).cast("int") + 1
    unsigned = (
        F.when(~text.contains("E"), F.regexp_replace(text, r"\.0$", ""))
        .when(
            integer_length <= 0,
            F.concat(F.lit("0."), F.repeat(F.lit("0"), -integer_length), digits),
        )
        .when(integer_length >= F.length(digits), F.rpad(digits, integer_length, "0"))
        .otherwise(F.overlay(digits, F.lit("."), integer_length + 1, 0))
    )
    return F.concat(F.when(number < 0, "-").otherwise(""), unsigned)
