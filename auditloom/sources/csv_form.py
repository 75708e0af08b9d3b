"""Regular expressions for the supported CSV dialect.

Files are UTF-8 with an optional byte-order mark, a header line, comma delimiters and LF or CRLF
line endings. Fields containing commas, line breaks or escaped (doubled) quotes are double-quoted.
A quote inside an unquoted field is literal. Empty lines are skipped and whitespace is not trimmed.

All quantifiers are possessive, which keeps matching linear and avoids stack overflows.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Field values that are read as null.
NULL_MARKERS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

_QUOTED_TEXT_PATTERN = r'(?:[^"]++|"")*+'
_UNQUOTED_TEXT_PATTERN = r"(?:[^,\r\n]++|\r(?!\n|\z))*+"
_FIELD_PATTERN = rf'(?:"{_QUOTED_TEXT_PATTERN}"|(?!")){_UNQUOTED_TEXT_PATTERN}'

EMPTY_LINES_PATTERN = r"(?:\r?\n)*+(?:\r\z)?+"

# The optional byte-order mark and empty lines before the header.
PREAMBLE_PATTERN = rf"\A\x{{FEFF}}?+{EMPTY_LINES_PATTERN}"

# A record (captured) and its trailing line endings. The first alternative, here and in
# `build_record_pattern`, is only a fast path for lines without quotes.
RECORD_PATTERN = rf'(?!\z)((?>[^"\r\n]++(?=\r?\n)|{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+))(?!,){EMPTY_LINES_PATTERN}'


def build_record_pattern(max_delimiters: str) -> str:
    """Build a non-capturing `RECORD_PATTERN` that allows at most `max_delimiters` delimiters."""
    fast_path = rf'(?:[^,"\r\n]*+,){{0,{max_delimiters}}}+[^,"\r\n]*+(?=\r?\n)'
    return rf"(?!\z)(?>{fast_path}|{_FIELD_PATTERN}(?:,{_FIELD_PATTERN}){{0,{max_delimiters}}}+)(?!,){EMPTY_LINES_PATTERN}"


def has_unclosed_quote(
    text: Column, prefix_pattern: str = rf"\A{EMPTY_LINES_PATTERN}"
) -> Column:
    """Return whether the records after `prefix_pattern` end inside a quoted field."""
    return ~text.rlike(rf"{prefix_pattern}(?:{RECORD_PATTERN})*+\z")


def parse_fields(record: Column) -> Column:
    """Split a record into an array of unquoted, unescaped fields."""

    def unquote(field: Column) -> Column:
        inner = F.regexp_replace(field, rf'\A"({_QUOTED_TEXT_PATTERN})"', "$1")
        unescaped = F.replace(inner, F.lit('""'), F.lit('"'))
        return F.when(field.startswith('"'), unescaped).otherwise(field)

    raw_fields = F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(f"({_FIELD_PATTERN}),"), 1
    )
    unquoted_fields = F.when(record.contains('"'), F.transform(raw_fields, unquote))
    return unquoted_fields.otherwise(F.split(record, ","))
