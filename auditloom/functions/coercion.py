"""Conversions between staged strings and typed values that never raise on malformed data.

Spark's casts are too lenient to validate counts and dates (they accept ``2d`` as a number and
``2026`` as a date), and a failed `try_cast` incurs the cost of an internal exception. Values are
therefore checked against a regex before casting.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from auditloom.functions.clock import to_utc_timestamp_ntz
from auditloom.functions.columns import ColumnOrName, as_column

_UNSIGNED_INT_PATTERN = r"\A[0-9]{1,18}\z"

# Captures the sign, integer part, fractional part and exponent of a decimal number.
_NUMBER_PATTERN = (
    r"(?U)\A\s*+([+-]?)(?=\.?[0-9])([0-9]*+)\.?([0-9]*+)(?:[eE]([+-]?[0-9]++))?\s*+\z"
)

_MAX_DIGITS = 19

_YEAR_PATTERN = "(?!0000)[0-9]{4}"
_MONTH_PATTERN = "(?:1[0-2]|0?[1-9])"
_DAY_PATTERN = "(?:[12][0-9]|3[01]|0?[1-9])"

# Regex for each date format token. "M" and "d" accept one or two digits.
_DATE_FORMAT_PATTERNS = {
    "yyyy": f"(?<year>{_YEAR_PATTERN})",
    "MM": "(?<month>0[1-9]|1[0-2])",
    "M": f"(?<month>{_MONTH_PATTERN})",
    "dd": "(?<day>0[1-9]|[12][0-9]|3[01])",
    "d": f"(?<day>{_DAY_PATTERN})",
    "HH": "(?:[01][0-9]|2[0-3])",
    "mm": "[0-5][0-9]",
    "ss": "[0-5][0-9]",
    "S": "[0-9]",
}


def to_count(text: ColumnOrName) -> Column:
    """Parse a decimal string as a bigint, truncating toward zero; 0 if invalid or on overflow."""
    text = as_column(text)
    unsigned_int = F.when(text.rlike(_UNSIGNED_INT_PATTERN), text.cast("bigint"))
    sign, integer_part, fraction, exponent = (
        F.regexp_extract(text, _NUMBER_PATTERN, n) for n in range(1, 5)
    )
    # Shift the decimal point in the string, since a cast would round before truncation.
    digits = F.ltrim(F.concat(integer_part, fraction), F.lit("0"))
    shift = F.when(exponent == "", 0.0).otherwise(exponent.cast("double"))
    integer_length = F.least(
        F.length(digits) - F.length(fraction) + shift, F.lit(_MAX_DIGITS + 1.0)
    )
    integer_digits = F.rpad(
        digits, F.greatest(integer_length, F.lit(0.0)).cast("int"), "0"
    )
    return F.coalesce(
        unsigned_int,
        F.concat(sign, F.lit("0"), integer_digits).try_cast("bigint"),
        F.lit(0),
    )


def to_date(text: ColumnOrName, dayfirst: Column) -> Column:
    """Parse a hyphen-separated numeric date, returning null for any other input.

    A leading year means year-month-day. Otherwise `dayfirst` selects day-month-year or
    month-day-year; the order is never inferred from the value.
    """
    text = as_column(text)
    year = F.substring_index(text, "-", -1)
    day_and_month = F.substring_index(text, "-", 2)
    first = F.substring_index(text, "-", 1)
    second = F.substring_index(day_and_month, "-", -1)

    def matches(*patterns: str) -> Column:
        return text.rlike(r"\A" + "-".join(patterns) + r"\z")

    year_first = (
        F.when(
            dayfirst & matches(_DAY_PATTERN, _MONTH_PATTERN, _YEAR_PATTERN),
            F.concat_ws("-", year, second, first),
        )
        .when(
            ~dayfirst & matches(_MONTH_PATTERN, _DAY_PATTERN, _YEAR_PATTERN),
            F.concat_ws("-", year, day_and_month),
        )
        .when(matches(_YEAR_PATTERN, _MONTH_PATTERN, _DAY_PATTERN), text)
    )
    return year_first.try_cast("date")


def parse_date_with_formats(text: ColumnOrName, formats: Sequence[str]) -> Column:
    """Parse with the first format that fully matches and yields a valid date, else return null.

    Formats look like ``dd/MM/yyyy`` or ``yyyy-M-d HH:mm:ss.SSS``. The time component is discarded,
    and characters other than format tokens are matched literally.
    """
    text, candidates = as_column(text), []
    for date_format in formats:
        parts = re.split(f"({'|'.join(_DATE_FORMAT_PATTERNS)})", date_format)
        if sorted(token[0] for token in parts[1::2] if token[0] in "yMd") != [
            "M",
            "d",
            "y",
        ]:
            raise ValueError(
                f"the date form {date_format} needs one year, one month and one day"
            )
        pattern = "".join(
            _DATE_FORMAT_PATTERNS.get(part) or re.escape(part) for part in parts
        )
        anchored_pattern = rf"\A{pattern}\z"
        year_first = F.regexp_replace(text, anchored_pattern, "${year}-${month}-${day}")
        candidates.append(
            F.when(text.rlike(anchored_pattern), year_first.try_cast("date"))
        )
    return F.coalesce(*candidates)


def to_text(value: Column, data_type: DataType) -> Column:
    """Serialize a value of any type to a round-trippable string, preserving nulls."""
    if isinstance(data_type, TimestampType):
        return _format_timestamp(to_utc_timestamp_ntz(value))
    if isinstance(data_type, TimestampNTZType):
        return _format_timestamp(value)
    if isinstance(data_type, BinaryType):
        return F.hex(value)
    if isinstance(data_type, (ArrayType, MapType, StructType)):
        return F.to_json(value, {"timeZone": "UTC"})
    return value.cast("string")


def _format_timestamp(timestamp_ntz: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss``, with six more digits if the second has a fraction."""
    text = timestamp_ntz.cast("string")
    fraction = F.when(
        text.contains("."), F.rpad(F.substring_index(text, ".", -1), 6, "0")
    )
    return F.when(
        timestamp_ntz.isNotNull(),
        F.concat_ws(".", F.substring_index(text, ".", 1), fraction),
    )
