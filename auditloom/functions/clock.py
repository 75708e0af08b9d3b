"""Date and time arithmetic in UTC, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from auditloom.functions.columns import ColumnOrName

_MICROS_PER_DAY = 86_400_000_000
_FRIDAY = 4


def to_utc_timestamp_ntz(timestamp: ColumnOrName) -> Column:
    """Convert a timestamp to a TIMESTAMP_NTZ in UTC."""
    epoch = F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    return F.timestamp_add("MICROSECOND", F.unix_micros(timestamp), epoch)


def to_utc_date(timestamp: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp."""
    return to_utc_timestamp_ntz(timestamp).cast("date")


def to_utc_month(timestamp: ColumnOrName) -> Column:
    """Return the UTC month of a timestamp as ``yyyy-MM``."""
    return F.substring_index(to_utc_date(timestamp).cast("string"), "-", 2)


def add_days(timestamp: ColumnOrName, days: Column) -> Column:
    """Add `days` calendar days, preserving the UTC time of day."""
    return F.timestamp_micros(F.unix_micros(timestamp) + days * _MICROS_PER_DAY)


def add_business_days(timestamp: ColumnOrName, days: Column) -> Column:
    """Add `days` business days (Monday to Friday), preserving the UTC time of day."""
    weekday = F.weekday(to_utc_date(timestamp))
    last_business_day = F.least(weekday, F.lit(_FRIDAY))
    num_weekends = F.floor((last_business_day + days) / 5)
    return add_days(timestamp, days + 2 * num_weekends - (weekday - last_business_day))
