"""Attributes derived from severity: rank, bucket, expected fix rate and SLA deadline."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from auditloom.functions.clock import add_business_days, add_days
from auditloom.functions.columns import ColumnOrName, as_column, lookup

# Per-severity policy. The functions below define the defaults for unlisted severities.
SEVERITY_RANKS = {"Critical": 1, "High": 2, "Medium": 3}
SEVERITY_BUCKETS = {
    "Critical": "critical",
    "High": "warning",
    "Medium": "warning",
    "Low": "info",
}
FIX_PERCENT = {"Critical": 75, "High": 85, "Medium": 90, "Low": 95}
SLA_BUSINESS_DAYS = {"High": 3, "Medium": 7, "Low": 14}


def severity_rank(severity: ColumnOrName) -> Column:
    """Rank a severity from 1 (Critical) to 4 (Low or unknown)."""
    return lookup(severity, SEVERITY_RANKS, len(SEVERITY_RANKS) + 1)


def severity_bucket(severity: ColumnOrName) -> Column:
    """Map a severity to its dashboard bucket, defaulting to "info" if unknown."""
    return lookup(severity, SEVERITY_BUCKETS, SEVERITY_BUCKETS["Low"])


def fix_percent(severity: ColumnOrName, unknown_as: str = "Medium") -> Column:
    """Return the percentage of failures that remediation is assumed to fix."""
    return lookup(severity, FIX_PERCENT, FIX_PERCENT[unknown_as])


def sla_label(severity: ColumnOrName) -> Column:
    """Return the remediation SLA as a human-readable label."""
    business_days_label = F.format_string(
        "%d business days", _sla_business_days(severity)
    )
    return F.when(as_column(severity) == "Critical", "24 hours").otherwise(
        business_days_label
    )


def due_at(severity: ColumnOrName, started_at: ColumnOrName) -> Column:
    """Return the deadline for the SLA described by `sla_label`."""
    return F.when(
        as_column(severity) == "Critical", add_days(started_at, F.lit(1))
    ).otherwise(add_business_days(started_at, _sla_business_days(severity)))


def _sla_business_days(severity: ColumnOrName) -> Column:
    return lookup(severity, SLA_BUSINESS_DAYS, SLA_BUSINESS_DAYS["Medium"])
