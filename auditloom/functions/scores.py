"""Percentages and scores with exact half-up rounding.

Floating-point error would round some ties down, so values are computed as integer hundredths of
a percent and converted to double only at the end.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from auditloom.functions.columns import ColumnOrName, as_column

# Minimum score for each band.
EXCELLENT_THRESHOLD = 85
MODERATE_THRESHOLD = 65


def rounded_ratio(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Divide two non-negative integers, rounding to 2 decimals; null if the denominator is 0."""
    dividend = as_column(numerator)
    divisor = as_column(denominator)
    quotient = F.call_function("div", dividend, divisor)
    hundredths = F.call_function("div", dividend % divisor * 200 + divisor, divisor * 2)
    return F.when(divisor > 0, (quotient * 100 + hundredths) / 100)


def to_hundredths(score: ColumnOrName) -> Column:
    """Convert a 2-decimal score to integer hundredths."""
    return F.rint(as_column(score) * 100).cast("bigint")


def percentage(part: ColumnOrName, total: ColumnOrName) -> Column:
    """Return `part` as a percentage of `total`, to 2 decimals; 0 if `total` is 0 or null."""
    return F.coalesce(rounded_ratio(as_column(part) * 100, total), F.lit(0.0))


def mean_score(score: ColumnOrName) -> Column:
    """Aggregate 2-decimal scores to their mean, rounded to 2 decimals."""
    return rounded_ratio(F.sum(to_hundredths(score)), F.count(score) * 100)


def score_gain(before: ColumnOrName, after: ColumnOrName) -> Column:
    """Return `after` minus `before` to 2 decimals, treating null scores as 0."""
    return (
        F.zeroifnull(to_hundredths(after)) - F.zeroifnull(to_hundredths(before))
    ) / 100


def score_band(score: ColumnOrName) -> Column:
    """Map a score to its dashboard label."""
    score = as_column(score)
    return (
        F.when(score >= EXCELLENT_THRESHOLD, "Excellent")
        .when(score >= MODERATE_THRESHOLD, "Moderate")
        .otherwise("Needs Attention")
    )
