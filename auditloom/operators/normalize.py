"""Cast staged records to typed columns so that rules can compare counts and dates."""

from __future__ import annotations

from datetime import date
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from auditloom.functions.coercion import to_count, to_date, parse_date_with_formats
from auditloom.functions.columns import isolate_codegen
from auditloom.layout import AUDIT_LAYOUT, RecordLayout


def cast_count_columns(
    records: DataFrame, layout: RecordLayout = AUDIT_LAYOUT
) -> DataFrame:
    """Cast each count column to an integer, keeping the raw text in ``<column>_text``."""
    return records.withColumns(_build_count_columns(layout))


def with_dates(records: DataFrame, layout: RecordLayout = AUDIT_LAYOUT) -> DataFrame:
    """Add each date as ``<column>_dt``, parsed with the layout's formats or the row's `dayfirst`.

    Spark prunes unused date columns, so only the referenced ones are parsed.
    """
    return records.withColumns(_build_date_columns(layout))


def normalize_records(
    records: DataFrame,
    assessment_date: date,
    dayfirst: bool,
    layout: RecordLayout = AUDIT_LAYOUT,
) -> DataFrame:
    """Prepare records that share one `dayfirst` setting for validation as of `assessment_date`."""
    run_settings = {
        "assessment_date": F.lit(assessment_date),
        "dayfirst": F.lit(dayfirst),
    }
    return with_dates(
        cast_count_columns(records.withColumns(run_settings), layout), layout
    )


def get_raw_text_columns(layout: RecordLayout = AUDIT_LAYOUT) -> dict[str, str]:
    """Map each layout column to the column that holds its raw text after normalization."""
    return {column: layout.text_column(column) for column in layout.columns}


@cache
def _build_count_columns(layout: RecordLayout) -> dict[str, Column]:
    text_columns = {
        layout.text_column(column): F.col(column) for column in layout.counts
    }
    return text_columns | {
        column: isolate_codegen(to_count(column)) for column in layout.counts
    }


@cache
def _build_date_columns(layout: RecordLayout) -> dict[str, Column]:
    def parse_date(column: str) -> Column:
        if layout.date_forms:
            return parse_date_with_formats(column, layout.date_forms)
        return to_date(column, F.col("dayfirst"))

    return {
        layout.date_column(column): isolate_codegen(parse_date(column))
        for column in layout.dates
    }
