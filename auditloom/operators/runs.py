"""Validation runs, each defined by a batch, an assessment date and a date parsing order."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from auditloom.functions.clock import to_utc_date
from auditloom.functions.ids import stable_id
from auditloom.functions.text import fill_null
from auditloom.operators.relational import last_per_group

RUN_TAGS = ("run_id", "batch_id", "run_timestamp")

# Runs with the same values in these columns produce the same results.
RUN_SETTING_COLUMNS = ("batch_id", "assessment_date", "dayfirst")

_RECENCY_ORDER = ("run_timestamp", "run_id")


def with_defaults(runs: DataFrame) -> DataFrame:
    """Default a null `assessment_date` to the run's UTC date and a null `dayfirst` to False."""
    return runs.select(
        *RUN_TAGS,
        F.coalesce("assessment_date", to_utc_date("run_timestamp")).alias(
            "assessment_date"
        ),
        fill_null("dayfirst", False).alias("dayfirst"),
    )


def arrival_run_id() -> Column:
    """Return the deterministic ID of a batch's arrival run, derived only from `batch_id`."""
    return stable_id("run", "batch_id")


def build_arrival_runs(
    batches: DataFrame,
    arrived_at_col: str,
    dayfirst: bool,
    assessment_date: date | None = None,
) -> DataFrame:
    """Build the single run that is triggered by each batch's arrival."""
    return batches.select(
        arrival_run_id().alias("run_id"),
        "batch_id",
        F.col(arrived_at_col).alias("run_timestamp"),
        F.lit(assessment_date).cast("date").alias("assessment_date"),
        F.lit(dayfirst).alias("dayfirst"),
    )


def newest_run(runs: DataFrame) -> DataFrame:
    """Return the latest run across all batches as a single-row DataFrame."""
    return runs.orderBy(*map(F.desc, _RECENCY_ORDER)).limit(1)


def get_latest_run_id(runs: DataFrame) -> str | None:
    """Return the ID of the latest run, or None if there are no runs."""
    latest_run = newest_run(runs).select("run_id").first()
    return latest_run.run_id if latest_run else None


def get_latest_run_per_batch(runs: DataFrame) -> DataFrame:
    """Return the latest run for each batch."""
    return last_per_group(runs, ["batch_id"], _RECENCY_ORDER)
