"""Named queries that trace failures and drift to downstream reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from auditloom.operators import drift, impact
from auditloom.operators.issues import get_unresolved_failures
from auditloom.plans.inputs import Inputs
from auditloom.sources.tables import IMPACT_MAPPINGS, REMEDIATION_ACTIONS


def target_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the failures of all runs to the reports that depend on the failing applications."""
    inputs = Inputs(spark, data_dir)
    return inputs.impact_of(inputs.validation.failures()).drop("target_table")


def apps_at_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the applications and reports at risk from failures in the latest run."""
    inputs = Inputs(spark, data_dir)
    return impact.applications_at_risk(inputs.impact_of(inputs.findings.failures()))


def target_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the catalog rows that reference an application with failures in the latest run."""
    inputs = Inputs(spark, data_dir)
    return impact.filter_to_failing_keys(
        inputs.catalog, inputs.findings.failures()
    ).select(
        "report_id",
        "application_id",
        "report_name",
        "report_owner_team",
        "report_status",
        "last_generated_at",
    )


def report_risk_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all reports by their number of at-risk applications in the latest run."""
    inputs = Inputs(spark, data_dir)
    mappings = inputs.read(IMPACT_MAPPINGS)
    return impact.rank_reports(inputs.findings.failures(), mappings, inputs.catalog)


def consumer_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each report consumer's exposure to unresolved issues."""
    inputs = Inputs(spark, data_dir)
    unresolved_failures = get_unresolved_failures(
        inputs.findings, inputs.read(REMEDIATION_ACTIONS)
    )
    return impact.consumer_exposure(
        unresolved_failures, inputs.read(IMPACT_MAPPINGS), inputs.catalog
    )


def report_field_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the latest run's failing applications by report and source field."""
    inputs = Inputs(spark, data_dir)
    rules = inputs.validation.rules.rules
    return impact.compute_field_exposure(
        inputs.findings.failures(), rules, inputs.catalog
    )


def target_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged records whose application is missing from the report catalog."""
    inputs = Inputs(spark, data_dir)
    drifted_df = drift.drifted_records(inputs.records, inputs.catalog)
    return drifted_df.select("record_id", "batch_id", "application_id")


def drift_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise drift per batch and mapping, and flag whether to propose an existence rule."""
    inputs = Inputs(spark, data_dir)
    return drift.summarise_drift(
        inputs.records, inputs.read(IMPACT_MAPPINGS), inputs.catalog
    )
