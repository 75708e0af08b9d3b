"""Named queries for profiling, analytics and model training on the full history."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from auditloom.layout import AUDIT_LAYOUT
from auditloom.operators import learning, lifecycle, profiling
from auditloom.operators.conditions import EXPRESSION
from auditloom.operators.linkage import group_linked_applications
from auditloom.operators.outliers import detect_outliers
from auditloom.operators.root_causes import overrepresented_values
from auditloom.operators.validation import Validation
from auditloom.plans.inputs import Inputs
from auditloom.sources import tables

PREVIEW_FRACTION = 0.1

# Models are trained on data known before these cutoffs and evaluated on the rest.
FIX_TRAINING_CUTOFF = datetime(2026, 5, 1, tzinfo=timezone.utc)
APPROVAL_TRAINING_CUTOFF = datetime(2026, 4, 1, tzinfo=timezone.utc)


def root_cause_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the attribute value most over-represented among failures, per batch and failing rule."""
    return overrepresented_values(_load_latest_validation(spark, data_dir))


def quality_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pass rates by month, source system and quality dimension, with subtotals."""
    return profiling.build_scorecard(_load_latest_validation(spark, data_dir))


def rule_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pairs of rules that have failing records in common."""
    return profiling.compute_rule_overlap(_load_latest_validation(spark, data_dir))


def unusual_passing_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return records that pass all rules but have rare attribute values, most anomalous first."""
    return detect_outliers(_load_latest_validation(spark, data_dir).flagged())


def approx_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute null, blank and approximate distinct counts per audit column and month."""
    return profiling.column_profile(
        Inputs(spark, data_dir).records, AUDIT_LAYOUT.columns
    )


def approx_failing_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct applications failing each rule, per month and overall."""
    return profiling.estimate_failing_applications(
        Inputs(spark, data_dir).validation.failures()
    )


def sampled_pass_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the latest run's pass rates from a 10% random sample of its records."""
    inputs = Inputs(spark, data_dir)
    expression_rules = inputs.read(tables.RULE_REGISTRY).filter(
        F.col("rule_type") == EXPRESSION
    )
    _, latest_validation = inputs.validation_against(expression_rules).of_newest_run()
    return profiling.sampled_pass_rates(latest_validation, PREVIEW_FRACTION).drop(
        "run_id"
    )


def date_order_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether the dates in each run's batch contradict its configured day/month order."""
    inputs = Inputs(spark, data_dir)
    return profiling.count_date_order_evidence(
        inputs.records, inputs.read(tables.VALIDATION_RUNS)
    )


def issue_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return when each issue appeared, how many batches it persisted and when it was resolved."""
    return lifecycle.build_failure_episodes(Inputs(spark, data_dir).validation)


def remediation_effectiveness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of failures fixed by the next batch, per rule and action taken."""
    inputs = Inputs(spark, data_dir)
    actions = inputs.read(tables.REMEDIATION_ACTIONS)
    return lifecycle.compute_fix_rates(lifecycle.cases(inputs.validation, actions))


def duplicate_application_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group application IDs that are linked by shared names, across all batches."""
    return group_linked_applications(Inputs(spark, data_dir).records)


def fix_likelihood_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each recent failure is fixed by the next batch."""
    inputs = Inputs(spark, data_dir)
    actions = inputs.read(tables.REMEDIATION_ACTIONS)
    return learning.predict_fix_probability(
        inputs.validation, actions, FIX_TRAINING_CUTOFF
    )


def proposal_approval_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the approval probability of each pending or recently reviewed proposal."""
    proposals = Inputs(spark, data_dir).read(tables.RULE_PROPOSALS)
    return learning.predict_approval_probability(proposals, APPROVAL_TRAINING_CUTOFF)


def _load_latest_validation(spark: SparkSession, data_dir: str) -> Validation:
    return Inputs(spark, data_dir).validation.of_newest_run_per_batch()
