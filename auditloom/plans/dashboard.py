"""Named queries for the dashboard: scores, issues, regulations and the overview page."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from auditloom.jobs.dashboard import Dashboard
from auditloom.jobs.ingest import register_staged_batches
from auditloom.jobs.validate import Validator
from auditloom.operators import datasets, issues, overview, regulations, scoring
from auditloom.operators.impact import applications_at_risk
from auditloom.operators.relational import union_all
from auditloom.plans.inputs import VALIDATOR_TABLES, Inputs
from auditloom.session import checkpoint
from auditloom.sources import tables


def confidence_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data quality trend: the confidence score and rule counts for each run."""
    return scoring.confidence_trend(_compute_scores(Inputs(spark, data_dir)))


def projected_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each run's score, assuming its failures are fixed at the typical rates."""
    scores = _compute_scores(Inputs(spark, data_dir))
    return scores.select(
        "run_id", "batch_id", "confidence_score", "projected_score", "improvement"
    )


def score_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each run's post-remediation score: the model's if plausible, else the projection."""
    inputs = Inputs(spark, data_dir)
    return scoring.with_predictions(
        _compute_scores(inputs), inputs.read(tables.MODEL_REPLIES)
    ).select(
        "run_id",
        "batch_id",
        "confidence_score",
        "predicted_score",
        "basis",
        "model_rationale",
    )


def confidence_pre_post(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each batch's latest measured score with its predicted post-remediation score."""
    inputs = Inputs(spark, data_dir)
    scores = scoring.compute_run_scores(
        inputs.validation.of_newest_run_per_batch().summary()
    )
    return scoring.compare_measured_and_predicted_scores(
        scores, inputs.read(tables.MODEL_REPLIES)
    )


def activity_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine validation runs and rule proposals into a single event log."""
    inputs = Inputs(spark, data_dir)
    return overview.activity_log(
        _compute_scores(inputs), inputs.read(tables.RULE_PROPOSALS)
    )


def issue_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the latest run's failing rules and failures by severity."""
    return issues.summarise_by_severity(Inputs(spark, data_dir).findings)


def issues_with_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the latest run's failing rules by descending failure count, with their latest action."""
    inputs = Inputs(spark, data_dir)
    actions = inputs.findings.own(inputs.read(tables.REMEDIATION_ACTIONS))
    return issues.with_rule_status(issues.rank_failing_rules(inputs.findings), actions)


def issues_by_application(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one issue per failing rule and application in the latest run."""
    return Inputs(spark, data_dir).issues


def issue_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count open and closed issues in three severity buckets, with totals."""
    return issues.count_by_bucket(Inputs(spark, data_dir).issues)


def issue_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate five issue filters in one pass, returning a row per filter and matching issue."""
    inputs = Inputs(spark, data_dir)
    filters = {
        "by_severity": issues.build_issue_filter(severity="High"),
        "by_rule": issues.build_issue_filter(rule_id="R009", run_id=""),
        "by_application": issues.build_issue_filter(
            rule_id="R002", application_id="APP-00000000", run_id=inputs.findings.run_id
        ),
        "other_run": issues.build_issue_filter(rule_id="R009", run_id="no-such-run"),
        "quoted": issues.build_issue_filter(rule_id="R009' OR '1'='1"),
    }
    matches = F.array_compact(
        F.array(*(F.when(predicate, name) for name, predicate in filters.items()))
    )
    return inputs.issues.select(
        F.explode(matches).alias("lookup"),
        *issues.ISSUE_KEY,
        "application_name",
        "severity",
        "remediation_status",
    )


def regulation_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the open issues that risk violating an external regulation."""
    inputs = Inputs(spark, data_dir)
    return regulations.violations(inputs.issues, inputs.read(tables.REGULATIONS))


def regulation_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each regulation with its open violations and whether it applies to the active dataset."""
    inputs = Inputs(spark, data_dir)
    return _compute_exposure(inputs, regulations.count_by_scope(inputs.issues))


def dashboard_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return headline metrics: the active dataset, its scores, and issue and regulation totals."""
    inputs = Inputs(spark, data_dir)
    validation = inputs.validation.of_batch(
        datasets.get_latest_batch_id(inputs.records)
    )
    scores = scoring.compare_measured_and_predicted_scores(
        scoring.compute_run_scores(validation.of_newest_run()[1].summary()),
        inputs.read(tables.MODEL_REPLIES),
    )
    scope_counts = checkpoint(regulations.count_by_scope(inputs.issues))
    dataset = datasets.build_registry_from_staging(validation.records)
    return overview.build_headline_metrics(
        dataset, scores, scope_counts, _compute_exposure(inputs, scope_counts)
    )


def overview_top_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top-N panels for issues, regulations, downstream impact and recent activity."""
    inputs = Inputs(spark, data_dir)
    recent_runs = overview.get_recent_runs(
        inputs.validation.runs, overview.PANEL_SIZES["history"]
    )
    scores = scoring.compute_run_scores(
        inputs.validation.of_runs(recent_runs).summary()
    )
    findings = inputs.findings.checkpointed()
    issues_df = issues.issues_by_application(
        findings, inputs.read(tables.REMEDIATION_ACTIONS)
    )
    return overview.build_top_panels(
        issues.failing_applications(findings),
        _compute_exposure(inputs, regulations.count_by_scope(issues_df)),
        applications_at_risk(inputs.impact_of(findings.failures())),
        overview.activity_log(scores, inputs.read(tables.RULE_PROPOSALS)),
    )


def publish_dashboard_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the results of all runs, publish the views, and query each view's row count with SQL."""
    warehouse = Inputs(spark, data_dir).warehouse(
        *VALIDATOR_TABLES,
        tables.AUDIT_RECORDS,
        tables.VALIDATION_RUNS,
        tables.REMEDIATION_ACTIONS,
        tables.REGULATIONS,
        tables.RULE_PROPOSALS,
        tables.MODEL_REPLIES,
    )
    register_staged_batches(warehouse)
    Validator(warehouse).validate_backlog()
    dashboard = Dashboard(warehouse).publish()
    count_sql = (
        "SELECT :view AS view_name, count(*) AS row_count FROM IDENTIFIER(:view)"
    )
    return union_all(
        dashboard.sql(count_sql, view=name) for name in dashboard.view_names
    )


def _compute_scores(inputs: Inputs) -> DataFrame:
    return scoring.compute_run_scores(inputs.validation.summary())


def _compute_exposure(inputs: Inputs, scope_counts: DataFrame) -> DataFrame:
    region = None if inputs.records.isEmpty() else datasets.DEFAULT_REGION
    return regulations.compute_exposure(
        scope_counts, inputs.read(tables.REGULATIONS), region
    )
