"""Reporting views, registered as temporary views for dashboards to query with SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame

from auditloom.jobs.validate import Validator
from auditloom.operators import issues, regulations, scoring
from auditloom.operators.datasets import get_active_dataset
from auditloom.operators.impact import applications_at_risk
from auditloom.operators.overview import activity_log
from auditloom.sources import tables
from auditloom.sources.warehouse import Warehouse

RESULT_TABLES = (
    tables.DATASETS,
    tables.FINISHED_RUNS,
    tables.AUDIT_FAILURES,
    tables.IMPACTS,
    tables.RULE_SUMMARIES,
    tables.PREDICTIONS,
)


class Dashboard:
    """Manages 11 temporary views over a warehouse's result, log and lookup tables."""

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse
        self.view_names: list[str] = []
        self._commits_shown: list[str] | None = None

    def publish(self) -> Dashboard:
        """Create missing result tables, register the views and refresh them after each commit."""
        self.warehouse.create(*RESULT_TABLES)
        self.warehouse.after_each_commit("dashboard", self.refresh)
        self.refresh()
        return self

    def sql(self, query: str, /, **parameters: object) -> DataFrame:
        """Query the views with ``:name`` parameters, picking up commits from other processes."""
        self.refresh()
        return self.warehouse.spark.sql(query, args=parameters)

    def refresh(self) -> None:
        """Re-register the views if the warehouse's commits changed since the last refresh."""
        commits = self.warehouse.commits()
        if commits != self._commits_shown:
            views = self._views()
            for name, df in views.items():
                df.createOrReplaceTempView(name)
            self.view_names, self._commits_shown = list(views), commits

    def _views(self) -> dict[str, DataFrame]:
        read = self.warehouse.read
        validator = Validator(self.warehouse)
        findings = validator.findings()
        impact_df = validator.results_of(findings.run_id, tables.IMPACTS)
        scores_df = scoring.compute_run_scores(read(tables.RULE_SUMMARIES))
        actions_df = read(tables.REMEDIATION_ACTIONS)
        regulations_df = read(tables.REGULATIONS)
        failing_rules_df = issues.rank_failing_rules(findings)
        app_issues_df = issues.issues_by_application(findings, actions_df)
        scope_counts_df = regulations.count_by_scope(app_issues_df)
        dataset_df = get_active_dataset(read(tables.DATASETS))
        active_dataset = dataset_df.first()
        return {
            "confidence_trend": scoring.confidence_trend(scores_df),
            "confidence_pre_post": scoring.compare_measured_and_predicted_scores(
                scores_df, read(tables.MODEL_REPLIES)
            ),
            "activity_log": activity_log(scores_df, read(tables.RULE_PROPOSALS)),
            "dataset_summary": dataset_df,
            "issue_overview": issues.summarise_by_severity(findings),
            "issues_detail": failing_rules_df,
            "issues_with_status": issues.with_rule_status(
                failing_rules_df, findings.own(actions_df)
            ),
            "issues_by_application": app_issues_df,
            "apps_at_risk": applications_at_risk(impact_df),
            "regulation_violations": regulations.violations(
                app_issues_df, regulations_df
            ),
            "regulation_exposure": regulations.compute_exposure(
                scope_counts_df,
                regulations_df,
                active_dataset and active_dataset.region,
            ),
        }
