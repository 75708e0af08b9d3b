"""Tests for the validator, the upload job and the views over their results."""

from __future__ import annotations

import pytest
from auditloom.jobs.dashboard import Dashboard
from auditloom.jobs.seed import install_standard_rules
from auditloom.jobs.validate import EmptyStagingError, Validator
from auditloom.sources import tables
from tests.builders import TODAY, at, records, run, store, values

RESULT_TABLES = (
    tables.FINISHED_RUNS,
    tables.AUDIT_FAILURES,
    tables.IMPACTS,
    tables.RULE_SUMMARIES,
    tables.PREDICTIONS,
    tables.EVENTS,
)


@pytest.fixture
def ruled(warehouse):
    """Return a warehouse seeded with the standard rules and two reports that depend on APP-1."""
    install_standard_rules(warehouse)
    reports = (
        dict(report_id=report_id, application_id="APP-1") for report_id in ("P", "Q")
    )
    store(warehouse, tables.REPORT_CATALOG, *reports)
    return warehouse


def count_result_rows(warehouse) -> list[int]:
    return [warehouse.read(table).count() for table in RESULT_TABLES]


def test_validate_batch_raises_when_staging_is_empty(warehouse):
    with pytest.raises(EmptyStagingError):
        Validator(warehouse).validate_batch()


def test_interrupted_job_commits_nothing_and_rerun_is_idempotent(ruled):
    store(ruled, tables.AUDIT_RECORDS, *records({"mfa_enabled": "No"}, {}))
    store(ruled, tables.VALIDATION_RUNS, run("r1"), run("r2", "empty"))

    def interrupt_after_summaries(written_table: tables.Table) -> None:
        if written_table == tables.RULE_SUMMARIES:
            raise InterruptedError

    with pytest.raises(InterruptedError):
        Validator(ruled, on_progress=interrupt_after_summaries).validate_backlog()
    assert count_result_rows(ruled) == [0] * 6

    validator = Validator(ruled)
    for _ in range(2):
        validator.validate_backlog()
    assert count_result_rows(ruled) == [2, 1, 2, 32, 2, 2]
    failures_df = validator.findings("r1").failures()
    assert values(failures_df, "rule_id", "batch_id", "mfa_enabled") == [
        ("R009", "b1", "No")
    ]
    assert values(validator.batch_of("r1"), "record_id") == [1, 2]


def test_views_reflect_new_runs_and_support_named_parameters(spark, ruled):
    store(
        ruled,
        tables.AUDIT_RECORDS,
        *records({"mfa_enabled": "No"}, {"backup_enabled": "No"}),
    )
    dashboard = Dashboard(ruled).publish()
    commits_before = ruled.commits()
    assert dashboard.publish().sql("SELECT * FROM issues_by_application").isEmpty()
    assert ruled.commits() == commits_before and len(dashboard.view_names) == 11

    Validator(ruled).validate_batch(None, TODAY, dayfirst=True, run_timestamp=at(1))
    assert values(spark.table("apps_at_risk"), "report_id") == ["P", "Q"]
    query = "SELECT application_id FROM issues_by_application WHERE rule_id = :rule"
    assert values(dashboard.sql(query, rule="R011")) == ["APP-2"]
    assert dashboard.sql(query, rule="R011' OR '1'='1").isEmpty()
