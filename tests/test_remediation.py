"""Tests for issue status, remediation requests and SLA deadlines."""

from __future__ import annotations

import pytest

from auditloom.jobs.requests import apply_requests, build_request_report
from auditloom.operators import regulations
from auditloom.operators.issues import ISSUE_KEY, Findings, issues_by_application
from auditloom.operators.remediation import compute_deadlines
from auditloom.sources import tables
from tests.builders import (
    at,
    make_df,
    make_message,
    records,
    rule,
    run,
    store,
    validation_of,
    values,
)


@pytest.fixture(scope="module")
def findings(spark) -> Findings:
    staged_rows = records(
        dict(mfa_enabled="No"),
        dict(mfa_enabled="No", business_owner="Unlisted"),
        dict(application_id=None, business_owner="BEA", technology_owner="Unlisted"),
    )
    return Findings.of_newest_run(
        validation_of(spark, staged_rows, [run("r0"), run("r1")])
    )


def action(action_id: str, hours: float, status: str | None, **overrides) -> dict:
    defaults = dict(
        run_id="r1", rule_id="R009", application_id="APP-1", action_type="Remediate"
    )
    return (
        defaults
        | dict(action_id=action_id, initiated_at=at(hours), status=status)
        | overrides
    )


def test_issue_status_comes_from_its_latest_action_in_current_run(spark, findings):
    actions_df = make_df(
        spark,
        tables.REMEDIATION_ACTIONS,
        action("z", 1, "Open"),
        action("a", 2, "In Progress"),
        action("b", 2, "Closed"),
        action("c", 3, "Closed", application_id="APP-2", run_id="r0"),
        action("d", 4, "In Progress", application_id=None),
        action("e", 1, "Closed", rule_id="R001", application_id="<missing>"),
        action("f", 2, None, rule_id="R001", application_id="<missing>"),
    )
    issues_df = issues_by_application(findings, actions_df)
    assert values(issues_df, *ISSUE_KEY, "remediation_status") == [
        ("R001", "<missing>", "Open"),
        ("R009", "APP-1", "Closed"),
        ("R009", "APP-2", "Open"),
    ]
    regulation_rows = [dict(regulation_code="SOX", country="Here")] * 2 + [
        dict(regulation_code="sox")
    ]
    regulations_df = make_df(spark, tables.REGULATIONS, *regulation_rows)
    exposure_df = regulations.compute_exposure(
        regulations.count_by_scope(issues_df), regulations_df, "Here"
    )
    actual = values(exposure_df, "matches_active_dataset", "open_violation_count")
    assert actual == [(None, 0), (True, 4), (True, 4)]
    assert regulations.violations(issues_df, regulations_df).count() == 4


def test_requests_are_validated_independently_and_applied_once(
    spark, warehouse, findings
):
    # The email addresses are synthetic.
    contacts = [
        ("Bea", "z@example.test"),
        ("Bea", "b@example.test"),
        ("Tom", "t@example.test"),
    ]
    store(
        warehouse,
        tables.OWNER_CONTACTS,
        *(dict(owner_name=name, email=email) for name, email in contacts),
    )
    first_issue = dict(rule_id="R009", application_id="APP-1")
    requests_df = make_df(
        spark,
        tables.SERVICE_MESSAGES,
        *[make_message(1, "remediate", **first_issue)] * 2,
        make_message(2, "remediate", rule_id="R009", application_id="APP-2", run_id=""),
        make_message(
            3, "remediate", rule_id="R001", application_id="<missing>", run_id="r1"
        ),
        make_message(4, "ignore", **first_issue, note="Retiring soon"),
        make_message(5, "ignore", **first_issue, run_id="r0", note="Too late"),
        make_message(6, "ignore", rule_id="R009", application_id=""),
        make_message(7, "ignore") | {"payload": "?"},
        make_message(8, "review", **first_issue),
    )
    for _ in range(2):
        apply_requests(warehouse, findings, requests_df)

    columns = ("message_id", "outcome", "status", "notified_email", "note")
    assert values(build_request_report(warehouse), *columns) == [
        (1, "logged", "In Progress", "b@example.test", None),
        (2, "logged", "In Progress", "t@example.test", None),
        (3, "logged", "In Progress", None, None),
        (4, "logged", "Closed", None, "Retiring soon"),
        (5, "not_found", None, None, None),
        (6, "missing_key", None, None, None),
        (7, "missing_key", None, None, None),
    ]
    outbox_rows = values(warehouse.read(tables.NOTICE_OUTBOX), "message_id", "sla")
    assert outbox_rows == [(1, "24 hours"), (2, "24 hours")]
    issues_df = issues_by_application(
        findings, warehouse.read(tables.REMEDIATION_ACTIONS)
    )
    assert values(issues_df.filter("remediation_status = 'Closed'"), *ISSUE_KEY) == [
        ("R009", "APP-1")
    ]


def test_sla_is_measured_from_first_start_to_first_subsequent_close(spark):
    def make_close_action(application_id: str, hours: float) -> dict:
        return action(
            "close",
            hours,
            "Closed",
            application_id=application_id,
            action_type="Ignore",
        )

    start_actions = (
        action("start", 0, None, application_id=name)
        for name in ("met", "late", "overdue")
    )
    actions_df = make_df(
        spark,
        tables.REMEDIATION_ACTIONS,
        *start_actions,
        action("start", 0, None, application_id="running", rule_id="unknown"),
        action("start", 0, None, application_id=None),
        action("again", 20, None, application_id="late"),
        *map(
            make_close_action,
            ["met", "met", "late", "overdue", "never started"],
            [24, 30, 24.01, -1, 1],
        ),
    )
    registry_df = make_df(
        spark, tables.RULE_REGISTRY, rule("R009", "TRUE", severity="Critical")
    )
    states = values(
        compute_deadlines(actions_df, registry_df, now=at(48)),
        "application_id",
        "state",
    )
    assert states == [(name, name) for name in ("late", "met", "overdue", "running")]
