"""Test named queries against hand-computed results for six records, two rules and three reports."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from auditloom.plans import discover_queries
from auditloom.sources import tables
from tests.builders import at, make_df, make_message, records, rule, run, values

JULY_BATCH = dict(batch_id="old", loaded_at=at(-240))
EXPIRED_EXCEPTION = dict(policy_exception="Yes", exception_expiry_date="01-08-2026")
CRITICAL_WITHOUT_DR_TEST = dict(criticality="Critical", dr_test_completed="No")
CATALOG_TARGET = dict(target_table="report_catalog", join_key="application_id")


def report(
    report_id: str, consumers: str | None, fields: str, *app_numbers: int
) -> list[dict]:
    base_row = dict(report_id=report_id, consumers=consumers, data_fields_used=fields)
    return [
        base_row | dict(application_id=f"APP-{app_number}")
        for app_number in app_numbers
    ]


def action(run_id: str, app_number: int, action_type: str, status: str) -> dict:
    issue_key = dict(run_id=run_id, rule_id="R001", application_id=f"APP-{app_number}")
    details = dict(
        action_id=run_id, action_type=action_type, status=status, initiated_at=at(2)
    )
    return issue_key | details


def proposal(proposal_id: str, status: str, hours: int, **details) -> dict:
    return (
        dict(proposal_id=proposal_id, status=status, created_at=at(hours), source="x")
        | details
    )


INPUTS = [
    (
        tables.AUDIT_RECORDS,
        records(
            JULY_BATCH | dict(mfa_enabled="No"),
            JULY_BATCH | dict(mfa_enabled="No"),
            dict(application_id="APP-1", dr_test_date="13-08-2026"),
            dict(application_id="APP-2", mfa_enabled="No", backup_enabled="No"),
            CRITICAL_WITHOUT_DR_TEST
            | dict(application_id=" APP-2", application_name="Other"),
            EXPIRED_EXCEPTION
            | dict(application_id="APP-3", mfa_enabled="yes", regulatory_scope="RBI"),
        ),
    ),
    (tables.VALIDATION_RUNS, [run("r0", "old", -230, dayfirst=False), run()]),
    (
        tables.RULE_REGISTRY,
        [
            rule(
                "R001",
                "mfa_enabled != 'Yes'",
                severity="Critical",
                dimension="Security",
            ),
            rule(
                "R002",
                "backup_enabled = 'No'",
                severity="Medium",
                dimension="Resilience",
            ),
        ],
    ),
    (
        tables.IMPACT_MAPPINGS,
        [
            CATALOG_TARGET
            | dict(mapping_name="mfa", trigger_rule_ids=["R001"], severity="Critical"),
            CATALOG_TARGET | dict(mapping_name="backup", trigger_rule_ids=["R002"]),
        ],
    ),
    (
        tables.REPORT_CATALOG,
        report("P", "Board; Audit", "mfa_enabled", 1, 2)
        + report("Q", "Audit", "backup_enabled; mfa_enabled", 2, 3)
        + report("S", None, "mfa_enabled", 1),
    ),
    (
        tables.REGULATIONS,
        [
            dict(regulation_code="SOX", country="United States"),
            dict(regulation_code="RBI"),
        ],
    ),
    (
        tables.REMEDIATION_ACTIONS,
        [
            action("r0", 1, "Remediate", "In Progress"),
            action("r1", 3, "Ignore", "Closed"),
        ],
    ),
    (
        tables.RULE_PROPOSALS,
        [
            proposal("p1", "rejected", -5, rule_name="Old", confidence=1.0),
            proposal("p2", "pending", -3, expression="policy_exception = 'Yes'"),
            proposal("p3", "pending", -4, rule_name="New", confidence=0.85),
        ],
    ),
    (
        tables.SERVICE_MESSAGES,
        [
            make_message(1, "ignore", 3, rule_id="R002", application_id="APP-2"),
            make_message(2, "remediate", 3, rule_id="R001", application_id="APP-3"),
            make_message(3, "review", 3, proposal_id="p2", decision="approve"),
        ],
    ),
    (tables.MODEL_REPLIES, []),
    (tables.OWNER_CONTACTS, []),
]

EXPECTED_HISTORY = [
    (at(-230), "Validation Run", "Run r0: 50% avg pass rate, 2 failed records"),
    (at(-5), "AI Proposal (x)", "Old -- confidence 1"),
    (at(-4), "AI Proposal (x)", "New -- confidence 0.85"),
    (at(-3), "AI Proposal (x)", None),
    (at(1), "Validation Run", "Run r1: 62.5% avg pass rate, 3 failed records"),
]

# Query name -> (space-separated columns to compare, or "" for all; expected rows in order).
EXPECTED = {
    "duplicate_keys": ("", [(4, "b1", "APP-2", 2, 2), (5, "b1", "APP-2", 2, 2)]),
    "invalid_flag_values": ("", [("b1", "mfa_enabled", "yes", 1)]),
    "date_control_checks": (
        "record_id check_name reason days_off",
        [
            (3, "future_test", "future", 10),
            (5, "recovery_test", "not_completed", None),
            (6, "exception_expiry", "expired", 2),
        ],
    ),
    "table_assertions": ("", [("b1", *[False] * 4), ("old", *[True] * 4)]),
    "date_order_check": (
        "",
        [("r0", "old", False, 8, 0, True), ("r1", "b1", True, 16, 0, False)],
    ),
    "target_lookup": (
        "report_id application_id",
        [("P", "APP-2"), ("Q", "APP-2"), ("Q", "APP-3")],
    ),
    "report_risk_ranking": (
        "",
        [
            ("P", 2, 2, 1, 1, 0.5, ["R001", "R002"]),
            ("Q", 1, 2, 2, 2, 1.0, ["R001", "R002"]),
            ("S", 3, 1, 0, 0, 0.0, []),
        ],
    ),
    "consumer_exposure": ("", [("Audit", 2, 1, 2, 1), ("Board", 1, 1, 2, 1)]),
    "report_field_exposure": (
        "",
        [
            ("P", "mfa_enabled", 1, ["R001"]),
            ("Q", "backup_enabled", 1, ["R002"]),
            ("Q", "mfa_enabled", 2, ["R001"]),
        ],
    ),
    "quality_scorecard": (
        "level month dimension checks failed_checks",
        [
            (0, None, None, 12, 5),
            (1, "2026-07", None, 4, 2),
            (1, "2026-08", None, 8, 3),
            (2, "2026-07", None, 4, 2),
            (2, "2026-08", None, 8, 3),
            (3, "2026-07", "Resilience", 2, 0),
            (3, "2026-07", "Security", 2, 2),
            (3, "2026-08", "Resilience", 4, 1),
            (3, "2026-08", "Security", 4, 2),
        ],
    ),
    "remediation_effectiveness": (
        "",
        [("R001", "None", 1, 0, 0.0, 0.75), ("R001", "Remediate", 1, 1, 1.0, 0.75)],
    ),
    "dashboard_overview": (
        "",
        [("b1", "apps.csv", 4, 62.5, 92.5, 30.0, 3, 2, 1, 1, 2, 1)],
    ),
    "overview_top_lists": (
        "",
        [
            *(
                ("history", n, *event[1:])
                for n, event in enumerate(EXPECTED_HISTORY[::-1], start=1)
            ),
            ("impacts", 1, "P", "APP-2"),
            ("impacts", 2, "Q", "APP-2"),
            ("impacts", 3, "Q", "APP-3"),
            ("impacts", 4, "P", "APP-2"),
            ("impacts", 5, "Q", "APP-2"),
            ("issues", 1, "R001", "APP-2"),
            ("issues", 2, "R001", "APP-3"),
            ("issues", 3, "R002", "APP-2"),
            ("regulations", 1, "SOX", "2"),
            ("regulations", 2, "RBI", "0"),
        ],
    ),
    "activity_log": ("event_time event_type description", EXPECTED_HISTORY),
    "proposal_queue": (
        "proposal_id position is_latest",
        [("p1", 1, False), ("p2", 1, True), ("p3", 2, False)],
    ),
    "issues_with_status": (
        "rule_id position failed_count pass_percentage remediation_status last_action_type",
        [("R001", 1, 2, 50.0, "Closed", "Ignore"), ("R002", 2, 1, 75.0, "Open", None)],
    ),
    "act_and_refresh_exposure": ("", [("RBI", 0, 1, 0, 1), ("SOX", 2, 1, 1, 0)]),
    "approve_and_revalidate": (
        "rule_id is_new failed_count score_before score_after",
        [
            ("R001", False, 2, 62.5, 66.67),
            ("R002", False, 1, 62.5, 66.67),
            ("R003", True, 1, 62.5, 66.67),
        ],
    ),
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("example")
    queries = discover_queries()
    for table, rows in INPUTS:
        make_df(spark, table, *rows).coalesce(1).write.parquet(
            f"{data_dir}/{table.name}.parquet"
        )

    def run_query(name: str) -> list:
        return values(queries[name](spark, str(data_dir)), *EXPECTED[name][0].split())

    with ThreadPoolExecutor(4) as executor:
        yield {name: executor.submit(run_query, name) for name in EXPECTED}


@pytest.mark.parametrize("name", EXPECTED)
def test_query_returns_expected_rows(name, results):
    assert results[name].result() == EXPECTED[name][1]
