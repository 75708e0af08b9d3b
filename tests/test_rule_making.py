"""Tests for promoting model proposals to active rules. The model and its replies are synthetic."""

from __future__ import annotations

import json
import threading
import time

import pytest
from auditloom.jobs.review import apply_reviews
from auditloom.jobs.seed import install_standard_rules
from auditloom.operators.outliers import detect_outliers
from auditloom.operators.trials import select_by_greedy_coverage, dry_run
from auditloom.sources import tables
from tests.builders import (
    make_df,
    make_message,
    records,
    rule,
    run,
    store,
    validation_of,
    values,
)

NO_MFA = "mfa_enabled = 'No'"
RETIRED = "app_status = 'Retired'"
LOW = "criticality = 'Low'"


def proposal(proposal_id: str, expression: str | None, **overrides) -> dict:
    defaults = dict(
        proposal_id=proposal_id, expression=expression, status="pending", run_id="r1"
    )
    return defaults | overrides


def test_applies_first_decision_and_assigns_sequential_ids_to_approved_proposals(
    spark, warehouse
):
    store(
        warehouse,
        tables.RULE_REGISTRY,
        *(rule(rule_id, "FALSE") for rule_id in ("R998", "X2000")),
    )
    proposals = [
        proposal("a", NO_MFA),
        proposal("b", None, severity=""),
        proposal("c", LOW),
    ]
    store(
        warehouse,
        tables.RULE_PROPOSALS,
        *proposals,
        proposal("d", LOW, status="rejected"),
    )
    commits_before = warehouse.commits()
    decisions_df = make_df(
        spark,
        tables.SERVICE_MESSAGES,
        make_message(1, "review", 1, proposal_id="a", decision="skip"),
        make_message(
            2, "review", 3, proposal_id="a", decision="approve", reviewer=" Kim "
        ),
        make_message(3, "review", 3, proposal_id="a", decision="reject"),
        make_message(4, "review", 2, proposal_id="b", decision="approve", reviewer=" "),
        make_message(5, "review", 1, proposal_id="c", decision="reject"),
        make_message(6, "review", 1, proposal_id="d", decision="approve"),
        make_message(7, "review", 1, proposal_id="unknown", decision="approve"),
    )
    for _ in range(2):
        apply_reviews(warehouse, decisions_df)

    columns = ("proposal_id", "status", "reviewed_by", "approved_rule_id")
    assert values(warehouse.read(tables.RULE_PROPOSALS), *columns) == [
        ("a", "approved", "Kim", "R1000"),
        ("b", "approved", "unknown", "R999"),
        ("c", "rejected", "unknown", None),
        ("d", "rejected", None, None),
    ]
    promoted_df = warehouse.read(tables.RULE_REGISTRY).filter("proposal_id IS NOT NULL")
    expected = [("R1000", NO_MFA, "High"), ("R999", None, "High")]
    assert values(promoted_df, "rule_id", "expression", "severity") == expected
    assert warehouse.read(tables.RULE_REGISTRY, as_of=commits_before[-1]).count() == 2
    assert len(warehouse.commits()) == len(commits_before) + 1


@pytest.mark.parametrize("per_pass", [2, 250])
def test_dry_run_and_greedy_selection_are_independent_of_pass_size(spark, per_pass):
    retired = dict(app_status="Retired")
    low = dict(criticality="Low")
    staged_rows = records(
        retired | low, retired | low, retired, low, dict(mfa_enabled="No") | low, {}
    )
    validation = validation_of(spark, staged_rows, rules=[rule("R1", NO_MFA)])
    expressions = [RETIRED, LOW, LOW, NO_MFA, "app_status = (", None]
    proposals = [
        proposal(f"p{i}", expression) for i, expression in enumerate(expressions)
    ]
    pending_df = make_df(
        spark, tables.RULE_PROPOSALS, *proposals, proposal("q", LOW, run_id=None)
    )
    pending_df = pending_df.select("proposal_id", "run_id", "expression")

    dry_run_df = dry_run(
        pending_df, validation.records, validation.runs, per_pass=per_pass
    )
    assert values(
        dry_run_df, "proposal_id", "usable", "total_records", "matched_count"
    ) == [
        ("p0", True, 6, 3),
        ("p1", True, 6, 4),
        ("p2", True, 6, 4),
        ("p3", True, 6, 1),
        ("p4", False, 6, 0),
        ("p5", False, 6, 0),
        ("q", True, 0, 0),
    ]
    selected_df = select_by_greedy_coverage(validation, pending_df, per_pass=per_pass)
    assert values(selected_df) == [(1, RETIRED, "p0", 3, 4), (2, LOW, "p1", 1, 5)]


def test_detects_injected_outliers_among_passing_records(spark):
    rows = [dict(application_id=f"APP-{i:04d}") for i in range(400)]
    without_evidence = dict(evidence_submitted="No", evidence_submission_date=None)
    for row in rows[200:]:
        row |= without_evidence
    rows[0] |= dict(audit_year="1926", privileged_access_count="900")
    rows[1] |= dict(evidence_submission_date=None)
    rows[2] |= dict(business_owner="N/A", mfa_enabled="No")
    validation = validation_of(spark, records(*rows), rules=[rule("R1", NO_MFA)])
    outliers = values(
        detect_outliers(validation.flagged()), "position", "record_id", "column_name"
    )
    assert outliers == [(1, 1, "audit_year"), (2, 2, "evidence_submission_date")]
