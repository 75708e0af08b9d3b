"""Tests for large rule registries, edge-case conditions and the test cases suggested in proposals."""

from __future__ import annotations

import json

from auditloom.operators import checks
from auditloom.operators.conditions import UNCOMPILABLE_REASON
from auditloom.operators.example_cases import run_suggested_tests
from auditloom.operators.trials import dry_run
from auditloom.sources import tables
from tests.builders import TODAY, make_df, records, rule, run, validation_of, values

NO_MFA = "mfa_enabled = 'No'"
DEEPLY_NESTED_CONDITION = "NOT " * 30_000 + NO_MFA


def test_large_registry_runs_valid_rules_and_logs_invalid_rules(spark, caplog):
    valid_rules = [rule(f"U{n}", f"privileged_access_count > {n}") for n in range(300)]
    invalid_rules = [rule(f"J{n}", f"no such thing {n}") for n in range(10_001)]
    staged = records({"privileged_access_count": "299"}, {})
    rules = [*valid_rules, *invalid_rules, invalid_rules[0] | dict(rule_id="K")]
    summary_df = validation_of(spark, staged, rules=rules).summary()
    failed_counts = dict(values(summary_df, "rule_id", "failed_count"))
    assert len(failed_counts) == 10_302 and sum(failed_counts.values()) == 301
    assert [failed_counts[f"U{n}"] for n in (1, 2, 298, 299)] == [2, 1, 1, 0]
    assert caplog.text.count("unusable rule") == 10_002


def test_multi_pass_validation_matches_single_pass(spark, monkeypatch):
    duplicate = {"application_id": "APP-1"}
    exception = {"policy_exception": "Yes"}
    staged = records({"mfa_enabled": "No"}, duplicate, exception)

    def run_validation() -> tuple[list, list]:
        validation = validation_of(spark, staged, [run(), run("r2", "empty")])
        return values(validation.summary()), values(
            validation.failures(), "rule_id", "record_id"
        )

    single_pass = run_validation()
    monkeypatch.setattr(checks, "CONDITIONS_PER_PASS", 2)
    assert run_validation() == single_pass and len(single_pass[1]) == 4


def test_uncompilable_condition_does_not_block_other_rules(spark):
    expressions = [
        DEEPLY_NESTED_CONDITION,
        "( " * 600 + NO_MFA + ")" * 600,
        f"((({NO_MFA}) OR ('((' = '))')))",
    ]
    rules = [rule(f"R{n}", expr) for n, expr in enumerate(expressions)]
    validation = validation_of(spark, records({"mfa_enabled": "No"}), rules=rules)
    expected = [("R0", 0, UNCOMPILABLE_REASON), ("R1", 1, None), ("R2", 1, None)]
    assert (
        values(validation.summary(), "rule_id", "failed_count", "unusable_reason")
        == expected
    )

    proposals = (row | dict(proposal_id=row["rule_id"], run_id="r1") for row in rules)
    proposals_df = make_df(spark, tables.RULE_PROPOSALS, *proposals)
    pending_df = proposals_df.select("proposal_id", "run_id", "expression")
    dry_run_df = dry_run(pending_df, validation.records, validation.runs)
    assert values(dry_run_df, "proposal_id", "matched_count", "reason") == expected


def test_supports_integer_literals_of_any_length(spark):
    big_int = "9" * 60
    expressions = [
        f"privileged_access_count < {big_int} AND -{big_int} < privileged_access_count",
        f"privileged_access_count IN ({big_int}, {'0' * 50}2)",
        f"{big_int} < {big_int}0 AND application_name = '{big_int}'",
        f"{big_int} != 0{big_int}",
    ]
    rules = [rule(f"R{n}", expr) for n, expr in enumerate(expressions)]
    summary_df = validation_of(
        spark, records({"application_name": big_int}), rules=rules
    ).summary()
    outcomes = values(summary_df, "rule_id", "failed_count", "unusable_reason")
    assert [row[1:] for row in outcomes] == [(1, None)] * 3 + [(0, None)]


def test_proposals_are_evaluated_against_their_suggested_tests(spark):
    def make_case(expected: object, **fields) -> dict:
        return dict(input=fields, expected=expected)

    valid_case = make_case("fail", mfa_enabled="No")
    malformed_cases = [
        7,
        None,
        json.dumps(valid_case),
        make_case("FAIL"),
        dict(input=[], expected="pass"),
    ]
    typed_case = make_case(
        "fail", privileged_access_count=2.7, audit_year=2026, dr_test_date="04-08-2026"
    )
    numeric_condition = "privileged_access_count = 2 AND audit_year = '2026'"
    date_condition = f"{numeric_condition} AND dr_test_date_dt > assessment_date"
    proposals = [
        (
            NO_MFA,
            json.dumps(
                [valid_case, make_case("pass"), make_case("pass", MFA_enabled="No")]
            ),
        ),
        (
            NO_MFA,
            json.dumps(
                [
                    *malformed_cases,
                    make_case("fail", mfa_enabled=["No"]),
                    valid_case,
                    make_case("fail"),
                ]
            ),
        ),
        (date_condition, json.dumps([typed_case])),
        ("app_status IS NULL", json.dumps([make_case("fail", app_status=True)])),
        (NO_MFA, json.dumps([valid_case]) + " and more"),
        (NO_MFA, json.dumps(valid_case)),
        (NO_MFA, None),
        ("reflect('x', 'y')", json.dumps([valid_case])),
        (None, "[]"),
    ]
    rows = (
        dict(proposal_id=str(n), expression=expression, suggested_tests=tests)
        for n, (expression, tests) in enumerate(proposals)
    )
    results_df = run_suggested_tests(
        make_df(spark, tables.RULE_PROPOSALS, *rows), TODAY, dayfirst=True
    )
    assert [row[1:] for row in values(results_df)] == [
        (3, [], "confirmed"),
        (3, [6, 8], "contradicted"),
        *[(1, [], "confirmed")] * 2,
        *[(0, [], "untested")] * 3,
        (1, [], "unusable"),
        (0, [], "unusable"),
    ]
