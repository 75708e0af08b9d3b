"""Tests for validating rule expressions before execution."""

from __future__ import annotations

from auditloom.operators.conditions import validate_rules
from auditloom.sources.tables import RULE_REGISTRY
from tests.builders import make_df, records, rule, validation_of, values

VALID_CONDITIONS = {
    "False": [],
    "CRITICALITY = 'High' and Not (mfa_enabled <> 'Yes')": [
        "criticality",
        "mfa_enabled",
    ],
    "audit_year NOT IN ('2025', '2026') OR audit_year IS NULL": ["audit_year"],
    "privileged_access_count<-1": ["privileged_access_count"],
    "open_high_vulnerabilities IN (1,2)": ["open_high_vulnerabilities"],
    "dr_test_date_dt > assessment_date": ["dr_test_date"],
    "app_status IS NOT\n DISTINCT FROM 'it''s criticality; -- (select'": ["app_status"],
    "((app_status = 'x') = (TRUE)) IS NOT NULL": ["app_status"],
}

# The injection attempts in this list are synthetic test inputs.
INVALID_CONDITIONS = [
    None,
    "",
    " \t",
    "audit_year",
    "criticality = 'High' AND",
    "(mfa_enabled = 'No'",
    "criticality = 'High",
    'criticality = "High"',
    "hosting_zone IS NULL",
    "batch_id = 'b1'",
    "audit_year = 2026",
    "privileged_access_count = '1'",
    "privileged_access_count > 1.5",
    "privileged_access_count + 1 > 2",
    "dr_test_date_dt > '2026-01-01'",
    "criticality IN ('High', 1)",
    "criticality IN ()",
    "criticality IN (app_status)",
    "criticality LIKE 'H%'",
    "length(criticality) > 3",
    "reflect('java.lang.Math', 'abs', 1) = '1'",
    "application_id IN (SELECT application_id FROM report_catalog)",
    "TRUE -- note",
    "TRUE; DROP TABLE rule_registry",
]


def get_screening_results(spark, *rules: dict) -> list[dict]:
    numbered_rules = (row | {"rule_id": f"{n:03d}"} for n, row in enumerate(rules))
    validated_df = validate_rules(make_df(spark, RULE_REGISTRY, *numbered_rules))
    return validated_df.orderBy("rule_id").toArrow().to_pylist()


def test_valid_conditions_list_referenced_columns(spark):
    rows = get_screening_results(spark, *(rule("", expr) for expr in VALID_CONDITIONS))
    assert {
        row["expression"]: row["columns_used"] for row in rows if row["usable"]
    } == VALID_CONDITIONS


def test_invalid_conditions_are_rejected_with_reason(spark):
    for row in get_screening_results(
        spark, *(rule("", expr) for expr in INVALID_CONDITIONS)
    ):
        assert (row["usable"], row["columns_used"]) == (False, []), row["expression"]
        assert row["reason"]


def test_uniqueness_rule_requires_single_column_name(spark):
    rules = [
        rule("", "application_name", rule_type="unique"),
        rule("", "application_name IS NULL", rule_type="unique"),
        rule("", "record_id", rule_type="unique"),
        rule("", "TRUE", rule_type="python"),
        rule("", "TRUE", rule_type=None),
    ]
    assert [row["usable"] for row in get_screening_results(spark, *rules)] == [
        True,
        False,
        False,
        False,
        False,
    ]


def test_valid_conditions_run_and_invalid_conditions_fail_no_records(spark):
    expressions = [*VALID_CONDITIONS, *INVALID_CONDITIONS]
    rules = [rule(f"{n:03d}", expr) for n, expr in enumerate(expressions)]
    summary_df = validation_of(spark, records({}), rules=rules).summary()
    failed_rule_ids = values(summary_df.filter("failed_count > 0"), "rule_id")
    assert summary_df.count() == len(expressions)
    assert failed_rule_ids == ["001", "007"]


def test_string_literals_follow_standard_sql_escaping(spark):
    names = ["it's", "a\\b", "end\\", "${system:user.name}", "100%"]
    literals = ("'" + name.replace("'", "''") + "'" for name in names)
    rules = [
        rule(name, f"application_name = {literal}")
        for name, literal in zip(names, literals)
    ]
    staged = records(*({"application_name": name} for name in names))
    failures_df = validation_of(spark, staged, rules=rules).failures()
    assert values(failures_df, "rule_id", "application_name") == sorted(
        zip(names, names)
    )
