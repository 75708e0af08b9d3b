"""Tests for rule-based record validation and run scoring."""

from __future__ import annotations

from dataclasses import replace
from datetime import date

import pandas as pd
import pytest
from pyspark.sql import functions as F

from auditloom.operators import rules as rule_sets
from auditloom.operators.checks import Condition, ExistsIn, Unique
from auditloom.operators.custom_checks import run_custom_checks
from auditloom.operators.issues import Findings, count_by_bucket, issues_by_application
from auditloom.operators.relational import create_local_df
from auditloom.operators.rules import Rule, RuleSet
from auditloom.operators.scoring import compute_run_scores
from auditloom.operators.validation import summarise_table
from auditloom.sources import tables
from tests.builders import make_df, records, rule, run, validation_of, values

EXPIRED_EXCEPTION = dict(policy_exception="Yes", exception_expiry_date="02-08-2026")
FAILED_CONTROLS = dict.fromkeys(
    [
        "evidence_submitted",
        "access_review_completed",
        "privileged_access_approved",
        "mfa_enabled",
        "encryption_at_rest",
        "backup_enabled",
        "dr_test_completed",
    ],
    "No",
)

# Field overrides for otherwise valid records, paired with the standard rule IDs expected to fail.
VIOLATION_CASES = [
    *[({}, "")] * 10,
    (dict(application_id=None), "R001"),
    (dict(application_id="APP-TWICE"), "R002"),
    (dict(application_id="APP-TWICE", application_name="Other"), "R002"),
    (dict(business_owner=None), "R003"),
    (dict(criticality="Severe"), "R004"),
    (dict(criticality="critical"), "R004"),
    (dict(policy_exception="Maybe"), "R005"),
    (dict(evidence_submitted="No"), "R006"),
    (dict(access_review_completed="No"), "R007"),
    (dict(privileged_access_approved="No"), "R008"),
    (dict(mfa_enabled="No"), "R009"),
    (dict(encryption_at_rest="No", backup_enabled="No", criticality="Low"), "R010"),
    (dict(backup_enabled="No"), "R011"),
    (dict(criticality="Critical", dr_test_completed="No"), "R012"),
    (dict(open_high_vulnerabilities="3"), "R013"),
    (EXPIRED_EXCEPTION, "R014"),
    (dict(policy_exception="Yes"), "R014"),
    (dict(dr_test_date="04-08-2026"), "R015"),
    (dict(encryption_at_rest="No", data_classification="Public"), "R016"),
    (
        FAILED_CONTROLS
        | EXPIRED_EXCEPTION
        | dict(criticality="Critical", technology_owner=""),
        "R003 R006 R007 R008 R009 R010 R011 R012 R014",
    ),
    (dict(mfa_enabled="No", backup_enabled="No"), "R009 R011"),
]

EDGE_CASES = [
    (dict(application_id=None), "R001"),
    (dict(application_id=None), "R001"),
    (dict(application_id=" "), ""),
    (dict(application_id=" "), ""),
    (dict(application_id="APP-X"), "R002"),
    (dict(application_id="\tAPP-X\u00a0"), "R002"),
    (dict(application_id="app-x"), ""),
    (dict(business_owner=" "), ""),
    (dict(criticality=None), "R004"),
    (dict(mfa_enabled=None), "R005 R009"),
    (dict(privileged_access_count="Two", privileged_access_approved="No"), ""),
    (dict(privileged_access_count="0.9", privileged_access_approved="No"), ""),
    (dict(open_high_vulnerabilities="-1"), ""),
    (dict(criticality="Critical", dr_test_date="31-06-2026"), "R012"),
    (
        dict(
            policy_exception="Yes",
            exception_expiry_date="3-8-2026",
            dr_test_date="2026-08-03",
        ),
        "",
    ),
]


@pytest.fixture(scope="module")
def planted(spark):
    return validation_of(
        spark, records(*(overrides for overrides, _ in VIOLATION_CASES))
    )


@pytest.mark.parametrize(
    "cases", [VIOLATION_CASES, EDGE_CASES], ids=["planted", "edges"]
)
def test_records_fail_exactly_the_expected_rules(spark, cases):
    validation = validation_of(spark, records(*(overrides for overrides, _ in cases)))
    expected = [
        (n, rule_id)
        for n, (_, ids) in enumerate(cases, start=1)
        for rule_id in ids.split()
    ]
    assert values(validation.failures(), "record_id", "rule_id") == expected


def test_violation_batch_has_expected_scores_and_issue_counts(spark, planted):
    scores_df = compute_run_scores(planted.summary())
    assert values(scores_df, "confidence_score", "projected_score") == [(93.95, 98.67)]
    no_actions_df = make_df(spark, tables.REMEDIATION_ACTIONS)
    buckets_df = count_by_bucket(
        issues_by_application(Findings.of_newest_run(planted), no_actions_df)
    )
    expected = {"critical": 20, "warning": 9, "info": 0, "total": 29}
    assert dict(values(buckets_df, "bucket", "open_issues")) == expected


def test_summary_matches_failure_rows_after_repartitioning(planted):
    repartitioned = replace(planted, records=planted.records.repartition(5))
    assert values(repartitioned.summary_of(repartitioned.failures())) == values(
        planted.summary()
    )


def test_each_run_uses_its_own_date_order_and_assessment_date(spark):
    runs = [
        run("day-first"),
        run("month-first-by-default", dayfirst=None),
        run("just-before-midnight", hours=24 * 29 - 0.01),
        run("at-midnight", hours=24 * 29),
        run("assessed-later", assessment_date=date(2027, 1, 1)),
    ]
    validation = validation_of(spark, records({"dr_test_date": "01-09-2026"}), runs)
    expected = [("day-first", "R015"), ("just-before-midnight", "R015")]
    assert values(validation.failures(), "run_id", "rule_id") == expected
    assert (
        values(validation.summary().where("failed_count = 1"), "run_id", "rule_id")
        == expected
    )


def test_uniqueness_is_checked_per_batch(spark):
    staged_rows = records(
        {"application_id": "A"}, {"application_id": "A", "batch_id": "b2"}
    )
    assert (
        validation_of(spark, staged_rows, [run(), run("r2", "b2")]).failures().isEmpty()
    )


def test_empty_batch_passes_all_rules_and_scores_zero(spark):
    summary_df = validation_of(spark, records({}), [run(batch_id="absent")]).summary()
    assert (
        values(summary_df, "total_records", "pass_percentage", "status")
        == [(0, 0, "Passed")] * 16
    )
    scores = values(
        compute_run_scores(summary_df),
        "confidence_score",
        "projected_score",
        "hopeful_score",
    )
    assert scores == [(0, 100, None)]


def test_summary_is_unchanged_when_registry_exceeds_fetch_limit(spark, monkeypatch):
    expressions = [
        "mfa_enabled = 'No'",
        "mfa_enabled = 'No'",
        "dr_test_date_dt IS NULL",
        "oops",
        None,
    ]
    rules = [
        rule(f"R{n}", expression, severity=f"S{n}")
        for n, expression in enumerate(expressions)
    ]
    rules.append(rule("U", "privileged_access_count", rule_type="unique"))
    staged_rows = records({"mfa_enabled": "No"}, {"dr_test_date": None})
    baseline_df = validation_of(spark, staged_rows, rules=rules).summary()
    monkeypatch.setattr(rule_sets, "MAX_FETCHED_RULES", 2)
    assert values(validation_of(spark, staged_rows, rules=rules).summary()) == values(
        baseline_df
    )
    assert [count for _, count in values(baseline_df, "rule_id", "failed_count")] == [
        1,
        1,
        1,
        0,
        0,
        2,
    ]


def test_validates_arbitrary_table_with_programmatic_rules(spark):
    rows = [(1, 1), (1, 1), (1, None), (1, None), (2, 1), (None, 1)]
    lines_df = create_local_df(spark, rows, "id bigint, line int")
    orders_df = spark.range(2)
    rules = [
        Rule("repeated", Unique(("id", "line"))),
        Rule("orphaned", ExistsIn("id", orders_df, "id")),
        Rule("large", Condition(F.col("id") > 1)),
    ]
    summary_df = summarise_table(lines_df, RuleSet.of(spark, rules))
    assert dict(values(summary_df, "rule_id", "failed_count")) == dict(
        repeated=2, orphaned=2, large=1
    )


def test_invalid_custom_checks_are_reported_without_blocking_valid_ones(spark):
    @F.pandas_udf("boolean")
    def is_palindrome(words):
        return pd.Series(
            [None if word is None else word == word[::-1] for word in words]
        )

    words_df = create_local_df(spark, [("level",), ("ledger",), (None,)], "word string")
    checks = {
        "palindrome": lambda df: is_palindrome(df.word),
        "one_answer": lambda df: True,
        "aggregate": lambda df: F.count(df.word) > 1,
        "not_boolean": lambda df: F.length(df.word),
        "raises": lambda df: df.no_such_column,
        "raises_on_a_value": lambda df: df.word.cast("int") > 0,
        "raises_in_python": lambda df: is_palindrome(F.length(df.word)),
    }
    summary_df = run_custom_checks(words_df, checks)
    assert values(summary_df.where("unusable_reason IS NULL"), "rule_id") == [
        "palindrome"
    ]
    assert values(summary_df, "failed_count") == [0] * 6 + [1]
