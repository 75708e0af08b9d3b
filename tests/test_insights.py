"""Tests for profiling, pattern mining and prediction models on data with known results."""

from __future__ import annotations

from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from auditloom.operators import profiling
from auditloom.operators.learning import (
    predict_approval_probability,
    predict_fix_probability,
    with_probability,
)
from auditloom.operators.mining import mine_best_patterns
from auditloom.operators.relational import create_local_df
from auditloom.sources import tables
from tests.builders import at, make_df, records, rule, run, validation_of, values

NO_MFA_RULE = rule("R1", "mfa_enabled = 'No'")
FAILING_VALUES = dict(mfa_enabled="No")


def test_profile_separates_nulls_from_blanks_and_counts_empty_string_as_a_value(spark):
    names = [None, "", " ", " ", "a", "a", "A"]
    end_of_august = dict(application_name=None, loaded_at=at(24 * 29 - 0.01))
    september = dict(application_name=None, loaded_at=at(24 * 29))
    staged = records(
        *(dict(application_name=n) for n in names), end_of_august, september
    )
    records_df = make_df(spark, tables.AUDIT_RECORDS, *staged)
    profile_df = profiling.column_profile(records_df, ["application_name"]).drop(
        "column_name"
    )
    assert values(profile_df) == [("2026-08", 8, 2, 3, 5), ("2026-09", 1, 1, 0, 0)]


def test_application_failing_in_two_months_is_counted_once_overall(spark):
    staged = records(
        *(
            FAILING_VALUES | dict(application_id=key)
            for key in ["A", " A", "a", " ", None]
        )
    )
    validation = validation_of(
        spark, staged, [run("r1"), run("r2", hours=24 * 30)], [NO_MFA_RULE]
    )
    estimates_df = profiling.estimate_failing_applications(validation.failures()).drop(
        "rule_id"
    )
    assert values(estimates_df) == [
        ("2026-08", 5, 2),
        ("2026-09", 5, 2),
        ("all", 10, 2),
    ]


def test_sampling_is_independent_of_partitioning(spark):
    runs = [run(), run("r2", "empty")]
    rules = [NO_MFA_RULE, rule("R2", "broken (")]
    validation = validation_of(spark, records(*[FAILING_VALUES, {}] * 500), runs, rules)
    repartitioned = replace(validation, records=validation.records.repartition(7))
    valid_rule_row, invalid_rule_row, *empty_run_rows = rates = values(
        profiling.sampled_pass_rates(validation, 0.1)
    )
    assert values(profiling.sampled_pass_rates(repartitioned, 0.1)) == rates
    assert valid_rule_row[2:] == (
        1000,
        pytest.approx(100, abs=30),
        pytest.approx(50, abs=15),
    )
    assert invalid_rule_row[2:] == (1000, valid_rule_row[3], 100)
    assert [row[2:] for row in empty_run_rows] == [(0, 0, None)] * 2


def test_overlap_detects_equivalent_and_implied_rules(spark):
    rules = [
        NO_MFA_RULE,
        NO_MFA_RULE | dict(rule_id="R2"),
        rule("R3", "mfa_enabled <> 'Yes'"),
    ]
    staged = records(FAILING_VALUES, dict(mfa_enabled="Maybe"), dict(mfa_enabled=None))
    overlap_df = profiling.compute_rule_overlap(
        validation_of(spark, staged, rules=rules)
    )
    assert values(
        overlap_df, "rule_a", "rule_b", "jaccard", "a_implies_b", "b_implies_a"
    ) == [
        ("R1", "R2", 1.0, True, True),
        ("R1", "R3", 0.5, True, False),
        ("R2", "R3", 0.5, True, False),
    ]


def test_pattern_requires_twenty_records_and_ninety_percent_confidence(spark):
    def make_batch(batch_id: str, size: int, num_violations: int) -> list[dict]:
        null_fields = dict.fromkeys(
            ["criticality", "data_classification", "regulatory_scope"]
        )
        base_row = null_fields | dict(batch_id=batch_id, source_system="O'Neil")
        return [base_row | FAILING_VALUES] * num_violations + [base_row] * (
            size - num_violations
        )

    staged = records(
        *make_batch("enough", 20, 2),
        *make_batch("small", 19, 1),
        *make_batch("noisy", 29, 3),
    )
    runs = [run(name, name) for name in ("enough", "small", "noisy")]
    violation = "mfa_enabled IS DISTINCT FROM 'Yes'"
    existing_df = create_local_df(
        spark, [(f"app_status = 'Active' AND {violation}",)], "expression string"
    )
    patterns_df = mine_best_patterns(
        validation_of(spark, staged, runs, [NO_MFA_RULE]).flagged(), existing_df
    )
    expected = [("enough", f"source_system = 'O''Neil' AND {violation}", 0.9)]
    assert values(patterns_df, "run_id", "expression", "confidence") == expected


def test_model_handles_unseen_categories_and_insufficient_training_data(spark):
    schema = "kind string, good boolean"
    features = {"kind": F.col("kind")}
    test_df = create_local_df(
        spark, [(kind, None) for kind in (None, "a", "b", "unseen")], schema
    )

    def fit_predict(*train_rows: tuple) -> list[float]:
        scored_df = with_probability(
            test_df, create_local_df(spark, train_rows, schema), features, "good"
        )
        return [
            probability for _, probability in values(scored_df, "kind", "probability")
        ]

    probabilities = fit_predict(*[("a", True), ("b", False)] * 50)
    assert probabilities == pytest.approx([0.5, 1, 0, 0.5], abs=0.1)
    assert fit_predict(("a", True), ("b", True)) == [0.75] * 4
    assert fit_predict() == [0.5] * 4


def test_holdout_labels_do_not_leak_into_approval_probabilities(spark):
    def fit_predict(holdout_status: str) -> list[float]:
        train_rows = [
            ("approved", 0.9, 0),
            ("rejected", 0.2, 0),
            ("rejected", None, 0),
        ] * 10
        test_rows = [
            (holdout_status, 0.9, 2),
            (holdout_status, float("nan"), 2),
            ("pending", 0.2, 0),
        ]
        rows = (
            dict(
                proposal_id=f"{n:02d}",
                status=status,
                confidence=confidence,
                created_at=at(hours),
            )
            for n, (status, confidence, hours) in enumerate(train_rows + test_rows)
        )
        scored_df = predict_approval_probability(
            make_df(spark, tables.RULE_PROPOSALS, *rows), cutoff=at(1)
        )
        return [p for _, p in values(scored_df, "proposal_id", "approval_probability")]

    high_confidence, nan_confidence, low_confidence = probabilities = fit_predict(
        "approved"
    )
    assert fit_predict("rejected") == probabilities
    assert high_confidence > 0.5 > max(nan_confidence, low_confidence)


def test_fix_probability_model_learns_which_rule_gets_fixed(spark):
    # Backup failures are never fixed, while MFA failures are fixed by the next batch.
    overrides = (
        dict(
            application_id=f"A{n}",
            batch_id=f"b{hour}",
            loaded_at=at(hour),
            source_system=None,
        )
        | dict(backup_enabled="No", mfa_enabled="No" if hour == n % 6 else "Yes")
        for hour in range(7)
        for n in range(30)
    )
    runs = [run(f"r{hour}", f"b{hour}") for hour in range(7)]
    rules = [NO_MFA_RULE, rule("R2", "backup_enabled = 'No'")]
    validation = validation_of(spark, records(*overrides), runs, rules)
    scored_df = predict_fix_probability(
        validation, make_df(spark, tables.REMEDIATION_ACTIONS), cutoff=at(5)
    )
    confusion_df = scored_df.groupBy(
        "rule_id", "fixed", F.col("fix_probability") > 0.5
    ).count()
    assert values(confusion_df) == [("R1", True, True, 10), ("R2", False, False, 60)]
