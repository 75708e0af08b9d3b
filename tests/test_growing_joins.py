"""Tests that tables which grow with uploads use shuffle joins, even when their files are small."""

from __future__ import annotations

import re

import pytest

from auditloom.operators import drift, hot_keys, mining, relational
from auditloom.operators.impact import Target
from auditloom.sources import tables
from tests.builders import records, rule, store, validation_of, values
from tests.test_hot_keys import final_plan


@pytest.fixture
def validation(spark):
    staged = records({"mfa_enabled": "No"}, {})
    return validation_of(spark, staged, rules=[rule("R1", "mfa_enabled = 'No'")])


def test_stored_failures_are_not_broadcast(validation, warehouse):
    warehouse.append(tables.AUDIT_FAILURES, validation.failures())
    failures_df = warehouse.read(tables.AUDIT_FAILURES)
    flagged_df = mining.with_stored_failures(
        validation.records, validation.runs, failures_df
    )
    assert re.search(r"SortMergeJoin \[run_id#\d+, record_id#", final_plan(flagged_df))
    assert values(flagged_df, "record_id", "failing") == [(1, True), (2, False)]
    summary_df = validation.summary_of(failures_df)
    assert re.search(r"SortMergeJoin \[run_id#\d+, rule_id#", final_plan(summary_df))
    assert values(summary_df, "total_records", "failed_count") == [(2, 1)]


def test_target_above_size_limit_is_not_broadcast(validation, warehouse, monkeypatch):
    monkeypatch.setattr(relational, "MAX_BROADCAST_BYTES", 0)
    store(warehouse, tables.REPORT_CATALOG, dict(report_id="P", application_id="APP-1"))
    catalog = Target(warehouse.read(tables.REPORT_CATALOG))
    drift_df = drift.count_drift_per_run(validation.records, validation.runs, catalog)
    joined_df = hot_keys.skew_join(validation.records, catalog.rows, catalog.key)
    for df in (drift_df, joined_df):
        assert "SortMergeJoin [application_id#" in final_plan(df)
    assert values(drift_df, "drifted_records") == [1] and values(
        joined_df, "record_id"
    ) == [1]


@pytest.mark.parametrize("size, join", [(2, "SortMergeJoin"), (9, "BroadcastHashJoin")])
def test_large_target_keys_are_broadcast_only_to_a_much_larger_input(
    spark, monkeypatch, size, join
):
    monkeypatch.setattr(relational, "MAX_BROADCAST_BYTES", 100)
    monkeypatch.setattr(drift, "_FEW_KEYS", 0)
    catalog = Target(
        spark.range(100).selectExpr("string(id % 2 + 1) AS application_id")
    )
    staged_df = spark.range(size).selectExpr(
        "'b1' AS batch_id", "string(id) AS application_id"
    )
    drift_df = drift.count_drift_per_run(
        staged_df, spark.sql("SELECT 'b1' AS batch_id"), catalog
    )
    assert f"{join} [application_id#" in final_plan(drift_df)
    assert values(drift_df, "drifted_records") == [len(set(range(size)) - {1, 2})]
