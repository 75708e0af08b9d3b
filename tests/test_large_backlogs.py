"""Tests for backlogs with too many runs to collect to the driver or fit in a single broadcast."""

from __future__ import annotations

import re
from dataclasses import replace

import pytest

from auditloom.jobs.validate import Validator
from auditloom.operators import relational
from auditloom.operators.validation import Validation
from auditloom.session import checkpoint
from auditloom.sources import tables
from tests.builders import records, rule, run, store, validation_of, values
from tests.test_hot_keys import final_plan

RULES = [
    rule("R1", "mfa_enabled = 'No'"),
    rule("R2", "dr_test_date_dt IS NULL"),
    rule("R3", None),
]


@pytest.fixture
def distributed(spark, configure):
    """Return a validation with two runs that parse dates differently and one on an empty batch."""
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    runs = [run("r1"), run("r2", dayfirst=None), run("r3", "empty")]
    validation = validation_of(spark, records({"mfa_enabled": "No"}, {}), runs, RULES)
    rule_set = replace(validation.rules, rules=validation.rules.rules.hint("broadcast"))
    return replace(validation, runs=checkpoint(validation.runs), rules=rule_set)


def test_records_are_not_shuffled_when_runs_exceed_broadcast_limit(
    warehouse, monkeypatch
):
    batch_ids = [f"b{i}" for i in range(10)]
    staged_rows = records(
        *(dict(batch_id=batch_id, mfa_enabled="No") for batch_id in batch_ids)
    )
    runs = [
        run(f"{batch_id}-{i}", batch_id) for batch_id in batch_ids for i in range(2)
    ]
    store(warehouse, tables.AUDIT_RECORDS, *staged_rows)
    store(warehouse, tables.RULE_REGISTRY, *RULES)
    store(warehouse, tables.VALIDATION_RUNS, *runs)
    monkeypatch.setattr(relational, "MAX_BROADCAST_BYTES", 2000)
    monkeypatch.setattr(relational, "_MAX_FETCHED_ROWS", 1)
    captured_dfs = []
    original_failures = Validation.failures

    def capture_failures(validation: Validation):
        captured_dfs.append(original_failures(validation))
        return captured_dfs[-1]

    def interrupt_after_failures(written_table: tables.Table) -> None:
        if written_table == tables.AUDIT_FAILURES:
            raise InterruptedError

    with pytest.raises(InterruptedError):
        Validator(warehouse, on_progress=interrupt_after_failures).validate_backlog()
    assert warehouse.read(tables.AUDIT_FAILURES).isEmpty()
    monkeypatch.setattr(Validation, "failures", capture_failures)
    Validator(warehouse).validate_backlog()

    assert ["Exchange hashpartitioning" in final_plan(df) for df in captured_dfs] == [
        False,
        False,
    ]
    expected = [(run_row["run_id"], "R1") for run_row in runs]
    assert (
        values(warehouse.read(tables.AUDIT_FAILURES), "run_id", "rule_id") == expected
    )
    failed_rules_df = warehouse.read(tables.RULE_SUMMARIES).filter("failed_count = 1")
    assert values(failed_rules_df, "run_id", "rule_id") == expected


@pytest.mark.parametrize("limit, count", [(10**6, 1), (6000, 2), (3000, 4), (100, 1)])
def test_split_for_broadcast_returns_bounded_number_of_even_parts(
    spark, monkeypatch, limit, count
):
    monkeypatch.setattr(relational, "MAX_BROADCAST_BYTES", limit)
    chunk_df = relational.split_by_key(spark.range(1000), "id", 2)[0]
    parts = relational.split_for_broadcast(chunk_df, "id")
    assert len(parts) == count
    assert count == 1 or all(map(relational.fits_broadcast, parts))
    assert values(relational.union_all(parts)) == values(chunk_df)


def test_shuffled_records_are_not_sorted(distributed, monkeypatch):
    monkeypatch.setattr(relational, "MAX_BROADCAST_BYTES", 0)
    failures_df = distributed.failures()
    assert "Sort" not in final_plan(failures_df)
    expected = [("r1", "R1", 1), ("r2", "R1", 1), ("r2", "R2", 1), ("r2", "R2", 2)]
    assert values(failures_df, "run_id", "rule_id", "record_id") == expected


def test_summary_shuffles_runs_once_instead_of_per_rule(distributed):
    summary_df = distributed.summary_of(checkpoint(distributed.failures()))
    plan = final_plan(summary_df)
    assert re.search(r"SortMergeJoin \[run_id#\d+\]", plan)
    assert not re.search(r"Join \[run_id#\d+, rule_id#", plan)
    assert values(summary_df) == values(distributed.summary())
