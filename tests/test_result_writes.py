"""Tests that large validation results are written without a sort that could spill to disk."""

from __future__ import annotations

import pytest

from auditloom.jobs.validate import Validator
from auditloom.sources import tables
from tests.builders import make_df, records, rule, run, store
from tests.test_impact import make_mapping


@pytest.fixture
def ordered(warehouse):
    """Return a warehouse with two pending runs on a batch of three failing records."""
    staged_df = make_df(
        warehouse.spark, tables.AUDIT_RECORDS, *records(*[{"mfa_enabled": "No"}] * 3)
    )
    warehouse.append(tables.AUDIT_RECORDS, staged_df.coalesce(1))
    store(warehouse, tables.RULE_REGISTRY, rule("R1", "mfa_enabled = 'No'"))
    store(warehouse, tables.IMPACT_MAPPINGS, make_mapping("m", "R1"))
    store(
        warehouse,
        tables.REPORT_CATALOG,
        *(dict(application_id=f"APP-{i}") for i in (1, 2, 3)),
    )
    store(warehouse, tables.VALIDATION_RUNS, run("r1"), run("r2"))
    return warehouse


def get_run_ids_in_storage_order(warehouse, table: tables.Table) -> list[str]:
    return [row.run_id for row in warehouse.read(table).select("run_id").collect()]


def is_clustered_by_record(warehouse, table: tables.Table) -> bool:
    return get_run_ids_in_storage_order(warehouse, table) in (
        ["r1", "r2"] * 3,
        ["r2", "r1"] * 3,
    )


def test_failures_are_written_unsorted_and_sorted_by_compaction(ordered):
    Validator(ordered).validate_backlog()
    assert is_clustered_by_record(ordered, tables.AUDIT_FAILURES)
    ordered.compact(tables.AUDIT_FAILURES)
    assert (
        get_run_ids_in_storage_order(ordered, tables.AUDIT_FAILURES)
        == ["r1"] * 3 + ["r2"] * 3
    )


def test_impacts_are_written_unsorted_and_sorted_by_compaction(ordered):
    Validator(ordered).validate_backlog()
    assert is_clustered_by_record(ordered, tables.IMPACTS)
    ordered.compact(tables.IMPACTS)
    assert (
        get_run_ids_in_storage_order(ordered, tables.IMPACTS) == ["r1"] * 3 + ["r2"] * 3
    )


def test_restarted_backlog_writes_failures_and_impacts_unsorted(ordered):
    def interrupt_after_failures(written_table: tables.Table) -> None:
        if written_table == tables.AUDIT_FAILURES:
            raise InterruptedError

    with pytest.raises(InterruptedError):
        Validator(ordered, on_progress=interrupt_after_failures).validate_backlog(
            instalments=2
        )
    Validator(ordered).validate_backlog()
    assert is_clustered_by_record(ordered, tables.AUDIT_FAILURES)
    assert is_clustered_by_record(ordered, tables.IMPACTS)
