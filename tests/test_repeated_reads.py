"""Tests that jobs do not rescan large tables for values they can compute in the same pass."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from auditloom.jobs.ingest import ingest_table
from auditloom.jobs.validate import Validator
from auditloom.operators import relational
from auditloom.operators.relational import create_local_df
from auditloom.sources import tables
from auditloom.sources.warehouse import Warehouse
from tests.builders import records, rule, run, store, values
from tests.test_impact import make_mapping

STOCK_ROWS = [("b", "bolt"), ("a", None), (None, None), ("b", "bolt"), ("", " ")]


@pytest.fixture
def staged(warehouse):
    """Stage a batch with null, blank and duplicate keys, plus two reports on the duplicate key."""
    failing_rows = (
        dict(application_id=key, mfa_enabled="No") for key in ("A", " A", None, "")
    )
    store(
        warehouse,
        tables.AUDIT_RECORDS,
        *records(*failing_rows, {}, {"batch_id": "clean"}),
    )
    rules = (
        rule("R1", "mfa_enabled = 'No'"),
        rule("R2", "application_id IS NULL"),
        rule("R3", None),
    )
    store(warehouse, tables.RULE_REGISTRY, *rules)
    store(warehouse, tables.IMPACT_MAPPINGS, make_mapping("m", "R1"))
    store(warehouse, tables.REPORT_CATALOG, *[dict(application_id="A")] * 2)
    return warehouse


def test_ingest_table_scans_new_source_twice_and_unchanged_source_once(
    spark, warehouse
):
    udf_call_count = spark.sparkContext.accumulator(0)
    label_udf = F.udf(lambda item_id: udf_call_count.add(1) or f"item {item_id}")
    source_df = spark.range(40, numPartitions=2).select(label_udf("id").alias("item"))

    ingest_table(warehouse, "stock", lambda: source_df, "item")
    # A range-partitioned sort scans its input twice: to sample the bounds, then to shuffle rows.
    assert udf_call_count.value == 2 * 40
    ingest_table(warehouse, "stock", lambda: source_df, "item")
    assert udf_call_count.value == 3 * 40
    assert len(warehouse.commits()) == 1


def test_batch_id_is_independent_of_load_history(spark, warehouse, tmp_path):
    def ingest_rows(target_warehouse: Warehouse, rows: list) -> list:
        source_df = create_local_df(spark, rows, "item string, record_id string")
        staged_df = ingest_table(target_warehouse, "stock", lambda: source_df, "item")
        return values(staged_df, "batch_id", "item", "other_columns.record_id")

    initial = ingest_rows(warehouse, STOCK_ROWS)
    assert ingest_rows(warehouse, STOCK_ROWS[::-1]) == initial
    assert len(warehouse.commits()) == 1

    other_warehouse = Warehouse(spark, str(tmp_path / "other"))
    assert (
        ingest_rows(other_warehouse, [*STOCK_ROWS[1:], ("c", "nut")])[0][0]
        != initial[0][0]
    )
    assert ingest_rows(other_warehouse, STOCK_ROWS) == initial


@pytest.mark.parametrize(
    "reruns, limit",
    [(1, 10**6), (6, 500), (60, 10**6)],
    ids=["few runs", "in parts", "many runs"],
)
def test_stored_counts_match_written_rows(staged, monkeypatch, reruns, limit):
    monkeypatch.setattr(relational, "MAX_BROADCAST_BYTES", limit)
    run_ids = [f"r{i:02d}" for i in range(reruns)]
    store(
        staged,
        tables.VALIDATION_RUNS,
        *map(run, run_ids),
        run("s", "clean"),
        run("t", "unknown"),
    )
    Validator(staged).validate_backlog()

    failed_rules_df = staged.read(tables.RULE_SUMMARIES).filter("failed_count != 0")
    expected_failures = [
        (run_id, *rule_count)
        for run_id in run_ids
        for rule_count in (("R1", 4), ("R2", 1))
    ]
    assert (
        values(failed_rules_df, "run_id", "rule_id", "failed_count")
        == expected_failures
    )
    expected_impacts = [*((run_id, 4) for run_id in run_ids), ("s", 0), ("t", 0)]
    assert (
        values(staged.read(tables.PREDICTIONS), "run_id", "impact_rows")
        == expected_impacts
    )


@pytest.mark.parametrize("batch_id", ["clean", "unknown"])
def test_counts_are_zero_for_run_without_failures(staged, batch_id):
    Validator(staged).validate_batch(batch_id)
    assert values(staged.read(tables.RULE_SUMMARIES), "failed_count") == [0, 0, 0]
    assert values(staged.read(tables.PREDICTIONS), "impact_rows") == [0]


def test_counts_are_zero_when_input_tables_were_never_written(warehouse):
    store(warehouse, tables.RULE_REGISTRY, rule("R1", "mfa_enabled = 'No'"))
    store(warehouse, tables.IMPACT_MAPPINGS, make_mapping("m", "R1"))
    Validator(warehouse).validate_batch("b1")
    assert values(
        warehouse.read(tables.PREDICTIONS), "rules_failed", "impact_rows"
    ) == [(0, 0)]
