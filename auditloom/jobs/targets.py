"""Compare validated batches with downstream tables to measure per-mapping impact and drift."""

from __future__ import annotations

from auditloom.jobs.ingest import staged_records
from auditloom.jobs.validate import get_downstream_tables, get_unprocessed_runs
from auditloom.layout import AUDIT_LAYOUT, RecordLayout
from auditloom.operators.drift import count_drift_per_run, count_drift_per_target
from auditloom.operators.impact import Target
from auditloom.sources import tables
from auditloom.sources.warehouse import Warehouse


def trace_targets(warehouse: Warehouse, layout: RecordLayout = AUDIT_LAYOUT) -> None:
    """Write each mapping's results or skip reason for finished runs not yet processed."""
    runs = get_unprocessed_runs(warehouse, tables.MAPPING_OUTCOMES)
    if runs.isEmpty():
        return
    resolution = get_downstream_tables(warehouse, layout).resolve(
        warehouse.read(tables.IMPACT_MAPPINGS)
    )
    impact = warehouse.read_near(
        tables.IMPACTS, tables.FINISHED_RUNS, runs.select("run_id")
    )
    drift = count_drift_per_target(
        staged_records(warehouse, runs, layout), resolution.targets
    )
    warehouse.append(tables.MAPPING_OUTCOMES, resolution.outcomes(runs, impact, drift))


def count_catalog_drift(warehouse: Warehouse) -> None:
    """Write the count of records missing from the report catalog per unprocessed finished run."""
    runs = get_unprocessed_runs(warehouse, tables.CATALOG_DRIFT)
    if runs.isEmpty():
        return
    catalog = Target(warehouse.read(tables.REPORT_CATALOG))
    drift = count_drift_per_run(staged_records(warehouse, runs), runs, catalog)
    warehouse.append(tables.CATALOG_DRIFT, drift)
