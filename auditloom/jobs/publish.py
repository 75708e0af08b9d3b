"""Publish records that pass all blocking rules and quarantine the rest."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import functions as F

from auditloom.jobs.validate import Validator, get_known_runs
from auditloom.layout import AUDIT_LAYOUT, RecordLayout
from auditloom.operators.gating import PUBLISHED, gate_records
from auditloom.operators.validation import Validation
from auditloom.sources.tables import Table, quality_gate_table, staging_table
from auditloom.sources.warehouse import Warehouse

BLOCKING_SEVERITIES = ("Critical",)


def publish_records(
    warehouse: Warehouse,
    blocking_severities: Collection[str] = BLOCKING_SEVERITIES,
    layout: RecordLayout = AUDIT_LAYOUT,
) -> tuple[Table, Table]:
    """Apply the current rules to all of staging and return the published and quarantine tables.

    Both tables are overwritten in one commit, so every record is always in exactly one of them.
    """
    records = warehouse.read(staging_table(layout))
    rules = Validator(warehouse, layout).rules()
    gated_df = gate_records(
        Validation(records, get_known_runs(warehouse), rules, layout),
        blocking_severities,
    )
    published_table = quality_gate_table(layout, "published")
    quarantine_table = quality_gate_table(layout, "held_back")
    with warehouse.commit() as commit:
        commit.replace(published_table, gated_df.filter(F.col("outcome") == PUBLISHED))
        commit.replace(quarantine_table, gated_df.filter(F.col("outcome") != PUBLISHED))
    return published_table, quarantine_table
