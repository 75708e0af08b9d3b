"""Maintenance jobs for long-lived tables: the action log, the inventory and the event history."""

from __future__ import annotations

from pyspark.sql import DataFrame

from auditloom.operators.inventory import get_changed_entries
from auditloom.operators.messages import (
    build_batch_loaded_events,
    build_run_complete_events,
)
from auditloom.session import checkpoint
from auditloom.sources import tables
from auditloom.sources.tables import Table
from auditloom.sources.warehouse import Warehouse

# Legacy logs lack these columns because actions used to be rule-level and sent no notifications.
ISSUE_LEVEL_COLUMNS = dict.fromkeys(
    ("application_id", "notified_email", "notification_status"), "string"
)
RULE_LEVEL_ACTION_LOG = Table(
    "action_log",
    {
        name: data_type
        for name, data_type in tables.REMEDIATION_ACTIONS.columns.items()
        if name not in ISSUE_LEVEL_COLUMNS
    },
    daily_by="initiated_at",
)

# Tables that jobs scan in full and that receive a small append with every streaming micro-batch.
METADATA_TABLES = (
    tables.DATASETS,
    tables.REJECTED_FILES,
    tables.FINISHED_RUNS,
    tables.RULE_SUMMARIES,
    tables.PREDICTIONS,
    tables.CATALOG_DRIFT,
    tables.MAPPING_OUTCOMES,
    tables.MINED_RUNS,
    tables.MODEL_REPLIES,
    tables.EVENTS,
    tables.RULE_PROPOSALS,
    tables.ALERT_OUTBOX,
    tables.HANDLED_REQUESTS,
    tables.ISSUE_STATUS,
    tables.INVENTORY,
)

# Large tables, from which each micro-batch reads only its own batches or runs.
RECORD_TABLES = (tables.AUDIT_RECORDS, tables.AUDIT_FAILURES, tables.IMPACTS)


def compact(warehouse: Warehouse, include_records: bool = False) -> None:
    """Compact small files in the `METADATA_TABLES` and, optionally, the `RECORD_TABLES`.

    Don't run this concurrently with another job, as one of the two would fail.
    """
    for table in filter(
        warehouse.has, METADATA_TABLES + RECORD_TABLES * include_records
    ):
        warehouse.compact(table)


def log_actions(warehouse: Warehouse, log_table: Table, actions: DataFrame) -> None:
    """Deduplicate actions by `action_id` and append those not already in the log."""
    warehouse.append_new(
        log_table, actions.dropDuplicates(["action_id"]), ["action_id"]
    )


def migrate_action_log(
    warehouse: Warehouse, log_table: Table, actions: DataFrame
) -> Table:
    """Add the issue-level columns to a rule-level log, append `actions` and return the new table.

    Existing files aren't rewritten: under the evolved schema, their new columns read as null.
    """
    migrated_table = log_table.with_columns(ISSUE_LEVEL_COLUMNS)
    log_actions(warehouse, migrated_table, actions)
    return migrated_table


def merge_into_inventory(warehouse: Warehouse, records: DataFrame) -> None:
    """Upsert staged records into the inventory, writing only the applications that changed."""
    changes = checkpoint(get_changed_entries(warehouse.read(tables.INVENTORY), records))
    if not changes.isEmpty():
        warehouse.append(tables.INVENTORY, changes)


def backfill_events(
    warehouse: Warehouse, datasets: DataFrame, scores: DataFrame
) -> None:
    """Backfill missing events for batches and scored runs so that stages can replay them."""
    events = build_batch_loaded_events(datasets).unionByName(
        build_run_complete_events(scores)
    )
    warehouse.append_new(tables.EVENTS, events, ["topic", "subject_id"])
