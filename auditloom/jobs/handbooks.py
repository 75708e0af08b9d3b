"""Rebuild the rule registry from Word handbooks, retaining the full version history."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from auditloom.functions.text import fill_null
from auditloom.jobs.ingest import discover_new_files
from auditloom.operators import handbooks
from auditloom.session import checkpoint
from auditloom.sources.landing import HANDBOOKS
from auditloom.sources.tables import (
    REGISTRY_HISTORY,
    REGISTRY_VERSIONS,
    REJECTED_FILES,
    RULE_REGISTRY,
)
from auditloom.sources.warehouse import Warehouse
from auditloom.sources.word_tables import read_table_rows


def load_handbook_folder(
    warehouse: Warehouse, landing_path: str, templates: DataFrame
) -> None:
    """Run `load_handbooks` on all new files in a landing directory or archive."""
    for files_df in discover_new_files(
        warehouse, landing_path, HANDBOOKS, REGISTRY_HISTORY
    ):
        load_handbooks(warehouse, files_df, templates)


def load_handbooks(
    warehouse: Warehouse, files_df: DataFrame, templates: DataFrame
) -> None:
    """Append a registry version and a history row for each unprocessed handbook.

    `templates` provides the conditions of the standard rules. The latest handbook by arrival time
    overwrites the registry; an older one loaded out of order is only added to the history.
    Documents that yield no rules are recorded as rejected files.
    """
    handbook_files_df = files_df.filter(HANDBOOKS.matches())
    new_files_df = warehouse.unseen(
        handbook_files_df, ["file_id"], REGISTRY_HISTORY, REJECTED_FILES
    )
    documents_df = checkpoint(new_files_df.drop("content").distinct())
    if documents_df.isEmpty():
        return
    table_rows_df = checkpoint(read_table_rows(new_files_df))
    with warehouse.commit() as commit:
        rule_rows_df = handbooks.extract_rule_rows(table_rows_df)
        commit.append(
            REGISTRY_VERSIONS, handbooks.build_registry_entries(rule_rows_df, templates)
        )
        entries_df = commit.written(REGISTRY_VERSIONS)
        commit.append(
            REGISTRY_HISTORY, handbooks.build_snapshots(entries_df, documents_df)
        )
        versions_df = commit.written(REGISTRY_HISTORY)
        commit.append(
            REJECTED_FILES,
            _find_documents_without_rules(documents_df, versions_df, table_rows_df),
        )

        history_df = warehouse.read(REGISTRY_HISTORY).unionByName(versions_df)
        current_entries_df = entries_df.join(
            handbooks.get_current_version(history_df), "file_id", "left_semi"
        )
        if not current_entries_df.isEmpty():
            commit.replace(
                RULE_REGISTRY, handbooks.get_effective_rules(current_entries_df)
            )


def _find_documents_without_rules(
    documents_df: DataFrame, versions_df: DataFrame, table_rows_df: DataFrame
) -> DataFrame:
    errors_df = table_rows_df.filter(F.isnotnull("error")).select("file_id", "error")
    rejected_df = documents_df.join(versions_df, "file_id", "left_anti").join(
        errors_df, "file_id", "left"
    )
    return rejected_df.withColumn(
        "reason", fill_null("error", "no table with rule rows")
    )
