"""Seed manually maintained tables from the standard rules and from CSV snapshots."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from auditloom.audit_pack import standard_mappings, standard_rules
from auditloom.functions.coercion import to_date
from auditloom.functions.text import split_semicolon_list, null_if_empty
from auditloom.jobs.ingest import InvalidSourceError
from auditloom.sources import tables
from auditloom.sources.csv_files import CsvFiles
from auditloom.sources.landing import get_lookup_file_kind, read_landing
from auditloom.sources.tables import Table, rejects_table
from auditloom.sources.warehouse import Warehouse


@dataclass(frozen=True)
class LookupSpec:
    """A manually maintained lookup table whose `required` columns must be non-null.

    If `unique` is set, those columns must also form a unique key.
    """

    table: Table
    required: tuple[str, ...]
    unique: bool = False


LOOKUPS = {
    lookup.table.name: lookup
    for lookup in (
        LookupSpec(tables.REPORT_CATALOG, ("report_id", "application_id")),
        LookupSpec(tables.REGULATIONS, ("regulation_code",)),
        LookupSpec(tables.OWNER_CONTACTS, ("owner_name", "email")),
        LookupSpec(tables.RULE_REGISTRY, ("rule_id",), unique=True),
        LookupSpec(tables.IMPACT_MAPPINGS, ("mapping_name",), unique=True),
    )
}


def install_standard_rules(warehouse: Warehouse) -> None:
    """Seed the standard rules and mappings, skipping tables that already exist."""
    seeds = [
        (tables.RULE_REGISTRY, standard_rules),
        (tables.IMPACT_MAPPINGS, standard_mappings),
    ]
    for table, build_df in seeds:
        if not warehouse.has(table):
            warehouse.replace(table, build_df(warehouse.spark))


def replace_lookup(
    warehouse: Warehouse, table: Table, landing_path: str, allow_empty: bool = False
) -> None:
    """Overwrite one of the `LOOKUPS` with the CSV files under ``lookups/<table>/``.

    Records missing a required value go to ``<table>_rejects``, and unreadable files are recorded
    as rejected. A snapshot with no valid records raises an error unless `allow_empty` is set.
    """
    lookup = LOOKUPS[table.name]
    files = read_landing(
        warehouse.spark, landing_path, get_lookup_file_kind(table.name)
    )
    snapshot = CsvFiles.read(files).checkpointed()
    missing_columns = (F.when(F.isnull(name), name) for name in lookup.required)
    reason = F.concat(F.lit("no "), null_if_empty(F.concat_ws(", ", *missing_columns)))
    records = snapshot.records(list(table.columns)).withColumn("reason", reason)
    parsed_columns = {
        name: _parse_column(name, data_type)
        for name, data_type in table.columns.items()
        if data_type != "string"
    }

    rejected_files = warehouse.unseen(
        snapshot.rejected(), ["file_id"], tables.REJECTED_FILES
    )
    with warehouse.commit() as commit:
        commit.replace(
            table, records.filter("reason IS NULL").withColumns(parsed_columns)
        )
        commit.replace(rejects_table(table), records.filter("reason IS NOT NULL"))
        commit.append(tables.REJECTED_FILES, rejected_files)

        key_counts = commit.written(table).groupBy(*lookup.required).count()
        if not allow_empty and key_counts.isEmpty():
            raise InvalidSourceError(
                f"{landing_path} holds no records for {table.name}"
            )
        if lookup.unique and (duplicate := key_counts.filter("count > 1").first()):
            raise InvalidSourceError(
                f"the new {table.name} has {duplicate[0]} more than once"
            )


def _parse_column(column: str, data_type: str) -> Column:
    """Parse a date column as ``yyyy-MM-dd``, or any other as a semicolon-delimited array."""
    if data_type == "date":
        is_iso_date = F.col(column).rlike(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z")
        return F.when(is_iso_date, to_date(column, dayfirst=F.lit(False)))
    return split_semicolon_list(column)
