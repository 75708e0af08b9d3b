"""Tests for the ingestion, seeding and table maintenance jobs."""

from __future__ import annotations

import json
from datetime import date
from itertools import permutations
from pathlib import Path

import pytest

from auditloom.jobs import ingest, maintenance
from auditloom.jobs.seed import replace_lookup
from auditloom.layout import AUDIT_LAYOUT
from auditloom.sources import tables
from auditloom.sources.warehouse import Warehouse
from tests.builders import (
    at,
    write_landing_file,
    export,
    make_df,
    records,
    store,
    values,
)


def test_ingest_folder_stages_registers_and_emits_events_once(warehouse, tmp_path):
    landing_dir = tmp_path / "landing zone"
    write_landing_file(landing_dir, "incoming/Zürich 100%/apps.CSV", export({}, {}))
    write_landing_file(landing_dir, "incoming/header.csv", export())
    write_landing_file(landing_dir, "incoming/cut.csv", b'application_id\n"APP-')
    write_landing_file(landing_dir, "incoming/notes.txt", export({}))
    write_landing_file(landing_dir, "archive/incoming/old.csv", export({}))
    ingest.ingest_folder(warehouse, str(landing_dir))
    ingest.ingest_folder(warehouse, str(landing_dir))

    assert len(warehouse.commits()) == 1
    assert values(
        ingest.build_ingestion_report(warehouse),
        "source_file",
        "records_loaded",
        "reason",
    ) == [
        ("incoming/Zürich 100%/apps.CSV", 2, None),
        ("incoming/cut.csv", None, "ends inside quotes"),
        ("incoming/header.csv", 0, None),
    ]
    assert values(warehouse.read(tables.AUDIT_RECORDS), "application_id") == [
        "APP-1",
        "APP-2",
    ]
    event_subject_ids = values(warehouse.read(tables.EVENTS), "subject_id")
    assert event_subject_ids == values(warehouse.read(tables.DATASETS), "batch_id")


def test_ingest_table_restages_only_when_source_changes(spark, warehouse):
    def ingest_rows(num_rows: int, hours: int) -> list:
        source_df = spark.range(num_rows).selectExpr(
            "id AS application_id", "0.5D AS load"
        )
        staged_df = ingest.ingest_table(
            warehouse,
            "crm.apps",
            lambda: source_df,
            AUDIT_LAYOUT.key,
            AUDIT_LAYOUT,
            loaded_at=at(hours),
        )
        return values(
            staged_df, "batch_id", "application_id", "criticality", "other_columns.load"
        )

    initial = ingest_rows(1, hours=1)
    unchanged = ingest_rows(1, hours=2)
    changed = ingest_rows(2, hours=0)
    assert initial == unchanged == [(initial[0][0], "0", None, "0.5")]
    assert len(changed) == 2 and changed[0][0] != initial[0][0]
    assert values(warehouse.read(tables.DATASETS), "records_loaded") == [1, 2]
    assert ingest.get_latest_staged_batch_id(warehouse) == initial[0][0]


@pytest.mark.parametrize(
    ("statement", "verdict"),
    [
        ("SELECT * FROM no_such_table", "unreadable"),
        ("SELECT 1 AS id WHERE FALSE", "empty"),
        ("SELECT 1 AS ID", "missing_key"),
    ],
)
def test_invalid_source_is_rejected_before_any_write(
    spark, warehouse, statement, verdict
):
    with pytest.raises(ingest.InvalidSourceError, match=verdict):
        ingest.ingest_table(warehouse, "source", lambda: spark.sql(statement), "id")
    assert not Path(warehouse.root).exists()


def test_replace_lookup_overwrites_table_and_quarantines_incomplete_records(
    warehouse, tmp_path
):
    catalog_table = tables.REPORT_CATALOG
    lookup_dir = "lookups/report_catalog"
    store(warehouse, catalog_table, dict(report_id="OLD", application_id="A"))
    header = "report_id,application_id,last_generated_at"
    csv_text = f"{header}\nP,A,2026-02-28\nP,B,2026-02-30\nP,C,2026-2-3\nP,N/A,\n"
    write_landing_file(
        tmp_path, f"landing/{lookup_dir}/1.csv", csv_text.encode("utf-8-sig")
    )
    write_landing_file(
        tmp_path, f"landing/{lookup_dir}/2.csv", b"application_id,report_id\nA,Q\nA,Q\n"
    )
    write_landing_file(
        tmp_path, f"landing/{lookup_dir}/3.csv", b"report_id\nP,too wide\n"
    )
    for _ in range(2):
        replace_lookup(warehouse, catalog_table, str(tmp_path / "landing"))

    assert values(warehouse.read(catalog_table), *header.split(",")) == [
        ("P", "A", date(2026, 2, 28)),
        ("P", "B", None),
        ("P", "C", None),
        ("Q", "A", None),
        ("Q", "A", None),
    ]
    rejected_df = warehouse.read(tables.rejects_table(catalog_table))
    assert values(rejected_df, "record_no", "reason") == [(4, "no application_id")]
    assert values(warehouse.read(tables.REJECTED_FILES), "path") == [
        f"{lookup_dir}/3.csv"
    ]


def test_replace_lookup_leaves_table_unchanged_on_empty_input_or_duplicate_names(
    warehouse, tmp_path
):
    mappings_table = tables.IMPACT_MAPPINGS
    landing_dir = tmp_path / "landing"

    def seed_mappings(lines: bytes) -> None:
        write_landing_file(
            landing_dir,
            "lookups/impact_mappings/1.csv",
            b"mapping_name,trigger_rule_ids" + lines,
        )
        replace_lookup(warehouse, mappings_table, str(landing_dir))

    seed_mappings(b"\nidentity,R1; R 2 ;;")
    with pytest.raises(ingest.InvalidSourceError, match="no records"):
        seed_mappings(b"")
    with pytest.raises(ingest.InvalidSourceError, match="access more than once"):
        seed_mappings(b"\naccess,R1\naccess,R2")
    stored_rows = values(
        warehouse.read(mappings_table), "mapping_name", "trigger_rule_ids"
    )
    assert stored_rows == [("identity", ["R1", "R 2"])]


def test_inventory_merge_is_order_independent_and_idempotent(spark, tmp_path):
    old_row, new_row, other_key_row, blank_key_row = records(
        dict(application_id="A", loaded_at=at(1)),
        dict(application_id=" A", loaded_at=at(2), business_owner=None),
        dict(application_id="a", loaded_at=at(1)),
        dict(application_id=" "),
    )
    for i, increments in enumerate(
        permutations([[old_row, other_key_row], [new_row, blank_key_row]])
    ):
        warehouse = Warehouse(spark, str(tmp_path / str(i)))
        for rows in (*increments, increments[0]):
            maintenance.merge_into_inventory(
                warehouse, make_df(spark, tables.AUDIT_RECORDS, *rows)
            )
        columns = ("application_id", "first_loaded_at", "loaded_at", "business_owner")
        inventory_rows = values(warehouse.read(tables.INVENTORY), *columns)
        assert inventory_rows == [("A", at(1), at(2), None), ("a", at(1), at(1), "Bea")]
        assert len(warehouse.commits()) == 2


def test_externally_staged_batches_are_registered_and_emit_events_once(
    spark, warehouse
):
    source_file = 'store://in/"quoted" é.csv'
    store(
        warehouse, tables.AUDIT_RECORDS, *records(*[{"source_file": source_file}] * 2)
    )
    empty_predictions_df = make_df(spark, tables.PREDICTIONS)
    for _ in range(2):
        ingest.register_staged_batches(warehouse)
        maintenance.backfill_events(
            warehouse, warehouse.read(tables.DATASETS), empty_predictions_df
        )
    (payload,) = map(json.loads, values(warehouse.read(tables.EVENTS), "payload"))
    assert (payload["batch_id"], payload["source_file"], payload["row_count"]) == (
        "b1",
        source_file,
        2,
    )


def test_action_log_schema_migration_does_not_rewrite_existing_files(spark, warehouse):
    legacy_table = maintenance.RULE_LEVEL_ACTION_LOG
    old_action = dict(action_id="old", initiated_at=at(23))
    new_action = dict(action_id="new", initiated_at=at(25), application_id="A")
    maintenance.log_actions(
        warehouse, legacy_table, make_df(spark, legacy_table, old_action, old_action)
    )
    (old_file,) = warehouse.read(legacy_table).inputFiles()
    for _ in range(2):
        new_actions_df = make_df(
            spark, tables.REMEDIATION_ACTIONS, new_action, new_action
        )
        log_df = warehouse.read(
            maintenance.migrate_action_log(warehouse, legacy_table, new_actions_df)
        )

    assert values(log_df, "action_id", "application_id", "day") == [
        ("new", "A", date(2026, 8, 4)),
        ("old", None, date(2026, 8, 3)),
    ]
    assert old_file in log_df.inputFiles() and len(warehouse.commits()) == 2
