"""Tests that ingestion skips no files in a plain landing folder and safely stages any source."""

from __future__ import annotations

import gzip
import time
from dataclasses import replace
from functools import partial

import pytest

from auditloom.audit_pack import standard_rules
from auditloom.jobs import ingest
from auditloom.jobs.seed import install_standard_rules
from auditloom.layout import AUDIT_LAYOUT
from auditloom.sources import landing, tables
from auditloom.sources.csv_files import CsvFiles
from auditloom.sources.warehouse import Warehouse
from auditloom.streaming import stages
from tests.builders import (
    at,
    write_landing_file,
    export,
    make_df,
    records,
    values,
    make_docx,
    make_word_table,
)


def in_batch(warehouse, folder: str) -> None:
    ingest.ingest_folder(warehouse, folder)


def as_stream(warehouse, folder: str) -> None:
    query = stages.ingest_stage(warehouse, folder).start("1 second")
    deadline = time.monotonic() + 120
    while query.isActive and not query.lastProgress and time.monotonic() < deadline:
        time.sleep(0.1)
    query.stop()


@pytest.mark.parametrize("load", [in_batch, as_stream])
def test_processes_empty_hidden_and_overwritten_files(
    warehouse, tmp_path, monkeypatch, load
):
    monkeypatch.setattr(landing, "FILES_PER_DELIVERY", 3)
    landing_dir = tmp_path / "landing"
    for file_name in ("a.csv", "_b.csv", "_eu/c.csv", ".d.csv"):
        write_landing_file(landing_dir, f"incoming/{file_name}", export({}))
    write_landing_file(landing_dir, "incoming/empty.csv", b"")
    load(warehouse, str(landing_dir))
    assert len(warehouse.commits()) == 2
    write_landing_file(landing_dir, "incoming/a.csv", export({}, {}, {}))
    load(warehouse, str(landing_dir))

    assert values(
        ingest.build_ingestion_report(warehouse),
        "source_file",
        "records_loaded",
        "reason",
    ) == [
        ("incoming/.d.csv", 1, None),
        ("incoming/_b.csv", 1, None),
        ("incoming/_eu/c.csv", 1, None),
        ("incoming/a.csv", 1, None),
        ("incoming/a.csv", 3, None),
        ("incoming/empty.csv", None, "no header line"),
    ]
    staged_rows = values(
        warehouse.read(tables.AUDIT_RECORDS), "record_id", "application_id"
    )
    assert staged_rows == list(enumerate(["APP-1"] * 5 + ["APP-2", "APP-3"], start=1))


def test_overwritten_handbook_is_loaded_as_new_version(spark, warehouse, tmp_path):
    stage = stages.handbook_stage(
        warehouse, str(tmp_path / "in"), standard_rules(spark)
    )
    for rule_ids in (["R001"], ["R002", "R003"]):
        rules_table = make_word_table(["Rule ID"], *([rule_id] for rule_id in rule_ids))
        write_landing_file(
            tmp_path / "in", "functional-docs/_rules.docx", make_docx(rules_table)
        )
        stage.catch_up()
        assert values(warehouse.read(tables.RULE_REGISTRY), "rule_id") == rule_ids


@pytest.mark.parametrize("max_bytes", [1, 1000])
def test_file_is_validated_by_content_regardless_of_size(
    spark, tmp_path, monkeypatch, max_bytes
):
    monkeypatch.setattr(landing, "MAX_WHOLE_FILE_BYTES", max_bytes)
    write_landing_file(tmp_path, "lookups/x/packed.csv.gz", gzip.compress(b"a\n1\n"))
    write_landing_file(tmp_path, "lookups/x/plain.csv.gz", b"a\n2\n")
    csv_files = CsvFiles.read(
        landing.read_landing(spark, str(tmp_path), landing.get_lookup_file_kind("x"))
    )
    assert values(csv_files.rejected(), "path", "reason") == [
        ("lookups/x/packed.csv.gz", "not UTF-8")
    ]
    assert values(csv_files.records(["a"]), "a") == ["2"]


def test_ingest_table_preserves_colliding_columns_and_assigns_stable_ids(
    spark, tmp_path
):
    source_df = make_df(
        spark, tables.AUDIT_RECORDS, *records({}, {}, {"batch_id": "theirs"})
    )
    results = []
    for num_partitions in (1, 3):
        warehouse = Warehouse(spark, str(tmp_path / str(num_partitions)))
        read_source = partial(source_df.repartition, num_partitions)
        staged_df = ingest.ingest_table(warehouse, "t", read_source, AUDIT_LAYOUT.key)
        source_columns = "other_columns.record_id", "other_columns.batch_id"
        results.append(values(staged_df, "record_id", *source_columns))
    assert results[0] == results[1] and [row[0] for row in results[0]] == [1, 2, 3]
    assert sorted(row[1:] for row in results[0]) == [
        ("1", "b1"),
        ("2", "b1"),
        ("3", "theirs"),
    ]
    changed_df = ingest.ingest_table(
        warehouse, "t", lambda: source_df.union(source_df), AUDIT_LAYOUT.key
    )
    assert values(changed_df, "record_id") == list(range(4, 10))
