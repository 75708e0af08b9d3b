"""Compare the named queries on CSV files and handbooks with brute-force reference parsers."""

from __future__ import annotations

import json
import re

import duckdb
import pyarrow as pa
import pytest

from auditloom.jobs.seed import LOOKUPS
from auditloom.layout import AUDIT_LAYOUT
from auditloom.plans import sql
from tests import brute_force
from tests.queries.comparing import SqlRunner, assert_same_rows

REGISTRY_COLUMNS = (
    "rule_id",
    "rule_name",
    "severity",
    "dimension",
    "rule_type",
    "expression",
    "description",
)


def get_landing_files(
    sql_runner: SqlRunner, folder: str, suffix: str = ""
) -> list[dict]:
    files = sql_runner.select(
        "SELECT DISTINCT * FROM landing_files ORDER BY arrived_at, file_id"
    )
    return [
        f
        for f in files
        if f["path"].startswith(folder) and f["path"].lower().endswith(suffix)
    ]


@pytest.fixture(scope="module")
def exports(stated) -> list[dict]:
    files = get_landing_files(stated, "incoming/", ".csv")
    return [file | {"csv": brute_force.read_csv(file["content"])} for file in files]


@pytest.fixture(scope="module")
def exported_records(exports) -> list[dict]:
    return [
        dict(file_id=file["file_id"], record_no=record_no)
        | {column: record.get(column) for column in AUDIT_LAYOUT.columns}
        | dict(source_file=file["path"], loaded_at=file["arrived_at"])
        for file in exports
        if file["csv"]
        for record_no, record in enumerate(file["csv"][1], start=1)
    ]


@pytest.fixture(scope="module")
def uploaded(data_dir, exports, exported_records) -> SqlRunner:
    """Return a SQL runner over the CSV exports, treating each file as one batch with one run."""
    database = sql.register_parquet_views(duckdb.connect(), data_dir)
    accepted = [
        dict(file_id=f["file_id"], arrived_at=f["arrived_at"])
        for f in exports
        if f["csv"]
    ]
    database.register("accepted", pa.Table.from_pylist(accepted))
    database.register("exported", pa.Table.from_pylist(exported_records))
    database.execute("""
        CREATE OR REPLACE VIEW audit_records AS
        SELECT row_number() OVER (ORDER BY file_id, record_no) AS record_id,
            * EXCLUDE (file_id, record_no), file_id AS batch_id
        FROM exported;
        CREATE OR REPLACE VIEW validation_runs AS
        SELECT file_id AS run_id, file_id AS batch_id, arrived_at AS run_timestamp,
            NULL::DATE AS assessment_date, TRUE AS dayfirst
        FROM accepted
        """)
    return SqlRunner(database)


@pytest.fixture(scope="module")
def handbooks(stated) -> list[dict]:
    files = get_landing_files(stated, "functional-docs/", ".docx")
    templates = {
        row["rule_id"]: dict(rule_type=row["rule_type"], expression=row["expression"])
        for row in stated.select("FROM rule_registry")
        if re.fullmatch("R0(0[1-9]|1[0-6])", row["rule_id"])
    }

    def to_registry_entry(row: dict) -> dict:
        rule_id = row["id"].upper()
        return dict(
            row_no=row["row_no"],
            rule_id=rule_id,
            rule_name=row["name"] or f"Rule {rule_id or 'Unknown'}",
            severity=row["severity"] or "High",
            dimension=row["dimension"] or "Unknown",
            description=row["logic"] or row["name"],
            templated=rule_id in templates,
            **templates.get(rule_id, dict(rule_type="expression", expression="False")),
        )

    for file in files:
        file["tables"] = brute_force.read_word_tables(file["content"])
        file["rows"] = brute_force.rule_rows(file["tables"] or [])
        file["entries"] = list(map(to_registry_entry, file["rows"]))
    return files


@pytest.fixture(scope="module")
def versions(handbooks) -> list[dict]:
    """Return the handbooks that define at least one rule, oldest first."""
    return [file for file in handbooks if file["entries"]]


def test_stream_ingest_files(result, exports):
    expected = [
        dict(
            file_id=file["file_id"],
            source_file=file["path"],
            loaded_at=file["arrived_at"],
            records_loaded=len(file["csv"][1]),
            staged_records=len(file["csv"][1]),
            keyless_records=sum(
                "application_id" not in record for record in file["csv"][1]
            ),
            events=1,
        )
        for file in exports
        if file["csv"]
    ]
    assert_same_rows(result("stream_ingest_files"), expected)


def test_stream_upload_to_impact(result, uploaded):
    assert uploaded["target_impact"]
    expected = uploaded.select("""
        SELECT run_id AS file_id, report_id, count(*) AS impact_rows,
            count(DISTINCT join_key_value) AS applications, count(DISTINCT source_rule_id) AS rules,
            min(coalesce(list_position(['Critical', 'High', 'Medium'], severity), 4)) AS worst_rank
        FROM target_impact GROUP BY ALL
        """)
    assert_same_rows(result("stream_upload_to_impact"), expected)


def test_document_cells(result, handbooks):
    columns = ("file_id", "table_no", "row_no", "col_no", "text", "readable")
    cells = [
        (file["file_id"], table_no, row_no, col_no, text, True)
        for file in handbooks
        for table_no, table in enumerate(file["tables"] or [])
        for row_no, row in enumerate(table)
        for col_no, text in enumerate(row)
    ]
    cells += [
        (f["file_id"], -1, -1, -1, None, False)
        for f in handbooks
        if f["tables"] is None
    ]
    assert_same_rows(
        result("document_cells"), [dict(zip(columns, cell)) for cell in cells]
    )


@pytest.mark.parametrize(
    ("name", "part"),
    [("document_rule_rows", "rows"), ("rules_from_documents", "entries")],
)
def test_rules_extracted_per_document(name, part, result, handbooks):
    expected = [
        {"file_id": file["file_id"]} | row for file in handbooks for row in file[part]
    ]
    assert_same_rows(result(name), expected)


def test_stream_rule_documents(result, versions):
    expected = [
        dict(
            file_id=file["file_id"],
            source_document=file["path"],
            generated_at=file["arrived_at"],
            rule_ids=[entry["rule_id"] for entry in file["entries"]],
            rule_count=len(file["entries"]),
            templated_count=sum(entry["templated"] for entry in file["entries"]),
            is_current=file is versions[-1],
        )
        for file in versions
    ]
    assert_same_rows(result("stream_rule_documents"), expected)


def test_registry_history(result, versions):
    history = sorted(result("registry_history"), key=lambda row: row["version"])
    assert [row["version"] for row in history] == list(range(1, len(versions) + 1))
    previous = {}
    for row, file in zip(history, versions):
        rules = [
            {name: entry[name] for name in REGISTRY_COLUMNS}
            for entry in file["entries"]
        ]
        current = {rule["rule_id"]: rule for rule in reversed(rules) if rule["rule_id"]}
        assert (row["file_id"], row["rule_count"]) == (file["file_id"], len(rules))
        assert json.loads(row["snapshot"]) == {"rules": rules}
        assert row["added"] == sorted(current.keys() - previous.keys())
        assert row["removed"] == sorted(previous.keys() - current.keys())
        assert row["changed"] == sorted(
            key for key in current if previous.get(key, current[key]) != current[key]
        )
        previous = current
