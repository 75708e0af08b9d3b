"""Test data builders. All names, addresses and records are synthetic."""

from __future__ import annotations

import base64
import csv
import io
import json
import zipfile
from collections.abc import Mapping, Sequence
from datetime import date, datetime, timedelta, timezone
from pathlib import Path
from xml.sax.saxutils import escape

from pyspark.sql import DataFrame, SparkSession

from auditloom.audit_pack import standard_rules
from auditloom.layout import AUDIT_LAYOUT, FLAG_COLUMNS
from auditloom.operators.relational import create_local_df
from auditloom.operators.rules import RuleSet
from auditloom.operators.validation import Validation
from auditloom.sources import tables
from auditloom.sources.tables import Table
from auditloom.sources.warehouse import Warehouse

TODAY = date(2026, 8, 3)

# A record that passes all standard rules as of TODAY. Dates are in day-first format.
VALID_RECORD = dict.fromkeys(FLAG_COLUMNS, "Yes") | {
    "application_name": "Ledger",
    "business_owner": "Bea",
    "technology_owner": "Tom",
    "criticality": "High",
    "data_classification": "Confidential",
    "regulatory_scope": "SOX",
    "audit_year": "2026",
    "last_control_test_date": "20-01-2026",
    "evidence_submission_date": "21-01-2026",
    "access_review_date": "22-01-2026",
    "privileged_access_count": "2",
    "dr_test_date": "23-01-2026",
    "vulnerability_status": "No Critical Open",
    "open_high_vulnerabilities": "0",
    "policy_exception": "No",
    "app_status": "Active",
    "source_system": "Inventory",
}


def at(hours: float) -> datetime:
    """Return the timestamp `hours` after midnight UTC on `TODAY`."""
    return datetime(2026, 8, 3, tzinfo=timezone.utc) + timedelta(hours=hours)


def make_df(spark: SparkSession, table: Table, *rows: Mapping) -> DataFrame:
    """Create a DataFrame with the table's schema. Omitted columns are null."""
    return create_local_df(
        spark, [tuple(map(row.get, table.columns)) for row in rows], table.schema
    )


def store(warehouse: Warehouse, table: Table, *rows: Mapping) -> None:
    warehouse.append(table, make_df(warehouse.spark, table, *rows))


def values(df: DataFrame, *columns: str) -> list:
    """Collect the rows as sorted tuples, or as sorted scalars for a single column."""
    table = (df.select(*columns) if columns else df).toArrow()
    rows = zip(*(column.to_pylist() for column in table.columns))
    sorted_rows = sorted(
        rows, key=lambda row: [(value is not None, value) for value in row]
    )
    return [row[0] for row in sorted_rows] if table.num_columns == 1 else sorted_rows


def records(*overrides: Mapping) -> list[dict]:
    """Build one staged record per mapping of overrides to `VALID_RECORD`, with IDs from 1."""
    lineage = dict(batch_id="b1", loaded_at=at(0), source_file="store://in/apps.csv")
    return [
        VALID_RECORD
        | lineage
        | dict(record_id=record_id, application_id=f"APP-{record_id}")
        | dict(override)
        for record_id, override in enumerate(overrides, start=1)
    ]


def run(run_id: str = "r1", batch_id: str = "b1", hours: float = 1, **settings) -> dict:
    return (
        dict(run_id=run_id, batch_id=batch_id, run_timestamp=at(hours), dayfirst=True)
        | settings
    )


def rule(rule_id: str, expression: str | None, **overrides) -> dict:
    return (
        dict(rule_id=rule_id, rule_type="expression", expression=expression) | overrides
    )


def validation_of(
    spark: SparkSession,
    staged_records: Sequence[Mapping],
    runs: Sequence[Mapping] = (run(),),
    rules: Sequence[Mapping] | None = None,
) -> Validation:
    """Build a `Validation` for the records, defaulting to one run and the standard rules."""
    registry_df = (
        make_df(spark, tables.RULE_REGISTRY, *rules) if rules else standard_rules(spark)
    )
    return Validation(
        make_df(spark, tables.AUDIT_RECORDS, *staged_records),
        make_df(spark, tables.VALIDATION_RUNS, *runs),
        RuleSet.from_registry(registry_df),
    )


def make_message(
    message_id: int, topic: str, hours: float = 2, **payload_fields
) -> dict:
    payload = base64.b64encode(json.dumps(payload_fields).encode()).decode()
    return dict(
        message_id=message_id, topic=topic, published_at=at(hours), payload=payload
    )


def make_landing_file(
    file_id: int, path: str, content: bytes, hours: float = 0
) -> dict:
    return dict(file_id=file_id, path=path, arrived_at=at(hours), content=content)


def write_landing_file(landing_dir: Path, path: str, content: bytes) -> None:
    """Write a file to the landing directory, creating parent directories as needed."""
    (landing_dir / path).parent.mkdir(parents=True, exist_ok=True)
    (landing_dir / path).write_bytes(content)


def export(*overrides: Mapping) -> bytes:
    """Serialize `records(*overrides)` as CSV bytes."""
    buffer = io.StringIO()
    writer = csv.DictWriter(buffer, AUDIT_LAYOUT.columns, extrasaction="ignore")
    writer.writeheader()
    writer.writerows(records(*overrides))
    return buffer.getvalue().encode()


def make_word_table(*rows: Sequence[str]) -> str:
    """Build the XML for a Word table. Cells starting with ``<w:`` are treated as raw XML."""

    def render_cell(text: str) -> str:
        paragraph = f"<w:p><w:r><w:t>{escape(text)}</w:t></w:r></w:p>"
        return f"<w:tc>{text if text.startswith('<w:') else paragraph}</w:tc>"

    xml_rows = ("<w:tr>" + "".join(map(render_cell, row)) + "</w:tr>" for row in rows)
    return "<w:tbl>" + "".join(xml_rows) + "</w:tbl>"


def make_docx(*body: str, part: str = "word/document.xml") -> bytes:
    namespace = "http://schemas.openxmlformats.org/wordprocessingml/2006/main"
    xml = f'<w:document xmlns:w="{namespace}"><w:body>{"".join(body)}</w:body></w:document>'
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        archive.writestr(part, xml)
        relationship = (
            f'<Relationship Type="relationships/officeDocument" Target="/{part}"/>'
        )
        archive.writestr(
            "_rels/.rels", f"<Relationships>{relationship}</Relationships>"
        )
    return buffer.getvalue()
