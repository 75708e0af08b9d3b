"""End-to-end CLI tests, from initializing a warehouse to closing an issue."""

from __future__ import annotations

import pytest

from auditloom import cli
from auditloom.sources.tables import AUDIT_RECORDS, SERVICE_MESSAGES
from tests.builders import (
    write_landing_file,
    export,
    make_df,
    make_message,
    records,
    make_docx,
    make_word_table,
)


@pytest.fixture
def command(spark, capsys, monkeypatch):
    """Return a CLI runner that uses the test Spark session and returns stdout with spaces removed."""
    monkeypatch.setattr(cli, "build_session", lambda master, settings: spark)

    def run_cli(*args: object) -> str:
        cli.main(list(map(str, args)))
        return capsys.readouterr().out.replace(" ", "")

    return run_cli


def test_ingested_file_creates_issue_that_can_be_closed(spark, command, tmp_path):
    warehouse, landing, requests = (
        tmp_path / name for name in ("store", "landing", "requests")
    )
    write_landing_file(landing, "incoming/apps.csv", export({"mfa_enabled": "No"}, {}))
    write_landing_file(
        landing,
        "lookups/report_catalog/all.csv",
        b"report_id,application_id\nP,APP-1\n",
    )
    request = make_message(1, "ignore", rule_id="R009", application_id="APP-1")
    make_df(spark, SERVICE_MESSAGES, request).write.parquet(str(requests))

    command("init", warehouse)
    command("seed", warehouse, "report_catalog", landing)
    command("watch", warehouse, landing, "--dayfirst")
    outcomes = command("act", warehouse, "--attach", f"service_messages={requests}")
    assert "|ignore|logged|1|" in outcomes
    command("compact", warehouse)

    statement = """
        SELECT report_id, remediation_status
        FROM apps_at_risk JOIN issues_by_application USING (rule_id, application_id)
        WHERE rule_id = :rule
    """
    assert "|P|Closed|" in command(
        "sql", warehouse, statement, "--parameter", "rule=R009"
    )
    command("export", warehouse, tmp_path / "export")
    exported = {path.parent.name for path in tmp_path.glob("export/*/*.csv")}
    assert exported == {"records", "summary", "impact"}


def test_tables_and_files_are_validated_against_handbook_rules(
    spark, command, tmp_path
):
    warehouse, landing, source = (
        tmp_path / name for name in ("store", "landing", "source")
    )
    handbook = make_docx(
        make_word_table(["Rule ID", "Name"], ["R009", "Second factor"])
    )
    write_landing_file(landing, "functional-docs/rules.docx", handbook)
    write_landing_file(landing, "incoming/cut.csv", b'"application_id')
    spark.sql("SELECT 1 AS application_id, 'High' AS criticality").write.parquet(
        str(source)
    )

    command("handbooks", warehouse, landing)
    assert "|Rejected|NULL|endsinsidequotes|" in command("ingest", warehouse, landing)
    command("ingest-table", warehouse, f"parquet.`{source}`")
    summary = command("validate", warehouse, "--assessment-date", "2026-08-03")
    assert "|R009|High|1|1|0|0.0|Failed|" in summary

    commits = set((warehouse / "commits").iterdir())
    for noop_command in ("backlog", "review"):
        command(noop_command, warehouse)
    assert set((warehouse / "commits").iterdir()) == commits


def test_rejected_command_exits_with_message_and_error_code(command, capsys, tmp_path):
    with pytest.raises(SystemExit, match="1"):
        command("validate", tmp_path)
    assert "no batch to validate" in capsys.readouterr().err


def test_typed_table_is_validated_traced_to_targets_and_published(
    spark, command, tmp_path
):
    warehouse = tmp_path / "store"
    source = tmp_path / "source"
    dr_tested_app = {"criticality": "Critical", "dr_test_date": "23/01/2026"}
    staged = records(dr_tested_app, {"mfa_enabled": "No"})
    make_df(spark, AUDIT_RECORDS, *staged).write.parquet(str(source))
    date_args = "--date-form", "dd/MM/yyyy"

    command("init", warehouse)
    summary = command(
        "upload-table",
        warehouse,
        f"parquet.`{source}`",
        *date_args,
        "--region",
        "North",
    )
    assert "|R009|Critical|2|1|" in summary and "|R012|High|2|0|" in summary
    assert "|report_catalog|application_id|resolved|0|2|" in command(
        "targets", warehouse
    )
    command("compact", warehouse, "--records")
    outcomes = command("publish", warehouse, *date_args)
    assert "|published|1|" in outcomes and "|quarantined|1|" in outcomes
