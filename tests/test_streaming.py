"""Tests for streaming stages across restarts, with late and duplicate records."""

from __future__ import annotations

from dataclasses import replace

import pytest
from pyspark.errors import StreamingQueryException

from auditloom.jobs.seed import install_standard_rules
from auditloom.jobs.validate import Validator
from auditloom.sources import filesystem, tables
from auditloom.streaming import stages
from auditloom.streaming.issue_status import issue_status_stage
from auditloom.streaming.stage import Stage, read_table_stream
from tests.builders import (
    at,
    export,
    make_df,
    make_landing_file,
    make_message,
    store,
    values,
)


@pytest.fixture
def inbox(tmp_path) -> str:
    inbox_dir = tmp_path / "inbox.parquet"
    inbox_dir.mkdir()
    return str(inbox_dir)


@pytest.fixture
def send(spark, inbox):
    def append_rows(table: tables.Table, *rows: dict) -> None:
        make_df(spark, table, *rows).write.mode("append").parquet(inbox)

    return append_rows


def crash_before_checkpoint(stage: Stage) -> None:
    """Write a micro-batch, then fail the stage before Spark commits the checkpoint."""

    def handle_and_crash(batch_df) -> None:
        stage.handle(batch_df)
        raise InterruptedError

    with pytest.raises(StreamingQueryException, match="InterruptedError"):
        replace(stage, handle=handle_and_crash).catch_up()


def test_files_are_staged_and_validated_exactly_once_after_crashes(
    warehouse, inbox, send
):
    install_standard_rules(warehouse)
    store(warehouse, tables.REPORT_CATALOG, dict(report_id="P", application_id="APP-1"))
    ingest_stage, validate_stage, *_ = stages.build_event_pipeline(
        warehouse, inbox, dayfirst=True
    )
    first_file = make_landing_file(
        1, "incoming/apps.csv", export({"mfa_enabled": "No"}), hours=5
    )
    late_file_same_path = make_landing_file(
        2, "incoming/apps.csv", export({}, {}), hours=1
    )
    empty_file = make_landing_file(3, "incoming/empty.csv", b"")

    send(tables.LANDING_FILES, first_file, first_file, empty_file)
    crash_before_checkpoint(ingest_stage)
    crash_before_checkpoint(validate_stage)
    send(tables.LANDING_FILES, first_file, late_file_same_path, empty_file)
    ingest_stage.catch_up()
    validate_stage.catch_up()

    assert values(warehouse.read(tables.DATASETS), "file_id", "records_loaded") == [
        (1, 1),
        (2, 2),
    ]
    assert values(warehouse.read(tables.REJECTED_FILES), "file_id") == [3]
    report_df = Validator(warehouse).run_report()
    assert values(report_df, "total_records", "impact_rows") == [(1, 1), (2, 0)]
    topics = values(warehouse.read(tables.EVENTS), "topic")
    assert topics == ["staging-loaded"] * 2 + ["validation-complete"] * 2


def test_pipeline_alerts_on_model_generated_and_mined_rules(warehouse, inbox, send):
    install_standard_rules(warehouse)
    content = export({"mfa_enabled": "No"}, *[{}] * 19)
    send(tables.LANDING_FILES, make_landing_file(1, "incoming/apps.csv", content))
    # Stub the model with a canned response.
    response = '{"rule_name": "Written", "expression": "audit_year IS NOT NULL", "confidence": 1}'
    for stage in stages.build_event_pipeline(
        warehouse, inbox, dayfirst=True, model=lambda prompt: response
    ):
        stage.catch_up()

    alerts = values(warehouse.read(tables.ALERT_OUTBOX), "rule_name", "matched_count")
    assert alerts == [("Exception to a common pattern", 1), ("Written", 20)]


def test_alert_stage_deduplicates_and_records_malformed_messages(
    spark, warehouse, inbox, send
):
    stage = stages.alert_stage(
        warehouse, read_table_stream(spark, tables.SERVICE_MESSAGES, inbox)
    )
    named = make_message(
        1, "new-proposal", rule_name="Owners", confidence=0.75, matched_count=3
    )
    malformed = make_message(2, "new-proposal") | {"payload": "?"}
    unnamed = make_message(3, "new-proposal", -9, confidence="0.5", matched_count=1.5)
    query = stage.start("100 milliseconds")
    try:
        for batch in (
            [named, malformed, make_message(4, "review")],
            [named, malformed, unnamed],
        ):
            send(tables.SERVICE_MESSAGES, *batch)
            query.processAllAvailable()
    finally:
        query.stop()
    stage.catch_up()

    alerts_df = warehouse.read(tables.ALERT_OUTBOX)
    actual = values(alerts_df, "message_id", "rule_name", "confidence", "matched_count")
    assert actual == [(1, "Owners", 0.75, 3), (3, "unknown", None, None)]
    (body,) = values(alerts_df.filter("subject LIKE '%Owners%'"), "body")
    assert all(substring in body for substring in ("Owners", "0.75", "3"))
    assert values(warehouse.read(tables.UNDECODABLE_MESSAGES), "message_id") == [2]


def test_late_action_is_counted_without_overwriting_newer_status(
    spark, warehouse, inbox, send
):
    def make_action(
        action_id: str, hours: int, status: str | None, application_id: str | None = "A"
    ):
        issue_key = dict(run_id="r1", rule_id="R1", application_id=application_id)
        return issue_key | dict(
            action_id=action_id, initiated_at=at(hours), status=status
        )

    actions_table = tables.REMEDIATION_ACTIONS
    stage = issue_status_stage(
        warehouse, read_table_stream(spark, actions_table, inbox)
    )
    closed = make_action("b", 5, "Closed")
    send(
        actions_table,
        closed,
        make_action("c", 1, "Closed", "B"),
        make_action("x", 9, "Open", None),
    )
    crash_before_checkpoint(stage)
    send(
        actions_table,
        closed,
        make_action("a", -9000, "In Progress"),
        make_action("d", 1, None, "B"),
    )
    stage.catch_up()

    columns = ("application_id", "action_id", "status", "actions")
    statuses = values(warehouse.read(tables.ISSUE_STATUS), *columns)
    assert statuses == [("A", "b", "Closed", 2), ("B", "d", "Open", 2)]


def test_backlog_is_processed_in_multiple_commits(warehouse, inbox, send, monkeypatch):
    monkeypatch.setattr(filesystem, "FILES_PER_TRIGGER", 2)
    for file_id in range(3):
        send(
            tables.LANDING_FILES,
            make_landing_file(file_id, f"incoming/{file_id}.csv", export({})),
        )
    stages.ingest_stage(warehouse, inbox).catch_up()
    assert len(warehouse.commits()) == 2
    assert values(warehouse.read(tables.AUDIT_RECORDS), "record_id") == [1, 2, 3]
