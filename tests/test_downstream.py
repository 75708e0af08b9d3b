"""Tests for impact, drift and existence rules on mapped target tables, and the quality gate."""

from __future__ import annotations

import pytest

from auditloom.jobs.propose import propose_existence_rules, screen_rule_suggestions
from auditloom.jobs.publish import publish_records
from auditloom.jobs.review import apply_reviews
from auditloom.jobs.targets import trace_targets
from auditloom.jobs.validate import Validator
from auditloom.operators import relational
from auditloom.operators.drift import summarise_drift
from auditloom.operators.impact import Target
from auditloom.sources import tables
from auditloom.sources.tables import Table
from auditloom.sources.warehouse import Warehouse
from tests.builders import (
    TODAY,
    at,
    make_df,
    make_message,
    records,
    rule,
    run,
    store,
    values,
)

PEOPLE = Table("people", {"business_owner": "string"})


def make_mapping(name: str, table: str | None, join_key: str | None) -> dict:
    return dict(
        mapping_name=name,
        trigger_rule_ids=["R001"],
        target_table=table,
        join_key=join_key,
    )


@pytest.fixture
def mapped(spark, tmp_path) -> Warehouse:
    """Build a warehouse of four records; two match a duplicated owner in the attached `people`."""
    make_df(spark, PEOPLE, *[dict(business_owner="Bea")] * 2).write.parquet(
        f"{tmp_path}/people"
    )
    attached = {name: f"{tmp_path}/{name}" for name in ("people", "gone")}
    warehouse = Warehouse(spark, f"{tmp_path}/warehouse", attached)
    failing = dict(mfa_enabled="No")
    staged = records(
        failing, {}, failing | dict(business_owner=" Bea"), dict(business_owner=None)
    )
    store(warehouse, tables.AUDIT_RECORDS, *staged)
    store(warehouse, tables.VALIDATION_RUNS, run())
    store(
        warehouse,
        tables.RULE_REGISTRY,
        rule("R001", "mfa_enabled = 'No'", severity="High"),
    )
    store(warehouse, tables.REPORT_CATALOG, dict(report_id="P", application_id="APP-1"))
    store(
        warehouse,
        tables.IMPACT_MAPPINGS,
        make_mapping("a", "people", "business_owner"),
        make_mapping("b", "people", "business_owner") | dict(trigger_rule_ids=[]),
        make_mapping("c", "report_catalog", "application_id"),
        make_mapping("d", "people", "application_id"),
        make_mapping("e", "gone", "application_id"),
        make_mapping("f", "People", "business_owner"),
        make_mapping("g", "people", ""),
    )
    return warehouse


def test_each_mapping_is_traced_to_its_target_table_or_skipped(mapped, caplog):
    for _ in range(2):
        Validator(mapped).validate_backlog()
        trace_targets(mapped)
    outcomes_df = mapped.read(tables.MAPPING_OUTCOMES)
    assert values(
        outcomes_df, "mapping_name", "verdict", "impact_rows", "drifted_records"
    ) == [
        ("a", "resolved", 4, 2),
        ("b", "resolved", 0, 2),
        ("c", "resolved", 1, 3),
        ("d", "missing_key", None, None),
        ("e", "unreadable", None, None),
        ("f", "unreadable", None, None),
        ("g", "incomplete", None, None),
    ]
    impact_df = (
        mapped.read(tables.IMPACTS).select("target_table", "report_id").distinct()
    )
    assert values(impact_df) == [("people", None), ("report_catalog", "P")]
    assert "such as e: no usable table" in caplog.text


def test_drift_proposes_existence_rule_that_reflects_target_table_updates(
    spark, mapped
):
    for _ in range(2):
        propose_existence_rules(mapped)
    (proposal,) = mapped.read(tables.RULE_PROPOSALS).collect()
    assert (proposal.status, proposal.confidence, proposal.matched_count) == (
        "pending",
        0.5,
        2,
    )
    assert proposal.notes == "2 of 4 records have no business_owner that people knows."
    assert values(mapped.read(tables.EVENTS), "topic") == ["new-proposal"]

    approval = make_message(
        1, "review", proposal_id=proposal.proposal_id, decision="approve"
    )
    apply_reviews(mapped, make_df(spark, tables.SERVICE_MESSAGES, approval))
    propose_existence_rules(mapped)
    assert values(mapped.read(tables.RULE_PROPOSALS), "approved_rule_id") == ["R002"]
    store(mapped, PEOPLE, dict(business_owner=" Bea"))
    Validator(mapped).validate_batch("b1", TODAY)
    assert values(
        mapped.read(tables.AUDIT_FAILURES).filter("rule_id = 'R002'"), "record_id"
    ) == [4]


def test_handles_many_mappings_and_skips_size_check_for_large_catalog(
    spark, mapped, monkeypatch
):
    monkeypatch.setattr(relational, "MAX_BROADCAST_BYTES", 1)
    mappings = (
        make_mapping(f"m{n}", "report_catalog", "application_id") for n in range(10_001)
    )
    mappings_df = make_df(spark, tables.IMPACT_MAPPINGS, *mappings)
    mapped.replace(tables.IMPACT_MAPPINGS, mappings_df)
    validation = Validator(mapped).validation_of(mapped.read(tables.VALIDATION_RUNS))
    with monkeypatch.context() as patch:
        patch.delattr(relational, "fits_broadcast")
        drift_df = summarise_drift(
            validation.records, mappings_df, Target(mapped.open("report_catalog"))
        )
    assert values(drift_df, "drifted_records") == [3] * 10_001

    # Synthetic model reply.
    reply_text = '{"expression": "application_id IS NULL", "confidence": 0.9}'
    base_reply = dict(
        run_id="r1", task="target_drift", replied_at=at(2), reply_text=reply_text
    )
    replies = (base_reply | dict(reply_id=n, subject=f"m{n}") for n in (10_000, 10_001))
    store(mapped, tables.MODEL_REPLIES, *replies)
    verdicts = values(
        screen_rule_suggestions(mapped, validation), "reply_id", "verdict"
    )
    assert verdicts == [(10_000, "kept"), (10_001, "no_signal")]


def test_quality_gate_routes_each_record_unchanged_to_exactly_one_table(mapped):
    unvalidated_record = dict(record_id=5, batch_id="new", privileged_access_count="x")
    store(mapped, tables.AUDIT_RECORDS, unvalidated_record)
    for blocking_severities, expected in [
        (["Critical"], "published"),
        (["High"], "quarantined"),
    ]:
        published_df, quarantine_df = map(
            mapped.read, publish_records(mapped, blocking_severities)
        )
        combined_df = published_df.union(quarantine_df)
        assert values(combined_df, "record_id", "outcome", "failed_rule_ids") == [
            (1, expected, ["R001"]),
            (2, "published", []),
            (3, expected, ["R001"]),
            (4, "published", []),
            (5, "unchecked", []),
        ]
        assert set(values(published_df, "outcome")) == {"published"}
    assert values(combined_df, *tables.AUDIT_RECORDS.columns) == values(
        mapped.read(tables.AUDIT_RECORDS)
    )
