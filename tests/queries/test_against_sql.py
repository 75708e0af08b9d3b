"""Compare the named queries with their reference SQL, and check free-text columns it doesn't specify."""

from __future__ import annotations

import json
import re

import duckdb
import pytest

from auditloom.audit_pack import standard_rules
from auditloom.layout import AUDIT_LAYOUT
from auditloom.plans import discover_queries, sql
from tests.queries.comparing import SqlRunner, assert_same_rows


@pytest.fixture(scope="module")
def staged(stated) -> dict[int, dict]:
    """Return the audit columns of each staged record, keyed by record ID."""
    rows = stated.select("FROM audit_records")
    return {
        row["record_id"]: {column: row[column] for column in AUDIT_LAYOUT.columns}
        for row in rows
    }


@pytest.mark.parametrize("name", sorted(discover_queries().keys() & sql.names()))
def test_query_matches_reference_sql(name, result, stated):
    assert_same_rows(result(name), stated[name])


def test_standard_rule_summary(spark, result, data_dir):
    database = sql.register_parquet_views(duckdb.connect(), data_dir)
    database.from_arrow(standard_rules(spark).toArrow()).create_view("rule_registry")
    assert_same_rows(
        result("standard_rule_summary"), SqlRunner(database)["rule_summary"]
    )


@pytest.mark.parametrize("name", ["rule_registry_check", "candidate_dry_run"])
def test_reason_is_set_if_and_only_if_rule_is_invalid(name, result):
    assert all(
        row["reason"] is None if row["usable"] else row["reason"]
        for row in result(name)
    )


def test_evidence_matches_staged_record(result, staged):
    for row in result("issue_evidence"):
        assert list(json.loads(row["evidence"]).items()) == list(
            staged[row["record_id"]].items()
        )


def test_notices_include_first_failing_record(result, stated, staged):
    first_failures = {
        (row["rule_id"], row["application_id"]): staged[row["record_id"]]
        for row in stated["issue_evidence"]
        if row["position"] == 1
    }
    for notice in result("remediation_notices"):
        record = first_failures[notice["rule_id"], notice["application_id"]]
        assert notice["evidence"] == "\n".join(
            f"{k}: {v}" for k, v in record.items() if v
        )
        assert notice["app_label"] in notice["subject"]
        assert all(
            notice[field] in notice["body"] for field in ("rule_id", "evidence", "sla")
        )


def test_advice_falls_back_to_message_with_failed_count(result):
    for row in result("recommend_remediation"):
        if row["model_advice"] is None:
            assert f" {row['failed_count']} " in row["advice"]
        else:
            assert row["advice"] == row["model_advice"]


def test_drift_notes_include_count_join_key_and_table(result):
    for row in result("drift_summary"):
        assert re.match(
            rf"{row['drifted_records']} .*application_id.*report_catalog", row["note"]
        )


def test_new_proposals_have_unique_ids_and_notes_when_invalid(result):
    proposals = result("propose_rules")
    ids = {row["proposal_id"] for row in proposals}
    assert len(ids) == len(proposals)
    assert all(
        re.fullmatch(r"P-\d{14}-[0-9a-f]{8}", proposal_id) for proposal_id in ids
    )
    assert all(row["notes"] for row in proposals if row["usable"] is False)


def test_each_streamed_proposal_matches_a_screened_candidate(result, stated):
    def get_candidate_key(row: dict) -> tuple:
        return row["expression"], row["run_id"], row["source"], row["confidence"]

    candidate_keys = set(map(get_candidate_key, stated["screen_candidates"]))
    assert set(map(get_candidate_key, result("stream_propose_rules"))) <= candidate_keys
