"""Tests for tracing failures and drift to downstream tables."""

from __future__ import annotations

import pytest

from auditloom.operators import hot_keys, relational
from auditloom.operators.drift import summarise_drift
from auditloom.operators.impact import Target, trace_impact
from auditloom.operators.relational import create_local_df
from auditloom.sources import tables
from tests.builders import make_df, records, values


def make_mapping(name: str, *rule_ids: str, **overrides) -> dict:
    target = dict(target_table="report_catalog", join_key="application_id")
    return dict(mapping_name=name, trigger_rule_ids=list(rule_ids)) | target | overrides


@pytest.fixture(scope="module")
def catalog(spark) -> Target:
    edges = [("P", "A"), ("P", "A"), ("Q", " B"), ("Q", "")]
    rows = (dict(report_id=report_id, application_id=key) for report_id, key in edges)
    return Target(make_df(spark, tables.REPORT_CATALOG, *rows))


@pytest.fixture(autouse=True, params=["broadcast", "shuffled", "hot keys apart"])
def route(request, monkeypatch):
    """Run each test under every join strategy; all must return the same rows."""
    if request.param != "broadcast":
        monkeypatch.setattr(relational, "MAX_BROADCAST_BYTES", 0)
    if request.param == "hot keys apart":
        monkeypatch.setattr(hot_keys, "MAX_ROWS_PER_KEY", 1)


def test_duplicate_keys_fan_out_and_only_failure_join_key_is_trimmed(spark, catalog):
    failures = [("r", "R1", key, "Bea") for key in ("A", "A\t", "a", " B", " ", None)]
    schema = (
        "run_id string, rule_id string, application_id string, business_owner string"
    )
    mappings_df = make_df(
        spark,
        tables.IMPACT_MAPPINGS,
        make_mapping("reports", "R1", "R2"),
        make_mapping("other rule", "R2"),
        make_mapping("no key", "R1", join_key=None),
        make_mapping("no table", "R1", target_table="absent"),
        make_mapping(
            "owners",
            "R1",
            target_table="owners",
            join_key="business_owner",
            severity="Low",
        ),
    )
    owners = Target(
        spark.sql("SELECT 'Bea' AS business_owner"), "owners", "business_owner"
    )
    impact_df = trace_impact(
        create_local_df(spark, failures, schema), mappings_df, [catalog, owners]
    )
    assert values(
        impact_df, "mapping_name", "join_key_value", "report_id", "severity"
    ) == [
        *[("owners", "Bea", None, "Low")] * 6,
        *[("reports", "A", "P", "Medium")] * 4,
    ]


def test_drift_counts_every_record_and_samples_ten_keys(spark, catalog):
    unmatched_keys = [f"K{n:02d}" for n in range(60)]
    batch_keys = {
        "many": ["A", "K00", *unmatched_keys],
        "nulls": [None, "A"],
        "padded": ["A "],
        "none": [" B"],
    }
    staged = records(
        *(
            dict(batch_id=batch, application_id=key)
            for batch in batch_keys
            for key in batch_keys[batch]
        )
    )
    mappings_df = make_df(
        spark,
        tables.IMPACT_MAPPINGS,
        make_mapping("m"),
        make_mapping("x", join_key=None),
    )
    summary_df = summarise_drift(
        make_df(spark, tables.AUDIT_RECORDS, *staged), mappings_df, catalog
    )
    assert values(
        summary_df, "batch_id", "drifted_records", "sample_keys", "propose"
    ) == [
        ("many", 61, unmatched_keys[:10], False),
        ("nulls", 1, [], True),
        ("padded", 1, ["A "], False),
    ]
