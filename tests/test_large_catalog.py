"""Tests that a catalog with small files but many rows is not broadcast through the driver."""

from __future__ import annotations

import re

import pytest

from auditloom.operators import impact
from auditloom.operators.relational import create_local_df
from auditloom.sources import tables
from tests.builders import make_df, values
from tests.test_hot_keys import final_plan
from tests.test_impact import make_mapping


@pytest.fixture
def catalog(spark, warehouse) -> impact.Target:
    catalog_df = spark.range(20_000).selectExpr(
        "'P' AS report_id",
        "concat('APP-', id) AS application_id",
        "'Audit; Board' AS consumers",
        "'mfa_enabled; criticality' AS data_fields_used",
    )
    warehouse.append(tables.REPORT_CATALOG, catalog_df)
    return impact.Target(warehouse.read(tables.REPORT_CATALOG))


@pytest.fixture
def failures(spark):
    keys_df = spark.range(100_000).selectExpr("concat('APP-', id) AS application_id")
    return keys_df.selectExpr("'r1' AS run_id", "'R1' AS rule_id", "application_id")


def get_join_strategies(join_key: str, df) -> set[str]:
    return set(re.findall(rf"(\w+Join)\S* \[{join_key}#", final_plan(df)))


def test_field_exposure_does_not_broadcast_the_catalog(spark, catalog, failures):
    rules_df = create_local_df(
        spark,
        [("R1", ["mfa_enabled", "app_status"])],
        "rule_id string, columns_used array<string>",
    )
    exposure_df = impact.compute_field_exposure(failures, rules_df, catalog)
    assert get_join_strategies("join_key_value", exposure_df) == {"SortMergeJoin"}
    assert values(exposure_df) == [("P", "mfa_enabled", 20_000, ["R1"])]


def test_consumer_exposure_does_not_broadcast_the_catalog(spark, catalog, failures):
    mappings_df = make_df(
        spark, tables.IMPACT_MAPPINGS, make_mapping("m", "R1", severity="Critical")
    )
    exposure_df = impact.consumer_exposure(failures, mappings_df, catalog)
    assert get_join_strategies("join_key_value", exposure_df) == {"SortMergeJoin"}
    assert values(exposure_df) == [
        (consumer, 1, 20_000, 20_000, 1) for consumer in ("Audit", "Board")
    ]
