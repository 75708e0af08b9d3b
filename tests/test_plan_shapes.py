"""Tests for the physical plan properties that determine performance at scale."""

from __future__ import annotations

import re
from dataclasses import replace

import pytest

from auditloom.layout import AUDIT_LAYOUT, FLAG_COLUMNS
from auditloom.operators.rules import RuleSet
from auditloom.plans import discover_queries
from auditloom.plans.inputs import Inputs
from auditloom.sources.tables import RULE_REGISTRY
from tests.builders import make_df, rule

# The JVM interprets methods above this size instead of JIT-compiling them.
MAX_COMPILED_METHOD_BYTES = 8000


@pytest.fixture(scope="module")
def inputs(spark, samples) -> Inputs:
    return Inputs(spark, str(samples / "sf0.001"))


@pytest.fixture(scope="module")
def with_many_rules(spark, inputs):
    conditions = [
        (
            f"{flag_column} NOT IN ('Yes', '{i}') AND {date_column}_dt < assessment_date OR audit_year = '{i}'"
            if i
            else f"{flag_column} IN ('No', '{date_column}') AND privileged_access_count > 1"
        )
        for flag_column in FLAG_COLUMNS
        for date_column in AUDIT_LAYOUT.dates
        for i in range(3)
    ]
    rules = [rule(f"R{i}", condition) for i, condition in enumerate(conditions)]
    rules.append(rule("U", AUDIT_LAYOUT.key, rule_type="unique"))
    registry_df = make_df(spark, RULE_REGISTRY, *rules)
    return replace(inputs.validation, rules=RuleSet.from_registry(registry_df))


@pytest.fixture
def explained(capsys, configure):
    configure({"spark.sql.adaptive.enabled": "false"})

    def explain(df, mode: str = "formatted") -> str:
        df.explain(mode)
        return capsys.readouterr().out

    return explain


def find_audit_record_scans(plan: str) -> list[str]:
    return [node for node in plan.split("\n\n") if "audit_records.parquet" in node]


def test_scan_count_is_independent_of_rule_count(inputs, with_many_rules, explained):
    for validation in (inputs.validation, with_many_rules):
        assert len(find_audit_record_scans(explained(validation.summary()))) == 3
        assert len(find_audit_record_scans(explained(validation.failures()))) == 1


def test_summary_prunes_columns_not_used_by_rules(inputs, explained):
    scans = "".join(find_audit_record_scans(explained(inputs.validation.summary())))
    assert not re.search("application_name|source_file|access_review_date", scans)


def test_latest_run_pushes_down_batch_id_filter(inputs, explained):
    for scan in find_audit_record_scans(explained(inputs.findings.summary())):
        assert "EqualTo(batch_id," in scan


def test_failures_plan_has_no_shuffle_when_lookups_are_small(inputs, explained):
    assert not re.search(r"\bExchange\b", explained(inputs.validation.failures()))


def test_codegen_methods_stay_below_jit_size_limit(inputs, with_many_rules, explained):
    for validation in (inputs.validation, with_many_rules):
        for df in (validation.summary(), validation.failures()):
            method_sizes = re.findall(
                r"maxMethodCodeSize:(\d+)", explained(df, "codegen")
            )
            assert max(map(int, method_sizes)) < MAX_COMPILED_METHOD_BYTES


@pytest.mark.parametrize("name", ["rule_summary", "target_impact"])
def test_core_queries_avoid_python_udfs_and_cross_joins(name, inputs, explained):
    plan = explained(discover_queries()[name](inputs.spark, inputs.folder))
    assert not re.search(
        "EvalPython|MapInArrow|MapInPandas|CartesianProduct|NestedLoop", plan
    )
