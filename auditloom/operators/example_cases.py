"""Execution of a proposal's suggested test cases, to verify that it behaves as intended."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date
from itertools import batched

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from auditloom.functions.columns import isolate_codegen
from auditloom.functions.json_text import is_single_json_value
from auditloom.layout import AUDIT_LAYOUT, RecordLayout
from auditloom.operators.checks import CONDITIONS_PER_METHOD, CONDITIONS_PER_PASS
from auditloom.operators.conditions import validate_conditions
from auditloom.operators.normalize import normalize_records
from auditloom.operators.relational import (
    collect_in_chunks,
    lookup_join,
    materialise_lookup,
    union_all,
)
from auditloom.operators.trials import compile_numbered_conditions
from auditloom.session import checkpoint


def run_suggested_tests(
    proposals: DataFrame,
    assessment_date: date,
    dayfirst: bool,
    layout: RecordLayout = AUDIT_LAYOUT,
) -> DataFrame:
    """Return each proposal's number of `tests`, the positions of `disagreeing` ones, and a `verdict`.

    The verdict is the first that applies: unusable (never executed), untested, contradicted,
    confirmed. Each test expects its record to either "fail" (match the condition) or "pass".
    """
    validated = validate_conditions(proposals.select("expression").distinct(), layout)
    usable = materialise_lookup(validated.select("expression", "usable")).filter(
        "usable"
    )
    cases = checkpoint(_build_test_records(proposals, layout))

    mismatches = [cases.select("proposal_id", "position").limit(0)]
    for chunk in collect_in_chunks(usable, CONDITIONS_PER_PASS):
        condition_numbers, conditions = compile_numbered_conditions(
            cases.sparkSession, [row.expression for row in chunk]
        )
        is_match = _matches_condition(conditions)
        numbered = lookup_join(cases, condition_numbers, ["expression"])
        normalized = normalize_records(numbered, assessment_date, dayfirst, layout)
        outcomes = normalized.select(
            "proposal_id", "position", (is_match != F.col("fails")).alias("wrong")
        )
        mismatches.append(checkpoint(outcomes).filter("wrong").drop("wrong"))

    test_counts = cases.groupBy("proposal_id").agg(F.count("*").alias("tests"))
    mismatch_positions = F.sort_array(F.collect_list("position")).alias("disagreeing")
    results = (
        lookup_join(
            proposals.select("proposal_id", "expression"),
            usable,
            ["expression"],
            "left",
        )
        .join(test_counts, "proposal_id", "left")
        .join(
            union_all(mismatches).groupBy("proposal_id").agg(mismatch_positions),
            "proposal_id",
            "left",
        )
    )
    verdict = (
        F.when(F.isnull("usable"), "unusable")
        .when(F.isnull("tests"), "untested")
        .when(F.isnotnull("disagreeing"), "contradicted")
        .otherwise("confirmed")
    )
    return results.select(
        "proposal_id",
        F.zeroifnull("tests").alias("tests"),
        F.coalesce("disagreeing", F.array()).alias("disagreeing"),
        verdict.alias("verdict"),
    )


def _matches_condition(conditions: Mapping[int, Column]) -> Column:
    """Return whether a normalized row matches the condition identified by its `n` column."""
    branches = (
        F.when(F.expr(f"n = {n}"), condition) for n, condition in conditions.items()
    )
    chunk_results = (
        isolate_codegen(F.coalesce(*chunk))
        for chunk in batched(branches, CONDITIONS_PER_METHOD)
    )
    return F.greatest(F.lit(False), *chunk_results)


def _build_test_records(proposals: DataFrame, layout: RecordLayout) -> DataFrame:
    """Build one staging record per well-formed test, with its `position` and expected `fails` flag."""
    # Parse twice: variants preserve the JSON types, and strings preserve the formatting of numbers.
    tests_json = F.when(
        is_single_json_value("suggested_tests", "["), F.col("suggested_tests")
    )
    variants = F.try_variant_get(F.try_parse_json(tests_json), "$", "array<variant>")
    zipped = F.arrays_zip(
        variants.alias("typed"),
        F.from_json(tests_json, "array<string>").alias("written"),
    )
    tests = proposals.select(
        "proposal_id", "expression", F.posexplode(zipped).alias("place", "test")
    )
    parsed = tests.select(
        "proposal_id",
        "expression",
        (F.col("place") + 1).alias("position"),
        F.try_variant_get("test.typed", "$.expected", "string").alias("expected"),
        F.try_variant_get("test.typed", "$.input", "map<string,variant>").alias(
            "members"
        ),
        F.from_json("test.written", "input map<string,string>")["input"].alias("texts"),
    )

    def extract_input_value(column: str) -> Column:
        value_type = F.schema_of_variant(F.col("members")[column])
        return F.when(
            value_type.rlike("^(STRING|BIGINT|DECIMAL|DOUBLE)"), F.col("texts")[column]
        )

    return parsed.filter("members IS NOT NULL AND expected IN ('fail', 'pass')").select(
        "proposal_id",
        "expression",
        "position",
        (F.col("expected") == "fail").alias("fails"),
        *(extract_input_value(column).alias(column) for column in layout.columns),
    )
