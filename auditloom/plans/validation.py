"""Named queries that validate records against rules."""

from __future__ import annotations

from contextlib import suppress
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from auditloom.audit_pack import standard_rules
from auditloom.jobs.publish import publish_records
from auditloom.jobs.validate import Validator
from auditloom.layout import AUDIT_LAYOUT
from auditloom.operators import controls
from auditloom.operators.checks import Condition, ExistsIn, Unique
from auditloom.operators.custom_checks import run_custom_checks
from auditloom.operators.relational import union_all
from auditloom.operators.rules import Rule, RuleSet
from auditloom.operators.validation import RULE_OUTCOME_COLUMNS, summarise_table
from auditloom.plans.inputs import (
    ASSESSMENT_DATE,
    ASSESSMENT_TIME,
    DAYFIRST,
    VALIDATOR_TABLES,
    Inputs,
)
from auditloom.sources import tables
from auditloom.sources.tables import Table

BACKLOG_CHUNKS = 2

_SUMMARY_COLUMNS = (
    "run_id",
    "rule_id",
    "batch_id",
    "severity",
    "dimension",
    *RULE_OUTCOME_COLUMNS,
)


def rule_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each run's batch against all registry rules, returning one row per run and rule."""
    return Inputs(spark, data_dir).validation.summary().select(*_SUMMARY_COLUMNS)


def standard_rule_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return `rule_summary` for the sixteen standard rules, a baseline unaffected by local ones."""
    validation = Inputs(spark, data_dir).validation_against(standard_rules(spark))
    return validation.summary().select(*_SUMMARY_COLUMNS)


def failed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per failed record, rule and run, with the record's source file."""
    failures = Inputs(spark, data_dir).validation.failures()
    return failures.select(
        "run_id",
        "rule_id",
        "record_id",
        "batch_id",
        "run_timestamp",
        "application_id",
        "application_name",
        "privileged_access_count",
        "dr_test_date_dt",
        "source_file",
    )


def publish_and_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish records that fail no critical rule, quarantine the rest, and return both sets."""
    input_tables = tables.AUDIT_RECORDS, tables.VALIDATION_RUNS, tables.RULE_REGISTRY
    warehouse = Inputs(spark, data_dir).warehouse(*input_tables)
    return union_all(map(warehouse.read, publish_records(warehouse))).select(
        "record_id",
        "batch_id",
        "application_id",
        "source_file",
        "outcome",
        "failed_rule_ids",
    )


def validate_newest_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the latest batch, and return the stored results for each rule."""
    warehouse = Inputs(spark, data_dir).warehouse(
        tables.AUDIT_RECORDS, *VALIDATOR_TABLES
    )
    Validator(warehouse).validate_batch(
        None, ASSESSMENT_DATE, DAYFIRST, ASSESSMENT_TIME
    )

    impacts_by_rule = warehouse.read(tables.IMPACTS).groupBy(
        F.col("source_rule_id").alias("rule_id")
    )
    scores = warehouse.read(tables.PREDICTIONS)
    return (
        warehouse.read(tables.RULE_SUMMARIES)
        .join(impacts_by_rule.count(), "rule_id", "left")
        .join(scores.select("run_id", "confidence_score", "projected_score"), "run_id")
        .select(
            "rule_id",
            "run_id",
            "batch_id",
            "rule_name",
            "severity",
            "dimension",
            *RULE_OUTCOME_COLUMNS,
            F.zeroifnull("count").alias("impact_rows"),
            "confidence_score",
            "projected_score",
        )
    )


def resume_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test recovery: interrupt the backlog job between writes, restart it and count stored rows.

    The job is interrupted after the last chunk writes its failures, before it writes its summary.
    """
    warehouse = Inputs(spark, data_dir).warehouse(
        tables.AUDIT_RECORDS, tables.VALIDATION_RUNS, *VALIDATOR_TABLES
    )
    chunk_counter = count(1)

    def interrupt_last_chunk(written_table: Table) -> None:
        if (
            written_table == tables.AUDIT_FAILURES
            and next(chunk_counter) == BACKLOG_CHUNKS
        ):
            raise InterruptedError

    with suppress(InterruptedError):
        failing_validator = Validator(warehouse, on_progress=interrupt_last_chunk)
        failing_validator.validate_backlog(BACKLOG_CHUNKS)
    Validator(warehouse).validate_backlog()

    result_tables = {
        "summary_rows": tables.RULE_SUMMARIES,
        "failure_rows": tables.AUDIT_FAILURES,
        "impact_rows": tables.IMPACTS,
        "prediction_rows": tables.PREDICTIONS,
    }
    stored_rows = union_all(
        warehouse.read(table).select("run_id", F.lit(True).alias(name))
        for name, table in result_tables.items()
    )
    return stored_rows.groupBy("run_id").agg(
        *(F.count(name).alias(name) for name in result_tables)
    )


def normalize_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each staged record's count and date columns, parsed as integers and dates."""
    typed_records = Inputs(spark, data_dir).assessed_records
    return typed_records.select(
        "record_id",
        *AUDIT_LAYOUT.counts,
        *map(AUDIT_LAYOUT.date_column, AUDIT_LAYOUT.dates),
    )


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records whose application id is duplicated within their batch."""
    return controls.duplicate_keys(Inputs(spark, data_dir).records)


def invalid_flag_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences per batch of each flag value other than Yes and No."""
    return controls.invalid_flag_values(Inputs(spark, data_dir).records)


def date_control_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reasons records violate the recovery test and policy exception controls."""
    return controls.find_date_control_violations(
        Inputs(spark, data_dir).assessed_records
    )


def table_assertions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate four pass/fail assertions per batch, as a quick quality gate before publishing."""
    return controls.evaluate_batch_assertions(Inputs(spark, data_dir).assessed_records)


def custom_row_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count failures per batch for four custom Python checks, two of them deliberately broken."""
    records = Inputs(spark, data_dir).assessed_records
    checks = {
        "id_format": _has_malformed_id,
        "stale_control_test": _has_stale_control_test,
        "whole_table": _returns_scalar,
        "always_raises": _raises_not_implemented,
    }
    return run_custom_checks(records, checks, by=["batch_id"]).select(
        "batch_id",
        F.col("rule_id").alias("check_name"),
        "total_records",
        "failed_count",
        F.isnull("unusable_reason").alias("usable"),
    )


def _has_malformed_id(records: DataFrame) -> Column:
    return ~records.application_id.rlike(r"\AAPP-[0-9]{8}\z")


def _has_stale_control_test(records: DataFrame) -> Column:
    return F.datediff(records.assessment_date, records.last_control_test_date_dt) > 365


def _returns_scalar(records: DataFrame) -> bool:
    return AUDIT_LAYOUT.key in records.columns


def _raises_not_implemented(records: DataFrame) -> Column:
    raise NotImplementedError("this check has no logic")


def lineitem_rule_pack(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate `lineitem`, a table from another domain, with its own key and rules."""
    inputs = Inputs(spark, data_dir)
    flag = F.col("l_returnflag")
    quantity = F.col("l_quantity")
    rules = [
        Rule("L001", Unique(("l_orderkey", "l_linenumber"))),
        Rule(
            "L002",
            Condition(quantity.isNull() | F.isnan(quantity) | ~quantity.between(1, 50)),
        ),
        Rule("L003", Condition(flag.isNull() | ~flag.isin("A", "N", "R"))),
        Rule("L004", Condition((flag == "R") & ~F.col("l_linestatus").eqNullSafe("F"))),
        Rule("L005", Condition(F.expr("date(l_shipdate) > DATE '2001-01-01'"))),
        Rule("L006", ExistsIn("l_orderkey", inputs.open("orders"), "o_orderkey")),
    ]
    summary = summarise_table(inputs.open("lineitem"), RuleSet.of(spark, rules))
    return summary.select("rule_id", *RULE_OUTCOME_COLUMNS)
