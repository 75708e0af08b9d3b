"""Detailed reports for the audit controls that need more than a pass/fail result.

The date controls expect records as returned by `normalize.normalize_records`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from auditloom.functions.text import trim_to_null, trimmed
from auditloom.layout import FLAG_VALUES, MANDATORY_FLAG_COLUMNS
from auditloom.operators.relational import lookup_join, materialise_lookup


def duplicate_keys(records: DataFrame) -> DataFrame:
    """Return the records whose trimmed application id is duplicated within a batch.

    `copies` counts the records with that id, and `distinct_names` distinguishes a duplicated
    record from different applications sharing one id.
    """
    key_columns = ["batch_id", "application_key"]
    keyed = records.withColumn("application_key", trim_to_null("application_id"))
    name_counts = keyed.groupBy(*key_columns, "application_name").agg(
        F.count("application_key").alias("n")
    )
    key_counts = name_counts.groupBy(*key_columns).agg(
        F.sum("n").alias("copies"), F.count("application_name").alias("distinct_names")
    )
    duplicates = lookup_join(
        keyed, materialise_lookup(key_counts.filter("copies > 1")), key_columns
    )
    return duplicates.select("record_id", *key_columns, "copies", "distinct_names")


def invalid_flag_values(records: DataFrame) -> DataFrame:
    """Count records per batch, mandatory flag column and value other than Yes or No."""
    values = records.unpivot(
        "batch_id", list(MANDATORY_FLAG_COLUMNS), "column_name", "value"
    )
    invalid = values.filter(~_is_valid_flag("value"))
    return invalid.groupBy("batch_id", "column_name", "value").agg(
        F.count("*").alias("records")
    )


def find_date_control_violations(records: DataFrame) -> DataFrame:
    """Return one row per record and violated date control, with its `reason` and `days_off`."""
    controls = {
        "recovery_test": _recovery_test_violation(),
        "exception_expiry": _exception_expiry_violation(),
        "future_test": _future_test_violation(),
    }
    violations = records.withColumns(controls).unpivot(
        ["record_id", "batch_id"], list(controls), "check_name", "miss"
    )
    return violations.filter("miss IS NOT NULL").select(
        "record_id", "check_name", "batch_id", "miss.*"
    )


def evaluate_batch_assertions(records: DataFrame) -> DataFrame:
    """Evaluate four assertions per batch. Unlike in the uniqueness rule, blank ids can be duplicates."""
    assertions = {
        "all_yes_no": F.least(*map(_is_valid_flag, MANDATORY_FLAG_COLUMNS)),
        "dr_test_valid": _recovery_test_violation().isNull(),
        "exception_expiry_valid": _exception_expiry_violation().isNull(),
    }
    per_key = records.groupBy("batch_id", trimmed("application_id")).agg(
        (F.count("application_id") <= 1).alias("is_unique"),
        *(F.bool_and(predicate).alias(name) for name, predicate in assertions.items()),
    )
    return per_key.groupBy("batch_id").agg(
        *(F.bool_and(name).alias(name) for name in ("is_unique", *assertions))
    )


def _is_valid_flag(column: str) -> Column:
    return F.coalesce(F.col(column).isin(*FLAG_VALUES), F.lit(False))


def _build_violation(reason: str, days_off: Column | None = None) -> Column:
    return F.struct(
        F.lit(reason).alias("reason"), F.lit(days_off).cast("int").alias("days_off")
    )


def _recovery_test_violation() -> Column:
    violation = F.when(
        ~F.col("dr_test_completed").eqNullSafe("Yes"), _build_violation("not_completed")
    ).when(F.isnull("dr_test_date_dt"), _build_violation("no_date"))
    return F.when(F.col("criticality") == "Critical", violation)


def _exception_expiry_violation() -> Column:
    days_overdue = F.datediff("assessment_date", "exception_expiry_date_dt")
    violation = F.when(days_overdue.isNull(), _build_violation("no_date")).when(
        days_overdue > 0, _build_violation("expired", days_overdue)
    )
    return F.when(F.col("policy_exception") == "Yes", violation)


def _future_test_violation() -> Column:
    days_ahead = F.datediff("dr_test_date_dt", "assessment_date")
    return F.when(days_ahead > 0, _build_violation("future", days_ahead))
