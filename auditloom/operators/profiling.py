"""Profile the full history to guide rule writing: breakdowns, overlaps and estimates."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from auditloom.functions.clock import to_utc_month
from auditloom.functions.coercion import to_date
from auditloom.functions.text import is_blank, trim_to_null
from auditloom.layout import AUDIT_LAYOUT, RecordLayout
from auditloom.operators.checks import FAILED_CHECKS, count_flagged_failures
from auditloom.operators.relational import lookup_join
from auditloom.operators.runs import with_defaults
from auditloom.operators.validation import Validation
from auditloom.session import checkpoint

# HLL sketches with 2**14 registers have a standard error below 1% and take at most 16 kB.
_SKETCH_BITS = 14


def build_scorecard(validation: Validation) -> DataFrame:
    """Roll up pass rates from month, source system and dimension (`level` 3) to overall (0)."""
    rollup_columns = ["month", "source_system", "dimension"]
    flagged = validation.flagged().withColumn("month", to_utc_month("loaded_at"))
    counts = count_flagged_failures(
        flagged, validation.rules.checks, rollup_columns[:2]
    )
    rolled_up = (
        validation.rules.per_rule(counts, "dimension")
        .rollup(*rollup_columns)
        .agg(
            (len(rollup_columns) - F.bit_count(F.grouping_id())).alias("level"),
            F.sum("total_records").alias("checks"),
            F.sum("failed_count").alias("failed_checks"),
        )
    )
    pass_percentage = (
        100.0 * (F.col("checks") - F.col("failed_checks")) / F.col("checks")
    )
    return rolled_up.filter("checks > 0").select(
        "level",
        *rollup_columns,
        "checks",
        "failed_checks",
        pass_percentage.alias("pass_percentage"),
    )


def compute_rule_overlap(validation: Validation) -> DataFrame:
    """Compute overlap metrics for each pair of rules with a failing record in common.

    The records that fail each check are counted against all checks in a single aggregation, so
    the shuffle carries one row per check rather than one per pair.
    """
    exploded = validation.flagged().withColumn(
        "check_a", F.explode_outer(FAILED_CHECKS)
    )
    counts = count_flagged_failures(
        exploded, validation.rules.checks, ["check_a"]
    ).filter("failed_count > 0")
    pair_counts = checkpoint(
        counts.selectExpr(
            "check_a", "check_no AS check_b", "failed_count AS failed_both"
        )
    )
    check_totals = pair_counts.filter("check_a = check_b").withColumnRenamed(
        "check_a", "check_no"
    )
    rule_totals = validation.rules.per_rule(check_totals).select(
        "check_b", "failed_both", "rule_id"
    )
    pairs = pair_counts
    for side in "ab":
        side_totals = rule_totals.toDF(
            f"check_{side}", f"failed_{side}", f"rule_{side}"
        )
        pairs = pairs.join(side_totals, f"check_{side}")

    failed_both = F.col("failed_both")
    failed_a = F.col("failed_a")
    failed_b = F.col("failed_b")
    return pairs.filter("rule_a < rule_b").select(
        "rule_a",
        "rule_b",
        failed_a,
        failed_b,
        failed_both,
        (failed_both / (failed_a + failed_b - failed_both)).alias("jaccard"),
        (failed_both == failed_a).alias("a_implies_b"),
        (failed_both == failed_b).alias("b_implies_a"),
    )


def column_profile(records: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return exact null and blank counts and approximate distinct counts per month and column."""
    profiles = (
        F.struct(
            F.lit(name).alias("column_name"),
            F.count("*").alias("records"),
            (F.count("*") - F.count(name)).alias("nulls"),
            F.count(F.when(is_blank(name), 1)).alias("blanks"),
            F.hll_sketch_estimate(_hll_sketch(F.col(name))).alias("distinct_values"),
        )
        for name in columns
    )
    by_month = records.groupBy(to_utc_month("loaded_at").alias("month"))
    return by_month.agg(F.array(*profiles).alias("profiles")).select(
        "month", F.inline("profiles")
    )


def estimate_failing_applications(failures: DataFrame) -> DataFrame:
    """Count failures and estimate distinct applications per rule and `period` (run month or all).

    The failures are scanned once; the estimate for all months merges the monthly sketches.
    """
    monthly = failures.groupBy(
        "rule_id", to_utc_month("run_timestamp").alias("month")
    ).agg(
        F.count("*").alias("failures"),
        _hll_sketch(trim_to_null("application_id")).alias("sketch"),
    )
    periods = monthly.withColumn("period", F.explode(F.array("month", F.lit("all"))))
    return periods.groupBy("rule_id", "period").agg(
        F.sum("failures").alias("failures"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("applications"),
    )


def sampled_pass_rates(
    validation: Validation, fraction: float, seed: int = 0
) -> DataFrame:
    """Estimate the pass rate per run and rule from a random `fraction` of the records.

    Sampling hashes the record ID, so it doesn't depend on content or partitioning. Exclude
    uniqueness rules from the validation, because a sample misses most duplicates.
    """
    uniform_hash = F.xxhash64("record_id", F.lit(seed)) / 2.0**64 + 0.5
    sample_summary = replace(
        validation, records=validation.records.filter(uniform_hash < fraction)
    ).summary()
    batch_sizes = validation.records.groupBy("batch_id").agg(
        F.count("*").alias("batch_size")
    )
    pass_percentage = F.try_divide(F.col("passed_count") * 100, "total_records")
    return lookup_join(sample_summary, batch_sizes, ["batch_id"], "left").select(
        "run_id",
        "rule_id",
        F.zeroifnull("batch_size").alias("total_records"),
        F.col("total_records").alias("sample_size"),
        pass_percentage.alias("estimated_pass_percentage"),
    )


def count_date_order_evidence(
    records: DataFrame, runs: DataFrame, layout: RecordLayout = AUDIT_LAYOUT
) -> DataFrame:
    """Count, per run, the dates in its batch that parse only day-first or only month-first.

    Date order is never inferred, so a run with the wrong `dayfirst` fails valid records. A run is
    `suspect` if more dates contradict its setting than support it.
    """
    raw_dates = records.unpivot("batch_id", list(layout.dates), "column_name", "text")
    parses_day_first, parses_month_first = (
        to_date("text", F.lit(dayfirst)).isNotNull() for dayfirst in (True, False)
    )
    order_votes = raw_dates.select(
        "batch_id",
        (parses_day_first.cast("int") - parses_month_first.cast("int")).alias("lean"),
    )
    order_counts = order_votes.groupBy("batch_id").agg(
        F.count_if(F.col("lean") > 0).alias("only_day_first"),
        F.count_if(F.col("lean") < 0).alias("only_month_first"),
    )
    run_settings = with_defaults(runs).select("run_id", "batch_id", "dayfirst")
    day_first_margin = F.col("only_day_first") - F.col("only_month_first")
    return (
        lookup_join(run_settings, order_counts, ["batch_id"], "left")
        .fillna(0)
        .select(*run_settings.columns, "only_day_first", "only_month_first")
        .withColumn(
            "suspect",
            F.when(F.col("dayfirst"), day_first_margin < 0).otherwise(
                day_first_margin > 0
            ),
        )
    )


def _hll_sketch(column: Column) -> Column:
    """Aggregate strings into an HLL sketch, hashing first because sketches skip empty strings."""
    return F.hll_sketch_agg(
        F.when(column.isNotNull(), F.xxhash64(column)), _SKETCH_BITS
    )
