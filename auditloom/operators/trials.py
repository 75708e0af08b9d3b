"""Dry runs of proposed conditions against staged records, before they are adopted as rules.

A condition must be compiled into a query plan to be evaluated. The distinct usable conditions are
therefore collected in chunks, with one pass over the records per chunk, so there is no limit on
their number.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from auditloom.layout import AUDIT_LAYOUT, RecordLayout
from auditloom.operators.checks import (
    CONDITIONS_PER_PASS,
    FAILED_CHECKS,
    Condition,
    count_failures,
    flag_failed_checks,
)
from auditloom.operators.conditions import compile_condition, validate_conditions
from auditloom.operators.normalize import cast_count_columns, with_dates
from auditloom.operators.relational import (
    collect_in_chunks,
    create_local_df,
    lookup_join,
    materialise_lookup,
    union_all,
)
from auditloom.operators.runs import RUN_SETTING_COLUMNS, with_defaults
from auditloom.operators.validation import Validation
from auditloom.session import checkpoint

_COUNT_COLUMNS = ("total_records", "matched_count")


def dry_run(
    candidates: DataFrame,
    records: DataFrame,
    runs: DataFrame,
    layout: RecordLayout = AUDIT_LAYOUT,
    per_pass: int = CONDITIONS_PER_PASS,
) -> DataFrame:
    """Evaluate each candidate's `expression` using the batch and settings of its `run_id`.

    Adds `usable`, `reason`, `total_records` and `matched_count`. An unusable expression is never
    executed and matches nothing.
    """
    # Wrap the expression in a struct to make the join null-safe.
    join_key = F.struct("expression").alias("_text")
    validated = validate_conditions(candidates.select("expression").distinct(), layout)
    validity_lookup = materialise_lookup(validated.select(join_key, "usable", "reason"))

    settings = with_defaults(runs).select("run_id", *RUN_SETTING_COLUMNS)
    with_settings = lookup_join(candidates, settings, ["run_id"], "left")
    with_validity = lookup_join(
        with_settings.select("*", join_key), validity_lookup, ["_text"]
    )
    output_cols = [*candidates.columns, "usable", "reason"]
    keyed_candidates = checkpoint(
        with_validity.select(*output_cols, _trial().alias("_trial"))
    )

    trials = keyed_candidates.select("_trial.*").filter("batch_id IS NOT NULL")
    zero_counts = dict.fromkeys(_COUNT_COLUMNS, F.lit(0).cast("bigint"))
    match_counts = [keyed_candidates.select("_trial").withColumns(zero_counts).limit(0)]
    for chunk in collect_in_chunks(trials.select("expression").distinct(), per_pass):
        match_counts.append(
            _count_matches(trials, records, [row.expression for row in chunk], layout)
        )

    with_counts = lookup_join(
        keyed_candidates, union_all(match_counts), ["_trial"], "left"
    )
    return with_counts.fillna(0, _COUNT_COLUMNS).select(*output_cols, *_COUNT_COLUMNS)


def compile_numbered_conditions(
    spark: SparkSession, expressions: Sequence[str]
) -> tuple[DataFrame, dict[int, Column]]:
    """Number usable expressions and compile them for evaluation on typed rows.

    Returns a lookup table of `n` and `expression`, and the compiled conditions keyed by `n`.
    """
    expression_lookup = create_local_df(
        spark, enumerate(expressions), "n int, expression string"
    )
    return expression_lookup, dict(enumerate(map(compile_condition, expressions)))


def _trial() -> Column:
    """Build the key of run settings and `expression` that determines a candidate's counts.

    The candidate must already be validated. An expression that can't be run is replaced with
    FALSE, so only the batch's records are counted. The assessment date is null unless the
    expression references it, so runs of the same batch on different days share one trial.
    """
    is_runnable = F.col("usable") & F.isnotnull("assessment_date")
    expression = F.when(is_runnable, F.col("expression")).otherwise("FALSE")
    assessment_date = F.when(
        F.lower(expression).contains("assessment_date"), F.col("assessment_date")
    )
    return F.struct(
        "batch_id",
        assessment_date.alias("assessment_date"),
        "dayfirst",
        expression.alias("expression"),
    )


def _count_matches(
    trials: DataFrame, records: DataFrame, expressions: list[str], layout: RecordLayout
) -> DataFrame:
    """Count the total and matching records for each `_trial`.

    Each record is joined and cast once per distinct set of run settings for its batch, regardless
    of the number of conditions.
    """
    expression_lookup, conditions = compile_numbered_conditions(
        trials.sparkSession, expressions
    )
    numbered = lookup_join(trials, expression_lookup, ["expression"])
    settings = numbered.groupBy(*RUN_SETTING_COLUMNS).agg(
        F.collect_set("n").alias("_tried")
    )
    joined = lookup_join(
        cast_count_columns(records, layout), materialise_lookup(settings), ["batch_id"]
    )
    checks = {
        n: Condition(F.array_contains("_tried", n) & predicate)
        for n, predicate in conditions.items()
    }
    counts = count_failures(
        with_dates(joined, layout), checks, [*RUN_SETTING_COLUMNS, "_tried"]
    )
    trial_counts = counts.withColumnRenamed("check_no", "n").filter(
        "array_contains(_tried, n)"
    )
    return checkpoint(
        lookup_join(trial_counts, expression_lookup, ["n"]).select(
            F.struct(*RUN_SETTING_COLUMNS, "expression").alias("_trial"),
            "total_records",
            F.col("failed_count").alias("matched_count"),
        )
    )


def select_by_greedy_coverage(
    validation: Validation,
    proposals: DataFrame,
    max_rounds: int = 10,
    per_pass: int = CONDITIONS_PER_PASS,
) -> DataFrame:
    """Iteratively select the proposed condition that matches the most uncovered records.

    This is the greedy approximation of maximum coverage. The records are aggregated once to a
    count per set of matching conditions; each round is a single aggregation over those counts.
    """
    deduplicated = proposals.groupBy("expression").agg(
        F.min("proposal_id").alias("proposal_id")
    )
    # IDs increase in expression order, so ties can be broken without comparing strings.
    numbered = deduplicated.orderBy("expression").withColumn(
        "id", F.monotonically_increasing_id()
    )
    candidates = checkpoint(validate_conditions(numbered, validation.layout)).filter(
        "usable"
    )
    match_counts = checkpoint(_count_by_matches(validation, candidates, per_pass))

    covered_count = (
        match_counts.filter("caught").agg(F.zeroifnull(F.sum("records"))).first()[0]
    )
    uncovered = match_counts.filter("NOT caught")
    selected = []
    for round_no in range(1, max_rounds + 1):
        exploded = uncovered.select(F.explode("matches").alias("id"), "records")
        gains = exploded.groupBy("id").agg(F.sum("records").alias("gain"))
        best = gains.orderBy(F.desc("gain"), "id").first()
        if best is None:
            break
        covered_count += best.gain
        selected.append((round_no, best.id, best.gain, covered_count))
        uncovered = uncovered.filter(~F.array_contains("matches", best.id))

    schema = "round int, id bigint, newly_caught bigint, caught_total bigint"
    return (
        create_local_df(proposals.sparkSession, selected, schema)
        .join(candidates, "id")
        .select("round", "expression", "proposal_id", "newly_caught", "caught_total")
    )


def _count_by_matches(
    validation: Validation, candidates: DataFrame, per_pass: int
) -> DataFrame:
    """Count records already `caught` by existing checks, and the rest by their set of `matches`."""
    flagged = validation.flagged()
    records = flagged.withColumn("caught", F.array_size(FAILED_CHECKS) > 0).drop(
        FAILED_CHECKS
    )

    def evaluate_chunk(chunk: Sequence[Row]) -> DataFrame:
        checks = {row.id: Condition(compile_condition(row.expression)) for row in chunk}
        matches = F.when(~F.col("caught"), F.col(FAILED_CHECKS)).alias("matches")
        return flag_failed_checks(records, checks).select(
            "run_id", "record_id", "caught", matches
        )

    chunks = collect_in_chunks(candidates, per_pass)
    matched = evaluate_chunk(next(chunks, ()))
    # The first pass includes every record, so later passes only need to checkpoint their matches.
    later_passes = [
        checkpoint(evaluate_chunk(chunk).filter("array_size(matches) > 0"))
        for chunk in chunks
    ]
    if later_passes:
        matched = union_all([matched, *later_passes])
        matched = matched.groupBy("run_id", "record_id", "caught").agg(
            F.sort_array(F.flatten(F.collect_list("matches"))).alias("matches")
        )
    return matched.groupBy("caught", "matches").agg(F.count("*").alias("records"))
