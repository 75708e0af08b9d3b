"""Mine candidate rules from the data as single-antecedent association rules.

If nearly all records with ``A = a`` have ``B = b``, the few that don't are probably wrong
(Agrawal, Imielinski and Swami, SIGMOD 1993).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from auditloom.functions.columns import isolate_codegen
from auditloom.functions.ids import proposal_id
from auditloom.functions.text import to_sql_literal
from auditloom.layout import CATEGORICAL_COLUMNS, FLAG_VALUES, FLAG_COLUMNS
from auditloom.operators.checks import FAILED_CHECKS
from auditloom.operators.proposals import PENDING
from auditloom.operators.relational import (
    broadcast_if_small,
    first_per_group,
    lookup_join,
)
from auditloom.operators.replies import FAILURE_PATTERN

MIN_SUPPORT = 20

# At most one in this many records may violate a pattern, i.e. a minimum confidence of 0.9.
EXCEPTION_RATE_DENOMINATOR = 10

# SQL predicates, one per possible consequent, that are true when a record violates it.
_VIOLATION_PREDICATES = [
    f"{flag} IS DISTINCT FROM '{value}'"
    for flag in FLAG_COLUMNS
    for value in FLAG_VALUES
]


def with_stored_failures(
    records: DataFrame, runs: DataFrame, failures: DataFrame
) -> DataFrame:
    """Build the input to `mine_best_patterns` from stored `failures`, without rerunning rules."""
    runs = broadcast_if_small(runs.select("run_id", "batch_id"))
    run_failures = lookup_join(failures, runs, ["run_id"], "left_semi")
    failing_keys = (
        run_failures.select("run_id", "record_id")
        .distinct()
        .withColumn("failing", F.lit(True))
    )
    run_records = lookup_join(records, runs, ["batch_id"])
    flagged = run_records.join(
        failing_keys.hint("merge"), ["run_id", "record_id"], "left"
    )
    return flagged.fillna({"failing": False})


def mine_best_patterns(flagged: DataFrame, known_expressions: DataFrame) -> DataFrame:
    """Return, per run, the new pattern whose exceptions include the most already failing records.

    `flagged` has one row per run and record, with either its failed checks or a `failing` flag.
    `expression` is true for the exceptions. All consequents of an antecedent (`premise`) are
    counted in a single aggregation, so only one row per run and antecedent value is shuffled.
    """
    bitmask_sql = " | ".join(
        f"if({predicate}, {1 << i}, 0)"
        for i, predicate in enumerate(_VIOLATION_PREDICATES)
    )
    records = flagged.withColumn("breaks", isolate_codegen(F.expr(bitmask_sql)))
    if FAILED_CHECKS in records.columns:
        records = records.withColumn("failing", F.array_size(FAILED_CHECKS) > 0)
    counts_sql = ", ".join(
        f"struct({i} AS breach, count(if(breaks & {1 << i} > 0, 1, NULL)) AS matched_count, "
        f"count(if(failing AND breaks & {1 << i} > 0, 1, NULL)) AS failing_matches)"
        for i in range(len(_VIOLATION_PREDICATES))
    )
    patterns = (
        records.unpivot(
            ["run_id", "breaks", "failing"],
            list(CATEGORICAL_COLUMNS),
            "premise",
            "value",
        )
        .filter("value IS NOT NULL")
        .groupBy("run_id", "premise", "value")
        .agg(
            F.count("*").alias("support"),
            F.expr(f"array({counts_sql})").alias("breaches"),
        )
        .filter(F.col("support") >= MIN_SUPPORT)
        .select("run_id", "premise", "value", "support", F.inline("breaches"))
    )

    support = F.col("support")
    matched_count = F.col("matched_count")
    predicate = F.get(F.lit(_VIOLATION_PREDICATES), "breach")
    expression = F.format_string(
        "%s = %s AND %s", "premise", to_sql_literal("value"), predicate
    )
    candidates = patterns.filter(
        (matched_count * EXCEPTION_RATE_DENOMINATOR <= support)
        & (F.col("failing_matches") > 0)
    ).select(
        "run_id",
        expression.alias("expression"),
        "support",
        matched_count,
        "failing_matches",
    )
    new_patterns = lookup_join(
        candidates, known_expressions, ["expression"], "left_anti"
    )

    exception_rate = matched_count.cast("decimal(38,25)") / support
    best_patterns = first_per_group(
        new_patterns,
        ["run_id"],
        [-F.col("failing_matches"), exception_rate, "expression"],
    )
    return best_patterns.withColumn("confidence", 1 - matched_count / support)


def proposals_from_patterns(patterns: DataFrame, runs: DataFrame) -> DataFrame:
    """Build one pending proposal per distinct expression, attributed to its earliest run."""
    timestamped = patterns.join(runs.select("run_id", "run_timestamp"), "run_id")
    return first_per_group(
        timestamped, ["expression"], ["run_timestamp", "run_id"]
    ).withColumns(
        {
            "proposal_id": proposal_id("run_timestamp", F.xxhash64("expression")),
            "created_at": F.col("run_timestamp"),
            "created_by": F.lit("Pattern miner"),
            "status": F.lit(PENDING),
            "source": F.lit(FAILURE_PATTERN),
            "rule_name": F.lit("Exception to a common pattern"),
            "description": F.format_string(
                "Only %d of %d comparable records differ like this, and %d of them fail a rule.",
                "matched_count",
                "support",
                "failing_matches",
            ),
            "severity": F.lit("Medium"),
            "dimension": F.lit("Consistency"),
            "usable": F.lit(True),
        }
    )
