"""Screen candidate rules and convert them into pending proposals."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from auditloom.functions.ids import proposal_id
from auditloom.functions.text import fill_null
from auditloom.operators.drift import MIN_MATCH_RATE, format_drift_note, match_rate
from auditloom.operators.impact import TARGET_TAGS
from auditloom.operators.relational import lookup_join, materialise_lookup
from auditloom.operators.replies import (
    FAILURE_PATTERN,
    TARGET_DRIFT,
    get_latest_replies,
    parse_reply_fields,
)
from auditloom.operators.rules import EXISTS_IN, EXISTS_SEPARATOR
from auditloom.operators.runs import RUN_TAGS
from auditloom.operators.sequences import number_rows
from auditloom.session import checkpoint

PENDING = "pending"
APPROVED = "approved"
REJECTED = "rejected"

KEPT = "kept"
MIN_CONFIDENCE = 0.5

# Default values for fields that a candidate leaves null.
PROPOSAL_DEFAULTS = {
    "rule_name": "AI Proposed Rule",
    "severity": "Medium",
    "dimension": "Unknown",
}

_RULE_TASKS = (FAILURE_PATTERN, TARGET_DRIFT)


def pending(proposals: DataFrame) -> DataFrame:
    """Return the proposals that are awaiting a decision."""
    return proposals.filter(F.col("status") == PENDING)


def get_known_expressions(registry: DataFrame, proposals: DataFrame) -> DataFrame:
    """Return the distinct expressions of registered rules and approved or pending proposals.

    Rejected expressions may be proposed again. A proposal's empty expression counts as known only
    if it came from a stored reply.
    """
    active_proposals = proposals.filter(F.col("status").isin(PENDING, APPROVED))
    eligible_proposals = active_proposals.filter(
        "expression != '' OR reply_id IS NOT NULL"
    )
    expressions = registry.select("expression").union(
        eligible_proposals.select("expression")
    )
    return materialise_lookup(expressions.filter("expression IS NOT NULL").distinct())


def filter_rule_suggestions(replies: DataFrame) -> DataFrame:
    """Return the replies to tasks that asked the model for a new rule."""
    return replies.filter(F.col("task").isin(*_RULE_TASKS))


def with_signals(
    replies: DataFrame, summary: DataFrame, drift: DataFrame, mappings: DataFrame
) -> DataFrame:
    """Return the latest suggestions for the runs in `summary`, with failure and drift signals.

    `has_failures` is true if the run had failures, and `drifted_records` is its batch's count for
    the mapping that the reply refers to. `drift` holds these counts per batch and target.
    """
    runs = summary.groupBy(*RUN_TAGS).agg(
        (F.sum("failed_count") > 0).alias("has_failures")
    )
    run_replies = lookup_join(
        get_latest_replies(replies, *_RULE_TASKS), runs, ["run_id"]
    )
    mapping_targets = mappings.select(
        F.col("mapping_name").alias("subject"), *TARGET_TAGS
    )
    with_targets = lookup_join(run_replies, mapping_targets, ["subject"], "left")
    return lookup_join(with_targets, drift, ["batch_id", *TARGET_TAGS], "left")


def screen_candidates(
    suggestions: DataFrame,
    known_expressions: DataFrame,
    min_confidence: float = MIN_CONFIDENCE,
) -> DataFrame:
    """Add a `verdict` to each suggestion returned by `with_signals`.

    The first matching verdict applies: no_signal (the run had no failures, or the reply's mapping
    had no drift), known, low_confidence, repeat (a duplicate of an earlier reply), then kept.
    """
    candidates = parse_reply_fields(
        suggestions,
        texts=["rule_name", "description", "expression", "severity", "dimension"],
        numbers=["confidence"],
        documents=["suggested_tests"],
    ).fillna({"expression": "", "confidence": 0.0})

    has_drift = F.col("drifted_records") > 0
    has_signal = F.when(
        F.col("task") == FAILURE_PATTERN, F.col("has_failures")
    ).otherwise(has_drift)
    rejection_reason = (
        F.when(~fill_null(has_signal, False), "no_signal")
        .when(F.col("is_known"), "known")
        .when(F.col("confidence") < min_confidence, "low_confidence")
    )
    with_known_flag = lookup_join(
        candidates,
        known_expressions.withColumn("is_known", F.lit(True)),
        ["expression"],
        "left",
    )
    screened = checkpoint(
        with_known_flag.withColumn("verdict", rejection_reason).drop("is_known")
    )

    sort_key = F.struct("run_timestamp", "run_id", "task", "reply_id")
    first_replies = (
        screened.filter("verdict IS NULL")
        .groupBy("expression")
        .agg(F.min_by("reply_id", sort_key).alias("first_reply"))
    )
    dedup_verdict = F.when(F.col("reply_id") == F.col("first_reply"), KEPT).otherwise(
        "repeat"
    )
    return (
        lookup_join(screened, first_replies, ["expression"], "left")
        .withColumn("verdict", F.coalesce("verdict", dedup_verdict))
        .withColumnRenamed("task", "source")
        .drop("first_reply")
    )


def proposals_from_replies(candidates: DataFrame, dry_runs: DataFrame) -> DataFrame:
    """Build pending proposals from the `candidates` that passed screening.

    `dry_runs` holds the dry-run results for the failure-pattern candidates.
    """
    dry_run_results = dry_runs.select("reply_id", "usable", "reason", "matched_count")
    drift_note = F.format_string(
        "Mapping %s: %d records are missing from its target.",
        "subject",
        "drifted_records",
    )
    dry_run_note = F.concat(F.lit("Unusable condition: "), "reason")
    enriched = candidates.join(dry_run_results, "reply_id", "left").fillna(
        PROPOSAL_DEFAULTS
    )
    return enriched.withColumns(
        {
            "proposal_id": proposal_id("replied_at", "reply_id"),
            "created_at": F.col("replied_at"),
            "created_by": F.lit("AI"),
            "status": F.lit(PENDING),
            "matched_count": F.coalesce("matched_count", "drifted_records"),
            "notes": F.when(F.col("source") == TARGET_DRIFT, drift_note).otherwise(
                dry_run_note
            ),
        }
    )


def proposals_from_drift(drift: DataFrame, run: DataFrame) -> DataFrame:
    """Propose an existence rule for each target matching most, but not all, of a run's batch."""
    should_propose = (F.col("drifted_records") > 0) & (match_rate() >= MIN_MATCH_RATE)
    expression = F.concat_ws(EXISTS_SEPARATOR, "join_key", "target_table")
    return (
        drift.filter(should_propose)
        .join(run.select(*RUN_TAGS), "batch_id")
        .withColumns(
            {
                "proposal_id": proposal_id("run_timestamp", F.xxhash64(expression)),
                "created_at": F.col("run_timestamp"),
                "created_by": F.lit("Drift monitor"),
                "status": F.lit(PENDING),
                "source": F.lit(TARGET_DRIFT),
                "confidence": match_rate(),
                "rule_name": F.format_string(
                    "%s exists in %s", "join_key", "target_table"
                ),
                "description": F.lit(
                    "Every record's key must be known to the downstream table."
                ),
                "rule_type": F.lit(EXISTS_IN),
                "expression": expression,
                "severity": F.lit("High"),
                "dimension": F.lit("Integrity"),
                "usable": F.lit(True),
                "matched_count": F.col("drifted_records"),
                "notes": format_drift_note(),
            }
        )
    )


def get_existence_proposals(proposals: DataFrame) -> DataFrame:
    """Return existence proposals with `target_table` and `join_key` parsed from `expression`."""
    parts = F.split("expression", EXISTS_SEPARATOR, 2)
    parsed_columns = {"target_table": F.get(parts, 1), "join_key": F.get(parts, 0)}
    return proposals.filter(F.col("rule_type") == EXISTS_IN).withColumns(parsed_columns)


def queue(proposals: DataFrame) -> DataFrame:
    """Add each proposal's `position` within its status (newest first) and an `is_latest` flag."""
    newest_first = [F.desc("created_at"), F.desc("proposal_id")]
    latest_id = proposals.orderBy(*newest_first).select("proposal_id").limit(1).scalar()
    ranked = number_rows(proposals, newest_first, "position", within=["status"])
    return ranked.withColumn("is_latest", F.col("proposal_id") == latest_id)
