"""Review decisions on proposals, and promotion of approved proposals to rules."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from auditloom.functions.text import trim_to_null, null_if_empty, fill_null, trimmed
from auditloom.operators.conditions import EXPRESSION
from auditloom.operators.messages import REVIEW, decode, filter_by_topic
from auditloom.operators.proposals import APPROVED, REJECTED, pending
from auditloom.operators.relational import first_per_group
from auditloom.operators.rules import RULE_DEFAULTS
from auditloom.operators.sequences import number_rows

_DECISION_ORDER = ("published_at", "message_id")
_RULE_ID_DIGITS = 3


def extract_decisions(messages: DataFrame) -> DataFrame:
    """Extract the earliest approve or reject decision for each proposal from review messages."""
    fields = ["proposal_id", "decision", "reviewer", "note"]
    reviews = decode(filter_by_topic(messages, REVIEW), fields).select(
        *fields, *_DECISION_ORDER
    )
    valid = reviews.filter(F.col("decision").isin("approve", "reject"))
    earliest = first_per_group(valid, ["proposal_id"], _DECISION_ORDER)
    return earliest.withColumn("turn", F.struct(*_DECISION_ORDER))


def build_approvals(
    proposals: DataFrame, order_by: Sequence[str], reviewer: str, approved_at: datetime
) -> DataFrame:
    """Build an approval decision for every proposal, sequenced by the `order_by` columns."""
    return proposals.select(
        "proposal_id",
        F.lit("approve").alias("decision"),
        F.lit(reviewer).alias("reviewer"),
        F.lit("").alias("note"),
        F.lit(approved_at).alias("published_at"),
        F.struct(*order_by, "proposal_id").alias("turn"),
    )


def decide(
    proposals: DataFrame, decisions: DataFrame, registry: DataFrame
) -> DataFrame:
    """Apply decisions to pending proposals and return only the updated rows.

    Approved proposals get sequential rule ids after the registry's highest, ordered by `turn`.
    """
    is_approved = F.col("decision") == "approve"
    decided = pending(proposals).join(decisions, "proposal_id")
    numbered = number_rows(decided, [is_approved.desc(), "turn"], "nth")

    rule_number = (_get_max_rule_number(registry).scalar() + F.col("nth")).cast(
        "string"
    )
    padded_number = F.lpad(
        rule_number, F.greatest(F.length(rule_number), F.lit(_RULE_ID_DIGITS)), "0"
    )
    new_rule_id = F.when(is_approved, F.concat(F.lit("R"), padded_number))
    return numbered.withColumns(
        {
            "status": F.when(is_approved, APPROVED).otherwise(REJECTED),
            "reviewed_by": fill_null(trim_to_null("reviewer"), "unknown"),
            "reviewed_at": F.col("published_at"),
            "reviewer_note": fill_null(trimmed("note"), ""),
            "approved_rule_id": F.coalesce(new_rule_id, "approved_rule_id"),
        }
    ).select(*proposals.columns)


def build_promoted_rules(decided_proposals: DataFrame) -> DataFrame:
    """Build rule registry rows from the approved proposals."""
    return decided_proposals.filter(F.col("status") == APPROVED).select(
        F.col("approved_rule_id").alias("rule_id"),
        "rule_name",
        *(
            fill_null(null_if_empty(name), default).alias(name)
            for name, default in RULE_DEFAULTS.items()
        ),
        fill_null("rule_type", EXPRESSION).alias("rule_type"),
        "expression",
        "description",
        "proposal_id",
    )


def _get_max_rule_number(registry: DataFrame) -> DataFrame:
    rule_number = F.regexp_extract("rule_id", r"\AR([0-9]+)\z", 1).try_cast(
        "decimal(37,0)"
    )
    return registry.agg(F.zeroifnull(F.max(rule_number)))
