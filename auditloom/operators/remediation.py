"""Issue remediation: recommendations, owner contacts, requests and the resulting actions."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from auditloom.functions.ids import stable_id
from auditloom.functions.severity import due_at
from auditloom.functions.text import null_if_empty, fill_null
from auditloom.operators.issues import CLOSED, IN_PROGRESS, ISSUE_KEY
from auditloom.operators.messages import IGNORE, REMEDIATE, decode, filter_by_topic
from auditloom.operators.relational import lookup_join, materialise_lookup
from auditloom.operators.replies import REMEDIATION, get_answers_by_rule

REMEDIATE_ACTION = "Remediate"
IGNORE_ACTION = "Ignore"

LOGGED = "logged"
QUEUED = "Queued"
NO_CONTACT = "Skipped: no contact on file"

DEFAULT_INITIATOR = "dashboard-user"
DEFAULT_REMEDIATION_TYPE = "requires_manual_review"
DEFAULT_IGNORE_NOTE = "Accepted as it is; no reason was given."


def build_recommendations(summary: DataFrame, replies: DataFrame) -> DataFrame:
    """Build a recommendation and remediation type for each run and failed rule.

    The model's answer is used where available, with defaults as the fallback.
    """
    answers = get_answers_by_rule(
        replies, REMEDIATION, ["recommended_remediation", "remediation_type"]
    )
    fallback = F.format_string(
        "Have the owners look at the %d record(s) that fail '%s' and correct them at the source.",
        "failed_count",
        F.coalesce(null_if_empty("rule_name"), "rule_id"),
    )
    failed_rules = summary.filter("failed_count > 0")
    return failed_rules.join(answers, ["run_id", "rule_id"], "left").select(
        "run_id",
        "rule_id",
        "failed_count",
        fill_null("remediation_type", DEFAULT_REMEDIATION_TYPE).alias(
            "remediation_type"
        ),
        F.col("recommended_remediation").alias("model_advice"),
        F.coalesce("recommended_remediation", fallback).alias("advice"),
    )


def with_owner_contact(issues: DataFrame, contacts: DataFrame) -> DataFrame:
    """Add `matched_role`, `matched_owner` and `email` for the owner to notify.

    The business owner is preferred; the technology owner is the fallback if no email is found.
    """
    owner_emails = (
        contacts.filter("owner_name != ''").groupBy("owner_name").agg(F.min("email"))
    )
    joined, candidates = issues, []
    for role in ("business", "technology"):
        owner_col = f"{role}_owner"
        email_col = f"_{role}_email"
        joined = lookup_join(
            joined, owner_emails.toDF(owner_col, email_col), [owner_col], "left"
        )
        contact = F.struct(
            F.lit(role).alias("matched_role"),
            F.col(owner_col).alias("matched_owner"),
            F.col(email_col).alias("email"),
        )
        candidates.append(F.when(F.isnotnull(email_col), contact))
    return joined.withColumn("_match", F.coalesce(*candidates)).select(
        *issues.columns, "_match.*"
    )


def match_requests(messages: DataFrame, issues: DataFrame) -> DataFrame:
    """Join each distinct request to the issue it references, and add its `outcome`.

    The outcome is `missing_key` if the request has no application ID, `logged` if the issue exists
    (even if closed) and matches the requested run, if any, and `not_found` otherwise.
    """
    decoded = decode(messages, [*ISSUE_KEY, "run_id", "initiated_by", "note"])
    requests = decoded.withColumn("named_run", null_if_empty("run_id")).drop(
        "run_id", "payload"
    )
    outcome = (
        F.when(null_if_empty("application_id").isNull(), "missing_key")
        .when(F.coalesce("named_run", "run_id") == F.col("run_id"), LOGGED)
        .otherwise("not_found")
    )
    return lookup_join(requests, issues, ISSUE_KEY, "left").withColumn(
        "outcome", outcome
    )


def build_remediate_actions(
    requests: DataFrame, recommendations: DataFrame, contacts: DataFrame
) -> DataFrame:
    """Build an action per logged remediate request, with its recommendation and owner contact."""
    actions = _build_actions(
        filter_by_topic(requests, REMEDIATE), REMEDIATE_ACTION, IN_PROGRESS
    )
    advice_by_rule = materialise_lookup(
        recommendations.select("rule_id", "advice", "remediation_type")
    )
    return with_owner_contact(
        lookup_join(actions, advice_by_rule, ["rule_id"]), contacts
    ).withColumns(
        {
            "recommended_remediation": F.col("advice"),
            "remediation_details": F.col("remediation_type"),
            "notified_email": F.col("email"),
            "notification_status": F.when(F.isnull("email"), NO_CONTACT).otherwise(
                QUEUED
            ),
        }
    )


def build_ignore_actions(requests: DataFrame) -> DataFrame:
    """Build a closing action per logged ignore request, keeping the issue's last recommendation."""
    return _build_actions(
        filter_by_topic(requests, IGNORE), IGNORE_ACTION, CLOSED
    ).withColumns(
        {
            "completed_at": F.col("published_at"),
            "remediation_details": fill_null("note", DEFAULT_IGNORE_NOTE),
        }
    )


def _build_actions(requests: DataFrame, action_type: str, status: str) -> DataFrame:
    return requests.filter(F.col("outcome") == LOGGED).withColumns(
        {
            "action_id": stable_id("action", "message_id"),
            "issue_type": F.col("dimension"),
            "issue_description": F.col("description"),
            "action_type": F.lit(action_type),
            "status": F.lit(status),
            "initiated_by": fill_null("initiated_by", DEFAULT_INITIATOR),
            "initiated_at": F.col("published_at"),
        }
    )


def compute_deadlines(
    actions: DataFrame, registry: DataFrame, now: datetime
) -> DataFrame:
    """Compute the deadline of each started remediation and its `state` as of `now`.

    The state is `met` or `late` if the issue has been closed since the remediation started, and
    `running` or `overdue` otherwise.
    """
    keys = ["run_id", *ISSUE_KEY]
    initiated_at = F.col("initiated_at")
    is_start = F.col("action_type") == REMEDIATE_ACTION
    is_close = F.col("status") == CLOSED
    start_times = (
        actions.filter(is_start)
        .groupBy(*keys)
        .agg(F.min(initiated_at).alias("started_at"))
    )
    remediations = (
        lookup_join(actions.filter(is_start | is_close), start_times, keys)
        .groupBy(*keys, "started_at")
        .agg(
            F.min(
                F.when(is_close & (initiated_at >= F.col("started_at")), initiated_at)
            ).alias("closed_at")
        )
    )
    with_severity = lookup_join(
        remediations, registry.select("rule_id", "severity"), ["rule_id"], "left"
    )
    state = (
        F.when(F.col("closed_at") <= F.col("due_at"), "met")
        .when(F.isnotnull("closed_at"), "late")
        .when(F.col("due_at") < F.lit(now), "overdue")
        .otherwise("running")
    )
    return with_severity.withColumn("due_at", due_at("severity", "started_at")).select(
        *keys, "started_at", "due_at", "closed_at", state.alias("state")
    )
