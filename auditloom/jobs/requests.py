"""Apply user requests to remediate or ignore issues in bulk."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from auditloom.operators import remediation
from auditloom.operators.issues import (
    ISSUE_KEY,
    RAW_TEXT_COLUMNS,
    Findings,
    failing_applications,
    count_failures_per_rule,
    with_latest_action,
)
from auditloom.operators.messages import IGNORE, REMEDIATE, filter_by_topic
from auditloom.operators.notices import build_owner_notices
from auditloom.operators.relational import union_all
from auditloom.session import checkpoint
from auditloom.sources import tables
from auditloom.sources.warehouse import Warehouse


def apply_requests(
    warehouse: Warehouse, findings: Findings, messages: DataFrame
) -> None:
    """Validate each new request independently against a run's issues and log the resulting actions.

    Notices are queued in the outbox for owners who can be contacted. Every request is stored with
    its outcome, so rejected requests can be looked up and no request is applied twice.
    """
    pending_requests = warehouse.unseen(
        filter_by_topic(messages, REMEDIATE, IGNORE),
        ["message_id"],
        tables.HANDLED_REQUESTS,
    )
    issues = with_latest_action(
        failing_applications(findings, "batch_id", *RAW_TEXT_COLUMNS.values()),
        findings.own(warehouse.read(tables.REMEDIATION_ACTIONS)),
        ISSUE_KEY,
    )
    requests = checkpoint(remediation.match_requests(pending_requests, issues))
    if requests.isEmpty():
        return
    with warehouse.commit() as commit:
        actions = [remediation.build_ignore_actions(requests)]
        if not filter_by_topic(requests, REMEDIATE).isEmpty():
            actions.append(_build_remediation_actions(warehouse, findings, requests))
            commit.append(tables.NOTICE_OUTBOX, build_owner_notices(actions[-1]))
        commit.append(tables.REMEDIATION_ACTIONS, union_all(actions))
        commit.append(tables.HANDLED_REQUESTS, requests)


def build_request_report(warehouse: Warehouse) -> DataFrame:
    """Return each handled request with its outcome, plus its note and action if one was logged."""
    actions = warehouse.read(tables.REMEDIATION_ACTIONS).drop(*ISSUE_KEY)
    handled_requests = warehouse.read(tables.HANDLED_REQUESTS).join(
        actions, "message_id", "left"
    )
    return handled_requests.withColumn(
        "note", F.when(F.isnotnull("action_id"), F.col("note"))
    )


def _build_remediation_actions(
    warehouse: Warehouse, findings: Findings, requests: DataFrame
) -> DataFrame:
    replies = findings.own(warehouse.read(tables.MODEL_REPLIES))
    recommendations = remediation.build_recommendations(
        count_failures_per_rule(findings), replies
    )
    contacts = warehouse.read(tables.OWNER_CONTACTS)
    return checkpoint(
        remediation.build_remediate_actions(requests, recommendations, contacts)
    )
