"""Named queries for issue remediation."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from auditloom.jobs.requests import apply_requests, build_request_report
from auditloom.operators import issues, regulations, remediation
from auditloom.operators.issues import ISSUE_KEY
from auditloom.operators.messages import IGNORE, REMEDIATE, filter_by_topic
from auditloom.plans.inputs import Inputs
from auditloom.sources import tables
from auditloom.sources.warehouse import Warehouse

DEADLINES_AS_OF = datetime(2026, 8, 21, tzinfo=timezone.utc)

_REQUEST_COLUMNS = ("message_id", "outcome", *ISSUE_KEY, "run_id")
_ACTION_COLUMNS = (
    "action_type",
    "status",
    "issue_type",
    "initiated_by",
    "initiated_at",
)


def issue_owner_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each issue's contact: the business owner if reachable, else the technology owner."""
    inputs = Inputs(spark, data_dir)
    issue_contacts = remediation.with_owner_contact(
        issues.failing_applications(inputs.findings), inputs.read(tables.OWNER_CONTACTS)
    )
    return issue_contacts.select(*ISSUE_KEY, "matched_role", "matched_owner", "email")


def issue_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five failing records of each issue as JSON."""
    return issues.evidence(Inputs(spark, data_dir).findings)


def recommend_remediation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a recommendation and remediation type for each run and failing rule."""
    inputs = Inputs(spark, data_dir)
    return remediation.build_recommendations(
        inputs.validation.summary(), inputs.read(tables.MODEL_REPLIES)
    )


def remediate_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply pending remediation requests and return the outcome of each."""
    return build_request_report(
        _build_warehouse_with_requests(Inputs(spark, data_dir), REMEDIATE)
    ).select(
        *_REQUEST_COLUMNS,
        *_ACTION_COLUMNS,
        "remediation_details",
        "notified_email",
        "notification_status",
    )


def remediation_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply pending remediation requests and return the owner notifications from the outbox."""
    return _build_warehouse_with_requests(Inputs(spark, data_dir), REMEDIATE).read(
        tables.NOTICE_OUTBOX
    )


def ignore_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply pending requests to ignore issues and return the outcome of each."""
    return build_request_report(
        _build_warehouse_with_requests(Inputs(spark, data_dir), IGNORE)
    ).select(
        *_REQUEST_COLUMNS,
        "recommended_remediation",
        *_ACTION_COLUMNS,
        "completed_at",
        "note",
    )


def act_and_refresh_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all pending requests and return the change in open issues per regulation."""
    inputs = Inputs(spark, data_dir)
    warehouse = _build_warehouse_with_requests(inputs, REMEDIATE, IGNORE)
    findings = inputs.kept_findings
    return regulations.compute_exposure_change(
        issues.failing_applications(findings),
        before=findings.own(inputs.read(tables.REMEDIATION_ACTIONS)),
        after=findings.own(warehouse.read(tables.REMEDIATION_ACTIONS)),
        regulations=inputs.read(tables.REGULATIONS),
    )


def remediation_deadlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each initiated remediation against the SLA deadline for its severity."""
    inputs = Inputs(spark, data_dir)
    actions = inputs.read(tables.REMEDIATION_ACTIONS)
    registry = inputs.read(tables.RULE_REGISTRY)
    return remediation.compute_deadlines(actions, registry, DEADLINES_AS_OF)


def _build_warehouse_with_requests(inputs: Inputs, *topics: str) -> Warehouse:
    warehouse = inputs.warehouse(
        tables.OWNER_CONTACTS,
        tables.MODEL_REPLIES,
        copied=(tables.REMEDIATION_ACTIONS,),
    )
    requests = filter_by_topic(inputs.read(tables.SERVICE_MESSAGES), *topics)
    apply_requests(warehouse, inputs.kept_findings, requests)
    return warehouse
