"""Track the issues of a validation run and their remediation status.

An issue is a failing (rule, application) pair. Its status comes from its latest action.
Actions are scoped to one run, so a new run reopens every issue.
"""

from __future__ import annotations

import operator
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from auditloom.functions.json_text import to_json_object
from auditloom.functions.severity import (
    SEVERITY_BUCKETS,
    severity_bucket,
    severity_rank,
)
from auditloom.functions.text import fill_null
from auditloom.operators.normalize import get_raw_text_columns
from auditloom.operators.relational import (
    first_per_group,
    last_per_group,
    lookup_join,
    top_n_per_group,
)
from auditloom.operators.rules import RULE_DETAILS
from auditloom.operators.validation import FAILED, Validation
from auditloom.session import checkpoint

OPEN = "Open"
IN_PROGRESS = "In Progress"
CLOSED = "Closed"

# Sentinel for a null application id, so that actions can still reference the issue.
MISSING_KEY = "<missing>"

ISSUE_KEY = ("rule_id", "application_id")
APPLICATION_DETAILS = (
    "application_name",
    "business_owner",
    "technology_owner",
    "regulatory_scope",
)

# Maps each audit column to the column that holds its raw staged text in an issue's record.
RAW_TEXT_COLUMNS = get_raw_text_columns() | {"application_id": "application_id_text"}

# On timestamp ties, actions created from a request sort after imported ones.
ACTION_ORDER = ("initiated_at", "message_id", "action_id")

_ISSUE_RECORD_COLUMNS = (*ISSUE_KEY, "record_id", *APPLICATION_DETAILS)

_ACTION_DETAILS = {
    "status": "remediation_status",
    "recommended_remediation": "recommended_remediation",
    "action_type": "last_action_type",
    "completed_at": "last_action_completed_at",
    "notified_email": "last_notified_email",
    "notification_status": "last_notification_status",
}


@dataclass(frozen=True)
class Findings:
    """The results of one validation run, either read from storage or computed on demand.

    `rules` holds the details of each rule. `summary` and `failures` are callables, so their query
    plans are only built when needed.
    """

    run_id: str | None
    rules: DataFrame
    summary: Callable[[], DataFrame]
    failures: Callable[[], DataFrame]

    @classmethod
    def of_newest_run(cls, validation: Validation) -> Findings:
        """Compute the findings of the latest run from its staged batch."""
        run_id, latest_validation = validation.of_newest_run()
        return cls(
            run_id,
            latest_validation.rules.rules,
            latest_validation.summary,
            latest_validation.failures,
        )

    def checkpointed(self, *extra_columns: str) -> Findings:
        """Return a copy with failures checkpointed, keeping issue columns and `extra_columns`."""
        columns = dict.fromkeys(("run_id", *_ISSUE_RECORD_COLUMNS, *extra_columns))
        failures = checkpoint(self.failures().select(*columns))
        return replace(self, failures=lambda: failures)

    def own(self, df: DataFrame) -> DataFrame:
        """Filter `df` to the rows for this run."""
        return df.filter(F.col("run_id") == F.lit(self.run_id))


def is_open() -> Column:
    """Return a predicate for issues that are not closed, including those in progress."""
    return F.col("remediation_status") != CLOSED


def failing_applications(findings: Findings, *extra_columns: str) -> DataFrame:
    """Return the first failing record of each issue, joined with its rule details.

    `extra_columns` names additional columns to select from that record.
    """
    columns = dict.fromkeys((*_ISSUE_RECORD_COLUMNS, *extra_columns))
    first_failures = first_per_group(
        _get_failures_with_issue_key(findings).select(*columns),
        ISSUE_KEY,
        ["record_id"],
    )
    enriched = lookup_join(
        first_failures, findings.rules.select("rule_id", *RULE_DETAILS), ["rule_id"]
    )
    return enriched.withColumns(
        {
            "run_id": F.lit(findings.run_id).cast("string"),
            "severity_rank": severity_rank("severity"),
        }
    )


def with_latest_action(
    df: DataFrame, actions: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add `remediation_status` and the details of the latest action matching on `keys`."""
    latest_actions = last_per_group(
        actions.select(*keys, *ACTION_ORDER, *_ACTION_DETAILS), keys, ACTION_ORDER
    )
    action_details = latest_actions.drop(*ACTION_ORDER).withColumnsRenamed(
        _ACTION_DETAILS
    )
    return df.join(action_details, list(keys), "left").fillna(
        {"remediation_status": OPEN}
    )


def issues_by_application(findings: Findings, actions: DataFrame) -> DataFrame:
    """Return one row per issue with its owners, regulatory scope and remediation status."""
    issues = with_latest_action(
        failing_applications(findings), findings.own(actions), ISSUE_KEY
    )
    return issues.select(
        *ISSUE_KEY,
        "run_id",
        "rule_name",
        "severity",
        "severity_rank",
        "dimension",
        *APPLICATION_DETAILS,
        *_ACTION_DETAILS.values(),
    )


def get_unresolved_failures(findings: Findings, actions: DataFrame) -> DataFrame:
    """Return the distinct, non-null (`rule_id`, `application_id`) pairs of open issues."""
    issue_keys = findings.failures().select(*ISSUE_KEY).dropna().distinct()
    return (
        with_latest_action(issue_keys, findings.own(actions), ISSUE_KEY)
        .filter(is_open())
        .select(*ISSUE_KEY)
    )


def count_failures_per_rule(findings: Findings) -> DataFrame:
    """Return each failing rule with its `rule_name` and `failed_count`."""
    by_rule = findings.failures().groupBy("run_id", "rule_id")
    counts = by_rule.agg(F.count("*").alias("failed_count"))
    return counts.join(findings.rules.select("rule_id", "rule_name"), "rule_id")


def rank_failing_rules(findings: Findings) -> DataFrame:
    """Assign each failing rule a `position` by descending failure count."""
    failed_rules = findings.summary().filter(F.col("status") == FAILED)
    rank_window = Window.partitionBy("run_id").orderBy(
        F.desc("failed_count"), "rule_id"
    )
    return failed_rules.select(
        "rule_id",
        F.row_number().over(rank_window).alias("position"),
        "run_id",
        "rule_name",
        "severity",
        "dimension",
        "failed_count",
        "total_records",
        "pass_percentage",
    )


def with_rule_status(rules: DataFrame, actions: DataFrame) -> DataFrame:
    """Add the status of each rule's latest action across all applications."""
    return with_latest_action(rules, actions, ["rule_id"]).drop(
        "last_notified_email", "last_notification_status"
    )


def summarise_by_severity(findings: Findings) -> DataFrame:
    """Count failing rules and total failures per severity."""
    by_severity = findings.summary().groupBy("severity")
    return by_severity.agg(
        F.count_if(F.col("status") == FAILED).alias("rules_with_issues"),
        F.sum("failed_count").alias("failed_records"),
    )


def count_by_bucket(issues: DataFrame) -> DataFrame:
    """Count open, closed and total issues overall and per severity bucket, including empty ones."""
    bucket = severity_bucket("severity")
    bucket_conditions = {name: bucket == name for name in SEVERITY_BUCKETS.values()} | {
        "total": F.lit(True)
    }
    counts = (
        F.struct(
            F.lit(name).alias("bucket"),
            F.count_if(in_bucket & is_open()).alias("open_issues"),
            F.count_if(in_bucket & ~is_open()).alias("closed_issues"),
            F.count_if(in_bucket).alias("total_issues"),
        )
        for name, in_bucket in bucket_conditions.items()
    )
    return issues.agg(F.array(*counts).alias("buckets")).select(F.inline("buckets"))


def build_issue_filter(
    *,
    severity: str | None = None,
    rule_id: str | None = None,
    run_id: str | None = None,
    application_id: str | None = None,
) -> Column:
    """Build a predicate matching all the given values, bound as literals and never parsed as SQL.

    Missing or empty values are ignored.
    """
    filters = dict(
        severity=severity, rule_id=rule_id, run_id=run_id, application_id=application_id
    )
    conditions = (
        F.col(name) == F.lit(value) for name, value in filters.items() if value
    )
    return reduce(operator.and_, conditions, F.lit(True))


def evidence(findings: Findings, max_per_issue: int = 5) -> DataFrame:
    """Return each issue's first failing records as JSON objects of their raw staged text."""
    first_failures = top_n_per_group(
        _get_failures_with_issue_key(findings), ISSUE_KEY, ["record_id"], max_per_issue
    )
    return first_failures.select(
        *ISSUE_KEY,
        "position",
        "record_id",
        to_json_object(RAW_TEXT_COLUMNS).alias("evidence"),
    )


def _get_failures_with_issue_key(findings: Findings) -> DataFrame:
    return findings.failures().withColumns(
        {
            RAW_TEXT_COLUMNS["application_id"]: F.col("application_id"),
            "application_id": fill_null("application_id", MISSING_KEY),
        }
    )
