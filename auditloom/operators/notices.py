"""Build notification messages for the outboxes. Delivery is left to an external mail system."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from auditloom.functions.columns import ColumnOrName
from auditloom.functions.severity import sla_label
from auditloom.functions.text import format_labelled_lines, null_if_empty, fill_null
from auditloom.operators.issues import ISSUE_KEY, RAW_TEXT_COLUMNS
from auditloom.operators.messages import decode
from auditloom.operators.remediation import QUEUED


def build_owner_notices(actions: DataFrame) -> DataFrame:
    """Build one notice per queued remediate action.

    Each action must include the columns of its issue's first record.
    """
    queued_actions = actions.filter(F.col("notification_status") == QUEUED).withColumns(
        {
            "app_label": F.coalesce(
                null_if_empty("application_name"), "application_id"
            ),
            "sla": sla_label("severity"),
            "evidence": format_labelled_lines(RAW_TEXT_COLUMNS),
        }
    )
    subject = F.concat_ws(
        " ",
        F.concat(F.lit("["), "severity", F.lit("]")),
        F.format_string("%s fails data check %s", "app_label", "rule_id"),
    )
    summary = {
        "Application": "app_label",
        "Rule": F.concat_ws(" ", "rule_id", "rule_name"),
        "Requirement": "description",
        "Severity": "severity",
        "Dimension": "dimension",
    }
    impact = F.concat_ws(
        " ",
        F.lit(
            "Reports and audits that use this record may be wrong until it is fixed."
        ),
        F.concat(
            F.lit("Its regulatory scope is "),
            null_if_empty("regulatory_scope"),
            F.lit("."),
        ),
    )
    sections = {
        "Summary": format_labelled_lines(summary),
        "Business impact": impact,
        "Suggested fix": "advice",
        "Evidence": "evidence",
        "Required action": F.lit(
            "Correct the record at its source. The next load rechecks it."
        ),
        "Deadline": F.format_string("Within %s of this notice.", "sla"),
    }
    return queued_actions.select(
        "message_id",
        *ISSUE_KEY,
        F.col("notified_email").alias("recipient"),
        "app_label",
        "sla",
        "evidence",
        subject.alias("subject"),
        _format_sections(sections).alias("body"),
    )


def build_proposal_alerts(messages: DataFrame) -> DataFrame:
    """Each distinct new-proposal message with `decoded` and the alert that it calls for."""
    text_fields = [
        "proposal_id",
        "rule_name",
        "source",
        "expression",
        "description",
        "notes",
    ]
    events = decode(
        messages, text_fields, numbers=["confidence"], integers=["matched_count"]
    )
    details = {
        "Rule": "rule_name",
        "Proposal": "proposal_id",
        "Found by": "source",
        "Confidence": "confidence",
        "Records it would fail": "matched_count",
        "Condition": "expression",
        "Description": "description",
        "Notes": "notes",
    }
    return events.withColumn(
        "rule_name", fill_null("rule_name", "unknown")
    ).withColumns(
        {
            "subject": F.concat(
                F.lit("Proposed rule awaits a decision: "), "rule_name"
            ),
            "body": _format_sections(
                {"Please approve or reject": format_labelled_lines(details)}
            ),
        }
    )


def _format_sections(sections: Mapping[str, ColumnOrName]) -> Column:
    return F.concat_ws(
        "\n\n",
        *(F.concat(F.lit(f"{heading}\n"), text) for heading, text in sections.items()),
    )
