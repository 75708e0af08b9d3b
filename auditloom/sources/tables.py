"""Warehouse table definitions and their schemas."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from auditloom.functions.columns import quoted
from auditloom.layout import AUDIT_LAYOUT, RecordLayout


@dataclass(frozen=True)
class Table:
    """A Parquet table definition. Columns missing from older files are read as null.

    If `key` is set, a row supersedes earlier rows with the same key. `daily_by` names a timestamp
    column whose UTC date partitions the files. Rows are sorted by `sorted_by` within each file to
    enable data skipping on those columns. `sorted_late` defers the sort to compaction, because a
    task whose output is much larger than its input would spill all of it to disk to sort it.
    """

    name: str
    columns: dict[str, str]
    key: tuple[str, ...] = ()
    daily_by: str | None = None
    sorted_by: tuple[str, ...] = ()
    sorted_late: bool = False

    @property
    def schema(self) -> str:
        """Return the schema as a DDL string."""
        return ", ".join(
            f"{quoted(name)} {dtype}" for name, dtype in self.columns.items()
        )

    def with_columns(self, columns: dict[str, str]) -> Table:
        """Return a copy with additional columns. Existing data does not need to be rewritten."""
        return replace(self, columns=self.columns | columns)

    def conform(self, rows: DataFrame) -> DataFrame:
        """Select and cast the declared columns in schema order, filling missing ones with null."""
        input_columns = set(rows.columns)
        return rows.selectExpr(
            *(
                f"CAST({quoted(name) if name in input_columns else 'NULL'} AS {dtype}) AS {quoted(name)}"
                for name, dtype in self.columns.items()
            )
        )

    def read(self, spark: SparkSession, path: str) -> DataFrame:
        """Read Parquet files with this table's schema."""
        return spark.read.schema(self.schema).parquet(path)


def _fields(spec: str) -> dict[str, str]:
    """Parse ``name [type], ...`` into a name-to-type mapping. The type defaults to string."""
    entries = (entry.partition(" ") for entry in spec.split(", "))
    return {name: dtype or "string" for name, _, dtype in entries}


_LINEAGE_FIELDS = _fields("batch_id, loaded_at timestamp, source_file")
_RUN_FIELDS = _fields("run_id, batch_id, run_timestamp timestamp")

# Columns added to each source record during staging.
STAGING_COLUMNS = ("record_id", *_LINEAGE_FIELDS, "other_columns")

_RULE_FIELDS = _fields(
    "rule_id, rule_name, severity, dimension, rule_type, expression, description"
)


def staging_table(layout: RecordLayout) -> Table:
    """Define the table of raw string records. `other_columns` holds columns not in the layout."""
    columns = (
        _fields("record_id bigint")
        | dict.fromkeys(layout.columns, "string")
        | _LINEAGE_FIELDS
    )
    columns |= {"other_columns": "map<string,string>"}
    return Table(layout.staging_table, columns, sorted_by=("batch_id",))


def quality_gate_table(layout: RecordLayout, outcome: str) -> Table:
    """Define a table of full staged records with their quality gate `outcome` and failed rules."""
    result_columns = _fields("outcome, failed_rule_ids array<string>")
    return Table(
        f"{layout.name}_{outcome}", staging_table(layout).columns | result_columns
    )


def failures_table(layout: RecordLayout) -> Table:
    """Define the table of failing records, once per run and rule, with staged and typed columns."""
    typed_columns = {layout.text_column(column): "string" for column in layout.counts}
    typed_columns |= dict.fromkeys(layout.counts, "bigint")
    typed_columns |= {layout.date_column(column): "date" for column in layout.dates}
    columns = (
        _RUN_FIELDS | _fields("rule_id") | staging_table(layout).columns | typed_columns
    )
    return Table(
        f"{layout.name}_failures", columns, sorted_by=("run_id",), sorted_late=True
    )


def rejects_table(lookup: Table) -> Table:
    """Define the table of raw records rejected from a lookup table's current version."""
    metadata_columns = _fields("file_id bigint, path, record_no bigint, reason")
    return Table(
        f"{lookup.name}_rejects",
        metadata_columns | dict.fromkeys(lookup.columns, "string"),
    )


AUDIT_RECORDS = staging_table(AUDIT_LAYOUT)
AUDIT_FAILURES = failures_table(AUDIT_LAYOUT)

LANDING_FILES = Table(
    "landing_files",
    _fields("file_id bigint, path, arrived_at timestamp, uploaded_by, content binary"),
)
REJECTED_FILES = Table(
    "rejected_files",
    _fields("file_id bigint, path, arrived_at timestamp, uploaded_by, reason"),
)
DATASETS = Table(
    "dataset_registry",
    _fields(
        "batch_id, file_id bigint, dataset_name, source_file, staging_table, "
        "records_loaded bigint, columns_count bigint, region, uploaded_by, "
        "uploaded_at timestamp, status, first_record_id bigint"
    ),
)

RULE_REGISTRY = Table("rule_registry", _RULE_FIELDS | _fields("proposal_id"))
REGISTRY_VERSIONS = Table(
    "registry_versions",
    _fields("file_id bigint, row_no int") | _RULE_FIELDS | _fields("templated boolean"),
)
REGISTRY_HISTORY = Table(
    "registry_history",
    _fields(
        "file_id bigint, source_document, generated_at timestamp, rule_ids array<string>, "
        "rule_count bigint, templated_count bigint, snapshot"
    ),
)
IMPACT_MAPPINGS = Table(
    "impact_mappings",
    _fields(
        "mapping_name, trigger_rule_ids array<string>, source_columns array<string>, "
        "target_table, join_key, impact_description, severity"
    ),
)
REPORT_CATALOG = Table(
    "report_catalog",
    _fields(
        "report_id, report_name, application_id, report_type, regulatory_body, report_owner_team, "
        "consumers, refresh_frequency, last_generated_at date, report_status, data_fields_used"
    ),
)
REGULATIONS = Table(
    "regulations",
    _fields(
        "regulation_code, regulation_name, description, data_category, country, authority, "
        "source_url"
    ),
)
OWNER_CONTACTS = Table("owner_contacts", _fields("owner_name, email, note"))

VALIDATION_RUNS = Table(
    "validation_runs", _RUN_FIELDS | _fields("assessment_date date, dayfirst boolean")
)
FINISHED_RUNS = Table("finished_runs", VALIDATION_RUNS.columns)
RULE_SUMMARIES = Table(
    "rule_summaries",
    _RUN_FIELDS
    | _fields(
        "rule_id, rule_name, severity, dimension, description, total_records bigint, "
        "failed_count bigint, passed_count bigint, pass_percentage double, status, unusable_reason"
    ),
)
IMPACTS = Table(
    "impacts",
    _fields(
        "run_id, source_rule_id, mapping_name, target_table, join_key_value, severity, "
        "impact_description, report_id, report_name, report_owner_team, consumers"
    ),
    sorted_by=("run_id",),
    sorted_late=True,
)
PREDICTIONS = Table(
    "score_predictions",
    _RUN_FIELDS
    | _fields(
        "total_records bigint, rules_failed bigint, total_failed_records bigint, "
        "confidence_score double, projected_score double, predicted_score double, basis, "
        "model_rationale, impact_rows bigint"
    ),
)
CATALOG_DRIFT = Table("catalog_drift", _fields("run_id, drifted_records bigint"))
MAPPING_OUTCOMES = Table(
    "mapping_outcomes",
    _fields(
        "run_id, mapping_name, target_table, join_key, verdict, impact_rows bigint, "
        "drifted_records bigint"
    ),
)

REMEDIATION_ACTIONS = Table(
    "remediation_actions",
    _fields(
        "action_id, run_id, rule_id, application_id, batch_id, issue_type, issue_description, "
        "recommended_remediation, action_type, status, initiated_by, initiated_at timestamp, "
        "completed_at timestamp, remediation_details, notified_email, notification_status, "
        "message_id bigint"
    ),
)
HANDLED_REQUESTS = Table(
    "handled_requests",
    _fields("message_id bigint, topic, outcome, rule_id, application_id, note"),
)
NOTICE_OUTBOX = Table(
    "notice_outbox",
    _fields(
        "message_id bigint, rule_id, application_id, recipient, app_label, sla, evidence, "
        "subject, body"
    ),
)
ISSUE_STATUS = Table(
    "issue_status",
    _fields(
        "run_id, rule_id, application_id, action_id, action_type, initiated_at timestamp, status, "
        "actions bigint"
    ),
    key=("run_id", "rule_id", "application_id"),
)
INVENTORY = Table(
    "application_inventory",
    _fields(
        "application_id, record_id bigint, batch_id, loaded_at timestamp, "
        "first_loaded_at timestamp, application_name, business_owner, criticality, app_status"
    ),
    key=("application_id",),
)

RULE_PROPOSALS = Table(
    "rule_proposals",
    _fields(
        "proposal_id, created_at timestamp, created_by, status, source, run_id, confidence double, "
        "rule_name, description, expression, severity, dimension, suggested_tests, notes, "
        "reviewed_by, reviewed_at timestamp, reviewer_note, approved_rule_id, reply_id bigint, "
        "usable boolean, matched_count bigint, rule_type"
    ),
    key=("proposal_id",),
)
MINED_RUNS = Table("mined_runs", _fields("run_id, expression"))
ALERT_OUTBOX = Table(
    "alert_outbox",
    _fields(
        "message_id bigint, proposal_id, rule_name, source, expression, confidence double, "
        "matched_count bigint, subject, body"
    ),
)
MODEL_REPLIES = Table(
    "model_replies",
    _fields(
        "reply_id bigint, run_id, task, subject, replied_at timestamp, reply_text, error"
    ),
)

SERVICE_MESSAGES = Table(
    "service_messages",
    _fields("message_id bigint, topic, published_at timestamp, payload"),
)
UNDECODABLE_MESSAGES = Table("undecodable_messages", SERVICE_MESSAGES.columns)
EVENTS = Table("events", _fields("topic, subject_id, published_at timestamp, payload"))

TABLES_BY_NAME = {
    value.name: value for value in list(globals().values()) if isinstance(value, Table)
}
