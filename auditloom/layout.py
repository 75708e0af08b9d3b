"""Schema definitions for the records being validated."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class RecordLayout:
    """Defines the columns of a record type. All columns are staged as strings.

    `key` is the business key. It may be null or duplicated, since detecting that is part of
    validation. Rules see the `counts` columns as integers, and each of the `dates` columns also
    gets a parsed version. Dates are parsed with the first matching format in `date_forms` (see
    `parse_date_with_formats`) or, if there are no formats, as three hyphen-separated numbers in
    the order configured for each run.
    """

    name: str
    key: str
    columns: tuple[str, ...]
    counts: tuple[str, ...] = ()
    dates: tuple[str, ...] = ()
    date_forms: tuple[str, ...] = ()

    @property
    def staging_table(self) -> str:
        """The name of the staging table for this layout."""
        return f"{self.name}_records"

    def text_column(self, column: str) -> str:
        """Return the name of the column holding the raw string of `column` in a typed record."""
        return f"{column}_text" if column in self.counts else column

    @staticmethod
    def date_column(column: str) -> str:
        """Return the name of the column holding the parsed date of `column` in a typed record."""
        return f"{column}_dt"


# The columns of an application audit export, in file order.
AUDIT_LAYOUT = RecordLayout(
    name="audit",
    key="application_id",
    columns=(
        "application_id",
        "application_name",
        "business_owner",
        "technology_owner",
        "criticality",
        "data_classification",
        "regulatory_scope",
        "audit_year",
        "last_control_test_date",
        "evidence_submitted",
        "evidence_submission_date",
        "access_review_completed",
        "access_review_date",
        "privileged_access_count",
        "privileged_access_approved",
        "mfa_enabled",
        "encryption_at_rest",
        "backup_enabled",
        "dr_test_completed",
        "dr_test_date",
        "vulnerability_status",
        "open_high_vulnerabilities",
        "policy_exception",
        "exception_expiry_date",
        "app_status",
        "source_system",
    ),
    counts=("privileged_access_count", "open_high_vulnerabilities"),
    dates=(
        "last_control_test_date",
        "evidence_submission_date",
        "access_review_date",
        "dr_test_date",
        "exception_expiry_date",
    ),
)

# Audit columns that hold Yes/No flags.
FLAG_COLUMNS = (
    "evidence_submitted",
    "access_review_completed",
    "privileged_access_approved",
    "mfa_enabled",
    "encryption_at_rest",
    "backup_enabled",
    "dr_test_completed",
    "policy_exception",
)
FLAG_VALUES = ("Yes", "No")

# Only critical applications require a disaster recovery test, so that is the only optional flag.
MANDATORY_FLAG_COLUMNS = tuple(
    flag for flag in FLAG_COLUMNS if flag != "dr_test_completed"
)

# Low-cardinality audit columns used to categorise applications.
CATEGORICAL_COLUMNS = (
    "criticality",
    "data_classification",
    "regulatory_scope",
    "app_status",
    "source_system",
)
