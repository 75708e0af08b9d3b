"""Standard validation rules and impact mappings for application audit records.

These only seed a new warehouse. After that, the warehouse tables are the source of truth.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from auditloom.layout import AUDIT_LAYOUT, MANDATORY_FLAG_COLUMNS
from auditloom.operators.conditions import EXPRESSION, UNIQUE
from auditloom.operators.relational import create_local_df
from auditloom.sources.tables import IMPACT_MAPPINGS, REPORT_CATALOG, RULE_REGISTRY

_HIGH_CRITICALITY_CONDITION = "criticality IN ('Critical', 'High')"


def _is_missing_sql(column: str) -> str:
    return f"{column} IS NULL OR {column} = ''"


def _is_not_yes_sql(column: str) -> str:
    """Build a null-safe predicate that, unlike ``<> 'Yes'``, is also true for null."""
    return f"{column} IS DISTINCT FROM 'Yes'"


# Rule ID -> (name, severity, dimension).
_RULES = {
    "R001": ("The application id is present", "Critical", "Completeness"),
    "R002": ("The application id is unique", "Critical", "Uniqueness"),
    "R003": ("Active applications have both owners", "Critical", "Completeness"),
    "R004": ("The criticality is a known value", "High", "Validity"),
    "R005": ("Mandatory flags are Yes or No", "High", "Validity"),
    "R006": ("Regulated applications have evidence", "Critical", "Compliance"),
    "R007": ("Important applications had an access review", "Critical", "Compliance"),
    "R008": ("Privileged access is approved", "Critical", "Access Governance"),
    "R009": ("Important applications use a second factor", "Critical", "Security"),
    "R010": ("Sensitive data is encrypted", "Critical", "Security"),
    "R011": ("Active, important applications are backed up", "Critical", "Resilience"),
    "R012": ("Critical applications had a recovery test", "High", "Resilience"),
    "R013": (
        "Open vulnerabilities have an exception",
        "Critical",
        "Vulnerability Management",
    ),
    "R014": ("Exceptions have not expired", "High", "Governance"),
    "R015": ("The recovery test is not in the future", "High", "Timeliness"),
    "R016": ("Backups are encrypted", "Critical", "Security"),
}

# Column checked by each uniqueness rule.
_UNIQUE_COLUMNS = {"R002": AUDIT_LAYOUT.key}

# Failure condition for each remaining rule: a record fails when the condition is true.
_CONDITIONS = {
    "R001": _is_missing_sql(AUDIT_LAYOUT.key),
    "R003": (
        f"app_status = 'Active' AND ({_is_missing_sql('business_owner')}"
        f" OR {_is_missing_sql('technology_owner')})"
    ),
    "R004": "criticality IS NULL OR criticality NOT IN ('Critical', 'High', 'Medium', 'Low')",
    "R005": " OR ".join(
        f"{f} IS NULL OR {f} NOT IN ('Yes', 'No')" for f in MANDATORY_FLAG_COLUMNS
    ),
    "R006": (
        "regulatory_scope IN ('SOX', 'RBI', 'SEBI', 'Internal Audit')"
        f" AND {_is_not_yes_sql('evidence_submitted')}"
    ),
    "R007": f"{_HIGH_CRITICALITY_CONDITION} AND {_is_not_yes_sql('access_review_completed')}",
    "R008": f"privileged_access_count > 0 AND {_is_not_yes_sql('privileged_access_approved')}",
    "R009": f"{_HIGH_CRITICALITY_CONDITION} AND {_is_not_yes_sql('mfa_enabled')}",
    "R010": (
        "data_classification IN ('Confidential', 'Restricted')"
        f" AND {_is_not_yes_sql('encryption_at_rest')}"
    ),
    "R011": f"app_status = 'Active' AND {_HIGH_CRITICALITY_CONDITION} AND {_is_not_yes_sql('backup_enabled')}",
    "R012": (
        f"criticality = 'Critical' AND ({_is_not_yes_sql('dr_test_completed')} OR dr_test_date_dt IS NULL)"
    ),
    "R013": (
        "(vulnerability_status = 'Critical Open' OR open_high_vulnerabilities > 0)"
        f" AND {_is_not_yes_sql('policy_exception')}"
    ),
    "R014": (
        "policy_exception = 'Yes'"
        " AND (exception_expiry_date_dt IS NULL OR exception_expiry_date_dt < assessment_date)"
    ),
    "R015": "dr_test_date_dt > assessment_date",
    "R016": f"backup_enabled = 'Yes' AND {_is_not_yes_sql('encryption_at_rest')}",
}

# Mapping name -> (triggering rule IDs, severity, potential impact on reports).
_MAPPINGS = {
    "identity": (
        ["R001", "R002"],
        "Critical",
        "Applications may be left out or counted twice.",
    ),
    "ownership": (["R003"], "High", "Findings may be addressed to nobody."),
    "vulnerability": (["R013", "R014"], "Critical", "Open risk may look accepted."),
    "security": (
        ["R009", "R010", "R011", "R016"],
        "High",
        "Safeguards may be overstated.",
    ),
    "access": (
        ["R007", "R008"],
        "High",
        "Access may be certified without having been checked.",
    ),
    "timeliness": (
        ["R012", "R015"],
        "Medium",
        "Readiness to recover may be overstated.",
    ),
}


def standard_rules(spark: SparkSession) -> DataFrame:
    """Return the 16 standard rules in the rule registry schema."""
    checks = {rule_id: (UNIQUE, column) for rule_id, column in _UNIQUE_COLUMNS.items()}
    checks |= {
        rule_id: (EXPRESSION, condition) for rule_id, condition in _CONDITIONS.items()
    }
    rows = [
        (rule_id, name, severity, dimension, *checks[rule_id], f"{name}.", None)
        for rule_id, (name, severity, dimension) in _RULES.items()
    ]
    return create_local_df(spark, rows, RULE_REGISTRY.schema)


def standard_mappings(spark: SparkSession) -> DataFrame:
    """Return the six standard impact mappings, all of which target the report catalog."""
    rows = [
        (
            name,
            rule_ids,
            None,
            REPORT_CATALOG.name,
            AUDIT_LAYOUT.key,
            description,
            severity,
        )
        for name, (rule_ids, severity, description) in _MAPPINGS.items()
    ]
    return create_local_df(spark, rows, IMPACT_MAPPINGS.schema)
