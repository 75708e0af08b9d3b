"""Parse rule handbook tables into versioned rule registry entries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from auditloom.functions.json_text import to_json_object
from auditloom.functions.text import (
    null_if_empty,
    fill_null,
    normalize_whitespace,
    trimmed,
)
from auditloom.operators.conditions import EXPRESSION
from auditloom.operators.relational import first_per_group, lookup_join
from auditloom.operators.rules import RULE_DEFAULTS, RULE_DETAILS
from auditloom.operators.sequences import number_rows

# Regex that identifies the header row of a rule table.
RULE_TABLE_HEADER = "rule id|rule name|business rule|validation logic"

# Header regex for each field. A cell maps to the first field it matches; a field with no matching
# cell falls back to the column index given by its position in this mapping.
FIELD_HEADERS = {
    "id": r"(?U)rule id|\brule\b.*\bid\b",
    "name": "name",
    "logic": "business rule|logic",
    "severity": "severity",
    "dimension": "dimension|data quality",
}

# Rules with standard conditions, which a handbook can reference by id.
TEMPLATE_IDS = tuple(f"R{number:03d}" for number in range(1, 17))

ENTRY_COLUMNS = (
    "rule_id",
    "rule_name",
    "severity",
    "dimension",
    "rule_type",
    "expression",
    "description",
)


def extract_rule_rows(table_rows: DataFrame) -> DataFrame:
    """Extract the five `FIELD_HEADERS` fields from each document's non-empty rule table rows.

    The rule table is the first with a matching header, falling back to the first with the most rows.
    """
    header = F.lower(F.array_join(F.transform("cells", trimmed), " "))
    is_rule_header = header.rlike(RULE_TABLE_HEADER)
    priority_order = [
        ~is_rule_header,
        F.when(~is_rule_header, -F.col("table_rows")),
        "table_no",
    ]
    headers = table_rows.filter("row_no = 0").select(
        "file_id", "table_no", "table_rows", "cells"
    )
    rule_headers = first_per_group(headers, ["file_id"], priority_order).select(
        "file_id",
        "table_no",
        F.reverse(F.transform("cells", _classify_header)).alias("meanings"),
    )
    column_indexes = F.array(
        *(
            _find_column_index(field, default)
            for default, field in enumerate(FIELD_HEADERS)
        )
    )
    tables = rule_headers.select("file_id", "table_no", column_indexes.alias("places"))

    rows = lookup_join(table_rows.filter("row_no > 0"), tables, ["file_id", "table_no"])
    fields = (
        fill_null(normalize_whitespace(F.get("cells", F.col("places")[i])), "").alias(
            field
        )
        for i, field in enumerate(FIELD_HEADERS)
    )
    non_empty_rows = rows.filter(trimmed(F.array_join("cells", "")) != "")
    return non_empty_rows.select("file_id", "row_no", "table_no", *fields)


def _classify_header(cell: Column) -> Column:
    text = F.lower(normalize_whitespace(cell))
    return F.coalesce(
        *(
            F.when(text.rlike(pattern), field)
            for field, pattern in FIELD_HEADERS.items()
        )
    )


def _find_column_index(field: str, default: int) -> Column:
    """Return the index of the last column mapped to `field`; `meanings` is in reverse order."""
    reverse_position = F.nullifzero(F.array_position("meanings", field))
    return fill_null(F.array_size("meanings") - reverse_position, default).cast("int")


def build_registry_entries(rows: DataFrame, templates: DataFrame) -> DataFrame:
    """Convert rule rows to registry entries. Free-text logic is never compiled.

    An entry takes its condition from the standard rule with the same id in `templates`. Unmatched
    entries get a placeholder that flags no records until a condition is written.
    """
    standard_rules = templates.filter(F.col("rule_id").isin(*TEMPLATE_IDS)).select(
        "rule_id", "rule_type", "expression", F.lit(True).alias("templated")
    )
    joined = lookup_join(
        rows.withColumn("rule_id", F.upper("id")), standard_rules, ["rule_id"], "left"
    )
    has_template = F.isnotnull("templated")
    default_name = F.concat(
        F.lit("Rule "), fill_null(null_if_empty("rule_id"), "Unknown")
    )
    return joined.select(
        "file_id",
        "row_no",
        "rule_id",
        F.coalesce(null_if_empty("name"), default_name).alias("rule_name"),
        *(
            fill_null(null_if_empty(name), value).alias(name)
            for name, value in RULE_DEFAULTS.items()
        ),
        F.when(has_template, F.col("rule_type"))
        .otherwise(EXPRESSION)
        .alias("rule_type"),
        F.when(has_template, F.col("expression"))
        .otherwise("False")
        .alias("expression"),
        F.coalesce(null_if_empty("logic"), "name").alias("description"),
        has_template.alias("templated"),
    )


def get_effective_rules(entries: DataFrame) -> DataFrame:
    """Deduplicate entries, keeping the first for each non-empty rule id in each version."""
    return first_per_group(
        entries.filter("rule_id != ''"), ["file_id", "rule_id"], ["row_no"]
    )


def build_snapshots(entries: DataFrame, documents: DataFrame) -> DataFrame:
    """Build one history row per document with entries, serialised as a JSON `snapshot`."""
    sorted_entries = F.sort_array(
        F.collect_list(F.struct("row_no", F.struct(*ENTRY_COLUMNS).alias("rule")))
    )
    versions = entries.groupBy("file_id").agg(
        sorted_entries["rule"].alias("rules"),
        F.count("*").alias("rule_count"),
        F.count_if("templated").alias("templated_count"),
    )
    sources = documents.select("file_id", "path", "arrived_at").distinct()
    return versions.join(sources, "file_id").select(
        "file_id",
        F.col("path").alias("source_document"),
        F.col("arrived_at").alias("generated_at"),
        F.col("rules.rule_id").alias("rule_ids"),
        "rule_count",
        "templated_count",
        to_json_object({"rules": "rules"}).alias("snapshot"),
    )


def get_current_version(history: DataFrame) -> DataFrame:
    """Return the `file_id` of the latest handbook by arrival time, not processing time."""
    return (
        history.orderBy(F.desc("generated_at"), F.desc("file_id"))
        .select("file_id")
        .limit(1)
    )


def with_version_diff(history: DataFrame, entries: DataFrame) -> DataFrame:
    """Add `version` and the rule ids `added`, `removed` and `changed` since the previous version."""
    order_by = ["generated_at", "file_id"]
    versions = number_rows(history.select(*order_by), order_by, "version").drop(
        "generated_at"
    )
    rule_details = entries.select(
        "file_id", "rule_id", "row_no", F.struct(*RULE_DETAILS).alias("now")
    )
    rules = lookup_join(get_effective_rules(rule_details), versions, ["file_id"])
    previous_rules = rules.select(
        (F.col("version") + 1).alias("version"), "rule_id", F.col("now").alias("before")
    )
    change_conditions = {
        "added": F.isnull("before"),
        "removed": F.isnull("now"),
        "changed": F.col("before") != F.col("now"),
    }
    id_lists = (
        F.sort_array(F.collect_list(F.when(condition, F.col("rule_id")))).alias(
            change_type
        )
        for change_type, condition in change_conditions.items()
    )
    changes = (
        rules.join(previous_rules, ["version", "rule_id"], "full")
        .groupBy("version")
        .agg(*id_lists)
    )
    return (
        history.join(versions, "file_id")
        .join(changes, "version", "left")
        .withColumns(
            {
                change_type: F.coalesce(change_type, F.array())
                for change_type in change_conditions
            }
        )
    )
