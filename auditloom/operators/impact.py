"""Downstream impact analysis: trace failing records to dependent reports and consumers."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from auditloom.functions.severity import severity_rank
from auditloom.functions.text import split_semicolon_list, fill_null, trimmed
from auditloom.layout import AUDIT_LAYOUT, RecordLayout
from auditloom.operators.hot_keys import skew_join
from auditloom.operators.relational import lookup_join, shuffled_join, union_all
from auditloom.operators.sequences import number_rows

TARGET_TAGS = ("target_table", "join_key")
REPORT_DETAILS = ("report_id", "report_name", "report_owner_team", "consumers")


@dataclass(frozen=True)
class Target:
    """A downstream table that depends on the source records through the join key `key`."""

    rows: DataFrame
    name: str = "report_catalog"
    key: str = "application_id"
    layout: RecordLayout = AUDIT_LAYOUT

    @property
    def tags(self) -> dict[str, Column]:
        """The literal columns that identify this target in an impact mapping."""
        return dict(zip(TARGET_TAGS, map(F.lit, (self.name, self.key))))

    def mappings_in(self, mappings: DataFrame) -> DataFrame:
        """Filter the impact mappings to this table and join key."""
        return mappings.filter(
            (F.col("target_table") == self.name) & (F.col("join_key") == self.key)
        )

    def triggers_in(self, mappings: DataFrame) -> DataFrame:
        """Explode this target's mappings into one row per mapping and trigger `rule_id`."""
        return self.mappings_in(mappings).select(
            F.explode("trigger_rule_ids").alias("rule_id"),
            "mapping_name",
            "target_table",
            fill_null("severity", "Medium").alias("severity"),
            fill_null("impact_description", "").alias("impact_description"),
        )

    def reports(self) -> DataFrame:
        """Select `join_key_value` and the report details, using null for missing columns."""
        existing_columns = set(self.rows.columns)
        detail_columns = (
            (F.col(name) if name in existing_columns else F.lit(None))
            .cast("string")
            .alias(name)
            for name in REPORT_DETAILS
        )
        return self.rows.select(
            F.col(self.key).cast("string").alias("join_key_value"), *detail_columns
        )

    def keyed(self, failures: DataFrame) -> DataFrame:
        """Add the key's trimmed staged text as `join_key_value`, dropping null or empty keys."""
        key_value = trimmed(self.layout.text_column(self.key))
        return failures.withColumn("join_key_value", key_value).filter(
            "join_key_value > ''"
        )


def trace_impact(
    failures: DataFrame,
    mappings: DataFrame,
    targets: Sequence[Target],
    stored: bool = False,
) -> DataFrame:
    """Return one row per failure, mapping triggered by its rule, and target row matching its key.

    Failure keys are trimmed, and mappings that reference none of the `targets` are skipped. Each
    target is joined once regardless of how many mappings share it, and their text columns are
    added after that join. Set `stored` if the failures are read from a table, so they don't need
    to be checkpointed for a second pass.
    """
    return union_all(
        _trace_target_impact(target, failures, mappings, stored) for target in targets
    )


def _trace_target_impact(
    target: Target, failures: DataFrame, mappings: DataFrame, stored: bool
) -> DataFrame:
    triggers = target.triggers_in(mappings)
    failure_keys = target.keyed(failures).select("run_id", "rule_id", "join_key_value")
    mapped_failures = lookup_join(failure_keys, triggers, ["rule_id"], "left_semi")
    impacted_reports = skew_join(
        mapped_failures, target.reports(), "join_key_value", stored
    )
    return lookup_join(impacted_reports, triggers, ["rule_id"]).select(
        "run_id",
        F.col("rule_id").alias("source_rule_id"),
        "mapping_name",
        "target_table",
        "join_key_value",
        "severity",
        "impact_description",
        *REPORT_DETAILS,
    )


def filter_to_failing_keys(target: Target, failures: DataFrame) -> DataFrame:
    """Return the target rows whose key fails any rule, without duplicating them per failure."""
    failing_keys = target.keyed(failures).select("join_key_value").distinct()
    target_rows = target.rows.withColumn(
        "join_key_value", F.col(target.key).cast("string")
    )
    return lookup_join(target_rows, failing_keys, ["join_key_value"], "left_semi").drop(
        "join_key_value"
    )


def applications_at_risk(impact: DataFrame) -> DataFrame:
    """Select the dashboard columns from the impact rows and add the mapping's severity rank."""
    return impact.select(
        F.col("join_key_value").alias("application_id"),
        *REPORT_DETAILS,
        F.col("source_rule_id").alias("rule_id"),
        "severity",
        severity_rank("severity").alias("severity_rank"),
        "impact_description",
    )


def summarise_impact_per_report(impact: DataFrame) -> DataFrame:
    """Aggregate row count, distinct applications and rules, and worst rank per run and report."""
    return impact.groupBy("run_id", "report_id").agg(
        F.count("*").alias("impact_rows"),
        F.count_distinct("join_key_value").alias("applications"),
        F.count_distinct("source_rule_id").alias("rules"),
        F.min(severity_rank("severity")).alias("worst_rank"),
    )


def rank_reports(failures: DataFrame, mappings: DataFrame, target: Target) -> DataFrame:
    """Assign every report a `position` by its counts of critical, then at-risk, applications."""
    report_keys = target.reports().select("report_id", "join_key_value").distinct()
    risk_per_key = _aggregate_risk_per_key(failures, mappings, target)
    report_counts = _count_at_risk(
        lookup_join(report_keys, risk_per_key, ["join_key_value"], "left"),
        ["report_id"],
        critical_applications=F.col("worst_rank") == 1,
    )
    order_by = [
        F.desc("critical_applications"),
        F.desc("applications_at_risk"),
        "report_id",
    ]
    return number_rows(report_counts, order_by, "position").select(
        "report_id",
        "position",
        "applications",
        "applications_at_risk",
        "critical_applications",
        (F.col("applications_at_risk") / F.col("applications")).alias("share_at_risk"),
        "rule_ids",
    )


def consumer_exposure(
    failures: DataFrame, mappings: DataFrame, target: Target
) -> DataFrame:
    """Count the reports and applications affected by `failures` for each report consumer."""
    risk_per_key = _aggregate_risk_per_key(failures, mappings, target)
    consumers = shuffled_join(
        target.reports(), risk_per_key, ["join_key_value"]
    ).select(
        "report_id",
        "join_key_value",
        "worst_rank",
        F.array_size("rules").alias("issues"),
        F.explode(split_semicolon_list("consumers")).alias("consumer"),
    )
    grouping_sets = [["consumer", "report_id"], ["consumer", "join_key_value"]]
    deduplicated = consumers.groupingSets(
        grouping_sets, "consumer", "report_id", "join_key_value"
    ).agg(F.max("issues").alias("issues"), F.min("worst_rank").alias("worst_rank"))
    return deduplicated.groupBy("consumer").agg(
        F.count("report_id").alias("reports"),
        F.count("join_key_value").alias("applications"),
        F.sum(F.when(F.isnotnull("join_key_value"), F.col("issues"))).alias("issues"),
        F.min("worst_rank").alias("worst_rank"),
    )


def compute_field_exposure(
    failures: DataFrame, rules: DataFrame, target: Target
) -> DataFrame:
    """Count failing applications per report and field it uses, omitting unaffected fields.

    `trace_impact` flags every report that reads a failing application. This field-level view
    shows a report's owner which figures are actually affected.
    """
    rule_fields = rules.select("rule_id", F.explode("columns_used").alias("field"))
    field_failures = lookup_join(target.keyed(failures), rule_fields, ["rule_id"])
    failed_fields = field_failures.groupBy("join_key_value", "field").agg(
        F.collect_set("rule_id").alias("rules")
    )
    target_rows = target.rows.withColumnRenamed(target.key, "join_key_value")
    joined = shuffled_join(target_rows, failed_fields, ["join_key_value"])
    used_fields = joined.filter(
        F.array_contains(split_semicolon_list("data_fields_used"), F.col("field"))
    )
    deduplicated = used_fields.select(
        "report_id", "field", "join_key_value", "rules"
    ).distinct()
    return _count_at_risk(deduplicated, ["report_id", "field"]).drop("applications")


def _count_at_risk(
    applications: DataFrame, group_by: Sequence[str], **conditions: Column
) -> DataFrame:
    """Count total and at-risk applications per group.

    Expects one row per application and group, with a `rules` array of its failed rules. Each of
    `conditions` adds a named count of the at-risk applications that satisfy it.
    """
    exploded = applications.select(
        "*", F.posexplode_outer("rules").alias("nth", "rule_id")
    )
    at_risk = F.col("nth") == 0
    return exploded.groupBy(*group_by).agg(
        F.count_if(at_risk | F.isnull("nth")).alias("applications"),
        F.count_if(at_risk).alias("applications_at_risk"),
        *(
            F.count_if(at_risk & condition).alias(name)
            for name, condition in conditions.items()
        ),
        F.sort_array(F.collect_set("rule_id")).alias("rule_ids"),
    )


def _aggregate_risk_per_key(
    failures: DataFrame, mappings: DataFrame, target: Target
) -> DataFrame:
    """Aggregate to one row per failing key to avoid fan-out when joining to the target."""
    failure_keys = target.keyed(failures).select("rule_id", "join_key_value")
    mapped_failures = lookup_join(
        failure_keys, target.triggers_in(mappings), ["rule_id"]
    )
    return mapped_failures.groupBy("join_key_value").agg(
        F.collect_set("rule_id").alias("rules"),
        F.min(severity_rank("severity")).alias("worst_rank"),
    )
