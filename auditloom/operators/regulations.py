"""Regulatory exposure: the open issues of applications that fall under a regulation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from auditloom.operators.issues import (
    ISSUE_KEY,
    MISSING_KEY,
    is_open,
    with_latest_action,
)
from auditloom.operators.relational import first_per_group, lookup_join

_CODE_COLUMN = "regulation_code"


def violations(issues: DataFrame, regulations: DataFrame) -> DataFrame:
    """Return one row per open issue and regulation whose code exactly matches the issue's scope."""
    regulation_details = regulations.select(
        _CODE_COLUMN, "regulation_name", "authority", "country"
    )
    return lookup_join(
        _rename_scope_to_code(issues).filter(is_open()),
        regulation_details,
        [_CODE_COLUMN],
    ).select(
        *regulation_details.columns,
        "rule_id",
        "severity",
        "severity_rank",
        "application_id",
        "application_name",
        "remediation_status",
        "run_id",
    )


def count_by_scope(issues: DataFrame) -> DataFrame:
    """Count `open_issues` and `closed_issues` per regulatory scope, keyed by `regulation_code`."""
    by_scope = _rename_scope_to_code(issues).groupBy(_CODE_COLUMN)
    return by_scope.agg(
        F.count_if(is_open()).alias("open_issues"),
        F.count_if(~is_open()).alias("closed_issues"),
    )


def compute_exposure(
    scope_counts: DataFrame, regulations: DataFrame, region: str | None
) -> DataFrame:
    """Return every regulation with its open violation count and whether it applies in `region`.

    Counts come from `count_by_scope`, which avoids joining individual issues. If a code is listed
    twice, each of its violations is counted twice.
    """
    listing_counts = regulations.groupBy(_CODE_COLUMN).agg(
        F.count("*").alias("listings")
    )
    violation_counts = listing_counts.join(scope_counts, _CODE_COLUMN).select(
        _CODE_COLUMN, (F.col("listings") * F.col("open_issues")).alias("violations")
    )
    return regulations.join(violation_counts, _CODE_COLUMN, "left").select(
        _CODE_COLUMN,
        "regulation_name",
        "data_category",
        "country",
        "authority",
        (F.col("country") == F.lit(region)).alias("matches_active_dataset"),
        F.zeroifnull("violations").alias("open_violation_count"),
    )


def summarise_exposure(exposures: DataFrame) -> DataFrame:
    """Aggregate the output of `compute_exposure` into a single summary row."""
    violated_code = F.when(F.col("open_violation_count") > 0, F.col(_CODE_COLUMN))
    return exposures.agg(
        F.count_if("matches_active_dataset").alias("matching_regulations"),
        F.zeroifnull(F.sum("open_violation_count")).alias("open_violations"),
        F.count_distinct(violated_code).alias("regulations_violated"),
    )


def compute_exposure_change(
    issues: DataFrame, before: DataFrame, after: DataFrame, regulations: DataFrame
) -> DataFrame:
    """Compare open issues per regulation code between two snapshots of the run's actions."""
    issues_before = with_latest_action(_rename_scope_to_code(issues), before, ISSUE_KEY)
    issues_after = with_latest_action(
        issues_before.select(*ISSUE_KEY, _CODE_COLUMN, is_open().alias("was")),
        after,
        ISSUE_KEY,
    )
    was_open = F.col("was")
    counts = issues_after.groupBy(_CODE_COLUMN).agg(
        F.count_if(was_open).alias("open_before"),
        F.count_if(is_open()).alias("open_after"),
        F.count_if(was_open & ~is_open()).alias("closed_now"),
        F.count_if(~was_open & is_open()).alias("reopened"),
    )
    return (
        regulations.select(_CODE_COLUMN)
        .distinct()
        .join(counts, _CODE_COLUMN, "left")
        .fillna(0)
    )


def compute_exposure_per_upload(
    uploads: DataFrame, failures: DataFrame, regulations: DataFrame
) -> DataFrame:
    """Add the `regulation_codes` of its `region` and a `violations` count to each run's upload.

    Every issue is treated as open. `regional_violations` counts only violations of the
    regulations in the upload's region.
    """
    keyed_failures = failures.fillna({"application_id": MISSING_KEY})
    scoped_failures = _rename_scope_to_code(keyed_failures).select(
        "run_id", *ISSUE_KEY, "record_id", _CODE_COLUMN
    )
    issue_counts = (
        first_per_group(scoped_failures, ["run_id", *ISSUE_KEY], ["record_id"])
        .groupBy("run_id", _CODE_COLUMN)
        .count()
    )
    regulation_counts = lookup_join(
        issue_counts, regulations.select(_CODE_COLUMN, "country"), [_CODE_COLUMN]
    )
    regional_count = F.when(F.col("country") == F.col("region"), F.col("count"))
    violation_counts = (
        regulation_counts.join(uploads.select("run_id", "region"), "run_id")
        .groupBy("run_id")
        .agg(
            F.sum("count").alias("violations"),
            F.sum(regional_count).alias("regional_violations"),
        )
    )
    by_region = regulations.groupBy(F.col("country").alias("region"))
    region_codes = by_region.agg(
        F.sort_array(F.collect_set(_CODE_COLUMN)).alias("regulation_codes")
    )
    return (
        lookup_join(
            uploads.join(violation_counts, "run_id", "left"),
            region_codes,
            ["region"],
            "left",
        )
        .withColumn("regulation_codes", F.coalesce("regulation_codes", F.array()))
        .fillna(0, ["violations", "regional_violations"])
    )


def _rename_scope_to_code(issues: DataFrame) -> DataFrame:
    return issues.withColumnRenamed("regulatory_scope", _CODE_COLUMN)
