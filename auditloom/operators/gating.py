"""Data quality gate that publishes or quarantines records based on the rules they fail."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from auditloom.operators.checks import FAILED_CHECKS
from auditloom.operators.relational import (
    broadcast_if_small,
    lookup_join,
    materialise_lookup,
)
from auditloom.operators.validation import Validation

PUBLISHED = "published"
QUARANTINED = "quarantined"
UNCHECKED = "unchecked"


def gate_records(
    validation: Validation, blocking_severities: Collection[str]
) -> DataFrame:
    """Return every staged record, unchanged, with its `outcome` and `failed_rule_ids`.

    The outcome comes from the latest run of the record's batch. A record is unchecked if there is
    no run, and quarantined if it fails a rule whose severity is in `blocking_severities`. Rules are
    looked up once per distinct set of failed checks, which avoids shuffling the records.
    """
    latest_validation = validation.of_newest_run_per_batch()
    records = validation.records
    failed_check_sets = latest_validation.flagged().select(FAILED_CHECKS).distinct()
    failed_checks = failed_check_sets.withColumn("check_no", F.explode(FAILED_CHECKS))
    verdicts = (
        validation.rules.per_rule(failed_checks, "severity")
        .groupBy(FAILED_CHECKS)
        .agg(
            F.sort_array(F.collect_list("rule_id")).alias("rule_ids"),
            F.bool_or(F.col("severity").isin(list(blocking_severities))).alias(
                "blocked"
            ),
        )
    )
    empty_rule_ids = F.array().cast("array<string>")
    with_verdicts = lookup_join(
        latest_validation.flagged(),
        materialise_lookup(verdicts),
        [FAILED_CHECKS],
        "left",
    )
    checked = with_verdicts.select(
        *(
            F.col(validation.layout.text_column(name)).alias(name)
            for name in records.columns
        ),
        F.when(F.col("blocked"), QUARANTINED).otherwise(PUBLISHED).alias("outcome"),
        F.coalesce("rule_ids", empty_rule_ids).alias("failed_rule_ids"),
    )
    validated_batches = broadcast_if_small(latest_validation.runs.select("batch_id"))
    unchecked = lookup_join(records, validated_batches, ["batch_id"], "left_anti")
    return checked.unionByName(
        unchecked.withColumns(
            {"outcome": F.lit(UNCHECKED), "failed_rule_ids": empty_rule_ids}
        )
    )
