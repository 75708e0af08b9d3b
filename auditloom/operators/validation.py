"""Validation: record-level rule failures and per-rule summary metrics."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from auditloom.functions.scores import percentage
from auditloom.layout import AUDIT_LAYOUT, RecordLayout
from auditloom.operators.checks import FAILED_CHECKS, count_failures, flag_failed_checks
from auditloom.operators.normalize import cast_count_columns, with_dates
from auditloom.operators.relational import (
    collect_or_checkpoint,
    fits_broadcast,
    lookup_join,
    prefilter_by_keys,
)
from auditloom.operators.rules import RULE_DETAILS, RuleSet
from auditloom.operators.runs import (
    RUN_SETTING_COLUMNS,
    RUN_TAGS,
    newest_run,
    get_latest_run_per_batch,
    with_defaults,
)

PASSED = "Passed"
FAILED = "Failed"

RULE_OUTCOME_COLUMNS = (
    "total_records",
    "failed_count",
    "passed_count",
    "pass_percentage",
    "status",
)


@dataclass(frozen=True)
class Validation:
    """A set of runs, each validating its batch of staged `records` against all `rules`.

    Date-independent checks are applied before records are joined to runs, so they are evaluated
    once per record and the join carries their results instead of their input columns.
    """

    records: DataFrame
    runs: DataFrame
    rules: RuleSet
    layout: RecordLayout = AUDIT_LAYOUT

    def of_runs(self, runs: DataFrame) -> Validation:
        """Restrict the validation to the given runs, reading only their batches."""
        return replace(
            self, records=prefilter_by_keys(self.records, runs, "batch_id"), runs=runs
        )

    def of_batch(self, batch_id: str | None) -> Validation:
        """Restrict the validation to one batch, pushing the filter down to the scans."""
        batch_filter = F.col("batch_id") == F.lit(batch_id)
        return replace(
            self,
            records=self.records.filter(batch_filter),
            runs=self.runs.filter(batch_filter),
        )

    def of_newest_run(self) -> tuple[str | None, Validation]:
        """Return the latest run's ID (None if there are no runs) and a validation of only that run."""
        latest_run = newest_run(self.runs).toArrow()
        run_id, batch_id = (
            latest_run[name][0].as_py() if len(latest_run) else None
            for name in RUN_TAGS[:2]
        )
        latest_run_df = self.runs.sparkSession.createDataFrame(
            latest_run, self.runs.schema
        )
        return run_id, replace(self, runs=latest_run_df).of_batch(batch_id)

    def of_newest_run_per_batch(self) -> Validation:
        """Restrict the validation to the latest run of each batch."""
        return replace(
            self, runs=collect_or_checkpoint(get_latest_run_per_batch(self.runs))
        )

    def flagged(self) -> DataFrame:
        """Return one typed row per run and record, with the indices of its failed checks."""
        return self._flagged

    def failures(self) -> DataFrame:
        """Return one typed row per run, `rule_id` and failing record."""
        exploded_df = self.flagged().withColumn(
            "check_no", F.explode_outer(FAILED_CHECKS)
        )
        return self.rules.per_rule(exploded_df.drop(FAILED_CHECKS))

    def summary(self) -> DataFrame:
        """Return one row per run and rule, with record counts, pass percentage and status."""
        counts = count_failures(
            self._counted, self.rules.undated_checks, ["batch_id"], self._runs
        )
        if self.rules.dated_checks:
            dated_df = self._dated(
                self._counted, self._runs.select(*RUN_SETTING_COLUMNS).distinct()
            )
            counts = counts.unionByName(
                count_failures(
                    dated_df, self.rules.dated_checks, RUN_SETTING_COLUMNS, self._runs
                )
            )
        return _build_rule_outcomes(
            self.rules.per_rule(counts, *RULE_DETAILS, "reason"), RUN_TAGS
        )

    def summary_of(self, failures: DataFrame) -> DataFrame:
        """Return the same rows as `summary`, aggregated from precomputed `failures`.

        A small set of runs is partitioned by run and rule. A large set is shuffled as one row per
        run and only then expanded by rule, which also keeps each run's rows co-located on write.
        """
        batch_sizes = self.records.groupBy("batch_id").agg(
            F.count("*").alias("total_records")
        )
        run_totals = lookup_join(
            self._runs, batch_sizes.hint("merge"), ["batch_id"], "left"
        )
        failure_counts = failures.groupBy("run_id", "rule_id").agg(
            F.count("*").alias("failed_count")
        )
        if self.runs.isLocal():
            run_rules = self._with_every_rule(run_totals)
            counts = run_rules.join(
                failure_counts.hint("merge"), ["run_id", "rule_id"], "left"
            )
        else:
            counts_by_rule = F.map_from_entries(
                F.collect_list(F.struct("rule_id", "failed_count"))
            )
            run_failures = (
                failure_counts.dropna()
                .groupBy("run_id")
                .agg(counts_by_rule.alias("failed"))
            )
            run_rules = self._with_every_rule(
                run_totals.join(run_failures.hint("merge"), "run_id", "left")
            )
            counts = run_rules.withColumn(
                "failed_count", F.try_element_at("failed", "rule_id")
            )
        return _build_rule_outcomes(
            counts.fillna(0, ["total_records", "failed_count"]), RUN_TAGS
        )

    @cached_property
    def _flagged(self) -> DataFrame:
        undated_df = flag_failed_checks(
            self._counted, self.rules.undated_checks, ["batch_id"]
        )
        return flag_failed_checks(
            self._dated(undated_df, self._runs), self.rules.dated_checks
        )

    @cached_property
    def _counted(self) -> DataFrame:
        return cast_count_columns(self.records, self.layout)

    @cached_property
    def _runs(self) -> DataFrame:
        return with_defaults(self.runs)

    @cached_property
    def _has_few_runs(self) -> bool:
        return fits_broadcast(self.runs)

    def _dated(self, records: DataFrame, runs: DataFrame) -> DataFrame:
        # A local relation needs no join hint because Spark already knows its exact size.
        if not self.runs.isLocal():
            # Avoid a sort-merge join, which would sort the records and spill all their columns.
            runs = (
                F.broadcast(runs) if self._has_few_runs else runs.hint("shuffle_hash")
            )
        return with_dates(lookup_join(records, runs, ["batch_id"]), self.layout)

    def _with_every_rule(self, runs: DataFrame) -> DataFrame:
        check_index = F.explode(F.sequence(F.lit(0), F.lit(len(self.rules.checks) - 1)))
        run_checks = runs.withColumn("check_no", check_index)
        return self.rules.per_rule(run_checks, *RULE_DETAILS, "reason")


def summarise_table(
    df: DataFrame, rules: RuleSet, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Validate any typed table and return one row per rule, or per `group_cols` group and rule."""
    counts = count_failures(df, rules.checks, group_cols)
    return _build_rule_outcomes(
        rules.per_rule(counts, *RULE_DETAILS, "reason"), group_cols
    )


def _build_rule_outcomes(counts: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    passed_count = F.col("total_records") - F.col("failed_count")
    return counts.select(
        *group_cols,
        "rule_id",
        *RULE_DETAILS,
        "total_records",
        "failed_count",
        passed_count.alias("passed_count"),
        percentage(passed_count, "total_records").alias("pass_percentage"),
        F.when(F.col("failed_count") == 0, PASSED).otherwise(FAILED).alias("status"),
        F.col("reason").alias("unusable_reason"),
    )
