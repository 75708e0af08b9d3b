"""Execute validation runs and persist their failures, impact, summaries and scores."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, replace
from datetime import date, datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from auditloom.jobs.ingest import get_latest_staged_batch_id, staged_records
from auditloom.layout import AUDIT_LAYOUT, RecordLayout
from auditloom.operators.downstream import DownstreamCatalog
from auditloom.operators.impact import trace_impact
from auditloom.operators.issues import Findings
from auditloom.operators.messages import build_run_complete_events
from auditloom.operators.relational import (
    broadcast_if_small,
    collect_or_checkpoint,
    create_local_df,
    lookup_join,
    materialise_lookup,
    split_by_key,
    split_for_broadcast,
    union_all,
)
from auditloom.operators.rules import RuleSet
from auditloom.operators.runs import RUN_TAGS, get_latest_run_id, with_defaults
from auditloom.operators.scoring import compute_run_scores, with_predictions
from auditloom.operators.validation import Validation
from auditloom.sources import tables
from auditloom.sources.tables import Table, failures_table
from auditloom.sources.warehouse import Commit, Warehouse


class EmptyStagingError(LookupError):
    """There is no batch to validate."""


@dataclass(frozen=True)
class Validator:
    """Validates the batches of one layout against the warehouse's current rules.

    Failures are traced to the warehouse tables referenced by the impact mappings; unresolved
    mappings are logged and skipped. `on_progress` is called after each write of the runs, their
    failures and their summaries. If it raises, nothing is committed and the in-progress runs
    remain pending.
    """

    warehouse: Warehouse
    layout: RecordLayout = AUDIT_LAYOUT
    on_progress: Callable[[Table], None] | None = None

    def validate_batch(
        self,
        batch_id: str | None = None,
        assessment_date: date | None = None,
        dayfirst: bool = False,
        run_timestamp: datetime | None = None,
    ) -> str:
        """Validate one batch and return the run id. Defaults to the latest batch, as of today."""
        batch_id = batch_id or get_latest_staged_batch_id(self.warehouse, self.layout)
        if batch_id is None:
            raise EmptyStagingError(
                f"{self.layout.staging_table} has no batch to validate"
            )
        started_at = run_timestamp or datetime.now(timezone.utc)
        run_params = (batch_id, started_at, assessment_date, dayfirst)
        run_id = f"run-{uuid.uuid5(uuid.NAMESPACE_OID, repr(run_params)).hex}"
        spark = self.warehouse.spark
        self.validate_runs(
            create_local_df(
                spark, [(run_id, *run_params)], tables.VALIDATION_RUNS.schema
            )
        )
        return run_id

    def validate_backlog(self, instalments: int = 1) -> None:
        """Execute all pending runs, split into `instalments` chunks.

        Each chunk is committed separately, which limits the work lost if the job is interrupted.
        """
        requested_runs = self.warehouse.read(tables.VALIDATION_RUNS)
        for runs in split_by_key(requested_runs, "batch_id", instalments):
            self.validate_runs(runs)

    def validate_runs(self, runs: DataFrame) -> None:
        """Execute the given runs in a single commit, skipping any that are already finished."""
        pending_runs = self.warehouse.unseen(runs, ["run_id"], tables.FINISHED_RUNS)
        runs = collect_or_checkpoint(
            tables.FINISHED_RUNS.conform(with_defaults(pending_runs))
        )
        if runs.isEmpty():
            return
        with self.warehouse.commit() as commit:
            self._store(commit, tables.FINISHED_RUNS, [runs.hint("rebalance")])
            validation = self.validation_of(runs)
            failures = self._store(
                commit, failures_table(self.layout), self._failures(validation)
            )
            impact = self._impact_of(failures)
            if impact is not None:
                commit.append(tables.IMPACTS, impact)
            summary = self._store(
                commit, tables.RULE_SUMMARIES, [validation.summary_of(failures)]
            )
            scores = runs.join(
                compute_run_scores(summary).hint("merge"), list(RUN_TAGS), "left"
            ).fillna(0)
            commit.append(tables.EVENTS, build_run_complete_events(scores))

            written_impact = (
                runs.limit(0) if impact is None else commit.written(tables.IMPACTS)
            )
            impact_counts = written_impact.groupBy("run_id").agg(
                F.count("*").alias("impact_rows")
            )
            predictions = with_predictions(
                scores, read_model_replies(self.warehouse, runs)
            )
            report_df = predictions.join(impact_counts.hint("merge"), "run_id", "left")
            commit.append(tables.PREDICTIONS, report_df.fillna({"impact_rows": 0}))

    def rules(self) -> RuleSet:
        """Load the current rules. Existence rules check the current contents of their tables."""
        registry = self.warehouse.read(tables.RULE_REGISTRY)
        return RuleSet.from_registry(registry, self.layout, self._downstream())

    def validation_of(self, runs: DataFrame) -> Validation:
        """Build a `Validation` of the runs' batches with the current rules. Nothing is written."""
        records = staged_records(self.warehouse, runs, self.layout)
        return Validation(records, runs, self.rules(), self.layout)

    def findings(self, run_id: str | None = None) -> Findings:
        """Return the stored results of a finished run, by default the latest."""
        run_id = run_id or get_latest_run_id(self.warehouse.read(tables.FINISHED_RUNS))
        summary = self.results_of(run_id, tables.RULE_SUMMARIES)
        failures = self.results_of(run_id, failures_table(self.layout))
        return Findings(
            run_id, materialise_lookup(summary), lambda: summary, lambda: failures
        )

    def results_of(self, run_id: str | None, table: Table) -> DataFrame:
        """Read a finished run's rows from one of the result tables."""
        run = create_local_df(self.warehouse.spark, [(run_id,)], "run_id string")
        pruned_df = self.warehouse.read_near(table, tables.FINISHED_RUNS, run)
        return pruned_df.filter(F.col("run_id") == F.lit(run_id))

    def batch_of(self, run_id: str) -> DataFrame:
        """Return the staged records that a finished run validated."""
        run = self.results_of(run_id, tables.FINISHED_RUNS)
        return staged_records(self.warehouse, run, self.layout)

    def run_report(self) -> DataFrame:
        """Return one row per finished run, with its scores and its `impact_rows` count."""
        return self.warehouse.read(tables.PREDICTIONS)

    def _failures(self, validation: Validation) -> Iterator[DataFrame]:
        """Yield failures in chunks whose runs can be broadcast, to avoid shuffling the records."""
        for runs in split_for_broadcast(validation.runs, "batch_id"):
            if runs is validation.runs:
                yield validation.failures()
            else:
                records = staged_records(self.warehouse, runs, self.layout)
                yield replace(validation, records=records, runs=runs).failures()

    def _store(
        self, commit: Commit, table: Table, chunks: Iterable[DataFrame]
    ) -> DataFrame:
        commit.append_in_turn(table, chunks)
        written_df = commit.written(table)
        if self.on_progress:
            self.on_progress(table)
        return written_df

    def _downstream(self) -> DownstreamCatalog:
        return get_downstream_tables(self.warehouse, self.layout)

    def _impact_of(self, failures: DataFrame) -> DataFrame | None:
        mappings = self.warehouse.read(tables.IMPACT_MAPPINGS)
        targets = self._downstream().resolve(mappings).targets
        return (
            trace_impact(failures, mappings, targets, stored=True) if targets else None
        )


def get_downstream_tables(
    warehouse: Warehouse, layout: RecordLayout = AUDIT_LAYOUT
) -> DownstreamCatalog:
    """Return a catalog of the tables currently available to mappings and existence rules."""
    return DownstreamCatalog(warehouse.downstream_names(), warehouse.open, layout)


def read_model_replies(warehouse: Warehouse, runs: DataFrame) -> DataFrame:
    """Read the model replies for the given runs, filtering out other runs during the scan."""
    replies = warehouse.read(tables.MODEL_REPLIES)
    if not warehouse.has(tables.MODEL_REPLIES):
        return replies
    return lookup_join(
        replies, broadcast_if_small(runs.select("run_id")), ["run_id"], "left_semi"
    )


def get_unprocessed_runs(warehouse: Warehouse, table: Table) -> DataFrame:
    """Return the finished runs that have no rows yet in a downstream job's output `table`."""
    return collect_or_checkpoint(
        warehouse.unseen(warehouse.read(tables.FINISHED_RUNS), ["run_id"], table)
    )


def get_known_runs(warehouse: Warehouse) -> DataFrame:
    """Return all pending and finished runs, without duplicates."""
    pending_runs = warehouse.unseen(
        warehouse.read(tables.VALIDATION_RUNS), ["run_id"], tables.FINISHED_RUNS
    )
    return union_all([warehouse.read(tables.FINISHED_RUNS), pending_runs])
