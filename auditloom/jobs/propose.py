"""Propose new rules from language model replies, mined data patterns and drift."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from auditloom.jobs.ingest import staged_records
from auditloom.jobs.validate import (
    Validator,
    get_downstream_tables,
    get_unprocessed_runs,
    get_known_runs,
    read_model_replies,
)
from auditloom.operators import mining, proposals
from auditloom.operators.drift import count_drift_per_target
from auditloom.operators.messages import build_new_proposal_events
from auditloom.operators.relational import collect_or_checkpoint
from auditloom.operators.replies import FAILURE_PATTERN
from auditloom.operators.runs import newest_run
from auditloom.operators.trials import dry_run
from auditloom.operators.validation import Validation
from auditloom.session import checkpoint
from auditloom.sources import tables
from auditloom.sources.warehouse import Commit, Warehouse


def screen_rule_suggestions(warehouse: Warehouse, validation: Validation) -> DataFrame:
    """Return the model's rule suggestions for the validation's runs, each with its verdict."""
    candidates = proposals.with_signals(
        read_model_replies(warehouse, validation.runs),
        validation.summary(),
        _compute_drift(warehouse, validation.records),
        warehouse.read(tables.IMPACT_MAPPINGS),
    )
    return proposals.screen_candidates(candidates, _read_known_expressions(warehouse))


def propose(warehouse: Warehouse, run_id: str | None = None) -> None:
    """Call `propose_for_runs` for one run or, by default, for all runs."""
    runs = get_known_runs(warehouse)
    propose_for_runs(
        warehouse, runs.filter(F.col("run_id") == run_id) if run_id else runs
    )


def propose_for_runs(warehouse: Warehouse, runs: DataFrame) -> None:
    """Write a pending proposal and an event for each model suggestion that passes screening.

    Suggestions based on failure patterns are first dry-run against the batch that prompted them.
    """
    runs = collect_or_checkpoint(runs)
    suggestion_run_ids = proposals.filter_rule_suggestions(
        read_model_replies(warehouse, runs)
    ).select("run_id")
    runs = collect_or_checkpoint(
        runs.join(suggestion_run_ids.distinct(), "run_id", "left_semi")
    )
    if runs.isEmpty():
        return
    validation = Validator(warehouse).validation_of(runs)
    screened = screen_rule_suggestions(warehouse, validation)
    accepted = screened.filter(F.col("verdict") == proposals.KEPT)
    new_suggestions = checkpoint(
        warehouse.unseen(accepted, ["reply_id"], tables.RULE_PROPOSALS)
    )
    if new_suggestions.isEmpty():
        return
    patterns = new_suggestions.filter(F.col("source") == FAILURE_PATTERN)
    dry_run_results = dry_run(
        patterns.select("reply_id", "run_id", "expression"), validation.records, runs
    )
    with warehouse.commit() as commit:
        _store(
            commit, proposals.proposals_from_replies(new_suggestions, dry_run_results)
        )


def mine_finished_runs(warehouse: Warehouse) -> None:
    """Mine the stored failures of each finished run for a new rule, skipping runs already mined."""
    runs = get_unprocessed_runs(warehouse, tables.MINED_RUNS)
    if runs.isEmpty():
        return
    run_ids = runs.select("run_id")
    failures = warehouse.read_near(tables.AUDIT_FAILURES, tables.FINISHED_RUNS, run_ids)
    records = mining.with_stored_failures(
        staged_records(warehouse, runs), runs, failures
    )
    patterns = checkpoint(
        mining.mine_best_patterns(records, _read_known_expressions(warehouse))
    )
    with warehouse.commit() as commit:
        commit.append(tables.MINED_RUNS, runs.join(patterns, "run_id", "left"))
        _store(commit, mining.proposals_from_patterns(patterns, runs))


def propose_existence_rules(warehouse: Warehouse, run_id: str | None = None) -> None:
    """Propose key existence rules for the tables a run's batch drifts from, without using a model.

    Defaults to the latest run. Active, pending and approved rules aren't proposed again, and a
    rejected rule can only be proposed again by a later run.
    """
    runs = get_known_runs(warehouse)
    run = checkpoint(
        runs.filter(F.col("run_id") == run_id) if run_id else newest_run(runs)
    )
    drift = _compute_drift(warehouse, staged_records(warehouse, run))
    candidates = proposals.proposals_from_drift(drift, run)
    new_candidates = candidates.join(
        _read_known_expressions(warehouse), "expression", "left_anti"
    )
    new_proposals = checkpoint(
        warehouse.unseen(new_candidates, ["proposal_id"], tables.RULE_PROPOSALS)
    )
    if not new_proposals.isEmpty():
        with warehouse.commit() as commit:
            _store(commit, new_proposals)


def _compute_drift(warehouse: Warehouse, records: DataFrame) -> DataFrame:
    resolution = get_downstream_tables(warehouse).resolve(
        warehouse.read(tables.IMPACT_MAPPINGS)
    )
    return count_drift_per_target(records, resolution.targets)


def _read_known_expressions(warehouse: Warehouse) -> DataFrame:
    return proposals.get_known_expressions(
        warehouse.read(tables.RULE_REGISTRY), warehouse.read(tables.RULE_PROPOSALS)
    )


def _store(commit: Commit, new_proposals: DataFrame) -> None:
    commit.append(tables.RULE_PROPOSALS, new_proposals)
    commit.append(
        tables.EVENTS, build_new_proposal_events(commit.written(tables.RULE_PROPOSALS))
    )
