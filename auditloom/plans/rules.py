"""Named queries for rule management: proposals, reviews and handbook imports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from auditloom.functions.scores import mean_score
from auditloom.jobs.handbooks import load_handbook_folder
from auditloom.jobs.propose import propose, screen_rule_suggestions
from auditloom.jobs.review import apply_reviews
from auditloom.operators import handbooks, mining, proposals, trials
from auditloom.operators.conditions import EXPRESSION, validate_rules
from auditloom.operators.example_cases import run_suggested_tests
from auditloom.operators.issues import Findings
from auditloom.plans.inputs import ASSESSMENT_DATE, DAYFIRST, PROPOSER_TABLES, Inputs
from auditloom.session import checkpoint
from auditloom.sources import tables
from auditloom.sources.landing import HANDBOOKS, read_landing
from auditloom.sources.warehouse import Warehouse
from auditloom.sources.word_tables import explode_cells, read_table_rows


def rule_registry_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate registry rules and pending proposals, and list the columns each one references."""
    inputs = Inputs(spark, data_dir)
    registry_rules = inputs.read(tables.RULE_REGISTRY).select(
        F.lit("registry"), "rule_id", "rule_type", "expression"
    )
    pending_proposals = proposals.pending(inputs.read(tables.RULE_PROPOSALS)).select(
        F.lit("proposal"), "proposal_id", F.lit(EXPRESSION), "expression"
    )
    all_rules = registry_rules.union(pending_proposals).toDF(
        "origin", "item_id", "rule_type", "expression"
    )
    return validate_rules(all_rules).select(
        "origin", "item_id", "usable", "columns_used", "reason"
    )


def screen_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the model's candidate rules, each with the reason it was accepted or rejected."""
    inputs = Inputs(spark, data_dir)
    warehouse = inputs.warehouse(*PROPOSER_TABLES, tables.RULE_PROPOSALS)
    return screen_rule_suggestions(warehouse, inputs.validation).select(
        "reply_id", "run_id", "source", "expression", "confidence", "verdict"
    )


def propose_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the proposal job on all runs and return the new proposals."""
    warehouse = Inputs(spark, data_dir).warehouse(
        *PROPOSER_TABLES, copied=(tables.RULE_PROPOSALS,)
    )
    propose(warehouse)
    new_proposals = warehouse.read(tables.RULE_PROPOSALS).filter("reply_id IS NOT NULL")
    return new_proposals.select(
        "reply_id",
        "proposal_id",
        "run_id",
        "source",
        "status",
        "created_by",
        "rule_name",
        "expression",
        "severity",
        "dimension",
        "confidence",
        "usable",
        "matched_count",
        "notes",
    )


def mine_failure_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine at most one new rule per batch from value pairs that almost always co-occur."""
    inputs = Inputs(spark, data_dir)
    known_expressions = proposals.get_known_expressions(
        inputs.read(tables.RULE_REGISTRY), inputs.read(tables.RULE_PROPOSALS)
    )
    return mining.mine_best_patterns(
        inputs.validation.of_newest_run_per_batch().flagged(), known_expressions
    )


def candidate_dry_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records that would fail each pending proposal in its source batch."""
    inputs = Inputs(spark, data_dir)
    pending_proposals = proposals.pending(inputs.read(tables.RULE_PROPOSALS))
    dry_run_results = trials.dry_run(
        pending_proposals.select("proposal_id", "run_id", "expression"),
        inputs.records,
        inputs.read(tables.VALIDATION_RUNS),
    )
    return dry_run_results.select(
        "proposal_id", "usable", "total_records", "matched_count", "reason"
    )


def proposal_test_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each pending proposal's condition against its suggested test cases."""
    pending_proposals = proposals.pending(
        Inputs(spark, data_dir).read(tables.RULE_PROPOSALS)
    )
    return run_suggested_tests(pending_proposals, ASSESSMENT_DATE, DAYFIRST)


def rule_adoption_rounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Greedily select the ten pending proposals that flag the most records not yet flagged by a rule."""
    inputs = Inputs(spark, data_dir)
    pending_proposals = proposals.pending(inputs.read(tables.RULE_PROPOSALS))
    return trials.select_by_greedy_coverage(
        inputs.validation.of_newest_run_per_batch(), pending_proposals
    )


def proposal_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all proposals, ranked newest first within each status."""
    return proposals.queue(Inputs(spark, data_dir).read(tables.RULE_PROPOSALS)).select(
        "proposal_id",
        "status",
        "position",
        "source",
        "rule_name",
        "confidence",
        "created_at",
        "is_latest",
    )


def review_proposals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge pending review decisions into the proposals table and return all proposals."""
    merged_proposals = _build_warehouse_with_reviews(Inputs(spark, data_dir)).read(
        tables.RULE_PROPOSALS
    )
    return merged_proposals.select(
        "proposal_id",
        "status",
        "reviewed_by",
        "reviewed_at",
        "reviewer_note",
        "approved_rule_id",
    )


def promote_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add newly approved proposals to the rule registry and return the updated registry."""
    return _build_warehouse_with_reviews(Inputs(spark, data_dir)).read(
        tables.RULE_REGISTRY
    )


def approve_and_revalidate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Promote approved proposals, revalidate the latest run and compare its score before and after."""
    inputs = Inputs(spark, data_dir)
    registry = _build_warehouse_with_reviews(inputs).read(tables.RULE_REGISTRY)
    rerun_findings = Findings.of_newest_run(inputs.validation_against(registry))
    new_rule_flags = registry.select(
        "rule_id", F.isnotnull("proposal_id").alias("is_new")
    )
    outcomes = checkpoint(
        new_rule_flags.join(rerun_findings.summary(), "rule_id").select(
            "rule_id", "is_new", "failed_count", "pass_percentage", "status"
        )
    )
    score = F.zeroifnull(mean_score("pass_percentage"))
    return outcomes.withColumns(
        {
            "score_before": outcomes.filter("NOT is_new").agg(score).scalar(),
            "score_after": outcomes.agg(score).scalar(),
        }
    )


def document_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the table cells from all Word handbooks."""
    return explode_cells(_read_handbook_rows(Inputs(spark, data_dir)))


def document_rule_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each handbook's rule table into rows of ID, name, logic, severity and dimension."""
    return handbooks.extract_rule_rows(
        checkpoint(_read_handbook_rows(Inputs(spark, data_dir)))
    )


def rules_from_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one registry version per handbook and return the entries of all versions."""
    return _build_warehouse_with_handbooks(Inputs(spark, data_dir)).read(
        tables.REGISTRY_VERSIONS
    )


def registry_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each registry version with its snapshot and its diff against the previous version."""
    warehouse = _build_warehouse_with_handbooks(Inputs(spark, data_dir))
    history = handbooks.with_version_diff(
        warehouse.read(tables.REGISTRY_HISTORY),
        warehouse.read(tables.REGISTRY_VERSIONS),
    )
    return history.select(
        "file_id",
        "version",
        "source_document",
        "generated_at",
        "rule_count",
        "snapshot",
        "added",
        "removed",
        "changed",
    )


def _build_warehouse_with_reviews(inputs: Inputs) -> Warehouse:
    warehouse = inputs.warehouse(copied=(tables.RULE_PROPOSALS, tables.RULE_REGISTRY))
    apply_reviews(warehouse, inputs.read(tables.SERVICE_MESSAGES))
    return warehouse


def _read_handbook_rows(inputs: Inputs) -> DataFrame:
    return read_table_rows(read_landing(inputs.spark, inputs.landing, HANDBOOKS))


def _build_warehouse_with_handbooks(inputs: Inputs) -> Warehouse:
    warehouse = inputs.warehouse()
    load_handbook_folder(warehouse, inputs.landing, inputs.read(tables.RULE_REGISTRY))
    return warehouse
