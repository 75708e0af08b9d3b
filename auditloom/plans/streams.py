"""Named queries that replay an input table through streaming stages and read their output.

Each replay runs two micro-batches, with a stop and a restart from the checkpoint in between.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from auditloom.jobs.validate import Validator
from auditloom.operators.handbooks import get_current_version
from auditloom.operators.impact import summarise_impact_per_report
from auditloom.operators.relational import lookup_join
from auditloom.plans.inputs import (
    ASSESSMENT_DATE,
    DAYFIRST,
    PROPOSER_TABLES,
    VALIDATOR_TABLES,
    Inputs,
)
from auditloom.sources import tables
from auditloom.streaming import stages
from auditloom.streaming.issue_status import issue_status_stage
from auditloom.streaming.replay import StreamReplay
from auditloom.streaming.stage import read_table_stream


def stream_ingest_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage incoming CSV exports exactly once, and reconcile registry, staging and event counts."""
    inputs = Inputs(spark, data_dir)
    warehouse = inputs.warehouse()
    replay = _create_file_replay(inputs)
    replay.play(stages.ingest_stage(warehouse, replay.inbox))

    records_by_batch = warehouse.read(tables.AUDIT_RECORDS).groupBy("batch_id")
    staged_counts = records_by_batch.agg(
        F.count("*").alias("staged_records"),
        F.count_if(F.isnull("application_id")).alias("keyless_records"),
    )
    events_by_batch = warehouse.read(tables.EVENTS).groupBy(
        F.col("subject_id").alias("batch_id")
    )
    batch_counts = (
        warehouse.read(tables.DATASETS)
        .join(staged_counts, "batch_id", "left")
        .join(events_by_batch.agg(F.count("*").alias("events")), "batch_id", "left")
    )
    return batch_counts.fillna(0).select(
        "file_id",
        "source_file",
        F.col("uploaded_at").alias("loaded_at"),
        "records_loaded",
        "staged_records",
        "keyless_records",
        "events",
    )


def stream_upload_to_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chain ingestion and validation via stored events; aggregate impact per file and report."""
    inputs = Inputs(spark, data_dir)
    warehouse = inputs.warehouse(*VALIDATOR_TABLES)
    replay = _create_file_replay(inputs)
    replay.play(
        stages.ingest_stage(warehouse, replay.inbox),
        stages.validation_stage(warehouse, dayfirst=DAYFIRST),
    )
    runs = warehouse.read(tables.FINISHED_RUNS).join(
        warehouse.read(tables.DATASETS), "batch_id"
    )
    reports = summarise_impact_per_report(warehouse.read(tables.IMPACTS))
    return lookup_join(reports, runs.select("run_id", "file_id"), ["run_id"]).select(
        "file_id", "report_id", "impact_rows", "applications", "rules", "worst_rank"
    )


def stream_rule_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load incoming handbooks as rule registry versions, and return the version history."""
    inputs = Inputs(spark, data_dir)
    warehouse = inputs.warehouse(tables.RULE_REGISTRY)
    replay = _create_file_replay(inputs)
    replay.play(
        stages.handbook_stage(
            warehouse, replay.inbox, inputs.read(tables.RULE_REGISTRY)
        )
    )
    history = warehouse.read(tables.REGISTRY_HISTORY).drop("snapshot")
    return history.withColumn(
        "is_current", F.col("file_id") == get_current_version(history).scalar()
    )


def stream_validate_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each batch once when its message arrives, and return the stored results."""
    inputs = Inputs(spark, data_dir)
    warehouse = inputs.warehouse(tables.AUDIT_RECORDS, *VALIDATOR_TABLES)
    replay, messages = _create_message_replay(inputs)
    replay.play(stages.validation_stage(warehouse, messages, DAYFIRST, ASSESSMENT_DATE))
    report = Validator(warehouse).run_report()
    return report.select(
        "batch_id",
        "total_records",
        "rules_failed",
        "total_failed_records",
        "confidence_score",
        "projected_score",
        "impact_rows",
    )


def stream_propose_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose rules on each run-completed message, deduplicated by expression."""
    inputs = Inputs(spark, data_dir)
    warehouse = inputs.warehouse(*PROPOSER_TABLES, tables.RULE_PROPOSALS)
    replay, messages = _create_message_replay(inputs)
    replay.play(stages.proposal_stage(warehouse, messages))
    new_proposals = warehouse.read(tables.RULE_PROPOSALS).filter("reply_id IS NOT NULL")
    return new_proposals.select(
        "expression", "status", "run_id", "source", "confidence"
    )


def stream_proposal_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Turn each new-proposal message into one alert, and read the outbox."""
    inputs = Inputs(spark, data_dir)
    warehouse = inputs.warehouse()
    replay, messages = _create_message_replay(inputs)
    replay.play(stages.alert_stage(warehouse, messages))
    return warehouse.read(tables.ALERT_OUTBOX)


def stream_issue_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update and return the issue status table, handling late and duplicate actions."""
    inputs = Inputs(spark, data_dir)
    warehouse = inputs.warehouse()
    replay = StreamReplay(inputs.read(tables.REMEDIATION_ACTIONS), "action_id")
    actions = read_table_stream(spark, tables.REMEDIATION_ACTIONS, replay.inbox)
    replay.play(issue_status_stage(warehouse, actions))
    return warehouse.read(tables.ISSUE_STATUS)


def _create_file_replay(inputs: Inputs) -> StreamReplay:
    return StreamReplay(inputs.read(tables.LANDING_FILES), "file_id")


def _create_message_replay(inputs: Inputs) -> tuple[StreamReplay, DataFrame]:
    replay = StreamReplay(inputs.read(tables.SERVICE_MESSAGES), "message_id")
    return replay, read_table_stream(
        inputs.spark, tables.SERVICE_MESSAGES, replay.inbox
    )
