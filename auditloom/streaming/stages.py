"""The event-driven pipeline: ingest files, validate batches, propose rules and queue alerts.

A stage that accepts `messages` consumes that stream. If it is omitted, the stage consumes the
events that the upstream stage wrote to the same warehouse.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from auditloom.functions.text import null_if_empty
from auditloom.jobs.consult import write_rules_with
from auditloom.jobs.handbooks import load_handbooks
from auditloom.jobs.ingest import (
    UploadMetadata,
    ingest_files,
    get_latest_staged_batch_id,
)
from auditloom.jobs.propose import mine_finished_runs, propose_for_runs
from auditloom.jobs.validate import Validator, get_known_runs
from auditloom.operators.messages import (
    BATCH_LOADED,
    NEW_PROPOSAL,
    RUN_COMPLETE,
    decode,
)
from auditloom.operators.model_calls import Model
from auditloom.operators.notices import build_proposal_alerts
from auditloom.operators.runs import build_arrival_runs, get_latest_run_id
from auditloom.session import checkpoint
from auditloom.sources.landing import EXPORTS, HANDBOOKS
from auditloom.sources.tables import (
    ALERT_OUTBOX,
    DATASETS,
    REGISTRY_HISTORY,
    UNDECODABLE_MESSAGES,
)
from auditloom.sources.warehouse import Warehouse
from auditloom.streaming.stage import Stage, landing_stage, message_stage


def build_event_pipeline(
    warehouse: Warehouse,
    landing_path: str,
    dayfirst: bool = False,
    model: Model | None = None,
    sender: UploadMetadata = UploadMetadata(),
) -> list[Stage]:
    """Return the stages from ingestion to alerting, in order, connected by the events table."""
    return [
        ingest_stage(warehouse, landing_path, sender),
        validation_stage(warehouse, dayfirst=dayfirst),
        proposal_stage(warehouse, model=model, mine=True),
        alert_stage(warehouse),
    ]


def ingest_stage(
    warehouse: Warehouse, landing_path: str, sender: UploadMetadata = UploadMetadata()
) -> Stage:
    """Watch a landing directory and ingest each new CSV export as its own batch."""
    handler = partial(ingest_files, warehouse, sender=sender)
    return landing_stage(warehouse, "ingest", landing_path, EXPORTS, DATASETS, handler)


def handbook_stage(
    warehouse: Warehouse, landing_path: str, templates: DataFrame
) -> Stage:
    """Watch a landing directory and load each new handbook as a rule registry version."""
    handler = partial(load_handbooks, warehouse, templates=templates)
    return landing_stage(
        warehouse, "handbooks", landing_path, HANDBOOKS, REGISTRY_HISTORY, handler
    )


def validation_stage(
    warehouse: Warehouse,
    messages: DataFrame | None = None,
    dayfirst: bool = False,
    assessment_date: date | None = None,
) -> Stage:
    """Validate each loaded batch once, by default as of the date its message was published.

    A message without a batch ID refers to the latest batch.
    """

    def handle_batch(batch_df: DataFrame) -> None:
        batch_ids_df = _extract_subject_ids(
            batch_df, "batch_id", lambda: get_latest_staged_batch_id(warehouse)
        )
        runs_df = build_arrival_runs(
            batch_ids_df, "published_at", dayfirst, assessment_date
        )
        Validator(warehouse).validate_runs(runs_df)

    return message_stage(warehouse, "validation", BATCH_LOADED, messages, handle_batch)


def proposal_stage(
    warehouse: Warehouse,
    messages: DataFrame | None = None,
    model: Model | None = None,
    mine: bool = False,
) -> Stage:
    """Propose rules for each completed run. A message without a run ID refers to the latest run.

    Proposals come from stored replies, from `model` if given, and from the data if `mine` is set.
    """

    def handle_batch(batch_df: DataFrame) -> None:
        runs_df = get_known_runs(warehouse)
        run_ids_df = _extract_subject_ids(
            batch_df, "run_id", lambda: get_latest_run_id(runs_df)
        )
        completed_runs_df = runs_df.join(run_ids_df, "run_id", "left_semi")
        if model:
            write_rules_with(model, warehouse, completed_runs_df)
        else:
            propose_for_runs(warehouse, completed_runs_df)
        if mine:
            mine_finished_runs(warehouse)

    return message_stage(warehouse, "proposals", RUN_COMPLETE, messages, handle_batch)


def alert_stage(warehouse: Warehouse, messages: DataFrame | None = None) -> Stage:
    """Put one alert in the outbox per new-proposal message, and set undecodable ones aside."""

    def handle_batch(batch_df: DataFrame) -> None:
        unprocessed_df = warehouse.unseen(
            batch_df, ["message_id"], ALERT_OUTBOX, UNDECODABLE_MESSAGES
        )
        alerts_df = checkpoint(build_proposal_alerts(unprocessed_df))
        if not alerts_df.isEmpty():
            with warehouse.commit() as commit:
                commit.append(ALERT_OUTBOX, alerts_df.filter("decoded"))
                commit.append(UNDECODABLE_MESSAGES, alerts_df.filter("NOT decoded"))

    return message_stage(warehouse, "alerts", NEW_PROPOSAL, messages, handle_batch)


def _extract_subject_ids(
    messages: DataFrame, id_field: str, get_latest_id: Callable[[], str | None]
) -> DataFrame:
    """Return the distinct IDs in the messages, each with its earliest `published_at`.

    `get_latest_id` fills in missing IDs. It is only called when needed, as it may scan a table.
    """
    ids_df = decode(messages, [id_field]).select(
        null_if_empty(id_field).alias(id_field), "published_at"
    )
    ids_df = checkpoint(ids_df)
    if not ids_df.filter(F.isnull(id_field)).isEmpty():
        ids_df = ids_df.withColumn(
            id_field, F.coalesce(id_field, F.lit(get_latest_id()))
        ).dropna()
    return ids_df.groupBy(id_field).agg(F.min("published_at").alias("published_at"))
