"""Decode pipeline events and user requests, and build new events."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from auditloom.functions.columns import ColumnOrName
from auditloom.functions.json_text import (
    parse_first_object,
    decode_base64,
    integer_member,
    is_single_json_value,
    is_parsed,
    to_json_object,
    number_member,
    text_member,
)
from auditloom.operators.relational import with_pushdown_barrier

BATCH_LOADED = "staging-loaded"
RUN_COMPLETE = "validation-complete"
NEW_PROPOSAL = "new-proposal"
REMEDIATE = "remediate"
IGNORE = "ignore"
REVIEW = "review"


def filter_by_topic(messages: DataFrame, *topics: str) -> DataFrame:
    """Filter messages to the given topics."""
    return messages.filter(F.col("topic").isin(*topics))


def decode(
    messages: DataFrame,
    strings: Sequence[str],
    numbers: Sequence[str] = (),
    integers: Sequence[str] = (),
) -> DataFrame:
    """Deduplicate messages and add a `decoded` flag and the requested payload fields.

    A payload is decoded only if it is exactly one base64-encoded JSON object; otherwise all fields
    are null. Fields that are missing or have the wrong type are also null.
    """
    parsers = dict.fromkeys(strings, text_member) | dict.fromkeys(
        numbers, number_member
    )
    parsers |= dict.fromkeys(integers, integer_member)
    parsed = F.col("_found")
    is_decoded = is_parsed("_found")
    fields = {
        name: F.when(is_decoded, parse(parsed[name])) for name, parse in parsers.items()
    }
    deduplicated = messages.dropDuplicates(["message_id"]).withColumn(
        "_text", decode_base64("payload")
    )
    json_object = F.when(
        is_single_json_value("_text", "{"), parse_first_object("_text", parsers)
    )
    return (
        with_pushdown_barrier(deduplicated, "_found", json_object)
        .withColumns({"decoded": is_decoded, **fields})
        .drop("_text", "_found")
    )


def build_batch_loaded_events(datasets: DataFrame) -> DataFrame:
    """Build one event per dataset registry row."""
    fields = _identity_mapping("batch_id", "source_file", "staging_table") | {
        "row_count": "records_loaded"
    }
    return _build_events(datasets, BATCH_LOADED, "batch_id", "uploaded_at", fields)


def build_run_complete_events(scores: DataFrame) -> DataFrame:
    """Build one event per scored run."""
    fields = _identity_mapping("run_id", "batch_id") | {"dq_score": "confidence_score"}
    return _build_events(scores, RUN_COMPLETE, "run_id", "run_timestamp", fields)


def build_new_proposal_events(proposals: DataFrame) -> DataFrame:
    """Build one event per proposal."""
    fields = _identity_mapping(
        "proposal_id", "source", "run_id", "rule_name", "description", "expression"
    )
    fields |= _identity_mapping("confidence", "matched_count", "notes")
    return _build_events(proposals, NEW_PROPOSAL, "proposal_id", "created_at", fields)


def events_to_messages(events: DataFrame) -> DataFrame:
    """Convert stored events to the message format consumed by the next stage."""
    payload = F.regexp_replace(F.base64(F.col("payload").cast("binary")), r"\s", "")
    return events.select(
        F.xxhash64("topic", "subject_id").alias("message_id"),
        "topic",
        "published_at",
        payload.alias("payload"),
    )


def _identity_mapping(*names: str) -> dict[str, str]:
    return {name: name for name in names}


def _build_events(
    df: DataFrame,
    topic: str,
    subject_column: str,
    timestamp_column: str,
    fields: Mapping[str, ColumnOrName],
) -> DataFrame:
    return df.select(
        F.lit(topic).alias("topic"),
        F.col(subject_column).alias("subject_id"),
        F.col(timestamp_column).alias("published_at"),
        to_json_object(fields).alias("payload"),
    )
