"""Deduplication and parsing of language model replies."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from auditloom.functions.json_text import (
    parse_first_object,
    is_parsed,
    get_json_field,
    number_like_member,
    text_member,
)
from auditloom.operators.relational import last_per_group

SCORE_PREDICTION = "score_prediction"
FAILURE_PATTERN = "failure_pattern"
TARGET_DRIFT = "target_drift"
REMEDIATION = "remediation"
ROOT_CAUSE = "root_cause"

# Identifies a question sent to the model. Retries can produce several replies per key.
QUESTION_KEY = ("run_id", "task", "subject")
REPLY_ORDER = ("replied_at", "reply_id")

PREDICTED_SCORE_FIELD = "predicted_post_confidence_score"


def get_latest_replies(replies: DataFrame, *tasks: str) -> DataFrame:
    """Return the latest reply per question for the given tasks, even if it is malformed."""
    return last_per_group(
        replies.filter(F.col("task").isin(*tasks)), QUESTION_KEY, REPLY_ORDER
    )


def parse_reply_fields(
    replies: DataFrame,
    texts: Sequence[str] = (),
    numbers: Sequence[str] = (),
    documents: Sequence[str] = (),
) -> DataFrame:
    """Replace `reply_text` with a `parsed` flag and the requested fields of its first JSON object.

    A field is null if it is missing or has the wrong type. All fields are null if no valid object
    starts at the first brace. Numbers may be quoted. `documents` are returned as JSON strings.
    """
    extractors = dict.fromkeys(texts, text_member) | dict.fromkeys(
        numbers, number_like_member
    )
    json_object = F.col("_found")
    parsed = is_parsed("_found")
    fields = {
        name: F.when(parsed, extract(json_object[name]))
        for name, extract in extractors.items()
    }
    fields |= {
        name: F.when(parsed, get_json_field("reply_text", name)) for name in documents
    }
    return (
        replies.withColumn("_found", parse_first_object("reply_text", extractors))
        .withColumns({"parsed": parsed, **fields})
        .drop("_found", "reply_text")
    )


def get_answers_by_rule(
    replies: DataFrame, task: str, texts: Sequence[str], numbers: Sequence[str] = ()
) -> DataFrame:
    """Return the parsed fields of the latest `task` reply for each `run_id` and `rule_id`."""
    answers = parse_reply_fields(get_latest_replies(replies, task), texts, numbers)
    return answers.select(
        "run_id", F.col("subject").alias("rule_id"), "parsed", *texts, *numbers
    )
