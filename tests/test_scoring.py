"""Tests for validating model-predicted scores. The model replies are synthetic."""

from __future__ import annotations

import json

import pytest

from auditloom.operators.replies import PREDICTED_SCORE_FIELD
from auditloom.operators.scoring import (
    compute_run_scores,
    compare_measured_and_predicted_scores,
    with_predictions,
)
from auditloom.session import checkpoint
from auditloom.sources.tables import MODEL_REPLIES
from tests.builders import at, make_df, records, rule, run, validation_of, values

# (model score, expected score, expected basis) for a run measured at 50 and projected to reach 95.
CLAIMED_SCORE_CASES = {
    "at the measured score": (50, 50, "model"),
    "at a hundred": ("100", 100, "model"),
    "on an exact half": (64.005, 64.01, "model"),
    "just too low": (49.999, 95, "fallback"),
    "just too high": (100.001, 95, "fallback"),
    "no number": ("high", 95, "fallback"),
}


def make_reply(run_id: str, model_score: object, hours: float = 2) -> dict:
    reply_text = json.dumps({PREDICTED_SCORE_FIELD: model_score})
    request_fields = dict(run_id=run_id, task="score_prediction")
    return request_fields | dict(
        reply_id=int(hours), replied_at=at(hours), reply_text=reply_text
    )


@pytest.fixture(scope="module")
def scores(spark):
    staged_rows = records({"mfa_enabled": "No"}, {}, {"batch_id": "clean"})
    runs = [
        *map(run, CLAIMED_SCORE_CASES),
        run("newest", hours=9),
        run("clean", "clean"),
        run("empty", "empty"),
    ]
    rules = [rule("R1", "mfa_enabled = 'No'", severity="Advisory")]
    return checkpoint(
        compute_run_scores(validation_of(spark, staged_rows, runs, rules).summary())
    )


def test_uses_latest_reply_only_when_score_is_in_valid_range(spark, scores):
    latest_replies = (
        make_reply(run_id, score) for run_id, (score, *_) in CLAIMED_SCORE_CASES.items()
    )
    older_replies = (
        make_reply(run_id, 77, hours=1) for run_id in [*CLAIMED_SCORE_CASES, "clean"]
    )
    predictions_df = with_predictions(
        scores, make_df(spark, MODEL_REPLIES, *latest_replies, *older_replies)
    )
    expected = [
        (run_id, *prediction)
        for run_id, (_, *prediction) in CLAIMED_SCORE_CASES.items()
    ]
    expected += [
        ("newest", 95, "fallback"),
        ("clean", 100, "no_issues"),
        ("empty", 0, "no_issues"),
    ]
    assert values(predictions_df, "run_id", "predicted_score", "basis") == sorted(
        expected
    )


def test_batch_does_not_reuse_prediction_from_older_run(spark, scores):
    replies_df = make_df(spark, MODEL_REPLIES, make_reply("at a hundred", 100))
    columns = (
        "batch_id",
        "pre_confidence_score",
        "post_confidence_score",
        "has_prediction",
    )
    assert values(
        compare_measured_and_predicted_scores(scores, replies_df), *columns
    ) == [
        ("b1", 50, 97.5, False),
        ("clean", 100, 100, False),
        ("empty", 0, None, False),
    ]
