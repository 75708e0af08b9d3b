"""Measured, projected and predicted run-level scores, computed from rule summaries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from auditloom.functions.scores import mean_score, rounded_ratio, score_band, score_gain
from auditloom.functions.severity import fix_percent
from auditloom.functions.text import null_if_empty, fill_null
from auditloom.operators.relational import last_per_group
from auditloom.operators.replies import (
    PREDICTED_SCORE_FIELD,
    REPLY_ORDER,
    SCORE_PREDICTION,
    parse_reply_fields,
)
from auditloom.operators.runs import RUN_TAGS, get_latest_run_per_batch
from auditloom.operators.validation import FAILED, PASSED


def compute_run_scores(summary: DataFrame) -> DataFrame:
    """Aggregate the rule summary into one row per run, with rule counts and scores.

    `confidence_score` is the unweighted mean of the rules' pass percentages. `projected_score` is
    the same score if failures were fixed at the rates assumed for their severity.
    `hopeful_score` is like `projected_score`, but treats unknown severities as Low instead of
    Medium, and is null instead of 100 for an empty batch.
    """
    scores = summary.groupBy(*RUN_TAGS).agg(
        mean_score("pass_percentage").alias("confidence_score"),
        fill_null(_projected_score(fix_percent("severity")), 100.0).alias(
            "projected_score"
        ),
        _projected_score(fix_percent("severity", unknown_as="Low")).alias(
            "hopeful_score"
        ),
        F.count_if(F.col("status") == FAILED).alias("rules_failed"),
        F.count_if(F.col("status") == PASSED).alias("rules_passed"),
        F.count("*").alias("rules_evaluated"),
        F.max("total_records").alias("total_records"),
        F.sum("failed_count").alias("total_failed_records"),
    )
    return scores.withColumns(
        {
            "band": score_band("confidence_score"),
            "improvement": score_gain("confidence_score", "projected_score"),
        }
    )


def with_predictions(scores: DataFrame, replies: DataFrame) -> DataFrame:
    """Add each run's post-remediation `predicted_score` and its `basis`.

    The model's latest prediction is used only if it is between the measured score and 100, since
    remediation can't make data worse. Otherwise the projected score is the fallback.
    """
    task_replies = replies.filter(F.col("task") == SCORE_PREDICTION)
    latest = last_per_group(
        task_replies.select("run_id", *REPLY_ORDER, "reply_text"),
        ["run_id"],
        REPLY_ORDER,
    )
    answers = parse_reply_fields(
        latest, texts=["rationale"], numbers=[PREDICTED_SCORE_FIELD]
    )

    model_score = F.col(PREDICTED_SCORE_FIELD)
    measured_score = F.col("confidence_score")
    has_no_failures = F.col("total_failed_records") == 0
    use_model = ~has_no_failures & model_score.between(measured_score, 100)
    return scores.join(answers, "run_id", "left").select(
        *scores.columns,
        F.when(has_no_failures, measured_score)
        .when(use_model, F.round(model_score, 2))
        .otherwise(F.col("projected_score"))
        .alias("predicted_score"),
        F.when(has_no_failures, "no_issues")
        .when(use_model, "model")
        .otherwise("fallback")
        .alias("basis"),
        F.when(use_model, null_if_empty("rationale")).alias("model_rationale"),
        F.isnotnull("reply_id").alias("has_prediction"),
    )


def compare_measured_and_predicted_scores(
    scores: DataFrame, replies: DataFrame
) -> DataFrame:
    """Return the measured and expected post-remediation scores of each batch's latest run."""
    predictions = with_predictions(get_latest_run_per_batch(scores), replies)
    post_score = F.when(F.col("has_prediction"), F.col("predicted_score"))
    return predictions.select(
        "batch_id",
        F.col("run_id").alias("latest_run_id"),
        F.col("run_timestamp").alias("latest_run_timestamp"),
        F.col("confidence_score").alias("pre_confidence_score"),
        post_score.otherwise(F.col("hopeful_score")).alias("post_confidence_score"),
        "has_prediction",
    )


def confidence_trend(scores: DataFrame) -> DataFrame:
    """Select the `compute_run_scores` columns used to chart data quality over time."""
    return scores.select(
        *RUN_TAGS,
        "confidence_score",
        "rules_failed",
        "rules_passed",
        "rules_evaluated",
        "total_failed_records",
        "band",
    )


def _projected_score(percent_fixed: Column) -> Column:
    """Return the aggregate expression for the projected score.

    All rules in a run evaluate the same records, so their mean reduces to a ratio of sums.
    """
    weighted_passes = (
        F.col("passed_count") * 100 + F.col("failed_count") * percent_fixed
    )
    return rounded_ratio(F.sum(weighted_passes), F.sum("total_records"))
