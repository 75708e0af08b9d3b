"""Compare estimates from sketches, sampling and models with exact results."""

from __future__ import annotations

import math

import pandas as pd
import pytest

from auditloom.plans.insights import proposal_approval_model


def area_under_roc(labels: pd.Series, scores: pd.Series) -> float:
    labels = labels.astype(bool)
    positives = labels.sum()
    negatives = (~labels).sum()
    return (
        (scores.rank()[labels].sum() - positives * (positives + 1) / 2)
        / positives
        / negatives
    )


@pytest.mark.parametrize(
    ("subject", "estimate"),
    [("column_profile", "distinct_values"), ("failing_applications", "applications")],
)
def test_approx_distinct_counts_are_within_five_percent(
    subject, estimate, result, stated
):
    approx_counts, exact_counts = (
        {
            tuple(v for k, v in row.items() if k != estimate): row[estimate]
            for row in rows
        }
        for rows in (result(f"approx_{subject}"), stated[f"exact_{subject}"])
    )
    assert approx_counts == pytest.approx(exact_counts, rel=0.05, abs=2)


def test_sampled_pass_rates_are_within_margin_of_error(result, stated):
    (latest_run,) = stated["newest_run"]
    exact = {
        r["rule_id"]: r
        for r in stated["rule_summary"]
        if r["run_id"] == latest_run["run_id"]
    }
    expression_rules = stated.select(
        "SELECT rule_id FROM rule_registry WHERE rule_type = 'expression'"
    )
    assert len(result("sampled_pass_rates")) == len(expression_rules)
    for row in result("sampled_pass_rates"):
        total = exact[row["rule_id"]]["total_records"]
        sample_size = row["sample_size"]
        fail_rate = exact[row["rule_id"]]["failed_count"] / total
        margin = 4 * math.sqrt(fail_rate * (1 - fail_rate) / sample_size) + (
            2 / sample_size if fail_rate else 0
        )
        assert row["total_records"] == total
        assert abs(sample_size - total / 10) <= math.sqrt(total)
        assert abs(row["estimated_pass_percentage"] / 100 - (1 - fail_rate)) <= margin


def test_fix_likelihood_model_beats_per_rule_baseline_on_held_out_data(result, stated):
    cases = pd.DataFrame(stated["followed_failures"])
    train = cases[cases.next_seen_at < "2026-05-01"]
    held_out = pd.DataFrame(result("fix_likelihood_model"))
    baseline = held_out.rule_id.map(train.groupby("rule_id").fixed.mean()).fillna(
        train.fixed.mean()
    )
    predictions = held_out.fix_probability
    labels = held_out.fixed
    assert predictions.between(0, 1).all()
    assert area_under_roc(labels, predictions) > area_under_roc(labels, baseline)
    assert ((predictions - labels) ** 2).mean() < ((baseline - labels) ** 2).mean()


def test_approval_model_beats_confidence_baseline_on_held_out_data(spark, samples):
    scored = proposal_approval_model(spark, str(samples / "sf0.1")).toPandas()
    proposals = pd.read_parquet(samples / "sf0.1" / "rule_proposals.parquet")
    held_out = scored[scored.split == "test"].merge(proposals, on="proposal_id")
    model_auc = area_under_roc(held_out.approved, held_out.approval_probability)
    assert scored.approval_probability.between(0, 1).all()
    assert model_auc > area_under_roc(held_out.approved, held_out.confidence.fillna(0))


def test_anomalies_pass_all_rules_and_are_ranked_by_score(result, stated):
    anomalies = sorted(
        result("unusual_passing_records"), key=lambda row: row["position"]
    )
    failed_keys = {
        (row["run_id"], row["record_id"]) for row in stated["failed_records"]
    }
    anomaly_scores = [row["surprise"] for row in anomalies]
    assert anomalies and not failed_keys & {
        (row["run_id"], row["record_id"]) for row in anomalies
    }
    assert [row["position"] for row in anomalies] == list(range(1, len(anomalies) + 1))
    assert anomaly_scores == sorted(anomaly_scores, reverse=True)
