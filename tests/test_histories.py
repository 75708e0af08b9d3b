"""Tests for application histories across batches: shuffle behaviour and edge-case rows."""

from __future__ import annotations

import pytest

from auditloom.operators import hot_keys, sequences
from auditloom.operators.lifecycle import cases, compute_fix_rates
from auditloom.sources.tables import REMEDIATION_ACTIONS
from tests.builders import at, make_df, records, rule, run, validation_of, values
from tests.test_hot_keys import final_plan


def seen(
    application_id: str | None, batch_id: str | None, hours: float, mfa: str = "No"
) -> dict:
    return dict(
        application_id=application_id,
        batch_id=batch_id,
        loaded_at=at(hours),
        mfa_enabled=mfa,
    )


def action(
    action_id: str,
    run_id: str | None,
    application_id: str | None,
    action_type: str | None,
) -> dict:
    issue_key = dict(run_id=run_id, rule_id="R", application_id=application_id)
    return issue_key | dict(
        action_id=action_id, action_type=action_type, initiated_at=at(9)
    )


@pytest.fixture(scope="module")
def history(spark):
    """Return a validation and actions with null, blank and duplicate IDs and tied timestamps."""
    staged = records(
        *[seen("A", "b1", 0), seen(" A", "b1", 0, "Yes"), seen("A", "b1", 0)],
        *[
            seen("A", "b9", 1, "Yes"),
            seen("A", "b10", 1),
            seen("A", "unchecked", 0.5, "Yes"),
        ],
        *[
            seen("B", "b1", 0),
            seen("B", "b1", 2),
            seen("B", "b9", 1),
            seen("B", "b2", 3),
        ],
        *[seen("B", "b10", 4, "Yes"), seen("B", None, 5)],
        *(
            seen(missing_id, batch_id, 0)
            for missing_id in (None, " ")
            for batch_id in ("b1", "b9")
        ),
    )
    runs = [
        run("old", "b1", 0),
        run("r", "b1"),
        run("r", "b9"),
        run("s", "b10"),
        run(None, "b2"),
    ]
    actions = [
        action("a1", "r", "A", "Ignore"),
        *[action("a2", "r", "A\t", "Remediate")] * 2,
        action("a3", "old", "A", "Superseded"),
        action("a4", "s", "A", "Ignore"),
        action("a5", "s", "A", None),
        action("a6", "r", "B", "Ignore"),
        action("a7", "r", None, "Remediate"),
        action("a8", None, "B", "Remediate"),
    ]
    validation = validation_of(spark, staged, runs, [rule("R", "mfa_enabled = 'No'")])
    return validation, make_df(spark, REMEDIATION_ACTIONS, *actions)


@pytest.mark.parametrize(
    "window_rows", [1000, 2], ids=["windows", "hot keys split off"]
)
def test_edge_case_rows_do_not_create_or_duplicate_cases(
    history, monkeypatch, window_rows
):
    monkeypatch.setattr(hot_keys, "MAX_ROWS_PER_KEY", window_rows)
    columns = (
        "application_id",
        "step",
        "batch_id",
        "run_id",
        "recurring",
        "fixed",
        "action_type",
    )
    assert values(cases(*history), *columns) == [
        ("A", 1, "b1", "r", False, False, "Remediate"),
        ("A", 2, "b10", "s", True, True, "None"),
        ("B", 1, "b9", "r", False, False, "Ignore"),
        ("B", 2, "b1", "r", True, False, "Ignore"),
        ("B", 3, "b2", None, True, True, "None"),
    ]


def test_records_are_shuffled_once_without_batch_and_run_ids(history, monkeypatch):
    checkpointed = []
    original_checkpoint = hot_keys.checkpoint
    monkeypatch.setattr(
        hot_keys,
        "checkpoint",
        lambda df: checkpointed.append(df) or original_checkpoint(df),
    )
    plan = final_plan(compute_fix_rates(cases(*history))) + "".join(
        map(final_plan, checkpointed)
    )
    assert plan.count("Exchange hashpartitioning(application_id") == 1
    assert [name for name, dtype in checkpointed[0].dtypes if dtype == "string"] == [
        "application_id"
    ]


def test_fix_rates_plan_prunes_id_lookup_join(history):
    assert "first(batch_id" not in final_plan(compute_fix_rates(cases(*history)))


def test_history_partition_count_scales_with_row_count(spark):
    num_partitions = 2 * spark.sparkContext.defaultParallelism
    df = spark.range(num_partitions * 100_000).selectExpr("id % 1000 AS key")
    assert (
        sequences.apply_per_key_history(
            df, "key", lambda x, _: x
        ).rdd.getNumPartitions()
        == num_partitions
    )
