"""Track when each application's failures appear and are resolved across batches.

An *observation* (`sightings` in column and parameter names) is one application in one batch. A
placeholder id can appear in every batch and cause skew, so histories are always processed through
`sequences.apply_per_key_history`.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import replace
from itertools import batched

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from auditloom.functions.severity import fix_percent
from auditloom.functions.text import trimmed
from auditloom.operators.checks import FAILED_CHECKS
from auditloom.operators.issues import ACTION_ORDER
from auditloom.operators.relational import last_per_group, shuffled_join
from auditloom.operators.sequences import Sequencer, number_rows, apply_per_key_history
from auditloom.operators.validation import Validation

NO_ACTION = "None"

_APPLICATION_KEY = "application_id"
_BITS_PER_WORD = 63


def build_failure_episodes(validation: Validation) -> DataFrame:
    """Return one row per application, rule and episode of consecutive failing observations."""
    episodes = _apply_per_application(
        validation, _number_latest_runs(validation), _sessionize_failures
    )
    return validation.rules.per_rule(episodes).select(
        _APPLICATION_KEY,
        "rule_id",
        "episode",
        "sightings",
        "opened_at",
        "last_seen_at",
        "resolved_at",
    )


def cases(
    validation: Validation, actions: DataFrame, attributes: Sequence[str] = ()
) -> DataFrame:
    """Return one row per observation and failed rule, excluding each application's last observation.

    `fixed` is true if the next observation passes the rule, and `recurring` if the previous one
    also failed it. `action_type` and `action_status` come from the latest action on the failure.
    """
    runs = _number_latest_runs(validation)
    failures = _apply_per_application(
        validation, runs, _compare_adjacent_observations, attributes
    )
    labelled_failures = validation.rules.per_rule(
        failures.filter("next_seen_at IS NOT NULL"), "severity"
    )
    issue_key = ["rule_id", _APPLICATION_KEY]
    normalized_actions = actions.withColumn(
        _APPLICATION_KEY, trimmed(_APPLICATION_KEY)
    ).select(
        "run_id",
        *issue_key,
        *ACTION_ORDER,
        "action_type",
        F.col("status").alias("action_status"),
    )
    latest_actions = last_per_group(
        normalized_actions, ["run_id", *issue_key], ACTION_ORDER
    ).drop(*ACTION_ORDER)
    batch_actions = shuffled_join(
        latest_actions, runs.select("run_id", "batch_no"), ["run_id"]
    ).drop("run_id")
    joined = labelled_failures.join(
        batch_actions, ["batch_no", *issue_key], "left"
    ).fillna({"action_type": NO_ACTION})
    # Deduplicating the join key lets Spark eliminate the left join when its columns are unused.
    batch_lookup = runs.select("batch_no", "batch_id", "run_id").dropDuplicates(
        ["batch_no"]
    )
    return shuffled_join(joined, batch_lookup, ["batch_no"], "left").drop("batch_no")


def compute_fix_rates(all_cases: DataFrame) -> DataFrame:
    """Compute the observed and assumed fix rates per rule and action type."""
    counts = all_cases.groupBy("rule_id", "action_type", "severity").agg(
        F.count("*").alias("cases"), F.count_if("fixed").alias("fixed_cases")
    )
    return counts.withColumns(
        {
            "fix_rate": F.col("fixed_cases") / F.col("cases"),
            "assumed_rate": fix_percent("severity") / 100,
        }
    ).drop("severity")


def _number_latest_runs(validation: Validation) -> DataFrame:
    """Return the latest run of each batch, with a `batch_no` ordered by `batch_id`.

    This surrogate key replaces both ids in shuffles, where they would dominate the row size.
    """
    return number_rows(
        validation.of_newest_run_per_batch().runs, ["batch_id"], "batch_no"
    )


def _apply_per_application(
    validation: Validation,
    runs: DataFrame,
    transform: Callable[[DataFrame, Sequencer], DataFrame],
    attributes: Sequence[str] = (),
) -> DataFrame:
    """Apply `transform` to all applications' observations, as validated by the numbered `runs`."""
    bitmasks = {}
    for word_index, check_numbers in enumerate(
        batched(validation.rules.checks, _BITS_PER_WORD)
    ):
        bitmasks[f"_word_{word_index}"] = {
            check_no: f"{1 << offset}L" for offset, check_no in enumerate(check_numbers)
        }
    select_exprs = [_APPLICATION_KEY, "run_id AS batch_no", "loaded_at", *attributes]
    for mask_column, bits in bitmasks.items():
        bit_exprs = (
            f"if(array_contains({FAILED_CHECKS}, {n}), {bit}, 0L)"
            for n, bit in bits.items()
        )
        select_exprs.append(f"{' | '.join(bit_exprs)} AS {mask_column}")

    runs_by_batch_no = runs.drop("run_id").withColumnRenamed("batch_no", "run_id")
    flagged = replace(validation, runs=runs_by_batch_no).flagged()
    keyed_records = flagged.withColumn(
        _APPLICATION_KEY, trimmed(_APPLICATION_KEY)
    ).filter(f"{_APPLICATION_KEY} != ''")
    return apply_per_key_history(
        keyed_records.selectExpr(*select_exprs),
        _APPLICATION_KEY,
        lambda outcomes, sequencer: transform(
            _build_observations(outcomes, bitmasks, attributes), sequencer
        ),
    )


def _build_observations(
    outcomes: DataFrame,
    bitmasks: Mapping[str, Mapping[int, str]],
    attributes: Sequence[str],
) -> DataFrame:
    """Aggregate record-level `outcomes` to one row per application and batch.

    Each row holds the checks failed by any of its records and the minimum of each of `attributes`.
    Failed checks are packed into the `bitmasks` columns on input to reduce shuffle size.
    """
    observation_key = [_APPLICATION_KEY, "batch_no"]
    aggregated = outcomes.groupBy(*observation_key).agg(
        F.max("loaded_at").alias("seen_at"),
        *(F.bit_or(mask_column).alias(mask_column) for mask_column in bitmasks),
        *(F.min(name).alias(name) for name in attributes),
    )
    check_exprs = (
        f"if({mask} & {bit} = 0, -1, {n})"
        for mask in bitmasks
        for n, bit in bitmasks[mask].items()
    )
    failed_checks = F.expr(f"array_remove(array({', '.join(check_exprs)}), -1)")
    return aggregated.select(
        *observation_key, "seen_at", failed_checks.alias(FAILED_CHECKS), *attributes
    )


def _compare_adjacent_observations(
    sightings: DataFrame, sequencer: Sequencer
) -> DataFrame:
    """Return one row per observation and failed check, compared with the adjacent observations."""
    order_by = ["seen_at", "batch_no"]
    sequenced = sequencer(
        sightings, [_APPLICATION_KEY], order_by, ["seen_at", FAILED_CHECKS]
    )
    return sequenced.withColumn("check_no", F.explode(FAILED_CHECKS)).selectExpr(
        *sightings.drop(FAILED_CHECKS).columns,
        "check_no",
        "position AS step",
        "next.seen_at AS next_seen_at",
        f"array_contains(previous.{FAILED_CHECKS}, check_no) IS TRUE AS recurring",
        f"array_contains(next.{FAILED_CHECKS}, check_no) IS NOT TRUE AS fixed",
    )


def _sessionize_failures(sightings: DataFrame, sequencer: Sequencer) -> DataFrame:
    """Group consecutive failures into episodes.

    Each episode has a start and an end boundary, possibly from the same observation, so the nth
    episode starts at boundary 2n-1.
    """
    issue_key = [_APPLICATION_KEY, "check_no"]
    value_columns = ["step", "seen_at", "next_seen_at"]
    boundaries = (
        _compare_adjacent_observations(sightings, sequencer)
        .selectExpr("*", "explode(array(false, true)) AS is_last")
        .filter("if(is_last, fixed, NOT recurring)")
        .select(*issue_key, *value_columns, "is_last")
    )
    episode_starts = sequencer(
        boundaries, issue_key, ["step", "is_last"], value_columns
    ).filter("NOT is_last")
    return episode_starts.selectExpr(
        *issue_key,
        "CAST((position + 1) div 2 AS int) AS episode",
        "next.step - step + 1 AS sightings",
        "seen_at AS opened_at",
        "next.seen_at AS last_seen_at",
        "next.next_seen_at AS resolved_at",
    )
