"""Tests that operators stay correct and avoid single-task bottlenecks under key skew."""

from __future__ import annotations

import random
from collections import defaultdict
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from auditloom.operators import hot_keys, relational, sequences
from auditloom.operators.components import connected_components
from auditloom.operators.lifecycle import build_failure_episodes
from auditloom.operators.linkage import group_linked_applications
from auditloom.operators.relational import (
    create_local_df,
    lookup_join,
    materialise_lookup,
)
from auditloom.sources.tables import AUDIT_RECORDS
from tests.builders import at, make_df, records, rule, run, validation_of, values


@pytest.fixture
def many_partitions(configure):
    """Disable auto-broadcast and partition coalescing so small inputs get large-data plans."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )


def final_plan(rows) -> str:
    rows.collect()
    return (
        rows._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("Initial Plan")[0]
    )


def test_hot_key_is_split_even_when_lookup_is_an_aggregate(
    spark, many_partitions, configure
):
    configure(
        {
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    df = spark.range(0, 60_000, 1, 8).selectExpr(
        "xxhash64(id) v", "if(id % 3 = 0, 0, id % 99) k"
    )
    joined_df = lookup_join(df, df.groupBy("k").count(), ["k"])
    assert "skew=true" in final_plan(
        joined_df.groupBy("k").agg(F.max("v"), F.max("count"))
    )


def test_lookup_is_broadcast_only_within_size_limit(
    spark, many_partitions, monkeypatch
):
    def get_join_plan() -> str:
        return final_plan(
            lookup_join(spark.range(200), materialise_lookup(spark.range(100)), ["id"])
        )

    assert "BroadcastHashJoin" in get_join_plan()
    monkeypatch.setattr(relational, "MAX_BROADCAST_BYTES", 100)
    assert "Broadcast" not in get_join_plan()


def test_skew_join_avoids_shuffling_hot_rows_and_large_lookup(
    spark, many_partitions, monkeypatch
):
    monkeypatch.setattr(relational, "MAX_BROADCAST_BYTES", 1000)
    monkeypatch.setattr(hot_keys, "MAX_ROWS_PER_KEY", 100)
    df = spark.range(1000).selectExpr("least(id, 5) AS id")
    joined_df = hot_keys.skew_join(df, spark.range(2, 1000), "id")
    assert "Exchange hashpartitioning" not in final_plan(joined_df)
    assert values(joined_df) == [2, 3, 4] + [5] * 995


def test_prefilter_keeps_all_matching_rows_regardless_of_key_count(spark, monkeypatch):
    def count_retained(num_keys: int) -> int:
        return relational.prefilter_by_keys(
            spark.range(1000), spark.range(num_keys), "id"
        ).count()

    assert [count_retained(0), count_retained(100), count_retained(500)] == [
        0,
        100,
        500,
    ]
    monkeypatch.setattr(relational, "MAX_BROADCAST_BYTES", 100)
    assert count_retained(500) == 1000


def test_failures_are_unchanged_when_broadcast_is_disabled(
    spark, many_partitions, monkeypatch
):
    monkeypatch.setattr(relational, "MAX_BROADCAST_BYTES", 0)
    staged = records(
        *[{"application_id": "HOT"}] * 40, *[{"application_id": None}] * 40, {}
    )
    counts_df = validation_of(spark, staged).failures().groupBy("rule_id").count()
    assert "Broadcast" not in final_plan(counts_df)
    assert values(counts_df) == [("R001", 40), ("R002", 40)]


def test_rows_are_numbered_across_partitions_and_within_groups(spark, many_partitions):
    df = spark.range(500).selectExpr(
        "id", "elt(id % 4 + 1, 'hot', 'hot', 'cold', NULL) AS kind"
    )
    numbered_df = sequences.number_rows(df, [F.desc("id")], "n")
    assert values(numbered_df, "id", "n") == [(n, 500 - n) for n in range(500)]
    grouped_df = sequences.number_rows(df, ["id"], "n", within=["kind"])
    expected_df = df.selectExpr(
        "id", "row_number() OVER (PARTITION BY kind ORDER BY id) AS n"
    )
    assert values(grouped_df, "id", "n") == values(expected_df)
    assert sequences.number_rows(df.limit(0), ["id"], "n").isEmpty()


def test_row_numbering_avoids_shuffle_by_low_cardinality_group(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "1k"})
    df = spark.range(5000).selectExpr("id", "string(id % 2) AS kind")
    numbered_df = sequences.number_rows(df, ["id"], "n", within=["kind"])
    assert "Exchange hashpartitioning" not in final_plan(numbered_df)


@pytest.mark.parametrize(
    "window_rows", [1000, 12], ids=["windows", "hot keys split off"]
)
def test_failure_episodes_match_brute_force(spark, monkeypatch, window_rows):
    monkeypatch.setattr(hot_keys, "MAX_ROWS_PER_KEY", window_rows)
    rng = random.Random(1)
    histories = defaultdict(dict)
    overrides = []
    for hour in range(30):
        for app_id in [
            "HOT",
            " HOT",
            *rng.sample(["A", "B", "C", "D", "E", "", None], 2),
        ]:
            mfa_enabled = rng.choice(["Yes", "Yes", "No"])
            lineage = dict(batch_id=f"b{hour}", loaded_at=at(hour))
            overrides.append(
                dict(application_id=app_id, mfa_enabled=mfa_enabled) | lineage
            )
            if app_id:
                history = histories[app_id.strip()]
                history[hour] = history.get(hour, False) or mfa_enabled == "No"

    expected = []
    for app_id, history in sorted(histories.items()):
        episodes = [
            list(hours)
            for is_failing, hours in groupby(history, history.get)
            if is_failing
        ]
        for episode_no, hours in enumerate(episodes, start=1):
            resolved_at = next((at(hour) for hour in history if hour > hours[-1]), None)
            expected.append(
                (
                    app_id,
                    "R",
                    episode_no,
                    len(hours),
                    at(hours[0]),
                    at(hours[-1]),
                    resolved_at,
                )
            )

    runs = [run(f"r{hour}", f"b{hour}") for hour in range(30)]
    validation = validation_of(
        spark, records(*overrides), runs, [rule("R", "mfa_enabled = 'No'")]
    )
    assert values(build_failure_episodes(validation)) == expected


def test_connected_components_handles_chain_and_star_graphs(spark, many_partitions):
    chain = [(f"c{n}", f"c{n + 1}") for n in range(150)]
    star = [("s-hub", f"s{n}") for n in range(150)]
    edges_df = create_local_df(
        spark, [*chain, *star, *star, ("loop", "loop")], "a string, b string"
    )
    members = defaultdict(set)
    for node, component in values(connected_components(edges_df), "node", "component"):
        members[component].add(node)
    expected = [
        {vertex for edge in graph for vertex in edge} for graph in (chain, star)
    ]
    assert sorted(members.values(), key=min) == expected


def test_ids_are_linked_by_name_ignoring_spacing_and_ascii_case(spark):
    name_variants = [
        ("B", "Pay  Roll"),
        (" A", "pay\u00a0roll "),
        ("B", "Ledger"),
        ("C", "LEDGER"),
        ("D", "Émile"),
        ("E", "émile"),
        ("F", " "),
        ("G", " "),
        (None, "Ledger"),
    ]
    staged = records(
        *(
            dict(application_id=key, application_name=name)
            for key, name in name_variants
        )
    )
    groups_df = group_linked_applications(make_df(spark, AUDIT_RECORDS, *staged))
    assert values(groups_df) == [("A", "A", 3), ("B", "A", 3), ("C", "A", 3)]
    assert group_linked_applications(
        make_df(spark, AUDIT_RECORDS, *staged[4:])
    ).isEmpty()
