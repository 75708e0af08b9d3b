"""Tests for processing a full table as a single batch in which most keys are duplicated."""

from __future__ import annotations

import pytest

from auditloom.jobs.ingest import ingest_table
from auditloom.operators import relational
from auditloom.operators.checks import Unique
from auditloom.operators.relational import create_local_df
from tests.builders import values
from tests.test_hot_keys import final_plan


@pytest.mark.parametrize("limit, shuffled", [(10**6, False), (500, False), (0, True)])
def test_unique_check_avoids_shuffle_when_duplicate_or_unique_keys_fit_broadcast(
    spark, configure, monkeypatch, limit, shuffled
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(relational, "MAX_BROADCAST_BYTES", limit)
    duplicate_rows = [
        ("b1", f"{padding}K{i}") for i in range(100) for padding in ("", " ")
    ]
    other_rows = [
        ("b1", "once"),
        ("b2", "K1"),
        *[("b1", None), ("b1", " "), (None, "K1")] * 2,
    ]
    df = create_local_df(
        spark, duplicate_rows + other_rows, "batch_id string, key string"
    )
    flagged_df = Unique(("key",)).mark(df, ["batch_id"], "fails")
    assert ("Exchange hashpartitioning" in final_plan(flagged_df)) == shuffled
    assert values(flagged_df.filter("fails"), "batch_id", "key") == sorted(
        duplicate_rows
    )


def test_ingest_table_stages_rows_in_sorted_order(spark, warehouse):
    rows = [(f"site {i % 3}", f"item {i:02d}") for i in range(30)]
    source_df = create_local_df(spark, rows, "site string, item string").repartition(4)
    staged_df = ingest_table(warehouse, "stock", lambda: source_df, "item")
    expected = [
        (record_id, *row) for record_id, row in enumerate(sorted(rows), start=1)
    ]
    assert values(staged_df, "record_id", "site", "item") == expected
