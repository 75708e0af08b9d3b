"""Tests for streaming exact deduplication: survivor selection, hash collisions and restarts."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from auditloom.llm import exact_dedup
from auditloom.llm.exact_dedup import StreamingDeduplicator
from tests.llm.corpora import EDGE_CASE_ROWS, documents


def verdicts(deduplicator: StreamingDeduplicator) -> Counter:
    df = (
        deduplicator.catch_up()
        .verdicts()
        .select("doc_id", "keep_id", "group_size", "kept")
    )
    return Counter(map(tuple, df.collect()))


@pytest.fixture
def inbox(tmp_path) -> str:
    return str(tmp_path / "in box [1]")


def test_compares_full_content_on_hash_collision(spark, inbox, tmp_path):
    rows = [
        (1, "ab"),
        (3, "a b"),
        (2, "a\tb"),
        (None, "a\nb"),
        (4, "a\xa0b"),
        (5, "AB"),
        *EDGE_CASE_ROWS,
    ]
    documents(spark, rows).write.parquet(inbox)
    deduplicator = StreamingDeduplicator(
        spark, inbox, str(tmp_path / "state"), digest=lambda _: F.lit(b"same")
    )
    assert verdicts(deduplicator) == Counter(
        [
            *((doc_id, 2, 4, doc_id == 2) for doc_id in (1, 2, 3, None)),
            *((doc_id, 903, 3, doc_id == 903) for doc_id in (901, 902, 903)),
            *((doc_id, doc_id, 1, True) for doc_id in (4, 5, 904, 905, None)),
            (906, 906, 2, True),
            (906, 906, 2, False),
        ]
    )


def test_state_survives_restarts_and_micro_batch_replay(
    spark, inbox, tmp_path, monkeypatch
):
    state_dir = str(tmp_path / "state")
    documents(spark, [(5, "one two"), (6, "three")]).write.parquet(inbox)
    StreamingDeduplicator(spark, inbox, state_dir, files_per_step=1).catch_up()

    def create_marker_then_fail(*args, create_marker=exact_dedup.create_marker):
        create_marker(*args)
        raise OSError("stopped before the progress was saved")

    documents(spark, [(7, "one  two"), (8, "four")]).write.mode("append").parquet(inbox)
    with monkeypatch.context() as patched, pytest.raises(StreamingQueryException):
        patched.setattr(exact_dedup, "create_marker", create_marker_then_fail)
        StreamingDeduplicator(spark, inbox, state_dir).catch_up()

    deduplicator = StreamingDeduplicator(spark, inbox, state_dir)
    expected = [(5, 7, 2, False), (6, 6, 1, True), (7, 7, 2, True), (8, 8, 1, True)]
    assert verdicts(deduplicator) == Counter(expected)
    assert deduplicator.sightings().filter("doc_id = 7").first().first_id == 5
    assert (
        spark.read.format("statestore").load(f"{state_dir}/progress/holders").count()
        == 3
    )
