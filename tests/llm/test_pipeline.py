"""Tests for the corpus pipeline with seeded defects, edge cases and empty input."""

from __future__ import annotations

from collections import Counter

import pytest

import corpus_pipeline
from auditloom.llm.corpus import stored
from auditloom.operators.relational import create_local_df
from tests.llm.corpora import EDGE_CASE_ROWS, documents, replace_words, random_text

BENCHMARK_TEXT = random_text(500, 30)

# Synthetic placeholders for toxic terms.
TOXIC_TEXT = "grra grrb grrc"

CLEAN_ROWS = [
    (doc_id, random_text(doc_id, 120), "abc"[doc_id % 3]) for doc_id in range(80)
]
TOXIC_ROWS = [
    (doc_id, f"{random_text(doc_id, 60)} {TOXIC_TEXT}", "a")
    for doc_id in range(100, 130)
]
SEEDED_DEFECT_ROWS = [
    (200, f"{random_text(200, 200)} {TOXIC_TEXT}", "b"),
    (201, CLEAN_ROWS[1][1].replace(" ", "", 1), "b"),
    (202, replace_words(CLEAN_ROWS[2][1], [60]), "b"),
    (203, f"{random_text(203, 50)} {BENCHMARK_TEXT} {random_text(204, 50)}", "b"),
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    corpus_dir = tmp_path_factory.mktemp("corpus")
    label_rows = [(row[0], 0) for row in CLEAN_ROWS] + [
        (row[0], 1) for row in TOXIC_ROWS
    ]
    tables = {
        "documents": documents(
            spark, CLEAN_ROWS + TOXIC_ROWS + SEEDED_DEFECT_ROWS + EDGE_CASE_ROWS
        ),
        "labels": create_local_df(spark, label_rows, "doc_id bigint, toxic int"),
        "benchmark": create_local_df(
            spark, [(1, BENCHMARK_TEXT)], "item_id bigint, text string"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(str(corpus_dir / f"{name}.parquet"))
    return str(corpus_dir)


def test_each_stage_removes_only_expected_rows(spark, folder, monkeypatch):
    stage_dfs = [spark.read.parquet(f"{folder}/documents.parquet")]

    def materialize_and_capture(df):
        stage_dfs.append(stored(df))
        return stage_dfs[-1]

    monkeypatch.setattr(corpus_pipeline, "stored", materialize_and_capture)
    mixed_df = corpus_pipeline.run(spark, folder)

    assert all(df.schema == stage_dfs[0].schema for df in stage_dfs[:-1])
    stage_rows = [Counter(map(tuple, df.collect())) for df in stage_dfs[:-1]]
    expected_removed_ids = [[*range(100, 130), 200], [201, 901, 902, 906], [202], [203]]
    for before, after, ids in zip(
        stage_rows[:-1], stage_rows[1:], expected_removed_ids, strict=True
    ):
        assert (
            after <= before
            and sorted(row[0] for row in (before - after).elements()) == ids
        )

    row_counts = Counter(tuple(row)[:-2] for row in mixed_df.collect())
    assert (
        row_counts
        and set(row_counts) <= set(stage_rows[-1])
        and max(row_counts.values()) == 2
    )


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stage_handles_empty_input(spark, folder, name, stage):
    docs = stored(documents(spark, []))
    result_df = stored(stage(spark, docs, folder))
    assert (
        result_df.count() == 0
        and result_df.columns[: len(docs.columns)] == docs.columns
    )


@pytest.mark.parametrize(
    "stage, unwanted, ids",
    [
        (corpus_pipeline.remove_toxic, SEEDED_DEFECT_ROWS[0][1], (7, None)),
        (corpus_pipeline.remove_near_copies, SEEDED_DEFECT_ROWS[2][1], (7,)),
        (corpus_pipeline.remove_benchmark_leaks, SEEDED_DEFECT_ROWS[3][1], (7, None)),
    ],
    ids=["toxic", "near copy", "leak"],
)
def test_keeps_clean_rows_that_share_an_id_with_removed_rows(
    spark, folder, stage, unwanted, ids
):
    clean_rows = [
        CLEAN_ROWS[2][:2],
        (7, random_text(300, 80)),
        (None, random_text(301, 80)),
        (None, None),
    ]
    docs = documents(spark, clean_rows + [(doc_id, unwanted) for doc_id in ids] * 3)
    filtered_df = stage(spark, docs.withColumn("content", docs["source"]), folder)
    assert Counter((row.doc_id, row.text) for row in filtered_df.collect()) == Counter(
        clean_rows
    )
