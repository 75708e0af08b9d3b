"""Tests for the predefined corpus queries on the sample tables."""

from __future__ import annotations

import hashlib
import re
import zlib
from collections import Counter

import duckdb
import pyarrow.parquet as pq
import pytest

from auditloom.llm import queries, statements
from auditloom.llm.pii_patterns import PII_KINDS, find_pattern_spans
from tests.llm.corpora import split_words


@pytest.fixture(scope="module")
def folder(samples):
    return samples / "sf0.01"


@pytest.fixture(scope="module")
def texts(folder) -> dict[int, str]:
    return {row["doc_id"]: row["text"] for row in table(folder, "documents")}


def table(folder, name: str) -> list[dict]:
    return pq.read_table(folder / f"{name}.parquet").to_pylist()


def hash_bucket(doc_id: int, num_buckets: int) -> int:
    return zlib.crc32(str(doc_id).encode()) % num_buckets


@pytest.mark.parametrize(
    "query, statement",
    [
        (queries.line_dedup, statements.LINE_DEDUP_SQL),
        (queries.exact_dedup, statements.EXACT_DEDUP_SQL),
        (queries.near_dedup, statements.NEAR_DEDUP_SQL),
    ],
    ids=["lines", "copies", "near copies"],
)
def test_query_matches_reference_sql(spark, folder, query, statement):
    database = duckdb.connect()
    database.register("documents", pq.read_table(folder / "documents.parquet"))
    expected = database.sql(statement)
    actual = query(spark, str(folder))
    assert actual.columns == expected.columns
    assert sorted(map(tuple, actual.collect())) == sorted(expected.fetchall())


@pytest.mark.parametrize(
    "query, column, remainder, divisor",
    [
        (queries.quality_scores, "quality", 0, 5),
        (queries.toxicity_scores, "toxic", 2, 4),
    ],
)
def test_classifiers_have_high_recall_for_both_classes_on_held_out_data(
    spark, samples, query, column, remainder, divisor
):
    folder = samples / "sf0.1"
    rows = {row.doc_id: row for row in query(spark, str(folder)).collect()}
    assert len(rows) == len(table(folder, "documents"))
    assert all(
        row.held_out == (hash_bucket(row.doc_id, divisor) == remainder)
        for row in rows.values()
    )
    assert all(
        0 <= r.score <= 1 and r.predicted == (r.score >= 0.3) for r in rows.values()
    )
    held_out = [
        label for label in table(folder, "labels") if rows[label["doc_id"]].held_out
    ]
    confusion_matrix = Counter(
        (label[column], rows[label["doc_id"]].predicted) for label in held_out
    )
    assert all(
        confusion_matrix[cls, cls] > 9 * confusion_matrix[cls, 1 - cls]
        for cls in (0, 1)
    )


def test_language_model_beats_unigram_baseline_on_held_out_data(spark, folder, texts):
    rows = queries.language_model_scores(spark, str(folder)).collect()
    token_counts = {
        doc_id: len(split_words(text)) + 1 for doc_id, text in texts.items()
    }
    assert {row.doc_id: row.n_tokens for row in rows} == token_counts
    assert all(row.held_out == (hash_bucket(row.doc_id, 7) == 2) for row in rows)
    assert {r.train_tokens for r in rows} == {
        sum(r.n_tokens for r in rows if not r.held_out)
    }
    assert sum(row.score - row.base_score for row in rows if row.held_out) > 0


def test_source_mix_is_within_one_document_of_each_target(spark, folder, texts):
    rows = queries.source_mix(spark, str(folder)).collect()
    assert {r.doc_id: r.size for r in rows} == {
        n: len(split_words(t)) for n, t in texts.items()
    }
    targets = {row.source: row.target for row in rows}
    assert sum(targets.values()) == pytest.approx(1.5 * sum(row.size for row in rows))
    for source, target in targets.items():
        sampled_size = sum(row.taken for row in rows if row.source == source)
        assert abs(sampled_size - target) <= max(row.size for row in rows)


def test_pii_pattern_matches_are_counted_hashed_and_included_in_spans(
    spark, folder, texts
):
    rows = queries.personal_data(spark, str(folder)).collect()
    extra_span_count = 0
    assert len(rows) == len(texts)
    for row in rows:
        matches = find_pattern_spans(texts[row.doc_id] or "")
        pattern_spans = [":".join(map(str, span)) for span in matches]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(pattern_spans).encode()).hexdigest()
        )
        assert all(
            row[f"n_{kind}"] == sum(m.kind == kind for m in matches)
            for kind in PII_KINDS
        )
        assert set(pattern_spans) <= set(row.spans.split(","))
        extra_span_count += row.spans.count(":") // 2 - len(pattern_spans)
    assert extra_span_count


def test_decontamination_flags_exactly_the_documents_containing_benchmark_items(
    spark, folder, texts
):
    def normalize(text: str | None) -> str:
        return " ".join(["", *re.findall(r"[^\W_]+", (text or "").lower()), ""])

    items = [normalize(row["text"]) for row in table(folder, "benchmark")]
    expected = {
        doc_id: any(map(normalize(text).count, items)) for doc_id, text in texts.items()
    }
    rows = queries.decontamination(spark, str(folder)).collect()
    assert (
        any(expected.values())
        and {row.doc_id: row.contaminated for row in rows} == expected
    )
