"""Tests for the quality and toxicity classifiers on held-out data, and for their components."""

from __future__ import annotations

import math
from collections import Counter
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from auditloom.llm.block_max import BLOCK_SIZE, BlockMaxIndex, build_index
from auditloom.llm.calibration import fit_platt, fit_temperature, sigmoid
from auditloom.llm.network import fit_mlp
from auditloom.llm.quality import fit_quality, fit_word_vectors
from auditloom.llm.toxicity import fit_toxicity
from tests.llm.corpora import LONG_TEXT, EDGE_CASE_ROWS, documents, labels, random_text

# Synthetic placeholders for toxic terms.
TOXIC_WORDS = [f"grr{letter}" for letter in "abcdefgh"]

EDGE_CASE_LABELS = [(None, 1), (5000, 1), (901, None), (902, 7), (906, 0), (906, 0)]


def make_toxic_text(seed: int) -> str:
    return " ".join(
        [random_text(seed, 40, 300), *Random(seed).choices(TOXIC_WORDS, k=3)]
    )


def make_low_quality_text(seed: int) -> str:
    """Generate text degraded by repeated words or symbol noise."""
    words = random_text(seed, 40, 300).split()
    return " ".join(sorted(words[:4] * 10)) if seed % 2 else "$$$ ".join(words)


def test_calibration_corrects_overconfidence():
    rng = np.random.default_rng(0)
    logits = rng.normal(0, 2, 50_000)
    outcomes = (rng.random(len(logits)) < sigmoid(logits)).astype(int)
    assert fit_temperature(3 * logits, outcomes) == pytest.approx(3, rel=0.05)
    assert fit_platt(2 * logits + 2, outcomes) == pytest.approx((0.5, -1), rel=0.05)


def test_mlp_learns_nonlinear_decision_boundary():
    features = np.random.default_rng(0).normal(size=(3000, 2))
    targets = (features[:, 0] * features[:, 1] > 0).astype(int)
    network = fit_mlp(features[:2000], targets[:2000])
    assert (
        np.mean((network.probabilities(features[2000:]) > 0.5) == targets[2000:]) > 0.95
    )
    assert network.temperature != 1


def test_words_in_similar_contexts_have_similar_vectors(spark):
    lines = [
        f"{random_text(n, 1)} {w} {random_text(-n, 1)}"
        for n in range(1, 40)
        for w in ("cat", "dog")
    ]
    lines += [f"{random_text(n, 1)} tax {random_text(n + 1, 1)}" for n in range(50, 90)]
    vectors = fit_word_vectors(documents(spark, enumerate(lines)))
    cat, dog, tax = vectors.pool(pa.array(["cat", "dog", "tax"]))[
        :, : vectors.table.shape[1]
    ]
    assert cat @ dog > 0.99 and cat @ tax < 0.5


def test_quality_model_scores_held_out_and_edge_case_rows(spark):
    rows = [
        (n, make_low_quality_text(n) if n % 3 == 0 else random_text(n, 40, 300))
        for n in range(900)
    ]
    docs = documents(spark, rows + EDGE_CASE_ROWS)
    labels_df = labels(
        spark, [(n, int(n % 3 > 0)) for n in range(700)] + EDGE_CASE_LABELS
    )
    scored_rows = fit_quality(docs, labels_df, max_examples=600).score(docs).collect()
    assert Counter(row.doc_id for row in scored_rows) == Counter(
        row[0] for row in rows + EDGE_CASE_ROWS
    )
    scores = dict(scored_rows)
    assert all(0 <= score <= 1 for score in scores.values())
    assert scores[901] == scores[902] == scores[903]
    assert np.mean([abs(scores[n] - (n % 3 > 0)) for n in range(700, 900)]) < 0.05


@pytest.mark.parametrize("fit, score", [(fit_quality, 0.5), (fit_toxicity, 0.0)])
def test_model_fit_on_empty_corpus_returns_default_score(spark, fit, score):
    model = fit(documents(spark, []), labels(spark, []))
    assert model.score(documents(spark, [])).count() == 0
    assert model.score(documents(spark, [(1, "any text")])).first().score == score


def test_block_max_search_is_exact_and_skips_blocks(monkeypatch):
    rng = np.random.default_rng(0)
    dense = rng.integers(1, 3, (4000, 40)) * (rng.random((4000, 40)) < 0.06)
    dense = dense[np.argsort(dense.argmax(axis=1))].astype(float)
    dense /= np.maximum(np.linalg.norm(dense, axis=1, keepdims=True), 1)
    index = build_index(*np.nonzero(dense), dense[dense > 0], 40)
    visited_blocks = []
    original_score = BlockMaxIndex._score
    monkeypatch.setattr(
        BlockMaxIndex,
        "_score",
        lambda *args: visited_blocks.extend(args[-1]) or original_score(*args),
    )
    for query_id in range(0, 4000, 20):
        terms = np.flatnonzero(dense[query_id])
        cosines = (dense @ dense[query_id]).round(9)
        ranking = [
            n
            for n in np.argsort(-cosines, kind="stable")
            if n != query_id and cosines[n]
        ]
        neighbors, neighbor_cosines = index.nearest(
            terms, dense[query_id, terms], 10, skip=query_id
        )
        assert neighbors.tolist() == ranking[:10] and np.allclose(
            neighbor_cosines, cosines[neighbors]
        )
    assert len(visited_blocks) < 0.6 * 200 * 4000 / BLOCK_SIZE


def test_toxicity_model_returns_scores_with_nearest_neighbor_evidence(spark):
    rows = [
        (n, make_toxic_text(n) if n % 4 == 0 else random_text(n, 40, 300))
        for n in range(800)
    ]
    rows += [(800, f"{LONG_TEXT} GRRA, grrb!"), *EDGE_CASE_ROWS]
    docs = documents(spark, rows)
    labels_df = labels(
        spark, [(n, int(n % 4 == 0)) for n in range(600)] + EDGE_CASE_LABELS
    )
    scored_rows = (
        fit_toxicity(docs, labels_df, max_terms=len(TOXIC_WORDS)).score(docs).collect()
    )
    assert Counter(row.doc_id for row in scored_rows) == Counter(row[0] for row in rows)
    results_by_id = {row.doc_id: row for row in scored_rows}
    assert all(
        abs(results_by_id[n].score - (n % 4 == 0)) < 0.1 for n in range(600, 801)
    )
    assert all(
        results_by_id[row[0]].score < 0.01 and not results_by_id[row[0]].evidence
        for row in EDGE_CASE_ROWS
    )

    counts = np.array(
        [[(row[1] or "").lower().count(term) for term in TOXIC_WORDS] for row in rows]
    )
    idf = 1 + np.log((1 + len(rows)) / (1 + (counts > 0).sum(axis=0)))
    vectors = (counts > 0) * (1 + np.log(np.maximum(counts, 1))) * idf
    vectors /= np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1)
    for doc_id in range(600, 800, 4):
        cosines, evidence = (
            vectors[:600] @ vectors[doc_id],
            results_by_id[doc_id].evidence,
        )
        assert [e.cosine for e in evidence] == pytest.approx(
            sorted(cosines, reverse=True)[:3]
        )
        assert all(
            math.isclose(cosines[e.example_id], e.cosine, abs_tol=1e-8)
            for e in evidence
        )


def test_toxicity_model_respects_size_limits(spark):
    docs = documents(
        spark,
        [
            (n, make_toxic_text(n) if n % 2 else random_text(n, 40, 300))
            for n in range(600)
        ],
    )
    labels_df = labels(spark, [(n, n % 2) for n in range(600)])
    model = fit_toxicity(
        docs, labels_df, max_examples=300, max_terms=5, max_postings=100
    )
    assert len(model.vocabulary.hashes) == 5 and 95 < len(model.index.weights) <= 100
    assert len(model.labels) < 300
