"""Tests for pattern- and model-based PII detection. All addresses and numbers are synthetic."""

from __future__ import annotations

import re
import time
from collections import Counter
from itertools import pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from auditloom.llm.pii import bootstrap_segment_model, detect_pii, predict_spans
from auditloom.llm.pii_examples import generate_synthetic_examples
from auditloom.llm.pii_patterns import find_pattern_spans
from auditloom.llm.semi_markov import Segments, SemiMarkovCRF, compute_marginals
from tests.llm.corpora import LONG_TEXT, EDGE_CASE_ROWS, documents, random_text

TEXT_FRAGMENTS = [
    "a",
    "_",
    "@",
    "b.c",
    ".",
    "-",
    " ",
    "+",
    "(",
    ")",
    "é",
    "1.2",
    "256",
    "007",
    "٣",
]
TEXT_FRAGMENTS += ["4111111111111111", "4111 1111", "5550134"]


def digits(match: str) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", match)]


def passes_luhn(match: str) -> bool:
    doubled = (
        digit * (1 + position % 2) for position, digit in enumerate(digits(match)[::-1])
    )
    return sum(value - 9 * (value > 9) for value in doubled) % 10 == 0


REFERENCE_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda m: max(map(int, m.split("."))) <= 255),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda m: 16 <= len(digits(m)) <= 19 and passes_luhn(m),
    ),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda m: 8 <= len(digits(m)) <= 15),
}


@pytest.fixture(scope="module")
def model(spark):
    return bootstrap_segment_model(
        documents(spark, [(n, random_text(n, 30)) for n in range(50)])
    )


@settings(max_examples=1500, deadline=None, database=None)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), min_size=5, max_size=40).map("".join))
def test_pattern_spans_match_reference_regexes(text):
    assert find_pattern_spans(text) == [
        (pii_type, *match.span())
        for pii_type, (pattern, is_valid) in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


def test_pattern_search_runs_in_linear_time_on_adversarial_input():
    start_time = time.process_time()
    for fragment in ("a", "1", "1.", "a@", "@a.a", "+1 ", "0" * 9000 + "."):
        find_pattern_spans(fragment * (300_000 // len(fragment)) + "@x")
    assert time.process_time() - start_time < 10


@pytest.mark.parametrize("seed", range(10))
def test_crf_decoding_and_marginals_match_brute_force(seed):
    rng = np.random.default_rng(seed)
    spans = [
        (a, b)
        for a in range(6)
        for b in range(a + 1, min(a + 4, 7))
        if rng.random() < 0.8
    ]
    segments = Segments(*np.array(spans).T, np.arange(len(spans))[:, None])
    crf = SemiMarkovCRF(rng.normal(-0.5, 1, (len(spans), 2)), rng.normal(0, 1, (2, 2)))

    def enumerate_paths(start):
        yield ()
        for span in (span for span in spans if span[0] >= start):
            yield from (
                ((*span, k), *rest)
                for k in range(2)
                for rest in enumerate_paths(span[1])
            )

    def get_transitions(path):
        return [(a[2], b[2]) for a, b in pairwise(path) if a[1] == b[0]]

    def score_path(path):
        emission_score = sum(
            crf.weights[spans.index((a, b)), label] for a, b, label in path
        )
        return emission_score + sum(
            crf.transitions[pair] for pair in get_transitions(path)
        )

    assert crf.decode([segments]) == list(max(enumerate_paths(0), key=score_path))
    marginals = np.zeros_like(crf.weights)
    transition_counts = np.zeros((2, 2))
    normalizer = sum(np.exp(score_path(path)) for path in enumerate_paths(0))
    for path in enumerate_paths(0):
        for a, b, label in path:
            marginals[spans.index((a, b)), label] += (
                np.exp(score_path(path)) / normalizer
            )
        for pair in get_transitions(path):
            transition_counts[pair] += np.exp(score_path(path)) / normalizer
    actual = compute_marginals(
        np.zeros(len(spans), int), segments, crf.weights, crf.transitions
    )
    assert np.allclose(actual[0], marginals) and np.allclose(
        actual[1], transition_counts
    )


def test_model_has_high_precision_and_recall_on_held_out_examples(model):
    texts, gold_spans = zip(
        *generate_synthetic_examples([random_text(77, 50).split()], 500, seed=1)
    )
    predictions = predict_spans(texts, model)
    true_positives = sum(
        len(set(predicted) & set(gold))
        for predicted, gold in zip(predictions, gold_spans)
    )
    assert true_positives > 0.97 * max(
        sum(map(len, predictions)), sum(map(len, gold_spans))
    )


def test_model_supplements_patterns_without_false_positives(spark, model):
    rows = [
        (
            1,
            "😀 Mail jo.doe@example.com or jo [at] example [dot] org,\ncall (415) 555-0134 today",
        ),
        (
            2,
            "From 192.0.2.1 came 4111 1111 1111 1111 and the mistyped 4111111111111112.",
        ),
        (
            3,
            "Version 4.0.1 of 2026-08-03 costs $19.99 for 1,250,000 users, says @someone.",
        ),
        (4, f"{LONG_TEXT} +1 (415) 555-0134"),
        *EDGE_CASE_ROWS,
    ]
    results = detect_pii(documents(spark, rows), model).collect()
    assert Counter(row.doc_id for row in results) == Counter(row[0] for row in rows)
    flagged_by_id = {row.doc_id: row for row in results if row.spans or row.redacted}
    assert sorted(flagged_by_id) == [1, 2, 4]
    expected_spans = [
        ("email", 7, 25, False),
        ("email", 29, 54, True),
        ("phone", 61, 75, True),
    ]
    assert list(map(tuple, flagged_by_id[1].spans)) == expected_spans
    assert (
        flagged_by_id[1].redacted == "😀 Mail [EMAIL] or [EMAIL],\ncall [PHONE] today"
    )
    assert flagged_by_id[2].redacted == "From [IP] came [CARD] and the mistyped [CARD]."
    assert flagged_by_id[4].redacted == f"{LONG_TEXT} [PHONE]"


def test_handles_empty_input(spark):
    docs = documents(spark, [])
    assert detect_pii(docs, bootstrap_segment_model(docs, n_examples=50)).count() == 0
