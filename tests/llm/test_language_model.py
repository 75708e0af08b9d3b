"""Tests for the deleted-interpolation language model against an in-memory reference."""

from __future__ import annotations

import math
from collections import Counter
from random import Random

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from auditloom.llm import ngram_counts
from auditloom.llm.language_model import score_corpus
from tests.llm.corpora import EDGE_CASE_ROWS, documents, word, split_words


def make_markov_text(seed: int) -> str:
    """Generate text from a noisy second-order Markov chain."""
    rng, token_ids = Random(seed), [0, 1]
    for _ in range(rng.randint(5, 80)):
        next_id = (3 * token_ids[-1] + token_ids[-2] + 1) % 23
        token_ids.append(next_id if rng.random() < 0.8 else rng.randrange(40))
    return " ".join(map(word, token_ids)).title()


ROWS = [
    *((doc_id, make_markov_text(doc_id)) for doc_id in range(-40, 400)),
    (-41, "never seen É words"),
    (-42, None),
    *EDGE_CASE_ROWS,
]


def extract_trigrams(text: str | None) -> list[tuple]:
    tokens = [" start", " start", *split_words(text), " end"]
    return list(zip(tokens, tokens[1:], tokens[2:]))


class ReferenceTrigramModel:
    def __init__(self, texts):
        ngrams = [
            trigram[start:]
            for text in texts
            for trigram in extract_trigrams(text)
            for start in range(3)
        ]
        self.grams = Counter(ngrams)
        self.contexts = Counter(ngram[:-1] for ngram in ngrams)
        self.vocabulary = sum(len(ngram) == 1 for ngram in self.grams)

    def chance(self, trigram: tuple, weights, vocab_size: int) -> float:
        prob = 1 / (vocab_size + 1)
        for order, bucket_weights in enumerate(weights, start=1):
            if context_count := self.contexts[trigram[-order:-1]]:
                weight = bucket_weights[context_count.bit_length()]
                prob = (
                    weight * self.grams[trigram[-order:]] / context_count
                    + (1 - weight) * prob
                )
        return prob


@pytest.fixture(scope="module")
def scored(spark):
    return score_corpus(documents(spark, ROWS), F.col("doc_id") >= 0, block_tokens=5000)


@pytest.fixture(scope="module")
def training() -> list[str]:
    return [row[1] or "" for row in ROWS if row[0] is not None and row[0] >= 0]


def test_scores_match_reference_model(scored, training):
    reference = ReferenceTrigramModel(training)
    texts = {row[0]: row[1] for row in ROWS}
    total_tokens = reference.contexts[()]
    vocab_size = reference.vocabulary
    assert scored.training == (len(training), total_tokens, vocab_size)
    rows = scored.scores.collect()
    assert Counter(row.doc_id for row in rows) == Counter(row[0] for row in ROWS)
    for row in rows:
        trigrams = extract_trigrams(texts[row.doc_id])
        unigram_counts = [reference.grams[trigram[2:]] for trigram in trigrams]
        assert (row.n_tokens, row.n_known) == (
            len(trigrams),
            sum(map(bool, unigram_counts)),
        )
        add_one = sum(
            math.log10((count + 1) / (total_tokens + vocab_size + 1))
            for count in unigram_counts
        )
        interpolated = sum(
            math.log10(reference.chance(trigram, scored.weights, vocab_size))
            for trigram in trigrams
        )
        assert (row.base_score, row.score) == pytest.approx((add_one, interpolated))

    held_out = [row for row in rows if row.doc_id in range(-40, 0)]
    assert not any(row.trained for row in held_out)
    assert sum(row.score for row in held_out) > 0.6 * sum(
        row.base_score for row in held_out
    )


def test_fan_out_does_not_affect_scores(spark, monkeypatch):
    def collect_scores() -> list:
        docs = documents(spark, ROWS[:200])
        return sorted(
            score_corpus(docs, docs.doc_id >= 0, 2, block_tokens=400).scores.collect()
        )

    baseline = collect_scores()
    monkeypatch.setattr(ngram_counts, "FAN_OUT", 3)
    assert collect_scores() == baseline


def test_probabilities_sum_to_one(scored, training):
    reference = ReferenceTrigramModel(training)
    tokens = [ngram[0] for ngram in reference.grams if len(ngram) == 1] + [" unknown"]
    for context in [(" start", " start"), (word(0), word(1)), ("never", "seen")]:
        probs = (
            reference.chance((*context, t), scored.weights, reference.vocabulary)
            for t in tokens
        )
        assert sum(probs) == pytest.approx(1)


@pytest.mark.parametrize("order", [1, 2, 3])
def test_learned_weights_maximize_held_out_likelihood(scored, training, order):
    def is_held_out(text: str) -> bool:
        return (
            int.from_bytes(xxhash.xxh64_digest(text.encode(), seed=42), signed=True)
            % 10
            == 0
        )

    reference = ReferenceTrigramModel(
        text for text in training if not is_held_out(text)
    )
    trigrams = [
        trigram
        for text in filter(is_held_out, training)
        for trigram in extract_trigrams(text)
    ]
    *lower_order, learned = scored.weights[:order]

    def log_likelihood(odds_factor: float) -> float:
        weights = [
            *lower_order,
            odds_factor * learned / (odds_factor * learned + 1 - learned),
        ]
        vocab_size = scored.training.vocabulary
        return np.log(
            [reference.chance(trigram, weights, vocab_size) for trigram in trigrams]
        ).sum()

    # The pseudocounts that keep weights away from 0 and 1 can slightly reduce the likelihood.
    assert log_likelihood(1) > max(log_likelihood(0.5), log_likelihood(2)) - 1


@pytest.mark.parametrize("rows", [[], [(1, "no training text")]])
def test_scores_are_zero_without_training_data(spark, rows):
    scores = score_corpus(
        documents(spark, rows), F.lit(False), order=2
    ).scores.collect()
    assert [tuple(row) for row in scores] == [(1, False, 4, 0, 0.0, 0.0)] * len(rows)
