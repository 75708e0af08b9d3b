"""Score texts with an n-gram model using deleted interpolation (Jelinek and Mercer, 1980).

    P(word | context) = weight * count(context, word) / count(context)
                        + (1 - weight) * P(word | shorter context)

The recursion ends in a uniform distribution over the vocabulary plus one unknown token. The weight
depends on the order and on the power-of-two bucket of the context's count. To fit it, a fraction of
the training texts is held out ("deleted") from the counts, and expectation-maximisation (EM) finds,
order by order, the weights that maximise the held-out likelihood under the retained counts. Texts
are then scored with all training counts. N-grams are never pruned, and their counts are never
collected to the driver.

A null or empty text consists of just its end token. Duplicate rows are counted and scored once per
occurrence, and ids may be null. Without training text every token is unknown and all scores are 0.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from auditloom.llm.corpus import select_texts
from auditloom.llm.ngram_counts import (
    DELETED,
    RETAINED,
    UNSEEN,
    TokenBlock,
    lookup_ngram_counts,
    pack_blocks,
)
from auditloom.operators.relational import union_all

_NUM_BUCKETS = 64

# A weight depends on a token only through the ratio of its two probability estimates. Tokens are
# therefore binned by that ratio, to about 1%, which keeps the histogram small for any corpus size.
_STEPS_PER_DOUBLING = 32
_MIN_RATIO = 2.0**-40

_EM_ITERATIONS = 500
_EM_TOLERANCE = 1e-7

_SCORES_SCHEMA = "doc_id long, trained boolean, n_tokens long, n_known long, base_score double, score double"


class CorpusStats(NamedTuple):
    """Document and token counts of a corpus, and the vocabulary size of the full training set."""

    documents: int
    tokens: int
    vocabulary: int


@dataclass(frozen=True)
class ScoredCorpus:
    """Per-row `scores`, `training` set statistics, and interpolation `weights` by order and bucket.

    `scores` has `doc_id`, `trained`, `n_tokens`, `n_known` (tokens seen in training), `base_score`
    (log10 probability under an add-one unigram baseline) and `score` (under the model).
    """

    scores: DataFrame
    training: CorpusStats
    weights: Sequence[np.ndarray]


def score_corpus(
    docs: DataFrame,
    is_training: Column,
    order: int = 3,
    hold_out_one_in: int = 10,
    block_tokens: int = 2**20,
) -> ScoredCorpus:
    """Train on the rows where `is_training` is true, then score all rows.

    Texts are held out by hash, so duplicates never leak across the split. Each task processes about
    `block_tokens` tokens at a time, using roughly 100 bytes per token.
    """
    is_held_out = (
        F.pmod(F.xxhash64(F.coalesce("text", F.lit(""))), F.lit(hold_out_one_in)) == 0
    )
    role = F.when(
        is_training, F.when(is_held_out, DELETED).otherwise(RETAINED)
    ).otherwise(UNSEEN)
    blocks = pack_blocks(select_texts(docs, role.alias("role")), block_tokens)
    sizes = np.zeros((3, 2), np.int64)
    role_totals = blocks.groupBy("role").agg(
        F.sum(F.size("doc_ids")), F.sum("n_tokens")
    )
    for role_id, *size in role_totals.collect():
        sizes[role_id] = size

    n_tokens = int(sizes[:, 1].sum())
    counts_by_order = [
        lookup_ngram_counts(blocks, n, n_tokens, block_tokens)
        for n in range(1, order + 1)
    ]
    vocab_size = counts_by_order[0].agg(F.sum("n_distinct")).first()[0] or 0
    retained_stats = CorpusStats(*sizes[RETAINED].tolist(), vocab_size)
    training_stats = CorpusStats(
        *(sizes[RETAINED] + sizes[DELETED]).tolist(), vocab_size
    )

    weights = []
    for n in range(1, order + 1):
        weights.append(
            _fit_interpolation_weights(
                *_count_held_out_ratios(
                    blocks, union_all(counts_by_order[:n]), retained_stats, weights
                )
            )
        )
    return ScoredCorpus(
        _score_blocks(blocks, union_all(counts_by_order), training_stats, weights),
        training_stats,
        weights,
    )


def _compute_ml_estimates(
    block: TokenBlock, counts_by_order: Iterable[np.ndarray], stats: CorpusStats
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each token's context bucket and maximum-likelihood estimate, one order at a time.

    Exactly one token follows every word and every document start, so a context's count equals that
    of the lower-order n-gram ending at the previous token.
    """
    context_counts = np.full(block.lengths.sum(), stats.tokens)
    for ngram_counts in counts_by_order:
        yield np.frexp(context_counts)[1], ngram_counts / np.maximum(context_counts, 1)
        context_counts = block.previous(ngram_counts, stats.documents)


def _interpolate(
    estimates: Iterator[tuple[np.ndarray, np.ndarray]],
    weights: Sequence[np.ndarray],
    stats: CorpusStats,
) -> np.ndarray | float:
    """Return token probabilities interpolated over the first `len(weights)` orders."""
    probs = 1 / (stats.vocabulary + 1)
    for bucket_weights, (buckets, estimate) in zip(weights, estimates):
        probs = probs + bucket_weights[buckets] * (estimate - probs)
    return probs


def _count_held_out_ratios(
    blocks: DataFrame,
    ngram_counts: DataFrame,
    retained_stats: CorpusStats,
    lower_order_weights: Sequence[np.ndarray],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Count held-out tokens by bucket and by the ratio of next-order to lower-order estimate."""

    def build_histogram(block_table: pa.Table, counts_table: pa.Table) -> pa.Table:
        block = TokenBlock(block_table)
        estimates = _compute_ml_estimates(
            block, block.counts(counts_table, "retained"), retained_stats
        )
        lower_order_probs = _interpolate(estimates, lower_order_weights, retained_stats)
        buckets, estimate = next(estimates)
        ratio_bins = (
            np.log2(np.maximum(estimate / lower_order_probs, _MIN_RATIO))
            * _STEPS_PER_DOUBLING
        )
        token_bins = pa.table(
            {"bucket": buckets, "step": ratio_bins.round().astype(np.int32)}
        )
        return token_bins.group_by(["bucket", "step"], use_threads=False).aggregate(
            [([], "count_all")]
        )

    held_out_dfs = (
        df.filter(F.col("role") == DELETED)
        for df in (blocks, ngram_counts.drop("training"))
    )
    block_histograms = _cogroup_by_block(*held_out_dfs).applyInArrow(
        build_histogram, "bucket int, step int, count_all long"
    )
    histogram = sorted(
        block_histograms.groupBy("bucket", "step").sum("count_all").collect()
    )
    buckets, ratio_bins, token_counts = np.array(histogram, np.int64).reshape(-1, 3).T
    return buckets, 2.0 ** (ratio_bins / _STEPS_PER_DOUBLING), token_counts


def _fit_interpolation_weights(
    buckets: np.ndarray, ratios: np.ndarray, token_counts: np.ndarray
) -> np.ndarray:
    """Fit each bucket's weight by EM. Add-one smoothing keeps it strictly between 0 and 1."""
    bucket_totals = np.bincount(buckets, token_counts, _NUM_BUCKETS)
    weights = np.full(_NUM_BUCKETS, 0.5)
    for _ in range(_EM_ITERATIONS):
        weighted_ratios = weights[buckets] * ratios
        expected_counts = np.bincount(
            buckets,
            token_counts * weighted_ratios / (weighted_ratios + 1 - weights[buckets]),
            _NUM_BUCKETS,
        )
        weights, previous_weights = (expected_counts + 1) / (bucket_totals + 2), weights
        if np.abs(weights - previous_weights).max() < _EM_TOLERANCE:
            break
    # Interpolate buckets with no held-out tokens from their neighbours. Bucket 0 is unseen contexts.
    observed_buckets = 1 + np.flatnonzero(bucket_totals[1:])
    if len(observed_buckets):
        weights = np.interp(
            np.arange(_NUM_BUCKETS), observed_buckets, weights[observed_buckets]
        )
    weights[0] = 0
    return weights


def _score_blocks(
    blocks: DataFrame,
    ngram_counts: DataFrame,
    training_stats: CorpusStats,
    weights: Sequence[np.ndarray],
) -> DataFrame:
    def score_block(block_table: pa.Table, counts_table: pa.Table) -> pa.Table:
        block = TokenBlock(block_table)
        unigram_counts = next(block.counts(counts_table, "training"))
        baseline_probs = (unigram_counts + 1) / (
            training_stats.tokens + training_stats.vocabulary + 1
        )
        estimates = _compute_ml_estimates(
            block, block.counts(counts_table, "training"), training_stats
        )
        probs = _interpolate(estimates, weights, training_stats)
        return pa.table(
            {
                "doc_id": block.doc_ids,
                "trained": np.full(
                    len(block.lengths), block_table["role"][0].as_py() != UNSEEN
                ),
                "n_tokens": block.lengths,
                "n_known": np.add.reduceat(
                    unigram_counts > 0, block.starts, dtype=np.int64
                ),
                "base_score": np.add.reduceat(np.log10(baseline_probs), block.starts),
                "score": np.add.reduceat(np.log10(probs), block.starts),
            }
        )

    return _cogroup_by_block(blocks, ngram_counts.drop("retained")).applyInArrow(
        score_block, _SCORES_SCHEMA
    )


def _cogroup_by_block(blocks: DataFrame, ngram_counts: DataFrame):
    return blocks.groupBy("block").cogroup(ngram_counts.groupBy("block"))
