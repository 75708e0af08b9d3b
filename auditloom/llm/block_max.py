"""Exact top-k search by dot product in a block-max inverted index (Ding and Suel, SIGIR 2011).

Examples are partitioned into blocks of consecutive ids. Alongside its postings, each term stores
its maximum weight per block. This gives an upper bound on the score of any example in a block, so
a search visits blocks in descending bound order and prunes those that can't improve the top k.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from auditloom.llm.arrays import concat_ranges

BLOCK_SIZE = 64

# Scores that are equal to this many decimal places are treated as ties.
_DECIMALS = 9


class BlockMaxIndex(NamedTuple):
    """Postings ordered by term and example, with a start offset and max weight per term and block."""

    examples: np.ndarray
    weights: np.ndarray
    starts: np.ndarray
    maxima: np.ndarray

    def nearest(
        self, terms: np.ndarray, weights: np.ndarray, k: int, skip: int = -1
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and scores of up to `k` top examples with positive scores, best first.

        Ties are broken by lowest id. The example with id `skip` is excluded.
        """
        upper_bounds = weights @ self.maxima[terms]
        pending_blocks = np.argsort(-upper_bounds)[: np.count_nonzero(upper_bounds)]
        examples = np.empty(0, np.int64)
        scores = np.empty(0)
        step = 4
        while len(pending_blocks):
            candidates, candidate_scores = self._score(
                terms, weights, pending_blocks[:step]
            )
            examples = np.concatenate([examples, candidates[candidates != skip]])
            scores = np.concatenate([scores, candidate_scores[candidates != skip]])
            top_k = np.lexsort((examples, -scores))[:k]
            examples = examples[top_k]
            scores = scores[top_k]
            pending_blocks = pending_blocks[step:]
            step = 4 * step
            if len(top_k) == k:
                pending_blocks = pending_blocks[
                    upper_bounds[pending_blocks] >= scores[-1] - 10.0**-_DECIMALS
                ]
        return examples, scores

    def _score(
        self, terms: np.ndarray, weights: np.ndarray, blocks: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        term_block_ids = (terms[:, None] * self.maxima.shape[1] + blocks).ravel()
        lengths = self.starts[term_block_ids + 1] - self.starts[term_block_ids]
        postings = concat_ranges(self.starts[term_block_ids], lengths)
        term_idx, block_idx = np.divmod(
            np.repeat(np.arange(len(term_block_ids)), lengths), len(blocks)
        )
        slots = block_idx * BLOCK_SIZE + self.examples[postings] % BLOCK_SIZE
        scores = np.bincount(slots, self.weights[postings] * weights[term_idx]).round(
            _DECIMALS
        )
        block_idx, offset = np.divmod(np.flatnonzero(scores), BLOCK_SIZE)
        return blocks[block_idx] * BLOCK_SIZE + offset, scores[scores > 0]


def build_index(
    examples: np.ndarray, terms: np.ndarray, weights: np.ndarray, n_terms: int
) -> BlockMaxIndex:
    """Build an index from postings given as three parallel arrays. Weights must be positive."""
    n_blocks = examples.max(initial=0) // BLOCK_SIZE + 1
    term_block_ids = terms.astype(np.int64) * n_blocks + examples // BLOCK_SIZE
    maxima = np.zeros(n_terms * n_blocks, np.float32)
    np.maximum.at(
        maxima, term_block_ids, np.nextafter(weights.astype(np.float32), np.inf)
    )
    starts = np.zeros(len(maxima) + 1, np.int32)
    np.cumsum(np.bincount(term_block_ids, minlength=len(maxima)), out=starts[1:])
    order = np.argsort(term_block_ids, kind="stable")
    return BlockMaxIndex(
        examples[order].astype(np.int32),
        weights[order],
        starts,
        maxima.reshape(n_terms, n_blocks),
    )
