"""A semi-Markov conditional random field (Sarawagi and Cohen, NIPS 2004).

A sequence is split into labelled segments and outside tokens, which score 0. A segment's score is
the sum of its feature weights for its label. Adjacent segments also add a transition score for
their pair of labels.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterable, Sequence
from itertools import batched
from typing import NamedTuple

import numpy as np

_BATCH_SIZE = 32
_LEARNING_RATE = 0.5

# (start token index, exclusive end token index, label)
LabelledSegment = tuple[int, int, int]


class Segments(NamedTuple):
    """Candidate segments over tokens ``starts[i]:ends[i]``, each with a row of feature slots."""

    starts: np.ndarray
    ends: np.ndarray
    features: np.ndarray


class SemiMarkovCRF(NamedTuple):
    """Feature weights per slot and label, and transition weights per ordered pair of labels."""

    weights: np.ndarray
    transitions: np.ndarray

    def scores(self, features: np.ndarray) -> np.ndarray:
        """Return the score of each segment for each label."""
        return sum(self.weights.take(slots, axis=0) for slots in features.T)

    def decode(self, candidates: Iterable[Segments]) -> list[LabelledSegment]:
        """Return the best segmentation, choosing boundaries and labels jointly (Viterbi decoding).

        A segment is pruned if it scores no better than leaving its tokens outside, even with the
        best transitions on both sides, since it cannot improve any path.
        """
        min_score = -2 * max(self.transitions.max(), 0)
        viable = []
        for segments in candidates:
            scores = self.scores(segments.features)
            rows, labels = np.nonzero(scores > min_score)
            columns = (
                segments.ends[rows],
                segments.starts[rows],
                labels,
                scores[rows, labels],
            )
            viable += zip(*(column.tolist() for column in columns))

        # A path is (score, last segment, previous path). `best_paths[i]` is the best path ending at
        # or before `ends[i]`, and `best_by_end` holds the best path for each end and last label.
        ends = [-1]
        best_paths = [(0.0, None, None)]
        best_by_end = defaultdict(dict)
        for end, start, label, score in sorted(viable):
            prefix = best_paths[bisect_left(ends, start) - 1]
            prefix_score = prefix[0]
            for prev_label, path in best_by_end.get(start, {}).items():
                if path[0] + self.transitions[prev_label, label] > prefix_score:
                    prefix = path
                    prefix_score = path[0] + self.transitions[prev_label, label]
            path = (prefix_score + score, (start, end, label), prefix)
            if label not in best_by_end[end] or path[0] > best_by_end[end][label][0]:
                best_by_end[end][label] = path
            if path[0] > best_paths[-1][0]:
                ends.append(end)
                best_paths.append(path)

        decoded, path = [], best_paths[-1]
        while path[1]:
            decoded.append(path[1])
            path = path[2]
        return decoded[::-1]


def fit_crf(
    examples: Sequence[tuple[Segments, Sequence[LabelledSegment]]],
    n_slots: int,
    n_labels: int,
    epochs: int = 2,
) -> SemiMarkovCRF:
    """Fit a CRF by maximising the conditional likelihood of the gold segments with AdaGrad.

    Each sequence's gold segments must be in order and among its candidates.
    """
    crf = SemiMarkovCRF(
        np.zeros((n_slots, n_labels), np.float32), np.zeros((n_labels, n_labels))
    )
    accumulators = [np.full(param.shape, 0.1) for param in crf]
    for _ in range(epochs):
        for batch in batched(examples, _BATCH_SIZE):
            used_slots, *gradients = _compute_gradients(crf, batch)
            for param, accumulator, rows, gradient in zip(
                crf, accumulators, (used_slots, ...), gradients
            ):
                accumulator[rows] += gradient**2
                param[rows] -= _LEARNING_RATE * gradient / np.sqrt(accumulator[rows])
    return crf


def compute_marginals(
    sequence_ids: np.ndarray,
    segments: Segments,
    scores: np.ndarray,
    transitions: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each labelled segment's marginal probability and the expected transition counts.

    Runs the forward-backward algorithm on all sequences at once. `sequence_ids` maps each segment
    to its sequence. State 0 represents an outside token.
    """
    starts, ends = segments.starts, segments.ends
    n_sequences = sequence_ids.max() + 1
    length = ends.max()
    max_width = (ends - starts).max()
    state_transitions = np.pad(transitions, (1, 0))
    potentials = np.full(
        (length, max_width, n_sequences, len(state_transitions)), -np.inf
    )
    potentials[:, 0, :, 0] = 0
    potentials[starts, ends - starts - 1, sequence_ids, 1:] = scores

    # Forward (alpha) and backward (beta) log-weights for a state that ends at each position.
    alpha, beta = np.full(
        (2, length + max_width, n_sequences, len(state_transitions)), -np.inf
    )
    alpha[0, :, 0] = beta[length] = 0
    alpha_start, beta_start = np.empty((2, length, n_sequences, len(state_transitions)))
    for t in range(length):
        alpha_start[t] = np.logaddexp.reduce(
            alpha[t, :, :, None] + state_transitions, axis=1
        )
        alpha_window = alpha[t + 1 : t + 1 + max_width]
        np.logaddexp(alpha_window, alpha_start[t] + potentials[t], out=alpha_window)
    for t in reversed(range(length)):
        beta_start[t] = np.logaddexp.reduce(
            potentials[t] + beta[t + 1 : t + 1 + max_width], axis=0
        )
        beta[t] = np.logaddexp.reduce(
            state_transitions + beta_start[t, :, None, :], axis=2
        )

    log_z = beta[0, :, 0]
    segment_log_weights = (
        alpha_start[starts, sequence_ids, 1:] + scores + beta[ends, sequence_ids, 1:]
    )
    transition_log_weights = (
        alpha[:length, :, 1:, None] + transitions + beta_start[:, :, None, 1:]
    )
    transition_counts = np.exp(transition_log_weights - log_z[:, None, None]).sum(
        axis=(0, 1)
    )
    return np.exp(segment_log_weights - log_z[sequence_ids, None]), transition_counts


def _compute_gradients(
    crf: SemiMarkovCRF, batch: Sequence[tuple[Segments, Sequence[LabelledSegment]]]
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the feature slots used by the batch, their gradients and the transition gradients.

    Each gradient is the expected count minus the observed count.
    """
    sizes = [len(segments.starts) for segments, _ in batch]
    combined = Segments(*map(np.concatenate, zip(*(segments for segments, _ in batch))))
    sequence_ids = np.repeat(np.arange(len(batch)), sizes)
    segment_grads, transition_grads = compute_marginals(
        sequence_ids, combined, crf.scores(combined.features), crf.transitions
    )
    for offset, (segments, gold_segments) in zip(np.cumsum([0, *sizes]), batch):
        prev_end = prev_label = None
        for start, end, label in gold_segments:
            row = np.argmax((segments.starts == start) & (segments.ends == end))
            segment_grads[offset + row, label] -= 1
            if start == prev_end:
                transition_grads[prev_label, label] -= 1
            prev_end, prev_label = end, label
    used_slots, inverse = np.unique(combined.features.ravel(), return_inverse=True)
    feature_grads = np.repeat(segment_grads, combined.features.shape[1], axis=0)
    return (
        used_slots,
        np.column_stack([np.bincount(inverse, grad) for grad in feature_grads.T]),
        transition_grads,
    )
