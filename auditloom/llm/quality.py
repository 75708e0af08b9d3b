"""A quality classifier built on random-indexing word vectors (Kanerva et al. 2000; Sahlgren 2005).

Each word has a sparse random index vector of +1 and -1 entries. Its word vector is the sum of its
neighbours' index vectors across the corpus, so words in similar contexts get similar vectors.
Sequences of symbols count as words. A document's word vectors are pooled into features, which a
two-layer MLP maps to a calibrated probability.

Null or empty text gets all-zero features and is scored normally. Scores depend only on the text, so
duplicate rows get the same score and IDs may be null. With no labelled rows, every score is 0.5.
"""

from __future__ import annotations

from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from auditloom.llm.arrays import Batches, pieces, to_matrix
from auditloom.llm.corpus import sample_labelled_documents, select_texts
from auditloom.llm.network import MLPClassifier, fit_mlp
from auditloom.llm.words import (
    ALPHANUMERIC_OR_SYMBOLS,
    combine_hashes,
    tokenize_and_hash,
)

_WORD_BATCH_SIZE = 8192

# Cosine similarity is computed between each word and the words this many positions after it.
_LAGS = (1, 2)


class WordVectors(NamedTuple):
    """An embedding table of mean-centred unit vectors, indexed by word hash."""

    table: np.ndarray

    @property
    def pool_width(self) -> int:
        """The number of features that `pool` returns per text."""
        return self.table.shape[1] + len(_LAGS) + 2

    def pool(self, texts: pa.Array) -> np.ndarray:
        """Return the pooled features of each text.

        These are the mean word vector, the mean cosine similarity at each lag, the norm of the
        mean vector and the log-scaled word count.
        """
        words = tokenize_and_hash(texts, ALPHANUMERIC_OR_SYMBOLS)
        buckets = (words.hashes % len(self.table)).astype(np.intp)
        sums, cosines = (
            np.zeros((len(texts), n)) for n in (self.table.shape[1], len(_LAGS))
        )
        for text_index, (text_start, text_end) in enumerate(
            pairwise(words.bounds.tolist())
        ):
            for start in range(text_start, text_end, _WORD_BATCH_SIZE):
                stop = min(start + _WORD_BATCH_SIZE + max(_LAGS), text_end)
                vectors = self.table.take(buckets[start:stop], axis=0)
                sums[text_index] += vectors[:_WORD_BATCH_SIZE].sum(axis=0)
                for lag_index, lag in enumerate(_LAGS):
                    shifted = vectors[lag : lag + _WORD_BATCH_SIZE]
                    cosines[text_index, lag_index] += np.einsum(
                        "ij,ij", shifted, vectors[: len(shifted)]
                    )
        n_words = np.diff(words.bounds)
        means, mean_cosines = (
            totals / np.maximum(n_words, 1)[:, None] for totals in (sums, cosines)
        )
        return np.column_stack(
            [means, mean_cosines, np.linalg.norm(means, axis=1), np.log1p(n_words)]
        )


class QualityModel(NamedTuple):
    """Word vectors and the MLP that classifies their pooled features."""

    vectors: WordVectors
    network: MLPClassifier

    def score(self, docs: DataFrame) -> DataFrame:
        """Return `doc_id` and `score`, the probability of label 1, for each row."""
        network = self.network
        table_broadcast = docs.sparkSession.sparkContext.broadcast(self.vectors.table)

        def score_partition(batches: Batches) -> Batches:
            for batch in pieces(batches):
                scores = network.probabilities(
                    WordVectors(table_broadcast.value).pool(batch["text"])
                )
                yield pa.record_batch({"doc_id": batch["doc_id"], "score": scores})

        return select_texts(docs).mapInArrow(
            score_partition, "doc_id bigint, score double"
        )


def fit_word_vectors(
    docs: DataFrame, n_buckets: int = 2**15, dimensions: int = 48
) -> WordVectors:
    """Fit word vectors by summing each word's context vectors in a single pass over `docs`.

    Words are hashed into `n_buckets` rows, which bounds model size regardless of vocabulary size.
    """
    dim_cols = [f"d{i}" for i in range(dimensions)]

    def sum_contexts(batches: Batches) -> Batches:
        sums = np.zeros(n_buckets * dimensions, np.int64)
        for batch in pieces(batches):
            words = tokenize_and_hash(batch["text"], ALPHANUMERIC_OR_SYMBOLS)
            bigram_starts = np.flatnonzero(np.diff(words.owners()) == 0)
            left = words.hashes[bigram_starts]
            right = words.hashes[bigram_starts + 1]
            for side, (word, neighbour) in enumerate([(left, right), (right, left)]):
                row_offsets = (word % n_buckets * dimensions).astype(np.intp)
                # Hash the neighbour and its side to position the index vector's single +1 and -1.
                hashes = combine_hashes(neighbour, side).view(np.uint32)
                np.add.at(sums, row_offsets + hashes[0::2] % dimensions, 1)
                np.add.at(sums, row_offsets + hashes[1::2] % dimensions, -1)
        sums = sums.reshape(n_buckets, dimensions)
        used_buckets = np.flatnonzero(sums.any(axis=1))
        yield pa.record_batch([used_buckets, *sums[used_buckets].T], ["row", *dim_cols])

    schema = ", ".join(f"{name} bigint" for name in ["row", *dim_cols])
    partial_sums_df = select_texts(docs).select("text").mapInArrow(sum_contexts, schema)
    used_buckets, *columns = (
        partial_sums_df.groupBy("row").sum(*dim_cols).toArrow().sort_by("row").columns
    )
    table = np.zeros((n_buckets, dimensions), np.float32)
    # Frequent neighbours bias all vectors in one direction. Mean-centring removes that shared
    # component and keeps what distinguishes words.
    contexts = _l2_normalize(np.column_stack([column.to_numpy() for column in columns]))
    table[used_buckets.to_numpy()] = _l2_normalize(
        contexts - contexts.sum(axis=0) / max(len(contexts), 1)
    )
    return WordVectors(table)


def fit_quality(
    docs: DataFrame, labels: DataFrame, max_examples: int = 50_000
) -> QualityModel:
    """Fit word vectors on all `docs`, then train the classifier on the labelled ones.

    `labels` has columns `doc_id` and `label`. The classifier trains on a deterministic sample of at
    most `max_examples` documents, deduplicated by text and label.
    """
    vectors = fit_word_vectors(docs)
    n_features = vectors.pool_width
    table_broadcast = docs.sparkSession.sparkContext.broadcast(vectors.table)

    def extract_features(batches: Batches) -> Batches:
        for batch in pieces(batches):
            features = WordVectors(table_broadcast.value).pool(batch["text"]).ravel()
            feature_lists = pa.ListArray.from_arrays(
                np.arange(len(batch) + 1, dtype="i4") * n_features, features
            )
            yield batch.select(["lot", "label"]).append_column("pool", feature_lists)

    sample_df = sample_labelled_documents(docs, labels, max_examples).withColumn(
        "lot", F.xxhash64("text")
    )
    features_df = sample_df.mapInArrow(
        extract_features, "lot bigint, label int, pool array<double>"
    )
    deduped_df = (
        features_df.dropDuplicates(["lot", "label"])
        .orderBy("lot", "label")
        .limit(max_examples)
    )
    examples = deduped_df.toArrow()
    table_broadcast.destroy()
    network = fit_mlp(
        to_matrix(examples["pool"], n_features), examples["label"].to_numpy()
    )
    return QualityModel(vectors, network)


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)
