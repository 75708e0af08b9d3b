"""Toxicity scoring by weighted k-nearest neighbours, with the neighbours returned as evidence.

Texts are TF-IDF vectors over the terms that are far more common in toxic examples: topic words
would otherwise outweigh a few abusive words in a long text. Neighbours are found by exact cosine
similarity in a block-max index, their votes are weighted by similarity, and the result is
calibrated on leave-one-out predictions.

A text with no vocabulary terms, such as a null or empty one, has no neighbours and gets the toxic
rate of the examples that have none. Without any examples every score is 0, so nothing is rejected.
A score depends only on the text: duplicate rows get the same score, and ids may be null.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from auditloom.llm.arrays import Batches, flatten_lists, pieces
from auditloom.llm.block_max import BlockMaxIndex, build_index
from auditloom.llm.calibration import fit_platt, sigmoid
from auditloom.llm.corpus import (
    select_texts_with_hash,
    sample_labelled_documents,
    stored,
    select_texts,
    exclude_documents,
)
from auditloom.llm.words import (
    ALPHANUMERIC,
    WordHashes,
    combine_hashes,
    tokenize_and_hash,
)

# Additive smoothing: each class starts with the weight of one neighbour of this similarity.
_VOTE_SMOOTHING = 0.2

# Added to every cosine distance, so that an identical example doesn't dominate the vote.
_MIN_DISTANCE = 0.05

# A term is discriminative if it is at least _MIN_EXCESS times as common in toxic examples as in the
# others, and its G statistic is at least _SIGNIFICANCE * ln(number of terms). Given enough examples,
# significance alone would admit common words, which carry no signal and defeat block pruning.
_MIN_EXCESS = 10
_SIGNIFICANCE = 1.5

_EVIDENCE_TYPE = pa.list_(
    pa.struct({"example_id": pa.int64(), "label": pa.int32(), "cosine": pa.float64()})
)
_SCORES_SCHEMA = pa.schema({"score": pa.float64(), "evidence": _EVIDENCE_TYPE})


class SparseVectors(NamedTuple):
    """Sparse vectors in CSR layout: text `i` occupies ``bounds[i]:bounds[i + 1]``."""

    terms: np.ndarray
    weights: np.ndarray
    bounds: np.ndarray

    def rows(self) -> list[tuple[np.ndarray, np.ndarray]]:
        """Return the terms and weights of each text."""
        return [
            (self.terms[a:b], self.weights[a:b])
            for a, b in pairwise(self.bounds.tolist())
        ]


class Vocabulary(NamedTuple):
    """Sorted term hashes and the inverse document frequency of each term."""

    hashes: np.ndarray
    idf: np.ndarray

    def vectors(self, texts: pa.Array) -> SparseVectors:
        """Return L2-normalised TF-IDF vectors, weighted by ``(1 + ln tf) * idf``."""
        words = _tokenize(texts)
        in_vocab, terms = _lookup_hashes(words.hashes, self.hashes)
        vocab_size = max(len(self.hashes), 1)
        pair_keys, counts = np.unique(
            words.owners()[in_vocab] * vocab_size + terms, return_counts=True
        )
        doc_indices, terms = np.divmod(pair_keys, vocab_size)
        weights = (1 + np.log(counts)) * self.idf[terms]
        weights /= np.sqrt(np.bincount(doc_indices, weights**2))[doc_indices]
        return SparseVectors(
            terms, weights, np.searchsorted(doc_indices, np.arange(len(texts) + 1))
        )


@dataclass(frozen=True)
class ToxicityModel:
    """A k-NN classifier: indexed examples, their ids and labels, and calibration parameters."""

    vocabulary: Vocabulary
    index: BlockMaxIndex
    example_ids: np.ndarray
    labels: np.ndarray
    neighbours: int
    calibration: tuple[float, float]
    lone_score: float

    def score(self, docs: DataFrame, evidence: int = 3) -> DataFrame:
        """Return each row's `doc_id`, `score` and up to `evidence` nearest examples."""
        return self._scored(select_texts(docs), evidence)

    def rejected(self, docs: DataFrame, threshold: float) -> DataFrame:
        """Return `doc_id` and `content` for the rows that score at least `threshold`."""
        scored = self._scored(select_texts_with_hash(docs), evidence=0)
        return scored.where(F.col("score") >= threshold).select("doc_id", "content")

    def _scored(self, texts: DataFrame, evidence: int) -> DataFrame:
        """Replace the `text` column with `score` and `evidence` columns."""
        vocabulary = self.vocabulary
        neighbours = self.neighbours
        default_score = self.lone_score
        slope, intercept = self.calibration
        sc = texts.sparkSession.sparkContext
        broadcast_model = sc.broadcast((self.example_ids, self.labels, *self.index))

        def score_batches(batches: Batches) -> Batches:
            ids, labels, *index_arrays = broadcast_model.value
            index = BlockMaxIndex(*index_arrays)
            for batch in pieces(batches):
                scores = np.full(len(batch), default_score)
                evidence_rows = [[] for _ in range(len(batch))]
                for row, (terms, weights) in enumerate(
                    vocabulary.vectors(batch["text"]).rows()
                ):
                    matches, cosines = index.nearest(terms, weights, neighbours)
                    if len(matches):
                        scores[row] = sigmoid(
                            slope * _knn_log_odds(labels[matches], cosines) + intercept
                        )
                        evidence_rows[row] = list(
                            zip(ids[matches], labels[matches], cosines[:evidence])
                        )
                scored = batch.drop_columns("text").append_column(
                    "score", pa.array(scores)
                )
                yield scored.append_column(
                    "evidence", pa.array(evidence_rows, _EVIDENCE_TYPE)
                )

        schema = StructType(
            [*texts.drop("text").schema, *from_arrow_schema(_SCORES_SCHEMA)]
        )
        return texts.mapInArrow(score_batches, schema)


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    neighbours: int = 15,
    max_examples: int = 100_000,
    max_terms: int = 2048,
    max_postings: int = 4_000_000,
) -> ToxicityModel:
    """Fit a model on the `docs` listed in `labels` (doc_id, label), computing IDF over all docs.

    The model is broadcast, so its size is capped, by default at about 100 MB: examples are a
    deterministic sample of at most `max_examples` labelled texts with at most `max_postings`
    postings, over at most `max_terms` of the most discriminative terms. Examples are deduplicated
    by text.
    """
    sample = sample_labelled_documents(docs, labels, max_examples).groupBy("text")
    majority_label = F.round(F.avg("label")).cast("int").alias("label")
    examples = stored(sample.agg(F.min("doc_id").alias("doc_id"), majority_label))
    vocabulary = _build_vocabulary(
        _select_discriminative_terms(examples, max_terms), select_texts(docs)
    )

    table = _build_example_vectors(examples, vocabulary, max_postings)
    terms, offsets = flatten_lists(table["terms"])
    vectors = SparseVectors(terms, flatten_lists(table["weights"])[0], offsets)
    doc_indices = np.repeat(np.arange(len(table)), np.diff(offsets))
    index = build_index(doc_indices, terms, vectors.weights, len(vocabulary.hashes))
    y_true = table["label"].to_numpy()

    votes = _compute_leave_one_out_votes(docs.sparkSession, table, index, neighbours)
    unmatched = np.isnan(votes)
    default_score = (
        (y_true[unmatched].sum() + y_true.mean()) / (unmatched.sum() + 1)
        if len(y_true)
        else 0.0
    )
    calibration = fit_platt(votes[~unmatched], y_true[~unmatched])
    ids = table["doc_id"].to_numpy()
    return ToxicityModel(
        vocabulary, index, ids, y_true, neighbours, calibration, float(default_score)
    )


def drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float) -> DataFrame:
    """Keep the rows of `docs` that score below `threshold`. Each row is scored on its own text."""
    return exclude_documents(docs, model.rejected(docs, threshold))


def _tokenize(texts: pa.Array) -> WordHashes:
    return tokenize_and_hash(pc.utf8_lower(texts), ALPHANUMERIC)


def _lookup_hashes(
    hashes: np.ndarray, vocab_hashes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions of the matches in `hashes` and in `vocab_hashes`."""
    indices = pc.index_in(hashes, pa.array(vocab_hashes))
    return np.flatnonzero(indices.is_valid()), indices.drop_null().to_numpy()


def _knn_log_odds(labels: np.ndarray, cosines: np.ndarray) -> float:
    """Return the smoothed log-odds of toxicity, weighting neighbours by similarity / distance."""
    weights = _neighbour_weights(cosines)
    toxic_weight = weights @ labels
    smoothing = _neighbour_weights(_VOTE_SMOOTHING)
    return math.log(
        (toxic_weight + smoothing) / (weights.sum() - toxic_weight + smoothing)
    )


def _neighbour_weights(cosines):
    return cosines / (1 - cosines + _MIN_DISTANCE)


def _select_discriminative_terms(examples: DataFrame, max_terms: int) -> np.ndarray:
    """Select terms overrepresented in toxic examples, by a G-test corrected for multiple testing."""

    def count_terms(batches: Batches) -> Batches:
        for batch in pieces(batches):
            words = _tokenize(batch["text"])
            doc_indices = words.owners()
            _, first_seen = np.unique(
                combine_hashes(words.hashes, doc_indices.view(np.uint64)),
                return_index=True,
            )
            terms, term_indices = np.unique(
                words.hashes[first_seen], return_inverse=True
            )
            toxic_freq = np.bincount(
                term_indices, batch["label"].to_numpy()[doc_indices[first_seen]]
            ).astype(np.int64)
            columns = [terms.view(np.int64), np.bincount(term_indices), toxic_freq]
            yield pa.record_batch(columns, ["term", "holders", "toxic"])

    partial_counts = examples.mapInArrow(
        count_terms, "term bigint, holders bigint, toxic bigint"
    )
    sums = (F.sum(name).alias(name) for name in ("holders", "toxic"))
    term_counts = stored(partial_counts.groupBy("term").agg(*sums))
    num_docs, num_toxic = examples.agg(
        F.count("*"), F.count_if(F.col("label") == 1)
    ).first()
    doc_freq = F.col("holders")
    toxic_freq = F.col("toxic")
    g_statistic = 2 * (
        _log_likelihood(toxic_freq, doc_freq)
        + _log_likelihood(num_toxic - toxic_freq, num_docs - doc_freq)
        - _log_likelihood(F.lit(num_toxic), F.lit(num_docs))
    )
    g_threshold = _SIGNIFICANCE * math.log(term_counts.count() or 1)
    clean_freq = doc_freq - toxic_freq
    candidates = term_counts.where(
        toxic_freq * (num_docs - num_toxic) >= _MIN_EXCESS * clean_freq * num_toxic
    )
    significant = candidates.withColumn("g", g_statistic).where(
        F.col("g") >= g_threshold
    )
    top_terms = (
        significant.orderBy(F.desc("g"), "term")
        .limit(max_terms)
        .select("term")
        .toArrow()
    )
    return np.sort(top_terms["term"].to_numpy().view(np.uint64))


def _log_likelihood(successes: Column, trials: Column) -> Column:
    parts = (
        F.when(n > 0, n * F.log(n / trials)).otherwise(0.0)
        for n in (successes, trials - successes)
    )
    return sum(parts)


def _build_vocabulary(hashes: np.ndarray, texts: DataFrame) -> Vocabulary:
    """Build a vocabulary from term hashes, with smoothed IDF computed over all `texts`."""
    unweighted = Vocabulary(hashes, np.ones(len(hashes)))

    def count_doc_frequencies(batches: Batches) -> Batches:
        # The last element holds the total document count.
        counts = np.zeros(len(hashes) + 1, np.int64)
        for batch in pieces(batches):
            counts += np.bincount(
                unweighted.vectors(batch["text"]).terms, minlength=len(counts)
            )
            counts[-1] += len(batch)
        yield pa.record_batch({"term": np.arange(len(counts)), "holders": counts})

    partial_counts = texts.select("text").mapInArrow(
        count_doc_frequencies, "term bigint, holders bigint"
    )
    counts = np.zeros(len(hashes) + 1)
    for term, doc_freq in stored(
        partial_counts.groupBy("term").sum("holders")
    ).collect():
        counts[term] = doc_freq
    return Vocabulary(hashes, 1 + np.log((1 + counts[-1]) / (1 + counts[:-1])))


def _build_example_vectors(
    examples: DataFrame, vocabulary: Vocabulary, max_postings: int
) -> pa.Table:
    """Vectorize the examples that fit in `max_postings`, sorted so similar ones share a block."""

    def vectorize(batches: Batches) -> Batches:
        for batch in pieces(batches):
            vectors = vocabulary.vectors(batch["text"])
            offsets = vectors.bounds.astype(np.int32)
            top_terms = [_get_top_term(*vector) for vector in vectors.rows()]
            yield pa.record_batch(
                {
                    **{name: batch[name] for name in ("doc_id", "label", "lot")},
                    "main_term": pa.array(top_terms, pa.int64()),
                    "terms": pa.ListArray.from_arrays(offsets, vectors.terms),
                    "weights": pa.ListArray.from_arrays(offsets, vectors.weights),
                }
            )

    vector_fields = "main_term long, terms array<long>, weights array<double>"
    schema = f"doc_id long, label int, lot long, {vector_fields}"
    vectors = stored(
        examples.withColumn("lot", F.xxhash64("text")).mapInArrow(vectorize, schema)
    )
    sizes = (
        vectors.select("lot", F.size("terms").alias("size")).toArrow().sort_by("lot")
    )
    overflow_hashes = sizes["lot"].to_numpy()[
        np.cumsum(sizes["size"].to_numpy()) > max_postings
    ]
    within_limit = (
        vectors.where(F.col("lot") < int(overflow_hashes[0]))
        if len(overflow_hashes)
        else vectors
    )
    return within_limit.toArrow().sort_by(
        [("main_term", "ascending"), ("lot", "ascending")]
    )


def _get_top_term(terms: np.ndarray, weights: np.ndarray) -> int | None:
    return terms[weights.argmax()] if len(terms) else None


def _compute_leave_one_out_votes(
    spark: SparkSession, examples: pa.Table, index: BlockMaxIndex, neighbours: int
) -> np.ndarray:
    """Return each example's leave-one-out k-NN log-odds, or NaN if it has no neighbours."""
    votes = np.full(len(examples), np.nan)
    queries = examples.select(["terms", "weights"]).append_column(
        "number", [np.arange(len(votes))]
    )
    broadcast_model = spark.sparkContext.broadcast(
        (examples["label"].to_numpy(), *index)
    )

    def compute_votes(batches: Batches) -> Batches:
        labels, *index_arrays = broadcast_model.value
        nearest = BlockMaxIndex(*index_arrays).nearest
        for batch in batches:
            terms, offsets = flatten_lists(batch["terms"])
            vectors = SparseVectors(terms, flatten_lists(batch["weights"])[0], offsets)
            batch_votes = []
            for example_index, vector in zip(
                batch["number"].to_pylist(), vectors.rows()
            ):
                matches, cosines = nearest(*vector, neighbours, skip=example_index)
                batch_votes.append(
                    _knn_log_odds(labels[matches], cosines)
                    if len(matches)
                    else math.nan
                )
            yield pa.record_batch(
                {"number": batch["number"], "vote": np.array(batch_votes)}
            )

    if len(votes):
        queries_df = spark.createDataFrame(queries).repartition(
            spark.sparkContext.defaultParallelism
        )
        results = queries_df.mapInArrow(
            compute_votes, "number bigint, vote double"
        ).toArrow()
        votes[results["number"].to_numpy()] = results["vote"].to_numpy()
    broadcast_model.destroy()
    return votes
