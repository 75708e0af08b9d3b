"""Look up the corpus-wide count of every n-gram without exploding to one row per token.

Documents are packed into blocks of about a million tokens. Each block sends its distinct n-grams
and their local counts to the shards that own their hash ranges. A shard sums the counts and
responds to each block in request order, so responses need no keys. A block requests each n-gram
only once, regardless of its frequency. N-grams are identified by 64-bit hashes.

With millions of shards, each request would contain a single n-gram. To avoid this, every sender
writes to at most `FAN_OUT` ranges. Intermediate relays merge the requests for a wide range, send
their own requests to its subranges as a block would, and forward the responses. This keeps messages
large at any corpus size.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from itertools import islice, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from auditloom.llm.arrays import Batches, pieces
from auditloom.llm.corpus import stored
from auditloom.llm.words import combine_hashes, tokenize_and_hash

# Values of a document's `role`. The training set consists of the retained and deleted documents.
RETAINED, DELETED, UNSEEN = range(3)

FAN_OUT = 1024

# Sentinel hashes for the end-of-text token and for padding before the start of a text.
_END, _START = 0, 1

_BLOCK_SCHEMA = "role long, n_tokens long, doc_ids array<long>, lengths binary, lexicon binary, codes binary"
_REQUEST_SCHEMA = (
    "shard long, block long, role long, gaps binary, training binary, retained binary"
)
_RESPONSE_SCHEMA = "shard long, block long, role long, training binary, retained binary, n_distinct long"


class _NgramCounts(NamedTuple):
    """Sorted distinct n-gram hashes, with their counts in the training and retained sets."""

    keys: np.ndarray
    training: np.ndarray
    retained: np.ndarray


class TokenBlock:
    """A block of tokenized documents: their words (A-Z lowercased) and one end token each."""

    def __init__(self, row: pa.RecordBatch | pa.Table):
        self.doc_ids = row["doc_ids"][0].values
        self.lengths = _unpack(row["lengths"][0].as_py()).view(np.int64)
        self.starts = np.cumsum(self.lengths) - self.lengths
        self._codes = _unpack(row["codes"][0].as_py()).view(np.int64)
        self._lexicon = np.cumsum(_unpack(row["lexicon"][0].as_py()))

    def previous(self, values: np.ndarray, fill_value: int) -> np.ndarray:
        """Lag `values` by one token within each document, using `fill_value` for the first token."""
        shifted = np.roll(values, 1)
        shifted[self.starts] = fill_value
        return shifted

    def ngrams(self) -> Iterator[np.ndarray]:
        """Yield the hashes of the n-grams ending at each token, for n = 1, 2, ..."""
        keys = tokens = self._lexicon[self._codes]
        while True:
            yield keys
            keys = combine_hashes(self.previous(keys, _START), tokens)

    def counts(self, responses: pa.Table, column: str) -> Iterator[np.ndarray]:
        """Yield the counts of the n-grams ending at each token, for each order in `responses`."""
        max_order = pc.max(responses["order"]).as_py()
        for order, keys in zip(range(1, max_order + 1), self.ngrams()):
            key_indices = (
                self._codes if order == 1 else np.unique(keys, return_inverse=True)[1]
            )
            order_responses = responses.filter(
                pc.equal(responses["order"], order)
            ).sort_by("shard")
            yield _unpack_and_concat(order_responses[column])[key_indices]


def pack_blocks(texts: DataFrame, block_tokens: int) -> DataFrame:
    """Pack rows of `doc_id`, `text` and `role` into materialized, numbered single-role blocks."""

    def pack_batches(batches: Batches) -> Batches:
        buffers = {RETAINED: [], DELETED: [], UNSEEN: []}
        for batch in pieces(batches):
            for role in pc.unique(batch["role"]).to_pylist():
                rows = batch.filter(pc.equal(batch["role"], role))
                words = tokenize_and_hash(pc.ascii_lower(rows["text"]))
                tokens = np.insert(words.hashes, words.bounds[1:], _END)
                buffers[role].append(
                    (rows["doc_id"], np.diff(words.bounds) + 1, tokens)
                )
                if sum(len(tokens) for *_, tokens in buffers[role]) >= block_tokens:
                    yield _build_block(role, buffers[role])
                    buffers[role] = []
        yield from (
            _build_block(role, chunks) for role, chunks in buffers.items() if chunks
        )

    blocks = texts.mapInArrow(pack_batches, _BLOCK_SCHEMA)
    return stored(blocks.withColumn("block", F.monotonically_increasing_id()))


def lookup_ngram_counts(
    blocks: DataFrame, order: int, n_tokens: int, tokens_per_shard: int
) -> DataFrame:
    """Return the materialized responses to all blocks for n-grams of the given `order`.

    Responses contain counts for the `training` set and, for deleted blocks, the `retained` set.
    `n_distinct` sums to the number of distinct n-grams in the training set.
    """
    parallelism = blocks.sparkSession.sparkContext.defaultParallelism
    n_shards = max(math.ceil(n_tokens / tokens_per_shard), parallelism, 2)
    n_ranges = min(n_shards, FAN_OUT)

    def generate_requests(batches: Batches) -> Batches:
        for row in (batch.slice(i, 1) for batch in batches for i in range(len(batch))):
            ngrams = next(islice(TokenBlock(row).ngrams(), order - 1, None))
            keys, counts = np.unique(ngrams, return_counts=True)
            block = row["block"][0].as_py()
            role = row["role"][0].as_py()
            ngram_counts = _NgramCounts(
                keys, counts * (role != UNSEEN), counts * (role == RETAINED)
            )
            yield from _build_requests(block, role, ngram_counts, n_ranges).to_batches()

    responses = _resolve_requests(
        blocks.mapInArrow(generate_requests, _REQUEST_SCHEMA), n_ranges, n_shards
    )
    return responses.withColumn("order", F.lit(order))


def _resolve_requests(requests: DataFrame, n_ranges: int, n_shards: int) -> DataFrame:
    """Return materialized responses to `requests`, routing through relays if `n_ranges < n_shards`."""
    if n_ranges == n_shards:
        return stored(
            requests.groupBy("shard").applyInArrow(_answer_requests, _RESPONSE_SCHEMA)
        )
    relays_per_range = math.ceil(n_shards / n_ranges)
    n_subranges = min(n_shards, n_ranges * FAN_OUT)
    relay_id = F.col("shard") * relays_per_range + F.pmod(
        F.xxhash64("block"), F.lit(relays_per_range)
    )
    relays = stored(requests.withColumn("relay", relay_id)).groupBy("relay")

    def forward_requests(relay_requests: pa.Table) -> pa.Table:
        # Use the DELETED role because a relay needs both the training and retained counts.
        return _build_requests(
            relay_requests["relay"][0].as_py(),
            DELETED,
            _merge_requests(relay_requests)[0],
            n_subranges,
        )

    responses = _resolve_requests(
        relays.applyInArrow(forward_requests, _REQUEST_SCHEMA), n_subranges, n_shards
    )
    return stored(
        relays.cogroup(responses.groupBy("block")).applyInArrow(
            _relay_responses, _RESPONSE_SCHEMA
        )
    )


def _build_block(
    role: int, chunks: Sequence[tuple[pa.Array, np.ndarray, np.ndarray]]
) -> pa.RecordBatch:
    doc_ids, lengths, tokens = zip(*chunks)
    lexicon, codes = np.unique(np.concatenate(tokens), return_inverse=True)
    doc_ids = pa.concat_arrays(doc_ids)
    return pa.record_batch(
        {
            "role": [role],
            "n_tokens": [len(codes)],
            "doc_ids": pa.ListArray.from_arrays([0, len(doc_ids)], doc_ids),
            "lengths": [_pack(np.concatenate(lengths))],
            "lexicon": [_pack(_delta_encode(lexicon))],
            "codes": [_pack(codes)],
        }
    )


def _build_requests(
    block: int, role: int, ngram_counts: _NgramCounts, n_ranges: int
) -> pa.Table:
    shard_ids = (ngram_counts.keys // (2**64 // n_ranges + 1)).view(np.int64)
    starts = np.flatnonzero(np.diff(shard_ids, prepend=-1))
    shard_slices = [slice(*bounds) for bounds in pairwise([*starts, len(shard_ids)])]
    return pa.table(
        {
            "shard": shard_ids[starts],
            "block": [block] * len(shard_slices),
            "role": [role] * len(shard_slices),
            "gaps": [
                _pack(_delta_encode(ngram_counts.keys[shard_slice]))
                for shard_slice in shard_slices
            ],
            "training": [
                _pack(ngram_counts.training[shard_slice])
                for shard_slice in shard_slices
            ],
            "retained": [
                _pack(ngram_counts.retained[shard_slice])
                for shard_slice in shard_slices
            ],
        }
    )


def _merge_requests(requests: pa.Table) -> tuple[_NgramCounts, list[np.ndarray]]:
    """Return the counts summed across requests, and each request's indices into those counts."""
    request_keys = [
        np.cumsum(_unpack(deltas)) for deltas in requests["gaps"].to_pylist()
    ]
    keys, key_indices = np.unique(np.concatenate(request_keys), return_inverse=True)
    sums = (
        np.bincount(key_indices, _unpack_and_concat(requests[name]))
        for name in ("training", "retained")
    )
    return _NgramCounts(keys, *sums), np.split(
        key_indices, np.cumsum(list(map(len, request_keys)))[:-1]
    )


def _answer_requests(requests: pa.Table) -> pa.Table:
    merged_counts, key_indices = _merge_requests(requests)
    return _build_responses(
        requests, key_indices, merged_counts, np.count_nonzero(merged_counts.training)
    )


def _relay_responses(requests: pa.Table, responses: pa.Table) -> pa.Table:
    (merged_counts, key_indices), responses = _merge_requests(
        requests
    ), responses.sort_by("shard")
    totals = _NgramCounts(
        merged_counts.keys,
        _unpack_and_concat(responses["training"]),
        _unpack_and_concat(responses["retained"]),
    )
    return _build_responses(
        requests, key_indices, totals, pc.sum(responses["n_distinct"]).as_py()
    )


def _build_responses(
    requests: pa.Table,
    places: Sequence[np.ndarray],
    totals: _NgramCounts,
    n_distinct: int,
) -> pa.Table:
    retained_lookups = zip(places, requests["role"].to_numpy() == DELETED)
    return pa.table(
        {
            **{name: requests[name] for name in ("shard", "block", "role")},
            "training": [_pack(totals.training[indices]) for indices in places],
            "retained": [
                _pack(totals.retained[indices]) if needs_retained else b""
                for indices, needs_retained in retained_lookups
            ],
            "n_distinct": [n_distinct] + [0] * (len(places) - 1),
        }
    )


def _unpack_and_concat(packed_arrays: pa.ChunkedArray) -> np.ndarray:
    return np.concatenate(
        [_unpack(packed) for packed in packed_arrays.to_pylist()]
    ).view(np.int64)


def _delta_encode(sorted_values: np.ndarray) -> np.ndarray:
    return np.concatenate([sorted_values[:1], sorted_values[1:] - sorted_values[:-1]])


def _pack(values: np.ndarray) -> bytes:
    """Encode integers at the minimum common byte width, byte-shuffled for better zstd compression."""
    byte_width = max(1, math.ceil(int(values.max()).bit_length() / 8))
    byte_planes = values.astype("<u8").view(np.uint8).reshape(-1, 8).T[:byte_width]
    return bytes([byte_width]) + zstandard.compress(byte_planes.tobytes(), 1)


def _unpack(packed: bytes) -> np.ndarray:
    byte_planes = np.frombuffer(zstandard.decompress(packed[1:]), np.uint8).reshape(
        packed[0], -1
    )
    values = np.zeros((byte_planes.shape[1], 8), np.uint8)
    for byte_index, plane in enumerate(byte_planes):
        values[:, byte_index] = plane
    return values.view("<u8").ravel()
