"""Executor-side logic for near deduplication: sketch text batches and verify candidate cells."""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash

from auditloom.llm.arrays import (
    Batches,
    flatten_lists,
    pieces,
    concat_ranges,
    to_list_array,
    to_matrix,
)
from auditloom.llm.odd_sketch import Sketcher, compute_shingle_sets

SUMMARY_SCHEMA = (
    "doc_id bigint, content bigint, n_shingles bigint, digest binary,"
    " bands array<long>, sketch array<long>"
)
SHINGLE_SET_SCHEMA = "node bigint, shingles array<long>"


class SetMatcher:
    """Summarises texts, filters candidate pairs by sketch and verifies them on full shingle sets."""

    def __init__(self, shingle_words: int, threshold: float):
        self._width = shingle_words
        self._sketcher = Sketcher(threshold)
        self._bands = self._sketcher.bands
        self._threshold = Fraction(threshold).limit_denominator(10**6)
        self.max_distance = self._sketcher.max_distance

    def summarise(self, batches: Batches) -> Batches:
        """Yield the size, 128-bit digest, LSH band keys and odd sketch of each shingle set."""
        for batch in pieces(batches):
            shingle_sets = compute_shingle_sets(batch["text"], self._width)
            bands, sketches = self._sketcher.summarise(shingle_sets)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "content": batch["content"],
                    "n_shingles": list(map(len, shingle_sets)),
                    "digest": list(map(xxhash.xxh3_128_digest, shingle_sets)),
                    "bands": to_list_array(bands),
                    "sketch": to_list_array(sketches),
                }
            )

    def expand(self, batches: Batches) -> Batches:
        """Yield `node` and `shingles` for rows whose recomputed shingle set matches `digest`."""
        for batch in pieces(batches):
            shingle_sets = compute_shingle_sets(batch["text"], self._width)
            digests = zip(
                map(xxhash.xxh3_128_digest, shingle_sets), batch["digest"].to_pylist()
            )
            rows = pa.record_batch(
                {"node": batch["node"], "shingles": to_list_array(shingle_sets)}
            )
            yield rows.filter([actual == expected for actual, expected in digests])

    def linked(self, intersection_size, total_size):
        """Return whether two sets meet the Jaccard threshold. `total_size` is |A| + |B|."""
        numerator, denominator = self._threshold.as_integer_ratio()
        return intersection_size * (numerator + denominator) >= total_size * numerator

    def screen(self, cell: pa.Table) -> pa.Table:
        """Filter a cell to the rows whose sketches indicate a possible match with another row."""
        is_candidate = np.zeros(len(cell), bool)
        for row, candidates in self._likely_pairs(cell):
            is_candidate[row] = is_candidate[candidates] = True
        return cell.filter(is_candidate)

    def link(self, cell: pa.Table) -> pa.Table:
        """Return the fewest (node, other) edges that connect a cell's verified near-duplicates."""
        shingles, offsets = flatten_lists(cell["shingles"])
        unique_shingles, shingle_ids = np.unique(shingles, return_inverse=True)
        sizes = np.diff(offsets)
        last_seen_row = np.full(len(unique_shingles), -1)
        components = cell["component"].to_numpy().copy()
        edges = []
        for row, candidates in self._likely_pairs(cell):
            candidates = candidates[components[candidates] != components[row]]
            if not len(candidates):
                continue
            last_seen_row[shingle_ids[offsets[row] : offsets[row + 1]]] = row
            lengths = sizes[candidates]
            is_shared = (
                last_seen_row[shingle_ids[concat_ranges(offsets[candidates], lengths)]]
                == row
            )
            n_shared = np.add.reduceat(
                is_shared, np.cumsum(lengths) - lengths, dtype=np.int64
            )
            for other in candidates[self.linked(n_shared, sizes[row] + lengths)]:
                if components[other] != components[row]:
                    components[components == components[other]] = components[row]
                    edges.append((row, other))
        endpoints = cell["node"].to_numpy()[np.array(edges, np.int64).reshape(-1, 2)]
        return pa.table({"node": endpoints[:, 0], "other": endpoints[:, 1]})

    def _likely_pairs(self, cell: pa.Table) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each row index with the later rows that this cell must verify it against."""
        components = cell["component"].to_numpy()
        tiles = cell["tile"].to_numpy()
        is_single_tile = cell["low"][0] == cell["high"][0]
        sketches = to_matrix(cell["sketch"], self._sketcher.bits // 64).view(np.uint64)
        earlier_bands = to_matrix(cell["bands"], self._bands)[
            :, : cell["band"][0].as_py()
        ]
        for row in range(len(cell) - 1):
            is_eligible = (components[row:] != components[row]) & (
                is_single_tile | (tiles[row:] != tiles[row])
            )
            candidates = row + np.flatnonzero(is_eligible)
            distances = np.bitwise_count(sketches[candidates] ^ sketches[row]).sum(
                axis=1
            )
            candidates = candidates[distances <= self.max_distance]
            candidates = candidates[
                (earlier_bands[candidates] != earlier_bands[row]).all(axis=1)
            ]
            if len(candidates):
                yield row, candidates
