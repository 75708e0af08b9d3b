"""Shingle sets, MinHash bands and odd sketches (Mitzenmacher, Pagh and Pham, WWW 2014).

An odd sketch flips one bit for each MinHash sample. Samples shared by two sets cancel in the XOR of
their sketches, so its population count reflects only the samples that differ. More similar sets
have fewer differing samples, which makes the similarity estimate more precise.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import pairwise
from statistics import NormalDist

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from auditloom.llm.words import combine_hashes, mix64, tokenize_and_hash

_SHINGLE_BATCH_SIZE = 512


def compute_shingle_sets(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    """Return the sorted distinct 64-bit hashes of each text's word shingles, with A-Z lowercased.

    A text with fewer than `shingle_words` words has one shingle containing all of them, and a text
    without words has none.
    """
    words = tokenize_and_hash(pc.ascii_lower(texts))
    ngram_hashes = [words.hashes]
    for length in range(1, shingle_words):
        ngram_hashes.append(
            combine_hashes(ngram_hashes[-1][:-1], words.hashes[length:])
        )
    shingle_sets = []
    for start, end in pairwise(words.bounds.tolist()):
        length = max(1, min(shingle_words, end - start))
        sorted_hashes = np.sort(ngram_hashes[length - 1][start : end - length + 1])
        shingle_sets.append(
            np.concatenate(
                [
                    sorted_hashes[:1],
                    sorted_hashes[1:][sorted_hashes[1:] != sorted_hashes[:-1]],
                ]
            )
        )
    return shingle_sets


@dataclass(frozen=True)
class Sketcher:
    """Computes LSH bands and odd sketches to find pairs with Jaccard similarity >= `threshold`.

    For a pair exactly at the threshold, the bands and the sketches each have a false negative rate
    of at most about `miss`. The rate is much lower for more similar pairs.
    """

    threshold: float
    samples: int = 256
    bits: int = 512
    miss: float = 3e-6

    @property
    def band_width(self) -> int:
        """The largest number of samples per band that satisfies `miss`, to minimise candidates."""
        widths = range(1, self.samples + 1)
        miss_rates = {
            width: (1 - self.threshold**width) ** (self.samples // width)
            for width in widths
        }
        return max(
            (width for width in widths if miss_rates[width] <= self.miss), default=1
        )

    @property
    def bands(self) -> int:
        """The number of band keys per set."""
        return self.samples // self.band_width

    @property
    def max_distance(self) -> int:
        """The maximum Hamming distance between sketches for a pair to proceed to verification."""
        expected_flips = 2 * self.samples * (1 - self.threshold)
        sampling_variance = self.threshold * (1 - self.threshold) / self.samples
        collision_variance = (
            (
                self.bits * math.expm1(4 * expected_flips / self.bits) / 4
                - expected_flips
            )
            / self.samples**2
            / 4
        )
        margin = NormalDist().inv_cdf(1 - self.miss) * math.sqrt(
            sampling_variance + collision_variance
        )
        min_similarity = self.threshold - margin - 2 / self.samples
        return max(
            distance
            for distance in range(self.bits + 1)
            if self.similarity(distance) >= min_similarity
        )

    def similarity(self, distance: int) -> float:
        """Estimate the Jaccard similarity of two sets from their sketches' Hamming `distance`."""
        if 2 * distance >= self.bits:
            return 0.0
        return max(
            0.0,
            1 + self.bits / (4 * self.samples) * math.log(1 - 2 * distance / self.bits),
        )

    def summarise(
        self, shingle_sets: list[np.ndarray]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the band keys and the sketches (packed as 64-bit words), with one row per set."""
        signatures = self._min_hashes(shingle_sets)
        width = self.band_width
        banded_signatures = signatures[:, : self.samples // width * width].reshape(
            len(shingle_sets), -1, width
        )
        bit_indices = (signatures % self.bits).astype(np.int64) + self.bits * np.arange(
            len(shingle_sets)
        )[:, None]
        parities = (
            np.bincount(bit_indices.ravel(), minlength=self.bits * len(shingle_sets))
            % 2
            == 1
        )
        return banded_signatures.sum(axis=2), np.packbits(parities).view(
            np.uint64
        ).reshape(len(shingle_sets), -1)

    def _min_hashes(self, shingle_sets: list[np.ndarray]) -> np.ndarray:
        """Return each set's MinHash signature, hashing each minimum with its permutation's seed."""
        seeds = mix64(np.arange(1, self.samples + 1, dtype=np.uint64))
        # Shingle hashes are already random, so an odd multiplier is a sufficient permutation.
        multipliers = seeds.astype(np.uint32) | 1
        signatures = np.full((len(shingle_sets), self.samples), 2**32 - 1, np.uint32)
        for signature, shingles in zip(signatures, shingle_sets):
            values = shingles.astype(np.uint32)[:, None]
            for start in range(0, len(values), _SHINGLE_BATCH_SIZE):
                permuted = values[start : start + _SHINGLE_BATCH_SIZE] * multipliers
                np.minimum(signature, permuted.min(axis=0), out=signature)
        return combine_hashes(signatures.astype(np.uint64), seeds)
