"""Vectorized tokenization and hashing of text batches, without a Python object per word."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash

# Each lookup table maps a byte to a class. A word is a run of bytes of the same nonzero class.
_BYTES = [bytes([code]) for code in range(256)]
NON_SPACE = bytes(not byte.isspace() for byte in _BYTES)
ALPHANUMERIC = bytes(byte.isalnum() or not byte.isascii() for byte in _BYTES)
ALPHANUMERIC_OR_SYMBOLS = bytes(map(sum, zip(NON_SPACE, ALPHANUMERIC)))

# The increment and the multipliers of the SplitMix64 generator.
_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)

# Words up to this length use vectorized hashing, eight bytes at a time; longer ones use a loop.
_SHORT_WORD_BYTES = 32


class WordHashes(NamedTuple):
    """The words of text `i` have the 64-bit hashes ``hashes[bounds[i]:bounds[i + 1]]``."""

    hashes: np.ndarray
    bounds: np.ndarray

    def owners(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))


def tokenize_and_hash(texts: pa.Array, class_table: bytes = NON_SPACE) -> WordHashes:
    """Tokenize non-null texts using one of the byte class tables above, and hash each word."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data_buffer = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    data = (
        data_buffer[int(offsets[0]) : int(offsets[-1])].to_pybytes()
        if data_buffer
        else b""
    )
    offsets = offsets - offsets[0]

    byte_classes = np.frombuffer(data.translate(class_table), np.uint8)
    is_boundary = np.ones(len(data) + 1, bool)
    np.not_equal(byte_classes[1:], byte_classes[:-1], out=is_boundary[1:-1])
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    word_runs = np.flatnonzero(byte_classes[boundaries[:-1]])
    starts = boundaries[word_runs]
    return WordHashes(
        _hash_words(data, starts, boundaries[word_runs + 1] - starts),
        np.searchsorted(starts, offsets),
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


def combine_hashes(first: np.ndarray, second: np.ndarray | int) -> np.ndarray:
    """Combine hashes element-wise. The result depends on the argument order."""
    return mix64(first * _GOLDEN_RATIO_64 + second)


def _hash_words(data: bytes, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    uint64_windows = np.ndarray(len(data) + 1, "<u8", data + bytes(8), strides=(1,))
    hashes = lengths.astype(np.uint64)
    pending = slice(None)
    for offset in range(0, _SHORT_WORD_BYTES, 8):
        masks = _LOW_BYTE_MASKS[np.minimum(lengths[pending] - offset, 8)]
        chunks = uint64_windows[starts[pending] + offset] & masks
        hashes[pending] = combine_hashes(hashes[pending], chunks)
        pending = np.flatnonzero(lengths > offset + 8)
    for i in pending:
        hashes[i] = xxhash.xxh3_64_intdigest(data[starts[i] : starts[i] + lengths[i]])
    return hashes
