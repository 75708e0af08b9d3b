"""Tests for vectorized tokenization and token hashing."""

from __future__ import annotations

import re
from itertools import pairwise

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from auditloom.llm.arrays import pieces
from auditloom.llm.words import ALPHANUMERIC_OR_SYMBOLS, NON_SPACE, tokenize_and_hash

TEXT_FRAGMENTS = st.sampled_from(
    ["a", "b" * 8, "c" * 31, "é", "\0", " ", "\n", "\v", "\xa0", "!", "7"]
)
REFERENCE_PATTERNS = {
    NON_SPACE: r"[^ \t-\r]+",
    ALPHANUMERIC_OR_SYMBOLS: r"[0-9A-Za-z\x80-\uffff]+|[^ \t-\r0-9A-Za-z\x80-\uffff]+",
}


@settings(deadline=None, database=None)
@given(
    st.lists(st.lists(TEXT_FRAGMENTS).map("".join), min_size=1),
    st.sampled_from(list(REFERENCE_PATTERNS)),
)
def test_hashes_match_if_and_only_if_tokens_are_equal(texts, char_classes):
    actual = tokenize_and_hash(pa.array(["sliced off", *texts]).slice(1), char_classes)
    expected = [re.findall(REFERENCE_PATTERNS[char_classes], text) for text in texts]
    assert [end - start for start, end in pairwise(actual.bounds)] == list(
        map(len, expected)
    )
    tokens = [token for text_tokens in expected for token in text_tokens]
    assert (
        len(set(zip(tokens, actual.hashes)))
        == len(set(tokens))
        == len(set(actual.hashes))
    )


def test_batch_chunks_are_small_and_preserve_all_rows():
    texts = ["x" * 400_000] * 9 + [None, "", "y" * 5_000_000, "z"]
    chunks = list(pieces([pa.record_batch({"text": texts})]))
    assert [text for chunk in chunks for text in chunk["text"].to_pylist()] == texts
    assert max(map(len, chunks)) <= 4
