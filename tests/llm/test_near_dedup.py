"""Tests for near-duplicate grouping against an all-pairs reference, and for odd sketch accuracy."""

from __future__ import annotations

from collections import Counter
from itertools import combinations
from random import Random

import numpy as np
import pytest

from auditloom.llm import corpus, near_dedup
from auditloom.llm.near_dedup import find_near_duplicate_groups
from auditloom.llm.odd_sketch import Sketcher
from auditloom.operators import components
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    replace_words,
    random_text,
    split_words,
)


def brute_force_near_dedup(rows, shingle_size: int, threshold_pct: int) -> Counter:
    ids, shingle_sets = [row[0] for row in rows], []
    for words in (split_words(row[1]) for row in rows):
        starts = range(max(len(words) - shingle_size, 0) + 1) if words else ()
        shingle_sets.append(
            {tuple(words[start : start + shingle_size]) for start in starts}
        )
    groups = list(ids)
    for a, b in combinations(
        [n for n, doc_id in enumerate(ids) if doc_id is not None], 2
    ):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        if overlap and 100 * overlap >= threshold_pct * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        ):
            low, high = sorted((groups[a], groups[b]))
            groups = [low if group == high else group for group in groups]
    return Counter(
        (i, len(s), group, i == group) for i, s, group in zip(ids, shingle_sets, groups)
    )


def make_near_duplicates(first_id: int, count: int, max_edits: int) -> list[tuple]:
    """Generate edited copies of a base text, omitting it so similarities straddle the threshold."""
    rng = Random(first_id)
    base = random_text(first_id, 150)
    edits = (rng.sample(range(150), rng.randint(2, max_edits)) for _ in range(count))
    return [
        (first_id + n, replace_words(base, positions))
        for n, positions in enumerate(edits)
    ]


def test_groups_match_brute_force(spark):
    base = random_text(1, 102).split()
    chain = [
        (10 + n, replace_words(random_text(2, 200), range(0, 16 * n, 4)))
        for n in range(8)
    ]
    rows = [
        (1, " ".join(base)),
        (2, " ".join(base[:87])),
        (3, " ".join(base[16:])),
        (4, "\n".join(base).upper()),
        *(
            (20 + n, text)
            for n, text in enumerate(["One two", "one  TWO", "two one", "É", "é"])
        ),
        *chain,
        *make_near_duplicates(100, 40, 4),
        *EDGE_CASE_ROWS,
    ]
    actual = Counter(
        map(
            tuple, find_near_duplicate_groups(documents(spark, rows), 3, 0.85).collect()
        )
    )
    assert actual == brute_force_near_dedup(rows, 3, 85)
    assert {(2, 85, 1, False), (3, 84, 3, True), (17, 198, 10, False)} <= set(actual)


def test_splitting_buckets_across_tasks_preserves_groups(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "TILE_LOAD", 12_000)
    monkeypatch.setattr(corpus, "MAX_LOOKUP_BYTES", -1)
    monkeypatch.setattr(components, "_EDGES_AT_ONCE", 100)
    rows = make_near_duplicates(0, 200, 7)
    expected = brute_force_near_dedup(rows, 5, 80)
    assert 10 < sum(is_kept for *_, is_kept in expected) < 190
    assert (
        Counter(
            map(tuple, find_near_duplicate_groups(documents(spark, rows)).collect())
        )
        == expected
    )


@pytest.mark.parametrize("similarity", [0.8, 0.9, 0.98])
def test_sketches_estimate_high_similarity_without_false_negatives(similarity):
    sketcher = Sketcher(0.8)
    n_unique = round(500 * (1 - similarity) / 2)
    unions = np.random.default_rng(0).integers(2**64, size=(1000, 500), dtype=np.uint64)
    bands, sketches = sketcher.summarise(list(unions[:, n_unique:]))
    other_bands, other_sketches = sketcher.summarise(list(unions[:, :-n_unique]))
    distances = np.bitwise_count(sketches ^ other_sketches).sum(axis=1)
    estimates = np.array([sketcher.similarity(distance) for distance in distances])
    assert estimates.mean() == pytest.approx(similarity, abs=0.005)
    assert (
        estimates.std()
        < 1.4 * (similarity * (1 - similarity) / sketcher.samples) ** 0.5
    )
    assert (
        distances.max() <= sketcher.max_distance
        and (bands == other_bands).any(axis=1).all()
    )
    unrelated_distances = np.bitwise_count(sketches[1:] ^ sketches[:-1]).sum(axis=1)
    assert unrelated_distances.min() > sketcher.max_distance
