"""Tests for line deduplication against a brute-force reference, and for its perfect hash."""

from __future__ import annotations

from collections import Counter, defaultdict
from random import Random

import numpy as np
import pytest

from auditloom.llm.line_dedup import build_line_index
from auditloom.llm.perfect_hash import PerfectHash
from tests.llm.corpora import EDGE_CASE_ROWS, documents, lower, random_text

FOOTER = "All Rights Reserved, Always"


def brute_force_line_dedup(rows) -> Counter:
    def normalize(line):
        return lower(line.strip(" \t\n\v\f\r"))

    doc_ids_by_line = defaultdict(list)
    for doc_id, text, *_ in rows:
        for line_key in set(map(normalize, (text or "").split("\n"))):
            doc_ids_by_line[line_key].append(doc_id)
    keep_id_by_line = {
        line_key: max(ids, key=lambda doc_id: (doc_id is not None, doc_id or 0))
        for line_key, ids in doc_ids_by_line.items()
        if len(line_key) >= 20 and len(ids) >= 3
    }
    result = Counter()
    for doc_id, text, *_ in rows:
        lines = (text or "").split("\n")
        retained_lines = [
            line
            for line in lines
            if keep_id_by_line.get(normalize(line), doc_id) == doc_id
        ]
        result[
            doc_id,
            "\n".join(retained_lines),
            len(lines),
            len(lines) - len(retained_lines),
        ] += 1
    return result


@pytest.fixture(scope="module")
def rows():
    rng = Random(1)
    shared_lines = [random_text(seed, 6) for seed in range(150)]
    return [
        *(
            (doc_id, "\n".join([*rng.choices(shared_lines, k=4), FOOTER]))
            for doc_id in range(120)
        ),
        *(
            (200 + n, "é" * 19 + "\n" + "é" * 20 + "\n" + "ÉÉé"[n] * 21)
            for n in range(3)
        ),
        (300, f" {FOOTER.upper()}\t\r\n\xa0{FOOTER}\n\n"),
        (301, f"{FOOTER}\n{FOOTER}"),
        (302, "\n".join(["thrice in one document is once"] * 3)),
        (None, FOOTER),
        *(
            (doc_id, "\n".join(rng.choices(shared_lines, k=3)))
            for doc_id in [None, 50] * 20
        ),
        *EDGE_CASE_ROWS,
    ]


@pytest.mark.parametrize("count", [0, 1, 2, 65, 20_000])
def test_perfect_hash_is_minimal_and_compact(count):
    keys = np.random.default_rng(0).integers(2**64, size=(count, 2), dtype=np.uint64)
    keys[:2, 0] = 7
    restored = PerfectHash(PerfectHash.of(keys).levels)
    assert sorted(restored.slots(keys)) == list(range(count))
    assert 8 * sum(map(len, restored.levels)) <= 4 * count + 256


@pytest.mark.parametrize(
    "route", [{}, {"max_broadcast_bytes": 0, "probes_per_task": 40}]
)
def test_broadcast_and_distributed_indexes_match_brute_force(spark, rows, route):
    docs = documents(spark, rows)
    index = build_line_index(docs, keys_per_shard=25)
    assert index.n_shards > 2
    assert Counter(
        map(tuple, index.clean(docs, **route).collect())
    ) == brute_force_line_dedup(rows)


def test_small_index_avoids_shuffling_documents(spark):
    docs = documents(spark, [(doc_id, FOOTER) for doc_id in range(3)])
    cleaned_df = build_line_index(docs).clean(documents(spark, [(9, f"new\n{FOOTER}")]))
    assert "Exchange" not in cleaned_df._jdf.queryExecution().executedPlan().toString()
    assert tuple(cleaned_df.first()) == (9, "new", 2, 1)


@pytest.mark.parametrize("max_broadcast_bytes", [-1, 100])
def test_handles_empty_input(spark, max_broadcast_bytes):
    docs = documents(spark, [])
    assert (
        build_line_index(docs)
        .clean(docs, max_broadcast_bytes=max_broadcast_bytes)
        .count()
        == 0
    )
