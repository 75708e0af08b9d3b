"""Tests for benchmark decontamination against a brute-force sliding-window reference."""

from __future__ import annotations

import math
import re
from collections import Counter

import pytest
import xxhash

from auditloom.llm import corpus
from auditloom.llm.decontamination import (
    FULL_WEIGHT,
    MatchConfig,
    build_contamination_report,
    find_benchmark_matches,
)
from auditloom.operators.relational import create_local_df
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    replace_words,
    random_text,
)

TEMPLATE = "answer the following question and explain your reasoning step by step"
BENCHMARK_ITEMS = [
    (1, random_text(1, 60)),
    (2, random_text(2, 60)),
    (3, "Über den Wolken, 3 Engel: wer weiß?"),
    *((10 + n, f"{TEMPLATE} {random_text(10 + n, 6)}") for n in range(6)),
    (20, "tiny item"),
    (21, None),
    (22, "?!"),
    (23, random_text(1, 60)),
]


def items(spark, rows=BENCHMARK_ITEMS):
    return create_local_df(spark, rows, "item_id bigint, text string")


def brute_force_matches(rows, config: MatchConfig) -> dict:
    def tokenize(text):
        return re.findall(r"[^\W_]+", (text or "").lower())

    def make_shingles(tokens):
        return {
            " ".join(tokens[start : start + 5])
            for start in range(max(len(tokens) - 4, 1))
        }

    passages = {tuple(tokenize(text)) for _, text in BENCHMARK_ITEMS} - {()}
    doc_freq = Counter(
        shingle for passage in passages for shingle in make_shingles(passage)
    )

    def total_weight(shingles):
        idfs = (
            math.log1p(len(passages) / doc_freq.get(shingle, 1)) for shingle in shingles
        )
        return sum(round(FULL_WEIGHT * idf / math.log1p(len(passages))) for idf in idfs)

    def simhash(shingles):
        hashes = {
            shingle: xxhash.xxh64_intdigest(shingle.encode(), seed=42)
            for shingle in shingles
        }
        shingles_by_bit = (
            [shingle for shingle in shingles if hashes[shingle] >> bit & 1]
            for bit in range(64)
        )
        return [
            2 * total_weight(subset) > total_weight(shingles)
            for subset in shingles_by_bit
        ]

    best_matches = {}
    for doc_id, doc_tokens in ((row[0], tokenize(row[1])) for row in rows):
        for item_id, item_tokens in (
            (item_id, tokenize(text)) for item_id, text in BENCHMARK_ITEMS
        ):
            padded = doc_tokens + ["_"] * (len(item_tokens) - len(doc_tokens))
            for start in (
                range(len(padded) - len(item_tokens) + 1) if item_tokens else ()
            ):
                window_set, item_set = make_shingles(
                    padded[start : start + len(item_tokens)]
                ), make_shingles(item_tokens)
                similarity = total_weight(window_set & item_set) / total_weight(
                    window_set | item_set
                )
                if similarity < config.threshold:
                    continue
                distance = sum(
                    a != b for a, b in zip(simhash(window_set), simhash(item_set))
                )
                if (
                    distance <= config.radius
                    and similarity > best_matches.get((doc_id, item_id), [0])[0]
                ):
                    best_matches[doc_id, item_id] = similarity, distance, start
    return best_matches


@pytest.mark.parametrize(
    "matching, lookup_bytes",
    [(MatchConfig(), 2**25), (MatchConfig(threshold=0.4, radius=11, blocks=4), -1)],
)
def test_finds_all_matches_within_radius_and_threshold(
    spark, monkeypatch, matching, lookup_bytes
):
    monkeypatch.setattr(corpus, "MAX_LOOKUP_BYTES", lookup_bytes)
    first = BENCHMARK_ITEMS[0][1]
    second = BENCHMARK_ITEMS[1][1]
    rows = [
        (1, first),
        (
            2,
            f"{random_text(30, 20)} {first.upper().replace(' ', ', ')}!! {second} {first}",
        ),
        (3, f"{random_text(31, 5)} ÜBER DEN WOLKEN 3\nENGEL wer weiß"),
        (4, f"{TEMPLATE} {random_text(32, 20)}"),
        (5, f"{' '.join(first.split()[:30])} {random_text(33, 40)}"),
        (6, first.rpartition(" ")[0]),
        (None, "a tiny item"),
        *(
            (
                100 + n,
                f"{random_text(n + 40, n % 4)} {replace_words(second, range(n, 60, 15 + 3 * n))} end",
            )
            for n in range(20)
        ),
    ]
    matches = find_benchmark_matches(
        documents(spark, rows), items(spark), matching
    ).collect()
    actual = {
        (m.doc_id, m.item_id): (m.similarity, m.distance, m.start) for m in matches
    }
    assert len(actual) == len(matches) and actual == brute_force_matches(rows, matching)
    assert (
        actual[2, 1] == actual[2, 23] == (1.0, 0, 20)
        and (3, 3) in actual
        and (None, 20) in actual
    )
    assert actual[6, 1][0] == 55 / 57
    assert any(distance > 4 for _, distance, _ in actual.values())
    assert not any(doc_id == 4 for doc_id, _ in actual)


def test_report_includes_all_rows_and_does_not_truncate_long_texts(spark):
    docs = documents(
        spark, [*EDGE_CASE_ROWS, (1, f"{LONG_TEXT} {BENCHMARK_ITEMS[0][1]}")]
    )
    report = Counter(
        map(tuple, build_contamination_report(docs, items(spark)).collect())
    )
    clean_rows = [(doc_id, False, 0, 0.0, None) for doc_id, *_ in EDGE_CASE_ROWS]
    assert report == Counter([*clean_rows, (1, True, 2, 1.0, 1)])


def test_finds_matches_just_above_threshold(spark):
    item = random_text(3, 50)
    rows = [
        (n, f"{random_text(n, 3)} {replace_words(item, [4 + n % 42], f'x{n}')} end")
        for n in range(120)
    ]
    matches = find_benchmark_matches(
        documents(spark, rows), items(spark, [(1, item)])
    ).collect()
    assert {match.doc_id: match.similarity for match in matches} == {
        n: 41 / 51 for n, _ in rows
    }


def test_empty_benchmark_returns_no_matches(spark):
    assert (
        find_benchmark_matches(
            documents(spark, [(1, "some text")]), items(spark, [])
        ).count()
        == 0
    )


def test_rows_with_duplicate_ids_are_reported_independently(spark):
    leaked_text = f"{random_text(50, 9)} {BENCHMARK_ITEMS[1][1]}"
    clean_text = random_text(51, 80)
    rows = [
        (doc_id, text)
        for doc_id in (1, None)
        for text in (leaked_text, leaked_text, clean_text)
    ]
    report = build_contamination_report(documents(spark, rows), items(spark)).collect()
    actual = Counter((row.doc_id, row.n_items) for row in report)
    assert actual == Counter(
        (doc_id, int(text == leaked_text)) for doc_id, text in rows
    )
