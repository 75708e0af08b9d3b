"""Tests for source mixing: per-source targets, proportional interleaving and edge cases."""

from __future__ import annotations

from collections import Counter

import pytest

from auditloom.llm.mixing import assign_cyclic_weights, plan_mix
from auditloom.operators.relational import create_local_df
from tests.llm.corpora import EDGE_CASE_ROWS, documents, random_text, split_words


def weights(spark, *rows):
    return create_local_df(spark, rows, "source string, weight double")


def test_weights_cycle_in_code_point_order_with_nulls_last(spark):
    docs = documents(
        spark, [(1, "", source) for source in ("b", None, "a", "B", "ä", "a")]
    )
    actual = dict(assign_cyclic_weights(docs, (3, 1, 2)).collect())
    assert actual == {"B": 3, "a": 1, "b": 2, "ä": 3, None: 1}


def test_every_prefix_of_mix_matches_target_proportions(spark):
    sources = ["big"] * 300 + ["middle"] * 80 + [None] * 20 + ["unweighted"] * 20
    docs = documents(
        spark, [(n, random_text(n, 5 + n % 2 * 10), s) for n, s in enumerate(sources)]
    )
    weights_df = weights(
        spark, ("big", 3.0), ("middle", 2.0), (None, 5.0), ("absent", 9.0)
    )
    mix = plan_mix(docs, weights_df, volume=1.5, max_epochs=2)
    report = mix.report().collect()

    # The null source is capped at 400 of the 6300 words. Redistributing its share caps "middle" too.
    targets = {"big": 4300, "middle": 1600, None: 400, "unweighted": 0}
    assert {row.source: row.target for row in report} == pytest.approx(targets)
    assert all(row.taken == row.copies * row.size <= 2 * row.size for row in report)
    assert {row.copies for row in report if row.source == "big"} == {1, 2}

    mixed_rows = sorted(mix.documents(docs).collect(), key=lambda row: row.position)
    assert [row.position for row in mixed_rows] == list(range(1, len(mixed_rows) + 1))
    word_counts = Counter()
    for row in mixed_rows:
        word_counts[row.source] += len(split_words(row.text))
        assert all(
            abs(word_counts[s] - word_counts.total() * t / 6300) <= 30
            for s, t in targets.items()
        )
    assert 6300 - 15 < word_counts.total() == sum(row.taken for row in report) <= 6300

    repartitioned_report = (
        plan_mix(docs.repartition(5), weights_df, volume=1.5, max_epochs=2)
        .report()
        .collect()
    )
    assert sorted(repartitioned_report) == sorted(report)


def test_mix_includes_all_edge_case_rows(spark):
    docs = documents(spark, EDGE_CASE_ROWS)
    mix = plan_mix(docs, assign_cyclic_weights(docs, (1,)), volume=5, max_epochs=2)
    sizes = [(doc_id, len(split_words(text))) for doc_id, text, _ in EDGE_CASE_ROWS]
    report = Counter(
        (row.doc_id, row.size, row.taken) for row in mix.report().collect()
    )
    assert report == Counter((doc_id, size, 2 * size) for doc_id, size in sizes)
    mixed_df = mix.documents(docs.withColumn("epoch", docs.text))
    assert mixed_df.columns == [*docs.columns, "epoch", "position"]
    assert Counter(tuple(row)[:3] for row in mixed_df.collect()) == Counter(
        2 * EDGE_CASE_ROWS
    )


def test_corpus_without_words_has_zero_budget(spark):
    docs = documents(spark, EDGE_CASE_ROWS[:3])
    report = plan_mix(docs, assign_cyclic_weights(docs, (1,))).report().collect()
    assert [(row.target, row.taken) for row in report] == [(0.0, 0)] * 3
