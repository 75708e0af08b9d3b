"""Builders for small test corpora. All text is synthetic."""

from __future__ import annotations

import re
import string
from collections.abc import Iterable, Sequence
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from auditloom.operators.relational import create_local_df

# Column names that the operators use internally, plus one that requires quoting.
CONFLICTING_COLUMNS = (
    "_key_hash bucket digest doc holder identity kept label locator lot node queue role row score "
    "size spans weight words a.b"
).split()

_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def random_text(seed: int, n_words: int, vocab_size: int = 5000) -> str:
    """Generate a string of random words, deterministic for a given seed."""
    rng = Random(seed)
    return " ".join(word(rng.randrange(vocab_size)) for _ in range(n_words))


def word(number: int) -> str:
    return "".join("bdfgklmnpr"[int(digit)] + "a" for digit in str(number))


def replace_words(text: str, positions: Iterable[int], prefix: str = "x") -> str:
    """Replace the words at the given positions with new, prefixed words."""
    words = text.split()
    for position in positions:
        words[position] = prefix + word(position)
    return " ".join(words)


def lower(text: str | None) -> str:
    return (text or "").translate(_ASCII_LOWER)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^ \t-\r]+", lower(text))


LONG_TEXT = random_text(99, 160_000)

# Covers nulls in each column; empty, blank and very long texts; a huge token; and a duplicate row.
EDGE_CASE_ROWS = [
    (901, None, "a"),
    (902, "", None),
    (903, " \t\n", "a"),
    (904, LONG_TEXT, "b"),
    (905, "z" * 200_000, "b"),
    (906, random_text(98, 30), "a"),
    (906, random_text(98, 30), "a"),
    (None, random_text(97, 30), None),
]


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame from (doc_id, text[, source]) rows and add `CONFLICTING_COLUMNS`."""
    rows = [(*row, "a")[:3] for row in rows]
    docs = create_local_df(spark, rows, "doc_id bigint, text string, source string")
    return docs.select(
        "*", *(F.lit("other").alias(name) for name in CONFLICTING_COLUMNS)
    ).coalesce(3)


def labels(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    return create_local_df(spark, rows, "doc_id bigint, label int")
