"""Handle data skew by separately processing keys that have too many rows for a single task."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from auditloom.operators.relational import (
    broadcast_if_small,
    is_small_table,
    lookup_join,
    materialise_lookup,
    shuffled_join,
)
from auditloom.session import checkpoint

# Keys with more rows than this threshold are treated as hot keys.
MAX_ROWS_PER_KEY = 100_000


@dataclass(frozen=True)
class HotKeySplit:
    """Input rows split into non-skewed and hot-key DataFrames, plus the distinct `hot_keys`."""

    ordinary_rows: DataFrame
    hot_rows: DataFrame
    hot_keys: DataFrame


def split_off_hot_keys(rows: DataFrame, key: str, stored: bool = False) -> HotKeySplit:
    """Split `rows` by row count per `key`, checkpointing them first unless already `stored`."""
    rows = rows if stored else checkpoint(rows)
    key_counts = rows.groupBy(key).count()
    hot_keys = materialise_lookup(
        key_counts.filter(F.col("count") > MAX_ROWS_PER_KEY).select(key)
    )
    return HotKeySplit(
        rows.join(hot_keys, key, "left_anti"),
        rows.join(hot_keys, key, "left_semi"),
        hot_keys,
    )


def skew_join(
    rows: DataFrame, lookup: DataFrame, key: str, stored: bool = False
) -> DataFrame:
    """Perform a skew-aware inner `lookup_join` on rows that may contain many duplicates.

    Spark detects skew by compressed size, so it underestimates partitions full of duplicates.
    Hot-key rows are therefore joined to a broadcast of their subset of the lookup, without being
    shuffled. This also avoids shuffling a large lookup when there are only a few rows.
    """
    if is_small_table(lookup):
        return rows.join(F.broadcast(lookup), key)
    split = split_off_hot_keys(rows, key, stored)
    joined = shuffled_join(broadcast_if_small(split.ordinary_rows), lookup, [key])
    if split.hot_keys.isEmpty():
        return joined
    hot_lookup = materialise_lookup(lookup.join(split.hot_keys, key, "left_semi"))
    return joined.unionByName(lookup_join(split.hot_rows, hot_lookup, [key]))
