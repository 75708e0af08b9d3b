"""Drift detection: staged records whose join key is missing from a downstream table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from auditloom.operators.impact import TARGET_TAGS, Target
from auditloom.operators.relational import (
    fits_broadcast,
    is_small_table,
    create_local_df,
    lookup_join,
    prefilter_by_keys,
    top_n_per_group,
    union_all,
)
from auditloom.session import checkpoint

MAX_SAMPLE_KEYS = 10

# Minimum fraction of a batch that must match the target for an existence rule to be proposed.
MIN_MATCH_RATE = 0.5

# Maximum number of keys to broadcast as a prefilter, which reduces the shuffle of a large target.
_FEW_KEYS = 100_000

_BATCH_DRIFT_SCHEMA = (
    "batch_id string, total_records bigint, drifted_records bigint, "
    "target_table string, join_key string"
)


def drifted_records(records: DataFrame, target: Target) -> DataFrame:
    """Return the records whose key has no exact match in the target. Null keys never match."""
    return lookup_join(
        records, _select_target_keys(target).distinct(), [target.key], "left_anti"
    )


def count_drift_per_run(
    records: DataFrame, runs: DataFrame, target: Target
) -> DataFrame:
    """Return each run with the number of `drifted_records` in its batch."""
    batch_counts = _count_drift(_flag_drifted_keys(records, target)).drop(
        "total_records"
    )
    return lookup_join(runs, batch_counts, ["batch_id"], "left").fillna(
        {"drifted_records": 0}
    )


def count_drift_per_target(records: DataFrame, targets: Sequence[Target]) -> DataFrame:
    """Count `total_records` and `drifted_records` per batch, `target_table` and `join_key`."""
    counts = [
        _count_drift(_flag_drifted_keys(records, target)).withColumns(target.tags)
        for target in targets
    ]
    return checkpoint(
        union_all(
            [create_local_df(records.sparkSession, [], _BATCH_DRIFT_SCHEMA), *counts]
        )
    )


def match_rate() -> Column:
    """Return the fraction of `total_records` that have a match in the target."""
    return (F.col("total_records") - F.col("drifted_records")) / F.col("total_records")


def format_drift_note() -> Column:
    """Format a message with the record counts, `join_key` and `target_table`."""
    columns = "drifted_records", "total_records", "join_key", "target_table"
    return F.format_string("%d of %d records have no %s that %s knows.", *columns)


def summarise_drift(
    records: DataFrame, mappings: DataFrame, target: Target
) -> DataFrame:
    """Return counts, sample keys and a recommendation per drifted batch and mapping to the target."""
    # A single pass yields, per batch, one row for each drifted key and one for all matched keys.
    drifted_key = F.when(F.col("drifted"), F.col(target.key)).alias("key")
    per_key = checkpoint(
        _count_drift(_flag_drifted_keys(records, target), drifted_key).withColumns(
            target.tags
        )
    )
    samples = (
        top_n_per_group(
            per_key.filter("key IS NOT NULL"), ["batch_id"], ["key"], MAX_SAMPLE_KEYS
        )
        .groupBy("batch_id")
        .agg(F.sort_array(F.collect_list("key")).alias("sample_keys"))
    )
    totals = per_key.groupBy("batch_id", *TARGET_TAGS).agg(
        *(
            F.sum(column).alias(column)
            for column in ("total_records", "drifted_records")
        )
    )
    drifted_batches = totals.filter("drifted_records > 0").join(
        samples, "batch_id", "left"
    )

    target_mappings = target.mappings_in(mappings).select("mapping_name", *TARGET_TAGS)
    return lookup_join(drifted_batches, target_mappings, TARGET_TAGS).select(
        "batch_id",
        "mapping_name",
        "drifted_records",
        "total_records",
        F.coalesce("sample_keys", F.array()).alias("sample_keys"),
        match_rate().alias("confidence"),
        (match_rate() >= MIN_MATCH_RATE).alias("propose"),
        format_drift_note().alias("note"),
    )


def _select_target_keys(target: Target) -> DataFrame:
    return target.rows.select(F.col(target.key).cast("string"))


def _flag_drifted_keys(records: DataFrame, target: Target) -> DataFrame:
    """Return rows of batch id and key, each with a `records` count and a `drifted` flag.

    A small target is broadcast. When the records have few keys, a large target is prefiltered to
    those keys before the shuffle.
    """
    target_keys = _select_target_keys(target)
    if is_small_table(target_keys):
        source_keys = records.withColumn("records", F.lit(1))
        target_keys = F.broadcast(target_keys.distinct())
    else:
        key_counts = records.groupBy("batch_id", target.key).agg(
            F.count("*").alias("records")
        )
        source_keys = checkpoint(key_counts)
        target_keys = _build_key_lookup(source_keys, target_keys, target.key)
    joined = lookup_join(
        source_keys, target_keys.withColumn("known", F.lit(True)), [target.key], "left"
    )
    return joined.select(
        "batch_id", target.key, "records", F.isnull("known").alias("drifted")
    )


def _build_key_lookup(
    source_keys: DataFrame, target_keys: DataFrame, key: str
) -> DataFrame:
    """Deduplicate a large target's keys; broadcast only if they fit and `source_keys` is far larger."""
    source_count = source_keys.count()
    if source_count <= _FEW_KEYS:
        return (
            prefilter_by_keys(target_keys, source_keys.dropna(subset=key), key)
            .distinct()
            .hint("merge")
        )
    target_keys = checkpoint(target_keys.distinct())
    should_broadcast = source_count > 2 * target_keys.count() and fits_broadcast(
        target_keys
    )
    return F.broadcast(target_keys) if should_broadcast else target_keys.hint("merge")


def _count_drift(flagged: DataFrame, *extra_group_columns: Column) -> DataFrame:
    return flagged.groupBy("batch_id", *extra_group_columns).agg(
        F.sum("records").alias("total_records"),
        F.expr("sum(if(drifted, records, 0)) AS drifted_records"),
    )
