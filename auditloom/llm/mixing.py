"""Mix data sources to target weights using weighted fair queueing.

Each source is a queue of its documents, shuffled once per epoch. An entry's virtual finish time is
the source's cumulative word count, including that entry, divided by the source's target. All
entries are range-partitioned, sorted by finish time and truncated at the word budget, so the full
mix and every prefix of it match the target proportions to within about one document per source.

A null source is treated as a separate source. Documents without words have size 0 and use no
budget. Duplicate rows (same id, source and text) are queued individually and sampled evenly. Empty
input produces an empty mix. The order depends only on the seed and the rows, so it is
deterministic. Sorting a source is never confined to a single task, and there may be as many
sources as documents.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from auditloom.functions.columns import quoted
from auditloom.llm.corpus import broadcast_if_small, attach, stored, select_texts
from auditloom.operators.relational import create_local_df
from auditloom.operators.sequences import number_rows

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"


@dataclass(frozen=True)
class MixPlan:
    """A mix plan: per-row `sizes`, per-source `targets` and the `schedule` of selected entries."""

    sizes: DataFrame
    targets: DataFrame
    schedule: DataFrame

    def report(self) -> DataFrame:
        """Return sampling statistics for each input row.

        Columns: `doc_id`, `size`, `source_size`, `target`, `taken` (in words), `copies`, `source`.
        """
        copy_counts = self.schedule.groupBy("identity", "twin").agg(
            F.count("*").alias("copies")
        )
        row_stats = self.sizes.join(copy_counts, ["identity", "twin"], "left").fillna(
            {"copies": 0}
        )
        return attach(row_stats, self.targets, ["queue"]).select(
            "doc_id",
            "size",
            "source_size",
            "target",
            (F.col("size") * F.col("copies")).alias("taken"),
            "copies",
            "queue.source",
        )

    def documents(self, docs: DataFrame) -> DataFrame:
        """Return the rows of the planned `docs`, once per occurrence in the schedule.

        Adds or replaces `epoch` and `position` in the mix (both 1-based). Rows with the same id,
        source and text are deduplicated to one representative before joining with the schedule.
        """
        payload_cols = [
            name for name in docs.columns if name.lower() not in ("epoch", "position")
        ]
        payload = F.struct(*map(quoted, payload_cols))
        keyed_docs = select_texts(
            docs, _source_join_key(), payload.alias("row")
        ).select(_row_key(), "row")
        duplicate_keys = stored(self.sizes.filter("twin = 2").select("identity"))
        if not duplicate_keys.isEmpty():
            deduplicated = attach(
                keyed_docs, duplicate_keys, ["identity"], "left_semi"
            ).dropDuplicates(["identity"])
            keyed_docs = attach(
                keyed_docs, duplicate_keys, ["identity"], "left_anti"
            ).unionByName(deduplicated)
        entries = broadcast_if_small(
            self.schedule.select("identity", "epoch", "position")
        )
        return keyed_docs.join(entries, "identity").select("row.*", "epoch", "position")


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    volume: float = 1.0,
    max_epochs: int = 1,
    seed: int = 0,
) -> MixPlan:
    """Allocate `volume` times the word count of `docs` across sources by `weights` (source, weight).

    No document is sampled more than `max_epochs` times; a source's shortfall is redistributed to
    the other sources. Sources without a positive weight are not sampled. If a source has multiple
    weights, the largest is used.
    """
    word_count = (
        F.regexp_count("text", F.lit(_WORD_PATTERN)).cast("bigint").alias("size")
    )
    doc_sizes = select_texts(docs, _source_join_key()).select(
        _row_key(), "doc_id", "queue", word_count
    )
    row_counts = doc_sizes.groupBy(*doc_sizes.columns).count()
    sizes = stored(
        row_counts.selectExpr(
            *doc_sizes.columns, "explode(sequence(1L, count)) AS twin"
        )
    )

    source_weights = weights.groupBy(_source_join_key()).agg(
        F.max("weight").cast("double").alias("weight")
    )
    sources = sizes.groupBy("queue").agg(F.sum("size").alias("source_size"))
    weighted_sources = sources.join(source_weights, "queue", "left")
    sources = stored(
        weighted_sources.withColumn("weight", F.greatest("weight", F.lit(0.0)))
    )
    budget = volume * (sources.agg(F.sum("source_size")).first()[0] or 0)
    targets = _compute_source_targets(sources, budget, max_epochs)
    return MixPlan(
        sizes, targets, _build_schedule(sizes, targets, budget, max_epochs, seed)
    )


def assign_cyclic_weights(docs: DataFrame, weight_cycle: Sequence[float]) -> DataFrame:
    """Assign weights round-robin to the sources of `docs`, ordered by code point with nulls last."""
    sources = stored(docs.select(F.col("source").cast("string")).distinct())
    numbered_sources = number_rows(sources, [F.asc_nulls_last("source")], "number")
    weight_index = ((F.col("number") - 1) % len(weight_cycle)).cast("int")
    return numbered_sources.select(
        "source", F.lit(list(map(float, weight_cycle)))[weight_index].alias("weight")
    )


def _source_join_key() -> Column:
    """Wrap the source in a struct to make a null-safe join key."""
    return F.struct(F.col("source").cast("string").alias("source")).alias("queue")


def _row_key() -> Column:
    """Build a composite key that distinguishes rows even when ids are null or duplicated."""
    return F.struct("doc_id", "queue", F.xxhash64("text").alias("content")).alias(
        "identity"
    )


def _compute_source_targets(
    sources: DataFrame, budget: float, max_epochs: int
) -> DataFrame:
    """Compute each source's target word count by water-filling.

    Raises the words per unit of weight until the non-exhausted sources cover the remaining budget.
    """
    capacity = F.col("source_size") * max_epochs
    weight = F.col("weight")
    words_per_weight = 0.0
    while True:
        is_exhausted = capacity <= weight * words_per_weight
        exhausted_words, active_weight = sources.agg(
            F.sum(F.when(is_exhausted, capacity)), F.sum(F.when(~is_exhausted, weight))
        ).first()
        next_words_per_weight = (
            (budget - (exhausted_words or 0)) / active_weight
            if active_weight
            else words_per_weight
        )
        if next_words_per_weight <= words_per_weight:
            target = F.least(capacity.cast("double"), weight * words_per_weight)
            return sources.select("queue", "source_size", target.alias("target"))
        words_per_weight = next_words_per_weight


def _build_schedule(
    sizes: DataFrame, targets: DataFrame, budget: float, max_epochs: int, seed: int
) -> DataFrame:
    entries = sizes.withColumn(
        "epoch", F.explode(F.sequence(F.lit(1), F.lit(max_epochs)))
    )
    entries = entries.withColumn(
        "lot", F.xxhash64(F.lit(seed), "epoch", "identity", "twin")
    )
    queued_entries = _add_running_totals(
        entries, ["queue", "epoch", "lot", "identity", "twin"]
    )

    queue_offset = F.min(F.col("words") - F.col("size")).alias("before")
    queues = stored(
        queued_entries.groupBy("queue")
        .agg(queue_offset)
        .join(targets.filter("target > 0"), "queue")
    )
    finish_times = attach(queued_entries, queues, ["queue"]).select(
        "identity",
        "twin",
        "epoch",
        "size",
        ((F.col("words") - F.col("before")) / F.col("target")).alias("finish"),
        F.col("position").alias("turn"),
    )
    return (
        _add_running_totals(finish_times, ["finish", "turn"])
        .filter(F.col("words") <= budget)
        .drop("turn")
    )


def _add_running_totals(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Add a global row number (`position`) and running sum of `size` (`words`) over `order_by`.

    Rows are range-partitioned, and each partition is offset by the totals of the preceding ones.
    Only two aggregates per partition are collected to the driver.
    """
    partitioned_df = stored(
        df.repartitionByRange(*order_by).withColumn("range", F.spark_partition_id())
    )
    totals = sorted(
        partitioned_df.groupBy("range").agg(F.count("*"), F.sum("size")).collect()
    )
    partition_ids, row_counts, word_counts = zip(*totals) if totals else ((), (), ())
    offsets = create_local_df(
        df.sparkSession,
        zip(
            partition_ids,
            accumulate(row_counts, initial=0),
            accumulate(word_counts, initial=0),
        ),
        "range int, rows_before bigint, words_before bigint",
    )
    running_window = (
        Window.partitionBy("range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    result_df = partitioned_df.join(F.broadcast(offsets), "range").select(
        *df.columns,
        (F.col("rows_before") + F.count("*").over(running_window)).alias("position"),
        (F.col("words_before") + F.sum("size").over(running_window)).alias("words"),
    )
    return stored(result_df)
