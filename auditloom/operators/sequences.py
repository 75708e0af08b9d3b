"""Row numbering and lag/lead for sequences too large to sort in a single task."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from math import ceil

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from auditloom.functions.columns import ColumnOrName
from auditloom.operators.hot_keys import split_off_hot_keys
from auditloom.operators.relational import lookup_join, materialise_lookup
from auditloom.session import checkpoint

# Takes a DataFrame, group columns, order columns (no ties) and value columns. Adds each row's
# `position` in its group, and the values of the adjacent rows as `previous` and `next` structs.
Sequencer = Callable[
    [DataFrame, Sequence[str], Sequence[str], Sequence[str]], DataFrame
]

# Narrow rows compress so well that Spark's size-based partitioning would put too many in one task.
_HISTORY_ROWS_PER_TASK = 100_000


def number_rows(
    rows: DataFrame,
    order: Sequence[ColumnOrName],
    output_col: str,
    within: Sequence[str] = (),
) -> DataFrame:
    """Add a 1-based row number by `order`, restarting in each `within` group.

    `order` must have no ties. A range sort distributes the rows across partitions, and each
    partition is offset by the number of rows before it. Only one count per partition is collected.
    """
    ordered = checkpoint(
        rows.orderBy(*within, *order).withColumns(
            {
                "_part": F.spark_partition_id(),
                output_col: F.monotonically_increasing_id(),
            }
        )
    )
    offsets, next_number = {}, 1
    partition_stats = (
        ordered.groupBy("_part").agg(F.min(output_col), F.count("*")).collect()
    )
    for partition_id, first_id, row_count in sorted(partition_stats):
        offsets[partition_id] = next_number - first_id
        next_number += row_count
    offsets_sql = ", ".join(
        f"{offsets.get(i, 0)}L" for i in range(max(offsets, default=0) + 1)
    )
    numbered = ordered.withColumn(
        output_col, F.col(output_col) + F.expr(f"array({offsets_sql})[_part]")
    )
    if within:
        grouped = numbered.withColumn("_group", F.struct(*within))
        group_starts = materialise_lookup(
            grouped.groupBy("_group").agg(F.min(output_col).alias("_start"))
        )
        numbered = lookup_join(grouped, group_starts, ["_group"]).withColumn(
            output_col, F.col(output_col) - F.col("_start") + 1
        )
    return numbered.drop("_part", "_group", "_start")


def apply_per_key_history(
    rows: DataFrame, key: str, transform: Callable[[DataFrame, Sequencer], DataFrame]
) -> DataFrame:
    """Apply `transform` to ordinary and hot keys separately, with a suitable sequencer for each.

    Ordinary keys use a window. Their rows are shuffled once, and any other grouping within a key
    in `transform` reuses that partitioning. Hot keys are numbered with a range sort and
    self-joined to their adjacent rows, so no task ever holds all rows of a hot key.
    """
    split = split_off_hot_keys(rows, key)
    min_partitions = ceil(split.ordinary_rows.count() / _HISTORY_ROWS_PER_TASK)
    num_partitions = max(
        min_partitions, rows.sparkSession.sparkContext.defaultParallelism
    )
    ordinary_result = transform(
        split.ordinary_rows.repartition(num_partitions, key), _sequence_by_window
    )
    if split.hot_keys.isEmpty():
        return ordinary_result
    return ordinary_result.unionByName(
        transform(split.hot_rows, _sequence_by_range_sort)
    )


def _sequence_by_window(
    rows: DataFrame,
    group: Sequence[str],
    order: Sequence[str],
    value_cols: Sequence[str],
) -> DataFrame:
    window = Window.partitionBy(*group).orderBy(*order)
    values = F.struct(*value_cols)
    return rows.withColumns(
        {
            "position": F.row_number().over(window).cast("bigint"),
            "previous": F.lag(values).over(window),
            "next": F.lead(values).over(window),
        }
    )


def _sequence_by_range_sort(
    rows: DataFrame,
    group: Sequence[str],
    order: Sequence[str],
    value_cols: Sequence[str],
) -> DataFrame:
    joined = numbered = number_rows(rows, order, "position", within=group)
    for name, offset in (("previous", 1), ("next", -1)):
        shifted = numbered.select(
            *group,
            (F.col("position") + offset).alias("position"),
            F.struct(*value_cols).alias(name),
        )
        joined = joined.join(shifted, [*group, "position"], "left")
    return joined
