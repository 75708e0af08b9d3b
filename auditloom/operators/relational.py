"""Join and ranking operators that stay parallel on skewed keys."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import reduce
from itertools import batched
from math import ceil

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from auditloom.functions.columns import ColumnOrName, as_column, quoted
from auditloom.session import checkpoint

# In-memory size, unlike Spark's own threshold, which is compared to the compressed file size.
MAX_BROADCAST_BYTES = 128 * 2**20

# Per-value overhead in a broadcast row, on top of the value's string length.
_BYTES_PER_VALUE = 16

# Beyond this many scans, a table is shuffled once instead so that the cost stays linear.
_MAX_SCANS = 8

# Hash-partitioned chunks vary in size, so target only this fraction of the broadcast limit.
_CHUNK_FILL_RATIO = 0.9

# Up to this many keys are inlined in an IN filter, which enables file skipping.
_MAX_LISTED_KEYS = 100

_MAX_FETCHED_ROWS = 10_000


def lookup_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join `rows`, whose join keys may be skewed, to `lookup`.

    Spark broadcasts the lookup only if it considers it small enough. Otherwise, adaptive query
    execution splits skewed partitions across tasks, but only if each side comes directly from its
    own shuffle, which is not the case for an aggregate on the same keys. Adding a derived join key
    guarantees that plan shape. The keys must have the same types on both sides.
    """
    key_hash = F.hash(*keys)
    left = rows.withColumn("_key_hash", key_hash)
    right = lookup.withColumn("_key_hash", key_hash)
    return left.join(right, [*keys, "_key_hash"], how).drop("_key_hash")


def shuffled_join(
    rows: DataFrame, other: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run `lookup_join` on two potentially large inputs, broadcasting only on an explicit hint.

    By default Spark estimates size from the compressed files, and could send millions of highly
    compressible rows through the driver.
    """
    return lookup_join(rows, other.hint("merge"), keys, how)


def materialise_lookup(rows: DataFrame) -> DataFrame:
    """Checkpoint a lookup before its join, and add a broadcast hint if it is small enough.

    Spark can't predict the output size of an aggregate or a join. Without this, it would shuffle
    the large side unnecessarily, and parallelism would then be capped by the number of keys.
    """
    return broadcast_if_small(checkpoint(rows))


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Add a broadcast hint if the DataFrame is within the broadcast size limit."""
    return F.broadcast(rows) if fits_broadcast(rows) else rows


def prefilter_by_keys(rows: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Drop rows whose `key` is not in `keys_df`, if that can be done without a shuffle.

    This is only an optimisation ahead of a join with `keys_df`: if there are too many keys to
    broadcast, all rows are returned.
    """
    keys = keys_df.select(key)
    key_rows = keys.take(_MAX_LISTED_KEYS + 1)
    if len(key_rows) <= _MAX_LISTED_KEYS:
        return rows.filter(F.col(key).isin(sorted({row[key] for row in key_rows})))
    return (
        rows.join(F.broadcast(keys), key, "left_semi") if fits_broadcast(keys) else rows
    )


def fits_broadcast(rows: DataFrame, max_bytes: int | None = None) -> bool:
    """Measure the DataFrame and return whether it is small enough to broadcast."""
    return _estimate_broadcast_bytes(rows) <= (
        MAX_BROADCAST_BYTES if max_bytes is None else max_bytes
    )


def split_for_broadcast(lookup: DataFrame, key: str) -> list[DataFrame]:
    """Split a lookup by `key` into broadcast-sized chunks to be joined one at a time.

    Each chunk costs one scan of the other side, but avoids shuffling it. The lookup is returned as
    a single chunk if it already fits, or if splitting it would require too many scans.
    """
    total_bytes = _estimate_broadcast_bytes(lookup)
    chunk_bytes = MAX_BROADCAST_BYTES * _CHUNK_FILL_RATIO
    if not MAX_BROADCAST_BYTES < total_bytes <= chunk_bytes * _MAX_SCANS:
        return [lookup]
    # Rehash the key, since the lookup may itself be one chunk of an earlier split on the same key.
    return split_by_key(lookup, F.hash(key), ceil(total_bytes / chunk_bytes))


def _estimate_broadcast_bytes(rows: DataFrame) -> int:
    lengths = (
        f"coalesce(octet_length(string({quoted(name)})), 0L)" for name in rows.columns
    )
    row_size = " + ".join([*lengths, str(_BYTES_PER_VALUE * len(rows.columns))])
    sizes = rows.selectExpr(f"{row_size} AS size")
    # A local relation is evaluated during planning, so collecting its sizes triggers no job.
    if _get_optimised_plan(sizes).nodeName() != "LocalRelation":
        sizes = sizes.agg(F.zeroifnull(F.sum("size")))
    return sum(size for (size,) in sizes.collect())


def is_small_table(rows: DataFrame) -> bool:
    """Check `fits_broadcast` for a stored table, skipping the scan if its files are too large."""
    estimated_bytes = int(str(_get_optimised_plan(rows).stats().sizeInBytes()))
    return estimated_bytes <= MAX_BROADCAST_BYTES and fits_broadcast(rows)


def collect_or_checkpoint(rows: DataFrame) -> DataFrame:
    """Materialise a narrow DataFrame for reuse: as a local relation if small, else a checkpoint."""
    collected = rows.limit(_MAX_FETCHED_ROWS + 1).toArrow()
    if len(collected) > _MAX_FETCHED_ROWS:
        return checkpoint(rows)
    return (
        rows.sparkSession.createDataFrame(collected, rows.schema)
        if len(collected)
        else rows.limit(0)
    )


def _get_optimised_plan(rows: DataFrame):
    return rows._jdf.queryExecution().optimizedPlan()


def with_pushdown_barrier(rows: DataFrame, name: str, value: Column) -> DataFrame:
    """Add an expensive column in a way that prevents downstream filters from recomputing it.

    Predicate pushdown through a projection inlines the expression into the filter once per
    reference. Spark can't do that with the output of a generator.
    """
    with_value = rows.withColumn("_value", value)
    return with_value.withColumn(name, F.explode(F.array("_value"))).drop("_value")


def last_per_group(
    rows: DataFrame, keys: Sequence[str], order: Sequence[ColumnOrName]
) -> DataFrame:
    """Return the last row per group by `order`, using partial aggregation before the shuffle."""
    return _pick_per_group(rows, keys, order, F.max_by)


def first_per_group(
    rows: DataFrame, keys: Sequence[str], order: Sequence[ColumnOrName]
) -> DataFrame:
    """Return the first row per group by `order`, using partial aggregation before the shuffle."""
    return _pick_per_group(rows, keys, order, F.min_by)


def _pick_per_group(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    agg_func: Callable[..., Column],
) -> DataFrame:
    values = F.struct(*(column for column in rows.columns if column not in keys))
    aggregated = rows.groupBy(*keys).agg(
        agg_func(values, F.struct(*order)).alias("_row")
    )
    return aggregated.select(*keys, "_row.*")


def top_n_per_group(
    rows: DataFrame, keys: Sequence[str], order: Sequence[ColumnOrName], count: int
) -> DataFrame:
    """Return the first `count` rows of each group, with a 1-based `position` column.

    Spark applies the limit within each input partition first, so a skewed group shuffles at most
    `count` rows per partition.
    """
    position = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn("position", position).filter(F.col("position") <= count)


def top_n(
    rows: DataFrame,
    order: Sequence[ColumnOrName],
    count: int,
    columns: Sequence[ColumnOrName],
) -> DataFrame:
    """Return a 1-based `position` and `columns` for the first `count` rows by `order`.

    The sort is ascending, with nulls first.
    """
    sort_key = F.struct(
        *(as_column(column).alias(f"_{i}") for i, column in enumerate(order))
    )
    keyed = rows.select(sort_key.alias("key"), F.struct(*columns).alias("row"))
    top_rows = keyed.orderBy("key").limit(count)
    ranking = top_rows.agg(
        F.sort_array(F.collect_list(F.struct("key", "row"))).alias("ranking")
    )
    return ranking.select(F.posexplode("ranking.row")).select(
        (F.col("pos") + 1).alias("position"), "col.*"
    )


def split_by_key(
    rows: DataFrame, key: ColumnOrName, num_buckets: int
) -> list[DataFrame]:
    """Hash-partition the rows by `key` into `num_buckets` disjoint DataFrames."""
    bucket = F.pmod(F.xxhash64(key), F.lit(num_buckets))
    return [rows.filter(bucket == bucket_id) for bucket_id in range(num_buckets)]


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def concat_columns(*dfs: DataFrame) -> DataFrame:
    """Combine the columns of DataFrames with at most one row each into exactly one row."""
    unioned = union_all(dfs)
    return unioned.agg(*(F.max(column).alias(column) for column in unioned.columns))


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small local relation that has exact size statistics and needs no Python worker."""
    struct_type = StructType.fromDDL(schema)
    rows = list(rows)
    if not rows:
        return spark.createDataFrame([], struct_type).limit(0)
    return spark.createDataFrame(
        pa.table(dict(zip(struct_type.names, zip(*rows)))), struct_type
    )


def collect_bounded(rows: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect configuration needed to build a query plan, raising if it exceeds `limit` rows."""
    collected = rows.take(limit + 1)
    if len(collected) > limit:
        raise ValueError(f"more than {limit} {description}")
    return collected


def collect_in_chunks(rows: DataFrame, size: int) -> Iterator[Sequence[Row]]:
    """Iterate over all rows in chunks of at most `size`, fetching one partition at a time."""
    return batched(rows.toLocalIterator(), size)
