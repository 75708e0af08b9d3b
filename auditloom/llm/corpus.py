"""Document DataFrame helpers shared by several operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from auditloom.operators.relational import fits_broadcast, lookup_join
from auditloom.session import default_settings, materialize_to_parquet

# These tasks also hold texts and models, which leaves little memory for a broadcast lookup table.
MAX_LOOKUP_BYTES = 32 * 2**20

WHITESPACE = " \t\n\v\f\r"

_LOW_RESOURCE_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Several copies of each Arrow batch are held in memory, in Python and off-heap.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
}

_LARGE_SIZE = 2**40


def select_texts(docs: DataFrame, *others) -> DataFrame:
    """Select `doc_id` as bigint, `text` with nulls as empty strings, and the `others` columns."""
    return docs.select(F.col("doc_id").cast("bigint"), _text().alias("text"), *others)


def select_texts_with_hash(docs: DataFrame) -> DataFrame:
    """Like `select_texts`, plus a `content` hash of the text to distinguish rows sharing an id."""
    return select_texts(docs, F.xxhash64(_text()).alias("content"))


def stored(rows: DataFrame) -> DataFrame:
    """Materialize `rows` to Parquet in the shared directory and release their shuffle files."""
    with default_settings(rows.sparkSession, _LOW_RESOURCE_CONF):
        return materialize_to_parquet(rows)


def is_broadcastable(rows: DataFrame) -> bool:
    """Check whether the materialized `rows` are small enough to broadcast."""
    return fits_broadcast(rows, MAX_LOOKUP_BYTES)


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Add a broadcast hint to the materialized `rows` if they are small enough."""
    return F.broadcast(rows) if is_broadcastable(rows) else rows


def attach(
    rows: DataFrame, lookup: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a materialized `lookup`, by broadcast if small, otherwise by a skew-aware shuffle."""
    return lookup_join(rows, broadcast_if_small(lookup), join_keys, how)


def exclude_documents(docs: DataFrame, rejected_df: DataFrame) -> DataFrame:
    """Drop the rows of `docs` that match `rejected_df` on `doc_id` and `content`.

    The join is null-safe. A row that only shares its id with a rejected row is kept.
    """
    rejected_keys = broadcast_if_small(
        stored(rejected_df.select("doc_id", "content").distinct())
    )
    join_condition = docs["doc_id"].eqNullSafe(rejected_keys["doc_id"]) & (
        F.xxhash64(_text()) == rejected_keys["content"]
    )
    return docs.join(rejected_keys, join_condition, "left_anti")


def sample_by_hash(rows: DataFrame, max_rows: int) -> DataFrame:
    """Deterministically sample up to `max_rows` rows, taking the lowest `doc_id` hashes.

    Rows are prefiltered with a loose hash threshold to keep the final sort small.
    """
    id_hash = F.pmod(F.xxhash64("doc_id"), F.lit(_LARGE_SIZE))
    fraction = (2 * max_rows + 100) / max(rows.count(), 1)
    return (
        rows.filter(id_hash < fraction * _LARGE_SIZE)
        .orderBy(id_hash, "doc_id")
        .limit(max_rows)
    )


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, max_rows: int
) -> DataFrame:
    """Return `doc_id`, `text` and `label` for up to `max_rows` documents labelled 0 or 1.

    Other or null labels, and labels without a document, are ignored. Conflicts resolve to 1.
    """
    texts = select_texts(docs)
    typed_labels = labels.select(
        F.col("doc_id").cast("bigint"), F.col("label").cast("int")
    )
    valid_labels = typed_labels.filter("label IN (0, 1)").join(
        texts.select("doc_id"), "doc_id", "left_semi"
    )
    resolved_labels = stored(
        valid_labels.groupBy("doc_id").agg(F.max("label").alias("label"))
    )
    return attach(texts, stored(sample_by_hash(resolved_labels, max_rows)), ["doc_id"])


def _text() -> Column:
    return F.coalesce(F.col("text").cast("string"), F.lit(""))
