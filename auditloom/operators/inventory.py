"""Maintain the inventory, which holds the latest record for each application."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from auditloom.functions.text import trimmed
from auditloom.operators.relational import union_all

_KEY = "application_id"
_RECENCY_ORDER = ("loaded_at", "record_id", "batch_id")
_DETAIL_COLUMNS = ("application_name", "business_owner", "criticality", "app_status")


def get_changed_entries(inventory: DataFrame, records: DataFrame) -> DataFrame:
    """Return the inventory entries to upsert for the staged `records`.

    Each entry holds the application's latest record and its earliest load time, so the merge is
    idempotent and order-independent.
    """
    incoming = records.select(
        trimmed(_KEY).alias(_KEY),
        *_RECENCY_ORDER,
        *_DETAIL_COLUMNS,
        F.col("loaded_at").alias("first_loaded_at"),
    ).filter(F.col(_KEY) != "")
    existing = inventory.join(incoming.select(_KEY).distinct(), _KEY, "left_semi")
    combined = union_all([existing.withColumn("stored", F.lit(True)), incoming])

    recency = F.struct(*_RECENCY_ORDER)
    first_loaded_at = F.col("first_loaded_at")
    merged = combined.groupBy(_KEY).agg(
        F.max(F.struct(recency.alias("age"), *_DETAIL_COLUMNS)).alias("newest"),
        F.min(first_loaded_at).alias("first_loaded_at"),
        F.max(F.when(F.col("stored"), recency)).alias("stored_age"),
        F.max(F.when(F.col("stored"), first_loaded_at)).alias("stored_first"),
    )
    is_unchanged = F.col("newest.age").eqNullSafe(F.col("stored_age")) & (
        first_loaded_at == F.col("stored_first")
    )
    detail_columns = (f"newest.{name}" for name in _DETAIL_COLUMNS)
    return merged.filter(~is_unchanged).select(
        _KEY, "newest.age.*", first_loaded_at, *detail_columns
    )
