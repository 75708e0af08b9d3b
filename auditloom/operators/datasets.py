"""Lineage columns and dataset registry entries for ingested batches."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from auditloom.functions.ids import stable_id
from auditloom.functions.text import source_name
from auditloom.layout import AUDIT_LAYOUT, RecordLayout
from auditloom.operators.sequences import number_rows

DEFAULT_REGION = "United States"
UNKNOWN_UPLOADER = "Unknown"
LOADED = "Ingestion Completed"
REJECTED = "Rejected"

_ID_BUCKETS = 1024

_RECENCY_ORDER = ("uploaded_at", "batch_id")
_LISTING_COLUMNS = (
    "batch_id",
    "position",
    "dataset_name",
    "source_file",
    "uploaded_at",
    "records_loaded",
    "columns_count",
    "region",
)


def with_file_lineage(df: DataFrame) -> DataFrame:
    """Add `batch_id`, `loaded_at` and `source_file` to rows derived from landing files."""
    return df.withColumns(
        {
            "batch_id": stable_id("batch", "file_id", "path"),
            "loaded_at": F.col("arrived_at"),
            "source_file": F.col("path"),
        }
    )


def assign_record_id_ranges(batches: DataFrame, start_id: int) -> DataFrame:
    """Assign the batches contiguous ranges of `records_loaded` ids each, starting at `start_id`.

    Running totals are computed over a fixed number of hash buckets, so no single task processes
    every batch.
    """

    def sum_preceding(column: str, window: WindowSpec) -> Column:
        return F.sum(column).over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        ) - F.col(column)

    bucketed = batches.withColumn(
        "share", F.pmod(F.xxhash64("batch_id"), F.lit(_ID_BUCKETS))
    )
    bucket_sizes = bucketed.groupBy("share").agg(F.sum("records_loaded").alias("size"))
    global_window = Window.partitionBy(F.col("share") >= 0).orderBy("share")
    bucket_starts = bucket_sizes.select(
        "share", (sum_preceding("size", global_window) + start_id).alias("start")
    )
    offset_in_bucket = sum_preceding(
        "records_loaded", Window.partitionBy("share").orderBy("batch_id")
    )
    numbered = bucketed.join(bucket_starts, "share").withColumn(
        "first_record_id", F.col("start") + offset_in_bucket
    )
    return numbered.drop("share", "start")


def build_registry_rows(
    batches: DataFrame, layout: RecordLayout, region: str
) -> DataFrame:
    """Build dataset registry rows from one row per batch with its lineage columns and counts."""
    return batches.withColumns(
        {
            "dataset_name": source_name("source_file"),
            "staging_table": F.lit(layout.staging_table),
            "region": F.lit(region),
            "uploaded_at": F.col("loaded_at"),
            "status": F.lit(LOADED),
        }
    )


def build_registry_from_staging(
    records: DataFrame,
    layout: RecordLayout = AUDIT_LAYOUT,
    region: str = DEFAULT_REGION,
) -> DataFrame:
    """Derive the dataset registry from the staging table alone."""
    # min() on a string column forces a sort aggregate, so pre-aggregate with a hash aggregate.
    per_source = records.groupBy("batch_id", "source_file").agg(
        F.max("loaded_at").alias("loaded_at"), F.count("*").alias("records")
    )
    batches = per_source.groupBy("batch_id").agg(
        F.max("loaded_at").alias("loaded_at"),
        F.min("source_file").alias("source_file"),
        F.sum("records").alias("records_loaded"),
        F.lit(len(layout.columns)).cast("bigint").alias("columns_count"),
    )
    return build_registry_rows(batches, layout, region)


def rank_datasets_by_recency(datasets: DataFrame) -> DataFrame:
    """Return the registry listing, with `position` ranking batches from newest to oldest."""
    return number_rows(datasets, list(map(F.desc, _RECENCY_ORDER)), "position").select(
        *_LISTING_COLUMNS
    )


def get_active_dataset(datasets: DataFrame) -> DataFrame:
    """Return the top-ranked row of `rank_datasets_by_recency` without a full sort."""
    latest = datasets.orderBy(*map(F.desc, _RECENCY_ORDER)).limit(1)
    return latest.withColumn("position", F.lit(1).cast("bigint")).select(
        *_LISTING_COLUMNS
    )


def get_latest_batch_id(records: DataFrame) -> str | None:
    """Return the id of the most recently loaded batch, or None if staging is empty."""
    latest = (
        records.orderBy(F.desc("loaded_at"), F.desc("batch_id"))
        .select("batch_id")
        .first()
    )
    return latest.batch_id if latest else None
