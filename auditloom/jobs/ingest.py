"""Ingest files and tables into staging, each as one traceable batch."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from auditloom.functions.ids import stable_id
from auditloom.functions.text import TABLE_SCHEME, file_name
from auditloom.layout import AUDIT_LAYOUT, RecordLayout
from auditloom.operators.datasets import (
    DEFAULT_REGION,
    REJECTED,
    UNKNOWN_UPLOADER,
    get_active_dataset,
    build_registry_from_staging,
    get_latest_batch_id,
    build_registry_rows,
    with_file_lineage,
    assign_record_id_ranges,
)
from auditloom.operators.messages import build_batch_loaded_events
from auditloom.operators.relational import (
    broadcast_if_small,
    lookup_join,
    prefilter_by_keys,
    union_all,
)
from auditloom.operators.sequences import number_rows
from auditloom.sources.csv_files import CsvFiles
from auditloom.sources.landing import (
    EXPORTS,
    FileKind,
    is_archive,
    list_files,
    read_file_batches,
    read_landing,
)
from auditloom.sources.source_tables import (
    ACCEPTED,
    SourceLoader,
    cast_to_strings,
    inspect_source,
)
from auditloom.sources.tables import (
    DATASETS,
    EVENTS,
    REJECTED_FILES,
    STAGING_COLUMNS,
    Table,
    staging_table,
)
from auditloom.sources.warehouse import Commit, Warehouse


class InvalidSourceError(ValueError):
    """Raised when a source table is unreadable, empty or missing the key column."""


@dataclass(frozen=True)
class UploadMetadata:
    """Region and uploader of a load. An uploader set on the file itself takes precedence."""

    region: str = DEFAULT_REGION
    uploaded_by: str = UNKNOWN_UPLOADER


def ingest_folder(
    warehouse: Warehouse,
    landing_path: str,
    layout: RecordLayout = AUDIT_LAYOUT,
    sender: UploadMetadata = UploadMetadata(),
    path_filter: Column | None = None,
) -> None:
    """Run `ingest_files` on a landing folder or archive, optionally filtered by `path`."""
    for files in discover_new_files(
        warehouse, landing_path, EXPORTS, DATASETS, path_filter
    ):
        ingest_files(warehouse, files, layout, sender)


def discover_new_files(
    warehouse: Warehouse,
    landing_path: str,
    file_kind: FileKind,
    loaded_table: Table,
    path_filter: Column | None = None,
) -> Iterator[DataFrame]:
    """Yield batches covering all files not yet loaded or rejected, without opening older files."""
    files = (read_landing if is_archive(landing_path) else list_files)(
        warehouse.spark, landing_path, file_kind
    )
    files = files if path_filter is None else files.filter(path_filter)
    new_files = warehouse.unseen(files, ["file_id"], loaded_table, REJECTED_FILES)
    if not is_archive(landing_path):
        yield from read_file_batches(new_files, file_kind)
    elif not warehouse.has(loaded_table):
        yield files
    elif (
        earliest := new_files.agg(F.unix_micros(F.min("arrived_at"))).first()[0]
    ) is not None:
        yield files.filter(F.col("arrived_at") >= F.timestamp_micros(F.lit(earliest)))


def ingest_files(
    warehouse: Warehouse,
    files: DataFrame,
    layout: RecordLayout = AUDIT_LAYOUT,
    sender: UploadMetadata = UploadMetadata(),
) -> None:
    """Stage and register each new CSV export, and emit its batch-loaded event.

    A file that can't be fully read is recorded as rejected, and none of its rows are staged.
    Each batch gets its own range of record ids, which increase in file order.
    """
    base_commits = warehouse.commits()
    new_files = warehouse.unseen(
        files.filter(EXPORTS.matches()), ["file_id"], DATASETS, REJECTED_FILES
    )
    exports = CsvFiles.read(
        new_files.fillna({"uploaded_by": sender.uploaded_by})
    ).checkpointed()
    if exports.blocks.filter("leads").isEmpty():
        return
    batches = with_file_lineage(exports.accepted())
    batches_with_ids = assign_record_id_ranges(
        batches, _next_record_id(warehouse, layout)
    )
    with warehouse.commit(base_commits, builds_on=[DATASETS]) as commit:
        commit.append(REJECTED_FILES, exports.rejected())
        registered = _register_datasets(
            commit, build_registry_rows(batches_with_ids, layout, sender.region)
        )
        id_offsets = broadcast_if_small(registered.select("file_id", "first_record_id"))
        records = lookup_join(
            exports.records(layout.columns), id_offsets, ["file_id"]
        ).withColumn("record_id", F.col("first_record_id") + F.col("record_no") - 1)
        commit.append(staging_table(layout), with_file_lineage(records))


def ingest_table(
    warehouse: Warehouse,
    name: str,
    loader: SourceLoader,
    key: str,
    layout: RecordLayout | None = None,
    sender: UploadMetadata = UploadMetadata(),
    loaded_at: datetime | None = None,
) -> DataFrame:
    """Stage a typed table as one batch of string columns and return the batch's staged rows.

    Without a `layout`, the source gets its own staging table. Columns that aren't in the layout,
    or that collide with reserved staging columns, are stored in `other_columns`. Batch and record
    ids are derived from the table name and content, so reloading an unchanged table is a no-op
    and a changed table becomes a new batch.
    """
    row_count, columns_count, status = inspect_source(name, loader, key)
    if status != ACCEPTED:
        raise InvalidSourceError(f"{name} can't be loaded with the key {key}: {status}")
    base_commits = warehouse.commits()
    source_df = cast_to_strings(loader())
    data_columns = tuple(
        column for column in source_df.columns if column.lower() not in STAGING_COLUMNS
    )
    layout = layout or RecordLayout(name.replace(".", "_"), key, data_columns)
    staging = staging_table(layout)
    datasets = warehouse.read(DATASETS)

    # A table that is definitely new must be sorted anyway, so compute its id from the sorted copy.
    is_possible_duplicate = (F.col("source_file") == TABLE_SCHEME + name) & (
        F.col("records_loaded") == row_count
    )
    numbered_df = (
        _add_row_numbers(source_df)
        if datasets.filter(is_possible_duplicate).isEmpty()
        else None
    )
    content_df = (
        source_df
        if numbered_df is None
        else numbered_df.drop("_number").toDF(*source_df.columns)
    )
    batch_id = _compute_batch_id(name, content_df)

    if datasets.filter(F.col("batch_id") == batch_id).isEmpty():
        numbered_df = (
            _add_row_numbers(source_df) if numbered_df is None else numbered_df
        )
        lineage = {
            "batch_id": F.lit(batch_id),
            "loaded_at": F.lit(loaded_at or datetime.now(timezone.utc)),
            "source_file": F.lit(TABLE_SCHEME + name),
        }
        batch_metadata = {
            "records_loaded": F.lit(row_count),
            "columns_count": F.lit(columns_count),
            "uploaded_by": F.lit(sender.uploaded_by),
            "first_record_id": F.lit(_next_record_id(warehouse, layout)),
        }
        batch = warehouse.spark.range(1, numPartitions=1).withColumns(
            lineage | batch_metadata
        )
        records = _conform_to_layout(
            numbered_df, source_df.columns, layout, batch_metadata["first_record_id"]
        )
        with warehouse.commit(base_commits, builds_on=[DATASETS]) as commit:
            commit.append(staging, records.withColumns(lineage))
            _register_datasets(
                commit, build_registry_rows(batch, layout, sender.region)
            )
    return warehouse.read(staging).filter(F.col("batch_id") == batch_id)


def register_staged_batches(
    warehouse: Warehouse, layout: RecordLayout = AUDIT_LAYOUT
) -> None:
    """Backfill registry rows for batches that were staged outside the ingestion jobs."""
    registry_rows = build_registry_from_staging(
        warehouse.read(staging_table(layout)), layout
    )
    warehouse.append_new(DATASETS, registry_rows, ["batch_id"])


def staged_records(
    warehouse: Warehouse, batches: DataFrame, layout: RecordLayout = AUDIT_LAYOUT
) -> DataFrame:
    """Read staging prefiltered to the given batches, skipping the files of other loads."""
    pruned_df = warehouse.read_near(
        staging_table(layout), DATASETS, batches.select("batch_id")
    )
    return prefilter_by_keys(pruned_df, batches, "batch_id")


def get_latest_staged_batch_id(
    warehouse: Warehouse, layout: RecordLayout = AUDIT_LAYOUT
) -> str | None:
    """Return the id of the most recently loaded batch, or None if staging is empty."""
    non_empty_datasets = warehouse.read(DATASETS).filter(
        (F.col("staging_table") == layout.staging_table) & (F.col("records_loaded") > 0)
    )
    latest_batch = get_active_dataset(non_empty_datasets).select("batch_id")
    return get_latest_batch_id(
        warehouse.read_near(staging_table(layout), DATASETS, latest_batch)
    )


def build_ingestion_report(warehouse: Warehouse) -> DataFrame:
    """Return one row per processed CSV export, with its registry entry or rejection reason."""
    rejected_files = warehouse.read(REJECTED_FILES).filter(EXPORTS.matches())
    rejected_rows = rejected_files.select(
        "file_id",
        file_name("path").alias("dataset_name"),
        F.col("path").alias("source_file"),
        "uploaded_by",
        F.col("arrived_at").alias("uploaded_at"),
        F.lit(REJECTED).alias("status"),
        "reason",
    )
    return union_all(
        [warehouse.read(DATASETS).filter("file_id IS NOT NULL"), rejected_rows]
    )


def _register_datasets(commit: Commit, datasets: DataFrame) -> DataFrame:
    commit.append(DATASETS, datasets)
    registered = commit.written(DATASETS)
    commit.append(EVENTS, build_batch_loaded_events(registered))
    return registered


def _next_record_id(warehouse: Warehouse, layout: RecordLayout) -> int:
    """Return the next unassigned record id, scanning staging only if the registry has no ids."""
    matches_layout = F.col("staging_table") == layout.staging_table
    range_end = F.when(
        matches_layout, F.col("first_record_id") + F.col("records_loaded")
    )
    for table, next_id_col in [
        (DATASETS, range_end),
        (staging_table(layout), F.col("record_id") + 1),
    ]:
        if warehouse.has(table) and (
            next_id := warehouse.read(table).agg(F.max(next_id_col)).first()[0]
        ):
            return next_id
    return 1


def _compute_batch_id(name: str, df: DataFrame) -> str:
    """Compute a batch id from the sum of the row hashes, so it is independent of row order."""
    row_hash = F.xxhash64(F.to_json(F.struct("*"))).cast("decimal(28,0)")
    return df.agg(
        stable_id("batch", F.lit(name), F.count("*"), F.sum(row_hash))
    ).first()[0]


def _add_row_numbers(df: DataFrame) -> DataFrame:
    """Return a checkpoint of `df` with positional column names and a 1-based `_number` column.

    Rows are sorted by content, so the numbering doesn't depend on read order. Sorting by column
    values rather than by a hash keeps similar rows together, which improves compression.
    """
    # Use positional names, since source columns could collide with the ones added here.
    positional_names = [f"_{index}" for index in range(len(df.columns))]
    # Salt with the partition id to spread duplicate rows across tasks. Their relative order
    # doesn't affect the result.
    salted_df = df.toDF(*positional_names).withColumn("_origin", F.spark_partition_id())
    return number_rows(salted_df, salted_df.columns, "_number").drop("_origin")


def _conform_to_layout(
    numbered_df: DataFrame, columns: list[str], layout: RecordLayout, first_id: Column
) -> DataFrame:
    """Add `record_id` to `_add_row_numbers` output and move extra columns to `other_columns`."""
    positional_names = dict(zip(columns, numbered_df.columns))
    extra_columns = [
        column for column in positional_names if column not in layout.columns
    ]
    extra_map = (
        F.map_from_arrays(
            F.lit(extra_columns), F.array(*map(positional_names.get, extra_columns))
        )
        if extra_columns
        else None
    )
    conformed_df = numbered_df.select(
        *(
            F.col(name).alias(column)
            for column, name in positional_names.items()
            if column not in extra_columns
        ),
        F.lit(extra_map).alias("other_columns"),
        "_number",
    )
    return conformed_df.withColumn("record_id", F.col("_number") + first_id - 1)
