"""Shared support for streaming stages: checkpoints, triggers and consuming warehouse events.

Spark retries interrupted micro-batches, and producers may send duplicates. Each handler therefore
skips data that is already in the warehouse and commits the rest atomically, which turns
at-least-once delivery into exactly-once results without dropping late data.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from auditloom.jobs.ingest import discover_new_files
from auditloom.operators.messages import events_to_messages, filter_by_topic
from auditloom.operators.relational import collect_bounded
from auditloom.session import default_settings
from auditloom.sources.filesystem import create_file_stream_reader
from auditloom.sources.landing import FileKind, is_archive, read_archive_stream
from auditloom.sources.tables import EVENTS, Table
from auditloom.sources.warehouse import Warehouse

MAX_COMMITS_PER_TRIGGER = 1000

BatchHandler = Callable[[DataFrame], None]


@dataclass(frozen=True)
class Stage:
    """A streaming DataFrame and its micro-batch handler, checkpointed under `name`.

    `settings` are Spark config defaults, applied only where the session does not set a value.
    """

    warehouse: Warehouse
    name: str
    stream: DataFrame
    handle: BatchHandler
    output_mode: str = "append"
    settings: dict[str, str] = field(default_factory=dict)

    def start(self, interval: str) -> StreamingQuery:
        """Start the query in the background, triggering every `interval` (e.g. ``"1 minute"``)."""
        return self._start(processingTime=interval)

    def catch_up(self) -> None:
        """Process all data that has arrived since the last checkpoint, then stop."""
        self._start(availableNow=True).awaitTermination()

    def _start(self, **trigger: object) -> StreamingQuery:
        writer = (
            self.stream.writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", self.warehouse.progress_folder(self.name))
            .foreachBatch(lambda batch_df, _: self.handle(batch_df))
            .trigger(**trigger)
        )
        # A query copies the session config on start, so the settings can be restored afterwards.
        with default_settings(self.warehouse.spark, self.settings):
            return writer.start()


class PollingStage(Stage):
    """A stage whose stream is only a timer. Its handler polls for input and tracks progress."""

    def catch_up(self) -> None:
        """Poll for new input once."""
        self.handle(self.stream)


def landing_stage(
    warehouse: Warehouse,
    name: str,
    landing_path: str,
    kind: FileKind,
    loaded_table: Table,
    handler: BatchHandler,
) -> Stage:
    """Build a stage for files of one kind that are neither in `loaded_table` nor rejected.

    Spark's file source reads each path only once and ignores empty and hidden files. A plain
    directory is therefore listed on every trigger, with files identified by path, time and size.
    """
    if is_archive(landing_path):
        return Stage(
            warehouse,
            name,
            read_archive_stream(warehouse.spark, landing_path, kind),
            handler,
        )

    def poll(_: DataFrame) -> None:
        for files_df in discover_new_files(warehouse, landing_path, kind, loaded_table):
            handler(files_df)

    rate_stream = warehouse.spark.readStream.format("rate").load()
    return PollingStage(warehouse, f"{name}-clock", rate_stream, poll)


def message_stage(
    warehouse: Warehouse,
    name: str,
    topic: str,
    messages: DataFrame | None,
    handler: BatchHandler,
) -> Stage:
    """Build a stage that consumes a topic from `messages` or, if None, from the events table."""
    if messages is not None:
        return Stage(warehouse, name, filter_by_topic(messages, topic), handler)

    # Stream commit markers rather than event files, so that an event is never processed before
    # its batch or run is visible.
    def handle_commits(commits_df: DataFrame) -> None:
        commit_ids = [
            row.commit_id
            for row in collect_bounded(commits_df, MAX_COMMITS_PER_TRIGGER, "commits")
        ]
        events_df = filter_by_topic(warehouse.read_appended(EVENTS, commit_ids), topic)
        if not events_df.isEmpty():
            handler(events_to_messages(events_df))

    commit_stream = warehouse.watch_commits(MAX_COMMITS_PER_TRIGGER)
    return Stage(warehouse, f"{name}-from-events", commit_stream, handle_commits)


def read_table_stream(spark: SparkSession, table: Table, path: str) -> DataFrame:
    """Stream the Parquet files that arrive in a directory, using the table's schema."""
    return create_file_stream_reader(spark).schema(table.schema).parquet(path)
