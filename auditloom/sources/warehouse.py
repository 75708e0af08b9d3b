"""A directory of Parquet tables with atomic multi-table commits.

Every write goes to a new directory, ``<table>/commit=<id>``. Once all of a job's writes have
succeeded, it creates the marker file ``commits/<id>``, and readers only see directories that have
a marker. Data is never moved, overwritten or deleted, so commits are also atomic on object stores
and earlier versions stay readable. Run one instance of a given job at a time. Different jobs may
run concurrently: if their writes conflict, the one that commits later fails.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Collection, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import Future
from contextlib import contextmanager

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from auditloom.functions.clock import to_utc_date
from auditloom.functions.columns import quoted
from auditloom.operators.relational import (
    collect_bounded,
    last_per_group,
    lookup_join,
    union_all,
)
from auditloom.session import TaskSubmitter, checkpoint, concurrently
from auditloom.sources.filesystem import (
    create_marker,
    create_file_stream_reader,
    list_names,
    ensure_dir,
)
from auditloom.sources.tables import TABLES_BY_NAME, REPORT_CATALOG, Table

_COMMIT_DIR_PREFIX = "commit="

# Marks a directory as a full table snapshot that supersedes all earlier directories.
_SNAPSHOT_SUFFIX = "-whole"

# The commit that first wrote a row. Taken from the directory name, and stored here on compaction.
_ORIGIN_COMMIT_COLUMN = "origin_commit"


class ConcurrentWriteError(RuntimeError):
    """Another job modified a table this job depends on. Nothing was committed; retry the job."""


class Warehouse:
    """Read and write the tables under `root`.

    `attached` maps table names to external Parquet data, which is the table's initial content and
    is never modified. `downstream` restricts the tables that impact mappings and existence rules
    may reference; it defaults to the report catalog and all stored or attached tables.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        attached: Mapping[str, str] | None = None,
        downstream: Collection[str] | None = None,
    ):
        self.spark = spark
        self.root = root.rstrip("/")
        self._attached = dict(attached or {})
        self._downstream = downstream
        self._listeners: dict[str, Callable[[], None]] = {}

    def commits(self) -> list[str]:
        """Return all commit IDs, oldest first."""
        return list_names(self.spark, f"{self.root}/commits")

    def has(self, table: Table) -> bool:
        """Return whether the table has been attached or written."""
        return table.name in self._attached or bool(
            self._directories(table, self.commits())
        )

    def read(self, table: Table, as_of: str | None = None) -> DataFrame:
        """Read the table at the latest commit or at `as_of`. Later commits are not visible."""
        return self._read(
            table, [c for c in self.commits() if as_of is None or c <= as_of]
        )

    def downstream_names(self) -> list[str]:
        """Return the names of the tables that mappings and existence rules can reference."""
        if self._downstream is not None:
            return sorted(self._downstream)
        stored_names = set(list_names(self.spark, self.root)) - {"commits", "progress"}
        return sorted({REPORT_CATALOG.name, *stored_names, *self._attached})

    def open(self, name: str) -> DataFrame:
        """Read a table by name, inferring its schema if the library does not declare it."""
        if name in TABLES_BY_NAME:
            return self.read(TABLES_BY_NAME[name])
        directories = self._directories(Table(name, {}), self.commits())
        location = (
            f"{self.root}/{name}/{directories[-1]}"
            if directories
            else self._attached[name]
        )
        columns = dict(
            self.spark.read.parquet(location).drop(_ORIGIN_COMMIT_COLUMN).dtypes
        )
        return self.read(Table(name, columns))

    def read_near(self, table: Table, index: Table, keys: DataFrame) -> DataFrame:
        """Read a superset of the table's rows for `keys`, pruning unrelated commits.

        `index` is a small table, written in the same commits, that lists the keys of each commit.
        Indexed commits that contain none of `keys` are skipped to avoid scanning the full history.
        """
        commits = self.commits()
        active_dirs = _get_dirs_since_last_snapshot(self._directories(table, commits))
        indexed_dirs = set(active_dirs) & set(self._directories(index, commits))
        if len(indexed_dirs) > 1:
            matched_df = self._read(_with_origin_column(index), commits).join(
                keys, keys.columns, "left_semi"
            )
            origins_df = matched_df.select(_ORIGIN_COMMIT_COLUMN).distinct()
            origins = collect_bounded(origins_df, len(commits) + 1, "commits")
            matched_dirs = {f"{_COMMIT_DIR_PREFIX}{origin}" for (origin,) in origins}
            # An overwritten index no longer records which commit each key came from.
            if not any(name.endswith(_SNAPSHOT_SUFFIX) for name in matched_dirs):
                pruned_dirs = indexed_dirs - matched_dirs
                commits = [
                    commit
                    for commit in commits
                    if f"{_COMMIT_DIR_PREFIX}{commit}" not in pruned_dirs
                ]
        return self._read(table, commits)

    def read_added(self, table: Table, commits: Collection[str]) -> DataFrame:
        """Read only the rows that the given commits wrote to the table."""
        return self._scan(table, self._directories(table, commits)).drop("commit")

    def read_appended(self, table: Table, commits: Collection[str]) -> DataFrame:
        """Read the rows appended by the given commits, excluding compactions and overwrites."""
        append_dirs = [
            d
            for d in self._directories(table, commits)
            if not d.endswith(_SNAPSHOT_SUFFIX)
        ]
        return self._scan(table, append_dirs).drop("commit")

    def unseen(self, df: DataFrame, keys: Sequence[str], *tables: Table) -> DataFrame:
        """Return the rows whose keys are in none of the tables, so that jobs can be idempotent."""
        key_dfs = [
            self.read(table).select(*keys) for table in tables if self.has(table)
        ]
        return lookup_join(df, union_all(key_dfs), keys, "left_anti") if key_dfs else df

    @contextmanager
    def commit(
        self,
        base_commits: Collection[str] | None = None,
        builds_on: Sequence[Table] = (),
    ) -> Iterator[Commit]:
        """Group writes into an atomic commit, published on exit unless the block or a write fails.

        `base_commits` lists the commits that existed before the job read its input, and defaults to
        the current ones. Raises `ConcurrentWriteError` if a later commit wrote to a table that this
        one overwrites or lists in `builds_on`, or overwrote a table that this one appends to.
        """
        current_commits = self.commits()
        commit_id = f"{len(current_commits) + 1:010d}-{uuid.uuid4().hex[:12]}"
        with concurrently(self.spark) as submit:
            commit = Commit(self, commit_id, submit)
            yield commit
        if new_commits := set(self.commits()) - set(
            current_commits if base_commits is None else base_commits
        ):
            for table, exclusive in [
                *commit.claims,
                *((table, True) for table in builds_on),
            ]:
                if any(
                    exclusive or d.endswith(_SNAPSHOT_SUFFIX)
                    for d in self._directories(table, new_commits)
                ):
                    raise ConcurrentWriteError(
                        f"{table.name} was changed by another job meanwhile"
                    )
        create_marker(self.spark, f"{self.root}/commits", commit_id)
        for listener in self._listeners.values():
            listener()

    def append(self, table: Table, df: DataFrame) -> None:
        """Run `Commit.append` in its own commit."""
        with self.commit() as commit:
            commit.append(table, df)

    def append_new(self, table: Table, df: DataFrame, keys: Sequence[str]) -> None:
        """Append only rows with new keys. Skip the write if the table exists and none are new."""
        if self.has(table):
            df = checkpoint(self.unseen(df, keys, table))
            if df.isEmpty():
                return
        self.append(table, df)

    def replace(self, table: Table, df: DataFrame) -> None:
        """Run `Commit.replace` in its own commit."""
        with self.commit() as commit:
            commit.replace(table, df)

    def create(self, *tables: Table) -> None:
        """Create any missing tables as empty tables with their declared schemas."""
        missing_tables = [table for table in tables if not self.has(table)]
        if missing_tables:
            with self.commit() as commit:
                for table in missing_tables:
                    commit.append(table, self.read(table))

    def compact(self, table: Table) -> None:
        """Compact a table's small commits into one snapshot, clustered by `sorted_by`."""
        base_commits, table = self.commits(), _with_origin_column(table)
        df = self._read(table, base_commits)
        if table.sorted_by:
            # Salt with a row hash to spread a large batch or run across several files.
            hashable_columns = (
                name
                for name, dtype in table.columns.items()
                if not dtype.startswith("map")
            )
            df = df.repartitionByRange(
                *table.sorted_by, F.hash(*map(quoted, hashable_columns))
            )
        with self.commit(base_commits) as commit:
            commit.replace(table, df if table.sorted_by else df.hint("rebalance"))

    def after_each_commit(self, name: str, listener: Callable[[], None]) -> None:
        """Register a listener for commits made by this instance. Reusing a name replaces it."""
        self._listeners[name] = listener

    def watch_commits(self, max_per_trigger: int) -> DataFrame:
        """Return a stream of `commit_id` values, at most `max_per_trigger` per micro-batch."""
        ensure_dir(self.spark, f"{self.root}/commits")
        reader = create_file_stream_reader(self.spark).option(
            "maxFilesPerTrigger", max_per_trigger
        )
        return reader.text(f"{self.root}/commits").toDF("commit_id")

    def progress_folder(self, stream_name: str) -> str:
        """Return the checkpoint location for a stream that writes to this warehouse."""
        return f"{self.root}/progress/{stream_name}"

    def _read(self, table: Table, commits: Collection[str]) -> DataFrame:
        directories = self._directories(table, commits)
        if table.name in self._attached and not any(
            d.endswith(_SNAPSHOT_SUFFIX) for d in directories
        ):
            base_df = table.read(self.spark, self._attached[table.name])
            delta_dirs = directories
        else:
            active_dirs = _get_dirs_since_last_snapshot(directories)
            base_df = self._scan(table, active_dirs[:1]).drop("commit")
            delta_dirs = active_dirs[1:]
        if not delta_dirs:
            return base_df
        delta_df = self._scan(table, delta_dirs)
        if table.key:
            base_df = base_df.join(delta_df, list(table.key), "left_anti")
            delta_df = (
                last_per_group(delta_df, table.key, ["commit"])
                if len(delta_dirs) > 1
                else delta_df
            )
        return union_all([base_df, delta_df.drop("commit")])

    def _directories(self, table: Table, commits: Collection[str]) -> list[str]:
        commit_ids = set(commits)
        names = list_names(self.spark, f"{self.root}/{table.name}")
        return [
            n
            for n in names
            if n.removeprefix(_COMMIT_DIR_PREFIX).removesuffix(_SNAPSHOT_SUFFIX)
            in commit_ids
        ]

    def _scan(self, table: Table, directories: list[str]) -> DataFrame:
        if not directories:
            return (
                table.conform(self.spark.range(0))
                .withColumn("commit", F.lit(""))
                .limit(0)
            )
        table_path = f"{self.root}/{table.name}"
        partition_ddl = ", day date" if table.daily_by else ""
        reader = self.spark.read.schema(f"{table.schema}, commit string{partition_ddl}")
        df = reader.option("basePath", table_path).parquet(
            *(f"{table_path}/{d}" for d in directories)
        )
        if _ORIGIN_COMMIT_COLUMN in table.columns:
            df = df.withColumn(
                _ORIGIN_COMMIT_COLUMN, F.coalesce(_ORIGIN_COMMIT_COLUMN, "commit")
            )
        return df


def _get_dirs_since_last_snapshot(directories: list[str]) -> list[str]:
    snapshot_indices = [
        i for i, name in enumerate(directories) if name.endswith(_SNAPSHOT_SUFFIX)
    ]
    return directories[max(snapshot_indices, default=0) :]


def _with_origin_column(table: Table) -> Table:
    return table.with_columns({_ORIGIN_COMMIT_COLUMN: "string"})


class Commit:
    """The writes of one transaction, run concurrently. Each table can be written only once."""

    def __init__(self, warehouse: Warehouse, commit_id: str, start: TaskSubmitter):
        self.id = commit_id
        # The write set for conflict detection: each table written, and whether it was overwritten.
        self.claims: list[tuple[Table, bool]] = []
        self._warehouse = warehouse
        self._start = start
        self._writes: dict[str, Future] = {}

    def append(self, table: Table, df: DataFrame) -> None:
        """Append rows. For a keyed table this is an upsert, and keys must be unique in `df`."""
        self.append_in_turn(table, [df])

    def append_in_turn(self, table: Table, dfs: Iterable[DataFrame]) -> None:
        """Append DataFrames sequentially, so that their broadcasts are not all needed at once."""
        self._write(table, dfs, f"{_COMMIT_DIR_PREFIX}{self.id}")

    def replace(self, table: Table, df: DataFrame) -> None:
        """Overwrite the table's contents with `df`."""
        self._write(table, [df], f"{_COMMIT_DIR_PREFIX}{self.id}{_SNAPSHOT_SUFFIX}")

    def written(self, table: Table) -> DataFrame:
        """Wait for the table's write to finish and read it back to avoid recomputing it."""
        self._writes[table.name].result()
        return self._warehouse.read_added(table, [self.id])

    def _write(self, table: Table, dfs: Iterable[DataFrame], directory: str) -> None:
        if table.name in self._writes:
            raise ValueError(f"this commit has already written to {table.name}")
        is_snapshot = directory.endswith(_SNAPSHOT_SUFFIX)
        self.claims.append((table, is_snapshot))
        first_writer, *remaining_writers = (
            self._writer(table, df, is_snapshot) for df in dfs
        )
        path = f"{self._warehouse.root}/{table.name}/{directory}"

        def write() -> None:
            first_writer.parquet(path)
            for writer in remaining_writers:
                writer.parquet(path, mode="append")

        self._writes[table.name] = self._start(write)

    @staticmethod
    def _writer(table: Table, df: DataFrame, is_snapshot: bool) -> DataFrameWriter:
        df = table.conform(df)
        partition_columns = ["day"] if table.daily_by else []
        if partition_columns:
            # Range partitioning by time yields few files per day but still splits skewed days.
            num_partitions = df.sparkSession.sparkContext.defaultParallelism
            df = df.repartitionByRange(
                num_partitions, table.daily_by, F.hash(*table.columns)
            )
            df = df.withColumn("day", to_utc_date(table.daily_by))
        if table.sorted_by and (is_snapshot or not table.sorted_late):
            df = df.sortWithinPartitions(*partition_columns, *table.sorted_by)
        return df.write.partitionBy(*partition_columns)
