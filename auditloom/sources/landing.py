"""Read files from the landing zone as batch or streaming DataFrames.

A location ending in ``.parquet`` is an archive: a table with one row per delivered file, which is
the best way to store millions of small files. Any other location is a directory of raw files.
Every file in it is ingested, including empty and hidden ones, and a file overwritten under the
same name is treated as a new delivery.

Both provide `file_id`, `path` (relative to the directory), `arrived_at`, `uploaded_by` and
`content`. A raw CSV file too large for a single column value has a `uri` instead of `content`.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from auditloom.operators.relational import collect_in_chunks, create_local_df, union_all
from auditloom.session import new_scratch_path
from auditloom.sources.filesystem import (
    copy_file,
    create_file_stream_reader,
    literal_pattern,
    qualify_path,
    list_files_recursive,
)
from auditloom.sources.tables import LANDING_FILES

MAX_WHOLE_FILE_BYTES = 64 * 2**20

# A backlog of raw files is read, and therefore committed, in batches of this size.
FILES_PER_DELIVERY = 5000

_LISTING_SCHEMA = "path string, uri string, length long, modified long"

# Spark's readers skip hidden files, and decompress files with a compression extension when
# reading by line. Such files are read from a copy whose name matches neither pattern.
_HIDDEN_FILE_PATTERN = re.compile(r"/[_.][^/]*\Z|\._COPYING_\Z")
_COMPRESSED_FILE_PATTERN = re.compile(
    r"\.(?:bz2|deflate|gz|gzip|lz4|snappy|zst|zstd)\Z", re.IGNORECASE
)


@dataclass(frozen=True)
class FileKind:
    """Selects the files under `folder` whose names end in `suffix` (case-insensitive)."""

    folder: str
    suffix: str = ""
    splittable: bool = True

    def matches(self) -> Column:
        """Return a predicate on `path` that matches files of this kind."""
        return F.col("path").startswith(f"{self.folder}/") & F.lower("path").endswith(
            self.suffix
        )


EXPORTS = FileKind("incoming", ".csv")
HANDBOOKS = FileKind("functional-docs", ".docx", splittable=False)


def get_lookup_file_kind(table_name: str) -> FileKind:
    """Return the `FileKind` for the files that make up the next version of a lookup table."""
    return FileKind(f"lookups/{table_name}")


def is_archive(location: str) -> bool:
    """Return whether the location is a Parquet archive rather than a directory of raw files."""
    return location.rstrip("/").endswith(".parquet")


def read_landing(spark: SparkSession, location: str, kind: FileKind) -> DataFrame:
    """Read the files of the given kind currently in a landing directory or archive."""
    if is_archive(location):
        return LANDING_FILES.read(spark, location).filter(kind.matches())
    batches = list(read_file_batches(list_files(spark, location, kind), kind))
    return union_all(batches or [create_local_df(spark, [], LANDING_FILES.schema)])


def read_archive_stream(
    spark: SparkSession, location: str, kind: FileKind
) -> DataFrame:
    """Stream files of the given kind as they arrive in an archive."""
    return (
        create_file_stream_reader(spark)
        .schema(LANDING_FILES.schema)
        .parquet(location)
        .filter(kind.matches())
    )


def list_files(spark: SparkSession, folder: str, kind: FileKind) -> DataFrame:
    """List the `file_id`, `path`, `uri` and metadata of matching files, without opening them."""
    root = qualify_path(spark, folder).rstrip("/")
    rows = [
        (file.uri[len(root) + 1 :], *file)
        for file in list_files_recursive(spark, f"{root}/{kind.folder}")
    ]
    return _add_file_metadata(create_local_df(spark, rows, _LISTING_SCHEMA)).filter(
        kind.matches()
    )


def read_file_batches(listing: DataFrame, kind: FileKind) -> Iterator[DataFrame]:
    """Read the files returned by `list_files`, oldest first, in batches of bounded size."""
    sorted_listing = listing.orderBy("modified", "path").select(
        "path", "uri", "length", "modified"
    )
    for chunk in collect_in_chunks(sorted_listing, FILES_PER_DELIVERY):
        yield _read_file_contents(listing.sparkSession, chunk, kind)


def _add_file_metadata(listing: DataFrame) -> DataFrame:
    arrived_at = F.timestamp_millis("modified")
    return listing.withColumns(
        {
            "file_id": F.xxhash64("path", arrived_at, "length"),
            "arrived_at": arrived_at,
            "uploaded_by": F.lit(None).cast("string"),
        }
    )


def _read_file_contents(
    spark: SparkSession, files: Sequence[Row], kind: FileKind
) -> DataFrame:
    whole_files, large_or_empty_files = [], []
    for path, uri, length, modified in files:
        is_large = kind.splittable and length > MAX_WHOLE_FILE_BYTES
        needs_copy = bool(
            length
            and (
                _HIDDEN_FILE_PATTERN.search(uri)
                or (is_large and _COMPRESSED_FILE_PATTERN.search(uri))
            )
        )
        readable_uri = (
            copy_file(spark, uri, new_scratch_path(spark, "file"))
            if needs_copy
            else uri
        )
        group = large_or_empty_files if is_large or not length else whole_files
        group.append((path, readable_uri, length, modified, needs_copy))

    def create_metadata_df(rows: list[tuple]) -> DataFrame:
        return _add_file_metadata(
            create_local_df(spark, rows, f"{_LISTING_SCHEMA}, copied boolean")
        )

    dfs = []
    if large_or_empty_files:
        is_empty = F.col("length") == 0
        content_cols = {
            "content": F.when(is_empty, b""),
            "uri": F.when(~is_empty, F.col("uri")),
        }
        dfs.append(
            create_metadata_df(large_or_empty_files)
            .withColumns(content_cols)
            .select(*LANDING_FILES.columns, "uri")
        )
    if whole_files:
        reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
        contents = reader.load([literal_pattern(uri) for _, uri, *_ in whole_files])
        matched_files = contents.withColumnRenamed("path", "uri").join(
            F.broadcast(create_metadata_df(whole_files)), ["uri", "length"]
        )
        # Skip files modified since they were listed; the next listing picks them up.
        unchanged_files = matched_files.filter(
            "copied OR modificationTime = arrived_at"
        )
        dfs.append(unchanged_files.select(*LANDING_FILES.columns))
    return union_all(dfs)
