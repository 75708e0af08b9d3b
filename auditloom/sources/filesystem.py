"""Hadoop FileSystem helpers for operations that Spark's readers and writers don't provide."""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamReader

# Maximum number of files per micro-batch when a stream processes a backlog.
FILES_PER_TRIGGER = 1000


class ListedFile(NamedTuple):
    """A file's fully qualified path, size in bytes and modification time in epoch milliseconds."""

    uri: str
    length: int
    modified: int


def create_file_stream_reader(spark: SparkSession) -> DataStreamReader:
    """Create a file stream reader that, unlike Spark's default, doesn't skip old files."""
    return spark.readStream.options(
        maxFileAge="36500d", maxFilesPerTrigger=FILES_PER_TRIGGER
    )


def list_files_recursive(spark: SparkSession, folder: str) -> Iterator[ListedFile]:
    """Yield every file under a directory, including those that Spark's own listing skips."""
    filesystem, path = _get_filesystem_and_path(spark, folder)
    if not filesystem.exists(path):
        return
    commons = spark._jvm.org.apache.commons
    iterator_utils = commons.collections4.IteratorUtils
    statuses = iterator_utils.toList(
        iterator_utils.getIterator(filesystem.listStatus(path))
    )

    def fetch_values(getter: str) -> list[str]:
        # Fetch a single joined string, since thousands of Py4J round trips take seconds.
        transformer = commons.collections4.TransformerUtils.invokerTransformer(getter)
        values = commons.collections4.CollectionUtils.collect(statuses, transformer)
        return list(
            filter(None, commons.lang3.StringUtils.join(values, "\0\0").split("\0"))
        )

    getters = "isDirectory", "getPath", "getLen", "getModificationTime"
    for is_dir, uri, length, modified in zip(*map(fetch_values, getters)):
        if is_dir == "true":
            yield from list_files_recursive(spark, uri)
        else:
            yield ListedFile(uri, int(length), int(modified))


def copy_file(spark: SparkSession, source: str, target: str) -> str:
    """Copy a file without overwriting, and return the fully qualified target path."""
    hadoop_conf = spark._jsc.hadoopConfiguration()
    copy_args = *_get_filesystem_and_path(spark, source), *_get_filesystem_and_path(
        spark, target
    )
    spark._jvm.org.apache.hadoop.fs.FileUtil.copy(*copy_args, False, False, hadoop_conf)
    return qualify_path(spark, target)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a directory's non-hidden entries; empty if it doesn't exist."""
    filesystem, path = _get_filesystem_and_path(spark, folder)
    if not filesystem.exists(path):
        return []
    # Fetch a single joined string, since thousands of Py4J round trips take seconds.
    paths = spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
        filesystem.listStatus(path)
    )
    listing = spark._jvm.scala.Predef.genericWrapArray(paths).mkString("\0")
    names = (entry.rpartition("/")[2] for entry in listing.split("\0"))
    return sorted(name for name in names if name and not name.startswith(("_", ".")))


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified path, in the form Spark uses to report file paths."""
    filesystem, path = _get_filesystem_and_path(spark, location)
    return filesystem.makeQualified(path).toString()


def literal_pattern(path: str) -> str:
    """Escape glob characters in a path, since Spark's readers treat every path as a glob."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def ensure_dir(spark: SparkSession, folder: str) -> None:
    """Create a directory if it is missing, since a file stream's source directory must exist."""
    filesystem, path = _get_filesystem_and_path(spark, folder)
    filesystem.mkdirs(path)


def create_marker(spark: SparkSession, folder: str, name: str) -> None:
    """Create a marker file containing its own name, by writing a hidden file and renaming it."""
    filesystem, temp_path = _get_filesystem_and_path(spark, f"{folder}/_{name}")
    stream = filesystem.create(temp_path, False)
    try:
        stream.write(name.encode())
    finally:
        stream.close()
    if not filesystem.rename(
        temp_path, _get_filesystem_and_path(spark, f"{folder}/{name}")[1]
    ):
        raise OSError(f"can't create {folder}/{name}")


def _get_filesystem_and_path(spark: SparkSession, location: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
