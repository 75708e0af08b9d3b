"""Read and write WARC files without loading whole files into memory or shuffling their contents.

Spark reads files as fragments delimited by "WARC/" and groups them into input splits. Each task
reassembles its fragments into records using their Content-Length. A split can end mid-record only
if that record itself contains "WARC/". A first pass over uncompressed files finds these rare
splits, and only they and their successors are shuffled to be merged. A gzipped file isn't
splittable and is streamed by a single task.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from auditloom.llm.arrays import Batches, pieces
from auditloom.llm.corpus import attach, is_broadcastable, stored
from auditloom.llm.warc_records import BLANK_LINE, HEADER_TERMINATOR

_MAGIC = b"WARC/"
_VERSION_PATTERN = re.compile(rb"WARC/[0-9]+\.[0-9]+[ \t]*\r?\n")
_CONTENT_LENGTH_PATTERN = re.compile(
    rb"\ncontent-length:[ \t]*([0-9]{1,19})\b", re.IGNORECASE
)
_BATCH_BYTES = 2**22

# Maximum size of a single value in a Spark row.
_MAX_VALUE_BYTES = 2**31 - 1

_MIN_PARTITIONS_CONF = "spark.sql.files.minPartitionNum"

_SPLIT_COLUMNS = ("file", "split")
_RECORDS_SCHEMA = "file string, record binary"
_SPLIT_ENDINGS_SCHEMA = "file string, split bigint, unfinished boolean"


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Read plain or gzipped WARC files into one row per record: `file` and the `record` bytes.

    Bytes outside any record are returned as separate rows for `derive_records` to report. So is a
    record shorter than its Content-Length; the records after it are still read.
    """
    fragments = _read_fragments(spark, path)
    if all(name.endswith(".gz") for name in fragments.inputFiles()):
        return fragments.mapInArrow(_assemble_records, _RECORDS_SCHEMA)
    chains = _find_split_chains(fragments.filter("split_bytes < file_bytes"))
    if chains.isEmpty():
        return fragments.mapInArrow(_assemble_records, _RECORDS_SCHEMA)
    if not is_broadcastable(chains):
        return _merge_split_chains(fragments, chains, "left").mapInArrow(
            _assemble_records, _RECORDS_SCHEMA
        )
    # Only a broadcast join preserves the fragment order of the unchained splits.
    unchained_fragments = fragments.join(
        F.broadcast(chains), list(_SPLIT_COLUMNS), "left_anti"
    )
    chained_records = _merge_split_chains(fragments, chains).mapInArrow(
        _assemble_records, _RECORDS_SCHEMA
    )
    return unchained_fragments.mapInArrow(_assemble_records, _RECORDS_SCHEMA).union(
        chained_records
    )


def write_archives(
    records: DataFrame, output_dir: str, compression: str = "gzip"
) -> None:
    """Write the non-null values of `record` to a new directory, as one WARC file per task."""
    content = records.filter("record IS NOT NULL").select(
        F.col("record").cast("string")
    )
    content.write.text(output_dir, compression=compression, lineSep=BLANK_LINE.decode())


def _read_fragments(spark: SparkSession, path: str) -> DataFrame:
    """Read files as fragments delimited by "WARC/", with the same input splits in every pass.

    Spark sizes splits from the current configuration and executors, so the files are read in a
    separate session that pins both the configuration and the parallelism.
    """
    reader_session = spark.newSession()
    conf = {
        _MIN_PARTITIONS_CONF: str(spark.sparkContext.defaultParallelism),
        **spark.conf.getAll,
    }
    for key, value in conf.items() - reader_session.conf.getAll.items():
        reader_session.conf.set(key, value)
    fragments = reader_session.read.text(path, lineSep=_MAGIC.decode()).select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("split"),
        F.col("_metadata.file_block_length").alias("split_bytes"),
        F.col("_metadata.file_size").alias("file_bytes"),
        F.col("value").cast("binary"),
    )
    # Rebind to the caller's session: a union uses the session of its left side.
    return spark.createDataFrame([], fragments.schema).limit(0).union(fragments)


def _find_split_chains(fragments: DataFrame) -> DataFrame:
    """Find the splits that must be read together, with `chain` set to each group's first split.

    A chain that ends mid-record is merged with the next one and checked again.
    """
    file_window = Window.partitionBy("file").orderBy("split")
    is_continuation = F.lag("unfinished").over(file_window) | (
        F.lag("chain").over(file_window) == F.col("chain")
    )
    chain_start = F.max(
        F.when(~F.col("follows").eqNullSafe(True), F.col("split"))
    ).over(file_window)
    chain_length = F.count("*").over(Window.partitionBy("file", "chain"))

    splits = fragments.mapInArrow(
        _detect_incomplete_splits, _SPLIT_ENDINGS_SCHEMA
    ).withColumn("chain", F.col("split"))
    while True:
        flagged = splits.select(
            *_SPLIT_COLUMNS,
            F.col("chain").alias("before"),
            is_continuation.alias("follows"),
        )
        splits = stored(
            flagged.withColumn("chain", chain_start).withColumn("length", chain_length)
        )
        chains = splits.filter("length > 1").select(*_SPLIT_COLUMNS, "chain")
        if splits.filter("chain != before").isEmpty():
            return chains
        endings = _merge_split_chains(fragments, chains).mapInArrow(
            _detect_incomplete_splits, _SPLIT_ENDINGS_SCHEMA
        )
        splits = splits.join(
            endings.withColumnRenamed("split", "chain"), ["file", "chain"], "left"
        )


def _merge_split_chains(
    fragments: DataFrame, chains: DataFrame, how: str = "inner"
) -> DataFrame:
    """Merge each chain into a single logical split, preserving fragment order."""
    numbered = fragments.withColumn("number", F.monotonically_increasing_id())
    joined = attach(numbered, chains, _SPLIT_COLUMNS, how).withColumn(
        "chain", F.coalesce("chain", "split")
    )
    partitioned = joined.repartition("file", "chain")
    ordered = partitioned.sortWithinPartitions("file", "chain", "split", "number")
    return ordered.select("file", F.col("chain").alias("split"), "value")


def _detect_incomplete_splits(batches: Batches) -> Batches:
    for file, split, fragments in _iter_splits(batches):
        is_incomplete = any(is_truncated for _, is_truncated in _records(fragments))
        yield pa.record_batch(
            {"file": [file], "split": [split], "unfinished": [is_incomplete]}
        )


def _assemble_records(batches: Batches) -> Batches:
    rows, buffered_bytes = [], 0
    for file, _, fragments in _iter_splits(batches):
        for record, _ in _records(fragments):
            rows.append({"file": file, "record": record})
            buffered_bytes += len(record)
            if buffered_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows)
                rows, buffered_bytes = [], 0
    if rows:
        yield pa.RecordBatch.from_pylist(rows)


def _iter_splits(batches: Batches) -> Iterator[tuple[str, int, Iterator[bytes]]]:
    """Yield each split's file, offset and fragments, with the "WARC/" delimiter restored."""
    rows = (
        row
        for batch in pieces(batches, "value")
        for row in zip(
            *(batch[name].to_pylist() for name in (*_SPLIT_COLUMNS, "value"))
        )
    )
    for (file, split), split_rows in groupby(rows, itemgetter(0, 1)):
        fragments = (
            _MAGIC + row[2] if split or i else row[2]
            for i, row in enumerate(split_rows)
        )
        yield file, split, filter(bytes.strip, fragments)


def _records(fragments: Iterator[bytes]) -> Iterator[tuple[bytes, bool]]:
    """Yield each record or run of non-record bytes, and whether the input ended mid-record."""
    pushback: list[bytes] = []

    def next_fragment() -> bytes | None:
        return pushback.pop() if pushback else next(fragments, None)

    while first := next_fragment():
        record, lookahead = bytearray(first), []
        while (end := _get_declared_end_offset(record)) > len(record) and (
            fragment := next_fragment()
        ):
            record += fragment
            lookahead.append(fragment)
        is_truncated = end > len(record)
        remainder = bytes(record[end:])
        if lookahead and (
            is_truncated or (remainder.strip() and not remainder.startswith(BLANK_LINE))
        ):
            # Content-Length doesn't match a record boundary, so parse the lookahead separately.
            pushback += reversed(lookahead)
            yield first, is_truncated
            continue
        yield bytes(record[:end]), is_truncated
        if remainder.strip():
            yield remainder, False


def _get_declared_end_offset(record: bytearray) -> int:
    """Return the end offset implied by the header, or the buffer's end if it has no valid length.

    If the header is incomplete, the offset is past the buffer's end, so the caller reads more.
    """
    if not _VERSION_PATTERN.match(record):
        return len(record)
    terminator = HEADER_TERMINATOR.search(record)
    if not terminator:
        return len(record) + 1
    length_match = _CONTENT_LENGTH_PATTERN.search(record, 0, terminator.start())
    has_valid_length = length_match and int(length_match[1]) <= _MAX_VALUE_BYTES
    return terminator.end() + int(length_match[1]) if has_valid_length else len(record)
