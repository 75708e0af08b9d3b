"""Read many CSV files with different schemas together.

Spark's CSV source matches columns across files by position, hides encoding errors and can't reject
a whole file, so the raw bytes are parsed with column expressions instead. A single pass validates
each file and splits it into blocks of complete records. A shuffle then deduplicates redelivered
files and redistributes the blocks, so that multiple tasks parse the fields of one file.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from auditloom.functions.columns import quoted
from auditloom.operators.relational import (
    broadcast_if_small,
    collect_in_chunks,
    with_pushdown_barrier,
    lookup_join,
    materialise_lookup,
    union_all,
)
from auditloom.session import checkpoint
from auditloom.sources.csv_form import (
    NULL_MARKERS,
    PREAMBLE_PATTERN,
    RECORD_PATTERN,
    has_unclosed_quote,
    parse_fields,
    build_record_pattern,
)
from auditloom.sources.csv_parts import split_into_parts

RECORDS_PER_BLOCK = 1000

_FILE_COLUMNS = ("file_id", "path", "arrived_at", "uploaded_by")
_MAX_LARGE_FILES_PER_BATCH = 10_000


@dataclass(frozen=True)
class CsvFiles:
    """Validated CSV files, with one row per block of records. `leads` flags one row per file.

    `in_parts` holds the blocks of large files, whose text is already checkpointed.
    """

    whole: DataFrame
    in_parts: Sequence[DataFrame] = ()

    @classmethod
    def read(cls, files: DataFrame) -> CsvFiles:
        """Validate landing files and split them into blocks, deduplicating by `file_id`."""
        if "uri" not in files.columns:
            return cls(_split_into_blocks(files))
        large_files = materialise_lookup(
            files.filter("uri IS NOT NULL").select(*_FILE_COLUMNS, "uri").distinct()
        )
        chunks = collect_in_chunks(
            large_files.select("uri"), _MAX_LARGE_FILES_PER_BATCH
        )
        large_file_blocks = [
            _split_large_files_into_blocks(large_files, chunk) for chunk in chunks
        ]
        return cls(_split_into_blocks(files.filter("uri IS NULL")), large_file_blocks)

    @property
    def blocks(self) -> DataFrame:
        """The blocks of all files."""
        return union_all([self.whole, *self.in_parts])

    def checkpointed(self) -> CsvFiles:
        """Return a checkpointed copy, so that reusing the files doesn't validate them again."""
        return CsvFiles(checkpoint(self.whole), self.in_parts)

    def accepted(self) -> DataFrame:
        """Return one row per valid file, with its `records_loaded` and `columns_count`."""
        return self.blocks.filter("leads AND reason IS NULL").select(
            *_FILE_COLUMNS,
            F.col("records").alias("records_loaded"),
            F.array_size("header").cast("bigint").alias("columns_count"),
        )

    def rejected(self) -> DataFrame:
        """Return one row per invalid file, with the rejection `reason`."""
        return self.blocks.filter("leads AND reason IS NOT NULL").select(
            *_FILE_COLUMNS, "reason"
        )

    def records(self, columns: Sequence[str]) -> DataFrame:
        """Return one row per record of the accepted files, numbered per file by `record_no`.

        `columns` are matched by exact header name, using the first occurrence of a duplicate name.
        Missing columns, missing trailing fields and null markers become null. Any extra columns
        in a file are kept in the `other_columns` map.
        """

        def header_indices(names: Column) -> Column:
            return F.transform(
                names, lambda name: F.array_position("header", name).cast("int") - 1
            )

        requested_names = F.lit(list(columns))
        extra_names = F.array_except("header", requested_names)
        indexed_blocks = self.blocks.withColumns(
            {
                "places": header_indices(requested_names),
                "others": extra_names,
                "other_places": header_indices(extra_names),
            }
        )
        lines = F.posexplode(F.regexp_extract_all("block", F.lit(RECORD_PATTERN), 1))
        values = F.transform(
            parse_fields(F.col("line")),
            lambda field: F.when(~field.isin(*NULL_MARKERS), field),
        )
        extra_values = F.transform("other_places", lambda index: F.get("fields", index))
        extra_columns = F.map_from_arrays("others", extra_values)
        return (
            with_pushdown_barrier(
                indexed_blocks.select("*", lines.alias("line_no", "line")),
                "fields",
                values,
            )
            .withColumn(
                "other_columns", F.when(F.array_size("others") > 0, extra_columns)
            )
            .selectExpr(
                *_FILE_COLUMNS,
                "records_before + line_no + 1 AS record_no",
                *(
                    f"get(fields, places[{i}]) AS {quoted(name)}"
                    for i, name in enumerate(columns)
                ),
                "other_columns",
            )
        )


def _split_into_blocks(files: DataFrame, *part_cols: str) -> DataFrame:
    """Validate each file, or each file part identified by `part_cols`, and split it into blocks."""
    text = F.try_validate_utf8(F.col("content").cast("string"))
    # Each match is a block, the header, or the rest of the text from a malformed record onwards.
    # Only blocks are captured.
    block_pattern = f"(?:{build_record_pattern('%1$d')}){{1,{RECORDS_PER_BLOCK}}}+"
    split_pattern = F.format_string(
        rf"\G(?!\A)({block_pattern})|{PREAMBLE_PATTERN}{RECORD_PATTERN}|(?s:.++)",
        F.array_size("header") - 1,
    )
    validated = (
        files.select(*_FILE_COLUMNS, *part_cols, text.alias("text"))
        .withColumn(
            "head", F.regexp_extract("text", PREAMBLE_PATTERN + RECORD_PATTERN, 1)
        )
        .withColumn("header", parse_fields(F.col("head")))
        .withColumn("pieces", F.regexp_extract_all("text", split_pattern, 1))
        .withColumn("reason", _rejection_reason())
        .withColumn("blocks", F.when(F.isnull("reason"), F.array_remove("pieces", "")))
    )
    last_block_size = F.regexp_count(
        F.try_element_at("blocks", F.lit(-1)), F.lit(RECORD_PATTERN)
    )
    full_block_count = F.greatest(F.array_size("blocks") - 1, F.lit(0)).cast("bigint")
    record_count = full_block_count * RECORDS_PER_BLOCK + F.zeroifnull(last_block_size)
    metadata_cols = (*_FILE_COLUMNS, *part_cols, "reason", "header", "records")
    blocks = validated.withColumn("records", record_count).select(
        *metadata_cols, F.posexplode_outer("blocks").alias("block_no", "block")
    )
    # Parts are already deduplicated and distributed across partitions, so skip the shuffle.
    return (
        blocks if part_cols else blocks.dropDuplicates(["file_id", "block_no"])
    ).selectExpr(
        *metadata_cols,
        "block",
        f"coalesce(block_no, 0) * {RECORDS_PER_BLOCK}L AS records_before",
        "coalesce(block_no, 0) = 0 AS leads",
    )


def _rejection_reason() -> Column:
    text = F.col("text")
    header_missing = F.col("head") == ""
    ends_in_block = F.try_element_at("pieces", F.lit(-1)) != ""
    return (
        F.when(text.isNull(), "not UTF-8")
        .when(~header_missing & (ends_in_block | (F.array_size("pieces") == 1)), None)
        .when(header_missing & text.rlike(rf"{PREAMBLE_PATTERN}\z"), "no header line")
        .when(has_unclosed_quote(text, PREAMBLE_PATTERN), "ends inside quotes")
        .otherwise("a record has more fields than the header")
    )


def _split_large_files_into_blocks(
    files: DataFrame, uri_rows: Sequence[Row]
) -> DataFrame:
    """Split the files in `uri_rows` part by part, then aggregate errors and counts per file."""
    parts = split_into_parts(files.sparkSession, [row.uri for row in uri_rows])
    blocks = _split_into_blocks(lookup_join(parts, files, ["uri"]), "part_no")
    file_window = Window.partitionBy("file_id")
    preceding_window = file_window.orderBy("part_no").rowsBetween(
        Window.unboundedPreceding, -1
    )
    totals = checkpoint(
        blocks.filter("leads").select(
            *_FILE_COLUMNS,
            "part_no",
            "header",
            F.max("reason").over(file_window).alias("reason"),
            F.sum("records").over(file_window).alias("records"),
            F.sum("records").over(preceding_window).alias("in_earlier_parts"),
        )
    )
    file_summaries = totals.filter("in_earlier_parts IS NULL").withColumn(
        "leads", F.lit(True)
    )
    part_offsets = totals.filter("reason IS NULL").select(
        "file_id", "part_no", "in_earlier_parts"
    )
    record_offset = F.col("records_before") + F.zeroifnull("in_earlier_parts")
    numbered_blocks = blocks.join(
        broadcast_if_small(part_offsets), ["file_id", "part_no"]
    ).withColumns({"records_before": record_offset, "leads": F.lit(False)})
    return union_all([numbered_blocks, file_summaries]).drop(
        "part_no", "in_earlier_parts"
    )
