"""Split CSV files that are too large for one task into self-contained CSV parts.

Spark reads a file's lines in parallel, but quoted fields can contain line breaks, so a task can't
tell whether its lines start inside quotes. Each segment of lines is therefore parsed speculatively
from both start states. An ordered scan over the two resulting flags per segment then resolves the
actual states. The text is checkpointed once and stays in its partition: only the tails of records
that cross a segment boundary are shuffled.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from auditloom.functions.text import fill_null
from auditloom.operators.relational import (
    first_per_group,
    lookup_join,
    materialise_lookup,
)
from auditloom.session import checkpoint
from auditloom.sources.csv_form import (
    PREAMBLE_PATTERN,
    RECORD_PATTERN,
    has_unclosed_quote,
)
from auditloom.sources.filesystem import literal_pattern

# Pickle by value so executors can run the functions below without this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

LINES_PER_SEGMENT = 10_000


def split_into_parts(spark: SparkSession, uris: Sequence[str]) -> DataFrame:
    """Return one row per `uri` and `part_no`, with the header and complete records as `content`.

    `content` is null for a part that isn't valid UTF-8.
    """
    segments = checkpoint(_read_segments(spark, uris))
    parts = _realign_to_record_boundaries(
        segments.join(
            materialise_lookup(_resolve_segment_states(segments)), ["uri", "place"]
        )
    )
    first_record = F.regexp_extract("text", PREAMBLE_PATTERN + RECORD_PATTERN, 1).alias(
        "header"
    )
    header_candidates = parts.select(
        "uri", F.col("part_no").alias("header_part"), first_record
    )
    headers = first_per_group(
        header_candidates.filter("header != ''"), ["uri"], ["header_part"]
    )
    content = F.expr(r"if(part_no != header_part, concat(header, '\r\n', text), text)")
    parts_with_header = lookup_join(parts, materialise_lookup(headers), ["uri"], "left")
    return parts_with_header.select(
        "uri", "part_no", content.cast("binary").alias("content")
    )


def _read_segments(spark: SparkSession, uris: Sequence[str]) -> DataFrame:
    """Read files as segments of consecutive lines, with their `text` and sort key (`place`)."""
    lines = spark.read.text(list(map(literal_pattern, uris)), lineSep="\n").selectExpr(
        "_metadata.file_path AS file",
        "_metadata.file_block_start AS split",
        r"binary(concat(value, '\n')) AS text",
    )
    return lines.mapInArrow(
        partial(_concat_adjacent_lines, LINES_PER_SEGMENT), lines.schema
    ).selectExpr(
        "url_decode(replace(file, '+', '%2B')) AS uri",
        "struct(split, monotonically_increasing_id() AS segment_no) AS place",
        "try_validate_utf8(string(text)) AS text",
    )


def _concat_adjacent_lines(
    max_lines: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Concatenate adjacent lines of each file split, avoiding the shuffle of an aggregation."""
    for batch in batches:
        is_start = np.arange(len(batch)) % max_lines == 0
        for column in (batch["file"], batch["split"]):
            is_start[1:] |= pc.not_equal(column[1:], column[:-1]).to_numpy(
                zero_copy_only=False
            )
        start_indices = np.flatnonzero(is_start)
        segment_lines = pa.ListArray.from_arrays(
            [*start_indices, len(batch)], batch["text"]
        )
        yield batch.take(start_indices).set_column(
            2, "text", pc.binary_join(segment_lines, b"")
        )


def _resolve_segment_states(segments: DataFrame) -> DataFrame:
    """Determine whether each segment starts `inside` quotes, and the `part_no` in which it ends.

    A segment either resets the quote state to a fixed value, preserves it or flips it. Its start
    state therefore follows from the most recent reset and the number of flips since then.
    """
    transitions = segments.select(
        "uri",
        "place",
        has_unclosed_quote(F.col("text")).alias("opens"),
        has_unclosed_quote(_text_with_open_quote()).alias("stays_open"),
        (_record_remainder() != "").alias("ends_a_record"),
    ).fillna(False)
    file_window = Window.partitionBy("uri").orderBy("place")
    preceding_window = file_window.rowsBetween(Window.unboundedPreceding, -1)
    opens = F.col("opens")
    stays_open = F.col("stays_open")
    flips = F.col("flips")
    last_reset = F.last(
        F.when(opens == stays_open, opens.cast("int") - flips), ignorenulls=True
    )
    return (
        transitions.withColumn(
            "flips", F.count_if(opens & ~stays_open).over(preceding_window)
        )
        .withColumn(
            "inside",
            F.pmod(fill_null(last_reset.over(preceding_window), 0) + flips, 2) == 1,
        )
        .withColumn(
            "part_no",
            F.count_if(F.expr("NOT inside OR ends_a_record")).over(file_window),
        )
        .select("uri", "place", "inside", "ends_a_record", "part_no")
    )


def _realign_to_record_boundaries(segments: DataFrame) -> DataFrame:
    """Move the tail of each record that spans segments to the part where the record starts."""
    begins_part = F.expr("NOT inside OR ends_a_record")
    remainder = F.when(F.col("inside"), _record_remainder()).otherwise("")
    tail_fragments = segments.filter("inside").select(
        "uri",
        "place",
        (F.col("part_no") - begins_part.cast("int")).alias("part_no"),
        F.when(begins_part, remainder).otherwise(F.col("text")).alias("text"),
    )
    tails = tail_fragments.groupBy("uri", "part_no").agg(
        F.struct(_concat_text_ordered_by("place")).alias("tail")
    )
    parts = segments.filter(begins_part).join(
        materialise_lookup(tails), ["uri", "part_no"], "left"
    )
    body = F.when(F.col("inside"), F.substr("text", F.length(remainder) + 1)).otherwise(
        F.col("text")
    )
    text = F.when(F.isnull("tail"), body).otherwise(F.concat(body, "tail.text"))
    return parts.select("uri", "part_no", text.alias("text"))


def _text_with_open_quote() -> Column:
    """Prepend a quote to a segment's text, so it parses as if it started inside quotes."""
    return F.concat(F.lit('"'), "text")


def _record_remainder() -> Column:
    """Extract the rest of the current record, assuming the segment starts inside quotes.

    The result is empty if the record doesn't end within the segment.
    """
    return F.substr(
        F.regexp_extract(_text_with_open_quote(), rf"\A{RECORD_PATTERN}", 0), F.lit(2)
    )


def _concat_text_ordered_by(order: str) -> Column:
    """Concatenate a group's `text` values sorted by `order`; null if any value is null."""
    texts = F.sort_array(F.collect_list(F.struct(order, "text")))["text"]
    return F.when(F.count("text") == F.count("*"), F.array_join(texts, "")).alias(
        "text"
    )
