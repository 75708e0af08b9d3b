"""Extract tables from Word documents.

Spark has no reader for zipped XML, so this step runs in Python on Arrow batches. It only extracts
the cell text; all further interpretation is done by DataFrame operators.
"""

from __future__ import annotations

import io
import posixpath
import sys
import zipfile
from collections.abc import Iterator
from xml.etree import ElementTree
from xml.etree.ElementTree import Element

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

# Pickle by value so that executors can run these functions without this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_WORD_NS = "{http://schemas.openxmlformats.org/wordprocessingml/2006/main}"
_SPECIAL_CHARS_BY_TAG = {
    f"{_WORD_NS}tab": "\t",
    f"{_WORD_NS}br": "\n",
    f"{_WORD_NS}cr": "\n",
    f"{_WORD_NS}noBreakHyphen": "-",
}
_WRAPPER_TAGS = {
    f"{_WORD_NS}{tag}"
    for tag in (
        "sdt",
        "sdtContent",
        "customXml",
        "hyperlink",
        "ins",
        "smartTag",
        "fldSimple",
    )
}

_TABLE_ROW_FIELDS = [
    ("file_id", pa.int64()),
    ("table_no", pa.int32()),
    ("table_rows", pa.int32()),
    ("row_no", pa.int32()),
    ("cells", pa.list_(pa.string())),
    ("error", pa.string()),
]


def read_table_rows(documents: DataFrame) -> DataFrame:
    """Return one row, with its `cells`, per table row in the body of each distinct document.

    A cell that spans several columns is repeated, and nested tables are ignored. A file that is
    not a valid Word document produces a single row with `row_no` -1 and an `error` message.
    """
    # Repartition because splits based on compressed size give too few tasks for the parsing cost.
    files_df = documents.select("file_id", "content")
    num_partitions = int(
        documents.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    deduplicated_df = files_df.repartition(num_partitions, "file_id").dropDuplicates(
        ["file_id"]
    )
    return deduplicated_df.mapInArrow(
        _parse_document_batches, from_arrow_schema(pa.schema(_TABLE_ROW_FIELDS))
    )


def explode_cells(table_rows: DataFrame) -> DataFrame:
    """Return one row per cell, plus one with `readable` false per unreadable document."""
    cells_df = table_rows.select(
        "*", F.posexplode_outer("cells").alias("col_no", "text")
    )
    return cells_df.fillna({"col_no": -1}).select(
        "file_id",
        "table_no",
        "row_no",
        "col_no",
        "text",
        F.isnull("error").alias("readable"),
    )


def _parse_document_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        files = zip(batch["file_id"].to_pylist(), batch["content"].to_pylist())
        rows = [
            (file_id, *row)
            for file_id, content in files
            for row in _parse_document(content)
        ]
        yield pa.RecordBatch.from_struct_array(
            pa.array(rows, pa.struct(_TABLE_ROW_FIELDS))
        )


def _parse_document(content: bytes) -> list[tuple]:
    # A corrupt archive can raise almost any exception, and must not fail the other documents.
    try:
        with zipfile.ZipFile(io.BytesIO(content)) as archive:
            (body,) = ElementTree.fromstring(
                archive.read(_find_main_part(archive))
            ).findall(f"{_WORD_NS}body")
        tables = [
            [_extract_cell_texts(row) for row in _iter_children(table, "tr")]
            for table in _iter_children(body, "tbl")
        ]
    except Exception as error:
        return [(-1, 0, -1, None, f"not a Word document: {error}")]
    return [
        (table_no, len(rows), row_no, cells, None)
        for table_no, rows in enumerate(tables)
        for row_no, cells in enumerate(rows)
        if cells
    ]


def _find_main_part(archive: zipfile.ZipFile) -> str:
    """Return the main document part's path from the package relationships, or the default path."""
    if "_rels/.rels" in archive.namelist():
        for relationship in ElementTree.fromstring(archive.read("_rels/.rels")):
            if relationship.get("Type", "").endswith("/officeDocument"):
                return posixpath.normpath(relationship.get("Target")).lstrip("/")
    return "word/document.xml"


def _extract_cell_texts(row: Element) -> list[str]:
    cells = []
    for cell in _iter_children(row, "tc"):
        span = cell.find(f"{_WORD_NS}tcPr/{_WORD_NS}gridSpan")
        text = "\n".join(_text(paragraph) for paragraph in _iter_children(cell, "p"))
        cells += [text] * (
            1 if span is None else max(1, int(span.get(f"{_WORD_NS}val", "1")))
        )
    return cells


def _text(paragraph: Element) -> str:
    nodes = (node for run in _iter_children(paragraph, "r") for node in run)
    return "".join(
        (
            (node.text or "")
            if node.tag == f"{_WORD_NS}t"
            else _SPECIAL_CHARS_BY_TAG.get(node.tag, "")
        )
        for node in nodes
    )


def _iter_children(parent: Element, tag: str) -> Iterator[Element]:
    """Yield children with `tag`, including those inside links, content controls or insertions."""
    for child in parent:
        if child.tag == f"{_WORD_NS}{tag}":
            yield child
        elif child.tag in _WRAPPER_TAGS:
            yield from _iter_children(child, tag)
