"""Naive reference implementations of CSV and Word handbook parsing, which SQL cannot express."""

from __future__ import annotations

import csv
import io
import re
import zipfile
from xml.dom import minidom
from xml.parsers.expat import ExpatError

from auditloom.sources.csv_form import NULL_MARKERS

RULE_FIELDS = ("id", "name", "logic", "severity", "dimension")


def read_csv(content: bytes) -> tuple[list[str], list[dict]] | None:
    """Return a CSV file's header and records, or None if the file must be rejected."""
    try:
        text = io.StringIO(content.decode("utf-8-sig"), newline="")
        header, *lines = [line for line in csv.reader(text, strict=True) if line]
    except (ValueError, csv.Error):
        return None
    if any(len(line) > len(header) for line in lines):
        return None
    records = (dict(reversed(list(zip(header, line)))) for line in lines)
    return header, [
        {k: v for k, v in row.items() if v not in NULL_MARKERS} for row in records
    ]


def read_word_tables(content: bytes) -> list[list[list[str]]] | None:
    """Return cell texts by table, row and column, or None if the file is not a Word document."""
    try:
        archive = zipfile.ZipFile(io.BytesIO(content))
        document = minidom.parseString(archive.read("word/document.xml"))
    except (zipfile.BadZipFile, KeyError, ExpatError):
        return None
    (body,) = document.getElementsByTagName("w:body")
    return [
        [
            sum(map(_expand_merged_cell, _find_children(row, "w:tc")), [])
            for row in _find_children(table, "w:tr")
        ]
        for table in _find_children(body, "w:tbl")
    ]


def rule_rows(word_tables: list[list[list[str]]]) -> list[dict]:
    """Return the non-empty rows of a document's rule table."""
    if not word_tables:
        return []
    headers = [
        " ".join(cell.strip().lower() for cell in table[0]) for table in word_tables
    ]
    keywords = ("rule id", "rule name", "business rule", "validation logic")
    matching_indices = [
        i
        for i, header in enumerate(headers)
        if any(keyword in header for keyword in keywords)
    ]
    table_no = (
        matching_indices[0]
        if matching_indices
        else word_tables.index(max(word_tables, key=len))
    )
    header, *rows = [
        [" ".join(cell.split()) for cell in row] for row in word_tables[table_no]
    ]
    column_indices = {field: i for i, field in enumerate(RULE_FIELDS)}
    column_indices |= {
        _match_header_field(cell.lower()): i for i, cell in enumerate(header)
    }
    return [
        dict(row_no=row_no, table_no=table_no)
        | {
            field: dict(enumerate(row)).get(column_indices[field], "")
            for field in RULE_FIELDS
        }
        for row_no, row in enumerate(rows, start=1)
        if any(row)
    ]


def _match_header_field(header: str) -> str | None:
    matches = {
        "id": "rule id" in header or re.search(r"\brule\b.*\bid\b", header),
        "name": "name" in header,
        "logic": "business rule" in header or "logic" in header,
        "severity": "severity" in header,
        "dimension": "dimension" in header or "data quality" in header,
    }
    return next((field for field, is_match in matches.items() if is_match), None)


def _find_children(parent: minidom.Element, tag: str) -> list[minidom.Element]:
    return [child for child in parent.childNodes if child.nodeName == tag]


def _expand_merged_cell(cell: minidom.Element) -> list[str]:
    spans = [
        s
        for properties in _find_children(cell, "w:tcPr")
        for s in _find_children(properties, "w:gridSpan")
    ]
    text = "\n".join(map(_paragraph_text, _find_children(cell, "w:p")))
    return [text] * (int(spans[0].getAttribute("w:val")) if spans else 1)


def _paragraph_text(paragraph: minidom.Element) -> str:
    nodes = (
        node for run in paragraph.getElementsByTagName("w:r") for node in run.childNodes
    )
    return "".join(
        (
            "".join(text.data for text in node.childNodes)
            if node.nodeName == "w:t"
            else {"w:tab": "\t", "w:br": "\n"}.get(node.nodeName, "")
        )
        for node in nodes
    )
