"""Derive metadata and plain-text records from WARC response records.

Each response produces a `metadata` record, whose JSON holds all its WARC and HTTP headers, title
and links. A text response also produces a `conversion` record with the extracted text. Both
reference the response in WARC-Refers-To and carry its digests, and the metadata references the
conversion in WARC-Concurrent-To. Record IDs are derived deterministically from the response, so
retries and reruns produce identical bytes.
"""

from __future__ import annotations

import json
import uuid

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from auditloom.llm.arrays import Batches, pieces
from auditloom.llm.html_text import Page, parse_page
from auditloom.llm.warc_records import (
    CorruptRecordError,
    Message,
    has_digest_mismatch,
    decode_body,
    compute_digest,
    format_record,
    parse_message,
    parse_record,
)

# Output columns that are copied from the derived record's WARC headers.
_COLUMN_TO_HEADER = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "refers_to": "WARC-Refers-To",
    "concurrent_to": "WARC-Concurrent-To",
    "target_uri": "WARC-Target-URI",
    "block_digest": "WARC-Block-Digest",
    "source_block_digest": "WARC-Source-Block-Digest",
    "source_payload_digest": "WARC-Source-Payload-Digest",
}
_DERIVED_RECORD_SCHEMA = pa.schema(
    dict.fromkeys([*_COLUMN_TO_HEADER, "problem"], pa.string())
    | {"record": pa.binary()}
)


def derive_records(records: DataFrame) -> DataFrame:
    """Derive records from the responses in a binary `record` column, without a shuffle.

    Each row has the new `record`, its main headers as columns, and a `problem` if the response
    fails digest validation or can't be decompressed. Other record types are skipped. A null or
    corrupt record produces one row with only `problem` set. An empty page produces an empty
    conversion, duplicate responses produce duplicate rows, and empty input produces no rows.
    """

    def derive_batches(batches: Batches) -> Batches:
        for batch in pieces(batches, "record"):
            rows = [
                row
                for record in batch["record"].to_pylist()
                for row in _build_derived_rows(record)
            ]
            yield pa.RecordBatch.from_pylist(rows, _DERIVED_RECORD_SCHEMA)

    raw_df = records.select(F.col("record").cast("binary"))
    return raw_df.mapInArrow(derive_batches, from_arrow_schema(_DERIVED_RECORD_SCHEMA))


def _build_derived_rows(content: bytes | None) -> list[dict]:
    try:
        source = parse_record(content)
    except CorruptRecordError as exc:
        return [{"problem": str(exc)}]
    headers = source.by_name()
    if headers.get("warc-type", "").lower() != "response":
        return []

    response = _parse_response(source)
    block_digest, payload_digest = map(
        headers.get, ("warc-block-digest", "warc-payload-digest")
    )
    mismatch = has_digest_mismatch(block_digest, source.body) or has_digest_mismatch(
        payload_digest, response.body
    )
    page, error = None, "digest mismatch" if mismatch else None
    try:
        page = _extract_page(response)
    except CorruptRecordError as exc:
        error = error or str(exc)

    source_headers = {
        "WARC-Refers-To": headers.get("warc-record-id"),
        "WARC-Target-URI": headers.get("warc-target-uri"),
        "WARC-Date": headers.get("warc-date"),
        "WARC-Source-Block-Digest": block_digest or compute_digest(source.body),
        "WARC-Source-Payload-Digest": payload_digest or compute_digest(response.body),
    }
    conversion_id = _make_record_id("conversion", source_headers) if page else None
    metadata = {
        "warc_version": source.first_line,
        "warc_headers": source.fields,
        "http_status_line": response.first_line or None,
        "http_headers": response.fields,
        "payload_length": len(response.body),
        "title": page and page.title,
        "links": [{"tag": tag, "url": url} for tag, url in page.links] if page else [],
        "conversion_id": conversion_id,
        "problem": error,
    }
    metadata_headers = {
        "WARC-Type": "metadata",
        "WARC-Record-ID": _make_record_id("metadata", source_headers),
        "WARC-Concurrent-To": conversion_id,
        "Content-Type": "application/json",
    }
    rows = [
        _row(
            metadata_headers | source_headers,
            json.dumps(metadata, ensure_ascii=False),
            error,
        )
    ]
    if page:
        conversion_headers = {
            "WARC-Type": "conversion",
            "WARC-Record-ID": conversion_id,
            "Content-Type": "text/plain; charset=utf-8",
        }
        rows.append(_row(conversion_headers | source_headers, page.text, error))
    return rows


def _parse_response(source: Message) -> Message:
    """Parse the block as an HTTP response. For other protocols, the whole block is the payload."""
    if source.body.startswith(b"HTTP/"):
        return parse_message(source.body)
    return Message(
        "", [("Content-Type", source.by_name().get("content-type", ""))], source.body
    )


def _extract_page(response: Message) -> Page | None:
    media_type = (
        response.by_name().get("content-type", "").partition(";")[0].strip().lower()
    )
    if "html" in media_type or (
        not media_type and response.body.lstrip().startswith(b"<")
    ):
        return parse_page(decode_body(response))
    return (
        Page(decode_body(response), None, [])
        if media_type.startswith("text/")
        else None
    )


def _make_record_id(record_type: str, source_headers: dict[str, str | None]) -> str:
    name = " ".join([record_type, *map(str, source_headers.values())])
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, name)}>"


def _row(headers: dict[str, str | None], text: str, error: str | None) -> dict:
    block = text.encode(errors="replace")
    headers["WARC-Block-Digest"] = compute_digest(block)
    columns = {
        column: headers.get(header) for column, header in _COLUMN_TO_HEADER.items()
    }
    return columns | {"problem": error, "record": format_record(headers, block)}
