"""Parse and serialize individual WARC records (ISO 28500) and decode their HTTP responses."""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Mapping
from typing import NamedTuple

import pyarrow as pa

BLANK_LINE = b"\r\n\r\n"
HEADER_TERMINATOR = re.compile(rb"\r?\n\r?\n")

# Protects tasks against decompression bombs.
MAX_UNPACKED_BYTES = 256 * 2**20

_HEADER_CONTINUATION = re.compile(r"\r?\n[ \t]+")
_CHARSET = re.compile(rb"""charset\s*=\s*["']?([\w.:-]+)""", re.IGNORECASE)
_CHUNK_SIZE = re.compile(rb"\s*([0-9a-fA-F]{1,15})[^\n]*\n")

# HTML requires a page to declare its charset within this many bytes.
_CHARSET_SNIFF_BYTES = 1024

_DIGEST_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")

# HTTP content codings: those handled by zlib, and the Arrow codec names for the others.
_DEFLATE_CODINGS = ("gzip", "x-gzip", "deflate")
_ARROW_CODINGS = {"br": "brotli", "zstd": "zstd"}

_READ_BUFFER_BYTES = 2**18


class CorruptRecordError(ValueError):
    """Raised when a record or its payload can't be parsed or decompressed."""


class Message(NamedTuple):
    """A WARC or HTTP message: a start line, ordered header fields and a body."""

    first_line: str
    fields: list[tuple[str, str]]
    body: bytes

    def by_name(self) -> dict[str, str]:
        """Return the first value of each header, keyed by lowercase name."""
        return {name.lower(): value for name, value in reversed(self.fields)}


def parse_message(content: bytes) -> Message:
    """Split headers from the body at the first blank line, unfolding multi-line headers."""
    head, *body = HEADER_TERMINATOR.split(content, 1)
    first_line, *lines = _HEADER_CONTINUATION.sub(
        " ", head.decode(errors="replace")
    ).split("\n")
    split_lines = (line.partition(":") for line in lines)
    headers = [
        (name.strip(), value.strip()) for name, colon, value in split_lines if colon
    ]
    return Message(first_line.strip(), headers, b"".join(body))


def parse_record(content: bytes | None) -> Message:
    """Parse a WARC record, trimming its body to the declared Content-Length."""
    if not content or not content.startswith(b"WARC/"):
        raise CorruptRecordError("not a WARC record")
    record = parse_message(content)
    length = record.by_name().get("content-length", "")
    if not (length.isdecimal() and len(length) < 20):
        raise CorruptRecordError("no valid Content-Length")
    if len(record.body) < int(length):
        raise CorruptRecordError("cut off")
    return Message(record.first_line, record.fields, record.body[: int(length)])


def format_record(headers: Mapping[str, str | None], block: bytes) -> bytes:
    """Serialize a WARC record without the trailing record separator. Null headers are omitted."""
    lines = (
        f"{name}: {value}\r\n" for name, value in headers.items() if value is not None
    )
    return (
        f"WARC/1.1\r\n{''.join(lines)}Content-Length: {len(block)}\r\n\r\n".encode()
        + block
    )


def compute_digest(content: bytes) -> str:
    """Return the digest in the conventional WARC format, ``sha1:<base32>``."""
    return f"sha1:{base64.b32encode(hashlib.sha1(content).digest()).decode()}"


def has_digest_mismatch(digest: str | None, content: bytes) -> bool:
    """Return whether a base32 or hex `digest` uses a known algorithm and doesn't match `content`."""
    algorithm, _, expected = (digest or "").lower().partition(":")
    if algorithm not in _DIGEST_ALGORITHMS:
        return False
    actual = hashlib.new(algorithm, content).digest()
    if expected == actual.hex():
        return False
    return expected.rstrip("=") != base64.b32encode(actual).decode().lower().rstrip("=")


def decode_body(response: Message) -> str:
    """Dechunk, decompress and decode a response body using its charset, falling back to UTF-8."""
    headers, body = response.by_name(), response.body
    if "chunked" in headers.get("transfer-encoding", "").lower():
        body = _decode_chunked(body)
    for encoding in reversed(
        headers.get("content-encoding", "").lower().replace(",", " ").split()
    ):
        body = body if encoding == "identity" else _decompress_body(body, encoding)
    header_match = _CHARSET.search(headers.get("content-type", "").encode())
    charset_match = header_match or _CHARSET.search(body, 0, _CHARSET_SNIFF_BYTES)
    charset = charset_match[1].decode() if charset_match else "utf-8"
    try:
        return body.decode(charset, "replace").removeprefix("\ufeff")
    except (LookupError, UnicodeError):
        return body.decode("utf-8-sig", "replace")


def _decode_chunked(body: bytes) -> bytes:
    """Decode chunked transfer encoding.

    Some crawlers store the dechunked body but keep the original header; it is returned unchanged.
    """
    chunks, offset = [], 0
    while size_match := _CHUNK_SIZE.match(body, offset):
        offset = size_match.end() + int(size_match[1], 16)
        if offset == size_match.end():
            return b"".join(chunks)
        chunks.append(body[size_match.end() : offset])
    return b"".join(chunks) if chunks else body


def _decompress_body(body: bytes, encoding: str) -> bytes:
    decompressed = None
    if encoding in _DEFLATE_CODINGS:
        decompressed = _inflate(body)
    elif encoding in _ARROW_CODINGS:
        decompressed = _decompress_stream(body, _ARROW_CODINGS[encoding])
    if decompressed is None or len(decompressed) > MAX_UNPACKED_BYTES:
        raise CorruptRecordError(f"can't unpack the {encoding} payload")
    return decompressed


def _inflate(body: bytes) -> bytes | None:
    # Try with a gzip or zlib header first, then as raw deflate.
    for window_bits in (32 + zlib.MAX_WBITS, -zlib.MAX_WBITS):
        try:
            return zlib.decompressobj(window_bits).decompress(
                body, MAX_UNPACKED_BYTES + 1
            )
        except zlib.error:
            continue
    return None


def _decompress_stream(body: bytes, codec: str) -> bytes | None:
    decompressed = bytearray()
    try:
        with pa.CompressedInputStream(pa.BufferReader(body), codec) as stream:
            while len(decompressed) <= MAX_UNPACKED_BYTES and (
                chunk := stream.read(_READ_BUFFER_BYTES)
            ):
                decompressed += chunk
    except OSError:
        return None
    return bytes(decompressed)
