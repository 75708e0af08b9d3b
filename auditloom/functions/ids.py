"""Deterministic, content-derived IDs that are stable across job reruns and task retries."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from auditloom.functions.clock import to_utc_timestamp_ntz
from auditloom.functions.columns import ColumnOrName, as_column


def stable_id(prefix: str, *parts: ColumnOrName) -> Column:
    """Build ``<prefix>-<hash>`` from the first 128 bits of the SHA-256 hash of `parts`."""
    hash_input = F.to_json(F.array(*(as_column(part).cast("string") for part in parts)))
    return F.concat(F.lit(f"{prefix}-"), F.substring(F.sha2(hash_input, 256), 1, 32))


def proposal_id(created_at: ColumnOrName, sequence_number: ColumnOrName) -> Column:
    """Build ``P-<yyyyMMddHHmmss>-<8 hex digits>`` from a timestamp and a 64-bit sequence number.

    The number is XOR-folded to 32 bits rather than fully hashed, so values that share their upper
    32 bits never collide.
    """
    sequence_number = as_column(sequence_number)
    timestamp_str = F.translate(
        F.substring(to_utc_timestamp_ntz(created_at).cast("string"), 1, 19), "-: ", ""
    )
    suffix = sequence_number.bitwiseXOR(
        F.xxhash64(F.shiftright(sequence_number, 32))
    ).bitwiseAND(0xFFFFFFFF)
    return F.format_string("P-%s-%08x", timestamp_str, suffix)
