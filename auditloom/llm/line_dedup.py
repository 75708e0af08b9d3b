"""Line-level deduplication across documents, using a sharded minimal perfect hash index.

A line's key is the line with leading and trailing ASCII whitespace stripped and A-Z lowercased.
The distinct 128-bit key hashes are counted and partitioned into shards. In each shard, a minimal
perfect hash indexes arrays of fingerprints, document counts and keeper ids (the document that
retains the line). Keys found in only one document need no slot: the fingerprint check reports
them as absent.

Documents probe these arrays, so line text is never joined. A small index is broadcast, which avoids
shuffling the documents. A larger index stays distributed, and the hashes are shuffled to its
shards. Both strategies return the same rows.

Null or empty text is treated as one empty line. Every row counts as a document, including duplicate
rows, and all rows with the keeper's id retain the line. Null ids sort before all other ids. Empty
input produces empty output.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from itertools import compress, pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from auditloom.llm.arrays import Batches, flatten_lists, pieces
from auditloom.llm.corpus import (
    MAX_LOOKUP_BYTES,
    attach,
    select_texts_with_hash,
    stored,
    select_texts,
)
from auditloom.llm.perfect_hash import PerfectHash

_NULL_ID_SENTINEL = -(2**63)

_REQUESTER_COLUMNS = ("holder", "content")

_SHARD_SCHEMA = "shard long, levels array<binary>, fingerprints binary, counts binary, keepers binary"
_CLEANED_SCHEMA = "doc_id bigint, text string, n_lines bigint, n_dropped bigint"

# Covers the fingerprint, count, keeper id and per-key overhead of the perfect hash.
_BYTES_PER_KEY = 21


class _LineBatch:
    """The lines of a batch of texts, with the hash and source row of each key of `min_chars` or more."""

    def __init__(self, batch: pa.RecordBatch, min_chars: int):
        self.per_text = [
            text.split(b"\n") for text in batch["text"].cast(pa.binary()).to_pylist()
        ]
        self.bounds = np.cumsum([0, *map(len, self.per_text)])
        keys = [line.strip().lower() for lines in self.per_text for line in lines]
        meets_min_length = [
            len(key) >= 4 * min_chars or len(key.decode(errors="replace")) >= min_chars
            for key in keys
        ]
        digests = b"".join(
            map(xxhash.xxh3_128_digest, compress(keys, meets_min_length))
        )
        self.hashes = np.frombuffer(digests, "<u8").reshape(-1, 2)
        self.places = np.flatnonzero(meets_min_length)
        self.owners = np.searchsorted(self.bounds, self.places, "right") - 1
        self.doc_ids = (
            batch["doc_id"].fill_null(_NULL_ID_SENTINEL).to_numpy()[self.owners]
        )


class _Shard:
    """One shard's perfect hash and the arrays that it indexes."""

    def __init__(self, row: Mapping):
        self._hash = PerfectHash(row["levels"])
        self._fingerprints = np.frombuffer(row["fingerprints"], "<u8")
        self._counts = np.frombuffer(row["counts"], "<u4")
        self._keepers = np.frombuffer(row["keepers"], "<i8")

    def rejects(
        self, hashes: np.ndarray, doc_ids: np.ndarray, min_documents: int
    ) -> np.ndarray:
        """Return a mask of the (line hash, document id) pairs whose lines should be dropped."""
        slots = self._hash.slots(hashes)
        present = (slots >= 0) & (self._fingerprints[slots] == hashes[:, 1])
        return (
            present
            & (self._counts[slots] >= min_documents)
            & (self._keepers[slots] != doc_ids)
        )


@dataclass(frozen=True)
class LineIndex:
    """A line index: its materialized `shards`, per-shard probe counts and build parameters."""

    shards: DataFrame
    n_shards: int
    n_keys: int
    loads: DataFrame
    min_chars: int

    def clean(
        self,
        docs: DataFrame,
        min_documents: int = 3,
        max_broadcast_bytes: int = MAX_LOOKUP_BYTES,
        probes_per_task: int = 2_000_000,
    ) -> DataFrame:
        """Return `doc_id`, deduplicated `text`, original `n_lines` and `n_dropped` for each row.

        A line whose key appears in at least `min_documents` documents (2 or more) is removed from
        all of them except the one with the largest id.
        """
        if min_documents < 2:
            raise ValueError("a repeated line is one in at least two documents")
        if self.n_keys * _BYTES_PER_KEY <= max_broadcast_bytes:
            return self._probe_in_place(select_texts(docs), min_documents)
        return self._probe_at_shards(
            select_texts_with_hash(docs), min_documents, probes_per_task
        )

    def _probe_in_place(self, texts: DataFrame, min_documents: int) -> DataFrame:
        broadcast_index = texts.sparkSession.sparkContext.broadcast(
            self.shards.toArrow().to_pylist()
        )
        n_shards, shard_cache = self.n_shards, {}

        def get_drop_mask(lines: _LineBatch, _: pa.RecordBatch) -> np.ndarray:
            if not shard_cache:
                shard_cache.update(
                    (row["shard"], _Shard(row)) for row in broadcast_index.value
                )
            shard_ids = lines.hashes[:, 0].view(np.int64) % n_shards
            drop_mask = np.zeros(len(shard_ids), bool)
            for shard_id, shard in shard_cache.items():
                in_shard = shard_ids == shard_id
                drop_mask[in_shard] = shard.rejects(
                    lines.hashes[in_shard], lines.doc_ids[in_shard], min_documents
                )
            return drop_mask

        return _remove_lines(texts, self.min_chars, get_drop_mask)

    def _probe_at_shards(
        self, texts: DataFrame, min_documents: int, probes_per_task: int
    ) -> DataFrame:
        """Shuffle probes to their shards, salting hot shards (e.g. from a very common line).

        The `lane` column is the salt. Results are joined back on id and content hash, so they stay
        small even when many rows share an id.
        """
        salt_counts = self.loads.select(
            "shard", F.ceil(F.col("probes") / probes_per_task).alias("lanes")
        )
        replicas = self.shards.join(salt_counts, "shard").selectExpr(
            "*", "explode(sequence(0L, lanes - 1)) AS lane"
        )
        line_keys = _extract_line_keys(texts, self.min_chars, "content")
        probes = line_keys.withColumn("shard", F.pmod("high", self.n_shards))
        probes = attach(probes, stored(salt_counts), ["shard"]).withColumn(
            "lane", F.pmod(F.xxhash64(*_REQUESTER_COLUMNS), "lanes")
        )

        def probe_shard(requests: pa.Table, shard_table: pa.Table) -> pa.Table:
            requests = requests.select([*_REQUESTER_COLUMNS, "high", "low"])
            if not len(shard_table) or not len(requests):
                return requests.slice(0, 0)
            shard = _Shard(shard_table.to_pylist()[0])
            doc_ids = requests["holder"].to_numpy()
            return requests.filter(
                shard.rejects(_to_hash_array(requests), doc_ids, min_documents)
            )

        def get_drop_mask(lines: _LineBatch, batch: pa.RecordBatch) -> np.ndarray:
            fingerprints, offsets = flatten_lists(batch["rejected"])
            row_indices = np.repeat(np.arange(len(batch)), np.diff(offsets))
            rejected_pairs = set(
                zip(row_indices.tolist(), fingerprints.view(np.uint64).tolist())
            )
            line_pairs = zip(lines.owners.tolist(), lines.hashes[:, 1].tolist())
            return np.array([pair in rejected_pairs for pair in line_pairs], bool)

        cogrouped = probes.groupBy("shard", "lane").cogroup(
            replicas.groupBy("shard", "lane")
        )
        responses = cogrouped.applyInArrow(
            probe_shard, "holder long, content long, high long, low long"
        )
        rejected_by_doc = stored(
            responses.groupBy(*_REQUESTER_COLUMNS).agg(
                F.collect_set("low").alias("rejected")
            )
        )
        keyed_texts = texts.withColumn(
            "holder", F.coalesce("doc_id", F.lit(_NULL_ID_SENTINEL))
        )
        annotated_texts = attach(
            keyed_texts, rejected_by_doc, _REQUESTER_COLUMNS, "left"
        ).selectExpr("doc_id", "text", "coalesce(rejected, array()) AS rejected")
        return _remove_lines(annotated_texts, self.min_chars, get_drop_mask)


def build_line_index(
    docs: DataFrame, min_chars: int = 20, keys_per_shard: int = 100_000
) -> LineIndex:
    """Index the line keys of at least `min_chars` code points that appear in multiple documents."""
    grouped_keys = _extract_line_keys(select_texts(docs), min_chars).groupBy(
        "high", "low"
    )
    key_counts = stored(
        grouped_keys.agg(F.count("*").alias("holders"), F.max("holder").alias("keeper"))
    )
    n_keys = key_counts.filter("holders > 1").count()
    n_shards = max(1, math.ceil(n_keys / keys_per_shard))
    sharded_keys = key_counts.withColumn("shard", F.pmod("high", n_shards))
    shards = (
        sharded_keys.filter("holders > 1")
        .groupBy("shard")
        .applyInArrow(_build_shard, _SHARD_SCHEMA)
    )
    probe_counts = sharded_keys.groupBy("shard").agg(F.sum("holders").alias("probes"))
    return LineIndex(stored(shards), n_shards, n_keys, probe_counts, min_chars)


def _extract_line_keys(
    texts: DataFrame, min_chars: int, *passthrough_cols: str
) -> DataFrame:
    """Return each row's distinct key hashes as `high` and `low`, with its id and `passthrough_cols`."""

    def extract_keys(batches: Batches) -> Batches:
        for batch in pieces(batches):
            lines = _LineBatch(batch, min_chars)
            high, low = lines.hashes.view(np.int64).T
            keys = pa.table(
                dict(row=lines.owners, holder=lines.doc_ids, high=high, low=low)
            )
            distinct_keys = keys.group_by(
                keys.column_names, use_threads=False
            ).aggregate([])
            for name in passthrough_cols:
                distinct_keys = distinct_keys.append_column(
                    name, batch[name].take(distinct_keys["row"])
                )
            yield from distinct_keys.drop_columns("row").to_batches()

    output_cols = "holder", "high", "low", *passthrough_cols
    return texts.mapInArrow(
        extract_keys, ", ".join(f"{name} long" for name in output_cols)
    )


def _to_hash_array(keys: pa.Table) -> np.ndarray:
    return np.column_stack([keys["high"].to_numpy(), keys["low"].to_numpy()]).view(
        np.uint64
    )


def _build_shard(keys: pa.Table) -> pa.Table:
    hashes = _to_hash_array(keys)
    perfect_hash = PerfectHash.of(hashes)
    keys_by_slot = keys.take(np.argsort(perfect_hash.slots(hashes)))
    row = {
        "shard": keys["shard"][0].as_py(),
        "levels": perfect_hash.levels,
        "fingerprints": keys_by_slot["low"].to_numpy().astype("<i8").tobytes(),
        "counts": keys_by_slot["holders"]
        .to_numpy()
        .clip(max=2**32 - 1)
        .astype("<u4")
        .tobytes(),
        "keepers": keys_by_slot["keeper"].to_numpy().astype("<i8").tobytes(),
    }
    return pa.Table.from_pylist([row])


def _remove_lines(
    texts: DataFrame,
    min_chars: int,
    get_drop_mask: Callable[[_LineBatch, pa.RecordBatch], np.ndarray],
) -> DataFrame:
    def clean_batches(batches: Batches) -> Batches:
        for batch in pieces(batches):
            lines = _LineBatch(batch, min_chars)
            drop_mask = get_drop_mask(lines, batch)
            keep_mask = np.ones(lines.bounds[-1], bool)
            keep_mask[lines.places[drop_mask]] = False
            keep_flags = keep_mask.tolist()
            cleaned_texts = [
                b"\n".join(compress(doc_lines, keep_flags[start:end]))
                for doc_lines, (start, end) in zip(
                    lines.per_text, pairwise(lines.bounds.tolist())
                )
            ]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "text": pa.array(cleaned_texts, pa.binary()).view(pa.string()),
                    "n_lines": np.diff(lines.bounds),
                    "n_dropped": np.bincount(
                        lines.owners[drop_mask], minlength=len(batch)
                    ),
                }
            )

    return texts.mapInArrow(clean_batches, _CLEANED_SCHEMA)
