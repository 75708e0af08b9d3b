"""Streaming exact deduplication, using only DataFrame functions.

Non-expiring keyed state in RocksDB stores the id and locator (file and row) of each digest's first
occurrence. When a digest recurs, both texts are fetched by locator and compared byte by byte, so a
hash collision never produces a false duplicate. The state stores no text, and only texts with
matching digests are compared.

Texts are equal if they are identical after removing ASCII whitespace, so null, empty and blank
texts are all equal. Rows are identified by their locator: repeated rows are duplicates of each
other, and a null `doc_id` is allowed and ranks last when breaking ties.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from auditloom.llm.corpus import WHITESPACE, attach, stored
from auditloom.operators.relational import create_local_df, lookup_join
from auditloom.session import (
    ROCKSDB_STATE_STORE_CONF,
    default_settings,
    new_scratch_path,
)
from auditloom.sources.filesystem import (
    create_marker,
    create_file_stream_reader,
    list_names,
    literal_pattern,
)

_DOCUMENT_SCHEMA = "doc_id bigint, text string"
_LOCATOR_SCHEMA = "struct<file: string, row: bigint>"
_DIGEST_SCHEMA = f"digest binary, doc_id bigint, n_chars int, locator {_LOCATOR_SCHEMA}"
_OCCURRENCE_SCHEMA = (
    f"{_DIGEST_SCHEMA}, first_id bigint, first {_LOCATOR_SCHEMA}, variant binary"
)

_MAX_FILES_PER_TRIGGER = 2**31 - 1


def sha256(content: Column) -> Column:
    """Return the SHA-256 digest of a binary column, as binary."""
    return F.unhex(F.sha2(content, 256))


@dataclass(frozen=True)
class StreamingDeduplicator:
    """Incrementally deduplicate the Parquet files in `source`, keeping state in `state_folder`.

    It can be stopped at any point and resumed, even after more files have arrived. Texts are hashed
    `files_per_step` files at a time. All new digests are then checked against the state in a single
    micro-batch, so a file containing a first occurrence is fetched only once per call. The number
    of state stores is permanently fixed by the first session's shuffle partition count.
    """

    spark: SparkSession
    source: str
    state_folder: str
    files_per_step: int = 2000
    digest: Callable[[Column], Column] = sha256

    def catch_up(self) -> StreamingDeduplicator:
        """Process all files that have arrived since the last call."""
        digests_path = f"{self.state_folder}/arrivals"
        digests = self._watch(
            _to_glob_pattern(self.source), _DOCUMENT_SCHEMA, self.files_per_step
        ).select(
            self.digest(_normalized_content()).alias("digest"),
            "doc_id",
            F.coalesce(F.length("text"), F.lit(0)).alias("n_chars"),
            _row_locator(),
        )
        self._run(
            "digests",
            digests.writeStream.format("parquet").option("path", digests_path),
        )

        new_digests = self._watch(digests_path, _DIGEST_SCHEMA, _MAX_FILES_PER_TRIGGER)
        timestamped = new_digests.withColumn("step_time", F.current_timestamp())
        first_occurrence = F.min(F.struct("step_time", "doc_id", "locator")).alias(
            "holder"
        )
        state = timestamped.groupBy("digest").agg(first_occurrence)
        combined = new_digests.unionByName(state, allowMissingColumns=True)
        self._run(
            "holders",
            combined.writeStream.outputMode("update").foreachBatch(self._record),
        )
        return self

    def sightings(self) -> DataFrame:
        """Return every processed row along with the first occurrence of its digest.

        `first_id` and `first` are the id and locator of that occurrence. `variant` is null if the
        two texts are equal; on a hash collision it holds the row's own normalized bytes.
        """
        batch_paths = [
            f"{self.state_folder}/sightings/{name}"
            for name in self._recorded().values()
        ]
        if not batch_paths:
            return create_local_df(self.spark, [], _OCCURRENCE_SCHEMA)
        return self.spark.read.schema(_OCCURRENCE_SCHEMA).parquet(
            *map(literal_pattern, batch_paths)
        )

    def verdicts(self) -> DataFrame:
        """Return `doc_id`, `keep_id`, `group_size`, `kept`, `digest` and `locator` for each row.

        Each duplicate group keeps the text with the most code points, with ties broken by lowest id.
        """
        occurrences = self.sightings().withColumn("group", F.struct("first", "variant"))
        sort_key = F.struct(-F.col("n_chars"), F.isnull("doc_id"), "doc_id", "locator")
        groups = occurrences.groupBy("group").agg(
            F.min(sort_key).alias("best"), F.count("*").alias("size")
        )
        return lookup_join(occurrences, groups, ["group"]).select(
            "doc_id",
            F.col("best.doc_id").alias("keep_id"),
            F.col("size").alias("group_size"),
            (F.col("locator") == F.col("best.locator")).alias("kept"),
            "digest",
            "locator",
        )

    def _watch(self, path: str, schema: str, files_per_step: int) -> DataFrame:
        reader = create_file_stream_reader(self.spark).option(
            "maxFilesPerTrigger", files_per_step
        )
        return reader.schema(schema).parquet(path)

    def _run(self, name: str, writer: DataStreamWriter) -> None:
        writer = writer.option(
            "checkpointLocation", f"{self.state_folder}/progress/{name}"
        )
        with default_settings(self.spark, ROCKSDB_STATE_STORE_CONF):
            query = writer.trigger(availableNow=True).start()
        query.awaitTermination()

    def _recorded(self) -> dict[int, str]:
        """Map each committed micro-batch id to the name of its output directory."""
        names = list_names(self.spark, f"{self.state_folder}/recorded")
        return {int(name.partition("-")[0]): name for name in names}

    def _record(self, step: DataFrame, number: int) -> None:
        # Writing the micro-batch updates the state exactly once. Read it back through the caller's
        # session, because the stream's own session can't split skewed join keys.
        staging_path = new_scratch_path(self.spark, "step")
        step.write.parquet(staging_path)
        if number in self._recorded():
            return
        step = self.spark.read.schema(step.schema).parquet(staging_path)
        first_occurrences = step.filter("holder IS NOT NULL").selectExpr(
            "digest", "holder.doc_id AS first_id", "holder.locator AS first"
        )
        # Deduplicate: Spark's file source redelivers files whose paths look like glob patterns.
        new_digests = step.filter("holder IS NULL").drop("holder").distinct()
        joined = stored(lookup_join(new_digests, first_occurrences, ["digest"]))
        collisions = self._collisions(
            joined.filter("locator != first").select("locator", "first")
        )
        batch_name = f"{number}-{uuid.uuid4().hex}"
        occurrences = attach(joined, collisions, ["locator"], "left")
        occurrences.write.parquet(f"{self.state_folder}/sightings/{batch_name}")
        create_marker(self.spark, f"{self.state_folder}/recorded", batch_name)

    def _collisions(self, digest_matches: DataFrame) -> DataFrame:
        """Return `locator` and bytes (`variant`) of rows that differ from their first occurrence."""
        locators = stored(
            digest_matches.selectExpr(
                "explode(array(locator, first)) AS locator"
            ).distinct()
        )
        # This collects only one path per file, and Spark has to list those anyway to read them.
        files = [
            row.file for row in locators.select("locator.file").distinct().collect()
        ]
        source_df = self.spark.read.schema(_DOCUMENT_SCHEMA).parquet(
            literal_pattern(self.source)
        )
        texts = source_df.filter(F.col("_metadata.file_path").isin(files)).select(
            _row_locator(), "text"
        )
        matched_texts = attach(texts, locators, ["locator"], "left_semi")
        contents = stored(
            matched_texts.select("locator", _normalized_content().alias("variant"))
        )
        if contents.count() != locators.count():
            raise FileNotFoundError(
                f"documents seen earlier are no longer in {self.source}"
            )
        with_content = digest_matches.join(contents, "locator")
        content_pairs = lookup_join(
            with_content, contents.toDF("first", "original"), ["first"]
        )
        return stored(
            content_pairs.filter("variant != original").select("locator", "variant")
        )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Deduplicate `docs` by text, preserving all columns. Empty input gives an empty result.

    The rows are first written to the shared directory to assign their locators.
    """
    spark = docs.sparkSession
    scratch_path = new_scratch_path(spark, "copies")
    staging_columns = [
        name if name in ("doc_id", "text") else f"other_{index}"
        for index, name in enumerate(docs.columns)
    ]
    renamed = docs.toDF(*staging_columns)
    renamed.write.parquet(f"{scratch_path}/inbox")
    dedup_results = (
        StreamingDeduplicator(spark, f"{scratch_path}/inbox", f"{scratch_path}/state")
        .catch_up()
        .verdicts()
    )
    duplicates = stored(dedup_results.filter("NOT kept").select("locator"))
    staged_docs = (
        spark.read.schema(renamed.schema)
        .parquet(f"{scratch_path}/inbox")
        .select("*", _row_locator())
    )
    return (
        attach(staged_docs, duplicates, ["locator"], "left_anti")
        .select(*staging_columns)
        .toDF(*docs.columns)
    )


def _normalized_content() -> Column:
    """Return `text` as bytes without whitespace. Literal replacement is much faster than regex."""
    text = F.coalesce("text", F.lit(""))
    stripped = reduce(lambda acc, char: F.replace(acc, F.lit(char)), WHITESPACE, text)
    return stripped.cast("binary")


def _row_locator() -> Column:
    file_path = F.col("_metadata.file_path")
    row_index = F.col("_metadata.row_index")
    return F.struct(file_path.alias("file"), row_index.alias("row")).alias("locator")


def _to_glob_pattern(path: str) -> str:
    """Build a glob matching only `path`. A file stream accepts a single file only as a glob."""
    parent, separator, name = literal_pattern(path.rstrip("/")).rpartition("/")
    return f"{parent}{separator}{{{name}}}"
