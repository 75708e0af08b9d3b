"""Build a training mix from raw documents in five sequential stages.

Each stage takes a Spark session, the documents and the table directory. The four filter stages
return a subset of the input rows unchanged, preserving all columns regardless of their names. Null
text is treated as empty, other nulls pass through, text is never truncated, and empty input gives
empty output. Rows are evaluated on their own text, so none is dropped just for having a null or
duplicate ID.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from auditloom.llm.corpus import stored
from auditloom.llm.decontamination import drop_contaminated
from auditloom.llm.exact_dedup import drop_exact_duplicates
from auditloom.llm.near_dedup import drop_near_duplicates
from auditloom.llm.queries import (
    DECISION_THRESHOLD,
    read_table,
    plan_standard_mix,
    train_toxicity_model,
)
from auditloom.llm.toxicity import drop_toxic


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on labelled examples in `sf_dir`."""
    return drop_toxic(docs, train_toxicity_model(spark, sf_dir), DECISION_THRESHOLD)


def remove_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that differ only in whitespace, keeping the longest, then the lowest ID.

    Identical rows are duplicates. All null, empty and blank texts are duplicates of each other.
    """
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest ID in each near-duplicate cluster, linked by 80% five-word shingle overlap.

    Rows with no words or no ID are kept.
    """
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the benchmark table in `sf_dir`."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the rows sampled by the standard mix, once per use, with `epoch` and `position`.

    A null source is treated as a separate source, and duplicate rows are sampled individually.
    """
    return plan_standard_mix(docs).documents(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_copies),
    ("near_dedup", remove_near_copies),
    ("decontamination", remove_benchmark_leaks),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each result as Parquet in shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs
