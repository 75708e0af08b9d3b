"""Predefined corpus queries. Each takes a SparkSession and a directory of Parquet tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from auditloom.llm.decontamination import build_contamination_report
from auditloom.llm.exact_dedup import StreamingDeduplicator
from auditloom.llm.language_model import score_corpus
from auditloom.llm.line_dedup import build_line_index
from auditloom.llm.mixing import MixPlan, assign_cyclic_weights, plan_mix
from auditloom.llm.near_dedup import find_near_duplicate_groups
from auditloom.llm.pii import bootstrap_segment_model, detect_pii
from auditloom.llm.pii_patterns import PII_KINDS
from auditloom.llm.quality import fit_quality
from auditloom.llm.toxicity import ToxicityModel, fit_toxicity
from auditloom.session import new_scratch_path

# Classifiers predict label 1 for scores at or above this threshold.
DECISION_THRESHOLD = 0.3

# (remainder, divisor): documents with crc32(doc_id) % divisor == remainder are held out of training.
QUALITY_HELD_OUT = 0, 5
TOXICITY_HELD_OUT = 2, 4
LANGUAGE_MODEL_HELD_OUT = 2, 7


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate long lines shared by three or more documents, keeping them in only one.

    Returns each document's line count, dropped line count and a digest of the remaining text.
    """
    docs = read_table(spark, data_dir, "documents")
    cleaned_df = build_line_index(docs, min_chars=20).clean(docs, min_documents=3)
    digest = F.sha2("text", 256).alias("kept_sha256")
    return cleaned_df.select("doc_id", "n_lines", "n_dropped", digest)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being high quality and whether it was held out."""
    docs = read_table(spark, data_dir, "documents")
    model = fit_quality(
        docs, _read_training_labels(spark, data_dir, "quality", QUALITY_HELD_OUT)
    )
    return _with_predictions(model.score(docs), QUALITY_HELD_OUT)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under trigram and add-one unigram models."""
    docs = read_table(spark, data_dir, "documents")
    scored = score_corpus(docs, is_training=~_is_held_out(*LANGUAGE_MODEL_HELD_OUT))
    return scored.scores.select(
        "doc_id",
        (~F.col("trained")).alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(scored.training.tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words that the standard mix takes from each document."""
    return plan_standard_mix(read_table(spark, data_dir, "documents")).report()


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII regex match counts and digest, and all regex and model spans."""
    docs = read_table(spark, data_dir, "documents")
    findings_df = detect_pii(docs, bootstrap_segment_model(docs))
    pattern_spans = F.filter("spans", lambda span: ~span["learnt"])

    def count_matches(kind: str) -> Column:
        return F.size(F.filter(pattern_spans, lambda span: span["kind"] == kind)).cast(
            "bigint"
        )

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(formatted, ",")

    return findings_df.select(
        "doc_id",
        *(count_matches(kind).alias(f"n_{kind}") for kind in PII_KINDS),
        F.sha2(format_spans(pattern_spans), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each document, return the ID to keep among its exact duplicates, ignoring whitespace."""
    deduplicator = StreamingDeduplicator(
        spark, f"{data_dir}/documents.parquet", new_scratch_path(spark, "copies")
    )
    digest = F.lower(F.hex("digest")).alias("text_sha256")
    return (
        deduplicator.catch_up()
        .verdicts()
        .select("doc_id", "keep_id", "group_size", "kept", digest)
    )


def decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document contains benchmark items, how many, and the closest match."""
    docs, benchmark_df = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return build_contamination_report(docs, benchmark_df)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being toxic and its nearest examples as JSON."""
    scores_df = train_toxicity_model(spark, data_dir).score(
        read_table(spark, data_dir, "documents")
    )
    return _with_predictions(
        scores_df, TOXICITY_HELD_OUT, F.to_json("evidence").alias("evidence")
    )


def near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents linked by Jaccard similarity >= 0.85 on 3-word shingles."""
    docs = read_table(spark, data_dir, "documents")
    return find_near_duplicate_groups(docs, shingle_words=3, threshold=0.85)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from `data_dir`."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def plan_standard_mix(docs: DataFrame) -> MixPlan:
    """Plan a mix of 150% of the words in at most two epochs, cycling source weights 3, 1, 2."""
    return plan_mix(
        docs, assign_cyclic_weights(docs, (3, 1, 2)), volume=1.5, max_epochs=2
    )


def train_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on the labelled documents in `data_dir` that are not held out."""
    labels = _read_training_labels(spark, data_dir, "toxic", TOXICITY_HELD_OUT)
    return fit_toxicity(read_table(spark, data_dir, "documents"), labels)


def _is_held_out(remainder: int, divisor: int) -> Column:
    """Return a predicate for membership in the held-out split. It is false for a null ID."""
    return (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % divisor
    ).eqNullSafe(remainder)


def _read_training_labels(
    spark: SparkSession, data_dir: str, label_col: str, held_out: tuple[int, int]
) -> DataFrame:
    labels = read_table(spark, data_dir, "labels").filter(~_is_held_out(*held_out))
    return labels.select("doc_id", F.col(label_col).alias("label"))


def _with_predictions(
    scores_df: DataFrame, held_out: tuple[int, int], *extra_cols: Column
) -> DataFrame:
    predicted = (F.col("score") >= DECISION_THRESHOLD).cast("int").alias("predicted")
    is_held_out = _is_held_out(*held_out).alias("held_out")
    return scores_df.select("doc_id", is_held_out, "score", predicted, *extra_cols)
