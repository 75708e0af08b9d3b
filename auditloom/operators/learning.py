"""Train models on historical data to predict failure fixes and proposal approvals."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from auditloom.functions.text import fill_null
from auditloom.operators.conditions import validate_conditions
from auditloom.operators.lifecycle import cases
from auditloom.operators.proposals import APPROVED, PENDING, REJECTED
from auditloom.operators.validation import Validation
from auditloom.session import checkpoint

_NUM_HASH_FEATURES = 2**12
_MAX_ITERATIONS = 25

# Round results because floating-point sums vary slightly with task completion order.
_DECIMALS = 6


def predict_fix_probability(
    validation: Validation, actions: DataFrame, cutoff: datetime
) -> DataFrame:
    """Train on cases with an outcome before `cutoff` and predict `fix_probability` for the rest.

    All features are available at the time the failure is detected or acted on.
    """
    features = {
        "rule": F.col("rule_id"),
        "action": F.concat_ws("/", "action_type", "action_status"),
        "source_system": F.col("source_system"),
        "recurring": F.col("recurring"),
    }
    history = checkpoint(cases(validation, actions, ["source_system"]))
    is_training = F.col("next_seen_at") < F.lit(cutoff)
    scored = with_probability(
        history.filter(~is_training), history.filter(is_training), features, "fixed"
    )
    return scored.withColumnRenamed("probability", "fix_probability").select(
        "batch_id", "application_id", "rule_id", "fixed", "fix_probability"
    )


def predict_approval_probability(proposals: DataFrame, cutoff: datetime) -> DataFrame:
    """Train on reviewed proposals created before `cutoff` and score the later and pending ones."""
    raw_confidence = F.nanvl("confidence", F.lit(None).cast("double"))
    confidence = F.round(
        F.greatest(F.least(fill_null(raw_confidence, 0.5), F.lit(1)), F.lit(0)), 2
    )
    features = {
        # Rescale to [-5, 5] so that regularisation doesn't suppress the strongest signal.
        "confidence": confidence * 10 - 5,
        "no_confidence": raw_confidence.isNull(),
        "usable": F.col("usable"),
        "source": F.col("source"),
        "severity": F.col("severity"),
    }
    status = F.col("status")
    eligible_proposals = validate_conditions(
        proposals.filter(status.isin(APPROVED, REJECTED, PENDING))
    )
    split = (
        F.when(status == PENDING, PENDING)
        .when(F.col("created_at") < F.lit(cutoff), "train")
        .otherwise("test")
    )
    labelled = eligible_proposals.withColumns(
        {"split": split, "approved": F.when(status != PENDING, status == APPROVED)}
    )
    train_df = labelled.filter("split = 'train'")
    scoring_df = labelled.filter("split != 'train'")
    return with_probability(scoring_df, train_df, features, "approved").select(
        "proposal_id",
        "split",
        "approved",
        F.col("probability").alias("approval_probability"),
    )


def with_probability(
    df: DataFrame, train_df: DataFrame, features: Mapping[str, Column], label: str
) -> DataFrame:
    """Add the `probability` of the boolean `label`, using logistic regression fit on `train_df`.

    Duplicate examples are aggregated into weights and sorted, so the optimiser iterates over a
    small table in an order that is independent of the storage layout. String features are hashed,
    so unseen values are handled safely.
    """
    feature_columns = {f"_{name}": value for name, value in features.items()}
    grouped = train_df.withColumns(feature_columns).groupBy(
        *feature_columns, F.col(label).cast("int").alias("label")
    )
    examples = checkpoint(
        grouped.agg(F.count("*").alias("weight")).orderBy(*feature_columns, "label")
    )
    totals = examples.agg(
        F.sum("weight"), F.sum(F.col("weight") * F.col("label"))
    ).fillna(0)
    total_count, positive_count = totals.first()
    if positive_count in (0, total_count):
        return df.withColumn(
            "probability", F.lit((positive_count + 1) / (total_count + 2))
        )

    hasher = FeatureHasher(
        inputCols=list(feature_columns),
        outputCol="features",
        numFeatures=_NUM_HASH_FEATURES,
    )
    model = LogisticRegression(
        weightCol="weight",
        regParam=1 / total_count,
        standardization=False,
        maxIter=_MAX_ITERATIONS,
    ).fit(hasher.transform(examples))
    scored = model.transform(hasher.transform(df.withColumns(feature_columns)))
    probability = F.round(vector_to_array("probability")[1], _DECIMALS)
    return scored.select(*df.columns, probability.alias("probability"))
