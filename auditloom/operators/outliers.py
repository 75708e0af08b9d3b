"""Detect outliers among the records that pass every rule, to help identify new rules.

Each column is reduced to a low-cardinality feature (`trait`). The frequency of each value is
computed from the passing records, conditioned on the feature it depends on. For example, a missing
evidence date is normal when no evidence was submitted, but rare when some was.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from auditloom.functions.columns import isolate_codegen, lookup
from auditloom.functions.text import fill_null, trimmed
from auditloom.layout import AUDIT_LAYOUT, CATEGORICAL_COLUMNS, FLAG_COLUMNS
from auditloom.operators.checks import FAILED_CHECKS
from auditloom.operators.relational import lookup_join, materialise_lookup
from auditloom.operators.sequences import number_rows
from auditloom.session import checkpoint, materialize_to_parquet
from auditloom.sources.csv_form import NULL_MARKERS

# A value is rare if it occurs in less than this fraction of comparable records.
RARITY_THRESHOLD = 0.01

_RECORD_COLUMNS = ("run_id", "batch_id", "record_id", "application_id")
_OBSERVATION_COLUMNS = ("trait", "given", "value")
_NAME_COLUMNS = ("application_name", "business_owner", "technology_owner")

_CONDITIONING_COLUMNS = {
    "data_classification": "criticality",
    "evidence_submission_date": "evidence_submitted",
    "access_review_date": "access_review_completed",
    "dr_test_date": "dr_test_completed",
    "open_high_vulnerabilities": "vulnerability_status",
    "exception_expiry_date": "policy_exception",
}


def detect_outliers(
    flagged: DataFrame, rarity_threshold: float = RARITY_THRESHOLD
) -> DataFrame:
    """Return passing records with a rare feature value, ranked by descending `surprise`.

    `position` is the rank and `surprise` is the total surprisal of the rare values, in bits.
    `findings` describes those values, rarest first, and `column_name` is the rarest one's column.
    """
    features = _build_features()
    feature_values = (
        isolate_codegen(F.when(F.col("passes"), feature))
        for feature in features.values()
    )
    with_pass_flag = flagged.withColumn("passes", F.array_size(FAILED_CHECKS) == 0)
    featurized = materialize_to_parquet(
        with_pass_flag.select(
            *_RECORD_COLUMNS, "passes", F.array(*feature_values).alias("traits")
        )
    )
    observations = _unpivot_features(featurized.filter("passes"), list(features))
    rare_values = _describe_rare_values(
        _compute_conditional_frequencies(observations).filter(
            F.col("share") < rarity_threshold
        ),
        list(features),
    )
    surprisal = F.aggregate(
        "leads.share", F.lit(0.0), lambda acc, frequency: acc - F.log2(frequency)
    )
    scored = (
        lookup_join(observations, materialise_lookup(rare_values), _OBSERVATION_COLUMNS)
        .groupBy(*_RECORD_COLUMNS)
        .agg(F.sort_array(F.collect_list("lead")).alias("leads"))
        .select(
            *_RECORD_COLUMNS,
            surprisal.alias("surprise"),
            F.col("leads.column")[0].alias("column_name"),
            F.col("leads.text").alias("findings"),
        )
    )
    return number_rows(scored, [F.desc("surprise"), "run_id", "record_id"], "position")


def _unpivot_features(featurized: DataFrame, feature_names: list[str]) -> DataFrame:
    """Return one row per record and feature.

    `trait` is the feature's index, `value` its value and `given` the conditioning feature's value.
    """
    parent_indices = F.lit(
        [
            (
                feature_names.index(_CONDITIONING_COLUMNS[name])
                if name in _CONDITIONING_COLUMNS
                else -1
            )
            for name in feature_names
        ]
    )
    parent_value = fill_null(F.get("traits", F.get(parent_indices, "trait")), "")
    exploded = featurized.select("*", F.posexplode("traits").alias("trait", "value"))
    return exploded.select(
        *_RECORD_COLUMNS, "trait", parent_value.alias("given"), "value"
    )


def _describe_rare_values(
    rare_values: DataFrame, feature_names: list[str]
) -> DataFrame:
    """Return each rare value with a `lead` struct of its frequency, column and description."""
    column = F.get(F.lit(feature_names), "trait")
    percent = F.col("share") * 100
    description = F.concat_ws(
        " ",
        F.format_string("%s is %s in only %.3f%% of records", column, "value", percent),
        F.concat(
            F.lit("whose "),
            lookup(column, _CONDITIONING_COLUMNS, None),
            F.lit(" is "),
            "given",
        ),
    )
    finding = F.struct("share", column.alias("column"), description.alias("text"))
    return rare_values.select(*_OBSERVATION_COLUMNS, finding.alias("lead"))


def _compute_conditional_frequencies(observations: DataFrame) -> DataFrame:
    """Compute each value's relative frequency (`share`) per feature and conditioning value."""
    counts = checkpoint(observations.groupBy(*_OBSERVATION_COLUMNS).count())
    totals = counts.groupBy("trait", "given").agg(F.sum("count").alias("total"))
    with_totals = lookup_join(counts, totals, ["trait", "given"])
    return with_totals.select(
        *_OBSERVATION_COLUMNS, (F.col("count") / F.col("total")).alias("share")
    )


def _build_features() -> dict[str, Column]:
    verbatim_columns = (
        *CATEGORICAL_COLUMNS,
        *FLAG_COLUMNS,
        "vulnerability_status",
        "audit_year",
    )
    features = {
        name: F.concat(F.lit("'"), name, F.lit("'")) for name in verbatim_columns
    }
    features[AUDIT_LAYOUT.key] = F.concat(
        F.lit("shaped like "), F.mask(AUDIT_LAYOUT.key)
    )
    features |= {name: _name_feature(name) for name in _NAME_COLUMNS}
    features |= {name: _count_feature(name) for name in AUDIT_LAYOUT.counts}
    features |= {name: _date_feature(name) for name in AUDIT_LAYOUT.dates}
    return {name: fill_null(feature, "missing") for name, feature in features.items()}


def _name_feature(column: str) -> Column:
    return (
        F.when(trimmed(column).isin(*NULL_MARKERS), "a placeholder")
        .when(F.length(column) > 200, "very long")
        .when(F.col(column).rlike(r"(?U)\A\s|\s\z|\p{Cntrl}"), "badly spaced")
        .when(F.isnotnull(column), "given")
    )


def _count_feature(column: str) -> Column:
    raw_text = F.col(AUDIT_LAYOUT.text_column(column))
    number = F.col(column)
    return (
        F.when(raw_text != number.cast("string"), "not a plain number")
        .when(number >= 100, "100 or more")
        .when(number > 0, "positive")
        .when(number < 0, "negative")
        .when(raw_text.isNotNull(), "zero")
    )


def _date_feature(column: str) -> Column:
    age_days = F.datediff("assessment_date", AUDIT_LAYOUT.date_column(column))
    return (
        F.when(F.abs(age_days) > 5 * 365, "over five years off")
        .when(age_days < 0, "in the future")
        .when(age_days >= 0, "in the past")
        .when(F.isnotnull(column), "unreadable")
    )
