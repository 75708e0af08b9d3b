"""Validation of rule expressions before Spark executes them.

Conditions are written by people and by language models, and Spark SQL would run anything,
including subqueries and calls into the JVM. A condition is therefore *usable* only if it is
boolean, compares matching types, and consists of the record's columns, string and integer
literals, TRUE, FALSE, comparisons, [NOT] IN lists, IS [NOT] NULL, IS [NOT] DISTINCT FROM, AND, OR,
NOT and parentheses.

The validator is a column expression, so it processes a table of proposals like any other data. It
maps each token to a symbol (``a = 'x' AND n > 0`` has the shape ``T=t&N=n``) and matches the
shape against a regex. Parsing and executing a usable condition is left to Spark.
"""

from __future__ import annotations

import json
import re
from decimal import Decimal
from functools import cache

from py4j.protocol import Py4JError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from auditloom.functions.text import trim_to_null, fill_null
from auditloom.layout import AUDIT_LAYOUT, RecordLayout
from auditloom.operators.relational import create_local_df

EXPRESSION = "expression"
UNIQUE = "unique"

UNCOMPILABLE_REASON = "too deeply nested for Spark to compile"

# A condition with more parentheses and logical operators than the limit is first test-compiled in
# isolation, wrapped in extra nesting levels to simulate the query plan it will be part of.
_NESTING_PATTERN = r"(?i)\(|\b(?:and|or|not)\b"
_MAX_SAFE_NESTING = 30
_NESTING_HEADROOM = 20

# Integers at or above this value exceed any possible count.
_INTEGER_CLAMP = 10**19

_STRING_LITERAL = r"'(?:[^']++|'')*+'"
_INTEGER_LITERAL = r"[+-]?[0-9]++"
_KEYWORD_PHRASE = r"(?i:IS\s++(?:NOT\s++)?(?:NULL|DISTINCT\s++FROM)|NOT\s++IN)\b"
_TOKEN = rf"{_STRING_LITERAL}|{_KEYWORD_PHRASE}|[+-]?\w++|[<>=!]++|\S"

# Columns are T (text), N (number) or D (date); literals are t, n or b (boolean).
_KEYWORD_SYMBOLS = {
    **dict.fromkeys(("=", "==", "<>", "!=", "<", "<=", ">", ">="), "="),
    **dict.fromkeys(("is distinct from", "is not distinct from"), "="),
    **dict.fromkeys(("is null", "is not null"), "?"),
    **dict.fromkeys(("in", "not in"), "@"),
    **dict.fromkeys(("and", "or"), "&"),
    **dict.fromkeys(("true", "false"), "b"),
    "not": "!",
    "(": "(",
    ")": ")",
    ",": ",",
}
_FORBIDDEN_SYMBOL = "#"
_IN_LIST = r"@\(([tnb])(?:,\1)*+\)"
_PREDICATE = r"!*+(?:[Tt]=[Tt]|[Nn]=[Nn]|D=D|b=b|[TtNnDb]\?|b)"
_PREDICATE_CHAIN = rf"{_PREDICATE}(?:&{_PREDICATE})*+"


def validate_rules(rules: DataFrame, layout: RecordLayout = AUDIT_LAYOUT) -> DataFrame:
    """Validate each row's `rule_type` and `expression` without executing the rule.

    Adds `usable`; `reason`, which is null for a usable rule; `columns_used`, the record columns
    that a usable rule reads; and `dated`, whether its outcome depends on a run's date settings.
    """
    for columns in _build_validation_steps(layout):
        rules = rules.withColumns(columns)
    return rules.drop("_words", "_shape")


def validate_conditions(
    df: DataFrame, layout: RecordLayout = AUDIT_LAYOUT
) -> DataFrame:
    """Apply `validate_rules` to rows whose `expression` is a condition about to be executed.

    Conditions that Spark fails to compile are also marked unusable.
    """
    spark = df.sparkSession
    conditions = df.withColumn("rule_type", F.lit(EXPRESSION))
    validated = validate_rules(conditions, layout).drop("rule_type")
    deeply_nested = validated.filter(
        F.regexp_count("expression", F.lit(_NESTING_PATTERN)) > _MAX_SAFE_NESTING
    )
    candidates = (
        deeply_nested.select("expression", "usable").distinct().toLocalIterator()
    )
    expressions = (text for text, usable in candidates if usable)
    uncompilable = [
        (text, True) for text in expressions if not can_compile(spark, text, layout)
    ]
    if not uncompilable:
        return validated
    flagged = validated.join(
        create_local_df(spark, uncompilable, "expression string, _broken boolean"),
        "expression",
        "left",
    )
    reason = F.when(F.col("_broken"), UNCOMPILABLE_REASON).otherwise(F.col("reason"))
    return flagged.withColumns({"reason": reason, "usable": reason.isNull()}).drop(
        "_broken"
    )


def can_compile(
    spark: SparkSession, text: str, layout: RecordLayout = AUDIT_LAYOUT
) -> bool:
    """Return whether Spark can compile a usable condition. Deep nesting may overflow its stack."""
    if len(re.findall(_NESTING_PATTERN, text)) <= _MAX_SAFE_NESTING:
        return True
    dummy_number = F.col("id")
    dummy_date = F.date_from_unix_date(F.col("id").cast("int"))
    dummy_columns = {name: dummy_number.cast("string") for name in layout.columns}
    dummy_columns |= dict.fromkeys(layout.counts, dummy_number)
    dummy_columns |= dict.fromkeys(
        [*map(layout.date_column, layout.dates), "assessment_date"], dummy_date
    )
    wrapped = (
        "assessment_date IS NULL OR NOT (" * _NESTING_HEADROOM
        + text
        + ")" * _NESTING_HEADROOM
    )
    try:
        spark.range(1).withColumns(dummy_columns).select(
            compile_condition(wrapped).alias("holds")
        ).first()
    except (Py4JError, PySparkException):
        return False
    return True


def compile_condition(text: str) -> Column:
    """Compile a usable condition into a column expression.

    Its literals follow standard SQL, so Spark's backslash escapes and ``${...}`` substitution
    are disabled. Neither character can appear outside a literal in a usable condition.
    """
    simplified = _strip_redundant_parentheses(_clamp_integer_literals(text))
    return F.expr(simplified.replace("\\", "\\\\").replace("$", "\\u0024"))


def _strip_redundant_parentheses(text: str) -> str:
    """Remove parentheses that only wrap another pair. Spark's parser is very slow on them."""
    parts = [
        part for part in re.split(rf"({_STRING_LITERAL}|[()])", text) if part.strip()
    ]
    open_indices, last_pair = [], None
    for index, part in enumerate(parts):
        if part == "(":
            open_indices.append(index)
        elif part == ")":
            start = open_indices.pop()
            if last_pair == (start + 1, index - 1):
                parts[start] = parts[index] = ""
            last_pair = start, index
    return "".join(parts)


def _clamp_integer_literals(text: str) -> str:
    """Replace integer literals that may overflow in Spark with ones that compare the same way."""
    parts = re.split(rf"({_STRING_LITERAL}|\b[0-9]{{20,}}\b)", text)
    values = {part: Decimal(part) for part in parts[1::2] if not part.startswith("'")}
    oversized = sorted({value for value in values.values() if value >= _INTEGER_CLAMP})
    clamped = {value: _INTEGER_CLAMP + rank for rank, value in enumerate(oversized)}
    replacements = {
        part: str(clamped.get(value, value)) for part, value in values.items()
    }
    return "".join(replacements.get(part, part) for part in parts)


@cache
def _build_validation_steps(layout: RecordLayout) -> list[dict[str, Column]]:
    """Return the columns to add at each step. Cached: they are slow to build and used by every job."""
    columns = {name.lower(): name for name in layout.columns}
    parsed_dates = {layout.date_column(name).lower(): name for name in layout.dates}
    date_columns = [*parsed_dates, "assessment_date"]
    type_symbols = {
        token: "N" if name in layout.counts else "T" for token, name in columns.items()
    }
    tokens = F.transform(
        F.regexp_extract_all("expression", F.lit(_TOKEN), 0),
        lambda token: F.lower(F.regexp_replace(token, r"\s+", " ")),
    )
    usable = F.isnull("reason")
    source_columns = _constant_map(columns | parsed_dates)
    columns_used = F.array_distinct(
        F.array_compact(F.transform("_words", lambda token: source_columns[token]))
    )
    return [
        {"_words": tokens},
        {
            "_shape": _shape(
                type_symbols | dict.fromkeys(date_columns, "D") | _KEYWORD_SYMBOLS
            )
        },
        {"reason": _unusable_reason(list(columns))},
        {
            "usable": usable,
            "columns_used": F.when(usable, F.sort_array(columns_used)).otherwise(
                F.array()
            ),
            "dated": usable & F.arrays_overlap("_words", F.lit(date_columns)),
        },
    ]


def _shape(symbols: dict[str, str]) -> Column:
    """Encode the lower-cased tokens in `_words` as a string with one symbol per token."""

    def to_symbol(token: Column) -> Column:
        return (
            F.when(token.rlike(rf"\A{_STRING_LITERAL}\z"), "t")
            .when(token.rlike(rf"\A{_INTEGER_LITERAL}\z"), "n")
            .otherwise(fill_null(_constant_map(symbols)[token], _FORBIDDEN_SYMBOL))
        )

    return F.array_join(F.transform("_words", to_symbol), "")


def _unusable_reason(column_names: list[str]) -> Column:
    """Return the reason a rule is unusable, or null if it is usable."""
    text = trim_to_null("expression")
    shape = F.col("_shape")
    unknown_column_reason = F.when(
        ~F.lower(text).isin(column_names), "not the name of a column"
    )
    forbidden_token = F.try_element_at("_words", F.instr(shape, _FORBIDDEN_SYMBOL))
    return (
        F.when(
            ~fill_null("rule_type", "").isin(EXPRESSION, UNIQUE), "unknown rule type"
        )
        .when(text.isNull(), "no expression")
        .when(F.col("rule_type") == UNIQUE, unknown_column_reason)
        .when(
            shape.contains(_FORBIDDEN_SYMBOL),
            F.concat(F.lit("not allowed: "), forbidden_token),
        )
        .when(~_is_valid_condition(shape), "not a well-formed condition on like types")
    )


def _is_valid_condition(shape: Column) -> Column:
    """Check that a shape reduces to a chain of predicates, resolving innermost parentheses first."""

    def reduce_innermost(acc: Column, _: Column) -> Column:
        unwrapped = F.regexp_replace(acc, r"\(([TtNnD])\)", "$1")
        return F.regexp_replace(unwrapped, rf"\({_PREDICATE_CHAIN}\)", "b")

    # An IN list of same-typed literals is type-checked like a comparison with one of them.
    without_lists = F.regexp_replace(shape, _IN_LIST, "=$1")
    open_parens = F.regexp_extract_all(without_lists, F.lit(r"\("), 0)
    return F.aggregate(open_parens, without_lists, reduce_innermost).rlike(
        rf"\A{_PREDICATE_CHAIN}\z"
    )


def _constant_map(entries: dict[str, str]) -> Column:
    return F.from_json(F.lit(json.dumps(entries)), "map<string,string>")
