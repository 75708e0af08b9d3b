"""User-defined checks written in code, for logic that rule conditions can't express."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from auditloom.operators.checks import Condition
from auditloom.operators.rules import Rule, RuleSet
from auditloom.operators.validation import summarise_table
from auditloom.session import checkpoint

# Takes the records and returns a boolean column that is true for failing records. Logic that needs
# Python can use a pandas UDF.
CustomCheck = Callable[[DataFrame], Column]


def run_custom_checks(
    records: DataFrame, checks: Mapping[str, CustomCheck], by: Sequence[str] = ()
) -> DataFrame:
    """Run `summarise_table` on named checks, isolating errors so other checks are unaffected.

    A check that raises, or doesn't return one boolean per record, is reported as an unusable
    rule. All checks run in a single pass and are only retried individually if that pass fails.
    """

    def build_summary(rules: list[Rule]) -> DataFrame:
        return checkpoint(
            summarise_table(records, RuleSet.of(records.sparkSession, rules), by)
        )

    rules = [_build_rule(records, name, check) for name, check in checks.items()]
    try:
        return build_summary(rules)
    except PySparkException:
        return build_summary([_tried(records, rule) for rule in rules])


def _build_rule(records: DataFrame, name: str, check: CustomCheck) -> Rule:
    try:
        failure_condition = check(records)
        if not isinstance(failure_condition, Column):
            raise TypeError(
                f"gave one {type(failure_condition).__name__} instead of an answer per record"
            )
        # Using the column in a filter rejects aggregates, window functions and generators.
        if (
            records.where(failure_condition)
            .select(failure_condition)
            .schema[0]
            .dataType
            != BooleanType()
        ):
            raise TypeError("gave answers that aren't true or false")
    except Exception as error:
        return _build_unusable_rule(name, error)
    return Rule(name, Condition(failure_condition))


def _tried(records: DataFrame, rule: Rule) -> Rule:
    try:
        if rule.check:
            records.agg(F.count(rule.check.fails)).first()
    except PySparkException as error:
        return _build_unusable_rule(rule.rule_id, error)
    return rule


def _build_unusable_rule(name: str, error: Exception) -> Rule:
    first_line = str(error).strip().partition("\n")[0]
    return Rule(name, None, reason=f"{type(error).__name__}: {first_line}")
