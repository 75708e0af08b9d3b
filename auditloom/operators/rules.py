"""Rule sets, loaded from a registry table or defined in code."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import cache, partial
from typing import NamedTuple

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from auditloom.layout import AUDIT_LAYOUT, RecordLayout
from auditloom.operators.checks import Check, Condition, ExistsIn, Unique
from auditloom.operators.conditions import (
    UNCOMPILABLE_REASON,
    UNIQUE,
    compile_condition,
    can_compile,
    validate_rules,
)
from auditloom.operators.downstream import DownstreamCatalog
from auditloom.operators.relational import (
    create_local_df,
    lookup_join,
    materialise_lookup,
)
from auditloom.session import checkpoint

log = logging.getLogger(__name__)

RULE_DETAILS = ("rule_name", "severity", "dimension", "description")

# Defaults for fields left empty on a new rule.
RULE_DEFAULTS = {"severity": "High", "dimension": "Unknown"}

# Referential integrity rule of the form "<column> IN <table>". A record fails if its value is
# missing from the column of the same name in the downstream table.
EXISTS_IN = "exists_in"
EXISTS_SEPARATOR = " IN "

# Registries with up to this many rules are collected to the driver. For larger ones, only the
# distinct usable checks are collected and the rules stay distributed.
MAX_FETCHED_RULES = 1000

# Number of the no-op check assigned to unusable rules. It never fails a record.
_NO_CHECK = 0

_CHECK_KEY = ("rule_type", "expression")
_VERDICT_SCHEMA = "reason string, columns_used array<string>, check_no int"
_RULES_SCHEMA = (
    ", ".join(f"{name} string" for name in ("rule_id", *RULE_DETAILS))
    + f", {_VERDICT_SCHEMA}"
)


@dataclass(frozen=True)
class Rule:
    """A rule defined in code. If `check` is None, the rule is unusable and `reason` says why."""

    rule_id: str
    check: Check | None
    rule_name: str | None = None
    severity: str | None = None
    dimension: str | None = None
    description: str | None = None
    columns_used: Sequence[str] = ()
    reason: str | None = None


@dataclass(frozen=True)
class RuleSet:
    """Compiled rules, ready for evaluation.

    `checks` holds the deduplicated checks, numbered from 0. `rules` has one row per rule, with its
    details, the `reason` if it is unusable, `columns_used` and the `check_no` of its check.
    """

    rules: DataFrame
    checks: dict[int, Check]

    @classmethod
    def of(cls, spark: SparkSession, rules: Sequence[Rule]) -> RuleSet:
        """Build a rule set from rules in code, which are trusted and may use any Spark function."""
        check_numbers, rows = {None: _NO_CHECK}, []
        for rule in rules:
            if rule.check is None:
                _log_unusable_rule(rule.rule_id, rule.reason)
            details = (getattr(rule, name) for name in RULE_DETAILS)
            check_no = check_numbers.setdefault(rule.check, len(check_numbers))
            rows.append(
                (rule.rule_id, *details, rule.reason, list(rule.columns_used), check_no)
            )
        return cls(
            create_local_df(spark, rows, _RULES_SCHEMA),
            _index_checks_by_number(check_numbers),
        )

    @classmethod
    def from_registry(
        cls,
        registry: DataFrame,
        layout: RecordLayout = AUDIT_LAYOUT,
        downstream: DownstreamCatalog | None = None,
    ) -> RuleSet:
        """Validate and compile a registry's rules. Unusable rules are logged and never executed.

        An existence rule is usable only if `downstream` contains the table it references.
        """
        spark = registry.sparkSession
        compile_check = cache(partial(_compile_check, spark, layout, downstream))
        validated_rows = validate_rules(registry, layout).take(MAX_FETCHED_RULES + 1)
        if len(validated_rows) > MAX_FETCHED_RULES:
            return cls._distributed(registry, layout, compile_check)
        rules = []
        for row in sorted(validated_rows, key=lambda row: row.rule_id):
            check, *metadata = compile_check(_ValidatedCheck.of(row))
            rules.append(
                Rule(
                    row.rule_id, check, *map(row.asDict().get, RULE_DETAILS), *metadata
                )
            )
        return cls.of(spark, rules)

    @classmethod
    def _distributed(
        cls,
        registry: DataFrame,
        layout: RecordLayout,
        compile_check: Callable[[_ValidatedCheck], _CompileResult],
    ) -> RuleSet:
        validated = checkpoint(
            validate_rules(registry.select(*_CHECK_KEY).distinct(), layout)
        )
        is_candidate = F.col("usable") | F.col("rule_type").eqNullSafe(EXISTS_IN)
        check_numbers = {None: _NO_CHECK}
        candidate_rows = []
        for row in validated.filter(is_candidate).toLocalIterator():
            check, columns_used, reason = compile_check(_ValidatedCheck.of(row))
            check_no = check_numbers.setdefault(check, len(check_numbers))
            candidate_rows.append(
                (row.rule_type, row.expression, reason, list(columns_used), check_no)
            )
        schema = f"rule_type string, expression string, {_VERDICT_SCHEMA}"
        candidates = create_local_df(registry.sparkSession, candidate_rows, schema)
        rejected = validated.filter(~is_candidate).withColumn(
            "check_no", F.lit(_NO_CHECK)
        )

        # Wrap the join key in a struct to make the join null-safe.
        join_key = F.struct(*_CHECK_KEY)
        results = candidates.unionByName(
            rejected.select(*candidates.columns)
        ).withColumn("test", join_key)
        joined = lookup_join(
            registry.withColumn("test", join_key), results.drop(*_CHECK_KEY), ["test"]
        )
        rules = materialise_lookup(
            joined.select(*StructType.fromDDL(_RULES_SCHEMA).names)
        )
        for row in (
            rules.filter("reason IS NOT NULL")
            .select("rule_id", "reason")
            .toLocalIterator()
        ):
            _log_unusable_rule(*row)
        return cls(rules, _index_checks_by_number(check_numbers))

    @property
    def dated_checks(self) -> dict[int, Check]:
        """The checks whose result depends on a run's assessment date or `dayfirst` setting."""
        return {
            n: c for n, c in self.checks.items() if isinstance(c, Condition) and c.dated
        }

    @property
    def undated_checks(self) -> dict[int, Check]:
        """The checks whose result is the same for every run of a batch."""
        dated = self.dated_checks
        return {
            check_no: check
            for check_no, check in self.checks.items()
            if check_no not in dated
        }

    def per_rule(self, rows: DataFrame, *details: str) -> DataFrame:
        """Expand per-check rows to one per rule, replacing `check_no` with `rule_id` and details."""
        rules = self.rules.select("check_no", "rule_id", *details)
        return lookup_join(rows, rules, ["check_no"]).drop("check_no")


class _ValidatedCheck(NamedTuple):
    """Validation result for a check definition. Rules with equal results share one check."""

    rule_type: str | None
    expression: str | None
    reason: str | None
    columns_used: tuple[str, ...]
    dated: bool

    @classmethod
    def of(cls, row: Row) -> _ValidatedCheck:
        return cls(
            row.rule_type,
            row.expression,
            row.reason,
            tuple(row.columns_used),
            row.dated,
        )


# The compiled check, the columns it reads, and the reason if it could not be compiled.
_CompileResult = tuple[Check | None, Sequence[str], str | None]


def _compile_check(
    spark: SparkSession,
    layout: RecordLayout,
    downstream: DownstreamCatalog | None,
    test: _ValidatedCheck,
) -> _CompileResult:
    if test.rule_type == EXISTS_IN and downstream:
        key, _, table = (test.expression or "").partition(EXISTS_SEPARATOR)
        if target := downstream.target(table, key):
            return ExistsIn(layout.text_column(key), target.rows, key), [key], None
        return None, [], "no such column in both the records and a downstream table"
    if test.reason:
        return None, [], test.reason
    if test.rule_type == UNIQUE:
        return (
            Unique(tuple(map(layout.text_column, test.columns_used))),
            test.columns_used,
            None,
        )
    if not can_compile(spark, test.expression, layout):
        return None, [], UNCOMPILABLE_REASON
    return (
        Condition(compile_condition(test.expression), test.dated),
        test.columns_used,
        None,
    )


def _index_checks_by_number(numbers: Mapping[Check | None, int]) -> dict[int, Check]:
    return {
        check_no: check or Condition(F.lit(False))
        for check, check_no in numbers.items()
    }


def _log_unusable_rule(rule_id: str, reason: str | None) -> None:
    log.warning("unusable rule %s: %s", rule_id, reason)
