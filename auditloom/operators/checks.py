"""Data quality check types that a rule can apply, and their evaluation on any DataFrame.

Row-level conditions are evaluated in a shared pass. Hundreds fit in one pass; more are split across
several passes, which are checkpointed to keep the query plan bounded. Each check that depends on
other rows adds its own join, although `Unique` needs none when failures are only counted.
"""

from __future__ import annotations

import operator
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import batched

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from auditloom.functions.columns import isolate_codegen
from auditloom.functions.text import trim_to_null
from auditloom.operators.relational import fits_broadcast, lookup_join, union_all
from auditloom.session import checkpoint

FAILED_CHECKS = "failed_checks"

# Number of conditions grouped into each `isolate_codegen` call.
CONDITIONS_PER_METHOD = 8

CONDITIONS_PER_PASS = 250


@dataclass(frozen=True, eq=False)
class Condition:
    """Row-level check that fails the rows for which `fails` is true; false and null pass.

    `dated` indicates that it reads parsed dates or `assessment_date`, which vary between runs.
    """

    fails: Column
    dated: bool = False


@dataclass(frozen=True)
class Unique:
    """Uniqueness check that fails every row duplicated on `columns`, including the first occurrence.

    Strings are trimmed before comparison. A row with a null or blank key value is never a duplicate.
    """

    columns: tuple[str, ...]

    def mark(self, rows: DataFrame, scope: Sequence[str], name: str) -> DataFrame:
        """Add the boolean column `name`, true for rows that are duplicated within their `scope`.

        Duplicate keys are computed eagerly from the key columns alone. If either the duplicate or
        the unique keys are small enough to broadcast, the full rows are never shuffled.
        """
        keyed_df, keys = self._keyed(rows)
        join_keys = [*scope, *keys]
        key_counts = keyed_df.groupBy(*join_keys).agg(self._repeats(keys))

        def join_flag(lookup_df: DataFrame, is_duplicate: bool) -> DataFrame:
            return lookup_join(
                keyed_df,
                lookup_df.withColumn(name, F.lit(is_duplicate)),
                join_keys,
                "left",
            )

        duplicate_keys = checkpoint(key_counts.filter("repeats > 0").select(*join_keys))
        if fits_broadcast(duplicate_keys):
            return join_flag(F.broadcast(duplicate_keys), True).drop(*keys)
        keys_not_null = reduce(operator.and_, map(F.isnotnull, join_keys))
        unique_keys = checkpoint(
            key_counts.filter(keys_not_null & (F.col("repeats") == 0)).select(
                *join_keys
            )
        )
        if fits_broadcast(unique_keys):
            joined_df = join_flag(F.broadcast(unique_keys), False)
            return joined_df.withColumn(name, F.coalesce(name, keys_not_null)).drop(
                *keys
            )
        return join_flag(duplicate_keys.hint("merge"), True).drop(*keys)

    def tally(self, rows: DataFrame, scope: Sequence[str], number: int) -> DataFrame:
        """Count total and failing rows per scope, reported under the check number `number`."""
        keyed_df, keys = self._keyed(rows)
        key_counts = keyed_df.groupBy(*scope, *keys).agg(
            F.expr("count(*) AS size"), self._repeats(keys)
        )
        return key_counts.groupBy(*scope).agg(
            F.expr("sum(size) AS total_records"),
            F.expr(f"array({number}) AS checks"),
            F.expr("array(sum(repeats)) AS failed"),
        )

    def _keyed(self, rows: DataFrame) -> tuple[DataFrame, list[str]]:
        keys = {
            f"_key_{i}": (
                trim_to_null(name) if _is_string_column(rows, name) else F.col(name)
            )
            for i, name in enumerate(self.columns)
        }
        return rows.withColumns(keys), list(keys)

    @staticmethod
    def _repeats(keys: Sequence[str]) -> Column:
        non_null_count = f"count({', '.join(keys)})"
        return F.expr(f"if({non_null_count} > 1, {non_null_count}, 0) AS repeats")


@dataclass(frozen=True, eq=False)
class ExistsIn:
    """Referential integrity check that `column` matches a `target_column` value in `target`.

    Null always fails.
    """

    column: str
    target: DataFrame
    target_column: str

    def mark(self, rows: DataFrame, scope: Sequence[str], name: str) -> DataFrame:
        """Add the boolean column `name`, true for unmatched rows. `scope` is ignored."""
        source_key = F.col(self.column)
        target_key = F.col(self.target_column)
        if (
            rows.schema[self.column].dataType
            != self.target.schema[self.target_column].dataType
        ):
            source_key = source_key.cast("string")
            target_key = target_key.cast("string")
        lookup_df = (
            self.target.select(target_key.alias("_value"))
            .distinct()
            .withColumn(name, F.lit(False))
        )
        joined_df = lookup_join(
            rows.withColumn("_value", source_key), lookup_df, ["_value"], "left"
        )
        return joined_df.withColumn(name, F.col(name).isNull()).drop("_value")


Check = Condition | Unique | ExistsIn


def flag_failed_checks(
    rows: DataFrame, checks: Mapping[int, Check], scope: Sequence[str] = ()
) -> DataFrame:
    """Append the numbers of the checks that each row fails to its `failed_checks` array.

    `scope` lists the columns within which values must be unique. Conditions are evaluated before
    any join, so that joins carry their results instead of their input columns.
    """
    conditions, join_checks = _split_checks_by_type(checks, Condition)
    for pass_index, batch in enumerate(
        list(batched(conditions.items(), CONDITIONS_PER_PASS)) or [()]
    ):
        rows = _flag_conditions(checkpoint(rows) if pass_index else rows, dict(batch))
    for number, check in join_checks.items():
        updated_failures = F.expr(
            f"if(_fails, array_append({FAILED_CHECKS}, {number}), {FAILED_CHECKS})"
        )
        rows = (
            check.mark(rows, scope, "_fails")
            .withColumn(FAILED_CHECKS, updated_failures)
            .drop("_fails")
        )
    return rows


def _flag_conditions(rows: DataFrame, conditions: Mapping[int, Condition]) -> DataFrame:
    numbers = (
        F.when(check.fails, number).otherwise(-1)
        for number, check in conditions.items()
    )
    # Unlike `array_compact` and `filter`, `array_remove` keeps the conditions in generated code.
    new_failures = (
        isolate_codegen(F.array_remove(F.array(*batch), -1))
        for batch in batched(numbers, CONDITIONS_PER_METHOD)
    )
    existing_failures = (
        FAILED_CHECKS
        if FAILED_CHECKS in rows.columns
        else "CAST(array() AS array<int>)"
    )
    return rows.withColumn(
        FAILED_CHECKS, F.concat(F.expr(existing_failures), *new_failures)
    )


def count_flagged_failures(
    flagged_df: DataFrame, numbers: Iterable[int], by: Sequence[str]
) -> DataFrame:
    """Compute `total_records` and `failed_count` per group and `check_no` from flagged rows."""
    predicates = {
        number: F.expr(f"array_contains({FAILED_CHECKS}, {number})")
        for number in numbers
    }
    return _explode_failure_counts(
        _aggregate_failure_counts(flagged_df, predicates, by), predicates
    )


def count_failures(
    rows: DataFrame,
    checks: Mapping[int, Check],
    by: Sequence[str] = (),
    groups: DataFrame | None = None,
) -> DataFrame:
    """Compute `total_records` and `failed_count` per group and `check_no`.

    Uniqueness is checked within each group. If `groups` is given, the result uses its rows and
    columns instead of the groups present in the data, with zero counts for empty groups.
    """
    unique_checks, other_checks = _split_checks_by_type(checks, Unique)
    duplicate_counts = [
        check.tally(rows, by, number) for number, check in unique_checks.items()
    ]
    predicates = {}
    for number, check in other_checks.items():
        if isinstance(check, Condition):
            predicates[number] = check.fails
        else:
            rows = check.mark(rows, by, f"_fails_{number}")
            predicates[number] = F.col(f"_fails_{number}")
    counts = union_all(
        [*duplicate_counts, _aggregate_failure_counts(rows, predicates, by)]
        if predicates
        else duplicate_counts
    )
    if groups is not None:
        counts = lookup_join(groups, counts, by, "left")
    return _explode_failure_counts(counts, checks)


def _split_checks_by_type(
    checks: Mapping[int, Check], kind: type
) -> tuple[dict[int, Check], dict[int, Check]]:
    """Split checks into instances of `kind` and all others."""
    matching = {
        number: check for number, check in checks.items() if isinstance(check, kind)
    }
    return matching, {
        number: check for number, check in checks.items() if number not in matching
    }


def _aggregate_failure_counts(
    rows: DataFrame, predicates: Mapping[int, Column], by: Sequence[str]
) -> DataFrame:
    """Return one row per group and pass, with a count in `failed` for each element of `checks`."""
    if len(predicates) > CONDITIONS_PER_PASS:
        batches = map(dict, batched(predicates.items(), CONDITIONS_PER_PASS))
        return union_all(
            checkpoint(_aggregate_failure_counts(rows, batch, by)) for batch in batches
        )
    # Spark compiles each aggregate separately, but would hoist the predicates out of a `count_if`.
    counts = F.array(
        *(F.count(F.when(predicate, 1)) for predicate in predicates.values())
    )
    return rows.groupBy(*by).agg(
        F.expr("count(*) AS total_records"),
        F.expr(f"{_to_sql_array(predicates)} AS checks"),
        counts.alias("failed"),
    )


def _explode_failure_counts(counts: DataFrame, numbers: Iterable[int]) -> DataFrame:
    """Explode counts into one row per check. A group without counts gets zeros for all `numbers`."""
    explode_expr = (
        f"posexplode(coalesce(checks, {_to_sql_array(numbers)})) AS (_place, check_no)"
    )
    return counts.selectExpr("*", explode_expr).selectExpr(
        "* EXCEPT (total_records, checks, failed, _place)",
        "coalesce(total_records, 0) AS total_records",
        "coalesce(failed[_place], 0) AS failed_count",
    )


def _to_sql_array(numbers: Iterable[int]) -> str:
    return f"array({', '.join(map(str, numbers))})"


def _is_string_column(rows: DataFrame, column: str) -> bool:
    return isinstance(rows.schema[column].dataType, StringType)
