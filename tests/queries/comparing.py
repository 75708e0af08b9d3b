"""Helpers for running the reference SQL and comparing its results with Spark's."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Mapping, Sequence

import duckdb

from auditloom.plans import sql


class SqlRunner:
    """Runs the reference SQL on DuckDB, materializing shared steps as tables for reuse."""

    def __init__(self, database: duckdb.DuckDBPyConnection):
        self.database = database
        self._conditions = sql.get_valid_conditions(database)

    def __getitem__(self, name: str) -> list[dict]:
        if sql.get_runs_query_name(name) != sql.DEFAULT_RUNS_QUERY:
            return self.select(sql.statement(name, self._conditions))
        for step, step_sql in sql.resolve_query_steps(name, self._conditions).items():
            self.database.execute(f"CREATE TABLE IF NOT EXISTS {step} AS {step_sql}")
        return self.select(f"FROM {name}")

    def select(self, statement: str) -> list[dict]:
        return self.database.sql(statement).to_arrow_table().to_pylist()


def assert_same_rows(actual: Iterable[Mapping], expected: Sequence[Mapping]) -> None:
    """Assert that the rows are equal as multisets, comparing only the columns in `expected`."""
    assert expected, "the sample has nothing to compare"
    actual_counts, expected_counts = (
        Counter(
            tuple(_normalize_value(row[column]) for column in expected[0])
            for row in rows
        )
        for rows in (actual, expected)
    )
    extra = list(actual_counts - expected_counts)
    missing = list(expected_counts - actual_counts)
    assert not extra and not missing, f"surplus {extra[:3]}, missing {missing[:3]}"


def _normalize_value(value: object) -> object:
    if isinstance(value, float):
        return f"{value + 0.0:.11g}"
    return tuple(value) if isinstance(value, list) else value
