"""Reference implementations of the named queries in plain DuckDB SQL.

The statements share no logic with the Spark code and favour clarity over speed, so they serve as an
independent check. Each file contains one SELECT and may reference other files' results by name.
This module only assembles the statements; the caller provides the DuckDB connection.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from graphlib import TopologicalSorter
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}

_RELATION_PATTERN = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")

# A SQL file can validate runs other than the stored ones with a "-- runs: <file>" directive.
DEFAULT_RUNS_QUERY = "run_settings"
_RUNS_DIRECTIVE_PATTERN = re.compile(r"^-- runs: (\w+)$", re.MULTILINE)

_WHITESPACE_CHARS = "".join(
    c for c in map(chr, range(0x3001)) if c.isspace() and not "\x1c" <= c < " "
)
_UNSAFE_CONDITION_PATTERN = re.compile(
    r"(?i)\bselect\b|\b(?!(?:in|and|or|not)\b)\w+\s*\(|[^\w\s(),=<>!-]"
)


def names() -> set[str]:
    """Return the names of all SQL files. A file that implements a named query shares its name."""
    return set(_SQL_FILES)


def register_parquet_views(connection, data_dir: str):
    """Create a view for each ``<table>.parquet`` in `data_dir` and return the connection."""
    connection.execute("SET TimeZone = 'UTC'")
    for path in Path(data_dir).glob("*.parquet"):
        parquet_path = path / "*.parquet" if path.is_dir() else path
        connection.read_parquet(str(parquet_path)).create_view(path.stem)
    return connection


def get_valid_conditions(connection) -> list[str]:
    """Return the stored conditions that are boolean and contain no function calls or subqueries."""
    records = connection.sql(statement("run_records"))

    def is_valid_condition(text: str) -> bool:
        if _UNSAFE_CONDITION_PATTERN.search(re.sub("'[^']*'", "", text)):
            return False
        try:
            return records.select(f"({text})").types == ["BOOLEAN"]
        except Exception:
            return False

    condition_rows = connection.sql(statement("stated_conditions")).fetchall()
    return sorted(text for (text,) in condition_rows if is_valid_condition(text))


def statement(name: str, conditions: Sequence[str] = ()) -> str:
    """Build a self-contained statement for query `name`, with one CTE per `resolve_query_steps` entry."""
    ctes = (
        f"{step} AS (\n{text})"
        for step, text in resolve_query_steps(name, conditions).items()
    )
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"


def resolve_query_steps(name: str, conditions: Sequence[str] = ()) -> dict[str, str]:
    """Return the SELECT statements for query `name` and its dependencies, in topological order.

    SQL can't evaluate expressions stored as text in a table, so the valid `conditions` are inlined.
    """
    files = _SQL_FILES | {DEFAULT_RUNS_QUERY: _SQL_FILES[get_runs_query_name(name)]}
    templates, dependencies, stack = {}, {}, [name]
    while stack:
        step = stack.pop()
        templates[step] = files[step].read_text()
        dependencies[step] = [
            dep for dep in _RELATION_PATTERN.findall(templates[step]) if dep in files
        ]
        stack += [dep for dep in dependencies[step] if dep not in templates]
    sorted_steps = TopologicalSorter(dependencies).static_order()
    return {
        step: _render_template(templates[step], conditions) for step in sorted_steps
    }


def get_runs_query_name(name: str) -> str:
    """Return the name of the query that lists the runs validated by query `name`."""
    directive = _RUNS_DIRECTIVE_PATTERN.search(_SQL_FILES[name].read_text())
    return directive[1] if directive else DEFAULT_RUNS_QUERY


def _render_template(text: str, conditions: Sequence[str]) -> str:
    when_clauses = "".join(
        f"\nWHEN expression = {_quote_literal(expr)} THEN ({expr})"
        for expr in conditions
    )
    substitutions = {
        "white_space": _quote_literal(_WHITESPACE_CHARS),
        "is_usable": f"list_contains([{', '.join(map(_quote_literal, conditions))}], expression) IS TRUE",
        "condition_holds": f"CASE WHEN expression IS NULL THEN FALSE {when_clauses} END",
    }
    return re.sub(r"\{\{ (\w+) \}\}", lambda match: substitutions[match[1]], text)


def _quote_literal(text: str) -> str:
    return "'" + text.replace("'", "''") + "'"
