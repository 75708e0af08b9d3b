"""Helpers for building column expressions."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def quoted(name: str) -> str:
    """Quote a column name with backticks so it can contain dots or spaces."""
    return "`" + name.replace("`", "``") + "`"


def lookup(key: ColumnOrName, mapping: Mapping[str, object], default: object) -> Column:
    """Look up `key` in a small constant mapping, returning `default` for unknown or null keys."""
    key = as_column(key)
    cases = (F.when(key == name, value) for name, value in mapping.items())
    return F.coalesce(*cases, F.lit(default))


def isolate_codegen(expr: Column) -> Column:
    """Force an expression into its own generated method without changing its value.

    Whole-stage codegen puts all of a stage's expressions into one Java method. The JVM does not
    JIT-compile methods over 8 kB, so they run many times slower, and a few dozen conditions reach
    that limit. Repeating the expression triggers subexpression elimination, which extracts it and
    still evaluates it only once, provided it is not inside a conditional branch.
    """
    return F.greatest(expr, expr)
