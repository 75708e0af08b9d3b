"""Named queries: functions that take a SparkSession and an input directory and return a DataFrame.

Queries that write data use a new warehouse under ``spark.checkpoint.dir``, so the input directory
is never modified.
"""

from __future__ import annotations

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]


def discover_queries() -> dict[str, Query]:
    """Return all public ``(spark, data_dir)`` functions in this package's modules, keyed by name."""
    queries = {}
    for module in pkgutil.iter_modules(__path__, f"{__name__}."):
        if not module.ispkg:
            queries |= inspect.getmembers(import_module(module.name), _is_query)
    return queries


def _is_query(member: object) -> bool:
    is_public = inspect.isfunction(member) and not member.__name__.startswith("_")
    return is_public and inspect.getfullargspec(member).args == ["spark", "data_dir"]
