"""Load and validate existing typed tables as record sources, and cast their columns to strings."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from auditloom.functions.coercion import to_text
from auditloom.functions.columns import quoted
from auditloom.operators.relational import create_local_df

log = logging.getLogger(__name__)

# Loads a source, for example ``lambda: spark.table("crm.applications")``.
SourceLoader = Callable[[], DataFrame]

ACCEPTED = "accepted"


def inspect_source(
    name: str, loader: SourceLoader, key: str
) -> tuple[int | None, int | None, str]:
    """Return a source's row count, column count and validation status.

    The status is the first that applies of: unreadable, empty, missing_key, accepted.
    """
    try:
        source = loader()
        row_count = source.count()
    except (PySparkException, Py4JJavaError) as error:
        log.warning("source %s can't be read: %s", name, str(error).partition("\n")[0])
        return None, None, "unreadable"
    status = (
        "empty"
        if not row_count
        else ACCEPTED if key in source.columns else "missing_key"
    )
    return row_count, len(source.columns), status


def validate_sources(
    spark: SparkSession, sources: Mapping[str, SourceLoader], key: str
) -> DataFrame:
    """Return one `inspect_source` result per source. An invalid source doesn't block the others."""
    return create_local_df(
        spark,
        [
            (name, *inspect_source(name, loader, key))
            for name, loader in sources.items()
        ],
        "source_name string, row_count bigint, columns_count bigint, verdict string",
    )


def cast_to_strings(source: DataFrame) -> DataFrame:
    """Cast every column to string, leaving nulls and existing strings unchanged."""
    return source.select(
        *(
            to_text(F.col(quoted(f.name)), f.dataType).alias(f.name)
            for f in source.schema
        )
    )
