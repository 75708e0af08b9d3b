"""Resolution of the downstream tables referenced by impact mappings and existence rules."""

from __future__ import annotations

import logging
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from functools import cache

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from auditloom.functions.text import null_if_empty
from auditloom.layout import AUDIT_LAYOUT, RecordLayout
from auditloom.operators.impact import TARGET_TAGS, Target
from auditloom.operators.relational import lookup_join

log = logging.getLogger(__name__)

RESOLVED = "resolved"

_SKIPPED_LOG_FORMAT = "skipped %d mapping(s), such as %s: no usable %s"


@dataclass(frozen=True)
class TargetResolution:
    """The distinct resolved `targets`, and all `mappings` with their `verdict`.

    The verdict is the first that applies: incomplete (no table or no join key), unreadable (table
    missing or unreadable), missing_key (join key not in both the records and the table), resolved.
    """

    targets: Sequence[Target]
    mappings: DataFrame

    def outcomes(
        self, runs: DataFrame, impact: DataFrame, drift: DataFrame
    ) -> DataFrame:
        """Return the verdict per run and mapping, with `impact_rows` and `drifted_records` if resolved.

        `drift` contains the drift counts per batch and target.
        """
        is_resolved = F.col("verdict") == RESOLVED
        expanded_runs = runs.select(
            "run_id", "batch_id", F.explode(F.lit([True, False])).alias("resolved")
        )
        mappings = self.mappings.select("mapping_name", *TARGET_TAGS, "verdict")
        run_mappings = lookup_join(
            expanded_runs, mappings.withColumn("resolved", is_resolved), ["resolved"]
        )
        impact_counts = impact.groupBy("run_id", "mapping_name").agg(
            F.count("*").alias("impact_rows")
        )
        with_counts = run_mappings.join(
            impact_counts, ["run_id", "mapping_name"], "left"
        )
        with_counts = lookup_join(
            with_counts, drift, ["batch_id", *TARGET_TAGS], "left"
        )
        count_columns = "impact_rows", "drifted_records"
        counts = (
            F.when(is_resolved, F.zeroifnull(name)).alias(name)
            for name in count_columns
        )
        return with_counts.select("run_id", *mappings.columns, *counts)


class DownstreamCatalog:
    """A catalog of the tables in `names`, each opened lazily with `open_table`."""

    def __init__(
        self,
        names: Collection[str],
        open_table: Callable[[str], DataFrame],
        layout: RecordLayout = AUDIT_LAYOUT,
    ):
        self._names = list(names)
        self._open_table = open_table
        self._layout = layout
        self._table = cache(self._try_to_open)

    def target(self, table_name: str | None, join_key: str | None) -> Target | None:
        """Return the table as a target if it is readable and shares the join key with the records."""
        df = self._table(table_name)
        if (
            df is None
            or join_key not in self._layout.columns
            or join_key not in df.columns
        ):
            return None
        return Target(df, table_name, join_key, self._layout)

    def resolve(self, mappings: DataFrame) -> TargetResolution:
        """Resolve the targets of any number of mappings, and log the mappings that are skipped."""
        table_col, key_col = map(F.col, TARGET_TAGS)
        # Unknown names are grouped under null, which bounds the collect by the known tables and columns.
        group_keys = F.when(table_col.isin(self._names), table_col), F.when(
            key_col.isin(*self._layout.columns), key_col
        )
        groups = (
            mappings.groupBy(*group_keys)
            .agg(F.count("*"), F.min("mapping_name"))
            .collect()
        )
        targets, is_resolved = [], F.lit(False)
        for table_name, join_key, count, example in sorted(groups, key=str):
            if target := self.target(table_name, join_key):
                targets.append(target)
                is_resolved |= (table_col == table_name) & (key_col == join_key)
            else:
                missing = "table" if self._table(table_name) is None else "key"
                log.warning(_SKIPPED_LOG_FORMAT, count, example, missing)
        readable_tables = sorted(
            {
                table_name
                for table_name, *_ in groups
                if self._table(table_name) is not None
            }
        )
        verdict = (
            F.when(
                null_if_empty(table_col).isNull() | null_if_empty(key_col).isNull(),
                "incomplete",
            )
            .when(~table_col.isin(readable_tables), "unreadable")
            .when(is_resolved, RESOLVED)
            .otherwise("missing_key")
        )
        return TargetResolution(targets, mappings.withColumn("verdict", verdict))

    def _try_to_open(self, table_name: str | None) -> DataFrame | None:
        if table_name not in self._names:
            return None
        try:
            return self._open_table(table_name)
        except (LookupError, PySparkException, Py4JJavaError) as error:
            log.warning(
                "table %s can't be read: %s", table_name, str(error).partition("\n")[0]
            )
            return None
