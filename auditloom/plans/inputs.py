"""Input table access and shared settings for the named queries."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, datetime, timezone
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from auditloom.operators.impact import Target, trace_impact
from auditloom.operators.issues import Findings, issues_by_application
from auditloom.operators.normalize import normalize_records, get_raw_text_columns
from auditloom.operators.rules import RuleSet
from auditloom.operators.validation import Validation
from auditloom.session import new_scratch_path
from auditloom.sources import tables
from auditloom.sources.tables import Table
from auditloom.sources.warehouse import Warehouse

# Named queries that aren't tied to a stored run use this fixed as-of time and parse dates day-first,
# so their results don't depend on the system clock.
ASSESSMENT_DATE = date(2026, 8, 3)
ASSESSMENT_TIME = datetime(2026, 8, 3, 12, tzinfo=timezone.utc)
DAYFIRST = True

# Input tables for the validator (excluding staging) and the proposal job (excluding proposals).
VALIDATOR_TABLES = (tables.RULE_REGISTRY, tables.IMPACT_MAPPINGS, tables.REPORT_CATALOG)
PROPOSER_TABLES = (
    *VALIDATOR_TABLES,
    tables.AUDIT_RECORDS,
    tables.VALIDATION_RUNS,
    tables.MODEL_REPLIES,
)


@dataclass(frozen=True)
class Inputs:
    """Reader for a directory containing one ``<table>.parquet`` per input table."""

    spark: SparkSession
    folder: str

    def path(self, table_name: str) -> str:
        """Return the Parquet path of a table."""
        return f"{self.folder.rstrip('/')}/{table_name}.parquet"

    def read(self, table: Table) -> DataFrame:
        """Read a table using its declared schema."""
        return table.read(self.spark, self.path(table.name))

    def open(self, table_name: str) -> DataFrame:
        """Read a table, inferring the schema from its files."""
        return self.spark.read.parquet(self.path(table_name))

    def warehouse(
        self,
        *external_tables: Table,
        copied: tuple[Table, ...] = (),
        downstream: tuple[Table, ...] = (tables.REPORT_CATALOG,),
    ) -> Warehouse:
        """Create a warehouse that reads `external_tables` in place and holds copies of `copied`."""
        paths = {table.name: self.path(table.name) for table in external_tables}
        target_names = [table.name for table in downstream]
        warehouse = Warehouse(
            self.spark, new_scratch_path(self.spark, "warehouse"), paths, target_names
        )
        if copied:
            with warehouse.commit() as commit:
                for table in copied:
                    commit.replace(table, self.read(table))
        return warehouse

    def validation_against(self, registry: DataFrame) -> Validation:
        """Build a validation of all requested runs against the given rule registry."""
        runs = self.read(tables.VALIDATION_RUNS)
        return Validation(self.records, runs, RuleSet.from_registry(registry))

    def impact_of(self, failures: DataFrame) -> DataFrame:
        """Trace failures to the report catalog using the impact mappings."""
        return trace_impact(failures, self.read(tables.IMPACT_MAPPINGS), [self.catalog])

    @property
    def landing(self) -> str:
        """The path to the landing files."""
        return self.path(tables.LANDING_FILES.name)

    @cached_property
    def records(self) -> DataFrame:
        """The staged audit records."""
        return self.read(tables.AUDIT_RECORDS)

    @cached_property
    def assessed_records(self) -> DataFrame:
        """The staged records, normalized using the shared assessment date and date order."""
        return normalize_records(self.records, ASSESSMENT_DATE, DAYFIRST)

    @cached_property
    def catalog(self) -> Target:
        """The report catalog, used as the target for impact analysis and drift detection."""
        return Target(self.read(tables.REPORT_CATALOG))

    @cached_property
    def validation(self) -> Validation:
        """The validation of all requested runs against the current rule registry."""
        return self.validation_against(self.read(tables.RULE_REGISTRY))

    @cached_property
    def findings(self) -> Findings:
        """The findings of the latest run."""
        return Findings.of_newest_run(self.validation)

    @cached_property
    def kept_findings(self) -> Findings:
        """Checkpointed `findings`, for jobs that read the failing records multiple times."""
        return self.findings.checkpointed("batch_id", *get_raw_text_columns().values())

    @cached_property
    def issues(self) -> DataFrame:
        """The latest run's issues with their remediation status."""
        return issues_by_application(
            self.findings, self.read(tables.REMEDIATION_ACTIONS)
        )
