"""Command-line interface with one subcommand per job."""

from __future__ import annotations

import argparse
import logging
from argparse import Namespace
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from auditloom.audit_pack import standard_rules
from auditloom.jobs import ingest, maintenance, propose, seed
from auditloom.jobs.dashboard import RESULT_TABLES, Dashboard
from auditloom.jobs.export import export_results
from auditloom.jobs.handbooks import load_handbook_folder
from auditloom.jobs.publish import BLOCKING_SEVERITIES, publish_records
from auditloom.jobs.requests import apply_requests
from auditloom.jobs.review import apply_reviews
from auditloom.jobs.targets import trace_targets
from auditloom.jobs.upload import process_table, process_uploads
from auditloom.jobs.validate import EmptyStagingError, Validator
from auditloom.layout import AUDIT_LAYOUT, RecordLayout
from auditloom.operators.relational import union_all
from auditloom.operators.validation import RULE_OUTCOME_COLUMNS
from auditloom.plans import discover_queries
from auditloom.session import build_session
from auditloom.sources import tables
from auditloom.sources.warehouse import ConcurrentWriteError, Warehouse
from auditloom.streaming.stages import build_event_pipeline

Command = Callable[[SparkSession, Namespace], DataFrame | None]


def main(argv: Sequence[str] | None = None) -> None:
    """Run a subcommand and show or write the resulting DataFrame, if any."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    try:
        result_df = args.command(build_session(args.master, dict(args.conf)), args)
    except (ingest.InvalidSourceError, EmptyStagingError, ConcurrentWriteError) as exc:
        parser.exit(1, f"{exc}\n")
    if result_df is not None and args.output:
        result_df.write.parquet(args.output)
    elif result_df is not None:
        result_df.show(args.rows, truncate=60)


def _init(spark: SparkSession, args: Namespace) -> None:
    """Create a warehouse with the standard rules and empty result tables."""
    warehouse = _warehouse(spark, args)
    seed.install_standard_rules(warehouse)
    warehouse.create(*RESULT_TABLES)


def _seed(spark: SparkSession, args: Namespace) -> None:
    """Overwrite a lookup, rule or mapping table with the CSV files under lookups/<table>/."""
    table = seed.LOOKUPS[args.lookup].table
    seed.replace_lookup(_warehouse(spark, args), table, args.landing)


def _load_handbooks(spark: SparkSession, args: Namespace) -> None:
    """Rebuild the rule registry from the Word files under functional-docs/."""
    load_handbook_folder(_warehouse(spark, args), args.landing, standard_rules(spark))


def _ingest(spark: SparkSession, args: Namespace) -> DataFrame:
    """Stage each new CSV file under incoming/ as a batch."""
    warehouse = _warehouse(spark, args)
    ingest.ingest_folder(warehouse, args.landing, sender=_build_upload_metadata(args))
    report_df = ingest.build_ingestion_report(warehouse)
    return report_df.select(
        "source_file", "batch_id", "status", "records_loaded", "reason"
    )


def _ingest_table(spark: SparkSession, args: Namespace) -> DataFrame:
    """Stage a table of audit records, such as crm.apps or parquet.`/path`, as a batch."""
    warehouse = _warehouse(spark, args)
    table_name = args.source
    read_table = partial(spark.table, table_name)
    staged_df = ingest.ingest_table(
        warehouse,
        table_name,
        read_table,
        AUDIT_LAYOUT.key,
        AUDIT_LAYOUT,
        _build_upload_metadata(args),
    )
    return staged_df.groupBy("batch_id").count()


def _validate(spark: SparkSession, args: Namespace) -> DataFrame:
    """Validate a batch (the latest by default) against the current rules."""
    validator = Validator(_warehouse(spark, args), _layout(args))
    run_id = validator.validate_batch(
        args.batch_id, args.assessment_date, args.dayfirst
    )
    return _get_run_summary(validator.warehouse, run_id)


def _upload_table(spark: SparkSession, args: Namespace) -> DataFrame:
    """Stage a table of audit records and validate it against the current rules."""
    warehouse = _warehouse(spark, args)
    table_name = args.source
    validation_args = _layout(args), args.assessment_date, args.dayfirst
    run_id = process_table(
        warehouse,
        table_name,
        partial(spark.table, table_name),
        *validation_args,
        _build_upload_metadata(args),
    )
    return _get_run_summary(warehouse, run_id)


def _report_targets(spark: SparkSession, args: Namespace) -> DataFrame:
    """Show each mapping's impact and drift in every finished run, or why it was skipped."""
    warehouse = _warehouse(spark, args)
    trace_targets(warehouse)
    return warehouse.read(tables.MAPPING_OUTCOMES)


def _publish(spark: SparkSession, args: Namespace) -> DataFrame:
    """Publish records that pass all blocking rules and quarantine the rest."""
    warehouse = _warehouse(spark, args)
    output_tables = publish_records(warehouse, args.blocking, _layout(args))
    return union_all(map(warehouse.read, output_tables)).groupBy("outcome").count()


def _process_backlog(spark: SparkSession, args: Namespace) -> None:
    """Process all unfinished runs in validation_runs."""
    Validator(_warehouse(spark, args)).validate_backlog(args.instalments)


def _upload(spark: SparkSession, args: Namespace) -> DataFrame:
    """Ingest, validate and mine rules from each new CSV file under incoming/."""
    warehouse = _warehouse(spark, args)
    report_df = process_uploads(
        warehouse, args.landing, args.dayfirst, _build_upload_metadata(args)
    )
    metric_columns = [
        "records_loaded",
        "rules_failed",
        "confidence_score",
        "projected_score",
        "impact_rows",
    ]
    return report_df.select("source_file", "run_id", *metric_columns)


def _watch(spark: SparkSession, args: Namespace) -> None:
    """Stage, validate, propose and alert as files arrive. Without --every, catch up and exit."""
    warehouse = _warehouse(spark, args)
    stages = build_event_pipeline(
        warehouse, args.landing, args.dayfirst, sender=_build_upload_metadata(args)
    )
    for stage in stages:
        if args.every:
            stage.start(args.every)
        else:
            stage.catch_up()
    if args.every:
        spark.streams.awaitAnyTermination()


def _propose(spark: SparkSession, args: Namespace) -> None:
    """Generate pending rule proposals from stored model responses, data patterns and drift."""
    warehouse = _warehouse(spark, args)
    propose.propose(warehouse)
    propose.mine_finished_runs(warehouse)
    propose.propose_existence_rules(warehouse)


def _review(spark: SparkSession, args: Namespace) -> None:
    """Apply the review decisions in service_messages and promote approved proposals to rules."""
    warehouse = _warehouse(spark, args)
    apply_reviews(warehouse, warehouse.read(tables.SERVICE_MESSAGES))


def _apply_requests(spark: SparkSession, args: Namespace) -> DataFrame:
    """Apply the requests in service_messages to remediate or ignore the latest run's issues."""
    warehouse = _warehouse(spark, args)
    requests_df = warehouse.read(tables.SERVICE_MESSAGES)
    apply_requests(warehouse, Validator(warehouse).findings(), requests_df)
    return warehouse.read(tables.HANDLED_REQUESTS).groupBy("topic", "outcome").count()


def _export(spark: SparkSession, args: Namespace) -> None:
    """Export staged records, rule summaries and impact rows as CSV files."""
    export_tables = (tables.AUDIT_RECORDS, tables.RULE_SUMMARIES, tables.IMPACTS)
    export_results(args.folder, *map(_warehouse(spark, args).read, export_tables))


def _compact(spark: SparkSession, args: Namespace) -> None:
    """Compact the small files accumulated across runs. Stop all other jobs first."""
    maintenance.compact(_warehouse(spark, args), args.records)


def _sql(spark: SparkSession, args: Namespace) -> DataFrame:
    """Query the dashboard views."""
    dashboard = Dashboard(_warehouse(spark, args))
    return dashboard.sql(args.statement, **dict(args.parameter))


def _query(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a named query on a directory of input tables."""
    return discover_queries()[args.name](spark, args.data_dir)


def _warehouse(spark: SparkSession, args: Namespace) -> Warehouse:
    return Warehouse(spark, args.warehouse, dict(args.attach))


def _build_upload_metadata(args: Namespace) -> ingest.UploadMetadata:
    return ingest.UploadMetadata(args.region, args.uploaded_by)


def _layout(args: Namespace) -> RecordLayout:
    return replace(AUDIT_LAYOUT, date_forms=tuple(args.date_form))


def _get_run_summary(warehouse: Warehouse, run_id: str) -> DataFrame:
    summary_df = Validator(warehouse).results_of(run_id, tables.RULE_SUMMARIES)
    return summary_df.select(
        "run_id", "rule_id", "severity", *RULE_OUTCOME_COLUMNS
    ).orderBy("rule_id")


def _parse_key_value(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, not {text}")
    return key, value


_KEY_VALUE_OPTIONS = dict(
    type=_parse_key_value, action="append", default=[], metavar="NAME=VALUE"
)
_ARGUMENTS = {
    "warehouse": dict(help="the folder that holds the stored tables"),
    "landing": dict(help="the folder, or Parquet archive, in which files arrive"),
    "lookup": dict(choices=seed.LOOKUPS),
    "source": dict(help="a table name that Spark can resolve"),
    "folder": dict(help="where to write; it must not hold an export yet"),
    "statement": dict(help="SQL, with :name for each parameter"),
    "name": dict(
        choices=sorted(discover_queries()), metavar="name", help="one of %(choices)s"
    ),
    "data_dir": dict(help="the folder with one <table>.parquet per input table"),
    "--attach": dict(
        _KEY_VALUE_OPTIONS, help="a table's starting content, as Parquet kept elsewhere"
    ),
    "--parameter": dict(_KEY_VALUE_OPTIONS, help="a value for the statement"),
    "--batch-id": dict(help="default: the newest batch"),
    "--assessment-date": dict(type=date.fromisoformat, help="default: today"),
    "--dayfirst": dict(
        action="store_true", help="read 03-08-2026 as the 3rd of August"
    ),
    "--date-form": dict(
        action="append", default=[], help="such as dd/MM/yyyy; tried in order"
    ),
    "--region": dict(
        default=ingest.UploadMetadata().region, help="default: %(default)s"
    ),
    "--uploaded-by": dict(
        default=ingest.UploadMetadata().uploaded_by, help="default: %(default)s"
    ),
    "--blocking": dict(
        nargs="*", default=BLOCKING_SEVERITIES, help="severities that hold back"
    ),
    "--records": dict(
        action="store_true", help="also rewrite staging, failures and impacts"
    ),
    "--instalments": dict(
        type=int, default=1, help="how many commits to spread the work over"
    ),
    "--every": dict(metavar="INTERVAL", help="keep running, for instance '1 minute'"),
    "--master": dict(help="default: what spark-submit or the Spark defaults say"),
    "--conf": dict(_KEY_VALUE_OPTIONS, help="a Spark setting"),
    "--rows": dict(type=int, default=50, help="how many rows of the result to show"),
    "--output": dict(
        help="write the whole result to this new folder as Parquet instead"
    ),
}
_WAREHOUSE_ARGS = ("warehouse", "--attach")
_UPLOAD_ARGS = ("--region", "--uploaded-by")
_DATE_ARGS = ("--assessment-date", "--dayfirst", "--date-form")
_COMMANDS: dict[str, tuple[Command, tuple[str, ...]]] = {
    "init": (_init, _WAREHOUSE_ARGS),
    "seed": (_seed, (*_WAREHOUSE_ARGS, "lookup", "landing")),
    "handbooks": (_load_handbooks, (*_WAREHOUSE_ARGS, "landing")),
    "ingest": (_ingest, (*_WAREHOUSE_ARGS, "landing", *_UPLOAD_ARGS)),
    "ingest-table": (_ingest_table, (*_WAREHOUSE_ARGS, "source", *_UPLOAD_ARGS)),
    "validate": (_validate, (*_WAREHOUSE_ARGS, "--batch-id", *_DATE_ARGS)),
    "backlog": (_process_backlog, (*_WAREHOUSE_ARGS, "--instalments")),
    "upload": (_upload, (*_WAREHOUSE_ARGS, "landing", "--dayfirst", *_UPLOAD_ARGS)),
    "upload-table": (
        _upload_table,
        (*_WAREHOUSE_ARGS, "source", *_DATE_ARGS, *_UPLOAD_ARGS),
    ),
    "watch": (
        _watch,
        (*_WAREHOUSE_ARGS, "landing", "--dayfirst", "--every", *_UPLOAD_ARGS),
    ),
    "targets": (_report_targets, _WAREHOUSE_ARGS),
    "publish": (_publish, (*_WAREHOUSE_ARGS, "--blocking", "--date-form")),
    "propose": (_propose, _WAREHOUSE_ARGS),
    "review": (_review, _WAREHOUSE_ARGS),
    "act": (_apply_requests, _WAREHOUSE_ARGS),
    "export": (_export, (*_WAREHOUSE_ARGS, "folder")),
    "compact": (_compact, (*_WAREHOUSE_ARGS, "--records")),
    "sql": (_sql, (*_WAREHOUSE_ARGS, "statement", "--parameter")),
    "query": (_query, ("name", "data_dir")),
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "auditloom", description="Data-quality jobs on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (command, arg_names) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for arg_name in (*arg_names, "--master", "--conf", "--rows", "--output"):
            subparser.add_argument(arg_name, **_ARGUMENTS[arg_name])
    return parser
