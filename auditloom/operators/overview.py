"""Build the dashboard overview: headline metrics, top-N panels and the activity log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from auditloom.functions.scores import score_gain
from auditloom.functions.text import plain_number
from auditloom.operators.regulations import summarise_exposure
from auditloom.operators.relational import concat_columns, top_n, union_all

# Maximum number of rows shown in each panel.
PANEL_SIZES = {"issues": 6, "regulations": 6, "impacts": 5, "history": 50}


def activity_log(scores: DataFrame, proposals: DataFrame) -> DataFrame:
    """Return one event per scored run and per proposal.

    Text built from a missing value is null.
    """
    run_description = F.format_string(
        "Run %s: %s%% avg pass rate, %d failed records",
        "run_id",
        plain_number("confidence_score"),
        "total_failed_records",
    )
    run_events = scores.select(
        F.col("run_timestamp").alias("event_time"),
        F.lit("Validation Run").alias("event_type"),
        run_description.alias("description"),
        F.lit("System").alias("actor"),
    )
    proposal_description = F.concat(
        "rule_name", F.lit(" -- confidence "), plain_number("confidence")
    )
    proposal_events = proposals.select(
        F.col("created_at").alias("event_time"),
        F.concat(F.lit("AI Proposal ("), "source", F.lit(")")).alias("event_type"),
        proposal_description.alias("description"),
        F.col("created_by").alias("actor"),
        "status",
    )
    return union_all([run_events, proposal_events])


def build_headline_metrics(
    dataset: DataFrame, scores: DataFrame, scope_counts: DataFrame, exposures: DataFrame
) -> DataFrame:
    """Return exactly one row with the active `dataset`, its pre and post `scores`, and totals."""
    issue_totals = scope_counts.agg(
        F.zeroifnull(F.sum("open_issues")).alias("open_issues"),
        F.zeroifnull(F.sum("closed_issues")).alias("closed_issues"),
    )
    dataset = dataset.select("batch_id", "dataset_name", "records_loaded")
    scores = scores.select("pre_confidence_score", "post_confidence_score")
    exposure_summary = summarise_exposure(exposures)
    return concat_columns(dataset, scores, issue_totals, exposure_summary).select(
        *dataset.columns,
        *scores.columns,
        score_gain(*scores.columns).alias("improvement"),
        (F.col("open_issues") + F.col("closed_issues")).alias("total_issues"),
        *issue_totals.columns,
        *exposure_summary.columns,
    )


def build_top_panels(
    issues: DataFrame, exposures: DataFrame, risks: DataFrame, activity: DataFrame
) -> DataFrame:
    """Return the four top-N panels as rows of `panel`, `position`, `item` and `detail`."""
    matches_region = F.col("matches_active_dataset")
    active_region_first = [matches_region.isNull(), ~matches_region, "country"]
    most_severe_first = ["severity_rank", "application_id"]
    newest_first = [-F.unix_micros("event_time")]
    panels = [
        _build_panel("issues", issues, ["severity_rank"], "rule_id", "application_id"),
        _build_panel(
            "regulations",
            exposures,
            active_region_first,
            "regulation_code",
            "open_violation_count",
        ),
        _build_panel(
            "impacts", risks, most_severe_first, "report_id", "application_id"
        ),
        _build_panel("history", activity, newest_first, "event_type", "description"),
    ]
    return union_all(panels)


def _build_panel(
    name: str, df: DataFrame, order_by: list, item_column: str, detail_column: str
) -> DataFrame:
    output_columns = [
        F.col(item_column).alias("item"),
        F.col(detail_column).cast("string").alias("detail"),
    ]
    top_rows = top_n(
        df, [*order_by, item_column, detail_column], PANEL_SIZES[name], output_columns
    )
    return top_rows.select(F.lit(name).alias("panel"), "*")


def get_recent_runs(runs: DataFrame, count: int) -> DataFrame:
    """Return the latest `count` runs, including ties, so that older runs need not be scored."""
    latest_timestamps = (
        runs.select("run_timestamp").orderBy(F.desc("run_timestamp")).limit(count)
    )
    return runs.join(latest_timestamps, "run_timestamp", "left_semi")
