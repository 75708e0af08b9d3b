"""Maintain the current status of each issue from the stream of remediation actions."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from auditloom.operators.issues import OPEN
from auditloom.session import ROCKSDB_STATE_STORE_CONF
from auditloom.sources.tables import ISSUE_STATUS
from auditloom.sources.warehouse import Warehouse
from auditloom.streaming.stage import Stage

NUM_STATE_PARTITIONS = 32


def get_latest_statuses(actions: DataFrame) -> DataFrame:
    """Return the latest action and the count of distinct `actions` for each issue."""
    deduplicated_df = actions.filter("application_id IS NOT NULL").dropDuplicates(
        ["action_id"]
    )
    latest_action = F.max(
        F.struct("initiated_at", "action_id", "action_type", "status")
    )
    issues_df = deduplicated_df.groupBy(*ISSUE_STATUS.key).agg(
        latest_action.alias("newest"), F.count("*").alias("actions")
    )
    return issues_df.select(*ISSUE_STATUS.key, "newest.*", "actions").fillna(
        {"status": OPEN}
    )


def issue_status_stage(
    warehouse: Warehouse,
    actions: DataFrame,
    num_state_partitions: int = NUM_STATE_PARTITIONS,
) -> Stage:
    """Build a stage that idempotently upserts the issues updated in each micro-batch.

    Late actions must not be dropped, so there is no watermark and the state grows with the log, by
    one small entry per action and per issue. The state partition count is fixed on first start: it
    is the session's shuffle partition count if set, and `num_state_partitions` otherwise.
    """
    return Stage(
        warehouse,
        "issue-status",
        get_latest_statuses(actions),
        partial(warehouse.append, ISSUE_STATUS),
        output_mode="update",
        settings=ROCKSDB_STATE_STORE_CONF
        | {"spark.sql.shuffle.partitions": str(num_state_partitions)},
    )
