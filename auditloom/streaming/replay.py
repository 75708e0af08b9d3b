"""Replay a stored table through streaming stages to rebuild their output from history."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from auditloom.operators.relational import split_by_key
from auditloom.session import new_scratch_path
from auditloom.sources.filesystem import ensure_dir
from auditloom.streaming.stage import Stage


class StreamReplay:
    """Write `rows` unchanged, in batches, to a new `inbox` directory that stages stream from."""

    def __init__(self, rows: DataFrame, key: str, num_batches: int = 3):
        self._deliveries = split_by_key(rows, key, num_batches)
        self.inbox = f"{new_scratch_path(rows.sparkSession, 'inbox')}.parquet"
        ensure_dir(rows.sparkSession, self.inbox)

    def play(self, *stages: Stage) -> None:
        """Run the stages on the first batch, stop them, and restart them on the remaining batches.

        Batches are split by key hash rather than by time, so most rows arrive late.
        """
        first_batch, *remaining_batches = self._deliveries
        self._deliver([first_batch], stages)
        self._deliver(remaining_batches, stages)

    def _deliver(self, batches: Sequence[DataFrame], stages: Sequence[Stage]) -> None:
        for batch_df in batches:
            batch_df.write.mode("append").parquet(self.inbox)
        for stage in stages:
            stage.catch_up()
