"""Tests for checkpoint directory resolution and concurrent Spark actions."""

from __future__ import annotations

from pathlib import Path
from unittest.mock import Mock

import pytest

from auditloom.session import CHECKPOINT_DIR_KEY, concurrently, get_shared_dir


def make_mock_session(master: str, conf: dict[str, str]) -> Mock:
    spark_context = Mock(master=master, getCheckpointDir=lambda: None)
    return Mock(sparkContext=spark_context, conf=conf)


def test_uses_configured_checkpoint_dir():
    session = make_mock_session("yarn", {CHECKPOINT_DIR_KEY: "hdfs:///shared/"})
    assert get_shared_dir(session) == "hdfs:///shared"


def test_falls_back_to_temp_dir_only_in_local_mode():
    assert Path(get_shared_dir(make_mock_session("local[2]", {}))).is_dir()
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_KEY):
        get_shared_dir(make_mock_session("local-cluster[2,1,1024]", {}))


def test_concurrent_actions_inherit_local_properties(spark):
    spark_context = spark.sparkContext
    spark_context.setLocalProperty("test.owner", "caller")
    with concurrently(spark) as submit:
        owner_future = submit(spark_context.getLocalProperty, "test.owner")
    assert owner_future.result() == "caller"
