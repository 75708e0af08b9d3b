"""Tests for warehouse commit atomicity, read isolation and versioning."""

from __future__ import annotations

from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from auditloom.sources.tables import Table
from auditloom.sources.warehouse import ConcurrentWriteError, Warehouse
from tests.builders import make_df, store, values

ITEMS = Table("items", {"id": "string", "size": "int"})
INDEX = Table("item_index", {"id": "string"})


def item(item_id: str, size: int = 0) -> dict:
    return dict(id=item_id, size=size)


def test_missing_table_reads_as_empty_with_declared_schema(warehouse):
    df = warehouse.read(ITEMS)
    assert df.isEmpty() and dict(df.dtypes) == ITEMS.columns


def test_writes_are_visible_only_after_commit(spark, warehouse):
    with warehouse.commit() as commit:
        commit.append(ITEMS, make_df(spark, ITEMS, item("a")))
        assert values(commit.written(ITEMS), "id") == ["a"]
        assert warehouse.read(ITEMS).isEmpty()
    assert values(warehouse.read(ITEMS), "id") == ["a"]


def test_failed_write_aborts_entire_commit(spark, warehouse):
    failing_df = spark.range(1).select(
        F.raise_error(F.lit("lost")).cast("string").alias("id")
    )
    with pytest.raises(Exception, match="lost"), warehouse.commit() as commit:
        commit.append(ITEMS, make_df(spark, ITEMS, item("a")))
        commit.append(INDEX, failing_df)
    store(warehouse, ITEMS, item("b"))
    assert values(warehouse.read(ITEMS), "id") == ["b"]


def test_replace_keeps_previous_versions_readable(spark, warehouse):
    store(warehouse, ITEMS, item("a"))
    warehouse.replace(ITEMS, make_df(spark, ITEMS, item("b")))
    store(warehouse, ITEMS, item("c"))
    versions = [
        values(warehouse.read(ITEMS, commit), "id") for commit in warehouse.commits()
    ]
    assert versions == [["a"], ["b"], ["b", "c"]]


def test_upserts_by_key_without_modifying_attached_source(spark, tmp_path):
    keyed_table = replace(ITEMS, key=("id",))
    source_path = str(tmp_path / "original")
    make_df(spark, keyed_table, item("a", 1), item("b", 1)).write.parquet(source_path)
    warehouse = Warehouse(
        spark, str(tmp_path / "warehouse"), {keyed_table.name: source_path}
    )
    store(warehouse, keyed_table, item("b", 2), item("c", 2))
    store(warehouse, keyed_table, item("c", 3))
    expected = [("a", 1), ("b", 2), ("c", 3)]
    assert values(warehouse.read(keyed_table)) == expected
    warehouse.compact(keyed_table)
    assert values(warehouse.read(keyed_table)) == expected
    assert values(spark.read.parquet(source_path)) == [("a", 1), ("b", 1)]


def test_index_prunes_commits_for_other_keys(spark, warehouse):
    for item_id in ("a", "b", "c"):
        with warehouse.commit() as commit:
            for table in (ITEMS, INDEX):
                commit.append(table, make_df(spark, table, item(item_id)))
    store(warehouse, ITEMS, item("unlisted"))
    keys_df = make_df(spark, INDEX, item("b"))
    assert values(warehouse.read_near(ITEMS, INDEX, keys_df), "id") == ["b", "unlisted"]
    warehouse.compact(INDEX)
    dir_counts, original_scan = [], warehouse._scan
    warehouse._scan = lambda table, dirs: dir_counts.append(len(dirs)) or original_scan(
        table, dirs
    )
    assert values(warehouse.read_near(ITEMS, INDEX, keys_df), "id") == ["b", "unlisted"]
    assert dir_counts == [1, 1, 1]
    warehouse.compact(ITEMS)
    assert "b" in values(warehouse.read_near(ITEMS, INDEX, keys_df), "id")


def test_later_commit_fails_on_concurrent_write_conflict(spark, warehouse):
    our_df, their_df = (
        make_df(spark, ITEMS, item(item_id)) for item_id in ("ours", "theirs")
    )
    for our_op, their_op in [
        ("replace", "replace"),
        ("append", "replace"),
        ("replace", "append"),
    ]:
        with pytest.raises(ConcurrentWriteError), warehouse.commit() as commit:
            getattr(commit, our_op)(ITEMS, our_df)
            getattr(warehouse, their_op)(ITEMS, their_df)
        assert "ours" not in values(warehouse.read(ITEMS), "id")
    with warehouse.commit() as commit:
        commit.append(ITEMS, our_df)
        warehouse.append(ITEMS, their_df)
    assert "ours" in values(warehouse.read(ITEMS), "id")
