"""Fixtures that run each named query once on the sample tables and share the results across tests."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor

import duckdb
import pytest

from auditloom.plans import discover_queries, sql
from tests.queries.comparing import SqlRunner


@pytest.fixture(scope="package")
def data_dir(samples) -> str:
    return str(samples / "sf0.01")


@pytest.fixture(scope="package")
def stated(data_dir) -> SqlRunner:
    return SqlRunner(sql.register_parquet_views(duckdb.connect(), data_dir))


@pytest.fixture(scope="package")
def result(spark, data_dir) -> Iterator[Callable[[str], list[dict]]]:
    """Yield a lookup of query rows by name. Planning dominates runtime, so prefetch in parallel."""
    queries = discover_queries()

    def run_query(name: str) -> list[dict]:
        return queries[name](spark, data_dir).toArrow().to_pylist()

    with ThreadPoolExecutor(4) as prefetch_pool, ThreadPoolExecutor(
        1
    ) as on_demand_pool:
        futures = {name: prefetch_pool.submit(run_query, name) for name in queries}

        def get_rows(name: str) -> list[dict]:
            if futures[name].cancel():
                futures[name] = on_demand_pool.submit(run_query, name)
            return futures[name].result()

        yield get_rows
        prefetch_pool.shutdown(cancel_futures=True)
