"""Connected components by randomised contraction (Boegeholz, Brand and Todor, ICDE 2020).

Each iteration merges every node into the node with the lowest hash that it is known to be
connected to. This shrinks the graph by a constant fraction, so a chain of any length converges in
a logarithmic number of iterations. Edges are partitioned by both endpoints and each task only
reads its own partition, so neither a huge component nor a high-degree node causes data skew.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator
from itertools import batched

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from auditloom.operators.relational import lookup_join
from auditloom.session import materialize_to_parquet

# Pickle by value so executors can run the functions below without this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_EDGE_COLUMNS = ("node", "other")

# Bounds memory per task. Nodes left unmerged by one chunk of edges are merged in a later iteration.
_EDGES_AT_ONCE = 250_000

_RankedNode = tuple[int, str | int]


def connected_components(links: DataFrame) -> DataFrame:
    """Return each `node` that is linked to another node, with its `component`.

    `links` is an edge list of two string or integer columns. Each component is identified by one
    of its nodes.
    """
    edges = materialize_to_parquet(_deduplicate_edges(links.toDF(*_EDGE_COLUMNS)))
    mappings = []
    node_type = edges.schema["node"].dataType.simpleString()
    while num_partitions := math.ceil(edges.count() / _EDGES_AT_ONCE):
        ranks = (
            F.xxhash64(F.lit(len(mappings)), endpoint).alias(f"{endpoint}_rank")
            for endpoint in _EDGE_COLUMNS
        )
        # Larger partitions merge more nodes, so fewer iterations are needed.
        ranked = edges.coalesce(num_partitions).select(*_EDGE_COLUMNS, *ranks)
        local_components = ranked.mapInArrow(
            _find_local_components, f"node {node_type}, rank bigint, lowest {node_type}"
        )
        if num_partitions == 1:
            mappings.append(
                materialize_to_parquet(
                    local_components.selectExpr("node", "lowest AS component")
                )
            )
            break
        component = F.min(F.struct("rank", "lowest"))["lowest"].alias("component")
        mapping = materialize_to_parquet(
            local_components.groupBy("node").agg(component)
        )
        mappings.append(mapping)
        edges = materialize_to_parquet(
            _deduplicate_edges(
                _relabel_nodes(_relabel_nodes(edges, "node", mapping), "other", mapping)
            )
        )

    labels = mappings.pop() if mappings else edges.toDF("node", "component")
    while mappings:
        labels = materialize_to_parquet(
            _relabel_nodes(mappings.pop(), "component", labels)
        )
    return labels


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    """Drop self-loops and deduplicate the edges, ignoring direction."""
    ordered = edges.filter("node != other").select(
        F.least(*_EDGE_COLUMNS), F.greatest(*_EDGE_COLUMNS)
    )
    return ordered.toDF(*_EDGE_COLUMNS).distinct()


def _relabel_nodes(rows: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    """Replace each node in `column` with the node it was merged into, if any."""
    joined = lookup_join(rows, mapping.toDF(column, "_into"), [column], "left")
    return joined.withColumn(column, F.coalesce("_into", column)).select(*rows.columns)


def _find_local_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Run union-find on each chunk of edges, mapping nodes to their lowest-ranked connected node."""
    edges = (edge for batch in batches for edge in zip(*batch.to_pydict().values()))
    for chunk in batched(edges, _EDGES_AT_ONCE):
        parents: dict[_RankedNode, _RankedNode] = {}
        for node, other, node_rank, other_rank in chunk:
            roots = _find_root(parents, (node_rank, node)), _find_root(
                parents, (other_rank, other)
            )
            parents[max(roots)] = min(roots)
        rows = [(node, *_find_root(parents, (rank, node))) for rank, node in parents]
        yield pa.record_batch(
            list(map(pa.array, zip(*rows))), ["node", "rank", "lowest"]
        )


def _find_root(
    parents: dict[_RankedNode, _RankedNode], node: _RankedNode
) -> _RankedNode:
    while parents.setdefault(node, node) != node:
        parents[node] = parents[parents[node]]
        node = parents[node]
    return node
