"""Near-duplicate detection with MinHash LSH, odd sketch filtering and exact Jaccard verification.

Documents with the same shingle set are deduplicated into one node. Nodes with the same hash in a
band share an LSH bucket. Each bucket is processed in two steps, neither of which materializes all
of its pairs or requires it to fit in a single task:

1. Every member is compared with the bucket's most central member. This connects a group of
   near-duplicates of any size with one comparison per member.
2. A bucket that still spans several components is partitioned into tiles of bounded size. Tasks
   compare nodes from different components, checking each pair only in the first band it shares,
   and emit only the edges that merge components. The bucket's largest component is never compared
   with itself.

The resulting groups are the same as those from an all-pairs comparison within every bucket.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from auditloom.llm.corpus import (
    broadcast_if_small,
    attach,
    select_texts_with_hash,
    stored,
    select_texts,
    exclude_documents,
)
from auditloom.llm.set_matching import SHINGLE_SET_SCHEMA, SUMMARY_SCHEMA, SetMatcher
from auditloom.operators.components import connected_components
from auditloom.operators.relational import lookup_join

# Target tile size in shingles. Each member counts as its shingle count plus a fixed overhead.
TILE_LOAD = 2**19
_MEMBER_LOAD = 1024

_CELL_COLUMNS = ("bucket", "low", "high")


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and `kept` for each input row.

    Rows are linked if the Jaccard similarity of their word shingle sets is at least `threshold`.
    `component_id` is the minimum id in the row's connected component. Rows with no words or a null
    id are never linked and always kept. Identical rows each get the same result, and an empty
    input produces an empty output.
    """
    return _compute_groups(docs, SetMatcher(shingle_words, threshold)).drop("content")


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Return the rows of `docs` with the minimum id in their near-duplicate group.

    Each row is grouped by its own text, even if it shares an id with another row.
    """
    return exclude_documents(
        docs,
        _compute_groups(docs, SetMatcher(shingle_words, threshold)).filter("NOT kept"),
    )


def _compute_groups(docs: DataFrame, matcher: SetMatcher) -> DataFrame:
    summaries = stored(
        select_texts_with_hash(docs).mapInArrow(matcher.summarise, SUMMARY_SCHEMA)
    )
    is_linkable = F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0)
    summary_aggs = (
        F.any_value(name).alias(name) for name in ("n_shingles", "bands", "sketch")
    )
    deduplicated = (
        summaries.filter(is_linkable)
        .groupBy("digest")
        .agg(F.min("doc_id").alias("doc_id"), *summary_aggs)
    )
    nodes = stored(deduplicated.withColumn("node", F.monotonically_increasing_id()))

    members = _get_bucket_members(nodes)
    candidates = stored(nodes.join(members.select("node"), "node", "left_semi"))
    candidate_texts = attach(
        select_texts(docs), candidates.select("doc_id", "digest", "node"), ["doc_id"]
    )
    shingle_sets = stored(
        candidate_texts.mapInArrow(matcher.expand, SHINGLE_SET_SCHEMA).dropDuplicates(
            ["node"]
        )
    )

    star_edges = stored(
        _verify_pairs(_build_star_pairs(members), candidates, shingle_sets, matcher)
    )
    cells = _find_unresolved_cells(members, connected_components(star_edges))
    components = connected_components(
        star_edges.union(_verify_cells(cells, candidates, shingle_sets, matcher))
    )

    labelled_candidates = attach(
        candidates.select("node", "doc_id"), components, ["node"]
    )
    min_doc_ids = labelled_candidates.groupBy("component").agg(
        F.min("doc_id").alias("least")
    )
    labelled_nodes = attach(
        _with_component(nodes, components), stored(min_doc_ids), ["component"], "left"
    )
    groups = labelled_nodes.select(
        "digest", F.coalesce("least", "doc_id").alias("least")
    )
    component_id = F.when(is_linkable, F.col("least")).otherwise(F.col("doc_id"))
    return lookup_join(summaries, groups, ["digest"], "left").select(
        "doc_id",
        "content",
        "n_shingles",
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("doc_id")).alias("kept"),
    )


def _get_bucket_members(nodes: DataFrame) -> DataFrame:
    """Return the members of each `bucket` that contains more than one node.

    `reach` is the total size of a node's non-singleton buckets across all bands.
    """
    node_buckets = nodes.select(
        "node", "n_shingles", F.posexplode("bands").alias("band", "bucket")
    )
    bucket_sizes = node_buckets.groupBy("bucket").agg(F.count("*").alias("size"))
    members = attach(node_buckets, stored(bucket_sizes.filter("size > 1")), ["bucket"])
    return stored(
        members.withColumn("reach", F.sum("size").over(Window.partitionBy("node")))
    )


def _build_star_pairs(members: DataFrame) -> DataFrame:
    central_node = F.max_by("node", F.struct("reach", "node")).alias("other")
    pairs = attach(
        members, stored(members.groupBy("bucket").agg(central_node)), ["bucket"]
    )
    return pairs.filter("node != other").select("node", "other").distinct()


def _with_component(rows: DataFrame, components: DataFrame) -> DataFrame:
    joined = attach(rows, components, ["node"], "left")
    return joined.withColumn("component", F.coalesce("component", "node"))


def _find_unresolved_cells(members: DataFrame, components: DataFrame) -> DataFrame:
    """Return the members of buckets that span multiple components.

    Each member appears once per cell it is compared in. A cell is a pair of tiles (`low`, `high`)
    within a bucket.
    """
    labelled_members = _with_component(members.filter("size > 2"), components)
    component_load = F.sum(F.col("n_shingles") + _MEMBER_LOAD).alias("load")
    unresolved_buckets = (
        labelled_members.groupBy("bucket", "component")
        .agg(component_load)
        .groupBy("bucket")
        .agg(
            F.sum("load").alias("load"),
            F.max(F.struct("load", "component")).alias("core"),
        )
        .filter("core.load < load")
        .withColumn("core", F.when(F.col("load") > TILE_LOAD, F.col("core")))
    )
    core_load = F.coalesce("core.load", F.lit(0))
    tile_layout = unresolved_buckets.select(
        "bucket",
        F.col("core.component").alias("core"),
        F.ceil(core_load / TILE_LOAD).alias("core_tiles"),
        F.ceil((F.col("load") - core_load) / TILE_LOAD).alias("other_tiles"),
    )
    in_core = F.col("component") == F.col("core")
    n_other_tiles = F.col("other_tiles")
    node_hash = F.xxhash64("node")
    tile = F.when(in_core, n_other_tiles + F.pmod(node_hash, "core_tiles")).otherwise(
        F.pmod(node_hash, n_other_tiles)
    )
    n_partner_tiles = F.when(in_core, n_other_tiles).otherwise(
        n_other_tiles + F.col("core_tiles")
    )
    tiled_members = attach(
        labelled_members, stored(tile_layout), ["bucket"]
    ).withColumn("tile", tile)
    return tiled_members.withColumn(
        "partner", F.explode(F.sequence(F.lit(0), n_partner_tiles - 1))
    ).select(
        "bucket",
        F.least("tile", "partner").alias("low"),
        F.greatest("tile", "partner").alias("high"),
        "band",
        "tile",
        "node",
        "component",
    )


def _verify_pairs(
    pairs: DataFrame, nodes: DataFrame, shingle_sets: DataFrame, matcher: SetMatcher
) -> DataFrame:
    """Return the `pairs` (node, other) that pass the sketch filter and the Jaccard threshold."""
    hamming_distance = F.expr(
        "aggregate(zip_with(own, others, (a, b) -> bit_count(a ^ b)), 0, (sum, n) -> sum + n)"
    )
    pair_sketches = _join_pair_values(
        pairs, broadcast_if_small(nodes.select("node", "sketch"))
    )
    filtered_pairs = pair_sketches.filter(
        hamming_distance <= matcher.max_distance
    ).select("node", "other")
    intersection_size = F.size(F.array_intersect("own", "others")).cast("bigint")
    total_size = F.size("own").cast("bigint") + F.size("others")
    return (
        _join_pair_values(filtered_pairs, shingle_sets)
        .filter(matcher.linked(intersection_size, total_size))
        .select("node", "other")
    )


def _verify_cells(
    cells: DataFrame, nodes: DataFrame, shingle_sets: DataFrame, matcher: SetMatcher
) -> DataFrame:
    """Return edges (node, other) that merge all components with a matching pair in any cell.

    Cells are filtered by sketch first, so full shingle sets are shuffled only to the cells where a
    candidate pair needs them.
    """
    cell_sketches = attach(cells, nodes.select("node", "bands", "sketch"), ["node"])
    filtered_cells = cell_sketches.groupBy(*_CELL_COLUMNS).applyInArrow(
        lambda cell: matcher.screen(cell), cell_sketches.schema
    )
    grouped_cells = lookup_join(filtered_cells, shingle_sets, ["node"]).groupBy(
        *_CELL_COLUMNS
    )
    return grouped_cells.applyInArrow(
        lambda cell: matcher.link(cell), "node bigint, other bigint"
    )


def _join_pair_values(pairs: DataFrame, values: DataFrame) -> DataFrame:
    """Join `values` to both sides of each pair, as `own` for `node` and `others` for `other`."""
    with_node_value = lookup_join(pairs, values.toDF("node", "own"), ["node"])
    return lookup_join(with_node_value, values.toDF("other", "others"), ["other"])
