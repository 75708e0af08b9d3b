"""Record linkage: group application ids that are connected by shared names."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from auditloom.functions.text import ascii_lower, normalize_whitespace, trimmed
from auditloom.operators.components import connected_components
from auditloom.operators.relational import lookup_join, materialise_lookup
from auditloom.session import checkpoint


def group_linked_applications(records: DataFrame) -> DataFrame:
    """Return each application id transitively linked to another by shared names, with its group.

    Each id is linked only to the minimum id with the same name. This yields the same connected
    components as linking all pairs, with only one edge per id and name.
    """
    id_name_pairs = records.select("application_id", "application_name").distinct()
    normalized = id_name_pairs.select(
        trimmed("application_id").alias("id"),
        ascii_lower(normalize_whitespace("application_name")).alias("name"),
    )
    valid_pairs = checkpoint(normalized).filter("id != '' AND name != ''")
    id_ranges = valid_pairs.groupBy("name").agg(
        F.min("id").alias("least"), F.max("id").alias("greatest")
    )
    edges = lookup_join(
        valid_pairs, id_ranges.filter("least < greatest"), ["name"]
    ).select("id", "least")

    components = connected_components(edges)
    groups = components.groupBy("component").agg(
        F.min("node").alias("group_id"), F.count("*").alias("group_size")
    )
    return lookup_join(components, materialise_lookup(groups), ["component"]).select(
        F.col("node").alias("application_id"), "group_id", "group_size"
    )
