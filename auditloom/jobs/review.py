"""Merge review decisions into proposals and promote approved proposals to rules."""

from __future__ import annotations

from pyspark.sql import DataFrame

from auditloom.operators.governance import (
    decide,
    extract_decisions,
    build_promoted_rules,
)
from auditloom.sources.tables import RULE_PROPOSALS, RULE_REGISTRY
from auditloom.sources.warehouse import Warehouse


def apply_reviews(warehouse: Warehouse, messages: DataFrame) -> None:
    """Extract decisions from review messages and pass them to `apply_decisions`."""
    apply_decisions(warehouse, extract_decisions(messages))


def apply_decisions(warehouse: Warehouse, decisions: DataFrame) -> None:
    """Update the reviewed proposals and write the next registry version in a single commit.

    Decisions only apply to pending proposals, so this is idempotent.
    """
    base_commits = warehouse.commits()
    registry = warehouse.read(RULE_REGISTRY)
    reviewed_proposals = decide(warehouse.read(RULE_PROPOSALS), decisions, registry)
    if reviewed_proposals.isEmpty():
        return
    with warehouse.commit(base_commits) as commit:
        commit.append(RULE_PROPOSALS, reviewed_proposals)
        promoted_rules = build_promoted_rules(commit.written(RULE_PROPOSALS))
        commit.replace(RULE_REGISTRY, registry.unionByName(promoted_rules))
