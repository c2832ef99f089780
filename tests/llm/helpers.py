"""Shared helpers for the corpus operator tests."""

from __future__ import annotations

from pyspark.sql import functions as F


def add_conflicting_columns(df, *names):
    """Add columns of an unexpected type whose names collide with those an operator uses internally."""
    return df.withColumns({name: F.array(F.lit("clash")) for name in names})


def collect_by_id(df, key="doc_id"):
    """Collect rows into a dict indexed by ``key``, asserting that the key is unique."""
    rows = df.collect()
    assert len({row[key] for row in rows}) == len(rows)
    return {row[key]: row for row in rows}


def reference_components(nodes, edges):
    """Map each node to the smallest node in its connected component, using union-find."""
    parents = {node: node for node in nodes}

    def find_root(node):
        while parents[node] != node:
            node = parents[node]
        return node

    for a, b in edges:
        low, high = sorted((find_root(a), find_root(b)))
        parents[high] = low
    return {node: find_root(node) for node in nodes}
