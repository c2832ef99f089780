"""Connected components of a graph stored as an edge list.

Each task first reduces its local edges to star graphs. Rounds of pointer jumping then merge the stars
across partitions. Edges are only partitioned by their larger endpoint, which has at most one edge per
reduced block. This avoids the skew of shuffling all members of a large component to its root's partition.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import cycle

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabwright.operators.joins import join_lookup
from tabwright.storage import as_parquet, checkpoint

STARS_SCHEMA = "node long, component_id long"
# Number of edges that a task reduces at a time.
EDGES_PER_BLOCK = 1_000_000
# A checkpoint inherits its plan's size estimate, which each join squares until query planning stalls.
# Writing to Parquet resets the estimate.
MAX_CONSECUTIVE_CHECKPOINTS = 4


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Return each ``node`` with its ``component_id`` (the smallest reachable node ID) from a two-column edge list.

    The smallest node of each component is omitted. Edges with a null endpoint are ignored.
    """
    stars_df = checkpoint(
        edges_df.toDF("a", "b").dropna().mapInArrow(_reduce_to_stars, STARS_SCHEMA)
    )
    materializers = cycle([checkpoint] * MAX_CONSECUTIVE_CHECKPOINTS + [as_parquet])
    while not (
        unconverged_df := checkpoint(_find_unconverged_nodes(stars_df))
    ).isEmpty():
        relabelled_df = join_lookup(stars_df, unconverged_df, ["component_id"]).select(
            "node", F.coalesce("smaller", "component_id")
        )
        stars_df = next(materializers)(
            relabelled_df.repartition("node").mapInArrow(_reduce_to_stars, STARS_SCHEMA)
        )
    return stars_df


def compute_star_edges(
    src: np.ndarray, dst: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return one edge from each non-root node to the smallest node in its component, preserving connectivity."""
    nodes, node_indices = np.unique(np.concatenate([src, dst]), return_inverse=True)
    endpoints = node_indices.reshape(2, -1)
    roots = np.arange(len(nodes))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        endpoints = roots[endpoints]
    non_root = roots != np.arange(len(nodes))
    return nodes[non_root], nodes[roots[non_root]]


def _find_unconverged_nodes(stars_df: DataFrame) -> DataFrame:
    """Return the nodes that belong to multiple stars, with the smallest root each points to as ``smaller``."""
    memberships_df = stars_df.selectExpr(
        "stack(2, node, component_id, component_id, NULL) AS (component_id, target)"
    )
    return (
        memberships_df.groupBy("component_id")
        .agg(F.min("target").alias("smaller"), F.count("*").alias("roles"))
        .filter("smaller IS NOT NULL AND roles > 1")
        .drop("roles")
    )


def _reduce_to_stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def reduce_block(block: list[pa.RecordBatch]) -> pa.RecordBatch:
        endpoints = (
            column.to_numpy().astype(np.int64)
            for column in pa.Table.from_batches(block).columns
        )
        return pa.record_batch(
            list(compute_star_edges(*endpoints)), names=["node", "component_id"]
        )

    block, num_edges = [], 0
    for batch in batches:
        block.append(batch)
        num_edges += batch.num_rows
        if num_edges >= EDGES_PER_BLOCK:
            yield reduce_block(block)
            block, num_edges = [], 0
    if block:
        yield reduce_block(block)
