"""Find near-duplicate embeddings with a pivot-permutation index (Chavez et al., 2008; Tellez et al., 2011).

A vector's signature lists its nearest pivots in order, and the vector is added to the posting lists of the
first few. Two vectors in the same list are candidates if their signatures share enough pivots, and
candidates are verified by exact cosine similarity. Long lists are split into tiles, and each tile emits only
neighbour counts and a spanning forest, which bounds task size and avoids enumerating every pair in a cluster.

The triangle inequality verifies most of a large near-duplicate cluster in bulk. Such a cluster gets a pivot
at its centroid, and the vectors within half the threshold angle of a pivot form its core. Core vectors all
match each other and never match another core, so their matches are simply counted and they are compared only
with non-core rows.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabwright.functions.columns import quote_identifiers
from tabwright.llm.batches import expand_counts
from tabwright.llm.components import connected_components, compute_star_edges
from tabwright.llm.frames import with_struct_fields
from tabwright.operators.joins import join_lookup
from tabwright.storage import checkpoint

# Maximum number of elements in the broadcast pivot matrix and in a task's similarity matrix.
MAX_MATRIX_CELLS = 4_000_000
# Safety margin in radians subtracted from the core radius; far larger than any rounding error.
ANGLE_MARGIN = 1e-5
EDGES_SCHEMA = "key string, node long, neighbours long, root long"


@dataclass(frozen=True)
class IndexSettings:
    """Index tuning parameters. For n vectors, pivots are drawn from a sample of 2 * sqrt(n)."""

    min_pivots: int = 64
    max_pivots: int = 16_384
    signature: int = 12
    posted: int = 4
    min_shared: int = 5
    tile_rows: int = 1_500


def group_similar_embeddings(
    vectors: DataFrame,
    threshold: float = 0.98,
    within: Sequence[str] = (),
    settings: IndexSettings = IndexSettings(),
) -> DataFrame:
    """Cluster rows (``vec_id``, ``embedding``) that the index matches at a cosine similarity of at least ``threshold``.

    Returns one row per input row with ``vec_id``, ``n_links`` (number of direct matches), ``component_id``
    (smallest ID in the connected component) and ``kept``. There are no false positives, and recall exceeds 99%
    at 0.98. Only rows with the same dimension and equal, non-null ``within`` columns are compared.

    Identical vectors and duplicate rows always match. A row has no matches if its ID is null (its component is
    then null too), or if its vector is null, empty, all zeros or contains a null or non-finite value. Other
    columns are ignored, and empty input returns no rows.
    """
    blocking_key = F.struct(*quote_identifiers(within), F.size("embedding"))
    is_valid = F.col("vec_id").isNotNull() & _is_finite_nonzero(F.col("embedding"))
    for name in quote_identifiers(within):
        is_valid &= F.col(name).isNotNull()
    # Two independent hashes, 128 bits in total, serve as the vector's join key.
    content_hash = F.concat_ws(
        "-",
        *(F.hex(F.xxhash64(F.lit(salt), blocking_key, "embedding")) for salt in (1, 2)),
    )
    keyed_vectors = vectors.select(
        F.col("vec_id").cast("long"),
        F.when(is_valid, content_hash).alias("key"),
        blocking_key.alias("block"),
        "embedding",
    )
    distinct_vectors = checkpoint(
        keyed_vectors.dropna(subset="key")
        .groupBy("key", "block", "embedding")
        .agg(F.min("vec_id").alias("node"), F.count("*").alias("copies"))
    )
    edges = checkpoint(_find_neighbours(distinct_vectors, threshold, settings))
    neighbour_counts = edges.groupBy("key").agg(F.sum("neighbours").alias("neighbours"))
    matched_vectors = checkpoint(
        distinct_vectors.join(neighbour_counts, "key", "left")
        .filter("copies > 1 OR neighbours > 0")
        .join(connected_components(edges.select("node", "root")), "node", "left")
        .selectExpr(
            "key",
            "copies - 1 + coalesce(neighbours, 0) AS n_links",
            "coalesce(component_id, node) AS root",
        )
    )
    return (
        join_lookup(keyed_vectors.select("vec_id", "key"), matched_vectors, ["key"])
        .selectExpr(
            "vec_id",
            "coalesce(n_links, 0) AS n_links",
            "coalesce(root, vec_id) AS component_id",
        )
        .withColumn("kept", F.expr("vec_id <=> component_id"))
    )


def choose_pivots(
    distinct_vectors: DataFrame, threshold: float, settings: IndexSettings
) -> np.ndarray:
    """Select unit-length pivots from a bounded sample, with no two within twice the angle of ``threshold``.

    If pivots were near-duplicates, noise would determine their order in a signature. Near-duplicates in the
    sample are therefore merged into a single pivot, their normalized centroid.
    """
    n_vectors, dim = distinct_vectors.agg(
        F.count("*"), F.coalesce(F.mode(F.size("embedding"), True), F.lit(1))
    ).first()
    sample_size = min(
        max(2 * math.isqrt(n_vectors), settings.min_pivots),
        settings.max_pivots,
        max(MAX_MATRIX_CELLS // dim, 1),
    )
    sample = (
        distinct_vectors.filter(F.size("embedding") == dim)
        .orderBy("key")
        .limit(sample_size)
        .select("embedding")
        .toArrow()
    )
    unit_vectors = _normalize_embeddings(sample["embedding"].combine_chunks(), dim)
    max_similarity = math.cos(_min_pivot_angle(threshold))
    pivots = np.empty_like(unit_vectors)
    n_pivots = 0
    is_unassigned = np.ones(len(unit_vectors), bool)
    for i, vector in enumerate(unit_vectors):
        if not is_unassigned[i]:
            continue
        is_near_duplicate = unit_vectors @ vector >= max(threshold, max_similarity)
        is_unassigned &= ~is_near_duplicate
        centroid = vector + unit_vectors[is_near_duplicate].sum(axis=0)
        centroid /= np.linalg.norm(centroid)
        if (pivots[:n_pivots] @ centroid).max(initial=-1) < max_similarity:
            pivots[n_pivots] = centroid
            n_pivots += 1
    return pivots[:n_pivots].astype(np.float32)


def compute_signatures(
    embeddings: pa.Array, pivots: np.ndarray, signature_length: int
) -> np.ndarray:
    """Return the indices of each vector's ``signature_length`` nearest pivots, nearest first."""
    signature_batches = []
    batch_size = max(MAX_MATRIX_CELLS // max(pivots.shape), 1)
    for start in range(0, len(embeddings), batch_size):
        distances = (
            -_normalize_embeddings(
                embeddings[start : start + batch_size], pivots.shape[1]
            ).astype(np.float32)
            @ pivots.T
        )
        nearest = np.argpartition(distances, signature_length - 1, axis=1)[
            :, :signature_length
        ]
        signature_batches.append(
            np.take_along_axis(
                nearest, np.take_along_axis(distances, nearest, 1).argsort(axis=1), 1
            )
        )
    return np.concatenate(signature_batches).astype(np.int32)


def is_in_pivot_core(
    embeddings: pa.Array, nearest_pivots: np.ndarray, threshold: float
) -> np.ndarray:
    """Return a mask of the vectors that lie in the core of their corresponding pivot."""
    radius = (_min_pivot_angle(threshold) - math.acos(threshold)) / 2 - ANGLE_MARGIN
    centroids = nearest_pivots.astype(np.float64)
    dim = nearest_pivots.shape[1]
    cosines = (_normalize_embeddings(embeddings, dim) * centroids).sum(
        axis=1
    ) / np.linalg.norm(centroids, axis=1)
    return (np.arccos(cosines.clip(-1, 1)) <= radius) & (
        embeddings.value_lengths().to_numpy() == dim
    )


def assign_tiles(signatures: DataFrame, settings: IndexSettings) -> DataFrame:
    """Explode each row into postings for its nearest pivots, one per tile (``left_part``, ``right_part``) it belongs to.

    A short posting list is a single tile. A long one is split into non-core ("loose") parts, which are paired
    with every part, followed by core parts, which are paired only with the non-core parts.
    """
    postings = signatures.withColumn(
        "pivot", F.explode(F.slice("signature", 1, settings.posted))
    )
    oversized_lists = (
        postings.groupBy("block", "pivot")
        .agg(F.count("*").alias("rows"), F.count_if("in_core").alias("core_rows"))
        .filter(F.col("rows") > settings.tile_rows)
        .withColumn(
            "loose_parts",
            F.ceil(F.expr("greatest(rows - core_rows, 1)") / settings.tile_rows),
        )
        .withColumn("core_parts", F.ceil(F.col("core_rows") / settings.tile_rows))
        .drop("rows", "core_rows")
    )
    return (
        join_lookup(postings, checkpoint(oversized_lists), ["block", "pivot"])
        .fillna({"loose_parts": 1, "core_parts": 0})
        .selectExpr("*", "in_core AND core_parts > 0 AS apart", "xxhash64(key) AS draw")
        .selectExpr(
            "*",
            "IF(apart, loose_parts + pmod(draw, core_parts), pmod(draw, loose_parts)) AS part",
        )
        .selectExpr(
            "*",
            "explode(sequence(0, loose_parts + IF(apart, 0, core_parts) - 1)) AS partner",
        )
        .selectExpr(
            "*",
            "least(part, partner) AS left_part",
            "greatest(part, partner) AS right_part",
        )
        .drop("loose_parts", "core_parts", "apart", "draw", "partner")
    )


def _min_pivot_angle(threshold: float) -> float:
    """Return the minimum angle allowed between two pivots."""
    return min(2 * math.acos(threshold), math.pi / 4)


def _is_finite_nonzero(embedding: Column) -> Column:
    is_finite = F.forall(embedding, lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    return is_finite & F.exists(embedding, lambda x: x != 0)


def _find_neighbours(
    distinct_vectors: DataFrame, threshold: float, settings: IndexSettings
) -> DataFrame:
    """Return ``key``, ``node``, ``neighbours`` and ``root`` for each matched vector in each core or tile."""
    broadcast_pivots = distinct_vectors.sparkSession.sparkContext.broadcast(
        choose_pivots(distinct_vectors, threshold, settings)
    )
    signature_length = min(settings.signature, len(broadcast_pivots.value))

    def build_signature_struct(embeddings: pa.Array) -> pa.Array:
        nearest = compute_signatures(
            embeddings, broadcast_pivots.value, signature_length
        )
        signature_array = pa.ListArray.from_arrays(
            np.arange(len(embeddings) + 1, dtype=np.int32) * signature_length,
            nearest.ravel(),
        )
        in_core = is_in_pivot_core(
            embeddings, broadcast_pivots.value[nearest[:, 0]], threshold
        )
        return pa.StructArray.from_arrays(
            [signature_array, in_core], ["signature", "in_core"]
        )

    def verify_tile(key: tuple, tile: pa.Table) -> pa.Table:
        return _verify_tile(
            tile, *(value.as_py() for value in key[1:]), threshold, settings
        )

    signature_struct = F.arrow_udf(
        build_signature_struct, "struct<signature: array<int>, in_core: boolean>"
    )("embedding")
    signatures = checkpoint(with_struct_fields(distinct_vectors, signature_struct))
    tiles = assign_tiles(signatures, settings).groupBy(
        "block", "pivot", "left_part", "right_part"
    )
    return tiles.applyInArrow(verify_tile, EDGES_SCHEMA).unionByName(
        _build_core_edges(signatures)
    )


def _build_core_edges(signatures: DataFrame) -> DataFrame:
    core_members = signatures.filter("in_core").select(
        "key", "node", "copies", "block", F.col("signature")[0].alias("pivot")
    )
    core_stats = core_members.groupBy("block", "pivot").agg(
        F.count("*").alias("classes"),
        F.sum("copies").alias("rows"),
        F.min("node").alias("root"),
    )
    matched_members = join_lookup(
        core_members,
        checkpoint(core_stats.filter("classes > 1")),
        ["block", "pivot"],
        "inner",
    )
    return matched_members.selectExpr(
        "key", "node", "rows - copies AS neighbours", "root"
    )


def _verify_tile(
    tile: pa.Table,
    pivot: int,
    left_part: int,
    right_part: int,
    threshold: float,
    settings: IndexSettings,
) -> pa.Table:
    """Find matches between two parts of a pivot's posting list, or within a single part."""
    parts = tile["part"].to_numpy()
    left = np.flatnonzero(parts == left_part)
    right = np.flatnonzero(parts == right_part)
    signatures = (
        tile["signature"].combine_chunks().flatten().to_numpy().reshape(len(tile), -1)
    )
    indexed_pivots = signatures[:, : settings.posted]
    candidates = _count_shared_pivots(signatures[left], signatures[right]) >= min(
        settings.min_shared, signatures.shape[1]
    )
    # Assign a pair that shares several posting lists to the lowest pivot index, so it is counted only once.
    candidates &= (
        _count_shared_pivots(
            np.where(indexed_pivots[left] < pivot, indexed_pivots[left], -1),
            indexed_pivots[right],
        )
        == 0
    )
    is_non_core = ~tile["in_core"].to_numpy()
    candidates &= is_non_core[left, None] | is_non_core[right]
    if left_part == right_part:
        candidates = np.triu(candidates, 1)

    rows = np.flatnonzero(candidates.any(axis=1))
    columns = np.flatnonzero(candidates.any(axis=0))
    embeddings = tile["embedding"].combine_chunks()
    unit_vectors = _normalize_embeddings(embeddings, len(embeddings[0]))
    is_similar = unit_vectors[left[rows]] @ unit_vectors[right[columns]].T >= threshold
    src, dst = np.nonzero(is_similar & candidates[np.ix_(rows, columns)])
    src, dst = left[rows][src], right[columns][dst]

    copy_counts = tile["copies"].to_numpy()
    neighbour_counts = (
        np.bincount(src, copy_counts[dst], len(tile))
        + np.bincount(dst, copy_counts[src], len(tile))
    ).astype(np.int64)
    roots = np.arange(len(tile))
    members, member_roots = compute_star_edges(src, dst)
    roots[members] = member_roots
    result = {
        "key": tile["key"],
        "node": tile["node"],
        "neighbours": neighbour_counts,
        "root": tile["node"].take(roots),
    }
    return pa.table(result).filter(neighbour_counts > 0)


def _count_shared_pivots(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Count the pivots shared by each pair of left and right rows, using an inverted index of the right rows."""
    pivots, pivot_indices = np.unique(
        np.concatenate([left, right]), return_inverse=True
    )
    inverted_index = np.zeros((len(pivots), len(right)), np.uint8)
    inverted_index[pivot_indices[len(left) :], np.arange(len(right))[:, None]] = 1
    return sum(inverted_index[column] for column in pivot_indices[: len(left)].T)


def _normalize_embeddings(embeddings: pa.Array, dim: int) -> np.ndarray:
    """Truncate or zero-pad the vectors to ``dim`` and L2-normalize them in double precision, avoiding overflow."""
    row_indices, column_indices = expand_counts(embeddings.value_lengths().to_numpy())
    in_bounds = column_indices < dim
    matrix = np.zeros((len(embeddings), dim))
    matrix[row_indices[in_bounds], column_indices[in_bounds]] = (
        embeddings.flatten().to_numpy()[in_bounds]
    )
    matrix /= np.maximum(
        np.abs(matrix).max(axis=1, keepdims=True),
        np.finfo(np.float64).smallest_subnormal,
    )
    return matrix / np.maximum(np.linalg.norm(matrix, axis=1, keepdims=True), 1)
