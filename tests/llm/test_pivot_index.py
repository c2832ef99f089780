import math

import numpy as np
import pyarrow as pa
import pytest

from tabwright.llm import queries
from tabwright.llm.pivot_index import (
    IndexSettings,
    assign_tiles,
    group_similar_embeddings,
    is_in_pivot_core,
    compute_signatures,
)
from tests.llm.helpers import (
    collect_by_id,
    reference_components,
    add_conflicting_columns,
)

SCHEMA = "vec_id long, embedding array<double>, label int"


def l2_normalise(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def brute_force_links(vectors, labels):
    adjacency = (l2_normalise(vectors) @ l2_normalise(vectors).T >= 0.98) & (
        labels[:, None] == labels
    )
    np.fill_diagonal(adjacency, False)
    return adjacency


def search(table, vectors, labels, settings=IndexSettings()):
    df = table(
        SCHEMA, list(zip(range(len(vectors)), vectors.tolist(), labels.tolist()))
    )
    return [
        row
        for _, row in sorted(
            collect_by_id(
                group_similar_embeddings(df, 0.98, ["label"], settings), "vec_id"
            ).items()
        )
    ]


def test_signature_lists_nearest_pivots_in_order():
    assert compute_signatures(
        pa.array([[0.2, 0.9, -1.0, 0.5]]), np.eye(4, dtype=np.float32), 3
    ).tolist() == [[1, 3, 0]]


@pytest.mark.parametrize("min_pivots", [64, 2_000])
def test_recall_of_pairs_just_above_the_threshold(table, min_pivots):
    rng = np.random.default_rng(0)
    base = l2_normalise(rng.normal(size=(2_000, 64)))
    orthogonal = rng.normal(size=(2_000, 64))
    orthogonal = l2_normalise(
        orthogonal - base * (base * orthogonal).sum(axis=1, keepdims=True)
    )
    cosines = np.repeat([0.9801, 0.9799], 1_000)[:, None]
    vectors = np.vstack([base, cosines * base + np.sqrt(1 - cosines**2) * orthogonal])
    actual = search(
        table, vectors, np.zeros(4_000, int), IndexSettings(min_pivots=min_pivots)
    )
    assert sum(row.n_links for row in actual[:1_000]) >= 990
    assert sum(row.n_links for row in actual[1_000:2_000]) == 0


def test_tiled_hot_cluster_matches_brute_force(table, nothing_is_small):
    rng = np.random.default_rng(1)
    cluster = rng.normal(size=32) + rng.normal(0, 0.12, (300, 32))
    vectors = np.vstack(
        [
            rng.normal(size=(400, 32)),
            cluster,
            cluster[:5].repeat(20, axis=0),
            3 * cluster[:9],
        ]
    )
    labels = rng.integers(0, 2, len(vectors))
    actual = search(table, vectors, labels, IndexSettings(tile_rows=50))
    adjacency = brute_force_links(vectors, labels)
    assert [row.n_links for row in actual] == adjacency.sum(axis=1).tolist()
    components = reference_components(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )
    assert [(row.component_id, row.kept) for row in actual] == [
        (root, root == node) for node, root in components.items()
    ]


@pytest.mark.parametrize("tile_rows", [40, 1_500])
def test_dense_clusters_with_border_points_match_brute_force(table, tile_rows):
    rng = np.random.default_rng(2)
    centre = rng.normal(size=32)
    spread = rng.uniform(0.01, 0.13, (500, 1))
    centres = np.repeat([centre, centre + rng.normal(0, 0.5, 32)], 250, axis=0)
    clusters = centres + spread * rng.normal(size=(500, 32))
    vectors = np.vstack(
        [rng.normal(size=(300, 32)), clusters, clusters[:3].repeat(10, axis=0)]
    )
    labels = rng.integers(0, 2, len(vectors))
    actual = search(table, vectors, labels, IndexSettings(tile_rows=tile_rows))
    adjacency = brute_force_links(vectors, labels)
    assert [row.n_links for row in actual] == adjacency.sum(axis=1).tolist()
    components = reference_components(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )
    assert [row.component_id for row in actual] == list(components.values())


def test_core_radius_is_half_the_threshold_angle():
    angles = math.acos(0.98) / 2 + np.array([-0.1, -1e-4, 0, 1e-4])
    vectors = pa.array(
        [[3 * math.cos(angle), 3 * math.sin(angle)] for angle in angles]
        + [[1.0, 0.0, 9.0]]
    )
    pivots = np.tile(np.float32([1, 0]), (5, 1))
    assert is_in_pivot_core(vectors, pivots, 0.98).tolist() == [
        True,
        True,
        False,
        False,
        False,
    ]
    assert not is_in_pivot_core(vectors, pivots, 0.5).any()


def test_tiled_row_count_scales_linearly_with_core_size(spark):
    def count_tiled_rows(core_size):
        signatures_df = spark.range(core_size + 10).selectExpr(
            "id AS key", "0 AS block", "array(7) AS signature"
        )
        return assign_tiles(
            signatures_df.selectExpr("*", "key >= 10 AS in_core"),
            IndexSettings(tile_rows=10),
        ).count()

    assert (count_tiled_rows(1_000), count_tiled_rows(10_000)) == (2_010, 20_010)


def test_handles_edge_case_vectors(table):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
    ]
    unlinked_rows = [
        (10 + i, vector, 1) for i, vector in enumerate(invalid_vectors * 2)
    ]
    unlinked_rows += [
        (30, [1.0, 2.0], None),
        (31, [1.0, 2.0], None),
        (32, [1.0, 2.0], 2),
        (33, [1.0, 2.0, 0.0], 1),
    ]
    linked_rows = [
        (3, [1.0, 2.0], 1),
        (3, [1.0, 2.0], 1),
        (1, [1e300, 2e300], 1),
        (2, [1e-300, 2e-300], 1),
    ]
    vectors_df = add_conflicting_columns(
        table(SCHEMA, [*unlinked_rows, *linked_rows, (None, [1.0, 2.0], 1)]),
        "key",
        "block",
        "n_links",
        "kept",
    )
    actual = group_similar_embeddings(vectors_df, within=["label"]).collect()
    assert sorted(map(tuple, actual), key=lambda row: row[0] or 0) == [
        (None, 0, None, True),
        *((vec_id, 3, 1, vec_id == 1) for vec_id in (1, 2, 3, 3)),
        *((vec_id, 0, vec_id, True) for vec_id, _, _ in unlinked_rows),
    ]


def test_empty_input_returns_no_rows(table):
    assert group_similar_embeddings(table(SCHEMA, [])).collect() == []


def test_query_matches_brute_force(spark, small_dir):
    rows = sorted(spark.read.parquet(f"{small_dir}/embeddings.parquet").collect())
    adjacency = brute_force_links(
        np.array([row.embedding for row in rows]), np.array([row.label for row in rows])
    )
    actual = sorted(queries.near_duplicate_embeddings(spark, small_dir).collect())
    assert [(row.vec_id, row.n_links) for row in actual] == list(
        zip([row.vec_id for row in rows], adjacency.sum(axis=1))
    )
