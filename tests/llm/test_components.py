import random

import pytest

from tabwright.llm.components import connected_components
from tests.llm.helpers import reference_components


def shuffled_path_edges():
    nodes = random.Random(1).sample(range(-300, 300), 600)
    return list(zip(nodes, nodes[1:]))


def star_and_self_loop_edges():
    return (
        [(10**12, leaf) for leaf in range(200)]
        + [(500, leaf) for leaf in range(500, 700)]
        + [(900, 900), (1, 0)]
    )


@pytest.mark.parametrize(
    "links",
    [shuffled_path_edges(), star_and_self_loop_edges(), []],
    ids=["path", "stars", "none"],
)
def test_components_across_partitions_match_union_find(table, nothing_is_small, links):
    actual = connected_components(
        table("a long, b long", [*links, (None, 3)])
    ).collect()
    expected = reference_components({node for link in links for node in link}, links)
    assert sorted(map(tuple, actual)) == sorted(
        (node, root) for node, root in expected.items() if node != root
    )
