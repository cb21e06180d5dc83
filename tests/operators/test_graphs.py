"""Tests for connected components and hierarchy operators, checked against graph traversal in Python."""

import random

import pytest

from rowsieve.operators.components import connected_components
from rowsieve.operators.hierarchy import descendant_totals, trace_ancestor_paths
from tests.support import to_multiset, frame


def random_unique_ids(count: int, seed: int) -> list[int]:
    return random.Random(seed).sample(range(-(10**12), 10**12), count)


def test_connected_components_on_chains_stars_cycles_and_random_edges(
    spark, either_join
):
    rng = random.Random(3)
    nodes = random_unique_ids(1_500, seed=3)
    chain = nodes[:600]
    star = nodes[600:900]
    cycle = nodes[900:950]
    rest = nodes[950:]
    edges = [
        *zip(chain, chain[1:]),
        *((leaf, star[0]) for leaf in star),
        *zip(cycle, cycle[1:] + cycle[:1]),
    ]
    edges += [(rng.choice(rest), rng.choice(rest)) for _ in range(280)] + [
        (i, i + 1) for i in range(99)
    ]
    edges += [*edges[:50], (2**62, 2**62), (2**62, 2**62)]

    component_by_node = {}
    for a, b in edges:
        merged = component_by_node.get(a, {a}) | component_by_node.get(b, {b})
        component_by_node.update(dict.fromkeys(merged, merged))
    components = [min(component_by_node[a]) for a, _ in edges]
    expected = [
        (key, component, components.count(component))
        for key, component in enumerate(components)
    ]
    edges_df = frame(
        spark,
        [(key, *edge) for key, edge in enumerate(edges)],
        "key int, a bigint, b bigint",
    )
    assert to_multiset(connected_components(edges_df, "key", "a", "b")) == to_multiset(
        expected
    )


def line(length: int, last_parent: int | None) -> dict[int, int | None]:
    """Return the parent map for the chain 0 -> 1 -> ..., whose last node points to ``last_parent``."""
    return {node: node + 1 for node in range(length - 1)} | {length - 1: last_parent}


def random_parents(size: int) -> dict[int, int | None]:
    rng = random.Random(size)
    return {
        node: rng.choice([None, -1, node] + [node + rng.randint(-9, 9)] * 30)
        for node in range(size)
    }


GRAPH_SHAPES = {
    "one row": {0: None},
    "own parent": {0: 0, 1: 0},
    "long line": line(257, None),
    "dangling line": line(64, -1),
    "ring of a power of two": line(64, 0),
    "short tail on a long ring": line(70, 2),
    "long tail on a short ring": line(70, 67),
    "random": random_parents(800),
}


@pytest.fixture(params=GRAPH_SHAPES)
def parents(request):
    """Return the graph's parent map with randomised node IDs, so results cannot rely on ID order."""
    id_map = dict(enumerate(random_unique_ids(1_000, seed=5), start=-20)) | {None: None}
    return {
        id_map[node]: id_map[parent]
        for node, parent in GRAPH_SHAPES[request.param].items()
    }


def walk(parents, start) -> list[int]:
    """Return ``start`` followed by its ancestors, visiting each node once."""
    path = [start]
    while parents[path[-1]] in parents and parents[path[-1]] not in path:
        path.append(parents[path[-1]])
    return path


def test_ancestor_paths_match_python_traversal(spark, parents):
    def expected_row(node):
        path = walk(parents, node)
        if parents[path[-1]] in parents:
            return node, "loop", None, None
        return (
            node,
            "root" if parents[path[-1]] is None else "dangling",
            path[-1],
            len(path) - 1,
        )

    df = frame(spark, parents.items(), "id bigint, parent bigint")
    assert to_multiset(trace_ancestor_paths(df, "id", "parent")) == to_multiset(
        map(expected_row, parents)
    )


def test_totals_count_every_descendant_once(spark, parents):
    amounts = {node: node % 7 or None for node in parents}
    descendants_by_node = {}
    for node in parents:
        for ancestor in walk(parents, node)[1:]:
            descendants_by_node.setdefault(ancestor, []).append(node)
    expected = [
        (
            node,
            sum(parents[d] == node for d in descendants),
            len(descendants),
            sum(amounts[d] or 0 for d in descendants),
        )
        for node, descendants in descendants_by_node.items()
    ]
    df = frame(
        spark,
        [(node, parents[node], amounts[node]) for node in parents],
        "id long, parent long, amount long",
    )
    assert to_multiset(descendant_totals(df, "id", "parent", "amount")) == to_multiset(
        expected
    )
