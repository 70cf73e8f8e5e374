"""Compare the graph operators with sequential Python reference implementations."""

import random

from tests.builders import to_multiset, make_df
from tradevet.operators.graphs import connected_components, find_roots


def reference_root(parents, node):
    path = []
    while node not in path and parents.get(node) is not None:
        path.append(node)
        node = parents[node]
    return min(path[path.index(node) :]) if node in path else node


def test_find_roots_handles_chains_cycles_and_paths_into_cycles(spark):
    rng = random.Random(2)
    parents = {node: rng.choice([None, node, *range(330)]) for node in range(300)}
    chain = rng.sample(range(1000, 1100), 100)
    parents |= dict(zip(chain, [*chain[1:], chain[63]]))
    parents |= {2000 + i: 2000 + (i + 1) % 8 for i in range(8)} | {-1: 2003}
    roots_df = find_roots(make_df(spark, parents.items(), "node INT, parent INT"))
    assert to_multiset(roots_df) == to_multiset(
        [(node, reference_root(parents, node)) for node in parents]
    )


def test_connected_components_handles_long_chains_stars_and_random_edges(spark):
    rng = random.Random(4)
    chain = rng.sample(range(1000, 1080), 80)
    edges = [(rng.randrange(300), rng.randrange(300)) for _ in range(170)]
    edges += [
        *zip(chain, chain[1:]),
        *[(2100, leaf) for leaf in range(2000, 2100)],
        (3000, 3000),
    ]
    components = {}
    for src, dst in edges:
        merged = components.get(src, {src}) | components.get(dst, {dst})
        components.update(dict.fromkeys(merged, merged))
    expected = [
        (node, min(members)) for node, members in components.items() if len(members) > 1
    ]
    assert to_multiset(
        connected_components(make_df(spark, edges, "node INT, other INT"))
    ) == to_multiset(expected)


def test_empty_graph_returns_no_rows(spark):
    assert find_roots(make_df(spark, [], "node INT, parent INT")).isEmpty()
    assert connected_components(make_df(spark, [], "node INT, other INT")).isEmpty()
