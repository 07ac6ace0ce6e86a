"""Test graph algorithms against pure-Python traversals on long chains, cycles, self-loops, a hub and random edges."""

import random

import pytest

from linkloom.operators import graph
from linkloom.runtime.scratch import ScratchDir
from tests.model.data import group_by_key
from tests.model.graphs import bfs_distances, walk_ancestors
from tests.support import assert_rows_equal, create_df

CHAIN_LENGTH = 500


@pytest.fixture(scope="module")
def parents():
    randrange = random.Random(1).randrange
    return {
        **{f"chain{n}": f"chain{n + 1}" for n in range(CHAIN_LENGTH)},
        **{f"ring{n}": f"ring{(n + 1) % 32}" for n in range(32)},
        **{f"odd{n}": f"odd{(n + 1) % 7}" for n in range(7)},
        **{f"a tail{n}": f"a tail{n - 1}" if n else "odd3" for n in range(40)},
        **{f"spoke{n}": "hub" for n in range(400)},
        **{f"any{n}": f"any{randrange(200)}" for n in range(180)},
        **dict.fromkeys(
            [
                f"chain{CHAIN_LENGTH}",
                "hub",
                "alone",
                *(f"any{n}" for n in range(180, 200)),
            ]
        ),
        "loop": "loop",
    }


@pytest.fixture(autouse=True)
def few_passes(monkeypatch):
    """Assert that an algorithm materializes far fewer DataFrames than there are edges in the chain."""
    calls, original_store = [], ScratchDir.store
    monkeypatch.setattr(
        ScratchDir, "store", lambda *args: calls.append(1) or original_store(*args)
    )
    yield
    assert len(calls) < CHAIN_LENGTH / 10


def test_roots_and_depths(harsh_spark, parents):
    edges = [(node, parent) for node, parent in parents.items() if parent]
    walks = [walk_ancestors(parents, node) for node, _ in edges]
    expected = [
        (path[0], None, None) if is_cyclic else (path[0], path[-1], len(path) - 1)
        for path, is_cyclic in walks
    ]
    assert_rows_equal(
        graph.find_roots(create_df(harsh_spark, "node string, parent string", *edges)),
        expected,
    )


def test_subtree_totals(harsh_spark, parents):
    weights = {node: index for index, node in enumerate(parents)}
    rows = [
        (node, parent or "unknown", weights[node]) for node, parent in parents.items()
    ]
    subtree_weights = group_by_key(
        (ancestor, weights[node])
        for node in parents
        for ancestor in walk_ancestors(parents, node)[0]
    )
    totals_df = graph.subtree_totals(
        create_df(harsh_spark, "node string, parent string, weight bigint", *rows),
        ["weight"],
    )
    assert_rows_equal(
        totals_df, [(node, sum(values)) for node, values in subtree_weights.items()]
    )


def test_connected_components(harsh_spark, parents):
    edges = [(node, parent) for node, parent in parents.items() if parent]
    neighbours = group_by_key([*edges, *map(reversed, edges)])
    components = [bfs_distances([node], neighbours) for node in parents]
    nodes_df = create_df(harsh_spark, "node string", *zip(parents))
    actual_df = graph.connected_components(
        nodes_df, create_df(harsh_spark, "source string, target string", *edges)
    )
    assert_rows_equal(
        actual_df,
        [
            (node, min(members), len(members))
            for node, members in zip(parents, components, strict=True)
        ],
    )


@pytest.mark.parametrize(("ring", "tail"), [(1, 0), (2, 1), (4, 0), (5, 3), (9, 1)])
def test_subtree_totals_does_not_terminate_early_on_small_cyclic_graphs(
    spark, ring, tail
):
    nodes = [
        f"n{number}" for number in random.Random(ring).sample(range(100), ring + tail)
    ]
    rows = [
        (node, nodes[index - 1 if index else ring - 1], 1)
        for index, node in enumerate(nodes)
    ]
    totals_df = graph.subtree_totals(
        create_df(spark, "node string, parent string, size bigint", *rows), ["size"]
    )
    assert_rows_equal(
        totals_df,
        [
            (node, len(nodes) - (index if index >= ring else 0))
            for index, node in enumerate(nodes)
        ],
    )


def test_shortest_hops_matches_bfs_with_shortcut_edges(spark, parents):
    extra_edges = [
        ("chain40", "chain300", 1),
        ("chain350", "a tail39", 1),
        ("chain499", "ring0", 1),
        ("ring9", "chain2", 1),
    ]
    edges = [
        (node, parent, 0) for node, parent in parents.items() if parent
    ] + extra_edges
    start_nodes = ["chain0", "any5", "alone"]
    edges_df = create_df(spark, "source string, target string, preference int", *edges)
    actual_df = graph.shortest_hops(
        create_df(spark, "node string", *zip(start_nodes)), edges_df
    )
    assert_rows_equal(
        actual_df,
        bfs_distances(start_nodes, group_by_key(edge[:2] for edge in edges)).items(),
    )


def test_shortest_hops_materializes_few_rows_per_node(spark, monkeypatch):
    depth = 11
    width = 8
    row_counts = []
    original_store = ScratchDir.store
    edges = [
        (f"{n}/{a}", f"{n + 1}/{b}", 0)
        for n in range(depth)
        for a in range(width)
        for b in range(width)
    ]

    def store_and_count(*args):
        df = original_store(*args)
        row_counts.append(df.count() if "hops" in df.columns else 0)
        return df

    monkeypatch.setattr(ScratchDir, "store", store_and_count)
    edges_df = create_df(spark, "source string, target string, preference int", *edges)
    assert (
        graph.shortest_hops(create_df(spark, "node string", ["0/0"]), edges_df).count()
        == 1 + depth * width
    )
    assert sum(row_counts) < 3 * depth * width
