"""Tests for cheapest cycle-free routes in graphs with negative cycles, checked by brute force."""

from __future__ import annotations

from itertools import permutations
from random import Random

import pytest

from tallyway.operators.graph import cycle_free
from tallyway.operators.graph.cycle_free import cheapest_cycle_free
from tallyway.operators.graph.traversal import Network
from tests.brute_force.graph import Graph
from tests.support import as_if_large, assert_rows_equal, make_df
from tests.test_graph import EDGE_SCHEMA


def brute_force_routes(graph: Graph, source: str, max_hops: int | None) -> list[tuple]:
    best, routes = {}, [(0, 0, [source])]
    for cost, hops, path in routes:
        for dst in graph.out[path[-1]].keys() - set(path) if hops != max_hops else ():
            routes.append(
                extended := (cost + graph.out[path[-1]][dst], hops + 1, [*path, dst])
            )
            best[dst] = min(extended, best.get(dst, extended))
    return [(node, *route) for node, route in best.items()]


def make_random_graph(seed: int) -> Graph:
    rng = Random(seed)
    endpoints = rng.sample(list(permutations("SABCDEFGHI", 2)), 28)
    return Graph([(src, dst, rng.randint(-4, 5)) for src, dst in endpoints])


@pytest.mark.parametrize(
    "seed, max_hops, classes", [(1, 4, 64), (2, 7, 2), (3, None, 64)]
)
def test_routes_match_brute_force(spark, monkeypatch, seed, max_hops, classes):
    monkeypatch.setattr(cycle_free, "CLASSES", classes)
    actual = cheapest_cycle_free(
        make_df(spark, make_random_graph(seed).edges, EDGE_SCHEMA), "S", max_hops
    )
    assert_rows_equal(
        actual, brute_force_routes(make_random_graph(seed), "S", max_hops)
    )


def test_large_data_plans_match_brute_force(spark):
    with as_if_large(spark, hot_above=2):
        actual = cheapest_cycle_free(
            make_df(spark, make_random_graph(1).edges, EDGE_SCHEMA), "S", 4
        )
        assert_rows_equal(actual, brute_force_routes(make_random_graph(1), "S", 4))


def test_vertices_outside_negative_cycle_keep_one_label(spark, monkeypatch):
    # There are more than 10 ** 30 routes downstream of the cycle.
    dense_edges = [(f"v{a}", f"v{b}", 1) for a, b in permutations(range(30), 2)]
    edges = [
        ("S", "A", 1),
        ("A", "B", -3),
        ("B", "A", 1),
        ("B", "v0", 1),
        ("A", "v1", 1),
        *dense_edges,
    ]
    original_checkpoint = Network.checkpoint
    label_counts = []

    def checkpoint_spy(network, state, **aggregates):
        labels, metrics = original_checkpoint(network, state, **aggregates)
        label_counts.append(labels.count() if "path" in labels.columns else 0)
        return labels, metrics

    monkeypatch.setattr(Network, "checkpoint", checkpoint_spy)
    actual = cheapest_cycle_free(make_df(spark, edges, EDGE_SCHEMA), "S").select(
        "node", "cost"
    )
    assert_rows_equal(
        actual, [("A", 1), ("B", -2), ("v0", -1), *((f"v{n}", 0) for n in range(1, 30))]
    )
    assert max(label_counts) == 33
