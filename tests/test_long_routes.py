"""Tests that shortcut edges speed up searches over very long routes without changing results."""

from __future__ import annotations

from itertools import accumulate
from random import Random
from unittest.mock import patch

import pytest
from tallyway.operators.graph import routes, search
from tallyway.operators.graph.search import Search
from tallyway.operators.graph.shortcuts import with_shortcuts
from tests.brute_force.graph import Graph
from tests.support import as_if_large, assert_rows_equal, make_df, collect_rows
from tests.test_graph import EDGE_SCHEMA


def make_grid_edges(length: int, width: int) -> list[tuple]:
    """Build a narrow bidirectional grid with many equal-cost routes and zero-weight cycles."""
    rng = Random(0)
    cells = [(x, y) for x in range(length) for y in range(width)]
    endpoints = [
        (a, b) for a in cells for b in cells if abs(a[0] - b[0]) + abs(a[1] - b[1]) == 1
    ]
    return [
        (f"{a[0]}.{a[1]}", f"{b[0]}.{b[1]}", rng.randrange(3)) for a, b in endpoints
    ]


def test_chain_of_2000_edges_converges_in_under_100_steps(spark):
    chain = [(f"v{n}", f"v{n + 1}", n % 7 - 1) for n in range(2_000)]
    with patch.object(
        Search, "step", autospec=True, side_effect=Search.step
    ) as step_spy:
        actual = routes.cheapest_routes(make_df(spark, chain, EDGE_SCHEMA), "v0")
    has_full_path = "path = transform(sequence(0, hops), n -> concat('v', n))"
    costs = accumulate(weight for *_, weight in chain)
    expected = [(f"v{n}", cost, n, True) for n, cost in enumerate(costs, 1)]
    assert_rows_equal(
        actual.selectExpr("node", "cost", "hops", has_full_path), expected
    )
    assert step_spy.call_count < 100


def test_shortcuts_preserve_costs_and_do_not_bypass_hub(spark):
    edges = [
        *make_grid_edges(25, 2),
        *((f"{x}.{y}", "hub", 5) for x in range(25) for y in range(2)),
    ]
    with as_if_large(spark):
        augmented_edges = collect_rows(
            with_shortcuts(make_df(spark, [*edges, ("hub", "end", 1)], EDGE_SCHEMA))
        )
    before = Graph([*edges, ("hub", "end", 1)])
    after = Graph(augmented_edges)
    assert all(after.costs(node) == before.costs(node) for node in before.out)
    assert [src for src, dst, _ in augmented_edges if dst == "end"] == ["hub"]
    assert (
        after.reach("0.0", hops=15) == before.out.keys() != before.reach("0.0", hops=24)
    )
