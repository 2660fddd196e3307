"""Tests that blockwise graph search returns the same results as row-based search."""

from __future__ import annotations

from random import Random
from unittest.mock import patch

import pytest

from tallyway.operators.graph import blockwise
from tallyway.operators.graph.search import (
    NegativeCycleError,
    Search,
    search,
    search_on,
    single_vertex,
    start_labels,
)
from tests.support import as_if_large, assert_rows_equal, make_df
from tests.test_graph import EDGE_SCHEMA


@pytest.fixture(autouse=True)
def any_size(monkeypatch):
    monkeypatch.setattr(blockwise, "MIN_LINKS", 1)


def forbid_row_steps():
    return patch.object(
        Search, "step", side_effect=AssertionError("took a step by rows")
    )


def make_random_edges() -> list[tuple]:
    """Generate random edges with a hub vertex and some negative weights, but no negative cycles."""
    rng = Random(0)
    endpoints = {(rng.randrange(40), rng.randrange(40)) for _ in range(90)}
    endpoints |= {(0, 1), *((1, n) for n in range(2, 30))}
    return [
        (f"v{a}", f"v{b}", rng.randrange(30) + a % 5 - b % 5)
        for a, b in sorted(endpoints)
    ]


def reference_shortest_costs(source: str, edges: list[tuple]) -> dict[str, int]:
    costs = {source: 0}
    for _ in edges:
        for src, dst, weight in edges:
            if src in costs:
                costs[dst] = min(
                    costs.get(dst, costs[src] + weight), costs[src] + weight
                )
    return costs


def search_from_v0(spark, edges):
    return search(
        make_df(spark, edges, EDGE_SCHEMA), start_labels(single_vertex(spark, "v0"))
    )


def test_search_resumes_through_hub_without_row_based_steps(spark):
    edges = make_random_edges()
    initial_costs = reference_shortest_costs(
        "v0", [edge for edge in edges if edge[0] != "v1"]
    )
    initial_labels = make_df(spark, initial_costs.items(), "node string, cost bigint")
    with as_if_large(spark), forbid_row_steps():
        actual = search_on(
            make_df(spark, edges, EDGE_SCHEMA),
            initial_labels,
            single_vertex(spark, "v1"),
        )
    assert_rows_equal(actual, reference_shortest_costs("v0", edges).items())


@pytest.mark.parametrize("weight", [3, 2**59])
def test_long_or_high_cost_routes_fall_back_to_row_based_search(
    spark, monkeypatch, weight
):
    monkeypatch.setattr(blockwise, "MAX_STRIDES", 1)
    chain = [(f"v{n}", f"v{n + 1}", weight) for n in range(9)]
    assert_rows_equal(
        search_from_v0(spark, chain), reference_shortest_costs("v0", chain).items()
    )


def test_detects_negative_cycle(spark, monkeypatch):
    monkeypatch.setattr(blockwise, "MAX_STRIDES", 1)
    with pytest.raises(NegativeCycleError):
        search_from_v0(spark, [("v0", "a", 1), ("a", "b", 1), ("b", "a", -2)])
