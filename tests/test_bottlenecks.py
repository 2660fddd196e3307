"""Tests for minimum cuts and their edge-disjoint routes against an augmenting-path reference."""

from __future__ import annotations

from contextlib import nullcontext
from random import Random

import pytest

from tallyway.operators.graph.bottlenecks import minimum_cut
from tallyway.operators.graph.routes import format_path
from tests.brute_force.graph import Graph, check_minimum_cut
from tests.support import as_if_large, assert_rows_equal, make_df, collect_rows
from tests.test_graph import EDGE_SCHEMA, graph


def collect_min_cut(spark, edges, *sources):
    cut = minimum_cut(edges, make_df(spark, zip(sources), "node string"), "T")
    return collect_rows(cut.select("src", "dst", format_path()))


def test_replaces_shortest_route_with_two_longer_disjoint_routes(spark):
    edges = graph(
        spark, "S,A,1 A,B,1 B,T,1 A,C,1 C,D,1 D,T,1 S,E,1 E,F,1 F,B,1 S,A,7 A,A,1"
    )
    expected = [("S", "A", "S-A-C-D-T"), ("S", "E", "S-E-F-B-T")]
    assert_rows_equal(
        collect_min_cut(spark, edges, "S", "S", "T", "unknown", None), expected
    )


@pytest.mark.parametrize("seed, large", [(0, False), (1, False), (2, True)])
def test_finds_min_cut_between_dense_subgraphs(spark, seed, large):
    rng = Random(seed)
    left = [f"l{n}" for n in range(14)]
    right = [*(f"r{n}" for n in range(14)), "T", "T", "T"]
    edge_specs = (
        (left, left, 60),
        (right, right, 70),
        (left, right, 7),
        (right, left, 9),
    )
    edges = [
        (rng.choice(a), rng.choice(b), 1)
        for a, b, count in edge_specs
        for _ in range(count)
    ]
    with as_if_large(spark, hot_above=3) if large else nullcontext():
        actual = collect_min_cut(spark, make_df(spark, edges, EDGE_SCHEMA), *left[:3])
    check_minimum_cut(actual, Graph(edges), set(left[:3]), "T")
    assert len(actual) > 3


def test_cut_is_empty_when_target_is_unreachable(spark):
    assert collect_min_cut(spark, graph(spark, "S,A,1 B,T,1 T,S,1"), "S") == []
