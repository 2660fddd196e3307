from __future__ import annotations

from random import Random
from unittest.mock import patch

import pytest

from tallyway.operators.graph import blockwise
from tallyway.operators.graph.search import Search
from tests.brute_force.graph import Graph, check_minimum_cut
from tests.support import as_if_large, assert_rows_equal, make_df
from tests.test_bottlenecks import collect_min_cut
from tests.test_graph import EDGE_SCHEMA, graph


@pytest.fixture(autouse=True)
def laid_out_once(monkeypatch):
    monkeypatch.setattr(blockwise, "MIN_LINKS", 1)
    with patch.object(
        Search, "run", side_effect=AssertionError("laid the links out again")
    ):
        yield


def test_cancels_edge_flow_without_repartitioning_edges(spark):
    edges_df = graph(spark, "S,A,1 A,B,1 B,T,1 A,C,1 C,D,1 D,T,1 S,E,1 E,F,1 F,B,1")
    expected = [("S", "A", "S-A-C-D-T"), ("S", "E", "S-E-F-B-T")]
    assert_rows_equal(collect_min_cut(spark, edges_df, "S", "unknown"), expected)


def test_flow_propagates_across_split_hubs(spark):
    rng = Random(2)
    source_side = [f"l{n}" for n in range(14)]
    sink_side = [*(f"r{n}" for n in range(14)), "T", "T", "T"]
    edge_specs = (
        (source_side, source_side, 60),
        (sink_side, sink_side, 70),
        (source_side, sink_side, 7),
        (sink_side, source_side, 9),
    )
    edges = [
        (rng.choice(src_nodes), rng.choice(dst_nodes), 1)
        for src_nodes, dst_nodes, count in edge_specs
        for _ in range(count)
    ]
    with as_if_large(spark, hot_above=6):
        min_cut = collect_min_cut(
            spark, make_df(spark, edges, EDGE_SCHEMA), *source_side[:3]
        )
    check_minimum_cut(min_cut, Graph(edges), set(source_side[:3]), "T")
    assert len(min_cut) > 3
