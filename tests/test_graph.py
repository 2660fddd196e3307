"""Tests for graph operators on difficult inputs: ties, long chains and negative cycles."""

from __future__ import annotations

from itertools import permutations
from random import Random
from unittest.mock import patch

import duckdb
import pytest
from pyspark.sql import functions as F

from tallyway.operators.graph import (
    alternatives,
    components,
    enumeration,
    routes,
    search,
)
from tallyway.operators.graph.alternatives import k_shortest_paths
from tallyway.operators.graph.communities import detect_communities
from tallyway.operators.graph.chokepoints import find_dominators
from tallyway.operators.graph.search import NegativeCycleError
from tallyway.operators.graph.spanning import spanning_forest
from tallyway.operators.graph.structure import undirected_links
from tallyway.sources.tables import SCHEMAS
from tests.brute_force import graph as brute_force
from tests.support import (
    make_arrow_table,
    as_if_large,
    assert_rows_equal,
    make_df,
    collect_rows,
)

EDGE_SCHEMA = SCHEMAS["graph_edges"]


def graph(spark, text):
    rows = (edge.split(",") for edge in text.split())
    return make_df(
        spark, [(src, dst, int(weight)) for src, dst, weight in rows], EDGE_SCHEMA
    )


def make_edges_db(edges):
    return duckdb.connect().register(
        "graph_edges", make_arrow_table(edges, EDGE_SCHEMA)
    )


def test_breaks_ties_by_fewest_hops_then_smallest_ids(spark):
    # As a string, S-A!-D sorts before S-A-D, but comparing vertex IDs element-wise puts A first.
    edges = graph(spark, "S,A,1 S,A!,1 A,C,1 S,C,2 A!,D,1 A,D,1 D,E,0 E,D,0")
    expected = [("A", 1, "S-A"), ("A!", 1, "S-A!"), ("C", 2, "S-C"), ("D", 2, "S-A-D")]
    report = routes.format_report(routes.cheapest_routes(edges, "S"))
    assert_rows_equal(report, [*expected, ("E", 2, "S-A-D-E")])


def test_cost_only_search_distinguishes_negative_cycle_from_long_route(
    spark, monkeypatch
):
    monkeypatch.setattr(search, "STRIDES_BEFORE_WATCHING", 1)
    chain = " ".join(f"v{n},v{n + 1},-1" for n in range(9))
    costs = routes.outbound_and_return_costs(graph(spark, chain), "v0")
    assert_rows_equal(costs, [(f"v{n}", -n, None) for n in range(1, 10)])
    with pytest.raises(NegativeCycleError):
        routes.outbound_and_return_costs(graph(spark, "A,B,1 B,A,-2 B,S,1"), "S")


def test_long_route_improves_inactive_labels(spark):
    chain = [(f"v{n}", f"v{n + 1}", 1) for n in range(15)]
    shortcuts = [("v0", f"v{n}", 100) for n in range(2, 16)] + [("v14", "v3", 1)]
    with as_if_large(spark):
        actual = routes.cheapest_routes(
            make_df(spark, chain + shortcuts, EDGE_SCHEMA), "v0"
        )
    assert_rows_equal(
        actual, [(f"v{n}", n, n, [f"v{m}" for m in range(n + 1)]) for n in range(1, 16)]
    )


def test_labels_omit_path_column_during_relaxation(spark, monkeypatch):
    original_run, columns = search.Search.run, []

    def run_spy(self, labels, **options):
        columns.extend(labels.columns)
        return original_run(self, labels, **options)

    monkeypatch.setattr(search.Search, "run", run_spy)
    actual = routes.cheapest_routes(graph(spark, "S,A,-2 A,B,9000000000000000000"), "S")
    assert_rows_equal(
        actual, [("A", -2, 1, ["S", "A"]), ("B", 9 * 10**18 - 2, 2, ["S", "A", "B"])]
    )
    assert columns == ["node", "cost", "active"]


def test_route_tree_update_activates_only_vertices_adjacent_to_change(
    spark, monkeypatch
):
    branches = " ".join(f"S,v{n},1 v{n},w{n},1" for n in range(1, 30))
    tree = routes.build_route_tree(
        graph(spark, f"{branches} S,v0,1 v0,w0,1 v7,w0,5"), "S"
    )
    original_search_on = routes.search_on
    activated = []

    def search_on_spy(links, labels, senders):
        activated.extend(collect_rows(senders.join(labels, "node", "semi")))
        return original_search_on(links, labels, senders)

    monkeypatch.setattr(routes, "search_on", search_on_spy)
    removal = make_df(
        spark, [("S", "v0", None, 1)], f"{EDGE_SCHEMA}, old_weight bigint"
    )
    updated_tree = routes.update_route_tree(
        tree, graph(spark, f"{branches} v0,w0,1 v7,w0,5"), removal
    )
    assert activated == [("v7",)]
    assert_rows_equal(
        updated_tree.exceptAll(tree).select("node", "cost", "previous"),
        [("w0", 6, "v7")],
    )


def test_detects_weakly_separated_communities_in_large_graph(spark):
    intra_community_dst = "src - src % 1500 + pmod(xxhash64(id, 1), 1500)"
    edges = spark.range(240_000).selectExpr("id", "id % 6000 as src", "1 as weight")
    edges = edges.withColumn(
        "dst",
        F.expr(f"if(id < 144000, {intra_community_dst}, pmod(xxhash64(id), 6000))"),
    )
    community_by_node = {
        node: name for node, name, _ in collect_rows(detect_communities(edges))
    }
    assert (
        brute_force.modularity(collect_rows(undirected_links(edges)), community_by_node)
        >= 0.3
    )


def test_duplicate_edges_multiply_route_count(spark):
    edges = graph(spark, "S,A,1 " * 4 + "A,B,1 " * 3)
    with as_if_large(spark):
        actual = enumeration.enumerate_simple_routes(edges, "S", max_hops=2)
        assert_rows_equal(actual.select("node"), [("A",)] * 4 + [("B",)] * 12)


def test_enumerates_all_simple_routes_without_hop_limit(spark):
    complete_graph = make_df(
        spark, [(a, b, 1) for a in "SABC" for b in "SABC"], EDGE_SCHEMA
    )
    expected = [
        (p[-1], n, n, ["S", *p]) for n in (1, 2, 3) for p in permutations("ABC", n)
    ]
    assert_rows_equal(
        enumeration.enumerate_simple_routes(complete_graph, "S"), expected
    )


def test_hop_limit_allows_negative_cycles(spark):
    edges = graph(spark, "S,A,1 A,B,-3 B,A,1 A,C,1 C,D,1 D,E,1 E,F,1")
    actual = enumeration.cheapest_within_max_hops(edges, "S", 4).select("node", "cost")
    assert_rows_equal(
        actual, [("A", 1), ("B", -2), ("C", 2), ("D", 3), ("E", 4), ("F", None)]
    )


def test_long_chains_contract_in_few_passes(spark):
    chain = [(f"v{n:03}", f"v{n + 1:03}", n) for n in range(300)]
    edges = make_df(spark, chain, EDGE_SCHEMA)
    assert_rows_equal(
        components.islands(edges), [(f"v{n:03}", "v000", 301) for n in range(301)]
    )
    assert_rows_equal(spanning_forest(edges), chain)


def test_finds_dominators_on_routes_exceeding_bitmask_width(spark):
    chain = [(f"N{n}", f"N{n + 1}", 1) for n in range(70)]
    detour = [
        ("N61", "X", 1),
        ("X", "Y", 1),
        ("Y", "Z", 1),
        ("Z", "N65", 1),
        ("N69", "N3", 1),
    ]
    actual = find_dominators(make_df(spark, chain + detour, EDGE_SCHEMA), "N0")
    brute_force.check_route_chokepoints(
        collect_rows(actual), make_edges_db(chain + detour)
    )


def test_k_shortest_paths_may_return_fewer_than_k(spark):
    edges = graph(spark, "S,A,0 A,S,0 A,B,0 B,A,0 A,T,1 A,T,2 S,T,5")
    actual = k_shortest_paths(edges, "S", "T", 5)
    assert_rows_equal(actual, [(1, 1, ["S", "A", "T"]), (2, 5, ["S", "T"])])


def test_k_shortest_paths_enumerates_only_within_expanding_subgraph(spark, monkeypatch):
    monkeypatch.setattr(alternatives, "FIRST_LINKS", (1, 4))
    edges = graph(spark, " ".join(f"S,v{n},{n} v{n},T,1" for n in range(50)))
    with patch.object(
        alternatives, "_narrowed", wraps=alternatives._narrowed
    ) as narrowed_spy:
        actual = k_shortest_paths(edges, "S", "T", 2)
    assert_rows_equal(actual, [(1, 1, ["S", "v0", "T"]), (2, 2, ["S", "v1", "T"])])
    assert [call.args[0].count() for call in narrowed_spy.call_args_list] == [2, 8]


@pytest.mark.thorough
@pytest.mark.parametrize("seed", range(3))
def test_random_graphs(spark, seed):
    rng = Random(seed)

    def make_random_edges(n_vertices, weights):
        nodes = [f"N{n}" for n in range(n_vertices)]
        return [tuple(map(rng.choice, (nodes, nodes, weights))) for _ in range(80)]

    sparse_edges = make_random_edges(60, range(-4, 6))
    actual = components.find_negative_cycle_components(
        make_df(spark, sparse_edges, EDGE_SCHEMA)
    )
    brute_force.check_negative_cycle_vertices(
        collect_rows(actual), make_edges_db(sparse_edges)
    )

    dense_edges = make_random_edges(21, range(3))
    actual = k_shortest_paths(make_df(spark, dense_edges, EDGE_SCHEMA), "N0", "N20", 8)
    formatted_rows = collect_rows(actual.select("pos", "cost", routes.format_path()))
    brute_force.check_alternative_routes(
        formatted_rows, make_edges_db(dense_edges), k=8
    )
