from __future__ import annotations

from itertools import combinations

from tallyway.operators.graph.communities import detect_communities
from tests.scaling.support import saved_plans
from tests.support import as_if_large, assert_rows_equal, make_df
from tests.test_graph import EDGE_SCHEMA


def test_iteration_aggregates_edges_and_assigns_communities_in_one_plan(spark):
    clique_edges = [
        (f"{c}{a}", f"{c}{b}", 1) for c in "ab" for a, b in combinations(range(5), 2)
    ]
    with as_if_large(spark, hot_above=4), saved_plans() as plans:
        result_df = detect_communities(
            make_df(spark, [*clique_edges, ("a0", "b0", 1)], EDGE_SCHEMA)
        )
        assert_rows_equal(
            result_df, [(f"{c}{n}", f"{c}0", 5) for c in "ab" for n in range(5)]
        )
    assert {"share#" in plan for plan in plans if "tie#" in plan} == {True}
