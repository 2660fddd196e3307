from __future__ import annotations

from tallyway.operators.graph.routes import routes_per_source
from tests.scaling.networks import by_blocks, make_edges_with_cost_ties
from tests.support import assert_rows_equal, make_df, collect_rows
from tests.test_graph import EDGE_SCHEMA


def test_path_reconstruction_avoids_joining_all_edges(spark):
    edges_df = make_df(
        spark, [*make_edges_with_cost_ties(lightest=0), ("v5", "end", -20)], EDGE_SCHEMA
    )
    sources_df = make_df(spark, [("v0",), ("v1",), ("unknown",)], "node string")
    expected = collect_rows(routes_per_source(edges_df, sources_df))
    with by_blocks(spark):
        assert_rows_equal(routes_per_source(edges_df, sources_df), expected)
