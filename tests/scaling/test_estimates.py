from __future__ import annotations

from unittest.mock import patch

from tallyway.operators.graph import requests
from tests.brute_force.graph import Graph
from tests.scaling.networks import by_blocks, make_edges_with_cost_ties
from tests.support import assert_rows_equal, make_df
from tests.test_graph import EDGE_SCHEMA


def test_materializes_landmark_costs_only_for_request_endpoints(spark):
    graph = Graph(make_edges_with_cost_ties())
    landmarks = ["v1", "v2"]
    request_rows = [
        (1, "v0", "v7"),
        (2, "v12", "v7"),
        (3, "unknown", "v7"),
        (4, None, "v7"),
    ]
    with by_blocks(spark), patch.object(
        requests, "lookup", wraps=requests.lookup
    ) as lookup_spy:
        result_df = requests.estimate_costs(
            make_df(spark, make_edges_with_cost_ties(), EDGE_SCHEMA),
            make_df(spark, zip(landmarks), "node string"),
            make_df(spark, request_rows, "request_id bigint, src string, dst string"),
        )
    expected_costs = [
        min(graph.costs(src)[via] + graph.costs(via)[dst] for via in landmarks)
        for _, src, dst in request_rows[:2]
    ]
    assert_rows_equal(result_df, enumerate([*expected_costs, None, None], 1))
    assert [call.args[1].count() for call in lookup_spy.call_args_list[:2]] == [4, 2]
