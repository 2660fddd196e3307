from __future__ import annotations

from unittest.mock import patch

import pytest

from tallyway.operators.graph import blockwise, trip_blocks
from tallyway.operators.graph.requests import route_requests
from tallyway.sources.tables import SCHEMAS
from tests.scaling.networks import by_blocks, make_edges_with_cost_ties
from tests.support import assert_rows_equal, make_df, collect_rows
from tests.test_graph import EDGE_SCHEMA


def collect_route_results(spark):
    requests = [
        (f"v{src}", f"v{dst}", (src + dst) % 7 - 1)
        for src in range(31)
        for dst in range(0, 31, 2)
    ]
    requests += [("v0", "v29", 2**63 - 1), ("v0", None, 5), ("v0", "v2", None)]
    requests_df = make_df(
        spark,
        [(n, *request) for n, request in enumerate(requests)],
        SCHEMAS["route_requests"],
    )
    return collect_rows(
        route_requests(
            make_df(spark, make_edges_with_cost_ties(lightest=0), EDGE_SCHEMA),
            requests_df,
        )
    )


@pytest.fixture(scope="module")
def by_rows(spark):
    return collect_route_results(spark)


def test_blockwise_routing_matches_row_based_routing(spark, by_rows):
    with by_blocks(spark):
        assert_rows_equal(collect_route_results(spark), by_rows)
    assert 100 < sum(cost is not None for _, cost, _ in by_rows) < len(by_rows) - 100


def test_falls_back_to_row_based_search_when_label_limit_is_exceeded(spark, by_rows):
    with patch.object(blockwise, "MIN_LINKS", 1), patch.object(
        trip_blocks, "MAX_LABELS", 10
    ):
        assert_rows_equal(collect_route_results(spark), by_rows)
