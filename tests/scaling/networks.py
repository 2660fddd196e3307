"""Helpers for running the large-graph code paths on small test graphs."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from random import Random
from unittest.mock import patch

from pyspark.sql import SparkSession

from tallyway.operators.graph import blockwise
from tallyway.operators.graph.traversal import Network
from tests.support import as_if_large


def make_edges_with_cost_ties(lightest: int = 1) -> list[tuple]:
    """Generate random edges with many equal-cost paths.

    ``v1`` has a high out-degree and ``v2`` has a high in-degree.
    """
    rng = Random(0)
    endpoints = {(rng.randrange(30), rng.randrange(30)) for _ in range(90)}
    endpoints |= {
        (0, 1),
        *((1, n) for n in range(3, 20)),
        *((n, 2) for n in range(10, 30)),
    }
    return [
        (f"v{src}", f"v{dst}", lightest + rng.randrange(3))
        for src, dst in sorted(endpoints)
    ]


@contextmanager
def by_blocks(spark: SparkSession) -> Iterator[None]:
    """Force blockwise execution with hub splitting, and fail on any row-based state-edge join."""
    with (
        as_if_large(spark, hot_above=8),
        patch.object(blockwise, "MIN_LINKS", 1),
        patch.object(
            Network, "visit", side_effect=AssertionError("followed links by rows")
        ),
    ):
        yield
