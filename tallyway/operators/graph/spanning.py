"""Minimum spanning forest."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyway.operators.graph.components import contract
from tallyway.operators.graph.structure import undirected_links, with_reversed
from tallyway.operators.skew import lookup
from tallyway.sources import scratch
from tallyway.sources.scratch import MaterializedTable

# Pointer jumps per pass when the pointer table can be broadcast, so that jumps need no shuffle.
CHEAP_JUMPS = 8


def spanning_forest(edges: DataFrame) -> DataFrame:
    """Return the edges of the minimum spanning forest as ``(node_a, node_b, weight)``.

    Edges are ordered by weight and then by their endpoints, so the forest is unique. Uses Boruvka's
    algorithm: in each round, every component selects its minimum outgoing edge and the joined
    components are contracted, which at least halves their number.
    """
    links = scratch.measure(
        undirected_links(edges).selectExpr(
            "src", "dst", "struct(weight, src as node_a, dst as node_b) as link"
        )
    )
    forest_parts = [links.rows.select("link").limit(0)]
    rolling_storage = scratch.RollingScratchStorage(edges.sparkSession)
    while links.count:
        min_links = scratch.measure(
            with_reversed(links.rows)
            .groupBy(F.col("src").alias("node"))
            .agg(F.expr("min(struct(link, dst as leader)) as pick"))
            .select("node", "pick.*")
        )
        forest_parts.append(min_links.rows.select("link"))
        with rolling_storage.turn():
            links = scratch.measure(
                contract(links.rows, _find_roots(min_links.select("node", "leader")))
                .filter("src != dst")
                .groupBy(
                    F.least("src", "dst").alias("src"),
                    F.greatest("src", "dst").alias("dst"),
                )
                .agg(F.min("link").alias("link"))
            )
    forest = reduce(DataFrame.unionByName, forest_parts)
    return forest.select("link.node_a", "link.node_b", "link.weight").distinct()


def _find_roots(pointers: MaterializedTable) -> MaterializedTable:
    """Resolve ``(node, leader)`` pointers to their roots by pointer jumping.

    Each chain ends in two nodes that point at each other, and the smaller one is the root. Every
    pass follows the pointers from the previous pass, so the distance covered grows geometrically.
    """
    while True:
        num_jumps = CHEAP_JUMPS if pointers.small else 3
        ancestors = pointers.rows.selectExpr("node", "leader as stop0")
        for jump in range(num_jumps):
            next_hop = pointers.select(
                f"node as stop{jump}", f"leader as stop{jump + 1}"
            )
            ancestors = lookup(ancestors, next_hop, [f"stop{jump}"])
        updated_pointers = scratch.measure(
            ancestors.selectExpr(
                "node",
                f"least(stop{num_jumps - 1}, stop{num_jumps}) as leader",
                f"stop{num_jumps - 2} != stop{num_jumps} as moving",
            ),
            moving=F.count_if("moving"),
        )
        pointers = updated_pointers.select("node", "leader")
        if updated_pointers.totals["moving"] == 0:
            return pointers
