"""Minimum edge cut between a set of sources and a destination, with edge-disjoint routes.

Computes a unit-capacity maximum flow using push-relabel (Goldberg and Tarjan, 1988), working
backwards from the destination. All links into the destination start out saturated (``used``), each
creating a unit deficit at its source vertex. Each round recomputes every vertex's height, its
distance from the sources in the residual graph, and pushes all deficits to lower heights in
parallel. Once no vertex with a deficit is reachable, the links leaving the reachable set form the
cut. For large networks, ``flow_blocks`` runs these rounds instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyway.operators.graph import flow_blocks
from tallyway.operators.graph.search import search, start_labels
from tallyway.operators.graph.traversal import Network
from tallyway.operators.ordering import Order
from tallyway.operators.skew import (
    find_hot_keys,
    lookup,
    lookup_columns,
    running_totals_by_key,
)
from tallyway.sources import scratch
from tallyway.sources.scratch import MaterializedTable


def minimum_cut(edges: DataFrame, sources: DataFrame, destination: str) -> DataFrame:
    """Return ``(src, dst, path)`` for each link of the minimum cut closest to the sources.

    ``path`` is a cycle-free route from a ``node`` of ``sources`` through that link to the
    destination, and the paths are edge-disjoint. Weights, parallel edges and self-loops are
    ignored, as are sources that are null, unknown or equal to the destination. The result is empty
    if no route exists.
    """
    source_nodes = scratch.measure(
        sources.select("node").filter(F.col("node") != destination).distinct()
    )
    candidate_edges = edges.filter(
        (F.col("src") != F.col("dst")) & (F.col("src") != destination)
    )
    distinct_edges = candidate_edges.select("src", "dst").distinct()
    links = scratch.measure(
        lookup(distinct_edges, source_nodes.select("node as dst"), ["dst"], "anti")
    )
    flow = flow_blocks.maximum_flow(links, source_nodes, destination)
    saturated, reachable = flow or _maximum_flow_by_rows(
        links.rows, source_nodes, destination
    )
    return _trace_disjoint_routes(saturated, reachable, source_nodes, destination)


def _maximum_flow_by_rows(
    links: DataFrame, source_nodes: MaterializedTable, destination: str
) -> tuple[DataFrame, MaterializedTable]:
    """Return the final saturated links and the vertices still reachable in the residual graph."""
    saturated = scratch.measure(links.filter(F.col("dst") == destination))
    storage = scratch.RollingScratchStorage(links.sparkSession, keep=2)
    while True:
        with storage.turn():
            flagged = lookup(
                links,
                saturated.select("src", "dst", "true used"),
                ["src", "dst"],
                "left",
            )
            residual = flagged.selectExpr(
                "if(used, dst, src) src", "if(used, src, dst) dst", "used"
            )
            distances = search(
                residual.selectExpr("src", "dst", "1L weight"),
                start_labels(source_nodes.rows),
            )
            heights = scratch.measure(distances)
            non_sources = heights.rows.filter("cost > 0")
            deficits = scratch.measure(
                _compute_deficits(saturated.rows).join(non_sources, "node", "semi")
            )
            if not deficits.count:
                return saturated.rows, heights
            combined = saturated.rows.unionByName(
                _push_deficits(deficits.rows, residual, heights)
            )
            saturated = scratch.measure(
                combined.groupBy("src", "dst").count().filter("count = 1")
            )
            saturated = saturated.select("src", "dst")


def _compute_deficits(saturated: DataFrame) -> DataFrame:
    """Return the vertices whose outflow exceeds their inflow, with the difference as ``need``."""
    endpoints = saturated.selectExpr("stack(2, src, 1, dst, -1) as (node, units)")
    return (
        endpoints.groupBy("node").agg(F.sum("units").alias("need")).filter("need > 0")
    )


def _push_deficits(
    deficits: DataFrame, residual: DataFrame, heights: MaterializedTable
) -> DataFrame:
    """Return the links whose flow to toggle to push deficits as far as possible towards the sources.

    A vertex pushes its n-th unit of deficit over its n-th arc from a lower vertex, so its state is
    just two counters.
    """
    admissible = lookup_columns(
        residual, heights, {"src": "low", "dst": "high"}
    ).filter("low < high")
    # Prefer cancelling existing flow. The hash keeps deficits from concentrating on one vertex.
    ranked = _number_links(
        scratch.save(admissible), "dst", [F.desc("used"), F.xxhash64("src", "dst")]
    )
    with Network(
        ranked.selectExpr("dst as src", "src as dst", "used", "number")
    ) as network:

        def step(state: DataFrame) -> DataFrame:
            pushes = network.visit(state).filter(
                "dst is null or number > passed and number <= need"
            )
            previous_deficit_sql = "sum(if(dst is null, need, 0))"
            return pushes.groupBy(F.expr("coalesce(dst, node) as node")).agg(
                F.expr(f"{previous_deficit_sql} + count(dst) as need"),
                F.expr(f"{previous_deficit_sql} as passed"),
                F.expr("count(dst) > 0 as active"),
            )

        final_state = network.run(
            deficits.selectExpr("*", "0L passed", "true active"), step
        )
        candidate_arcs = lookup(
            network.links, final_state.selectExpr("node as src", "need"), ["src"]
        )
    original_direction = "if(used, src, dst) as src", "if(used, dst, src) as dst"
    return candidate_arcs.filter("number <= need").selectExpr(*original_direction)


def _trace_disjoint_routes(
    saturated: DataFrame,
    reachable: MaterializedTable,
    source_nodes: MaterializedTable,
    destination: str,
) -> DataFrame:
    """Decompose the flow into routes, pairing each vertex's n-th incoming and n-th outgoing link.

    No saturated link re-enters the reachable set, so each route crosses the cut exactly once.
    """
    outgoing = scratch.save(
        _number_links(saturated, "src", ["dst"]).withColumnRenamed("number", "way")
    )
    paired = _number_links(outgoing, "dst", ["src"])
    links = lookup(
        paired, reachable.select("node as dst", "true as inside"), ["dst"], "left"
    )
    with Network(links) as network:

        def step(state: DataFrame) -> DataFrame:
            position_sql = "int(array_position(path, dst))"
            next_path_sql = f"if({position_sql} > 0, slice(path, 1, {position_sql}), array_append(path, dst))"
            return (
                network.visit(state)
                .filter("dst is not null or not active")
                .selectExpr(
                    "coalesce(dst, node) as node",
                    "coalesce(number, way) as way",
                    f"if(active, {next_path_sql}, path) as path",
                    "coalesce(cut, if(inside, null, struct(node as src, dst))) as cut",
                )
                .withColumn("active", F.col("node") != destination)
            )

        route_starts = lookup(
            outgoing, source_nodes.select("node as src"), ["src"], "semi"
        ).selectExpr(
            "src as node",
            "way",
            "array(src) path",
            "if(true, null, struct(src, dst)) as cut",
        )
        initial_state = route_starts.repartition("node", "way").withColumn(
            "active", F.lit(True)
        )
        return network.run(initial_state, step).select("cut.*", "path")


def _number_links(links: DataFrame, key_col: str, order: Order) -> DataFrame:
    return running_totals_by_key(
        links, [key_col], order, find_hot_keys(links, [key_col]), number=F.lit(1)
    )
