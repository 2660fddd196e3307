"""Enumerate all cycle-free routes from a source as ``(node, cost, hops, path)`` rows.

The route count can grow exponentially with the hop count. For only the cheapest, see ``routes``.
"""

from __future__ import annotations

from functools import reduce
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyway.functions.fields import render_template
from tallyway.operators.graph.cycle_free import cheapest_cycle_free
from tallyway.operators.graph.routes import fill_unreachable, format_path
from tallyway.operators.graph.structure import cheapest_links
from tallyway.operators.lists import collect_sorted_lists
from tallyway.operators.skew import repeat_rows, tiled_join
from tallyway.sources import scratch


def count_edges(edges: DataFrame) -> DataFrame:
    """Drop self-loops and deduplicate edges, recording each edge's multiplicity in ``copies``."""
    grouped = edges.filter("src != dst").groupBy("src", "dst", "weight")
    return grouped.agg(F.count("*").alias("copies"))


def initial_routes(edge_counts: DataFrame, source: str) -> DataFrame:
    """Return the source's outgoing edges as one-hop routes."""
    return edge_counts.filter(F.col("src") == source).selectExpr(
        "dst as node",
        "bigint(weight) as cost",
        "1 as hops",
        "array(src, dst) as path",
        "copies",
    )


def extend_routes(routes: DataFrame, edge_counts: DataFrame) -> DataFrame:
    """Extend each route by one hop along every edge that leads to an unvisited vertex."""
    outgoing = edge_counts.selectExpr("src as node", "dst", "weight", "copies as ways")
    return (
        tiled_join(routes, outgoing, ["node"])
        .filter("not array_contains(path, dst)")
        .selectExpr(
            "dst as node",
            "cost + weight as cost",
            "hops + 1 as hops",
            "concat(path, array(dst)) as path",
            "copies * ways as copies",
        )
    )


def enumerate_simple_routes(
    edges: DataFrame, source: str, max_hops: int | None = None
) -> DataFrame:
    """Return every cycle-free route from the source; parallel edges produce separate routes.

    Without ``max_hops``, runs until no route can be extended. Duplicate edges multiply along a
    route, so identical routes are carried as one row with a count and only expanded at the end.
    """
    if max_hops is not None and max_hops < 1:
        raise ValueError("max_hops must be at least 1")
    max_copies = F.expr("coalesce(max(copies), 0)")
    edge_counts = scratch.measure(count_edges(edges), most=max_copies)
    routes_by_hop = []
    frontier = initial_routes(edge_counts.rows, source)
    copies_bound = edge_counts.totals["most"]
    for hops in count(1):
        if hops == max_hops:
            routes_by_hop.append(repeat_rows(frontier, "copies", copies_bound))
            break
        materialized = scratch.measure(frontier, most=max_copies)
        routes_by_hop.append(
            repeat_rows(materialized.rows, "copies", materialized.totals["most"])
        )
        if materialized.count == 0:
            break
        frontier = extend_routes(materialized.rows, edge_counts.rows)
        copies_bound = materialized.totals["most"] * edge_counts.totals["most"]
    return reduce(DataFrame.unionByName, routes_by_hop)


def group_by_destination(routes: DataFrame) -> DataFrame:
    """Return each destination's route count, min and max cost, and routes as ``cost:path`` text."""
    formatted = routes.withColumn("path", format_path())
    return collect_sorted_lists(
        formatted.selectExpr("*", "cost as min_cost", "cost as max_cost"),
        keys=["node"],
        order=["cost", "hops", "path"],
        entry=render_template("{}:{}", "cost", "path"),
        separator=";",
        totals={"min_cost": F.min, "max_cost": F.max},
    ).selectExpr(
        "node", "n_entries as n_routes", "min_cost", "max_cost", "entries as routes"
    )


def cheapest_within_max_hops(
    edges: DataFrame, source: str, max_hops: int | None
) -> DataFrame:
    """Return the cheapest cycle-free route of at most ``max_hops`` edges to every other vertex.

    Unreachable vertices get nulls. Negative cycles are allowed and do not trigger route enumeration.
    """
    best_routes = cheapest_cycle_free(cheapest_links(edges), source, max_hops)
    return fill_unreachable(best_routes, edges, source)
