"""Single-source and multi-source shortest paths and costs.

Weights may be zero or negative unless a function says otherwise. Self-loops are ignored. A search
that reaches a negative cycle raises ``NegativeCycleError``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyway.operators.graph.paths import best_routes
from tallyway.operators.graph.search import (
    search,
    search_on,
    single_vertex,
    start_labels,
)
from tallyway.operators.graph.structure import (
    cheapest_links,
    destinations,
    filter_known_vertices,
    vertices,
    with_reversed,
)
from tallyway.operators.skew import lookup
from tallyway.sources import scratch
from tallyway.sources.records import ROUTE_SEPARATOR, UNREACHABLE_COST


def cost_or_unreachable() -> Column:
    """Format ``cost`` for reports, using -1 for unreachable vertices."""
    return F.coalesce("cost", F.lit(UNREACHABLE_COST)).alias("cost")


def format_path() -> Column:
    """Format ``path`` for reports as a hyphen-separated string, empty for unreachable vertices."""
    return F.concat_ws(ROUTE_SEPARATOR, "path").alias("path")


def format_report(routes: DataFrame) -> DataFrame:
    """Format ``(node, cost, path)`` for output. Only an empty path reliably means unreachable."""
    return routes.select("node", cost_or_unreachable(), format_path())


def sort_report(routes: DataFrame) -> DataFrame:
    """Sort by cost, then vertex, with the unreachable vertices last."""
    return routes.orderBy(F.asc_nulls_last("cost"), "node")


def fill_unreachable(routes: DataFrame, edges: DataFrame, source: str) -> DataFrame:
    """Return one row per vertex except the source, with nulls for those missing from ``routes``."""
    return destinations(edges, source).join(routes, "node", "left")


def cheapest_routes(edges: DataFrame, source: str) -> DataFrame:
    """Return ``(node, cost, hops, path)`` for each non-source vertex, with nulls if unreachable."""
    routes = best_routes(
        cheapest_links(edges), single_vertex(edges.sparkSession, source)
    )
    return fill_unreachable(routes, edges, source)


def routes_per_source(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """Return ``(source, node, cost, hops, path)`` for the vertices reachable from each source.

    The sources are read from the ``node`` column of ``sources``.
    """
    starts = sources.selectExpr("node as source", "node").dropna().distinct()
    return best_routes(cheapest_links(edges), starts, ["source"]).filter(
        "node != source"
    )


def nearest_sources(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """Return ``(node, source, cost)`` with each vertex's nearest source, or nulls if unreachable.

    All sources share a single multi-source search, so the state has one row per vertex.
    """
    starts = filter_known_vertices(sources, edges).selectExpr("node", "node as source")
    nearest = search(cheapest_links(edges), start_labels(starts), carried=["source"])
    return vertices(edges).join(nearest, "node", "left")


def hop_counts(edges: DataFrame, source: str) -> DataFrame:
    """Return ``(node, hops)``: the minimum hop count from the source to each other vertex, or null."""
    links = cheapest_links(edges.withColumn("weight", F.lit(1)))
    reached = search(links, start_labels(single_vertex(edges.sparkSession, source)))
    return fill_unreachable(
        reached.selectExpr("node", "int(cost) as hops"), edges, source
    )


def outbound_and_return_costs(edges: DataFrame, source: str) -> DataFrame:
    """Return each other vertex's ``out_cost`` from the source and ``back_cost`` to it, or nulls."""
    starts = _start_paired_searches(edges, source, "backward")
    costs = search(with_reversed(cheapest_links(edges)), starts, keys=["backward"])
    pivoted_costs = _pivot_costs(costs, "backward", "out_cost", "back_cost")
    return fill_unreachable(pivoted_costs, edges, source)


def compute_closure_impact(
    edges: DataFrame, source: str, closed_node: str
) -> DataFrame:
    """Return the vertices whose cost increases when ``closed_node`` is removed.

    ``new_cost`` is null for vertices that become unreachable.
    """
    is_open = ~F.col("avoiding") | (F.col("dst") != closed_node)
    starts = _start_paired_searches(edges, source, "avoiding")
    costs = search(cheapest_links(edges), starts, keys=["avoiding"], admit=is_open)
    return (
        _pivot_costs(costs, "avoiding", "old_cost", "new_cost")
        .filter(~F.col("node").isin(source, closed_node))
        .filter("new_cost is null or new_cost > old_cost")
    )


def build_route_tree(links: DataFrame, source: str) -> DataFrame:
    """Return the shortest-path tree as ``(node, cost, previous)``. The root's ``previous`` is null."""
    start = single_vertex(links.sparkSession, source).selectExpr(
        "node", "string(null) as previous"
    )
    return search(links, start_labels(start))


def update_route_tree(
    tree: DataFrame, links: DataFrame, changed_links: DataFrame
) -> DataFrame:
    """Incrementally update a tree from ``build_route_tree`` to match ``links``.

    ``changed_links`` has ``(src, dst, old_weight, weight)``, with null for an absent edge. Subtrees
    below removed or more expensive edges are invalidated. The search resumes from the vertices with
    an edge into those subtrees, and from the ``src`` of each new or cheaper edge.
    """
    worsened = changed_links.filter("weight is null or weight > old_weight")
    worsened_keys = worsened.selectExpr("dst as node", "src as previous")
    invalid_roots = scratch.measure(
        tree.join(worsened_keys, worsened_keys.columns, "semi").select("node")
    )
    frontier = changed_links.filter("old_weight is null or weight < old_weight").select(
        "src"
    )
    if invalid_roots.count:
        tree_links = tree.dropna().selectExpr(
            "previous as src", "node as dst", "0L as weight"
        )
        invalid_nodes = scratch.measure(
            search(tree_links, start_labels(invalid_roots.rows)).select("node")
        )
        incoming_links = lookup(
            links, invalid_nodes.select("node as dst"), ["dst"], "semi"
        )
        tree = tree.join(invalid_nodes.rows, "node", "anti")
        frontier = frontier.union(incoming_links.select("src"))
    return search_on(links, tree, frontier.toDF("node"))


def _start_paired_searches(edges: DataFrame, source: str, flag_col: str) -> DataFrame:
    start = single_vertex(edges.sparkSession, source)
    return start_labels(
        start.selectExpr(f"explode(array(false, true)) as {flag_col}", "node")
    )


def _pivot_costs(
    costs: DataFrame, flag_col: str, false_alias: str, true_alias: str
) -> DataFrame:
    return costs.groupBy("node").agg(
        F.expr(f"min(if({flag_col}, null, cost)) as {false_alias}"),
        F.expr(f"min(if({flag_col}, cost, null)) as {true_alias}"),
    )
