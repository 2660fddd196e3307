"""Cheapest cycle-free routes (simple paths) in a graph that may have negative cycles.

The search finds cheapest walks with one label per vertex, and forbids revisiting a vertex only where
that proves necessary (decremental state-space relaxation; Righini and Salani, 2008). A cheapest walk
can only contain a cycle if that cycle is negative. The cycle's vertices are then marked *critical*,
and the search restarts with one label per vertex and set of visited critical vertices. Once no
cheapest walk contains a cycle, those walks are the optimal cycle-free routes.

A label drops a critical vertex as soon as it can no longer return to it. Vertices far from negative
cycles therefore keep a single label, and only clusters of many such cycles take exponential time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyway.operators.graph.search import (
    LOOPS,
    Search,
    search,
    single_vertex,
    start_labels,
)
from tallyway.operators.graph.structure import with_reversed
from tallyway.operators.graph.traversal import STRIDE, Network
from tallyway.operators.skew import lookup
from tallyway.sources import scratch

# Number of hash buckets for critical vertices. Each vertex stores its hop count back to each bucket.
CLASSES = 64

_NO_LIMIT = 2**31 - 1
_ON_A_LOOP = """filter(path, (vertex, place) ->
    arrays_overlap(slice(path, 1, place + 1), slice(path, place + 2, size(path)))
)"""


def cheapest_per_destination(routes: DataFrame) -> DataFrame:
    """Return the best route per destination: lowest cost, then fewest hops, then smallest path."""
    best_routes = routes.groupBy("node").agg(
        F.expr("min(struct(cost, hops, path)) as best")
    )
    return best_routes.select("node", "best.*")


def cheapest_cycle_free(
    links: DataFrame, source: str, max_hops: int | None = None
) -> DataFrame:
    """Return ``(node, cost, hops, path)`` for the best cycle-free route to each reachable vertex."""
    max_hops = _NO_LIMIT if max_hops is None else max_hops
    links = links.filter(F.col("dst") != source)
    initial_labels = start_labels(single_vertex(links.sparkSession, source), paths=True)
    with Network(links) as network:
        best_routes, cycle_nodes = _best_walks(
            Search(network), initial_labels, max_hops
        )
    critical_nodes = cycle_nodes
    while cycle_nodes is not None:
        critical_nodes = scratch.save(critical_nodes.union(cycle_nodes).distinct())
        return_hops = _compute_return_hops(links, critical_nodes, max_hops)
        with Network(lookup(links, return_hops, ["dst"], "left")) as network:
            constrained_search = Search(
                network,
                keys=["visited"],
                admit=F.expr("not array_contains(visited, dst)"),
                rekey={"visited": _revisitable_critical_vertices(max_hops)},
            )
            labels = initial_labels.withColumn("visited", F.slice("path", 1, 0))
            best_routes, cycle_nodes = _best_walks(constrained_search, labels, max_hops)
    return best_routes.filter("hops > 0")


def _best_walks(
    walk_search: Search, labels: DataFrame, max_hops: int
) -> tuple[DataFrame, DataFrame | None]:
    """Return the cheapest walks and the vertices on their cycles, stopping early if any are found."""
    for hops_done in range(0, max_hops, STRIDE):
        steps = min(STRIDE, max_hops - hops_done)
        cycle_count = F.expr(f"count_if({LOOPS})")
        labels, totals = walk_search.network.advance(
            labels, walk_search.step, steps, looping=cycle_count
        )
        if totals["looping"]:
            cycle_nodes = (
                cheapest_per_destination(labels)
                .filter(LOOPS)
                .selectExpr(f"explode({_ON_A_LOOP}) as node")
            )
            if (distinct_nodes := scratch.measure(cycle_nodes.distinct())).count:
                return cheapest_per_destination(labels), distinct_nodes.rows
        if not totals["active"]:
            break
    return (
        cheapest_per_destination(labels)
        if walk_search.keys
        else labels.select("node", "cost", "hops", "path")
    ), None


def _revisitable_critical_vertices(max_hops: int) -> Column:
    """Return the critical vertices a label has visited and could still revisit after the next link."""
    visited_sql = "array_sort(if(is_critical, array_append(visited, dst), visited))"
    return_hops_sql = f"try_element_at(way_back, pmod(hash(earlier), {CLASSES}))"
    return F.expr(
        f"filter({visited_sql}, earlier -> hops + 1 + {return_hops_sql} <= {max_hops})"
    )


def _compute_return_hops(
    links: DataFrame, critical_nodes: DataFrame, max_hops: int
) -> DataFrame:
    """Return the fewest hops from each ``dst`` to each bucket it shares a short enough cycle with."""
    start_nodes = critical_nodes.selectExpr(
        "node",
        f"pmod(hash(node), {CLASSES}) as class",
        "explode(array(false, true)) as backward",
    )
    unweighted = with_reversed(links.withColumn("weight", F.lit(1)))
    within_limit_sql = f"cost + 2 < {max_hops}"
    return (
        search(
            unweighted,
            start_labels(start_nodes),
            keys=["class", "backward"],
            admit=F.expr(within_limit_sql),
        )
        .groupBy("node", "class")
        .agg(
            F.expr("min(if(backward, null, cost)) as out"),
            F.expr("min(if(backward, cost, null)) as back"),
        )
        .filter(f"out + back < {max_hops}")
        .groupBy(F.col("node").alias("dst"))
        .agg(
            F.expr(
                "map_from_entries(collect_list(struct(class, greatest(back, 1)))) as way_back"
            ),
            F.expr("min(back) = 0 as is_critical"),
        )
    )
