"""Weakly and strongly connected components, and detection of components with negative cycles."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyway.operators.graph.search import LOOPS, Search, search, start_labels
from tallyway.operators.graph.structure import (
    cheapest_links,
    undirected_links,
    vertices,
    with_reversed,
)
from tallyway.operators.graph.traversal import STRIDE, Network
from tallyway.operators.skew import lookup, lookup_columns
from tallyway.sources import scratch
from tallyway.sources.scratch import MaterializedTable

# Number of hops a leader's label propagates before the graph is contracted.
CLAIM_HOPS = 4


def islands(edges: DataFrame) -> DataFrame:
    """Return the weakly connected components as ``(node, component, component_size)``.

    Each component is identified by its smallest vertex id. Vertices get random priorities and take
    the best one within a few hops as their leader. Vertices with the same leader are contracted and
    the process repeats. The graph shrinks by a constant factor per pass, so even long chains take a
    logarithmic number of passes.
    """
    vertex_ids, indexed_edges = _number_vertices(edges)
    levels = [vertex_ids]
    links = scratch.measure(undirected_links(indexed_edges))
    storage = scratch.RollingScratchStorage(edges.sparkSession)
    while links.count:
        with Network(with_reversed(links.rows).drop("backward")) as network:
            propagated = Search(network).advance(
                _priorities(links.rows, len(levels)), CLAIM_HOPS
            )
        levels.append(
            scratch.measure(propagated.labels.selectExpr("node", "cost as leader"))
        )
        with storage.turn():
            links = scratch.measure(undirected_links(contract(links.rows, levels[-1])))
    return label_groups(resolve_leaders(levels), "component")


def strong_components(edges: DataFrame) -> DataFrame:
    """Return the strongly connected components as ``(node, component, component_size)``.

    Each vertex finds the best random priority among its ancestors and among its descendants. If
    both come from the same vertex, it belongs to that vertex's component. A link whose endpoints
    have different priority pairs crosses components and is dropped, which splits the remaining
    graph for the next pass.
    """
    vertex_ids, indexed_edges = _number_vertices(edges)
    links = scratch.measure(cheapest_links(indexed_edges))
    assignments = [links.rows.selectExpr("src as node", "'' as leader").limit(0)]
    storage = scratch.RollingScratchStorage(edges.sparkSession)
    while links.count:
        priorities = _priorities(links.rows, len(assignments))
        initial_labels = priorities.selectExpr(
            "*", "explode(array(false, true)) as backward"
        )
        min_priorities = (
            search(with_reversed(links.rows), initial_labels, keys=["backward"])
            .groupBy("node")
            .agg(
                F.expr("min(if(backward, null, cost)) as above"),
                F.expr("min(if(backward, cost, null)) as below"),
            )
        )
        leader_sql = f"concat('{len(assignments)}:', above) as leader"
        assignments.append(
            min_priorities.filter("above = below").selectExpr("node", leader_sql)
        )
        unassigned = min_priorities.filter("above != below").selectExpr(
            "node", "struct(above, below) as zone"
        )
        with storage.turn():
            labelled_links = lookup_columns(
                links.rows, scratch.measure(unassigned), {"src": "zone", "dst": "other"}
            )
            links = scratch.measure(
                labelled_links.filter("zone = other").select("src", "dst", "weight")
            )
    all_assignments = scratch.measure(reduce(DataFrame.unionByName, assignments))
    return label_groups(resolve_leaders([vertex_ids, all_assignments]), "component")


def find_negative_cycle_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, component)`` for all vertices in strong components with a negative cycle.

    Every negative cycle has a starting vertex from which all prefix sums are negative. Searches
    therefore start at negative links, stay within their component, and are pruned when the cost
    reaches zero. A component is flagged, and its search stopped, as soon as a best route repeats a
    vertex.
    """
    components = scratch.measure(strong_components(edges).select("node", "component"))
    labelled_links = lookup_columns(
        cheapest_links(edges), components, {"src": "component", "dst": "other"}
    )
    flagged = [components.rows.select("component").limit(0)]
    with Network(labelled_links.filter("component = other").drop("other")) as network:
        negative_search = Search(
            network, keys=["component"], admit=F.expr("cost + weight < 0")
        )
        start_nodes = (
            network.links.filter("weight < 0")
            .selectExpr("component", "src as node")
            .distinct()
        )
        labels, totals = start_labels(start_nodes, paths=True), {"active": 1}
        while totals["active"]:
            cycle_count = F.expr(f"count_if({LOOPS})")
            labels, totals = network.advance(
                labels, negative_search.step, STRIDE, looping=cycle_count
            )
            if totals["looping"]:
                newly_flagged = scratch.measure(
                    labels.filter(LOOPS).select("component").distinct()
                )
                flagged.append(newly_flagged.rows)
                remaining_labels = lookup(labels, newly_flagged, ["component"], "anti")
                labels, totals = scratch.checkpoint(
                    remaining_labels, active=F.count_if("active")
                )
    flagged_nodes = lookup(
        components.rows, reduce(DataFrame.unionByName, flagged), ["component"], "semi"
    )
    return flagged_nodes.select("node", "component")


def contract(links: DataFrame, leaders: MaterializedTable) -> DataFrame:
    """Replace both endpoints of every link with their leaders from a ``(node, leader)`` table."""
    with_leaders = lookup_columns(
        links, leaders, {"src": "src_leader", "dst": "dst_leader"}
    )
    return with_leaders.drop("src", "dst").withColumnsRenamed(
        {"src_leader": "src", "dst_leader": "dst"}
    )


def resolve_leaders(levels: Sequence[MaterializedTable]) -> DataFrame:
    """Resolve each node's final leader from the ``(node, leader)`` tables of successive contractions.

    Leader ids can collide across levels, so the final ``leader`` is prefixed with its level.
    """
    *lower_levels, top_level = levels
    leaders = top_level.rows.selectExpr(
        "node", f"concat('{len(lower_levels)}:', leader) as leader"
    )
    for level, table in reversed(list(enumerate(lower_levels))):
        joined = lookup(table.rows, leaders.toDF("leader", "final"), ["leader"], "left")
        fallback_sql = f"concat('{level}:', leader)"
        leaders = joined.selectExpr(
            "node", f"coalesce(final, {fallback_sql}) as leader"
        )
    return leaders


def label_groups(leaders: DataFrame, label_col: str) -> DataFrame:
    """Label each ``node`` with the smallest id and the size of the group sharing its ``leader``."""
    members = scratch.save(leaders)
    groups = members.groupBy("leader").agg(
        F.min("node").alias(label_col), F.count("*").alias(f"{label_col}_size")
    )
    return lookup(members, groups, ["leader"]).drop("leader")


def _number_vertices(edges: DataFrame) -> tuple[MaterializedTable, DataFrame]:
    """Return a numeric id per vertex as its initial ``leader``, and zero-weight edges between ids."""
    vertex_ids = scratch.measure(
        vertices(edges).withColumn("leader", F.monotonically_increasing_id())
    )
    return vertex_ids, contract(
        cheapest_links(edges.withColumn("weight", F.lit(0))), vertex_ids
    )


def _priorities(links: DataFrame, seed: int) -> DataFrame:
    """Return labels whose cost is a random priority; the lowest propagates over zero-weight links.

    xxHash64 is a bijection on 64-bit integers, so priorities never collide.
    """
    return vertices(links).selectExpr(
        "node", f"xxhash64({seed}, node) as cost", "true as active"
    )
