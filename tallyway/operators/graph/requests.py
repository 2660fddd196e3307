"""Batch routing of ``(request_id, src, dst, max_cost)`` requests. Weights must be non-negative."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyway.operators.graph import trip_blocks
from tallyway.operators.graph.search import Search, start_labels
from tallyway.operators.graph.structure import (
    cheapest_links,
    filter_known_vertices,
    vertices,
    with_reversed,
)
from tallyway.operators.graph.traversal import Network
from tallyway.operators.skew import lookup, tiled_join
from tallyway.sources import scratch
from tallyway.sources.scratch import MaterializedTable

_TRIP = ["src", "dst"]
_SEARCH = ["backward", "start"]


def route_requests(edges: DataFrame, requests: DataFrame) -> DataFrame:
    """Return ``(request_id, cost, path)`` for the shortest path within ``max_cost``, or nulls.

    Uses bidirectional search: forward from each distinct origin and backward from each distinct
    destination, up to half of its largest budget. This visits far fewer vertices than a one-sided
    search with the full budget, and requests with a common endpoint share a search. After one more
    forward step, a request's two searches overlap at a vertex on its shortest path. Labels store
    only their predecessor, and only the best paths are reconstructed. Large graphs are delegated
    to ``trip_blocks``.
    """
    trips = scratch.save(
        requests.filter("src is not null and dst is not null and max_cost >= 0")
        .groupBy(*_TRIP)
        .agg(F.max("max_cost").alias("budget"))
    )
    starts = (
        with_reversed(trips)
        .groupBy("backward", F.col("src").alias("node"))
        .agg(F.max("budget").alias("budget"))
    )
    links = scratch.measure(cheapest_links(edges))
    routes = trip_blocks.route_trips(links, vertices(edges), trips, starts)
    if routes is None:
        routes = _route_by_rows(
            links.rows, trips, starts.join(vertices(edges), "node", "semi")
        )
    routed_requests = lookup(requests, routes, _TRIP, "left")
    return routed_requests.selectExpr(
        "request_id",
        "if(cost <= max_cost, cost, null) as cost",
        "if(cost <= max_cost, path, null) as path",
    )


def estimate_costs(
    edges: DataFrame, landmarks: DataFrame, requests: DataFrame
) -> DataFrame:
    """Return ``(request_id, approx_cost)``, an upper bound from the cheapest path via a landmark.

    Costs to and from each landmark ``node`` are computed once, after which each request takes two
    lookups. Keep the number of landmarks small: the search holds two costs per landmark and vertex.
    """
    starts = filter_known_vertices(landmarks, edges).selectExpr(
        "explode(array(false, true)) as backward", "node as start", "node"
    )
    trips = scratch.save(requests.select(*_TRIP).dropna().distinct())
    endpoints = trips.selectExpr("stack(2, src, true, dst, false) as (node, backward)")
    with Network(with_reversed(cheapest_links(edges))) as network:
        costs = Search(network, _SEARCH).run(start_labels(starts), only=endpoints)
    to_landmark = costs.filter("backward").selectExpr(
        "node as src", "start", "cost as cost_in"
    )
    from_landmark = costs.filter("not backward").selectExpr(
        "node as dst", "start", "cost as cost_out"
    )

    via_landmark = lookup(
        lookup(trips, to_landmark, ["src"]), from_landmark, ["dst", "start"]
    ).selectExpr(*_TRIP, "cost_in + cost_out as cost")
    self_trips = filter_known_vertices(
        trips.filter("src = dst").selectExpr("src as node"), edges
    )
    estimates = (
        via_landmark.unionByName(
            self_trips.selectExpr("node as src", "node as dst", "0L as cost")
        )
        .groupBy(*_TRIP)
        .agg(F.min("cost").alias("approx_cost"))
    )
    return lookup(requests, estimates, _TRIP, "left").select(
        "request_id", "approx_cost"
    )


def _route_by_rows(links: DataFrame, trips: DataFrame, starts: DataFrame) -> DataFrame:
    keys = [*_SEARCH, "budget"]
    starts = starts.selectExpr(
        "*", "node as start", "0 as hops", "string(null) as previous"
    )
    with Network(with_reversed(links)) as network:
        half_budget_search = Search(
            network, keys, admit=F.expr("weight <= budget div 2 - cost"), many=True
        )
        full_budget_search = Search(
            network, keys, admit=F.expr("weight <= budget - cost")
        )
        labels = half_budget_search.run(start_labels(starts)).withColumn(
            "active", ~F.col("backward")
        )
        reached = scratch.measure(
            full_budget_search.step(labels).drop("budget", "active")
        )
    return _reconstruct_paths(_meet(trips, reached), reached.rows)


def _meet(trips: DataFrame, reached: MaterializedTable) -> DataFrame:
    """Find the lowest-cost ``node`` at which each trip's forward and backward searches meet.

    The labels of the smaller search are looked up in the larger one.
    """
    search_sizes = reached.rows.groupBy(*_SEARCH).count()
    endpoints = trips.selectExpr(
        *_TRIP, "stack(2, false, src, true, dst) as (backward, start)"
    )
    smaller_side = scratch.save(
        lookup(endpoints, search_sizes, _SEARCH)
        .groupBy(*_TRIP)
        .agg(F.expr("min(struct(count, backward, start)) as side"))
        .select(*_TRIP, "side.backward", "side.start")
    )
    probe_labels = tiled_join(smaller_side, reached.rows, _SEARCH).selectExpr(
        *_TRIP,
        "node",
        "struct(cost, hops) as half",
        "if(backward, src, dst) as start",
        "not backward as backward",
    )
    best_expr = (
        "min(struct(cost + half.cost as cost, hops + half.hops as hops, node)) as best"
    )
    candidates_by_trip = lookup(probe_labels, reached, [*_SEARCH, "node"]).groupBy(
        *_TRIP
    )
    return candidates_by_trip.agg(F.expr(best_expr)).select(
        *_TRIP, "best.cost", "best.node"
    )


def _reconstruct_paths(meeting_points: DataFrame, labels: DataFrame) -> DataFrame:
    """Build each trip's ``path`` by following both searches' predecessors from the meeting point.

    The path has the fewest hops of all shortest paths, so it never repeats a vertex.
    """
    initial_state = meeting_points.selectExpr(
        "struct(src, dst, cost) as trip",
        "stack(2, false, src, true, dst) as (backward, start)",
        "node",
        "array(node) as path",
    ).withColumn("active", F.expr("node != start"))
    with Network(
        labels.selectExpr(*_SEARCH, "node as src", "previous as dst").dropna()
    ) as network:

        def step(state: DataFrame) -> DataFrame:
            return (
                network.visit(state)
                .filter("dst is not null or not active")
                .selectExpr(
                    "trip",
                    *_SEARCH,
                    "coalesce(dst, node) as node",
                    "array_compact(array_append(path, dst)) as path",
                    "coalesce(dst != start, false) as active",
                )
            )

        half_paths = network.run(scratch.save(initial_state), step).groupBy("trip")
    prefix = "reverse(min(if(backward, null, path)))"
    suffix = "min(if(backward, path, null))"
    return half_paths.agg(F.expr(f"array_union({prefix}, {suffix}) as path")).select(
        "trip.*", "path"
    )
