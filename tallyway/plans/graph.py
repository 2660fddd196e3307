"""Graph reports built on ``graph_edges`` and its related tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyway.jobs import audit, ingest, merges
from tallyway.jobs import routes as route_jobs
from tallyway.operators.graph import (
    components,
    enumeration,
    requests,
    routes,
    structure,
    traffic,
)
from tallyway.operators.graph.alternatives import k_shortest_paths
from tallyway.operators.graph.bottlenecks import minimum_cut
from tallyway.operators.graph.chokepoints import find_dominators
from tallyway.operators.graph.communities import detect_communities
from tallyway.operators.graph.pagerank import pagerank
from tallyway.operators.graph.reach import estimate_reach
from tallyway.operators.graph.routes import cost_or_unreachable, format_path
from tallyway.operators.graph.spanning import spanning_forest
from tallyway.sources import scratch
from tallyway.sources.tables import read_table

# Default source vertex for route reports.
SOURCE = "N0"


def _read_edges(spark: SparkSession, tables: str) -> DataFrame:
    return structure.drop_incomplete_edges(read_table(spark, tables, "graph_edges"))


def _read_sources(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "route_sources")


def _read_changes(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "edge_changes")


def edges_ingest(spark: SparkSession, tables: str) -> DataFrame:
    """Load ``edge_lines`` into a typed table and return each line's ingestion status."""
    store_dir = scratch.new_scratch_path(spark)
    ingest.load_edges(read_table(spark, tables, "edge_lines"), store_dir)
    statuses = ingest.read_line_statuses(spark, store_dir)
    return statuses.select("line_id", "status", "src", "dst", "weight")


def edges_merge(spark: SparkSession, tables: str) -> DataFrame:
    """Merge ``edge_changes`` into the stored edges and return the updated table."""
    store_dir = scratch.new_scratch_path(spark)
    merges.load_links(_read_edges(spark, tables), store_dir)
    return merges.merge_link_changes(_read_changes(spark, tables), store_dir, "changes")


def graph_adjacency(spark: SparkSession, tables: str) -> DataFrame:
    """Build the adjacency list of outgoing edges for each vertex."""
    return structure.build_adjacency_lists(_read_edges(spark, tables))


def vertex_degrees(spark: SparkSession, tables: str) -> DataFrame:
    """Compute each vertex's degrees, which help identify hubs and sinks."""
    return structure.compute_degrees(_read_edges(spark, tables))


def simple_routes(
    spark: SparkSession, tables: str, source: str = SOURCE, max_hops: int | None = 4
) -> DataFrame:
    """Enumerate all simple paths from ``source`` with at most ``max_hops`` edges."""
    paths = enumeration.enumerate_simple_routes(
        _read_edges(spark, tables), source, max_hops
    )
    return paths.select("node", "hops", "cost", format_path())


def routes_by_destination(
    spark: SparkSession, tables: str, source: str = SOURCE, max_hops: int | None = 4
) -> DataFrame:
    """Group the simple paths from ``source`` by destination, lowest cost first."""
    paths = enumeration.enumerate_simple_routes(
        _read_edges(spark, tables), source, max_hops
    )
    return enumeration.group_by_destination(scratch.save(paths))


def cheapest_within_hops(
    spark: SparkSession, tables: str, source: str = SOURCE, max_hops: int = 4
) -> DataFrame:
    """Find the lowest-cost simple path to each vertex using at most ``max_hops`` edges."""
    paths = enumeration.cheapest_within_max_hops(
        _read_edges(spark, tables), source, max_hops
    )
    reached = F.isnotnull("cost").alias("reached")
    return paths.select("node", reached, cost_or_unreachable(), format_path())


def shortest_paths(spark: SparkSession, tables: str, source: str = SOURCE) -> DataFrame:
    """Find the shortest path from ``source`` to every other vertex, sorted by ascending cost."""
    paths = routes.cheapest_routes(_read_edges(spark, tables), source)
    return routes.format_report(routes.sort_report(paths))


def shortest_paths_resume(
    spark: SparkSession, tables: str, source: str = SOURCE, pause_after: int = 1
) -> DataFrame:
    """Find shortest paths, pausing the search once and resuming from its checkpoint."""
    run_dir = scratch.new_scratch_path(spark)
    route_jobs.prepare_search(_read_edges(spark, tables), source, run_dir)
    route_jobs.resume_search(spark, run_dir, max_steps=pause_after)
    return route_jobs.resume_search(spark, run_dir)


def shortest_paths_refresh(
    spark: SparkSession, tables: str, source: str = SOURCE
) -> DataFrame:
    """Return the stored shortest-path costs before and after applying ``edge_changes``."""
    store_dir = scratch.new_scratch_path(spark)
    route_jobs.load_route_table(_read_edges(spark, tables), source, store_dir)
    return route_jobs.refresh_route_table(
        _read_changes(spark, tables), store_dir, "changes"
    )


def route_audit_job(
    spark: SparkSession, tables: str, source: str = SOURCE
) -> DataFrame:
    """Publish a route report, then audit each route against the graph after ``edge_changes``."""
    report_dir = scratch.new_scratch_path(spark)
    output_dir = scratch.new_scratch_path(spark)
    audit.publish_routes(_read_edges(spark, tables), source, report_dir)
    audit.audit_routes(edges_merge(spark, tables), report_dir, output_dir)
    return spark.read.parquet(f"{output_dir}/verdicts")


def route_chokepoints(
    spark: SparkSession, tables: str, source: str = SOURCE
) -> DataFrame:
    """Find dominators: vertices that lie on every path from ``source`` to a destination."""
    return find_dominators(_read_edges(spark, tables), source)


def network_bottleneck_job(
    spark: SparkSession, tables: str, destination: str = "N20"
) -> DataFrame:
    """Find a minimum cut from ``route_sources`` to ``destination``, with a path per cut edge."""
    cut_edges = minimum_cut(
        _read_edges(spark, tables), _read_sources(spark, tables), destination
    )
    return cut_edges.select("src", "dst", format_path())


def shortest_paths_many_sources(spark: SparkSession, tables: str) -> DataFrame:
    """Find the shortest paths from each vertex in ``route_sources``."""
    paths = routes.routes_per_source(
        _read_edges(spark, tables), _read_sources(spark, tables)
    )
    return paths.select("source", "node", "cost", format_path())


def nearest_source(spark: SparkSession, tables: str) -> DataFrame:
    """Find each vertex's nearest source in ``route_sources``, by path cost from the source."""
    edges = _read_edges(spark, tables).filter("weight >= 0")
    nearest = routes.nearest_sources(edges, _read_sources(spark, tables))
    return nearest.select("node", "source", cost_or_unreachable())


def round_trip_costs(
    spark: SparkSession, tables: str, source: str = SOURCE
) -> DataFrame:
    """Compute the minimum outbound, return and round-trip costs from ``source`` for each vertex."""
    costs = routes.outbound_and_return_costs(_read_edges(spark, tables), source)
    return costs.selectExpr("*", "out_cost + back_cost as round_cost")


def hop_distances(spark: SparkSession, tables: str, source: str = SOURCE) -> DataFrame:
    """Return each vertex's hop distance from ``source``, or -1 if it is unreachable."""
    return routes.hop_counts(_read_edges(spark, tables), source).fillna({"hops": -1})


def closure_impact(
    spark: SparkSession, tables: str, source: str = SOURCE, closed: str = "N10"
) -> DataFrame:
    """Find destinations that cost more or become unreachable when vertex ``closed`` is removed."""
    return routes.compute_closure_impact(_read_edges(spark, tables), source, closed)


def requested_routes(spark: SparkSession, tables: str) -> DataFrame:
    """Find the lowest-cost path within budget for each request in ``route_requests``."""
    edges = _read_edges(spark, tables).filter("weight >= 0")
    paths = requests.route_requests(edges, read_table(spark, tables, "route_requests"))
    found = F.isnotnull("cost").alias("found")
    return paths.select("request_id", found, cost_or_unreachable(), format_path())


def approx_route_costs(spark: SparkSession, tables: str) -> DataFrame:
    """Compute cost upper bounds for ``route_requests``, using ``route_sources`` as landmarks."""
    edges = _read_edges(spark, tables).filter("weight >= 0")
    route_requests = read_table(spark, tables, "route_requests")
    return requests.estimate_costs(edges, _read_sources(spark, tables), route_requests)


def alternative_routes(
    spark: SparkSession,
    tables: str,
    source: str = SOURCE,
    target: str = "N20",
    k: int = 5,
) -> DataFrame:
    """Find the ``k`` shortest simple paths from ``source`` to ``target``."""
    edges = _read_edges(spark, tables).filter("weight >= 0")
    return k_shortest_paths(edges, source, target, k).select(
        "pos", "cost", format_path()
    )


def cheapest_route_counts(
    spark: SparkSession, tables: str, source: str = SOURCE
) -> DataFrame:
    """Count the equal-cost shortest paths from ``source`` to each vertex."""
    return traffic.count_cheapest_routes(
        _read_edges(spark, tables).filter("weight > 0"), source
    )


def route_vertex_load(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the shortest-path traffic from ``route_sources`` through each vertex."""
    edges = _read_edges(spark, tables).filter("weight > 0")
    return traffic.vertex_traffic(edges, _read_sources(spark, tables))


def negative_cycle_vertices(spark: SparkSession, tables: str) -> DataFrame:
    """Find components containing negative cycles, where a shortest-path search would fail."""
    return components.find_negative_cycle_components(_read_edges(spark, tables))


def connected_components(spark: SparkSession, tables: str) -> DataFrame:
    """Find the weakly connected components."""
    return components.islands(_read_edges(spark, tables))


def strong_components(spark: SparkSession, tables: str) -> DataFrame:
    """Find the strongly connected components."""
    return components.strong_components(_read_edges(spark, tables))


def vertex_pagerank(
    spark: SparkSession, tables: str, iterations: int = 20
) -> DataFrame:
    """Compute the PageRank of each vertex."""
    return pagerank(_read_edges(spark, tables), iterations)


def triangle_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the triangle count and local clustering coefficient of each vertex."""
    return structure.count_triangles(_read_edges(spark, tables))


def minimum_spanning_forest(spark: SparkSession, tables: str) -> DataFrame:
    """Return the edges of a minimum spanning tree for each connected component."""
    return spanning_forest(_read_edges(spark, tables))


def graph_communities(spark: SparkSession, tables: str) -> DataFrame:
    """Partition the graph into densely connected communities."""
    return detect_communities(_read_edges(spark, tables))


def approx_reach(spark: SparkSession, tables: str, max_hops: int = 4) -> DataFrame:
    """Estimate each vertex's neighbourhood size for every hop limit up to ``max_hops``."""
    return estimate_reach(_read_edges(spark, tables), max_hops)
