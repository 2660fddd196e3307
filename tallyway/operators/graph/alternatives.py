"""The k shortest simple paths between two vertices. Edge weights must be non-negative."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyway.operators.graph.search import Search, search, single_vertex, start_labels
from tallyway.operators.graph.structure import cheapest_links, with_reversed
from tallyway.operators.graph.traversal import Network
from tallyway.operators.skew import lookup
from tallyway.sources import scratch

# Candidate edge limits per requested path, tried in order until the subgraph has enough paths.
FIRST_LINKS = 200, 20_000


def k_shortest_paths(edges: DataFrame, source: str, target: str, k: int) -> DataFrame:
    """Return ``(pos, cost, path)`` for up to ``k`` shortest paths, with no limit on hop count.

    Uses Yen's algorithm (1971). Each new path deviates from the accepted paths at a spur vertex,
    along an edge that none of them takes there. All spur paths are searched at once, on a subgraph
    pruned to the edges that can be part of the result.
    """
    links = cheapest_links(edges).filter(
        (F.col("dst") != source) & (F.col("src") != target)
    )
    subgraph, shortest = _prune_links(links, source, target, k)
    accepted = scratch.measure(shortest)
    is_allowed_edge = F.expr(
        "not array_contains(root, dst) and (hops >= size(root) or not array_contains(taken, dst))"
    )
    with Network(subgraph) as network:
        spur_search = Search(network, keys=["root", "taken"], admit=is_allowed_edge)
        for n_expected in range(1, k):
            if accepted.count < n_expected:
                break
            labels = spur_search.run(_build_spur_labels(accepted.rows, network.links))
            candidates = labels.filter(F.col("node") == target).select(
                "cost", "hops", "path"
            )
            next_best = candidates.orderBy("cost", "hops", "path").limit(1)
            accepted = scratch.measure(accepted.rows.unionByName(next_best))
    # Collecting into a single array is safe because there are at most k rows.
    ranked = accepted.rows.selectExpr(
        "posexplode(sort_array(collect_list(struct(cost, hops, path)))) as (place, route)"
    )
    return ranked.selectExpr("place + 1 as pos", "route.cost", "route.path")


def _prune_links(
    links: DataFrame, source: str, target: str, k: int
) -> tuple[DataFrame, DataFrame]:
    """Return the edges that the ``k`` shortest paths can use, and the shortest path.

    An edge's via-path is the shortest path to it followed by the shortest path from it. If ``k``
    via-paths are cycle-free, any edge whose via-path costs more than all of them can be pruned.
    The full graph is searched for costs only; paths are built just for the best candidate edges.
    """
    spark = links.sparkSession
    links = scratch.save(links)
    starts = single_vertex(spark, source).withColumn("backward", F.lit(False))
    starts = starts.unionByName(
        single_vertex(spark, target).withColumn("backward", F.lit(True))
    )
    costs = search(with_reversed(links), start_labels(starts), keys=["backward"])
    from_source = costs.filter("not backward").selectExpr("node as src", "cost as head")
    to_target = costs.filter("backward").selectExpr("node as dst", "cost as tail")
    joined = lookup(
        lookup(links, from_source, ["src"]), to_target, ["dst"], census=links
    )
    via_costs = scratch.measure(
        joined.selectExpr(*links.columns, "head + weight + tail as way")
    )
    for links_per_path in FIRST_LINKS:
        bound = (
            via_costs.rows.orderBy("way")
            .limit(links_per_path * k)
            .agg(F.max("way"))
            .first()[0]
        )
        candidates = via_costs.rows.filter(F.col("way") <= F.lit(bound)).drop("way")
        subgraph, shortest, has_k_paths = _narrowed(candidates, starts, source, k)
        if has_k_paths or via_costs.count <= links_per_path * k:
            return subgraph, shortest
    return _narrowed(via_costs.rows.drop("way"), starts, source, k)[:2]


def _narrowed(
    links: DataFrame, starts: DataFrame, source: str, k: int
) -> tuple[DataFrame, DataFrame, bool]:
    """Return the pruned edges, the shortest path, and whether ``k`` simple via-paths were found."""
    with Network(with_reversed(links)) as network:
        labels = Search(network, keys=["backward"]).run(
            start_labels(starts, paths=True)
        )
    links = network.links.filter("not backward").drop("backward")
    node_paths = scratch.measure(
        labels.groupBy("node")
        .agg(
            F.expr("min(if(backward, null, struct(cost, path))) as head"),
            F.expr(
                "min(if(backward, struct(cost, reverse(path) as path), null)) as tail"
            ),
        )
        .filter("head is not null and tail is not null")
    )
    prefixes = node_paths.select("node as src", "head", "get(tail.path, 1) as next")
    suffixes = node_paths.select("node as dst", "tail")
    via_paths = lookup(
        lookup(links, prefixes, ["src"]), suffixes, ["dst"], census=links
    ).selectExpr(
        *links.columns,
        "head.cost + weight + tail.cost as cost",
        "concat(head.path, tail.path) as path",
        # An edge on the shortest path from its src to the target duplicates another via-path.
        "dst != next and not arrays_overlap(head.path, tail.path) as witness",
    )
    shortest = (
        node_paths.rows.filter(F.col("node") == source)
        .select("tail.*")
        .filter("size(path) > 1")
    )
    paths = shortest.unionByName(via_paths.filter("witness").select("cost", "path"))
    top_costs = scratch.measure(
        paths.select("cost").orderBy("cost").limit(k), bound=F.max("cost")
    )
    if top_costs.count == k:
        via_paths = via_paths.filter(F.col("cost") <= top_costs.totals["bound"])
    shortest = shortest.selectExpr("cost", "size(path) - 1 as hops", "path")
    return via_paths.select(*links.columns), shortest, top_costs.count == k


def _build_spur_labels(accepted: DataFrame, links: DataFrame) -> DataFrame:
    """Build a label per distinct path prefix (``root``), with the next hops already ``taken``."""
    path_edges = accepted.selectExpr(
        "path", "explode(sequence(1, hops)) as leg"
    ).selectExpr("path", "leg", "path[leg - 1] as src", "path[leg] as dst")
    # There are at most k paths, so their edges are few enough to broadcast and collect into lists.
    return (
        links.join(F.broadcast(path_edges), ["src", "dst"])
        .groupBy("path")
        .agg(F.expr("sort_array(collect_list(struct(leg, weight))).weight as weights"))
        .selectExpr(
            "path", "weights", "explode(sequence(0, size(weights) - 1)) as hops"
        )
        .groupBy(
            "hops",
            F.expr("slice(path, 1, hops + 1) as root"),
            F.expr(
                "aggregate(slice(weights, 1, hops), 0L, (sum, weight) -> sum + weight) as cost"
            ),
        )
        .agg(F.expr("sort_array(collect_set(path[hops + 1])) as taken"))
        .selectExpr("*", "root[hops] as node", "root as path", "true as active")
    )
