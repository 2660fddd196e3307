"""Vertices, links, degrees, adjacency lists and triangles.

An edge is an input row. A link is the minimum-weight edge between two distinct vertices.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyway.functions.fields import render_template
from tallyway.operators.lists import collect_sorted_lists
from tallyway.operators.pairs import pairs_within_key
from tallyway.operators.skew import lookup, lookup_columns
from tallyway.sources import scratch


def drop_incomplete_edges(df: DataFrame) -> DataFrame:
    """Drop rows with a null ``src``, ``dst`` or ``weight``."""
    complete_edges = df.filter(
        "src is not null and dst is not null and weight is not null"
    )
    return complete_edges.select("src", "dst", "weight")


def vertices(edges: DataFrame) -> DataFrame:
    """Return the distinct edge endpoints as ``node``."""
    return edges.selectExpr("explode(array(src, dst)) as node").distinct()


def destinations(edges: DataFrame, source: str) -> DataFrame:
    """Return every vertex except the source."""
    return vertices(edges).filter(F.col("node") != source)


def filter_known_vertices(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return the distinct values of ``node`` that are vertices of the graph."""
    return vertices(edges).join(nodes.select("node").distinct(), "node", "semi")


def cheapest_links(edges: DataFrame) -> DataFrame:
    """Drop self-loops and deduplicate parallel edges, keeping the minimum weight."""
    return (
        edges.filter("src != dst")
        .groupBy("src", "dst")
        .agg(F.min("weight").alias("weight"))
    )


def undirected_links(edges: DataFrame) -> DataFrame:
    """Return the minimum-weight edge per unordered vertex pair, with ``src < dst``."""
    return cheapest_links(
        edges.selectExpr(
            "least(src, dst) as src", "greatest(src, dst) as dst", "weight"
        )
    )


def with_reversed(links: DataFrame) -> DataFrame:
    """Return each link in both directions, flagging the reversed copy as ``backward``."""
    other_columns = [name for name in links.columns if name not in ("src", "dst")]
    endpoints_expr = "stack(2, src, dst, false, dst, src, true) as (src, dst, backward)"
    return links.selectExpr(endpoints_expr, *other_columns)


def build_adjacency_lists(edges: DataFrame) -> DataFrame:
    """Return each vertex with its out-degree and its out-edges as sorted ``(dst, weight)`` text."""
    adjacency_lists = collect_sorted_lists(
        edges.withColumnRenamed("src", "node"),
        keys=["node"],
        order=["dst", "weight"],
        entry=render_template("({}, {})", "dst", "weight"),
        separator=", ",
    )
    return (
        vertices(edges)
        .join(adjacency_lists, "node", "left")
        .selectExpr(
            "node",
            "coalesce(n_entries, 0) as out_degree",
            "coalesce(entries, '') as out_edges",
        )
    )


def compute_degrees(edges: DataFrame) -> DataFrame:
    """Count each vertex's out-edges, in-edges, distinct successors and predecessors, and self-loops.

    A vertex does not count as its own successor or predecessor.
    """
    return (
        with_reversed(edges.groupBy("src", "dst").count())
        .groupBy(F.col("src").alias("node"))
        .agg(
            F.expr("sum(if(backward, 0, count)) as out_degree"),
            F.expr("sum(if(backward, count, 0)) as in_degree"),
            F.expr("count_if(not backward and src != dst) as n_successors"),
            F.expr("count_if(backward and src != dst) as n_predecessors"),
            F.expr("sum(if(backward and src = dst, count, 0)) as n_self_loops"),
        )
    )


def count_triangles(edges: DataFrame) -> DataFrame:
    """Compute each vertex's neighbour count, triangle count and clustering coefficient.

    Edge direction is ignored. Each link is oriented towards its higher-degree endpoint, so a
    triangle is found once, at its lowest-degree vertex. No vertex then has more than
    ``sqrt(2 * links)`` links to pair up, however large the hubs (Suri and Vassilvitskii, 2011).
    """
    links = scratch.save(undirected_links(edges).drop("weight"))
    degrees = scratch.measure(
        links.selectExpr("explode(array(src, dst)) as node").groupBy("node").count()
    )
    oriented_links = scratch.measure(
        lookup_columns(links, degrees, {"src": "n_src", "dst": "n_dst"}).selectExpr(
            "if(n_src <= n_dst, src, dst) as low",
            "if(n_src <= n_dst, dst, src) as high",
        )
    )
    wedges = pairs_within_key(oriented_links.rows, ["low"], "high")
    closing_links = oriented_links.select(
        "least(low, high) as high_a", "greatest(low, high) as high_b"
    )
    triangle_counts = (
        lookup(wedges, closing_links, ["high_a", "high_b"], "semi")
        .selectExpr("explode(array(low, high_a, high_b)) as node")
        .groupBy("node")
        .agg(F.count("*").alias("n_triangles"))
    )
    return (
        vertices(edges)
        .join(degrees.rows.withColumnRenamed("count", "n_neighbours"), "node", "left")
        .join(triangle_counts, "node", "left")
        .fillna(0)
        .withColumn(
            "clustering",
            F.expr(
                "if(n_neighbours < 2, 0, 2 * n_triangles / n_neighbours / (n_neighbours - 1))"
            ),
        )
    )
