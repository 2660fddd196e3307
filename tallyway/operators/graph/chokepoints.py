"""Dominators (single points of failure): vertices that lie on every route from a source to a vertex."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyway.operators.graph.paths import tight_links
from tallyway.operators.graph.search import Search, single_vertex, start_labels
from tallyway.operators.graph.structure import cheapest_links
from tallyway.operators.graph.traversal import Network
from tallyway.operators.graph.trees import (
    compute_addresses,
    ancestors_at_depth,
    count_common_ancestors,
    subtree_sizes,
)
from tallyway.operators.skew import lookup_columns
from tallyway.sources import scratch


def find_dominators(edges: DataFrame, source: str) -> DataFrame:
    """Return ``(node, n_chokepoints, last_chokepoint, n_cut_off)`` per reachable non-source vertex.

    A vertex's dominators lie on every route to it, so they are stored as a bitmask of positions on
    its shortest route, 64 positions per row. Each incoming link clears the positions that are not
    shared with the route to its ``src``, and those already cleared for its ``src``. Masks are
    combined with a bitwise AND, so a hub's links are aggregated map-side.

    Routes are represented only by their addresses from ``trees``. The immediate dominators
    (``last_chokepoint``) form the dominator tree, where removing a vertex cuts off its descendants.
    """
    with Network(cheapest_links(edges.withColumn("weight", F.lit(1)))) as network:
        links = network.links
        addresses = compute_addresses(_build_bfs_tree(network, source))
    n_common_ancestors = count_common_ancestors(F.col("at_src"), F.col("at_dst"))
    annotated_links = lookup_columns(
        links, addresses, {"src": "at_src", "dst": "at_dst"}
    ).select(
        "src",
        "dst",
        n_common_ancestors.alias("shared"),
        F.col("at_dst.depth").alias("own"),
    )
    depths = addresses.rows.select("node", "address.depth")
    word_offsets_sql = "explode(sequence(0, depth, 64)) as first"
    with Network(annotated_links) as network:
        masks = depths.selectExpr(
            "node", word_offsets_sql, "-1L as mask", "true as active"
        )
        masks = network.run(masks, partial(_intersect_masks, network))
    interior_mask_sql = f"mask & {_prefix_mask_sql('depth')} & ~{_prefix_mask_sql('1')}"
    dominator_stats = scratch.save(
        masks.join(depths.filter("depth > 0"), "node")
        .withColumn("mask", F.expr(interior_mask_sql))
        .groupBy("node")
        .agg(
            F.sum(F.bit_count("mask")).alias("n_chokepoints"),
            F.expr("max(if(mask = 0, null, first + length(bin(mask)) - 1)) as depth"),
        )
    )
    parents = ancestors_at_depth(
        dominator_stats.filter("depth is not null"), addresses
    ).toDF("node", "parent")
    dominator_tree = scratch.save(dominator_stats.join(parents, "node", "left"))
    return dominator_tree.join(subtree_sizes(dominator_tree), "node").selectExpr(
        "node", "n_chokepoints", "parent as last_chokepoint", "size - 1 as n_cut_off"
    )


def _build_bfs_tree(network: Network, source: str) -> DataFrame:
    """Return ``(node, depth, parent)`` for the BFS tree rooted at the source. Weights must be 1."""
    root = start_labels(single_vertex(network.links.sparkSession, source))
    distances = scratch.measure(Search(network).run(root))
    parent_links = tight_links(network, distances, []).groupBy(
        F.col("dst").alias("node")
    )
    descendants = parent_links.agg(
        F.expr("int(min(total)) as depth"), F.min("src").alias("parent")
    )
    return scratch.save(descendants.union(root.selectExpr("node", "0", "null")))


def _prefix_mask_sql(length_sql: str) -> str:
    return f"if({length_sql} >= first + 64, -1L, ~shiftleft(-1L, greatest({length_sql} - first, 0)))"


def _intersect_masks(network: Network, masks: DataFrame) -> DataFrame:
    self_bit_sql = "if(own < first + 64, shiftleft(1L, own - first), 0L)"
    intersection_sql = f"bit_and(if(dst is null, mask, mask & {_prefix_mask_sql('shared')} | {self_bit_sql}))"
    return (
        network.visit(masks)
        .filter("dst is null or own >= first")
        .groupBy(F.expr("coalesce(dst, node) as node"), "first")
        .agg(
            F.expr(f"{intersection_sql} as mask"),
            F.expr(f"{intersection_sql} != min(if(dst is null, mask, null)) as active"),
        )
    )
