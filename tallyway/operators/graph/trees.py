"""Subtree sizes and ancestor queries for trees of any depth, without materializing paths.

A forest is a table of ``(node, parent)`` in which roots have a null parent. Pointer jumping doubles
the distance from a vertex to its ``jump`` ancestor on every pass, so depth n takes log n passes.

Ancestor queries use heavy path decomposition. A vertex continues its parent's *heavy path* if it
has the largest subtree among its siblings, and is the *head* of a new one otherwise. The path from
the root to any of n vertices contains at most log2(n) + 1 heads (Sleator and Tarjan, 1983). These
heads and the vertex's depth form its ``address``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyway.operators.skew import lookup
from tallyway.sources import scratch
from tallyway.sources.scratch import MaterializedTable


def subtree_sizes(forest: DataFrame) -> DataFrame:
    """Return ``(node, size)``, the number of vertices in each subtree, including its root."""

    def double_jumps(state: MaterializedTable) -> DataFrame:
        jumped = lookup(
            state.rows, state.select("node as jump", "jump as further"), ["jump"]
        )
        pointer_update = "struct(node, further as jump, 0L as size)"
        size_contribution = "struct(jump as node, null as jump, size)"
        return (
            state.rows.withColumn("jump", F.lit(None))
            .unionByName(
                jumped.selectExpr(
                    f"inline(array({pointer_update}, {size_contribution}))"
                )
            )
            .groupBy("node")
            .agg(F.max("jump").alias("jump"), F.sum("size").alias("size"))
        )

    return _run_pointer_jumping(
        forest.selectExpr("node", "parent as jump", "1L as size"), double_jumps
    ).rows


def compute_addresses(forest: DataFrame) -> MaterializedTable:
    """Return ``(node, address)``. The forest must also have a ``depth`` column, 0 for roots."""
    children = forest.filter("parent is not null").join(subtree_sizes(forest), "node")
    heavy_children = children.groupBy("parent").agg(
        F.expr("max(struct(size, node)).node as node")
    )
    flagged = forest.join(
        heavy_children.selectExpr("node", "true as continues"), "node", "left"
    )
    heads_expr = "if(continues, array(), array(struct(depth, node))) as heads"

    def double_jumps(state: MaterializedTable) -> DataFrame:
        ancestors = state.select("node as jump", "jump as further", "heads as earlier")
        jumped = lookup(state.rows, ancestors, ["jump"]).selectExpr(
            "node", "depth", "further as jump", "concat(earlier, heads) as heads"
        )
        return state.rows.filter("jump is null").unionByName(jumped)

    result = _run_pointer_jumping(
        flagged.selectExpr("node", "depth", "parent as jump", heads_expr), double_jumps
    )
    return result.select("node", "struct(depth, heads) as address")


def count_common_ancestors(left: Column, right: Column) -> Column:
    """Count the vertices shared by the root paths of two addresses; 0 for different trees."""

    def divergence_depth(address: Column, other: Column) -> Column:
        first_unshared_head = F.array_min(
            F.array_except(address["heads"], other["heads"])
        )
        return F.coalesce(first_unshared_head["depth"], address["depth"] + 1)

    return F.least(divergence_depth(left, right), divergence_depth(right, left))


def ancestors_at_depth(queries: DataFrame, addresses: MaterializedTable) -> DataFrame:
    """Return ``(node, ancestor)`` for each ``(node, depth)`` query no deeper than its vertex."""
    heavy_paths = addresses.select(
        "element_at(address.heads, -1).node as head",
        "address.depth as depth",
        "node as ancestor",
    )
    head = F.expr(
        "element_at(filter(address.heads, own -> own.depth <= depth), -1).node"
    )
    with_heads = lookup(queries, addresses, ["node"]).select(
        "node", "depth", head.alias("head")
    )
    return lookup(with_heads, heavy_paths, ["head", "depth"]).select("node", "ancestor")


def _run_pointer_jumping(
    state: DataFrame, step: Callable[[MaterializedTable], DataFrame]
) -> MaterializedTable:
    """Apply ``step`` until every ``jump`` is null (past a root), and return the other columns."""
    storage = scratch.RollingScratchStorage(state.sparkSession)
    while True:
        with storage.turn():
            materialized = scratch.measure(state, climbing=F.count("jump"))
        if not materialized.totals["climbing"]:
            return materialized.select(
                *(name for name in state.columns if name != "jump")
            )
        state = step(materialized)
