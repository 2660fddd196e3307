"""Shortcut edges that let a search traverse long chains of low-degree vertices in a few steps.

Low-degree vertices are *contracted*, as in a contraction hierarchy (Geisberger et al., 2008): each
path through one becomes an edge, and the vertex is excluded from later rounds. Each round contracts
an independent set of vertices, so a chain of n edges collapses in about log n rounds. With the
shortcuts from all rounds, every path has an equivalent that visits at most two contracted vertices
per round.

Each shortcut has the cost of a real walk and no edge is removed, so shortest-path costs and
negative cycles are preserved.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyway.operators.skew import lookup, materialize_for_lookup
from tallyway.sources import scratch
from tallyway.sources.scratch import MaterializedTable

# A vertex is a contraction candidate if its in-degree times its out-degree is at most this.
MAX_SHORTCUTS_PER_VERTEX = 36
# After this many rounds, edges between two non-candidate vertices are no longer considered.
WHOLE_GRAPH_ROUNDS = 3
# Stop once a round contracts fewer vertices than this: the remaining chains take a stride or two.
MIN_BYPASSED = 8


def with_shortcuts(links: DataFrame) -> DataFrame:
    """Return the ``(src, dst, weight)`` edges together with their shortcuts.

    If the edges have a ``via`` column (the vertices that each edge enters), a shortcut gets the
    concatenated ``via`` of the edges it spans. Any other columns are keys for separate graphs.
    """
    keys = [
        name for name in links.columns if name not in ("src", "dst", "weight", "via")
    ]
    core, all_links = links, links
    for level in count(1):
        candidates = scratch.measure(_find_contraction_candidates(core, keys, level))
        if not candidates.count:
            break
        core = materialize_for_lookup(
            _lookup_endpoints(core, candidates, keys, "priority"), candidates
        )
        if level >= WHOLE_GRAPH_ROUNDS:
            core = core.filter("src_priority is not null or dst_priority is not null")
        independent_set = scratch.measure(_select_independent_set(core, keys))
        flagged_links = _lookup_endpoints(
            core.select(*links.columns), independent_set, keys, "bypassed"
        )
        core = scratch.save(_contract_vertices(flagged_links, keys, links.columns))
        core, all_links = core.drop("is_new"), all_links.unionByName(
            core.filter("is_new").drop("is_new")
        )
        if independent_set.count < MIN_BYPASSED:
            break
    return all_links


def _find_contraction_candidates(
    core: DataFrame, keys: list[str], level: int
) -> DataFrame:
    """Return low-degree vertices with a ``priority``: fewest net new edges first, ties by hash."""
    return (
        core.selectExpr(*keys, "stack(2, src, 0, 1, dst, 1, 0) as (node, n_in, n_out)")
        .groupBy("node", *keys)
        .agg(F.sum("n_in").alias("n_in"), F.sum("n_out").alias("n_out"))
        .filter(
            f"greatest(n_in, 1) <= {MAX_SHORTCUTS_PER_VERTEX} div greatest(n_out, 1)"
        )
        .withColumn("growth", F.expr("n_in * n_out - n_in - n_out"))
        .selectExpr(
            "node", *keys, f"struct(growth, xxhash64({level}, node), node) as priority"
        )
    )


def _lookup_endpoints(
    links: DataFrame, table: MaterializedTable, keys: list[str], value_col: str
) -> DataFrame:
    joined = links
    for endpoint in "src", "dst":
        renamed = table.select(
            f"node as {endpoint}", *keys, f"{value_col} as {endpoint}_{value_col}"
        )
        joined = lookup(joined, renamed, [endpoint, *keys], "left", census=links)
    return joined


def _select_independent_set(core: DataFrame, keys: list[str]) -> DataFrame:
    endpoints_expr = (
        "stack(2, src, src_priority, dst_priority, dst, dst_priority, src_priority)"
    )
    return (
        core.selectExpr(*keys, f"{endpoints_expr} as (node, own, other)")
        .filter("own is not null")
        .groupBy("node", *keys)
        .agg(F.expr("bool_and(other is null or own < other) as bypassed"))
        .filter("bypassed")
    )


def _contract_vertices(
    flagged_links: DataFrame, keys: list[str], columns: list[str]
) -> DataFrame:
    """Return the cheapest edge per pair of remaining vertices. ``is_new`` marks new shortcuts."""
    via_columns = ["via"] if "via" in columns else []
    incoming = flagged_links.filter("dst_bypassed").selectExpr(
        *keys, "src", "dst as middle", "weight", *via_columns
    )
    outgoing = flagged_links.filter("src_bypassed").select(
        *keys,
        F.col("src").alias("middle"),
        "dst",
        F.struct("weight", *via_columns).alias("onward"),
    )
    shortcuts = (
        incoming.join(outgoing, ["middle", *keys])
        .withColumn("weight", F.try_add("weight", "onward.weight"))
        .withColumns({name: F.concat(name, f"onward.{name}") for name in via_columns})
        .filter("src != dst and weight is not null")
    )
    remaining_links = flagged_links.filter(
        "src_bypassed is null and dst_bypassed is null"
    )
    sort_key = F.struct(
        "weight", *(F.size(name) for name in via_columns), *via_columns, "is_new"
    )
    return (
        remaining_links.selectExpr(*columns, "false as is_new")
        .union(shortcuts.selectExpr(*columns, "true"))
        .groupBy("src", "dst", *keys)
        .agg(F.min(sort_key).alias("best"))
        .select("src", "dst", *keys, "best.*")
        .select(*columns, "is_new")
    )
