"""Block-partitioned max-flow for ``bottlenecks`` on large graphs. Edges are partitioned only once.

Vertices are hash-partitioned into blocks, and an edge has an *endpoint* in the block of each of its
two vertices. The only state that changes between iterations is two flags per endpoint, and a flag
and a demand per vertex. To limit skew, a hub's endpoints are split into slices, each connected to
the hub in both directions by an internal (``inner``) edge of unlimited capacity.
"""

from __future__ import annotations

import sys
from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyway.operators import blocks
from tallyway.operators.blocks import BlockLayout, unpack_arrays
from tallyway.operators.graph import blockwise
from tallyway.operators.graph.traversal import STRIDE
from tallyway.operators.skew import find_hot_keys, lookup
from tallyway.sources import scratch
from tallyway.sources.scratch import MaterializedTable

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Approximate upper bound on the number of endpoints in a block.
ENDPOINTS_PER_BLOCK = 2_000_000

_FLAG_FIELDS = ("sources", "out", "inner")
_INDEX_FIELDS = ("offsets", "peers", "places", "channels", "inlets")
_ENDPOINT_SCHEMA = ", ".join(
    [
        "block int, size bigint",
        *(f"{n} binary" for n in (*_FLAG_FIELDS, *_INDEX_FIELDS, "last", "links")),
    ]
)


def maximum_flow(
    links: MaterializedTable, sources: MaterializedTable, destination: str
) -> tuple[DataFrame, MaterializedTable] | None:
    """Return the edges that carry flow, and their ``dst`` vertices reachable in the residual graph.

    Returns None if the graph is small or if two vertices have a hash collision.
    """
    if links.count < blockwise.MIN_LINKS:
        return None
    num_blocks = blocks.choose_block_count(
        links.rows, 2 * links.count / ENDPOINTS_PER_BLOCK
    )
    sliced = _split_hubs(links.rows)
    vertex_keys = sliced.selectExpr(
        "stack(2, src, src_slice, dst, dst_slice)"
    ).distinct()
    hashed = sliced.selectExpr(
        "*", "xxhash64(src, src_slice) as tail", "xxhash64(dst, dst_slice) as head"
    )
    flagged = lookup(
        hashed, sources.select("node as src", "true as source"), ["src"], "left"
    )
    stack_args = (
        "true, tail, head, xxhash64(dst, src), false, head, tail, xxhash64(src, dst)"
    )
    endpoints = flagged.select(
        F.expr(f"stack(2, {stack_args}) as (out, vertex, other, turn)"),
        "inner",
        F.isnotnull("source").alias("source"),
        (F.col("dst") == destination).alias("last"),
    ).withColumn("block", blocks.block_id_for("vertex", num_blocks))
    packed = blocks.group_by_block(endpoints, num_blocks).applyInArrow(
        lambda rows: _pack_endpoints(rows, num_blocks), _ENDPOINT_SCHEMA
    )

    with blocks.laid_out(packed, num_blocks) as layout:
        if layout.rows.agg(F.sum("size")).first()[0] != vertex_keys.count():
            return None
        array_fields = (*_FLAG_FIELDS, *_INDEX_FIELDS)
        graph = layout.select(*array_fields)
        empty_state = layout.rows.selectExpr("block")
        state = layout.select(*array_fields, "last").meet(
            scratch.save(empty_state), _init_state
        )
        while True:
            bfs_start = graph.meet(state, partial(_bfs_step, anew=True))
            state, has_augmenting_path = _run_until_stable(graph, bfs_start, _bfs_step)
            if not has_augmenting_path:
                break
            state, _ = _run_until_stable(graph, state, _descend)
        schema = "tail bigint, head bigint, inside boolean"
        used_hashes = scratch.measure(
            layout.select(*array_fields, "links").meet(
                state, _extract_used_links, schema
            )
        )
    used_links = scratch.save(
        lookup(hashed, used_hashes, ["tail", "head"]).select("src", "dst", "inside")
    )
    reachable = used_links.filter("inside").selectExpr("dst as node").distinct()
    return used_links.drop("inside"), scratch.measure(reachable)


def _split_hubs(links: DataFrame) -> DataFrame:
    """Assign a slice to each endpoint (0 except at hubs) and append the internal edges."""
    hubs = find_hot_keys(links.selectExpr("explode(array(src, dst)) as node"), ["node"])
    links = links.selectExpr("src", "dst", "false as inner")
    if hubs is None:
        return links.selectExpr("*", "0 as src_slice", "0 as dst_slice")
    for endpoint in "src", "dst":
        slice_expr = f"coalesce(int(pmod(xxhash64(src, dst), slices)) + 1, 0) as {endpoint}_slice"
        links = links.join(hubs.toDF(endpoint, "slices"), endpoint, "left").selectExpr(
            *links.columns, slice_expr
        )
    inner_links = hubs.selectExpr(
        "node", "node", "true", "0", "explode(sequence(1, slices))"
    )
    return links.union(inner_links)


def _run_until_stable(
    graph: BlockLayout, state: DataFrame, step: Callable[[pa.Table, pa.Table], pa.Table]
) -> tuple[DataFrame, bool]:
    """Apply ``step`` until no messages are in flight.

    Returns the final state and whether a vertex with unmet demand was reached.
    """
    while True:
        for _ in range(STRIDE):
            state = graph.meet(state, step)
        counts = {
            kind: F.count_if(F.col("kind") == kind) for kind in ("moving", "needy")
        }
        state, totals = scratch.checkpoint(state, **counts)
        if not totals["moving"]:
            return state, bool(totals["needy"])


def _pack_endpoints(rows: pa.Table, num_blocks: int) -> pa.Table:
    """Pack a block's endpoints into one row, sorted by vertex and then by routing priority.

    When demand is routed, cancelling existing flow takes priority over using a free edge.

    The edges between two blocks form a channel, which both blocks list in the same order. An
    endpoint's peer block and its position in that channel therefore identify the opposite
    endpoint, whose index is stored in ``inlets``.
    """
    block_id = blocks.get_block_id(rows)
    vertices, owners = np.unique(rows["vertex"].to_numpy(), return_inverse=True)
    order = np.argsort(rows["turn"].to_numpy())
    ranks = 4 * owners + 2 * ~rows["inner"].to_numpy() + ~rows["out"].to_numpy()
    order = order[np.argsort(ranks[order], kind="stable")]
    columns = "vertex", "other", "out", "inner", "source", "last"
    vertex, neighbor, is_outgoing, is_inner, from_source, to_sink = (
        rows[name].to_numpy()[order] for name in columns
    )
    owners = owners[order]
    peers = (neighbor % num_blocks).astype(np.int32)
    tails = np.where(is_outgoing, vertex, neighbor)
    heads = np.where(is_outgoing, neighbor, vertex)
    channel_order = np.lexsort((heads, tails, peers))
    channel_offsets = np.searchsorted(peers[channel_order], np.arange(num_blocks))
    # The two endpoints of an intra-block edge are adjacent in the same channel.
    positions = (np.argsort(channel_order) - channel_offsets[peers]) ^ (
        peers == block_id
    )
    return blocks.pack_row(
        block_id,
        size=len(vertices),
        sources=np.bincount(owners[from_source & is_outgoing], minlength=len(vertices))
        > 0,
        out=is_outgoing,
        inner=is_inner,
        offsets=np.searchsorted(owners, np.arange(len(vertices) + 1)).astype(np.int32),
        peers=peers,
        places=positions.astype(np.int32),
        channels=channel_offsets.astype(np.int32),
        inlets=channel_order.astype(np.int32),
        last=to_sink & ~is_inner,
        links=np.stack([tails[~is_outgoing], heads[~is_outgoing]]),
    )


class _FlowBlock:
    """A block's endpoints and its mutable state, unpacked for a single step.

    An endpoint is ``rising`` if the BFS first reached its vertex over that edge. ``needs`` holds
    the unmet demand of each vertex.
    """

    def __init__(self, ends: pa.Table, state: pa.Table | None = None):
        self.number = blocks.get_block_id(ends)
        self.sources, self.out, self.inner = (
            unpack_arrays(ends[name], bool) for name in _FLAG_FIELDS
        )
        self.offsets, self.peers, self.places, channel_offsets, channel_order = (
            unpack_arrays(ends[name], np.int32) for name in _INDEX_FIELDS
        )
        num_endpoints = len(self.out)
        num_vertices = len(self.sources)
        self.flags = np.zeros(2 * num_endpoints + num_vertices, bool)
        self.needs = np.zeros(num_vertices, np.int64)
        if state is not None:
            packed_flags = unpack_arrays(
                blocks.filter_by_kind(state, "flags"), np.uint8
            )
            self.flags = np.unpackbits(packed_flags, count=len(self.flags)).view(bool)
            vertex, demand = blocks.unpack_messages(state, "needs", 2)
            self.needs[vertex] = demand
            sender, position, self.amounts = blocks.unpack_messages(state, "moving", 3)
            self.entered = channel_order[channel_offsets[sender] + position]
        self.used, self.rising, self.reached = np.split(
            self.flags, [num_endpoints, 2 * num_endpoints]
        )

    def owners(self, ends: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.offsets, ends, "right") - 1

    def ends_of(self, vertices: np.ndarray) -> np.ndarray:
        return blocks.expand_ranges(self.offsets[vertices], self.offsets[vertices + 1])[
            1
        ]

    def send(self, ends: np.ndarray, amounts: np.ndarray) -> pa.Table:
        """Pack the updated state, plus messages with ``amounts`` for the opposite endpoints."""
        demand_vertices = np.flatnonzero(self.needs)
        sender = np.full(len(ends), self.number)
        return blocks.pack_messages(
            (self.number, "flags", np.packbits(self.flags)),
            (
                self.number,
                "needs",
                np.stack([demand_vertices, self.needs[demand_vertices]]),
            ),
            (self.number, "needy", demand_vertices[self.reached[demand_vertices]][:1]),
            *blocks.build_messages(
                "moving", self.peers[ends], sender, self.places[ends], amounts
            ),
        )


def _init_state(_: pa.Table, ends: pa.Table) -> pa.Table:
    block = _FlowBlock(ends)
    empty = np.empty(0, np.int64)
    block.used[:] = unpack_arrays(ends["last"], bool)
    np.add.at(block.needs, block.owners(np.flatnonzero(block.used & block.out)), 1)
    block.needs[block.sources] = 0
    return block.send(empty, empty)


def _bfs_step(state: pa.Table, ends: pa.Table, anew: bool = False) -> pa.Table:
    """Expand the BFS by one level in the residual graph. ``anew`` restarts it from the sources."""
    block = _FlowBlock(ends, state)
    if anew:
        block.rising[:] = block.reached[:] = False
        frontier = np.flatnonzero(block.sources)
    else:
        entered = np.sort(block.entered)
        owners = block.owners(entered)
        is_unvisited = ~block.reached[owners]
        block.rising[entered[is_unvisited]] = True
        (frontier,) = blocks.sum_by_key(owners[is_unvisited])
    block.reached[frontier] = True
    incident = block.ends_of(frontier)
    residual = incident[
        block.inner[incident] | (block.out[incident] != block.used[incident])
    ]
    return block.send(residual, np.zeros(len(residual), np.int64))


def _descend(state: pa.Table, ends: pa.Table) -> pa.Table:
    """Push demand one BFS level toward the sources.

    Each ``rising`` edge takes one unit, unless some are internal: those share the entire demand.
    """
    block = _FlowBlock(ends, state)
    block.used[block.entered] ^= ~block.inner[block.entered]
    np.add.at(block.needs, block.owners(block.entered), block.amounts)
    block.needs[block.sources] = 0

    candidates = block.ends_of(np.flatnonzero(block.needs))
    candidates = candidates[block.rising[candidates]]
    owners = block.owners(candidates)
    is_inner = block.inner[candidates]
    starts, lengths = blocks.find_runs(owners)
    rank = np.arange(len(candidates)) - np.repeat(starts, lengths)
    demand = block.needs[owners]
    num_inner = np.repeat(np.add.reduceat(is_inner.astype(np.int64), starts), lengths)
    amounts = np.where(
        num_inner,
        is_inner * ((demand - rank + num_inner - 1) // np.maximum(num_inner, 1)),
        rank < demand,
    )
    np.subtract.at(block.needs, owners, amounts)
    saturated = candidates[(amounts > 0) & ~is_inner]
    block.used[saturated] ^= True
    block.rising[saturated] = False
    return block.send(candidates[amounts > 0], amounts[amounts > 0])


def _extract_used_links(state: pa.Table, ends: pa.Table) -> pa.Table:
    block = _FlowBlock(ends, state)
    tails, heads = unpack_arrays(ends["links"]).reshape(2, -1)[
        :, block.used[~block.out]
    ]
    is_reachable = block.reached[block.owners(np.flatnonzero(block.used & ~block.out))]
    return pa.table({"tail": tails, "head": heads, "inside": is_reachable})
