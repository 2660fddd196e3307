"""Block-partitioned implementation of the sweeps in ``communities``, for large levels.

Each block's links are cached as a single row of arrays. A block receives each neighbour's community
once, regardless of how many links lead to that neighbour, so a sweep needs no per-link shuffle.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyway.operators import blocks
from tallyway.operators.blocks import INDEX_RANGE, BlockLayout, unpack_arrays
from tallyway.operators.graph import blockwise
from tallyway.operators.skew import lookup, lookup_columns
from tallyway.sources import scratch
from tallyway.sources.scratch import MaterializedTable

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Approximate maximum number of links per block, and number of links aggregated per chunk.
BLOCK_LINKS, CHUNK_LINKS = 3_000_000, 100_000
# A vertex's links all go in one block. Levels with a larger hub fall back to the row-based sweep,
# which splits hubs into slices.
MAX_NEIGHBOURS = 4_000_000

# A community's sort key by name, its sort key in the sweep's random order, and its volume.
_COMMUNITY_DTYPE = np.dtype(
    [("number", np.int64), ("turn", np.int64), ("volume", float)]
)
_LINK_BLOCK_SCHEMA = "block int, size bigint, offsets binary, slots binary, weights binary, listeners binary"
_MESSAGE_SCHEMA = (
    "block int, sender bigint, communities binary, homes binary, members binary"
)
_MEMBER_DTYPE = np.dtype([("vertex", np.int64), ("degree", float), ("inside", float)])


@dataclass(frozen=True)
class PackedLevel:
    """One Louvain level, with its links partitioned into blocks."""

    layout: BlockLayout

    def sweep(
        self, assignments: MaterializedTable, ends: float, seed: int
    ) -> MaterializedTable:
        """Reassign all vertices in parallel, with the same result as the row-based sweep."""
        leader_lookup, messages = self._tell(assignments, seed)
        choose_fn = partial(_choose_communities, ends=ends, forward=bool(seed % 2))
        chosen = self._links().meet(
            messages, choose_fn, "vertex bigint, number bigint, share double"
        )
        node_state = assignments.rows.selectExpr(
            "node", "degree", "inside", "xxhash64(node) as vertex"
        )
        updated = lookup(scratch.save(chosen), leader_lookup, ["number"]).join(
            node_state, "vertex"
        )
        updated = updated.select("node", "degree", "inside", "leader", "share")
        return scratch.measure(updated, before=F.sum("share"))

    def contract(self, assignments: MaterializedTable) -> DataFrame:
        """Return ``(src, dst, weight)`` links between leaders, pre-aggregated within each block."""
        leader_lookup, messages = self._tell(assignments, seed=0)
        contracted = self._links().meet(
            messages, _contract_communities, "tail bigint, head bigint, weight double"
        )
        leader_links = lookup_columns(
            scratch.save(contracted), leader_lookup, {"tail": "src", "head": "dst"}
        )
        self_loops = assignments.rows.filter("inside != 0").select(
            "leader", "leader", "inside"
        )
        return leader_links.select("src", "dst", "weight").union(self_loops)

    def _links(self) -> BlockLayout:
        return self.layout.select("offsets", "slots", "weights")

    def _tell(
        self, assignments: MaterializedTable, seed: int
    ) -> tuple[MaterializedTable, DataFrame]:
        volumes = assignments.rows.groupBy("leader").agg(
            F.sum("degree").alias("volume")
        )
        sorted_volumes = volumes.orderBy("leader").withColumn(
            "number", F.monotonically_increasing_id()
        )
        communities = scratch.measure(sorted_volumes)
        rows = lookup(assignments.rows, communities, ["leader"]).select(
            blocks.block_id_for(F.xxhash64("node"), self.layout.tasks).alias("block"),
            F.xxhash64("node").alias("vertex"),
            F.xxhash64(F.lit(seed // 2), "leader").alias("turn"),
            F.col("inside").cast("double"),
            *("degree", "number", "volume"),
        )
        messages = self.layout.select("listeners").meet(
            rows, _send_communities, _MESSAGE_SCHEMA
        )
        return communities.select("number", "leader"), messages


@contextmanager
def packed_level(
    links: DataFrame, n_links: int, alone: MaterializedTable
) -> Iterator[PackedLevel | None]:
    """Partition symmetric links into blocks. ``alone`` holds their vertices as singleton communities.

    Yields None if there are too few links, a hub is too large, or two vertex hashes collide.
    """
    if n_links < blockwise.MIN_LINKS or alone.totals["most_links"] > MAX_NEIGHBOURS:
        yield None
        return
    n_blocks = blocks.choose_block_count(links, n_links / BLOCK_LINKS)
    unique_links = links.filter("src < dst").selectExpr(
        "src", "dst", "coalesce(double(weight), 0) weight"
    )
    # Add zero-weight self-loops so that every vertex has its current community as a candidate.
    rows = unique_links.union(alone.rows.selectExpr("node", "node", "0d"))
    hashed = rows.selectExpr("xxhash64(src) as src", "xxhash64(dst) as dst", "weight")
    messages = hashed.mapInArrow(
        lambda batches: _emit_both_directions(batches, n_blocks), blocks.MESSAGE_SCHEMA
    )
    packed = blocks.group_by_block(messages, n_blocks).applyInArrow(
        lambda group: _pack_links(group, n_blocks), _LINK_BLOCK_SCHEMA
    )
    with blocks.laid_out(packed, n_blocks) as layout:
        hashes_are_unique = layout.rows.agg(F.sum("size")).first()[0] == alone.count
        yield PackedLevel(layout) if hashes_are_unique else None


def _emit_both_directions(
    batches: Iterator[pa.RecordBatch], n_blocks: int
) -> Iterator[pa.RecordBatch]:
    for links in blocks.rebatch(batches, BLOCK_LINKS // 3):
        src, dst, weights = (
            column.to_numpy().view(np.int64) for column in links.columns
        )
        symmetric = np.append(src, dst), np.append(dst, src), np.tile(weights, 2)
        yield from blocks.pack_messages(
            *blocks.build_messages("links", symmetric[0] % n_blocks, *symmetric)
        ).to_batches()


def _pack_links(rows: pa.Table, n_blocks: int) -> pa.Table:
    """Pack a block's links into a single row in compressed sparse row (CSR) format.

    A link's slot is its target's index in the data the block receives, ordered by sender and hash.
    Links are symmetric, so the blocks containing a vertex's neighbours are also its ``listeners``.
    """
    *endpoints, weights = blocks.unpack_messages(rows, "links", 3)
    (vertices, src_indices), (targets, slots) = (
        blocks.ranked(pa.chunked_array([ids])) for ids in endpoints
    )
    target_blocks = targets.to_numpy() % n_blocks
    listeners = np.sort(target_blocks[slots] * INDEX_RANGE + src_indices)
    slots = np.argsort(np.argsort(target_blocks, kind="stable"))[slots]
    order = np.argsort(src_indices * INDEX_RANGE + slots)
    return blocks.pack_row(
        blocks.get_block_id(rows),
        size=len(vertices),
        offsets=np.append(0, np.cumsum(np.bincount(src_indices))),
        slots=slots[order].astype(np.int32),
        weights=weights.view(float)[order],
        listeners=listeners[blocks.find_runs(listeners)[0]],
    )


def _send_communities(rows: pa.Table, links: pa.Table) -> pa.Table:
    rows, block_id = rows.sort_by("vertex"), blocks.get_block_id(links)
    communities, members = (
        np.rec.fromarrays([rows[name].to_numpy() for name in dtype.names], dtype)
        for dtype in (_COMMUNITY_DTYPE, _MEMBER_DTYPE)
    )
    target_blocks, vertex_indices = np.divmod(
        unpack_arrays(links["listeners"]), INDEX_RANGE
    )
    messages = []
    for run in blocks.run_slices(target_blocks):
        local = slice(None if target_blocks[run.start] == block_id else 0)
        fields = {
            "communities": communities[vertex_indices[run]],
            "homes": communities[local],
            "members": members[local],
        }
        messages.append(
            blocks.pack_row(target_blocks[run.start], sender=block_id, **fields)
        )
    return pa.concat_tables(messages).combine_chunks()


def _neighbour_community_weights(
    told: pa.Table, links: pa.Table
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield chunks of (vertex index, neighbouring community, total link weight to that community)."""
    received = unpack_arrays(told.sort_by("sender")["communities"], _COMMUNITY_DTYPE)
    _, first_indices, community_indices = np.unique(
        received["number"], return_index=True, return_inverse=True
    )
    offsets = unpack_arrays(links["offsets"])
    slots = unpack_arrays(links["slots"], np.int32)
    weights = unpack_arrays(links["weights"], float)
    degrees = np.diff(offsets)
    communities = received[first_indices]
    for chunk in blocks.split_by_size(degrees, CHUNK_LINKS):
        link_slice = slice(offsets[chunk.start], offsets[chunk.stop])
        src_indices = np.repeat(np.arange(chunk.start, chunk.stop), degrees[chunk])
        keys, weight_sums = blocks.sum_by_key(
            src_indices * INDEX_RANGE + community_indices[slots[link_slice]],
            weights[link_slice],
        )
        yield keys // INDEX_RANGE, communities.take(keys % INDEX_RANGE), weight_sums


def _choose_communities(
    told: pa.Table, links: pa.Table, ends: float, forward: bool
) -> pa.Table:
    current = unpack_arrays(told["homes"], _COMMUNITY_DTYPE)
    members = unpack_arrays(told["members"], _MEMBER_DTYPE)
    chosen_ids, modularity_terms = [], []
    for src_indices, adjacent, weights in _neighbour_community_weights(told, links):
        degree = members["degree"][src_indices]
        is_current = adjacent["number"] == current["number"][src_indices]
        gains = (
            weights
            - degree * (adjacent["volume"] - np.where(is_current, degree, 0)) / ends
        )
        is_allowed = is_current | (
            (adjacent["turn"] < current["turn"][src_indices]) == forward
        )
        candidates = adjacent["number"][is_allowed]
        chosen_ids.append(
            candidates[
                blocks.argmin_by_key(
                    src_indices[is_allowed], -gains[is_allowed], -candidates
                )
            ]
        )
        unscaled_terms = (
            weights
            + members["inside"][src_indices]
            - degree * adjacent["volume"] / ends
        )
        modularity_terms.append(unscaled_terms[is_current] / ends)
    columns = (
        members["vertex"],
        np.concatenate(chosen_ids),
        np.concatenate(modularity_terms),
    )
    return pa.table(list(columns), ["vertex", "number", "share"])


def _contract_communities(told: pa.Table, links: pa.Table) -> pa.Table:
    community_ids = unpack_arrays(told["homes"], _COMMUNITY_DTYPE)["number"]
    community_links = pa.concat_tables(
        pa.table(
            {
                "tail": community_ids[src_indices],
                "head": adjacent["number"],
                "weight": weights,
            }
        )
        for src_indices, adjacent, weights in _neighbour_community_weights(told, links)
    )
    aggregated = community_links.group_by(
        ["tail", "head"], use_threads=False
    ).aggregate([("weight", "sum")])
    return aggregated.select(["tail", "head", "weight_sum"]).rename_columns(
        ["tail", "head", "weight"]
    )
