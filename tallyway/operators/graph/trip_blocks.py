"""Block-partitioned version of the bounded searches in ``requests``, for large networks.

Each block of trips stores the labels of its forward and backward searches as arrays, so finding
meeting points and reconstructing paths are local operations. In each step it requests from the
link blocks the links that fit the remaining budget of its frontier labels. A finished search is
written once and excluded from later steps.

Vertices are numbered in id order, so ties break as in the row-based implementation. A *side*
encodes a vertex number and a direction: ``2 * number`` forward and ``2 * number + 1`` backward.
"""

from __future__ import annotations

import sys
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from tallyway.operators import blocks
from tallyway.operators.blocks import MESSAGE_SCHEMA, unpack_arrays
from tallyway.operators.graph import blockwise
from tallyway.operators.ordering import running_totals
from tallyway.operators.skew import find_hot_keys, lookup, lookup_columns
from tallyway.sources import scratch
from tallyway.sources.scratch import MaterializedTable

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Approximate maximum number of trips and of links per block.
BLOCK_TRIPS, BLOCK_LINKS = 10_000, 1_000_000
# Maximum labels or links per task. Larger searches fall back to the row-based implementation,
# which distributes them across tasks.
MAX_LABELS = 4_000_000

# Row indices of the label array. A key encodes a search's starting side and a vertex.
_KEY, _COST, _HOPS, _NEW, _PREVIOUS, _BUDGET = range(6)
_LINKS = "block int, keys binary, heads binary, weights binary"
_STOPS = ("src", "dst", "cost", "place", "number")


def route_trips(
    links: MaterializedTable, nodes: DataFrame, trips: DataFrame, starts: DataFrame
) -> DataFrame | None:
    """Return ``(src, dst, cost, path)`` for each ``(src, dst, budget)`` trip routable in budget.

    ``starts`` holds the ``budget`` of each ``(backward, node)``. Returns None if the block-based
    search does not apply: the network is small, weights or budgets are not integers, a weight is
    negative, or the searches exceed ``MAX_LABELS``.
    """
    types = links.rows.schema["weight"].dataType, trips.schema["budget"].dataType
    if links.count < blockwise.MIN_LINKS or not all(
        isinstance(t, IntegralType) for t in types
    ):
        return None
    if not links.rows.filter("weight < 0").isEmpty():
        return None
    numbered_nodes = running_totals(nodes.dropna(), [], ["node"], number=F.lit(1))
    node_numbers = scratch.measure(numbered_nodes.select("node", "number"))
    min_blocks = max(trips.count() / BLOCK_TRIPS, 2 * links.count / BLOCK_LINKS)
    num_blocks = blocks.choose_block_count(trips, min_blocks)

    numbered_links = lookup_columns(
        links.rows.dropna(), node_numbers, {"src": "tail", "dst": "head"}
    )
    arcs = scratch.save(numbered_links.select("tail", "head", "weight")).selectExpr(
        "stack(2, 2 * tail, head, 2 * head + 1, tail) as (side, head)",
        "bigint(weight) as weight",
    )
    hot_keys = find_hot_keys(arcs, ["side"])
    hubs = [] if hot_keys is None else [row.side for row in hot_keys.collect()]
    partition_key = F.when(F.col("side").isin(hubs), F.col("head")).otherwise(
        F.col("side")
    )
    grouped_arcs = blocks.group_by_block(
        arcs.withColumn("block", blocks.block_id_for(partition_key, num_blocks)),
        num_blocks,
    )
    link_blocks = grouped_arcs.applyInArrow(_pack_links, _LINKS)

    numbered_starts = scratch.save(starts.join(node_numbers.rows, "node"))
    for endpoint, direction_filter in ("src", "not backward"), ("dst", "backward"):
        endpoint_starts = numbered_starts.filter(direction_filter).selectExpr(
            f"node {endpoint}", f"number {endpoint}_at", f"budget {endpoint}_budget"
        )
        trips = lookup(trips, endpoint_starts, [endpoint])
    trips = trips.withColumn(
        "block", blocks.block_id_for(F.xxhash64("src", "dst"), num_blocks)
    )
    kernel = _TripSearchKernel(
        num_blocks, node_numbers.count + 1, np.array(hubs, np.int64), MAX_LABELS
    )
    state = blocks.group_by_block(trips, num_blocks).applyInArrow(
        lambda rows: kernel.begin(rows), MESSAGE_SCHEMA
    )

    with blocks.laid_out(link_blocks, num_blocks) as graph:
        step_outputs = []
        kind_counts = {k: F.count_if(F.col("kind") == k) for k in ("open", "overflow")}
        while True:
            saved = scratch.measure(state, **kind_counts)
            step_outputs.append(saved.rows)
            if saved.totals["overflow"]:
                return None
            if not saved.totals["open"]:
                break
            responses = graph.meet(saved.rows.filter("kind = 'asked'"), kernel.answer)
            grouped_state = blocks.group_by_block(
                saved.rows.filter("kind = 'open'").union(responses), num_blocks
            )
            state = grouped_state.applyInArrow(
                lambda rows: kernel.advance(rows), MESSAGE_SCHEMA
            )
        all_messages = reduce(DataFrame.union, step_outputs)
        requests = all_messages.filter("kind = 'across'").withColumn(
            "kind", F.lit("asked")
        )
        responses = graph.meet(requests, kernel.answer)
        final_state = all_messages.filter("kind in ('trips', 'closed')").union(
            responses
        )
        schema = ", ".join(f"{name} bigint" for name in _STOPS)
        stops_df = blocks.group_by_block(final_state, num_blocks).applyInArrow(
            lambda rows: kernel.end(rows), schema
        )
        stops = scratch.measure(stops_df, overflow=F.count_if(F.isnull("number")))
    if stops.totals["overflow"]:
        return None
    routes = lookup(stops.rows, node_numbers, ["number"]).groupBy("src", "dst", "cost")
    paths = routes.agg(
        F.expr("sort_array(collect_list(struct(place, node))).node as path")
    )
    return paths.selectExpr(
        "path[0] as src", "element_at(path, -1) as dst", "cost", "path"
    )


@dataclass(frozen=True)
class _LinkIndex:
    """Links sorted by ``keys``, each of which encodes a side and an index into ``weights``."""

    keys: np.ndarray
    heads: np.ndarray
    weights: np.ndarray

    @classmethod
    def of(
        cls, sides: np.ndarray, heads: np.ndarray, weights: np.ndarray
    ) -> _LinkIndex:
        distinct_weights, weight_rank = np.unique(weights, return_inverse=True)
        keys = sides * len(distinct_weights) + weight_rank
        order = np.argsort(keys)
        return cls(keys[order], heads[order], distinct_weights)

    def within(
        self, sides: np.ndarray, limits: np.ndarray, most: int
    ) -> np.ndarray | None:
        """Find the links from each side whose weight is within that side's limit.

        Returns each link's index into ``sides``, head and weight, or None if more than ``most``
        links match.
        """
        lower_keys = sides * len(self.weights)
        upper_keys = lower_keys + np.searchsorted(self.weights, limits, "right")
        starts = np.searchsorted(self.keys, lower_keys)
        ends = np.searchsorted(self.keys, upper_keys)
        if (ends - starts).sum() > most:
            return None
        side_idx, link_idx = blocks.expand_ranges(starts, ends)
        return np.stack(
            [
                side_idx,
                self.heads[link_idx],
                self.weights[self.keys[link_idx] - lower_keys[side_idx]],
            ]
        )


def _pack_links(rows: pa.Table) -> pa.Table:
    links = _LinkIndex.of(
        *(rows[name].to_numpy() for name in ("side", "head", "weight"))
    )
    return blocks.pack_row(blocks.get_block_id(rows), **vars(links))


@dataclass(frozen=True)
class _TripSearchKernel:
    """Per-block search logic run on executors. Links of ``hubs`` are spread across all blocks."""

    count: int
    span: int
    hubs: np.ndarray
    most: int

    def begin(self, trips: pa.Table) -> pa.Table:
        """Initialize one label per distinct trip source and per distinct trip destination."""
        columns = "src_at", "dst_at", "budget", "src_budget", "dst_budget"
        src, dst, budget, *endpoint_budgets = (
            trips[name].to_numpy().astype(np.int64) for name in columns
        )
        sides, first_idx = np.unique(np.append(2 * src, 2 * dst + 1), return_index=True)
        labels = np.zeros((6, len(sides)), np.int64)
        labels[_KEY], labels[_NEW] = sides * self.span + sides // 2, 1
        labels[_BUDGET] = np.concatenate(endpoint_budgets)[first_idx]
        block = blocks.get_block_id(trips)
        trip_array = np.stack([src, dst, budget])
        return blocks.pack_messages(
            (block, "trips", trip_array), *self._go(block, labels)
        )

    def answer(self, requests: pa.Table, graph: pa.Table) -> pa.Table:
        """Respond to each requesting block with the links it requested."""
        links = _LinkIndex(
            *(unpack_arrays(graph[name]) for name in ("keys", "heads", "weights"))
        )
        queries = blocks.unpack_messages(requests, "asked", 3)
        dedup_keys = queries[2] * 2 * self.span + queries[0]
        sides, limits, requesters = queries[
            :, blocks.argmin_by_key(dedup_keys, -queries[1])
        ]
        if (matches := links.within(sides, limits, self.most)) is None:
            return _overflow_message(requests)
        query_idx, heads, weights = matches
        responses = blocks.build_messages(
            "links", requesters[query_idx], sides[query_idx], heads, weights
        )
        return blocks.pack_messages(*responses)

    def advance(self, state: pa.Table) -> pa.Table:
        """Expand each open search by one step, up to half of its budget."""
        labels = blocks.unpack_messages(state, "open", 6)
        frontier = labels[:, labels[_NEW] == 1]
        labels = self._offer(state, labels, frontier, frontier[_BUDGET] // 2)
        if labels is None:
            return _overflow_message(state)
        return blocks.pack_messages(*self._go(blocks.get_block_id(state), labels))

    def end(self, state: pa.Table) -> pa.Table:
        """Run the final forward step and reconstruct each trip's shortest path."""
        labels = blocks.unpack_messages(state, "closed", 6)
        forward_labels = labels[:, self._sides(labels) % 2 == 0]
        labels = self._offer(state, labels, forward_labels, forward_labels[_BUDGET])
        if labels is None:
            return pa.table({name: pa.nulls(1, pa.int64()) for name in _STOPS})
        keys, costs, hops, _, predecessors, _ = labels
        src, dst, budget = blocks.unpack_messages(state, "trips", 3)
        trip_idx, probe_idx, match_idx = self._meet(
            labels, np.stack([2 * src, 2 * dst + 1]), budget
        )
        trips = np.tile(
            [src[trip_idx], dst[trip_idx], costs[probe_idx] + costs[match_idx]], 2
        )
        label_idx = np.append(probe_idx, match_idx)
        path_length = np.tile(hops[probe_idx] + hops[match_idx], 2)
        stops = [np.empty((5, 0), np.int64)]
        while len(label_idx):
            side, vertex = np.divmod(keys[label_idx], self.span)
            position = np.where(
                side % 2, path_length - hops[label_idx], hops[label_idx]
            )
            stops.append(np.vstack([trips, position, vertex]))
            has_predecessor = hops[label_idx] > 0
            label_idx = np.searchsorted(
                keys, side * self.span + predecessors[label_idx]
            )[has_predecessor]
            trips = trips[:, has_predecessor]
            path_length = path_length[has_predecessor]
        # Both halves of a path include the meeting vertex, so drop one copy.
        return pa.table(list(np.hstack(stops)[:, len(trip_idx) :]), list(_STOPS))

    def _meet(
        self, labels: np.ndarray, sides: np.ndarray, budget: np.ndarray
    ) -> np.ndarray:
        """Return the indices of each routable trip and the two labels at its best meeting point."""
        keys, costs, hops = labels[:3]
        starts, ends = (np.searchsorted(keys, (sides + n) * self.span) for n in (0, 1))
        # Probe the larger search with the labels of the smaller one.
        smaller = np.argmin(ends - starts, axis=0)
        trip_indices = np.arange(len(budget))
        starts = starts[smaller, trip_indices]
        ends = ends[smaller, trip_indices]
        larger_sides = sides[1 - smaller, trip_indices]
        results = []
        for batch in blocks.split_by_size(ends - starts, self.most):
            trip_idx, probe_idx = blocks.expand_ranges(starts[batch], ends[batch])
            trip_idx += batch.start
            lookup_keys = (
                larger_sides[trip_idx] * self.span + keys[probe_idx] % self.span
            )
            match_idx = np.minimum(np.searchsorted(keys, lookup_keys), len(keys) - 1)
            is_match = (keys[match_idx] == lookup_keys) & (
                costs[probe_idx] <= budget[trip_idx] - costs[match_idx]
            )
            trip_idx = trip_idx[is_match]
            probe_idx = probe_idx[is_match]
            match_idx = match_idx[is_match]
            best = blocks.argmin_by_key(
                trip_idx,
                costs[probe_idx] + costs[match_idx],
                hops[probe_idx] + hops[match_idx],
                keys[probe_idx],
            )
            results.append(np.stack([trip_idx, probe_idx, match_idx])[:, best])
        return np.hstack(results)

    def _offer(
        self,
        state: pa.Table,
        labels: np.ndarray,
        frontier: np.ndarray,
        budgets: np.ndarray,
    ) -> np.ndarray | None:
        """Relax the frontier's links and return the best label per key, sorted by key.

        Returns None on overflow.
        """
        links = _LinkIndex.of(*blocks.unpack_messages(state, "links", 3))
        capacity = self.most - labels.shape[1]
        matches = links.within(
            self._sides(frontier), budgets - frontier[_COST], capacity
        )
        if matches is None or blocks.filter_by_kind(state, "overflow"):
            return None
        frontier_idx, heads, weights = matches
        candidates = frontier[:, frontier_idx]
        candidates[_PREVIOUS] = candidates[_KEY] % self.span
        candidates[_KEY] += heads - candidates[_PREVIOUS]
        candidates[_COST] += weights
        candidates[_HOPS] += 1
        labels[_NEW], candidates[_NEW] = 0, 1
        combined = np.hstack([labels, candidates])
        return np.take(combined, blocks.argmin_by_key(*combined[:_BUDGET]), axis=1)

    def _go(self, block: int, labels: np.ndarray) -> list[blocks.Message]:
        """Request links for the frontier labels, and close searches whose frontier is empty."""
        starts, lengths = blocks.find_runs(labels[_KEY] // self.span)
        is_open = np.repeat(np.maximum.reduceat(labels[_NEW], starts), lengths) == 1
        frontier = labels[:, labels[_NEW] == 1]
        closed = labels[:, ~is_open]
        forward_labels = closed[:, self._sides(closed) % 2 == 0]
        return [
            (block, "open", labels[:, is_open]),
            (block, "closed", closed),
            *self._ask(block, "asked", frontier, frontier[_BUDGET] // 2),
            *self._ask(block, "across", forward_labels, forward_labels[_BUDGET]),
        ]

    def _ask(
        self, block: int, kind: str, labels: np.ndarray, budgets: np.ndarray
    ) -> list[blocks.Message]:
        sides = self._sides(labels)
        limits = budgets - labels[_COST]
        max_limit_idx = blocks.argmin_by_key(sides, -limits)
        requests = np.stack(
            [
                sides[max_limit_idx],
                limits[max_limit_idx],
                np.full(len(max_limit_idx), block),
            ]
        )
        is_hub = np.isin(requests[0], self.hubs)
        hub_requests = requests[:, is_hub]
        regular_requests = requests[:, ~is_hub]
        broadcasts = [
            (target_block, kind, hub_requests) for target_block in range(self.count)
        ]
        return [
            *blocks.build_messages(
                kind, regular_requests[0] % self.count, *regular_requests
            ),
            *broadcasts,
        ]

    def _sides(self, labels: np.ndarray) -> np.ndarray:
        start_side, vertex = np.divmod(labels[_KEY], self.span)
        return 2 * vertex + start_side % 2


def _overflow_message(rows: pa.Table) -> pa.Table:
    return blocks.pack_messages(
        (blocks.get_block_id(rows), "overflow", np.ones(1, np.int64))
    )
