"""Block-partitioned Bellman-Ford for a small number of searches over a large graph.

Vertices are hash-partitioned into blocks. Each block stores its edges as one cached row of arrays
and its costs as another row, and sends its offers (candidate costs) as one row per destination
block. Each step therefore sorts, joins and groups a few thousand rows instead of every edge and
label.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyway.operators import blocks
from tallyway.operators.blocks import (
    MESSAGE_SCHEMA,
    INDEX_RANGE,
    BlockLayout,
    unpack_arrays,
)
from tallyway.operators.graph.traversal import STRIDE, Network
from tallyway.sources import scratch

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Below this edge count, the overhead of packing outweighs the savings.
MIN_LINKS = 200_000
# Costs are stored densely, one per vertex and search, so this only scales to a few searches.
MAX_SEARCHES = 64
# A search that hasn't converged by this limit needs shortcut edges or has hit a negative cycle.
MAX_STRIDES = 20
# Approximate per-block limits on edges, and on offers per step across all searches.
BLOCK_LINKS, BLOCK_OFFERS = 400_000, 2_000_000
# Maximum number of blocks processed by one task.
BLOCKS_PER_TASK = 4

UNREACHED = 2**63 - 1
_ARRAYS = ("vertices", "slices", "offsets", "targets", "slots", "weights")
_GRAPH = ", ".join(["block int, size bigint", *(f"{name} binary" for name in _ARRAYS)])

# Takes a block's messages and returns the selected cell indices with a value for each.
SelectorFn = Callable[[pa.Table], tuple[np.ndarray, np.ndarray]]


class RelaxationResult(NamedTuple):
    """Labels without the ``active`` column. Unless ``final``, any of them may still be active."""

    labels: DataFrame
    final: bool


@dataclass(frozen=True)
class BlockSearchResult:
    """Search state after relaxation. A *cell* is one (vertex, search) pair within a block.

    A 'costs' message holds one value per cell. ``names`` maps each node and slice to its
    ``vertex`` hash and ``block``, and ``searches`` maps each search to its ID.
    """

    graph: BlockLayout
    steps: BlockSearchKernel
    names: DataFrame
    searches: DataFrame
    keys: Sequence[str]
    costs: DataFrame
    final: bool

    def labels(self, only: DataFrame | None = None) -> DataFrame:
        """Return ``(node, *keys, cost, address)`` for the reached cells."""
        return (
            self.named(self.costs, _get_reached_cells, "0L as cost", only)
            .filter("slice = 0")
            .drop("slice")
        )

    def named(
        self,
        sent: DataFrame,
        selector: SelectorFn,
        value_sql: str,
        only: DataFrame | None = None,
    ) -> DataFrame:
        """Return ``(node, *keys, value, address, slice)`` for the cells picked by ``selector``.

        ``value_sql`` is a constant SQL expression that defines the value column's name and type.
        If ``only`` is given, the result is restricted to its nodes.
        """
        vertices, n_searches = (
            self.names.withColumn("wanted", F.lit(False)),
            self.steps.searches,
        )
        graph_keys = [key for key in self.keys if key in vertices.columns]
        if has_filter := only is not None:
            requested = only.selectExpr(
                "node", *graph_keys, "0 as slice", "true as wanted"
            ).distinct()
            vertices = vertices.unionByName(
                _assign_blocks(requested, graph_keys, self.steps.count)
            )
        template = vertices.selectExpr(
            "node", *graph_keys, "slice", "0L search", "0L address", value_sql
        )
        columns = template.columns

        def decode_cells(rows: pa.Table, vertex_rows: pa.Table) -> pa.Table:
            cells, values = selector(rows)
            block_vertices = vertex_rows.filter(
                pc.invert(vertex_rows["wanted"])
            ).sort_by("vertex")
            if has_filter:
                requested_ids = (
                    vertex_rows["vertex"].filter(vertex_rows["wanted"]).to_numpy()
                )
                mask = np.isin(block_vertices["vertex"].to_numpy(), requested_ids)[
                    cells // n_searches
                ]
                cells, values = cells[mask], values[mask]
            node_columns = (
                block_vertices.select(columns[:-3]).take(cells // n_searches).columns
            )
            addresses = blocks.get_block_id(vertex_rows) * INDEX_RANGE + cells
            return pa.table(
                [*node_columns, cells % n_searches, addresses, values], columns
            )

        tasks = self.graph.tasks
        cogrouped = blocks.group_by_block(sent, tasks).cogroup(
            blocks.group_by_block(vertices, tasks)
        )
        cells = cogrouped.applyInArrow(decode_cells, template.schema)
        with_keys = cells.join(F.broadcast(self.searches), "search").select(
            "*", "own.*"
        )
        return with_keys.select("node", *self.keys, columns[-1], "address", "slice")


def relax(
    network: Network,
    labels: DataFrame,
    keys: Sequence[str],
    weight: str = "weight",
    only: DataFrame | None = None,
) -> RelaxationResult | None:
    """Run ``searching`` and return its labels. ``only`` filters the nodes if it converged."""
    with searching(network, labels, keys, weight) as result:
        if result is None:
            return None
        relaxed = result.labels(only if result.final else None).drop("address")
        return RelaxationResult(scratch.save(relaxed), result.final)


@contextmanager
def searching(
    network: Network, labels: DataFrame, keys: Sequence[str], weight: str = "weight"
) -> Iterator[BlockSearchResult | None]:
    """Relax ``(node, *keys, cost, active)`` labels for up to ``MAX_STRIDES * STRIDE`` steps.

    ``weight`` is a SQL expression for the edge cost. The edges stay cached until the context exits.

    Yields None if block search does not apply: the graph is too small, there are too many
    searches, a cost might not fit in a 64-bit integer, or two vertex hashes collide.
    """
    with ExitStack() as stack:
        yield _run_block_search(network, labels, keys, weight, stack)


def _run_block_search(
    network: Network,
    labels: DataFrame,
    keys: Sequence[str],
    weight: str,
    stack: ExitStack,
) -> BlockSearchResult | None:
    if network.count < MIN_LINKS or dict(labels.dtypes)["cost"] != "bigint":
        return None
    # Keys that are also edge columns identify separate graphs, so they are part of the vertex ID.
    graph_keys = [key for key in keys if key in network.links.columns]
    search_keys = [key for key in keys if key not in graph_keys]
    starts = scratch.measure(labels, largest=_max_integer_magnitude("cost"))
    max_weight = (
        network.links.select(_max_integer_magnitude(f"({weight})")).first()[0] or 0
    )
    if (
        not starts.count
        or starts.totals["largest"] + MAX_STRIDES * STRIDE * max_weight >= 2**62
    ):
        return None
    distinct_searches = starts.rows.select(
        F.struct(F.lit(0), *search_keys).alias("own")
    ).distinct()
    searches = scratch.measure(
        distinct_searches.limit(MAX_SEARCHES + 1)
        .agg(F.sort_array(F.collect_list("own")).alias("all"))
        .selectExpr("posexplode(all) as (search, own)")
    )
    if searches.count > MAX_SEARCHES:
        return None

    links = network.sliced.dropna()
    min_blocks = network.count / min(BLOCK_LINKS, BLOCK_OFFERS / searches.count)
    tasks = blocks.choose_block_count(links, min_blocks / BLOCKS_PER_TASK)
    kernel = BlockSearchKernel(tasks * math.ceil(min_blocks / tasks), searches.count)

    seeds = starts.rows.withColumns(
        {"slice": F.lit(0), "own": F.struct(F.lit(0), *search_keys)}
    )
    endpoints_sql = (
        "struct(node, slice), struct(node, 0 as slice), struct(dst as node, 0 as slice)"
    )
    endpoints = links.selectExpr(f"inline(array({endpoints_sql}))", *graph_keys)
    vertices = scratch.measure(
        endpoints.union(seeds.select(*endpoints.columns)).distinct()
    )
    # Each extra slice of a high-degree node is a separate vertex, reached by a zero-cost edge.
    slices = vertices.rows.filter("slice > 0")
    slice_edges = slices.withColumn(
        "target", F.xxhash64("node", "slice", *graph_keys)
    ).withColumns({"slice": F.lit(0), "price": F.lit(0)})
    edges = (
        links.withColumn("target", F.xxhash64("dst", F.lit(0), *graph_keys))
        .withColumn("price", F.expr(f"bigint({weight})"))
        .unionByName(slice_edges, allowMissingColumns=True)
        .unionByName(vertices.rows, allowMissingColumns=True)
    )
    edges = _assign_blocks(edges, graph_keys, kernel.count).select(
        "block", "vertex", "slice", "target", "price"
    )
    packed = blocks.group_by_block(edges, tasks).applyInArrow(
        lambda rows: kernel.pack_links(rows), _GRAPH
    )
    graph = stack.enter_context(blocks.laid_out(packed, tasks))
    if graph.rows.agg(F.sum("size")).first()[0] != vertices.count:
        return None

    state = (
        _assign_blocks(
            seeds.join(F.broadcast(searches.rows), "own"), graph_keys, kernel.count
        )
        .selectExpr(
            "block", "if(active, 'offered', 'known') kind", "vertex", "search", "cost"
        )
        .groupBy("block", "kind")
        .applyInArrow(_pack_labels, MESSAGE_SCHEMA)
    )
    for _ in range(MAX_STRIDES):
        for _ in range(STRIDE):
            state = graph.meet(state, kernel.step)
        state, totals = scratch.checkpoint(
            state, offers=F.expr("count_if(kind = 'offered')")
        )
        if not totals["offers"]:
            break
    vertex_blocks = _assign_blocks(vertices.rows, graph_keys, kernel.count)
    costs = state.filter("kind = 'costs'")
    return BlockSearchResult(
        graph, kernel, vertex_blocks, searches.rows, keys, costs, not totals["offers"]
    )


@dataclass(frozen=True)
class BlockSearchKernel:
    """Per-block search operations that run on the executors.

    'known' and 'offered' messages hold three arrays: vertex hashes, search IDs and costs.
    """

    count: int
    searches: int

    def pack_links(self, rows: pa.Table) -> pa.Table:
        """Pack edges in CSR format. An edge's slot is its index into the distinct ``targets``."""
        hashes = rows["vertex"].to_numpy()
        (vertices,) = blocks.sum_by_key(hashes)
        links = rows.drop_null()
        links = links.take(np.argsort(links["vertex"].to_numpy()))
        offsets = np.append(
            np.searchsorted(links["vertex"].to_numpy(), vertices), links.num_rows
        )
        targets, slots = np.unique(links["target"].to_numpy(), return_inverse=True)
        block_order = np.argsort(targets % self.count, kind="stable")
        return blocks.pack_row(
            blocks.get_block_id(rows),
            size=len(vertices),
            vertices=vertices,
            slices=np.searchsorted(
                vertices, np.unique(hashes[rows["slice"].to_numpy() > 0])
            ),
            offsets=offsets.astype(np.int32),
            targets=targets[block_order],
            slots=np.argsort(block_order)[slots].astype(np.int32),
            weights=links["price"].to_numpy(),
        )

    def step(self, state: pa.Table, graph: pa.Table) -> pa.Table:
        """Apply the offers that lower a cost, then send the best new offer to each successor."""
        previous = self._lower(
            self.costs(state, graph), graph, blocks.unpack_messages(state, "known", 3)
        )
        costs = self._lower(
            previous.copy(), graph, blocks.unpack_messages(state, "offered", 3)
        )
        _, offers = self.best_offers(graph, costs, np.flatnonzero(costs < previous))
        return blocks.pack_messages(
            (blocks.get_block_id(graph), "costs", costs), *self.offered(offers)
        )

    def costs(self, state: pa.Table, graph: pa.Table) -> np.ndarray:
        """Return a copy of the block's costs, or all ``UNREACHED`` if none are stored yet."""
        (stored,), n_vertices = (
            blocks.unpack_messages(state, "costs", 1),
            graph["size"][0].as_py(),
        )
        return stored if len(stored) else np.full(n_vertices * self.searches, UNREACHED)

    def cells(
        self, graph: pa.Table, vertex: np.ndarray, search: np.ndarray
    ) -> np.ndarray:
        """Return the cell index of each (vertex, search) pair in this block."""
        return (
            np.searchsorted(unpack_arrays(graph["vertices"]), vertex) * self.searches
            + search
        )

    def follow(
        self, graph: pa.Table, costs: np.ndarray, cells: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the source cell, *port* and candidate cost for each outgoing edge of ``cells``.

        A port is the index of one (target, search) pair within the block.
        """
        offsets, slots = (
            unpack_arrays(graph[name], np.int32) for name in ("offsets", "slots")
        )
        vertex, search = np.divmod(cells, self.searches)
        src_idx, edge_idx = blocks.expand_ranges(offsets[vertex], offsets[vertex + 1])
        ports = slots[edge_idx].astype(np.int64) * self.searches + search[src_idx]
        return (
            cells[src_idx],
            ports,
            costs[cells][src_idx] + unpack_arrays(graph["weights"])[edge_idx],
        )

    def best_offers(
        self, graph: pa.Table, costs: np.ndarray, cells: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ports reached from ``cells``, and each one's vertex, search and best cost."""
        _, ports, candidate_costs = self.follow(graph, costs, cells)
        targets = unpack_arrays(graph["targets"])
        min_costs = np.full(
            len(targets) * self.searches if len(ports) else 0, UNREACHED
        )
        np.minimum.at(min_costs, ports, candidate_costs)
        reached_ports = np.flatnonzero(min_costs < UNREACHED)
        slot, search = np.divmod(reached_ports, self.searches)
        return reached_ports, np.stack(
            [targets[slot], search, min_costs[reached_ports]]
        )

    def offered(self, offers: np.ndarray) -> list[blocks.Message]:
        """Build one message per destination block. ``offers`` must be sorted by port."""
        block_ids = offers[0] % self.count
        return [
            (int(block_ids[run.start]), "offered", offers[:, run])
            for run in blocks.run_slices(block_ids)
        ]

    def _lower(
        self, costs: np.ndarray, graph: pa.Table, sent: np.ndarray
    ) -> np.ndarray:
        vertex, search, cost = sent
        np.minimum.at(costs, self.cells(graph, vertex, search), cost)
        return costs


def _assign_blocks(rows: DataFrame, graph_keys: Sequence[str], count: int) -> DataFrame:
    hashed = rows.withColumn("vertex", F.xxhash64("node", "slice", *graph_keys))
    return hashed.withColumn("block", blocks.block_id_for("vertex", count))


def _max_integer_magnitude(column: str) -> Column:
    """Return the column's maximum absolute value, or infinity if any value is not an integer."""
    return F.expr(f"max(if({column} % 1 = 0, abs(double({column})), double('inf')))")


def _pack_labels(rows: pa.Table) -> pa.Table:
    payload = np.stack([rows[name].to_numpy() for name in ("vertex", "search", "cost")])
    return blocks.pack_messages(
        (blocks.get_block_id(rows), rows["kind"][0].as_py(), payload)
    )


def _get_reached_cells(state: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    (costs,) = blocks.unpack_messages(state, "costs", 1)
    cells = np.flatnonzero(costs < UNREACHED)
    return cells, costs[cells]
