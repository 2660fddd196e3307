"""Community detection by Louvain modularity optimization (Blondel et al., 2008)."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyway.operators.graph.community_blocks import PackedLevel, packed_level
from tallyway.operators.graph.components import contract, resolve_leaders, label_groups
from tallyway.operators.graph.structure import undirected_links, vertices, with_reversed
from tallyway.operators.graph.traversal import Network
from tallyway.operators.skew import find_hot_keys, lookup, partition_count_for
from tallyway.sources import scratch
from tallyway.sources.scratch import MaterializedTable


def detect_communities(edges: DataFrame) -> DataFrame:
    """Return ``(node, community, community_size)``, ignoring direction, duplicates and weights."""
    links = undirected_links(edges).withColumn("weight", F.lit(1))
    leaders = vertices(edges).join(optimize_modularity(links), "node", "left")
    with_isolated = leaders.selectExpr(
        "node", "coalesce(leader, concat('alone:', node)) as leader"
    )
    return label_groups(with_isolated, "community")


def optimize_modularity(links: DataFrame, tolerance: float = 0.02) -> DataFrame:
    """Return ``(node, leader, degree)`` for undirected weighted links, each listed once.

    Each sweep moves vertices to the neighbouring community with the largest modularity gain. When
    the sweeps converge, the communities are contracted into the vertices of the next level. When
    the levels converge, a final refinement over the original vertices reassigns those that an early
    level misplaced. Convergence means a relative modularity gain of at most ``tolerance``.
    """
    input_links = scratch.measure(links, weight=F.sum("weight"))
    total_degree = float(2 * (input_links.totals["weight"] or 0) or 1)
    symmetric_links = with_reversed(input_links.rows).drop("backward")
    singletons = _singleton_communities(symmetric_links, total_degree)
    levels = []

    def coarsen(
        level: _RowLevel | PackedLevel, alone: MaterializedTable
    ) -> MaterializedTable | None:
        assignments, modularity = _run_local_moves(
            level, alone, total_degree, tolerance
        )
        levels.append(assignments.select("node", "leader"))
        if modularity - (alone.totals["modularity"] or 0.0) <= tolerance * abs(
            modularity
        ):
            return None
        contracted = level.contract(assignments).groupBy("src", "dst")
        return scratch.measure(contracted.agg(F.sum("weight").alias("weight")))

    with _open_level(symmetric_links, 2 * input_links.count, singletons) as base_level:
        coarse_links = coarsen(base_level, singletons)
        while coarse_links is not None:
            coarse_singletons = _singleton_communities(coarse_links.rows, total_degree)
            with _open_level(
                coarse_links.rows, coarse_links.count, coarse_singletons
            ) as level:
                coarse_links = coarsen(level, coarse_singletons)
        resolved = scratch.measure(
            singletons.rows.drop("leader").join(resolve_leaders(levels), "node")
        )
        refined, _ = _run_local_moves(base_level, resolved, total_degree, tolerance)
    return refined.rows.select("node", "leader", "degree")


@dataclass(frozen=True)
class _RowLevel:
    """One Louvain level, stored as one row per link."""

    links: DataFrame
    network: Network
    hubs: DataFrame | None

    def sweep(
        self, assignments: MaterializedTable, ends: float, seed: int
    ) -> MaterializedTable:
        return _sweep(self.network, self.hubs, assignments, ends, seed)

    def contract(self, assignments: MaterializedTable) -> DataFrame:
        return contract(self.links, assignments.select("node", "leader"))


@contextmanager
def _open_level(
    links: DataFrame, n_links: int, alone: MaterializedTable
) -> Iterator[_RowLevel | PackedLevel]:
    with packed_level(links, n_links, alone) as packed:
        if packed is not None:
            yield packed
            return
    with Network(links.filter("src != dst")) as network:
        yield _RowLevel(
            links,
            network,
            None if network.small else find_hot_keys(network.sliced, ["node"]),
        )


def _run_local_moves(
    level: _RowLevel | PackedLevel,
    assignments: MaterializedTable,
    ends: float,
    tolerance: float,
) -> tuple[MaterializedTable, float]:
    """Sweep until both directions converge; return the best assignment and its modularity."""
    # The best assignment is one of the three before the latest, so retain four.
    history = []
    scores = []
    storage = scratch.RollingScratchStorage(assignments.rows.sparkSession, keep=4)
    while len(scores) < 3 or scores[-1] - max(scores[:-2]) > tolerance * abs(
        scores[-1]
    ):
        history.append(assignments)
        with storage.turn():
            assignments = level.sweep(assignments, ends, seed=len(scores))
        scores.append(assignments.totals["before"] or 0.0)
    return history[scores.index(max(scores))], max(scores)


def _singleton_communities(links: DataFrame, ends: float) -> MaterializedTable:
    """Assign each vertex to its own community and compute the resulting modularity.

    ``ends`` is the total weighted degree of the graph (2m in the modularity formula).
    """
    return scratch.measure(
        links.groupBy("src")
        .agg(
            F.expr("double(sum(weight)) as degree"),
            F.expr("sum(if(src = dst, weight, 0)) as inside"),
            F.count("*").alias("n_links"),
        )
        .selectExpr("src as node", "src as leader", "degree", "inside", "n_links"),
        most_links=F.max("n_links"),
        modularity=F.sum(F.col("inside") / ends - F.pow(F.col("degree") / ends, 2)),
    )


def _sweep(
    network: Network,
    hubs: DataFrame | None,
    assignments: MaterializedTable,
    ends: float,
    seed: int,
) -> MaterializedTable:
    """Reassign all vertices in parallel. The ``before`` total is the modularity before the sweep.

    Communities are ordered randomly, with the order reversed on alternate sweeps, and a vertex may
    only move forward in that order. This prevents two vertices from swapping communities.

    Each vertex sends its community and that community's volume to its neighbours. These messages
    are the only per-link shuffle, and those sent to ``hubs`` are pre-aggregated before it.
    """
    volumes = scratch.measure(
        assignments.rows.groupBy("leader").agg(F.sum("degree").alias("volume"))
    )
    senders = lookup(assignments.rows.select("node", "leader"), volumes, ["leader"])
    all_messages = network.visit(senders.withColumn("active", F.lit(True))).selectExpr(
        "coalesce(dst, node) as node",
        "leader",
        "volume",
        "coalesce(weight, 0) as weight",
    )
    current = assignments.rows.selectExpr("node", "leader as home", "degree", "inside")
    is_ahead = F.xxhash64(F.lit(seed // 2), "leader") < F.xxhash64(
        F.lit(seed // 2), "home"
    )
    is_current = F.col("leader") == F.col("home")
    volume_without_node = F.expr("volume - if(leader = home, degree, 0)")
    gain = F.col("tie") - F.col("degree") * volume_without_node / ends
    modularity_term = F.expr(f"(tie + inside - degree * volume / {ends}d) / {ends}d")

    def choose_communities(messages: DataFrame, node_state: DataFrame) -> DataFrame:
        return (
            messages.groupBy("node", "leader")
            .agg(F.sum("weight").alias("tie"), F.max("volume").alias("volume"))
            .join(node_state, "node")
            .filter(is_current | (is_ahead if seed % 2 else ~is_ahead))
            .groupBy("node", "degree", "inside")
            .agg(
                F.max(F.struct(gain, "leader"))["leader"].alias("leader"),
                F.max(F.when(is_current, modularity_term)).alias("share"),
            )
        )

    non_hub_messages = (
        all_messages if hubs is None else all_messages.join(hubs, "node", "anti")
    )
    if not network.small:
        non_hub_messages = non_hub_messages.repartition(
            partition_count_for(all_messages, network.count), "node"
        )
    updated = choose_communities(non_hub_messages, current)
    if hubs is not None:
        hub_state = F.broadcast(current.join(hubs, "node", "semi"))
        updated = updated.unionByName(
            choose_communities(all_messages.join(hubs, "node", "semi"), hub_state)
        )
    return scratch.measure(updated, before=F.sum("share"))
