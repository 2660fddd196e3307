"""PageRank."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyway.operators.graph.structure import cheapest_links, vertices
from tallyway.operators.graph.traversal import STRIDE, Network
from tallyway.operators.skew import lookup
from tallyway.sources import scratch


def pagerank(
    edges: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """``(node, score)`` after exactly ``iterations`` steps from equal scores, ignoring weights.

    Dead ends pass their score to all vertices. Done directly, that needs a global sum, and so a
    job, per step. But all that is handed out evenly moves on just as the starting scores did. So
    one unit per vertex is pushed through the links, several steps per job, and the score is a
    weighted sum of the ``wave`` that a vertex saw in each step.
    """
    links = cheapest_links(edges).drop("weight")
    successors = links.groupBy("src").agg((damping / F.count("*")).alias("share"))
    units = vertices(edges).selectExpr("node", "1d as wave0")
    state, totals = scratch.checkpoint(units, n=F.count("*"))
    mass = [totals["n"]]
    stretches = [(state, range(1))]
    with Network(lookup(links, successors, ["src"])) as network:
        for first in range(1, iterations + 1, STRIDE):
            steps = range(first, min(first + STRIDE, iterations + 1))
            for step in steps:
                state = _propagate_scores(network, state, step, keep=range(first, step))
            sums = {f"wave{step}": F.sum(f"wave{step}") for step in steps}
            state, totals = network.checkpoint(state, **sums)
            mass += [totals[name] or 0.0 for name in sums]
            stretches.append((state, steps))
    handouts = _compute_teleport_terms(mass)
    parts = []
    for waves, steps in stretches:
        part = sum(F.col(f"wave{step}") * handouts[iterations - step] for step in steps)
        parts.append(waves.select("node", part.alias("part")))
    return (
        reduce(DataFrame.unionByName, parts)
        .groupBy("node")
        .agg(F.sum("part").alias("score"))
    )


def _propagate_scores(
    network: Network, state: DataFrame, step: int, keep: range
) -> DataFrame:
    kept = (F.expr(f"sum(if(dst is null, wave{s}, 0)) as wave{s}") for s in keep)
    return (
        network.visit(state.selectExpr("*", "true as active"))
        .groupBy(F.expr("coalesce(dst, node) as node"))
        .agg(*kept, F.expr(f"sum(wave{step - 1} * coalesce(share, 0)) as wave{step}"))
    )


def _compute_teleport_terms(mass: list[float]) -> list[float]:
    """What each step hands to every vertex: whatever brings the sum of the scores back to 1."""
    handouts: list[float] = []
    for step in range(len(mass)):
        carried = sum(
            amount * mass[step - earlier] for earlier, amount in enumerate(handouts)
        )
        handouts.append((1 - carried) / max(mass[0], 1))
    return handouts
