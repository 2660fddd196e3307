"""Shortest-path search using Bellman-Ford relaxation, where only improved vertices send messages.

The state holds one label per reached vertex. A label has a ``cost``, and optionally ``previous``
(its predecessor), ``hops`` and a ``path``. The minimum label is kept, ordered by cost, then hops,
then vertex sequence. Results are therefore independent of partitioning, and zero-weight cycles are
never entered. Tracking paths makes message size proportional to path length, so whole-graph
searches omit them and leave path reconstruction to ``paths``. Such a search switches to
``shortcuts`` if it runs long. On a large graph, it starts with the ``blockwise`` implementation.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from itertools import chain, repeat
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyway.operators.graph import blockwise
from tallyway.operators.graph.traversal import STRIDE, Network, Step
from tallyway.operators.skew import default_partition_count
from tallyway.sources import scratch

# A label only replaces an earlier one at the same vertex if it is cheaper, so a best path that
# visits a vertex twice must contain a negative cycle.
LOOPS = "size(array_distinct(path)) < size(path)"

# A cost-only search starts tracking paths after this many strides, to detect negative cycles.
STRIDES_BEFORE_WATCHING = 6
# After this many strides, a search has done about as much work as it takes to build shortcuts.
STRIDES_BEFORE_SHORTCUTS = 7

# Searches end in a long tail of steps that update few labels. Inactive labels are moved out of the
# working set once they reach both this count and this ratio to active labels.
MIN_RESTING = 50_000
RESTING_PER_ACTIVE = 4


class NegativeCycleError(ValueError):
    """The search reached a cycle of negative total weight, so there is no shortest path."""


class SearchState(NamedTuple):
    """Checkpointed labels with active and idle counts. The labels are final when none is active."""

    labels: DataFrame
    active: int
    idle: int


def single_vertex(spark: SparkSession, node: str) -> DataFrame:
    """Return a single-row DataFrame containing ``node``."""
    return spark.createDataFrame(pa.table({"node": [node]}))


def start_labels(starts: DataFrame, paths: bool = False) -> DataFrame:
    """Create active, zero-cost labels from rows with a ``node`` and any search key columns."""
    # Without a repartition, Spark keeps a single-partition search there however large it grows.
    labels = starts.repartition("node").selectExpr("*", "0L as cost", "true as active")
    return _init_path_columns(labels) if paths else labels


@dataclass(frozen=True)
class Search:
    """A batch of shortest-path searches that run together over one network.

    ``keys`` are the label columns that identify each search. ``carried`` columns are propagated
    with a label and break ties on cost. ``admit`` is a predicate on a label and an edge that must
    hold for the edge to be traversed. ``rekey`` maps a key to its new value after a traversal.

    Set ``many`` if there are enough searches to keep all tasks busy. If the network is small enough
    to broadcast, each search then stays in one partition and steps need no shuffle.
    """

    network: Network
    keys: Sequence[str] = ()
    carried: Sequence[str] = ()
    admit: Column | None = None
    rekey: Mapping[str, Column] = field(default_factory=dict)
    many: bool = False

    def step(self, labels: DataFrame) -> DataFrame:
        """Relax the outgoing edges of all active labels. Improved labels form the new active set."""
        visits = self.network.visit(labels)
        if self.admit is not None:
            visits = visits.filter(F.col("dst").isNull() | self.admit)
        for key, new_value in self.rekey.items():
            visits = visits.withColumn(
                key, F.when(F.isnull("dst"), F.col(key)).otherwise(new_value)
            )
        by_vertex = visits.groupBy(F.expr("coalesce(dst, node) as node"), *self.keys)
        fields = ["cost + coalesce(weight, 0) as cost", *self.carried]
        path_segment = "via" if "via" in visits.columns else "array(dst)"
        if "hops" in labels.columns:
            fields.append(f"if(dst is null, hops, hops + size({path_segment})) as hops")
        if "path" in labels.columns:
            fields.append(
                f"if(dst is null, path, concat(path, {path_segment})) as path"
            )
        fields.append("dst is not null as active")
        if "previous" in labels.columns:
            fields.append("if(dst is null, previous, node) as previous")
        if len(fields) == 2:
            # A numeric min can use a hash aggregate, whereas a struct min needs a sort aggregate.
            min_cost = "min(cost + coalesce(weight, 0))"
            is_improved = f"not ({min_cost} <=> min(if(dst is null, cost, null)))"
            return by_vertex.agg(
                F.expr(f"{min_cost} as cost"), F.expr(f"{is_improved} as active")
            )
        min_label = f"min(struct({', '.join(fields)})) as label"
        return by_vertex.agg(F.expr(min_label)).select("node", *self.keys, "label.*")

    def advance(
        self, labels: DataFrame, steps: int, inactive_labels: DataFrame | None = None
    ) -> SearchState:
        """Run ``steps`` steps and checkpoint. New labels must also improve on ``inactive_labels``."""
        if self.many and self.network.small:
            labels = labels.repartition(default_partition_count(labels), *self.keys)
        has_cycle = LOOPS if "path" in labels.columns else "false"
        labels, totals = self.network.advance(
            labels,
            (
                self.step
                if inactive_labels is None
                else self._step_against(inactive_labels)
            ),
            steps,
            idle=F.expr("count_if(not active)"),
            looping=F.expr(f"min(if({has_cycle}, node, null))"),
        )
        if totals["looping"] is not None:
            raise NegativeCycleError(
                f"a negative cycle lies on the way to {totals['looping']!r}"
            )
        return SearchState(labels, totals["active"], totals["idle"])

    def run(
        self,
        labels: DataFrame,
        first_stride: int = STRIDE,
        only: DataFrame | None = None,
    ) -> DataFrame:
        """Relax edges until convergence, with no iteration limit, and return the final labels.

        ``only`` lists the nodes whose labels are needed, with any key columns that the edges also
        have. It doesn't change the search, but other labels may be omitted from the result.
        """
        columns = [name for name in labels.columns if name != "active"]
        can_use_shortcuts = self.admit is None and {"hops", "previous"}.isdisjoint(
            columns
        )
        is_cost_only = (
            can_use_shortcuts
            and not self.rekey
            and set(columns) == {"node", *self.keys, "cost"}
        )
        if is_cost_only and (
            relaxed := blockwise.relax(self.network, labels, self.keys, only=only)
        ):
            if relaxed.final:
                return relaxed.labels.select(*columns)
            labels = relaxed.labels.withColumn("active", F.lit(True))
        inactive_labels, current_search = None, self
        for stride_count, steps in enumerate(chain([first_stride], repeat(STRIDE)), 1):
            labels, active_count, idle_count = current_search.advance(
                labels, steps, inactive_labels
            )
            if active_count == 0:
                break
            if idle_count >= max(MIN_RESTING, RESTING_PER_ACTIVE * active_count):
                merged_labels = self._overlay(inactive_labels, labels.select(*columns))
                inactive_labels = (
                    merged_labels
                    if inactive_labels is None
                    else scratch.save(merged_labels)
                )
                labels = labels.filter("active")
            if stride_count == STRIDES_BEFORE_WATCHING:
                labels = self.watch(labels)
            if stride_count == STRIDES_BEFORE_SHORTCUTS and can_use_shortcuts:
                current_search = replace(self, network=self.network.shortened())
        return self._overlay(inactive_labels, labels.select(*columns))

    def watch(self, labels: DataFrame) -> DataFrame:
        """Start tracking paths if a negative cycle could otherwise go undetected."""
        is_safe = (
            "path" in labels.columns
            or self.network.links.filter("weight < 0").isEmpty()
        )
        return labels if is_safe else _init_path_columns(labels)

    def _step_against(self, inactive_labels: DataFrame) -> Step:
        join_keys = ["node", *self.keys]
        rank_columns = [
            name
            for name in ("cost", *self.carried, "hops")
            if name in inactive_labels.columns
        ]
        # With shortcuts, paths with equal hop counts can arrive in different steps.
        rank_columns += ["path"] if "via" in self.network.links.columns else []
        rank_expr = f"struct({', '.join(rank_columns)})"
        best_known = inactive_labels.selectExpr(*join_keys, f"{rank_expr} as to_beat")

        def step(labels: DataFrame) -> DataFrame:
            joined = self.step(labels).join(best_known, join_keys, "left")
            return joined.filter(
                f"not active or coalesce({rank_expr} < to_beat, true)"
            ).drop("to_beat")

        return step

    def _overlay(self, existing: DataFrame | None, updates: DataFrame) -> DataFrame:
        if existing is None:
            return updates
        return updates.unionByName(existing.join(updates, ["node", *self.keys], "anti"))


def search(links: DataFrame, labels: DataFrame, **options) -> DataFrame:
    """Run a ``Search`` with the given options over a temporary ``Network`` built from ``links``."""
    with Network(links) as network:
        return Search(network, **options).run(labels)


def search_on(links: DataFrame, labels: DataFrame, senders: DataFrame) -> DataFrame:
    """Resume a search from converged labels, reactivating only those of the ``senders``.

    The first stride has no steps, so inactive labels leave the working set before being shuffled.
    """
    active_nodes = senders.select("node", F.lit(True).alias("active")).distinct()
    initial_labels = labels.join(active_nodes, "node", "left").fillna({"active": False})
    with Network(links) as network:
        return Search(network).run(initial_labels, first_stride=0)


def _init_path_columns(labels: DataFrame) -> DataFrame:
    return labels.selectExpr("*", "0 as hops", "array(node) as path")
