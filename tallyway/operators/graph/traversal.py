"""Shared iteration loop for graph algorithms: join a state table to the links, aggregate, repeat.

The state has one row per ``node``, or per node and search, and an ``active`` flag on the rows that
have updates to propagate. A step reads its state only once, so several steps chain into one Spark
job and the state is checkpointed only after the last of them.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import cache
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyway.operators.graph.shortcuts import with_shortcuts
from tallyway.operators.skew import (
    find_hot_keys,
    salt_by_content,
    default_partition_count,
)
from tallyway.sources import scratch

Step = Callable[[DataFrame], DataFrame]

# Steps per checkpoint. Higher values save writes; lower values waste fewer steps after convergence.
STRIDE = 6
# Up to this many tasks per stage, adaptive partition coalescing brings no benefit.
SMALL_TASK_COUNT = 64


class Network:
    """Graph links prepared once for repeated joins. Use as a context manager.

    A small link table is broadcast. A larger one is partitioned and sorted by source vertex and
    cached, so that steps shuffle only the state. In that case a hub's links are salted into
    slices, and its state row is replicated to each slice.
    """

    def __init__(self, links: DataFrame):
        # Materialize the slice column, because Spark would drop a constant from the join keys.
        table = scratch.measure(links.withColumn("slice", F.lit(0)))
        self.links = table.rows.drop("slice")
        self.small, self.count = table.small, table.count
        self._outgoing = table.rows.withColumnRenamed("src", "node")
        self._hubs = None if table.small else find_hot_keys(self._outgoing, ["node"])
        if self._hubs is not None:
            self._outgoing = (
                self._outgoing.join(self._hubs, "node", "left")
                .withColumn("slice", salt_by_content(self._outgoing, "slices"))
                .drop("slices")
            )
        self._cached: dict[tuple[str, ...], DataFrame] = {}
        self._shortened: Network | None = None
        tasks = default_partition_count(links)
        disable_aqe = self.small and tasks <= SMALL_TASK_COUNT
        self._planner = (
            _non_adaptive_session(links.sparkSession, tasks) if disable_aqe else None
        )

    def __enter__(self) -> Network:
        return self

    def __exit__(self, *exc_info: object) -> None:
        for cached_df in self._cached.values():
            cached_df.unpersist()
        if self._shortened is not None:
            self._shortened.__exit__()

    @property
    def sliced(self) -> DataFrame:
        """The links with ``src`` renamed to ``node`` and a ``slice`` salt, 0 except for hubs."""
        return self._outgoing

    def shortened(self) -> Network:
        """Return the network with shortcuts added. It is built once and closed with this one."""
        if self._shortened is None:
            self._shortened = Network(with_shortcuts(self.links))
        return self._shortened

    def visit(self, state: DataFrame) -> DataFrame:
        """Emit each state row once with a null ``dst``, and each active row also once per out-link.

        All columns shared by the state and the links are join keys, so one network can hold a
        separate graph per search.
        """
        shared_columns = [
            name for name in self._outgoing.columns if name in state.columns
        ]
        slice_count_expr = "1"
        if self._hubs is not None:
            state, slice_count_expr = (
                state.join(self._hubs, "node", "left"),
                "coalesce(slices, 1)",
            )
        # No link has slice -1, so that copy of the row passes through the outer join unmatched.
        slice_ids_expr = f"sequence(-1, if(active, {slice_count_expr} - 1, -1))"
        replicated_state = state.selectExpr("*", f"explode({slice_ids_expr}) as slice")
        join_keys = (*shared_columns, "slice")
        joined = replicated_state.join(self._layout(join_keys), list(join_keys), "left")
        return joined.filter("slice < 0 or dst is not null")

    def advance(
        self, state: DataFrame, step: Step, num_steps: int, **totals: Column
    ) -> tuple[DataFrame, dict[str, Any]]:
        """Run ``num_steps`` steps and checkpoint. The totals include the ``active`` row count."""
        for _ in range(num_steps):
            state = step(state)
        return self.checkpoint(state, active=F.expr("count_if(active)"), **totals)

    def run(self, state: DataFrame, step: Step) -> DataFrame:
        """Iterate until no row is active."""
        totals = {"active": True}
        while totals["active"]:
            state, totals = self.advance(state, step, STRIDE)
        return state

    def checkpoint(
        self, state: DataFrame, **totals: Column
    ) -> tuple[DataFrame, dict[str, Any]]:
        """Materialize the state and return it with the named aggregates."""
        return scratch.checkpoint(state, self._planner, **totals)

    def _layout(self, join_keys: tuple[str, ...]) -> DataFrame:
        if self.small:
            return F.broadcast(self._outgoing)
        if join_keys not in self._cached:
            partitioned = self._outgoing.repartition(
                default_partition_count(self._outgoing), *join_keys
            )
            self._cached[join_keys] = partitioned.sortWithinPartitions(
                *join_keys
            ).persist()
            self._cached[join_keys].count()
        return self._cached[join_keys]


@cache
def _non_adaptive_session(spark: SparkSession, tasks: int) -> SparkSession:
    """Clone the session with adaptive query execution (AQE) disabled.

    With broadcast links and few tasks, AQE has nothing to optimize, and replanning after each
    stage takes as long as the stage itself.
    """
    settings = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.shuffle.partitions": str(tasks),
        "spark.sql.constraintPropagation.enabled": "false",
        "spark.sql.codegen.useIdInClassName": "false",
    }
    return scratch.clone_session(spark, settings)
