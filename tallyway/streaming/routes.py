"""Incremental single-source shortest paths over a stream of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyway.operators.graph.search import search_on, single_vertex
from tallyway.operators.graph.structure import cheapest_links
from tallyway.operators.skew import lookup
from tallyway.sources import records, scratch
from tallyway.sources.scratch import MaterializedTable
from tallyway.sources.store import RANGES
from tallyway.streaming.base import StreamJob

# Maximum relaxation steps using per-vertex edge lookups before falling back to the full graph.
LOCAL_STEPS = 4


def _min_cost_per_node(costs: DataFrame) -> DataFrame:
    return costs.groupBy("node").agg(F.min("cost").alias("cost"))


class RouteCosts(StreamJob):
    """Maintain shortest-path ``(node, cost)`` rows from a source, given ``src,dst,weight`` lines.

    New edges can only lower costs. A batch that affects few vertices reads and writes only their
    rows. If updates propagate further, the search continues over the full graph. Rejected lines
    are written to the ``quarantine`` table.
    """

    table = "costs"
    schema = "node string, cost bigint"
    merges = {"links": cheapest_links, "costs": _min_cost_per_node}
    orders = {"links": "xxhash64(src)", "costs": "xxhash64(node)"}

    def __init__(self, spark: SparkSession, folder: str, source: str):
        super().__init__(spark, folder)
        self.source = source
        self.store.pin(source=source)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return records.parse_edges(stream_df)

    def apply(self, batch_df: DataFrame, batch_id: str) -> None:
        new_edges_df = self.keep(cheapest_links(records.get_accepted_rows(batch_df)))
        tables = {
            "links": new_edges_df,
            "quarantine": records.get_rejected_rows(batch_df),
        }
        cost_updates_df, frontier = self._lower_locally(new_edges_df)
        if not frontier.count:
            self.store.commit(
                batch_id, add={**tables, "costs": _min_cost_per_node(cost_updates_df)}
            )
            return
        edges_df = self.store.read_unmerged(
            "links", empty=new_edges_df.schema
        ).unionByName(new_edges_df)
        known_costs_df = _min_cost_per_node(
            self.store.read_unmerged("costs", self.schema).unionByName(cost_updates_df)
        )
        costs_df = search_on(edges_df, known_costs_df, frontier.rows)
        self.store.commit(batch_id, add=tables, replace={"costs": costs_df})

    def result(self) -> DataFrame:
        return super().result().filter(F.col("node") != self.source)

    def _lower_locally(
        self, new_edges_df: DataFrame
    ) -> tuple[DataFrame, MaterializedTable]:
        """Relax edges for up to ``LOCAL_STEPS`` steps and return the cost updates and frontier."""
        cost_updates_df = single_vertex(self.spark, self.source).selectExpr(
            "node", "0L as cost"
        )
        edges_df = new_edges_df
        src_costs_df = self._costs_of(
            new_edges_df.selectExpr("src as node"), cost_updates_df
        )
        for _ in range(LOCAL_STEPS):
            out_edges_df = lookup(edges_df, src_costs_df.toDF("src", "cost"), ["src"])
            candidates_df = scratch.save(
                _min_cost_per_node(
                    out_edges_df.selectExpr("dst as node", "cost + weight as cost")
                )
            )
            known_costs_df = self._costs_of(candidates_df, cost_updates_df).toDF(
                "node", "known"
            )
            improved_df = candidates_df.join(known_costs_df, "node", "left").filter(
                "known is null or cost < known"
            )
            frontier = scratch.measure(improved_df.drop("known"))
            cost_updates_df = cost_updates_df.unionByName(frontier.rows)
            src_costs_df = frontier.rows
            if not 0 < frontier.count <= RANGES:
                break
            src_nodes_df = src_costs_df.selectExpr("node as src")
            edges_df = self.store.read_near(
                "links", src_nodes_df, new_edges_df.schema
            ).unionByName(new_edges_df)
        return cost_updates_df, frontier

    def _costs_of(self, nodes_df: DataFrame, cost_updates_df: DataFrame) -> DataFrame:
        costs_df = self.store.read_near("costs", nodes_df, self.schema).unionByName(
            cost_updates_df
        )
        return _min_cost_per_node(
            costs_df.join(nodes_df.select("node").distinct(), "node", "semi")
        )
