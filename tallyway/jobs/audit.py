"""Audit the routes in a published report against the current graph."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyway.operators.graph.paths import best_routes
from tallyway.operators.graph.search import search, single_vertex, start_labels
from tallyway.operators.graph.structure import cheapest_links, drop_incomplete_edges
from tallyway.operators.skew import lookup
from tallyway.sources import files, scratch

AUDIT_STATUSES = "broken", "beaten", "mispriced", "ok"


def publish_routes(edges_df: DataFrame, source: str, report_dir: str) -> None:
    """Write ``(node, cost, hops, path)`` for ``source`` and every node reachable from it."""
    spark = edges_df.sparkSession
    with files.publishing(spark, report_dir) as staging_dir, scratch.scope(spark):
        links_df = cheapest_links(drop_incomplete_edges(edges_df))
        best_routes(
            links_df, single_vertex(spark, source), ties_from_start=True
        ).write.parquet(staging_dir)


def audit_routes(
    edges_df: DataFrame, report_dir: str, output_dir: str
) -> dict[str, int]:
    """Assign each route the first matching status in ``AUDIT_STATUSES`` and return the counts.

    A route is ``broken`` if one of its edges no longer exists, ``beaten`` if a cheaper route now
    exists, and ``mispriced`` if its cost has changed. Writes the tables ``verdicts`` (all routes)
    and ``faults`` (routes that are not ``ok``, with their paths) to ``output_dir``, along with the
    counts in ``summary.json``.
    """
    spark = edges_df.sparkSession
    report_df = spark.read.parquet(report_dir)
    with files.publishing(spark, output_dir) as staging_dir, scratch.scope(spark):
        links = scratch.measure(cheapest_links(drop_incomplete_edges(edges_df)))
        best_costs_df = search(
            links.rows, start_labels(report_df.filter("hops = 0").select("node"))
        )
        route_edges_df = report_df.selectExpr(
            "node", "slice(path, 1, hops) as src", "slice(path, 2, hops) as dst"
        ).selectExpr("node", "inline(arrays_zip(src, dst))")
        current_cost = F.expr(
            "if(count(weight) = count(*), sum(weight), null) as current_cost"
        )
        current_costs_df = (
            lookup(route_edges_df, links, ["src", "dst"], "left")
            .groupBy("node")
            .agg(current_cost)
        )
        status_expr = """case
            when current_cost is null then 'broken'
            when best_cost < current_cost then 'beaten'
            when current_cost != cost then 'mispriced'
            else 'ok'
        end as verdict"""
        audited = scratch.measure(
            report_df.join(current_costs_df, "node")
            .join(best_costs_df.selectExpr("node", "cost as best_cost"), "node", "left")
            .selectExpr(
                "node", "cost as reported_cost", "current_cost", status_expr, "path"
            ),
            **{
                status: F.count_if(F.col("verdict") == status)
                for status in AUDIT_STATUSES
            },
        )
        audited.rows.drop("path").write.parquet(f"{staging_dir}/verdicts")
        audited.rows.filter("verdict != 'ok'").write.parquet(f"{staging_dir}/faults")
        files.write_note(
            spark, f"{staging_dir}/summary.json", json.dumps(audited.totals)
        )
    return audited.totals
