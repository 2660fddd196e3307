"""Shortest-path jobs: a batch report, a resumable search and an incrementally updated table."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession

from tallyway.functions.fields import render_template
from tallyway.jobs.output import screened_output
from tallyway.operators.graph import changes as link_changes
from tallyway.operators.graph import paths, routes
from tallyway.operators.graph.enumeration import cheapest_within_max_hops
from tallyway.operators.graph.search import (
    STRIDES_BEFORE_SHORTCUTS,
    STRIDES_BEFORE_WATCHING,
    Search,
    single_vertex,
    start_labels,
)
from tallyway.operators.graph.structure import cheapest_links, destinations, vertices
from tallyway.operators.graph.traversal import STRIDE, Network
from tallyway.operators.merging import latest_by
from tallyway.operators.skew import lookup
from tallyway.sources import records, scratch
from tallyway.sources.joined import write_one_file
from tallyway.sources.lines import read_lines, write_lines
from tallyway.sources.store import INITIAL_LOAD, TableStore

# A resumable search checkpoints its labels after this many steps.
STEPS_PER_COMMIT = 2 * STRIDE

_EDGE_KEY = ["src", "dst"]
_deduplicate_edges = latest_by(_EDGE_KEY, ["changed_at", "change_id"])


def shortest_paths(
    spark: SparkSession,
    source: str,
    input_path: str,
    output_dir: str,
    *,
    strict: bool = False,
    many_files: bool = False,
    exhaustive: bool = False,
) -> None:
    """Write the shortest path from a source to every other vertex in ``src,dst,weight`` files.

    Output lines are ``node,cost,path`` by ascending cost, then ``node,-1,`` for unreachable
    vertices. They are sorted and written in parallel, and the part files are concatenated into one
    unless ``many_files`` is set.

    A reachable negative cycle fails the job. ``exhaustive`` instead finds the cheapest simple path,
    which is always defined but takes exponential time when many such cycles overlap.
    """
    parsed = records.parse_edges(read_lines(spark, input_path))
    with screened_output(parsed, output_dir, strict) as (edges, staging_dir):
        if exhaustive:
            best_routes = cheapest_within_max_hops(edges, source, max_hops=None)
        else:
            best_routes = routes.cheapest_routes(edges, source)
        report = routes.format_report(routes.sort_report(best_routes))
        write = write_lines if many_files else write_one_file
        write(
            report,
            render_template(records.ROUTE_LINE, "node", "cost", "path"),
            staging_dir,
        )


def read_report(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the output of ``shortest_paths`` as ``(node, cost, path)``."""
    return records.parse_route_lines(read_lines(spark, output_dir)).select(
        "node", "cost", "path"
    )


def prepare_search(edges: DataFrame, source: str, run_dir: str) -> None:
    """Save the initial search state in ``run_dir``, unless it is already initialized."""
    spark = edges.sparkSession
    tables = {
        "links": cheapest_links(edges),
        "destinations": destinations(edges, source),
        "labels": start_labels(single_vertex(spark, source)),
    }
    store = TableStore(spark, run_dir)
    store.pin(source=source)
    store.commit(INITIAL_LOAD, replace=tables)


def resume_search(
    spark: SparkSession, run_dir: str, max_steps: int | None = None
) -> DataFrame | None:
    """Resume from the last checkpoint in ``run_dir`` and return ``(node, cost, hops, path)``.

    Progress is committed every few steps, so a run can safely be killed at any time. With
    ``max_steps``, it stops after that many steps and returns None if the search has not converged.
    """
    store = TableStore(spark, run_dir)
    if not store.has("report"):
        with scratch.scope(spark), Network(
            paths.ranked(store.read("links"))
        ) as network:
            labels = _relax_edges(
                network, store, math.inf if max_steps is None else max_steps
            )
            if labels is None:
                return None
            report = store.read("destinations").join(
                paths.unfold(network, labels), "node", "left"
            )
            columns = "node", routes.cost_or_unreachable(), "hops", routes.format_path()
            store.commit("report", replace={"report": report.select(*columns)})
    return store.read("report")


def load_route_table(edges: DataFrame, source: str, store_dir: str) -> None:
    """Store a graph and its shortest-path tree from a source, for ``refresh_route_table``."""
    spark = edges.sparkSession
    store = _open_route_store(spark, store_dir)
    store.pin(source=source)
    if store.has(INITIAL_LOAD):
        return
    with scratch.scope(spark):
        versions = scratch.save(link_changes.initial_versions(edges))
        tree = routes.build_route_tree(_filter_routable_edges(versions), source)
        store.commit(INITIAL_LOAD, replace={"links": versions, "routes": tree})


def refresh_route_table(changes: DataFrame, store_dir: str, batch_id: str) -> DataFrame:
    """Upsert edge changes and update the routes, in one commit that appends only affected edges.

    Returns ``(node, old_cost, new_cost)`` for every vertex present before or after the latest
    batch, except the source. A cost is null where the vertex is unreachable.
    """
    spark = changes.sparkSession
    store = _open_route_store(spark, store_dir)
    if not store.has(batch_id):
        with scratch.scope(spark):
            affected_keys = scratch.measure(
                link_changes.valid_changes(changes).select(*_EDGE_KEY).distinct()
            )
            stored_edges = lookup(
                store.read_near("links", affected_keys.rows),
                affected_keys,
                _EDGE_KEY,
                "semi",
            )
            versions = scratch.save(
                link_changes.apply_changes(_deduplicate_edges(stored_edges), changes)
            )
            edges = _get_latest_edges(
                store.read_unmerged("links").unionByName(versions.drop("old_weight"))
            )
            old_routes = store.read("routes")
            changed_edges = versions.filter("not weight <=> old_weight")
            new_routes = routes.update_route_tree(
                old_routes, _filter_routable_edges(edges), changed_edges
            )
            costs = (
                vertices(
                    edges.filter("weight is not null")
                    .select(*_EDGE_KEY)
                    .union(changed_edges[_EDGE_KEY])
                )
                .join(
                    old_routes.selectExpr("node", "cost as old_cost", "previous"),
                    "node",
                    "left",
                )
                .join(new_routes.selectExpr("node", "cost as new_cost"), "node", "left")
                .filter("old_cost is null or previous is not null")
                .drop("previous")
            )
            invalid_changes = link_changes.invalid_changes(changes)
            store.commit(
                batch_id,
                add={
                    "links": versions.drop("old_weight"),
                    "quarantine": invalid_changes,
                },
                replace={"routes": new_routes, "costs": costs},
            )
    return store.read("costs")


def _relax_edges(
    network: Network, store: TableStore, max_steps: float
) -> DataFrame | None:
    """Relax edges until convergence and return the labels, or None if ``max_steps`` runs out."""
    labels, steps = store.read("labels"), 0
    while steps < max_steps:
        n_strides = (store.version() - 1) * STEPS_PER_COMMIT // STRIDE
        search = Search(
            network.shortened() if n_strides >= STRIDES_BEFORE_SHORTCUTS else network
        )
        if store.version() + steps // STRIDE > 2 * STRIDES_BEFORE_WATCHING:
            labels = search.watch(labels)
        stride = min(STRIDE, max_steps - steps)
        labels, active, _ = search.advance(labels, stride)
        steps += stride
        if not active:
            return labels
        if steps % STEPS_PER_COMMIT == 0 or steps == max_steps:
            store.commit(f"progress-{store.version()}", replace={"labels": labels})
    return None


def _open_route_store(spark: SparkSession, store_dir: str) -> TableStore:
    return TableStore(
        spark, store_dir, {"links": _deduplicate_edges}, {"links": "xxhash64(src, dst)"}
    )


def _get_latest_edges(versions: DataFrame) -> DataFrame:
    """Return the latest version of each edge. Only edges that ever changed are deduplicated."""
    updated = scratch.measure(
        _deduplicate_edges(versions.filter("changed_at is not null"))
    )
    unchanged = lookup(
        versions.filter("changed_at is null"),
        updated.select(*_EDGE_KEY),
        _EDGE_KEY,
        "anti",
    )
    return unchanged.unionByName(updated.rows)


def _filter_routable_edges(versions: DataFrame) -> DataFrame:
    return (
        link_changes.get_active_links(versions).filter("src != dst").drop("change_id")
    )
