"""Connected components over 64-bit node IDs, for graphs of mostly small, dense clusters."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyway.llm.rows import Batches, map_batches
from tallyway.operators.graph.components import contract, resolve_leaders
from tallyway.sources import scratch

EDGES_SCHEMA = pa.schema([("src", pa.int64()), ("dst", pa.int64())])


def find_connected_components(edges_df: DataFrame) -> DataFrame:
    """Return ``(node, leader)`` for every edge endpoint, where ``leader`` identifies its component.

    Each batch of edges is first reduced to star graphs. Every node then picks its smallest
    neighbor, and nodes that pick the same one are contracted and relabeled pseudo-randomly. The
    graph shrinks by a constant factor per iteration, so even a long chain converges in a
    logarithmic number of iterations.
    """
    levels = []
    stars = scratch.measure(map_batches(edges_df, _reduce_to_stars, EDGES_SCHEMA))
    while stars.count:
        endpoints_df = stars.rows.selectExpr(
            "explode(array(src, dst)) as node", "dst as centre"
        )
        levels.append(
            scratch.measure(
                endpoints_df.groupBy("node").agg(F.min("centre").alias("leader"))
            )
        )
        contracted_df = contract(stars.rows, levels[-1]).filter("src != dst").distinct()
        levels[-1] = levels[-1].select("node", "xxhash64(leader) as leader")
        # xxHash64 is a bijection on 64-bit integers, so the new labels cannot collide.
        relabeled_df = contracted_df.selectExpr(
            "xxhash64(src) as src", "xxhash64(dst) as dst"
        )
        stars = scratch.measure(
            map_batches(relabeled_df, _reduce_to_stars, EDGES_SCHEMA)
        )
    return resolve_leaders(levels or [stars.select("src as node", "dst as leader")])


def _reduce_to_stars(batches: Batches) -> Batches:
    """Link each node directly to the smallest node of its component within the batch."""
    for batch in batches:
        endpoints = np.concatenate([batch["src"].to_numpy(), batch["dst"].to_numpy()])
        nodes, node_idx = np.unique(endpoints, return_inverse=True)
        left, right = node_idx.reshape(2, batch.num_rows)
        root = np.arange(len(nodes))
        while (is_unmerged := left != right).any():
            left = left[is_unmerged]
            right = right[is_unmerged]
            np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(grandparent := root[root], root):
                root = grandparent
            left, right = root[left], root[right]
        is_leaf = nodes[root] != nodes
        yield pa.record_batch(
            [nodes[is_leaf], nodes[root][is_leaf]], schema=EDGES_SCHEMA
        )
