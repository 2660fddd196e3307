"""Build a prefix trie over conversations to find shared prefixes and the tokens they save.

Identical conversations are deduplicated into one *sequence*, with their count as its weight and
their ids as its end list. A sequence that is not a proper prefix of another is a leaf. Nodes are
aggregated from the sequence prefixes, so any number of duplicates adds a single row to each node.

Building the trie shuffles no text. Each prefix has a 128-bit key derived from summed hashes of its
turns and their depths. Using sums lets a very long conversation be split across many tasks.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyway.llm.rows import Batches, rows_to_batch, map_batches, tuples, utf8
from tallyway.operators.skew import find_hot_keys, lookup, running_totals_by_key
from tallyway.sources import scratch

# Maximum number of ids per page (row) of an end list.
PAGE_IDS = 1_000

_TURN_ORDER = ["turn", "role", "digest"]
_LANES = [f"lane_{i}" for i in range(4)]
_DIGESTS = pa.schema([("node", pa.binary()), ("ends_sha256", pa.string())])


@dataclass(frozen=True)
class PrefixTrie:
    """A trie with one row in ``nodes`` per distinct prefix, and the conversations ending at each.

    ``nodes`` has the keys ``node`` and ``parent``, the ``depth``, and the columns below. A node's
    *members* are the conversations that start with its prefix. Its subtree includes itself.

    - ``conv_id``, ``parent_conv_id``: the minimum member id of the node and of its parent;
    - ``n_convs``, ``n_children``, ``n_leaves``: counts of members, children and subtree leaves;
    - ``n_tokens``: the token count of its last turn;
    - ``saved_tokens``: the sum of ``n_tokens * (n_convs - 1)`` over its subtree.

    ``ends`` has ``(node, page, conv_ids)``. Read in page order, a node's ids are ascending.
    """

    nodes: DataFrame
    ends: DataFrame


def build_prefix_trie(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    tokens: Column | None = None,
) -> PrefixTrie:
    """Build a trie from ``(conv_id, turn, role, text)`` rows, comparing turns by role and text.

    ``conversations`` may supply additional ``conv_id`` values; those without turns end at the root.
    ``tokens`` gives a turn's token count and defaults to the UTF-8 byte length of its text.

    A null role or text is treated as empty, and a null token count as 0. Turns are ordered by
    ``turn`` (nulls first), then by role and text digest. A duplicate row counts as another turn.
    Rows with a null ``conv_id`` and extra columns are ignored. If there are no conversations, the
    trie is empty and has no root.
    """
    token_count = F.length(utf8()) if tokens is None else F.coalesce(tokens, F.lit(0))
    digests = scratch.save(
        turns.filter("conv_id is not null").select(
            F.col("conv_id").cast("long"),
            "turn",
            utf8("role").alias("role"),
            F.unhex(F.md5(utf8())).alias("digest"),
            token_count.cast("long").alias("n_tokens"),
        )
    )
    hot_keys = find_hot_keys(digests, ["conv_id"])
    prefixes = scratch.save(_build_prefixes(digests, hot_keys))
    ends = scratch.save(_build_end_lists(prefixes, conversations))
    sequences = scratch.measure(_compute_sequence_weights(ends, prefixes))
    all_prefixes = prefixes.unionByName(_build_root_prefixes(sequences.rows))
    nodes = scratch.save(
        lookup(all_prefixes, sequences, ["conv_id"])
        .groupBy("node", "parent", "depth")
        .agg(
            F.min("conv_id").alias("conv_id"),
            F.sum("weight").alias("n_convs"),
            F.count("is_leaf").alias("n_leaves"),
            F.min("n_tokens").alias("n_tokens"),
        )
    )
    return PrefixTrie(_with_tree_stats(nodes, all_prefixes, hot_keys), ends)


def with_end_digests(trie: PrefixTrie) -> DataFrame:
    """Return the nodes with ``ends_sha256``, the hash of their comma-separated decimal end ids.

    SHA-256 must be computed sequentially, so long end lists are streamed page by page.
    """
    pages = trie.ends.selectExpr("node", "page", "array_join(conv_ids, ',') as ids")
    sorted_pages = (
        pages.repartition("node").sortWithinPartitions("node", "page").drop("page")
    )
    digests = map_batches(sorted_pages, _hash_end_lists, _DIGESTS)
    joined = trie.nodes.join(digests, "node", "left")
    return joined.fillna({"ends_sha256": hashlib.sha256().hexdigest()})


def with_last_turns(trie: PrefixTrie, turns: DataFrame) -> DataFrame:
    """Return the nodes with the ``role`` and ``text`` of their last turn (null for the root).

    ``turns`` must be the rows the trie was built from. Together with ``trie.ends``, the result
    represents every conversation while storing each turn of a shared prefix only once.
    """
    normalized = turns.filter("conv_id is not null").select(
        F.col("conv_id").cast("long"),
        "turn",
        *(utf8(name).cast("string").alias(name) for name in ("role", "text")),
        F.unhex(F.md5(utf8())).alias("digest"),
    )
    hot_keys = find_hot_keys(normalized, ["conv_id"])
    with_depth = running_totals_by_key(
        normalized, ["conv_id"], _TURN_ORDER, hot_keys, depth=F.lit(1)
    )
    return trie.nodes.join(
        with_depth.drop("turn", "digest"), ["conv_id", "depth"], "left"
    )


def _build_prefixes(digests: DataFrame, hot_keys: DataFrame | None) -> DataFrame:
    """Return ``(conv_id, depth, node, parent, n_tokens)`` for every non-empty prefix."""
    with_depth = running_totals_by_key(
        digests, ["conv_id"], _TURN_ORDER, hot_keys, depth=F.lit(1)
    )
    # Truncate the hashes to 32 bits so that their running sums do not overflow.
    turn_hashes = {
        lane: F.shiftright(F.xxhash64(F.lit(lane), "depth", "role", "digest"), 32)
        for lane in _LANES
    }
    return running_totals_by_key(
        with_depth, ["conv_id"], ["depth"], hot_keys, **turn_hashes
    ).select(
        "conv_id",
        "depth",
        _node_key(*map(F.col, _LANES)).alias("node"),
        _node_key(*(F.col(lane) - turn_hashes[lane] for lane in _LANES)).alias(
            "parent"
        ),
        "n_tokens",
    )


def _build_root_prefixes(conversations: DataFrame) -> DataFrame:
    """Return the empty (root) prefix of each conversation."""
    return conversations.filter("conv_id is not null").select(
        F.col("conv_id").cast("long"),
        F.lit(0).cast("long").alias("depth"),
        _node_key(*(F.lit(0) for _ in _LANES)).alias("node"),
        F.lit(None).cast("binary").alias("parent"),
        F.lit(0).cast("long").alias("n_tokens"),
    )


def _node_key(*sums: Column) -> Column:
    return F.unhex(F.md5(F.concat_ws(",", *sums)))


def _build_end_lists(prefixes: DataFrame, conversations: DataFrame | None) -> DataFrame:
    all_prefixes = (
        prefixes
        if conversations is None
        else prefixes.unionByName(_build_root_prefixes(conversations))
    )
    end_nodes = all_prefixes.groupBy("conv_id").agg(
        F.max_by("node", "depth").alias("node")
    )
    # Paginate over a global sort so that a large group of duplicates is spread across tasks.
    sorted_ends = end_nodes.orderBy("node", "conv_id")
    page = F.expr(f"monotonically_increasing_id() div {PAGE_IDS}")
    by_page = scratch.save(sorted_ends.withColumn("page", page)).groupBy("node", "page")
    return by_page.agg(F.sort_array(F.collect_list("conv_id")).alias("conv_ids"))


def _compute_sequence_weights(ends: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Return each sequence's minimum ``conv_id``, ``weight`` and ``is_leaf`` (true or null)."""
    sequences = ends.groupBy("node").agg(
        F.min(F.array_min("conv_ids")).alias("conv_id"),
        F.sum(F.size("conv_ids")).alias("weight"),
    )
    proper_prefixes = prefixes.selectExpr("parent as node").distinct()
    leaves = sequences.join(proper_prefixes, "node", "anti").selectExpr(
        "node", "true as is_leaf"
    )
    return sequences.join(leaves, "node", "left").drop("node")


def _with_tree_stats(
    nodes: DataFrame, prefixes: DataFrame, hot_keys: DataFrame | None
) -> DataFrame:
    """Add the columns that depend on a node's parent, children and subtree.

    Each node is *owned* by its member with the minimum id. A subtree consists of the nodes owned by
    its root's members at or below that depth, so its savings can be computed from running totals
    along sequences, without a pass per level.
    """
    shared_nodes = scratch.measure(
        nodes.filter("n_convs > 1").selectExpr(
            "node", "conv_id", "depth", "(n_convs - 1) * n_tokens as saving"
        )
    )
    owners = shared_nodes.rows.groupBy("conv_id").agg(F.max("depth").alias("deepest"))
    paths = lookup(prefixes, owners, ["conv_id"]).filter("depth <= deepest")
    path_savings = paths.join(
        shared_nodes.rows.drop("node"), ["conv_id", "depth"], "left"
    )
    cumulative_savings = running_totals_by_key(
        path_savings, ["conv_id"], [F.desc("depth")], hot_keys, saved=F.col("saving")
    )
    subtree_stats = (
        cumulative_savings.selectExpr("node", "saved", "0 as child")
        .union(nodes.filter("depth > 0").selectExpr("parent", "0", "1"))
        .groupBy("node")
        .agg(F.sum("child").alias("n_children"), F.sum("saved").alias("saved_tokens"))
    )
    # Only shared parents need a lookup: a single-member parent has the same conv_id as its child.
    parents = shared_nodes.select("node as parent", "conv_id as shared_parent")
    return (
        lookup(nodes, parents, ["parent"], "left")
        .join(subtree_stats, "node", "left")
        .selectExpr(
            "node",
            "parent",
            "conv_id",
            "depth",
            "if(depth = 0, null, coalesce(shared_parent, conv_id)) as parent_conv_id",
            "n_convs",
            "coalesce(n_children, 0) as n_children",
            "n_leaves",
            "n_tokens",
            "coalesce(saved_tokens, 0) as saved_tokens",
        )
    )


def _hash_end_lists(batches: Batches) -> Batches:
    def iter_digests():
        pages = (row for batch in batches for row in tuples(batch))
        for node, node_pages in groupby(pages, itemgetter(0)):
            digest = hashlib.sha256()
            for page_index, (_, ids) in enumerate(node_pages):
                digest.update((f",{ids}" if page_index else ids).encode())
            yield node, digest.hexdigest()

    digests = iter_digests()
    while rows := list(islice(digests, 10_000)):
        yield rows_to_batch(rows, _DIGESTS)
