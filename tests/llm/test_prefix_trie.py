from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tallyway.llm import prefix_trie
from tallyway.llm.prefix_trie import (
    build_prefix_trie,
    with_end_digests,
    with_last_turns,
)
from tests.llm.support import make_documents_df, make_random_text
from tests.support import as_if_large, assert_rows_equal, make_df, collect_rows

TURN_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
COLUMNS = (
    "conv_id depth parent_conv_id n_convs n_children n_leaves saved_tokens".split()
)
# All chat turns in this module are synthetic test data.
EDGE_CASE_TURNS = [
    (-(2**63), 0, "user", make_random_text(1, 70_000)),
    (901, None, None, None),
    (901, -5, "user", "Ünï 😀"),
    (902, 7, "", ""),
    (902, 9, "user", "Ünï 😀"),
    (903, 0, "us", "era"),
    (904, 0, "user", "a"),
    (904, 0, "user", "a"),
    (905, 1, "user", "a"),
    (905, 1, "assistant", "a"),
    (None, 0, "user", "nobody"),
    (2**63 - 1, 0, "user", make_random_text(1, 70_000)),
]


def make_conversations(count: int) -> list[tuple]:
    """Generate short conversations from a few distinct turns, so many are duplicates or prefixes of others."""
    rng = random.Random(0)
    return [
        (conv_id, turn, rng.choice(["user", "assistant"]), rng.choice(["a", "bé"]))
        for conv_id in range(count)
        for turn in range(rng.randint(1, 5))
    ]


def make_turns_df(spark, rows):
    df = make_documents_df(spark, rows, TURN_SCHEMA.replace("turn", "own_turn")).drop(
        "turn"
    )
    return df.withColumnRenamed("own_turn", "turn").selectExpr(
        "*", "1 depth", "'x' node"
    )


def reference_trie(rows, empty_conv_ids=()):
    conversations = {conv_id: () for conv_id in empty_conv_ids}
    normalized_rows = (
        (c, turn is not None, turn, role or "", text or "")
        for c, turn, role, text in rows
    )
    for conv_id, *_, role, text in sorted(
        row for row in normalized_rows if row[0] is not None
    ):
        conversations[conv_id] = (*conversations.get(conv_id, ()), (role, text))
    ids_by_prefix = defaultdict(list)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            ids_by_prefix[turns[:depth]].append(conv_id)
    parents = [prefix[:-1] for prefix in ids_by_prefix if prefix]
    for prefix, ids in ids_by_prefix.items():
        subtree = [node for node in ids_by_prefix if node[: len(prefix)] == prefix]
        terminal_ids = ",".join(
            str(conv_id) for conv_id in ids if conversations[conv_id] == prefix
        )
        yield (
            ids[0],
            len(prefix),
            ids_by_prefix[prefix[:-1]][0] if prefix else None,
            len(ids),
            parents.count(prefix),
            sum(node not in parents for node in subtree),
            sum(
                (len(ids_by_prefix[node]) - 1) * len(node[-1][1].encode())
                for node in subtree
                if node
            ),
            hashlib.sha256(terminal_ids.encode()).hexdigest(),
        )


def test_nodes_match_reference_trie(spark):
    rows = [*make_conversations(300), *EDGE_CASE_TURNS]
    conv_ids_df = make_df(
        spark, [(1,), (1000,), (99_999,), (1000,), (None,)], "conv_id bigint"
    )
    nodes_df = with_end_digests(
        build_prefix_trie(make_turns_df(spark, rows), conv_ids_df)
    )
    assert_rows_equal(
        nodes_df.select(*COLUMNS, "ends_sha256"), reference_trie(rows, [1000, 99_999])
    )


def test_splits_long_conversations_and_large_duplicate_groups(spark, monkeypatch):
    monkeypatch.setattr(prefix_trie, "PAGE_IDS", 7)
    long_convs = [
        (c, turn, "user", f"{turn % 3}") for c in (500, 501) for turn in range(c - 440)
    ]
    duplicate_convs = [
        (conv_id, turn, "user", "a") for conv_id in range(950, 1050) for turn in (0, 1)
    ]
    rows = [*make_conversations(30), *long_convs, *duplicate_convs]
    with as_if_large(spark):
        trie = build_prefix_trie(make_turns_df(spark, rows[::-1]).repartition(3))
        assert_rows_equal(
            with_end_digests(trie).select(*COLUMNS, "ends_sha256"), reference_trie(rows)
        )
    assert max(len(ids) for *_, ids in collect_rows(trie.ends)) == 7


def test_accepts_custom_token_counts_and_orders_tied_turns_deterministically(spark):
    tied_turns = [
        (1, 0, "user", "x y"),
        (1, 0, "user", "z"),
        (2, 0, "user", "z"),
        (2, 0, "user", "x y"),
    ]
    nodes_df = build_prefix_trie(
        make_df(spark, tied_turns, TURN_SCHEMA), tokens=F.size(F.split("text", " "))
    ).nodes
    assert_rows_equal(
        nodes_df.filter("depth = 0").select("n_leaves", "saved_tokens"), [(1, 3)]
    )


def test_conversations_can_be_reconstructed_from_trie(spark):
    tied_turns = [
        (c, 0, "user", text) for c in (800, 801) for text in ("x", "yy", "zzz", "éééé")
    ]
    rows = [
        *make_conversations(60),
        *EDGE_CASE_TURNS,
        *tied_turns,
        *((700, turn, "user", f"{turn}") for turn in range(40)),
    ]
    turns_df = make_turns_df(spark, rows)
    trie = build_prefix_trie(turns_df)
    with as_if_large(spark):
        nodes = {row.node: row for row in with_last_turns(trie, turns_df).collect()}

    def reconstruct_turns(node):
        return (
            [*reconstruct_turns(nodes[node.parent]), (node.role, node.text)]
            if node.depth
            else []
        )

    def turn_sort_key(row):
        _, turn, role, text = row
        return (
            turn is not None,
            turn,
            role or "",
            hashlib.md5((text or "").encode()).digest(),
        )

    expected = defaultdict(list)
    for conv_id, _, role, text in sorted(
        (row for row in rows if row[0] is not None), key=turn_sort_key
    ):
        expected[conv_id].append((role or "", text or ""))
    assert {
        c: reconstruct_turns(nodes[node])
        for node, _, ids in collect_rows(trie.ends)
        for c in ids
    } == expected
    assert all(
        node.n_tokens == len((node.text or "").encode()) for node in nodes.values()
    )


@pytest.mark.parametrize("turnless", [[], [4]])
def test_handles_empty_turns_table(spark, turnless):
    trie = build_prefix_trie(
        make_df(spark, [], TURN_SCHEMA), make_df(spark, zip(turnless), "conv_id bigint")
    )
    assert_rows_equal(
        with_end_digests(trie).select(*COLUMNS, "ends_sha256"),
        reference_trie([], turnless),
    )
    last_turns_df = with_last_turns(trie, make_df(spark, [], TURN_SCHEMA)).select(
        "role", "text"
    )
    assert_rows_equal(last_turns_df, [(None, None)] * len(turnless))
