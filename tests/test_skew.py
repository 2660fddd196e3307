"""Tests that skew-aware operators return complete results and distribute hot keys across tasks."""

from __future__ import annotations

from collections import Counter
from itertools import accumulate, combinations, pairwise
from unittest.mock import Mock, patch

import pytest
from pyspark.sql import functions as F

from tallyway.operators import ordering, skew
from tallyway.operators.graph.search import Search, single_vertex, start_labels
from tallyway.operators.graph.traversal import Network
from tallyway.operators.lists import collect_sorted_lists
from tallyway.operators.pairs import (
    corroborated_pairs,
    rating_pairs,
    min_support_selector,
    top_k_selector,
)
from tallyway.sources.tables import SCHEMAS
from tests.support import as_if_large, assert_rows_equal, make_df, collect_rows

SKEWED_ROWS = [("hot", n) for n in range(400)] + [(f"k{n % 20}", n) for n in range(60)]


@pytest.fixture(autouse=True)
def large(spark):
    with as_if_large(spark):
        yield


@pytest.fixture
def rows(spark):
    return make_df(spark, SKEWED_ROWS, "key string, n int")


def assert_correct_and_balanced(result_df, expected):
    """Assert that the rows match ``expected`` and no partition holds more than half of them."""
    actual = collect_rows(result_df.withColumn("task", F.spark_partition_id()))
    assert_rows_equal([row[:-1] for row in actual], expected)
    assert max(Counter(row[-1] for row in actual).values()) <= len(actual) / 2


def get_final_plan(df):
    df.collect()
    return df._jdf.queryExecution().executedPlan().executedPlan().toString()


def get_values_for_key(key):
    return [n for row_key, n in SKEWED_ROWS if row_key == key]


def test_lookup_salts_the_hot_key(spark, rows):
    lookup_df = make_df(
        spark, [("hot", "H"), ("k1", "K"), ("unused", "U")], "key string, name string"
    )
    skewed_df = rows.unionByName(make_df(spark, [(None, 0)], "key string, n int"))
    expected = [
        (key, n, {"hot": "H", "k1": "K"}.get(key))
        for key, n in [*SKEWED_ROWS, (None, 0)]
    ]
    assert_correct_and_balanced(
        skew.lookup(skewed_df, lookup_df, ["key"], "left"), expected
    )
    assert_rows_equal(
        skew.lookup(skewed_df, lookup_df, ["key"], "anti"),
        [r[:2] for r in expected if not r[2]],
    )


def test_tiled_join_includes_keys_beyond_hot_key_limit(rows):
    unskewed_df = rows.filter("key != 'hot'")
    with patch.multiple(skew, SHARDS=2, HOT_KEYS_PER_SHARD=1, TILE_ROWS=2):
        joined_df = skew.tiled_join(
            unskewed_df, unskewed_df.withColumnRenamed("n", "m"), ["key"]
        )
    assert_rows_equal(
        joined_df,
        [
            (key, n, m)
            for key, n in SKEWED_ROWS
            if key != "hot"
            for m in get_values_for_key(key)
        ],
    )


def test_heavy_user_pairs_are_distributed_across_tasks(spark):
    ratings = sorted([(f"M{n}", n % 5) for n in range(30)] + [("M7", 1)] * 30)
    ratings_df = make_df(
        spark,
        [("u", *r) for r in ratings],
        "user_id string, item_id string, rating int",
    )
    expected = [(a, b, "u", x, y) for (a, x), (b, y) in combinations(ratings, 2)]
    assert_correct_and_balanced(rating_pairs(ratings_df), expected)


def test_dominant_user_contributes_only_pairs_shared_with_other_users(spark):
    ratings = [("crawler", f"M{n}") for n in range(20_000)] + [
        ("u", "M1"),
        ("u", "M2"),
        ("u", "X"),
    ]
    pairs_df = corroborated_pairs(
        make_df(spark, ratings, "user_id string, item_id string")
    )
    expected = [
        ("u", "M1", "M2"),
        ("u", "M1", "X"),
        ("u", "M2", "X"),
        ("crawler", "M1", "M2"),
    ]
    assert_rows_equal(pairs_df, expected)


def test_selectors_prune_pairs_from_identical_crawlers(spark):
    ratings = [(crawler, f"M{n:05}") for crawler in "ab" for n in range(20_000)]
    ratings_df = make_df(spark, ratings, "user_id string, item_id string")
    with patch.multiple(skew, SLICE_ROWS=10_000, TILE_ROWS=10_000):
        assert corroborated_pairs(ratings_df, min_support_selector(3)).count() == 0
        assert corroborated_pairs(ratings_df, top_k_selector(1)).count() == 2 * (
            19_999 + 19_998
        )


def test_default_partition_count_is_sufficient_before_executors_register():
    conf = Mock(get=lambda _, default="200": default)
    spark = Mock(conf=conf, sparkContext=Mock(master="yarn", defaultParallelism=2))
    assert skew.default_partition_count(Mock(sparkSession=spark)) == 200


def test_repeat_rows_distributes_copies_across_tasks(spark):
    counts_df = make_df(
        spark, [("a", 203), ("b", 1), ("c", 0)], "key string, copies bigint"
    )
    assert_correct_and_balanced(
        skew.repeat_rows(counts_df, "copies"), [("a",)] * 203 + [("b",)]
    )


def test_apply_per_key_splits_only_hot_key_across_tasks(rows):
    def summarize_key_distribution(df):
        with_task_df = df.withColumn("task", F.spark_partition_id())
        return with_task_df.groupBy("key").agg(
            F.count("*"), F.count_distinct("task") > 1
        )

    expected = [
        (key, n, key == "hot")
        for key, n in Counter(key for key, _ in SKEWED_ROWS).items()
    ]
    assert_rows_equal(
        skew.apply_per_key(
            rows, ["key"], summarize_key_distribution, skew.find_hot_keys(rows, ["key"])
        ),
        expected,
    )


@pytest.mark.parametrize("descending", [False, True])
def test_hot_key_list_is_complete_and_sorted(rows, descending):
    duplicated_df = rows.unionByName(rows).withColumn("total", F.col("n"))
    entry_col = F.col("n").cast("string")
    lists_df = collect_sorted_lists(
        duplicated_df,
        ["key"],
        ["n"],
        entry_col,
        ";",
        descending=descending,
        totals={"total": F.sum},
    )
    values_by_key = {
        key: sorted(get_values_for_key(key) * 2, reverse=descending)
        for key in dict(SKEWED_ROWS)
    }
    assert_rows_equal(
        lists_df,
        [(k, len(v), sum(v), ";".join(map(str, v))) for k, v in values_by_key.items()],
    )


def test_running_totals_carry_across_range_partitions(rows):
    totals_df = ordering.running_totals(
        rows, ["key"], ["n"], pos=F.lit(1), total=F.col("n")
    )
    expected = [
        (key, get_values_for_key(key)[pos - 1], pos, total)
        for key in dict(SKEWED_ROWS)
        for pos, total in enumerate(accumulate(get_values_for_key(key)), 1)
    ]
    assert_rows_equal(totals_df, expected)


def test_previous_row_is_found_across_range_partitions(rows):
    values_by_key = {key: get_values_for_key(key) for key in dict(SKEWED_ROWS)}
    expected = [
        (key, n, prev)
        for key, v in values_by_key.items()
        for prev, n in pairwise([None, *v])
    ]
    assert_rows_equal(ordering.with_previous(rows, ["key"], "n", F.col("n")), expected)


def test_top_k_applies_partial_limit_before_shuffle(rows):
    plan = get_final_plan(ordering.top_k(rows, ["key"], ["n"], 2))
    assert "row_number(), 2, Partial" in plan.split("Exchange")[1]


def test_hub_traversal_is_balanced_without_shuffling_cached_edges(spark):
    star_edges = [("hub", f"v{n}", n) for n in range(200)]
    with Network(make_df(spark, star_edges, SCHEMAS["graph_edges"])) as network:
        initial_labels = start_labels(single_vertex(spark, "hub"))
        traversed_df = network.visit(initial_labels).filter("dst is not null")
        assert_correct_and_balanced(
            traversed_df.select("node", "dst", "weight"), star_edges
        )
        plan_lines = get_final_plan(Search(network).step(initial_labels)).splitlines()
    edge_scan_parent = next(
        parent
        for parent, line in pairwise(plan_lines)
        if "TableCacheQueryStage" in line
    )
    assert "Exchange" not in edge_scan_parent and "Sort " not in edge_scan_parent
