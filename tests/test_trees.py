from __future__ import annotations

import math
import random
from collections import Counter
from os.path import commonprefix

from pyspark.sql import functions as F

from tallyway.operators.graph.trees import (
    compute_addresses,
    ancestors_at_depth,
    count_common_ancestors,
    subtree_sizes,
)
from tallyway.operators.skew import lookup_columns
from tests.support import as_if_large, assert_rows_equal, make_df

FOREST_SCHEMA = "node string, parent string, depth int"


def make_root_paths() -> list[list[str]]:
    """Return root-to-node paths for a comb tree of depth 100, a star, a random tree and an isolated node."""
    rng = random.Random(0)
    paths = [["comb"], ["star"], ["alone"]]
    spine = paths[0]
    for i in range(100):
        paths += [[*spine, f"tooth{i}"], spine := [*spine, f"spine{i}"]]
    paths += [["star", f"ray{i}"] for i in range(30)]
    random_paths = [["random"]]
    for i in range(150):
        random_paths.append([*rng.choice(random_paths[-12:]), f"twig{i}"])
    return paths + random_paths


def make_forest_df(spark, paths: list[list[str]]):
    rows = [(path[-1], path[-2] if path[1:] else None, len(path) - 1) for path in paths]
    return make_df(spark, rows, FOREST_SCHEMA)


def test_subtree_sizes_with_skewed_parent_keys(spark):
    paths = [path for path in make_root_paths() if len(path) < 8]
    with as_if_large(spark):
        sizes_df = subtree_sizes(make_forest_df(spark, paths))
    assert_rows_equal(
        sizes_df, Counter(node for path in paths for node in path).items()
    )


def test_compact_addresses_give_same_ancestors_as_full_paths(spark):
    rng, paths = random.Random(1), make_root_paths()
    addresses = compute_addresses(make_forest_df(spark, paths))
    max_address_length = addresses.rows.agg(F.max(F.size("address.heads"))).first()[0]
    assert max_address_length <= math.log2(len(paths)) + 1

    pairs = [(rng.choice(paths), path) for path in paths * 3] + [
        (path, path) for path in paths
    ]
    pairs_df = make_df(spark, [(a[-1], b[-1]) for a, b in pairs], "a string, b string")
    joined_df = lookup_columns(pairs_df, addresses, {"a": "at_a", "b": "at_b"})
    ancestor_counts_df = joined_df.select(
        "a", "b", count_common_ancestors(F.col("at_a"), F.col("at_b"))
    )
    assert_rows_equal(
        ancestor_counts_df,
        [(a[-1], b[-1], len(commonprefix([a, b]))) for a, b in pairs],
    )

    queries = [(path, rng.randrange(len(path))) for path in paths]
    queries_df = make_df(
        spark, [(path[-1], depth) for path, depth in queries], "node string, depth int"
    )
    assert_rows_equal(
        ancestors_at_depth(queries_df, addresses),
        [(path[-1], path[depth]) for path, depth in queries],
    )


def test_empty_forest_has_no_addresses(spark):
    assert compute_addresses(make_forest_df(spark, [])).count == 0
