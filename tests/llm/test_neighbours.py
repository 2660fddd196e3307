from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pytest

from tallyway.llm import neighbours
from tallyway.llm.neighbours import build_index, find_nearest_neighbours, recall
from tallyway.llm.vantage_tree import KnnSearch, build_tree
from tests.support import assert_rows_equal, make_df


def make_vectors_df(spark, rows):
    schema = pa.schema([("vec_id", pa.int64()), ("embedding", pa.list_(pa.float64()))])
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    table = pa.Table.from_pylist(records, schema)
    return spark.createDataFrame(table).selectExpr(
        "*", "0 as shard", "0 as score", "0 as pos"
    )


def reference_neighbours(rows, queries, k):
    def cosine(a, b):
        return math.fsum(np.multiply(a, b)) / math.hypot(*a) / math.hypot(*b)

    for query_id, query in queries:
        candidates = (
            (-cosine(query, v), i)
            for i, v in rows
            if i != query_id and len(v) == len(query)
        )
        for rank, (score, vec_id) in enumerate(sorted(candidates)[:k], 1):
            yield query_id, rank, vec_id, -score


@pytest.mark.parametrize("shard_values, growth", [(2_500, 16), (1_100, 2)])
def test_relax_factor_one_is_exact_with_ties_and_invalid_rows(
    spark, monkeypatch, shard_values, growth
):
    monkeypatch.setattr(neighbours, "SHARD_VALUES", shard_values)
    monkeypatch.setattr(neighbours, "WAVE_GROWTH", growth)
    monkeypatch.setattr(neighbours, "BLOCK_VALUES", 70)
    points = np.random.default_rng(0).normal(size=(1_800, 4))
    points[::3] = points[0]
    rows = [
        *enumerate(points.tolist()),
        (5_000, [1e-200, 2e-200]),
        (5_050, [3e100, 1e100]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0] * 4,
        [1, None, 1, 1],
        [1, math.nan, 1, 1],
        [math.inf, 1, 1, 1],
    ]
    vectors_df = make_vectors_df(
        spark,
        [*rows, *rows[:9], (None, rows[1][1]), *enumerate(invalid_vectors, 6_000)],
    )
    neighbours_df = find_nearest_neighbours(
        build_index(vectors_df), vectors_df.filter("vec_id % 50 = 0"), relax=1
    )
    assert_rows_equal(
        neighbours_df,
        reference_neighbours(rows, [row for row in rows if row[0] % 50 == 0], 5),
    )


@pytest.mark.parametrize("dimensions, clusters", [(64, 1), (64, 40), (12, 1)])
@pytest.mark.parametrize("growth", [16, 2])
def test_default_relax_factor_achieves_90_percent_recall(
    spark, monkeypatch, dimensions, clusters, growth
):
    monkeypatch.setattr(neighbours, "WAVE_GROWTH", growth)
    rng = np.random.default_rng(clusters)
    centres = rng.normal(size=(clusters, dimensions)) * (clusters > 1) * 2
    points = rng.normal(size=(8_000, dimensions)) + rng.choice(centres, 8_000)
    unit_vectors = points / np.linalg.norm(points, axis=1, keepdims=True)
    top_k_ids = np.argsort(-unit_vectors[::50] @ unit_vectors.T)[:, 1:6].tolist()
    ground_truth = [
        (50 * i, vec_id) for i, ids in enumerate(top_k_ids) for vec_id in ids
    ]
    vectors_df = make_vectors_df(spark, enumerate(points.tolist()))
    neighbours_df = find_nearest_neighbours(
        build_index(vectors_df), vectors_df.filter("vec_id % 50 = 0")
    )
    assert (
        recall(
            neighbours_df,
            make_df(spark, ground_truth, "query_id bigint, vec_id bigint"),
        )
        >= 0.9
    )


def test_larger_relax_factor_reduces_comparisons():
    points = np.random.default_rng(0).normal(size=(20_000, 6))
    order, radii = build_tree(points)
    searches = [KnnSearch(order, points[order], radii, 5, relax) for relax in (1, 3)]
    for search in searches:
        search.nearest(np.arange(100), points[:100])
    assert searches[0].compared < 100 * len(points) / 5
    assert searches[1].compared < searches[0].compared / 1.5


def test_similarity_threshold_prunes_tree_and_filters_results():
    points = np.random.default_rng(0).normal(size=(20_000, 6))
    order, radii = build_tree(points)
    search = KnnSearch(order, points[order], radii, 5, 1)
    queries = (np.arange(100), points[:100])
    _, ids, similarities = (
        column.reshape(100, 5) for column in search.nearest(*queries)
    )
    baseline_comparisons = search.compared
    _, closer_ids, _ = search.nearest(*queries, rivals=-1, to_beat=similarities[:, 1])
    assert (
        closer_ids.tolist() == ids[:, 0].tolist()
        and search.compared < baseline_comparisons
    )
    _, ids_with_ties, _ = search.nearest(
        *queries, rivals=len(points), to_beat=similarities[:, 1]
    )
    assert ids_with_ties.tolist() == ids[:, :2].ravel().tolist()


def test_empty_index_or_queries_return_no_neighbours(spark):
    empty_df = make_vectors_df(spark, [])
    assert (
        find_nearest_neighbours(
            build_index(empty_df), make_vectors_df(spark, [(0, [1.0])])
        ).count()
        == 0
    )
    assert (
        find_nearest_neighbours(
            build_index(make_vectors_df(spark, [(0, [1.0])])), empty_df
        ).count()
        == 0
    )
