"""Model behaviour not covered by the report tests: saved output, extreme inputs, and fit quality."""

from __future__ import annotations

import json
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest

from tallyway.jobs import summaries, training
from tallyway.models import fixed_point, neighbours, word_vectors
from tallyway.models.audiences import cluster_movies
from tallyway.models.biases import fit_biases
from tallyway.models.factors import FactorModel, fit_factors
from tallyway.operators import pairs
from tallyway.operators.word_sketches import CountMinSketch
from tallyway.sources.tables import read_table
from tests.brute_force.graph import modularity
from tests.odd_tables import write_edge_case_tables
from tests.support import assert_rows_equal, at, make_df, collect_rows


@pytest.fixture(scope="module")
def tables(tmp_path_factory):
    return str(write_edge_case_tables(tmp_path_factory.mktemp("tables")))


def test_saved_rating_model_outperforms_item_mean_baseline(spark, tables, tmp_path):
    output_dir = tmp_path / "out"
    report = training.train_rating_model(
        read_table(spark, tables, "movie_ratings"), str(output_dir)
    )
    assert report == json.loads((output_dir / "report.json").read_text())
    assert report["model_rmse"] < report["item_mean_rmse"]
    model = FactorModel.load(spark, str(output_dir / "model"))
    cold_start_df = make_df(
        spark, [("nobody", "nothing")], "user_id string, item_id string"
    )
    assert_rows_equal(model.predict(cold_start_df), [("nobody", "nothing", model.mean)])


def test_top_topic_word_matches_assigned_files(spark, tables, tmp_path):
    training.train_topics(
        read_table(spark, tables, "text_lines"), str(tmp_path / "out")
    )
    files_df = spark.read.parquet(str(tmp_path / "out" / "files"))
    top_words_df = spark.read.parquet(str(tmp_path / "out" / "words")).filter("pos = 1")
    rows = collect_rows(
        files_df.join(top_words_df, "topic_id").select("file_name", "word")
    )
    matches = [
        word[1] == str(int(name[1:-4]) % 8)
        for name, word in rows
        if name.startswith("f")
    ]
    assert sum(matches) >= 0.7 * 120


def test_nearest_words_share_a_topic(spark, tables, tmp_path):
    training.train_word_vectors(
        read_table(spark, tables, "text_lines"), str(tmp_path / "out")
    )
    nearest_df = spark.read.parquet(str(tmp_path / "out" / "closest"))
    rows = collect_rows(nearest_df.filter("pos <= 3 and word like 't_w%'"))
    assert (
        sum(word[:2] == neighbour[:2] for word, _, neighbour, _ in rows)
        >= 0.9 * len(rows)
        > 0
    )


def test_neighbour_search_has_high_recall_on_clustered_vectors(spark, monkeypatch):
    monkeypatch.setattr(word_vectors, "PIECE_WORDS", 60)
    rng = np.random.default_rng(1)
    vectors = np.repeat(rng.normal(size=(50, 16)), 12, axis=0) + rng.normal(
        0, 0.5, (600, 16)
    )
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    table = pa.table({"word": [str(n) for n in range(600)], "vector": vectors.tolist()})
    nearest_df = word_vectors.find_nearest_words(spark.createDataFrame(table))
    actual = {(int(a), int(b)) for a, _, b, _ in collect_rows(nearest_df)}
    expected = np.argsort(-vectors @ vectors.T)[:, 1:11]
    assert (
        len(actual & {(a, b) for a in range(600) for b in expected[a]}) >= 0.95 * 6000
    )


def test_neighbour_search_meets_target_recall_on_large_unclustered_input(spark):
    vectors = np.random.default_rng(2).normal(size=(60_000, 32))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    table = pa.table({"word": [str(n) for n in range(60_000)], "vector": list(vectors)})
    nearest_df = word_vectors.find_nearest_words(
        spark.createDataFrame(table), recall=0.9
    )
    actual = {
        (int(a), int(b))
        for a, _, b, _ in collect_rows(nearest_df.filter("int(word) < 500"))
    }
    expected = np.argpartition(-vectors[:500] @ vectors.T, 11)[:, :11]
    assert len(actual & {(a, b) for a in range(500) for b in expected[a]}) >= 0.9 * 5000


def test_neighbour_search_is_exact_when_recall_is_one(spark, monkeypatch):
    monkeypatch.setattr(word_vectors, "BUCKET_WORDS", 20)
    monkeypatch.setattr(word_vectors, "PIECE_WORDS", 70)
    vectors = np.random.default_rng(2).normal(size=(300, 8))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    table = pa.table({"word": [str(n) for n in range(300)], "vector": list(vectors)})
    nearest_df = word_vectors.find_nearest_words(
        spark.createDataFrame(table), k=3, recall=1
    )
    expected = np.ndenumerate(np.argsort(-vectors @ vectors.T)[:, 1:4])
    assert_rows_equal(
        nearest_df.drop("similarity"),
        [(str(a), pos + 1, str(b)) for (a, pos), b in expected],
    )


def test_word_vectors_run_more_iterations_with_lower_tolerance(spark, tables):
    lines_df = read_table(spark, tables, "text_lines")

    def count_iterations(tolerance):
        with patch.object(
            word_vectors, "_whiten", wraps=word_vectors._whiten
        ) as whiten_spy:
            word_vectors.fit_word_vectors(lines_df, dimensions=4, tolerance=tolerance)
        return whiten_spy.call_count

    assert count_iterations(1e9) < count_iterations(0.002)


def test_many_disjoint_audiences_form_balanced_clusters(spark):
    ratings = [
        (f"u{a}.{u}", f"m{a}.{m}")
        for a in range(400)
        for u in range(6)
        for m in range(4)
    ]
    clusters_df = cluster_movies(
        make_df(spark, ratings, "user_id string, item_id string")
    )
    cluster_by_item = {item: cluster for item, _, cluster in collect_rows(clusters_df)}
    edges = [
        (f"m{a}.{m}", f"m{a}.{n}", 6)
        for a in range(400)
        for m in range(4)
        for n in range(m)
    ]
    assert modularity(edges, cluster_by_item) > 0.9


@pytest.mark.parametrize("heavy", [3_000, 9])
def test_recommendation_scores_are_exact_with_small_initial_depth(
    spark, monkeypatch, heavy
):
    monkeypatch.setattr(pairs, "HEAVY_BASKET", heavy)
    monkeypatch.setattr(neighbours, "FIRST_DEPTH", 2)
    is_rated = np.random.default_rng(3).random((200, 40)) < np.linspace(0.3, 0.03, 40)
    is_rated = is_rated[is_rated.sum(axis=1) > 1]
    rows = [(str(user), str(item)) for user, item in np.argwhere(is_rated)]
    ratings_df = make_df(spark, rows, "user_id string, item_id string")
    recommendations_df = neighbours.fit_neighbours(ratings_df).recommend(
        ratings_df, k=3
    )
    weights = (is_rated / is_rated.sum(axis=0)).T @ (
        is_rated / (is_rated.sum(axis=1, keepdims=True) - 1)
    )
    top_scores = -np.sort(-np.where(is_rated, 0, is_rated @ weights))[:, :3]
    expected = [
        (str(user), pos + 1, score) for (user, pos), score in np.ndenumerate(top_scores)
    ]
    assert_rows_equal(recommendations_df.select("user_id", "pos", "score"), expected)


def test_crawler_adds_one_row_per_movie_to_recommender(spark):
    crawler_df = spark.range(20_000).selectExpr(
        "'crawler' as user_id", "string(id) as item_id"
    )
    model = neighbours.fit_neighbours(crawler_df)
    assert (model.neighbours.count(), model.baskets.count()) == (0, 20_000)


def test_factor_model_error_decreases_with_lower_tolerance(spark):
    latent_factors = np.random.default_rng(4).normal(size=(2, 30, 2))
    scores = np.ndenumerate(10 * latent_factors[0] @ latent_factors[1].T)
    rows = [
        (str(u), str(m), round(score))
        for (u, m), score in scores
        if (7 * u + m * m) % 3
    ]
    ratings_df = make_df(spark, rows, "user_id string, item_id string, rating int")

    def compute_training_mse(tolerance):
        predictions_df = fit_factors(ratings_df, rank=2, tolerance=tolerance).predict(
            ratings_df
        )
        return predictions_df.selectExpr("avg(pow(prediction - rating, 2))").first()[0]

    assert compute_training_mse(0.2) < compute_training_mse(1e9)


def test_count_min_sketch_has_bounded_size_and_never_undercounts(spark, tmp_path):
    lines_df = make_df(
        spark, [(" ".join([f"w{n}"] * n),) for n in range(1, 60)], "line string"
    )
    summaries.write_word_summary(
        lines_df, str(tmp_path / "out"), CountMinSketch(depth=2, width=8)
    )
    assert spark.read.parquet(str(tmp_path / "out")).count() <= 16
    query_df = make_df(spark, [(f"w{n}",) for n in range(60)], "word string")
    estimates = dict(
        collect_rows(summaries.look_up_word_counts(query_df, str(tmp_path / "out")))
    )
    assert all(estimates[f"w{n}"] >= n for n in range(60))


def test_merged_audience_summaries_count_overlapping_users_once(spark, tmp_path):
    for name, users in {"one": range(30_000), "two": range(20_000, 50_000)}.items():
        ratings = [(str(user), "m", at(31, 23)) for user in users]
        schema = "user_id string, item_id string, rated_at timestamp"
        summaries.write_audience_summary(
            make_df(spark, ratings, schema), str(tmp_path / name)
        )
    audiences_df = summaries.look_up_audiences(
        spark, str(tmp_path / "one"), str(tmp_path / "two")
    )
    estimates = {period: raters for _, period, raters in collect_rows(audiences_df)}
    assert estimates == pytest.approx({"2024-07": 50_000, "all": 50_000}, rel=0.04)


def test_biases_converge_for_extreme_ratings(spark):
    ratings = [
        ("u", "a", 2**31 - 1),
        ("u", "b", 1),
        ("v", "b", -(2**31)),
        ("v", "c", 3),
    ]
    biases_df = fit_biases(
        make_df(spark, ratings, "user_id string, item_id string, rating int")
    )
    design = np.array(
        [[name in row for name in "uvabc"] for row in ratings], dtype=float
    )
    scores = np.array([row[2] for row in ratings], dtype=float)
    biases = np.linalg.solve(
        design.T @ design + 5 * np.eye(5), design.T @ (scores - scores.mean())
    )
    expected = zip("uvabc", biases + scores.mean(), strict=True)
    assert_rows_equal(biases_df.select("entity_id", "adjusted_mean"), expected)


def test_solver_raises_when_no_fixed_point_exists(spark, monkeypatch):
    monkeypatch.setattr(fixed_point, "MAX_UPDATES", 3)
    with pytest.raises(fixed_point.ConvergenceError):
        fixed_point.solve(
            spark.range(2), lambda x: x.select("id", "value + 1 as value").rows, 1e-6
        )
