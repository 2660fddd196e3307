"""Test every built-in report against its reference SQL or brute-force implementation."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from unittest.mock import patch

import pytest

from tallyway.operators import pairs
from tallyway.plans import graph_sql, outputs_sql, ratings_sql, text_sql
from tallyway.plans.catalog import REPORTS
from tests.brute_force import graph, ratings, text
from tests.odd_tables import (
    write_skewed_ratings,
    write_empty_tables,
    write_edge_case_tables,
)
from tests.support import as_if_large, assert_rows_equal, connect_duckdb, collect_rows

REFERENCE_SQL = {
    name: getattr(module, name.upper())
    for module in (text_sql, ratings_sql, graph_sql, outputs_sql)
    for name in REPORTS
    if hasattr(module, name.upper())
}
CHECKS = vars(text) | vars(ratings) | vars(graph)


def verify_report(name, result, folder):
    connection = connect_duckdb(folder)
    if name in REFERENCE_SQL:
        expected = connection.sql(REFERENCE_SQL[name])
        assert result.column_names == expected.columns
        assert_rows_equal(collect_rows(result), expected.fetchall())
    else:
        CHECKS[f"check_{name}"](collect_rows(result), connection)


@pytest.fixture(scope="class")
def results(request, spark, folder):
    """Run the test class's selected reports concurrently, as each is mostly idle on small input."""

    def run_report(name):
        return REPORTS[name](spark, str(folder)).toArrow()

    selected_tests = (item for item in request.session.items if item.cls is request.cls)
    report_names = [item.callspec.params["name"] for item in selected_tests]
    pool = ThreadPoolExecutor(max_workers=5)
    yield {name: pool.submit(run_report, name) for name in report_names}
    pool.shutdown(cancel_futures=True)


@pytest.fixture(scope="class")
def folder(request, spark, data_dir, tmp_path_factory):
    """Yield the directory of the dataset named by the test class's ``tables`` attribute."""
    match request.cls.tables:
        case "sample":
            yield data_dir / "sf0.001"
        case "larger sample":
            yield data_dir / "sf0.01"
        case "odd":
            yield write_edge_case_tables(tmp_path_factory.mktemp("odd"))
        case "crawled":
            with patch.object(pairs, "HEAVY_BASKET", 70):
                yield write_skewed_ratings(
                    tmp_path_factory.mktemp("log"), request.cls.crawlers
                )
        case "empty":
            yield write_empty_tables(tmp_path_factory.mktemp("empty"))
        case "large":
            with as_if_large(spark):
                yield write_edge_case_tables(tmp_path_factory.mktemp("large"))


@pytest.mark.parametrize("name", REPORTS)
class TestOnOddRows:
    tables = "odd"

    def test_report(self, name, results, folder):
        verify_report(name, results[name].result(), folder)


@pytest.mark.parametrize("name", REFERENCE_SQL)
class TestOnSampleTables:
    tables = "sample"

    def test_report(self, name, results, folder):
        verify_report(name, results[name].result(), folder)


@pytest.mark.parametrize(
    "name",
    [
        "graph_communities",
        "movie_clusters",
        "file_topics",
        "rating_factor_model",
        "learned_recommendations",
        "approx_similar_movies",
        "approx_similar_users",
    ],
)
class TestQualityOnSampleTables:
    tables = "larger sample"

    def test_report(self, name, results, folder):
        verify_report(name, results[name].result(), folder)


@pytest.mark.parametrize(
    "name",
    [
        "shortest_paths_many_sources",
        "shortest_paths_refresh",
        "route_chokepoints",
        "triangle_counts",
        "file_topics",
        "inverted_index",
        "approx_frequent_words",
        "co_rating_pages",
        "co_ratings_merge",
        "user_recommendations",
        "reconcile_verdicts",
    ],
)
class TestEachFamilyWithPlansForLargeData:
    tables = "large"

    def test_report(self, name, results, folder):
        verify_report(name, results[name].result(), folder)


@pytest.mark.parametrize(
    "name",
    [
        "movie_similarity",
        "similar_movies",
        "movie_association_rules",
        "movie_similarity_routes",
        "user_recommendations",
        "slope_one_predictions",
        "learned_recommendations",
    ],
)
class TestWithADominantUser:
    tables, crawlers = "crawled", 1

    def test_report(self, name, results, folder):
        verify_report(name, results[name].result(), folder)


class TestWithTwoEqualCrawlers(TestWithADominantUser):
    crawlers = 2


class TestWithSeveralCrawlers(TestWithADominantUser):
    crawlers = 5


@pytest.mark.thorough
class TestOnEmptyTables(TestOnOddRows):
    tables = "empty"


@pytest.mark.thorough
class TestWithPlansForLargeData(TestOnOddRows):
    tables = "large"
