"""Tests for incremental loads and merges, and for resuming interrupted searches."""

from __future__ import annotations

import pytest

from tallyway.jobs import audit, history, ingest, routes
from tallyway.operators.graph.search import NegativeCycleError
from tallyway.sources.records import RejectedInputError
from tallyway.sources.store import TableStore
from tallyway.sources.tables import LINE_RECORD_SCHEMA, SCHEMAS
from tests.support import assert_rows_equal, at, make_df


@pytest.fixture
def store_dir(tmp_path):
    return str(tmp_path / "store")


def make_lines_df(spark, file_name, *lines, first_id=0):
    return make_df(
        spark,
        [(n, file_name, line) for n, line in enumerate(lines, first_id)],
        LINE_RECORD_SCHEMA,
    )


def make_rating_log_df(spark, *ratings):
    rows = [(n, *rating, at(5), at(5)) for n, rating in enumerate(ratings)]
    return make_df(spark, rows, SCHEMAS["movie_ratings"])


def edges(spark, *rows):
    return make_df(spark, rows, SCHEMAS["graph_edges"])


def changes(spark, *rows):
    return make_df(spark, rows, SCHEMAS["edge_changes"])


def test_only_new_files_are_loaded(spark, store_dir):
    monday_df = make_lines_df(spark, "mon", "u::m::+4", "u::m::+4", "u::m::x")
    combined_df = monday_df.unionByName(make_lines_df(spark, "tue", "", first_id=3))
    results = [
        ingest.load_ratings(df, store_dir) for df in (monday_df, monday_df, combined_df)
    ]
    assert results == [
        ingest.LoadResult(1, 2, 1),
        ingest.LoadResult(0, 0, 0),
        ingest.LoadResult(1, 0, 1),
    ]
    store = TableStore(spark, store_dir)
    assert_rows_equal(
        store.read("accepted").select("line_id", "rating"), [(0, 4), (1, 4)]
    )
    rejected = [(2, "mon", "u::m::x", "bad_rating"), (3, "tue", "", "too_few_fields")]
    assert_rows_equal(store.read("quarantine"), rejected)


def test_file_with_same_name_and_new_content_is_loaded(spark, store_dir):
    first_df = make_lines_df(spark, "ratings.txt", "u::m::1")
    second_df = make_lines_df(spark, "ratings.txt", "u::m::2")
    accepted_counts = [
        ingest.load_ratings(df, store_dir).n_accepted
        for df in (first_df, second_df, first_df, second_df)
    ]
    assert accepted_counts == [1, 1, 0, 0]
    assert_rows_equal(
        TableStore(spark, store_dir).read("accepted").select("rating"), [(1,), (2,)]
    )


def test_strict_load_commits_nothing_on_invalid_input(spark, store_dir):
    with pytest.raises(RejectedInputError):
        ingest.load_edges(
            make_lines_df(spark, "mon", "a,b,1", "a,b,1.5"), store_dir, strict=True
        )
    assert TableStore(spark, store_dir).version() == 0


def test_late_change_corrects_edge_history(spark, store_dir):
    history.load_link_history(
        edges(spark, ("a", "b", 5), ("a", "b", 7), ("c", "c", 1)), store_dir
    )
    initial_changes_df = changes(
        spark, (1, "a", "b", "set", 8, at(9)), (2, "a", "b", "remove", None, at(20))
    )
    history.merge_link_history(initial_changes_df, store_dir, "1")
    late_changes_df = changes(
        spark,
        (3, "a", "b", "set", 8, at(4)),
        (4, "a", "b", "set", 6, at(25)),
        (5, "a", "b", "set", 8, at(25)),
        (6, "a", "b", "SET", 1, at(1)),
    )
    for batch_id in "2", "2 again":
        history_df = history.merge_link_history(late_changes_df, store_dir, batch_id)
    expected = [(1, 5, None, at(4)), (2, 8, at(4), at(20)), (3, 8, at(25), None)]
    assert_rows_equal(
        history_df,
        [*(("a", "b", *row) for row in expected), ("c", "c", 1, 1, None, None)],
    )
    assert_rows_equal(history.get_edges_as_of(history_df, at(22)), [("c", "c", 1)])
    assert history.read_quarantine(spark, store_dir).count() == 1


def test_audit_reports_invalid_routes(spark, tmp_path):
    old_edges = [("S", "A", 1), ("S", "B", 5), ("S", "C", 1), ("C", "D", 1)]
    new_edges = [
        ("S", "A", 1),
        ("S", "B", 5),
        ("S", "C", 2),
        ("A", "B", 1),
        ("A", "D", 1),
    ]
    report_dir = str(tmp_path / "report")
    output_dir = str(tmp_path / "out")
    audit.publish_routes(edges(spark, *old_edges), "S", report_dir)
    assert audit.audit_routes(
        edges(spark, *new_edges), report_dir, output_dir
    ) == dict.fromkeys(audit.AUDIT_STATUSES, 1)
    faults_df = spark.read.parquet(f"{output_dir}/faults").select(
        "node", "current_cost", "verdict"
    )
    assert_rows_equal(
        faults_df, [("B", 5, "beaten"), ("C", 2, "mispriced"), ("D", None, "broken")]
    )


def test_route_table_applies_changes_after_failed_refresh(spark, store_dir):
    edges_df = edges(spark, ("S", "A", 1), ("A", "B", 1), ("S", "B", 9))
    routes.load_route_table(edges_df, "S", store_dir)
    with pytest.raises(NegativeCycleError):
        routes.refresh_route_table(
            changes(spark, (1, "B", "A", "set", -5, at(1))), store_dir, "1"
        )
    removal_df = changes(spark, (2, "S", "A", "remove", None, at(2)))
    assert_rows_equal(
        routes.refresh_route_table(removal_df, store_dir, "2"),
        [("A", 1, None), ("B", 2, 9)],
    )
    assert spark.read.parquet(f"{store_dir}/links/*").count() == 3 + 1
    additions_df = changes(
        spark, (3, "S", "C", "set", 2, at(3)), (4, "C", "A", "set", 2, at(3))
    )
    expected = [("A", None, 4), ("B", 9, 5), ("C", None, 2)]
    assert_rows_equal(
        routes.refresh_route_table(additions_df, store_dir, "3"), expected
    )


def test_search_resumes_from_committed_state_only(spark, tmp_path):
    edges_df = edges(
        spark, ("S", "A", 1), ("A", "B", 1), ("B", "C", 1), ("S", "C", 9), ("X", "S", 1)
    )
    routes.prepare_search(edges_df, "S", str(tmp_path))
    assert routes.resume_search(spark, str(tmp_path), max_steps=2) is None
    with pytest.raises(FileExistsError, match="was built for"):
        routes.prepare_search(edges_df, "X", str(tmp_path))
    with pytest.raises(FileNotFoundError):
        TableStore(spark, str(tmp_path)).read("report")
    # Simulate the partial files left by a run that is killed mid-write.
    (tmp_path / "labels" / "half-written").mkdir()
    (tmp_path / "labels" / "half-written" / "part-0.parquet").write_bytes(b"PAR1")
    (tmp_path / "commits" / "_draft").write_text("{")

    report_df = routes.resume_search(spark, str(tmp_path), max_steps=2)
    reachable_rows = [("A", 1, 1, "S-A"), ("B", 2, 2, "S-A-B"), ("C", 3, 3, "S-A-B-C")]
    assert_rows_equal(report_df, [*reachable_rows, ("X", -1, None, "")])
