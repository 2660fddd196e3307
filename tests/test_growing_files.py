"""Tests for incremental loads of files that were appended to, completed or replaced."""

from __future__ import annotations

from random import Random

import pytest

from tallyway.jobs import ingest
from tallyway.jobs.ingest import LoadResult, load_edges, load_ratings
from tallyway.operators.graph.enumeration import enumerate_simple_routes
from tallyway.sources import files, records
from tallyway.sources.lines import read_lines, read_placed_lines
from tallyway.sources.records import RejectedInputError
from tallyway.sources.store import TableStore
from tests.support import as_if_large, assert_rows_equal, collect_rows, write_files
from tests.test_table_jobs import make_lines_df


@pytest.fixture
def store(spark, tmp_path):
    return TableStore(spark, str(tmp_path / "store"))


def test_reload_ingests_only_appended_lines(spark, store):
    lines = ["u::a::1", "u::a::1", "broken", "u::a::1"]
    load_results = [
        load_ratings(make_lines_df(spark, "f", *lines[:n]), store.root)
        for n in (3, 4, 4, 3)
    ]
    assert load_results == [
        LoadResult(1, 2, 1),
        LoadResult(1, 1, 0),
        LoadResult(0, 0, 0),
        LoadResult(0, 0, 0),
    ]
    statuses = ingest.read_line_statuses(spark, store.root).select("line_id", "status")
    assert_rows_equal(
        statuses, [(0, "ok"), (1, "ok"), (2, "too_few_fields"), (3, "ok")]
    )


def test_reloading_appended_edge_file_does_not_duplicate_routes(spark, store, tmp_path):
    lines = ["S,A,1", "A,B,1", "B,C,1", "C,D,1"]
    for count in 3, 4:
        input_dir = write_files(tmp_path / "in", edges=lines[:count])
        load_edges(read_placed_lines(spark, input_dir), store.root)
    assert_rows_equal(
        enumerate_simple_routes(store.read("accepted"), "S").select("node"), zip("ABCD")
    )


def test_incremental_loads_of_partial_files_match_full_load(spark, store, tmp_path):
    rng, input_dir = Random(1), tmp_path / "in"
    input_dir.mkdir()
    # Synthetic edge lines, some of them malformed.
    choices = ["a,b,12345", "a,b,12345", "c,d,-678", "broken", ""]
    texts = {f"f{n}": "\n".join(rng.choices(choices, k=3 + n**2)) for n in range(9)}
    spark.conf.set("spark.sql.files.maxPartitionBytes", 200)
    try:
        with as_if_large(spark):
            for fraction in 0.3, 0.65, 1:
                for name, text in texts.items():
                    (input_dir / name).write_text(text[: int(fraction * len(text))])
                load_edges(
                    read_placed_lines(spark, str(input_dir)),
                    store.root,
                    append_only=True,
                )
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    parsed = records.parse_edges(read_lines(spark, str(input_dir)))
    assert_rows_equal(
        store.read("accepted"),
        collect_rows(records.get_accepted_rows(parsed).drop("line")),
    )
    assert_rows_equal(
        store.read("quarantine"), collect_rows(records.get_rejected_rows(parsed))
    )


def test_completed_line_replaces_partial_line_after_interrupted_load(
    spark, store, monkeypatch
):
    def interrupt(*_):
        raise InterruptedError

    load_edges(make_lines_df(spark, "f", "bad", "a,b,1"), store.root)
    completed_lines = make_lines_df(spark, "f", "bad", "a,b,12")
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(files, "write_note", interrupt)
        load_edges(completed_lines, store.root)
    assert_rows_equal(store.read("accepted").select("weight"), [(1,)])
    assert load_edges(completed_lines, store.root, strict=True) == LoadResult(1, 1, 0)
    assert_rows_equal(store.read("accepted").select("weight"), [(12,)])


def test_append_only_rejects_changes_to_loaded_lines(spark, store):
    load_edges(make_lines_df(spark, "f", "a,b,1", "a,b,2"), store.root)
    with pytest.raises(RejectedInputError, match="f has lost or changed"):
        load_edges(
            make_lines_df(spark, "f", "a,b,9", "a,b,2", "a,b,3"),
            store.root,
            append_only=True,
        )
    assert store.version() == 1


def test_ledger_counts_completed_lines_once_and_reports_rewrites(spark, store):
    # Synthetic edge lines. The first version ends in a partial line, rejected until it is complete.
    for lines in ["bad", "a,b"], ["bad", "a,b,1", "a,b,1"], ["c,d,2"]:
        load_edges(
            make_lines_df(spark, "f", *lines).union(make_lines_df(spark, "g", "x,y,3")),
            store.root,
        )
    expected = [("f", 3, 1, 4, 3, 1, True), ("g", 1, 0, 1, 1, 0, True)]
    assert_rows_equal(ingest.read_ledger(spark, store.root), expected)


def test_ledger_reports_missing_and_untracked_rows(spark, store):
    load_edges(make_lines_df(spark, "f", "a,b,1", "a,b,2"), store.root)
    renamed = store.read("accepted").replace("f", "stray", "file_name")
    store.commit("by-hand", replace={"accepted": renamed})
    expected = [("f", 1, 0, 2, 0, 0, False), ("stray", 0, 0, 0, 2, 0, False)]
    assert_rows_equal(ingest.read_ledger(spark, store.root), expected)


def test_ledger_is_empty_after_empty_load(spark, store):
    load_ratings(make_lines_df(spark, "f"), store.root)
    assert ingest.read_ledger(spark, store.root).isEmpty()
