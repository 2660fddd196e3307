"""Tests for ingesting feeds whose files are rotated or renamed. All test data is synthetic."""

from __future__ import annotations

from functools import partial

import pytest

from tallyway.cli import main
from tallyway.jobs import ingest
from tallyway.jobs.ingest import LoadResult
from tallyway.sources.records import RejectedInputError
from tallyway.sources.tables import LINE_RECORD_SCHEMA
from tests.support import as_if_large, assert_rows_equal, make_df, write_files


@pytest.fixture
def load(spark, tmp_path):
    def load_files(append_only=False, **weights_by_file):
        rows = [
            (line_id, file_name, f"a,b,{weight}")
            for file_name, weights in weights_by_file.items()
            for line_id, weight in enumerate(weights)
        ]
        lines_df = make_df(spark, rows, LINE_RECORD_SCHEMA)
        return ingest.load_edges(
            lines_df, str(tmp_path), append_only=append_only, follow_renames=True
        )

    return load_files


def read_stored_weights(spark, store_dir):
    return ingest.read_line_statuses(spark, str(store_dir)).select("weight")


def test_rotated_file_is_loaded_incrementally(spark, tmp_path, load):
    load_append_only = partial(load, append_only=True)
    load_append_only(log=[1, "x", 3])
    assert load_append_only(log=[5, 6], log1=[1, "x", 33, 4]) == LoadResult(2, 4, 0)
    assert load_append_only(log=[7], log1=[5, 6], log2=[1, "x", 33, 4]) == LoadResult(
        3, 1, 0
    )
    assert_rows_equal(
        read_stored_weights(spark, tmp_path), zip([1, None, 33, 4, 5, 6, 7])
    )
    ledger_df = ingest.read_ledger(spark, str(tmp_path)).select(
        "file_name", "n_rewrites", "balanced"
    )
    assert_rows_equal(
        ledger_df, [("log", 2, True), ("log1", 1, True), ("log2", 0, True)]
    )
    with pytest.raises(RejectedInputError, match="log has lost or changed"):
        load_append_only(log=[8], log1=[5, 6])


def test_copies_load_as_new_and_each_missing_file_matches_one_rename(
    spark, tmp_path, load
):
    load(stays=[1, 2], grows=[3], twin1=[5], twin2=[5])
    rename_candidates = {f"heir{n}": [5, 6] for n in range(3)}
    assert load(
        stays=[1, 2], copy=[1, 2], grows=[3, 4], fork=[3], **rename_candidates
    ) == LoadResult(6, 8, 0)
    assert_rows_equal(
        read_stored_weights(spark, tmp_path), zip([1, 2, 1, 2, 3, 4, 3, *[5, 6] * 3])
    )


def test_cli_follows_rename_of_large_file_on_disk(spark, tmp_path):
    lines = [f"a,b,{n}" for n in range(60)]
    store_dir = tmp_path / "store"
    command = [
        "load",
        "edges",
        write_files(tmp_path / "in", log=lines[:30]),
        str(store_dir),
    ]
    main(command)
    write_files(tmp_path / "in", log=lines[50:], rotated=lines[:50])
    with as_if_large(spark):
        main([*command, "--follow-renames", "--append-only"])
    assert_rows_equal(read_stored_weights(spark, store_dir), zip(range(60)))
