"""Tests for the command-line interface."""

from __future__ import annotations

import inspect
import json

import pyarrow.parquet as pq
import pytest

from tallyway.cli import build_parser, main
from tallyway.sources.tables import SCHEMAS
from tests.support import (
    make_arrow_table,
    assert_rows_equal,
    at,
    read_output_lines,
    write_files,
)


@pytest.fixture
def run(spark, tmp_path):
    """Return a command runner that expands ``@name`` to a path under ``tmp_path``."""
    return lambda command: main(
        [arg.replace("@", f"{tmp_path}/") for arg in command.split()]
    )


@pytest.fixture
def edges(tmp_path):
    table = make_arrow_table([("S", "A", 1), ("A", "B", 1)], SCHEMAS["graph_edges"])
    pq.write_table(table, tmp_path / "graph_edges.parquet")


@pytest.mark.parametrize(
    "command",
    [
        "co-ratings in out --strict --arrival-order --users-ascending",
        "stage-pairs in out",
        "group-pairs in out --page-size 9",
        "summarize audiences in out",
        "co-rating-tuples in out --keep-table",
        "shortest-paths S in out --many-files --exhaustive",
        "load edges in store --append-only",
        "check approved run out --merge-parts --skip *.log _SUCCESS",
        "recover-ratings in out --strict",
        "correct-spelling in out --min-count 3",
        "unused-folders store",
        "publish-routes S edges report",
        "audit-routes report edges out",
        "backtest log feed out",
        "train topics in out",
        "resumable-paths S edges run --max-steps 3",
    ],
)
def test_parsed_arguments_match_job_signature(command):
    arguments = vars(build_parser().parse_args(command.split()))
    inspect.signature(arguments.pop("run")).bind("spark", **arguments)


def test_word_count_and_check_commands(run, tmp_path, capsys):
    write_files(tmp_path / "in", text=["b a b"])
    write_files(tmp_path / "approved", counts=["b\t2", "a\t7"])
    assert run("word-count @in @out") == 0
    assert read_output_lines(tmp_path / "out") == ["b\t2", "a\t1"]
    assert run("check @approved @out @verdict --ignore-names") == 1
    assert json.loads(capsys.readouterr().out)["n_missing"] == 1
    with pytest.raises(SystemExit, match="2"):
        run("word-count @in @out")
    assert "already exists" in capsys.readouterr().err


def test_rejects_missing_input(run, tmp_path, capsys):
    with pytest.raises(SystemExit, match="2"):
        run("word-count @nowhere @out")
    assert "nowhere" in capsys.readouterr().err
    assert list(tmp_path.iterdir()) == []


def test_report_with_options(run, spark, edges, tmp_path):
    run('report simple_routes @ @out --options {"source":"S","max_hops":1}')
    assert_rows_equal(spark.read.parquet(str(tmp_path / "out")), [("A", 1, 1, "S-A")])


def test_bottleneck_incremental_load_and_ledger_commands(
    run, spark, edges, tmp_path, capsys
):
    run("bottleneck B @graph_edges.parquet @out --sources S X")
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "out")), [("S", "A", ["S", "A", "B"])]
    )
    for count in 3, 4:
        write_files(tmp_path / "in", feed=["u::m::1"] * count)
        run("load ratings @in @store")
    load_results = map(json.loads, capsys.readouterr().out.splitlines())
    assert [result["n_accepted"] for result in load_results] == [3, 1]
    assert run("ledger @store @ledger") == 0
    assert json.loads(capsys.readouterr().out) == {"n_files": 1, "n_unbalanced": 0}


def test_merge_initializes_store(run, spark, edges, tmp_path):
    changes = make_arrow_table(
        [(7, "A", "B", "set", 5, at(1))], SCHEMAS["edge_changes"]
    )
    pq.write_table(changes, tmp_path / "changes.parquet")
    run(
        "merge links @changes.parquet @store day-1 --initial @graph_edges.parquet --export @out"
    )
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "out")),
        [("S", "A", 1, None), ("A", "B", 5, 7)],
    )


def test_stream_once(run, spark, tmp_path):
    write_files(tmp_path / "in", one=["a"], two=["a"])
    run("stream word-counts @in @state --files-per-batch 1 --export @out")
    assert_rows_equal(spark.read.parquet(str(tmp_path / "out")), [("a", 2)])
    with pytest.raises(SystemExit, match="2"):
        run("stream route-costs @in @other")
