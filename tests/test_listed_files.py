"""Tests for reading listed files with arbitrary names, and the output reconciliation that uses it."""

from __future__ import annotations

import bz2
import gzip
from pathlib import Path
from unittest.mock import patch

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyway.jobs.reconcile import (
    ReconciliationResult,
    check_outputs,
    read_differences,
)
from tallyway.sources import files, listed, task_io
from tallyway.sources.listed import read_listed_lines
from tests.support import assert_rows_equal, collect_rows

EDGE_CASE_FILE_NAMES = [
    *"_day=1/p.txt b._COPYING_ _table _metadata .env _x/plain.txt d._COPYING_/e -".split(),
    *"a* a? [a] {a,b} a\\b a b 12:00.txt c:d/e a%20b _%41 #1 a+b _é😀 ü".split(),
    "two words/_ and\nmore",
]
# Synthetic test data, deliberately corrupted.
EDGE_CASE_CONTENT = (
    "\ufeff\ufeffone\r\n\r\n\rtwo\n\ufeff3\x0b\x0c\x85\n".encode() + b"\xff\xfe\n\nlast"
)


def write(directory: Path, contents: dict[str, bytes]) -> str:
    directory.mkdir()
    for name, content in contents.items():
        (directory / name).parent.mkdir(exist_ok=True)
        (directory / name).write_bytes(content)
    return str(directory)


def read(spark, path):
    return read_listed_lines(spark, path, files.list_files(spark, path))


def test_reports_each_missing_line_once_regardless_of_file_name(spark, tmp_path):
    approved_dir = write(
        tmp_path / "old", {name: b"kept\nlost\n" for name in EDGE_CASE_FILE_NAMES}
    )
    run_dir = write(
        tmp_path / "new", {name: b"kept\n" for name in EDGE_CASE_FILE_NAMES}
    )
    with patch.object(
        files, "first_bytes", side_effect=AssertionError("read outside a task")
    ):
        check_outputs(spark, approved_dir, run_dir, str(tmp_path / "out"))
    actual = read_differences(spark, str(tmp_path / "out"))
    assert_rows_equal(
        actual, [(name, "missing", "lost") for name in EDGE_CASE_FILE_NAMES]
    )


@pytest.mark.parametrize(
    "skip, n_missing", [(None, 2), ([], 4), (["_*", "*COPYING_"], 0)]
)
def test_check_fails_on_missing_approved_files_unless_skipped(
    spark, tmp_path, skip, n_missing
):
    names = "b._COPYING_", "_table", "_quarantine/part-0", "_SUCCESS"
    input_dirs = write(tmp_path / "old", dict.fromkeys(names, b"x")), write(
        tmp_path / "new", {}
    )
    result = check_outputs(spark, *input_dirs, str(tmp_path / "out"), skip=skip)
    assert result == ReconciliationResult(n_missing == 0, n_missing, 0)


def test_task_reader_matches_spark_on_byte_ranges_and_compressed_files(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(listed, "RANGE_BYTES", 4)
    contents = {
        "a": EDGE_CASE_CONTENT,
        "a.gz": gzip.compress(EDGE_CASE_CONTENT) * 2,
        "a.bz2": bz2.compress(EDGE_CASE_CONTENT),
    }
    contents |= {"empty": b"", "mark": EDGE_CASE_CONTENT[:3]}
    spark_reader_df = read(spark, write(tmp_path / "plain", contents))
    task_reader_df = read(
        spark, write(tmp_path / "hidden", {f"_{n}": c for n, c in contents.items()})
    )
    expected = collect_rows(
        spark_reader_df.selectExpr("'_' || file_name", "binary(line)")
    )
    assert_rows_equal(task_reader_df.selectExpr("file_name", "binary(line)"), expected)
    assert (
        "Arrow" not in spark_reader_df._jdf.queryExecution().executedPlan().toString()
    )
    assert task_reader_df.selectExpr("spark_partition_id()").distinct().count() > 1


@settings(deadline=None, database=None, derandomize=True, max_examples=300)
@given(st.text("ab\r\n", min_size=1, max_size=30), st.integers(1, 9), st.integers(1, 5))
def test_each_line_belongs_to_exactly_one_range(
    tmp_path_factory, text, range_bytes, chunk_bytes
):
    file = tmp_path_factory.getbasetemp() / "ranges.txt"
    file.write_bytes(text.encode())
    file_info = {"file_name": "f", "uri": file.as_uri(), "codec": ""}
    starts = range(0, len(text), range_bytes)
    ranges = [
        {**file_info, "start": start, "end": min(start + range_bytes, len(text))}
        for start in starts
    ]
    with patch.object(task_io, "CHUNK_BYTES", chunk_bytes):
        batches = list(task_io.read_line_ranges([pa.RecordBatch.from_pylist(ranges)]))
    assert (
        pa.Table.from_batches(batches)["line"].to_pylist() == text.encode().splitlines()
    )


def test_reads_hidden_file_and_rejects_unsupported_codec_or_missing_path(
    spark, tmp_path
):
    input_dir = write(tmp_path / "in", {"_one": b"x\n", "_two.snappy": b"?"})
    assert_rows_equal(read(spark, f"{input_dir}/_one"), [("_one", "x")])
    with pytest.raises(OSError, match="plain name"):
        read(spark, input_dir)
    with pytest.raises(FileNotFoundError):
        check_outputs(spark, f"{input_dir}/absent", input_dir, str(tmp_path / "out"))
