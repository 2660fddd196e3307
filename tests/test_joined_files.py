"""Tests for merging the output of multiple tasks into files on each type of file system."""

from __future__ import annotations

from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from tallyway.jobs import co_ratings
from tallyway.sources import files, joined
from tallyway.sources.joined import write_fragments, write_one_file
from tallyway.sources.lines import BYTE_ORDER_MARK
from tests.support import as_if_large, read_output_lines, write_files


@pytest.fixture(params=["concatenating", "mounted", "streaming"])
def file_system(request, spark, monkeypatch):
    """Simulate each file system type with the local one, which supports concat without checksums."""
    hadoop_conf = spark._jsc.hadoopConfiguration()
    raw_fs_settings = {
        "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
        "fs.file.impl.disable.cache": "true",
    }
    monkeypatch.setattr(joined, "BLOCK_BYTES", 100)
    monkeypatch.setattr(joined, "_is_mounted", lambda *_: request.param == "mounted")
    for name, value in (
        raw_fs_settings.items() if request.param == "concatenating" else ()
    ):
        hadoop_conf.set(name, value)
    with patch.object(files, "concatenate", wraps=files.concatenate) as concatenate_spy:
        yield request.param
    for name in raw_fs_settings:
        hadoop_conf.unset(name)
    assert concatenate_spy.called == (request.param == "concatenating")


@pytest.fixture
def part_sizes(monkeypatch):
    """Record the sizes of the parts merged into each output file."""
    sizes, original_join = [], joined._join

    def join_spy(spark, staging_dir, groups, output_dir):
        sizes.extend([part.length for part in parts] for parts in groups)
        original_join(spark, staging_dir, groups, output_dir)

    monkeypatch.setattr(joined, "_join", join_spy)
    return sizes


def read_part_files(directory):
    return [part.read_bytes() for part in sorted(directory.glob("part-*"))]


def test_merged_file_matches_single_task_output(
    spark, tmp_path, file_system, part_sizes
):
    output_dir = tmp_path / "my é+%41"
    line = F.concat(F.lit(BYTE_ORDER_MARK), "id")
    write_one_file(
        spark.range(0, 120, 1, 12).filter("id not between 20 and 50"),
        line,
        str(output_dir),
    )
    expected = "".join(
        f"{BYTE_ORDER_MARK}{n}\n" for n in range(120) if not 20 <= n <= 50
    )
    assert read_part_files(output_dir) == [expected.encode("utf-8-sig")]
    assert spark.read.text(str(output_dir)).count() == 89
    assert [path.name for path in output_dir.glob("_*")] == ["_SUCCESS"]
    assert list(map(len, part_sizes)) == ([] if file_system == "streaming" else [9])


def test_line_can_span_partitions_but_not_files(spark, tmp_path, file_system):
    fragment = F.expr("concat(id, if(id in (4, 9, 34, 49, 59), '\\n', 'é'))")
    write_fragments(spark.range(0, 60, 1, 6), fragment, str(tmp_path / "my é+%41"))
    texts = [f"{n}{chr(10) if n in (4, 9, 34, 49, 59) else 'é'}" for n in range(60)]
    expected = [
        "".join(texts[start:end]).encode()
        for start, end in ((0, 10), (10, 50), (50, 60))
    ]
    assert read_part_files(tmp_path / "my é+%41") == expected
    assert spark.read.text(str(tmp_path / "my é+%41")).count() == 5


@pytest.mark.parametrize("write", [write_one_file, write_fragments])
def test_empty_input_writes_empty_file(spark, tmp_path, write):
    write(spark.range(0), F.lit("x"), str(tmp_path / "out"))
    assert read_part_files(tmp_path / "out") == [b""]


@pytest.mark.parametrize("ascending", [False, True])
def test_hot_pair_is_written_as_one_tab_separated_line_by_multiple_tasks(
    spark, tmp_path, part_sizes, ascending
):
    entries = [*(f"(u{n:03}, {n % 5}, é)" for n in range(150)), *["(u050, 0, é)"] * 250]
    records = [
        *(f"b,c::\t{entry}" for entry in entries),
        "a,b::(v, 1, 2)",
        "c,d::(v, 3, 4)",
    ]
    input_dir = write_files(tmp_path / "in", data=records)
    with as_if_large(spark):
        co_ratings.group_staged_pairs(
            spark, input_dir, str(tmp_path / "o"), users_ascending=ascending
        )
    hot_line = f"b,c\t[{','.join(sorted(entries, reverse=not ascending))}]\n"
    expected = f"a,b\t[(v, 1, 2)]\n{hot_line}c,d\t[(v, 3, 4)]\n"
    assert b"".join(read_part_files(tmp_path / "o")) == expected.encode()
    assert max(map(max, part_sizes)) < len(hot_line) / 2


def test_hot_pair_is_written_as_one_tuple_line_by_multiple_tasks(
    spark, tmp_path, part_sizes
):
    ratings = [f"u{n}::{movie}::{n % 12}" for n in range(200) for movie in ("M1", "M2")]
    input_dir = write_files(tmp_path / "in", data=[*ratings, "u7::M3::1", "u7::M1::10"])
    co_ratings.co_ratings_as_tuples(
        spark, input_dir, str(tmp_path / "whole"), keep_table=True
    )
    with as_if_large(spark):
        co_ratings.co_ratings_as_tuples(spark, input_dir, str(tmp_path / "joined"))
    expected = sorted(read_output_lines(tmp_path / "whole"))
    assert sorted(read_output_lines(tmp_path / "joined")) == expected
    assert max(map(max, part_sizes)) < max(map(len, expected)) / 2
