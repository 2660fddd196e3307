"""Reconcile a run's output files against the expected output."""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyway.operators.alignment import diff_line_blocks
from tallyway.operators.reconcile import MISSING, UNEXPECTED, diff_rows
from tallyway.sources import files, scratch
from tallyway.sources.listed import read_listed_lines

# Glob patterns for the marker and temporary files written by Spark, Hadoop and this library.
JOB_MARKERS = (
    "_SUCCESS",
    "_temporary",
    "_spark_metadata",
    ".*.crc",
    "_origin.json",
    "_draft-*",
)
# Auxiliary Parquet tables that this library's jobs write inside an output folder.
SIDE_TABLES = ("_quarantine", "_table")


@dataclass(frozen=True)
class ReconciliationResult:
    """Result of an unordered comparison. ``passed`` means that no expected line is missing."""

    passed: bool
    n_missing: int
    n_unexpected: int


@dataclass(frozen=True)
class OrderedReconciliationResult(ReconciliationResult):
    """Result of an ordered comparison. ``passed`` means that the lines and their order match."""

    n_jumps: int


def check_outputs(
    spark: SparkSession,
    expected_path: str,
    actual_path: str,
    output_dir: str,
    *,
    ignore_names: bool = False,
    merge_parts: bool = False,
    skip: Sequence[str] | None = None,
) -> ReconciliationResult:
    """Compare two folders of text files line by line, and write the differences.

    Files are matched by exact relative path. ``merge_parts`` treats a folder's ``part-*`` files as
    one file, and ``ignore_names`` treats each side as one file. Writes the Parquet tables
    ``missing`` and ``unexpected``, and ``verdict.json``, to ``output_dir``.

    Each side is listed once, and every listed file is read once, regardless of its name. Only
    files and folders whose name matches a glob pattern in ``skip`` are excluded. The default
    excludes ``JOB_MARKERS``, and folders (but not files) named in ``SIDE_TABLES``.
    """
    match_key = _file_match_key(ignore_names, merge_parts)
    with files.publishing(spark, output_dir) as staging_dir, scratch.scope(spark):
        expected = _read_all_lines(spark, expected_path, skip).withColumn(
            "file_name", match_key
        )
        actual = _read_all_lines(spark, actual_path, skip).withColumn(
            "file_name", match_key
        )
        is_missing = F.col("side") == MISSING
        diff = scratch.measure(
            diff_rows(expected, actual), missing=F.count_if(is_missing)
        )
        for side in (MISSING, UNEXPECTED):
            diff.rows.filter(F.col("side") == side).write.parquet(
                f"{staging_dir}/{side}"
            )
        n_missing = diff.totals["missing"]
        result = ReconciliationResult(n_missing == 0, n_missing, diff.count - n_missing)
        files.write_note(
            spark, f"{staging_dir}/verdict.json", json.dumps(asdict(result))
        )
    return result


def diff_outputs(
    spark: SparkSession,
    expected_path: str,
    actual_path: str,
    output_dir: str,
    *,
    ignore_names: bool = False,
    merge_parts: bool = False,
    skip: Sequence[str] | None = None,
) -> OrderedReconciliationResult:
    """Diff two folders of text files by line number, taking order and duplicates into account.

    Files are listed and matched as in ``check_outputs``. Files treated as one are concatenated in
    name order. Writes ``verdict.json`` and the Parquet table ``blocks`` to ``output_dir``, with
    one row per contiguous block of shared, missing or unexpected lines.
    """
    match_key = _file_match_key(ignore_names, merge_parts)
    key_columns = {"place": F.struct("file_name", "place"), "file_name": match_key}
    with files.publishing(spark, output_dir) as staging_dir, scratch.scope(spark):
        expected, actual = (
            _read_all_lines(spark, path, skip, placed=True).withColumns(key_columns)
            for path in (expected_path, actual_path)
        )
        blocks = scratch.save(
            diff_line_blocks(expected, actual, "place"), f"{staging_dir}/blocks"
        )
        count_exprs = (
            f"sum(if(kind = '{kind}', n_lines, 0))" for kind in (MISSING, UNEXPECTED)
        )
        totals = [
            total or 0
            for total in blocks.selectExpr(*count_exprs, "count_if(jumps_back)").first()
        ]
        result = OrderedReconciliationResult(not any(totals), *totals)
        files.write_note(
            spark, f"{staging_dir}/verdict.json", json.dumps(asdict(result))
        )
    return result


def read_differences(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read both tables written by ``check_outputs`` as ``(file_name, side, line)``."""
    differences = spark.read.parquet(
        f"{output_dir}/{MISSING}", f"{output_dir}/{UNEXPECTED}"
    )
    return differences.select("file_name", "side", "line")


def _file_match_key(ignore_names: bool, merge_parts: bool) -> Column:
    name = F.lit("") if ignore_names else F.col("file_name")
    return F.regexp_replace(name, r"(\A|/)part-[^/]*\z", "") if merge_parts else name


def _read_all_lines(
    spark: SparkSession, path: str, skip: Sequence[str] | None, placed: bool = False
) -> DataFrame:
    listing = files.list_files(spark, path, JOB_MARKERS if skip is None else skip)
    if skip is None:
        listing = [
            file
            for file in listing
            if set(file.name.split("/")[:-1]).isdisjoint(SIDE_TABLES)
        ]
    return read_listed_lines(spark, path, listing, placed)
