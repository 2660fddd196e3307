"""Helpers for building test input and comparing results."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tallyway.operators import skew
from tallyway.operators.graph import search

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def make_arrow_table(rows: Iterable[tuple], schema: str) -> pa.Table:
    """Rows as an Arrow table, for a schema such as ``'word string, cnt bigint'``."""
    types = {
        name: _ARROW_TYPES[dtype] for name, dtype in map(str.split, schema.split(","))
    }
    records = [dict(zip(types, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, pa.schema(types))


def make_df(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    """Build a DataFrame from rows, interpreting timestamps as UTC."""
    return spark.createDataFrame(make_arrow_table(rows, schema))


@contextmanager
def as_if_large(spark: SparkSession, hot_above: int = 5) -> Iterator[None]:
    """Force large-data plans on small input: no broadcasts, many range partitions, hot keys."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        with (
            patch.multiple(
                skew, SLICE_ROWS=hot_above, TILE_ROWS=hot_above, REPEAT_ROWS=hot_above
            ),
            patch.multiple(search, MIN_RESTING=1, RESTING_PER_ACTIVE=1),
        ):
            yield
    finally:
        for name in settings:
            spark.conf.unset(name)


def connect_duckdb(directory: Path | str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each Parquet table in a directory."""
    db = duckdb.connect()
    for table in Path(directory).glob("*.parquet"):
        files = table / "*.parquet" if table.is_dir() else table
        db.sql(f"CREATE VIEW {table.stem} AS FROM '{files}'")
    return db


def collect_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect a result as tuples, converting timestamps to naive UTC datetimes."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    columns = (
        (
            column.cast(pa.timestamp("us"))
            if pa.types.is_timestamp(column.type)
            else column
        )
        for column in table.columns
    )
    return list(zip(*(column.to_pylist() for column in columns), strict=True))


def assert_rows_equal(actual: DataFrame | Iterable[tuple], expected: Iterable[tuple]):
    """Assert rows match in any order, counting duplicates. Floats must agree to nine digits."""
    actual_rows = sorted(
        collect_rows(actual) if isinstance(actual, DataFrame) else actual,
        key=_non_float_sort_key,
    )
    expected_rows = sorted(expected, key=_non_float_sort_key)
    for actual_row, expected_row in zip(actual_rows, expected_rows, strict=False):
        matches = (
            _is_close(a, b) for a, b in zip(actual_row, expected_row, strict=True)
        )
        assert actual_row == expected_row or all(
            matches
        ), f"{actual_row} instead of {expected_row}"
    assert len(actual_rows) == len(expected_rows)


def assert_estimates_close(estimates: dict, exact: dict, share: float):
    """Assert that estimates are close to the exact values.

    At least 95% must be within a relative error of ``share`` or an absolute error of 2.
    All must be within a relative error of ``3 * share`` or an absolute error of 5.
    """
    assert estimates.keys() == exact.keys()
    errors = [(abs(estimates[key] - value), value) for key, value in exact.items()]
    assert all(error <= max(3 * share * value, 5) for error, value in errors)
    assert sum(error <= max(share * value, 2) for error, value in errors) >= 0.95 * len(
        errors
    )


def write_files(directory: Path, **files: Iterable[str]) -> str:
    """Write each keyword argument's lines to ``<name>.txt`` and return the directory path."""
    directory.mkdir(parents=True, exist_ok=True)
    for name, lines in files.items():
        text = "".join(f"{line}\n" for line in lines)
        (directory / f"{name}.txt").write_text(text, encoding="utf-8")
    return str(directory)


def read_output_lines(directory: Path) -> list[str]:
    """Read a job's output lines from its part files in file name order."""
    text = "".join(
        part.read_text(encoding="utf-8-sig")
        for part in sorted(directory.glob("part-*"))
    )
    return text.split("\n")[:-1]


def at(day: int, hour: int = 0, minute: int = 0, second: int = 0) -> datetime:
    """Return a naive UTC datetime in July 2024."""
    return datetime(2024, 7, day, hour, minute, second)


def _non_float_sort_key(row: tuple) -> str:
    return repr([None if isinstance(value, float) else value for value in row])


def _is_close(a: object, b: object) -> bool:
    if isinstance(a, float) and isinstance(b, float | int):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
    return a == b
