"""Differences between an expected and an actual table with the same columns.

Both sides are counted in a single aggregation. This makes the comparison null-safe and collapses
duplicate rows before the shuffle.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyway.operators.ordering import number_rows
from tallyway.operators.skew import repeat_rows

MISSING = "missing"
UNEXPECTED = "unexpected"


def count_copies(expected: DataFrame, actual: DataFrame) -> DataFrame:
    """Return each distinct row with its count on each side, ``n_expected`` and ``n_actual``."""
    return (
        union_sides(expected, actual)
        .groupBy(*expected.columns)
        .agg(
            F.count_if("is_expected").alias("n_expected"),
            F.count_if(~F.col("is_expected")).alias("n_actual"),
        )
    )


def diff_rows(
    expected: DataFrame, actual: DataFrame, repartition: bool = True
) -> DataFrame:
    """Return the rows that occur on only one side, labelled by ``side`` and keeping duplicates.

    A row present on both sides is not reported, even if its counts differ. If ``repartition`` is
    false, the task that counts a row also emits all its duplicates, which saves a shuffle when
    there are few.
    """
    side = F.when(F.col("n_actual") == 0, MISSING).otherwise(UNEXPECTED)
    n_copies = F.col("n_expected") + F.col("n_actual")
    unmatched = count_copies(expected, actual).filter("n_expected = 0 or n_actual = 0")
    diff_counts = unmatched.select(
        side.alias("side"), *expected.columns, n_copies.alias("copies")
    )
    return repeat_rows(diff_counts, "copies", most=math.inf if repartition else 0)


def find_missing_rows(expected: DataFrame, actual: DataFrame) -> DataFrame:
    """Return the expected rows that are absent from ``actual``, keeping duplicates."""
    return diff_rows(expected, actual).filter(F.col("side") == MISSING).drop("side")


def find_unexpected_rows(expected: DataFrame, actual: DataFrame) -> DataFrame:
    """Return the actual rows that are absent from ``expected``, keeping duplicates."""
    return diff_rows(expected, actual).filter(F.col("side") == UNEXPECTED).drop("side")


def compare_files(expected: DataFrame, actual: DataFrame) -> DataFrame:
    """Compare two ``(line_id, file_name, line)`` tables and return one summary row per file.

    A file has ``passed`` if no expected line is missing. It is ``identical`` if both sides have
    the same lines in the same order.
    """
    numbered = number_rows(
        union_sides(expected, actual), ["file_name", "is_expected"], ["line_id"], "pos"
    )
    by_position = numbered.groupBy("file_name", "line", "pos").agg(
        F.count_if("is_expected").alias("n_expected"),
        F.count_if(~F.col("is_expected")).alias("n_actual"),
    )
    by_line = by_position.groupBy("file_name", "line").agg(
        F.expr("sum(n_expected) as n_expected"),
        F.expr("sum(n_actual) as n_actual"),
        F.expr("bool_and(n_expected = n_actual) as in_place"),
    )
    return by_line.groupBy("file_name").agg(
        F.expr("sum(n_expected) as n_expected"),
        F.expr("sum(n_actual) as n_actual"),
        F.expr("sum(if(n_actual = 0, n_expected, 0)) as n_missing"),
        F.expr("sum(if(n_expected = 0, n_actual, 0)) as n_unexpected"),
        F.expr("bool_and(n_actual > 0) as passed"),
        F.expr("bool_and(in_place) as identical"),
    )


def union_sides(expected: DataFrame, actual: DataFrame) -> DataFrame:
    """Union both tables, flagging each row's source in ``is_expected``."""
    return expected.withColumn("is_expected", F.lit(True)).unionByName(
        actual.withColumn("is_expected", F.lit(False))
    )
