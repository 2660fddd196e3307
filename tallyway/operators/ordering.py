"""Skew-tolerant window operations over groups of any size.

A plain window sends a whole group to one task. Here rows are first range-partitioned by the sort
order, windows run within each range, and only a group's carry-over from its earlier ranges is
exchanged. At most one group continues into each range, so the carry-over is one row per partition.

``order`` must have no ties within a group, and ``keys`` must not contain nulls.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyway.sources import scratch

Order = Sequence[Column | str]


def top_k(rows: DataFrame, keys: Sequence[str], order: Order, k: int) -> DataFrame:
    """Return the first ``k`` rows of each group, numbered from 1 in ``pos``.

    Spark applies this limit in every task before the shuffle, so no task receives a full hot group.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn("pos", row_number).filter(F.col("pos") <= k)


def running_totals(
    rows: DataFrame, keys: Sequence[str], order: Order, **sums: Column
) -> DataFrame:
    """Add a per-group cumulative sum, including the current row, for each column in ``sums``."""
    partitioned, group_keys = _range_partition(rows, keys, order)
    preceding_ranges = (
        Window.partitionBy(*group_keys)
        .orderBy("range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = (
        partitioned.groupBy(*group_keys, "range")
        .agg(*(F.sum(value).alias(name) for name, value in sums.items()))
        .select(
            *group_keys,
            "range",
            *(F.sum(name).over(preceding_ranges).alias(f"_{name}") for name in sums),
        )
        .dropna()
    )
    range_window = Window.partitionBy(*group_keys, "range").orderBy(*order)
    cumulative_window = range_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    totals = (
        (F.sum(value).over(cumulative_window) + F.coalesce(f"_{name}", F.lit(0))).alias(
            name
        )
        for name, value in sums.items()
    )
    joined = partitioned.join(F.broadcast(offsets), [*group_keys, "range"], "left")
    return joined.select(*rows.columns, *totals)


def number_rows(
    rows: DataFrame, keys: Sequence[str], order: Order, name: str
) -> DataFrame:
    """Number each group's rows from 1, without gaps. With no ``keys`` the table is one group."""
    return running_totals(rows, keys, order, **{name: F.lit(1)})


def with_previous(
    rows: DataFrame, keys: Sequence[str], order: str, value: Column
) -> DataFrame:
    """Add ``previous``, the ``value`` of the group's preceding row, or null for its first row.

    ``value`` must not be null.
    """
    partitioned, group_keys = _range_partition(rows, keys, [order])
    group_window = Window.partitionBy(*group_keys).orderBy("range")
    carry_over = (
        partitioned.groupBy(*group_keys, "range")
        .agg(F.max_by(value, order).alias("closing"))
        .select(
            *group_keys, "range", F.lag("closing").over(group_window).alias("carried")
        )
        .filter(F.col("carried").isNotNull())
    )
    lagged_value = F.lag(value).over(
        Window.partitionBy(*group_keys, "range").orderBy(order)
    )
    joined = partitioned.join(F.broadcast(carry_over), [*group_keys, "range"], "left")
    return joined.select(
        *rows.columns, F.coalesce(lagged_value, "carried").alias("previous")
    )


def with_range_id(rows: DataFrame, order: Order) -> DataFrame:
    """Range-partition the rows by ``order`` and add the partition id as ``range``.

    Range boundaries come from a sample, so the result is materialized to keep them stable.
    """
    return scratch.save(
        rows.repartitionByRange(*order).withColumn("range", F.spark_partition_id())
    )


def _range_partition(
    rows: DataFrame, keys: Sequence[str], order: Order
) -> tuple[DataFrame, list[str]]:
    if not keys:
        rows = rows.withColumn("whole", F.lit(0))
        keys = ["whole"]
    return with_range_id(rows, [*keys, *order]), list(keys)
