"""Merge functions that reduce each key to one row, regardless of row order or batching."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyway.sources.store import MergeFunction


def sum_by(*keys: str) -> MergeFunction:
    """Return a merge function that sums all non-key columns per key."""

    def merge(df: DataFrame) -> DataFrame:
        sums = (F.sum(name).alias(name) for name in df.columns if name not in keys)
        return df.groupBy(*keys).agg(*sums)

    return merge


def latest_by(
    keys: Sequence[str], order: Sequence[str], summed: Sequence[str] = ()
) -> MergeFunction:
    """Return a merge function that keeps the latest row per key by ``order``.

    Nulls sort first. The ``summed`` columns are summed over all of the key's rows.
    """

    def merge(df: DataFrame) -> DataFrame:
        other_columns = (
            name for name in df.columns if name not in (*keys, *order, *summed)
        )
        latest = F.max(F.struct(*order, *other_columns)).alias("latest")
        merged = df.groupBy(*keys).agg(
            latest, *(F.sum(name).alias(name) for name in summed)
        )
        return merged.select(*keys, "latest.*", *summed).select(*df.columns)

    return merge
