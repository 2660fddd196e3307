"""Integer surrogate keys for iterative jobs that repeatedly look up values by the same keys."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyway.operators.skew import lookup_columns
from tallyway.sources import scratch
from tallyway.sources.scratch import MaterializedTable

# Each array element takes 8 bytes, so this limits a broadcast to about 32 MB.
MAX_PACKED = 4_000_000
# Values per array. A power of two, so that each partition's first id aligns with an array boundary.
_RUN = 256


def assign_value_ids(rows: DataFrame, column: str, name: str) -> MaterializedTable:
    """Return the distinct values of ``column``, each with a unique integer id in ``name``."""
    distinct_values = rows.select(column).distinct()
    return scratch.measure(
        distinct_values.withColumn(name, F.monotonically_increasing_id())
    )


def lookup_by_value_id(
    rows: DataFrame, table: MaterializedTable, output_columns: Mapping[str, str]
) -> DataFrame:
    """Like ``lookup_columns``, for a table with a numeric value for every ``assign_value_ids`` id.

    The ids serve as array indices and need not be stored. This allows a much larger table to be
    broadcast, which avoids shuffling ``rows``.
    """
    if table.small or table.count > MAX_PACKED:
        return lookup_columns(rows, table, output_columns)
    key, value = table.rows.columns
    packed_values = table.rows.groupBy(F.expr(f"{key} div {_RUN} as run")).agg(
        F.sort_array(F.collect_list(F.struct(key, value)))[value].alias("packed")
    )
    for id_column, output_column in output_columns.items():
        rows = (
            rows.withColumn("run", F.expr(f"{id_column} div {_RUN}"))
            .join(F.broadcast(packed_values), "run")
            .selectExpr(
                *rows.columns, f"packed[int({id_column} % {_RUN})] as {output_column}"
            )
        )
    return rows
