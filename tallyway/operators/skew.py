"""Skew-tolerant joins that stay balanced when one key holds a large share of the rows.

Hot key detection affects only partitioning; every row is always joined. Salts are hashes of row
content, so a retried task sends its rows to the same partitions.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyway.operators.ordering import Order, running_totals, top_k
from tallyway.sources import scratch
from tallyway.sources.scratch import MaterializedTable

# Keys are hashed into shards, and only the heaviest in each shard are split. This caps the hot key
# broadcast at 10,000 rows. A key excluded by the cap is lighter than 100 keys that are split.
SHARDS = 100
HOT_KEYS_PER_SHARD = 100
# A key with more rows than this is hot, and is split into slices of about this size.
SLICE_ROWS = 100_000
# Maximum number of slices per key. Beyond this, the slice size grows instead.
MAX_SLICES = 4_096
# Approximate number of rows sampled per slice when detecting hot keys.
SAMPLED_PER_SLICE = 100
# Rows per side of one tile of a many-to-many join.
TILE_ROWS = 200
# Maximum number of copies of a row that a task generates in one batch.
REPEAT_ROWS = 50_000
# Number of narrow rows that a task can group and sort without spilling to disk.
TASK_ROWS = 1_000_000


def find_hot_keys(
    rows: DataFrame, keys: Sequence[str], threshold: float = math.inf
) -> DataFrame | None:
    """Return the keys estimated to exceed ``SLICE_ROWS`` rows, with their number of ``slices``.

    ``threshold`` replaces ``SLICE_ROWS`` if it is lower. The result has a broadcast hint, or is
    None if there are no hot keys.
    """
    effective_threshold = min(threshold, SLICE_ROWS)
    fraction = min(1.0, SAMPLED_PER_SLICE / effective_threshold)
    sample = rows.select(*keys).dropna().sample(fraction, seed=0)
    hot_keys = _find_heaviest_keys(
        sample, keys, effective_threshold * fraction, "slices"
    )
    arrow_table = hot_keys.toArrow()
    return (
        F.broadcast(rows.sparkSession.createDataFrame(arrow_table))
        if arrow_table.num_rows
        else None
    )


def apply_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    transform: Callable[[DataFrame], DataFrame],
    hot: DataFrame | None,
    n_expanded_rows: int = 0,
) -> DataFrame:
    """Apply ``transform``, which expands each key's rows and then aggregates by key.

    Regular keys are repartitioned by key first, so the expanded rows need no shuffle. Rows of the
    ``hot`` keys, as returned by ``find_hot_keys``, are distributed across all partitions instead.
    ``n_expanded_rows``, the number of rows to aggregate, raises the partition count if it is large.
    """
    n_partitions = partition_count_for(rows, n_expanded_rows)
    if hot is None:
        return transform(rows.repartition(n_partitions, *keys))
    regular_rows = rows.join(hot, list(keys), "anti").repartition(n_partitions, *keys)
    hot_rows = rows.join(hot, list(keys), "semi").repartition(
        n_partitions, _content_hash(rows)
    )
    return transform(regular_rows).unionByName(transform(hot_rows))


def running_totals_by_key(
    rows: DataFrame,
    keys: Sequence[str],
    order: Order,
    hot: DataFrame | None,
    **sums: Column,
) -> DataFrame:
    """Compute ``running_totals`` for many small groups, range-partitioning only ``hot`` keys."""
    running_window = (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    window_sums = {
        name: F.sum(value).over(running_window) for name, value in sums.items()
    }
    if hot is None:
        return rows.withColumns(window_sums)
    hot_totals = running_totals(rows.join(hot, list(keys), "semi"), keys, order, **sums)
    return (
        rows.join(hot, list(keys), "anti")
        .withColumns(window_sums)
        .unionByName(hot_totals)
    )


def lookup(
    many: DataFrame,
    one: DataFrame | MaterializedTable,
    keys: Sequence[str],
    how: str = "inner",
    census: DataFrame | None = None,
) -> DataFrame:
    """Join ``many`` to a lookup table with one row, or a small bounded number of rows, per key.

    The lookup table is materialized and measured first, and broadcast if it is small. Otherwise
    each hot key's rows are salted and its lookup rows are replicated for every salt. Pass
    ``census`` to detect hot keys from a cheaper table with the same keys as ``many``. Identical
    rows get the same salt, so aggregate duplicates into counts before joining.
    """
    table = one if isinstance(one, MaterializedTable) else scratch.measure(one)
    keys = list(keys)
    if table.small:
        return many.join(F.broadcast(table.rows), keys, how)
    hot = find_hot_keys(many if census is None else census, keys)
    if hot is None:
        return many.join(table.rows, keys, how)
    salted = many.join(hot, keys, "left").withColumn(
        "salt", salt_by_content(many, "slices")
    )
    replicated = table.rows.join(hot, keys, "left").withColumn(
        "salt", _explode_salts("slices")
    )
    return (
        salted.drop("slices")
        .join(replicated.drop("slices"), [*keys, "salt"], how)
        .drop("salt")
    )


def lookup_columns(
    rows: DataFrame, table: MaterializedTable, output_columns: Mapping[str, str]
) -> DataFrame:
    """Look up several columns in one ``(key, value)`` table.

    ``output_columns`` maps each input column to the name of its result column.
    """
    key, value = table.rows.columns
    enriched = rows
    for input_column, output_column in output_columns.items():
        renamed = table.select(
            f"{key} as {input_column}", f"{value} as {output_column}"
        )
        enriched = lookup(enriched, renamed, [input_column], census=rows)
    return enriched


def materialize_for_lookup(rows: DataFrame, table: MaterializedTable) -> DataFrame:
    """Materialize expensive rows if a lookup in ``table`` would recompute them to find hot keys."""
    return rows if table.small else scratch.save(rows)


def tiled_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Run a many-to-many inner join whose output is much larger than its inputs.

    A heavy key's rows are hashed into blocks on each side, and each combination of a left and a
    right block (a tile) is joined independently. A task holds about ``TILE_ROWS`` rows of a key at
    a time, and the key's output is distributed across all tasks. A light key is a single tile.
    """
    keys = list(keys)
    left_blocks = F.broadcast(_find_heaviest_keys(left, keys, TILE_ROWS, "left_blocks"))
    right_blocks = F.broadcast(
        _find_heaviest_keys(right, keys, TILE_ROWS, "right_blocks")
    )
    tile_keys = [*keys, "left_block", "right_block"]

    def partition_by_tile(rows: DataFrame, side: str, other_side: str) -> DataFrame:
        return (
            rows.join(left_blocks, keys, "left")
            .join(right_blocks, keys, "left")
            .withColumn(f"{side}_block", salt_by_content(rows, f"{side}_blocks"))
            .withColumn(f"{other_side}_block", _explode_salts(f"{other_side}_blocks"))
            .drop("left_blocks", "right_blocks")
            # An explicit count stops AQE from coalescing partitions based on the small input size.
            .repartition(default_partition_count(rows), *tile_keys)
        )

    joined = partition_by_tile(left, "left", "right").join(
        partition_by_tile(right, "right", "left").hint("merge"), tile_keys
    )
    return joined.drop("left_block", "right_block")


def repeat_rows(
    rows: DataFrame, copies: str, most: float = math.inf, numbered: bool = False
) -> DataFrame:
    """Repeat each row by the count in column ``copies``, adding a 1-based ``copy`` if ``numbered``.

    Large counts are split into batches and distributed across tasks. That shuffle is skipped if
    ``most``, the largest expected count, fits in one batch.
    """
    count = F.col(copies)
    batches = rows.filter(count > 0).withColumn(
        "first", F.explode(F.sequence(F.lit(1), count, F.lit(REPEAT_ROWS)))
    )
    if most > REPEAT_ROWS:
        batches = batches.repartition(default_partition_count(rows), *batches.columns)
    copy_numbers = F.sequence(
        "first", F.least(count, F.col("first") + (REPEAT_ROWS - 1))
    )
    repeated = batches.withColumn("copy", F.explode(copy_numbers)).drop(copies, "first")
    return repeated if numbered else repeated.drop("copy")


def salt_by_content(rows: DataFrame, slices: str) -> Column:
    """Return each row's content hash modulo the ``slices`` column, or 0 where that is null."""
    return F.coalesce(F.pmod(_content_hash(rows), F.col(slices)).cast("int"), F.lit(0))


def default_partition_count(rows: DataFrame) -> int:
    """Return the session's shuffle partition count if explicitly set, else one partition per core.

    On a cluster, executors may not have started yet, so Spark's default is used as a minimum.
    """
    spark = rows.sparkSession
    conf_key = "spark.sql.shuffle.partitions"
    if configured := spark.conf.get(conf_key, None):
        return int(configured)
    is_local = spark.sparkContext.master.partition("[")[0] == "local"
    min_partitions = 1 if is_local else int(spark.conf.get(conf_key))
    return max(min_partitions, spark.sparkContext.defaultParallelism)


def partition_count_for(rows: DataFrame, n_rows: int) -> int:
    """Return ``default_partition_count``, raised as needed to process ``n_rows`` in memory."""
    return max(default_partition_count(rows), math.ceil(n_rows / TASK_ROWS))


def _content_hash(rows: DataFrame) -> Column:
    # Exclude floats because their sums can differ in the last bit when a task is retried.
    # Exclude maps because Spark can't hash them.
    stable_columns = (
        name for name, dtype in rows.dtypes if not re.search("double|float|map<", dtype)
    )
    return F.xxhash64(*stable_columns)


def _explode_salts(slices: str) -> Column:
    return F.explode(F.sequence(F.lit(0), F.coalesce(slices, F.lit(1)) - 1))


def _find_heaviest_keys(
    rows: DataFrame, keys: Sequence[str], rows_per_slice: float, name: str
) -> DataFrame:
    n_slices = F.least(F.ceil(F.col("count") / rows_per_slice), F.lit(MAX_SLICES))
    heavy_keys = rows.groupBy(*keys).count().filter(F.col("count") > rows_per_slice)
    # Limit per shard, because a global limit would send every task's top keys to a single task.
    sharded = heavy_keys.withColumn("shard", F.pmod(F.xxhash64(*keys), F.lit(SHARDS)))
    top_keys = top_k(sharded, ["shard"], [F.desc("count"), *keys], HOT_KEYS_PER_SHARD)
    return top_keys.select(*keys, n_slices.cast("int").alias(name))
