"""Complete, sorted lists per key, rendered as text."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyway.operators.ordering import running_totals, with_range_id
from tallyway.operators.skew import find_hot_keys, partition_count_for
from tallyway.sources import scratch


def collect_sorted_lists(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    entry: Column,
    separator: str,
    *,
    descending: bool = False,
    totals: Mapping[str, Callable[[str], Column]] | None = None,
    sort_keys: bool = False,
) -> DataFrame:
    """Concatenate each key's ``entry`` values in ``order`` into ``entries``, with ``n_entries``.

    ``totals`` maps additional columns to their aggregate function: ``sum``, ``min`` or ``max``.
    ``sort_keys`` returns the rows in key order without another shuffle.

    A hot key's entries are range-partitioned, then sorted and concatenated in parallel, so the
    final task only merges the partial lists. The resulting row must still fit Spark's 2 GB limit
    for a single value; for larger lists, use ``collect_paged_lists`` or ``list_fragments``.
    """
    keys = list(keys)
    totals = {"n_entries": F.sum, **(totals or {})}
    agg_exprs = [aggregate(name).alias(name) for name, aggregate in totals.items()]
    entries_agg = _concat_entries(order, separator, descending)

    partials = df.withColumns({"entries": entry, "n_entries": F.lit(1)}).select(
        *keys, *order, "entries", *totals
    )
    hot_keys = find_hot_keys(df, keys)
    if hot_keys is not None:
        distinct_entries = (
            partials.join(hot_keys, keys, "semi")
            .groupBy(*keys, *order, "entries")
            .agg(*agg_exprs)
            .withColumn("entries", _repeat_entry(separator))
        )
        hot_partials = (
            with_range_id(distinct_entries, [*keys, *order])
            .groupBy(*keys, "range")
            .agg(F.min(F.struct(*order)).alias("start"), entries_agg, *agg_exprs)
            .select(*keys, "start.*", "entries", *totals)
        )
        partials = partials.join(hot_keys, keys, "anti").unionByName(hot_partials)

    if sort_keys:
        lists = (
            partials.repartitionByRange(*keys)
            .groupBy(*keys)
            .agg(*agg_exprs, entries_agg)
        )
        return lists.sortWithinPartitions(*keys)
    return partials.groupBy(*keys).agg(*agg_exprs, entries_agg)


def collect_paged_lists(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    entry: Column,
    separator: str,
    page_size: int,
    *,
    descending: bool = False,
) -> DataFrame:
    """Like ``collect_sorted_lists``, but return one row per page of ``page_size`` entries.

    The result is sorted by key and 1-based ``page``. A regular key's list is paginated by the task
    that sorts it. For a hot key, no task holds more than one page at a time. ``entry`` may
    reference only the ``order`` columns.
    """
    if page_size < 1:
        raise ValueError("page_size must be at least 1")
    keys, hot_keys = list(keys), find_hot_keys(df, keys)
    with_offsets = df.selectExpr(*keys, *order, "0L as pages_before")
    group_keys = keys
    if hot_keys is not None:
        hot_rows = _assign_pages(
            df.join(hot_keys, keys, "semi"), keys, order, page_size, descending
        )
        with_offsets = with_offsets.join(hot_keys, keys, "anti").unionByName(hot_rows)
        group_keys = [*keys, "pages_before"]
    return (
        with_offsets.repartitionByRange(
            partition_count_for(df, df.count()), *group_keys
        )
        .withColumn("entries", entry)
        .groupBy(*group_keys)
        .agg(
            F.max("pages_before").alias("before"),
            _collect_sorted_entries(order, descending).alias("list"),
        )
        .selectExpr(
            "*", f"explode(sequence(1, ceil(size(list) / {page_size}))) as page"
        )
        .withColumn(
            "list", F.expr(f"slice(list, int(page - 1) * {page_size} + 1, {page_size})")
        )
        .withColumn("entries", F.concat_ws(separator, "list"))
        .withColumn("page", F.expr("before + page"))
        .selectExpr(*keys, "page", "bigint(size(list)) as n_entries", "entries")
        .sortWithinPartitions(*keys, "page")
    )


def list_fragments(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    entry: Column,
    separator: str,
    hot_keys: DataFrame | None,
    *,
    descending: bool = False,
    sort_keys: bool = False,
) -> DataFrame:
    """Like ``collect_sorted_lists``, but return each list as one or more fragments.

    ``opens`` and ``closes`` flag a list's first and last fragment. A regular key's list is a single
    fragment. For ``hot_keys``, as returned by ``find_hot_keys``, every entry is its own fragment,
    including duplicates. If there are hot keys, the result is always sorted and its partitions hold
    roughly equal numbers of entries, so a hot key's list spans as many partitions as it needs.
    """
    keys = list(keys)
    entries_agg = _concat_entries(order, separator, descending)
    df = df.select(*keys, *order)
    if hot_keys is None:
        partitioned = df.repartitionByRange(*keys) if sort_keys else df
        lists = partitioned.withColumn("entries", entry).groupBy(*keys).agg(entries_agg)
        lists = lists.selectExpr("*", "true as opens", "true as closes")
        return lists.sortWithinPartitions(*keys) if sort_keys else lists
    position = F.struct(*order, F.monotonically_increasing_id().alias("copy"))
    hot_rows = scratch.save(
        df.join(hot_keys, keys, "semi").select(*keys, position.alias("place"))
    )
    first_agg, last_agg, direction = (
        (F.max, F.min, F.desc) if descending else (F.min, F.max, F.asc)
    )
    bounds = hot_rows.groupBy(*keys).agg(
        first_agg("place").alias("first"), last_agg("place").alias("last")
    )
    flagged = hot_rows.join(F.broadcast(bounds), keys).selectExpr(
        *keys, "place.*", "place", "place = first as opens", "place = last as closes"
    )
    return (
        df.join(hot_keys, keys, "anti")
        .selectExpr("*", "true as opens", "true as closes")
        .unionByName(flagged.drop("copy"), allowMissingColumns=True)
        .repartitionByRange(*keys, direction("place"))
        .withColumn("entries", entry)
        .groupBy(*keys, "place", "opens", "closes")
        .agg(entries_agg)
        .sortWithinPartitions(*keys, direction("place"))
        .drop("place")
    )


def _assign_pages(
    df: DataFrame,
    keys: list[str],
    order: Sequence[str],
    page_size: int,
    descending: bool,
) -> DataFrame:
    """Return each row's key and order columns with ``pages_before``, its 0-based page index."""
    value_counts = df.groupBy(*keys, *order).count()
    sort_order = [F.desc(name) if descending else F.asc(name) for name in order]
    page_numbers = (
        f"sequence((last - count) div {page_size} + 1, (last - 1) div {page_size} + 1)"
    )
    count_on_page = f"least(last, page * {page_size}) - greatest(last - count, (page - 1) * {page_size})"
    return (
        running_totals(value_counts, keys, sort_order, last=F.col("count"))
        .withColumn("page", F.explode(F.expr(page_numbers)))
        .withColumn("copy", F.explode(F.expr(f"sequence(1, {count_on_page})")))
        .selectExpr(*keys, *order, "page - 1 as pages_before")
    )


def _repeat_entry(separator: str) -> Column:
    extra_copies = F.repeat(
        F.concat(F.lit(separator), "entries"), F.col("n_entries") - 1
    )
    return F.concat("entries", extra_copies)


def _concat_entries(order: Sequence[str], separator: str, descending: bool) -> Column:
    return F.concat_ws(separator, _collect_sorted_entries(order, descending)).alias(
        "entries"
    )


def _collect_sorted_entries(order: Sequence[str], descending: bool) -> Column:
    return F.sort_array(
        F.collect_list(F.struct(*order, "entries")), asc=not descending
    )["entries"]
