"""Distributed diff of two versions of text files, as blocks of shared, removed and added lines.

Lines are matched following Heckel (1978), using only grouping so that no task needs a whole file:

1. A line that occurs exactly once in each version of a file is an *anchor* and matches directly.
2. Equal lines match if they have the same offset from the same preceding anchor or the file start.
3. Unmatched lines match if they have the same offset from the same next anchor or the file end.
4. Remaining duplicates of a line match in order of occurrence.

This matches as many lines as possible, and one removed blank line doesn't misalign all later ones.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyway.operators.ordering import number_rows, running_totals, with_previous
from tallyway.operators.reconcile import MISSING, UNEXPECTED, union_sides
from tallyway.operators.skew import lookup
from tallyway.sources import scratch

SHARED = "shared"

_VERSION_KEYS = ["file_name", "is_expected"]


def diff_line_blocks(
    expected: DataFrame, actual: DataFrame, order_by: str = "line_id"
) -> DataFrame:
    """Diff two ``(file_name, line)`` tables into maximal blocks, sorting files by ``order_by``.

    A block's ``kind`` is ``shared``, ``missing`` (only in ``expected``) or ``unexpected`` (only in
    ``actual``). ``n_lines`` is its length and ``first_line`` the text of its first line.
    ``expected_start`` and ``actual_start`` are 1-based line numbers, null on a side that lacks the
    block. Every line on either side belongs to exactly one block, so extra duplicates are reported
    and an identical file is a single block. ``jumps_back`` flags moved lines: it is true when a
    shared block appears in the actual file before the shared block it should follow. Null lines
    are treated as empty strings.
    """
    sides = (side.select("file_name", "line", order_by) for side in (expected, actual))
    numbered = number_rows(
        union_sides(*sides).fillna("", "line"), _VERSION_KEYS, [order_by], "pos"
    )
    lines = scratch.save(numbered.select(*_VERSION_KEYS, "pos", "line"))
    blocks = scratch.save(
        _collapse_runs(_match_lines(lines)).join(lines, [*_VERSION_KEYS, "pos"])
    )
    shared = with_previous(
        blocks.filter("partner > 0"), ["file_name"], "pos", F.col("partner")
    )
    return shared.unionByName(
        blocks.filter("partner = 0"), allowMissingColumns=True
    ).selectExpr(
        "file_name",
        "kind",
        "if(is_expected, pos, null) as expected_start",
        "if(is_expected, nullif(partner, 0), pos) as actual_start",
        "n_lines",
        "coalesce(partner < previous, false) as jumps_back",
        "line as first_line",
    )


def _match_lines(lines: DataFrame) -> DataFrame:
    """Return each line's ``partner``: its ``pos`` in the other version, or 0 if unmatched."""
    segments = scratch.save(_segment_by_anchors(lines))
    boundaries = scratch.measure(_segment_boundaries(segments))
    results = [_match_unique_lines(segments.filter("is_anchor"))]
    unmatched = segments.filter("not is_anchor")
    for segment_sql in "stretch", "stretch - 1":
        anchors = boundaries.select(
            *_VERSION_KEYS,
            f"{segment_sql} as stretch",
            "text as anchor",
            "pos as origin",
        )
        with_offset = lookup(
            unmatched, anchors, [*_VERSION_KEYS, "stretch"]
        ).selectExpr("*", "pos - origin as gap")
        with_partner = scratch.save(_match_unique_lines(with_offset, "anchor", "gap"))
        results.append(with_partner.filter("partner > 0"))
        unmatched = with_partner.filter("partner = 0").select(*segments.columns)
    results.append(
        _match_unique_lines(
            number_rows(unmatched, [*_VERSION_KEYS, "text"], ["pos"], "copy"), "copy"
        )
    )
    return reduce(
        DataFrame.union, (df.select(*_VERSION_KEYS, "pos", "partner") for df in results)
    )


def _segment_by_anchors(lines: DataFrame) -> DataFrame:
    """Encode each line as an integer ID (``text``) and add a running anchor count (``stretch``)."""
    text_ids = lines.groupBy("file_name", "line").agg(
        F.expr("max(if(is_expected, pos, -pos)) as text"),
        F.expr("count_if(is_expected) = 1 and count(*) = 2 as is_anchor"),
    )
    encoded = lookup(lines, text_ids, ["file_name", "line"]).drop("line")
    return running_totals(
        encoded, _VERSION_KEYS, ["pos"], stretch=F.col("is_anchor").cast("int")
    )


def _segment_boundaries(segments: DataFrame) -> DataFrame:
    """Return the anchors plus start and end sentinels for each file, which have ``text`` 0."""
    extents = segments.groupBy(*_VERSION_KEYS).agg(
        F.max("stretch").alias("n"), F.max("pos").alias("size")
    )
    sentinels = extents.selectExpr(
        *_VERSION_KEYS, "stack(2, 0L, 0L, 0L, n + 1, size + 1, 0L)"
    )
    return (
        segments.filter("is_anchor")
        .select(*_VERSION_KEYS, "stretch", "pos", "text")
        .union(sentinels)
    )


def _match_unique_lines(lines: DataFrame, *keys: str) -> DataFrame:
    """Match equal lines of a file on ``keys``. Assumes at most one such line per version."""
    window = Window.partitionBy("file_name", "text", *keys)
    return lines.withColumn("partner", F.sum("pos").over(window) - F.col("pos"))


def _collapse_runs(matched: DataFrame) -> DataFrame:
    """Return the start and length of each run of consecutive lines with the same kind and shift."""
    classified = matched.filter("is_expected or partner = 0").selectExpr(
        "*",
        f"if(partner > 0, '{SHARED}', if(is_expected, '{MISSING}', '{UNEXPECTED}')) as kind",
        "if(partner > 0, partner - pos, 0) as shift",
    )
    group_keys = [*_VERSION_KEYS, "kind", "shift"]
    start_aggs = (F.min(name).alias(name) for name in ("pos", "partner"))
    return (
        number_rows(scratch.save(classified), group_keys, ["pos"], "rank")
        .groupBy(*group_keys, F.expr("pos - rank as run"))
        .agg(*start_aggs, F.count("*").alias("n_lines"))
        .drop("shift", "run")
    )
