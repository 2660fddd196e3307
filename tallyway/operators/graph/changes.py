"""Apply a change feed to a table of links.

The table holds the latest version of every link: ``(src, dst, weight, changed_at, change_id)``.
A removed link is kept as a tombstone with a null weight, so that an older, late-arriving change
cannot restore it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyway.operators.graph.structure import drop_incomplete_edges

_REJECT_REASON_SQL = """case
    when src is null or dst is null then 'missing_end'
    when changed_at is null then 'missing_time'
    when change_kind is null or change_kind not in ('set', 'remove') then 'unknown_kind'
    when change_kind = 'set' and weight is null then 'missing_weight'
end"""


def initial_versions(edges: DataFrame) -> DataFrame:
    """Return the cheapest edge per ``(src, dst)``, self-loops included, versioned before any change."""
    return (
        drop_incomplete_edges(edges)
        .groupBy("src", "dst")
        .agg(
            F.min("weight").alias("weight"),
            F.lit(None).cast("timestamp").alias("changed_at"),
            F.lit(None).cast("bigint").alias("change_id"),
        )
    )


def invalid_changes(changes: DataFrame) -> DataFrame:
    """Return the changes that fail validation, with a ``reason`` column."""
    return changes.withColumn("reason", F.expr(_REJECT_REASON_SQL)).filter(
        "reason is not null"
    )


def valid_changes(changes: DataFrame) -> DataFrame:
    """Return the valid changes as link versions, with a null weight for removals."""
    return changes.filter(f"{_REJECT_REASON_SQL} is null").selectExpr(
        "src",
        "dst",
        "if(change_kind = 'set', weight, null) as weight",
        "changed_at",
        "change_id",
    )


def apply_changes(versions: DataFrame, changes: DataFrame) -> DataFrame:
    """Upsert changes, keeping each link's latest version by ``changed_at``, then ``change_id``.

    Adds ``old_weight``: the link's previous weight, or null if it did not exist.
    """
    return (
        versions.withColumn("old_weight", F.col("weight"))
        .unionByName(valid_changes(changes), allowMissingColumns=True)
        .groupBy("src", "dst")
        .agg(
            F.max(F.struct("changed_at", "change_id", "weight")).alias("last"),
            F.max("old_weight").alias("old_weight"),
        )
        .select(
            "src",
            "dst",
            "last.weight",
            "last.changed_at",
            "last.change_id",
            "old_weight",
        )
    )


def get_active_links(versions: DataFrame) -> DataFrame:
    """Return ``(src, dst, weight, change_id)`` for all links, excluding tombstones."""
    return versions.filter("weight is not null").select(
        "src", "dst", "weight", "change_id"
    )
