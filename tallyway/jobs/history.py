"""Maintain an SCD Type 2 history of edge weights with their validity periods.

The ``events`` table stores each edge's initial weight and its latest change per timestamp. Each
batch recomputes the periods of the affected edges, retracts their stored periods using rows with
``sign`` -1, and appends the new ones. Late-arriving changes therefore correct the history, and the
result is unaffected by the ordering, batching or duplication of changes.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyway.operators.graph.changes import (
    initial_versions,
    invalid_changes,
    valid_changes,
)
from tallyway.operators.merging import latest_by, sum_by
from tallyway.operators.ordering import running_totals, with_previous
from tallyway.operators.skew import lookup
from tallyway.sources import scratch
from tallyway.sources.store import INITIAL_LOAD, TableStore

_EDGE_KEY = ["src", "dst"]
_PERIOD_COLUMNS = [*_EDGE_KEY, "version", "weight", "valid_from", "valid_to"]
_deduplicate_events = latest_by([*_EDGE_KEY, "changed_at"], ["change_id"])


def load_link_history(edges: DataFrame, store_dir: str) -> None:
    """Initialize the history with one unbounded period per ``(src, dst)`` at its minimum weight."""
    events_df = initial_versions(edges)
    periods = events_df.selectExpr(
        *_EDGE_KEY, "1L", "weight", "changed_at", "changed_at", "1L"
    )
    tables = {"events": events_df, "periods": periods.toDF(*_PERIOD_COLUMNS, "sign")}
    _store(edges.sparkSession, store_dir).commit(INITIAL_LOAD, replace=tables)


def merge_link_history(changes: DataFrame, store_dir: str, batch_id: str) -> DataFrame:
    """Apply a batch of changes, quarantine the invalid ones, and return the history.

    The result has one ``(src, dst, version, weight, valid_from, valid_to)`` row per contiguous
    period in which an edge's weight is constant. ``valid_from`` is inclusive, ``valid_to`` is
    exclusive, and null means unbounded.
    """
    spark = changes.sparkSession
    store = _store(spark, store_dir)
    if not store.has(batch_id):
        with scratch.scope(spark):
            new_events_df = scratch.save(_deduplicate_events(valid_changes(changes)))
            affected_keys = scratch.measure(new_events_df.select(*_EDGE_KEY).distinct())
            events_df, periods = (
                lookup(
                    store.read_near(table, affected_keys.rows),
                    affected_keys,
                    _EDGE_KEY,
                    "semi",
                )
                for table in ("events", "periods")
            )
            new_periods_df = _build_validity_periods(
                scratch.save(_deduplicate_events(events_df.unionByName(new_events_df)))
            )
            retractions_df = periods.withColumn("sign", -F.col("sign"))
            tables = {
                "events": new_events_df,
                "periods": _get_net_periods(
                    new_periods_df.withColumn("sign", F.lit(1)).unionByName(
                        retractions_df
                    )
                ),
                "quarantine": invalid_changes(changes),
            }
            store.commit(batch_id, add=tables)
    return store.read("periods").drop("sign")


def read_quarantine(spark: SparkSession, store_dir: str) -> DataFrame:
    """Return the distinct invalid changes from all batches, with their rejection ``reason``."""
    return _store(spark, store_dir).read("quarantine")


def get_edges_as_of(history_df: DataFrame, as_of: datetime) -> DataFrame:
    """Return a point-in-time ``(src, dst, weight)`` snapshot for the route operators."""
    has_started = F.coalesce(F.col("valid_from") <= as_of, F.lit(True))
    not_expired = F.coalesce(F.col("valid_to") > as_of, F.lit(True))
    return history_df.filter(has_started & not_expired).select(*_EDGE_KEY, "weight")


def _build_validity_periods(events_df: DataFrame) -> DataFrame:
    """Build validity periods bounded by the events that insert, delete or reweight an edge."""
    event_time = F.coalesce(F.unix_micros("changed_at"), F.lit(-(2**63)))
    lagged_df = with_previous(
        events_df.withColumn("time", event_time), _EDGE_KEY, "time", F.struct("weight")
    )
    changed_df = lagged_df.filter("not previous.weight <=> weight")
    edge_exists = F.isnotnull("weight").cast("int")
    transitions_df = scratch.save(
        running_totals(
            changed_df, _EDGE_KEY, ["time"], turn=F.lit(1), version=edge_exists
        )
    )
    period_ends_df = transitions_df.selectExpr(
        *_EDGE_KEY, "turn - 1 as turn", "changed_at as valid_to"
    )
    periods = transitions_df.filter("weight is not null").join(
        period_ends_df, [*_EDGE_KEY, "turn"], "left"
    )
    return periods.withColumnRenamed("changed_at", "valid_from").select(
        *_PERIOD_COLUMNS
    )


def _get_net_periods(periods: DataFrame) -> DataFrame:
    return sum_by(*_PERIOD_COLUMNS)(periods).filter("sign != 0")


def _store(spark: SparkSession, store_dir: str) -> TableStore:
    merge_fns = {
        "events": _deduplicate_events,
        "periods": _get_net_periods,
        "quarantine": DataFrame.distinct,
    }
    clustering_exprs = dict.fromkeys(["events", "periods"], "xxhash64(src, dst)")
    return TableStore(spark, store_dir, merge_fns, clustering_exprs)
