"""Scratch storage for intermediate results that survives executor loss.

Results are written to the shared folder set by ``spark.checkpoint.dir``. Metrics collected during
the write let iterative jobs detect convergence and joins decide whether to broadcast.
"""

from __future__ import annotations

import atexit
import shutil
import tempfile
from collections import deque
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass, replace
from functools import cache
from typing import Any
from uuid import uuid4

from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tallyway.sources import files

# Parquet can compress many rows into few bytes, so broadcasts are limited by row count and size.
MAX_BROADCAST_ROWS = 2_000_000

_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


@dataclass(frozen=True)
class MaterializedTable:
    """A materialized DataFrame with its row count, broadcast eligibility and aggregates."""

    rows: DataFrame
    count: int
    small: bool
    totals: dict[str, Any]

    def select(self, *columns: Column | str) -> MaterializedTable:
        """Select columns or SQL expressions. Metrics are reused, so rows must not get much wider."""
        exprs = (
            F.expr(column) if isinstance(column, str) else column for column in columns
        )
        return replace(self, rows=self.rows.select(*exprs))


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the application's checkpoint folder, which must be configured outside local mode."""
    return _resolve_checkpoint_folder(
        spark.sparkContext, spark.conf.get("spark.checkpoint.dir", None)
    )


@cache
def _resolve_checkpoint_folder(context: SparkContext, configured: str | None) -> str:
    if configured:
        context.setCheckpointDir(configured)
    elif context.getCheckpointDir() is None:
        if not context.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="tallyway-")
        atexit.register(shutil.rmtree, folder, ignore_errors=True)
        context.setCheckpointDir(folder)
    return context.getCheckpointDir()


@cache
def _get_session_temp_folder(spark: SparkSession, parent: str) -> str:
    return files.create_session_temp_folder(spark, parent)


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique scratch path, cleaned up when the enclosing ``scope`` or the session ends."""
    return f"{_get_current_folder(spark)}/{uuid4().hex}"


@contextmanager
def scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's scratch tables on exit. Final results must be written elsewhere."""
    with files.transient(
        spark, get_checkpoint_folder(spark)
    ) as folder, _use_scratch_folder(folder):
        yield


class RollingScratchStorage:
    """Scratch storage that keeps a loop's disk usage bounded regardless of iteration count.

    Tables written in an iteration (``turn``) are deleted once ``keep`` later iterations complete.
    Tables from the final iterations are retained like any other scratch table.
    """

    def __init__(self, spark: SparkSession, keep: int = 1):
        self._spark, self._keep = spark, keep
        self._folders: deque[files.ManagedTempFolder] = deque()

    @contextmanager
    def turn(self) -> Iterator[None]:
        """Scope one iteration, which must materialize any state it passes to the next."""
        self._folders.append(
            files.ManagedTempFolder(self._spark, _get_current_folder(self._spark))
        )
        with _use_scratch_folder(self._folders[-1].path):
            yield
        if len(self._folders) > self._keep:
            self._folders.popleft().remove()


def save(rows: DataFrame, path: str | None = None) -> DataFrame:
    """Write rows to Parquet and read them back to truncate lineage and get accurate size stats.

    Uses scratch storage unless ``path`` is given. The path must not already exist.
    """
    spark = rows.sparkSession
    path = path or new_scratch_path(spark)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def save_and_release_shuffle(rows: DataFrame) -> DataFrame:
    """Like ``save``, but delete the query's shuffle files without waiting for garbage collection."""
    spark = rows.sparkSession
    cleanup_session = clone_session(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    )
    return _bind_to_session(
        save(_bind_to_session(rows, cleanup_session), new_scratch_path(spark)), spark
    )


def measure(rows: DataFrame, **totals: Column) -> MaterializedTable:
    """Like ``save``, but also compute the size and the named aggregates in the same pass."""
    spark = rows.sparkSession
    path = new_scratch_path(spark)
    observed_df, observation = _observe_metrics(
        rows, {"row_count": F.count("*"), **totals}
    )
    saved_df = save(observed_df, path)
    metrics = dict(observation.get)
    row_count = metrics.pop("row_count")
    broadcast_threshold = (
        spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()
    )
    can_broadcast = (
        row_count <= MAX_BROADCAST_ROWS
        and files.get_size_bytes(spark, path) <= broadcast_threshold
    )
    return MaterializedTable(saved_df, row_count, can_broadcast, metrics)


def clone_session(spark: SparkSession, settings: Mapping[str, str]) -> SparkSession:
    """Clone a session with config overrides that do not affect the original."""
    return SparkSession(
        spark.sparkContext, spark._jsparkSession.cloneSession(), dict(settings)
    )


def checkpoint(
    rows: DataFrame, query_session: SparkSession | None = None, **totals: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint loop state to truncate lineage, computing the named aggregates in the same pass.

    This is cheaper than ``measure``, but Spark retains its size estimate. The estimate grows
    rapidly if the state is self-joined in every iteration; use ``measure`` for such loops.

    Pass a ``query_session`` from ``clone_session`` to run only this query with its config.
    """
    spark = rows.sparkSession
    get_checkpoint_folder(spark)
    observed_df, observation = _observe_metrics(
        _bind_to_session(rows, query_session or spark), totals
    )
    return _bind_to_session(observed_df.checkpoint(), spark), observation.get


def checkpoint_and_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Checkpoint and count rows, then immediately delete the query's shuffle files.

    Spark otherwise keeps them until the next garbage collection, so a job with several large
    shuffles would need disk space for all of them.
    """
    get_checkpoint_folder(rows.sparkSession)
    observed_df, observation = _observe_metrics(rows, {"row_count": F.count("*")})
    checkpointed_df = observed_df.checkpoint()
    observed_df._jdf.queryExecution().toRdd().cleanShuffleDependencies(True)
    return checkpointed_df, observation.get["row_count"]


def _get_current_folder(spark: SparkSession) -> str:
    return _scope.get() or _get_session_temp_folder(spark, get_checkpoint_folder(spark))


@contextmanager
def _use_scratch_folder(folder: str) -> Iterator[None]:
    token = _scope.set(folder)
    try:
        yield
    finally:
        _scope.reset(token)


def _bind_to_session(rows: DataFrame, spark: SparkSession) -> DataFrame:
    if rows.sparkSession is spark:
        return rows
    dataset_class = spark._jvm.org.apache.spark.sql.classic.Dataset
    return DataFrame(
        dataset_class.ofRows(spark._jsparkSession, rows._jdf.logicalPlan()), spark
    )


def _observe_metrics(
    rows: DataFrame, totals: dict[str, Column]
) -> tuple[DataFrame, Observation]:
    observation = Observation()
    metric_exprs = (expr.alias(name) for name, expr in totals.items())
    return rows.observe(observation, *metric_exprs), observation
