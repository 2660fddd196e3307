"""Helpers for inspecting a job's physical plans and shuffle output."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path
from random import Random
from unittest.mock import patch

from pyspark.sql import DataFrame, SparkSession

from tallyway.sources import scratch

RATING_SCHEMA = "user_id string, item_id string, rating int"


def make_skewed_ratings() -> list[tuple]:
    """Generate ratings where one user rates all items and the rest rate a hot item plus three more."""
    rng = Random(0)
    baskets = [range(20), *([0, *rng.sample(range(1, 20), 3)] for _ in range(25))]
    return [
        (f"u{u}", f"m{m}", rng.randint(1, 5))
        for u, basket in enumerate(baskets)
        for m in basket
    ]


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def saved_plans() -> Iterator[list[str]]:
    """Capture the physical plan of each scratch table saved within the context."""
    plans, original_save = [], scratch.save

    def record_plan_and_save(df: DataFrame, path: str | None = None) -> DataFrame:
        plans.append(get_physical_plan(df))
        return original_save(df, path)

    with patch.object(scratch, "save", record_plan_and_save):
        yield plans


def list_shuffle_files(spark: SparkSession) -> set[Path]:
    """Return the paths of a local session's shuffle data files."""
    disk_manager = (
        spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    )
    local_dirs = (Path(local_dir.getPath()) for local_dir in disk_manager.localDirs())
    return {
        file for local_dir in local_dirs for file in local_dir.glob("*/shuffle_*.data")
    }
