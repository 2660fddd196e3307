"""Reconcile a run's output against a baseline while it is still being written."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyway.operators.merging import sum_by
from tallyway.streaming.base import StreamJob

_sum_line_counts = sum_by("file_name", "line")


class OpenDifferences(StreamJob):
    """Track ``(file_name, line)`` values whose running count differs from that in ``expected``."""

    table = "copies"
    schema = "file_name string, line string, n_expected bigint, n_actual bigint"
    merges = {"copies": _sum_line_counts}

    def __init__(self, spark: SparkSession, folder: str, expected: DataFrame):
        super().__init__(spark, folder)
        baseline_df = expected.selectExpr(
            "file_name", "line", "1L as n_expected", "0L as n_actual"
        )
        self.store.commit("expected", add={"copies": _sum_line_counts(baseline_df)})

    def apply(self, batch_df: DataFrame, batch_id: str) -> None:
        actual_df = batch_df.selectExpr(
            "file_name", "line", "0L as n_expected", "1L as n_actual"
        )
        self.store.commit(batch_id, add={"copies": _sum_line_counts(actual_df)})

    def result(self) -> DataFrame:
        return super().result().filter("n_expected != n_actual")
