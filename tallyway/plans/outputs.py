"""Reconcile a run's report files (``rerun_lines``) against the approved ``baseline_lines``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyway.operators import alignment, reconcile, route_reports
from tallyway.sources.tables import read_table


def _read_baseline_and_rerun(
    spark: SparkSession, tables: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, tables, "baseline_lines"), read_table(
        spark, tables, "rerun_lines"
    )


def reconcile_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Report whether each file passes reconciliation and whether it is identical to its baseline."""
    return reconcile.compare_files(*_read_baseline_and_rerun(spark, tables))


def reconcile_line_blocks(spark: SparkSession, tables: str) -> DataFrame:
    """Diff each file against its baseline, returning shared, missing and unexpected line blocks."""
    return alignment.diff_line_blocks(*_read_baseline_and_rerun(spark, tables))


def route_report_diff(spark: SparkSession, tables: str) -> DataFrame:
    """Return per-vertex differences between the rerun and baseline route reports."""
    return route_reports.diff_reports(*_read_baseline_and_rerun(spark, tables))


def route_report_validation(spark: SparkSession, tables: str) -> DataFrame:
    """Check the rerun route reports for format errors, out-of-order lines and duplicate vertices."""
    return route_reports.validate_reports(read_table(spark, tables, "rerun_lines"))
