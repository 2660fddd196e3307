"""Tests that results stay correct when executor shuffle files and caches are lost mid-job."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor, wait

from tallyway.plans.catalog import REPORTS
from tests.odd_tables import write_edge_case_tables
from tests.support import as_if_large
from tests.test_reports import verify_report


def simulate_executor_loss(spark):
    """Drop shuffle output and cached blocks, as if all executors had been lost."""
    java_context = spark.sparkContext._jsc
    spark_env = java_context.sc().env()
    host = spark_env.blockManager().blockManagerId().host()
    spark_env.mapOutputTracker().removeOutputsOnHost(host)
    for rdd_id in java_context.getPersistentRDDs():
        spark_env.blockManager().master().removeRdd(rdd_id, False)


def test_reports_recover_from_repeated_executor_loss(spark, tmp_path):
    tables_dir = write_edge_case_tables(tmp_path)
    report_names = [
        "shortest_paths",
        "connected_components",
        "co_ratings",
        "word_frequency_ranking",
    ]

    def run_report(name):
        return REPORTS[name](spark, str(tables_dir)).toArrow()

    with as_if_large(spark), ThreadPoolExecutor() as pool:
        futures = {name: pool.submit(run_report, name) for name in report_names}
        for _ in range(8):
            wait(futures.values(), timeout=1.5)
            simulate_executor_loss(spark)
    for name, future in futures.items():
        verify_report(name, future.result(), tables_dir)
