"""Schemas and readers for the Parquet tables used by the built-in reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyway.sources import files

# Text files stored as one row per line; line_id is unique and defines the line order.
LINE_RECORD_SCHEMA = "line_id bigint, file_name string, line string"

SCHEMAS = {
    "text_lines": "line_id bigint, file_name string, written_at timestamp, line string",
    "rating_lines": LINE_RECORD_SCHEMA,
    "staged_pair_lines": LINE_RECORD_SCHEMA,
    "edge_lines": LINE_RECORD_SCHEMA,
    "baseline_lines": LINE_RECORD_SCHEMA,
    "rerun_lines": LINE_RECORD_SCHEMA,
    "documents": "doc_id bigint, text string, lang string",
    "movie_ratings": (
        "rating_id bigint, user_id string, item_id string, rating int,"
        " rated_at timestamp, received_at timestamp"
    ),
    "graph_edges": "src string, dst string, weight bigint",
    "edge_changes": (
        "change_id bigint, src string, dst string, change_kind string, weight bigint,"
        " changed_at timestamp"
    ),
    "route_requests": "request_id bigint, src string, dst string, max_cost bigint",
    "route_sources": "source_id bigint, node string",
}

# Typical row group size. Parquet files can only be split at row group boundaries.
ROW_GROUP_BYTES = 128 << 20


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``, which may be a single file or a folder of files."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{folder}/{name}.parquet")


def read_text_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table, repartitioning if needed to parallelize expensive per-row processing."""
    return ensure_min_parallelism(
        read_table(spark, folder, name), f"{folder}/{name}.parquet"
    )


def ensure_min_parallelism(df: DataFrame, path: str) -> DataFrame:
    """Ensure a DataFrame read from ``path`` has enough partitions to use every core.

    Shuffles only if the table has fewer files and row groups than there are cores.
    """
    spark = df.sparkSession
    num_cores = spark.sparkContext.defaultParallelism
    too_few_splits = (
        files.get_size_bytes(spark, path) < num_cores * ROW_GROUP_BYTES
        and len(df.inputFiles()) < num_cores
    )
    return df.repartition(num_cores) if too_few_splits else df
