"""Binary file I/O from within tasks, on storage shared by all executors.

Spark lists the files and qualifies their paths. Arrow's file systems (local or mounted, HDFS, S3,
Google Cloud Storage, Azure) do the reads and writes, because Spark has no byte-range reader.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial
from itertools import chain
from uuid import uuid4

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyway.llm.rows import Batches, rows_to_batch, map_batches
from tallyway.sources import files
from tallyway.sources.task_io import resolve_uri

_WRITE_COUNT_SCHEMA = pa.schema([("written", pa.int64())])


def list_input_files(spark: SparkSession, path: str, pattern: str = "*") -> DataFrame:
    """List ``(file, length)`` for non-hidden, non-empty files at or below a path, opening none."""
    reader = spark.read.format("binaryFile")
    files_df = reader.load(path, recursiveFileLookup=True, pathGlobFilter=pattern)
    return files_df.selectExpr("_metadata.file_path as file", "length")


def open_file(uri: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    filesystem, path = resolve_uri(uri)
    return filesystem.open_input_file(path)


def read_parts(folder_uri: str, predicate: pc.Expression) -> Iterator[pa.Table]:
    """Yield the matching rows of each Parquet file in a folder, skipping files with no matches."""
    filesystem, folder = resolve_uri(folder_uri)
    for fragment in pq.ParquetDataset(folder, filesystem, partitioning=None).fragments:
        if (table := fragment.to_table(filter=predicate, use_threads=False)).num_rows:
            yield table


def write_parts(
    df: DataFrame,
    folder: str,
    suffix: str,
    write: Callable[[Batches, pa.NativeFile], int],
) -> int:
    """Write one file per non-empty partition and return the sum of the counts from ``write``.

    Each file is renamed to its final name only once it is complete. That name is the same for every
    task attempt, so a retry overwrites the earlier file. The folder is published atomically.
    """
    spark = df.sparkSession
    with files.publishing(spark, folder) as staging_dir:
        files.make_folder(spark, staging_dir)
        write_part = partial(
            _write_part, files.absolute_uri(spark, staging_dir), suffix, write
        )
        return (
            map_batches(df, write_part, _WRITE_COUNT_SCHEMA)
            .agg(F.sum("written"))
            .first()[0]
            or 0
        )


def _write_part(
    folder_uri: str, suffix: str, write: Callable, batches: Batches
) -> Batches:
    if (first_batch := next(batches, None)) is None:
        return
    filesystem, folder = resolve_uri(folder_uri)
    temp_path = f"{folder}/.attempt-{uuid4().hex}"
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as stream:
        written = write(chain([first_batch], batches), stream)
    filesystem.move(
        temp_path, f"{folder}/part-{TaskContext.get().partitionId():06}{suffix}"
    )
    yield rows_to_batch([(written,)], _WRITE_COUNT_SCHEMA)
