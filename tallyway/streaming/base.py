"""File sources and a base class for checkpointed streaming jobs with exactly-once commits.

These jobs process arbitrarily late data, so a watermark could never expire their state. State is
therefore kept in Parquet tables, which can grow without bound, instead of Spark's state store.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Mapping
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from tallyway.sources import scratch
from tallyway.sources.lines import relative_file_name
from tallyway.sources.store import MergeFunction, TableStore

# By default Spark ignores files over a week older than the newest, such as a restored backlog.
MAX_FILE_AGE = "1000000d"


def watch_text(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream text files from a folder as ``(file_name, line)`` rows."""
    lines_df = _build_stream_reader(spark, files_per_batch).text(folder)
    return lines_df.select(
        relative_file_name(spark, folder), lines_df["value"].alias("line")
    )


def watch_parquet(
    spark: SparkSession, folder: str, schema: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream Parquet files from a folder."""
    return _build_stream_reader(spark, files_per_batch).schema(schema).parquet(folder)


def _build_stream_reader(
    spark: SparkSession, files_per_batch: int | None
) -> DataStreamReader:
    reader = spark.readStream.options(recursiveFileLookup=True, maxFileAge=MAX_FILE_AGE)
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )


class StreamJob(ABC):
    """Base class for jobs that maintain tables under ``folder`` and resume from its checkpoint.

    On restart, Spark replays the last micro-batch with the same ID. Commits are atomic across all
    tables, so every row is counted exactly once.
    """

    # Result table name and schema, followed by the store's merge functions and sort keys.
    table: ClassVar[str]
    schema: ClassVar[str]
    merges: ClassVar[Mapping[str, MergeFunction]] = {}
    orders: ClassVar[Mapping[str, str]] = {}

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self.store = TableStore(spark, f"{folder}/tables", self.merges, self.orders)

    def start(self, stream_df: DataFrame, every: str | None = None) -> StreamingQuery:
        """Process available data and stop, or keep running with the trigger interval ``every``."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        return (
            self.prepare(stream_df)
            .writeStream.option("checkpointLocation", f"{self.folder}/checkpoint")
            .trigger(**trigger)
            .foreachBatch(self._take)
            .start()
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply stateless, row-level transformations to the input stream."""
        return stream_df

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: str) -> None:
        """Commit one micro-batch to the store."""

    def result(self) -> DataFrame:
        """Return the result table as of the latest committed batch."""
        return self.store.read(self.table, empty=self.schema)

    def keep(self, df: DataFrame) -> DataFrame:
        """Materialize micro-batch rows for reuse with adaptive query execution."""
        path = scratch.new_scratch_path(self.spark)
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def _take(self, batch_df: DataFrame, batch_number: int) -> None:
        batch_id = f"batch-{batch_number}"
        if not self.store.has(batch_id):
            with scratch.scope(self.spark):
                self.apply(batch_df, batch_id)
