"""Shared logic for text jobs: quarantine invalid input and publish a new output folder."""

from __future__ import annotations

import logging
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyway.sources import files, records, scratch

logger = logging.getLogger(__name__)

# Readers of the output folder skip this subfolder, because its name starts with an underscore.
QUARANTINE_DIR = "_quarantine"


@contextmanager
def screened_output(
    parsed: DataFrame, output_dir: str, strict: bool
) -> Iterator[tuple[DataFrame, str]]:
    """Yield the accepted rows and a staging directory to write the result to.

    If the block succeeds, the result is published to ``output_dir`` along with a Parquet table of
    the rejected lines. With ``strict``, a rejected line raises ``RejectedInputError`` instead.
    The parsed rows are materialized, so the text is parsed only once across the job's passes.
    """
    spark = parsed.sparkSession
    is_rejected = F.col("status") != records.STATUS_OK
    with files.publishing(spark, output_dir) as staging_dir, scratch.scope(spark):
        table = scratch.measure(
            parsed.withColumn("line", F.when(is_rejected, F.col("line"))),
            rejected=F.count_if(is_rejected),
        )
        logger.info(
            "read %d lines and rejected %d", table.count, table.totals["rejected"]
        )
        if strict and table.totals["rejected"]:
            records.require_no_rejected_rows(table.rows)
        yield records.get_accepted_rows(table.rows).drop("line"), staging_dir
        records.get_rejected_rows(table.rows).write.parquet(
            f"{staging_dir}/{QUARANTINE_DIR}"
        )
