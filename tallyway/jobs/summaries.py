"""Persisted sketches that answer approximate queries without rereading the source data."""

from __future__ import annotations

import json
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession

from tallyway.operators.rating_sketches import estimate_audiences, monthly_audiences
from tallyway.operators.word_sketches import CountMinSketch
from tallyway.sources import files


def write_word_summary(
    lines: DataFrame, output_dir: str, sketch: CountMinSketch | None = None
) -> None:
    """Write a fixed-size count-min sketch for estimating the frequency of any word."""
    spark = lines.sparkSession
    sketch = sketch or CountMinSketch()
    with files.publishing(spark, output_dir) as staging_dir:
        sketch.summarize(lines).write.parquet(staging_dir)
        files.write_note(
            spark, f"{staging_dir}/_shape.json", json.dumps(asdict(sketch))
        )


def look_up_word_counts(query_words: DataFrame, summary_dir: str) -> DataFrame:
    """Return ``(word, approx_cnt)`` for each distinct ``word`` queried, using a saved sketch."""
    spark = query_words.sparkSession
    sketch = CountMinSketch(
        **json.loads(files.read_metadata_file(spark, f"{summary_dir}/_shape.json"))
    )
    return sketch.estimate(spark.read.parquet(summary_dir), query_words)


def write_audience_summary(log: DataFrame, output_dir: str) -> None:
    """Write one sketch of distinct raters per movie and month in a rating log."""
    with files.publishing(log.sparkSession, output_dir) as staging_dir:
        monthly_audiences(log).write.parquet(staging_dir)


def look_up_audiences(spark: SparkSession, *summary_dirs: str) -> DataFrame:
    """Return ``(item_id, period, approx_raters)`` from saved sketches, whose logs may overlap."""
    return estimate_audiences(spark.read.parquet(*summary_dirs))
