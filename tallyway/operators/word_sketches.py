"""Approximate word statistics using sketches whose size is independent of the vocabulary."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyway.operators.skew import lookup
from tallyway.operators.words import explode_words, count_by_key

# HyperLogLog with 2**13 registers has a standard error of about 1.1%.
VOCABULARY_PRECISION = 13
# Pre-aggregate the per-task sketches into this many groups so no single task merges them all.
MERGE_BRANCHES = 512


def estimate_vocabulary(lines: DataFrame) -> DataFrame:
    """Return total and approximate distinct word counts, per file and for the whole corpus."""
    file_sketches = (
        explode_words(lines, "file_name")
        .groupBy("file_name")
        .agg(
            F.count("*").alias("n_words"),
            F.hll_sketch_agg("word", VOCABULARY_PRECISION).alias("sketch"),
        )
    )
    corpus_sketch = file_sketches.selectExpr(
        "'all' as scope",
        "'' as file_name",
        "sum(n_words) as n_words",
        "hll_union_agg(sketch) as sketch",
    )
    return (
        file_sketches.withColumn("scope", F.lit("file"))
        .unionByName(corpus_sketch)
        .selectExpr(
            "scope",
            "file_name",
            "coalesce(n_words, 0) as n_words",
            "hll_sketch_estimate(sketch) as approx_distinct",
        )
    )


def find_frequent_words(lines: DataFrame, support: float = 0.001) -> DataFrame:
    """Return all words with a relative frequency of at least ``support``, and none below half that.

    Each task builds a Misra-Gries sketch. With ``20 / support`` counters the error is less than a
    quarter of the threshold, so filtering at three quarters of it satisfies both guarantees.
    """
    n_counters = math.ceil(20 / support)
    k = math.ceil(2 / support)
    partial_sketches = (
        explode_words(lines)
        .groupBy(F.spark_partition_id() % MERGE_BRANCHES)
        .agg(
            F.count("*").alias("n"),
            F.expr(f"approx_top_k_accumulate(word, {n_counters}) as part"),
        )
    )
    # Group by a constant: a global aggregation would also combine empty partitions, which fails.
    merged_sketch = partial_sketches.groupBy(F.lit("all")).agg(
        F.sum("n").alias("n_words"),
        F.expr(f"approx_top_k_combine(part, {n_counters}) as whole"),
    )
    return (
        merged_sketch.selectExpr(
            "n_words", f"inline(approx_top_k_estimate(whole, {k}))"
        )
        .filter(F.col("count") >= F.col("n_words") * (0.75 * support))
        .selectExpr("item as word", "count as approx_cnt")
    )


@dataclass(frozen=True)
class CountMinSketch:
    """A count-min sketch, stored as a table of at most ``depth * width`` counters.

    It never underestimates. The probability of overestimating by more than a fraction ``e`` of
    the total word count is below ``(e * width) ** -depth``. Sketches with the same depth and
    width can be merged by summing their counters.
    """

    depth: int = 3
    width: int = 1 << 20

    def summarize(self, lines: DataFrame) -> DataFrame:
        """Return the non-zero counters for the words in ``lines`` as ``(cell, cnt)``."""
        return count_by_key(explode_words(lines).select(self._cells()), "cell")

    def estimate(self, counters: DataFrame, words: DataFrame) -> DataFrame:
        """Return ``(word, approx_cnt)`` for each distinct ``word``, using only the counters."""
        word_cells = words.select("word").distinct().select("word", self._cells())
        return (
            lookup(word_cells, counters, ["cell"], "left")
            .groupBy("word")
            .agg(F.min(F.coalesce("cnt", F.lit(0))).alias("approx_cnt"))
        )

    def _cells(self) -> Column:
        cells = (
            F.pmod(F.xxhash64(F.lit(row), "word"), F.lit(self.width)) + row * self.width
            for row in range(self.depth)
        )
        return F.explode(F.array(*cells)).alias("cell")
