"""Text jobs: word counts, spelling correction and the inverted index."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyway.functions.fields import render_template
from tallyway.operators import spelling, words
from tallyway.sources import files, scratch
from tallyway.sources.lines import read_lines, write_lines
from tallyway.sources.records import KEY_VALUE_LINE


def count_words(spark: SparkSession, input_path: str, output_dir: str) -> None:
    """Count the words in text files and write ``word<TAB>count`` in descending word order."""
    with files.publishing(spark, output_dir) as staging_dir:
        counts = words.count_tokens(read_lines(spark, input_path)).orderBy(
            F.desc("word")
        )
        write_lines(counts, render_template(KEY_VALUE_LINE, "word", "cnt"), staging_dir)


def read_word_counts(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the output of ``count_words`` as ``(word, cnt, line)``. Words may contain tabs."""
    return (
        read_lines(spark, output_dir)
        .withColumn("digits", F.substring_index("line", "\t", -1))
        .withColumn("word", F.expr("left(line, length(line) - length(digits) - 1)"))
        .selectExpr("word", "bigint(digits) as cnt", "line")
    )


def write_index(lines: DataFrame, output_dir: str) -> None:
    """Write each word's postings as Parquet, sorted by word so that lookups can skip files."""
    spark = lines.sparkSession
    with files.publishing(spark, output_dir) as staging_dir, scratch.scope(spark):
        words.postings(lines).write.parquet(staging_dir)


def correct_spelling(lines: DataFrame, output_dir: str, min_count: int = 10) -> None:
    """Write the Parquet tables ``suggestions`` (for rare words) and ``counts`` (corrected)."""
    spark = lines.sparkSession
    with files.publishing(spark, output_dir) as staging_dir, scratch.scope(spark):
        counts = scratch.save(words.count_by_key(words.explode_words(lines), "word"))
        suggestions = scratch.save(
            spelling.suggest_corrections(counts, min_count),
            f"{staging_dir}/suggestions",
        )
        spelling.apply_corrections(counts, suggestions).write.parquet(
            f"{staging_dir}/counts"
        )
