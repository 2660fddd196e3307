"""Reports on the ``text_lines`` and ``documents`` tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyway.jobs import merges, summaries, text, training
from tallyway.operators import word_sketches, words
from tallyway.sources import scratch
from tallyway.sources.tables import read_text_table


def _lines(spark: SparkSession, tables: str) -> DataFrame:
    return read_text_table(spark, tables, "text_lines")


def word_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Return token counts, sorted by word in descending order."""
    return words.count_tokens(_lines(spark, tables)).orderBy("word", ascending=False)


def line_tokens(spark: SparkSession, tables: str) -> DataFrame:
    """Return the tokens of each line with their positions."""
    return words.tokenize(_lines(spark, tables), "line_id")


def document_word_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Count words per language across multi-line documents."""
    return words.count_per_language(read_text_table(spark, tables, "documents"))


def word_count_merge(spark: SparkSession, tables: str) -> DataFrame:
    """Store the word counts of the lines, merge in the documents, and return the result."""
    store_dir = scratch.new_scratch_path(spark)
    merges.merge_word_counts(
        _lines(spark, tables).selectExpr("line as text"), store_dir, "lines"
    )
    documents = read_text_table(spark, tables, "documents")
    return merges.merge_word_counts(documents, store_dir, "documents")


def word_frequency_ranking(spark: SparkSession, tables: str) -> DataFrame:
    """Rank the vocabulary by frequency, with cumulative coverage of the text."""
    return words.rank_vocabulary(_lines(spark, tables))


def folded_word_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Count words, ignoring case and punctuation."""
    return words.count_normalized_words(_lines(spark, tables))


def spelling_correction_job(
    spark: SparkSession, tables: str, min_count: int = 10
) -> DataFrame:
    """Suggest the most likely correction for each rare word from among the frequent words."""
    output_dir = scratch.new_scratch_path(spark)
    text.correct_spelling(_lines(spark, tables), output_dir, min_count)
    return spark.read.parquet(f"{output_dir}/suggestions")


def top_words_per_file(spark: SparkSession, tables: str, k: int = 10) -> DataFrame:
    """Return the ``k`` most frequent words in each file."""
    return words.top_words(_lines(spark, tables), k)


def inverted_index(spark: SparkSession, tables: str) -> DataFrame:
    """Write and read back an inverted index mapping each word to the files that contain it."""
    index_dir = scratch.new_scratch_path(spark)
    text.write_index(_lines(spark, tables), index_dir)
    return spark.read.parquet(index_dir)


def word_tfidf(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the TF-IDF score of each word in each file."""
    return words.tfidf(_lines(spark, tables))


def ngram_counts(spark: SparkSession, tables: str, longest: int = 3) -> DataFrame:
    """Count n-grams, with the conditional probability of the last word given its prefix."""
    return words.count_phrases(_lines(spark, tables), longest)


def word_cooccurrence(spark: SparkSession, tables: str, reach: int = 4) -> DataFrame:
    """Count word pairs that co-occur within ``reach`` positions in a line."""
    return words.count_cooccurrences(_lines(spark, tables), reach)


def approx_vocabulary(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate the number of distinct words per file and overall."""
    return word_sketches.estimate_vocabulary(_lines(spark, tables))


def approx_frequent_words(
    spark: SparkSession, tables: str, share: float = 0.001
) -> DataFrame:
    """Find frequent words (heavy hitters) without counting the whole vocabulary."""
    return word_sketches.find_frequent_words(_lines(spark, tables), share)


def approx_word_lookup(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate each word's frequency from a saved fixed-size sketch."""
    lines = _lines(spark, tables)
    summary_dir = scratch.new_scratch_path(spark)
    summaries.write_word_summary(lines, summary_dir)
    return summaries.look_up_word_counts(words.explode_words(lines), summary_dir)


def file_topics(spark: SparkSession, tables: str, n_topics: int = 12) -> DataFrame:
    """Train a topic model and return the dominant topic of each file."""
    output_dir = scratch.new_scratch_path(spark)
    training.train_topics(_lines(spark, tables), output_dir, n_topics)
    return spark.read.parquet(f"{output_dir}/files")


def word_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """Train word embeddings and return the ten nearest neighbours of each frequent word."""
    output_dir = scratch.new_scratch_path(spark)
    training.train_word_vectors(_lines(spark, tables), output_dir)
    return spark.read.parquet(f"{output_dir}/closest")
