"""Spelling suggestions, using the corpus's own frequent words as the dictionary.

Two words within edit distance two share a deletion variant, formed by deleting at most two
characters from each (Bocek et al., 2007). Dictionary words that yield the same variant by deleting
the same positions are equally close to any query matched that way, so only the most frequent is
kept. This bounds the rows per variant, even the empty string, however many words share it.

Long words have too many deletion variants. Two edits leave at least one third of a word unchanged,
so long words are indexed by their three segments instead.

Word and variant tables are never broadcast. They compress so well that a file below Spark's
broadcast threshold takes about twenty times its size in driver memory.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyway.operators.skew import lookup, default_partition_count, tiled_join
from tallyway.sources import scratch

MAX_EDITS = 2
# Dictionary words of up to this many code points are indexed by deletion variants.
MAX_SHORT_WORD_LENGTH = 24

_THIRD_START = "third * size div 3"
_THIRD_LENGTH = f"int((third + 1) * size div 3 - {_THIRD_START})"


def suggest_corrections(counts: DataFrame, min_count: int = 10) -> DataFrame:
    """Return ``(word, cnt, suggestion, n_edits)`` for each ``(word, cnt)`` below ``min_count``.

    The suggestion is the closest frequent word within Levenshtein distance two, measured in code
    points, or null if there is none. Ties are broken by higher frequency, then lexicographically.
    """
    rare_words = counts.filter(F.col("cnt") < min_count)
    frequent_words = counts.filter(F.col("cnt") >= min_count)
    dictionary = frequent_words.selectExpr("word", "struct(-cnt, word) as entry")
    queries = rare_words.select("word").repartition(
        default_partition_count(rare_words), "word"
    )
    best_matches = (
        _candidates_by_deletions(queries, dictionary)
        .union(_candidates_by_thirds(queries, dictionary))
        .withColumn("n_edits", F.levenshtein("word", "entry.word", MAX_EDITS))
        .filter("n_edits >= 0")
        .groupBy("word")
        .agg(F.min(F.struct("n_edits", "entry")).alias("best"))
    )
    joined = rare_words.join(best_matches.hint("merge"), "word", "left")
    return joined.selectExpr(
        "word", "cnt", "best.entry.word as suggestion", "best.n_edits"
    )


def apply_corrections(counts: DataFrame, suggestions: DataFrame) -> DataFrame:
    """Replace each word that has a suggestion with it, and re-aggregate to ``(word, cnt)``."""
    corrections = suggestions.select("word", "suggestion").dropna()
    joined = counts.join(corrections.hint("merge"), "word", "left")
    corrected_word = F.coalesce("suggestion", "word").alias("word")
    return joined.groupBy(corrected_word).agg(F.sum("cnt").alias("cnt"))


def _candidates_by_deletions(queries: DataFrame, dictionary: DataFrame) -> DataFrame:
    by_variant = _deletion_variants(dictionary, MAX_SHORT_WORD_LENGTH).groupBy(
        "rest", "first", "second"
    )
    materialized = scratch.measure(
        by_variant.agg(F.min("entry").alias("entry")).select("rest", "entry")
    )
    variant_index = replace(
        materialized, rows=materialized.rows.hint("merge"), small=False
    )
    query_variants = _deletion_variants(
        queries, MAX_SHORT_WORD_LENGTH + MAX_EDITS
    ).select("rest", "word")
    return lookup(query_variants, variant_index, ["rest"]).select("word", "entry")


def _deletion_variants(words: DataFrame, max_length: int) -> DataFrame:
    """Generate each word's variants, ``rest``, by deleting positions ``first`` and ``second``.

    Positions are 1-based, and 0 means no deletion.
    """
    single_deletion = "if(second = 0, word, overlay(word, '', second, 1))"
    return (
        words.filter(F.length("word") <= max_length)
        .selectExpr("*", "explode(sequence(0, length(word))) as second")
        .withColumn("shorter", F.expr(single_deletion))
        .selectExpr("*", "explode(sequence(0, greatest(second - 1, 0))) as first")
        .withColumn(
            "rest", F.expr("if(first = 0, shorter, overlay(shorter, '', first, 1))")
        )
    )


def _candidates_by_thirds(queries: DataFrame, dictionary: DataFrame) -> DataFrame:
    dictionary_segments = (
        dictionary.selectExpr(
            "*", "length(word) as size", "explode(sequence(0, 2)) as third"
        )
        .filter(F.col("size") > MAX_SHORT_WORD_LENGTH)
        .withColumn("shift", F.lit(0))
    )
    # Edits before a segment shift its offset; those after it explain the remaining length change.
    query_segments = (
        queries.filter(F.length("word") > MAX_SHORT_WORD_LENGTH - MAX_EDITS)
        .selectExpr("word", f"explode(sequence(-{MAX_EDITS}, {MAX_EDITS})) as shift")
        .selectExpr("*", f"{MAX_EDITS} - abs(shift) as spare")
        .selectExpr("*", "explode(sequence(-spare, spare)) as more")
        .selectExpr(
            "*",
            "length(word) - shift - more as size",
            "explode(sequence(0, 2)) as third",
        )
    )
    segment_text = f"substr(word, int({_THIRD_START}) + shift + 1, {_THIRD_LENGTH})"
    join_key = F.expr(f"xxhash64(size, third, {segment_text}) as key")
    candidates = tiled_join(
        query_segments.select(join_key, "word"),
        dictionary_segments.select(join_key, "entry"),
        ["key"],
    )
    return candidates.select("word", "entry")
