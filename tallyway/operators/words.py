"""Exact word statistics. ``lines`` needs a ``line`` column, and ``file_name`` to group by file."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyway.functions import text
from tallyway.functions.fields import render_template
from tallyway.operators.lists import collect_sorted_lists
from tallyway.operators.ordering import running_totals, top_k
from tallyway.operators.pair_sums import add_up
from tallyway.operators.skew import lookup
from tallyway.sources import scratch


def tokenize(lines: DataFrame, *cols: str) -> DataFrame:
    """Return one row per token, including empty ones: ``cols``, 1-based ``pos`` and ``word``."""
    tokens = lines.select(
        *cols, F.posexplode(text.split_tokens(F.col("line"))).alias("pos", "word")
    )
    return tokens.withColumn("pos", F.col("pos") + 1)


def explode_words(lines: DataFrame, *cols: str) -> DataFrame:
    """Return one row per non-empty ``word``, retaining ``cols``."""
    return lines.select(*cols, F.explode(text.words(F.col("line"))).alias("word"))


def count_by_key(df: DataFrame, *keys: str) -> DataFrame:
    """Return the row count per key as ``cnt``."""
    return df.groupBy(*keys).agg(F.count("*").alias("cnt"))


def count_tokens(lines: DataFrame) -> DataFrame:
    """Return token counts as ``(word, cnt)``."""
    return count_by_key(tokenize(lines), "word")


def count_per_file(lines: DataFrame) -> DataFrame:
    """Return word counts per file as ``(file_name, word, cnt)``."""
    return count_by_key(explode_words(lines, "file_name"), "file_name", "word")


def count_per_language(documents: DataFrame) -> DataFrame:
    """Compute token counts and document frequencies per ``lang`` from multi-line ``text``."""
    lines = documents.select(
        "doc_id",
        F.coalesce("lang", F.lit("")).alias("lang"),
        F.explode(text.split_lines(F.col("text"))).alias("line"),
    )
    return count_with_document_frequency(
        tokenize(lines, "lang", "doc_id"), "lang", "doc_id", "n_docs"
    )


def count_with_document_frequency(
    words: DataFrame, group_col: str, doc_col: str, doc_freq_col: str
) -> DataFrame:
    """Count occurrences (``cnt``) and distinct ``doc_col`` values per ``group_col`` and word."""
    counts_per_doc = count_by_key(words, group_col, "word", doc_col)
    agg_exprs = F.sum("cnt").alias("cnt"), F.count("*").alias(doc_freq_col)
    return counts_per_doc.groupBy(group_col, "word").agg(*agg_exprs)


def count_normalized_words(lines: DataFrame) -> DataFrame:
    """Count words ignoring case and punctuation, with the number of distinct spellings of each."""
    spellings = lines.select(
        F.explode(text.extract_unicode_words(F.col("line"))).alias("spelling")
    )
    return (
        count_by_key(spellings, "spelling")
        .groupBy(F.lower("spelling").alias("word"))
        .agg(F.sum("cnt").alias("cnt"), F.count("*").alias("n_spellings"))
    )


def rank_vocabulary(lines: DataFrame) -> DataFrame:
    """Rank words by frequency and compute the cumulative corpus coverage at each rank."""
    counts = scratch.measure(
        count_by_key(explode_words(lines), "word"), words=F.sum("cnt")
    )
    ranked = running_totals(
        counts.rows,
        [],
        [F.desc("cnt"), F.desc("word")],
        pos=F.lit(1),
        covered=F.col("cnt"),
    )
    coverage = F.col("covered") / F.lit(counts.totals["words"])
    return ranked.select("word", "cnt", "pos", coverage.alias("coverage"))


def top_words(lines: DataFrame, k: int = 10) -> DataFrame:
    """Return the ``k`` most frequent words per file, with their relative frequency in that file."""
    counts = count_per_file(lines)
    file_lengths = counts.groupBy("file_name").agg(F.sum("cnt").alias("length"))
    top_counts = top_k(counts, ["file_name"], [F.desc("cnt"), F.desc("word")], k)
    return top_counts.join(file_lengths, "file_name").selectExpr(
        "file_name", "pos", "word", "cnt", "cnt / length as share"
    )


def postings(lines: DataFrame) -> DataFrame:
    """Build an inverted index of ``file_name:count`` postings, sorted by word."""
    return collect_sorted_lists(
        count_per_file(lines),
        keys=["word"],
        order=["file_name"],
        entry=render_template("{}:{}", "file_name", "cnt"),
        separator=",",
        totals={"cnt": F.sum},
        sort_keys=True,
    ).selectExpr("word", "n_entries as n_files", "cnt", "entries as postings")


def tfidf(lines: DataFrame) -> DataFrame:
    """Compute TF-IDF per file and word. Files with no words are excluded from the document count."""
    counts = scratch.save(count_per_file(lines))
    file_lengths = scratch.measure(
        counts.groupBy("file_name").agg(F.sum("cnt").alias("length"))
    )
    doc_freqs = counts.groupBy("word").agg(F.count("*").alias("n_files"))
    joined = lookup(
        lookup(counts, file_lengths, ["file_name"]), doc_freqs, ["word"], census=counts
    )
    weight = (
        F.col("cnt") / F.col("length") * F.log(file_lengths.count / F.col("n_files"))
    )
    return joined.select("file_name", "word", "cnt", "n_files", weight.alias("tfidf"))


def count_phrases(lines: DataFrame, max_n: int = 3) -> DataFrame:
    """Count n-grams of 2 to ``max_n`` words. ``share`` is P(last word | prefix)."""
    ngram_structs = (
        F.struct(
            F.lit(n).alias("n"),
            F.concat_ws(" ", *(f"w{i}" for i in range(n - 1))).alias("lead"),
            F.col(f"w{n - 1}").alias("last"),
        )
        for n in range(2, max_n + 1)
    )
    ngrams = (
        _sliding_windows(lines, max_n)
        .select(F.inline(F.array(*ngram_structs)))
        .filter("last is not null")
    )
    counts = scratch.save(count_by_key(ngrams, "n", "lead", "last"))
    # Most prefixes have a single continuation, which has probability 1 and needs no lookup.
    prefix_counts = (
        counts.groupBy("lead")
        .agg(F.sum("cnt").alias("lead_cnt"), F.count("*").alias("continuations"))
        .filter("continuations > 1")
        .drop("continuations")
    )
    return lookup(counts, prefix_counts, ["lead"], "left").selectExpr(
        "concat(lead, ' ', last) as phrase",
        "n",
        "cnt",
        "cnt / coalesce(lead_cnt, cnt) as share",
    )


def count_cooccurrences(
    lines: DataFrame, max_distance: int = 4, n_words: int | None = None
) -> DataFrame:
    """Count word pairs within ``max_distance`` positions in a line, and how often they are adjacent.

    Pass ``n_words``, the approximate total word count, to allow the counts to be shuffled in a
    compressed columnar format.
    """
    next_words = F.array(*(f"w{offset}" for offset in range(1, max_distance + 1)))
    pairs = (
        _sliding_windows(lines, max_distance + 1)
        .select("w0", F.posexplode(next_words).alias("between", "other"))
        .filter("other is not null")
        .selectExpr(
            "least(w0, other)", "greatest(w0, other)", "1L", "bigint(`between` = 0)"
        )
        .toDF("item_a", "item_b", "cnt", "n_adjacent")
    )
    if n_words is None:
        counts = pairs.groupBy("item_a", "item_b").sum("cnt", "n_adjacent")
    else:
        counts = add_up(pairs, n_words * max_distance)
    return counts.toDF("word_a", "word_b", "cnt", "n_adjacent")


def _sliding_windows(lines: DataFrame, window_size: int) -> DataFrame:
    words = lines.select(text.words(F.col("line")).alias("words"))
    return words.select(F.inline(text.sliding_windows(F.col("words"), window_size)))
