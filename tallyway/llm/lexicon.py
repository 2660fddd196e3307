"""A lexicon of abusive terms, learned from each word's toxic and clean document frequencies.

Misspellings inherit a term's weight as a prior that decays with each edit and is updated by the
observed counts. Words that fuzzy-match a term but occur mostly in clean text are allowlisted as
harmless. When an insult has many inflected forms that are each too rare to be significant, their
counts are pooled and their common stem becomes the term.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyway.llm.levenshtein import MAX_EDITS, MAX_ENDING, STEM_MARK, LexiconTrie
from tallyway.llm.rows import Batches, map_batches
from tallyway.operators.ordering import top_k
from tallyway.operators.skew import lookup
from tallyway.sources import scratch

# Letters required per allowed edit. Stems match more words, so their limit is stricter.
LETTERS_PER_EDIT, STEM_LETTERS_PER_EDIT = 4, 6
# Minimum number of letters in a stem.
MIN_STEM_LENGTH = 3
# Minimum toxic documents per stem, and maximum inflected forms counted per document.
STEM_DOCUMENTS, FORMS_PER_DOCUMENT = 3, 3
# Longer words are assumed to be identifiers or data and never become terms.
MAX_TERM_LENGTH = 64
# A term must raise the log odds that a document is toxic by at least this much.
MIN_WEIGHT = 2.0
# A term must rank among this many top words, by evidence, in at least one toxic document.
TOP_WORDS_PER_DOCUMENT = 3
# Pseudocounts: documents in the smoothing prior, and toxic documents added to each seed term.
PRIOR_DOCUMENTS, SEED_DOCUMENTS = 2, 20
# Fraction of a term's excess toxic rate that the prior for a misspelling retains per edit.
DECAY_PER_EDIT = 0.85

WORD_COUNTS_SCHEMA = pa.schema(
    [("word", pa.string()), ("toxic", pa.float64()), ("clean", pa.float64())]
)
_FUZZY_MATCHES_SCHEMA = pa.schema(
    [
        *WORD_COUNTS_SCHEMA,
        ("term", pa.int64()),
        ("edits", pa.int64()),
        ("is_term", pa.bool_()),
    ]
)
_STEMS_SQL = f"""transform(
    filter(sequence(length(word) - {MAX_ENDING}, length(word)), kept -> kept >= {MIN_STEM_LENGTH}),
    kept -> concat(left(word, kept), '{STEM_MARK}')
)"""
_MIN_SUPPORT_SQL = f"toxic + clean > {PRIOR_DOCUMENTS}"


@dataclass(frozen=True)
class Lexicon:
    """The ``toxic`` and ``clean`` document counts of each term, by edit distance.

    ``base_rate`` is the expected fraction of toxic documents for an uninformative word.
    """

    terms: list[str]
    toxic: list[list[float]]
    clean: list[list[float]]
    harmless: list[str]
    base_rate: float


class LexiconMatcher:
    """Fuzzy-matches words against a lexicon and scores the matches."""

    def __init__(self, lexicon: Lexicon):
        self._trie = _trie(lexicon.terms)
        self._harmless = set(lexicon.harmless)
        self._counts = np.reshape(
            [lexicon.toxic, lexicon.clean], (2, -1, MAX_EDITS + 1)
        )
        self._base_rate = lexicon.base_rate

    def find(self, words: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the matching term index (-1 if none) and the edit distance for each word."""
        terms, edits = self._trie.nearest(words)
        terms[[i for i in np.flatnonzero(terms >= 0) if words[i] in self._harmless]] = (
            -1
        )
        return terms, edits

    def weights(
        self, terms: np.ndarray, edits: np.ndarray, without: np.ndarray
    ) -> np.ndarray:
        """Return how much each match raises the log odds of toxicity, clipped below at 0.

        ``without`` holds the toxic and clean counts that each match itself contributed. They are
        subtracted to give a leave-one-out estimate.
        """
        adjusted_counts = (self._counts[:, terms, edits] - without).clip(min=0)
        exact_match_excess = (
            _smoothed_toxic_rate(*self._counts[:, terms, 0], self._base_rate)
            - self._base_rate
        )
        prior = self._base_rate + np.where(
            edits, exact_match_excess * DECAY_PER_EDIT**edits, 0
        )
        toxic_rate = _smoothed_toxic_rate(*adjusted_counts, prior)
        return np.log(_odds(toxic_rate) / _odds(self._base_rate)).clip(min=0)


def learn_lexicon(
    counts_df: DataFrame,
    occurrences_df: DataFrame,
    seed_terms: Sequence[str],
    max_terms: int,
) -> Lexicon:
    """Learn a lexicon from ``counts_df``, which has one ``WORD_COUNTS_SCHEMA`` row per word.

    Words and stems in ``seed_terms`` are always included. Any other word becomes a term if its
    association with toxic documents is strong and significant after correcting for multiple
    comparisons. Stems are tested the same way, on the pooled counts of the forms that fail
    individually. Candidates that merely co-occur with stronger terms are dropped, based on
    ``occurrences_df``, the ``(document, word)`` pairs of the toxic documents. The lexicon keeps the
    top ``max_terms`` learned terms by evidence, and at most as many harmless words.
    """
    n_tests = F.count_if(F.expr(_MIN_SUPPORT_SQL))
    word_table = scratch.measure(
        counts_df, toxic=F.sum("toxic"), clean=F.sum("clean"), tested=n_tests
    )
    base_rate = _smoothed_toxic_rate(
        word_table.totals["toxic"] or 0, word_table.totals["clean"] or 0, 0.5
    )
    learned_terms = [
        row.term
        for row in _select_top_terms(word_table, occurrences_df, base_rate).take(
            max_terms
        )
    ]
    # Edit distance ties go to the first term, so sort stems last to give full words priority.
    learned_terms.sort(key=lambda term: term.endswith(STEM_MARK))
    seeds = list(dict.fromkeys(term.lower() for term in seed_terms))
    terms = list(dict.fromkeys([*seeds, *learned_terms]))

    broadcast_terms = counts_df.sparkSession.sparkContext.broadcast(terms)
    matches_df = scratch.save(
        map_batches(
            word_table.rows,
            partial(_find_fuzzy_matches, broadcast_terms),
            _FUZZY_MATCHES_SCHEMA,
        )
    )
    mostly_clean_df = matches_df.filter(
        f"not is_term and clean >= {PRIOR_DOCUMENTS} and clean > toxic"
    )
    harmless_df = (
        mostly_clean_df.orderBy(F.desc("clean"), "word").limit(max_terms).select("word")
    )
    grouped_matches = matches_df.join(F.broadcast(harmless_df), "word", "anti").groupBy(
        "term", "edits"
    )
    totals = np.zeros((2, len(terms), MAX_EDITS + 1))
    for term, edits, *doc_counts in grouped_matches.sum("toxic", "clean").collect():
        totals[:, term, edits] = doc_counts
    totals[0, : len(seeds), 0] += SEED_DOCUMENTS
    return Lexicon(
        terms, *totals.tolist(), [row.word for row in harmless_df.collect()], base_rate
    )


def _select_top_terms(
    word_table: scratch.MaterializedTable, occurrences_df: DataFrame, base_rate: float
) -> DataFrame:
    """Return ``(term, evidence)`` for the top terms of each toxic document, strongest first."""
    eligible_df = word_table.rows.filter(F.length("word") <= MAX_TERM_LENGTH)
    is_significant_word = _is_significant(base_rate, word_table.totals["tested"])
    forms_df = eligible_df.filter(~is_significant_word).withColumn(
        "term", F.explode(F.expr(_STEMS_SQL))
    )
    # A stem must be the longest common prefix of its toxic forms.
    # A shorter one would overgeneralize to unseen words.
    next_letter = F.expr("if(toxic > 0, ascii(substr(word, length(term))), null)")
    pooled_df = forms_df.groupBy("term").agg(
        *(F.sum(name).alias(name) for name in ("toxic", "clean")),
        (F.min(next_letter) < F.max(next_letter)).alias("branches"),
    )
    stem_table = scratch.measure(pooled_df.filter(_MIN_SUPPORT_SQL))
    is_significant_stem = _is_significant(base_rate, stem_table.count)
    toxic_stems_df = stem_table.rows.filter(
        is_significant_stem & F.col("branches")
    ).drop("branches")
    inflected_df = lookup(
        forms_df.filter("toxic > 0").select("word", "term"), toxic_stems_df, ["term"]
    )
    candidates_df = (
        eligible_df.filter(is_significant_word)
        .withColumn("term", F.col("word"))
        .unionByName(inflected_df)
    )

    matches_df = scratch.save(
        lookup(occurrences_df, candidates_df, ["word"]).distinct()
    )
    has_min_documents = F.col("documents") >= STEM_DOCUMENTS
    confirmed_df = (
        matches_df.groupBy("term", "toxic", "clean", "document")
        .agg(F.least(F.count("word"), F.lit(FORMS_PER_DOCUMENT)).alias("vouched"))
        .groupBy("term", "clean")
        .agg(
            F.expr("least(max(toxic), sum(vouched)) as toxic"),
            F.count("*").alias("documents"),
        )
        .filter(
            ~F.col("term").endswith(STEM_MARK) | is_significant_stem & has_min_documents
        )
        .select("term", _log_likelihood_ratio(base_rate).alias("evidence"))
    )
    by_evidence = F.desc("evidence"), F.length("term").desc(), "term"
    best_matches_df = top_k(
        lookup(matches_df, confirmed_df, ["term"]), ["document", "word"], by_evidence, 1
    )
    doc_terms_df = best_matches_df.select("document", *confirmed_df.columns).distinct()
    top_terms_df = top_k(
        doc_terms_df, ["document"], by_evidence, TOP_WORDS_PER_DOCUMENT
    )
    return top_terms_df.select(*confirmed_df.columns).distinct().orderBy(*by_evidence)


def _is_significant(base_rate: float, n_tests: int) -> Column:
    """Test for a strong, significant association with toxicity, correcting for ``n_tests``."""
    toxic_rate = _smoothed_toxic_rate(F.col("toxic"), F.col("clean"), base_rate)
    is_strong = _odds(toxic_rate) >= math.exp(MIN_WEIGHT) * _odds(base_rate)
    return is_strong & (_log_likelihood_ratio(base_rate) >= math.log(n_tests + 1))


def _log_likelihood_ratio(base_rate: float) -> Column:
    """Return the log-likelihood ratio of a word's observed toxic rate versus the base rate."""
    total = F.col("toxic") + F.col("clean")
    toxic, clean = (
        F.coalesce(F.col(name) * F.ln(F.col(name) / (total * rate)), F.lit(0))
        for name, rate in (("toxic", base_rate), ("clean", 1 - base_rate))
    )
    return F.round(toxic + clean, 6)


def _smoothed_toxic_rate(toxic, clean, prior):
    return (toxic + PRIOR_DOCUMENTS * prior) / (toxic + clean + PRIOR_DOCUMENTS)


def _odds(probability):
    return probability / (1 - probability)


def _trie(terms: Sequence[str]) -> LexiconTrie:
    return LexiconTrie(
        {term: min(_max_edit_distance(term), MAX_EDITS) for term in terms}
    )


def _max_edit_distance(term: str) -> int:
    bare_term = term.removesuffix(STEM_MARK)
    return len(bare_term) // (
        LETTERS_PER_EDIT if bare_term == term else STEM_LETTERS_PER_EDIT
    )


def _find_fuzzy_matches(terms: Broadcast, batches: Batches) -> Batches:
    trie = _trie(terms.value)
    term_array = pa.array(terms.value, pa.string())
    for batch in batches:
        term_ids, edits = trie.nearest(batch["word"].to_pylist())
        columns = [*batch.columns, term_ids, edits, pc.is_in(batch["word"], term_array)]
        yield pa.record_batch(columns, schema=_FUZZY_MATCHES_SCHEMA).filter(
            term_ids >= 0
        )
