"""Detect benchmark questions and answers in a corpus with an Aho-Corasick automaton.

A word is a run of ASCII letters, digits and non-ASCII characters, with A to Z lowercased. The
automaton matches whole words. Its patterns are the benchmark's *windows*: every n-gram of
``window_words`` words in an item's text, or the whole text if it is shorter but has any words.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tallyway.llm.automaton import UNKNOWN, AhoCorasickAutomaton
from tallyway.llm.rows import (
    rows_to_batch,
    slice_batches,
    iter_runs,
    expand_ranges,
    unwrap_row,
    utf8,
    wrap_row,
)
from tallyway.sources import scratch

# Bytes of text scanned per slice.
SLICE_BYTES = 4 << 20

_WORD_PATTERN = re.compile("[0-9A-Za-z\x80-\U0010ffff]+")
_NORMALIZATION_TABLE = bytes(
    byte if _WORD_PATTERN.match(chr(byte)) else 32 for byte in range(256)
).lower()
_SPAN_TYPE = pa.struct(
    [(name, pa.int64()) for name in ("start_word", "end_word", "start", "end")]
)
_MATCHES_SCHEMA = pa.schema(
    [
        ("n_words", pa.int64()),
        ("item_ids", pa.list_(pa.string())),
        ("spans", pa.list_(_SPAN_TYPE)),
    ]
)


def find_contamination(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    fields: Sequence[str] = ("text",),
    window_words: int = 13,
    one_word_in: int = 20,
    max_benchmark_bytes: int = 24 << 20,
) -> DataFrame:
    """Add ``n_words``, ``n_hit``, ``item_ids``, ``spans`` and ``contaminated`` to every row.

    ``benchmark_df`` has ``item_id`` and the text ``fields``, such as a question and an answer;
    windows don't cross fields. ``n_hit`` counts the words covered by a matching window. ``spans``
    are the maximal runs of matched words, as half-open word and character ranges in the original
    text. ``item_ids`` lists the items with a matching window, sorted as strings. A document is
    contaminated if it has a match and at least ``1 / one_word_in`` of its words are matched.

    Null text has no words, and each row is evaluated independently of its ID. Items with a null ID
    still match but are omitted from ``item_ids``.

    The corpus is scanned once with a single automaton. Each task needs 8 to 14 bytes of memory per
    byte of typical benchmark text, and building the automaton takes about three times that. A
    benchmark larger than ``max_benchmark_bytes`` raises ``ValueError``; increase that limit only
    together with the available memory.
    """
    if window_words < 1:
        raise ValueError("window_words must be positive")
    automaton, *lookups = _BenchmarkMatcher.of(
        _collect_benchmark_items(benchmark_df, fields, max_benchmark_bytes),
        window_words,
    )
    matcher_broadcast = docs_df.sparkSession.sparkContext.broadcast(
        (vars(automaton), *lookups)
    )

    @F.arrow_udf(from_arrow_schema(_MATCHES_SCHEMA))
    def scan(contents: Iterator[pa.Array]) -> Iterator[pa.Array]:
        matcher = _BenchmarkMatcher(
            AhoCorasickAutomaton(**matcher_broadcast.value[0]),
            *matcher_broadcast.value[1:],
        )
        batches = (pa.record_batch({"content": array}) for array in contents)
        for batch in slice_batches(batches, "content", SLICE_BYTES):
            yield rows_to_batch(
                matcher.hits(batch["content"].to_pylist()), _MATCHES_SCHEMA
            ).to_struct_array()

    # Mark the UDF nondeterministic so Spark doesn't evaluate it again for a filter on the result.
    scanned_df = wrap_row(docs_df, hits=scan.asNondeterministic()(utf8()))
    n_hit = F.expr(
        "aggregate(hits.spans, 0L, (n, span) -> n + span.end_word - span.start_word)"
    )
    return unwrap_row(
        scanned_df,
        n_words=F.col("hits.n_words"),
        n_hit=n_hit,
        item_ids=F.col("hits.item_ids"),
        spans=F.col("hits.spans"),
        contaminated=(n_hit > 0) & (one_word_in * n_hit >= F.col("hits.n_words")),
    )


def drop_contaminated(
    docs_df: DataFrame, benchmark_df: DataFrame, **options
) -> DataFrame:
    """Return the uncontaminated rows unchanged. ``options`` go to ``find_contamination``."""
    flagged_df = find_contamination(
        wrap_row(docs_df, text=F.col("text")), benchmark_df, **options
    )
    return unwrap_row(flagged_df.where("not contaminated"))


def _collect_benchmark_items(
    benchmark_df: DataFrame, fields: Sequence[str], max_bytes: int
) -> pa.Table:
    """Collect the distinct ``(item_id, content)`` rows after checking they fit in ``max_bytes``."""
    texts_df = benchmark_df.select(
        F.col("item_id").cast("string"),
        F.explode(F.array(*map(utf8, fields))).alias("content"),
    )
    row_size = F.length("content") + F.coalesce(F.length("item_id"), F.lit(0)) + 1
    items = scratch.measure(
        texts_df.distinct(), size=F.coalesce(F.sum(row_size), F.lit(0))
    )
    if items.totals["size"] > max_bytes:
        raise ValueError(
            f"{items.totals['size']} bytes of benchmark exceed max_benchmark_bytes"
        )
    return items.rows.toArrow()


class _BenchmarkMatcher(NamedTuple):
    """An automaton with lookups from its word IDs to words and from its owner IDs to item IDs."""

    automaton: AhoCorasickAutomaton
    vocabulary: pa.Array
    item_ids: list[str | None]

    @classmethod
    def of(cls, items: pa.Table, window_words: int) -> _BenchmarkMatcher:
        item_ids = items["item_id"].unique().sort()
        owners = pc.index_in(items["item_id"], item_ids).to_numpy()
        words, word_counts = _tokenize(items["content"].to_pylist())
        widths = word_counts.clip(1, window_words)
        window_counts = word_counts - widths + 1
        starts = expand_ranges(np.cumsum(word_counts) - word_counts, window_counts)
        patterns = (
            starts,
            np.repeat(widths, window_counts),
            np.repeat(owners, window_counts),
        )
        automaton = AhoCorasickAutomaton.of(words.indices.to_numpy(), *patterns)
        return cls(automaton, words.dictionary, item_ids.to_pylist())

    def hits(self, contents: list[bytes]) -> list[tuple]:
        """Return the word count, matched item IDs and matched spans of each text."""
        words, word_counts = _tokenize(contents)
        word_ids = (
            pc.index_in(words.dictionary, self.vocabulary).fill_null(UNKNOWN).to_numpy()
        )
        # Append an UNKNOWN separator to each text so matches cannot cross text boundaries.
        tokens = np.insert(
            word_ids[words.indices.to_numpy()], np.cumsum(word_counts), UNKNOWN
        )
        positions, patterns = self.automaton.scan(tokens)
        positions, patterns = positions[order := positions.argsort()], patterns[order]
        text_offsets = np.cumsum(word_counts + 1) - word_counts - 1
        text_indices = text_offsets.searchsorted(positions, "right") - 1
        ends = positions - text_offsets[text_indices] + 1
        ranges = np.column_stack([ends - self.automaton.lengths(patterns), ends])
        results = [(count, [], []) for count in word_counts.tolist()]
        for start, end in iter_runs(text_indices):
            text_idx, owners = text_indices[start], self.automaton.owners(
                patterns[start:end]
            )
            matched_ids = [
                item_id
                for owner in owners
                if (item_id := self.item_ids[owner]) is not None
            ]
            results[text_idx] = (
                results[text_idx][0],
                matched_ids,
                _merge_spans(contents[text_idx], ranges[start:end].tolist()),
            )
        return results


def _tokenize(contents: list[bytes]) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Return the flattened, dictionary-encoded words of all texts and each text's word count."""
    normalized = [
        text.translate(_NORMALIZATION_TABLE).strip() or None for text in contents
    ]
    words = pc.ascii_split_whitespace(
        pa.array(normalized, "large_binary").view("large_string")
    )
    word_counts = pc.list_value_length(words).fill_null(0).to_numpy().astype(np.int64)
    return words.flatten().dictionary_encode(), word_counts


def _merge_spans(content: bytes, ranges: list[tuple[int, int]]) -> list[tuple]:
    """Merge overlapping or adjacent word ranges and add character offsets in the original text."""
    merged: list[list[int]] = []
    for start, end in sorted(ranges):
        if merged and start <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], end)
        else:
            merged.append([start, end])
    char_spans = [
        word.span() for word in _WORD_PATTERN.finditer(content.decode(errors="replace"))
    ]
    return [
        (start, end, char_spans[start][0], char_spans[end - 1][1])
        for start, end in merged
    ]
