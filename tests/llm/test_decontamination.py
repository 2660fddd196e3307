from __future__ import annotations

import re
from unittest.mock import patch

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyway.llm import automaton
from tallyway.llm.decontamination import drop_contaminated, find_contamination
from tests.llm.support import (
    assert_extra_columns_preserved,
    make_edge_case_texts,
    make_documents_df,
    make_random_text,
)
from tests.support import assert_rows_equal, make_df

ITEM_SCHEMA = "item_id bigint, text string"
# Synthetic benchmark items.
BENCHMARK = [
    (2, make_random_text(1, 30)),
    (10, f"{make_random_text(1, 14)} {make_random_text(20, 9)}"),
    (10, make_random_text(21, 20)),
    (3, "Paris, France"),
    (4, "?!"),
    (5, None),
    (None, "nobody's item"),
]
CORPUS = [
    (1, f"{make_random_text(30, 247)} {make_random_text(21, 13)}"),
    (2, f"{make_random_text(30, 248)} {make_random_text(21, 13)}"),
    (3, make_random_text(21, 12)),
    (4, "Über «alles»: PARIS -- france; comparis france"),
    (5, "Nobody s ITEM"),
    *make_edge_case_texts(),
]


def reference_overlap(text):
    def tokenize(value):
        return re.findall(
            r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (value or "").encode().lower().decode()
        )

    doc_tokens = tokenize(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item_tokens in (
        (item_id, tokenize(item_text))
        for item_id, item_text in BENCHMARK
        if tokenize(item_text)
    ):
        ngram_size = min(13, len(item_tokens))
        ngrams = [
            item_tokens[start : start + ngram_size]
            for start in range(len(item_tokens) - ngram_size + 1)
        ]
        for start in range(len(doc_tokens)):
            if doc_tokens[start : start + ngram_size] in ngrams:
                hit_positions.update(range(start, start + ngram_size))
                matched_ids.add(item_id)
    sorted_ids = sorted(map(str, matched_ids - {None}))
    return (
        len(doc_tokens),
        len(hit_positions),
        sorted_ids,
        bool(hit_positions) and 20 * len(hit_positions) >= len(doc_tokens),
    )


@settings(deadline=None, database=None, derandomize=True, max_examples=300)
@given(
    st.lists(st.lists(st.integers(0, 2), min_size=1, max_size=5), max_size=8),
    st.lists(st.integers(-1, 2), max_size=40),
)
def test_automaton_finds_all_pattern_occurrences(patterns, text):
    lengths = np.int64([len(pattern) for pattern in patterns])
    pattern_metadata = np.cumsum(lengths) - lengths, lengths, np.arange(len(patterns))
    matcher = automaton.AhoCorasickAutomaton.of(
        np.int32(sum(patterns, [])), *pattern_metadata
    )
    with patch.object(automaton, "LANE_WORDS", 7):
        occurrences = zip(*matcher.scan(np.int32(text)), strict=True)
    matches = [
        (end, pattern_id)
        for end, state in occurrences
        for pattern_id in matcher.owners([state])
    ]
    candidates = (
        (end, *indexed_pattern)
        for end in range(len(text))
        for indexed_pattern in enumerate(patterns)
    )
    assert sorted(matches) == [
        (end, n) for end, n, p in candidates if text[: end + 1][-len(p) :] == p
    ]


@pytest.mark.parametrize("further_items", [0, 12_000])
def test_contamination_matches_reference_and_uses_single_scan(spark, further_items):
    # The extra items total 3 MB and share no words with the corpus.
    extra_items = [
        (100 + n, make_random_text(n, 42, "qrstuvw")) for n in range(further_items)
    ]
    result_df = find_contamination(
        make_documents_df(spark, CORPUS),
        make_df(spark, BENCHMARK + extra_items, ITEM_SCHEMA),
    )
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1 and "parquet" not in plan
    expected = [(doc_id, *reference_overlap(text)) for doc_id, text in CORPUS]
    assert_rows_equal(
        result_df.select("doc_id", "n_words", "n_hit", "item_ids", "contaminated"),
        expected,
    )
    assert [row[-1] for row in expected[:3]] == [True, False, False]
    assert_extra_columns_preserved(result_df)


def test_spans_index_original_text_and_ngrams_do_not_cross_fields(spark):
    schema = "item_id bigint, question string, answer string"
    benchmark_df = make_df(spark, [(1, "What is 2+2?", "Four")], schema)
    text = "Ünï 😀 … WHAT\tis  2 + 2 ?? It is (four)."
    row = find_contamination(
        make_documents_df(spark, [(1, text)]), benchmark_df, ["question", "answer"]
    ).first()
    assert [text[span.start : span.end] for span in row.spans] == [
        "WHAT\tis  2 + 2",
        "four",
    ]


def test_drop_contaminated_preserves_clean_rows(spark):
    docs_df = make_documents_df(spark, CORPUS).selectExpr("*", "'mine' as contaminated")
    clean_df = drop_contaminated(docs_df, make_df(spark, BENCHMARK, ITEM_SCHEMA))
    expected = [(*row, "mine") for row in CORPUS if not reference_overlap(row[1])[-1]]
    assert_rows_equal(clean_df.select("doc_id", "text", "contaminated"), expected)
    assert clean_df.columns == docs_df.columns


def test_empty_tables(spark):
    result_df = drop_contaminated(
        make_documents_df(spark, CORPUS), make_df(spark, [], ITEM_SCHEMA)
    )
    assert result_df.count() == len(CORPUS)
    assert (
        drop_contaminated(
            make_documents_df(spark, []), make_df(spark, BENCHMARK, ITEM_SCHEMA)
        ).count()
        == 0
    )


def test_rejects_benchmark_exceeding_size_limit(spark):
    input_dfs = make_documents_df(spark, CORPUS), make_df(spark, BENCHMARK, ITEM_SCHEMA)
    with pytest.raises(ValueError, match="max_benchmark_bytes"):
        find_contamination(*input_dfs, max_benchmark_bytes=200)
