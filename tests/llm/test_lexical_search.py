from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyway.llm import lexical_index, lexical_search
from tallyway.llm.lexical_index import (
    build_lexical_index,
    merge_lexical_indexes,
    open_lexical_index,
)
from tallyway.llm.lexical_search import (
    Bm25,
    ScoredPostingList,
    search,
    score_term_at_a_time,
)
from tests.llm.support import make_edge_case_texts, make_documents_df, make_random_text
from tests.support import as_if_large, assert_rows_equal

ITEM_SCHEMA = "item_id bigint, text string"
CORPUS = [
    *((n, f"The {make_random_text(n, 3 + n % 40, 'abé')}.") for n in range(300)),
    *((n, "the same-old_COPY") for n in range(400, 340, -1)),
    *make_edge_case_texts(),
]
QUERIES = [
    *((n, f"the {make_random_text(-n, 1 + n, 'abé')} the") for n in range(20)),
    (20, "copy, Copy; OLD"),
    (20, "copy, Copy; OLD"),
    (21, "ünïcode Ünïcode 😀"),
    (22, "unknown"),
    (23, "?!"),
    (24, None),
    (None, make_random_text(3, 2_000)),
]


def reference_bm25_search(docs, queries, k, k1=8, b=75):
    def tokenize(text):
        return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())

    doc_terms = [
        (doc_id, Counter(tokenize(text)))
        for doc_id, text in docs
        if doc_id is not None and tokenize(text)
    ]
    doc_freqs = Counter(t for _, tf in doc_terms for t in tf)
    total_tokens = sum(tf.total() for _, tf in doc_terms)
    idf = {
        t: math.floor(
            1000 * math.log((2 * len(doc_terms) + 2) / (2 * doc_freqs[t] + 1))
        )
        for t in doc_freqs
    }
    for item_id, text in queries:
        scored_docs = []
        for doc_id, tf in doc_terms:
            length_norm = 100 - b + b * tf.total() * len(doc_terms) // total_tokens
            matched_terms = (t for t in tokenize(text) if t in tf)
            score = sum(
                idf[t] * (10**9 * tf[t] // (1000 * tf[t] + k1 * length_norm))
                for t in matched_terms
            )
            scored_docs.append((-score, doc_id))
        top_k = enumerate(sorted(scored_docs)[:k], 1)
        yield from (
            (item_id, rank, doc_id, -neg_score)
            for rank, (neg_score, doc_id) in top_k
            if neg_score
        )


def scored_list(impacts: dict[int, int]) -> ScoredPostingList:
    doc_ids, scores = np.array(sorted(impacts.items())).T
    return ScoredPostingList(doc_ids, scores, int(scores.max()))


def test_search_matches_reference_bm25(spark):
    result_df = search(
        build_lexical_index(make_documents_df(spark, CORPUS)),
        make_documents_df(spark, QUERIES, ITEM_SCHEMA),
    )
    assert_rows_equal(result_df, reference_bm25_search(CORPUS, QUERIES, 10))


def test_searches_stored_index_with_multiple_segments_and_query_blocks(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(lexical_index, "SEGMENT_BYTES", 3_000)
    monkeypatch.setattr(lexical_search, "BLOCK_QUERIES", 9)
    build_lexical_index(
        make_documents_df(spark, CORPUS).repartition(3), str(tmp_path / "index")
    )
    index = open_lexical_index(spark, str(tmp_path / "index"))
    with as_if_large(spark):
        result_df = search(
            index, make_documents_df(spark, QUERIES, ITEM_SCHEMA), 3, Bm25(12, 40)
        )
        assert_rows_equal(result_df, reference_bm25_search(CORPUS, QUERIES, 3, 12, 40))
    assert index.n_segments > 15


def test_merged_indexes_match_full_corpus_ranking(spark):
    batches = CORPUS[:200], [], CORPUS[190:330], CORPUS[330:]
    *earlier_indexes, latest_index = (
        build_lexical_index(make_documents_df(spark, batch)) for batch in batches
    )
    index = merge_lexical_indexes(merge_lexical_indexes(*earlier_indexes), latest_index)
    corpus = [row for batch in batches for row in batch]
    assert_rows_equal(
        search(index, make_documents_df(spark, QUERIES, ITEM_SCHEMA)),
        reference_bm25_search(corpus, QUERIES, 10),
    )


@settings(deadline=None, database=None, derandomize=True, max_examples=400)
@given(
    st.lists(
        st.dictionaries(st.integers(0, 11), st.integers(0, 6), min_size=1), max_size=6
    ),
    st.integers(1, 4),
    st.integers(1, 12),
)
def test_accumulator_pruning_preserves_top_k_and_ties(posting_lists, k, min_score):
    totals = sum(map(Counter, posting_lists), Counter())
    threshold = max([min_score, *sorted(totals.values(), reverse=True)[k - 1 : k]])
    doc_ids, scores = score_term_at_a_time(
        list(map(scored_list, posting_lists)), 12, k, min_score
    )
    assert dict(zip(doc_ids, scores, strict=True)) == {
        d: s for d, s in totals.items() if s >= threshold
    }


def test_frequent_term_creates_no_accumulators():
    rare_postings = scored_list({1: 90, 2: 80})
    frequent_postings = scored_list(dict.fromkeys(range(1_000), 5))
    # n_docs=3 limits capacity to three accumulators.
    doc_ids, scores = score_term_at_a_time(
        [rare_postings, frequent_postings], n_docs=3, k=2
    )
    assert (doc_ids.tolist(), scores.tolist()) == ([1, 2], [95, 85])


@pytest.mark.parametrize("docs, queries", [([], QUERIES), (CORPUS[:5], [])])
def test_empty_tables(spark, docs, queries):
    index = build_lexical_index(make_documents_df(spark, docs))
    assert search(index, make_documents_df(spark, queries, ITEM_SCHEMA)).count() == 0
