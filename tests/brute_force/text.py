"""Reference checks that validate text sketches and models against exact word counts."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import numpy as np

from tests.support import assert_estimates_close, assert_rows_equal


def _counts(db):
    """Return per-file and corpus-wide word counts."""
    file_counts = defaultdict(Counter)
    corpus_counts = Counter()
    for name, line in db.sql("SELECT file_name, line FROM text_lines").fetchall():
        for word in filter(None, (line or "").split(" ")):
            file_counts[name][word] += 1
            corpus_counts[word] += 1
    return file_counts, corpus_counts


def check_approx_vocabulary(rows, db):
    file_counts, corpus_counts = _counts(db)
    scope_counts = {("file", name): counts for name, counts in file_counts.items()} | {
        ("all", ""): corpus_counts
    }
    assert_rows_equal(
        [row[:3] for row in rows],
        [(*key, counts.total()) for key, counts in scope_counts.items()],
    )
    expected = {key: len(counts) for key, counts in scope_counts.items()}
    assert_estimates_close({row[:2]: row[3] for row in rows}, expected, 0.05)


def check_approx_frequent_words(rows, db):
    _, corpus_counts = _counts(db)
    total = corpus_counts.total()
    assert {word for word, n in corpus_counts.items() if n >= total / 1000} <= dict(
        rows
    ).keys()
    assert all(
        corpus_counts[word] >= total / 2000 >= abs(n - corpus_counts[word])
        for word, n in rows
    )


def check_approx_word_lookup(rows, db):
    _, corpus_counts = _counts(db)
    assert sorted(word for word, _ in rows) == sorted(corpus_counts)
    errors = [n - corpus_counts[word] for word, n in rows]
    error_bound = math.ceil(corpus_counts.total() / 100_000)
    assert all(error >= 0 for error in errors)
    assert sum(error <= error_bound for error in errors) >= 0.99 * len(rows)


def check_file_topics(rows, db):
    file_counts, corpus_counts = _counts(db)
    assert_rows_equal(
        [row[:2] for row in rows],
        [(name, word_counts.total()) for name, word_counts in file_counts.items()],
    )
    topics = np.array([topic for _, _, topic in rows])
    assert set(topics) <= set(range(12))
    if len(file_counts) >= 100:
        counts = np.array(
            [[file_counts[name][word] for word in corpus_counts] for name, _, _ in rows]
        )
        vectors = counts * np.log(len(file_counts) / (counts > 0).sum(axis=0))
        vectors /= np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)
        similarities = vectors @ vectors.T
        same_topic = topics[:, None] == topics
        assert len(set(topics)) >= 6
        assert (
            similarities[np.triu(same_topic, 1)].mean()
            >= 2 * similarities[~same_topic].mean()
        )


def check_word_vectors(rows, db):
    vocabulary = {word for word, n in _counts(db)[1].items() if n >= 10}
    similarities_by_word = defaultdict(list)
    for word, rank, neighbour, similarity in sorted(rows):
        assert rank == len(similarities_by_word[word]) + 1 <= 10
        assert word != neighbour and {word, neighbour} <= vocabulary
        assert -1.001 < similarity <= min(similarities_by_word[word], default=1.001)
        similarities_by_word[word].append(similarity)
    assert len(similarities_by_word) >= 0.95 * len(vocabulary)


def edit_distance(word: str, other: str) -> int:
    row = list(range(len(other) + 1))
    for char in word:
        prev_row, row = row, [row[0] + 1]
        for j, other_char in enumerate(other):
            row.append(
                min(
                    prev_row[j] + (char != other_char), prev_row[j + 1] + 1, row[-1] + 1
                )
            )
    return row[-1]


def suggestions(counts: Counter, min_count: int = 10):
    vocabulary = [word for word, count in counts.items() if count >= min_count]
    for word in counts.keys() - vocabulary:
        candidates = (other for other in vocabulary if abs(len(other) - len(word)) <= 2)
        scored_candidates = (
            (edit_distance(word, other), -counts[other], other) for other in candidates
        )
        distance, _, best_match = min(scored_candidates, default=(3, 0, None))
        yield word, counts[word], *(
            (best_match, distance) if distance <= 2 else (None, None)
        )


def check_spelling_correction_job(rows, db):
    assert_rows_equal(rows, suggestions(_counts(db)[1]))
