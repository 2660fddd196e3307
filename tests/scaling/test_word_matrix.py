from __future__ import annotations

from collections import Counter
from random import Random

import numpy as np
import pyarrow as pa

from tallyway.models.word_matrix import information_matrix
from tallyway.models.word_vectors import fit_word_vectors
from tallyway.operators.words import count_cooccurrences
from tallyway.sources import scratch
from tests.scaling.support import saved_plans
from tests.support import as_if_large, assert_rows_equal, make_df, collect_rows


def make_sample_lines() -> list[tuple]:
    rng = Random(0)
    token_lists = (
        [f"w{n % 4 * 5 + rng.randrange(7)}" for _ in range(12)] for n in range(40)
    )
    return (
        [(" ".join(tokens),) for tokens in token_lists]
        + [("alone",)] * 12
        + [("w1 rare",)]
    )


def test_word_vector_iterations_avoid_joins(spark):
    with as_if_large(spark), saved_plans() as plans:
        vectors_df = fit_word_vectors(
            make_df(spark, make_sample_lines(), "line string"), 3, tolerance=1e9
        )
    assert not any("Join" in plan for plan in plans)
    norms = {
        word: round(np.linalg.norm(vector), 9)
        for word, vector in collect_rows(vectors_df)
    }
    assert norms.pop("alone") == 0 and set(norms.values()) == {1}


def test_ppmi_matrix_product_matches_dense_reference(spark):
    lines_df = make_df(spark, make_sample_lines(), "line string")
    counts = Counter(word for (line,) in make_sample_lines() for word in line.split())
    words = sorted(counts.keys() - {"rare"})
    cooccurrences_df = count_cooccurrences(lines_df, 2, counts.total())
    expected_cooccurrences = collect_rows(count_cooccurrences(lines_df, 2))
    assert_rows_equal(cooccurrences_df, expected_cooccurrences)
    half_matrix = np.zeros((len(words), len(words)))
    for a, b, pair_count, _ in (
        row for row in expected_cooccurrences if "rare" not in row
    ):
        pmi = np.log(pair_count * counts.total() / counts[a] / counts[b] / 4)
        half_matrix[words.index(a), words.index(b)] = max(pmi, 0)
    vectors = np.random.default_rng(0).normal(size=(len(words), 3))
    vectors_df = spark.createDataFrame(
        pa.table({"word": words, "vector": vectors.tolist()})
    )
    vocabulary_df = make_df(
        spark, [(word, counts[word]) for word in words], "word string, cnt bigint"
    )
    with information_matrix(
        cooccurrences_df, scratch.measure(vocabulary_df), counts.total(), 2
    ) as multiply:
        product = dict(collect_rows(multiply(vectors_df, 3)))
    np.testing.assert_allclose(
        [product[word] for word in words], (half_matrix + half_matrix.T) @ vectors
    )
