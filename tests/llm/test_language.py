from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pytest

from tallyway.llm import language
from tallyway.llm.ftrl import FtrlOptimizer, calibrate_temperature, softmax
from tallyway.llm.language import (
    LanguageModel,
    identify_languages,
    filter_by_language_score,
    train_language_model,
)
from tests.llm.support import (
    assert_extra_columns_preserved,
    make_edge_case_texts,
    make_documents_df,
    make_random_text,
)
from tests.support import assert_rows_equal, collect_rows

LABELLED_SCHEMA = "doc_id bigint, text string, lang string"
# Synthetic languages whose alphabets differ by a few letters.
ALPHABETS = {
    "aa": "abcdefghij",
    "bb": "abcdefgklm",
    "cc": "abcdéñöüßç",
    "dd": "абвгдеж😀",
}


def make_labelled_rows(start_id: int, count: int) -> list[tuple]:
    languages = list(ALPHABETS)
    rows = ((n, languages[n % 4]) for n in range(start_id, start_id + count))
    return [
        (n, make_random_text(n, 3 + n % 20, ALPHABETS[lang]), lang) for n, lang in rows
    ]


@pytest.fixture(scope="module")
def model(spark):
    invalid_rows = [(None, None, "zz"), (1, "123 !!", "zz"), (2, "unlabelled", None)]
    rows = [*make_labelled_rows(0, 400), *make_labelled_rows(0, 1) * 300, *invalid_rows]
    return train_language_model(
        make_documents_df(spark, rows, LABELLED_SCHEMA), max_examples=320
    )


def test_holdout_predictions_are_accurate_and_calibrated(spark, model):
    predictions_df = identify_languages(
        make_documents_df(spark, make_labelled_rows(1_000, 400), LABELLED_SCHEMA), model
    )
    accuracy, confidence = predictions_df.selectExpr(
        "avg(int(lang = lang_pred))", "avg(score)"
    ).first()
    assert model.languages == list(ALPHABETS)
    assert accuracy >= 0.98 and confidence == pytest.approx(accuracy, abs=0.05)


def test_model_is_partition_independent_and_round_trips_through_storage(
    spark, model, tmp_path
):
    rows = [*make_labelled_rows(0, 1) * 300, *make_labelled_rows(0, 400)[::-1]]
    retrained_model = train_language_model(
        make_documents_df(spark, rows, LABELLED_SCHEMA).repartition(3), max_examples=320
    )
    retrained_model.save(spark, str(tmp_path / "model"))
    loaded_model = LanguageModel.load(spark, str(tmp_path / "model"))
    assert all(map(np.array_equal, vars(loaded_model).values(), vars(model).values()))


def test_handles_edge_cases_and_does_not_truncate_long_text(spark, model):
    mixed_text = f"{make_random_text(1, 2_000, ALPHABETS['aa'])} {make_random_text(2, 250_000, ALPHABETS['dd'])}"
    docs_df = make_documents_df(
        spark,
        [
            (1, mixed_text),
            (2, "12 ² _ 😀"),
            (3, mixed_text[-300:]),
            *make_edge_case_texts(),
        ],
    )
    predictions = collect_rows(
        identify_languages(docs_df, model).select("doc_id", "lang_pred", "score")
    )
    undetermined = [
        (doc_id, score) for doc_id, lang, score in predictions if lang == "und"
    ]
    assert_rows_equal(
        undetermined, [(doc_id, 0.0) for doc_id in (2, 901, 902, 903, None)]
    )
    assert predictions[0][:2] == (1, "dd")
    filtered_df = filter_by_language_score(docs_df, model, min_score=0.6)
    assert_rows_equal(
        filtered_df.select("doc_id"),
        [(doc_id,) for doc_id, _, score in predictions if score >= 0.6],
    )
    assert_extra_columns_preserved(filtered_df)


def test_ngram_counts_are_independent_of_block_size(monkeypatch):
    expected = language.count_ngrams(make_random_text(1, 200))
    monkeypatch.setattr(language, "TEXT_BLOCK", 97)
    assert all(
        map(np.array_equal, language.count_ngrams(make_random_text(1, 200)), expected)
    )


def test_empty_model_predicts_undetermined_and_drops_only_texts_without_letters(spark):
    empty_model = train_language_model(make_documents_df(spark, [], LABELLED_SCHEMA))
    docs_df = make_documents_df(spark, [(1, "words"), (2, "42")])
    assert_rows_equal(
        identify_languages(docs_df, empty_model).select("lang_pred", "score"),
        [("und", 0.0)] * 2,
    )
    assert_rows_equal(
        filter_by_language_score(docs_df, empty_model).select("doc_id"), [(1,)]
    )


def test_l1_penalty_zeroes_noise_feature_weights():
    rng = np.random.default_rng(0)
    labels = np.arange(600) % 3
    rows = [
        (np.array([label, 3 + rng.integers(200)]), np.float32([1, 0.3]))
        for label in labels
    ]
    weights = FtrlOptimizer(l1=0.5).fit(rows, labels, (203, 3))
    assert weights[:3].argmax(axis=1).tolist() == [0, 1, 2] and not weights[3:].any()


def test_calibration_recovers_true_temperature():
    rng = np.random.default_rng(0)
    logits = rng.normal(size=(8_000, 3)) * 5
    labels = (softmax(logits / 2.5).cumsum(axis=1) < rng.random((8_000, 1))).sum(axis=1)
    assert calibrate_temperature(logits, labels) == pytest.approx(2.5, rel=0.06)


def test_model_learns_300_languages(spark):
    alphabets = [
        "".join(chr(0x4E00 + 3 * lang + n) for n in range(3)) for lang in range(300)
    ]

    def make_rows(base_seed, count):
        return [
            (n, make_random_text(base_seed + n, 12, alphabets[n % 300]), f"l{n % 300}")
            for n in range(count)
        ]

    trained_model = train_language_model(
        make_documents_df(spark, make_rows(0, 1_500), LABELLED_SCHEMA)
    )
    predictions_df = identify_languages(
        make_documents_df(spark, make_rows(5_000, 300), LABELLED_SCHEMA), trained_model
    )
    assert (
        len(trained_model.languages)
        == predictions_df.filter("lang = lang_pred").count()
        == 300
    )


def test_chunked_fetch_of_long_texts_produces_same_model(spark, monkeypatch):
    long_rows = [
        (1, make_random_text(1, 70_000, alphabet), lang)
        for lang, alphabet in ALPHABETS.items()
    ]
    docs_df = make_documents_df(
        spark, [*make_labelled_rows(0, 24), *long_rows], LABELLED_SCHEMA
    )
    baseline_model = train_language_model(docs_df, learner=FtrlOptimizer(tolerance=0.2))
    monkeypatch.setattr(language, "FETCH_BYTES", 20_000)
    chunked_model = train_language_model(docs_df, learner=FtrlOptimizer(tolerance=0.2))
    assert all(
        map(np.array_equal, vars(chunked_model).values(), vars(baseline_model).values())
    )


def test_features_match_reference_tf_idf(spark):
    def count_char_ngrams(text):
        padded = f" {text.lower()} "
        return Counter(
            padded[start : start + n]
            for n in (1, 2, 3)
            for start in range(len(padded) - n + 1)
        )

    texts = ["Abba bab", "abé ab", "😀 cab"]
    trained_model = train_language_model(
        make_documents_df(spark, [(1, text, "aa") for text in texts], LABELLED_SCHEMA)
    )
    doc_freqs = Counter(ngram for text in texts for ngram in count_char_ngrams(text))
    for text in texts:
        term_freqs = count_char_ngrams(text).items()
        expected = [
            (1 + math.log(n)) * (1 + math.log(4 / (1 + doc_freqs[ngram])))
            for ngram, n in term_freqs
        ]
        actual = np.sort(language._tf_idf(text, trained_model.idf)[1])
        assert actual == pytest.approx(
            np.sort(expected) / np.linalg.norm(expected), rel=1e-5
        )


def test_sparse_updates_match_dense_updates():
    rng = np.random.default_rng(0)
    labels = np.arange(30) % 3
    dense_rows = np.float32(rng.random((30, 8)) * (rng.random((30, 8)) < 0.4))
    optimizer, (z, n) = FtrlOptimizer(l1=0.1, tolerance=math.inf), np.zeros((2, 8, 3))

    def compute_weights():
        soft_thresholded = -(z - np.sign(z) * optimizer.l1) * (abs(z) > optimizer.l1)
        return soft_thresholded / (
            (optimizer.smoothing + np.sqrt(n)) / optimizer.rate + optimizer.l2
        )

    for row, label in 2 * list(zip(dense_rows, labels, strict=True)):
        gradient = np.outer(row, softmax(row @ compute_weights()) - np.eye(3)[label])
        z = (
            z
            + gradient
            - (np.sqrt(n + gradient**2) - np.sqrt(n))
            / optimizer.rate
            * compute_weights()
        )
        n = n + gradient**2
    sparse_rows = [(np.flatnonzero(row), row[row > 0]) for row in dense_rows]
    assert optimizer.fit(sparse_rows, labels, (8, 3)) == pytest.approx(
        compute_weights(), abs=1e-3
    )


def test_ties_resolve_to_first_language(spark, model):
    zero_weight_model = LanguageModel(**vars(model) | {"weights": 0 * model.weights})
    predictions_df = identify_languages(
        make_documents_df(spark, [(1, "где")]), zero_weight_model
    )
    assert_rows_equal(predictions_df.select("lang_pred", "score"), [("aa", 0.25)])
