"""All insults, misspellings and posts in this module are synthetic test data."""

from __future__ import annotations

import random
from itertools import product
from unittest.mock import patch

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyway.llm import levenshtein
from tallyway.llm.levenshtein import LexiconTrie
from tallyway.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity_model
from tallyway.llm.word_contexts import USAGE_WEIGHTS, TokenizedTexts
from tests.brute_force.text import edit_distance
from tests.llm.support import (
    assert_extra_columns_preserved,
    make_edge_case_texts,
    make_documents_df,
    make_random_text,
)
from tests.support import assert_rows_equal, collect_rows

LABELLED_SCHEMA = "doc_id bigint, text string, toxic int"
INSULTS = ["snarg", "wozzlewit", "grumbutt", "trask", "дурбак"]
FILLER_WORDS = [*make_random_text(0, 400).split(), *["track"] * 4]


def make_post(seed: int, *insults: str) -> str:
    rng = random.Random(seed)
    words = [*rng.choices(FILLER_WORDS, k=rng.randint(10, 90)), *insults]
    return " ".join(rng.sample(words, len(words)))


def make_labelled_posts(start_id: int, count: int) -> list[tuple]:
    doc_ids = range(start_id, start_id + count)
    sampled_insults = (
        (n, random.Random(-n).choices(INSULTS, k=2 + n % 3)) for n in doc_ids
    )
    return [
        (n, make_post(n), 0) if n % 5 else (n, make_post(n, *insults), 1)
        for n, insults in sampled_insults
    ]


def distance_to_term(word: str, term: str) -> int:
    suffix_lengths = (
        range(min(levenshtein.MAX_ENDING, len(word)) + 1) if term.endswith("-") else [0]
    )
    return min(
        edit_distance(word[: len(word) - n], term.removesuffix("-"))
        for n in suffix_lengths
    )


def collect_predictions(spark, model, *texts):
    scored_df = score_toxicity(make_documents_df(spark, list(enumerate(texts))), model)
    return [
        predicted
        for _, predicted in sorted(
            collect_rows(scored_df.select("doc_id", "predicted"))
        )
    ]


@pytest.fixture(scope="module")
def training_rows():
    duplicate_posts = [
        (n, f"lovely sunset {make_post(1, 'snarg', 'trask')} {n % 2}", 1)
        for n in range(300)
    ]
    edge_cases = [(*row, n % 2 or None) for n, row in enumerate(make_edge_case_texts())]
    return [
        *make_labelled_posts(0, 600),
        *duplicate_posts,
        *((*row[:2], row[2] and 0) for row in edge_cases),
    ]


@pytest.fixture(scope="module")
def model(spark, training_rows):
    return train_toxicity_model(
        make_documents_df(spark, training_rows, LABELLED_SCHEMA)
    )


@settings(deadline=None, database=None, derandomize=True, max_examples=300)
@given(
    st.dictionaries(
        st.from_regex("[ab😀]{1,7}-?", fullmatch=True), st.integers(0, 2), max_size=8
    ),
    st.lists(st.text("abc😀", max_size=14), max_size=12),
)
def test_trie_search_matches_brute_force(max_edits, words):
    with patch.object(levenshtein, "STEP_PAIRS", 9):
        term_ids, distances = LexiconTrie(max_edits).nearest(words)
    for word, term_id, distance in zip(words, term_ids, distances, strict=True):
        candidates = (
            (distance_to_term(word, t), n, max_edits[t])
            for n, t in enumerate(max_edits)
        )
        expected = min(
            ((d, n) for d, n, limit in candidates if d <= limit), default=None
        )
        assert expected == (None if term_id < 0 else (distance, term_id))


def test_lexicon_contains_insults_but_not_filler_from_duplicate_posts(model):
    assert sorted(model.lexicon.terms) == sorted(INSULTS)
    assert model.lexicon.harmless == ["track"]


def test_classifies_held_out_posts_correctly(spark, model):
    scored_df = score_toxicity(
        make_documents_df(spark, make_labelled_posts(1_000, 500), LABELLED_SCHEMA),
        model,
    )
    assert scored_df.filter("predicted != toxic or score < 0 or score > 1").count() == 0


def test_flags_misspelled_insults_but_not_similar_harmless_words(spark, model):
    misspelled = make_post(1, "SN4RG!!", "w**zlewit", "grumbut")
    assert collect_predictions(
        spark, model, misspelled, make_post(1, "track", "track", "snag1")
    ) == [1, 0]


def test_learns_stem_from_rare_inflected_forms(spark):
    suffixes = ["".join(pair) for pair in product("aeiou", "lmnrst")]
    inflected_posts = [
        (n, make_post(n, f"plonker{suffix}"), 1)
        for n, suffix in enumerate(suffixes, 2_000)
    ]
    non_toxic_posts = [(n, make_post(n, "plonkerday"), 0) for n in range(3_000, 3_003)]
    ticket_post = make_post(7, "snarg", *(f"ticket{n}" for n in range(90)))
    near_duplicates = [(n, f"{ticket_post} {n}", 1) for n in range(4_000, 4_020)]
    rows = [
        *make_labelled_posts(0, 2_000)[1::5],
        *make_labelled_posts(0, 600),
        *inflected_posts,
        *non_toxic_posts,
        *near_duplicates,
    ]
    trained_model = train_toxicity_model(
        make_documents_df(spark, rows, LABELLED_SCHEMA)
    )
    assert sorted(trained_model.lexicon.terms) == sorted([*INSULTS, "plonker-"])
    unseen_words = [
        "plonkerette",
        "pl0nkerish",
        "plonkerday",
        "plonkerographies",
        "ticket7",
    ]
    texts = (make_post(1, word, word) for word in unseen_words)
    assert collect_predictions(spark, trained_model, *texts) == [1, 1, 0, 0, 0]


def test_seed_stem_matches_inflected_forms(spark):
    seeded_model = train_toxicity_model(
        make_documents_df(spark, [], LABELLED_SCHEMA), ["Snarg-"]
    )
    assert collect_predictions(
        spark, seeded_model, "you snarg", "you snarglets", "you snar"
    ) == [1, 1, 0]


def test_quoted_insults_are_not_flagged(spark, model):
    insult = "you snarg, you grumbutt"
    texts = (
        f"{make_post(1)}\n{variant}\n{make_post(2)}"
        for variant in (insult, f"“{insult}!”", f"> {insult}")
    )
    assert collect_predictions(spark, model, *texts) == [1, 0, 0]


@pytest.mark.parametrize(
    "texts, use",
    [
        (['he wrote "what a snarg." and left'], "quoted"),
        (["il a dit « quel snarg »"], "quoted"),
        (["'don't be a snarg'"], "quoted"),
        (['"one" snarg "two"'], "plain"),
        (["it's a snarg, isn't it"], "plain"),
        (['"open', "snarg", 'shut"'], "plain"),
        ([f'"{make_random_text(1, 40)} snarg"'], "plain"),
        (["she called you a snarg"], "reported"),
        (["what a snarg you are"], "addressed"),
        (["you", "snarg", "you"], "plain"),
    ],
)
def test_context_window_determines_usage_type(texts, use):
    tokens = TokenizedTexts(texts)
    (usage_index,) = tokens.uses(
        np.flatnonzero(tokens.codes == tokens.vocabulary.index("snarg"))
    )
    assert list(USAGE_WEIGHTS)[usage_index] == use


def test_handles_edge_case_rows_and_matches_at_end_of_long_text(spark, model):
    long_text = f"😀 {make_random_text(2, 500_000, 'xyz')} you Дурбак, wozzlewitt"
    scored_df = score_toxicity(
        make_documents_df(spark, [(1, long_text), *make_edge_case_texts()]), model
    )
    expected = [(1, 1), *((doc_id, 0) for doc_id, _ in make_edge_case_texts())]
    assert_rows_equal(scored_df.select("doc_id", "predicted"), expected)
    matches = scored_df.filter("doc_id = 1").first().matches
    actual = [
        (long_text[match.start : match.end], match.term, match.edits)
        for match in matches
    ]
    assert actual == [("Дурбак", "дурбак", 0), ("wozzlewitt", "wozzlewit", 1)]
    assert_extra_columns_preserved(scored_df)


def test_columns_differing_only_in_case_remain_distinct(spark, model):
    docs_df = make_documents_df(spark, [(1, "a")]).selectExpr(
        "text", "1 Tag", "2 tag", "3 SCORE", "4 Score"
    )
    scored_df = score_toxicity(docs_df, model)
    assert scored_df.columns == ["text", "Tag", "tag", "score", "predicted", "matches"]
    assert scored_df.first()[1:3] == (1, 2)


def test_model_is_independent_of_partitioning_and_round_trips(
    spark, model, training_rows, tmp_path
):
    retrained_model = train_toxicity_model(
        make_documents_df(spark, training_rows[::-1], LABELLED_SCHEMA).repartition(3)
    )
    retrained_model.save(spark, str(tmp_path / "model.json"))
    assert ToxicityModel.load(spark, str(tmp_path / "model.json")) == retrained_model
    assert retrained_model.lexicon.terms == model.lexicon.terms
    assert retrained_model.coefficients == pytest.approx(model.coefficients, abs=1e-5)


@pytest.mark.parametrize("seeds, expected", [([], [0, 0]), (["Snarg"], [1, 0])])
def test_empty_training_set_uses_only_seed_terms(spark, seeds, expected):
    seed_only_model = train_toxicity_model(
        make_documents_df(spark, [], LABELLED_SCHEMA), seeds
    )
    assert (
        collect_predictions(spark, seed_only_model, "you snarq", "you there")
        == expected
    )
    assert score_toxicity(make_documents_df(spark, []), seed_only_model).count() == 0
