"""Tests for the data repair jobs: spelling correction and rating recovery from staged pairs."""

from __future__ import annotations

from collections import Counter
from random import Random

import pytest

from tallyway.jobs import recovery, text
from tallyway.operators import spelling
from tests.brute_force.text import suggestions
from tests.support import as_if_large, assert_rows_equal, make_df, write_files


def make_misspelled_word_counts() -> Counter:
    """Generate counts for synthetic words of varying length and variants with up to three typos."""
    rng, counts = Random(0), Counter()
    for length in [*range(1, 9), *range(1, 9), *range(21, 30), 70]:
        word = "".join(rng.choices("abé😀", k=length))
        counts[word] = rng.choice([10, 10, 25])
        for n_typos in [1, 2, 2, 3] * 3:
            variant = word
            for position in (rng.randrange(length + 1) for _ in range(n_typos)):
                suffix = variant[position + rng.randrange(2) :]
                variant = variant[:position] + rng.choice(["", "a", "é", "\t"]) + suffix
            counts[variant or "x"] += 1
    return counts


def test_suggestions_match_brute_force(spark):
    counts = make_misspelled_word_counts()
    with as_if_large(spark):
        actual_df = spelling.suggest_corrections(
            make_df(spark, counts.items(), "word string, cnt bigint")
        )
        assert_rows_equal(actual_df, suggestions(counts))


def test_spelling_correction_preserves_total_word_count(spark, tmp_path):
    long_word = "ab" * 1_500
    lines = [
        "the the cat cat",
        f"{long_word} {long_word} x{long_word[:-1]}",
        "teh teh cat  The cta",
        "zebra",
    ]
    lines_df = make_df(spark, zip([*lines, f"the {long_word}", None]), "line string")
    text.correct_spelling(lines_df, str(tmp_path / "out"), min_count=3)
    counts_df = spark.read.parquet(str(tmp_path / "out" / "counts"))
    assert_rows_equal(counts_df, [("the", 6), ("cat", 4), (long_word, 4), ("zebra", 1)])


def test_recovery_detects_missing_and_conflicting_records(spark, tmp_path):
    # Synthetic records, some deliberately corrupted.
    valid_lines = ["a,b::\t(u, 1, 2)", "b,a::u,2,1", "b,c::\t(u, 9, 3)"]
    valid_lines += ["d,d::(u, 4, 4)", ",a::(v, 1, 2, 3)"]
    errors_by_line = {
        "a::(u, 1, 2)": "not_two_items",
        "a,b::(u, , 2)": "empty_value",
        "a,b": "no_entry",
    }
    input_dir = write_files(tmp_path / "in", data=[*valid_lines, *errors_by_line])
    output_dir = tmp_path / "out"
    assert recovery.recover_ratings(
        spark, input_dir, str(output_dir)
    ) == recovery.RecoveryResult(6, 1, 4)
    ratings = [("a", "1", 2, 2), ("b", None, 3, 1), ("c", "3", 1, 2), ("d", "4", 2, 3)]
    expected = [
        *(("u", *row) for row in ratings),
        ("v", "", "1", 1, 0),
        ("v", "a", "2", 1, 0),
    ]
    assert_rows_equal(spark.read.parquet(str(output_dir / recovery.RATINGS)), expected)
    missing_pairs = [("u", *pair) for pair in ("ac", "ad", "bd", "cd")]
    assert_rows_equal(
        spark.read.parquet(str(output_dir / recovery.MISSING_PAIRS)), missing_pairs
    )
    assert_rows_equal(
        spark.read.parquet(str(output_dir / "_quarantine")).drop("file_name"),
        errors_by_line.items(),
    )
    with pytest.raises(FileExistsError):
        recovery.recover_ratings(spark, input_dir, str(output_dir))
