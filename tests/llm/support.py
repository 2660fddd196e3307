"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import make_df

TEXT_SCHEMA = "doc_id bigint, text string"
# Column names that the operators use internally, plus one that requires quoting.
CONFLICTING_COLUMNS = [
    *"row revision content hash key count range pos salt leader origin unit".split(),
    *"found hits cut lines dropped regions number copy turn a.b".split(),
]


def make_random_text(
    seed: int, n_words: int, alphabet: str = "abcdefghijklmnopé"
) -> str:
    """Generate ``n_words`` random, space-separated words from the given seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(n_words)
    )


def make_documents_df(
    spark: SparkSession, rows: list[tuple], schema: str = TEXT_SCHEMA
) -> DataFrame:
    """Create a DataFrame from ``rows`` and add ``CONFLICTING_COLUMNS``, each set to its own name."""
    return make_df(spark, rows, schema).select(
        "*", *(F.lit(name).alias(name) for name in CONFLICTING_COLUMNS)
    )


def make_edge_case_texts() -> list[tuple]:
    """Return rows with nulls, blanks, a very long text, duplicate rows and IDs, and min/max IDs."""
    shared_text = make_random_text(1, 30)
    return [
        (-(2**63), f"{make_random_text(2, 20)}\n{shared_text}"),
        (901, None),
        (902, ""),
        (903, " \t\r\n\n"),
        (904, "Ünïcode 😀 only here"),
        (905, f"{make_random_text(3, 70_000)}\n{shared_text}\n"),
        (906, f"{shared_text}\n{make_random_text(4, 20)}"),
        (906, f"{shared_text}\n{make_random_text(4, 20)}"),
        (907, make_random_text(5, 25)),
        (
            907,
            f"{make_random_text(6, 15)}\n{make_random_text(5, 25)}\n{shared_text.upper()}",
        ),
        (None, shared_text),
        (None, None),
        (2**63 - 1, shared_text),
    ]


def assert_extra_columns_preserved(result_df: DataFrame) -> None:
    """Assert that every column in ``CONFLICTING_COLUMNS`` retains its original value."""
    table = result_df.toArrow()
    assert all(set(table[name].to_pylist()) == {name} for name in CONFLICTING_COLUMNS)
