"""Tests for reconciling typed tables that contain nulls and duplicates."""

from __future__ import annotations

import pytest

from tallyway.operators import reconcile
from tests.support import assert_rows_equal, make_df

SCHEMA = "name string, score int"


@pytest.fixture
def sides(spark):
    expected = [("a", 1), ("a", 1), ("b", 2), ("b", 2), (None, None), ("c", None)]
    actual = [("a", 1), (None, None), ("c", 3)]
    return make_df(spark, expected, SCHEMA), make_df(spark, actual, SCHEMA)


def test_reports_only_rows_with_no_match_in_other_table(sides):
    assert_rows_equal(
        reconcile.find_missing_rows(*sides), [("b", 2), ("b", 2), ("c", None)]
    )
    assert_rows_equal(reconcile.find_unexpected_rows(*sides), [("c", 3)])


def test_swapping_tables_reports_unexpected_rows_as_missing(sides):
    assert_rows_equal(reconcile.find_missing_rows(*reversed(sides)), [("c", 3)])
