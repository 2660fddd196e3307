from __future__ import annotations

import pytest

from tallyway.models.strengths import fit_strengths
from tallyway.operators import numbering
from tests.scaling.support import RATING_SCHEMA, saved_plans, make_skewed_ratings
from tests.support import as_if_large, assert_rows_equal, make_df, collect_rows


def test_strength_updates_avoid_shuffling_pairwise_comparisons(spark):
    ratings_df = make_df(spark, make_skewed_ratings(), RATING_SCHEMA)
    expected = collect_rows(fit_strengths(ratings_df, tolerance=0.1))
    with as_if_large(spark, hot_above=10), saved_plans() as plans:
        assert_rows_equal(fit_strengths(ratings_df, tolerance=0.1), expected)
    # The two remaining joins have one row per movie on each side.
    assert {plan.count("SortMergeJoin") for plan in plans if "EXP(" in plan} == {2}


@pytest.mark.parametrize("most", [10, 10_000])
def test_value_ids_resolve_via_array_lookup_or_join(spark, monkeypatch, most):
    monkeypatch.setattr(numbering, "MAX_PACKED", most)
    with as_if_large(spark):
        id_table = numbering.assign_value_ids(spark.range(3_000), "id", "number")
        result_df = numbering.lookup_by_value_id(
            id_table.rows, id_table.select("number", "id"), {"number": "x"}
        )
        assert_rows_equal(result_df.select("id", "x"), [(n, n) for n in range(3_000)])
