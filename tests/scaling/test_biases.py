from __future__ import annotations

from tallyway.models.biases import fit_biases
from tests.scaling.support import RATING_SCHEMA, saved_plans, make_skewed_ratings
from tests.support import as_if_large, assert_rows_equal, make_df, collect_rows


def test_bias_updates_avoid_sort_merge_join_on_user_id(spark):
    ratings_df = make_df(spark, make_skewed_ratings(), RATING_SCHEMA)
    expected = collect_rows(fit_biases(ratings_df, tolerance=0.01))
    with as_if_large(spark, hot_above=10), saved_plans() as plans:
        assert_rows_equal(fit_biases(ratings_df, tolerance=0.01), expected)
    assert not any("SortMergeJoin [user_id" in plan for plan in plans)
