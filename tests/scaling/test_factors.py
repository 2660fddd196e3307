from __future__ import annotations

import numpy as np

from tallyway.models.factors import BIAS_PENALTY, fit_factors
from tests.scaling.support import RATING_SCHEMA, saved_plans, make_skewed_ratings
from tests.support import as_if_large, make_df, collect_rows


def collect_factors_by_id(factors_df):
    return {
        entity_id: np.array([bias, *factors])
        for entity_id, bias, factors in collect_rows(factors_df)
    }


def test_als_iterations_avoid_sort_merge_joins(spark):
    ratings_df = make_df(spark, make_skewed_ratings(), RATING_SCHEMA)
    expected_user_factors = collect_factors_by_id(
        fit_factors(ratings_df, rank=2, tolerance=1e9).users
    )
    with as_if_large(spark, hot_above=10), saved_plans() as plans:
        model = fit_factors(ratings_df, rank=2, tolerance=1e9)
    assert not any("SortMergeJoin" in plan for plan in plans)
    user_factors = collect_factors_by_id(model.users)
    item_factors = collect_factors_by_id(model.items)
    assert (len(user_factors), len(item_factors)) == (26, 20)
    for user, actual in user_factors.items():
        np.testing.assert_allclose(actual, expected_user_factors[user])
    for item, actual in item_factors.items():
        observations = [
            (user_factors[user], rating)
            for user, rated_item, rating in make_skewed_ratings()
            if rated_item == item
        ]
        design = np.array([[1, *user_vector[1:]] for user_vector, _ in observations])
        residuals = np.array(
            [
                rating - model.mean - user_vector[0]
                for user_vector, rating in observations
            ]
        )
        ridge = np.diag(
            [BIAS_PENALTY, 0.2 * len(observations), 0.2 * len(observations)]
        )
        expected = np.linalg.solve(design.T @ design + ridge, design.T @ residuals)
        np.testing.assert_allclose(actual, expected)
