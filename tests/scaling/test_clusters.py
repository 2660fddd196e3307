from __future__ import annotations

from tallyway.models.audiences import cluster_movies
from tests.scaling.networks import by_blocks
from tests.scaling.support import RATING_SCHEMA, make_skewed_ratings
from tests.support import assert_rows_equal, make_df, collect_rows


def test_blockwise_clustering_matches_row_based_clustering(spark):
    interactions_df = (
        make_df(spark, make_skewed_ratings(), RATING_SCHEMA)
        .filter("user_id != 'u0'")
        .drop("rating")
    )
    expected = collect_rows(cluster_movies(interactions_df, min_raters=2))
    with by_blocks(spark):
        assert_rows_equal(cluster_movies(interactions_df, min_raters=2), expected)
    assert len({cluster for *_, cluster in expected}) > 1
