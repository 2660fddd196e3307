from __future__ import annotations

from tallyway.operators.recommend import co_rated_neighbours
from tests.scaling.support import list_shuffle_files
from tests.support import assert_rows_equal, make_df


def test_counts_neighbours_without_shuffling_individual_pairs(spark):
    movies = [f"m{n:03}" for n in range(500)]
    interactions_df = make_df(
        spark, [("u", movie) for movie in movies], "user_id string, item_id string"
    )
    files_before = list_shuffle_files(spark)
    neighbours_df = co_rated_neighbours(interactions_df, 1)
    assert_rows_equal(
        neighbours_df,
        [("m000", "m001", 1), *((movie, "m000", 1) for movie in movies[1:])],
    )
    n_pairs = len(movies) * (len(movies) - 1)
    assert (
        sum(file.stat().st_size for file in list_shuffle_files(spark) - files_before)
        < 4 * n_pairs
    )
