from __future__ import annotations

import time
from unittest.mock import patch

from tallyway.models import neighbours
from tallyway.operators import recommend
from tallyway.sources import scratch
from tests.scaling.support import RATING_SCHEMA, list_shuffle_files, make_skewed_ratings
from tests.support import assert_rows_equal, make_df, collect_rows


def test_batched_recommendation_scores_match_single_pass(spark, monkeypatch):
    interactions_df = make_df(spark, make_skewed_ratings(), RATING_SCHEMA).drop(
        "rating"
    )
    model = neighbours.fit_neighbours(interactions_df)
    expected = collect_rows(model.recommend(interactions_df, k=3).drop("item_id"))
    monkeypatch.setattr(neighbours, "WAVE_VOTES", 1_500)
    with patch.object(recommend, "elect", wraps=recommend.elect) as elect_spy:
        assert_rows_equal(
            model.recommend(interactions_df, k=3).drop("item_id"), expected
        )
    assert elect_spy.call_count == 2


def test_save_and_release_shuffle_deletes_shuffle_files(spark):
    files_before = list_shuffle_files(spark)
    saved_df = scratch.save_and_release_shuffle(
        spark.range(100).selectExpr("id % 7").distinct()
    )
    deadline = time.monotonic() + 5
    while list_shuffle_files(spark) - files_before and time.monotonic() < deadline:
        time.sleep(0.1)
    assert list_shuffle_files(spark) <= files_before
    assert_rows_equal(saved_df, [(n,) for n in range(7)])
