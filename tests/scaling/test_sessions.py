from __future__ import annotations

from datetime import timedelta

from tallyway import streaming
from tallyway.operators.sittings import sessionize
from tests.scaling.support import get_physical_plan
from tests.support import as_if_large, assert_rows_equal, at, make_df
from tests.test_streaming import RATING_LOG_SCHEMA, MicroBatchFeeder

SESSION_GAP = timedelta(minutes=30)


def test_sessionize_shuffles_once_by_default_and_matches_hot_key_path(spark):
    timestamps = (
        at(1, 9),
        at(1, 9),
        at(1, 9, 30),
        at(1, 10, 0, 1),
        at(1, 10, 0, 1),
        None,
    )
    rows = [
        *zip("uuuuuu", "abacde", timestamps, strict=True),
        ("v", "a", at(2)),
        (None, "a", at(2)),
    ]
    ratings_df = make_df(
        spark, rows, "user_id string, item_id string, rated_at timestamp"
    )
    expected = [
        ("u", *timestamps[1:3], 3, 2),
        ("u", *timestamps[3:5], 2, 2),
        ("v", at(2), at(2), 1, 1),
    ]
    assert get_physical_plan(sessionize(ratings_df, SESSION_GAP)).count("Exchange") == 1
    assert_rows_equal(sessionize(ratings_df, SESSION_GAP), expected)
    with as_if_large(spark, hot_above=2):
        assert_rows_equal(sessionize(ratings_df, SESSION_GAP), expected)


def test_late_ratings_merge_into_sessions_in_every_time_bucket(spark, tmp_path):
    session_starts = [
        (n, at(5) + n // 2 * SESSION_GAP, SESSION_GAP if n % 2 else -SESSION_GAP)
        for n in range(140)
    ]
    feeder = MicroBatchFeeder(
        spark, tmp_path, streaming.SessionBaskets, RATING_LOG_SCHEMA
    )
    feeder.deliver(
        *((n, f"u{n}", "a", 1, rated_at, at(9)) for n, rated_at, _ in session_starts)
    )
    late_ratings = [
        (-1 - n, f"u{n}", "b", 1, rated_at + offset, at(9))
        for n, rated_at, offset in session_starts
    ]
    expected = [
        (f"u{n}", *sorted([rated_at, rated_at + offset]), 2, 2)
        for n, rated_at, offset in session_starts
    ]
    assert_rows_equal(feeder.deliver(*late_ratings, *late_ratings), expected)
