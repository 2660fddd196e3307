"""Tests for streaming jobs with out-of-order input and a restart for every micro-batch."""

from __future__ import annotations

import os
import time
from datetime import date
from uuid import uuid4

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tallyway import streaming
from tallyway.sources.tables import LINE_RECORD_SCHEMA, SCHEMAS
from tests.support import make_arrow_table, assert_rows_equal, at, make_df, write_files

RATING_LOG_SCHEMA = SCHEMAS["movie_ratings"]


class MicroBatchFeeder:
    """Feeds files to a streaming job. Each file is one micro-batch, processed by a new run."""

    def __init__(self, spark, base_dir, job_class, schema=None, **options):
        self.spark = spark
        self.watched = base_dir / "in"
        self.schema = schema
        self.watched.mkdir()
        self.new_job = lambda: job_class(spark, str(base_dir / "state"), **options)

    def deliver(self, *rows, name=None, crash=False, days_old=0):
        """Write ``rows`` to an input file, run the job and return its result.

        With ``crash``, an initial run fails after committing to the store but before Spark
        checkpoints the batch, so the batch is replayed.
        """
        name = name or uuid4().hex
        if self.schema is None:
            write_files(self.watched, **{name: rows})
        else:
            pq.write_table(
                make_arrow_table(rows, self.schema), self.watched / f"{name}.parquet"
            )
        (input_file,) = self.watched.glob(f"{name}.*")
        os.utime(input_file, (time.time() - days_old * 86_400,) * 2)
        if crash:
            failing_job = self.new_job()
            original_apply = failing_job.apply

            def commit_then_fail(batch_df, batch_id):
                original_apply(batch_df, batch_id)
                raise InterruptedError

            failing_job.apply = commit_then_fail
            with pytest.raises(StreamingQueryException, match="InterruptedError"):
                self._run(failing_job)
        return self._run(self.new_job())

    def table(self, name):
        return self.new_job().store.read(name)

    def _run(self, job):
        if self.schema is None:
            stream = streaming.watch_text(self.spark, str(self.watched))
        else:
            stream = streaming.watch_parquet(self.spark, str(self.watched), self.schema)
        job.start(stream).awaitTermination()
        return job.result()


def test_word_counts(spark, tmp_path):
    feeder = MicroBatchFeeder(spark, tmp_path, streaming.WordCounts)
    assert_rows_equal(feeder.deliver("a b a", ""), [("a", 2), ("b", 1), ("", 1)])
    assert_rows_equal(
        feeder.deliver(" b ", "  ", crash=True), [("a", 2), ("b", 2), ("", 2)]
    )


@pytest.mark.parametrize("schema", [None, "line string"])
def test_month_old_file_is_processed_exactly_once_across_restarts(
    spark, tmp_path, schema
):
    feeder = MicroBatchFeeder(spark, tmp_path, streaming.WordCounts, schema)
    for word, days_old in ("fresh", 0), ("restored", 30), ("fresh", 0):
        counts_df = feeder.deliver((word,) if schema else word, days_old=days_old)
    assert_rows_equal(counts_df, [("fresh", 2), ("restored", 1)])


def test_late_line_updates_counts_for_its_event_date(spark, tmp_path):
    feeder = MicroBatchFeeder(
        spark, tmp_path, streaming.DailyWordCounts, SCHEMAS["text_lines"]
    )
    feeder.deliver(
        (1, "f", at(1, 23, 59), "a a"), (2, "f", at(30), "a"), (3, "f", None, "a")
    )
    expected = [(date(2024, 7, 1), "a", 3, 2), (date(2024, 7, 30), "a", 1, 1)]
    assert_rows_equal(feeder.deliver((4, "f", at(1), "a")), expected)


def test_keeps_latest_rating_and_quarantines_malformed_lines(spark, tmp_path):
    feeder = MicroBatchFeeder(
        spark, tmp_path, streaming.LastRatings, LINE_RECORD_SCHEMA
    )
    feeder.deliver((9, "f", "u::m::5"), (8, "f", "u::m"), crash=True)
    assert_rows_equal(feeder.deliver((1, "f", "u::m::2")), [("u", "m", 5, 9, 2)])
    assert_rows_equal(feeder.table("quarantine"), [(8, "f", "u::m", "too_few_fields")])


def test_windows_deduplicate_and_store_late_rows_separately(spark, tmp_path):
    feeder = MicroBatchFeeder(
        spark, tmp_path, streaming.MovieWindows, RATING_LOG_SCHEMA
    )
    on_time_row = (1, None, "m", 4, at(10), at(11))
    late_row = (2, "u", "m", 1, at(10), at(11, 0, 0, 1))
    feeder.deliver(on_time_row, late_row, crash=True)
    result_df = feeder.deliver(on_time_row, late_row, (3, "u", "m", 1, at(9), at(9)))
    shared_windows = [(date(2024, 7, day), "m", 2, 2.5) for day in range(4, 10)]
    assert_rows_equal(
        result_df,
        [
            (date(2024, 7, 3), "m", 1, 1.0),
            *shared_windows,
            (date(2024, 7, 10), "m", 1, 4.0),
        ],
    )
    assert_rows_equal(feeder.table("late"), [late_row])


def test_revision_replaces_rating_in_all_pairs(spark, tmp_path):
    def make_rating(rating_id, item_id, score):
        return rating_id, "u", item_id, score, at(1), at(1)

    feeder = MicroBatchFeeder(
        spark, tmp_path, streaming.CoRatingTotals, RATING_LOG_SCHEMA
    )
    assert_rows_equal(
        feeder.deliver(make_rating(5, "a", 2), make_rating(6, "b", 3)),
        [("a", "b", 1, 2, 3, 6)],
    )
    revised = make_rating(7, "a", 4)
    outdated = make_rating(1, "b", 1)
    unscored = make_rating(8, "b", None)
    result_df = feeder.deliver(revised, outdated, unscored, make_rating(2, "c", 5))
    assert_rows_equal(
        result_df,
        [("a", "b", 1, 4, 3, 12), ("a", "c", 1, 4, 5, 20), ("b", "c", 1, 3, 5, 15)],
    )


def test_late_rating_merges_two_sessions(spark, tmp_path):
    feeder = MicroBatchFeeder(
        spark, tmp_path, streaming.SessionBaskets, RATING_LOG_SCHEMA
    )
    first_row = (1, "u", "a", 1, at(1, 9), at(1))
    second_row = (2, "u", "b", None, at(1, 10), at(1))
    later_rows = (3, "u", "b", 2, at(1, 10, 25), at(1)), (
        4,
        "u",
        "c",
        2,
        at(1, 10, 55, 1),
        at(1),
    )
    assert feeder.deliver(first_row, second_row, *later_rows).count() == 3
    result_df = feeder.deliver(first_row, (5, "u", "a", 1, at(1, 9, 30), at(20)))
    isolated_ts = at(1, 10, 55, 1)
    assert_rows_equal(
        result_df,
        [("u", at(1, 9), at(1, 10, 25), 4, 2), ("u", isolated_ts, isolated_ts, 1, 1)],
    )


def test_late_rating_extends_start_of_long_session(spark, tmp_path):
    feeder = MicroBatchFeeder(
        spark, tmp_path, streaming.SessionBaskets, RATING_LOG_SCHEMA
    )
    feeder.deliver(
        *((n, "u", "a", 1, at(2, n // 2, n % 2 * 30), at(2)) for n in range(40))
    )
    result_df = feeder.deliver((99, "u", "b", 1, at(1, 23, 30), at(9)))
    assert_rows_equal(result_df, [("u", at(1, 23, 30), at(2, 19, 30), 41, 2)])


def test_close_pairs_are_emitted_once(spark, tmp_path):
    feeder = MicroBatchFeeder(spark, tmp_path, streaming.ClosePairs, RATING_LOG_SCHEMA)
    noon_row = (5, "u", "a", None, None, at(1, 12))
    feeder.deliver(noon_row, (6, "u", "c", 3, None, at(1, 12, 0, 1)))
    result_df = feeder.deliver(noon_row, (1, "u", "b", 2, None, at(1, 11)), crash=True)
    assert_rows_equal(
        result_df, [(5, 6, "u", "a", "c", None, 3), (5, 1, "u", "a", "b", None, 2)]
    )


def test_route_costs_use_earlier_edges_once_they_become_reachable(spark, tmp_path):
    feeder = MicroBatchFeeder(spark, tmp_path, streaming.RouteCosts, source="S")
    assert_rows_equal(
        feeder.deliver("A,B,1", "S,B,9", "B,C,1", "broken"), [("B", 9), ("C", 10)]
    )
    assert_rows_equal(feeder.deliver("S,A,-1"), [("A", -1), ("B", 0), ("C", 1)])
    assert feeder.table("quarantine").count() == 1


def test_localized_update_skips_full_graph_search(spark, tmp_path, monkeypatch):
    feeder = MicroBatchFeeder(spark, tmp_path, streaming.RouteCosts, source="v0")
    costs_df = feeder.deliver(*(f"v{n},v{n + 1},10" for n in range(7)))
    assert_rows_equal(costs_df, [(f"v{n}", 10 * n) for n in range(1, 8)])
    monkeypatch.delattr(streaming.routes, "search_on")
    assert_rows_equal(
        feeder.deliver("v1,v6,1").filter("cost % 10 = 1"), [("v6", 11), ("v7", 21)]
    )


def test_open_differences_resolve_as_lines_arrive(spark, tmp_path):
    expected_df = make_df(
        spark, [(1, "a.txt", "x"), (2, "b.txt", "")], LINE_RECORD_SCHEMA
    )
    feeder = MicroBatchFeeder(
        spark, tmp_path, streaming.OpenDifferences, expected=expected_df
    )
    assert_rows_equal(
        feeder.deliver("x", "x", name="a"), [("a.txt", "x", 1, 2), ("b.txt", "", 1, 0)]
    )
    assert_rows_equal(feeder.deliver("", name="b"), [("a.txt", "x", 1, 2)])
