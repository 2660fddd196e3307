from __future__ import annotations

import re

from tallyway import streaming
from tallyway.sources.store import TableStore
from tests.scaling.support import get_physical_plan
from tests.support import assert_rows_equal, at
from tests.test_streaming import RATING_LOG_SCHEMA, MicroBatchFeeder


def test_contiguous_sort_keys_are_read_with_one_range_predicate(spark, tmp_path):
    store = TableStore(spark, str(tmp_path), orders={"rows": "id"})
    store.commit("first", add={"rows": spark.range(9_000)})
    result_df = store.read_near("rows", spark.range(1_000, 8_000))
    assert result_df._jdf.queryExecution().optimizedPlan().toString().count(">=") == 1
    assert_rows_equal(result_df, zip(range(1_000, 8_000)))


def test_aggregates_micro_batches_without_shuffling_individual_pairs(spark, tmp_path):
    feeder = MicroBatchFeeder(
        spark, tmp_path, streaming.CoRatingTotals, RATING_LOG_SCHEMA
    )
    result_df = feeder.deliver(
        (1, "u", "a", 2, at(1), at(1)), (2, "u", "b", 3, at(1), at(1))
    )
    assert not re.search("Exchange .*item_a", get_physical_plan(result_df))
    assert_rows_equal(result_df, [("a", "b", 1, 2, 3, 6)])
