from __future__ import annotations

import re

from tallyway.operators import spelling
from tallyway.sources import scratch
from tests.scaling.support import get_physical_plan
from tests.support import assert_rows_equal, make_df


def test_word_tables_are_not_broadcast_even_when_small_on_disk(spark):
    counts_df = scratch.save(
        make_df(spark, [("stone", 20), ("stane", 1)], "word string, cnt bigint")
    )
    corrected_df = spelling.apply_corrections(
        counts_df, spelling.suggest_corrections(counts_df)
    )
    assert not re.search(
        r"BroadcastHashJoin \[(rest|word)#", get_physical_plan(corrected_df)
    )
    assert_rows_equal(corrected_df, [("stone", 21)])
