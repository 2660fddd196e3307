from __future__ import annotations

import re

import pyarrow.parquet as pq
import pytest

from tallyway.plans.ratings import reconcile_pair_tables
from tallyway.plans.ratings_sql import RECONCILE_PAIR_TABLES
from tallyway.sources.tables import SCHEMAS
from tests.scaling.support import get_physical_plan, make_skewed_ratings
from tests.support import (
    make_arrow_table,
    as_if_large,
    assert_rows_equal,
    connect_duckdb,
)


@pytest.mark.parametrize("hot_above, shuffled", [(100, False), (10, True)])
def test_shuffles_item_pairs_only_for_hot_users(spark, tmp_path, hot_above, shuffled):
    ratings = [
        *reversed(make_skewed_ratings()),
        ("u1", "m0", None),
        ("u0", "m3", 2),
        (None, "m1", 1),
    ]
    rows = [
        (rating_id, *rating, None, None) for rating_id, rating in enumerate(ratings)
    ]
    table = make_arrow_table(rows + rows[::7], SCHEMAS["movie_ratings"])
    pq.write_table(table, tmp_path / "movie_ratings.parquet")
    with as_if_large(spark, hot_above):
        result_df = reconcile_pair_tables(spark, str(tmp_path))
        assert (
            bool(re.search("Exchange .*item_a", get_physical_plan(result_df)))
            == shuffled
        )
        assert_rows_equal(
            result_df, connect_duckdb(tmp_path).sql(RECONCILE_PAIR_TABLES).fetchall()
        )
