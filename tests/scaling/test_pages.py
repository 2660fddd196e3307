from __future__ import annotations

from pyspark.sql import functions as F

from tallyway.operators.lists import collect_paged_lists
from tests.scaling.support import get_physical_plan
from tests.support import as_if_large, make_df, collect_rows


def paginate_lists(spark, **values_by_key):
    df = make_df(
        spark,
        [(key, x) for key, values in values_by_key.items() for x in values],
        "k string, x string",
    )
    return collect_paged_lists(df, ["k"], ["x"], F.col("x"), "", 3)


def test_hot_key_adds_no_shuffle_after_grouping(spark):
    with as_if_large(spark):
        pages_df = paginate_lists(spark, c="z", b="yxxxxyz", a="wzyx")
        plan_after_grouping, _ = get_physical_plan(pages_df).split(
            "partial_collect_list", 1
        )
        assert "Exchange" not in plan_after_grouping
        assert collect_rows(pages_df.drop("n_entries")) == [
            ("a", 1, "wxy"),
            ("a", 2, "z"),
            ("b", 1, "xxx"),
            ("b", 2, "xyy"),
            ("b", 3, "z"),
            ("c", 1, "z"),
        ]


def test_sort_uses_one_shuffle_with_partitions_scaled_to_row_count(spark, monkeypatch):
    monkeypatch.setattr("tallyway.operators.skew.TASK_ROWS", 10)
    pages_df = paginate_lists(spark, **{f"k{n:02}": "yx" for n in range(45)})
    (exchange,) = (
        line for line in get_physical_plan(pages_df).splitlines() if "Exchange" in line
    )
    assert "NULLS FIRST, 9)" in exchange
    assert collect_rows(pages_df) == [(f"k{n:02}", 1, 2, "xy") for n in range(45)]
