"""Frequent itemset mining over the movies each user rated."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyway.operators.pairs import pairs_within_key
from tallyway.operators.skew import lookup
from tallyway.sources import scratch
from tallyway.sources.scratch import MaterializedTable

SET_SEPARATOR = "::"


def find_frequent_itemsets(ratings: DataFrame, min_users: int) -> DataFrame:
    """Find every set of two or more movies that at least ``min_users`` users rated in full.

    Itemsets grow by one movie per pass with no size limit, as in Zaki's Eclat. An itemset is keyed
    by its last ``item`` and its ``stem``, the id of the prefix before that item. Two of a user's
    frequent itemsets with the same prefix form a candidate of the next size, so infrequent itemsets
    are never extended. Unlike with a prefix tree, task memory does not grow with the data.
    """
    candidates = ratings.selectExpr("user_id", "-1L as stem", "item_id as item")
    levels: list[MaterializedTable] = []
    while True:
        support_counts = (
            candidates.groupBy("stem", "item")
            .agg(F.count("*").alias("n_users"))
            .filter(F.col("n_users") >= min_users)
        )
        frequent = scratch.measure(_label_itemsets(support_counts, levels))
        levels.append(frequent)
        if frequent.count < 2:
            break
        user_itemsets = lookup(
            candidates, frequent.select("stem", "item", "set_id"), ["stem", "item"]
        )
        candidates = pairs_within_key(
            scratch.save(user_itemsets), ["user_id", "stem"], "item"
        ).selectExpr("user_id", "set_id_a as stem", "item_b as item")
    itemsets = reduce(DataFrame.unionByName, (level.rows for level in levels))
    return itemsets.filter("n_items >= 2").select("item_set", "n_items", "n_users")


def _label_itemsets(
    support_counts: DataFrame, levels: list[MaterializedTable]
) -> DataFrame:
    """Add an id, a text label and a size to each itemset of the next level."""
    label = F.col("item")
    if levels:
        prefixes = levels[-1].select("set_id as stem", "item_set as start")
        support_counts = lookup(support_counts, prefixes, ["stem"])
        label = F.concat_ws(SET_SEPARATOR, "start", "item")
    return support_counts.select(
        "stem",
        "item",
        F.monotonically_increasing_id().alias("set_id"),
        label.alias("item_set"),
        F.lit(len(levels) + 1).alias("n_items"),
        "n_users",
    )
