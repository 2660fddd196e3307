"""Co-ratings: all pairs of a user's ratings, as flat rows and as rater lists per movie pair.

A user with n ratings has n(n-1)/2 pairs, all of which belong in the result. They are generated by
a tiled join, so no single task holds a whole basket or produces all the pairs of a heavy user.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyway.functions.fields import render_template
from tallyway.operators.lists import collect_paged_lists, collect_sorted_lists
from tallyway.operators.ordering import top_k
from tallyway.operators.ratings import count_ordered_pairs, drop_null_ids
from tallyway.operators.skew import (
    find_hot_keys,
    lookup,
    repeat_rows,
    partition_count_for,
    tiled_join,
)
from tallyway.sources import scratch
from tallyway.sources.records import RATER_FORMAT, RATER_LIST_FORMAT
from tallyway.sources.scratch import MaterializedTable

# Takes the heavy users' rows and returns the ``(item_a, item_b)`` pairs to include.
PairSelector = Callable[[DataFrame], DataFrame]

# Users with more movies than this are heavy. Up to this size, expansion is cheaper than pruning.
HEAVY_BASKET = 3_000
# Approximate maximum ratings per user for which one task can group all the pairs in memory.
WHOLE_BASKET = 1_000

_RATER = ["user_id", "rating_a", "rating_b"]


def with_suffix(rows: DataFrame, suffix: str, keys: Sequence[str]) -> DataFrame:
    """Append ``suffix`` to every column name except ``keys``."""
    return rows.toDF(
        *(name if name in keys else name + suffix for name in rows.columns)
    )


def pairs_within_key(rows: DataFrame, keys: Sequence[str], rank: str) -> DataFrame:
    """Self-join on ``keys``, returning each unordered pair of rows once.

    The row with the lower ``rank`` goes in the ``*_a`` columns and the other in ``*_b``. Rows of
    equal rank are not paired.
    """
    joined = tiled_join(
        with_suffix(rows, "_a", keys), with_suffix(rows, "_b", keys), keys
    )
    return joined.filter(f"{rank}_a < {rank}_b")


def item_pairs(rows: DataFrame) -> DataFrame:
    """Return each user's movie pairs with ``item_a < item_b``, keeping the other columns."""
    return pairs_within_key(
        rows.withColumnRenamed("item_id", "item"), ["user_id"], "item"
    )


def corroborated_pairs(
    rows: DataFrame, pair_selector: PairSelector | None = None
) -> DataFrame:
    """Return ``item_pairs``, pruning the movie pairs that only heavy users rated.

    The pairs of heavy users, such as crawlers, are not fully expanded. Their ratings are joined
    only to the movie pairs rated by a regular user or returned by ``pair_selector``, which by
    default covers those shared by two heavy users. Every movie pair in the result therefore has all
    its rows. ``rows`` must be unique per user and movie.
    """
    heavy_users = _find_heavy_users(rows)
    if not heavy_users.count:
        return item_pairs(rows)
    heavy_rows = scratch.save(lookup(rows, heavy_users, ["user_id"], "semi"))
    regular_pairs = scratch.save(
        item_pairs(lookup(rows, heavy_users, ["user_id"], "anti"))
    )
    candidate_pairs = regular_pairs.select("item_a", "item_b").unionByName(
        (pair_selector or min_support_selector(2))(heavy_rows)
    )
    heavy_items = heavy_rows.withColumnRenamed("item_id", "item")
    left, right = (
        with_suffix(heavy_items, suffix, ["user_id"]) for suffix in ("_a", "_b")
    )
    left_matches = tiled_join(
        scratch.save(candidate_pairs.distinct()), left, ["item_a"]
    )
    return regular_pairs.unionByName(lookup(left_matches, right, ["user_id", "item_b"]))


def corroborated_partners(
    user_items: DataFrame, pair_selector: PairSelector | None = None
) -> DataFrame:
    """Return ``corroborated_pairs`` in both directions, packed as ``(item_id, partners)`` arrays.

    For a regular user, ``partners`` is the whole basket, so it includes ``item_id`` itself.
    """
    heavy_users = _find_heavy_users(user_items)
    by_regular_user = lookup(user_items, heavy_users, ["user_id"], "anti").groupBy(
        "user_id"
    )
    baskets = by_regular_user.agg(
        F.sort_array(F.collect_list("item_id")).alias("partners")
    )
    partner_lists = baskets.filter("size(partners) > 1").selectExpr(
        "explode(partners) item_id", "partners"
    )
    if not heavy_users.count:
        return partner_lists
    heavy_pairs = lookup(
        corroborated_pairs(user_items, pair_selector), heavy_users, ["user_id"], "semi"
    )
    return partner_lists.union(
        heavy_pairs.selectExpr("stack(2, item_a, array(item_b), item_b, array(item_a))")
    )


def has_heavy_users(rows: DataFrame) -> bool:
    """Estimate from a sample whether any user has about ``HEAVY_BASKET`` rows or more."""
    return find_hot_keys(rows, ["user_id"], HEAVY_BASKET) is not None


def min_support_selector(min_users: int) -> PairSelector:
    """Build a selector for pairs whose movies each have at least ``min_users`` heavy raters.

    This is a superset of the pairs shared by that many heavy users.
    """

    def select_pairs(heavy_rows: DataFrame) -> DataFrame:
        frequent_items = (
            heavy_rows.groupBy("item_id").count().filter(F.col("count") >= min_users)
        )
        rows = lookup(
            heavy_rows.select("user_id", "item_id"), frequent_items, ["item_id"], "semi"
        )
        return item_pairs(rows).select("item_a", "item_b")

    return select_pairs


def top_k_selector(k: int, rank: DataFrame | None = None) -> PairSelector:
    """Build a selector for the pairs a top-k list needs, with ties broken by ``rank``, then id.

    Movies rated by the same set of heavy users have equal co-rating counts among those users. Each
    heavy user's movies are therefore paired with only the first ``k + 1`` of each such equivalence
    class. Without ``rank``, ties are broken by id alone.
    """

    def select_pairs(heavy_rows: DataFrame) -> DataFrame:
        raters_hash = F.bit_xor(F.xxhash64("user_id")).alias("raters")
        item_classes = heavy_rows.groupBy("item_id").agg(raters_hash)
        order = ["item_id"]
        if rank is not None:
            item_classes = item_classes.join(rank.toDF("item_id", "rank"), "item_id")
            order = ["rank", *order]
        top_items = lookup(
            heavy_rows,
            top_k(item_classes, ["raters"], order, k + 1),
            ["item_id"],
            "semi",
        )
        top_items = top_items.selectExpr("user_id", "item_id as other")
        return (
            tiled_join(heavy_rows.select("user_id", "item_id"), top_items, ["user_id"])
            .filter("item_id != other")
            .selectExpr(
                "least(item_id, other) as item_a", "greatest(item_id, other) as item_b"
            )
        )

    return select_pairs


def apply_per_user(
    ratings: DataFrame, transform: Callable[[DataFrame, bool], DataFrame]
) -> DataFrame:
    """Apply ``transform(rows, spread)``, which pairs ratings and then aggregates within each user.

    Regular users' ratings are repartitioned by user and passed with ``spread=False``, so their
    pairs need no shuffle. Only users with very many ratings are passed with ``spread=True``.
    """
    hot_users = find_hot_keys(ratings, ["user_id"], WHOLE_BASKET)
    regular_ratings = drop_null_ids(
        ratings if hot_users is None else ratings.join(hot_users, "user_id", "anti")
    )
    n_partitions = partition_count_for(ratings, count_ordered_pairs(regular_ratings))
    regular_result = transform(
        regular_ratings.repartition(n_partitions, "user_id"), False
    )
    if hot_users is None:
        return regular_result
    return regular_result.unionByName(
        transform(ratings.join(hot_users, "user_id", "semi"), True)
    )


def rating_pairs(
    ratings: DataFrame, larger_first: bool = False, spread: bool = True
) -> DataFrame:
    """Return ``(item_a, item_b, user_id, rating_a, rating_b)``, with ratings aligned to movies.

    The smaller movie id comes first, or the lower rating if a movie was rated twice;
    ``larger_first`` reverses that order. Ratings may be numbers or strings. If ``spread`` is false,
    a single task generates all of a user's pairs.
    """
    first, second = "ba" if larger_first else "ab"
    return _pairs_with_repeats(ratings, ["item_id", "rating"], spread).selectExpr(
        f"row_{first}.item_id as item_a",
        f"row_{second}.item_id as item_b",
        "user_id",
        f"row_{first}.rating as rating_a",
        f"row_{second}.rating as rating_b",
    )


def arrival_pairs(
    ratings: DataFrame, order: str = "rating_id", spread: bool = True
) -> DataFrame:
    """Return pairs in the legacy layout: movies are sorted by id, but ratings stay in ``order``.

    ``crossed`` flags the rows whose ratings are swapped relative to their movies.
    """
    return _pairs_with_repeats(
        ratings, [order, "item_id", "rating"], spread
    ).selectExpr(
        "least(row_a.item_id, row_b.item_id) as item_a",
        "greatest(row_a.item_id, row_b.item_id) as item_b",
        "user_id",
        "row_a.rating as first_rating",
        "row_b.rating as second_rating",
        "row_a.item_id > row_b.item_id as crossed",
    )


def rater_lists(
    pairs: DataFrame,
    keys: Sequence[str] = ("item_a", "item_b"),
    *,
    separator: str = ",",
    descending: bool = True,
    sort_keys: bool = False,
) -> DataFrame:
    """Return ``n_entries`` and ``raters``, as ``[(user, rating_a, rating_b),...]``, per pair."""
    entry = render_template(RATER_FORMAT, *_RATER)
    lists = collect_sorted_lists(
        pairs,
        keys,
        _RATER,
        entry,
        separator,
        descending=descending,
        sort_keys=sort_keys,
    )
    return lists.select(
        *keys,
        "n_entries",
        render_template(RATER_LIST_FORMAT, "entries").alias("raters"),
    )


def rater_pages(
    pairs: DataFrame,
    page_size: int,
    keys: Sequence[str] = ("item_a", "item_b"),
    *,
    descending: bool = True,
) -> DataFrame:
    """Return paginated ``rater_lists``, one row per ``page`` of at most ``page_size`` raters."""
    entry = render_template(RATER_FORMAT, *_RATER)
    pages = collect_paged_lists(
        pairs, keys, _RATER, entry, ",", page_size, descending=descending
    )
    return pages.select(
        *keys,
        "page",
        "n_entries",
        render_template(RATER_LIST_FORMAT, "entries").alias("raters"),
    )


def _find_heavy_users(rows: DataFrame) -> MaterializedTable:
    return scratch.measure(
        rows.groupBy("user_id").count().filter(F.col("count") > HEAVY_BASKET)
    )


def _pairs_with_repeats(
    ratings: DataFrame, columns: Sequence[str], spread: bool
) -> DataFrame:
    # Number duplicate rows so that they pair with each other and hash to different tiles.
    # The tiled join distributes them, so they need no separate shuffle.
    row_counts = drop_null_ids(ratings).groupBy("user_id", *columns).count()
    numbered = repeat_rows(row_counts, "count", most=0, numbered=True)
    rows = numbered.select("user_id", F.struct(*columns, "copy").alias("row"))
    if spread:
        return pairs_within_key(rows, ["user_id"], "row")
    left, right = (with_suffix(rows, suffix, ["user_id"]) for suffix in ("_a", "_b"))
    return left.join(right.hint("merge"), "user_id").filter("row_a < row_b")
