"""Views of a rating log, and summaries per user and per movie.

A log has the columns ``rating_id`` (arrival order), ``user_id``, ``item_id`` and ``rating``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyway.functions.fields import render_template
from tallyway.operators.lists import collect_sorted_lists
from tallyway.operators.ordering import running_totals
from tallyway.operators.skew import lookup
from tallyway.sources import scratch


def drop_null_ids(log: DataFrame) -> DataFrame:
    """Drop rows with a null user or movie id. Duplicates and null ratings are kept."""
    return log.filter("user_id is not null and item_id is not null")


def rated_items(log: DataFrame) -> DataFrame:
    """Return the distinct ``(user_id, item_id)`` pairs, regardless of rating value."""
    return drop_null_ids(log).select("user_id", "item_id").distinct()


def current_ratings(log: DataFrame) -> DataFrame:
    """Return the latest non-null rating per user and movie, with its ``rating_id``."""
    return (
        drop_null_ids(log)
        .filter("rating is not null")
        .groupBy("user_id", "item_id")
        .agg(
            F.expr("max_by(rating, rating_id) as rating"),
            F.expr("max(rating_id) as rating_id"),
        )
    )


def count_raters(user_items: DataFrame) -> DataFrame:
    """Return ``(item_id, n_raters)``. The input must be unique per user and movie."""
    return user_items.groupBy("item_id").agg(F.count("*").alias("n_raters"))


def count_ordered_pairs(rows: DataFrame) -> int:
    """Count the ordered pairs of rows that share a ``user_id``."""
    basket_sizes = rows.groupBy("user_id").count()
    return basket_sizes.selectExpr("coalesce(sum(count * (count - 1)), 0)").first()[0]


def split_leave_last_out(
    ratings: DataFrame, min_ratings: int = 5
) -> tuple[DataFrame, DataFrame]:
    """Split current ratings into training and test sets.

    The test set holds the latest rating of each user with at least ``min_ratings`` ratings.
    """
    latest_ids = (
        ratings.groupBy("user_id")
        .agg(F.max("rating_id").alias("newest"), F.count("*").alias("n_ratings"))
        .filter(F.col("n_ratings") >= min_ratings)
        .drop("n_ratings")
    )
    flagged = scratch.save(
        lookup(ratings, latest_ids, ["user_id"], "left").selectExpr(
            "user_id", "item_id", "rating", "rating_id <=> newest as held_out"
        )
    )
    return flagged.filter("not held_out").drop("held_out"), flagged.filter(
        "held_out"
    ).drop("held_out")


def baskets(log: DataFrame) -> DataFrame:
    """Collect sorted ``item,rating`` entries for each user with at least two ratings."""
    rows = drop_null_ids(log).select("user_id", "item_id", "rating")
    rating_lists = collect_sorted_lists(
        rows,
        ["user_id"],
        ["item_id", "rating"],
        render_template("{},{}", "item_id", "rating"),
        ";",
    )
    item_counts = (
        rated_items(rows).groupBy("user_id").agg(F.count("*").alias("n_items"))
    )
    return (
        rating_lists.filter("n_entries >= 2")
        .join(item_counts, "user_id")
        .selectExpr("user_id", "n_entries as n_ratings", "n_items", "entries as basket")
    )


def profile_pair_volume(log: DataFrame) -> DataFrame:
    """Return the number of users and generated pairs for each basket size.

    ``tail_share`` is the fraction of all pairs that come from baskets of that size or larger.
    """
    size_histogram = scratch.measure(
        drop_null_ids(log)
        .groupBy("user_id")
        .agg(F.count("*").alias("basket_size"))
        .groupBy("basket_size")
        .agg(F.count("*").alias("n_users"))
        .withColumn(
            "n_pairs", F.expr("n_users * (basket_size * (basket_size - 1) div 2)")
        ),
        pairs=F.sum("n_pairs"),
    )
    cumulative = running_totals(
        size_histogram.rows, [], [F.desc("basket_size")], tail=F.col("n_pairs")
    )
    tail_share = F.try_divide("tail", F.lit(size_histogram.totals["pairs"] or 0))
    return cumulative.select(
        "basket_size", "n_users", "n_pairs", tail_share.alias("tail_share")
    )


def summarize_movies(ratings: DataFrame) -> DataFrame:
    """Compute count, mean, sample standard deviation and exact median of current ratings per movie.

    The median keeps one counter per distinct rating value, regardless of the number of raters.
    """
    stddev_edge_cases = (
        "case when count(*) = 1 then null when min(rating) = max(rating) then 0d"
    )
    return ratings.groupBy("item_id").agg(
        F.count("*").alias("n_raters"),
        F.avg("rating").alias("mean_rating"),
        F.expr(f"{stddev_edge_cases} else stddev_samp(rating) end").alias("sd_rating"),
        F.median("rating").alias("median_rating"),
    )
