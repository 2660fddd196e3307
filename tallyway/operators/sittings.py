"""Sessionization of ratings, and pairing of ratings within a time limit."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyway.functions.times import to_microseconds, time_bucket
from tallyway.operators.pair_stats import both_ways
from tallyway.operators.pairs import with_suffix
from tallyway.operators.skew import find_hot_keys, lookup, tiled_join


def sessionize(ratings: DataFrame, gap: timedelta) -> DataFrame:
    """Group ratings into sessions: ``(user_id, first_at, last_at, n_ratings, n_items)``.

    Inactivity longer than ``gap`` ends a session. Regular users' ratings are partitioned by user in
    a single shuffle, while hot users' ratings stay distributed across partitions.
    """
    ratings = ratings.dropna(subset=["user_id", "rated_at"])
    hot_users = find_hot_keys(ratings, ["user_id"])
    if hot_users is None:
        return _summarize_sessions(_assign_sessions_by_rating(ratings, gap))
    regular_ratings = _assign_sessions_by_rating(
        ratings.join(hot_users, "user_id", "anti"), gap
    )
    hot_ratings = _assign_sessions_by_slot(
        ratings.join(hot_users, "user_id", "semi"), gap
    )
    return _summarize_sessions(regular_ratings).unionByName(
        _summarize_sessions(hot_ratings)
    )


def _assign_sessions_by_rating(ratings: DataFrame, gap: timedelta) -> DataFrame:
    user_window = Window.partitionBy("user_id").orderBy("rated_at")
    idle_micros = F.unix_micros("rated_at") - F.unix_micros(
        F.lag("rated_at").over(user_window)
    )
    return ratings.withColumn(
        "session", F.count_if(idle_micros > to_microseconds(gap)).over(user_window)
    )


def _assign_sessions_by_slot(ratings: DataFrame, gap: timedelta) -> DataFrame:
    """Assign sessions after pre-aggregating ratings into time buckets of length ``gap``.

    A user's ratings in one bucket always share a session. The per-user sort needs only one row per
    bucket, so its size is bounded by the time span rather than by the user's activity.
    """
    bucketed = ratings.withColumn("slot", time_bucket(F.col("rated_at"), gap))
    user_window = Window.partitionBy("user_id").orderBy("slot")
    idle_micros = F.unix_micros("first_at") - F.unix_micros(
        F.lag("last_at").over(user_window)
    )
    bucket_sessions = (
        bucketed.groupBy("user_id", "slot")
        .agg(F.min("rated_at").alias("first_at"), F.max("rated_at").alias("last_at"))
        .select(
            "user_id",
            "slot",
            F.count_if(idle_micros > to_microseconds(gap))
            .over(user_window)
            .alias("session"),
        )
    )
    return lookup(bucketed, bucket_sessions, ["user_id", "slot"])


def _summarize_sessions(sessionized: DataFrame) -> DataFrame:
    return (
        sessionized.groupBy("user_id", "session")
        .agg(
            F.min("rated_at").alias("first_at"),
            F.max("rated_at").alias("last_at"),
            F.count("*").alias("n_ratings"),
            F.count_distinct("item_id").alias("n_items"),
        )
        .drop("session")
    )


def find_new_close_pairs(
    existing: DataFrame, new: DataFrame, limit: timedelta
) -> DataFrame:
    """Pair a user's ratings of different movies received at most ``limit`` apart.

    At least one rating in each pair is from ``new``. The range join is implemented as an equi-join
    on time buckets: each rating is compared only with its own bucket and the two adjacent ones.
    """
    time_expr = "unix_micros(received_at) as time"
    columns = ["user_id", "slot", "rating_id", "item_id as item", "rating", time_expr]
    bucket = time_bucket(F.col("received_at"), limit)
    join_keys = ["user_id", "slot"]
    probes = new.withColumn(
        "slot", F.explode(F.sequence(bucket - 1, bucket + 1))
    ).selectExpr(*columns)
    candidates = (
        existing.withColumn("known", F.lit(True))
        .unionByName(new.withColumn("known", F.lit(False)))
        .withColumn("slot", bucket)
        .selectExpr(*columns, "known")
    )
    matches = (
        tiled_join(
            with_suffix(probes, "_a", join_keys),
            with_suffix(candidates, "_b", join_keys),
            join_keys,
        )
        .filter(f"abs(time_a - time_b) <= {to_microseconds(limit)}")
        # Deduplicate pairs of two new ratings, which match in both directions.
        .filter("known_b or item_a < item_b")
        .select(
            "rating_id_a",
            "rating_id_b",
            "user_id",
            "item_a",
            "item_b",
            "rating_a",
            "rating_b",
        )
    )
    return both_ways(matches).filter("item_a < item_b")
