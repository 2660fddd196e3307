"""Recommendations and rating predictions computed directly from co-rating counts."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyway.operators.ordering import number_rows, top_k
from tallyway.operators.pairs import (
    corroborated_pairs,
    corroborated_partners,
    top_k_selector,
)
from tallyway.operators.ratings import count_raters, count_ordered_pairs, drop_null_ids
from tallyway.operators.skew import find_hot_keys, apply_per_key, lookup, repeat_rows
from tallyway.sources import scratch
from tallyway.sources.scratch import MaterializedTable


def top_k_per_user(scores: DataFrame, k: int) -> DataFrame:
    """Return each user's ``k`` highest scores as ``(user_id, pos, item_id, score)``.

    Ties are broken by ascending ``item_id``.
    """
    top_scores = top_k(scores, ["user_id"], [F.desc("score"), "item_id"], k)
    return top_scores.select("user_id", "pos", "item_id", "score")


def recommend_neighbours(
    user_items: DataFrame, neighbours: DataFrame, k: int
) -> DataFrame:
    """Recommend each user the ``k`` unrated movies with the most votes from their rated movies.

    ``neighbours`` holds a small number of ``(item_id, neighbour, vote)`` rows per movie.
    """
    voters = user_items.selectExpr(
        "user_id", "item_id as voter", "1 as weight", "item_id as own"
    )
    return elect(
        voters, pack_votes(neighbours.withColumnRenamed("item_id", "voter")), k
    )


def pack_votes(votes: DataFrame) -> MaterializedTable:
    """Collect each voter's few ``(voter, neighbour, vote)`` rows into two parallel arrays."""
    vote_lists = votes.groupBy("voter").agg(
        F.collect_list(F.struct("vote", "neighbour")).alias("list")
    )
    ballots = scratch.measure(
        vote_lists.withColumn("list", F.sort_array("list")).selectExpr(
            "voter",
            "list.neighbour as neighbours",
            "list.vote as votes",
            "size(list) as n_votes",
        ),
        votes=F.expr("coalesce(sum(n_votes), 0)"),
    )
    if ballots.totals["votes"] <= scratch.MAX_BROADCAST_ROWS:
        return ballots
    return replace(ballots, rows=ballots.rows.hint("merge"), small=False)


def count_votes(voters: DataFrame, ballots: MaterializedTable) -> int:
    """Return the number of votes that ``elect`` has to aggregate."""
    voter_counts = (
        voters.groupBy("voter")
        .count()
        .join(ballots.rows.select("voter", "n_votes"), "voter")
    )
    return voter_counts.selectExpr("coalesce(sum(count * n_votes), 0)").first()[0]


def elect(voters: DataFrame, ballots: MaterializedTable, k: int) -> DataFrame:
    """Return each user's top ``k`` movies, scored by the weighted sum of their voters' votes.

    ``voters`` has ``(user_id, voter, weight, own)``; ``own`` movies are excluded from that user's
    results. ``ballots`` holds the arrays from ``pack_votes``. They are exploded only after
    partitioning by user, so individual votes are not shuffled.
    """

    def join_ballots(rows: DataFrame) -> DataFrame:
        return lookup(rows, ballots, ["voter"], "left", census=voters).drop(
            "voter", "n_votes"
        )

    def rank_candidates(rows: DataFrame) -> DataFrame:
        # The ``own`` movie gets a null vote, which flags it as seen and avoids an anti-join.
        candidate_ids = "concat(array(own), coalesce(neighbours, array()))"
        scores = (
            (join_ballots(rows) if ballots.small else rows)
            .selectExpr(
                "user_id",
                "weight",
                "votes",
                f"posexplode({candidate_ids}) as (place, item_id)",
            )
            .filter("item_id is not null")
            .withColumn("vote", F.expr("get(votes, place - 1)"))
            .groupBy("user_id", "item_id")
            .agg(
                F.expr("sum(weight * vote) as score"),
                F.expr("bool_or(vote is null) as seen"),
            )
        )
        return top_k_per_user(scores.filter("not seen"), k)

    shuffle_input = voters if ballots.small else join_ballots(voters)
    hot_users = find_hot_keys(voters, ["user_id"])
    return apply_per_key(
        shuffle_input,
        ["user_id"],
        rank_candidates,
        hot_users,
        count_votes(voters, ballots),
    )


def co_rated_neighbours(user_items: DataFrame, n_neighbours: int = 20) -> DataFrame:
    """Return each movie's most co-rated movies as ``(item_id, neighbour, vote)``.

    ``vote`` is the number of raters the two movies share.
    """

    def top_neighbours(partner_lists: DataFrame) -> DataFrame:
        co_rating_counts = (
            partner_lists.selectExpr("item_id", "explode(partners) as neighbour")
            .filter("item_id != neighbour")
            .groupBy("item_id", "neighbour")
            .agg(F.count("*").alias("vote"))
        )
        return top_k(
            co_rating_counts, ["item_id"], [F.desc("vote"), "neighbour"], n_neighbours
        ).drop("pos")

    user_items = drop_null_ids(user_items)
    partners = corroborated_partners(user_items, top_k_selector(n_neighbours))
    hot_items = find_hot_keys(user_items, ["item_id"])
    return apply_per_key(
        partners,
        ["item_id"],
        top_neighbours,
        hot_items,
        count_ordered_pairs(user_items),
    )


def co_rated_recommendations(
    user_items: DataFrame, k: int = 10, n_neighbours: int = 20
) -> DataFrame:
    """Recommend ``k`` unseen movies per user from each rated movie's top ``n_neighbours``."""
    return recommend_neighbours(
        user_items, co_rated_neighbours(user_items, n_neighbours), k
    )


def popularity(user_items: DataFrame) -> DataFrame:
    """Rank movies by number of raters as ``(item_id, place)``, where 1 is the most rated."""
    ranking = number_rows(
        count_raters(user_items), [], [F.desc("n_raters"), "item_id"], "place"
    )
    return ranking.select("item_id", "place")


def recommend_popular(user_items: DataFrame, places: DataFrame, k: int) -> DataFrame:
    """Recommend each user's ``k`` highest-ranked unrated movies, scored by reciprocal rank."""
    # For a user who rated n movies, the n + k most popular include at least k unrated ones.
    candidate_counts = user_items.groupBy("user_id").agg(
        (F.count("*") + k).alias("enough")
    )
    candidate_ranks = repeat_rows(
        candidate_counts, "enough", numbered=True
    ).withColumnRenamed("copy", "place")
    unseen = lookup(candidate_ranks, places, ["place"]).join(
        user_items, ["user_id", "item_id"], "anti"
    )
    return top_k_per_user(unseen.withColumn("score", 1 / F.col("place")), k)


def predict_slope_one(training: DataFrame, queries: DataFrame) -> DataFrame:
    """Add ``support`` and a weighted Slope One ``prediction`` to ``queries`` (one movie per user).

    Each of the user's ratings is adjusted by the mean rating deviation between that movie and the
    target, and weighted by the number of raters they share (Lemire and Maclachlan, 2005).
    """
    targets = queries.selectExpr("user_id", "item_id as target")
    user_ratings = lookup(training, targets, ["user_id"]).selectExpr(
        "user_id",
        "rating",
        "least(target, item_id) as item_a",
        "greatest(target, item_id) as item_b",
        "if(target < item_id, 1, -1) as direction",
    )
    pair_keys = ["item_a", "item_b"]
    required_pairs = scratch.measure(user_ratings.select(*pair_keys).distinct())
    required_items = required_pairs.rows.selectExpr(
        "explode(array(item_a, item_b)) as item_id"
    ).distinct()
    relevant_ratings = scratch.save(
        lookup(training, required_items, ["item_id"], "semi")
    )
    pairs = corroborated_pairs(relevant_ratings, lambda _: required_pairs.rows)
    # Filter first only if the required pairs can be broadcast; else map-side sums shuffle less.
    pairs = (
        lookup(pairs, required_pairs, pair_keys, "semi")
        if required_pairs.small
        else pairs
    )
    deviations = (
        pairs.groupBy(*pair_keys)
        .agg(F.count("*").alias("n"), F.expr("sum(bigint(rating_a) - rating_b) as gap"))
        .join(required_pairs.rows, pair_keys, "semi")
    )
    predictions = (
        lookup(user_ratings, deviations, pair_keys)
        .groupBy("user_id")
        .agg(
            F.sum("n").alias("support"),
            F.expr("sum(double(n) * rating + direction * gap) / sum(n) as prediction"),
        )
    )
    return queries.join(predictions, "user_id", "left").fillna({"support": 0})
