"""Item-based collaborative filtering on implicit feedback; rating values are ignored."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, fields
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyway.operators import pairs, recommend
from tallyway.operators.ordering import top_k
from tallyway.operators.pair_stats import both_ways
from tallyway.operators.pairs import corroborated_pairs, item_pairs, top_k_selector
from tallyway.operators.ratings import count_raters
from tallyway.operators.recommend import top_k_per_user
from tallyway.operators.skew import lookup, tiled_join
from tallyway.sources import scratch
from tallyway.sources.scratch import MaterializedTable

# Fallback score of the most popular movie: it can pad a list but never outranks a neighbour.
POPULARITY_VOTE = 1e-30
# Number of votes read per movie in the first pass. Affects performance only, not results.
FIRST_DEPTH = 64
# Users are scored in batches that read about this many votes, which bounds shuffle disk usage.
WAVE_VOTES = 500_000_000


@dataclass(frozen=True)
class NeighbourModel:
    """Item-to-item recommender in which each rated movie casts weighted votes for its neighbours.

    ``neighbours`` is ``(item_id, neighbour, vote)``; ``popularity`` is ``(item_id, place)``.
    ``baskets`` is ``(basket, item_id, vote)`` and compactly stores the votes derived from heavy
    users: a movie gives that vote to every other movie in the basket.
    """

    neighbours: DataFrame
    popularity: DataFrame
    baskets: DataFrame

    def save(self, folder: str) -> None:
        """Write the model as Parquet tables under a new directory."""
        for name, df in vars(self).items():
            df.write.parquet(f"{folder}/{name}")

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> NeighbourModel:
        """Load a saved model."""
        return cls(
            *(spark.read.parquet(f"{folder}/{field.name}") for field in fields(cls))
        )

    def recommend(self, interactions: DataFrame, k: int = 10) -> DataFrame:
        """Return each user's top ``k`` unrated movies by total vote, padded with popular movies.

        The threshold algorithm (Fagin, Lotem and Naor, 2001) gives exact results without scoring
        every user-movie pair: more votes are read only for users whose top ``k`` could still change.
        """
        votes, pending = map(scratch.measure, self._votes_and_voters(interactions))
        results = []
        depth = FIRST_DEPTH
        n_candidates = 2 * k
        while pending.count or not results:
            batches = list(
                _score_top_votes(pending.rows, votes, k, depth, n_candidates)
            )
            results += (
                lookup(top_k_df, finalised, ["user_id"], "semi")
                for top_k_df, finalised in batches
            )
            finalised_df = reduce(
                DataFrame.union, (finalised.rows for _, finalised in batches)
            )
            pending = scratch.measure(
                lookup(pending.rows, finalised_df, ["user_id"], "anti")
            )
            depth, n_candidates = 8 * depth, 2 * n_candidates
        scored_df = scratch.save_and_release_shuffle(
            reduce(DataFrame.unionByName, results)
        )
        full_list_users = scored_df.filter(F.col("pos") == k).select("user_id")
        fallback_df = self.recommend_popular(
            lookup(interactions, full_list_users, ["user_id"], "anti"), k
        )
        grouped = scored_df.unionByName(fallback_df).groupBy("user_id", "item_id")
        return top_k_per_user(grouped.agg(F.max("score").alias("score")), k)

    def _votes_and_voters(self, interactions: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return the votes cast by each voter (a movie or basket) and the voters for each user.

        A basket acts as an extra movie whose ``weight`` is the summed vote of the user's movies in it.
        """
        movie_voter = "concat('m', item_id) as voter"
        basket_voter = "concat('b', basket) as voter"
        votes = self.neighbours.selectExpr(movie_voter, "neighbour", "vote")
        voters = interactions.selectExpr(
            "user_id", movie_voter, "1d as weight", "item_id as own"
        )
        if self.baskets.isEmpty():
            return votes, voters
        by_user_basket = tiled_join(interactions, self.baskets, ["item_id"]).groupBy(
            "user_id", "basket"
        )
        basket_weights = by_user_basket.agg(F.sum("vote").alias("weight"))
        return (
            votes.union(self.baskets.selectExpr(basket_voter, "item_id", "1d")),
            voters.union(
                basket_weights.selectExpr("user_id", basket_voter, "weight", "null")
            ),
        )

    def recommend_popular(self, interactions: DataFrame, k: int = 10) -> DataFrame:
        """Return the popularity baseline: the ``k`` most-rated movies each user has not rated."""
        popular_df = recommend.recommend_popular(interactions, self.popularity, k)
        return popular_df.withColumn("score", POPULARITY_VOTE * F.col("score"))


def fit_neighbours(
    interactions: DataFrame, n_neighbours: int | None = None
) -> NeighbourModel:
    """Fit item-to-item votes from deduplicated ``(user_id, item_id)`` rows.

    A vote is the transition probability of a random walk from a movie to one of its raters and on
    to another of their movies (Cooper et al., 2014). This down-weights users with many ratings.

    By default all votes are kept, with a heavy user's stored as one row per movie rather than per
    pair. Set ``n_neighbours`` to keep only each movie's highest votes instead.
    """
    interactions = interactions.select("user_id", "item_id")
    basket_sizes = interactions.groupBy("user_id").count().filter("count > 1")
    user_probs = basket_sizes.selectExpr("user_id", "1 / (count - 1) as chance")
    edges = scratch.save(lookup(interactions, user_probs, ["user_id"]))
    keep_all = n_neighbours is None
    is_heavy = (F.col("chance") < 1 / (pairs.HEAVY_BASKET - 1)) & F.lit(keep_all)
    light_edges = edges.filter(~is_heavy)
    pairs_df = (
        item_pairs(light_edges)
        if keep_all
        else corroborated_pairs(light_edges, top_k_selector(n_neighbours))
    )
    aggregated_df = pairs_df.groupBy("item_a", "item_b").agg(
        F.sum("chance_a").alias("flow")
    )
    pair_weights = scratch.save_and_release_shuffle(aggregated_df)
    rater_counts = scratch.measure(count_raters(edges))
    basket_votes = lookup(edges.filter(is_heavy), rater_counts, ["item_id"]).selectExpr(
        "user_id as basket", "item_id", "chance / n_raters as vote"
    )
    directed_df = both_ways(pair_weights).selectExpr(
        "item_a as item_id", "item_b as neighbour", "flow"
    )
    votes = lookup(directed_df, rater_counts, ["item_id"]).selectExpr(
        "item_id", "neighbour", "flow / n_raters as vote"
    )
    neighbours_df = (
        votes if keep_all else _top_votes(votes, "item_id", n_neighbours).drop("pos")
    )
    return NeighbourModel(
        neighbours_df, recommend.popularity(interactions), basket_votes
    )


def _top_votes(votes: DataFrame, voter_col: str, count: int) -> DataFrame:
    return top_k(votes, [voter_col], [F.desc("vote"), "neighbour"], count)


def _score_top_votes(
    voters: DataFrame, votes: MaterializedTable, k: int, depth: int, n_candidates: int
) -> Iterator[tuple[DataFrame, MaterializedTable]]:
    """Yield each batch's top-``k`` lists and the users whose lists are final.

    Candidates come from each voter's top ``depth`` votes. A voter's ``floor`` is an upper bound on
    its unread votes, so a score is at most the user's weighted sum of floors plus the excess of the
    votes read over those floors. The movies with the highest bounds are then scored exactly.
    """
    top_votes = scratch.save_and_release_shuffle(
        _top_votes(votes.rows, "voter", depth + 1)
    )
    thresholds = scratch.measure(
        top_votes.filter(f"pos > {depth}").selectExpr("voter", "vote as floor")
    )
    excess_votes = lookup(top_votes, thresholds, ["voter"], "left").selectExpr(
        "voter", "neighbour", "vote - coalesce(floor, 0) as vote"
    )
    packed_votes = recommend.pack_votes(excess_votes)
    n_batches = max(
        math.ceil(recommend.count_votes(voters, packed_votes) / WAVE_VOTES), 1
    )
    for batch_id in range(n_batches):
        batch_voters = voters.filter(
            F.pmod(F.xxhash64("user_id"), F.lit(n_batches)) == batch_id
        )
        candidates = scratch.save_and_release_shuffle(
            recommend.elect(batch_voters, packed_votes, n_candidates)
        )
        yield _score_candidates(
            candidates, batch_voters, votes, thresholds, k, n_candidates
        )


def _score_candidates(
    candidates: DataFrame,
    voters: DataFrame,
    votes: MaterializedTable,
    thresholds: MaterializedTable,
    k: int,
    n_candidates: int,
) -> tuple[DataFrame, MaterializedTable]:
    """Return each user's top ``k`` candidates by exact score, and the users whose list is final."""
    candidate_lists = candidates.groupBy("user_id").agg(
        F.collect_list("item_id").alias("leading")
    )
    voter_candidates = lookup(voters, candidate_lists, ["user_id"]).selectExpr(
        "user_id", "voter", "weight", "explode(leading) as neighbour"
    )
    scores = (
        lookup(voter_candidates, votes, ["voter", "neighbour"])
        .groupBy("user_id", F.col("neighbour").alias("item_id"))
        .agg(F.expr("sum(weight * vote) as score"))
    )
    top_k_df = scratch.save_and_release_shuffle(top_k_per_user(scores, k))
    bound_terms = [
        lookup(voters, thresholds, ["voter"], "left").selectExpr(
            "user_id", "weight * floor as floor"
        ),
        candidates.filter(F.col("pos") == n_candidates).selectExpr(
            "user_id", "score as surplus"
        ),
        top_k_df.filter(F.col("pos") == k).selectExpr("user_id", "score as last"),
    ]
    finalised_df = (
        reduce(partial(DataFrame.unionByName, allowMissingColumns=True), bound_terms)
        .groupBy("user_id")
        .agg(*(F.sum(name).alias(name) for name in ("floor", "surplus", "last")))
        .filter("floor is null or last >= floor + coalesce(surplus, 0)")
    )
    return top_k_df, scratch.measure(finalised_df.select("user_id"))
