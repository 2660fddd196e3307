"""Bradley-Terry movie strengths, fitted to pairwise comparisons of each user's ratings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyway.models.fixed_point import solve
from tallyway.operators.numbering import lookup_by_value_id, assign_value_ids
from tallyway.operators.pair_stats import both_ways
from tallyway.operators.pairs import pairs_within_key
from tallyway.operators.ratings import count_ordered_pairs
from tallyway.operators.skew import find_hot_keys, apply_per_key, lookup_columns
from tallyway.sources import scratch
from tallyway.sources.scratch import MaterializedTable

# Damping factor: with full simultaneous steps, movies mostly compared with each other oscillate.
STEP_SIZE = 0.8


def fit_strengths(
    ratings: DataFrame, prior: float = 5.0, tolerance: float = 1e-9
) -> DataFrame:
    """Return ``(item_id, n_wins, n_losses, win_chance)`` from a maximum-likelihood fit.

    Each pair of movies that a user rated differently is one comparison, so user bias cancels out.
    Every movie also gets ``prior`` wins and losses against a reference of strength 1, and
    ``win_chance`` is its probability of beating that reference. Uses the update rule of Newman
    (2023), applied to log-strengths.
    """
    # Comparisons are read in every iteration, and integer keys join several times faster than strings.
    movie_ids = assign_value_ids(ratings, "item_id", "movie")
    projected_df = ratings.select("user_id", "item_id", "rating")
    indexed_df = scratch.save(
        lookup_columns(projected_df, movie_ids, {"item_id": "movie"}).drop("item_id")
    )
    comparisons = scratch.save_and_release_shuffle(
        _build_pairwise_comparisons(indexed_df)
    )

    def sum_by_movie(df: DataFrame, won_sql: str, lost_sql: str) -> DataFrame:
        return df.groupBy("movie").agg(
            F.expr(f"sum({won_sql}) won"), F.expr(f"sum({lost_sql}) lost")
        )

    def update_strengths(strengths: MaterializedTable) -> DataFrame:
        joined_df = lookup_by_value_id(
            comparisons, strengths, {"movie": "own", "rival": "other"}
        )
        log_odds_df = joined_df.withColumn("lead", F.expr("own - other"))
        weighted_outcomes = sum_by_movie(
            log_odds_df, "won / (1 + exp(lead))", "lost / (1 + exp(-lead))"
        )
        clipped_sql = "greatest(least(value, 30), -30)"
        win_probs = strengths.rows.selectExpr(
            "*", f"1 / (1 + exp(-{clipped_sql})) as chance"
        )
        # Only the weak prior fixes the global scale, so it converges slowly. At the optimum the win
        # probabilities average 0.5, so re-centre towards that directly.
        offset = win_probs.selectExpr("4 * avg(chance - 0.5)").scalar()
        step = F.expr(f"ln((won + {prior} * (1 - chance)) / (lost + {prior} * chance))")
        new_value = F.col("value") + STEP_SIZE * step - offset
        stats_df = win_probs.join(weighted_outcomes, "movie", "left").fillna(0)
        return stats_df.select("movie", new_value.alias("value"))

    solution = solve(movie_ids.rows.select("movie"), update_strengths, tolerance)
    return (
        movie_ids.rows.join(solution.rows, "movie")
        .join(sum_by_movie(comparisons, "won", "lost"), "movie", "left")
        .fillna(0)
        .withColumn("win_chance", F.expr("1 / (1 + exp(-value))"))
        .selectExpr("item_id", "won as n_wins", "lost as n_losses", "win_chance")
    )


def _build_pairwise_comparisons(ratings: DataFrame) -> DataFrame:
    """Return ``(movie, rival, won, lost)`` for both directions of each pair, clustered by movie.

    Clustering means each downstream task aggregates only a few movies and shuffles very little.
    """

    def count_outcomes(df: DataFrame) -> DataFrame:
        outcome_counts = F.expr("count_if(wins) as won"), F.expr(
            "count_if(not wins) as lost"
        )
        return (
            df.groupBy("movie", "rival")
            .agg(*outcome_counts)
            .sortWithinPartitions("movie", "rival")
        )

    ordered_pairs = pairs_within_key(ratings, ["user_id"], "rating").selectExpr(
        "movie_a", "movie_b", "false as wins_a", "true as wins_b"
    )
    directed_df = both_ways(ordered_pairs).selectExpr(
        "movie_a as movie", "movie_b as rival", "wins_a as wins"
    )
    hot_keys = find_hot_keys(ratings, ["movie"])
    return apply_per_key(
        directed_df, ["movie"], count_outcomes, hot_keys, count_ordered_pairs(ratings)
    )
