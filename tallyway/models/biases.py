"""User and item bias model, with each set of biases adjusted for the other."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyway.models.fixed_point import solve
from tallyway.operators.numbering import (
    MAX_PACKED,
    lookup_by_value_id,
    assign_value_ids,
)
from tallyway.operators.ratings import drop_null_ids
from tallyway.operators.skew import find_hot_keys, lookup, partition_count_for
from tallyway.sources import scratch
from tallyway.sources.scratch import MaterializedTable


def fit_biases(
    ratings: DataFrame, penalty: float = 5.0, tolerance: float = 1e-9
) -> DataFrame:
    """Return ``(kind, entity_id, n_ratings, adjusted_mean)`` for every user and movie.

    A rating is modelled as the global mean plus a user bias and an item bias. The biases minimise
    the squared error with L2 regularisation of strength ``penalty``. With one side fixed, the other
    has a closed-form solution, so the two are solved alternately until convergence.

    Ratings are partitioned by user once, so each iteration shuffles only per-movie partial sums.
    """
    ratings_table = scratch.measure(
        ratings.select("user_id", "item_id", "rating"),
        mean=F.avg("rating"),
        # Lower bound on the tolerance: floating-point precision limits it for very large ratings.
        noise=F.expr("coalesce(max(abs(double(rating))), 0) * 1e-13"),
    )
    mean = ratings_table.totals["mean"] or 0.0
    residual = F.col("rating") - mean - F.col("value")
    bias_estimate = F.sum(residual) / (F.count("*") + penalty)

    movie_ids = assign_value_ids(drop_null_ids(ratings_table.rows), "item_id", "movie")
    indexed_df = scratch.save(
        lookup(drop_null_ids(ratings_table.rows), movie_ids, ["item_id"]).drop(
            "item_id"
        )
    )
    hot_keys = find_hot_keys(indexed_df, ["user_id"])
    non_hot_df = (
        indexed_df if hot_keys is None else indexed_df.join(hot_keys, "user_id", "anti")
    )
    partitioned_df = non_hot_df.repartition(
        partition_count_for(non_hot_df, ratings_table.count), "user_id"
    )
    by_user_df = partitioned_df.sortWithinPartitions("user_id")
    hot_df = (
        None
        if hot_keys is None
        else scratch.save(indexed_df.join(hot_keys, "user_id", "semi"))
    )

    def estimate_biases(df: DataFrame, group_key: str) -> DataFrame:
        return df.groupBy(group_key).agg(
            bias_estimate.alias("value"), F.count("*").alias("n")
        )

    def fit_user_biases(df: DataFrame, item_biases: MaterializedTable) -> DataFrame:
        return estimate_biases(
            lookup_by_value_id(df, item_biases, {"movie": "value"}), "user_id"
        )

    def update_item_biases(item_biases: MaterializedTable) -> DataFrame:
        user_window = Window.partitionBy("user_id")
        user_bias = F.sum(residual).over(user_window) / (
            F.count("*").over(user_window) + penalty
        )
        df = lookup_by_value_id(by_user_df, item_biases, {"movie": "value"}).withColumn(
            "value", user_bias
        )
        # Each task emits a partial sum for most movies, so coalescing reduces the shuffle size.
        if movie_ids.count <= MAX_PACKED:
            df = df.coalesce(df.sparkSession.sparkContext.defaultParallelism)
        if hot_df is not None:
            hot_user_biases = F.broadcast(
                fit_user_biases(hot_df, item_biases).drop("n")
            )
            df = df.unionByName(hot_df.join(hot_user_biases, "user_id"))
        return estimate_biases(df, "movie")

    def format_output(kind: str, biases: DataFrame) -> DataFrame:
        return biases.select(
            F.lit(kind).alias("kind"),
            F.col(f"{kind}_id").alias("entity_id"),
            F.col("n").alias("n_ratings"),
            (F.col("value") + mean).alias("adjusted_mean"),
        )

    tolerance = max(tolerance, ratings_table.totals["noise"])
    try:
        by_user_df.persist().count()
        keys = movie_ids.rows.select("movie")
        solution = solve(
            keys,
            lambda item_biases: update_item_biases(item_biases).drop("n"),
            tolerance,
        )
        users_df = scratch.save(fit_user_biases(by_user_df, solution))
        items_df = scratch.save(
            update_item_biases(solution).join(movie_ids.rows, "movie")
        )
    finally:
        by_user_df.unpersist()
    users_df = (
        users_df
        if hot_df is None
        else users_df.unionByName(fit_user_biases(hot_df, solution))
    )
    return format_output("user", users_df).unionByName(format_output("item", items_df))
