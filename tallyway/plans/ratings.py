"""Reports on the rating log ``movie_ratings`` and the raw feed ``rating_lines``."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyway.jobs import ingest, merges, summaries, training
from tallyway.jobs.backtest import backtest
from tallyway.models.audiences import cluster_movies
from tallyway.models.biases import fit_biases
from tallyway.models.strengths import fit_strengths
from tallyway.operators import (
    pair_stats,
    pairs,
    rating_sketches,
    ratings,
    recommend,
    reconcile,
)
from tallyway.operators.graph import routes
from tallyway.operators.graph.paths import best_routes
from tallyway.operators.itemsets import find_frequent_itemsets
from tallyway.sources import scratch
from tallyway.sources.tables import read_table


def _log(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "movie_ratings")


def _read_feed(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "rating_lines")


def _load_current_ratings(spark: SparkSession, tables: str) -> DataFrame:
    return scratch.save(ratings.current_ratings(_log(spark, tables)))


def _load_rated_items(spark: SparkSession, tables: str) -> DataFrame:
    return scratch.save(ratings.rated_items(_log(spark, tables)))


def ratings_ingest(spark: SparkSession, tables: str) -> DataFrame:
    """Load the feed into a typed table and return each line's ingestion status."""
    store_dir = scratch.new_scratch_path(spark)
    ingest.load_ratings(_read_feed(spark, tables), store_dir)
    statuses = ingest.read_line_statuses(spark, store_dir)
    return statuses.select("line_id", "status", "user_id", "item_id", "rating")


def ratings_upsert(spark: SparkSession, tables: str) -> DataFrame:
    """Upsert the feed into the current ratings and return the updated table."""
    store_dir = scratch.new_scratch_path(spark)
    merges.load_current_ratings(_log(spark, tables), store_dir)
    return merges.upsert_ratings(_read_feed(spark, tables), store_dir, "feed")


def co_ratings_merge(spark: SparkSession, tables: str) -> DataFrame:
    """Merge the feed into the stored totals per movie pair and return the updated table."""
    store_dir = scratch.new_scratch_path(spark)
    merges.load_pair_totals(_log(spark, tables), store_dir)
    return merges.merge_pair_totals(_read_feed(spark, tables), store_dir, "feed")


def user_baskets(spark: SparkSession, tables: str) -> DataFrame:
    """Collect all ratings per user, for users with at least two ratings."""
    return ratings.baskets(_log(spark, tables))


def pair_volume_profile(spark: SparkSession, tables: str) -> DataFrame:
    """Report how many pair rows a co-rating run will produce and how many come from heavy users."""
    return ratings.profile_pair_volume(_log(spark, tables))


def rating_pairs(spark: SparkSession, tables: str) -> DataFrame:
    """Return co-rated movie pairs as a flat table."""
    return pairs.rating_pairs(_log(spark, tables))


def rating_pairs_arrival(spark: SparkSession, tables: str) -> DataFrame:
    """Return the legacy pair records, which keep ratings in arrival order."""
    return pairs.arrival_pairs(_log(spark, tables))


def co_ratings(spark: SparkSession, tables: str) -> DataFrame:
    """List the users who rated both movies of each pair, sorted by pair, up to 100,000 per row."""
    return co_rating_pages(spark, tables, page_size=100_000)


def co_rating_pages(
    spark: SparkSession, tables: str, page_size: int = 100
) -> DataFrame:
    """Return each movie pair's raters in pages of ``page_size``, sorted by pair and page."""
    return pairs.rater_pages(scratch.save(rating_pairs(spark, tables)), page_size)


def reconcile_pair_tables(spark: SparkSession, tables: str) -> DataFrame:
    """Diff the expected and legacy pair records to find ratings assigned to the wrong movie."""

    def diff_pairs(rating_log: DataFrame, spread: bool) -> DataFrame:
        expected = pairs.rating_pairs(rating_log, spread=spread)
        legacy = (
            pairs.arrival_pairs(rating_log, spread=spread)
            .drop("crossed")
            .toDF(*expected.columns)
        )
        return reconcile.diff_rows(expected, legacy, spread)

    return pairs.apply_per_user(_log(spark, tables), diff_pairs)


def movie_rating_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the count, mean, dispersion and median of each movie's current ratings."""
    return ratings.summarize_movies(ratings.current_ratings(_log(spark, tables)))


def movie_pair_preferences(spark: SparkSession, tables: str) -> DataFrame:
    """Compute pairwise movie preferences among users who rated both movies."""
    return pair_stats.preferences(_load_current_ratings(spark, tables))


def movie_similarity(
    spark: SparkSession, tables: str, min_raters: int = 2
) -> DataFrame:
    """Compute the correlation and cosine similarity of each movie pair's co-ratings."""
    return pair_stats.rating_similarity(
        ratings.current_ratings(_log(spark, tables)), min_raters
    )


def similar_movies(spark: SparkSession, tables: str, k: int = 10) -> DataFrame:
    """Find each movie's ``k`` nearest neighbours by audience overlap."""
    return pair_stats.closest_audiences(_load_rated_items(spark, tables), k)


def movie_association_rules(
    spark: SparkSession, tables: str, min_shared: int = 5
) -> DataFrame:
    """Mine association rules of the form 'users who rated A also rated B'."""
    return pair_stats.association_rules(_load_rated_items(spark, tables), min_shared)


def frequent_movie_sets(
    spark: SparkSession, tables: str, one_user_in: int = 2_000, min_users: int = 10
) -> DataFrame:
    """Mine all frequent itemsets of co-rated movies."""
    rated_items = _load_rated_items(spark, tables)
    n_users = rated_items.select("user_id").distinct().count()
    return find_frequent_itemsets(
        rated_items, max(min_users, math.ceil(n_users / one_user_in))
    )


def movie_similarity_routes(spark: SparkSession, tables: str) -> DataFrame:
    """Find shortest paths in the similarity graph from the most-rated movie to all others."""
    rated_items = _load_rated_items(spark, tables)
    movies = scratch.save(
        ratings.count_raters(rated_items).withColumnRenamed("item_id", "node")
    )
    most_rated = movies.orderBy(F.desc("n_raters"), "node").limit(1).select("node")
    paths = best_routes(pair_stats.similarity_edges(rated_items), most_rated)
    destinations = movies.join(paths, "node", "left").filter("hops is null or hops > 0")
    return routes.format_report(destinations).withColumnRenamed("node", "item_id")


def user_recommendations(spark: SparkSession, tables: str, k: int = 10) -> DataFrame:
    """Recommend the unseen movies most often co-rated with each user's rated movies."""
    return recommend.co_rated_recommendations(_load_rated_items(spark, tables), k)


def recommendation_backtest_job(
    spark: SparkSession, tables: str, k: int = 10
) -> DataFrame:
    """Backtest co-rating and popularity recommendations built from the log against the feed."""
    output_dir = scratch.new_scratch_path(spark)
    backtest(_log(spark, tables), _read_feed(spark, tables), output_dir, k)
    return spark.read.parquet(f"{output_dir}/scores")


def slope_one_predictions(spark: SparkSession, tables: str) -> DataFrame:
    """Hold out each active user's latest rating and predict it with Slope One."""
    return recommend.predict_slope_one(
        *ratings.split_leave_last_out(_load_current_ratings(spark, tables))
    )


def approx_distinct_raters(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate each movie's distinct raters per month and overall from saved monthly sketches."""
    summary_dir = scratch.new_scratch_path(spark)
    summaries.write_audience_summary(_log(spark, tables), summary_dir)
    return summaries.look_up_audiences(spark, summary_dir)


def approx_co_rated_partners(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate the number of distinct movies co-rated with each movie."""
    return rating_sketches.estimate_partners(_load_rated_items(spark, tables))


def approx_similar_movies(
    spark: SparkSession, tables: str, min_similarity: float = 0.3
) -> DataFrame:
    """Find highly similar movies without scoring every co-rated pair."""
    return rating_sketches.similar_audiences(
        _load_rated_items(spark, tables), min_similarity
    )


def approx_similar_users(
    spark: SparkSession, tables: str, min_jaccard: float = 0.5
) -> DataFrame:
    """Find similar users by the Jaccard similarity of their rated movies."""
    return rating_sketches.similar_baskets(
        _load_rated_items(spark, tables), min_jaccard
    )


def rating_bias_model(spark: SparkSession, tables: str) -> DataFrame:
    """Jointly fit user and movie rating biases."""
    return fit_biases(ratings.current_ratings(_log(spark, tables)))


def movie_strengths(spark: SparkSession, tables: str) -> DataFrame:
    """Fit a strength score for each movie from pairwise comparisons of co-ratings."""
    return fit_strengths(_load_current_ratings(spark, tables))


def movie_clusters(spark: SparkSession, tables: str, n_clusters: int = 12) -> DataFrame:
    """Cluster movies by audience similarity."""
    return cluster_movies(_load_rated_items(spark, tables), n_clusters)


def rating_factor_model(spark: SparkSession, tables: str) -> DataFrame:
    """Train and save a latent factor model, and predict each active user's latest rating."""
    output_dir = scratch.new_scratch_path(spark)
    training.train_rating_model(_log(spark, tables), output_dir)
    return spark.read.parquet(f"{output_dir}/predictions")


def learned_recommendations(spark: SparkSession, tables: str, k: int = 10) -> DataFrame:
    """Train and save an implicit-feedback model, and recommend unseen movies to each user."""
    output_dir = scratch.new_scratch_path(spark)
    training.train_recommender(_log(spark, tables), output_dir, k)
    return spark.read.parquet(f"{output_dir}/recommendations")
