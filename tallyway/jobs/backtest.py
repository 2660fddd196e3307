"""Backtest recommendations built from a rating log against users' later ratings."""

from __future__ import annotations

import math
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyway.operators import recommend
from tallyway.operators.ratings import rated_items
from tallyway.operators.skew import lookup
from tallyway.sources import files, records, scratch

_RATING_KEY = ["user_id", "item_id"]
_MODEL_NAMES = ["co_rated", "popular"]


def backtest(
    log_df: DataFrame, feed_df: DataFrame, output_dir: str, k: int = 10
) -> None:
    """Evaluate top-``k`` recommendations built only from ``log_df`` against ``feed_df``.

    ``feed_df`` holds raw rating lines. A user's targets are the movies they rated in the feed but
    not in the log, and only users with both history and targets are evaluated. Writes four tables
    to ``output_dir``: ``lists`` (both models' recommendations), ``scores`` (hits and NDCG per model
    and user), ``summary`` (metrics per model) and ``quarantine`` (rejected lines).
    """
    spark = log_df.sparkSession
    with files.publishing(spark, output_dir) as staging_dir, scratch.scope(spark):
        parsed_df = records.parse_ratings(feed_df)
        records.get_rejected_rows(parsed_df).write.parquet(f"{staging_dir}/quarantine")
        history_df = scratch.save(rated_items(log_df))
        targets_df = scratch.save(
            rated_items(records.get_accepted_rows(parsed_df)).join(
                history_df, _RATING_KEY, "anti"
            )
        )
        target_counts_df = targets_df.groupBy("user_id").agg(
            F.count("*").alias("n_targets")
        )
        known_users_df = history_df.select("user_id").distinct()
        test_users = scratch.measure(
            target_counts_df.join(known_users_df, "user_id", "semi")
        )
        test_history_df = scratch.save(
            lookup(history_df, test_users, ["user_id"], "semi")
        )
        recs_df = scratch.save(
            _build_recommendations(history_df, test_history_df, k),
            f"{staging_dir}/lists",
        )
        scores_df = scratch.save(
            _score_recommendations(recs_df, targets_df, test_users.rows, k),
            f"{staging_dir}/scores",
        )
        summary_df = scores_df.groupBy("model").agg(
            F.expr("count(*) as n_users"),
            F.expr("avg(int(n_hits > 0)) as hit_share"),
            F.expr("avg(ndcg) as mean_ndcg"),
        )
        summary_df.write.parquet(f"{staging_dir}/summary")


def _build_recommendations(
    history_df: DataFrame, test_history_df: DataFrame, k: int
) -> DataFrame:
    co_rated_df = recommend.recommend_neighbours(
        test_history_df, recommend.co_rated_neighbours(history_df), k
    )
    popular_df = recommend.recommend_popular(
        test_history_df, recommend.popularity(history_df), k
    )
    model_recs = zip(_MODEL_NAMES, (co_rated_df, popular_df), strict=True)
    return DataFrame.union(
        *(df.select(F.lit(name).alias("model"), "*") for name, df in model_recs)
    )


def _score_recommendations(
    recs_df: DataFrame, targets_df: DataFrame, test_users_df: DataFrame, k: int
) -> DataFrame:
    hits_df = (
        recs_df.join(targets_df, _RATING_KEY, "semi")
        .groupBy("model", "user_id")
        .agg(F.expr("count(*) as n_hits"), F.expr("sum(1 / log2(pos + 1)) as gain"))
    )
    idcg_by_rank = F.lit(list(accumulate(1 / math.log2(pos + 2) for pos in range(k))))
    idcg = F.element_at(idcg_by_rank, F.least("n_targets", F.lit(k)).cast("int"))
    return (
        test_users_df.withColumn("model", F.explode(F.lit(_MODEL_NAMES)))
        .join(hits_df, ["model", "user_id"], "left")
        .fillna(0)
        .select(
            "model",
            "user_id",
            "n_targets",
            "n_hits",
            (F.col("gain") / idcg).alias("ndcg"),
        )
    )
