"""Jobs that train a model, save it, and evaluate the saved copy.

Each job publishes one new folder of Parquet tables.
"""

from __future__ import annotations

import json
import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyway.models.factors import FactorModel, fit_factors
from tallyway.models.neighbours import NeighbourModel, fit_neighbours
from tallyway.models.topics import fit_topics
from tallyway.models.word_vectors import find_nearest_words, fit_word_vectors
from tallyway.operators.ratings import current_ratings, split_leave_last_out
from tallyway.operators.skew import lookup
from tallyway.sources import files, scratch

logger = logging.getLogger(__name__)


def train_rating_model(log: DataFrame, output_dir: str) -> dict[str, float]:
    """Train a rating prediction model, holding out each active user's latest rating.

    Writes ``model``, ``predictions`` for the held-out ratings, and ``report.json``. The report,
    which is also returned, compares the model's RMSE with a per-movie mean baseline.
    """
    spark = log.sparkSession
    with files.publishing(spark, output_dir) as staging_dir, scratch.scope(spark):
        training, held_out = split_leave_last_out(scratch.save(current_ratings(log)))
        fit_factors(training).save(f"{staging_dir}/model")
        model = FactorModel.load(spark, f"{staging_dir}/model")
        predictions = scratch.save(
            model.predict(held_out), f"{staging_dir}/predictions"
        )
        item_means = training.groupBy("item_id").agg(F.avg("rating").alias("item_mean"))
        with_baseline = lookup(predictions, item_means, ["item_id"], "left").fillna(
            {"item_mean": model.mean}
        )
        metrics = with_baseline.selectExpr(
            "count(*) as n_held_out",
            "sqrt(avg(pow(prediction - rating, 2))) as model_rmse",
            "sqrt(avg(pow(item_mean - rating, 2))) as item_mean_rmse",
        )
        return _write_metrics(metrics, staging_dir)


def train_recommender(
    log: DataFrame, output_dir: str, k: int = 10, n_neighbours: int | None = None
) -> dict[str, float]:
    """Train a top-``k`` movie recommender, holding out each active user's latest rating.

    Writes ``model``, ``recommendations`` and ``report.json``. The report, which is also returned,
    compares the hit rate on held-out movies with a baseline that recommends the most rated movies.
    The model keeps all neighbours of each movie, or only the top ``n_neighbours`` if given.
    """
    spark = log.sparkSession
    key_columns = ["user_id", "item_id"]
    with files.publishing(spark, output_dir) as staging_dir, scratch.scope(spark):
        training, held_out = split_leave_last_out(scratch.save(current_ratings(log)))
        training = training.select(*key_columns)
        fit_neighbours(training, n_neighbours).save(f"{staging_dir}/model")
        model = NeighbourModel.load(spark, f"{staging_dir}/model")
        recommendations = scratch.save(
            model.recommend(training, k), f"{staging_dir}/recommendations"
        )
        baseline = model.recommend_popular(training, k)
        metrics = (
            held_out.join(
                recommendations.selectExpr(*key_columns, "pos as listed"),
                key_columns,
                "left",
            )
            .join(
                baseline.selectExpr(*key_columns, "pos as popular"), key_columns, "left"
            )
            .selectExpr(
                "count(*) as n_held_out",
                "try_divide(count(listed), count(*)) as model_hit_rate",
                "try_divide(count(popular), count(*)) as popularity_hit_rate",
            )
        )
        return _write_metrics(metrics, staging_dir)


def train_topics(lines: DataFrame, output_dir: str, n_topics: int = 12) -> None:
    """Fit a topic model and write ``files`` (topic per file) and ``words`` (top ten per topic)."""
    spark = lines.sparkSession
    with files.publishing(spark, output_dir) as staging_dir, scratch.scope(spark):
        topics = fit_topics(lines, n_topics)
        topics.files.write.parquet(f"{staging_dir}/files")
        topics.words.write.parquet(f"{staging_dir}/words")


def train_word_vectors(lines: DataFrame, output_dir: str) -> None:
    """Write ``vectors`` for frequent words, and ``closest``, each word's ten nearest neighbours."""
    spark = lines.sparkSession
    with files.publishing(spark, output_dir) as staging_dir, scratch.scope(spark):
        vectors = scratch.save(fit_word_vectors(lines), f"{staging_dir}/vectors")
        find_nearest_words(vectors).write.parquet(f"{staging_dir}/closest")


def _write_metrics(metrics: DataFrame, output_dir: str) -> dict[str, float]:
    report = metrics.first().asDict()
    files.write_note(
        metrics.sparkSession, f"{output_dir}/report.json", json.dumps(report)
    )
    logger.info("held-out results: %s", report)
    return report
