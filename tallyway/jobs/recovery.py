"""Reconstruct ratings from staged pair records when the original rating files are lost.

A user's records should cover every pair of their movies and agree on each rating. Missing pairs
and conflicting ratings reveal which records were lost or corrupted.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyway.jobs.output import screened_output
from tallyway.operators.pairs import item_pairs
from tallyway.operators.skew import lookup
from tallyway.sources import records, scratch
from tallyway.sources.lines import read_lines

RATINGS = "ratings"
MISSING_PAIRS = "missing_pairs"


@dataclass(frozen=True)
class RecoveryResult:
    """Counts of ratings found, those among them with conflicting values, and missing pairs."""

    n_ratings: int
    n_contradicted: int
    n_missing_pairs: int


def recover_ratings(
    spark: SparkSession, input_path: str, output_dir: str, *, strict: bool = False
) -> RecoveryResult:
    """Reconstruct ratings from staged pair records, and list the missing pairs.

    Writes two Parquet tables to ``output_dir``. ``ratings`` has ``(user_id, item_id, rating,
    n_mentions, n_missing)``: the rating is null if the records conflict, and ``n_missing`` counts
    the user's other movies that no record pairs with this one. ``missing_pairs`` lists those pairs
    as ``(user_id, item_a, item_b)``, with ``item_a < item_b``.
    """
    parsed = records.parse_pair_ratings(read_lines(spark, input_path))
    with screened_output(parsed, output_dir, strict) as (pair_ratings, staging_dir):
        mentions = scratch.save(_aggregate_mentions(pair_ratings))
        ratings = scratch.save(
            _reconstruct_ratings(mentions), f"{staging_dir}/{RATINGS}"
        )
        _find_missing_pairs(ratings, mentions).write.parquet(
            f"{staging_dir}/{MISSING_PAIRS}"
        )
        agg_exprs = (
            "count(*)",
            "count_if(rating is null)",
            "coalesce(sum(n_missing), 0) div 2",
        )
        return RecoveryResult(*ratings.selectExpr(*agg_exprs).first())


def _aggregate_mentions(pair_ratings: DataFrame) -> DataFrame:
    """Return the mention count and the min and max rating per user, movie and ``partner``."""
    unpivot_expr = "stack(2, item_a, rating_a, item_b, item_b, rating_b, item_a)"
    agg_exprs = map(
        F.expr, ["count(*) as count", "min(rating) as low", "max(rating) as high"]
    )
    mentions = pair_ratings.selectExpr(
        "user_id", f"{unpivot_expr} as (item_id, rating, partner)"
    )
    return mentions.groupBy("user_id", "item_id", "partner").agg(*agg_exprs)


def _reconstruct_ratings(mentions: DataFrame) -> DataFrame:
    ratings = scratch.save(
        mentions.groupBy("user_id", "item_id").agg(
            F.expr("if(min(low) = max(high), min(low), null) as rating"),
            F.expr("sum(count) as n_mentions"),
            F.expr("count_if(partner != item_id) as n_partners"),
        )
    )
    return lookup(ratings, ratings.groupBy("user_id").count(), ["user_id"]).selectExpr(
        "user_id",
        "item_id",
        "rating",
        "n_mentions",
        "count - 1 - n_partners as n_missing",
    )


def _find_missing_pairs(ratings: DataFrame, mentions: DataFrame) -> DataFrame:
    """Return expected pairs with no record. Only movies with ``n_missing > 0`` need pairing."""
    expected = item_pairs(ratings.filter("n_missing > 0").select("user_id", "item_id"))
    observed = mentions.selectExpr("user_id", "item_id as item_a", "partner as item_b")
    return expected.join(observed.filter("item_a < item_b"), expected.columns, "anti")
