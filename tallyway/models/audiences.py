"""Cluster movies by audience overlap."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyway.operators.graph.communities import optimize_modularity
from tallyway.operators.ordering import running_totals
from tallyway.operators.pair_stats import shared_raters
from tallyway.operators.ratings import count_raters
from tallyway.operators.skew import lookup
from tallyway.sources import scratch


def cluster_movies(
    ratings: DataFrame, n_clusters: int = 12, min_raters: int = 5
) -> DataFrame:
    """Return ``(item_id, n_raters, cluster_id)`` for movies with at least ``min_raters`` raters.

    Movies with shared raters are connected in a graph, whose communities are packed into clusters of
    balanced volume to minimize the loss of modularity. Isolated movies go to the last cluster.
    """
    eligible_movies = scratch.measure(
        count_raters(ratings).filter(F.col("n_raters") >= min_raters)
    )
    edges = shared_raters(
        scratch.save(lookup(ratings, eligible_movies, ["item_id"], "semi"))
    )
    memberships = optimize_modularity(edges.toDF("src", "dst", "weight"))
    volumes = memberships.groupBy("leader").agg(F.sum("degree").alias("volume"))
    assignments = lookup(memberships, _assign_clusters(volumes, n_clusters), ["leader"])
    return eligible_movies.rows.join(
        assignments.withColumnRenamed("node", "item_id"), "item_id", "left"
    ).select(
        "item_id",
        "n_raters",
        F.coalesce("cluster_id", F.lit(n_clusters - 1)).alias("cluster_id"),
    )


def _assign_clusters(volumes: DataFrame, n_clusters: int) -> DataFrame:
    """Return ``(leader, cluster_id)``, assigning communities in descending order of volume.

    A community with at least an equal share of the remaining volume gets a dedicated cluster. The
    others are bucketed by cumulative volume into equal-width ranges, one per remaining cluster.
    """
    order = [F.desc("volume"), "leader"]
    cumulative = running_totals(
        volumes, [], order, place=F.lit(1), upto=F.col("volume")
    )
    ranked = scratch.measure(cumulative, total=F.max("upto"))
    n_dedicated = 0
    dedicated_volume = 0.0
    total_volume = ranked.totals["total"] or 0.0
    for community in (
        ranked.rows.filter(F.col("place") < n_clusters).orderBy("place").collect()
    ):
        if (
            community.volume * (n_clusters - n_dedicated)
            < total_volume - dedicated_volume
        ):
            break
        n_dedicated = community.place
        dedicated_volume = community.upto
    midpoint_fraction = F.try_divide(
        F.expr("upto - volume / 2") - dedicated_volume,
        F.lit(total_volume - dedicated_volume),
    )
    shared_cluster_id = n_dedicated + F.floor(
        midpoint_fraction * (n_clusters - n_dedicated)
    )
    cluster_id = F.when(F.col("place") <= n_dedicated, F.col("place") - 1).otherwise(
        shared_cluster_id
    )
    return ranked.rows.select("leader", cluster_id.cast("int").alias("cluster_id"))
