"""Topic clustering of text files using spherical k-means on TF-IDF vectors.

Vectors and centroids are stored as sparse tables keyed by word, so vocabulary size is unbounded.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyway.operators.ordering import top_k
from tallyway.operators.skew import lookup
from tallyway.operators.words import tfidf
from tallyway.sources import scratch
from tallyway.sources.scratch import MaterializedTable


@dataclass(frozen=True)
class TopicModel:
    """Topic assignments and the top words of each topic.

    ``files`` is ``(file_name, n_words, topic_id)``; ``words`` is ``(topic_id, pos, word, weight)``.
    """

    files: DataFrame
    words: DataFrame


def fit_topics(
    lines: DataFrame, n_topics: int = 12, tolerance: float = 0.01, n_words: int = 10
) -> TopicModel:
    """Assign each file that contains words to a topic, and find each topic's top ``n_words``.

    Stops once the relative gain in total file-to-centroid cosine similarity is at most ``tolerance``.
    """
    tfidf_df = scratch.save(tfidf(lines))
    files = scratch.measure(
        tfidf_df.groupBy("file_name")
        .agg(F.sum("cnt").alias("n_words"), F.expr("sqrt(sum(tfidf * tfidf)) as norm"))
        .withColumn("topic_id", F.expr(f"int(pmod(xxhash64(file_name), {n_topics}))"))
    )
    vectors = scratch.save(
        lookup(tfidf_df, files.select("file_name", "norm"), ["file_name"]).selectExpr(
            "file_name", "word", "n_files", "if(tfidf > 0, tfidf / norm, 0) as weight"
        )
    )
    # A word that occurs in only one file contributes nothing to the similarity between files.
    features_df = vectors.filter("n_files > 1 and weight > 0").drop("n_files")
    assignments = _run_kmeans(
        features_df, files.select("file_name", "topic_id"), n_topics, tolerance
    )
    assigned_df = lookup(vectors, assignments, ["file_name"])
    centroids = assigned_df.groupBy("topic_id", "word").agg(
        F.sum("weight").alias("weight")
    )
    top_words = top_k(centroids, ["topic_id"], [F.desc("weight"), "word"], n_words)
    return TopicModel(
        files.rows.select("file_name", "n_words").join(assignments.rows, "file_name"),
        top_words.select("topic_id", "pos", "word", "weight"),
    )


def _run_kmeans(
    vectors: DataFrame, assignments: MaterializedTable, n_topics: int, tolerance: float
) -> MaterializedTable:
    best_assignments = assignments
    best_score = -1.0
    storage = scratch.RollingScratchStorage(vectors.sparkSession, keep=3)
    while True:
        with storage.turn():
            reassigned = _reassign_topics(vectors, assignments, n_topics)
        score = reassigned.totals["fit"] or 0.0
        if score - best_score <= tolerance * abs(score):
            return assignments if score > best_score else best_assignments
        best_assignments = assignments
        best_score = score
        assignments = reassigned


def _reassign_topics(
    vectors: DataFrame, assignments: MaterializedTable, n_topics: int
) -> MaterializedTable:
    """Reassign each file to the centroid with the highest cosine similarity.

    The ``fit`` total of the result scores the input assignments, not the new ones.

    Each file is left out of its own centroid for the comparison: with sparse vectors,
    self-similarity would dominate and the file would rarely move. Each topic keeps its
    best-matching file, so no cluster becomes empty.
    """
    topic_ids = range(n_topics)
    centroids = scratch.measure(
        lookup(vectors, assignments, ["file_name"])
        .groupBy("word")
        .agg(
            *(F.expr(f"sum(if(topic_id = {t}, weight, 0)) as c{t}") for t in topic_ids)
        ),
        **{f"square{t}": F.expr(f"coalesce(sum(c{t} * c{t}), 0)") for t in topic_ids},
    )
    dot_products = (
        lookup(vectors, centroids, ["word"])
        .groupBy("file_name")
        .agg(
            F.expr("sum(weight * weight) as own"),
            *(F.expr(f"sum(weight * c{t}) as p{t}") for t in topic_ids),
        )
    )

    def build_cosine_sql(t: int) -> str:
        squared_norm = f"{centroids.totals[f'square{t}']!r}d + 1e-9"
        leave_one_out = f"(p{t} - own) / sqrt({squared_norm} - 2 * p{t} + own)"
        return f"if(topic_id = {t}, {leave_one_out}, p{t} / sqrt({squared_norm}))"

    scored = scratch.measure(
        assignments.rows.join(dot_products, "file_name", "left").selectExpr(
            "file_name",
            "topic_id",
            f"array({', '.join(map(build_cosine_sql, topic_ids))}) as fit",
        ),
        fit=F.expr("sum(fit[topic_id])"),
        **{
            str(t): F.expr(f"max_by(file_name, if(topic_id = {t}, fit[{t}], null))")
            for t in topic_ids
        },
    )
    is_pinned = F.col("file_name").isin(
        {scored.totals[str(t)] for t in topic_ids} - {None}
    )
    nearest_topic = F.expr("int(array_position(fit, array_max(fit))) - 1")
    new_topic = F.coalesce(F.when(~is_pinned, nearest_topic), "topic_id")
    return scored.select("file_name", new_topic.alias("topic_id"))
