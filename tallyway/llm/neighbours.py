"""Nearest-neighbour search by cosine similarity, using one vantage-point tree per shard.

Input rows have ``vec_id`` and ``embedding``; other columns are ignored. A row is skipped if its id
is null, or its vector is null, empty, zero or has a null or non-finite component. Duplicate ids are
resolved by keeping the minimum vector. Only vectors of the same dimension are compared.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tallyway.llm.rows import Batches, iter_runs
from tallyway.llm.task_files import read_parts
from tallyway.llm.vantage_tree import KnnSearch, build_tree
from tallyway.operators.ordering import top_k
from tallyway.operators.skew import default_partition_count
from tallyway.sources import files, scratch

# Vector components per shard and per query block. These bound task memory.
SHARD_VALUES, BLOCK_VALUES = 4_000_000, 4_000_000
# Shards are not made smaller than this just to increase parallelism.
MIN_SHARD_ROWS = 512
# Number of queries per batched tree traversal.
QUERY_ROWS = 2_048
# Each search wave multiplies the number of shards searched per query by this factor.
WAVE_GROWTH = 16

_FOUND = pa.schema(
    [("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())]
)


def build_index(vectors: DataFrame, path: str | None = None) -> DataFrame:
    """Write the index: a ``(shard, slot, vec_id, embedding, radius)`` tree node per valid vector.

    Vectors are hash-partitioned by id, so a cluster of similar vectors is spread across all shards.
    The index is written to scratch storage unless ``path`` is given.
    """
    valid_vectors = _filter_valid_vectors(vectors)
    parallelism = min(
        default_partition_count(vectors), valid_vectors.count // MIN_SHARD_ROWS
    )
    shards = max(
        parallelism, math.ceil((valid_vectors.totals["values"] or 1) / SHARD_VALUES)
    )
    sharded = valid_vectors.rows.withColumn("shard", _id_partition(shards))
    schema = sharded.selectExpr(
        "shard", "0L as slot", "vec_id", "embedding", "0D as radius"
    ).schema
    trees = _group_by_shard(sharded).applyInArrow(_build_trees, schema.toNullable())
    return scratch.save(trees, path)


def find_nearest_neighbours(
    index: DataFrame, queries: DataFrame, k: int = 5, relax: float = 3.0
) -> DataFrame:
    """Return each query's ``k`` nearest neighbours as ``(query_id, rank, vec_id, score)``.

    The vector with the query's own id is excluded. The score is the exact cosine similarity in
    double precision, and ties are broken by the smaller id. With ``relax=1`` the search is exact.
    Larger values prune more, and the k-th result is then at most ``relax`` times as far away as the
    true k-th neighbour.

    Each query searches all shards in waves of increasing size, starting at its home shard and
    wrapping around. Its current k-th best result is carried forward as a threshold that prunes
    later trees and filters their results. A wave therefore shuffles the index once, plus about
    ``k * WAVE_GROWTH`` rows per query, regardless of the shard count. Tasks read the queries from
    scratch storage one block at a time.
    """
    if k < 1 or relax < 1:
        raise ValueError("k and relax must be at least 1")
    valid_queries = _filter_valid_vectors(queries)
    shards = (index.agg(F.max("shard")).first()[0] or 0) + 1
    block_rows = math.ceil(BLOCK_VALUES / (valid_queries.totals["longest"] or 1))
    query_df = valid_queries.rows.withColumn("home", _id_partition(shards))
    query_df = query_df.withColumnRenamed("vec_id", "query_id")
    best = query_df.selectExpr(
        "query_id", "0L as vec_id", "0D as score", "0 as pos"
    ).limit(0)
    for wave in _iter_wave_offsets(shards):
        with_thresholds = query_df.join(
            best.where(F.col("pos") == k), "query_id", "left"
        ).selectExpr(
            *query_df.columns,
            "nvl(vec_id, 0) as rival",
            "nvl(score, double('-inf')) as to_beat",
        )
        matches = _search_wave(
            index,
            _write_query_blocks(with_thresholds, block_rows),
            shards,
            wave,
            k,
            relax,
        )
        candidates = matches.unionByName(best.drop("pos"))
        best = scratch.save(
            top_k(candidates, ["query_id"], [F.desc("score"), "vec_id"], k)
        )
    return best.select("query_id", F.col("pos").alias("rank"), "vec_id", "score")


def recall(found: DataFrame, exact: DataFrame) -> float:
    """Return the fraction of exact neighbours that a search found. Use it to tune ``relax``."""
    hits = found.select("query_id", "vec_id", F.lit(1).alias("hit"))
    joined = exact.join(hits, ["query_id", "vec_id"], "left")
    hit_count, total_count = joined.agg(F.count("hit"), F.count("*")).first()
    return hit_count / total_count if total_count else 1.0


def _filter_valid_vectors(vectors: DataFrame) -> scratch.MaterializedTable:
    is_finite = (
        "forall(embedding, x -> x is not null and abs(double(x)) < double('inf'))"
    )
    rows = (
        vectors.select(F.col("vec_id").cast("long"), "embedding")
        .where(f"vec_id is not null and {is_finite} and exists(embedding, x -> x != 0)")
        .groupBy("vec_id")
        .agg(F.min("embedding").alias("embedding"))
    )
    dimension = F.size("embedding")
    return scratch.measure(rows, values=F.sum(dimension), longest=F.max(dimension))


def _id_partition(parts: int) -> Column:
    return F.pmod(F.xxhash64("vec_id"), parts).cast("int")


def _group_by_shard(rows: DataFrame) -> GroupedData:
    """Group by shard, assigning shards to partitions round-robin.

    Hash partitioning would give some tasks several shards and leave about a third of them idle.
    """
    return rows.repartitionById(default_partition_count(rows), "shard").groupBy("shard")


def _build_trees(shard: pa.Table) -> pa.Table:
    """Build one tree for each vector dimension in a shard."""
    trees = []
    for rows, vectors in _group_by_dimension(shard, "vec_id").values():
        order, radii = build_tree(vectors)
        nodes = rows.take(order).append_column("radius", [radii])
        trees.append(nodes.append_column("slot", [np.arange(len(order))]))
    return pa.concat_tables(trees)


def _iter_wave_offsets(shards: int) -> Iterator[range]:
    """Yield each wave's range of shard offsets, relative to a query's home shard."""
    visited = 0
    while visited < shards:
        wave = range(visited, min(max(visited, 1) * WAVE_GROWTH, shards))
        yield wave
        visited = wave.stop


def _write_query_blocks(queries: DataFrame, block_rows: int) -> str:
    """Write one Parquet file per query block and return the directory URI.

    Queries are sorted by home shard, so each shard can skip the blocks it doesn't need.
    """
    folder = scratch.new_scratch_path(queries.sparkSession)
    queries.orderBy("home").write.option("maxRecordsPerFile", block_rows).parquet(
        folder
    )
    return files.absolute_uri(queries.sparkSession, folder)


def _search_wave(
    index: DataFrame, blocks_uri: str, shards: int, wave: range, k: int, relax: float
) -> DataFrame:
    """Search one wave of shards for matches that outrank each query's current k-th best result."""

    def search_shard(batches: Batches) -> Batches:
        shard = pa.Table.from_batches(batches)
        trees = {
            dimension: KnnSearch(
                rows["vec_id"].to_numpy(), vectors, rows["radius"].to_numpy(), k, relax
            )
            for dimension, (rows, vectors) in _group_by_dimension(shard, "slot").items()
        }
        shard_id = shard["shard"][0].as_py()
        query_filter = _home_shard_filter(shard_id, wave) | _home_shard_filter(
            shard_id + shards, wave
        )
        for block in read_parts(blocks_uri, query_filter):
            yield from _search_block(trees, block)

    return _group_by_shard(index).applyInArrow(search_shard, from_arrow_schema(_FOUND))


def _home_shard_filter(shard: int, wave: range) -> pc.Expression:
    return (pc.field("home") > shard - wave.stop) & (
        pc.field("home") <= shard - wave.start
    )


def _search_block(trees: dict[int, KnnSearch], block: pa.Table) -> Batches:
    queries_by_dimension = _group_by_dimension(block, "query_id")
    for dimension in trees.keys() & queries_by_dimension.keys():
        queries, vectors = queries_by_dimension[dimension]
        ids, kth_ids, kth_scores = map(
            np.asarray, queries.select(["query_id", "rival", "to_beat"])
        )
        for start in range(0, len(ids), QUERY_ROWS):
            chunk = slice(start, start + QUERY_ROWS)
            matches = trees[dimension].nearest(
                ids[chunk], vectors[chunk], kth_ids[chunk], kth_scores[chunk]
            )
            yield pa.record_batch(matches, schema=_FOUND)


def _group_by_dimension(
    table: pa.Table, order: str
) -> dict[int, tuple[pa.Table, np.ndarray]]:
    """Map each vector dimension to its rows, sorted by ``order``, and their embedding matrix."""
    dimensions = table["embedding"].combine_chunks().value_lengths().to_numpy()
    sorted_indices = np.lexsort([table[order].to_numpy(), dimensions])
    groups = {}
    for start, end in iter_runs(dimensions[sorted_indices]):
        rows = table.take(sorted_indices[start:end])
        matrix = (
            rows["embedding"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(end - start, -1)
        )
        groups[matrix.shape[1]] = rows, matrix
    return groups
