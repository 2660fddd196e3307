"""Word embeddings from co-occurrence counts, and nearest-neighbour search over them.

The vectors are the leading singular vectors of the positive pointwise mutual information (PPMI)
matrix (Levy and Goldberg, 2014). The matrix and the vectors stay distributed; training only
collects a ``dimensions`` x ``dimensions`` Gram matrix to the driver.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyway.functions.vectors import dot_product_sql
from tallyway.models.word_matrix import information_matrix
from tallyway.operators.ordering import top_k
from tallyway.operators.skew import lookup, salt_by_content, partition_count_for
from tallyway.operators.words import count_cooccurrences, explode_words, count_by_key
from tallyway.sources import scratch
from tallyway.sources.scratch import MaterializedTable

# Target number of words per LSH bucket, and approximate maximum per salted sub-bucket.
BUCKET_WORDS = 1_000
PIECE_WORDS = 2_000
# Number of words sampled for exact search, to estimate how many hash tables are needed.
PROBE_WORDS = 200


def fit_word_vectors(
    lines: DataFrame,
    dimensions: int = 32,
    min_count: int = 10,
    window_size: int = 4,
    tolerance: float = 0.02,
) -> DataFrame:
    """Return a unit-length ``(word, vector)`` for each word occurring at least ``min_count`` times.

    Uses subspace iteration: random vectors are repeatedly multiplied by the PPMI matrix until the
    relative gain in captured energy is at most ``tolerance``. A word that never co-occurs with a
    frequent word gets the zero vector.
    """
    if tolerance <= 0:
        raise ValueError("tolerance must be positive")
    counts = scratch.measure(
        count_by_key(explode_words(lines), "word"), words=F.sum("cnt")
    )
    vocab = scratch.measure(counts.rows.filter(F.col("cnt") >= min_count))
    random_signs = ", ".join(
        f"sign(xxhash64({dim}, word))" for dim in range(dimensions)
    )
    vectors = vocab.rows.selectExpr("word", f"array({random_signs}) as vector")
    storage = scratch.RollingScratchStorage(lines.sparkSession)
    energies = []
    n_words = counts.totals["words"] or 0
    cooccurrences = count_cooccurrences(lines, window_size, n_words)
    with information_matrix(cooccurrences, vocab, n_words, window_size) as multiply:
        # The initial vectors are not orthonormal, so the first iteration's energy is meaningless.
        while len(energies) < 3 or energies[-1] > (1 + tolerance) * energies[-2]:
            with storage.turn():
                product = scratch.save(multiply(vectors, dimensions))
            vectors, energy = _whiten(product, dimensions)
            energies.append(energy)
    with_norm = vectors.withColumn(
        "length", F.expr(f"sqrt({dot_product_sql('vector', 'vector')})")
    )
    unit_sql = f"if(length > 0, transform(vector, x -> x / length), array_repeat(0d, {dimensions}))"
    return vocab.rows.join(with_norm, "word", "left").selectExpr(
        "word", f"{unit_sql} as vector"
    )


def find_nearest_words(
    vectors: DataFrame, k: int = 10, recall: float = 0.95
) -> DataFrame:
    """Find the approximate ``k`` nearest neighbours of each unit vector by cosine similarity.

    Returns ``(word, pos, other_word, similarity)``. Uses random-hyperplane locality-sensitive
    hashing (LSH; Charikar, 2002): words are compared if they share a bucket in any hash table.
    Tables are added until the target ``recall`` is reached, measured on the true neighbours with
    positive similarity of a sample of probe words. Oversized buckets are salted into sub-buckets,
    and each pair of sub-buckets is compared as one tile. A ``recall`` of 1 puts all words in one
    bucket and gives exact results.
    """
    if not 0 < recall <= 1:
        raise ValueError("recall must be between 0 and 1")
    non_zero = vectors.filter("exists(vector, x -> x != 0)")
    table = scratch.measure(
        non_zero, dimensions=F.expr("coalesce(max(size(vector)), 1)")
    )
    hyperplanes = _draw_hyperplanes(table, k, recall)
    bucketed = scratch.save(_buckets(table.rows, hyperplanes))
    n_partitions = partition_count_for(bucketed, k * table.count * len(hyperplanes))
    salt_counts = bucketed.groupBy("bucket").agg(
        F.ceil(F.count("*") / PIECE_WORDS).alias("pieces")
    )
    tiles = (
        lookup(
            lookup(bucketed, salt_counts, ["bucket"]), table, ["word"], census=bucketed
        )
        .withColumn("own", salt_by_content(bucketed, "pieces"))
        .withColumn("other", F.expr("explode(sequence(0, pieces - 1))"))
        .selectExpr("bucket", "array_sort(array(own, other)) as tile", "word", "vector")
    )

    def find_tile_neighbours(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("word")
        words, n_rows = tile["word"], tile.num_rows
        matrix = (
            tile["vector"].combine_chunks().flatten().to_numpy().reshape(n_rows, -1)
        )
        cosines = matrix @ matrix.T
        np.fill_diagonal(cosines, -np.inf)
        n_neighbours = min(k, n_rows - 1)
        word_idx = np.repeat(np.arange(n_rows), n_neighbours)
        other_idx = np.argpartition(-cosines, n_neighbours)[:, :n_neighbours].ravel()
        columns = [
            words.take(word_idx),
            words.take(other_idx),
            cosines[word_idx, other_idx],
        ]
        return pa.table(columns, names=["word", "other_word", "similarity"])

    candidates = (
        tiles.repartition(n_partitions, "bucket", "tile")
        .groupBy("bucket", "tile")
        .applyInArrow(
            find_tile_neighbours, "word string, other_word string, similarity double"
        )
        .repartition(n_partitions, "word")
        .groupBy("word", "other_word")
        .agg(F.max("similarity").alias("similarity"))
    )
    nearest = top_k(candidates, ["word"], [F.desc("similarity"), "other_word"], k)
    return nearest.select("word", "pos", "other_word", "similarity")


def _draw_hyperplanes(
    vectors: MaterializedTable, k: int, recall: float
) -> list[np.ndarray]:
    """Sample hash tables until probe recall meets ``recall`` with a three-standard-error margin."""
    n_bits = round(math.log2(max(vectors.count / BUCKET_WORDS, 1))) if recall < 1 else 0
    sample = partial(
        np.random.default_rng(0).normal, size=(vectors.totals["dimensions"], n_bits)
    )
    if not n_bits:
        return [sample()]
    probes, neighbours = _sample_exact_neighbours(vectors.rows, k)
    hash_tables = []
    is_covered = np.einsum("pd,pkd->pk", probes, neighbours) <= 0
    while True:
        hash_tables.append(normals := sample())
        is_covered |= (
            (probes[:, None] @ normals > 0) == (neighbours @ normals > 0)
        ).all(axis=2)
        recalls = is_covered.mean(axis=1)
        if recalls.mean() - 3 * recalls.std() / math.sqrt(len(recalls)) >= recall:
            return hash_tables


def _sample_exact_neighbours(
    vectors: DataFrame, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return sampled probe vectors and their exact neighbours' vectors, found by a full scan."""
    probe_rows = vectors.orderBy(F.xxhash64("word")).limit(PROBE_WORDS).collect()
    probes = np.array([row.vector for row in probe_rows])

    def find_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cosines = (
                probes
                @ batch["vector"].flatten().to_numpy().reshape(batch.num_rows, -1).T
            )
            top = np.argsort(-cosines)[:, : k + 1]
            probe_idx = np.repeat(np.arange(len(top)), top.shape[1])
            row_idx = top.ravel()
            columns = {"probe": probe_idx, "cosine": cosines[probe_idx, row_idx]}
            yield pa.record_batch({**columns, "vector": batch["vector"].take(row_idx)})

    candidates = vectors.mapInArrow(
        find_candidates, "probe long, cosine double, vector array<double>"
    )
    # Skip the top match, which is the probe itself.
    exact = (
        top_k(candidates, ["probe"], [F.desc("cosine")], k + 1)
        .filter("pos > 1")
        .collect()
    )
    neighbours = np.array([row.vector for row in sorted(exact)])
    return probes, neighbours.reshape(len(probes), -1, probes.shape[1])


def _buckets(vectors: DataFrame, hash_tables: list[np.ndarray]) -> DataFrame:
    """Return one ``(word, bucket)`` row per word and hash table."""
    n_bits = hash_tables[0].shape[1]

    def assign_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            matrix = batch["vector"].flatten().to_numpy().reshape(batch.num_rows, -1)
            for table_id, normals in enumerate(hash_tables):
                bucket = (matrix @ normals > 0) @ (1 << np.arange(n_bits)) + (
                    table_id << n_bits
                )
                yield pa.record_batch({"word": batch["word"], "bucket": bucket})

    return vectors.mapInArrow(assign_buckets, "word string, bucket bigint")


def _dot_products(axes: np.ndarray) -> Column:
    """Return the dot products of the ``vector`` column with each row of ``axes``."""

    @F.arrow_udf("array<double>")
    def project(vectors: pa.Array) -> pa.Array:
        products = vectors.flatten().to_numpy().reshape(len(vectors), -1) @ axes.T
        offsets = np.arange(len(vectors) + 1, dtype=np.int32) * len(axes)
        return pa.ListArray.from_arrays(offsets, products.ravel())

    return project("vector")


def _whiten(vectors: DataFrame, dimensions: int) -> tuple[DataFrame, float]:
    """Orthonormalize the columns so that they don't all converge to the dominant direction.

    Also returns the energy (sum of squares) of the input.
    """
    sums_sql = ", ".join(f"sum(value * vector[{dim}])" for dim in range(dimensions))
    by_dim = vectors.selectExpr(
        "vector", "posexplode(vector) as (place, value)"
    ).groupBy("place")
    gram = np.zeros((dimensions, dimensions))
    for dim, products in by_dim.agg(F.expr(f"array({sums_sql})")).collect():
        gram[dim] = products
    eigvals, eigvecs = np.linalg.eigh(gram)
    is_nonzero = eigvals > 1e-12 * eigvals[-1]
    scale = np.zeros(dimensions)
    scale[is_nonzero] = eigvals[is_nonzero] ** -0.5
    return (
        vectors.select("word", _dot_products((eigvecs * scale).T).alias("vector")),
        gram.trace(),
    )
