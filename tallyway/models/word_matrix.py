"""Positive pointwise mutual information (PPMI) matrix, partitioned once for repeated products.

Words are hashed into groups, and the entries for each pair of groups are packed into one row of
arrays. Groups are assigned round-robin to a few bands, and the entries for each pair of bands form
a tile that stays in one partition. A multiplication shuffles each vector once per band and never
shuffles matrix entries. The matrix is symmetric, so only the upper triangle is stored.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import permutations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyway.operators import blocks
from tallyway.operators.blocks import unpack_arrays
from tallyway.sources import scratch
from tallyway.sources.scratch import MaterializedTable

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Approximate limits on words per group, word pairs per pair of groups, and entries per tile.
GROUP_WORDS = 50_000
GROUP_PAIRS = 4_000_000
TILE_ENTRIES = 8_000_000
MIN_BANDS = 3

_WORD_COLUMNS = ("word_a", "word_b")
_MATRIX_BLOCK_SCHEMA = (
    "low int, high int, size bigint, rows binary, columns binary, entries binary"
)
_VECTOR_BLOCK_SCHEMA = "block int, vectors binary"


@contextmanager
def information_matrix(
    near: DataFrame, frequent: MaterializedTable, n_words: int, reach: int
) -> Iterator[Callable[[DataFrame, int], DataFrame]]:
    """Yield a function that multiplies ``(word, vector)`` rows of a given dimension by the matrix.

    ``near`` holds the ``(word_a, word_b, cnt)`` co-occurrence counts for a corpus of ``n_words``
    tokens, and ``frequent`` holds the vocabulary as ``(word, cnt)``. The function's input and output
    both have one vector per vocabulary word.
    """
    groups_for_pairs = math.ceil(math.sqrt(2 * n_words * reach / GROUP_PAIRS))
    n_groups = max(
        2 * MIN_BANDS, groups_for_pairs, math.ceil(frequent.count / GROUP_WORDS)
    )

    def hash_to_group(word_col: str) -> Column:
        return blocks.block_id_for(F.xxhash64(word_col), n_groups)

    vocab = frequent.rows.withColumn("own", hash_to_group("word"))
    block_id = _unordered_pair_index(
        hash_to_group("word_a"), hash_to_group("word_b")
    ).alias("block")
    pairs = near.select("word_a", "word_b", "cnt", block_id).mapInArrow(
        _serialize_by_block, blocks.PARCEL_SCHEMA
    )
    n_blocks = math.comb(n_groups + 1, 2)
    cogrouped = blocks.group_by_block(pairs, n_blocks).cogroup(
        blocks.group_by_block(_replicate_to_blocks(vocab, n_groups), n_blocks)
    )
    entries = cogrouped.applyInArrow(
        _make_pack_fn(n_words, reach), _MATRIX_BLOCK_SCHEMA
    )
    packed = scratch.measure(entries, n=F.sum("size"))

    bands_for_entries = math.ceil(
        math.sqrt(2 * (packed.totals["n"] or 0) / TILE_ENTRIES)
    )
    n_bands = min(
        n_groups,
        max(MIN_BANDS, bands_for_entries, math.ceil(frequent.count / GROUP_WORDS / 4)),
    )
    tiles = packed.rows.withColumn(
        "block", _unordered_pair_index(F.col("low") % n_bands, F.col("high") % n_bands)
    )
    with blocks.laid_out(tiles, math.comb(n_bands + 1, 2)) as matrix:

        def multiply(vectors: DataFrame, dimensions: int) -> DataFrame:
            grouped = blocks.group_by_block(
                vectors.withColumn("block", hash_to_group("word")), n_groups
            )
            vector_blocks = grouped.applyInArrow(
                _pack_vectors, _VECTOR_BLOCK_SCHEMA
            ).withColumnRenamed("block", "own")
            partial_sums = matrix.meet(
                _replicate_to_blocks(vector_blocks, n_bands),
                _make_multiply_fn(dimensions),
                _VECTOR_BLOCK_SCHEMA,
            )
            grouped_vocab = blocks.group_by_block(
                vocab.selectExpr("own as block", "word"), n_groups
            )
            sums_with_vocab = blocks.group_by_block(partial_sums, n_groups).cogroup(
                grouped_vocab
            )
            return sums_with_vocab.applyInArrow(
                _make_add_fn(dimensions), "word string, vector array<double>"
            )

        yield multiply


def _unordered_pair_index(left: Column, right: Column) -> Column:
    """Map an unordered pair of non-negative integers to a unique zero-based index."""
    high = F.greatest(left, right)
    return (F.shiftright(high * (high + 1), 1) + F.least(left, right)).cast("int")


def _replicate_to_blocks(rows: DataFrame, n_buckets: int) -> DataFrame:
    """Replicate each row to every block that involves its ``own`` group, or that group's band."""
    replicated_df = rows.withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.lit(n_buckets - 1)))
    )
    return replicated_df.withColumn(
        "block", _unordered_pair_index(F.col("own") % n_buckets, F.col("other"))
    )


def _serialize_by_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def encode_words(rows: pa.Table) -> pa.Table:
        encoded_cols = {
            name: rows[name].combine_chunks().dictionary_encode()
            for name in _WORD_COLUMNS
        }
        return pa.table({**encoded_cols, "cnt": rows["cnt"]})

    for rows in blocks.rebatch(batches, GROUP_PAIRS // 2):
        rows = rows.sort_by("block")
        block_ids = rows["block"].to_numpy()
        yield blocks.serialize_tables(
            {
                block_ids[run.start]: encode_words(rows[run])
                for run in blocks.run_slices(block_ids)
            }
        )


def _index_known_pairs(serialized_pairs: pa.Table, vocab: pa.Array) -> list[np.ndarray]:
    """Return both word indices and the count for each pair whose words are both in ``vocab``."""
    if not serialized_pairs.num_rows:
        return [np.empty(0, np.int32)] * 3
    pairs = pa.concat_tables(
        blocks.deserialize_tables(serialized_pairs["parcel"])
    ).unify_dictionaries()
    word_cols = (pairs[name].combine_chunks() for name in _WORD_COLUMNS)
    indices = [
        pc.index_in(column.dictionary, vocab).take(column.indices)
        for column in word_cols
    ]
    matched = pa.table([*indices, pairs["cnt"]], pairs.column_names).drop_null()
    return [column.to_numpy() for column in matched.columns]


def _make_pack_fn(n_words: int, reach: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def pack_block(serialized_pairs: pa.Table, words: pa.Table) -> pa.Table:
        words = words.sort_by([("own", "ascending"), ("word", "ascending")])
        vocab = words["word"].combine_chunks()
        word_counts = words["cnt"].to_numpy()
        idx_a, idx_b, pair_counts = _index_known_pairs(serialized_pairs, vocab)
        pmi = np.log(
            pair_counts
            / (word_counts[idx_a] / n_words * word_counts[idx_b] * (2 * reach))
        )
        rows = np.minimum(idx_a, idx_b)
        columns = np.maximum(idx_a, idx_b)
        positive_idx = np.flatnonzero(pmi > 0)
        positive_idx = positive_idx[
            np.argsort(
                rows[positive_idx].astype(np.int64) * len(vocab) + columns[positive_idx]
            )
        ]
        low, high = sorted(
            words[name][0].as_py() if len(positive_idx) else 0
            for name in ("own", "other")
        )
        column_offset = int(np.searchsorted(words["own"].to_numpy(), high))
        arrays = (
            rows[positive_idx],
            columns[positive_idx] - column_offset,
            pmi[positive_idx],
        )
        fields = [
            *(pa.array([group], pa.int32()) for group in (low, high)),
            [len(positive_idx)],
        ]
        names = ["low", "high", "size", "rows", "columns", "entries"]
        return pa.table([*fields, *([array.tobytes()] for array in arrays)], names)[
            : len(positive_idx)
        ]

    return pack_block


def _pack_vectors(rows: pa.Table) -> pa.Table:
    vectors = rows.sort_by("word")["vector"].combine_chunks().flatten().to_numpy()
    return blocks.pack_row(
        blocks.get_block_id(rows), vectors=vectors.reshape(rows.num_rows, -1).T
    )


def _make_multiply_fn(dimensions: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def multiply_tile(vector_blocks: pa.Table, tile: pa.Table) -> pa.Table:
        vectors = {
            group: unpack_arrays([packed], float).reshape(dimensions, -1)
            for group, packed in zip(
                vector_blocks["own"].to_pylist(), vector_blocks["vectors"], strict=True
            )
        }
        sums = {
            group: np.zeros_like(group_vectors)
            for group, group_vectors in vectors.items()
        }
        group_pairs = zip(
            tile["low"].to_pylist(), tile["high"].to_pylist(), strict=True
        )
        for (low, high), position in sorted(
            (pair, i) for i, pair in enumerate(group_pairs)
        ):
            block = tile.slice(position, 1)
            rows, columns = (
                unpack_arrays(block[name], np.int32).astype(int)
                for name in ("rows", "columns")
            )
            entries = unpack_arrays(block["entries"], float)
            for (dst_group, dst_idx), (src_group, src_idx) in permutations(
                [(low, rows), (high, columns)]
            ):
                for total, values in zip(
                    sums[dst_group], vectors[src_group], strict=True
                ):
                    total += np.bincount(dst_idx, entries * values[src_idx], len(total))
        packed = pa.array([total.tobytes() for total in sums.values()], pa.binary())
        return pa.table({"block": pa.array(list(sums), pa.int32()), "vectors": packed})

    return multiply_tile


def _make_add_fn(dimensions: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def add_partial_sums(partial_sums: pa.Table, words: pa.Table) -> pa.Table:
        total = np.zeros(dimensions * words.num_rows)
        for packed in partial_sums["vectors"]:
            total += unpack_arrays([packed], float)
        offsets = np.arange(words.num_rows + 1, dtype=np.int32) * dimensions
        vectors = pa.ListArray.from_arrays(
            offsets, total.reshape(dimensions, -1).T.ravel()
        )
        return pa.table({"word": words.sort_by("word")["word"], "vector": vectors})

    return add_partial_sums
