"""Pack token ids into fixed-length sequences using best-fit decreasing (Ding et al., 2024).

Documents are partitioned and sorted by a seeded hash, so the output is independent of the input
partitioning and the machine. Each task tokenizes one partition and packs it in blocks of about
``BLOCK_TOKENS``. It writes one NumPy ``.npz`` part file, with these arrays for blocks 0, 1, ...:

- ``<block>/input_ids``: one sequence per row, padded with the EOS id; 16-bit if the ids fit.
- ``<block>/position_ids``: same shape, restarting at 0 in every segment; 0 in the padding.
- ``<block>/segments``: one record per segment, sorted by row, with its ``sequence``, ``end`` (the
  cumulative length), ``doc_id``, ``has_id`` and the ``offset`` of its first token in the document.
"""

from __future__ import annotations

import math
import zipfile
from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyway.llm.rows import (
    Batches,
    select_contents,
    slice_batches,
    map_batches,
    tuples,
)
from tallyway.llm.task_files import list_input_files, open_file, write_parts
from tallyway.llm.tokenizer import Tokenizer, load_tokenizer

# Target bytes of text per partition. Once MAX_PARTS is reached, partitions grow in size instead.
PART_BYTES, MAX_PARTS = 16 << 20, 1 << 16
# Tokens per packing block. Bounds task memory, and wastes less than one sequence per block.
BLOCK_TOKENS = 1 << 23
# Tokens per output batch when reading sequences.
BATCH_TOKENS = 1 << 20

TokenizedDocument = tuple[int | None, np.ndarray]

_SEGMENT = np.dtype(
    [
        ("sequence", "<i4"),
        ("end", "<i4"),
        ("doc_id", "<i8"),
        ("has_id", "?"),
        ("offset", "<i8"),
    ]
)
_SEQUENCES = pa.schema(
    [
        ("part", pa.string()),
        ("sequence", pa.int64()),
        ("n_tokens", pa.int32()),
        ("id_bytes", pa.int32()),
        ("input_ids", pa.binary()),
        ("position_ids", pa.binary()),
        ("cu_seqlens", pa.list_(pa.int32())),
        ("doc_ids", pa.list_(pa.int64())),
        ("doc_offsets", pa.list_(pa.int64())),
    ]
)


def write_packed_sequences(
    docs: DataFrame, folder: str, vocabulary: str, length: int = 2048, seed: int = 0
) -> int:
    """Write the documents as packed sequences of ``length`` tokens and return the sequence count.

    ``vocabulary`` is the local path of a tokenizer file. Every document ends with the EOS id, which
    is the only token of a null or empty document. A document that fits in one sequence is never
    split. Longer ones are split into full sequences and a remainder, without truncation. All rows
    are packed, including duplicates and rows without an id; other columns are ignored. ``seed``
    determines which documents are packed together, breaks ties between those of equal length, and
    shuffles the sequences within each block.
    """
    if length < 1:
        raise ValueError("length must be positive")
    vocab_path = Path(vocabulary)
    vocab_broadcast = docs.sparkSession.sparkContext.broadcast(
        (vocab_path.suffix, vocab_path.read_bytes())
    )
    texts = select_contents(docs).drop("revision")
    total_bytes = texts.agg(F.sum(F.length("content") + 1)).first()[0] or 1
    num_partitions = min(math.ceil(total_bytes / PART_BYTES), MAX_PARTS)
    hashed = texts.withColumn("draw", F.xxhash64(F.lit(seed), "doc_id", "content"))
    partitioned = hashed.repartitionById(
        num_partitions, F.pmod("draw", F.lit(num_partitions)).cast("int")
    )
    sorted_df = partitioned.sortWithinPartitions("draw", "doc_id", "content").drop(
        "draw"
    )
    return write_parts(
        sorted_df, folder, ".npz", partial(_write, vocab_broadcast, length, seed)
    )


def read_packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Read the output of ``write_packed_sequences``, one row per sequence, numbered per ``part``.

    ``input_ids`` and ``position_ids`` hold little-endian integers of ``id_bytes`` bytes each, of
    which ``n_tokens`` are not padding. ``cu_seqlens`` holds 0 followed by each segment's end.
    ``doc_ids`` and ``doc_offsets`` give each segment's document and its token offset within it.
    """
    part_files = list_input_files(spark, folder, "*.npz").select("file")
    return map_batches(
        part_files.repartition(max(part_files.count(), 1)),
        _read_packed_files,
        _SEQUENCES,
    )


def best_fit_decreasing(sizes: Sequence[int], capacity: int) -> list[int]:
    """Return each item's bin index, placing items largest first in the fullest bin that fits."""
    capacity_tree = _CapacitySegmentTree(capacity)
    bins_by_free_space = defaultdict(list)
    bins, num_bins = [0] * len(sizes), 0
    for item in sorted(range(len(sizes)), key=sizes.__getitem__, reverse=True):
        if free_space := capacity_tree.least_from(sizes[item]):
            bins[item] = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                capacity_tree.set(free_space, False)
        else:
            bins[item], free_space, num_bins = num_bins, capacity, num_bins + 1
        if remaining := free_space - sizes[item]:
            bins_by_free_space[remaining].append(bins[item])
            capacity_tree.set(remaining, True)
    return bins


class _CapacitySegmentTree:
    """A max segment tree over the remaining capacities of open bins."""

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.largest = [0] * (2 * self.leaves)

    def set(self, free_space: int, available: bool) -> None:
        node = self.leaves + free_space
        self.largest[node] = free_space if available else 0
        while node := node // 2:
            self.largest[node] = max(self.largest[2 * node], self.largest[2 * node + 1])

    def least_from(self, size: int) -> int:
        """Return the smallest available capacity of at least ``size``, or 0 if there is none."""
        if self.largest[node := 1] < size:
            return 0
        while node < self.leaves:
            node = 2 * node + (self.largest[2 * node] < size)
        return node - self.leaves


def _write(
    vocabulary: Broadcast,
    length: int,
    seed: int,
    batches: Batches,
    stream: pa.NativeFile,
) -> int:
    rng = np.random.default_rng([seed % 2**64, TaskContext.get().partitionId()])
    tokenizer = load_tokenizer(*vocabulary.value)
    num_sequences = 0
    dtype = np.dtype("<u2" if max(tokenizer.size, length) <= 1 << 16 else "<u4")
    with zipfile.ZipFile(stream, "w", zipfile.ZIP_DEFLATED, compresslevel=1) as archive:
        for block_index, block in enumerate(_blocks(batches, tokenizer, dtype)):
            arrays = _pack_block(block, length, tokenizer.end_id, rng)
            num_sequences += len(arrays["input_ids"])
            for name, array in arrays.items():
                # Token ids compress poorly, so store them uncompressed.
                member = f"{block_index}/{name}.npy"
                entry = zipfile.ZipInfo(member) if name == "input_ids" else member
                with archive.open(entry, "w", force_zip64=True) as file:
                    np.save(file, array)
    return num_sequences


def _blocks(
    batches: Batches, tokenizer: Tokenizer, dtype: np.dtype
) -> Iterator[list[TokenizedDocument]]:
    block, num_tokens = [], 0
    for batch in slice_batches(batches, "content", 2 << 20):
        for doc_id, content in tuples(batch):
            encoded = tokenizer.encode(content.decode(errors="replace"))
            ids = np.full(len(encoded) + 1, tokenizer.end_id, dtype)
            ids[:-1] = encoded
            block.append((doc_id, ids))
            num_tokens += len(ids)
            if num_tokens >= BLOCK_TOKENS or len(block) >= BLOCK_TOKENS // 32:
                yield block
                block, num_tokens = [], 0
    if block:
        yield block


def _pack_block(
    block: list[TokenizedDocument], length: int, pad_id: int, rng: np.random.Generator
) -> dict[str, np.ndarray]:
    chunks = [
        (doc_id, offset, ids[offset : offset + length])
        for doc_id, ids in block
        for offset in range(0, len(ids), length)
    ]
    bins = best_fit_decreasing([len(ids) for _, _, ids in chunks], length)
    rows = rng.permutation(max(bins) + 1)[bins].tolist()
    input_ids = np.full((max(rows) + 1, length), pad_id, block[0][1].dtype)
    position_ids = np.zeros_like(input_ids)
    positions = np.arange(length, dtype=input_ids.dtype)
    row_lengths, segments = [0] * len(input_ids), []
    for row, (doc_id, offset, ids) in zip(rows, chunks, strict=True):
        start, row_lengths[row] = row_lengths[row], row_lengths[row] + len(ids)
        input_ids[row, start : row_lengths[row]] = ids
        position_ids[row, start : row_lengths[row]] = positions[: len(ids)]
        segments.append(
            (row, row_lengths[row], doc_id or 0, doc_id is not None, offset)
        )
    return {
        "input_ids": input_ids,
        "position_ids": position_ids,
        "segments": np.array(sorted(segments), _SEGMENT),
    }


def _read_packed_files(batches: Batches) -> Batches:
    for (file,) in (row for batch in batches for row in tuples(batch)):
        with open_file(file) as source, np.load(source) as arrays:
            sequence_offset = 0
            for block in dict.fromkeys(name.partition("/")[0] for name in arrays):
                ids, positions = (
                    arrays[f"{block}/input_ids"],
                    arrays[f"{block}/position_ids"],
                )
                rows = _build_sequence_batch(
                    file, sequence_offset, ids, positions, arrays[f"{block}/segments"]
                )
                batch_size = max(1, BATCH_TOKENS // ids.shape[1])
                yield from (
                    rows.slice(start, batch_size)
                    for start in range(0, len(ids), batch_size)
                )
                sequence_offset += len(ids)


def _build_sequence_batch(
    file: str,
    earlier: int,
    ids: np.ndarray,
    positions: np.ndarray,
    segments: np.ndarray,
) -> pa.RecordBatch:
    count = len(ids)
    list_offsets = np.searchsorted(segments["sequence"], np.arange(count + 1)).astype(
        np.int32
    )
    cu_seqlens = np.insert(segments["end"], list_offsets[:-1], 0)
    doc_ids = pa.array(segments["doc_id"].copy(), mask=~segments["has_id"])
    columns = [
        pa.repeat(file.rpartition("/")[2], count),
        np.arange(earlier, earlier + count),
        segments["end"][list_offsets[1:] - 1],
        np.full(count, ids.itemsize, np.int32),
        _to_binary_array(ids),
        _to_binary_array(positions),
        pa.ListArray.from_arrays(
            list_offsets + np.arange(count + 1, dtype=np.int32), cu_seqlens
        ),
        pa.ListArray.from_arrays(list_offsets, doc_ids),
        pa.ListArray.from_arrays(list_offsets, segments["offset"].copy()),
    ]
    return pa.record_batch(columns, schema=_SEQUENCES)


def _to_binary_array(matrix: np.ndarray) -> pa.Array:
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix[0].nbytes
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(matrix)]
    return pa.Array.from_buffers(pa.binary(), len(matrix), buffers)
