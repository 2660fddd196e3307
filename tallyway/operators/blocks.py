"""Block-partitioned tables of packed arrays, for iterative algorithms over large datasets.

Keys are hash-partitioned into numbered blocks. Static data is packed and cached once per
``block``, and the data that one block sends to another is shuffled as a single row.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A message holds one array, or several equal-length arrays of 64-bit values.
MESSAGE_SCHEMA = "block int, kind string, numbers binary"
Message = tuple[int, str, np.ndarray]
PARCEL_SCHEMA = "block int, parcel binary"
# An address is encoded as block ID * INDEX_RANGE + index within the block.
INDEX_RANGE = 2**32


@dataclass(frozen=True)
class BlockLayout:
    """Cached rows partitioned by ``block``."""

    rows: DataFrame
    tasks: int

    def meet(
        self,
        messages: DataFrame,
        func: Callable[[pa.Table, pa.Table], pa.Table],
        schema: str | StructType = MESSAGE_SCHEMA,
    ) -> DataFrame:
        """Cogroup ``messages`` with the cached rows by block and apply ``func`` to each pair."""
        cogrouped = group_by_block(messages, self.tasks).cogroup(
            self.rows.groupBy("block")
        )
        return cogrouped.applyInArrow(lambda rows, cached: func(rows, cached), schema)

    def select(self, *columns: str) -> BlockLayout:
        """Return the same layout projected to ``block`` and the given columns."""
        return BlockLayout(self.rows.select("block", *columns), self.tasks)


@contextmanager
def laid_out(rows: DataFrame, tasks: int) -> Iterator[BlockLayout]:
    """Partition rows by ``block`` and cache them until the context exits."""
    cached = (
        rows.repartitionById(tasks, "block").sortWithinPartitions("block").persist()
    )
    try:
        cached.count()
        yield BlockLayout(cached, tasks)
    finally:
        cached.unpersist()


def choose_block_count(rows: DataFrame, min_blocks: float) -> int:
    """Round ``min_blocks`` up to a positive multiple of the default parallelism."""
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return cores * max(1, math.ceil(min_blocks / cores))


def block_id_for(key: Column | str, n_blocks: int) -> Column:
    """Map a hash or other uniformly distributed integer to a block ID."""
    return F.pmod(key, F.lit(n_blocks)).cast("int")


def group_by_block(rows: DataFrame, tasks: int) -> GroupedData:
    """Group rows by block, assigning blocks to partitions round-robin."""
    return rows.repartitionById(tasks, "block").groupBy("block")


def pack_row(block: int, **fields: np.ndarray | pa.Array | float) -> pa.Table:
    """Build a single-row table, storing NumPy arrays as bytes and Arrow arrays as lists."""
    columns = {"block": pa.array([block], pa.int32())}
    for name, value in fields.items():
        if isinstance(value, pa.Array):
            columns[name] = pa.ListArray.from_arrays([0, len(value)], value)
        else:
            columns[name] = [
                value.tobytes() if isinstance(value, np.ndarray) else value
            ]
    return pa.table(columns)


def unpack_arrays(
    column: Iterable[pa.BinaryScalar], dtype: type = np.int64
) -> np.ndarray:
    """Decode and concatenate the arrays in a binary column. The result may be read-only."""
    arrays = [np.frombuffer(packed.as_buffer(), dtype) for packed in column]
    return (
        arrays[0] if len(arrays) == 1 else np.concatenate([np.empty(0, dtype), *arrays])
    )


def get_block_id(rows: pa.Table) -> int:
    """Return the block ID of rows that all belong to the same block."""
    return rows["block"][0].as_py()


def pack_messages(*messages: Message) -> pa.Table:
    """Serialize ``(block, kind, array)`` messages as rows, skipping empty arrays."""
    rows = [
        {"block": b, "kind": k, "numbers": arr.tobytes()}
        for b, k, arr in messages
        if arr.size
    ]
    schema = pa.schema(
        {"block": pa.int32(), "kind": pa.string(), "numbers": pa.binary()}
    )
    return pa.Table.from_pylist(rows, schema)


def build_messages(
    kind: str, block_ids: np.ndarray, *arrays: np.ndarray
) -> list[Message]:
    """Group the array values by destination block and build one message per block."""
    order = np.argsort(block_ids, kind="stable")
    block_ids, payload = block_ids[order], np.stack([array[order] for array in arrays])
    return [
        (int(block_ids[run.start]), kind, payload[:, run])
        for run in run_slices(block_ids)
    ]


def filter_by_kind(rows: pa.Table, kind: str) -> list[pa.BinaryScalar]:
    """Return the packed payloads of the messages of the given kind."""
    kinds = rows["kind"].to_pylist()
    return [
        packed for k, packed in zip(kinds, rows["numbers"], strict=True) if k == kind
    ]


def unpack_messages(rows: pa.Table, kind: str, n_arrays: int) -> np.ndarray:
    """Decode all messages of the given kind and concatenate their corresponding arrays."""
    parts = (
        unpack_arrays([packed]).reshape(n_arrays, -1)
        for packed in filter_by_kind(rows, kind)
    )
    return np.hstack([np.empty((n_arrays, 0), np.int64), *parts])


def rebatch(batches: Iterable[pa.RecordBatch], size: int) -> Iterator[pa.Table]:
    """Combine record batches into tables of roughly ``size`` rows."""
    buffer, n_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        n_rows += batch.num_rows
        if n_rows >= size:
            yield pa.Table.from_batches(buffer)
            buffer, n_rows = [], 0
    if n_rows:
        yield pa.Table.from_batches(buffer)


def serialize_tables(tables_by_block: Mapping[int, pa.Table]) -> pa.RecordBatch:
    """Serialize each block's table into one row as a compressed Arrow IPC stream."""
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    payloads = []
    for table in tables_by_block.values():
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, table.schema, options=options) as writer:
            writer.write_table(table)
        payloads.append(sink.getvalue().to_pybytes())
    columns = [
        pa.array(list(tables_by_block), pa.int32()),
        pa.array(payloads, pa.binary()),
    ]
    return pa.record_batch(columns, ["block", "parcel"])


def deserialize_tables(column: Iterable[pa.BinaryScalar]) -> list[pa.Table]:
    """Deserialize a binary column of Arrow IPC streams into tables."""
    options = pa.ipc.IpcReadOptions(use_threads=False)
    return [
        pa.ipc.open_stream(packed.as_buffer(), options=options).read_all()
        for packed in column
    ]


def ranked(values: pa.ChunkedArray) -> tuple[pa.Array, np.ndarray]:
    """Return the distinct values in Spark's sort order and each value's 0-based dense rank."""
    encoded = values.combine_chunks().dictionary_encode(null_encoding="encode")
    order = pc.sort_indices(encoded.dictionary)
    return (
        encoded.dictionary.take(order),
        np.argsort(order.to_numpy())[encoded.indices.to_numpy()],
    )


def find_runs(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of equal keys."""
    starts = np.flatnonzero(np.append(len(keys) > 0, keys[1:] != keys[:-1]))
    return starts, np.diff(starts, append=len(keys))


def run_slices(keys: np.ndarray) -> list[slice]:
    """Return a slice for each run of equal keys."""
    return [slice(*bounds) for bounds in pairwise([*find_runs(keys)[0], len(keys)])]


def split_on_key_boundaries(keys: np.ndarray, size: int) -> list[slice]:
    """Split sorted keys into slices of roughly ``size``, keeping equal keys together."""
    starts = np.unique(np.searchsorted(keys, keys[::size]))
    return [slice(*bounds) for bounds in pairwise([*starts, len(keys)])]


def split_by_size(lengths: np.ndarray, size: int) -> list[slice]:
    """Split ``lengths`` into slices that each sum to roughly ``size``."""
    return run_slices((np.cumsum(lengths) - lengths) // size)


def expand_ranges(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand half-open ranges, returning the range ID and value of every element."""
    lengths = ends - starts
    range_ids = np.repeat(np.arange(len(starts)), lengths)
    return range_ids, (ends - np.cumsum(lengths))[range_ids] + np.arange(len(range_ids))


def matches(keys: np.ndarray, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Inner-join ``queries`` with the sorted ``keys``, returning the matching indices in each."""
    return expand_ranges(
        np.searchsorted(keys, queries), np.searchsorted(keys, queries, "right")
    )


def sum_by_key(keys: np.ndarray, *values: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return the sorted distinct keys, followed by the per-key sums of each array in ``values``."""
    order = np.argsort(keys)
    keys = keys[order]
    starts, _ = find_runs(keys)
    return keys[starts], *(np.add.reduceat(array[order], starts) for array in values)


def argmin_by_key(keys: np.ndarray, *ranks: np.ndarray) -> np.ndarray:
    """Return the index of the lexicographic minimum of ``ranks`` for each key, in key order."""
    indices = np.argsort(keys, kind="stable")
    for rank in ranks:
        (starts, lengths), values = find_runs(keys[indices]), rank[indices]
        indices = indices[
            values == np.repeat(np.minimum.reduceat(values, starts), lengths)
        ]
    return indices[find_runs(keys[indices])[0]]
