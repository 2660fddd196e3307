"""Shuffle large numbers of small records by batching them into compressed blocks.

Each task writes to at most ``FAN_OUT`` partitions. With more buckets than that, the shuffle runs in
two stages: first to an intermediate partition for the record's bucket group, then to its final
bucket. This keeps blocks large and the per-record cost roughly independent of the bucket count.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from tallyway.llm.rows import (
    Batches,
    rows_to_batch,
    map_batches,
    iter_runs,
    stable_argsort,
    tuples,
)

FAN_OUT = 512
MAX_BUCKETS = FAN_OUT**2
# Number of records a task buffers before splitting them into blocks.
LOAD_RECORDS = 1 << 18

_PARCELS = pa.schema(
    [("receiver", pa.int32()), ("records", pa.int32()), ("data", pa.binary())]
)


def shuffle_records(
    rows: DataFrame,
    send: Callable[[Batches], Iterable[np.ndarray]],
    dtype: np.dtype,
    num_buckets: int,
) -> DataFrame:
    """Shuffle the records emitted by ``send`` as compressed blocks, one partition per bucket."""
    span = math.ceil(num_buckets / FAN_OUT)
    blocks = map_batches(rows, partial(_serialize_partition, send, span), _PARCELS)
    if span > 1:
        intermediate = blocks.repartitionById(
            math.ceil(num_buckets / span) * span, "receiver"
        )
        blocks = map_batches(
            intermediate,
            partial(_serialize_partition, partial(unpack, dtype), 1),
            _PARCELS,
        )
    return blocks.repartitionById(num_buckets, "receiver")


def serialize_records(
    parts: Iterable[np.ndarray], span: int = 1, lane: int = 0
) -> Batches:
    """Serialize records into blocks per group of ``span`` buckets.

    Each block is routed to the partition at offset ``lane`` within its group. Records are
    byte-transposed, which lets them compress to about a third of their size.
    """
    for buffer in _buffer_parts(parts):
        record_bytes = np.concatenate([part.view(np.uint8) for part in buffer]).reshape(
            -1, buffer[0].itemsize
        )
        groups = np.concatenate([part["bucket"] for part in buffer]) // span
        groups = groups.take(order := stable_argsort(groups))
        blocks = (
            (
                int(groups[start]) * span + lane,
                end - start,
                _compress_rows(record_bytes, order[start:end]),
            )
            for start, end in iter_runs(groups)
        )
        yield rows_to_batch(blocks, _PARCELS)


def unpack(dtype: np.dtype, batches: Batches) -> Iterator[np.ndarray]:
    """Decompress each block and yield its records as an array."""
    for _, count, data in (block for batch in batches for block in tuples(batch)):
        columns = np.frombuffer(
            pa.decompress(data, count * dtype.itemsize, "zstd"), np.uint8
        )
        yield columns.reshape(-1, count).T.ravel().view(dtype)


def _serialize_partition(send: Callable, span: int, batches: Batches) -> Batches:
    return serialize_records(
        send(batches), span, TaskContext.get().partitionId() % span
    )


def _buffer_parts(parts: Iterable[np.ndarray]) -> Iterator[list[np.ndarray]]:
    buffer, count = [], 0
    for part in parts:
        buffer.append(part)
        if (count := count + len(part)) >= LOAD_RECORDS:
            yield buffer
            buffer, count = [], 0
    if count:
        yield buffer


def _compress_rows(record_bytes: np.ndarray, rows: np.ndarray) -> bytes:
    return pa.compress(record_bytes.take(rows, axis=0).T.copy(), "zstd", asbytes=True)
