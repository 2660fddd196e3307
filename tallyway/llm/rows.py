"""Helpers for processing documents in Arrow batches and joining the results back to them."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

Batches = Iterator[pa.RecordBatch]

# The revision is a hash of the text. It distinguishes rows with the same id but different text.
IDENTITY_COLUMNS = ["doc_id", "revision"]
IDENTITY_FIELDS = [("doc_id", pa.int64()), ("revision", pa.int32())]
# Maximum number of 64-bit rows in the bitmap of labelled ids, which bounds its broadcast size.
BITMAP_ROWS = 1 << 20


def utf8(column: str = "text") -> Column:
    """Return a text column as UTF-8 bytes, treating null as empty."""
    return F.coalesce(F.col(column).cast("string").cast("binary"), F.lit(b""))


def wrap_row(df: DataFrame, **columns: Column) -> DataFrame:
    """Nest all columns in a ``row`` struct to avoid name collisions, and add ``columns``."""
    return df.select(F.struct("*").alias("row"), *_alias_columns(columns))


def unwrap_row(wrapped: DataFrame, **columns: Column) -> DataFrame:
    """Undo ``wrap_row`` and add ``columns``, replacing existing columns of the same name."""
    row_fields = wrapped.schema["row"].dataType.names
    names = [*row_fields, *columns]
    lower_fields = [name.lower() for name in row_fields]
    positions = [
        names.index(n, len(row_fields)) if n in columns else i
        for i, n in enumerate(lower_fields)
    ]
    # Select by position, because Spark can't distinguish names that differ only in case.
    flattened = wrapped.select("row.*", *columns.values()).toDF(
        *map(str, range(len(names)))
    )
    output_positions = dict.fromkeys([*positions, *range(len(row_fields), len(names))])
    return flattened.select(
        *(F.col(str(pos)).alias(names[pos]) for pos in output_positions)
    )


def wrap_with_identity(docs: DataFrame) -> DataFrame:
    """Apply ``wrap_row`` and add each row's ``IDENTITY_COLUMNS``."""
    return wrap_row(docs, **_identity_columns())


def select_contents(docs: DataFrame) -> DataFrame:
    """Select ``(doc_id, revision, content)``, where ``content`` is the text as UTF-8 bytes."""
    return docs.select(*_alias_columns({**_identity_columns(), "content": utf8()}))


def join_labels(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Inner join on ``doc_id``, using a bitmap to drop most unlabelled rows before the shuffle."""
    word_index = F.expr(f"pmod(xxhash64(bigint(doc_id)) >> 6, {BITMAP_ROWS})")
    bit_mask = F.expr("shiftleft(1L, int(xxhash64(bigint(doc_id)) & 63))")
    bitmap = labels.groupBy(word_index.alias("place")).agg(
        F.bit_or(bit_mask).alias("bits")
    )
    with_bitmap = wrap_row(docs, place=word_index, bit=bit_mask).join(
        F.broadcast(bitmap), "place"
    )
    return unwrap_row(with_bitmap.where("bits & bit != 0")).join(
        labels.hint("merge"), "doc_id"
    )


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: pa.Schema
) -> DataFrame:
    """Call ``mapInArrow`` with the output schema given as an Arrow schema."""
    return df.mapInArrow(func, from_arrow_schema(schema))


def slice_batches(batches: Batches, column: str, size: int) -> Batches:
    """Split batches at row boundaries into slices with about ``size`` bytes of ``column``."""
    for batch in batches:
        end_offsets = np.cumsum(
            pc.binary_length(batch[column]).to_numpy(), dtype=np.int64
        )
        for start, end in iter_runs(end_offsets // size):
            yield batch.slice(start, end - start)


def iter_groups(batches: Batches, *keys: str) -> Iterator[pa.Table]:
    """Yield a table for each run of consecutive rows with equal integer ``keys`` columns."""
    runs = (
        batch.slice(start, end - start)
        for batch in batches
        for start, end in iter_runs(*(batch[key].to_numpy() for key in keys))
    )
    for _, group in groupby(runs, lambda run: [run[key][0] for key in keys]):
        yield pa.Table.from_batches(group)


def tuples(batch: pa.RecordBatch | pa.Table) -> Iterator[tuple]:
    """Iterate over the rows of a batch as tuples."""
    return zip(*(column.to_pylist() for column in batch.columns), strict=True)


def rows_to_batch(rows: Iterable[tuple], schema: pa.Schema) -> pa.RecordBatch:
    """Convert row tuples to an Arrow record batch."""
    columns = list(zip(*rows, strict=True)) or [()] * len(schema)
    return pa.record_batch(list(map(pa.array, columns, schema.types)), schema=schema)


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the indices where any column differs from its previous value, including index 0."""
    is_start = np.arange(len(columns[0])) == 0
    for column in columns:
        is_start[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(is_start)


def iter_runs(*columns: np.ndarray) -> Iterator[tuple[int, int]]:
    """Iterate over the ``(start, end)`` bounds of each run in which all columns are constant."""
    bounds = [*find_run_starts(*columns).tolist(), len(columns[0])]
    return zip(bounds, bounds[1:], strict=False)


def expand_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + count)`` for each pair of ``starts`` and ``counts``."""
    return np.arange(counts.sum()) + np.repeat(
        starts - (np.cumsum(counts) - counts), counts
    )


def stable_argsort(keys: np.ndarray) -> np.ndarray:
    """Return a stable ``argsort`` of integers, using 16-bit radix passes where NumPy is fastest."""
    if not len(keys) or keys.itemsize <= 2:
        return keys.argsort(kind="stable")
    keys = keys - keys.min()
    order = keys.astype(np.uint16).argsort(kind="stable")
    for shift in range(16, int(keys.max()).bit_length(), 16):
        order = order[
            (keys >> shift).astype(np.uint16).take(order).argsort(kind="stable")
        ]
    return order


def _identity_columns() -> dict[str, Column]:
    return {"doc_id": F.col("doc_id").cast("long"), "revision": F.hash(utf8())}


def _alias_columns(columns: dict[str, Column]) -> list[Column]:
    return [column.alias(name) for name, column in columns.items()]
