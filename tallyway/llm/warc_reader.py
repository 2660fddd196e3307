"""Read WARC files in parallel byte ranges, with verified record boundaries.

A task can't tell from its range alone whether magic bytes start a record or occur inside a payload,
which may itself be an archive. Tasks therefore first emit every candidate offset together with the
offset of the next record. The real records are those reachable through this chain from the start of
the file. They are found by pointer jumping, locally within a range and with joins across ranges.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyway.llm.rows import (
    Batches,
    rows_to_batch,
    map_batches,
    tuples,
    unwrap_row,
    wrap_row,
)
from tallyway.llm.task_files import list_input_files, open_file
from tallyway.llm.warc_records import (
    GZIP_MAGIC,
    PLAIN_MAGIC,
    RangeReader,
    decode,
    digest,
    find_magic_offsets,
    find_next_record_offset,
)
from tallyway.operators.skew import lookup
from tallyway.sources import scratch

# Target size in bytes of each output batch of records.
BATCH_BYTES = 4 << 20

_RANGE_FIELDS = [
    ("file", pa.string()),
    ("length", pa.int64()),
    ("start", pa.int64()),
    ("end", pa.int64()),
]
_CANDIDATES_SCHEMA = pa.schema(
    [
        *_RANGE_FIELDS,
        *((name, pa.list_(pa.int64())) for name in ("offsets", "successors", "exits")),
    ]
)
_RECORDS_SCHEMA = pa.schema(
    [
        ("file", pa.string()),
        ("offset", pa.int64()),
        ("record_type", pa.string()),
        ("record_id", pa.string()),
        ("refers_to", pa.string()),
        ("url", pa.string()),
        ("headers", pa.map_(pa.string(), pa.string())),
        ("payload", pa.binary()),
        ("payload_digest", pa.string()),
        ("error", pa.string()),
    ]
)
_HEADER_FIELDS = "warc-type", "warc-record-id", "warc-refers-to", "warc-target-uri"


def read_archives(
    spark: SparkSession, path: str, range_bytes: int = 32 << 20, strict: bool = True
) -> DataFrame:
    """Read the plain or per-record gzipped WARC files at or under ``path``, one row per record.

    The columns are ``file``, ``offset``, ``record_type``, ``record_id``, ``refers_to``, ``url``,
    ``headers`` (keyed by lowercase name), ``payload``, the computed ``payload_digest`` and ``error``.

    A malformed record or a SHA-1 payload digest mismatch fails the read. If ``strict`` is false, it
    produces a row with an ``error`` instead, and the rest of the file after a malformed record is
    skipped. An empty file or directory produces no records.
    """
    ranges = list_input_files(spark, path).selectExpr(
        "file", "length", f"explode(sequence(0L, length - 1, {range_bytes})) as start"
    )
    ranges = ranges.withColumn("end", F.expr(f"least(start + {range_bytes}, length)"))
    # Fix the partition count, or Spark would coalesce these small rows, each a full task of work.
    num_partitions = max(ranges.count(), 1)
    scanned = map_batches(
        ranges.repartition(num_partitions), _scan_candidates, _CANDIDATES_SCHEMA
    )
    candidates = scratch.measure(
        scanned, crossings=F.max(F.expr(f"start div {range_bytes}"))
    )
    entry_offsets = (
        _find_entry_offsets(candidates.rows, candidates.totals["crossings"] or 0)
        .groupBy("file", F.expr(f"entry - entry % {range_bytes} as start"))
        .agg(F.min("entry").alias("entry"))
    )
    verified = candidates.rows.join(entry_offsets, ["file", "start"]).filter(
        "entry < end"
    )
    ranges_to_read = verified.select(*_CANDIDATES_SCHEMA.names[:-1], "entry")
    return map_batches(
        ranges_to_read.repartition(num_partitions),
        partial(_read_records, strict),
        _RECORDS_SCHEMA,
    )


def resolve_revisits(records: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add ``original``, a struct of ``columns`` from the referenced record, or else the row itself.

    The struct is null if the referenced record is missing from ``records``. The input is scanned
    several times, so materialize it first.
    """
    column_struct = F.struct(*columns)
    targets = records.filter("record_type != 'revisit'").groupBy(
        F.col("record_id").alias("target")
    )
    wrapped = wrap_row(
        records,
        target=F.col("refers_to"),
        own_id=F.col("record_id"),
        original=column_struct,
    )
    revisits = wrapped.filter("target is not null").drop("original")
    resolved = lookup(
        revisits,
        targets.agg(F.first(column_struct).alias("original")),
        ["target"],
        "left",
    )
    return unwrap_row(
        wrapped.filter("target is null").unionByName(resolved),
        original=F.col("original"),
    )


def _find_entry_offsets(candidates: DataFrame, max_crossings: int) -> DataFrame:
    """Return the ``(file, entry)`` offsets where the record chain enters a range, ends or breaks.

    A jump links a candidate to the first offset past its range. Each iteration follows one jump from
    every reached offset and then doubles the jumps, so n range crossings take log n iterations.
    """
    reached = candidates.filter("start = 0").selectExpr("file", "start as entry")
    jumps = candidates.selectExpr(
        "file", "inline(arrays_zip(offsets, exits)) as (entry, exit)"
    )
    # A chain can only enter a range at a jump target, so this filter leaves a few jumps per range.
    jump_targets = jumps.selectExpr("file", "exit as entry").union(reached).distinct()
    jumps = jumps.join(jump_targets, ["file", "entry"], "semi")
    for _ in range(max_crossings.bit_length()):
        jumps = scratch.save(jumps)
        newly_reached = reached.join(jumps, ["file", "entry"]).select("file", "exit")
        reached = scratch.save(reached.union(newly_reached))
        first_hop = jumps.toDF("file", "entry", "stop")
        second_hop = jumps.toDF("file", "stop", "exit")
        jumps = first_hop.join(second_hop, ["file", "stop"]).select(
            "file", "entry", "exit"
        )
    return reached


def _scan_candidates(batches: Batches) -> Batches:
    for file, length, start, end in (row for batch in batches for row in tuples(batch)):
        with _open_buffered_range(file, start, end + len(PLAIN_MAGIC)) as (data, read):
            gzipped = read(0, len(GZIP_MAGIC)) == GZIP_MAGIC
            magic_offsets = (
                start + pos
                for pos in find_magic_offsets(data, gzipped)
                if start + pos < end
            )
            links = [
                (pos, next_pos)
                for pos in magic_offsets
                if (next_pos := find_next_record_offset(read, pos, gzipped))
            ]
        offsets, successors = np.array(links, np.int64).reshape(-1, 2).T
        tail_indices = _successor_indices(offsets, successors)
        while not np.array_equal(
            next_indices := tail_indices[tail_indices], tail_indices
        ):
            tail_indices = next_indices
        row = file, length, start, end, offsets, successors, successors[tail_indices]
        yield rows_to_batch([row], _CANDIDATES_SCHEMA)


def _successor_indices(offsets: np.ndarray, successors: np.ndarray) -> np.ndarray:
    """Return the index of each candidate's successor, or its own index if that isn't a candidate."""
    indices = np.searchsorted(offsets, successors)
    return np.where(
        np.append(offsets, -1)[indices] == successors, indices, np.arange(len(offsets))
    )


def _read_records(strict: bool, batches: Batches) -> Batches:
    rows, buffered_bytes = [], 0
    for verified_range in (row for batch in batches for row in tuples(batch)):
        for row in _follow_record_chain(*verified_range):
            file, offset, *_, payload, _, error = row
            if error and strict:
                raise ValueError(f"{file}, byte {offset}: {error}")
            rows.append(row)
            buffered_bytes += len(payload or b"") + 1_000
            if buffered_bytes >= BATCH_BYTES:
                yield rows_to_batch(rows, _RECORDS_SCHEMA)
                rows, buffered_bytes = [], 0
    yield rows_to_batch(rows, _RECORDS_SCHEMA)


def _follow_record_chain(
    file: str,
    length: int,
    start: int,
    end: int,
    offsets: list,
    successors: list,
    entry_offset: int,
) -> Iterator[tuple]:
    """Yield the records in a range that are reachable from its entry offset."""
    links = np.array([offsets, successors], np.int64)
    jumps = _successor_indices(*links)
    reached = links[0] == entry_offset
    for _ in range(len(offsets).bit_length()):
        reached[jumps[reached]] = True
        jumps = jumps[jumps]
    next_offset = entry_offset
    with _open_buffered_range(file, start, end) as (_, read):
        for offset, next_offset in links.T[reached].tolist():
            record = decode(read(offset, next_offset - offset))
            headers, payload = record.headers, record.payload
            actual_digest = digest(payload)
            error = (
                "the payload has another digest"
                if _has_digest_mismatch(headers, actual_digest)
                else None
            )
            yield file, offset, *map(
                headers.get, _HEADER_FIELDS
            ), headers, payload, actual_digest, error
    if next_offset < end:
        yield file, next_offset, *[None] * (
            len(_RECORDS_SCHEMA) - 3
        ), "no well-formed record begins here"


def _has_digest_mismatch(headers: dict[str, str], actual_digest: str) -> bool:
    algorithm, _, expected_digest = headers.get("warc-payload-digest", "").partition(
        ":"
    )
    is_partial = "warc-truncated" in headers or "warc-segment-number" in headers
    is_comparable = (
        algorithm == "sha1"
        and len(expected_digest) == len(actual_digest)
        and not is_partial
    )
    return (
        is_comparable
        and headers.get("warc-type") != "revisit"
        and expected_digest.upper() != actual_digest
    )


@contextmanager
def _open_buffered_range(
    file: str, start: int, end: int
) -> Iterator[tuple[bytes, RangeReader]]:
    """Yield a range's buffered bytes and a reader that falls back to the file outside the buffer."""
    with open_file(file) as source:
        length = source.size()
        data = source.read_at(min(end, length) - start, start)

        def read(offset: int, count: int) -> bytes:
            count = min(count, length - offset)
            if start <= offset <= start + len(data) - count:
                return data[offset - start : offset - start + count]
            return source.read_at(count, offset) if count > 0 else b""

        yield data, read
