"""Executor-side byte-level file I/O for cases that Spark's readers and writers do not cover.

Uses Arrow file systems (local or mounted, HDFS, S3, Google Cloud Storage, Azure). This module is
pickled by value, so it does not need to be installed on executors.
"""

from __future__ import annotations

import codecs
import os
import re
import sys
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from typing import BinaryIO
from uuid import uuid4

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext, cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

Batches = Iterator[pa.RecordBatch]

# Number of bytes per read.
CHUNK_BYTES = 1 << 20

_LINE_BREAK = re.compile(rb"\r\n|\r|\n")


def resolve_uri(uri: str) -> tuple[FileSystem, str]:
    """Resolve a percent-encoded URI from Spark to an Arrow file system and path."""
    return FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))


def read_line_ranges(batches: Batches) -> Batches:
    """Yield ``(file_name, line)`` for the lines that start in each ``(uri, start, end)`` split.

    As in Spark's text reader, lines end at LF, CR or CRLF and a leading byte order mark is dropped.
    Compressed files (those with a ``codec``) are not splittable. Each row also includes the split's
    ``start`` byte offset and the line's ``number`` within the split.
    """
    for split in _iter_rows(batches):
        fs, path = resolve_uri(split["uri"])
        if split["codec"]:
            chunks = _read_decompressed_chunks(fs, path, split["codec"])
        else:
            chunks = _read_line_aligned_split(fs, path, split["start"], split["end"])
        lines_read = 0
        for chunk_index, text in enumerate(_align_chunks_to_lines(chunks)):
            if chunk_index == split["start"] == 0:
                text = text.removeprefix(codecs.BOM_UTF8)
            lines = pa.array(text.splitlines(), pa.binary())
            split_columns = {
                key: pa.repeat(split[key], len(lines)) for key in ("file_name", "start")
            }
            line_numbers = pa.array(
                range(lines_read, lines_read + len(lines)), pa.int64()
            )
            lines_read += len(lines)
            yield pa.record_batch(
                {**split_columns, "number": line_numbers, "line": lines}
            )


def write_text_part(folder_uri: str, batches: Batches) -> Batches:
    """Concatenate the partition's ``text`` values into a part file and yield its metadata."""
    name = f"part-{TaskContext.get().partitionId():06}"
    length = 0
    last_byte = b""
    with _open_atomic_output(f"{folder_uri}/{name}") as stream:
        for batch in batches:
            text = b"".join(batch["text"].to_pylist())
            stream.write(text)
            length, last_byte = length + len(text), text[-1:] or last_byte
    yield pa.record_batch(
        {"name": [name], "length": [length], "ends_line": [last_byte == b"\n"]}
    )


def copy_pieces(batches: Batches) -> Batches:
    """Concatenate byte ranges (``pieces``) into ``target``, as a new file or in place at ``offset``.

    Task retries are idempotent: they write the same bytes at the same offsets.
    """
    for block in _iter_rows(batches):
        is_new_file = block["offset"] is None
        with (
            _open_atomic_output(block["target"])
            if is_new_file
            else _at(block["target"], block["offset"])
        ) as out:
            for piece in block["pieces"]:
                fs, path = resolve_uri(piece["uri"])
                with fs.open_input_file(path) as source:
                    out.writelines(_chunks(source, piece["start"], piece["end"]))
        yield pa.record_batch({"target": [block["target"]]})


def _iter_rows(batches: Batches) -> Iterator[dict]:
    return (row for batch in batches for row in batch.to_pylist())


def _chunks(source: pa.NativeFile, start: int, end: int) -> Iterator[bytes]:
    for offset in range(start, end, CHUNK_BYTES):
        yield source.read_at(min(CHUNK_BYTES, end - offset), offset)


def _read_decompressed_chunks(fs: FileSystem, path: str, codec: str) -> Iterator[bytes]:
    with fs.open_input_stream(path, compression=codec) as stream:
        yield from iter(lambda: stream.read(CHUNK_BYTES), b"")


def _read_line_aligned_split(
    fs: FileSystem, path: str, start: int, end: int
) -> Iterator[bytes]:
    with fs.open_input_file(path) as source:
        if (aligned_start := _find_line_start(source, start, end)) < end:
            yield from _chunks(
                source, aligned_start, _find_line_start(source, end, source.size())
            )


def _find_line_start(source: pa.NativeFile, offset: int, limit: int) -> int:
    """Return the first line start at or after ``offset``, or at least ``limit`` if there is none."""
    if offset == 0:
        return 0
    for start in range(offset - 1, limit, CHUNK_BYTES):
        # Read one extra byte to detect a CRLF that spans the chunk boundary.
        data = source.read_at(min(CHUNK_BYTES + 1, source.size() - start), start)
        if (match := _LINE_BREAK.search(data)) and match.start() < CHUNK_BYTES:
            return start + match.end()
    return limit


def _align_chunks_to_lines(chunks: Iterable[bytes]) -> Iterator[bytes]:
    buffer = []
    for chunk in chunks:
        if boundary := max(chunk.rfind(b"\n"), chunk.rfind(b"\r", 0, -1)) + 1:
            yield b"".join([*buffer, chunk[:boundary]])
            buffer = []
        buffer.append(chunk[boundary:])
    yield b"".join(buffer)


@contextmanager
def _open_atomic_output(uri: str) -> Iterator[pa.NativeFile]:
    """Write to a temporary file and rename it on success, so a task retry replaces the whole file."""
    fs, path = resolve_uri(uri)
    temp_path = f"{path.rpartition('/')[0]}/.attempt-{uuid4().hex}"
    with fs.open_output_stream(temp_path, compression=None) as stream:
        yield stream
    fs.move(temp_path, path)


@contextmanager
def _at(uri: str, offset: int) -> Iterator[BinaryIO]:
    """Open a mounted file for writing at ``offset`` without truncating other tasks' output."""
    with open(
        os.open(resolve_uri(uri)[1], os.O_WRONLY | os.O_CREAT, 0o666), "wb"
    ) as file:
        file.seek(offset)
        yield file
