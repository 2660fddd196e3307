"""Encode and parse WARC records (ISO 28500), stored uncompressed or as one gzip member each."""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Callable, Iterator, Mapping
from typing import NamedTuple

# Magic bytes of a plain record and of a gzip member, and the terminator of a header or block.
PLAIN_MAGIC = b"WARC/1."
GZIP_MAGIC = b"\x1f\x8b\x08"
BLANK_LINE = b"\r\n\r\n"

# read(offset, count) returns up to count bytes starting at offset.
RangeReader = Callable[[int, int], bytes]

_GZIP_WBITS = 16 + zlib.MAX_WBITS
_VERSION_PATTERN = re.compile(rb"WARC/1\.\d+\r\n")
_CONTENT_LENGTH_PATTERN = re.compile(
    rb"\r\ncontent-length:[ \t]*(\d{1,18})[ \t]*\r\n", re.IGNORECASE
)
_CONTINUATION_PATTERN = re.compile(r"\r\n[ \t]+")


class Record(NamedTuple):
    """A WARC record's headers, keyed by lowercase name, and its content block."""

    headers: dict[str, str]
    block: bytes

    @property
    def payload(self) -> bytes:
        """The raw body if the block is an HTTP message, otherwise the whole block."""
        is_http = (
            self.headers.get("content-type", "").lower().startswith("application/http")
        )
        return self.block.partition(BLANK_LINE)[2] if is_http else self.block


def digest(payload: bytes) -> str:
    """Return the Base32-encoded SHA-1 digest conventionally used in WARC files."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def encode(headers: Mapping[str, object], block: bytes, gzipped: bool) -> bytes:
    """Serialize a record, omitting headers whose value is ``None``."""
    fields = {**headers, "Content-Length": len(block)}
    lines = (f"{name}: {value}" for name, value in fields.items() if value is not None)
    record = BLANK_LINE.join(["\r\n".join(["WARC/1.1", *lines]).encode(), block, b""])
    if not gzipped:
        return record
    compressor = zlib.compressobj(1, wbits=_GZIP_WBITS)
    return compressor.compress(record) + compressor.flush()


def decode(data: bytes) -> Record:
    """Parse exactly one record, whose boundaries ``find_next_record_offset`` has validated."""
    uncompressed = (
        zlib.decompress(data, _GZIP_WBITS) if data.startswith(GZIP_MAGIC) else data
    )
    head, _, rest = uncompressed.partition(BLANK_LINE)
    lines = _CONTINUATION_PATTERN.sub(" ", head.decode(errors="replace")).split("\r\n")[
        1:
    ]
    fields = (line.partition(":") for line in lines)
    headers = {name.strip().lower(): value.strip() for name, _, value in fields}
    return Record(headers, rest[: -len(BLANK_LINE)])


def find_next_record_offset(
    read: RangeReader, offset: int, gzipped: bool
) -> int | None:
    """Return the next record's offset, or ``None`` if no well-formed record starts at ``offset``."""
    if gzipped:
        try:
            return _find_gzip_member_end(read, offset)
        except zlib.error:
            return None
    head = read(offset, 1 << 11)
    if not _VERSION_PATTERN.match(head):
        return None
    while _is_partial_header(head) and (chunk := read(offset + len(head), len(head))):
        head += chunk
    size = _parse_record_length(head)
    is_terminated = (
        size and read(offset + size - len(BLANK_LINE), len(BLANK_LINE)) == BLANK_LINE
    )
    return offset + size if is_terminated else None


def _is_partial_header(prefix: bytes, searched: int = 0) -> bool:
    """Return whether ``prefix`` could be a header whose terminator has not been read yet.

    The first ``searched`` bytes are already known not to contain the terminator.
    """
    is_unterminated = prefix.find(BLANK_LINE, max(searched - len(BLANK_LINE), 0)) < 0
    return is_unterminated and PLAIN_MAGIC.startswith(prefix[: len(PLAIN_MAGIC)])


def _parse_record_length(prefix: bytes) -> int | None:
    """Return the total record length from the header in ``prefix``, or ``None`` if it is invalid."""
    if (
        not _VERSION_PATTERN.match(prefix)
        or (header_end := prefix.find(BLANK_LINE)) < 0
    ):
        return None
    length_match = _CONTENT_LENGTH_PATTERN.search(prefix, 0, header_end + 2)
    return (
        header_end + int(length_match[1]) + 2 * len(BLANK_LINE)
        if length_match
        else None
    )


def _find_gzip_member_end(read: RangeReader, offset: int) -> int | None:
    """Decompress a gzip member in chunks and return its end offset if it holds exactly one record."""
    decompressor = zlib.decompressobj(_GZIP_WBITS)
    head = bytearray()
    tail = b""
    size = 0
    in_header = True
    while not decompressor.eof and (compressed := read(offset, 1 << 13)):
        chunk = decompressor.decompress(compressed)
        offset = offset + len(compressed)
        size = size + len(chunk)
        if in_header:
            head += chunk
            in_header = _is_partial_header(head, searched=len(head) - len(chunk))
        tail = (tail + chunk[-len(BLANK_LINE) :])[-len(BLANK_LINE) :]
    is_valid = (
        decompressor.eof and _parse_record_length(head) == size and tail == BLANK_LINE
    )
    return offset - len(decompressor.unused_data) if is_valid else None


def find_magic_offsets(data: bytes, gzipped: bool) -> Iterator[int]:
    """Return the offsets of all magic byte sequences that could start a record."""
    magic = GZIP_MAGIC if gzipped else PLAIN_MAGIC
    return (match.start() for match in re.finditer(re.escape(magic), data))
