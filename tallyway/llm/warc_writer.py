"""Write pages as WARC files, deduplicating payloads with revisit records."""

from __future__ import annotations

import string
from datetime import datetime, timezone
from functools import partial
from itertools import chain
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid5

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyway.llm.rows import Batches, slice_batches, tuples, utf8
from tallyway.llm.task_files import write_parts
from tallyway.llm.warc_records import digest, encode
from tallyway.operators.skew import lookup

# Standard WARC profile for a revisit whose payload is identical to that of an earlier record.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# Extension header that stores the page id.
PAGE_FIELD = "Page-ID"

_HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"


def write_archives(
    pages: DataFrame,
    output_dir: str,
    min_revisit_bytes: int = 0,
    gzipped: bool = True,
    captured_at: datetime | None = None,
) -> int:
    """Write one record per ``(page_id, url, html)`` row and return the record count.

    The payload is the UTF-8 encoded HTML, or empty if that is null. Among pages with an identical
    payload of at least ``min_revisit_bytes``, the one with the lowest id is written as a
    ``response`` and the others as ``revisit`` records. A page with a null id is never a revisit
    target, and duplicate rows produce identical records. Whitespace and non-ASCII characters in URLs
    are percent-encoded, and a null URL becomes ``about:blank``. Other columns are ignored. Each task
    writes one file, and an empty DataFrame produces an empty directory.
    """
    rows = pages.select(F.col("page_id").cast("long"), utf8("url"), utf8("html"))
    rows = rows.toDF("page_id", "url", "payload").withColumn(
        "hash", F.sha2("payload", 256)
    )
    duplicates = (
        rows.filter(F.length("payload") >= min_revisit_bytes)
        .groupBy("hash")
        .agg(F.min("page_id").alias("first_id"), F.count("*").alias("copies"))
        .filter("copies > 1")
        .drop("copies")
    )
    output_rows = lookup(rows, duplicates, ["hash"], "left").select(
        *rows.columns, "first_id"
    )
    date = (
        f"{(captured_at or datetime.now()).astimezone(timezone.utc):%Y-%m-%dT%H:%M:%SZ}"
    )
    suffix = ".warc.gz" if gzipped else ".warc"
    return write_parts(output_rows, output_dir, suffix, partial(_write, date, gzipped))


def _write(date: str, gzipped: bool, batches: Batches, archive: pa.NativeFile) -> int:
    count = 0
    for row in chain.from_iterable(
        map(tuples, slice_batches(batches, "payload", 4 << 20))
    ):
        archive.write(encode(*_build_record(date, *row), gzipped))
        count += 1
    return count


def _build_record(
    date: str,
    page_id: int | None,
    url: bytes,
    payload: bytes,
    sha256: str,
    first_id: int | None,
) -> tuple[dict, bytes]:
    is_revisit = first_id not in (None, page_id)
    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _record_id(page_id, sha256),
        "WARC-Date": date,
        "WARC-Target-URI": quote(url, safe=string.punctuation) or "about:blank",
        "WARC-Payload-Digest": f"sha1:{digest(payload)}",
        "WARC-Profile": REVISIT_PROFILE if is_revisit else None,
        "WARC-Refers-To": _record_id(first_id, sha256) if is_revisit else None,
        PAGE_FIELD: page_id,
        "Content-Type": "application/http; msgtype=response",
    }
    return headers, _HTTP_HEAD % len(payload) + (b"" if is_revisit else payload)


def _record_id(page_id: int | None, sha256: str) -> str:
    return f"<{uuid5(NAMESPACE_URL, f'{page_id}/{sha256}').urn}>"
