from __future__ import annotations

import gzip
import io

import pytest
from pyspark.errors import PythonException

from tallyway.llm.warc_reader import read_archives, resolve_revisits
from tallyway.llm.warc_records import encode
from tallyway.llm.warc_writer import write_archives
from tests.llm.support import make_documents_df, make_random_text
from tests.support import as_if_large, assert_rows_equal

PAGE_SCHEMA = "page_id bigint, url string, html string"
# A fake WARC record to embed in payloads.
DECOY_RECORD = encode(
    {"WARC-Type": "response", "WARC-Record-ID": "<decoy>"}, b"not a page", False
)


def make_resource_record(record_id: int, block: bytes) -> bytes:
    return encode(
        {"WARC-Type": "resource", "WARC-Record-ID": f"<{record_id}>"}, block, False
    )


@pytest.mark.parametrize("gzipped, least", [(True, 0), (False, 5)])
def test_pages_round_trip_with_duplicates_as_revisit_records(
    spark, tmp_path, gzipped, least
):
    rows = [
        *((n, f"http://example.com/{n}", "<p>héllo</p>") for n in range(40, 10, -1)),
        (1, None, None),
        (2, "http://example.com/a b\r\nWARC-Type: forged", ""),
        (3, "", (DECOY_RECORD * 3).decode()),
        *[(4, "http://example.com/é", make_random_text(1, 60_000))] * 2,
        (None, "http://example.com/", "<p>héllo</p>"),
        (None, "http://example.com/", "alone"),
    ]
    output_dir = str(tmp_path / "crawl 100%")
    with as_if_large(spark):
        assert write_archives(
            make_documents_df(spark, rows, PAGE_SCHEMA), output_dir, least, gzipped
        ) == len(rows)
        records_df = resolve_revisits(
            read_archives(spark, output_dir, 200_000), ["headers", "payload"]
        )
        actual = records_df.selectExpr(
            "bigint(headers['page-id'])",
            "string(original.payload)",
            "record_type",
            "bigint(original.headers['page-id'])",
        ).collect()
    original_ids = {"<p>héllo</p>": 11} | ({} if least else {"": 1})
    expected_pages = [
        (page_id, html or "", original_ids.get(html or "", page_id))
        for page_id, _, html in rows
    ]
    expected = [
        (
            page_id,
            html,
            "response" if page_id == original_id else "revisit",
            original_id,
        )
        for page_id, html, original_id in expected_pages
    ]
    assert_rows_equal(map(tuple, actual), expected)


@pytest.mark.parametrize("gzipped", [False, True])
def test_archives_embedded_in_payloads_are_not_parsed_as_records(
    spark, tmp_path, gzipped
):
    def maybe_gzip(record: bytes) -> bytes:
        # Compression level 0 leaves the nested gzip members in the file byte for byte.
        return gzip.compress(record, compresslevel=0) if gzipped else record

    # The second decoy shares the enclosing record's terminator, so the same record follows both.
    blocks = [
        maybe_gzip(DECOY_RECORD) * 12,
        DECOY_RECORD[:-4],
        b"",
        b"WARC/1.1\r\n\x1f\x8b\x08",
    ] * 3
    encoded_records = [
        maybe_gzip(make_resource_record(record_id, block))
        for record_id, block in enumerate(blocks)
    ]
    (tmp_path / "nested.warc").write_bytes(b"".join(encoded_records))
    result_df = read_archives(spark, str(tmp_path), range_bytes=190).select(
        "offset", "payload"
    )
    assert_rows_equal(
        result_df,
        [(sum(map(len, encoded_records[:n])), block) for n, block in enumerate(blocks)],
    )


def test_corrupt_records_raise_in_strict_mode_and_are_reported_otherwise(
    spark, tmp_path
):
    # These archives are corrupted on purpose.
    valid_record = make_resource_record(1, b"fine")
    (tmp_path / "cut.warc").write_bytes(valid_record + valid_record[:-7])
    (tmp_path / "junk.warc").write_bytes(b"junk" + valid_record)
    (tmp_path / "empty.warc").write_bytes(b"")
    bad_digest_record = encode({"WARC-Payload-Digest": f"sha1:{'A' * 32}"}, b"x", True)
    (tmp_path / "forged.warc.gz").write_bytes(bad_digest_record)
    result_df = read_archives(
        spark, str(tmp_path), range_bytes=len(valid_record) + 9, strict=False
    )
    assert_rows_equal(
        result_df.selectExpr(
            "substring_index(file, '/', -1)", "offset", "error is null"
        ),
        [
            ("cut.warc", 0, True),
            ("cut.warc", len(valid_record), False),
            ("junk.warc", 0, False),
            ("forged.warc.gz", 0, False),
        ],
    )
    with pytest.raises(PythonException, match="no well-formed record"):
        read_archives(spark, str(tmp_path / "cut.warc")).collect()


def test_empty_input_writes_empty_archive(spark, tmp_path):
    assert (
        write_archives(
            make_documents_df(spark, [], PAGE_SCHEMA), str(tmp_path / "crawl")
        )
        == 0
    )
    assert read_archives(spark, str(tmp_path / "crawl")).count() == 0


def read_records_sequentially(content: bytes):
    """Yield each record's target URI and content block, using Content-Length to advance."""
    stream = io.BytesIO(content)
    while stream.readline():
        header_lines = iter(stream.readline, b"\r\n")
        headers = dict(
            line.decode().rstrip().partition(": ")[::2] for line in header_lines
        )
        yield headers["WARC-Target-URI"], stream.read(int(headers["Content-Length"]))
        stream.read(4)


@pytest.mark.parametrize("gzipped", [True, False])
def test_byte_range_reads_match_sequential_parser_with_very_long_url(
    spark, tmp_path, gzipped
):
    urls = [
        "http://example.com/",
        f"data:,{'abc' * 700_000}",
        "http://example.com/last",
    ]
    rows = [(n, url, f"{n}{DECOY_RECORD.decode()}") for n, url in enumerate(urls)]
    write_archives(
        make_documents_df(spark, rows, PAGE_SCHEMA).coalesce(1),
        str(tmp_path / "a"),
        0,
        gzipped,
    )
    (content,) = (file.read_bytes() for file in (tmp_path / "a").glob("part-*"))
    records = list(
        read_records_sequentially(gzip.decompress(content) if gzipped else content)
    )
    result_df = read_archives(spark, str(tmp_path / "a"), len(content) // 2).select(
        "url", "payload"
    )
    assert_rows_equal(
        result_df, [(url, block.partition(b"\r\n\r\n")[2]) for url, block in records]
    )
    assert sorted(url for url, _ in records) == sorted(urls)
