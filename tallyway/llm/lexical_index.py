"""A segmented inverted index. Each segment covers a subset of documents and is built by one task.

A term is a run of ASCII letters, ASCII digits and non-ASCII characters, with A to Z lowercased.
The index is a Parquet table with one posting list per ``segment`` and ``term``. ``docs`` holds the
segment-local indices of the ``n_docs`` documents containing the term, and ``counts`` holds the term
frequencies, which sum to ``n_occurrences``. Both are packed little-endian integers with a fixed
width per segment. The row with the empty term holds the segment metadata: the document ids and the
document lengths in terms.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tallyway.llm.rows import (
    Batches,
    rows_to_batch,
    slice_batches,
    map_batches,
    find_run_starts,
    tuples,
    utf8,
)
from tallyway.sources import files, scratch

# Target bytes of text per segment. Bounds the memory of the tasks that build and search the index.
SEGMENT_BYTES = 16 << 20
# Sentinel term that marks a segment's metadata row.
DOCUMENTS = b""

_TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_NORMAL = bytes(
    byte if re.match(_TERM, chr(byte)) else 32 for byte in range(256)
).lower()
_BYTES_PER_DOCUMENT = 64
_POSTINGS = pa.schema(
    [
        ("segment", pa.int64()),
        ("term", pa.binary()),
        ("n_docs", pa.int64()),
        ("n_occurrences", pa.int64()),
        ("docs", pa.binary()),
        ("counts", pa.binary()),
    ]
)


@dataclass(frozen=True)
class LexicalIndex:
    """The ``postings`` table and its total counts of segments, documents and term occurrences."""

    postings: DataFrame
    n_segments: int
    n_documents: int
    n_terms: int


def build_lexical_index(docs: DataFrame, folder: str | None = None) -> LexicalIndex:
    """Index all terms without a shuffle, writing to a new ``folder`` or to scratch storage.

    Each row is a separate document, even if its id is a duplicate. Rows with a null id or no terms
    (including null texts) are skipped. Columns other than ``doc_id`` and ``text`` are ignored.
    """
    spark = docs.sparkSession
    folder = folder or scratch.new_scratch_path(spark)
    texts_df = docs.select(
        F.col("doc_id").cast("long"), utf8().alias("content")
    ).dropna()
    with files.publishing(spark, folder) as staging_path:
        map_batches(texts_df, _index_batches, _POSTINGS).write.parquet(staging_path)
    return open_lexical_index(spark, folder)


def open_lexical_index(spark: SparkSession, folder: str) -> LexicalIndex:
    """Open an index written by ``build_lexical_index``."""
    postings_df = spark.read.schema(from_arrow_schema(_POSTINGS)).parquet(folder)
    metadata_df = postings_df.where(F.col("term") == DOCUMENTS)
    totals = metadata_df.agg(
        F.count("*"), F.sum("n_docs"), F.sum("n_occurrences")
    ).first()
    return LexicalIndex(postings_df, *(total or 0 for total in totals))


def merge_lexical_indexes(first: LexicalIndex, *others: LexicalIndex) -> LexicalIndex:
    """Union separately built indexes, such as daily ones, without rewriting any data.

    Term weights are computed at query time, so results match those of a single index over all the
    documents. A document present in two indexes counts twice, like any duplicate row.
    """
    indexes = [first, *others]
    postings_dfs = []
    segment_offset = 0
    for index in indexes:
        postings_dfs.append(
            index.postings.withColumn("segment", F.col("segment") + segment_offset)
        )
        metadata_df = index.postings.where(F.col("term") == DOCUMENTS)
        segment_offset += metadata_df.agg(F.max("segment") + 1).first()[0] or 0
    return LexicalIndex(
        reduce(DataFrame.unionByName, postings_dfs),
        sum(index.n_segments for index in indexes),
        sum(index.n_documents for index in indexes),
        sum(index.n_terms for index in indexes),
    )


def extract_terms(text: Column) -> Column:
    """Tokenize a text with the same normalization as the index, keeping duplicate terms."""
    lowercased = F.translate(text, ascii_uppercase, ascii_lowercase)
    return F.regexp_extract_all(lowercased, F.lit(_TERM), 0).cast("array<binary>")


def decode_postings(rows: pa.Table, column: str) -> np.ndarray:
    """Decode ``docs`` or ``counts`` for rows of a single segment, concatenated in row order."""
    packed = b"".join(rows[column].to_pylist())
    width = len(packed) // pc.sum(rows["n_docs"]).as_py()
    return np.frombuffer(packed, f"<u{width}").astype(np.int64)


def _index_batches(batches: Batches) -> Batches:
    first_segment = TaskContext.get().partitionId() << 32
    for segment, documents in enumerate(_split_into_segments(batches), first_segment):
        doc_ids, texts = zip(*documents, strict=True)
        terms = pc.ascii_split_whitespace(
            pa.array(texts, pa.large_binary()).view("large_string")
        )
        lengths = pc.list_value_length(terms).to_numpy().astype("<i8")
        metadata = (
            len(texts),
            lengths.sum(),
            np.array(doc_ids, "<i8").tobytes(),
            lengths.tobytes(),
        )
        yield rows_to_batch([(segment, DOCUMENTS, *metadata)], _POSTINGS)
        yield _build_postings(segment, terms)


def _split_into_segments(batches: Batches) -> Iterator[list[tuple[int, bytes]]]:
    documents, size = [], 0
    for batch in slice_batches(batches, "content", SEGMENT_BYTES):
        for doc_id, content in tuples(batch):
            if normalized := content.translate(_NORMAL).strip():
                documents.append((doc_id, normalized))
                size += len(normalized) + _BYTES_PER_DOCUMENT
            if size >= SEGMENT_BYTES:
                yield documents
                documents, size = [], 0
    if documents:
        yield documents


def _build_postings(segment: int, terms: pa.ListArray) -> pa.RecordBatch:
    encoded = terms.flatten().dictionary_encode()
    term_doc_keys = encoded.indices.to_numpy().astype(np.int64) << 32
    term_doc_keys |= pc.list_parent_indices(terms).to_numpy()
    term_doc_keys.sort()
    run_starts = find_run_starts(term_doc_keys)
    counts = np.diff(run_starts, append=len(term_doc_keys))
    term_doc_keys = term_doc_keys[run_starts]
    term_offsets = np.append(find_run_starts(term_doc_keys >> 32), len(term_doc_keys))
    columns = [
        np.full(len(encoded.dictionary), segment),
        encoded.dictionary.cast(pa.binary()),
        np.diff(term_offsets),
        np.add.reduceat(counts, term_offsets[:-1]),
        _encode_postings(term_doc_keys & 0xFFFFFFFF, term_offsets),
        _encode_postings(counts, term_offsets),
    ]
    return pa.record_batch(columns, schema=_POSTINGS)


def _encode_postings(numbers: np.ndarray, term_offsets: np.ndarray) -> pa.Array:
    downcast = numbers.astype(np.min_scalar_type(numbers.max()).newbyteorder("<"))
    byte_offsets = (term_offsets * downcast.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(downcast)]
    return pa.Array.from_buffers(pa.binary(), len(term_offsets) - 1, buffers)
