"""Route text to suffix-array shards so that equal strings are always co-located.

A *window* is a substring of the minimum duplicate length. Its *anchor* is its minimizer: the
substring of two thirds that length with the smallest hash. Equal windows have equal anchors, as do
most adjacent windows. A window whose anchor occurs in no other document cannot be a duplicate. The
rest get a *route*, a shard key that depends only on the anchor. It is normally the first document
containing the anchor, which keeps a copied passage contiguous. For a *hot* anchor (the ``crowded``
field) it is the anchor's hash, which spreads a large group of duplicates across all shards. Hash
collisions only cause extra text to be shuffled.

Each task spills its bucket of anchors to disk and processes it in partitions that fit in memory.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tallyway.llm.parcels import shuffle_records, unpack
from tallyway.llm.rows import (
    IDENTITY_FIELDS,
    Batches,
    slice_batches,
    map_batches,
    find_run_starts,
    stable_argsort,
)
from tallyway.llm.spill import SpillArray, split_by_hash

# An anchor with more occurrences than this is treated as a hot key.
HOT_ANCHOR_THRESHOLD = 32
# Bytes of text per slice for counting and shuffling anchors, and per chunk for hashing.
SLICE_BYTES, HASH_BYTES = 8 << 20, 1 << 15

# Consecutive windows in a document that share a route. ``start`` is the first one's byte offset.
REGION_TYPE = pa.struct(
    [("route", pa.int64()), ("start", pa.int32()), ("windows", pa.int32())]
)
_REGIONS_SCHEMA = pa.schema([*IDENTITY_FIELDS, ("regions", pa.list_(REGION_TYPE))])
_LOCATION_FIELDS = [
    ("doc_id", "i8"),
    ("revision", "i4"),
    ("start", "i4"),
    ("windows", "u2"),
]
_ANCHORED_DTYPE = np.dtype(
    [*_LOCATION_FIELDS, ("bucket", "i4"), ("anchor", "u4"), ("crowded", "?")]
)
_ROUTED_DTYPE = np.dtype([*_LOCATION_FIELDS, ("bucket", "i4"), ("route", "i8")])
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def find_candidate_regions(
    texts_df: DataFrame, width: int, buckets: int, memory_items: int
) -> DataFrame:
    """Return ``(doc_id, revision, regions)`` for ``width``-byte windows that may be duplicates."""
    by_anchor_df = shuffle_records(
        texts_df, partial(_bucket_by_anchor, width, buckets), _ANCHORED_DTYPE, buckets
    )
    by_document_df = shuffle_records(
        by_anchor_df,
        partial(_route_batches, buckets, memory_items),
        _ROUTED_DTYPE,
        buckets,
    )
    return map_batches(
        by_document_df, partial(_build_regions, memory_items), _REGIONS_SCHEMA
    )


def _bucket_by_anchor(
    width: int, buckets: int, batches: Batches
) -> Iterator[np.ndarray]:
    """Assign each run of windows that share an anchor to that anchor's bucket."""
    for batch in slice_batches(batches, "content", SLICE_BYTES):
        records, hashes = _compute_anchor_runs(batch, width)
        if not len(records):
            continue
        bucket_ids = (hashes >> np.uint64(32)) % np.uint64(buckets)
        sorted_hashes = np.sort(hashes)
        hot_hashes = np.unique(
            sorted_hashes[HOT_ANCHOR_THRESHOLD:][
                sorted_hashes[HOT_ANCHOR_THRESHOLD:]
                == sorted_hashes[:-HOT_ANCHOR_THRESHOLD]
            ]
        )
        if len(hot_hashes):
            # One occurrence is enough to flag a hot anchor in its bucket; the rest can go anywhere.
            nearest_hot = hot_hashes.take(
                np.searchsorted(hot_hashes, hashes), mode="clip"
            )
            hot_idx = np.flatnonzero(nearest_hot == hashes)
            records["crowded"][hot_idx] = True
            spread_idx = np.delete(
                hot_idx, np.unique(hashes[hot_idx], return_index=True)[1]
            )
            bucket_ids[spread_idx] = _document_bucket(records[spread_idx], buckets)
        records["bucket"] = bucket_ids
        yield records


def _compute_anchor_runs(
    batch: pa.RecordBatch, width: int
) -> tuple[np.ndarray, np.ndarray]:
    texts = batch["content"].to_pylist()
    offsets = np.cumsum([0, *map(len, texts)])
    num_windows = int(offsets[-1]) - width + 1
    if num_windows <= 0:
        return np.empty(0, _ANCHORED_DTYPE), np.empty(0, np.uint64)
    minimizers = _find_minimizers(b"".join([*texts, bytes(8)]), num_windows, width)
    change_points, hashes = map(np.concatenate, zip(*minimizers, strict=True))
    # Each text starts a new run, and runs are truncated at the last window that fits in the text.
    insert_idx = np.searchsorted(change_points, offsets[:-1], "right")
    starts = np.insert(change_points, insert_idx, offsets[:-1])
    hashes = np.insert(hashes, insert_idx, hashes[insert_idx - 1])
    runs_per_text = np.diff(starts.searchsorted(offsets[:-1]), append=len(starts))
    text_idx = np.repeat(np.arange(len(texts)), runs_per_text)
    run_lengths = (
        np.minimum(
            np.append(starts[1:], num_windows), offsets[text_idx + 1] - width + 1
        )
        - starts
    )
    valid_idx = np.flatnonzero(run_lengths > 0)
    text_idx = text_idx[valid_idx]
    hashes = _mix_hash(_mix_hash(hashes[valid_idx]))
    records = np.zeros(len(valid_idx), _ANCHORED_DTYPE)
    records["doc_id"] = batch["doc_id"].to_numpy()[text_idx]
    records["revision"] = batch["revision"].to_numpy()[text_idx]
    records["start"], records["windows"] = (
        starts[valid_idx] - offsets[text_idx],
        run_lengths[valid_idx],
    )
    records["anchor"] = hashes.astype(np.uint32)
    return records, hashes


def _find_minimizers(
    data: bytes, num_windows: int, width: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the window offsets at which the anchor changes, and the corresponding anchor hashes."""
    anchor_length = max(2 * width // 3 // 8 * 8, min(width, 8))
    num_candidates = width - anchor_length + 1
    words = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    unused_bits = np.uint64(8 * max(8 - anchor_length, 0))
    for chunk_start in range(0, num_windows, HASH_BYTES):
        count = min(HASH_BYTES, num_windows - chunk_start) + num_candidates - 1
        min_hashes = np.zeros(count, np.uint64)
        for offset in range(chunk_start, chunk_start + anchor_length, 8):
            min_hashes = _mix_hash(
                min_hashes + (words[offset : offset + count] << unused_bits)
            )
        span = 1
        while span < num_candidates:
            step = min(span, num_candidates - span)
            min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
            span = span + step
        change_points = np.append(
            0, np.flatnonzero(min_hashes[1:] != min_hashes[:-1]) + 1
        )
        yield change_points + chunk_start, min_hashes[change_points]


def _route_batches(
    buckets: int, memory_items: int, batches: Batches
) -> Iterator[np.ndarray]:
    bucket = SpillArray(_ANCHORED_DTYPE, memory_items).extend(
        unpack(_ANCHORED_DTYPE, batches)
    )
    for partition in split_by_hash(bucket, itemgetter("anchor")):
        # A partition larger than a page holds a single anchor. Each chunk is large enough for that
        # anchor to be detected as hot.
        num_chunks = max(
            1, len(partition) // max(partition.page, HOT_ANCHOR_THRESHOLD + 1)
        )
        for start, end in pairwise(
            len(partition) * i // num_chunks for i in range(num_chunks + 1)
        ):
            yield _assign_routes(partition[start:end], buckets)


def _assign_routes(records: np.ndarray, buckets: int) -> np.ndarray:
    """Keep the runs with shared anchors, assign their routes and re-bucket them by document."""
    records = records.take(stable_argsort(records["anchor"]))
    anchors = records["anchor"]
    doc_ids = records["doc_id"].copy()
    group_starts = find_run_starts(anchors)
    group_sizes = np.diff(group_starts, append=len(records))
    min_doc_ids = np.minimum.reduceat(doc_ids, group_starts)
    is_hot = np.logical_or.reduceat(records["crowded"], group_starts) | (
        group_sizes > HOT_ANCHOR_THRESHOLD
    )
    is_shared = is_hot | (np.maximum.reduceat(doc_ids, group_starts) > min_doc_ids)
    records = records.compress(np.repeat(is_shared, group_sizes))
    routed = np.empty(len(records), _ROUTED_DTYPE)
    for name, _ in _LOCATION_FIELDS:
        routed[name] = records[name]
    routes = np.where(is_hot, anchors[group_starts], min_doc_ids)
    routed["route"] = np.repeat(routes[is_shared], group_sizes[is_shared])
    routed["bucket"] = _document_bucket(routed, buckets)
    return routed.take(np.argsort(routed["doc_id"]))


def _build_regions(memory_items: int, batches: Batches) -> Batches:
    bucket = SpillArray(_ROUTED_DTYPE, memory_items).extend(
        unpack(_ROUTED_DTYPE, batches)
    )
    for partition in split_by_hash(
        bucket, lambda records: _document_hash(records).astype(np.uint32)
    ):
        yield _merge_adjacent_runs(partition[0 : len(partition)])


def _merge_adjacent_runs(records: np.ndarray) -> pa.RecordBatch:
    """Merge adjacent runs that have the same document and route."""
    records = records.take(
        np.lexsort([records[name] for name in ("start", "revision", "doc_id")])
    )
    doc_ids = records["doc_id"]
    revisions = records["revision"]
    routes = records["route"]
    starts = records["start"]
    ends = records["start"] + records["windows"]
    segment_ids = np.cumsum(starts > np.roll(ends, 1))
    region_idx = find_run_starts(doc_ids, revisions, routes, segment_ids)
    sizes = np.maximum.reduceat(ends, region_idx) - starts[region_idx]
    regions = pa.StructArray.from_arrays(
        [routes[region_idx], starts[region_idx], sizes], type=REGION_TYPE
    )
    doc_offsets = find_run_starts(doc_ids[region_idx], revisions[region_idx])
    region_lists = pa.ListArray.from_arrays(
        np.append(doc_offsets, len(region_idx)), regions
    )
    doc_idx = region_idx[doc_offsets]
    return pa.record_batch(
        [doc_ids[doc_idx], revisions[doc_idx], region_lists], schema=_REGIONS_SCHEMA
    )


def _document_bucket(records: np.ndarray, buckets: int) -> np.ndarray:
    return (_document_hash(records) >> np.uint64(32)) % np.uint64(buckets)


def _document_hash(records: np.ndarray) -> np.ndarray:
    doc_ids, revisions = (
        records[name].astype(np.uint64) for name in ("doc_id", "revision")
    )
    return _mix_hash(_mix_hash(doc_ids) + revisions)


def _mix_hash(values: np.ndarray) -> np.ndarray:
    values = values * _HASH_MULTIPLIER
    return values ^ values >> np.uint64(32)
