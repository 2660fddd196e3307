"""Exact substring deduplication across documents, using sharded suffix arrays."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from functools import partial
from itertools import chain, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tallyway.llm.anchors import find_candidate_regions
from tallyway.llm.induction import MAX_LCP
from tallyway.llm.parcels import MAX_BUCKETS
from tallyway.llm.rows import (
    IDENTITY_COLUMNS,
    IDENTITY_FIELDS,
    Batches,
    rows_to_batch,
    select_contents,
    wrap_with_identity,
    slice_batches,
    map_batches,
    find_run_starts,
    tuples,
    unwrap_row,
    utf8,
)
from tallyway.llm.spill import SpillArray, create_spill_file
from tallyway.llm.suffix_array import build_suffix_array
from tallyway.operators.skew import default_partition_count
from tallyway.sources import scratch

_PASSAGES_SCHEMA = pa.schema(
    [
        *IDENTITY_FIELDS,
        ("route", pa.int64()),
        ("passage", pa.binary()),
        ("starts", pa.list_(pa.int32())),
    ]
)
_ORIGINALS_SCHEMA = pa.schema(
    [
        *IDENTITY_FIELDS,
        ("starts", pa.list_(pa.int32())),
        ("skip", pa.int32()),
        ("windows", pa.int32()),
    ]
)
_SPAN_TYPE = pa.struct([("start", pa.int64()), ("end", pa.int64())])
_REMOVALS_SCHEMA = pa.schema([("spans", pa.list_(_SPAN_TYPE)), ("kept", pa.binary())])
_NO_WINDOW = np.iinfo(np.uint32).max


def remove_repeated_passages(
    docs: DataFrame,
    min_bytes: int = 50,
    memory_items: int = 1 << 22,
    shard_bytes: int = 32 << 20,
) -> DataFrame:
    """Remove each ``min_bytes``-byte substring that also occurs in a document with a smaller id.

    Adds ``spans``, the maximal removed byte ranges ``(start, end)`` of the UTF-8 text, and
    ``kept``, the remaining bytes, which may split a multi-byte character. Substrings are matched
    against the original input and never cross document boundaries. Repeats within one document are
    preserved, as are duplicate rows and rows with a null id. A null text gives an empty ``kept``.

    The result is exact for any ``memory_items``, the size in 64-bit values above which a task
    spills an array or queue to disk. There is one shard per ``shard_bytes`` of the corpus, up to
    ``MAX_BUCKETS``. Beyond that the shards grow larger, which needs no additional memory.

    Only candidate regions are suffix-sorted (see ``anchors``), and only the earliest of identical
    passages. The suffix arrays identify which of these windows are originals (first occurrences);
    the others are removed.
    """
    if not 0 < min_bytes <= MAX_LCP:
        raise ValueError(f"min_bytes must be from 1 to {MAX_LCP}")
    texts = select_contents(docs).where("doc_id is not null")
    total_bytes = texts.agg(F.sum(F.length("content"))).first()[0] or 0
    num_shards = min(
        max(default_partition_count(docs), math.ceil(total_bytes / shard_bytes)),
        MAX_BUCKETS,
    )
    regions, _ = scratch.checkpoint_and_count(
        find_candidate_regions(texts, min_bytes, num_shards, memory_items)
    )
    extracted = map_batches(
        _join_on_identity(texts, regions),
        partial(_extract_passages, min_bytes),
        _PASSAGES_SCHEMA,
    )
    passages = _split_skewed_routes(
        *scratch.checkpoint_and_count(_deduplicate_passages(extracted)),
        min_bytes,
        num_shards,
    )
    sharded = passages.repartition(num_shards, "route").sortWithinPartitions("doc_id")
    original_runs = map_batches(
        sharded,
        partial(_find_original_windows, min_bytes, memory_items),
        _ORIGINALS_SCHEMA,
    )
    run_struct = F.struct(F.expr("start + skip as start"), "windows")
    originals = (
        original_runs.withColumn("start", F.explode("starts"))
        .groupBy(*IDENTITY_COLUMNS)
        .agg(F.collect_list(run_struct).alias("originals"))
    )
    doc_ranges, _ = scratch.checkpoint_and_count(
        _join_on_identity(regions, originals, "left")
    )

    @F.arrow_udf(from_arrow_schema(_REMOVALS_SCHEMA))
    def remove_spans(
        content: pa.Array, regions: pa.Array, originals: pa.Array
    ) -> pa.Array:
        rows = zip(
            content.to_pylist(),
            _to_range_arrays(regions),
            _to_range_arrays(originals),
            strict=True,
        )
        return rows_to_batch(
            (_remove_duplicate_spans(*row, min_bytes) for row in rows), _REMOVALS_SCHEMA
        ).to_struct_array()

    joined = _join_on_identity(wrap_with_identity(docs), doc_ranges, "left")
    removals = joined.select(
        "row", remove_spans(utf8("row.text"), "regions", "originals").alias("cut")
    )
    return unwrap_row(removals, spans=F.col("cut.spans"), kept=F.col("cut.kept"))


def _join_on_identity(
    left: DataFrame, right: DataFrame, how: str = "inner"
) -> DataFrame:
    # Spark can't estimate the size of task output, so hint a sort-merge join to avoid a broadcast.
    return left.join(right.hint("merge"), IDENTITY_COLUMNS, how)


def _extract_passages(width: int, batches: Batches) -> Batches:
    """Extract the bytes of each region, with all of their ``starts`` in the document.

    Skips passages already seen under a smaller id in the same batch slice.
    """
    for batch in slice_batches(batches, "content", 8 << 20):
        fields = (
            field.to_numpy().tolist() for field in batch["regions"].flatten().flatten()
        )
        regions = zip(*fields, strict=True)
        counts = batch["regions"].value_lengths().to_pylist()
        texts, first_doc_ids, starts_by_key = (
            tuples(batch.drop_columns("regions")),
            {},
            defaultdict(list),
        )
        for (doc_id, revision, content), count in zip(texts, counts, strict=True):
            for route, start, num_windows in islice(regions, count):
                passage = content[start : start + num_windows + width - 1]
                if first_doc_ids.setdefault(passage, doc_id) >= doc_id:
                    starts_by_key[doc_id, revision, route, passage].append(start)
        yield rows_to_batch(
            ((*key, starts) for key, starts in starts_by_key.items()), _PASSAGES_SCHEMA
        )


def _deduplicate_passages(passages: DataFrame) -> DataFrame:
    """Keep each passage's rows with the smallest id. Each task pre-filters before the shuffle."""
    rank = F.rank().over(Window.partitionBy("hash", "passage").orderBy("doc_id"))
    ranked = passages.withColumn("hash", F.xxhash64("passage")).withColumn("rank", rank)
    return ranked.where("rank = 1").drop("hash", "rank")


def _split_skewed_routes(
    passages: DataFrame, num_passages: int, width: int, num_shards: int
) -> DataFrame:
    """Split routes with over two shards' worth of passages into windows, each routed by its hash."""
    route_counts = passages.groupBy("route").count()
    # Fewer than num_shards routes can exceed this threshold, which bounds the broadcast size.
    skewed = scratch.measure(
        route_counts.where(F.col("count") > max(2 * num_passages / num_shards, 1))
    )
    if not skewed.count:
        return passages
    skewed_routes = F.broadcast(skewed.rows)
    windows = (
        passages.join(skewed_routes, "route", "semi")
        .withColumn(
            "skip", F.explode(F.sequence(F.lit(0), F.length("passage") - width))
        )
        .withColumn("passage", F.expr(f"substring(passage, skip + 1, {width})"))
        .withColumn("starts", F.expr("transform(starts, start -> start + skip)"))
        .withColumn("route", F.xxhash64("passage"))
    )
    return passages.join(skewed_routes, "route", "anti").unionByName(
        _deduplicate_passages(windows.drop("skip"))
    )


def _find_original_windows(width: int, memory_items: int, batches: Batches) -> Batches:
    """Yield the runs of windows that occur in no document with a smaller id.

    ``batches`` must hold one shard's passages, sorted by id.
    """
    with create_spill_file(memory_items) as spill_file:
        writer = None
        for batch in slice_batches(batches, "passage", memory_items):
            writer = writer or pa.ipc.new_stream(spill_file, batch.schema)
            writer.write_batch(batch)
        if writer is None:
            return

        def read_spilled_batches() -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
            spill_file.seek(0)
            offsets = np.zeros(1, np.int64)
            for batch in pa.ipc.open_stream(spill_file):
                offsets = np.cumsum(np.append(offsets[-1], _passage_lengths(batch)))
                yield batch, offsets

        text, doc_ranks = _concatenate_passages(
            read_spilled_batches(), width, memory_items
        )
        is_original = _mark_first_occurrences(text, doc_ranks, width)
        for batch, offsets in read_spilled_batches():
            positions = (
                np.flatnonzero(is_original[offsets[0] : offsets[-1]]) + offsets[0]
            )
            rows = np.searchsorted(offsets, positions, "right") - 1
            run_starts = find_run_starts(rows, positions - np.arange(len(positions)))
            skip, num_windows = positions[run_starts] - offsets[
                rows[run_starts]
            ], np.diff(run_starts, append=len(rows))
            source_rows = batch.select([*IDENTITY_COLUMNS, "starts"]).take(
                rows[run_starts]
            )
            yield pa.record_batch(
                [*source_rows.columns, skip, num_windows], schema=_ORIGINALS_SCHEMA
            )


def _passage_lengths(batch: pa.RecordBatch) -> np.ndarray:
    return pc.binary_length(batch["passage"]).to_numpy().astype(np.int64)


def _concatenate_passages(passages: Iterator, width: int, memory_items: int) -> tuple:
    """Return the shard's text and each byte's document rank (``_NO_WINDOW`` if it starts no window)."""
    text = SpillArray(np.uint8, memory_items)
    doc_ranks = SpillArray(np.uint32, memory_items)
    last_rank, last_id = 0, 0
    for batch, offsets in passages:
        lengths = np.diff(offsets)
        ids = batch["doc_id"].to_numpy()
        text.extend([np.frombuffer(b"".join(batch["passage"].to_pylist()), np.uint8)])
        ranks = last_rank + np.cumsum(ids != np.append(last_id, ids[:-1]))
        values = np.column_stack([ranks, np.full(len(ids), _NO_WINDOW)])
        counts = np.column_stack([lengths - width + 1, np.full(len(ids), width - 1)])
        doc_ranks.extend([np.repeat(values.ravel().astype(np.uint32), counts.ravel())])
        last_rank, last_id = ranks[-1], ids[-1]
    return text, doc_ranks


def _mark_first_occurrences(
    text: SpillArray, doc_ranks: SpillArray, width: int
) -> SpillArray:
    """Return a mask of the windows that belong to the earliest document containing their bytes."""
    suffixes, lcp = build_suffix_array(text, width)
    ranks_by_suffix = doc_ranks.pick(suffixes)

    def iter_groups() -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
        group_ids = np.zeros(1, np.int64)
        for part in suffixes.parts():
            group_ids = group_ids[-1] + np.cumsum(lcp[part] < width)
            yield part, ranks_by_suffix[part], group_ids

    min_ranks = text.sibling(np.uint32)
    last_group_id = 0
    for _, ranks, group_ids in iter_groups():
        minima = np.minimum.reduceat(ranks, find_run_starts(group_ids))
        if group_ids[0] == last_group_id:
            minima[:1] = np.minimum(
                minima[:1], min_ranks[last_group_id : last_group_id + 1]
            )
        min_ranks.write(int(group_ids[0]), minima)
        last_group_id = group_ids[-1]

    def iter_originals() -> Iterator[tuple[np.ndarray, bool]]:
        for part, ranks, group_ids in iter_groups():
            group_min = min_ranks[group_ids[0] : group_ids[-1] + 1].take(
                group_ids - group_ids[0]
            )
            yield suffixes[part].compress(
                (ranks == group_min) & (ranks != _NO_WINDOW)
            ), True

    return text.sibling(np.bool_, len(text)).scatter(iter_originals())


def _to_range_arrays(run_lists: pa.ListArray) -> list[np.ndarray]:
    """Convert each row's runs of windows to a ``(2, n)`` array of starts and ends."""
    runs = run_lists.flatten()
    starts = runs.field("start").to_numpy()
    ranges = np.stack([starts, starts + runs.field("windows").to_numpy()])
    return np.split(
        ranges, np.cumsum(run_lists.value_lengths().fill_null(0).to_numpy()), axis=1
    )[:-1]


def _remove_duplicate_spans(
    content: bytes, candidates: np.ndarray, originals: np.ndarray, width: int
) -> tuple:
    """Return the spans covered by non-original candidate windows, and the bytes outside them."""
    edges = np.sort(np.append(candidates, originals))
    starts, ends = edges[:-1], edges[1:]
    is_duplicate = (
        (starts < ends)
        & _in_ranges(candidates, starts)
        & ~_in_ranges(originals, starts)
    )
    spans: list[tuple[int, int]] = []
    for start, end in zip(
        starts[is_duplicate].tolist(), ends[is_duplicate].tolist(), strict=True
    ):
        if spans and start <= spans[-1][1]:
            start = spans.pop()[0]
        spans.append((start, end + width - 1))
    bounds = [0, *chain.from_iterable(spans), None]
    return spans, b"".join(
        content[part] for part in map(slice, bounds[::2], bounds[1::2])
    )


def _in_ranges(ranges: np.ndarray, positions: np.ndarray) -> np.ndarray:
    starts, ends = np.sort(ranges)
    return starts.searchsorted(positions, "right") > ends.searchsorted(
        positions, "right"
    )
