"""Near-duplicate document detection using SimHash fingerprints and pigeonring filtering.

The pigeonring principle (Qin and Xiao, 2018): arrange m segments of the fingerprint in a ring. If
two fingerprints differ in at most d bits, there is a start segment from which every chain of l
consecutive segments has at most l * d / m differing bits. The shortest chains have thresholds below
one bit and must match exactly, so fingerprints are bucketed by those leading segments. The longer
chains then prune each bucket's candidate pairs before the full Hamming distance is computed.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyway.llm.groups import EDGES_SCHEMA, find_connected_components
from tallyway.llm.rows import (
    IDENTITY_COLUMNS,
    IDENTITY_FIELDS,
    Batches,
    select_contents,
    wrap_with_identity,
    slice_batches,
    map_batches,
    iter_runs,
    unwrap_row,
)
from tallyway.operators.ordering import top_k
from tallyway.operators.skew import lookup
from tallyway.sources import scratch

SHINGLE_SEED = 42
# Number of shingles whose hash bits are counted per block.
SHINGLE_BLOCK = 65_535
# Buckets with more distinct fingerprints than this are split by a ring over their remaining bits.
BUCKET_ROWS = 256

_ALL_BITS = -1
_FINGERPRINTS = pa.schema([*IDENTITY_FIELDS, ("bits", pa.int64())])
_BUCKET = ["ring", "start", "rest", "lead"]


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return ``(doc_id, fingerprint, component_id)`` for every row, ignoring other columns.

    Documents are connected if their fingerprints, returned in hexadecimal, differ in at most
    ``max_distance`` bits. ``component_id`` is the minimum id in the connected component, or null
    for a row without an id. Null texts and texts without words have a fingerprint of zero, which is
    matched like any other. Duplicate rows are preserved.
    """
    fingerprint_hex = F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint")
    component_id = F.when(F.col("doc_id").isNotNull(), F.col("component_id")).alias(
        "component_id"
    )
    return _assign_components(docs, shingle_words, max_distance).select(
        "doc_id", fingerprint_hex, component_id
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep one row with the minimum id per near-duplicate group, plus all rows with a null id."""
    representatives = (
        _assign_components(docs, shingle_words, max_distance)
        .filter("doc_id = component_id")
        .groupBy("doc_id", "leader")
        .agg(F.min("revision").alias("revision"))
    )
    wrapped = wrap_with_identity(docs)
    deduplicated = top_k(
        wrapped.filter("doc_id is not null"), IDENTITY_COLUMNS, IDENTITY_COLUMNS, 1
    )
    return unwrap_row(
        deduplicated.join(representatives, IDENTITY_COLUMNS, "semi")
    ).union(unwrap_row(wrapped.filter("doc_id is null")))


def fingerprint(content: bytes, shingle_words: int) -> int:
    """Compute the signed 64-bit SimHash: the bits set in more than half of the shingle hashes.

    The text is ASCII-lowercased and split on ASCII whitespace. A text with fewer than
    ``shingle_words`` words is treated as a single shingle.
    """
    words = content.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(words[offset:] for offset in range(width)), strict=False)
    )
    hashes = map(xxhash.xxh64_digest, shingles, repeat(SHINGLE_SEED))
    bit_counts = np.zeros(64, np.int64)
    while block := b"".join(islice(hashes, SHINGLE_BLOCK)):
        bit_counts += (
            np.unpackbits(np.frombuffer(block, np.uint8))
            .reshape(-1, 64)
            .sum(0, np.uint16)
        )
    majority = np.packbits(2 * bit_counts > len(words) - width + 1)
    return int.from_bytes(majority.tobytes(), "big", signed=True)


@dataclass(frozen=True)
class Pigeonring:
    """Pigeonring filter that finds all pairs within ``max_distance``. Bit sets are 64-bit masks."""

    max_distance: int

    @property
    def segments(self) -> int:
        """The minimum segment count that forces a chain's first two segments to match exactly."""
        return 2 * self.max_distance + 1

    def chains(self, ring_mask: int, start: int) -> list[tuple[int, int]]:
        """Return ``(mask, threshold)`` for each chain from segment ``start``, shortest first."""
        bit_masks = np.int64(1) << np.arange(64)
        segment_bits = np.array_split(
            bit_masks[bit_masks & ring_mask != 0], self.segments
        )
        chain_masks = np.bitwise_or.accumulate(
            np.roll([bits.sum() for bits in segment_bits], -start)
        )
        return [
            (mask, length * self.max_distance // self.segments)
            for length, mask in enumerate(chain_masks.tolist(), 1)
        ]

    def rest(self, ring_mask: int, start: int) -> int:
        """Return the ring bits outside the exact-match prefix of the chain from ``start``."""
        return (
            ring_mask
            & ~[
                mask
                for mask, threshold in self.chains(ring_mask, start)
                if threshold == 0
            ][-1]
        )

    def links(self, buckets: Batches) -> Batches:
        """Yield edges between the fingerprints in each bucket that are within ``max_distance``."""
        for batch in buckets:
            batch = batch.sort_by([("ring", "ascending"), ("start", "ascending")])
            rings = batch["ring"].to_numpy()
            starts = batch["start"].to_numpy()
            for run_start, run_end in iter_runs(rings, starts):
                chains = self.chains(int(rings[run_start]), int(starts[run_start]))
                pairs = list(
                    self._close_pairs(batch["members"][run_start:run_end], chains)
                )
                yield pa.record_batch(
                    list(np.concatenate(pairs, axis=1)), schema=EDGES_SCHEMA
                )

    def _close_pairs(self, members: pa.ListArray, chains: list) -> Iterator[np.ndarray]:
        values = members.flatten().to_numpy()
        sizes = members.value_lengths().to_numpy()
        bucket_ends = np.repeat(np.cumsum(sizes), sizes)
        left_idx = np.arange(len(values))
        partial_chains = [chain for chain in chains[:-1] if chain[1]]
        for offset in range(1, sizes.max()):
            left_idx = left_idx[left_idx + offset < bucket_ends[left_idx]]
            src = values[left_idx]
            diff_bits = values[left_idx] ^ values[left_idx + offset]
            for mask, threshold in [*partial_chains, (_ALL_BITS, self.max_distance)]:
                within_threshold = (
                    np.bitwise_count((diff_bits & mask).view(np.uint64)) <= threshold
                )
                src = src[within_threshold]
                diff_bits = diff_bits[within_threshold]
            yield np.stack([src, src ^ diff_bits])


def find_close_fingerprint_pairs(
    distinct_fingerprints: DataFrame, max_distance: int
) -> DataFrame:
    """Return ``(src, dst)`` for all distinct ``bits`` within ``max_distance``. Pairs may repeat."""
    pigeonring = Pigeonring(max_distance)
    pending = distinct_fingerprints.select(
        "bits", F.lit(_ALL_BITS).cast("long").alias("ring")
    )
    rings, buckets = [_ALL_BITS], []
    while rings:
        rest_masks = [
            [pigeonring.rest(ring, start) for start in range(pigeonring.segments)]
            for ring in rings
        ]
        masks_by_ring = F.map_from_arrays(F.lit(rings), F.lit(rest_masks)).cast(
            "map<long, array<long>>"
        )
        bucketed = pending.select(
            "*", F.posexplode(masks_by_ring[F.col("ring")]).alias("start", "rest")
        )
        bucketed = bucketed.withColumn("lead", F.expr("bits & ~rest"))
        bucket_sizes = bucketed.groupBy(*_BUCKET).count()
        split_condition = (
            f"count > {BUCKET_ROWS} and bit_count(rest) >= {pigeonring.segments}"
        )
        oversized = scratch.measure(
            bucket_sizes.filter(split_condition), rings=F.collect_set("rest")
        )
        if rings := oversized.totals["rings"]:
            flagged = scratch.save(lookup(bucketed, oversized, _BUCKET, "left"))
            bucketed = flagged.filter("count is null").drop("count")
            pending = (
                flagged.filter("count > 0")
                .selectExpr("bits", "rest as ring")
                .distinct()
            )
        buckets.append(
            bucketed.groupBy(*_BUCKET).agg(F.collect_list("bits").alias("members"))
        )
    candidate_buckets = reduce(DataFrame.unionByName, buckets).filter(
        F.size("members") > 1
    )
    return map_batches(
        candidate_buckets.select("ring", "start", "members"),
        pigeonring.links,
        EDGES_SCHEMA,
    )


def _assign_components(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    if shingle_words < 1 or not 0 <= max_distance < 32:
        raise ValueError(
            "shingle_words must be positive, and max_distance from 0 to 31"
        )
    hashed = map_batches(
        select_contents(docs),
        partial(_compute_fingerprints, shingle_words),
        _FINGERPRINTS,
    )
    fingerprints = scratch.save(hashed)
    # Exact duplicates share a fingerprint, so collapse them to one row before pairing.
    aggregations = F.min("doc_id").alias("least_id"), F.count("*").alias("copies")
    distinct_fingerprints = scratch.save(
        fingerprints.groupBy("bits").agg(*aggregations)
    )
    components = find_connected_components(
        find_close_fingerprint_pairs(distinct_fingerprints, max_distance)
    ).toDF("bits", "leader")
    component_key = F.nvl("leader", F.col("bits").cast("string"))
    # Most documents are singletons and need no row in the component lookup table.
    non_singletons = distinct_fingerprints.join(components, "bits", "left").filter(
        "leader is not null or copies > 1"
    )
    members = scratch.save(
        non_singletons.select("bits", "least_id", component_key.alias("leader"))
    )
    component_ids = members.groupBy("leader").agg(
        F.min("least_id").alias("component_id")
    )
    component_lookup = lookup(members.drop("least_id"), component_ids, ["leader"])
    return lookup(fingerprints, component_lookup, ["bits"], "left").withColumns(
        {"leader": component_key, "component_id": F.nvl("component_id", "doc_id")}
    )


def _compute_fingerprints(shingle_words: int, batches: Batches) -> Batches:
    for batch in slice_batches(batches, "content", 4 << 20):
        fingerprints = [
            fingerprint(content, shingle_words)
            for content in batch["content"].to_pylist()
        ]
        yield pa.record_batch(
            [batch["doc_id"], batch["revision"], fingerprints], schema=_FINGERPRINTS
        )
