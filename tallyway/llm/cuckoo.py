"""A cuckoo filter (Fan, Andersen, Kaminsky and Mitzenmacher, 2014) over arrays of 64-bit hashes."""

from __future__ import annotations

import numpy as np

SLOTS_PER_BUCKET = 4
# Maximum load factor of a new filter, which leaves room for later insertions.
INITIAL_LOAD_FACTOR = 0.6
# Maximum number of eviction rounds before the filter is considered full.
MAX_KICKS = 500


class CuckooFilter:
    """An approximate set with deletion: no false negatives, about 1 in 10,000 false positives."""

    def __init__(self, table: bytes):
        self._buckets = np.frombuffer(table, "<u2").reshape(-1, SLOTS_PER_BUCKET).copy()
        self._mask = len(self._buckets) - 1

    @classmethod
    def holding(cls, hashes: np.ndarray) -> CuckooFilter:
        """Build a filter containing the given hashes, sized to fit them."""
        num_buckets = (
            1 << int(len(hashes) / SLOTS_PER_BUCKET / INITIAL_LOAD_FACTOR).bit_length()
        )
        while not (
            cuckoo_filter := cls(bytes(2 * SLOTS_PER_BUCKET * num_buckets))
        ).insert(hashes):
            num_buckets *= 2
        return cuckoo_filter

    def to_bytes(self) -> bytes:
        """Serialize the table in the format the constructor accepts."""
        return self._buckets.tobytes()

    def contains(self, hashes: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the hashes that may be in the filter."""
        bucket, fingerprint = self._home(hashes)
        candidates = np.hstack(
            [self._buckets[bucket], self._buckets[self._other(bucket, fingerprint)]]
        )
        return (candidates == fingerprint[:, None]).any(axis=1)

    def insert(self, hashes: np.ndarray) -> bool:
        """Insert hashes. Return False if they don't fit; the filter must then be rebuilt."""
        bucket, fingerprint = self._home(hashes)
        rng = np.random.default_rng(0)
        for _ in range(MAX_KICKS):
            if not len(fingerprint):
                break
            # One fingerprint per bucket takes a free slot or evicts another. Evicted and unplaced
            # fingerprints try their alternate bucket in the next round.
            selected = np.unique(bucket, return_index=True)[1]
            is_free = self._buckets[bucket[selected]] == 0
            slot = np.where(
                is_free.any(axis=1),
                is_free.argmax(axis=1),
                rng.choice(SLOTS_PER_BUCKET, len(selected)),
            )
            cells = bucket[selected], slot
            self._buckets[cells], fingerprint[selected] = (
                fingerprint[selected],
                self._buckets[cells],
            )
            bucket = self._other(bucket, fingerprint)[fingerprint > 0]
            fingerprint = fingerprint[fingerprint > 0]
        return not len(fingerprint)

    def delete(self, hashes: np.ndarray) -> None:
        """Delete previously inserted hashes. Deleting any other hash can cause false negatives."""
        bucket, fingerprint = self._home(hashes)
        # Two buckets hold at most 2 * SLOTS_PER_BUCKET equal fingerprints, and deleting each takes
        # at most two passes.
        for _ in range(4 * SLOTS_PER_BUCKET):
            matches = self._buckets[bucket] == fingerprint[:, None]
            matched_idx = np.flatnonzero(matches.any(axis=1))
            cells = bucket[matched_idx] * SLOTS_PER_BUCKET + matches[
                matched_idx
            ].argmax(axis=1)
            cells, first_idx = np.unique(cells, return_index=True)
            self._buckets.flat[cells] = 0
            bucket = np.delete(self._other(bucket, fingerprint), matched_idx[first_idx])
            fingerprint = np.delete(fingerprint, matched_idx[first_idx])
        if len(fingerprint):
            raise KeyError("a hash to delete is not in the filter")

    def _home(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return hashes & self._mask, np.maximum(hashes >> 48 & 0xFFFF, 1)

    def _other(self, bucket: np.ndarray, fingerprint: np.ndarray) -> np.ndarray:
        return (bucket ^ fingerprint * 0x9E3779B97F4B >> 16) & self._mask
