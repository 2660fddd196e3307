"""Cross-document line deduplication, backed by an index that supports deleting documents.

Text is split on line feeds; null or empty text counts as one empty line. A line's *key* is the line
with ASCII whitespace stripped and A to Z lowercased, stored as the first 128 bits of its SHA-256.
"""

from __future__ import annotations

import hashlib
import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyway.llm.cuckoo import CuckooFilter
from tallyway.llm.rows import (
    IDENTITY_COLUMNS,
    IDENTITY_FIELDS,
    Batches,
    rows_to_batch,
    select_contents,
    wrap_with_identity,
    slice_batches,
    map_batches,
    tuples,
    unwrap_row,
)
from tallyway.operators.merging import latest_by, sum_by
from tallyway.operators.skew import lookup, default_partition_count
from tallyway.sources import scratch
from tallyway.sources.scratch import MaterializedTable
from tallyway.sources.store import INITIAL_LOAD, TableStore

# Target number of lines per filter probe group, and of corpus lines per shard.
PROBE_ROWS, SHARD_ROWS = 500_000, 4_000_000

_LINE_KEYS_SCHEMA = pa.schema(
    [*IDENTITY_FIELDS, ("line", pa.int32()), ("key", pa.binary())]
)
_FILTER_SCHEMA = "shard int, filter binary"
_TABLE_SCHEMAS = {
    "holders": "key binary, doc_id bigint, held bigint",
    "counts": "key binary, documents bigint, keeper bigint, version int",
    "filters": f"{_FILTER_SCHEMA}, version int",
}


def deduplicate_lines(
    docs: DataFrame, min_chars: int = 10, min_documents: int = 2
) -> DataFrame:
    """Run ``LineIndex.deduplicate`` on a standalone corpus, using an index in scratch storage."""
    lines = scratch.measure(_extract_line_keys(docs, min_chars))
    shards = max(default_partition_count(docs), math.ceil(lines.count / SHARD_ROWS))
    spark = docs.sparkSession
    index = LineIndex(
        spark, scratch.new_scratch_path(spark), shards, min_chars, min_documents
    )
    index._hold(lines.rows, INITIAL_LOAD)
    return index._without_repeats(docs, lines)


class LineIndex:
    """An incremental index of a corpus's line keys, stored under ``folder``.

    The ``holders`` table maps keys to the documents that contain them, and ``counts`` stores each
    key's document count and lowest document id. Keys in at least ``min_documents`` documents are
    also kept in one cuckoo filter per shard, so few lines need an exact lookup. A key is added to
    or removed from its filter only when its exact count crosses that threshold, which makes
    deletions safe.

    Keys shorter than ``min_chars`` code points are ignored. Use one shard per ``SHARD_ROWS`` lines
    expected in the corpus. Each batch is applied atomically and at most once.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        shards: int,
        min_chars: int = 10,
        min_documents: int = 2,
    ):
        self._store = TableStore(spark, folder, _MERGE_FUNCTIONS)
        self._store.pin(shards=shards, min_chars=min_chars, min_documents=min_documents)
        self._shards = shards
        self._min_chars = min_chars
        self._min_documents = min_documents

    def insert(self, docs: DataFrame, batch_id: str) -> None:
        """Index the documents' line keys. Already indexed documents are not counted twice."""
        self._hold(scratch.save(_extract_line_keys(docs, self._min_chars)), batch_id)

    def delete(self, docs: DataFrame, batch_id: str) -> None:
        """Remove documents from the index by ``doc_id``, as if they had never been inserted."""
        if self._store.has(batch_id):
            return
        deleted_ids = docs.select(F.col("doc_id").cast("long"))
        retractions = scratch.save(
            self._stored("holders", deleted_ids).withColumn("held", -F.col("held"))
        )
        keys = retractions.select("key")
        remaining = _merge_memberships(
            self._stored("holders", keys).unionByName(retractions)
        )
        counts = _count_documents_per_key(
            remaining.union(retractions.selectExpr("key", "null", "0L"))
        )
        self._commit(batch_id, retractions, self._stored("counts", keys), counts)

    def deduplicate(self, docs: DataFrame) -> DataFrame:
        """Drop duplicate lines from all but the lowest-id document that contains them.

        Replaces ``text`` with the remaining lines, and adds ``n_lines`` (the original count) and
        ``n_dropped``. Null text stays null. Duplicate rows get the same result, and rows without an
        id keep all lines. The input is not modified, so rerunning after a deletion restores lines.
        """
        return self._without_repeats(
            docs, scratch.measure(_extract_line_keys(docs, self._min_chars))
        )

    def reference_counts(self) -> DataFrame:
        """Return ``(key, documents, keeper)``: each key's document count and lowest document id."""
        return (
            self._store.read("counts", _TABLE_SCHEMAS["counts"])
            .filter("documents > 0")
            .drop("version")
        )

    def _hold(self, lines: DataFrame, batch_id: str) -> None:
        if self._store.has(batch_id):
            return
        existing = self._stored("holders", lines.select("doc_id"))
        new = (
            lines.select("key", "doc_id")
            .distinct()
            .join(existing, ["key", "doc_id"], "anti")
        )
        new = scratch.save(new).withColumn("held", F.lit(1).cast("long"))
        old_counts = self._stored("counts", new.select("key"))
        counts = _count_documents_per_key(
            new.union(old_counts.select("key", "keeper", "documents"))
        )
        self._commit(batch_id, new, old_counts, counts)

    def _stored(self, table: str, lookup_keys: DataFrame) -> DataFrame:
        """Return a table's current rows that match ``lookup_keys``, filtering before the merge."""
        rows = self._store.read_unmerged(table, _TABLE_SCHEMAS[table])
        if not self._store.version():
            return rows
        return _MERGE_FUNCTIONS[table](
            lookup(rows, lookup_keys.distinct(), lookup_keys.columns, "semi")
        )

    def _commit(
        self,
        batch_id: str,
        membership_deltas: DataFrame,
        old_counts: DataFrame,
        counts: DataFrame,
    ) -> None:
        """Commit membership changes and their keys' new counts, and update the filters to match."""
        counts = scratch.save(counts)
        is_duplicate = F.col("documents") >= self._min_documents
        filter_changes = (
            counts.withColumn("enters", is_duplicate)
            .join(old_counts.select("key", is_duplicate.alias("was_in")), "key", "left")
            .filter("enters != coalesce(was_in, false)")
            .select(*self._address(), "enters")
        )
        filters = filter_changes.groupBy("shard").cogroup(
            self._filters().groupBy("shard")
        )
        updated = scratch.measure(
            filters.applyInArrow(_update_filter, _FILTER_SCHEMA),
            full=F.expr("count_if(filter is null)"),
        )
        filters = updated.rows.dropna()
        if updated.totals["full"]:
            # Safe to broadcast: at most one row per shard.
            full_shards = F.broadcast(updated.rows.filter("filter is null"))
            current = (
                self.reference_counts().join(counts, "key", "anti").unionByName(counts)
            )
            members = (
                current.filter(is_duplicate)
                .select(*self._address())
                .join(full_shards, "shard", "semi")
            )
            filters = filters.union(
                members.groupBy("shard").applyInArrow(_build_filter, _FILTER_SCHEMA)
            )
        version = F.lit(self._store.version())
        tables = {
            "holders": membership_deltas,
            "counts": counts.withColumn("version", version),
            "filters": filters.withColumn("version", version),
        }
        self._store.commit(
            batch_id, **{"add" if self._store.version() else "replace": tables}
        )

    def _without_repeats(self, docs: DataFrame, lines: MaterializedTable) -> DataFrame:
        duplicate_keys = self.reference_counts().filter(
            F.col("documents") >= self._min_documents
        )
        confirmed = lookup(
            scratch.save(self._suspects(lines)),
            duplicate_keys.drop("documents"),
            ["key"],
        )
        dropped = (
            confirmed.filter("doc_id != keeper")
            .groupBy(*IDENTITY_COLUMNS)
            .agg(F.collect_set("line").alias("dropped"))
        )
        joined = wrap_with_identity(docs).join(dropped, IDENTITY_COLUMNS, "left")
        with_lines = joined.withColumn(
            "lines", F.split(F.coalesce("row.text", F.lit("")), "\n")
        )
        kept_lines_sql = "transform(array_except(sequence(0, size(lines) - 1), dropped), at -> lines[at])"
        return unwrap_row(
            with_lines,
            text=F.expr(
                f"if(dropped is null, row.text, array_join({kept_lines_sql}, '\\n'))"
            ),
            n_lines=F.size("lines").cast("long"),
            n_dropped=F.coalesce(F.array_size("dropped"), F.lit(0)).cast("long"),
        )

    def _suspects(self, lines: MaterializedTable) -> DataFrame:
        """Return candidate duplicates: the lines that match their shard's filter.

        Large shards are salted and their filter is replicated, to spread the work across tasks.
        """
        probes = lines.rows.select("*", *self._address())
        rows_per_group = min(
            PROBE_ROWS, lines.count // (4 * default_partition_count(probes)) + 1
        )
        salt_counts = probes.groupBy("shard").agg(
            F.ceil(F.count("*") / rows_per_group).alias("copies")
        )
        # Safe to broadcast: at most one row per shard.
        salt_counts = F.broadcast(scratch.save(salt_counts))
        salt = F.pmod(F.xxhash64("doc_id", "line"), "copies")
        all_salts = F.explode(F.expr("sequence(0L, copies - 1)"))
        probes = (
            probes.join(salt_counts, "shard").withColumn("copy", salt).drop("copies")
        )
        filters = (
            self._filters().join(salt_counts, "shard").withColumn("copy", all_salts)
        )
        cogrouped = probes.groupBy("shard", "copy").cogroup(
            filters.groupBy("shard", "copy")
        )
        return cogrouped.applyInArrow(_accepted, lines.rows.schema)

    def _filters(self) -> DataFrame:
        return self._store.read("filters", _TABLE_SCHEMAS["filters"]).drop("version")

    def _address(self) -> list[Column]:
        return [
            F.pmod(F.hash("key"), self._shards).alias("shard"),
            F.xxhash64("key").alias("hash"),
        ]


def _extract_line_keys(docs: DataFrame, min_chars: int) -> DataFrame:
    texts = select_contents(docs).filter("doc_id is not null")
    return map_batches(texts, partial(_hash_lines, min_chars), _LINE_KEYS_SCHEMA)


def _hash_lines(min_chars: int, batches: Batches) -> Batches:
    for batch in slice_batches(batches, "content", 2 << 20):
        rows = (
            (doc_id, revision, line_number, hashlib.sha256(key).digest()[:16])
            for doc_id, revision, content in tuples(batch)
            for line_number, key in enumerate(
                map(bytes.strip, content.lower().split(b"\n"))
            )
            if len(key) >= 4 * min_chars
            or len(key.decode(errors="replace")) >= min_chars
        )
        yield rows_to_batch(rows, _LINE_KEYS_SCHEMA)


def _update_filter(flips: pa.Table, stored: pa.Table) -> pa.Table:
    """Apply changes to a shard's filter. Return no row if unchanged, a null filter on overflow."""
    if not flips.num_rows:
        return stored.slice(0, 0)
    if not stored.num_rows:
        return _build_filter(flips)
    hashes = flips["hash"].to_numpy()
    is_insert = flips["enters"].to_numpy()
    cuckoo_filter = CuckooFilter(stored["filter"][0].as_py())
    cuckoo_filter.delete(hashes[~is_insert])
    return _to_filter_row(
        flips,
        cuckoo_filter.to_bytes() if cuckoo_filter.insert(hashes[is_insert]) else None,
    )


def _build_filter(members: pa.Table) -> pa.Table:
    hashes = np.sort(members["hash"].to_numpy())
    return _to_filter_row(members, CuckooFilter.holding(hashes).to_bytes())


def _to_filter_row(shard_rows: pa.Table, filter_bytes: bytes | None) -> pa.Table:
    return pa.table(
        {
            "shard": shard_rows["shard"][:1],
            "filter": pa.array([filter_bytes], pa.binary()),
        }
    )


def _accepted(probes: pa.Table, stored: pa.Table) -> pa.Table:
    lines = probes.select(_LINE_KEYS_SCHEMA.names)
    if not stored.num_rows:
        return lines.slice(0, 0)
    cuckoo_filter = CuckooFilter(stored["filter"][0].as_py())
    return lines.filter(cuckoo_filter.contains(probes["hash"].to_numpy()))


def _count_documents_per_key(memberships: DataFrame) -> DataFrame:
    aggregates = F.sum("held").alias("documents"), F.min("doc_id").alias("keeper")
    return memberships.groupBy("key").agg(*aggregates)


def _merge_memberships(rows: DataFrame) -> DataFrame:
    return sum_by("key", "doc_id")(rows).filter("held != 0")


# Zero counts are kept as tombstones, because they override the key's earlier counts.
_MERGE_FUNCTIONS = {
    "holders": _merge_memberships,
    "counts": latest_by(["key"], ["version"]),
    "filters": latest_by(["shard"], ["version"]),
}
