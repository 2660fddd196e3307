"""Parquet tables with atomic, idempotent batch commits.

Each batch writes new Parquet folders (parts), then a small commit manifest listing the parts of
each table. Readers use the latest manifest, so a failure at any point leaves the previous version
readable. A store supports only one writer at a time.
"""

from __future__ import annotations

import json
from bisect import bisect_left
from collections import deque
from collections.abc import Callable, Mapping
from operator import itemgetter
from urllib.parse import quote

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyway.sources import files, scratch

MergeFunction = Callable[[DataFrame], DataFrame]
Schema = str | StructType | None

# A table's newest parts are compacted when its part count would exceed this limit.
MAX_PARTS = 16
# A writer deletes folders it created once this many newer versions no longer reference them.
KEPT_VERSIONS = 8
# Approximate number of ranges covering the lookup keys, for row filtering and for file pruning.
RANGES, RANGES_PER_FILE = 64, 8
# Batch ID for a job's initial load.
INITIAL_LOAD = "initial-load"
# Commit file names consist of the version, zero-padded to this width, and the batch ID.
VERSION_DIGITS = 10

_PLACE, _BOUNDS = "_place", "_bounds.json"


class TableStore:
    """A collection of versioned tables under ``root``.

    ``merges`` maps tables to functions that merge rows with the same key. These tables are
    merge-on-read: a commit writes only the batch's rows. The function also runs on subsets of
    batches during compaction, so it must preserve rows that retract rows in other batches.

    ``orders`` maps tables to SQL expressions for a 64-bit sort key, such as a timestamp or a key
    hash. ``read_near`` uses the sort key to skip most of the table.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        merges: Mapping[str, MergeFunction] | None = None,
        orders: Mapping[str, str] | None = None,
    ):
        self.spark = spark
        self.root = root
        self._commits = f"{root}/commits"
        self._merges = merges or {}
        self._orders = orders or {}
        self._made: dict[str, files.ManagedTempFolder] = {}
        self._in_use: deque[set[str]] = deque(maxlen=KEPT_VERSIONS)

    def pin(self, **parameters: str | int) -> None:
        """Record the job parameters on first use, and fail if later calls pass different ones."""
        files.write_or_verify_metadata(
            self.spark, f"{self.root}/parameters.json", parameters
        )

    def version(self) -> int:
        """Return the number of committed batches."""
        return files.count_entries(self.spark, self._commits)

    def has(self, batch_id: str) -> bool:
        """Return whether the batch has been committed."""
        pattern = f"{'?' * VERSION_DIGITS}.{quote(batch_id, safe='')}"
        return files.count_entries(self.spark, self._commits, pattern) > 0

    def read(self, table: str, empty: Schema = None) -> DataFrame:
        """Read a table's current rows. A missing table reads as empty if ``empty`` gives a schema."""
        entry = self._tables().get(table)
        if entry is None:
            return self._unwritten(table, empty)
        if not entry["deltas"]:
            return self._scan(table, entry).drop(_PLACE)
        if table not in self._merges:
            raise LookupError(
                f"{table!r} in {self.root} can't be read without its merge rule"
            )
        return self._merges[table](self._scan(table, entry).drop(_PLACE))

    def read_unmerged(self, table: str, empty: Schema = None) -> DataFrame:
        """Like ``read``, but skip the merge function so callers can filter keys before merging."""
        entry = self._tables().get(table)
        return (
            self._scan(table, entry).drop(_PLACE)
            if entry
            else self._unwritten(table, empty)
        )

    def read_earlier(self, table: str) -> DataFrame | None:
        """Return unmerged rows from before the table's last batch, or None if it was compacted."""
        entry = self._tables()[table]
        *earlier_parts, last_part = (
            part for part in entry["parts"] if "provisional" not in part
        )
        if last_part["batches"] > 1:
            return None
        return self._scan(table, {**entry, "parts": earlier_parts}).drop(_PLACE)

    def read_near(
        self,
        table: str,
        lookup_df: DataFrame,
        empty: Schema = None,
        before: int = 0,
        after: int = 0,
    ) -> DataFrame:
        """Read a superset of the unmerged rows with sort keys at or near those in ``lookup_df``.

        The sort expression must also resolve against ``lookup_df``. Files whose key range cannot
        contain a match are pruned, and Parquet statistics skip pages within the remaining files.
        """
        entry = self._tables().get(table)
        if entry is None:
            return self._unwritten(table, empty)
        file_stats = [
            file for part in entry["parts"] for file in self._files(table, part)
        ]
        sort_keys_df = lookup_df.selectExpr(f"{self._orders[table]} as place")
        ranges = _compute_covering_ranges(
            sort_keys_df, max(RANGES, RANGES_PER_FILE * len(file_stats))
        )
        ranges = [(low - before, high + after) for low, high in ranges]
        matching_paths = [
            path for path, *bounds in file_stats if _overlaps_any_range(*bounds, ranges)
        ]
        ranges = _merge_nearby_ranges(ranges)
        group_size = len(ranges) // (2 * RANGES) + 1
        range_groups = (
            ranges[start : start + group_size]
            for start in range(0, len(ranges), group_size)
        )
        predicate = " or ".join(
            f"{_PLACE} between {group[0][0]} and {group[-1][1]}"
            for group in range_groups
        )
        return (
            self._scan(table, entry, matching_paths)
            .filter(predicate or "false")
            .drop(_PLACE)
        )

    def unused_folders(self) -> list[str]:
        """List table folders not referenced by any retained version, for manual cleanup.

        A writer deletes only folders it created, so earlier runs leave orphans behind. The result
        also includes the folders of any batch that is still being written.
        """
        recent_commits = files.list_entry_names(self.spark, self._commits)[
            -KEPT_VERSIONS:
        ]
        manifests = [self._version(name) for name in recent_commits]
        entries = (entry for manifest in manifests for entry in manifest.values())
        referenced_parts = {
            part["name"] for entry in entries for part in entry["parts"]
        }
        return [
            f"{self.root}/{table}/{name}"
            for table in sorted(set().union(*manifests))
            for name in files.list_entry_names(self.spark, f"{self.root}/{table}")
            if name not in referenced_parts
        ]

    def commit(
        self,
        batch_id: str,
        add: Mapping[str, DataFrame] | None = None,
        replace: Mapping[str, DataFrame] | None = None,
        provisional: Mapping[str, DataFrame] | None = None,
    ) -> None:
        """Atomically append to some tables and overwrite others, skipping a committed batch.

        An appended table may also receive ``provisional`` rows, which its next batch discards.
        """
        if self.has(batch_id):
            return
        version = self.version() + 1
        manifest = self._tables()
        for table, df in (add or {}).items():
            manifest[table] = self._add(
                table, df, manifest.get(table) or _build_manifest_entry(df, [], False)
            )
        for table, df in (replace or {}).items():
            manifest[table] = _build_manifest_entry(
                df, [self._write(table, df)], deltas=False
            )
        for table, df in (provisional or {}).items():
            manifest[table]["parts"].append(
                self._write(table, df) | {"provisional": True}
            )
        if self.version() >= version:
            raise OSError(
                f"another writer changed {self.root} during batch {batch_id!r}"
            )
        commit_name = f"{version:0{VERSION_DIGITS}}.{quote(batch_id, safe='')}"
        files.write_note(
            self.spark, f"{self._commits}/{commit_name}", json.dumps(manifest)
        )
        self._in_use.append(
            {part["name"] for entry in manifest.values() for part in entry["parts"]}
        )
        for expired in set(self._made).difference(*self._in_use):
            self._made.pop(expired).remove()

    def _add(self, table: str, rows: DataFrame, entry: dict) -> dict:
        """Append a batch, with size-tiered compaction (by batch count) at ``MAX_PARTS`` parts."""
        parts = [part for part in entry["parts"] if "provisional" not in part]
        parts_to_compact, batch_count = [], 1
        while (
            len(parts) >= MAX_PARTS
            or parts_to_compact
            and parts
            and parts[-1]["batches"] <= batch_count
        ):
            parts_to_compact.append(parts.pop())
            batch_count += parts_to_compact[-1]["batches"]
        if parts_to_compact:
            rows = (
                self._scan(table, {**entry, "parts": parts_to_compact})
                .drop(_PLACE)
                .unionByName(rows)
            )
            rows = self._merges[table](rows) if table in self._merges else rows
        has_deltas = entry["deltas"] or table in self._merges
        return _build_manifest_entry(
            rows, [*parts, self._write(table, rows, batch_count)], has_deltas
        )

    def _write(self, table: str, rows: DataFrame, batches: int = 1) -> dict:
        folder = files.ManagedTempFolder(self.spark, f"{self.root}/{table}")
        self._made[folder.name] = folder
        part = {"name": folder.name, "batches": batches}
        if table not in self._orders:
            rows.write.parquet(folder.path)
            return part
        keyed_df = rows.withColumn(_PLACE, F.expr(self._orders[table]))
        observation = Observation()
        bounds = F.min(_PLACE).alias("low"), F.max(_PLACE).alias("high")
        partitioned_df = keyed_df.repartitionByRange(_PLACE).observe(
            observation, *bounds
        )
        saved_df = scratch.save(
            partitioned_df.sortWithinPartitions(_PLACE), folder.path
        )
        if files.count_entries(self.spark, folder.path) > 1:
            file_stats = (
                saved_df.groupBy("_metadata.file_name").agg(*bounds).dropna().collect()
            )
            files.write_note(
                self.spark, f"{folder.path}/{_BOUNDS}", json.dumps(file_stats)
            )
        return part | observation.get

    def _files(self, table: str, part: dict) -> list[tuple[str, int, int]]:
        """Return a part's paths, each with its minimum and maximum sort key."""
        folder = f"{self.root}/{table}/{part['name']}"
        if not files.exists(self.spark, f"{folder}/{_BOUNDS}"):
            return [] if part["low"] is None else [(folder, part["low"], part["high"])]
        file_stats = json.loads(
            files.read_metadata_file(self.spark, f"{folder}/{_BOUNDS}")
        )
        return [(f"{folder}/{name}", low, high) for name, low, high in file_stats]

    def _tables(self) -> dict[str, dict]:
        version = self.version()
        if version == 0:
            return {}
        commit_names = files.list_entry_names(
            self.spark, self._commits, f"{version:0{VERSION_DIGITS}}.*"
        )
        if not commit_names:
            raise OSError(
                f"the commit files in {self._commits} are not numbered 1 to {version}"
            )
        return self._version(commit_names[0])

    def _version(self, name: str) -> dict[str, dict]:
        return json.loads(
            files.read_metadata_file(self.spark, f"{self._commits}/{name}")
        )

    def _unwritten(self, table: str, schema: Schema) -> DataFrame:
        if schema is None:
            raise FileNotFoundError(f"no table {table!r} in {self.root}")
        return self.spark.createDataFrame([], schema).limit(0)

    def _scan(
        self, table: str, entry: dict, paths: list[str] | None = None
    ) -> DataFrame:
        schema = StructType.fromJson(entry["schema"]).add(_PLACE, "long")
        if paths is None:
            paths = [f"{self.root}/{table}/{part['name']}" for part in entry["parts"]]
        reader = self.spark.read.schema(schema)
        return reader.parquet(*paths) if paths else self._unwritten(table, schema)


def _build_manifest_entry(rows: DataFrame, parts: list[dict], deltas: bool) -> dict:
    return {"parts": parts, "schema": rows.schema.jsonValue(), "deltas": deltas}


def _compute_covering_ranges(places: DataFrame, count: int) -> list[tuple[int, int]]:
    """Split sort keys into about ``count`` equal-width buckets and return each one's min and max.

    An outlier in a bucket of its own does not extend the other ranges.
    """
    min_key, max_key = places.agg(F.min("place"), F.max("place")).first()
    if min_key is None:
        return []
    buckets = places.dropna().groupBy(
        F.expr(f"place div {(max_key - min_key) // count + 1}")
    )
    return sorted(
        row[1:] for row in buckets.agg(F.min("place"), F.max("place")).collect()
    )


def _merge_nearby_ranges(ranges: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Merge consecutive ranges when the gap is at most a quarter of the second range's width.

    Small gaps skip little data, and a predicate with many ranges is slow to evaluate on every row.
    """
    merged = ranges[:1]
    for low, high in ranges[1:]:
        if 4 * (low - merged[-1][1]) <= high - low:
            low, _ = merged.pop()
        merged.append((low, high))
    return merged


def _overlaps_any_range(low: int, high: int, ranges: list[tuple[int, int]]) -> bool:
    index = bisect_left(ranges, low, key=itemgetter(1))
    return index < len(ranges) and ranges[index][0] <= high
