"""Incremental, exactly-once ingestion of raw lines into typed tables, even from growing files.

The input has ``file_name``, ``line``, and either ``line_id`` or ``place`` for ordering. Each load
writes three tables in one commit: ``accepted``, the typed rows; ``quarantine``, the rejected lines
with their reasons; and ``files``, one row per loaded file *version*. A version is identified by
the file name, line count and content digest, so reloading a folder is idempotent:

- A version that was already loaded is skipped.
- A file that starts with all lines of its latest version was appended to, and only the new lines
  are loaded. If the previous last line was incomplete, its row is replaced by the completed line.
- Different content under a known name, such as after rotation, is loaded in full as a new file.
- With ``follow_renames``, a file that starts with all lines of a file no longer under its old name
  is treated as a rename, and only the new lines are loaded. The ``renames`` table records this.
  Rows keep the name they were loaded under, except the last line's row, which takes the new name.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyway.operators.ordering import number_rows
from tallyway.operators.skew import find_hot_keys, lookup, running_totals_by_key
from tallyway.sources import records, scratch
from tallyway.sources.store import TableStore

LineParser = Callable[[DataFrame], DataFrame]

_FILE_VERSION_KEY = ["file_name", "version"]


@dataclass(frozen=True)
class LoadResult:
    """Counts of new, appended or renamed files, and of the accepted and rejected lines added."""

    n_files: int
    n_accepted: int
    n_rejected: int


def load_ratings(lines: DataFrame, store_dir: str, **options: bool) -> LoadResult:
    """Load ``user::item::rating`` lines.

    With ``strict``, any invalid line aborts the load. With ``append_only``, so does any known file
    that changed other than by appending. Both raise ``RejectedInputError``.

    Use ``follow_renames`` for feeds whose files are rotated or moved once full. A copy counts as
    new if the original keeps its name, as does a file from which no complete line was loaded.
    """
    return _load_incremental(lines, records.parse_ratings, store_dir, **options)


def load_edges(lines: DataFrame, store_dir: str, **options: bool) -> LoadResult:
    """Load ``src,dst,weight`` lines. Accepts the same options as ``load_ratings``."""
    return _load_incremental(lines, records.parse_edges, store_dir, **options)


def read_line_statuses(spark: SparkSession, store_dir: str) -> DataFrame:
    """Return the union of accepted and quarantined rows, each with its ``status``."""
    store = TableStore(spark, store_dir)
    rejected = store.read("quarantine").withColumnRenamed("reason", "status")
    accepted = store.read("accepted").withColumn("status", F.lit(records.STATUS_OK))
    return accepted.unionByName(rejected, allowMissingColumns=True)


def read_ledger(spark: SparkSession, store_dir: str) -> DataFrame:
    """Return one row per loaded file name, for monitoring a feed and auditing its store.

    ``n_versions`` counts the loads that read lines from the file, and ``n_rewrites`` those that
    found it overwritten rather than appended to. ``n_lines`` is the recorded line count, in which
    a line completed later counts once. ``n_accepted`` and ``n_rejected`` are counted from the
    stored tables, and ``balanced`` is true if they sum to ``n_lines``.
    """
    store = TableStore(spark, store_dir)
    versions = _with_renamed_from(store, store.read("files"))
    n_added = "version.n_lines - coalesce(grown_from.n_lines, 0) + int(renamed_from is not null)"
    is_new_file = "grown_from is null or renamed_from is not null"
    entries = versions.selectExpr(
        "file_name", f"{n_added} as n_lines", f"{is_new_file} as begins"
    )
    rename_adjustments = versions.dropna(subset="renamed_from").selectExpr(
        "renamed_from", "-1", "null"
    )
    recorded_counts = (
        entries.union(rename_adjustments)
        .groupBy("file_name")
        .agg(
            F.count("begins").alias("n_versions"),
            F.expr("count_if(begins) - 1 as n_rewrites"),
            F.sum("n_lines").alias("n_lines"),
        )
    )
    stored_counts = _count_statuses_per_file(read_line_statuses(spark, store_dir))
    ledger = recorded_counts.join(stored_counts, "file_name", "full").fillna(0)
    return ledger.withColumn("balanced", F.expr("n_accepted + n_rejected = n_lines"))


def _load_incremental(
    lines: DataFrame,
    parse: LineParser,
    store_dir: str,
    *,
    strict: bool = False,
    append_only: bool = False,
    follow_renames: bool = False,
) -> LoadResult:
    store = TableStore(lines.sparkSession, store_dir)
    n_loads = store.version()
    line_columns = lines.drop("place").columns
    if "place" not in lines.columns:
        lines = lines.withColumn("place", F.col("line_id"))
    lines = lines.fillna("", "file_name")
    with scratch.scope(store.spark):
        ledger = _with_renamed_from(
            store, store.read("files", empty=_empty_ledger(lines).schema)
        )
        if n_loads:
            latest_versions = scratch.save(_get_latest_versions(ledger))
            unchanged = scratch.measure(
                _compute_file_versions(lines)
                .select(*_FILE_VERSION_KEY)
                .join(ledger, _FILE_VERSION_KEY, "semi")
            )
            lines = lookup(lines, unchanged.select("file_name"), ["file_name"], "anti")
        # Files may be appended to at any time, so all later passes read this snapshot.
        lines = scratch.save(lines)
        resume_points = (
            _find_resume_points(lines, latest_versions)
            if n_loads
            else _empty_resume_points(lines, ledger)
        )
        resume_points = resume_points.withColumn(
            "renamed_from", F.lit(None).cast("string")
        )
        if n_loads and follow_renames:
            resume_points = _add_renamed_resume_points(
                scratch.save(resume_points),
                lines,
                latest_versions.join(unchanged.rows, _FILE_VERSION_KEY, "anti"),
            )
        new_versions = scratch.measure(
            _compute_file_versions(lines).join(resume_points, "file_name", "left")
        )
        if n_loads and not new_versions.count:
            return LoadResult(0, 0, 0)
        if n_loads and append_only:
            _require_append_only(new_versions.rows, latest_versions)

        bounds = new_versions.select(
            "file_name", "seam", "seam_is_new", "last.place as last_place"
        )
        parsed = parse(
            lookup(lines, bounds, ["file_name"]).filter("seam is null or place >= seam")
        )
        new_rows = parsed.filter("seam is null or place > seam or seam_is_new")
        new_entries = _with_status_counts(new_versions.rows, new_rows)
        if strict and new_entries.totals["n_rejected"]:
            records.require_no_rejected_rows(new_rows)
        finalized_rows = parsed.filter("place < last_place").drop(
            "place", *bounds.rows.columns[1:]
        )
        last_lines = (
            _get_latest_versions(ledger.unionByName(new_entries.rows))
            .select("last.*")
            .select(*line_columns)
        )
        tables = {
            **_split_by_status(finalized_rows),
            "files": new_entries.rows.drop("renamed_from"),
        }
        if follow_renames:
            tables["renames"] = new_entries.rows.select(
                *_FILE_VERSION_KEY, "renamed_from"
            ).dropna()
        store.commit(
            f"load-{n_loads}",
            add=tables,
            provisional=_split_by_status(scratch.save(parse(last_lines))),
        )
    return LoadResult(new_entries.count, **new_entries.totals)


def _line_digest(line_col: str) -> Column:
    """Hash a line. A file's digest is the sum of these, so one pass yields all prefix digests."""
    return F.xxhash64(line_col).cast("decimal(20)")


def _compute_file_versions(lines: DataFrame) -> DataFrame:
    """Return each file's ``version`` and its ``last`` row."""
    version = F.struct(
        F.count("*").alias("n_lines"), F.sum(_line_digest("line")).alias("digest")
    )
    last_row = F.max_by(F.struct(*lines.columns), "place")
    return lines.groupBy("file_name").agg(
        version.alias("version"), last_row.alias("last")
    )


def _empty_ledger(lines: DataFrame) -> DataFrame:
    return _compute_file_versions(lines).selectExpr(
        "*", "version grown_from", "0L n_accepted", "0L n_rejected"
    )


def _with_renamed_from(store: TableStore, versions: DataFrame) -> DataFrame:
    """Add ``renamed_from``, which is null unless the version was found under a new name."""
    schema = versions.selectExpr(
        *_FILE_VERSION_KEY, "string(null) as renamed_from"
    ).schema
    return versions.join(store.read("renames", empty=schema), _FILE_VERSION_KEY, "left")


def _get_superseded_versions(versions: DataFrame) -> DataFrame:
    """Return the keys of the versions that ``versions`` extend, under their former file names."""
    return versions.select(F.coalesce("renamed_from", "file_name"), "grown_from").toDF(
        *_FILE_VERSION_KEY
    )


def _get_latest_versions(versions: DataFrame) -> DataFrame:
    """Return the versions that no other version extends. Their last lines may be incomplete."""
    return versions.join(_get_superseded_versions(versions), _FILE_VERSION_KEY, "anti")


def _find_resume_points(lines: DataFrame, latest_versions: DataFrame) -> DataFrame:
    """Return the resume point of each file that extends a loaded version (``grown_from``).

    ``seam`` is the position of that version's last line, and ``seam_is_new`` is true if the line
    has been extended since.
    """
    previous = latest_versions.selectExpr(
        "file_name", "version", "version.n_lines", "last.line as begun"
    )
    changed_lines = lookup(
        lines, previous.select("file_name").distinct(), ["file_name"], "semi"
    )
    return _match_longest_prefix(
        _with_prefix_digests(changed_lines).join(previous, ["file_name", "n_lines"])
    )


def _add_renamed_resume_points(
    resume_points: DataFrame, lines: DataFrame, changed_versions: DataFrame
) -> DataFrame:
    """Add resume points for files that extend a changed version no longer under its old name.

    Matching is one-to-one: if several files share a prefix, only as many count as renamed as there
    are orphaned versions with that content.
    """

    def stable_digest(digest_col: str, last_line_col: str) -> Column:
        without_last = F.when(
            F.col("n_lines") > 1, F.col(digest_col) - _line_digest(last_line_col)
        )
        return F.coalesce(without_last, F.col(digest_col))

    orphaned = changed_versions.join(
        _get_superseded_versions(resume_points), _FILE_VERSION_KEY, "anti"
    ).selectExpr(
        "file_name as renamed_from", "version", "version.n_lines", "last.line as begun"
    )
    orphaned = number_rows(orphaned, ["version"], ["renamed_from"], "turn")
    previous = orphaned.filter("turn = 1").withColumn(
        "settled", stable_digest("version.digest", "begun")
    )
    unmatched_lines = _with_prefix_digests(
        lookup(lines, resume_points.select("file_name"), ["file_name"], "anti")
    )
    prefixes = unmatched_lines.withColumn("settled", stable_digest("digest", "line"))
    matches = scratch.save(
        _match_longest_prefix(prefixes.join(previous, ["n_lines", "settled"]))
    )
    rename_targets = number_rows(matches, ["grown_from"], ["file_name"], "turn")
    rename_sources = orphaned.selectExpr(
        "version as grown_from", "turn", "renamed_from"
    )
    return resume_points.unionByName(
        rename_targets.join(rename_sources, ["grown_from", "turn"]).drop("turn")
    )


def _with_prefix_digests(lines: DataFrame) -> DataFrame:
    """Add the running ``n_lines`` and ``digest`` of each file, up to and including each line."""
    hot_keys = find_hot_keys(lines, ["file_name"])
    sums = {"n_lines": F.lit(1), "digest": _line_digest("line")}
    return running_totals_by_key(lines, ["file_name"], ["place"], hot_keys, **sums)


def _match_longest_prefix(candidates: DataFrame) -> DataFrame:
    """Return each file's resume point, given its prefixes joined to versions of the same length."""
    previous_digest = F.col("digest") - _line_digest("line") + _line_digest("begun")
    resume_point = "struct(version as grown_from, place as seam, not line <=> begun as seam_is_new)"
    return (
        candidates.filter(previous_digest == F.col("version.digest"))
        .filter("line <=> begun or begun != '' and startswith(line, begun)")
        .groupBy("file_name")
        .agg(F.expr(f"max({resume_point}) as longest"))
        .select("file_name", "longest.*")
    )


def _empty_resume_points(lines: DataFrame, ledger: DataFrame) -> DataFrame:
    grown_from = F.lit(None).cast(ledger.schema["version"].dataType).alias("grown_from")
    resume_points = lines.select(
        "file_name", grown_from, "place", F.lit(False).alias("seam_is_new")
    )
    return resume_points.withColumnRenamed("place", "seam").limit(0)


def _require_append_only(new_versions: DataFrame, latest_versions: DataFrame) -> None:
    not_extended = latest_versions.join(
        _get_superseded_versions(new_versions), _FILE_VERSION_KEY, "anti"
    )
    new_files = new_versions.filter("grown_from is null or renamed_from is not null")
    rewritten = new_files.join(not_extended, "file_name", "semi").first()
    if rewritten is not None:
        raise records.RejectedInputError(
            f"{rewritten.file_name} has lost or changed loaded lines"
        )


def _count_statuses_per_file(parsed: DataFrame) -> DataFrame:
    is_accepted = F.col("status") == records.STATUS_OK
    return parsed.groupBy("file_name").agg(
        F.count_if(is_accepted).alias("n_accepted"),
        F.count_if(~is_accepted).alias("n_rejected"),
    )


def _with_status_counts(
    versions: DataFrame, new_rows: DataFrame
) -> scratch.MaterializedTable:
    with_counts = versions.join(_count_statuses_per_file(new_rows), "file_name", "left")
    return scratch.measure(
        with_counts.drop("seam", "seam_is_new").fillna(0, ["n_accepted", "n_rejected"]),
        n_accepted=F.expr("coalesce(sum(n_accepted), 0)"),
        n_rejected=F.expr("coalesce(sum(n_rejected), 0)"),
    )


def _split_by_status(parsed: DataFrame) -> dict[str, DataFrame]:
    accepted = records.get_accepted_rows(parsed).drop("line")
    return {"accepted": accepted, "quarantine": records.get_rejected_rows(parsed)}
