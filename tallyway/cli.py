"""Word counts, co-rated movie pairs, shortest paths and output reconciliation on Spark."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import asdict, is_dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from tallyway import streaming
from tallyway.jobs import (
    audit,
    backtest,
    co_ratings,
    history,
    ingest,
    merges,
    reconcile,
    recovery,
    routes,
    summaries,
    text,
    training,
)
from tallyway.operators.graph.bottlenecks import minimum_cut
from tallyway.operators.graph.search import NegativeCycleError
from tallyway.operators.graph.structure import drop_incomplete_edges
from tallyway.plans.catalog import REPORTS
from tallyway.session import build_session
from tallyway.sources import files
from tallyway.sources.lines import read_lines, read_placed_lines
from tallyway.sources.records import RejectedInputError
from tallyway.sources.store import INITIAL_LOAD, TableStore
from tallyway.sources.tables import SCHEMAS

LOADS = {"ratings": ingest.load_ratings, "edges": ingest.load_edges}

# Maps each stored table to its (initial load function, batch merge function).
MERGES = {
    "word-counts": (None, merges.merge_word_counts),
    "ratings": (merges.load_current_ratings, merges.upsert_ratings),
    "pair-totals": (merges.load_pair_totals, merges.merge_pair_totals),
    "links": (merges.load_links, merges.merge_link_changes),
    "link-history": (history.load_link_history, history.merge_link_history),
    "routes": (routes.load_route_table, routes.refresh_route_table),
}

SUMMARIES = {
    "word-index": text.write_index,
    "word-frequencies": summaries.write_word_summary,
    "audiences": summaries.write_audience_summary,
}

MODELS = {
    "ratings": training.train_rating_model,
    "recommender": training.train_recommender,
    "topics": training.train_topics,
    "word-vectors": training.train_word_vectors,
}

# Maps each stream to its (job class, Parquet input schema). A schema of None means text input.
STREAMS = {
    "word-counts": (streaming.WordCounts, None),
    "daily-word-counts": (streaming.DailyWordCounts, SCHEMAS["text_lines"]),
    "last-ratings": (streaming.LastRatings, SCHEMAS["rating_lines"]),
    "movie-windows": (streaming.MovieWindows, SCHEMAS["movie_ratings"]),
    "co-ratings": (streaming.CoRatingTotals, SCHEMAS["movie_ratings"]),
    "sessions": (streaming.SessionBaskets, SCHEMAS["movie_ratings"]),
    "close-pairs": (streaming.ClosePairs, SCHEMAS["movie_ratings"]),
    "route-costs": (streaming.RouteCosts, None),
    "differences": (streaming.OpenDifferences, None),
}

FLAG_HELP = {
    "--strict": "fail on a rejected line instead of putting it in quarantine",
    "--append-only": "fail if a known file has changed other than by growing",
    "--follow-renames": "know a rotated or moved file by its lines, and load only its new ones",
    "--arrival-order": "leave each pair's ratings in the order of the input lines",
    "--users-ascending": "list raters in ascending order",
    "--keep-table": "also keep the result as Parquet, in the subfolder _table",
    "--many-files": "write the report as several files, in name order",
    "--exhaustive": "find the best cycle-free routes, so that negative cycles are allowed",
    "--ignore-names": "treat each side as one file",
    "--merge-parts": "treat the part-* files of a folder as one file",
}


class UsageError(ValueError):
    """Raised when a command is given an invalid combination of options."""


# Input and usage errors, reported with a message instead of a stack trace.
HANDLED_ERRORS = (
    OSError,
    AnalysisException,
    RejectedInputError,
    NegativeCycleError,
    UsageError,
)


def load(
    spark: SparkSession, kind: str, input_path: str, store_dir: str, **switches
) -> object:
    """Validate text files and load their new lines into a typed table."""
    return LOADS[kind](read_placed_lines(spark, input_path), store_dir, **switches)


def ledger(spark: SparkSession, store_dir: str, output_dir: str) -> dict[str, int]:
    """Export a store's ingestion ledger: what each file added and whether its counts reconcile."""
    files.require_absent(spark, output_dir)
    _export_parquet(ingest.read_ledger(spark, store_dir), output_dir)
    agg_exprs = "count(*) as n_files", "count_if(not balanced) as n_unbalanced"
    return spark.read.parquet(output_dir).selectExpr(*agg_exprs).first().asDict()


def merge(
    spark: SparkSession,
    kind: str,
    batch_path: str,
    store_dir: str,
    batch_id: str,
    initial: str | None,
    source: str | None,
    export: str | None,
) -> None:
    """Merge a Parquet batch into a stored table, unless that batch ID was already applied."""
    load_fn, merge_fn = MERGES[kind]
    if initial and load_fn is None:
        merge_fn(spark.read.parquet(initial), store_dir, INITIAL_LOAD)
    elif initial:
        options = (
            {"source": _require_option(source, "--source")} if kind == "routes" else {}
        )
        load_fn(spark.read.parquet(initial), store_dir=store_dir, **options)
    _export_parquet(
        merge_fn(spark.read.parquet(batch_path), store_dir, batch_id), export
    )


def unused_folders(spark: SparkSession, store_dir: str) -> list[str]:
    """List the store directories that no recent version references, without deleting them."""
    return TableStore(spark, store_dir).unused_folders()


def resumable_paths(
    spark: SparkSession,
    source: str,
    edges_path: str,
    run_dir: str,
    max_steps: int | None,
    export: str | None,
) -> dict[str, bool]:
    """Find shortest paths in a Parquet edge table. Rerun to resume an interrupted search."""
    routes.prepare_search(
        drop_incomplete_edges(spark.read.parquet(edges_path)), source, run_dir
    )
    routes_df = routes.resume_search(spark, run_dir, max_steps)
    if routes_df is not None:
        _export_parquet(routes_df, export)
    return {"finished": routes_df is not None}


def publish_routes(
    spark: SparkSession, source: str, edges_path: str, report_dir: str
) -> None:
    """Write the shortest paths in a Parquet edge table as an auditable report."""
    audit.publish_routes(spark.read.parquet(edges_path), source, report_dir)


def audit_routes(
    spark: SparkSession, report_dir: str, edges_path: str, output_dir: str
) -> object:
    """Check whether a report's routes still exist, cost the same and are the cheapest."""
    return audit.audit_routes(spark.read.parquet(edges_path), report_dir, output_dir)


def bottleneck(
    spark: SparkSession,
    destination: str,
    edges_path: str,
    output_dir: str,
    sources: list[str],
) -> None:
    """Write the minimum edge cut for a destination in a Parquet edge table, with backup routes."""
    files.require_absent(spark, output_dir)
    edges_df = drop_incomplete_edges(spark.read.parquet(edges_path))
    sources_df = spark.createDataFrame(zip(sources), "node string")
    _export_parquet(minimum_cut(edges_df, sources_df, destination), output_dir)


def correct_spelling(
    spark: SparkSession, input_path: str, output_dir: str, min_count: int
) -> None:
    """Suggest a frequent word for each rare word in text files and write the corrected counts."""
    text.correct_spelling(read_lines(spark, input_path), output_dir, min_count)


def backtest_lists(
    spark: SparkSession, log_path: str, feed_path: str, output_dir: str
) -> None:
    """Backtest recommendations from a Parquet rating log against later ratings in text files."""
    backtest.backtest(
        spark.read.parquet(log_path), read_lines(spark, feed_path), output_dir
    )


def summarize(spark: SparkSession, kind: str, input_path: str, output_dir: str) -> None:
    """Build and save an index or sketch from a Parquet table of text lines or ratings."""
    SUMMARIES[kind](spark.read.parquet(input_path), output_dir)


def train(spark: SparkSession, kind: str, input_path: str, output_dir: str) -> object:
    """Train and save a model from a Parquet table of ratings or text lines."""
    return MODELS[kind](spark.read.parquet(input_path), output_dir)


def stream(
    spark: SparkSession,
    kind: str,
    watched_dir: str,
    state_dir: str,
    every: str | None,
    files_per_batch: int | None,
    source: str | None,
    expected: str | None,
    export: str | None,
) -> None:
    """Incrementally update a table from the files in a directory, once or continuously."""
    job_class, schema = STREAMS[kind]
    options = {}
    if job_class is streaming.RouteCosts:
        options["source"] = _require_option(source, "--source")
    if job_class is streaming.OpenDifferences:
        options["expected"] = read_lines(spark, _require_option(expected, "--expected"))
    job = job_class(spark, state_dir, **options)
    if schema is None:
        stream_df = streaming.watch_text(spark, watched_dir, files_per_batch)
    else:
        stream_df = streaming.watch_parquet(spark, watched_dir, schema, files_per_batch)
    job.start(stream_df, every).awaitTermination()
    _export_parquet(job.result(), export)


def report(
    spark: SparkSession,
    kind: str,
    tables_dir: str,
    output_dir: str,
    options: dict | None,
) -> None:
    """Run a built-in report on a directory of Parquet tables and write the result as Parquet."""
    files.require_absent(spark, output_dir)
    _export_parquet(REPORTS[kind](spark, tables_dir, **(options or {})), output_dir)


def build_parser() -> argparse.ArgumentParser:
    """Build the CLI parser. Each command's argument names match its handler's parameter names."""
    parser = argparse.ArgumentParser(prog="tallyway", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable, arg_spec: str, kinds=()
    ) -> argparse.ArgumentParser:
        doc = inspect.getdoc(handler).replace("``", "")
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0], description=doc
        )
        subparser.set_defaults(run=handler)
        if kinds:
            subparser.add_argument(
                "kind", choices=list(kinds), metavar="kind", help="%(choices)s"
            )
        for arg in arg_spec.split():
            kwargs = (
                {"action": "store_true", "help": FLAG_HELP[arg]}
                if arg in FLAG_HELP
                else {}
            )
            subparser.add_argument(arg, **kwargs)
        return subparser

    io_args = "input_path output_dir"
    add_command("word-count", text.count_words, io_args)
    add_command(
        "stage-pairs", co_ratings.stage_pairs, f"{io_args} --strict --arrival-order"
    )
    group_args = f"{io_args} --strict --users-ascending"
    for subparser in (
        add_command("group-pairs", co_ratings.group_staged_pairs, group_args),
        add_command(
            "co-ratings",
            co_ratings.co_ratings_in_two_stages,
            f"{group_args} --arrival-order",
        ),
    ):
        subparser.add_argument(
            "--page-size", type=int, help="the most raters in one line"
        )
    add_command(
        "co-rating-tuples",
        co_ratings.co_ratings_as_tuples,
        f"{io_args} --strict --keep-table",
    )
    add_command("recover-ratings", recovery.recover_ratings, f"{io_args} --strict")
    spelling_parser = add_command("correct-spelling", correct_spelling, io_args)
    spelling_parser.add_argument(
        "--min-count", type=int, default=10, help="what makes a word frequent"
    )
    route_flags = "--strict --many-files --exhaustive"
    add_command(
        "shortest-paths", routes.shortest_paths, f"source {io_args} {route_flags}"
    )
    compare_flags = "--ignore-names --merge-parts"
    compare_args = "expected_path actual_path output_dir"
    for subparser in (
        add_command(
            "check", reconcile.check_outputs, f"{compare_args} {compare_flags}"
        ),
        add_command("diff", reconcile.diff_outputs, f"{compare_args} {compare_flags}"),
    ):
        subparser.add_argument(
            "--skip", nargs="*", help="names to leave out instead of the job markers"
        )
    add_command("publish-routes", publish_routes, "source edges_path report_dir")
    add_command("audit-routes", audit_routes, "report_dir edges_path output_dir")
    bottleneck_parser = add_command(
        "bottleneck", bottleneck, "destination edges_path output_dir"
    )
    bottleneck_parser.add_argument(
        "--sources", nargs="+", required=True, help="where routes may start"
    )
    add_command("backtest", backtest_lists, "log_path feed_path output_dir")
    add_command(
        "load",
        load,
        "input_path store_dir --strict --append-only --follow-renames",
        LOADS,
    )
    add_command("ledger", ledger, "store_dir output_dir")
    add_command("unused-folders", unused_folders, "store_dir")
    add_command("summarize", summarize, io_args, SUMMARIES)
    add_command("train", train, io_args, MODELS)

    merge_parser = add_command("merge", merge, "batch_path store_dir batch_id", MERGES)
    merge_parser.add_argument(
        "--initial", help="Parquet table to start an empty store from"
    )
    resumable_parser = add_command(
        "resumable-paths", resumable_paths, "source edges_path run_dir"
    )
    resumable_parser.add_argument(
        "--max-steps", type=int, help="stop after this many search steps"
    )
    stream_parser = add_command("stream", stream, "watched_dir state_dir", STREAMS)
    stream_parser.add_argument(
        "--every", help="keep running with this interval, such as '1 minute'"
    )
    stream_parser.add_argument(
        "--files-per-batch", type=int, help="the most files in one batch"
    )
    stream_parser.add_argument(
        "--expected", help="folder of approved files, for 'differences'"
    )
    for subparser in (merge_parser, stream_parser):
        subparser.add_argument("--source", help="the vertex that routes start from")
    for subparser in (merge_parser, resumable_parser, stream_parser):
        subparser.add_argument(
            "--export", help="new folder for a Parquet copy of the result"
        )
    report_parser = add_command("report", report, "tables_dir output_dir", REPORTS)
    report_parser.add_argument(
        "--options", type=json.loads, help="parameters, such as '{\"k\": 3}'"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command. The exit code is 1 for a failed check and 2 for an input or usage error."""
    parser = build_parser()
    args = vars(parser.parse_args(argv))
    logging.basicConfig(format="%(name)s: %(message)s")
    logging.getLogger("tallyway").setLevel(logging.INFO)
    handler = args.pop("run")
    try:
        result = handler(SparkSession.getActiveSession() or build_session(), **args)
    except HANDLED_ERRORS as error:
        parser.exit(2, f"tallyway: {error}\n")
    if result is not None:
        print(json.dumps(asdict(result) if is_dataclass(result) else result))
    return (
        1
        if isinstance(result, reconcile.ReconciliationResult) and not result.passed
        else 0
    )


def _require_option(value: str | None, option: str) -> str:
    if value is None:
        raise UsageError(f"this job needs {option}")
    return value


def _export_parquet(df: DataFrame, output_dir: str | None) -> None:
    if output_dir is not None:
        with files.publishing(df.sparkSession, output_dir) as staging_dir:
            df.write.parquet(staging_dir)
