"""Jobs that read rating files and list, for each movie pair, the users who rated both movies."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyway.functions.fields import render_template
from tallyway.jobs.output import screened_output
from tallyway.operators.lists import list_fragments
from tallyway.operators.pairs import (
    arrival_pairs,
    rater_lists,
    rater_pages,
    rating_pairs,
)
from tallyway.operators.skew import find_hot_keys
from tallyway.sources import files, records, scratch
from tallyway.sources.joined import write_fragments
from tallyway.sources.lines import (
    compute_input_fingerprint,
    read_lines,
    read_placed_lines,
    write_lines,
)

STAGED, GROUPED = "out1", "out2"
# Tuple text can't be parsed if IDs contain commas, so the rows can also be saved here as Parquet.
TUPLE_TABLE = "_table"
# Metadata file recording the input and options that produced the staged pairs.
ORIGIN_NOTE = "_origin.json"

_ITEMS = ["item_a", "item_b"]
_RATER = ["user_id", "rating_a", "rating_b"]
_PAIR = [*_ITEMS, *_RATER]


def stage_pairs(
    spark: SparkSession,
    input_path: str,
    output_dir: str,
    *,
    strict: bool = False,
    arrival_order: bool = False,
    sort_by_user: bool = True,
) -> None:
    """Write each pair of a user's ratings as ``item,item::<TAB>(user, rating, rating)``.

    Ratings are kept as strings, in the same order as their movies. ``arrival_order`` writes the
    legacy format instead, in which ratings stay in input line order.
    """
    read_fn = read_placed_lines if arrival_order else read_lines
    parsed_df = records.parse_text_ratings(read_fn(spark, input_path))
    metadata = _origin(spark, input_path, strict, arrival_order)
    with screened_output(parsed_df, output_dir, strict) as (ratings_df, staging_dir):
        if arrival_order:
            positioned_df = scratch.save(
                ratings_df.withColumn("place", F.struct("file_name", "place"))
            )
            pairs = (
                arrival_pairs(positioned_df, order="place").drop("crossed").toDF(*_PAIR)
            )
        else:
            pairs = rating_pairs(ratings_df)
        if sort_by_user:
            # Including the movies in the sort key lets a heavy user's records span several files.
            # Materialize first: the sort samples its input, which would recompute the pairs.
            pairs = scratch.save(pairs).orderBy("user_id", "item_a", "item_b")
        write_lines(
            pairs, render_template(records.STAGED_PAIR_LINE, *_PAIR), staging_dir
        )
        files.write_or_verify_metadata(spark, f"{staging_dir}/{ORIGIN_NOTE}", metadata)


def group_staged_pairs(
    spark: SparkSession,
    input_path: str,
    output_dir: str,
    *,
    strict: bool = False,
    users_ascending: bool = False,
    page_size: int | None = None,
) -> None:
    """Group staged records into ``pair<TAB>[(user, rating, rating),...]`` lines, sorted by pair.

    Line length is unbounded by default. If ``page_size`` is set, a pair with more raters than that
    is split across consecutive lines, for readers that must hold a whole line in memory.
    """
    parsed_df = records.parse_staged_pairs(read_lines(spark, input_path))
    with screened_output(parsed_df, output_dir, strict) as (pairs, staging_dir):
        descending = not users_ascending
        if page_size is None:
            _write_rater_lists(
                pairs,
                ["pair"],
                records.KEY_VALUE_LINE,
                ",",
                staging_dir,
                descending,
                True,
            )
        else:
            pages_df = rater_pages(pairs, page_size, ["pair"], descending=descending)
            write_lines(
                pages_df,
                render_template(records.KEY_VALUE_LINE, "pair", "raters"),
                staging_dir,
            )


def co_ratings_in_two_stages(
    spark: SparkSession,
    input_path: str,
    output_dir: str,
    *,
    strict: bool = False,
    arrival_order: bool = False,
    users_ascending: bool = False,
    page_size: int | None = None,
) -> None:
    """Stage the pairs in ``<output_dir>/out1`` and group them into ``<output_dir>/out2``.

    Each directory is published atomically. The job resumes from a completed ``out1`` if it was
    built from the same files with the same options. It fails at startup if any other ``out1``
    exists, or if ``out2`` exists.
    """
    staged_dir = f"{output_dir}/{STAGED}"
    grouped_dir = f"{output_dir}/{GROUPED}"
    files.require_absent(spark, grouped_dir)
    if files.exists(spark, metadata_path := f"{staged_dir}/{ORIGIN_NOTE}"):
        files.write_or_verify_metadata(
            spark, metadata_path, _origin(spark, input_path, strict, arrival_order)
        )
    else:
        options = {
            "strict": strict,
            "arrival_order": arrival_order,
            "sort_by_user": False,
        }
        stage_pairs(spark, input_path, staged_dir, **options)
    group_staged_pairs(
        spark,
        staged_dir,
        grouped_dir,
        strict=strict,
        users_ascending=users_ascending,
        page_size=page_size,
    )


def co_ratings_as_tuples(
    spark: SparkSession,
    input_path: str,
    output_dir: str,
    *,
    strict: bool = False,
    keep_table: bool = False,
) -> None:
    """Write ``((item,item),[(user, rating, rating), ...])`` lines, with the larger movie ID first.

    Ratings must be integers, and line length is unbounded. ``keep_table`` also saves the rows as a
    Parquet table, where each list is a single value and is therefore limited to 2 GB.
    """
    parsed_df = records.parse_ratings(read_lines(spark, input_path))
    with screened_output(parsed_df, output_dir, strict) as (ratings_df, staging_dir):
        pairs = scratch.save(rating_pairs(ratings_df, larger_first=True))
        if keep_table:
            rater_lists_df = scratch.save(
                rater_lists(pairs, separator=", "), f"{staging_dir}/{TUPLE_TABLE}"
            )
            write_lines(
                rater_lists_df,
                render_template(records.TUPLE_LINE, *_ITEMS, "raters"),
                staging_dir,
            )
        else:
            _write_rater_lists(pairs, _ITEMS, records.TUPLE_LINE, ", ", staging_dir)


def read_rater_lists(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the output of ``group_staged_pairs`` as ``(pair, n_entries, raters)``."""
    # Entries contain no nested parentheses, so the last '<TAB>[(' marks the start of the list.
    raters = F.concat(F.lit("[("), F.substring_index("line", "\t[(", -1))
    return (
        read_lines(spark, output_dir)
        .withColumn("raters", raters)
        .selectExpr(
            "left(line, length(line) - length(raters) - 1) as pair",
            "bigint(length(raters) - length(replace(raters, '('))) as n_entries",
            "raters",
        )
    )


def read_tuple_table(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the table saved by ``co_ratings_as_tuples``: ``(item_a, item_b, n_entries, raters)``."""
    return spark.read.parquet(f"{output_dir}/{TUPLE_TABLE}")


def _write_rater_lists(
    pairs: DataFrame,
    keys: Sequence[str],
    line_template: str,
    separator: str,
    output_dir: str,
    descending: bool = True,
    sort_keys: bool = False,
) -> None:
    """Write one line per movie pair, splitting hot keys so no single task holds the whole line."""
    prefix, suffix = line_template.format(
        *["{}"] * len(keys), records.RATER_LIST_FORMAT
    ).rsplit("{}", 1)
    hot_keys = find_hot_keys(pairs, keys)
    entry = render_template(records.RATER_FORMAT, *_RATER)
    fragments_df = list_fragments(
        pairs,
        keys,
        _RATER,
        entry,
        separator,
        hot_keys,
        descending=descending,
        sort_keys=sort_keys,
    )
    fragment_text = F.concat(
        F.when(F.col("opens"), render_template(prefix, *keys)).otherwise(separator),
        "entries",
    )
    if hot_keys is None:
        write_lines(fragments_df, F.concat(fragment_text, F.lit(suffix)), output_dir)
    else:
        terminator = F.when(F.col("closes"), f"{suffix}\n").otherwise("")
        write_fragments(fragments_df, F.concat(fragment_text, terminator), output_dir)


def _origin(
    spark: SparkSession, input_path: str, strict: bool, arrival_order: bool
) -> dict:
    return {
        "input": files.absolute_uri(spark, input_path).rstrip("/"),
        "files": compute_input_fingerprint(spark, input_path),
        "strict": strict,
        "arrival_order": arrival_order,
    }
