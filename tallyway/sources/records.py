"""The delimited record formats that the jobs read and write.

Every ``parse_*`` function keeps all input rows and columns, and adds the typed fields and a
``status`` column holding ``'ok'`` or the rejection reason. A rejected line's fields are null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyway.functions.fields import (
    has_field_count,
    parse_int32,
    trim_whitespace,
    parse_unix_timestamp,
)

# Text record formats. Other tools read these files, so the delimiters must not change.
RATING_DELIMITER = "::"
EDGE_DELIMITER = ","
KEY_VALUE_LINE = "{}\t{}"
RATER_FORMAT = "({}, {}, {})"
RATER_LIST_FORMAT = "[{}]"
STAGED_PAIR_LINE = "{},{}::\t({}, {}, {})"
TUPLE_LINE = "(({},{}),{})"
ROUTE_LINE = "{},{},{}"
ROUTE_SEPARATOR = "-"
UNREACHABLE_COST = -1

STATUS_OK = "ok"


class RejectedInputError(ValueError):
    """Raised when a strict job encounters an invalid input line."""


def parse_ratings(lines: DataFrame) -> DataFrame:
    """Parse ``user::item::rating::unix_seconds`` with an integer rating and optional timestamp."""
    rating = parse_int32(_get_field(2))
    return _with_status(
        _split_fields(lines, F.col("line"), RATING_DELIMITER),
        faults={"too_few_fields": _has_too_few_fields(), "bad_rating": rating.isNull()},
        user_id=_get_field(0),
        item_id=_get_field(1),
        rating=rating,
        rated_at=parse_unix_timestamp(_get_field(3)),
    )


def parse_text_ratings(lines: DataFrame) -> DataFrame:
    """Parse ``user::item::rating``, keeping the rating as a string.

    Commas and parentheses are rejected because staged pair records use them as delimiters.
    """
    has_reserved_char = F.concat(_get_field(0), _get_field(1), _get_field(2)).rlike(
        "[,()]"
    )
    return _with_status(
        _split_fields(lines, F.col("line"), RATING_DELIMITER),
        faults={
            "too_few_fields": _has_too_few_fields(),
            "reserved_character": has_reserved_char,
        },
        user_id=_get_field(0),
        item_id=_get_field(1),
        rating=_get_field(2),
    )


def parse_staged_pairs(lines: DataFrame) -> DataFrame:
    """Parse ``pair::<TAB>(user, rating_a, rating_b)``. The three values are trimmed strings."""
    split_df = _split_fields(lines, F.col("line"), RATING_DELIMITER).withColumns(
        {"pair": _get_field(0), "entry": trim_whitespace(_get_field(1))}
    )
    values = F.replace(F.replace("entry", F.lit("(")), F.lit(")"))
    return _with_status(
        _split_fields(split_df.drop("fields"), values, ","),
        faults={
            "no_entry": F.col("entry").isNull(),
            "too_few_values": _has_too_few_fields(),
        },
        pair=F.col("pair"),
        user_id=trim_whitespace(_get_field(0)),
        rating_a=trim_whitespace(_get_field(1)),
        rating_b=trim_whitespace(_get_field(2)),
    ).drop("entry")


def parse_pair_ratings(lines: DataFrame) -> DataFrame:
    """Parse staged records into movie pairs and their ratings, rejecting empty users or ratings."""
    staged_df = parse_staged_pairs(lines).withColumnRenamed("status", "fault")
    values = {name: F.col(name) for name in ("user_id", "rating_a", "rating_b")}
    return _with_status(
        _split_fields(staged_df, F.col("pair"), ","),
        faults={
            **{
                reason: F.col("fault") == reason
                for reason in ("no_entry", "too_few_values")
            },
            "not_two_items": F.size("fields") != 2,
            "empty_value": F.least(*values.values()) == "",
        },
        item_a=_get_field(0),
        item_b=_get_field(1),
        **values,
    ).drop("pair", "fault")


def parse_edges(lines: DataFrame) -> DataFrame:
    """Parse ``src,dst,weight`` without trimming or unquoting the fields."""
    weight = parse_int32(_get_field(2))
    return _with_status(
        _split_fields(lines, F.col("line"), EDGE_DELIMITER),
        faults={"too_few_fields": _has_too_few_fields(), "bad_weight": weight.isNull()},
        src=_get_field(0),
        dst=_get_field(1),
        weight=weight.cast("bigint"),
    )


def parse_route_lines(lines: DataFrame) -> DataFrame:
    """Parse the ``node,cost,path`` lines of a route report."""
    return _with_status(
        _split_fields(lines, F.col("line"), EDGE_DELIMITER),
        faults={
            "wrong_field_count": F.size("fields") != 3,
            "bad_cost": ~_get_field(1).rlike(r"\A-?[0-9]{1,18}\z"),
        },
        node=_get_field(0),
        cost=_get_field(1).try_cast("bigint"),
        path=_get_field(2),
    )


def get_accepted_rows(parsed_df: DataFrame) -> DataFrame:
    """Return the valid rows of a parsed input, without the ``status`` column."""
    return parsed_df.filter(F.col("status") == STATUS_OK).drop("status")


def get_rejected_rows(parsed_df: DataFrame) -> DataFrame:
    """Return the rejected lines unchanged, with their source columns and a ``reason``."""
    source_cols = [
        name for name in ("line_id", "file_name") if name in parsed_df.columns
    ]
    return parsed_df.filter(F.col("status") != STATUS_OK).selectExpr(
        *source_cols, "line", "status as reason"
    )


def require_no_rejected_rows(parsed_df: DataFrame) -> None:
    """Raise ``RejectedInputError``, showing one offending line, if any line is rejected."""
    rejected_row = get_rejected_rows(parsed_df).first()
    if rejected_row is not None:
        raise RejectedInputError(f"rejected input line: {rejected_row.asDict()}")


def _split_fields(rows: DataFrame, text: Column, delimiter: str) -> DataFrame:
    if len(delimiter) > 1:
        # Only single-character delimiters avoid a regex split. A newline never occurs in a line.
        text = F.replace(text, F.lit(delimiter), F.lit("\n"))
        delimiter = "\n"
    # The explode blocks predicate pushdown, so each line is split once rather than once per check.
    return rows.withColumn("fields", F.explode(F.array(F.split(text, delimiter))))


def _get_field(index: int) -> Column:
    return F.get("fields", index)


def _has_too_few_fields() -> Column:
    return ~has_field_count(F.col("fields"), 3)


def _with_status(
    rows: DataFrame, faults: dict[str, Column], **values: Column
) -> DataFrame:
    status = F.coalesce(
        *(F.when(condition, reason) for reason, condition in faults.items()),
        F.lit(STATUS_OK),
    )
    parsed_cols = {
        name: F.when(F.col("status") == STATUS_OK, value)
        for name, value in values.items()
    }
    return rows.withColumn("status", status).withColumns(parsed_cols).drop("fields")
