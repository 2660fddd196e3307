"""Column expressions to validate, parse, trim and format the fields of delimited records."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters removed by trimming: control characters and the space, U+0000 to U+0020.
TRIM_CHARS = "".join(map(chr, range(0x21)))


def has_field_count(fields: Column, count: int) -> Column:
    """Check that there are at least ``count`` fields, ignoring trailing empty ones."""
    return F.concat_ws("", F.slice(fields, count, F.size(fields))) != ""


def parse_int32(text: Column) -> Column:
    """Parse optionally signed ASCII digits as a 32-bit integer, or return null if invalid.

    A plain cast would also accept padded numbers and, outside ANSI mode, decimals.
    """
    return F.when(text.rlike(r"\A[+-]?[0-9]+\z"), text.try_cast("int"))


def parse_unix_timestamp(text: Column) -> Column:
    """Parse 1 to 10 ASCII digits of Unix seconds as a timestamp, or return null if invalid."""
    return F.when(
        text.rlike(r"\A[0-9]{1,10}\z"), F.timestamp_seconds(text.try_cast("bigint"))
    )


def trim_whitespace(text: Column) -> Column:
    """Strip leading and trailing ``TRIM_CHARS``."""
    return F.btrim(text, F.lit(TRIM_CHARS))


def render_template(template: str, *columns: Column | str) -> Column:
    """Fill each ``{}`` placeholder with a column value, rendering nulls as empty strings.

    This compiles to a plain concatenation, whereas ``format_string`` would run a formatter per row.
    """
    prefix, *suffixes = template.split("{}")
    parts = [F.lit(prefix)]
    for column, suffix in zip(columns, suffixes, strict=True):
        value = F.col(column) if isinstance(column, str) else column
        parts += [value.cast("string"), F.lit(suffix)]
    return F.concat_ws("", *parts)
