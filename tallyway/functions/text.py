"""Column expressions for line splitting and tokenization."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def split_tokens(line: Column) -> Column:
    """Split a line on single spaces, preserving case, punctuation and tabs.

    Leading and interior empty tokens are kept and trailing ones are dropped, so an all-space line
    has no tokens. An empty line has one empty token.
    """
    trimmed = F.rtrim(line)
    return F.when((line == "") | (trimmed != ""), F.split(trimmed, " "))


def words(line: Column) -> Column:
    """Split a line on spaces and drop empty tokens."""
    return F.array_remove(F.split(line, " "), "")


def split_multiline_words(text: Column) -> Column:
    """Split text on spaces and line breaks and drop empty tokens."""
    space = F.lit(" ")
    return words(F.replace(F.replace(text, F.lit("\r"), space), F.lit("\n"), space))


def extract_unicode_words(line: Column) -> Column:
    """Extract the maximal runs of Unicode letters, marks and numbers from a line."""
    return F.regexp_extract_all(line, F.lit(r"[\p{L}\p{M}\p{N}]+"), 0)


def split_lines(text: Column) -> Column:
    """Split text on LF, CR or CRLF. As in a file reader, a trailing newline adds no empty line."""
    line_break = r"\r\n|\r|\n"
    return F.when(
        text != "",
        F.split(F.regexp_replace(text, rf"({line_break})\z", ""), line_break),
    )


def sliding_windows(values: Column, width: int) -> Column:
    """Return a window struct per element: ``w0`` is the element, ``w1`` the next, null-padded."""
    shifted = (
        F.slice(values, i + 1, F.size(values)).alias(f"w{i}") for i in range(width)
    )
    return F.arrays_zip(*shifted)
