"""Read an explicit list of files as text, regardless of their names.

Spark's readers silently skip some names and treat others as glob patterns, so they only receive
files with plain names. All other files are read directly by tasks, in byte ranges.
"""

from __future__ import annotations

import math
import re
from collections.abc import Sequence
from pathlib import PurePosixPath
from urllib.parse import unquote, urlsplit

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyway.sources.files import ListedFile
from tallyway.sources.lines import relative_file_name
from tallyway.sources.task_io import read_line_ranges

# Input split size: the number of bytes of a file that one task reads.
RANGE_BYTES = 128 << 20
# Estimated cost of opening a file, in equivalent bytes read.
OPEN_BYTES = 4 << 20

# Compressed file extensions that Spark recognizes, mapped to the compatible Arrow codec or None.
CODECS = {
    ".gz": "gzip",
    ".gzip": "gzip",
    ".bz2": "bz2",
    ".zst": "zstd",
    ".zstd": "zstd",
    ".deflate": None,
    ".lz4": None,
    ".snappy": None,
}

# Matches paths with no glob characters or colons whose file name starts and ends alphanumerically.
_PLAIN = re.compile(r"[^][{}*?\\:]*/[^\W_][^][{}*?\\:/]*(?<=[^\W_])")


def read_listed_lines(
    spark: SparkSession, root: str, listed: Sequence[ListedFile], placed: bool = False
) -> DataFrame:
    """Read a subset of the files from ``files.list_files(spark, root)`` as ``(file_name, line)``.

    Files are read once each, in parallel, and a missing file fails the read. If ``placed`` is true,
    the result includes a ``place`` sort key that gives the line order within a file.
    """
    plain_files, special_files = [], []
    for file in (file for file in listed if file.length):
        (
            plain_files
            if _PLAIN.fullmatch(unquote(urlsplit(file.uri).path))
            else special_files
        ).append(file)
    text_df = spark.read.text(
        [unquote(file.uri) for file in plain_files], recursiveFileLookup=True
    )
    sort_key = F.struct(
        "_metadata.file_block_start", F.monotonically_increasing_id()
    ).alias("place")
    lines = text_df.select(
        relative_file_name(spark, root), text_df["value"].alias("line"), sort_key
    )
    lines = (
        lines.union(_read_in_tasks(spark, special_files)) if special_files else lines
    )
    return lines if placed else lines.drop("place")


def _read_in_tasks(spark: SparkSession, listed: Sequence[ListedFile]) -> DataFrame:
    splits = []
    for name, uri, length in listed:
        codec = CODECS.get(PurePosixPath(name).suffix, "")
        if codec is None:
            raise OSError(
                f"{uri} has a compression that can only be read under a plain name"
            )
        split_size = length if codec else RANGE_BYTES
        for start in range(0, length, split_size):
            bounds = {"start": start, "end": min(start + split_size, length)}
            splits.append({"file_name": name, "uri": uri, "codec": codec, **bounds})
    estimated_tasks = sum(file.length + OPEN_BYTES for file in listed) / RANGE_BYTES
    n_tasks = min(
        max(math.ceil(estimated_tasks), spark.sparkContext.defaultParallelism),
        len(splits),
    )
    splits_df = spark.createDataFrame(pa.Table.from_pylist(splits)).repartition(n_tasks)
    schema = "file_name string, start bigint, number bigint, line binary"
    lines = splits_df.mapInArrow(read_line_ranges, schema)
    return lines.selectExpr(
        "file_name", "string(line) as line", "struct(start, number) as place"
    )
