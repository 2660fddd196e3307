"""Read and write UTF-8 text files with one record per line."""

from __future__ import annotations

from urllib.parse import urlsplit

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyway.sources import files

BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a file, or all files under a directory, as ``(file_name, line)``.

    ``file_name`` is relative to the directory. Names that start with ``_`` or ``.`` are skipped.
    """
    return _scan(spark, path).select(
        relative_file_name(spark, path), F.col("value").alias("line")
    )


def read_placed_lines(spark: SparkSession, path: str) -> DataFrame:
    """Like ``read_lines``, but add a ``place`` sort key that gives the line order within a file."""
    sort_key = F.struct("_metadata.file_block_start", F.monotonically_increasing_id())
    return _scan(spark, path).select(
        relative_file_name(spark, path),
        F.col("value").alias("line"),
        sort_key.alias("place"),
    )


def compute_input_fingerprint(spark: SparkSession, path: str) -> int:
    """Hash the paths, sizes and modification times of the files that ``read_lines`` would read."""
    files_df = spark.read.format("binaryFile").load(path, recursiveFileLookup=True)
    return (
        files_df.agg(
            F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
        ).first()[0]
        or 0
    )


def write_lines(rows: DataFrame, line: Column, path: str) -> None:
    """Write one ``line`` per row to a directory. The files, sorted by name, preserve row order.

    Readers strip a byte order mark (BOM) at the start of a file, so an extra one is prepended when
    a file's first line itself starts with a BOM.
    """
    # The low 33 bits of this ID are the row index within a partition; each partition is one file.
    is_first_row = F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1) == 0
    text = F.col("line")
    bom_prefix = F.when(
        is_first_row & text.startswith(BYTE_ORDER_MARK), BYTE_ORDER_MARK
    )
    output_df = rows.select(line.alias("line")).select(
        F.concat_ws("", bom_prefix, text)
    )
    output_df.write.mode("append").text(path)


def _scan(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.text(path, recursiveFileLookup=True)


def relative_file_name(spark: SparkSession, path: str) -> Column:
    """Return a ``file_name`` column with each row's source file path relative to ``path``.

    If ``path`` is the file itself, its base name is used.
    """
    root_uri = urlsplit(files.absolute_uri(spark, path))
    prefix = root_uri.path.rstrip("/") + "/"
    uri = F.col("_metadata.file_path")
    prefix_pos = F.locate(prefix, uri, len(f"{root_uri.scheme}:{root_uri.netloc}") + 1)
    encoded = F.when(prefix_pos > 0, F.substr(uri, prefix_pos + len(prefix))).otherwise(
        F.col("_metadata.file_name")
    )
    decoded = F.url_decode(F.replace(encoded, F.lit("+"), F.lit("%2B")))
    return F.when(uri.contains("%"), decoded).otherwise(encoded).alias("file_name")
