"""Parallel text writers for a single ordered file and for lines too long for one task.

Each task writes a part file, and the parts are then concatenated. File systems with native concat,
such as HDFS, do this without copying data. On mounted file systems, tasks write separate blocks of
the output file. On all others, a single task per output file streams the parts into it.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Sequence
from functools import partial
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyway.sources import files, scratch
from tallyway.sources.files import ListedFile
from tallyway.sources.lines import BYTE_ORDER_MARK, write_lines
from tallyway.sources.task_io import copy_pieces, write_text_part

# Bytes written per task on a mounted file system. Page-aligned, so no two tasks share a page.
BLOCK_BYTES = 256 << 20

_BLOCKS = "target string, offset long, pieces array<struct<uri: string, start: long, end: long>>"


def write_one_file(rows: DataFrame, line: Column, folder: str) -> None:
    """Like ``write_lines``, but write all lines to a single file, preserving row order."""
    spark = rows.sparkSession
    lines = rows.select(line.alias("line"))
    if not (files.can_concatenate(spark, folder) or _is_mounted(spark, folder)):
        write_lines(
            scratch.checkpoint_and_count(lines)[0].coalesce(1), F.col("line"), folder
        )
        return
    with files.transient(spark, folder) as staging_dir:
        lines.write.text(staging_dir)
        parts = [
            part
            for part in files.list_files(spark, staging_dir)
            if part.name.startswith("part-")
        ]
        # Sort numerically: lexicographic order breaks once part numbers exceed five digits.
        parts.sort(key=lambda part: list(map(int, re.findall("[0-9]+", part.name))))
        _join(spark, staging_dir, [[part for part in parts if part.length]], folder)


def write_fragments(rows: DataFrame, fragment: Column, folder: str) -> None:
    """Write each row's text fragment in order, with no separator.

    A fragment that ends a line must include the line break. A line may span any number of rows and
    partitions, and is never materialized in memory. The files, sorted by name, preserve row order,
    and each contains only complete lines.
    """
    spark = rows.sparkSession
    with files.transient(spark, folder) as staging_dir:
        files.make_folder(spark, staging_dir)
        staging_uri = files.encoded_uri(spark, staging_dir)
        parts_df = rows.select(fragment.cast("binary").alias("text")).mapInArrow(
            partial(write_text_part, staging_uri),
            "name string, length long, ends_line boolean",
        )
        groups, at_line_start = [], True
        for name, length, ends_line in sorted(parts_df.filter("length > 0").collect()):
            if at_line_start:
                groups.append([])
            groups[-1].append(ListedFile(name, f"{staging_uri}/{name}", length))
            at_line_start = ends_line
        _join(spark, staging_dir, groups or [[]], folder)


def _join(
    spark: SparkSession, workshop: str, groups: Sequence[list[ListedFile]], folder: str
) -> None:
    """Concatenate each group of parts into one file and move the results to ``folder``.

    ``workshop`` is the staging directory in which the files are assembled.
    """
    staged_paths, blocks = [], []
    for index, group in enumerate(groups):
        parts, path = _prepend_bom_if_needed(spark, group), f"{workshop}/joined-{index}"
        if not parts:
            files.write_note(spark, path, "")
        elif len(parts) == 1:
            path = unquote(parts[0].uri)
        elif files.can_concatenate(spark, workshop):
            files.concatenate(spark, path, [unquote(part.uri) for part in parts])
        else:
            blocks += _blocks(
                files.encoded_uri(spark, path), parts, _is_mounted(spark, folder)
            )
        staged_paths.append(path)
    if blocks:
        blocks_df = spark.createDataFrame(pa.Table.from_pylist(blocks), _BLOCKS)
        blocks_df.repartition(len(blocks)).mapInArrow(
            copy_pieces, "target string"
        ).count()
    for index, path in enumerate(staged_paths):
        files.rename(spark, path, f"{folder}/part-{index:06}.txt")
    files.write_note(spark, f"{folder}/_SUCCESS", "")


def _prepend_bom_if_needed(
    spark: SparkSession, parts: list[ListedFile]
) -> list[ListedFile]:
    """Prepend an extra BOM if the text starts with one, because readers strip a leading BOM."""
    bom = BYTE_ORDER_MARK.encode()
    if not parts or files.first_bytes(spark, unquote(parts[0].uri), len(bom)) != bom:
        return parts
    bom_part = ListedFile("signature", f"{parts[0].uri}-signature", len(bom))
    files.write_note(spark, unquote(bom_part.uri), BYTE_ORDER_MARK)
    return [bom_part, *parts]


def _blocks(target: str, parts: Sequence[ListedFile], in_place: bool) -> list[dict]:
    """Return the byte ranges of the part files that make up each block of the target."""
    block_size = BLOCK_BYTES if in_place else sum(part.length for part in parts)
    ranges_by_offset = defaultdict(list)
    part_start = 0
    for _, uri, length in parts:
        for offset in range(
            part_start - part_start % block_size, part_start + length, block_size
        ):
            start = max(offset - part_start, 0)
            end = min(offset + block_size - part_start, length)
            ranges_by_offset[offset].append({"uri": uri, "start": start, "end": end})
        part_start += length
    return [
        {
            "target": target,
            "offset": offset if in_place else None,
            "pieces": byte_ranges,
        }
        for offset, byte_ranges in ranges_by_offset.items()
    ]


def _is_mounted(spark: SparkSession, path: str) -> bool:
    return files.absolute_uri(spark, path).startswith("file:")
