"""File and directory operations on any Hadoop-compatible file system."""

from __future__ import annotations

import json
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from fnmatch import fnmatchcase
from typing import NamedTuple
from urllib.parse import quote
from uuid import uuid4

from pyspark.sql import SparkSession

# Like Spark, listings skip names that start with an underscore or a dot.
VISIBLE = "[!_.]*"


class ListedFile(NamedTuple):
    """A file's path relative to the listed directory, its ``encoded_uri`` and its size in bytes."""

    name: str
    uri: str
    length: int


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def absolute_uri(spark: SparkSession, path: str) -> str:
    """Return the percent-encoded URI that Spark reports for a path."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toString()


def encoded_uri(spark: SparkSession, path: str) -> str:
    """Return a path's absolute URI, percent-encoded as ASCII. Unquoting it yields a path again."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return quote(fs.makeQualified(hadoop_path).toString(), safe="/:@")


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def _list_statuses(spark: SparkSession, folder: str, pattern: str):
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    glob_filter = spark._jvm.org.apache.hadoop.fs.GlobFilter(pattern)
    return fs.listStatus(hadoop_path, glob_filter) if fs.exists(hadoop_path) else []


def list_entry_names(
    spark: SparkSession, folder: str, pattern: str = VISIBLE
) -> list[str]:
    """Return the sorted names of the directory entries that match a glob pattern."""
    return sorted(
        entry.getPath().getName() for entry in _list_statuses(spark, folder, pattern)
    )


def count_entries(spark: SparkSession, folder: str, pattern: str = VISIBLE) -> int:
    """Count the entries that match a glob pattern. Much cheaper than fetching their names."""
    return len(_list_statuses(spark, folder, pattern))


def get_size_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of a file or directory tree."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def list_files(
    spark: SparkSession, path: str, skipped: Sequence[str] = ()
) -> list[ListedFile]:
    """List files recursively, including hidden ones. If ``path`` is a file, list only that file.

    Files and directories whose name matches a glob pattern in ``skipped`` are excluded.
    """
    if not exists(spark, path):
        raise FileNotFoundError(f"{path} does not exist")
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    root_uri = encoded_uri(spark, path)
    status = fs.getFileStatus(hadoop_path)
    if not status.isDirectory():
        return [ListedFile(hadoop_path.getName(), root_uri, status.getLen())]
    listed_files = []
    pending_dirs = [("", hadoop_path)]
    while pending_dirs:
        prefix, current_dir = pending_dirs.pop()
        for entry in fs.listStatus(current_dir):
            name = (child := entry.getPath()).getName()
            if any(fnmatchcase(name, pattern) for pattern in skipped):
                continue
            if entry.isDirectory():
                pending_dirs.append((f"{prefix}{name}/", child))
            else:
                uri = f"{root_uri.rstrip('/')}/{quote(prefix + name)}"
                listed_files.append(ListedFile(prefix + name, uri, entry.getLen()))
    return sorted(listed_files)


def first_bytes(spark: SparkSession, path: str, count: int) -> bytes:
    """Read up to ``count`` bytes from the start of a file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readNBytes(count))
    finally:
        stream.close()


def read_metadata_file(spark: SparkSession, path: str) -> str:
    """Read a small metadata file as text."""
    return first_bytes(spark, path, 2**31 - 1).decode()


def write_note(spark: SparkSession, path: str, text: str) -> None:
    """Create a small metadata file atomically."""
    with publishing(spark, path) as staging_path:
        fs, hadoop_path = _resolve_hadoop_path(spark, staging_path)
        stream = fs.create(hadoop_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()


def write_or_verify_metadata(spark: SparkSession, path: str, facts: dict) -> None:
    """Write a directory's build metadata if absent. Raise ``FileExistsError`` on a mismatch."""
    if not exists(spark, path):
        write_note(spark, path, json.dumps(facts))
    elif (stored := json.loads(read_metadata_file(spark, path))) != facts:
        raise FileExistsError(
            f"{path.rpartition('/')[0]} was built for {stored}, not for {facts}"
        )


def can_concatenate(spark: SparkSession, path: str) -> bool:
    """Return whether the path's file system supports native file concatenation."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.hasPathCapability(hadoop_path, "fs.capability.paths.concat")


def concatenate(spark: SparkSession, target: str, parts: Sequence[str]) -> None:
    """Natively concatenate non-empty files into a new file. All must be in the same directory."""
    write_note(spark, target, "")
    fs, hadoop_path = _resolve_hadoop_path(spark, target)
    gateway = spark.sparkContext._gateway
    source_paths = gateway.new_array(spark._jvm.org.apache.hadoop.fs.Path, len(parts))
    for index, part in enumerate(parts):
        source_paths[index] = _resolve_hadoop_path(spark, part)[1]
    fs.concat(hadoop_path, source_paths)


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or directory. The target must not exist."""
    require_absent(spark, target)
    fs, hadoop_path = _resolve_hadoop_path(spark, target)
    if not fs.rename(_resolve_hadoop_path(spark, source)[1], hadoop_path):
        raise OSError(f"could not publish {target}")


def require_absent(spark: SparkSession, path: str) -> None:
    """Raise ``FileExistsError`` if the path exists, so a job cannot modify earlier output."""
    if exists(spark, path):
        raise FileExistsError(f"{path} already exists")


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a directory and any missing parents."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)


def create_session_temp_folder(spark: SparkSession, parent: str) -> str:
    """Create a temporary directory under ``parent`` that is deleted when the application exits."""
    temp_dir = f"{parent}/{uuid4().hex}"
    fs, hadoop_path = _resolve_hadoop_path(spark, temp_dir)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return temp_dir


class ManagedTempFolder:
    """A unique temporary path under ``parent``. Only paths generated here can be deleted."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str = ""):
        self._spark = spark
        self.name = prefix + uuid4().hex
        self.path = f"{parent}/{self.name}"

    def remove(self) -> None:
        """Recursively delete the temporary path."""
        fs, hadoop_path = _resolve_hadoop_path(self._spark, self.path)
        fs.delete(hadoop_path, True)


@contextmanager
def transient(spark: SparkSession, parent: str) -> Iterator[str]:
    """Yield a hidden temporary path under ``parent`` and delete it on exit."""
    temp_dir = ManagedTempFolder(spark, parent, "_draft-")
    try:
        yield temp_dir.path
    finally:
        temp_dir.remove()


@contextmanager
def publishing(spark: SparkSession, target: str) -> Iterator[str]:
    """Yield a staging path that is renamed to ``target`` if the block succeeds.

    This ensures ``target`` never holds partial output and an existing target is never modified.
    """
    require_absent(spark, target)
    fs, hadoop_path = _resolve_hadoop_path(spark, target)
    with transient(
        spark, fs.makeQualified(hadoop_path).getParent().toString()
    ) as staging_path:
        yield staging_path
        rename(spark, staging_path, target)
