"""Reference and round-trip tests for diff blocks of shared, missing and unexpected lines."""

from __future__ import annotations

import json
from collections import Counter
from random import Random

from tallyway.cli import main
from tallyway.operators.alignment import diff_line_blocks
from tallyway.sources import listed
from tallyway.sources.tables import LINE_RECORD_SCHEMA
from tests.support import as_if_large, assert_rows_equal, make_df, collect_rows
from tests.test_listed_files import write


def collect_line_blocks(spark, versions: dict[str, tuple]) -> list[tuple]:
    def make_side_df(side: int):
        lines = ((name, line) for name, pair in versions.items() for line in pair[side])
        return make_df(
            spark,
            [(3 * n, *line) for n, line in enumerate(lines)][::-1],
            LINE_RECORD_SCHEMA,
        )

    return collect_rows(diff_line_blocks(make_side_df(0), make_side_df(1)))


def reference_alignment(old: list, new: list) -> dict[int, int]:
    anchors = {line for line in old if old.count(line) == new.count(line) == 1}

    def get_anchor_key(lines, idx, step):
        anchor_idx = idx
        while 0 <= anchor_idx < len(lines) and lines[anchor_idx] not in anchors:
            anchor_idx += step
        return (
            lines[idx],
            lines[anchor_idx] if 0 <= anchor_idx < len(lines) else None,
            idx - anchor_idx,
        )

    pairs = {}
    for step in -1, 1, None:
        for a in (a for a in range(len(old)) if a not in pairs):
            for b in (
                b
                for b in range(len(new))
                if new[b] == old[a] and b not in pairs.values()
            ):
                if step is None or get_anchor_key(old, a, step) == get_anchor_key(
                    new, b, step
                ):
                    pairs[a] = b
                    break
    return pairs


def make_edited_versions(seed: int) -> tuple[list, list]:
    rng = Random(seed)
    old = [rng.choice(["", "", "}", f"line {n}"]) for n in range(rng.randrange(60))]
    new = list(old)
    for _ in range(seed % 5):
        start, insert_at = (rng.randint(0, len(new)) for _ in range(2))
        removed, new[start : start + 4] = new[start : start + 4], []
        new[insert_at:insert_at] = rng.choice([removed, removed * 2, [], ["", "new"]])
    return old, new


def test_diff_handles_moves_duplicates_and_missing_files(spark):
    versions = {
        "same": ("a..a", "a..a"),
        "moved": ("abcde", "deabc"),
        "blank": ("a.b.c.d", "ab.c.d"),
        "twice": ("ab", "abb"),
        "gone": ("xx", ""),
        "null": ([None], [""]),
    }
    expected = [
        ("same", "shared", 1, 1, 4, False, "a"),
        ("moved", "shared", 1, 3, 3, False, "a"),
        ("moved", "shared", 4, 1, 2, True, "d"),
        ("blank", "shared", 1, 1, 1, False, "a"),
        ("blank", "missing", 2, None, 1, False, "."),
        ("blank", "shared", 3, 2, 5, False, "b"),
        ("twice", "shared", 1, 1, 2, False, "a"),
        ("twice", "unexpected", None, 3, 1, False, "b"),
        ("gone", "missing", 1, None, 2, False, "x"),
        ("null", "shared", 1, 1, 1, False, ""),
    ]
    assert_rows_equal(collect_line_blocks(spark, versions), expected)


def test_blocks_cover_each_line_once_and_match_reference_alignment(spark):
    versions = {f"f{seed}": make_edited_versions(seed) for seed in range(60)}
    with as_if_large(spark):
        blocks = collect_line_blocks(spark, versions)
    for name, sides in versions.items():
        file_blocks = [block[2:5] for block in blocks if block[0] == name]
        for side, lines in enumerate(sides):
            coverage = Counter(
                b[side] - 1 + n for b in file_blocks if b[side] for n in range(b[2])
            )
            assert coverage == Counter(range(len(lines)))
        shared = [block for block in file_blocks if None not in block]
        pairs = {a - 1 + n: b - 1 + n for a, b, size in shared for n in range(size)}
        assert pairs == reference_alignment(*sides)
        assert all(pairs.get(a - 2) != b - 2 for a, b, _ in shared)


def test_diff_command_reads_splits_and_part_files_in_order(
    spark, tmp_path, monkeypatch, capsys
):
    def encode_lines(numbers):
        return "".join(f"{n}\n" for n in numbers).encode()

    old = {
        "_log": encode_lines(range(99)),
        "out/part-0": encode_lines(range(70)),
        "out/part-1": encode_lines([70, 71]),
    }
    new = {
        "_log": encode_lines([*range(50, 99), *range(1, 50)]),
        "out/part-0": encode_lines(range(73)),
    }
    input_dirs = write(tmp_path / "old", old), write(tmp_path / "new", new)
    monkeypatch.setattr(listed, "RANGE_BYTES", 64)
    spark.conf.set("spark.sql.files.maxPartitionBytes", 64)
    try:
        assert main(["diff", *input_dirs, str(tmp_path / "out"), "--merge-parts"]) == 1
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    expected_summary = {
        "passed": False,
        "n_missing": 1,
        "n_unexpected": 1,
        "n_jumps": 1,
    }
    assert json.loads(capsys.readouterr().out) == expected_summary
    expected = [
        ("_log", "missing", 1, None, 1, False, "0"),
        ("_log", "shared", 2, 50, 49, False, "1"),
        ("_log", "shared", 51, 1, 49, True, "50"),
        ("out", "shared", 1, 1, 72, False, "0"),
        ("out", "unexpected", None, 73, 1, False, "72"),
    ]
    assert_rows_equal(spark.read.parquet(str(tmp_path / "out/blocks")), expected)
