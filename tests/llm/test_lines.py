from __future__ import annotations

import random
from collections import defaultdict

import numpy as np
import pytest

from tallyway.llm.cuckoo import CuckooFilter
from tallyway.llm.lines import LineIndex, deduplicate_lines
from tallyway.sources import store
from tests.llm.support import (
    assert_extra_columns_preserved,
    make_edge_case_texts,
    make_documents_df,
    make_random_text,
)
from tests.support import as_if_large, assert_rows_equal

RESULT_COLUMNS = ["doc_id", "text", "n_lines", "n_dropped"]


def reference_line_dedup(rows: list[tuple], indexed_rows: list[tuple]) -> list[tuple]:
    def normalize(line: str) -> str:
        return line.encode().strip().lower().decode()

    doc_ids_by_line = defaultdict(set)
    for doc_id, text in indexed_rows:
        for line in (text or "").split("\n"):
            if doc_id is not None and len(normalize(line)) >= 10:
                doc_ids_by_line[normalize(line)].add(doc_id)
    canonical_doc_ids = {
        line: min(ids) for line, ids in doc_ids_by_line.items() if len(ids) > 1
    }
    results = []
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        retained_lines = [
            line
            for line in lines
            if doc_id in (None, canonical_doc_ids.get(normalize(line), doc_id))
        ]
        results.append(
            (
                doc_id,
                text and "\n".join(retained_lines),
                len(lines),
                len(lines) - len(retained_lines),
            )
        )
    return results


def test_cuckoo_filter_removes_only_deleted_entries():
    hashes = np.random.default_rng(0).integers(-(2**63), 2**63 - 1, 120_000)
    retained_hashes, deleted_hashes, unseen_hashes = np.split(hashes, [10_000, 20_000])
    cuckoo_filter = CuckooFilter.holding(
        np.concatenate([retained_hashes, deleted_hashes, retained_hashes[:50]])
    )
    cuckoo_filter.delete(np.concatenate([deleted_hashes, retained_hashes[:50]]))
    cuckoo_filter = CuckooFilter(cuckoo_filter.to_bytes())
    assert cuckoo_filter.contains(retained_hashes).all()
    assert (
        cuckoo_filter.contains(np.concatenate([deleted_hashes, unseen_hashes])).mean()
        < 0.0005
    )
    assert not cuckoo_filter.insert(unseen_hashes)


def test_deduplication_handles_edge_cases_and_high_frequency_line(spark):
    banner = "\n  Accept ALL cookies\r\nshort\n\n"
    pages = [make_random_text(n, 4) + banner + "é" * (8 + n % 3) for n in range(40)]
    rows = [
        *enumerate([*pages, "accept all cookies\n" * 3, "ÉÉÉÉÉÉÉÉÉÉ"], 1),
        *make_edge_case_texts(),
    ]
    with as_if_large(spark):
        result_df = deduplicate_lines(make_documents_df(spark, rows))
        assert_rows_equal(
            result_df.select(*RESULT_COLUMNS), reference_line_dedup(rows, rows)
        )
    assert_extra_columns_preserved(result_df)


def test_incremental_inserts_and_deletes_match_full_rebuild(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(store, "MAX_PARTS", 2)
    rng = random.Random(0)
    lines = [make_random_text(n, 4) for n in range(400)]
    rows = [(n, "\n".join([lines[0], *rng.choices(lines, k=12)])) for n in range(60)]
    index = LineIndex(spark, str(tmp_path), shards=2)
    index.insert(make_documents_df(spark, rows[50:]), "small")
    # This batch exceeds the initial filters' capacity and includes five already indexed documents.
    index.insert(make_documents_df(spark, rows[:55]), "large")
    assert_rows_equal(
        index.deduplicate(make_documents_df(spark, rows)).select(*RESULT_COLUMNS),
        reference_line_dedup(rows, rows),
    )

    index = LineIndex(spark, str(tmp_path), shards=2)
    index.delete(make_documents_df(spark, [*rows[:30], (777, None)]), "takedown")
    index.insert(make_documents_df(spark, rows[:55]), "large")
    remaining_rows = rows[30:]
    assert_rows_equal(
        index.deduplicate(make_documents_df(spark, remaining_rows)).select(
            *RESULT_COLUMNS
        ),
        reference_line_dedup(remaining_rows, remaining_rows),
    )

    # The last two batches are compacted separately; their deletes must still offset earlier inserts.
    index.delete(make_documents_df(spark, rows[:45]), "more")
    index.delete(make_documents_df(spark, rows), "everything")
    assert index.reference_counts().count() == 0
    with pytest.raises(FileExistsError):
        LineIndex(spark, str(tmp_path), shards=3)


def test_empty_input_returns_no_rows(spark):
    assert deduplicate_lines(make_documents_df(spark, [])).count() == 0
