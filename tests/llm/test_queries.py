"""Test the corpus queries and pipeline against the sample tables."""

from __future__ import annotations

import hashlib
import zlib
from collections import Counter
from concurrent.futures import ThreadPoolExecutor, wait

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tallyway.llm import queries, queries_sql
from tallyway.llm.__main__ import main
from tallyway.sources import scratch
from tests.llm.support import make_edge_case_texts, make_documents_df
from tests.llm.test_neighbours import reference_neighbours
from tests.llm.test_simhash import reference_duplicate_groups
from tests.llm.test_substrings import reference_substring_dedup
from tests.support import assert_rows_equal, connect_duckdb, collect_rows
from tests.test_recovery import simulate_executor_loss

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
QUERIES_WITH_REFERENCE_SQL = [
    "repeated_lines",
    "archived_pages",
    "benchmark_overlap",
    "benchmark_search",
]


@pytest.fixture(scope="module")
def folder(data_dir):
    return str(data_dir / "sf0.001")


@pytest.fixture(scope="module")
def results(spark, folder):
    """Run the queries concurrently under repeated shuffle file loss and return their rows by query name."""

    def run_query(name):
        return getattr(queries, name)(spark, folder).toArrow()

    query_names = [
        *QUERIES_WITH_REFERENCE_SQL,
        "near_duplicates",
        "repeated_passages",
        "embedding_neighbours",
    ]
    with ThreadPoolExecutor() as pool:
        futures = {name: pool.submit(run_query, name) for name in query_names}
        for _ in range(4):
            wait(futures.values(), timeout=1.5)
            simulate_executor_loss(spark)
    return {name: collect_rows(future.result()) for name, future in futures.items()}


def table(folder: str, name: str, *columns: str) -> list[tuple]:
    return collect_rows(
        pq.read_table(f"{folder}/{name}.parquet", columns=list(columns) or None)
    )


@pytest.mark.parametrize("name", QUERIES_WITH_REFERENCE_SQL)
def test_queries_match_reference_sql(results, folder, name):
    expected = connect_duckdb(folder).sql(getattr(queries_sql, name.upper())).fetchall()
    assert_rows_equal(results[name], expected)


def test_near_duplicates(results, folder):
    expected = reference_duplicate_groups(table(folder, "documents", "doc_id", "text"))
    assert_rows_equal(results["near_duplicates"], expected)


def test_repeated_passages(results, folder):
    rows = table(folder, "documents", "doc_id", "text")
    sizes = {doc_id: len((text or "").encode()) for doc_id, text in rows}
    expected = [
        (
            doc_id,
            sizes[doc_id],
            sizes[doc_id] - len(deduped),
            len(spans),
            hashlib.sha256(deduped).hexdigest(),
        )
        for doc_id, spans, deduped in reference_substring_dedup(rows, 50)
    ]
    assert_rows_equal(results["repeated_passages"], expected)


def test_embedding_neighbours(results, folder):
    rows = table(folder, "embeddings", "vec_id", "embedding")
    expected = reference_neighbours(rows, [row for row in rows if row[0] % 50 == 0], 5)
    assert_rows_equal(results["embedding_neighbours"], expected)


def test_document_shards(spark, folder):
    sharded_df = queries.document_shards(spark, folder).filter(
        "grown_shard in (shard, 8)"
    )
    texts = (
        (doc_id, (text or "").encode())
        for doc_id, text in table(folder, "documents", "doc_id", "text")
    )
    expected = [(doc_id, len(text) + 1, zlib.crc32(text)) for doc_id, text in texts]
    assert_rows_equal(sharded_df.select("doc_id", "size", "text_crc32"), expected)


def test_language_accuracy_on_held_out_set(spark, folder):
    labels = dict(table(folder, "documents", "doc_id", "lang"))
    held_out = queries.document_languages(spark, folder).filter("held_out").collect()
    assert {row.doc_id for row in held_out} == {
        doc_id for doc_id in labels if zlib.crc32(b"%d" % doc_id) % 3 == 1
    }
    assert sum(labels[row.doc_id] == row.lang_pred for row in held_out) >= 0.9 * len(
        held_out
    )


def test_toxicity_recall_and_specificity_on_held_out_set(spark, data_dir):
    labels = dict(table(data_dir / "sf0.1", "labels", "doc_id", "toxic"))
    predictions = queries.document_toxicity(spark, str(data_dir / "sf0.1")).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in predictions
    )
    confusion = Counter(
        (labels.get(row.doc_id), row.predicted) for row in predictions if row.held_out
    )
    assert (
        confusion[1, 1] >= 9 * confusion[1, 0]
        and confusion[0, 0] >= 99 * confusion[0, 1]
    )


def test_conversation_prefixes(spark, folder):
    root = queries.conversation_prefixes(spark, folder).filter("depth = 0").first()
    assert root.n_convs == len(set(table(folder, "conversations", "conv_id")))


def test_cli_writes_query_result(spark, folder, tmp_path):
    main(["document_shards", folder, str(tmp_path / "out")])
    assert pq.read_table(tmp_path / "out").num_rows == len(table(folder, "documents"))


def run_stages(spark, docs_df, folder):
    """Run the pipeline and return the document IDs after each non-final stage, plus the packed sequences."""
    *filter_stages, (_, final_stage) = corpus_pipeline.STAGES
    ids_per_stage = []
    for _, stage in filter_stages:
        output_df = scratch.save(stage(spark, docs_df, folder))
        assert output_df.dtypes == docs_df.dtypes
        ids_per_stage.append(
            [doc_id for (doc_id,) in collect_rows(output_df.select("doc_id"))]
        )
        docs_df = output_df
    return ids_per_stage, final_stage(spark, docs_df, folder)


def test_pipeline_applies_every_stage(spark, folder):
    rows = table(folder, "documents")
    longest_text = max((text for _, text, *_ in rows if text), key=len)
    injected_rows = [
        (501, "1234"),
        (502, f"{longest_text} more"),
        (503, table(folder, "benchmark")[0][1]),
    ]
    rows += [
        (*row, None, None, None) for row in [*injected_rows, *make_edge_case_texts()]
    ]
    (lang_filtered_ids, deduped_ids, clean_ids, mixed_ids), packed_df = run_stages(
        spark, make_documents_df(spark, rows, DOCUMENT_SCHEMA), folder
    )
    remaining_ids = [
        set(ids) & {501, 502, 503}
        for ids in (lang_filtered_ids, deduped_ids, clean_ids)
    ]
    assert remaining_ids == [{502, 503}, {503}, set()]
    assert (
        len(clean_ids) > 0.7 * len(rows)
        and set(mixed_ids) < set(clean_ids)
        and len(set(mixed_ids)) < len(mixed_ids)
    )
    first_segments_df = packed_df.selectExpr(
        "inline(arrays_zip(doc_ids, doc_offsets))"
    ).filter("doc_offsets = 0")
    assert_rows_equal(first_segments_df.select("doc_ids"), zip(mixed_ids))


def test_pipeline_handles_empty_input(spark, folder):
    ids_per_stage, packed_df = run_stages(
        spark, make_documents_df(spark, [], DOCUMENT_SCHEMA), folder
    )
    assert ids_per_stage == [[]] * 4 and packed_df.count() == 0
