from __future__ import annotations

import math
from collections import Counter

import pytest
import xxhash

from tallyway.llm import queries
from tallyway.llm.mixing import MixConfig, mix_sources, compute_source_weights
from tests.llm.support import (
    assert_extra_columns_preserved,
    make_edge_case_texts,
    make_documents_df,
    make_random_text,
)
from tests.support import (
    as_if_large,
    assert_rows_equal,
    connect_duckdb,
    make_df,
    collect_rows,
)

DOCUMENT_SCHEMA = "doc_id bigint, text string, source string"
SOURCE_TOTALS = {"web": 900_000, "books": 90_000, "code": 9_000, "law": 1_000}


def collect_source_weights(spark, config):
    totals_df = make_df(
        spark, [*SOURCE_TOTALS.items(), ("void", 0)], "source string, tokens bigint"
    )
    return {
        row.source: row for row in compute_source_weights(totals_df, config).collect()
    }


def test_exponent_achieves_target_entropy(spark):
    weights = collect_source_weights(
        spark, MixConfig(target_entropy=0.8, max_epochs=1_000)
    )
    entropy = -sum(row.weight * math.log(row.weight) for row in weights.values())
    assert entropy == pytest.approx(0.8 * math.log(4), abs=1e-6)
    assert weights["web"].weight / weights["law"].weight == pytest.approx(
        900 ** weights["web"].exponent
    )


def test_max_epochs_limits_upsampling(spark):
    weights = collect_source_weights(spark, MixConfig(max_epochs=4, budget_share=0.5))
    assert 3_999 <= weights["law"].quota <= 4_000
    assert 500_000 - 4 <= sum(row.quota for row in weights.values()) <= 500_000


def test_exponent_is_bounded_by_uniform_and_proportional_weights(spark):
    assert {
        row.quota for row in collect_source_weights(spark, MixConfig(1, 1_000)).values()
    } == {250_000}
    assert {
        source: row.quota
        for source, row in collect_source_weights(spark, MixConfig(0.1)).items()
    } == SOURCE_TOTALS


def test_mix_fills_quotas_in_epoch_order_and_interleaves_sources(spark):
    sources = ["web"] * 900 + ["books"] * 220 + [None] * 80
    rows = [
        (n, make_random_text(n, 5 + n % 11), source) for n, source in enumerate(sources)
    ]
    quota = sum(len(text.split()) for _, text, _ in rows) // 3
    columns = "position", "source", "doc_id", "epoch", "n_tokens"

    def collect_mixed_rows(df):
        return sorted(
            collect_rows(
                mix_sources(df, MixConfig(1, 6), block_documents=8).select(*columns)
            )
        )

    with as_if_large(spark):
        mixed_rows = collect_mixed_rows(
            make_documents_df(spark, rows, DOCUMENT_SCHEMA).repartition(5)
        )
    assert mixed_rows == collect_mixed_rows(
        make_documents_df(spark, rows[::-1], DOCUMENT_SCHEMA)
    )
    assert [row[0] for row in mixed_rows] == list(range(len(mixed_rows)))
    for source in set(sources):
        source_rows = [row for row in mixed_rows if row[1] == source]
        counts_by_doc = Counter(row[2] for row in source_rows)
        sample_counts = [
            counts_by_doc[doc_id]
            for doc_id, _, doc_source in rows
            if doc_source == source
        ]
        assert quota - 15 < sum(row[4] for row in source_rows) <= quota
        assert max(sample_counts) - min(sample_counts) <= 1
        assert [row[3] for row in source_rows] == sorted(row[3] for row in source_rows)
        assert sum(
            row[0] < len(mixed_rows) / 2 for row in source_rows
        ) == pytest.approx(len(source_rows) / 2, rel=0.1)


def test_proportional_weights_return_each_edge_case_row_once(spark):
    rows = [
        (*row, None if n % 2 else "") for n, row in enumerate(make_edge_case_texts())
    ]
    mixed_df = mix_sources(
        make_documents_df(spark, [*rows, (1, " ", "void")], DOCUMENT_SCHEMA),
        MixConfig(0),
    )
    assert_rows_equal(mixed_df.select("doc_id", "text", "source"), rows)
    assert_extra_columns_preserved(mixed_df)
    assert "Python" not in mixed_df._jdf.queryExecution().executedPlan().toString()


def test_accepts_empty_input_and_rejects_infeasible_config(spark):
    assert (
        mix_sources(make_documents_df(spark, [], DOCUMENT_SCHEMA), MixConfig()).count()
        == 0
    )
    with pytest.raises(ValueError):
        MixConfig(max_epochs=2, budget_share=3)


def test_tiny_source_has_negligible_effect_on_other_weights(spark):
    def collect_weights(*totals):
        totals_df = make_df(spark, totals, "source string, tokens bigint")
        return {
            row.source: row
            for row in compute_source_weights(totals_df, MixConfig(0.999, 2)).collect()
        }

    large_sources = ("web", 3_000_000), ("books", 1_000_000)
    baseline = collect_weights(*large_sources)
    with_tiny_source = collect_weights(*large_sources, ("stray", 1))
    assert with_tiny_source["books"].weight == pytest.approx(
        baseline["books"].weight, abs=1e-4
    )
    assert (
        with_tiny_source["books"].weight > 0.47 and with_tiny_source["stray"].quota <= 2
    )


def test_sampling_continues_after_oversized_document(spark):
    rows = [(n, "word " * (200_000 if n == 0 else 100), "mixed") for n in range(1_001)]
    rows += [(n, "word " * 100, "even") for n in range(2_000, 3_000)]
    mixed_df = mix_sources(
        make_documents_df(spark, rows, DOCUMENT_SCHEMA), MixConfig(1, 4)
    ).filter("source = 'mixed'")
    assert_rows_equal(
        mixed_df.groupBy("quota", "shortfall").count(), [(200_000, 100_000, 1_000)]
    )


def reference_xxhash64(*values: str | tuple[int, int]) -> int:
    """Compute Spark's ``xxhash64(0, *values)`` for strings and ``(integer, byte_width)`` pairs."""
    state = 42
    for value in (0, 4), *values:
        data = (
            value.encode()
            if isinstance(value, str)
            else value[0].to_bytes(value[1], "little")
        )
        state = xxhash.xxh64_intdigest(data, state)
    return state - (state >> 63 << 64)


def test_source_mix_query_matches_sequential_sampling(spark, data_dir):
    dataset_dir = data_dir / "sf0.01"
    mixed = queries.source_mix(spark, str(dataset_dir)).drop("text").toArrow()
    docs = (
        connect_duckdb(dataset_dir)
        .sql("SELECT source, doc_id, text FROM documents")
        .fetchall()
    )
    token_counts = {doc_id: len(text.encode().split()) for _, doc_id, text in docs}
    quotas = set(collect_rows(mixed.select(["source", "quota", "shortfall"])))
    expected = []
    for source, remaining_quota, shortfall in quotas:
        doc_hashes = {
            doc_id: reference_xxhash64((doc_id, 8), text)
            for src, doc_id, text in docs
            if src == source
        }
        n_blocks = math.ceil(len(doc_hashes) / 64)
        for epoch in range(
            math.ceil(remaining_quota / sum(map(token_counts.get, doc_hashes)))
        ):
            block_keys = [
                reference_xxhash64(f"={source}", (epoch, 4), (block, 8))
                for block in range(n_blocks)
            ]
            for *_, doc_id in sorted(
                (block_keys[h % n_blocks], h, doc_id)
                for doc_id, h in doc_hashes.items()
            ):
                if token_counts[doc_id] <= remaining_quota:
                    remaining_quota -= token_counts[doc_id]
                    expected.append((doc_id, epoch))
        assert remaining_quota == shortfall
    assert_rows_equal(collect_rows(mixed.select(["doc_id", "epoch"])), expected)
    assert sum(quota for _, quota, _ in quotas) == pytest.approx(
        1.25 * sum(token_counts.values()), abs=30
    )
