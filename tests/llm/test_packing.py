from __future__ import annotations

import base64
import os
import random
from collections import defaultdict
from pathlib import Path

import numpy as np
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyway.llm import packing, queries
from tallyway.llm.packing import (
    best_fit_decreasing,
    read_packed_sequences,
    write_packed_sequences,
)
from tallyway.llm.tokenizer import END_TOKEN, SPLIT_PATTERN, load_tokenizer
from tests.llm.support import make_edge_case_texts, make_documents_df, make_random_text
from tests.support import assert_rows_equal, connect_duckdb, collect_rows


def vocabulary(name: str = "byte_bpe_multi_50k.tiktoken") -> Path:
    return Path(os.environ["TOKENIZER_DIR"], name)


@settings(deadline=None, database=None, derandomize=True)
@given(st.lists(st.integers(1, 16), max_size=60))
def test_best_fit_decreasing_matches_linear_scan(sizes):
    free_capacities = []
    for size in sorted(sizes, reverse=True):
        best_fit = min(
            (capacity for capacity in free_capacities if capacity >= size), default=None
        )
        if best_fit:
            free_capacities.remove(best_fit)
        free_capacities.append((best_fit or 16) - size)
    bin_loads = np.bincount(np.int64(best_fit_decreasing(sizes, 16)), sizes)
    assert sorted(16 - bin_loads) == sorted(free_capacities)


@pytest.mark.parametrize(
    "name", ["byte_bpe_multi_50k.tiktoken", "byte_bpe_50k.tiktoken"]
)
def test_token_ids_match_tiktoken_with_published_split_pattern(name):
    content = vocabulary(name).read_bytes()
    pairs = map(bytes.split, content.splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in pairs}
    reference = tiktoken.Encoding(
        name, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    whitespace = [char for char in map(chr, range(0x3001)) if char.isspace()]
    fragments = [
        *whitespace,
        *8 * [" ", "\n", "the", "'s"],
        *"é7.'😀\u180e\u200b\ufeff",
        END_TOKEN,
    ]
    encode = load_tokenizer(".tiktoken", content).encode
    rng = random.Random(0)
    for i in range(20_000):
        text = "".join(rng.choices(fragments, k=i % 14))
        assert encode(text).tolist() == reference.encode_ordinary(text)


@pytest.mark.parametrize(
    "name", ["byte_bpe_multi_50k.tiktoken", "byte_bpe_50k.json", "piece_bpe_32k.model"]
)
def test_packing_round_trip_preserves_all_tokens(spark, tmp_path, monkeypatch, name):
    monkeypatch.setattr(packing, "BLOCK_TOKENS", 20_000)
    vocab_path = vocabulary(name)
    output_dir = str(tmp_path / "my packs")
    seq_len = 128
    tokenizer = load_tokenizer(vocab_path.suffix, vocab_path.read_bytes())
    rows = [
        *((n, make_random_text(n, n % 70)) for n in range(400)),
        (-1, "<|endoftext|>"),
        *make_edge_case_texts(),
    ]
    n_sequences = write_packed_sequences(
        make_documents_df(spark, rows), output_dir, str(vocab_path), seq_len
    )
    sequences = read_packed_sequences(spark, output_dir).collect()
    segments = []
    for row in sequences:
        ids, positions = np.frombuffer(
            row.input_ids + row.position_ids, f"<{seq_len}u2"
        ).tolist()
        assert ids[row.n_tokens :] == [tokenizer.end_id] * (
            seq_len - row.cu_seqlens[-1]
        )
        bounds = zip(
            row.cu_seqlens,
            row.cu_seqlens[1:],
            row.doc_ids,
            row.doc_offsets,
            strict=False,
        )
        for start, end, doc_id, offset in bounds:
            assert positions[start:end] == list(range(end - start))
            segments.append((doc_id, offset, ids[start:end]))
    tokenized_docs = [
        (doc_id, [*tokenizer.encode(text or ""), tokenizer.end_id])
        for doc_id, text in rows
    ]
    assert all(ids.count(tokenizer.end_id) == 1 for _, ids in tokenized_docs)
    chunks = (
        (doc_id, ids, offset)
        for doc_id, ids in tokenized_docs
        for offset in range(0, len(ids), seq_len)
    )
    assert_rows_equal(
        segments,
        [
            (doc_id, offset, ids[offset : offset + seq_len])
            for doc_id, ids, offset in chunks
        ],
    )
    assert n_sequences == len({(row.part, row.sequence) for row in sequences})
    assert sum(len(ids) for _, ids in tokenized_docs) > 0.99 * n_sequences * seq_len


def test_long_sequences_can_be_read_back_with_plain_numpy(spark, tmp_path):
    texts = {1: f"a{' ' * 1_200_000}b", 2: "Ünï 😀\r\n", 3: make_random_text(1, 30_000)}
    docs_df = make_documents_df(spark, list(texts.items()))
    write_packed_sequences(docs_df, str(tmp_path / "p"), str(vocabulary()), 70_000)
    doc_chunks = defaultdict(dict)
    for part_path in (tmp_path / "p").glob("*.npz"):
        with np.load(part_path) as arrays:
            ids, positions = arrays["0/input_ids"], arrays["0/position_ids"]
            for row, end, doc_id, _, offset in arrays["0/segments"].tolist():
                doc_chunks[doc_id][offset] = ids[
                    row, end - 1 - positions[row, end - 1] : end
                ]
    doc_tokens = {
        doc_id: np.concatenate([chunks[i] for i in sorted(chunks)])
        for doc_id, chunks in doc_chunks.items()
    }
    decode = load_tokenizer(".tiktoken", vocabulary().read_bytes()).decode
    assert {
        doc_id: decode(ids[:-1].tolist()) for doc_id, ids in doc_tokens.items()
    } == texts


def test_empty_input_writes_empty_output_that_is_not_overwritten(spark, tmp_path):
    output_dir = str(tmp_path / "packs")
    assert (
        write_packed_sequences(
            make_documents_df(spark, []), output_dir, str(vocabulary())
        )
        == 0
    )
    assert read_packed_sequences(spark, output_dir).count() == 0
    with pytest.raises(FileExistsError):
        write_packed_sequences(
            make_documents_df(spark, []), output_dir, str(vocabulary())
        )


def test_sequences_depend_on_seed_but_not_on_partitioning(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(packing, "PART_BYTES", 20_000)
    docs_df = make_documents_df(
        spark, [(n % 290 or None, make_random_text(n, n % 70)) for n in range(300)]
    )

    def pack_documents(n_partitions, seed):
        output_dir = str(tmp_path / f"{n_partitions}-{seed}")
        write_packed_sequences(
            docs_df.repartition(n_partitions), output_dir, str(vocabulary()), 256, seed
        )
        return sorted(collect_rows(read_packed_sequences(spark, output_dir)))

    packed = pack_documents(1, seed=0)
    assert (
        packed
        == pack_documents(4, seed=0)
        == pack_documents(7, seed=0)
        != pack_documents(1, seed=1)
    )
    max_segment_lengths = [
        cu_seqlens[1] for part, *_, cu_seqlens, _, _ in packed if part == packed[0][0]
    ]
    assert len(max_segment_lengths) < len(packed) and max_segment_lengths != sorted(
        max_segment_lengths, reverse=True
    )


def test_packed_tokens_query_preserves_token_count(spark, data_dir):
    encode = load_tokenizer(".tiktoken", vocabulary().read_bytes()).encode
    texts = (
        connect_duckdb(data_dir / "sf0.001")
        .sql("SELECT coalesce(text, '') FROM documents")
        .fetchall()
    )
    packed_df = queries.packed_tokens(spark, str(data_dir / "sf0.001"))
    assert_rows_equal(
        packed_df.selectExpr("sum(n_tokens)"),
        [(sum(len(encode(text)) + 1 for (text,) in texts),)],
    )
