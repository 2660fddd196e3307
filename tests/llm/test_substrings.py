from __future__ import annotations

import random
import tracemalloc
from concurrent.futures import ProcessPoolExecutor
from multiprocessing import get_context
from os.path import commonprefix
from pathlib import Path
from unittest.mock import patch

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyway.llm import parcels
from tallyway.llm.spill import SpillArray, SpillQueue, split_by_hash
from tallyway.llm.substrings import remove_repeated_passages
from tallyway.llm.suffix_array import build_suffix_array
from tests.llm.support import (
    assert_extra_columns_preserved,
    make_edge_case_texts,
    make_documents_df,
    make_random_text,
)
from tests.support import as_if_large, assert_rows_equal

PROC_STATUS_PATH = Path("/proc/self/status")
REPETITIVE_TEXT_STRATEGY = st.lists(
    st.tuples(
        st.lists(st.sampled_from([0, 1, 2, 255]), max_size=9), st.integers(1, 12)
    ),
    max_size=6,
).map(lambda parts: b"".join(bytes(pattern) * repeats for pattern, repeats in parts))


def sort_suffixes(text: bytes, max_lcp: int, memory_items: int):
    text_array = SpillArray(np.uint8, memory_items).extend(
        [np.frombuffer(text, np.uint8)]
    )
    return build_suffix_array(text_array, max_lcp)


def whole(array: SpillArray) -> np.ndarray:
    return array[0 : len(array)]


def resident_growth(megabytes: int, memory_items: int) -> int:
    """Return the extra peak RSS, in bytes, for a long text compared with one that just fills the memory budget."""

    def measure_peak_rss(n_bytes: int) -> int:
        seeds = (i % 5 for i in range(n_bytes >> 16))
        chunks = (
            np.random.default_rng(seed).integers(97, 123, 1 << 16, np.uint8)
            for seed in seeds
        )
        build_suffix_array(SpillArray(np.uint8, memory_items).extend(chunks), 50)
        return int(PROC_STATUS_PATH.read_text().partition("VmHWM:")[2].split()[0]) << 10

    baseline_rss = measure_peak_rss(8 * memory_items)
    return measure_peak_rss(megabytes << 20) - baseline_rss


def reference_substring_dedup(rows: list[tuple], width: int) -> list[tuple]:
    encoded_docs = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    min_doc_id_by_window = {}
    for doc_id, content in sorted(row for row in encoded_docs if row[0] is not None):
        for start in range(len(content) - width + 1):
            min_doc_id_by_window.setdefault(content[start : start + width], doc_id)
    results = []
    for doc_id, content in encoded_docs:
        duplicate_mask = np.zeros(len(content), bool)
        for start in range(len(content) - width + 1 if doc_id is not None else 0):
            if min_doc_id_by_window[content[start : start + width]] < doc_id:
                duplicate_mask[start : start + width] = True
        bounds = (
            np.flatnonzero(np.diff(duplicate_mask, prepend=False, append=False))
            .reshape(-1, 2)
            .tolist()
        )
        spans = [{"start": start, "end": end} for start, end in bounds]
        results.append(
            (doc_id, spans, np.frombuffer(content, np.uint8)[~duplicate_mask].tobytes())
        )
    return results


@settings(max_examples=200, deadline=None, database=None, derandomize=True)
@given(
    REPETITIVE_TEXT_STRATEGY | st.binary(max_size=200),
    st.sampled_from([1, 7, 50]),
    st.integers(3, 20),
)
def test_induced_sort_matches_naive_sort(text, max_lcp, memory_bits):
    suffixes, lcp = map(whole, sort_suffixes(text, max_lcp, 1 << memory_bits))
    expected = sorted(text[start:] for start in range(len(text)))
    assert [text[start:] for start in suffixes] == expected
    expected_lcp = (
        len(commonprefix(pair))
        for pair in zip([b"", *expected], expected, strict=False)
    )
    assert lcp.tolist() == [min(length, max_lcp) for length in expected_lcp]


def test_text_exceeding_memory_budget_is_sorted_on_disk():
    text = (make_random_text(1, 50_000) * 2).encode()
    in_memory = list(map(whole, sort_suffixes(text, 50, 1 << 22)))
    tracemalloc.start()
    on_disk = sort_suffixes(text, 50, 1 << 15)
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert all(map(np.array_equal, map(whole, on_disk), in_memory))
    assert peak_bytes < in_memory[0].nbytes


@pytest.mark.skipif(
    not PROC_STATUS_PATH.exists(), reason="needs the kernel's figure of resident memory"
)
def test_peak_rss_stays_bounded_as_text_grows():
    with ProcessPoolExecutor(1, get_context("spawn")) as pool:
        assert pool.submit(resident_growth, 4, 1 << 17).result() < 3 << 20


def test_induced_sort_makes_few_random_reads():
    text = (make_random_text(2, 20_000) * 2).encode()
    with patch.object(
        SpillArray, "peek", autospec=True, side_effect=SpillArray.peek
    ) as peek_spy:
        sort_suffixes(text, 50, 1 << 16)
    assert sum(len(call.args[1]) for call in peek_spy.call_args_list) < len(text) / 200


@pytest.mark.parametrize("memory_items", [64, 1 << 12])
def test_sorts_monotonic_and_repeated_runs_exceeding_tuple_capacity(memory_items):
    ascending = bytes(range(60))
    byte_pairs = b"".join(bytes([200, i]) for i in range(40))
    text = (
        ascending
        + ascending[::-1]
        + b"z" * 90
        + byte_pairs
        + b"ab" * 70
        + byte_pairs[::-1]
        + b"\0" * 80
    ) * 2
    suffixes, lcp = map(whole, sort_suffixes(text, 50, memory_items))
    expected = sorted(text[start:] for start in range(len(text)))
    assert [text[start:] for start in suffixes] == expected
    expected_lcp = (
        len(commonprefix(pair))
        for pair in zip([b"", *expected], expected, strict=False)
    )
    assert lcp.tolist() == [min(length, 50) for length in expected_lcp]


@pytest.mark.parametrize("memory_items", [16, 1 << 20])
def test_random_access_is_consistent_on_disk_and_in_memory(memory_items):
    rng = np.random.default_rng(0)
    values = rng.integers(1, 1 << 32, 1_000, np.uint32)
    permutation = rng.permutation(1_000)
    entries = ((indices, values[indices]) for indices in np.array_split(permutation, 7))
    spill_array = SpillArray(np.uint32, memory_items, 1_000).scatter(entries)
    assert np.array_equal(whole(spill_array), values)
    assert np.array_equal(
        whole(spill_array.pick(np.array_split(permutation, 3))), values[permutation]
    )
    starts = np.append(rng.integers(0, 990, 300), [-5, -2, 998, 1_000])
    expected = np.pad(values, 5)[starts[:, None] + np.arange(5, 10)]
    assert np.array_equal(whole(spill_array.gather([starts], 5)), expected)
    assert np.array_equal(spill_array.peek(starts[:300], 5), expected[:300])


def test_split_by_hash_colocates_equal_hashes_in_bounded_partitions():
    hashes = np.random.default_rng(0).integers(0, 1 << 32, 700, np.uint32)
    hashes = np.concatenate([hashes, hashes[:300], np.full(500, 7, np.uint32)])
    spill_array = SpillArray(np.uint32, 16).extend([hashes])
    partitions = [
        whole(partition) for partition in split_by_hash(spill_array, np.asarray)
    ]
    assert sorted(np.concatenate(partitions)) == sorted(hashes)
    assert sum(len(set(partition)) for partition in partitions) == len(set(hashes))
    assert [
        set(partition) for partition in partitions if len(partition) > spill_array.page
    ] == [{7}]


def test_serialized_row_count_stays_small_with_many_buckets():
    records = np.zeros(100_000, [("bucket", "i4"), ("value", "i8")])
    records["value"] = np.arange(len(records))
    records["bucket"] = records["value"] * 7_919 % parcels.MAX_BUCKETS
    (batch,) = parcels.serialize_records([records], span=parcels.FAN_OUT, lane=3)
    assert batch["receiver"].to_pylist() == list(
        range(3, parcels.MAX_BUCKETS, parcels.FAN_OUT)
    )
    deserialized = np.concatenate(list(parcels.unpack(records.dtype, [batch])))
    assert np.array_equal(np.sort(deserialized, order="value"), records)


def test_queue_preserves_order_after_spilling():
    queue = SpillQueue(memory_items=3)
    for priority, items in (5, [1, 2]), (-1, [3, 4]), (5, [5]), (5, [6, 7]):
        queue.push(priority, np.array(items))
    popped = [queue.pop(enough=3) for _ in range(3)]
    assert [(p, list(items)) for p, items in popped] == [
        (-1, [3, 4]),
        (5, [1, 2, 5]),
        (5, [6, 7]),
    ]
    assert not queue
    queue.close()


def test_dedup_handles_edge_cases_duplicates_and_long_runs(spark):
    rng = random.Random(0)
    passage = make_random_text(8, 60)
    edited = [passage[:i] + "#" + passage[i + 1 :] for i in rng.sample(range(300), 60)]
    templated = [
        f"{make_random_text(n, 9)} all rights are reserved by nobody {make_random_text(-n, 9)}"
        for n in range(99)
    ]
    boundary_cases = [
        "x" * 49,
        "x" * 49,
        "y" * 50,
        "y" * 50,
        "z" * 30,
        "z" * 30,
        "z" * 60,
        passage * 2,
    ]
    long_runs = [
        "a" * 300_000,
        "b" + "a" * 200_000,
        "so on " * 50_000,
        "and so on " + "so on " * 9,
    ]
    rows = [
        *enumerate([*edited, *templated, *templated[:40], *boundary_cases, *long_runs]),
        *make_edge_case_texts(),
    ]
    rng.shuffle(rows)
    with as_if_large(spark):
        deduped_df = remove_repeated_passages(make_documents_df(spark, rows))
    assert_rows_equal(
        deduped_df.select("doc_id", "spans", "kept"),
        reference_substring_dedup(rows, 50),
    )
    assert_extra_columns_preserved(deduped_df)


@pytest.mark.parametrize(
    "width, letters", [(3, "abcdefghijklmnopqrstuvwxyzé"), (17, "aaaaab")]
)
def test_dedup_with_custom_window_width_and_small_memory_budget(spark, width, letters):
    rng = random.Random(width)
    rows = [
        (n, "".join(rng.choices(letters, k=rng.randint(0, 90)))) for n in range(150)
    ]
    deduped_df = remove_repeated_passages(
        make_documents_df(spark, rows), width, memory_items=2_048
    )
    assert_rows_equal(
        deduped_df.select("doc_id", "spans", "kept"),
        reference_substring_dedup(rows, width),
    )


def test_dedup_is_exact_with_hot_anchor_in_many_contexts(spark):
    rng = random.Random(1)
    rows = [
        (n, f"{rng.randrange(40):02}{'-' * 48}{rng.randrange(9)}") for n in range(200)
    ]
    deduped_df = remove_repeated_passages(make_documents_df(spark, rows))
    assert_rows_equal(
        deduped_df.select("doc_id", "spans", "kept"),
        reference_substring_dedup(rows, 50),
    )


def test_dedup_is_exact_with_two_stage_anchor_shuffle_and_spill(spark):
    boilerplate = "this notice stands in every single one of these made-up documents"
    rows = [
        (n, f"{make_random_text(n % 70, 40)} {boilerplate} {make_random_text(n, 15)}")
        for n in range(150)
    ]
    docs_df = make_documents_df(spark, rows).repartition(12)
    with patch.object(parcels, "FAN_OUT", 3):
        deduped_df = remove_repeated_passages(
            docs_df, memory_items=256, shard_bytes=9_000
        )
    assert_rows_equal(
        deduped_df.select("doc_id", "spans", "kept"),
        reference_substring_dedup(rows, 50),
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(make_documents_df(spark, [])).count() == 0
