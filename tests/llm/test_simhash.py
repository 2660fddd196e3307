from __future__ import annotations

import random
import re
from itertools import combinations

import pytest
import xxhash

from tallyway.llm import simhash
from tallyway.llm.groups import find_connected_components
from tests.llm.support import (
    assert_extra_columns_preserved,
    make_edge_case_texts,
    make_documents_df,
    make_random_text,
)
from tests.support import as_if_large, assert_rows_equal, make_df, collect_rows


def reference_fingerprint(text: str | None) -> int:
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    shingles = (
        [words[i : i + 3] for i in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = [
        xxhash.xxh64(" ".join(shingle).encode(), seed=42).intdigest()
        for shingle in shingles
    ]
    return sum(
        1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)
    )


def reference_duplicate_groups(rows: list[tuple]) -> list[tuple]:
    fingerprints = [reference_fingerprint(text) for _, text in rows]
    group_ids = list(range(len(rows)))
    for a, b in combinations(range(len(rows)), 2):
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 2:
            group_ids = [
                group_ids[a] if group_id == group_ids[b] else group_id
                for group_id in group_ids
            ]
    doc_groups = [
        (row[0], group_id)
        for row, group_id in zip(rows, group_ids, strict=True)
        if row[0] is not None
    ]
    min_doc_id_by_group = {
        group_id: doc_id for doc_id, group_id in sorted(doc_groups, reverse=True)
    }
    return [
        (
            doc_id,
            f"{fingerprint:016x}",
            None if doc_id is None else min_doc_id_by_group[group_id],
        )
        for (doc_id, _), fingerprint, group_id in zip(
            rows, fingerprints, group_ids, strict=True
        )
    ]


@pytest.fixture(scope="module")
def corpus():
    words = make_random_text(7, 1_500).split()
    near_duplicates = [
        " ".join([*words[:i], "edit", *words[i + 1 :]]) for i in range(0, 1_500, 50)
    ]
    return [
        *enumerate([*near_duplicates, *["two words"] * 20, "Two  WORDS\n"]),
        *make_edge_case_texts(),
    ]


def test_groups_match_brute_force_reference(spark, corpus):
    expected = reference_duplicate_groups(corpus)
    assert len({row[1] for row in expected if row[2] == 0}) > 3
    with as_if_large(spark):
        assert_rows_equal(
            simhash.find_near_duplicate_groups(make_documents_df(spark, corpus)),
            expected,
        )


def test_dedup_keeps_one_row_per_group_and_all_null_id_rows(spark, corpus):
    deduped_df = simhash.drop_near_duplicates(make_documents_df(spark, corpus))
    expected_ids = [
        row[2] for row in set(reference_duplicate_groups(corpus)) if row[0] == row[2]
    ]
    assert_rows_equal(
        deduped_df.select("doc_id"), [(doc_id,) for doc_id in expected_ids]
    )
    assert_extra_columns_preserved(deduped_df)


@pytest.mark.parametrize(
    "distance, bucket_rows", [(0, 256), (1, 256), (2, 12), (4, 256)]
)
def test_finds_exactly_the_pairs_within_hamming_distance(
    spark, monkeypatch, distance, bucket_rows
):
    monkeypatch.setattr(simhash, "BUCKET_ROWS", bucket_rows)
    rng = random.Random(distance)
    centres = [rng.getrandbits(64) for _ in range(2)]
    flip_masks = (sum(1 << b for b in rng.sample(range(64), n % 4)) for n in range(300))
    fingerprints = sorted({(rng.choice(centres) ^ mask) - 2**63 for mask in flip_masks})
    pairs_df = simhash.find_close_fingerprint_pairs(
        make_df(spark, zip(fingerprints), "bits bigint"), distance
    )
    expected = {
        p
        for p in combinations(fingerprints, 2)
        if ((p[0] ^ p[1]) % 2**64).bit_count() <= distance
    }
    assert {tuple(sorted(pair)) for pair in collect_rows(pairs_df)} == expected


def test_connected_components_merge_chains_across_partitions(spark):
    edges_df = spark.range(600).selectExpr(
        "xxhash64(id) as src", "xxhash64(id + 3) as dst"
    )
    component_sizes_df = (
        find_connected_components(edges_df.repartition(7)).groupBy("leader").count()
    )
    assert_rows_equal(component_sizes_df.select("count"), [(201,)] * 3)


def test_empty_input_returns_no_rows(spark):
    assert simhash.drop_near_duplicates(make_documents_df(spark, [])).count() == 0
