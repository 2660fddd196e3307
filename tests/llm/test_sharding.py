from __future__ import annotations

import math
from collections import Counter

import pyarrow.parquet as pq
import pytest
import xxhash

from tallyway.llm.sharding import (
    assign_shards,
    find_moved_records,
    shard_for_key,
    write_shards,
)
from tests.llm.support import (
    assert_extra_columns_preserved,
    make_edge_case_texts,
    make_documents_df,
)
from tests.support import as_if_large, assert_rows_equal, collect_rows


@pytest.fixture
def keys(spark):
    return spark.range(40_000).toDF("doc_id")


def test_shard_sizes_are_proportional_to_weights(keys):
    shard_sizes = dict(
        collect_rows(keys.groupBy(shard_for_key("doc_id", {3: 1, 5: 2, 9: 5})).count())
    )
    assert shard_sizes == pytest.approx({3: 5_000, 5: 10_000, 9: 25_000}, rel=0.04)


def test_adding_shard_moves_proportional_share_to_new_shard_only(keys):
    assert dict(
        collect_rows(find_moved_records(keys, 8, 9).groupBy("shard").count())
    ) == pytest.approx({8: 40_000 / 9}, rel=0.04)


def test_removing_shard_moves_only_its_rows(keys):
    moved_df = find_moved_records(keys, 3, {0: 1, 2: 1})
    assert_rows_equal(
        moved_df.select("old_shard", "shard").distinct(), [(1, 0), (1, 2)]
    )


def test_shard_assignment_is_independent_of_key_type(keys):
    string_key = keys.doc_id.cast("string")
    int_key = keys.doc_id.cast("int")
    assert keys.filter(
        shard_for_key(string_key, 8) != shard_for_key(int_key, 8)
    ).isEmpty()


def test_slots_are_contiguous_with_edge_case_rows_and_hot_key(spark):
    rows = [
        *make_edge_case_texts(),
        *[(7, "copy")] * 200,
        *((n, "") for n in range(400)),
    ]
    with as_if_large(spark):
        sharded_df = assign_shards(
            make_documents_df(spark, rows).selectExpr("*", "'old' as slot"), 3
        )
        slots = collect_rows(sharded_df.select("shard", "slot"))
    shard_sizes = Counter(shard for shard, _ in slots)
    assert_rows_equal(
        slots,
        [(shard, slot) for shard in range(3) for slot in range(shard_sizes[shard])],
    )
    assert_rows_equal(sharded_df.select("doc_id", "text"), rows)
    assert_extra_columns_preserved(sharded_df)


def test_shards_are_written_in_slot_order(keys, tmp_path):
    write_shards(keys, str(tmp_path / "shards"), 2)
    shard_dirs = sorted((tmp_path / "shards").glob("shard=*"))
    shards = [
        pq.read_table(sorted(shard_dir.glob("part-*")))["doc_id"].to_pylist()
        for shard_dir in shard_dirs
    ]
    written_rows = [
        (key, shard_id, slot)
        for shard_id, shard in enumerate(shards)
        for slot, key in enumerate(shard)
    ]
    assert_rows_equal(assign_shards(keys, 2), written_rows)


def test_accepts_empty_input_and_rejects_invalid_weights(spark):
    assert assign_shards(make_documents_df(spark, []), 4).count() == 0
    for shards in 0, {0: 1, 1: 0}:
        with pytest.raises(ValueError):
            shard_for_key("doc_id", shards)


def test_shards_match_reference_weighted_rendezvous_hashing(spark):
    weights = {0: 1.0, 3: 2.5, 7: 0.5}

    def score_shard(key, shard):
        key_hash = xxhash.xxh64_intdigest(str(key), 42)
        combined_hash = xxhash.xxh64_intdigest(shard.to_bytes(4, "little"), key_hash)
        return -weights[shard] / math.log(combined_hash / 2**64), shard

    expected = [
        (key, max(score_shard(key, shard) for shard in weights)[1])
        for key in range(-500, 500)
    ]
    assert_rows_equal(
        spark.range(-500, 500).select("id", shard_for_key("id", weights)), expected
    )
