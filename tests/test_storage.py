"""Tests for the table store and scratch storage."""

from __future__ import annotations

from pathlib import Path
from unittest.mock import Mock
from urllib.parse import urlsplit

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tallyway.operators.merging import sum_by
from tallyway.sources import scratch, store
from tallyway.sources.store import TableStore
from tests.support import as_if_large, assert_rows_equal, make_df

WORD_COUNT_SCHEMA = "word string, cnt bigint"


@pytest.fixture
def counts(spark, tmp_path):
    return TableStore(spark, str(tmp_path), merges={"counts": sum_by("word")})


def test_commit_is_idempotent_per_batch_id(spark, counts):
    for batch_id in ("2024/07:01.a", "next", "2024/07:01.a"):
        counts.commit(
            batch_id, add={"counts": make_df(spark, [("a", 2)], WORD_COUNT_SCHEMA)}
        )
    assert counts.version() == 2 and counts.has("next") and not counts.has("a")
    assert_rows_equal(counts.read("counts"), [("a", 4)])


def test_failed_commit_leaves_tables_unchanged(spark, counts):
    batch_df = make_df(spark, [("a", 1)], WORD_COUNT_SCHEMA)
    counts.commit("first", add={"counts": batch_df})
    failing_df = spark.range(1).select(F.raise_error("stopped").cast("string"))
    with pytest.raises(PySparkException, match="stopped"):
        counts.commit("second", add={"counts": batch_df, "other": failing_df})
    assert_rows_equal(counts.read("counts"), [("a", 1)])
    counts.commit("second", add={"counts": batch_df})
    assert_rows_equal(counts.read("counts"), [("a", 2)])


def test_commit_detects_concurrent_writer(spark, counts, monkeypatch):
    batch_df = make_df(spark, [("a", 1)], WORD_COUNT_SCHEMA)

    def merge_with_concurrent_commit(parts_df):
        counts.commit("rival", replace={"counts": batch_df})
        return parts_df

    counts.commit("first", add={"counts": batch_df})
    monkeypatch.setattr(store, "MAX_PARTS", 1)
    slow_writer = TableStore(
        spark, counts.root, merges={"counts": merge_with_concurrent_commit}
    )
    with pytest.raises(OSError, match="another writer"):
        slow_writer.commit("slow", add={"counts": batch_df})
    assert counts.has("rival") and not counts.has("slow")


def test_compaction_keeps_earlier_snapshots_readable(spark, counts, monkeypatch):
    monkeypatch.setattr(store, "MAX_PARTS", 2)
    snapshots = []
    for batch_id in range(3):
        counts.commit(
            str(batch_id), add={"counts": make_df(spark, [("a", 1)], WORD_COUNT_SCHEMA)}
        )
        snapshots.append(counts.read("counts"))
    assert [snapshot.first().cnt for snapshot in snapshots] == [1, 2, 3]
    assert len({Path(file).parent for file in snapshots[-1].inputFiles()}) == 1


def test_reading_deltas_requires_merge_rule(spark, counts):
    counts.commit(
        "first", add={"counts": make_df(spark, [("a", 1)], WORD_COUNT_SCHEMA)}
    )
    store_without_merges = TableStore(spark, counts.root)
    store_without_merges.commit(
        "second", add={"counts": make_df(spark, [("a", 1)], WORD_COUNT_SCHEMA)}
    )
    with pytest.raises(LookupError, match="merge rule"):
        store_without_merges.read("counts")
    assert_rows_equal(counts.read("counts"), [("a", 2)])


def test_directory_count_stays_bounded_and_read_near_prunes_directories(
    spark, tmp_path
):
    log_store = TableStore(spark, str(tmp_path), orders={"log": "id"})
    for batch_id in range(45):
        log_store.commit(
            str(batch_id),
            add={"log": spark.range(1000 * batch_id, 1000 * (batch_id + 1))},
        )
        assert (
            len(list((tmp_path / "log").iterdir()))
            <= store.MAX_PARTS + store.KEPT_VERSIONS
        )
    assert_rows_equal(log_store.read("log"), zip(range(45_000)))
    pruned_df = log_store.read_near(
        "log", make_df(spark, [(7,), (44_500,)], "id bigint"), before=1, after=2
    )
    assert_rows_equal(pruned_df, zip([*range(6, 10), *range(44_499, 44_503)]))
    assert len({Path(file).parent for file in pruned_df.inputFiles()}) == 2


def test_read_near_prunes_files_by_key(spark, tmp_path):
    small_file_session = scratch.clone_session(
        spark, {"spark.sql.files.maxRecordsPerFile": "100"}
    )
    table_store = TableStore(
        small_file_session, str(tmp_path), orders={"keys": "xxhash64(id)"}
    )
    table_store.commit("all", add={"keys": small_file_session.range(30_000)})
    pruned_df = table_store.read_near("keys", small_file_session.range(100))
    matching_files_df = (
        spark.read.parquet(f"{tmp_path}/keys/*")
        .filter("id < 100")
        .select(F.input_file_name())
    )
    assert_rows_equal(pruned_df.filter("id < 100"), zip(range(100)))
    assert len(pruned_df.inputFiles()) == matching_files_df.distinct().count() <= 100


def test_writer_does_not_delete_directories_from_earlier_runs(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(store, "KEPT_VERSIONS", 1)
    for run_id in "ab":
        writer = TableStore(spark, str(tmp_path))
        for batch_id in "12":
            writer.commit(run_id + batch_id, replace={"latest": spark.range(1)})
    (unused_dir,), current_dir = (
        writer.unused_folders(),
        get_storage_path(writer.read("latest")).parent,
    )
    assert (
        set((tmp_path / "latest").iterdir())
        == {Path(unused_dir), current_dir}
        != {current_dir}
    )


def test_reading_missing_table_requires_schema(counts):
    assert counts.read("counts", empty=WORD_COUNT_SCHEMA).count() == 0
    with pytest.raises(FileNotFoundError):
        counts.read("counts")


def get_storage_path(df):
    return Path(urlsplit(df.inputFiles()[0]).path)


def test_scratch_scope_deletes_only_its_own_tables(spark):
    outer_path = get_storage_path(scratch.save(spark.range(3)))
    with scratch.scope(spark):
        inner_path = get_storage_path(scratch.save(spark.range(3)))
        assert inner_path.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
    assert outer_path.exists() and not inner_path.exists()


@pytest.mark.parametrize("keep", [1, 3])
def test_rolling_storage_retains_only_latest_iterations(spark, keep):
    storage = scratch.RollingScratchStorage(spark, keep)
    state_df = spark.range(1)
    inner_paths = []
    outer_paths = []
    for _ in range(4):
        with storage.turn():
            state_df = scratch.save(state_df.selectExpr("id + 1 as id"))
        inner_paths.append(get_storage_path(state_df))
        outer_paths.append(get_storage_path(scratch.save(state_df)))
    assert [path for path in inner_paths if path.exists()] == inner_paths[-keep:]
    assert all(path.exists() for path in outer_paths)
    assert_rows_equal(state_df, [(4,)])


def test_table_is_small_only_within_row_and_byte_limits(spark, monkeypatch):
    table = scratch.measure(spark.range(10), total=F.sum("id"))
    assert (table.count, table.small, table.totals) == (10, True, {"total": 45})
    with as_if_large(spark):
        assert not scratch.measure(spark.range(10)).small
    monkeypatch.setattr(scratch, "MAX_BROADCAST_ROWS", 9)
    assert not scratch.measure(spark.range(10)).small


def test_checkpoint_config_does_not_leak_into_original_session(spark):
    conf_overrides = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.shuffle.partitions": "3",
    }
    original_conf = spark.conf.getAll
    cloned_session = scratch.clone_session(spark, conf_overrides)
    assert spark.conf.getAll == original_conf
    df, totals = scratch.checkpoint(
        spark.range(9).repartition("id"), cloned_session, n=F.count("*")
    )
    assert (df.rdd.getNumPartitions(), totals) == (3, {"n": 9})
    assert df.sparkSession is spark and spark.conf.getAll == original_conf


def test_checkpoint_is_readable_after_shuffle_cleanup(spark):
    df, row_count = scratch.checkpoint_and_count(
        spark.range(100).selectExpr("id % 7").distinct()
    )
    assert row_count == 7
    assert_rows_equal(df, zip(range(7)))


def test_cluster_requires_shared_checkpoint_directory():
    spark_context = Mock(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_folder(Mock(sparkContext=spark_context, conf={}))
