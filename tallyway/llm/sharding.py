"""Weighted rendezvous hashing (Thaler and Ravishankar, 1998), with built-in Spark functions only.

Each (key, shard) pair is hashed to a score, and the key is assigned to the highest-scoring shard.
Scores are independent across shards, so adding a shard only moves records into it, removing one
only moves its own records, and changing a weight only moves records to or from that shard.

Specify shards as a count, for equally weighted shards numbered from 0, or as ``{number: weight}``.
"""

from __future__ import annotations

import json
import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyway.llm.rows import unwrap_row, wrap_row
from tallyway.operators.ordering import number_rows
from tallyway.sources import files, scratch

ShardSpec = int | Mapping[int, float]


def shard_for_key(key: Column | str, shards: ShardSpec) -> Column:
    """Return the shard for a nullable key. Keys are hashed as strings, so 7 and '7' match."""
    weights = dict.fromkeys(range(shards), 1.0) if isinstance(shards, int) else shards
    if not weights or not all(0 < weight < math.inf for weight in weights.values()):
        raise ValueError("there must be shards, and their weights positive and finite")
    shards_json = json.dumps(
        [{"shard": shard, "weight": weight} for shard, weight in weights.items()]
    )
    candidates = F.from_json(
        F.lit(shards_json), "array<struct<shard: int, weight: double>>"
    )
    key_str = (F.col(key) if isinstance(key, str) else key).cast("string")

    def score_candidate(candidate: Column) -> Column:
        uniform = (
            F.shiftrightunsigned(F.xxhash64(key_str, candidate.shard), 12) + 0.5
        ) / 2**52
        return F.struct(
            -candidate.weight / F.ln(uniform), candidate.shard.alias("shard")
        )

    return F.array_max(F.transform(candidates, score_candidate)).shard


def assign_shards(df: DataFrame, shards: ShardSpec, key: str = "doc_id") -> DataFrame:
    """Add each row's ``shard`` and ``slot``, its gapless zero-based position within the shard.

    Slots are ordered by key hash, so the order is pseudorandom but stable when records are removed.
    Rows with equal or null keys share a shard and get consecutive slots in no particular order.
    This never requires collecting a whole shard in a single task.
    """
    row_id = F.monotonically_increasing_id()
    sharded = wrap_row(
        df, shard=shard_for_key(key, shards), turn=_shuffle_key(key), copy=row_id
    )
    numbered = number_rows(scratch.save(sharded), ["shard"], ["turn", "copy"], "number")
    return unwrap_row(numbered, shard=F.col("shard"), slot=F.col("number") - 1)


def find_moved_records(
    df: DataFrame, old_shards: ShardSpec, new_shards: ShardSpec, key: str = "doc_id"
) -> DataFrame:
    """Return the rows that move when resharding, with their ``old_shard`` and new ``shard``."""
    moved = wrap_row(
        df, old=shard_for_key(key, old_shards), new=shard_for_key(key, new_shards)
    ).filter("old != new")
    return unwrap_row(moved, old_shard=F.col("old"), shard=F.col("new"))


def write_shards(
    df: DataFrame, folder: str, shards: ShardSpec, key: str = "doc_id"
) -> None:
    """Publish Parquet files partitioned into ``shard=<number>`` folders, using a single shuffle.

    Reading a partition's files in name order yields its rows in slot order.
    """
    sharded = wrap_row(
        df,
        shard=shard_for_key(key, shards),
        turn=_shuffle_key(key),
        origin=F.spark_partition_id(),
    )
    sorted_df = unwrap_row(
        sharded.orderBy("shard", "turn", "origin"), shard=F.col("shard")
    )
    with files.publishing(df.sparkSession, folder) as staging_path:
        sorted_df.write.partitionBy("shard").parquet(staging_path)


def _shuffle_key(key: str) -> Column:
    return F.xxhash64(F.col(key).cast("string"))
