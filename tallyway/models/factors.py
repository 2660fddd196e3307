"""Rating prediction by matrix factorisation with alternating least squares (ALS).

Users and movies are hash-partitioned into blocks, and each side's ratings are partitioned once.
Each iteration then sends every block one copy of each factor vector it needs. Unlike in MLlib's
ALS, the ratings of a hot movie are never collected in one block: its raters' blocks pre-aggregate
them and send partial sums. Hot users are handled the same way.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyway.functions.vectors import dot_product_sql
from tallyway.operators import blocks
from tallyway.operators.blocks import INDEX_RANGE, BlockLayout, unpack_arrays
from tallyway.operators.skew import find_hot_keys, lookup
from tallyway.sources import scratch

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BIAS_PENALTY = 5.0
# Approximate maximum number of ratings per block, and per chunk when computing outer products.
BLOCK_RATINGS, CHUNK_RATINGS = 2_000_000, 20_000
# Hot-key thresholds, in total ratings and in ratings per block. A row of partial sums is as large
# as several factor vectors, so pre-aggregation only pays off above both.
HOT_RATINGS, HOT_RATINGS_PER_BLOCK = 500, 8

_RATING_BLOCK_SCHEMA = "block int, " + ", ".join(
    f"{name} binary"
    for name in (
        "owners",
        "slots",
        "ratings",
        "hot",
        "raters",
        "hot_ratings",
        "sent",
        "summed",
    )
)
# ``fitted`` holds the bias and factors of each ID in the block. ``cost`` is their regularisation
# term, and ``loss`` adds their squared errors and the other side's regularisation term.
_FITTED_SCHEMA = "block int, fitted binary, cost double, loss double"
_MESSAGE_SCHEMA = "block int, sender bigint, fitted binary, sums binary, cost double"


@dataclass(frozen=True)
class FactorModel:
    """Latent factor model with a ``bias`` and a ``factors`` array for each user and movie.

    A prediction is the global ``mean`` plus both biases plus the dot product of the factors.
    """

    mean: float
    users: DataFrame
    items: DataFrame

    def save(self, path: str) -> None:
        """Write the model as three Parquet tables under a new directory."""
        self.users.write.parquet(f"{path}/users")
        self.items.write.parquet(f"{path}/items")
        mean_df = self.users.sparkSession.createDataFrame(
            pa.table({"mean": [self.mean]})
        )
        mean_df.write.parquet(f"{path}/overall")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> FactorModel:
        """Load a saved model."""
        read_parquet = spark.read.parquet
        mean = read_parquet(f"{path}/overall").first().mean
        return cls(mean, read_parquet(f"{path}/users"), read_parquet(f"{path}/items"))

    def predict(self, df: DataFrame) -> DataFrame:
        """Add a ``prediction`` column to ``(user_id, item_id)`` rows, even for unseen IDs."""
        users = self.users.selectExpr("user_id", "struct(bias, factors) as user")
        items = self.items.selectExpr("item_id", "struct(bias, factors) as item")
        joined_df = lookup(df, users, ["user_id"], "left")
        joined_df = lookup(joined_df, items, ["item_id"], "left", census=df)
        dot_product = dot_product_sql("user.factors", "item.factors")
        offset = F.expr(
            f"coalesce(user.bias, 0) + coalesce(item.bias, 0) + coalesce({dot_product}, 0)"
        )
        return joined_df.select(*df.columns, (offset + self.mean).alias("prediction"))


def fit_factors(
    ratings: DataFrame, rank: int = 8, tolerance: float = 0.005, penalty: float = 0.2
) -> FactorModel:
    """Fit a factor model to ``(user_id, item_id, rating)`` rows.

    Factors are L2-regularised by ``penalty`` times the user's or movie's rating count (Zhou et al.,
    2008). Fitting stops once the relative decrease in regularised loss is at most ``tolerance``.
    """
    ratings_table = scratch.measure(
        ratings.select("user_id", "item_id", "rating"), mean=F.avg("rating")
    )
    mean = ratings_table.totals["mean"] or 0.0
    centred_df = ratings_table.rows.dropna().withColumn(
        "rating", F.col("rating").cast("double") - mean
    )
    solver = _BlockSolver(
        blocks.choose_block_count(centred_df, ratings_table.count / BLOCK_RATINGS),
        rank,
        penalty,
    )
    flagged_df = _flag_hot_keys(
        centred_df, max(HOT_RATINGS, HOT_RATINGS_PER_BLOCK * solver.count)
    )
    noise_sql = ", ".join(
        f"xxhash64({dim}, item_id) / pow(2, 64)" for dim in range(rank)
    )
    initial_df = centred_df.groupBy("item_id").agg(
        F.expr(
            f"array(sum(rating) / (count(*) + {BIAS_PENALTY}), {noise_sql}) as fitted"
        )
    )
    initial_df = initial_df.withColumn(
        "block", blocks.block_id_for(F.xxhash64("item_id"), solver.count)
    )
    item_factors = blocks.group_by_block(initial_df, solver.count).applyInArrow(
        _pack_initial_factors, _FITTED_SCHEMA
    )

    with (
        blocks.laid_out(
            _build_rating_blocks(flagged_df, "user_id", "item_id", solver), solver.count
        ) as by_user,
        blocks.laid_out(
            _build_rating_blocks(flagged_df, "item_id", "user_id", solver), solver.count
        ) as by_item,
    ):
        binary_cols = [name for name, dtype in by_user.rows.dtypes if dtype == "binary"]
        user_blocks = by_user.select(*binary_cols)
        item_blocks = by_item.select(*binary_cols)
        loss, storage = math.inf, scratch.RollingScratchStorage(
            ratings.sparkSession, keep=2
        )
        while True:
            user_messages = item_blocks.meet(item_factors, solver.send, _MESSAGE_SCHEMA)
            item_messages = user_blocks.meet(
                user_messages, solver.solve_and_send, _MESSAGE_SCHEMA
            )
            with storage.turn():
                solved_df = item_blocks.meet(
                    item_messages, solver.solve, _FITTED_SCHEMA
                )
                result = scratch.measure(
                    solved_df, loss=F.expr("coalesce(sum(loss), 0)")
                )
            prev_loss, loss, item_factors = loss, result.totals["loss"], result.rows
            if prev_loss - loss <= tolerance * abs(loss):
                user_factors = _unpack_factors(
                    user_messages, by_user, "user_id", solver.solve
                )
                return FactorModel(
                    mean,
                    user_factors,
                    _unpack_factors(item_factors, by_item, "item_id"),
                )


def _flag_hot_keys(ratings: DataFrame, threshold: int) -> DataFrame:
    flagged_df = ratings
    for key in "user_id", "item_id":
        if (hot_keys := find_hot_keys(ratings, [key], threshold)) is None:
            flagged_df = flagged_df.withColumn(f"{key}_hot", F.lit(False))
        else:
            joined_df = flagged_df.join(hot_keys, key, "left")
            flagged_df = joined_df.withColumn(f"{key}_hot", F.isnotnull("slices")).drop(
                "slices"
            )
    return flagged_df


def _build_rating_blocks(
    flagged_df: DataFrame, key: str, other_key: str, solver: _BlockSolver
) -> DataFrame:
    """Pack one side's ratings into one row per block.

    For ratings between a hot ID and non-hot IDs, the hot ID's block stores only which peer blocks
    hold them.
    """
    df = flagged_df.select(
        blocks.block_id_for(F.xxhash64(key), solver.count).alias("block"),
        blocks.block_id_for(F.xxhash64(other_key), solver.count).alias("peer"),
        F.col(key).alias("own"),
        F.col(other_key).alias("other"),
        F.col(f"{key}_hot").alias("own_hot"),
        F.col(f"{other_key}_hot").alias("other_hot"),
        "rating",
    )
    is_remote = F.expr("own_hot and not other_hot")
    peer_refs_df = df.filter(is_remote).drop("other", "rating").distinct()
    local_df = df.filter(~is_remote).unionByName(peer_refs_df, allowMissingColumns=True)
    schema = f"{_RATING_BLOCK_SCHEMA}, ids array<{dict(flagged_df.dtypes)[key]}>"
    return blocks.group_by_block(local_df, solver.count).applyInArrow(
        _pack_ratings, schema
    )


def _pack_ratings(rows: pa.Table) -> pa.Table:
    """Pack a block's ratings and routing information into arrays.

    Sender and receiver both order message contents by ID, so the IDs are never shuffled.

    For each rating of a non-hot ID, ``owners`` holds that ID's local index and ``slots`` holds its
    counterpart's index among all received factors. For each rating with a hot counterpart, ``hot``
    holds the counterpart's address and ``raters`` the local index. ``sent`` holds the addresses of
    outgoing factors, and ``summed`` the local indices of incoming partial sums.
    """
    (ids, own_idx), (_, other_idx) = blocks.ranked(rows["own"]), blocks.ranked(
        rows["other"]
    )
    own_hot, other_hot, ratings = (
        rows[name].to_numpy() for name in ("own_hot", "other_hot", "rating")
    )
    peer_offset = rows["peer"].to_numpy().astype(np.int64) * INDEX_RANGE
    order = np.argsort(own_idx * INDEX_RANGE + other_idx)
    non_hot_rows = order[~own_hot[order]]
    other_hot_rows = order[other_hot[order]]
    other_hot_rows = other_hot_rows[
        np.argsort((peer_offset + other_idx)[other_hot_rows], kind="stable")
    ]
    return blocks.pack_row(
        blocks.get_block_id(rows),
        owners=own_idx[non_hot_rows].astype(np.int32),
        slots=np.unique((peer_offset + other_idx)[non_hot_rows], return_inverse=True)[
            1
        ].astype(np.int32),
        ratings=ratings[non_hot_rows],
        hot=(peer_offset + other_idx)[other_hot_rows],
        raters=own_idx[other_hot_rows].astype(np.int32),
        hot_ratings=ratings[other_hot_rows],
        sent=blocks.sum_by_key((peer_offset + own_idx)[~other_hot])[0],
        summed=blocks.sum_by_key((peer_offset + own_idx)[own_hot])[0] % INDEX_RANGE,
        ids=ids,
    )


def _pack_initial_factors(rows: pa.Table) -> pa.Table:
    fitted = rows.sort_by("item_id")["fitted"].combine_chunks().flatten().to_numpy()
    return blocks.pack_row(blocks.get_block_id(rows), fitted=fitted, cost=0.0, loss=0.0)


def _unpack_factors(
    packed_df: DataFrame,
    layout: BlockLayout,
    key: str,
    solve_fn: Callable[[pa.Table, pa.Table], pa.Table] = lambda solution, _: solution,
) -> DataFrame:
    def unpack_block(rows: pa.Table, block: pa.Table) -> pa.Table:
        ids = block["ids"][0].values
        fitted = unpack_arrays(solve_fn(rows, block)["fitted"], float).reshape(
            len(ids), -1
        )
        offsets = np.arange(len(ids) + 1, dtype=np.int32) * (fitted.shape[1] - 1)
        factors = pa.ListArray.from_arrays(offsets, fitted[:, 1:].ravel())
        return pa.table({key: ids, "bias": fitted[:, 0], "factors": factors})

    id_type = layout.rows.schema["ids"].dataType.elementType.simpleString()
    schema = f"{key} {id_type}, bias double, factors array<double>"
    return scratch.save(layout.meet(packed_df, unpack_block, schema))


@dataclass(frozen=True)
class _BlockSolver:
    """Executor-side ALS steps for a single block of users or movies."""

    count: int
    rank: int
    penalty: float

    def solve(self, messages: pa.Table, block: pa.Table) -> pa.Table:
        """Solve for the block's biases and factors, holding the other side fixed."""
        messages = messages.sort_by("sender")
        size = self.rank + 2
        triu_idx = np.triu_indices(size)
        packed_idx = np.zeros((size, size), int)
        packed_idx[triu_idx] = packed_idx.T[triu_idx] = np.arange(len(triu_idx[0]))
        owners, slots = (
            unpack_arrays(block[name], np.int32) for name in ("owners", "slots")
        )
        non_hot_sums = self._sums(
            messages, owners, slots, unpack_arrays(block["ratings"], float)
        )
        partial_sums = unpack_arrays(messages["sums"], float).reshape(
            -1, len(triu_idx[0])
        )
        hot_sums = blocks.sum_by_key(unpack_arrays(block["summed"]), partial_sums)

        fitted = np.empty(
            (max(owners.max(initial=0), hot_sums[0].max(initial=0)) + 1, size - 1)
        )
        reg_cost = 0.0
        loss = messages["cost"].to_numpy().sum()
        diagonal = np.arange(size - 1)
        for indices, sums in chain(non_hot_sums, [hot_sums]):
            gram_matrices = sums[:, packed_idx[:-1, :-1]]
            rhs = sums[:, packed_idx[-1, :-1]]
            ridge = np.where(diagonal, self.penalty * sums[:, :1], BIAS_PENALTY)
            gram_matrices[:, diagonal, diagonal] += ridge
            fitted[indices] = solutions = np.linalg.solve(
                gram_matrices, rhs[..., None]
            )[..., 0]
            reg_cost += (ridge * solutions**2).sum()
            loss += sums[:, -1].sum() - (solutions * rhs).sum()
        return blocks.pack_row(
            blocks.get_block_id(block), fitted=fitted, cost=reg_cost, loss=loss
        )

    def send(self, solution: pa.Table, block: pa.Table) -> pa.Table:
        """Build each peer block's message: the factors it needs and partial sums for its hot IDs."""
        fitted = unpack_arrays(solution["fitted"], float).reshape(-1, self.rank + 1)
        hot_addresses = unpack_arrays(block["hot"])
        raters = unpack_arrays(block["raters"], np.int32)
        sum_chunks = self._sums(
            solution, hot_addresses, raters, unpack_arrays(block["hot_ratings"], float)
        )
        sums = np.concatenate([chunk for _, chunk in sum_chunks] or [np.empty(0)])
        sum_peers = hot_addresses[blocks.find_runs(hot_addresses)[0]] // INDEX_RANGE
        peers, indices = np.divmod(unpack_arrays(block["sent"]), INDEX_RANGE)
        messages = (
            blocks.pack_row(
                peer,
                sender=blocks.get_block_id(block),
                fitted=fitted[
                    indices[slice(*np.searchsorted(peers, [peer, peer + 1]))]
                ],
                sums=sums[sum_peers == peer],
                cost=0.0 if i else solution["cost"][0].as_py(),
            )
            for i, peer in enumerate(np.union1d(peers, sum_peers))
        )
        return pa.concat_tables(messages).combine_chunks()

    def solve_and_send(self, messages: pa.Table, block: pa.Table) -> pa.Table:
        """Run ``solve`` and ``send`` in one step to avoid materialising the solution."""
        return self.send(self.solve(messages, block), block)

    def _sums(
        self,
        fixed_factors: pa.Table,
        keys: np.ndarray,
        slots: np.ndarray,
        ratings: np.ndarray,
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the upper triangle of each key's Gram matrix of ``[1, *factors, rating - bias]``."""
        fitted = unpack_arrays(fixed_factors["fitted"], float).reshape(
            -1, self.rank + 1
        )
        for chunk in blocks.split_on_key_boundaries(keys, CHUNK_RATINGS):
            bias, *factors = np.ascontiguousarray(fitted[slots[chunk]].T)
            terms = [np.ones(len(bias)), *factors, ratings[chunk] - bias]
            starts, _ = blocks.find_runs(keys[chunk])
            products = (a * b for i, a in enumerate(terms) for b in terms[i:])
            yield keys[chunk][starts], np.stack(
                [np.add.reduceat(p, starts) for p in products], 1
            )
