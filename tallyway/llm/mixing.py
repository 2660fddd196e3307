"""Temperature sampling: fill a token budget from sources, smoothing their shares by an exponent.

A source with share p of all tokens gets a weight proportional to p ** exponent. An exponent of 1
preserves the shares and 0 makes them uniform. Only built-in Spark functions are used.
"""

from __future__ import annotations

import logging
import math
from bisect import bisect_left
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from tallyway.llm.rows import unwrap_row, wrap_row
from tallyway.operators.ordering import number_rows, running_totals
from tallyway.operators.skew import lookup
from tallyway.sources import scratch

logger = logging.getLogger(__name__)

# Each pass over the sources evaluates every midpoint of this many bisection steps on the exponent.
HALVINGS_PER_PASS, PASSES = 6, 4
# Absorbs floating-point error in the weights, so a fully sampled source isn't one token short.
_ROUNDING_TOLERANCE = 1 + 1e-12
_SAMPLING_ORDER = ["epoch", "block", "unit"]


@dataclass(frozen=True)
class MixConfig:
    """Configuration for mixing sources.

    The budget is ``budget_share`` times the corpus token count. Weights are smoothed until their
    entropy reaches ``target_entropy`` times that of uniform weights, subject to no source being
    sampled for more than ``max_epochs`` epochs. Shares that already meet the target are unchanged.

    A source with less than ``minor_share`` times the average source's tokens is exempt from these
    constraints. It is repeated as often as the smallest other source, so it can't prevent the
    others from being balanced.
    """

    target_entropy: float = 1.0
    max_epochs: float = 4.0
    budget_share: float = 1.0
    minor_share: float = 0.001

    def __post_init__(self):
        if not (
            0 <= self.target_entropy <= 1 and 0 < self.budget_share <= self.max_epochs
        ):
            raise ValueError(
                "need 0 <= target_entropy <= 1 and 0 < budget_share <= max_epochs"
            )
        if not 0 <= self.minor_share < 1:
            raise ValueError("need 0 <= minor_share < 1")


def compute_source_weights(totals: DataFrame, config: MixConfig) -> DataFrame:
    """Add ``exponent``, ``weight`` and the token ``quota`` to per-source ``tokens`` totals.

    Sources without tokens are dropped. Only aggregates are collected to the driver, so there can be
    any number of sources.
    """
    sources = scratch.measure(totals.filter("tokens > 0"), tokens=F.sum("tokens"))
    total_tokens = sources.totals["tokens"] or 1
    share = F.col("tokens") / total_tokens
    major_sources = sources.rows.filter(share * sources.count >= config.minor_share)
    min_share = major_sources.agg(F.min(share)).first()[0] or 1.0

    def raw_weight(exponent: Column | float) -> Column:
        return share * F.pow(F.greatest(share, F.lit(min_share)), exponent - 1)

    exponent, normalizer = (
        _bisect_exponent(sources.rows, raw_weight, min_share, config)
        if sources.count
        else (1.0, 1.0)
    )
    weight = raw_weight(exponent) / normalizer
    quota = F.least(
        weight * (config.budget_share * total_tokens),
        F.col("tokens") * config.max_epochs,
    )
    return sources.rows.withColumns(
        {
            "exponent": F.lit(exponent),
            "weight": weight,
            "quota": F.floor(quota * _ROUNDING_TOLERANCE),
        }
    )


def mix_sources(
    docs: DataFrame,
    config: MixConfig,
    tokens: Column | None = None,
    block_documents: int = 64,
    seed: int = 0,
) -> DataFrame:
    """Return the sampled documents, one row for each ``epoch`` (0-based) they are sampled in.

    Each source's documents are hashed into blocks of about ``block_documents``. Every epoch visits
    the blocks in a new random order and selects each document that still fits the source's
    ``quota``, so no document repeats until its whole source has been seen once. Each row includes
    its source's ``weight`` and ``shortfall``, the remaining quota that no document fits into.
    ``position`` (0-based) gives the read order, which interleaves the sources' blocks. Each output
    partition is a uniform sample of the mix, sorted in that order.

    ``tokens`` computes a document's ``n_tokens`` and defaults to its word count; null or negative
    values count as 0. A null ``source`` is treated as a separate source, and a source without
    tokens produces no rows. Rows with the same source, id and text are sampled together and share a
    position. Ids may be null.
    """
    word_count = F.regexp_count("text", F.lit(r"\S+"))
    rows = wrap_row(
        docs,
        origin=F.coalesce(F.concat(F.lit("="), "source"), F.lit("")),
        unit=F.xxhash64(F.lit(seed), "doc_id", "text"),
        n_tokens=F.greatest(
            (word_count if tokens is None else tokens).cast("long"), F.lit(0)
        ),
    )
    units = scratch.save(
        rows.groupBy("origin", "unit").agg(F.sum("n_tokens").alias("size"))
    )
    totals = units.groupBy("origin").agg(
        F.sum("size").alias("tokens"),
        F.ceil(F.count("*") / block_documents).alias("blocks"),
    )
    sources = scratch.measure(compute_source_weights(totals, config))
    candidates = lookup(units, sources, ["origin"]).select(
        "origin",
        "unit",
        "size",
        "quota",
        F.pmod("unit", "blocks").alias("block"),
        F.explode(F.expr("sequence(0, int((quota - 1) div tokens))")).alias("epoch"),
    )
    shuffled = candidates.withColumn(
        "block", F.xxhash64(F.lit(seed), "origin", "epoch", "block")
    )
    sampled = _select_first_fit(shuffled)
    block_window = Window.partitionBy("origin", "epoch", "block")
    midpoint = (
        F.min(F.expr("spent - size")).over(block_window)
        + F.max("spent").over(block_window)
    ) / 2
    progress = (midpoint / F.greatest("quota", F.lit(1))).alias("progress")
    with_progress = sampled.select("origin", *_SAMPLING_ORDER, progress)
    numbered = number_rows(
        with_progress, [], ["progress", "origin", *_SAMPLING_ORDER], "number"
    )
    plan = lookup(
        numbered, _compute_shortfalls(sources.rows, sampled), ["origin"], census=sampled
    )
    mixed = rows.join(plan, ["origin", "unit"]).sortWithinPartitions("number")
    added_columns = ("n_tokens", "epoch", "position", "weight", "quota", "shortfall")
    with_position = mixed.withColumn("position", F.col("number") - 1)
    return unwrap_row(with_position, **{name: F.col(name) for name in added_columns})


def _select_first_fit(candidates: DataFrame) -> DataFrame:
    """Greedily select candidates that fit their quota, with the running token total in ``spent``.

    Each iteration accepts the candidates before the first one that exceeds the quota. Only those
    that fit the remaining quota are retried, and since their order is random, it shrinks quickly.
    """
    accepted = []
    pending = candidates.withColumn("before", F.lit(0))
    while True:
        with_totals = running_totals(
            pending, ["origin"], _SAMPLING_ORDER, spent=F.col("size")
        )
        cumulative = scratch.save(
            with_totals.withColumn("spent", F.expr("before + spent"))
        )
        accepted.append(cumulative.filter("spent <= quota"))
        used_tokens = F.expr("max(if(spent <= quota, spent, before)) as before")
        rejected = cumulative.filter("spent > quota").drop("before", "spent")
        with_usage = lookup(
            rejected, cumulative.groupBy("origin").agg(used_tokens), ["origin"]
        )
        eligible = scratch.measure(with_usage.filter("before + size <= quota"))
        if not eligible.count:
            return reduce(DataFrame.unionByName, accepted)
        pending = eligible.rows


def _compute_shortfalls(
    sources: DataFrame, sampled: DataFrame
) -> scratch.MaterializedTable:
    used_tokens = sampled.groupBy("origin").agg(F.max("spent").alias("spent"))
    shortfalls = sources.join(used_tokens, "origin", "left").selectExpr(
        "origin", "weight", "quota", "quota - coalesce(spent, 0) as shortfall"
    )
    result = scratch.measure(
        shortfalls, shortfall=F.sum("shortfall"), quota=F.sum("quota")
    )
    logger.info(
        "no document fits %(shortfall)s of the %(quota)s tokens due", result.totals
    )
    return result


def _bisect_exponent(
    sources: DataFrame,
    weight_fn: Callable[[Column], Column],
    min_share: float,
    config: MixConfig,
) -> tuple[float, float]:
    """Return the smallest exponent within the entropy and epoch limits, and its raw weight sum."""

    def entropy(point: Row) -> float:
        return math.log(point.mass) - point.log_moment / point.mass

    def exceeds_limits(point: Row) -> bool:
        epochs = config.budget_share * min_share ** (point.exponent - 1) / point.mass
        max_entropy = config.target_entropy * entropy(uniform_point)
        return (
            entropy(point) > max_entropy * _ROUNDING_TOLERANCE
            or epochs > config.max_epochs * _ROUNDING_TOLERANCE
        )

    low, high, steps = 0.0, 1.0, 1 << HALVINGS_PER_PASS
    raw_weight, uniform_point = weight_fn(F.col("exponent")), None
    for _ in range(PASSES):
        exponents = [low + (high - low) * step / steps for step in range(steps + 1)]
        sums = (
            sources.withColumn("exponent", F.explode(F.lit(exponents)))
            .groupBy("exponent")
            .agg(
                F.sum(raw_weight).alias("mass"),
                F.sum(raw_weight * F.ln(raw_weight)).alias("log_moment"),
            )
        )
        points = sorted(sums.collect())
        uniform_point = uniform_point or points[0]
        index = bisect_left(
            points, True, hi=steps, key=lambda point: not exceeds_limits(point)
        )
        if index == 0 or exceeds_limits(points[index]):
            break
        low, high = points[index - 1].exponent, points[index].exponent
    return points[index].exponent, points[index].mass
