"""Fixed-point iteration over a table of parameters, with Anderson acceleration."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyway.sources import scratch
from tallyway.sources.scratch import MaterializedTable

# Number of recent updates combined into the next iterate.
MEMORY = 8
MAX_UPDATES = 1_000


class ConvergenceError(RuntimeError):
    """Raised when the iteration fails to converge to the requested tolerance."""


def solve(
    keys: DataFrame,
    update_fn: Callable[[MaterializedTable], DataFrame],
    tolerance: float,
) -> MaterializedTable:
    """Find the ``(key, value)`` table that ``update_fn`` changes by at most ``tolerance``.

    ``keys`` has one column; values start at 0 and ``update_fn`` must return every key. Each iterate
    is the combination of recent updates that minimises the combined residual (Walker and Ni, 2011).
    This needs only the residuals' inner products, which are aggregated while the table is written,
    and takes several times fewer passes over the data than plain fixed-point iteration.
    """
    (key,) = keys.columns
    empty_array = "cast(array() as array<double>)"
    state = scratch.measure(keys).select(
        key, "0d as value", f"{empty_array} as updates", f"{empty_array} as changes"
    )
    gram = np.zeros((0, 0))
    storage = scratch.RollingScratchStorage(keys.sparkSession)
    for _ in range(MAX_UPDATES):
        depth = min(len(gram) + 1, MEMORY)
        with storage.turn():
            state = _update_history(
                state.rows, update_fn(state.select(key, "value")), key, depth
            )
        if state.totals["largest"] <= tolerance:
            return state.select(key, "updates[0] as value")
        gram = _update_gram_matrix(
            gram, [state.totals[f"product{lag}"] for lag in range(depth)]
        )
        weights = _solve_mixing_weights(gram)
        weighted_sum = " + ".join(
            f"{weight!r}d * updates[{lag}]" for lag, weight in enumerate(weights)
        )
        state = state.select(key, f"{weighted_sum} as value", "updates", "changes")
    raise ConvergenceError(
        f"update {MAX_UPDATES} still moved a value by {state.totals['largest']}"
    )


def _update_history(
    state_df: DataFrame, updated_df: DataFrame, key: str, depth: int
) -> MaterializedTable:
    """Store the last ``depth`` updates and residuals, with the latest residual's inner products."""
    return scratch.measure(
        state_df.join(updated_df.withColumnRenamed("value", "updated"), key).selectExpr(
            key,
            f"slice(array_prepend(updates, updated), 1, {depth}) as updates",
            f"slice(array_prepend(changes, updated - value), 1, {depth}) as changes",
        ),
        largest=F.expr("coalesce(max(abs(changes[0])), 0)"),
        **{
            f"product{lag}": F.expr(f"sum(changes[0] * changes[{lag}])")
            for lag in range(depth)
        },
    )


def _update_gram_matrix(gram: np.ndarray, latest_products: list[float]) -> np.ndarray:
    """Prepend the latest residual's inner products, restarting if its norm more than doubled."""
    if len(gram) and latest_products[0] > 4 * gram[0, 0]:
        latest_products = latest_products[:1]
    n_retained = len(latest_products) - 1
    extended = np.pad(gram[:n_retained, :n_retained], (1, 0))
    extended[0, :] = extended[:, 0] = latest_products
    return extended


def _solve_mixing_weights(gram: np.ndarray) -> list[float]:
    """Return the weights, summing to 1, that minimise the norm of the combined residual."""
    scale = 1 / np.sqrt(np.diag(gram))
    normalised_gram = gram * np.outer(scale, scale) + 1e-10 * np.eye(len(scale))
    weights = scale * np.linalg.solve(normalised_gram, scale)
    return (weights / weights.sum()).tolist()
