"""The two passes of induced suffix sorting, using disk-backed priority queues.

A suffix is *L-type* if it is larger than the next suffix and *S-type* otherwise. An *LMS* (leftmost
S-type) suffix is an S-type suffix preceded by an L-type one. The order of the LMS suffixes induces
the order of the L-type suffixes, which induces that of the S-type ones (Nong, Zhang and Chan, 2009).

As in Bingmann, Fischer and Osipov (2013), each pass pops suffix tuples from a queue and pushes their
predecessors. Tuples carry these fields, so a pass needs neither the text nor a suffix array:

- ``position``: the start offset of the suffix;
- ``prefix``: the length of the longest common prefix (LCP) with the previous tuple;
- ``seed``: whether the tuple was an input to the pass, as opposed to induced by it;
- ``run`` and ``left``: a cached slice of the text, and how many of its symbols precede the suffix.

The text is read again only when a sequence of same-type suffixes is longer than the cached slice.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from contextlib import closing

import numpy as np

from tallyway.llm.rows import find_run_starts, stable_argsort
from tallyway.llm.spill import SpillArray, SpillQueue, block_slices

MAX_LCP = np.iinfo(np.uint16).max
# Symbols cached per tuple, keyed by symbol size in bytes. These give 24- and 48-byte tuples.
_RUN_SYMBOLS = {1: 12, 4: 9}


class InducedSorter:
    """Sorts the suffixes of a text, given the order of its LMS suffixes.

    The alphabet is range-partitioned into *pages*, which serve as queue priorities. For byte text,
    each symbol has its own page and LCP values are exact. For 32-bit symbols, ``samples`` holds the
    first symbol of each block of sorted symbols. A page is then either a single frequent symbol or
    a symbol range with fewer than two blocks of suffixes, which are sorted in memory. That alphabet
    is too large for per-symbol state, so an LCP that depends on an earlier block is a lower bound.
    """

    def __init__(self, text: SpillArray, samples: np.ndarray | None = None):
        self.text = text
        self.block = text.block
        self.of_bytes = samples is None
        self.run = _RUN_SYMBOLS[text.dtype.itemsize]
        header_fields = [
            ("position", "i8"),
            ("prefix", "u2"),
            ("seed", "?"),
            ("left", "u1"),
        ]
        self.tuple = np.dtype([*header_fields, ("run", text.dtype, self.run)])
        if self.of_bytes:
            self.pages = frequent_symbols = np.arange(256).astype(text.dtype)
        else:
            frequent_symbols = samples[1:][samples[1:] == samples[:-1]]
            self.pages = np.union1d(samples, frequent_symbols + 1).astype(text.dtype)
        self.alone = np.isin(self.pages, frequent_symbols).tolist()

    def induce(
        self, lms_positions: SpillArray, lcps: SpillArray, max_prefix: int
    ) -> Iterator[np.ndarray]:
        """Yield all tuples in descending order, to the extent that the LMS order determines it."""
        ascending = self._pass(self._seeds(lms_positions, lcps), 1, max_prefix)
        l_type = (block.compress(~block["seed"]) for block in ascending)
        return self._pass(
            _iter_seeds_reversed(self.text.sibling(self.tuple).extend(l_type)),
            -1,
            max_prefix,
        )

    def symbols(self, block: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the preceding symbol and the first symbol of each tuple's suffix."""
        flat = block.view(self.text.dtype)
        stride = self.tuple.itemsize // self.text.dtype.itemsize
        prev_idx = np.arange(stride - self.run - 1, len(flat), stride) + block["left"]
        return flat.take(prev_idx), flat[1:].take(prev_idx)

    def _seeds(
        self, lms_positions: SpillArray, lcps: SpillArray
    ) -> Iterator[np.ndarray]:
        runs = self.text.gather(
            (positions - (self.run - 1) for positions in lms_positions), self.run
        )
        for part in lms_positions.parts():
            seeds = self._tuples(lms_positions[part], runs[part])
            seeds["prefix"], seeds["seed"] = lcps[part], True
            yield seeds

    def _tuples(
        self, positions: np.ndarray, runs: np.ndarray | None = None
    ) -> np.ndarray:
        """Build tuples whose runs end at ``positions``, reading the text if ``runs`` is omitted."""
        tuples = np.zeros(len(positions), self.tuple)
        tuples["position"], tuples["left"] = positions, self.run - 1
        tuples["run"] = (
            self.text.peek(positions - (self.run - 1), self.run)
            if runs is None
            else runs
        )
        return tuples

    def _pass(
        self, seeds: Iterable[np.ndarray], sign: int, max_prefix: int
    ) -> Iterator[np.ndarray]:
        """Yield the seeds and all induced tuples, ascending if ``sign`` is 1, else descending."""
        with closing(SpillQueue(self.text.memory_items, self.tuple)) as queue:

            def push(
                block: np.ndarray,
                symbols: np.ndarray,
                is_seed: bool,
                done_page: int = -1,
            ) -> None:
                offsets = np.append(symbols.searchsorted(self.pages), len(symbols))
                for page in np.flatnonzero(offsets[1:] > offsets[:-1]).tolist():
                    # A frequent symbol's seeds are popped only after all of its induced suffixes.
                    if (is_singleton := self.alone[page]) or page != done_page:
                        priority = 2 * sign * page + (is_seed and is_singleton)
                        queue.push(priority, block[offsets[page] : offsets[page + 1]])

            if sign > 0:
                # The empty suffix sorts first and induces the suffix at the last symbol.
                last_suffix = self._tuples(np.array([len(self.text) - 1]))
                push(last_suffix, self.symbols(last_suffix)[1], False)
            for block in seeds:
                order = stable_argsort(symbols := self.symbols(block)[1])
                push(block.take(order), symbols.take(order), True)
            last_positions = {}
            step_counts = Counter()
            running_minima = np.full(256, -1)
            while queue:
                priority, tuples = queue.pop(2 * self.block)
                page, num_expanded = sign * (priority // 2), 0
                if not self.alone[page]:
                    tuples = self._order_page(tuples, page, sign)
                elif (width := len(tuples)) < self.block:
                    if (
                        max_steps := min(
                            step_counts[priority] - self.run, self.block // width
                        )
                    ) > 1:
                        tuples, num_expanded = self._unroll_runs(
                            tuples, page, sign, max_steps
                        )
                    step_counts[priority] += len(tuples) // width
                if num_expanded and self.of_bytes:
                    # This byte's latest tuples bypassed the queue, so its running minimum is stale.
                    running_minima[page] = -1
                induces, prev_symbols, first_symbols = self._inducing(tuples, sign)
                induces[:num_expanded] &= (
                    prev_symbols[:num_expanded] != first_symbols[:num_expanded]
                )
                inducer_idx = np.flatnonzero(induces)
                inducer_idx = inducer_idx.take(
                    stable_argsort(prev_symbols.take(inducer_idx))
                )
                induced, symbols = self._predecessors(
                    tuples, inducer_idx
                ), prev_symbols.take(inducer_idx)
                if max_prefix:
                    self._complete_prefixes(
                        tuples, first_symbols, last_positions.get(page, -1), max_prefix
                    )
                    inducer_lcps = self._shared_by_inducers(
                        tuples["prefix"], inducer_idx, symbols, running_minima
                    )
                    induced["prefix"] = np.minimum(inducer_lcps + 1, max_prefix)
                    last_positions[page] = tuples["position"][-1]
                push(induced, symbols, False, page)
                yield tuples

    def _inducing(self, block: np.ndarray, sign: int) -> tuple[np.ndarray, ...]:
        """Return a mask of the tuples that induce a predecessor in this pass, and both symbols."""
        prev_symbols, first_symbols = self.symbols(block)
        in_pass_order = (
            prev_symbols > first_symbols if sign > 0 else prev_symbols < first_symbols
        )
        return (
            (in_pass_order | (prev_symbols == first_symbols) & ~block["seed"])
            & (block["position"] > 0),
            prev_symbols,
            first_symbols,
        )

    def _predecessors(self, block: np.ndarray, indices: np.ndarray) -> np.ndarray:
        """Return the tuples that start one symbol before those in ``block[indices]``."""
        predecessors = block.take(indices)
        predecessors["position"] -= 1
        predecessors["left"] -= 1
        predecessors["prefix"], predecessors["seed"] = 0, False
        if len(exhausted_idx := np.flatnonzero(predecessors["left"] == 0)):
            predecessors[exhausted_idx] = self._tuples(
                predecessors["position"][exhausted_idx]
            )
        return predecessors

    def _shared_by_inducers(
        self,
        lcps: np.ndarray,
        inducer_idx: np.ndarray,
        symbols: np.ndarray,
        running_minima: np.ndarray,
    ) -> np.ndarray:
        """Return each inducer's LCP with the previous inducer of the same symbol, or -1 if unknown.

        This is the minimum LCP between the two. ``running_minima`` tracks it per byte across blocks.
        """
        group_starts = find_run_starts(symbols)
        count = len(inducer_idx)
        ends = np.append(inducer_idx, np.full(len(group_starts), len(lcps))) + 1
        starts = (
            np.append(
                np.roll(inducer_idx, 1), inducer_idx[np.roll(group_starts, -1) - 1]
            )
            + 1
        )
        starts[group_starts] = 0
        minima = _range_minima(np.append(lcps, np.uint16(MAX_LCP)), starts, ends)
        if self.of_bytes:
            minima[group_starts] = np.minimum(
                minima[group_starts], running_minima[symbols[group_starts]]
            )
            np.minimum(running_minima, lcps.min(), out=running_minima)
            running_minima[symbols[group_starts]] = minima[count:]
        else:
            minima[group_starts] = -1
        return minima[:count]

    def _complete_prefixes(
        self,
        block: np.ndarray,
        first_symbols: np.ndarray,
        last_position: int,
        max_prefix: int,
    ) -> None:
        """Fill in missing LCPs in place. ``last_position`` ended the page's previous block.

        For byte text, LCPs are missing only at L-type/S-type boundaries and in long runs.
        """
        lcps = block["prefix"]
        if not self.of_bytes:
            np.maximum(lcps[1:], first_symbols[1:] == first_symbols[:-1], out=lcps[1:])
            return
        missing_idx = np.flatnonzero(lcps == 0)[int(last_position < 0) :]
        for part in block_slices(len(missing_idx), 1 + self.block // max_prefix):
            indices = missing_idx[part]
            right = block["position"][indices]
            left = np.where(indices, block["position"][indices - 1], last_position)
            is_equal = self.text.peek(left, max_prefix) == self.text.peek(
                right, max_prefix
            )
            match_lengths = np.where(
                is_equal.all(axis=1), max_prefix, is_equal.argmin(axis=1)
            )
            lcps[indices] = np.minimum(
                match_lengths, len(self.text) - np.maximum(left, right)
            )

    def _follow(self, block: np.ndarray, page: int, sign: int, max_steps: int) -> tuple:
        """Return the tuples a block induces in up to ``max_steps`` steps without leaving the page.

        Also returns their flat indices in a table with one row per step and one column per tuple.
        """
        low = self.pages[page]
        span = self.pages[page + 1] - 1 - low if page + 1 < len(self.pages) else ~low
        if max_steps > 1:
            positions = np.maximum(block["position"] - np.arange(max_steps)[:, None], 0)
            block = self._tuples(positions.ravel())
        induces, prev_symbols, _ = self._inducing(block, sign)
        # Symbols are unsigned, so values below the page wrap around and fail the range check.
        in_page = (induces & (prev_symbols - low <= span)).reshape(max_steps, -1)
        flat_idx = np.flatnonzero(
            np.logical_and.accumulate(in_page) if max_steps > 1 else in_page
        )
        return self._predecessors(block, flat_idx), flat_idx

    def _unroll_runs(
        self, queued: np.ndarray, page: int, sign: int, max_steps: int
    ) -> tuple:
        """Advance the runs of a frequent symbol by ``max_steps`` queue iterations at once.

        Returns the tuples and how many precede the last step. Only that step's tuples continue runs.
        """
        induced, flat_idx = self._follow(queued, page, sign, max_steps)
        num_expanded = len(queued) + flat_idx.searchsorted(
            (max_steps - 1) * len(queued)
        )
        return _concatenate_records([queued, induced]), num_expanded

    def _order_page(self, queued: np.ndarray, page: int, sign: int) -> np.ndarray:
        """Sort a page's tuples together with those they induce within the page."""
        total = num_queued = len(queued)
        frontier = queued
        frontier_idx = np.arange(num_queued)
        generations, inducers = [queued], [frontier_idx]
        while width := len(frontier_idx):
            # Most chains end immediately. The few that outlast a cached run take ever larger steps.
            max_steps = max(
                1, min(1 << len(generations) >> self.run, self.block // width)
            )
            induced, flat_idx = self._follow(frontier, page, sign, max_steps)
            step, chain_idx = np.divmod(flat_idx, width)
            generations.append(induced)
            prev_step_idx = (
                total + flat_idx.searchsorted(flat_idx - width) if max_steps > 1 else 0
            )
            inducers.append(np.where(step, prev_step_idx, frontier_idx[chain_idx]))
            active = np.flatnonzero(step == max_steps - 1)
            frontier = induced.take(active)
            frontier_idx = total + active
            total = total + len(flat_idx)
        all_tuples = _concatenate_records(generations)
        # Order within a symbol: tuples induced by earlier pages, then by this page, then seeds.
        sort_keys = (
            3 * sign * self.symbols(all_tuples)[1].astype(np.int64)
            + np.uint8(2) * all_tuples["seed"]
        )
        sort_keys[num_queued:] += 1
        order = stable_argsort(sort_keys)
        tied_idx = np.flatnonzero(order >= num_queued)
        return all_tuples.take(
            _break_ties_by_inducer(order, tied_idx, sort_keys, np.concatenate(inducers))
        )


def _iter_seeds_reversed(tuples: SpillArray) -> Iterator[np.ndarray]:
    """Yield the tuples as seeds in reverse order, each taking the LCP of its successor."""
    for part in reversed(tuples.parts()):
        block = tuples[part.start : part.stop + 1]
        seeds = block.take(np.arange(len(block) - 2, -1, -1))
        seeds["prefix"], seeds["seed"] = block["prefix"][:0:-1], True
        yield seeds


def _concatenate_records(parts: list[np.ndarray]) -> np.ndarray:
    # Concatenate as raw bytes, since NumPy copies structured arrays field by field.
    return np.concatenate([part.view(np.uint8) for part in parts]).view(parts[0].dtype)


def _break_ties_by_inducer(
    order: np.ndarray, tied_idx: np.ndarray, keys: np.ndarray, inducer: np.ndarray
) -> np.ndarray:
    """Break the ties at ``order[tied_idx]`` by inducer rank, using prefix doubling."""
    rank = np.empty_like(order)
    rank[order] = np.arange(len(order))
    keys = keys[order[tied_idx]]
    while len(tied_idx):
        is_group_start = np.append(True, keys[1:] != keys[:-1])
        rank[order[tied_idx]] = np.maximum.accumulate(tied_idx * is_group_start)
        tied_idx = tied_idx[~(is_group_start & np.append(is_group_start[1:], True))]
        members = order[tied_idx]
        keys = rank[members] * len(order) + rank[inducer[members]]
        inducer[members] = inducer[inducer[members]]
        key_order = stable_argsort(keys)
        order[tied_idx], keys = members[key_order], keys[key_order]
    return order


def _range_minima(
    values: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return the minimum of each range, using a sparse table over spans of 2**k values."""
    level = np.frexp((ends - starts).astype(np.float64))[1].astype(np.int64) - 1
    table = np.empty((level.max(initial=0) + 1, len(values)), np.uint16)
    table[0] = values
    for k in range(len(table) - 1):
        np.minimum(
            table[k, : -(1 << k)], table[k, 1 << k :], out=table[k + 1, : -(1 << k)]
        )
    flat = table.ravel()
    row_offsets = level * len(values)
    return np.minimum(
        flat[row_offsets + starts], flat[row_offsets + ends - (1 << level)]
    ).astype(np.int32)
