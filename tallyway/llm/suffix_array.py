"""Suffix array and longest common prefix (LCP) construction by external-memory induced sorting.

As in SA-IS, ``induction`` derives the order of all suffixes from that of the LMS (leftmost S-type)
suffixes. Those are sorted recursively, using a reduced text of at most half the length that holds
the names (ranks) of the LMS substrings. The LCP values of the reduced text give lower bounds for
those of the LMS suffixes.

Every array is a ``SpillArray`` that is scanned or permuted in bulk, so a task's memory use is
independent of the text size and the algorithm doesn't rely on the page cache.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np

from tallyway.llm.induction import InducedSorter
from tallyway.llm.spill import SpillArray, block_slices

# A pair of suffixes whose LCP is between ``known`` and ``limit``. ``slot`` is its output index.
_PAIR_DTYPE = np.dtype(
    [(name, np.int64) for name in ("slot", "left", "right", "known", "limit")]
)
# Symbols compared per pair in the first pass, and the growth factor for each later pass.
_FIRST_WIDTH, _GROWTH = 8, 6


def build_suffix_array(
    text: SpillArray, max_prefix: int
) -> tuple[SpillArray, SpillArray]:
    """Return the suffix array and LCP array of a byte text.

    Each LCP value is the length of the prefix shared with the previous suffix, capped at
    ``max_prefix``.
    """
    return _sort_suffixes(InducedSorter(text), max_prefix)


def _sort_suffixes(
    sorter: InducedSorter, max_prefix: int
) -> tuple[SpillArray, SpillArray]:
    text, end = sorter.text, len(sorter.text)
    suffixes = text.sibling(np.int64, end)
    lcp = text.sibling(np.uint16, end)
    if end:
        for induced in sorter.induce(
            *_sort_lms_suffixes(sorter, max_prefix), max_prefix
        ):
            start = end - len(induced)
            suffixes.write(start, induced["position"][::-1])
            lcp.write(start + 1, induced["prefix"][::-1][: len(text) - start - 1])
            end = start
    return suffixes, lcp


def _sort_lms_suffixes(
    sorter: InducedSorter, max_prefix: int
) -> tuple[SpillArray, SpillArray]:
    """Return the LMS positions in suffix order, and their LCP values."""
    text = sorter.text
    lms_positions = text.sibling(np.int64).extend(_find_lms_positions(text))
    order, reduced_lcp = _sort_lms_indices(sorter, lms_positions, max_prefix)
    starts = lms_positions.pick(order)
    # The LCP covers at least the LMS substrings with equal names and usually ends in the next one.
    ends = lms_positions.pick(map(np.add, order, reduced_lcp))
    pairs = (
        _build_adjacent_pairs(starts, part, ends[part] - starts[part], max_prefix)
        for part in starts.parts()
    )
    return starts, text.sibling(np.uint16, len(starts)).scatter(
        _compute_lcp(text, pairs)
    )


def _find_lms_positions(text: SpillArray) -> Iterator[np.ndarray]:
    """Yield blocks of LMS positions in text order."""
    run_starts = np.empty(0, np.int64)
    is_rising = np.empty(0, np.bool_)
    for part in block_slices(len(text) - 1, text.block):
        symbols = text[part.start : part.stop + 1]
        changes = np.flatnonzero(symbols[1:] != symbols[:-1])
        run_starts = np.append(run_starts[-1:], changes + part.start + 1)
        is_rising = np.append(
            is_rising[-1:], symbols[1:].take(changes) > symbols.take(changes)
        )
        yield run_starts[:-1].compress(is_rising[1:] & ~is_rising[:-1])


def _sort_lms_indices(
    sorter: InducedSorter, lms_positions: SpillArray, max_prefix: int
) -> tuple[SpillArray, SpillArray]:
    """Return the LMS indices in suffix order, and their LCP values counted in LMS substrings."""
    order, is_distinct = _sort_lms_substrings(sorter, lms_positions)
    samples, num_names = [], 0

    def assign_names() -> Iterator[np.ndarray]:
        nonlocal num_names
        for block in is_distinct:
            names = num_names - 1 + np.cumsum(block)
            samples.append(names[0])
            num_names = int(names[-1]) + 1
            yield names

    reduced_text = lms_positions.sibling(np.uint32, len(order)).scatter(
        zip(order, assign_names(), strict=True)
    )
    if num_names == len(order):
        return order, order.sibling(np.uint16, len(order))
    if num_names > np.iinfo(reduced_text.dtype).max:
        raise OverflowError(
            "the shard is too large for 32-bit names; use smaller shards"
        )
    del order
    # Each name represents at least two symbols, so the LCP cap can be halved.
    return _sort_suffixes(
        InducedSorter(reduced_text, np.array(samples)), (max_prefix + 1) // 2
    )


def _sort_lms_substrings(
    sorter: InducedSorter, lms_positions: SpillArray
) -> tuple[SpillArray, SpillArray]:
    """Return the LMS indices sorted by LMS substring, and whether each differs from the previous."""
    text, end = sorter.text, len(lms_positions)
    starts = text.sibling(np.int64, end)
    for induced in sorter.induce(lms_positions, text.sibling(np.uint16), max_prefix=0):
        prev_symbols, symbols = sorter.symbols(induced)
        positions = induced["position"]
        induced_lms = positions.compress(
            (prev_symbols > symbols) & ~induced["seed"] & (positions > 0)
        )
        end -= len(induced_lms)
        starts.write(end, induced_lms[::-1])
    # LMS positions are never adjacent, so position // 2 is a unique key.
    index_entries = (
        (lms_positions[part] >> 1, np.arange(part.start, part.stop))
        for part in lms_positions.parts()
    )
    index_lookup = text.sibling(np.int64, len(text) // 2 + 1).scatter(index_entries)
    order = index_lookup.pick((positions >> 1 for positions in starts))
    del index_lookup
    ends = lms_positions.pick((indices + 1 for indices in order))

    def matching_lengths(part: slice) -> np.ndarray:
        """Return each LMS substring's length if the previous one has the same length, else 0.

        The last LMS substring of the text never matches another.
        """
        with_previous = slice(part.start - 1, part.stop)
        gaps = ends[with_previous] - starts[with_previous]
        return np.where((gaps[1:] == gaps[:-1]) & (gaps[1:] > 0), gaps[1:] + 1, 0)

    pairs = (
        _build_adjacent_pairs(starts, part, 0, matching_lengths(part))
        for part in starts.parts()
    )
    lcp = text.sibling(np.int64, len(starts)).scatter(_compute_lcp(text, pairs))
    is_distinct = (
        lcp[part] < np.maximum(matching_lengths(part), 1) for part in starts.parts()
    )
    return order, text.sibling(np.bool_).extend(is_distinct)


def _build_adjacent_pairs(
    starts: SpillArray,
    part: slice,
    min_lcp: np.ndarray | int,
    max_lcp: np.ndarray | int,
) -> np.ndarray:
    """Pair each suffix in ``part`` with its predecessor. The first suffix overall gets LCP 0."""
    positions = starts[part.start - 1 : part.stop]
    pairs = np.empty(part.stop - part.start, _PAIR_DTYPE)
    pairs["slot"] = np.arange(part.start, part.stop)
    pairs["left"], pairs["right"] = positions[:-1], positions[1:]
    pairs["known"], pairs["limit"] = min_lcp, max_lcp
    pairs["limit"][0] *= part.start > 0
    return pairs


def _compute_lcp(text: SpillArray, pairs: Iterable[np.ndarray]) -> Iterator[tuple]:
    """Yield the slots and LCP values of pairs, comparing wider windows on each pass over the text."""
    width = _FIRST_WIDTH
    while True:
        unresolved = text.sibling(_PAIR_DTYPE)
        for block in pairs:
            shorter_lengths = len(text) - np.maximum(block["left"], block["right"])
            limits = np.minimum(block["limit"], shorter_lengths)
            is_resolved = block["known"] >= limits
            yield block["slot"].compress(is_resolved), limits.compress(is_resolved)
            unresolved.extend([block.compress(~is_resolved)])
        if not len(unresolved):
            return
        pairs = _compare_pairs(text, unresolved, width)
        width = max(width, min(_GROWTH * width, text.block))


def _compare_pairs(
    text: SpillArray, pairs: SpillArray, width: int
) -> Iterator[np.ndarray]:
    """Compare the next ``width`` symbols of each pair and yield the pairs with updated bounds."""
    left = text.gather((block["left"] + block["known"] for block in pairs), width)
    right = text.gather((block["right"] + block["known"] for block in pairs), width)
    for part in block_slices(len(pairs), 1 + pairs.block * _FIRST_WIDTH // width):
        block, mismatches = pairs[part], left[part] != right[part]
        first_mismatch = mismatches.argmax(axis=1)
        limits = np.where(
            (first_mismatch > 0) | mismatches[:, 0],
            block["known"] + first_mismatch,
            block["limit"],
        )
        block["limit"] = np.minimum(block["limit"], limits)
        block["known"] += width
        yield block
