"""Fuzzy lexicon lookup by intersecting Levenshtein automata with a trie.

A word's automaton consumes a term one character at a time. Its state is the band of edit distances
between the consumed input and the word's prefixes of similar length. A transition depends only on
where the character occurs in the word within that band, so one universal transition table works
for every word (Schulz and Mihov, 2002). A trie branch is pruned once all distances exceed its edit
limit. The band covers several prefixes of the word, so the same traversal also matches stems
followed by a suffix.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence

import numpy as np

from tallyway.llm.rows import expand_ranges

MAX_EDITS = 2
# A term ending in STEM_MARK is a stem, which matches with a suffix of up to MAX_ENDING letters.
STEM_MARK, MAX_ENDING = "-", 4
# Target maximum number of (word, trie node) pairs per vectorized traversal step.
STEP_PAIRS = 1 << 18

_BAND, _TOO_FAR = 2 * MAX_EDITS + 1, MAX_EDITS + 1


def _build_universal_automaton() -> tuple[np.ndarray, np.ndarray]:
    """Return each state's distance band and transitions by match bitmask. State 0 is initial."""
    bands = [(*[_TOO_FAR] * MAX_EDITS, *range(_TOO_FAR))]
    transitions = []
    for band in bands:
        for match_mask in range(1 << _BAND):
            cells = [_TOO_FAR]
            for cell, (diagonal, above) in enumerate(
                zip(band, (*band[1:], _TOO_FAR), strict=True)
            ):
                substitution_cost = diagonal + (0 if match_mask >> cell & 1 else 1)
                cells.append(min(substitution_cost, above + 1, cells[-1] + 1, _TOO_FAR))
            if (next_band := tuple(cells[1:])) not in bands:
                bands.append(next_band)
            transitions.append(bands.index(next_band))
    return np.array(bands, np.int8), np.array(transitions, np.int16).reshape(
        len(bands), -1
    )


_DISTANCES, _MOVES = _build_universal_automaton()
_LEAST = _DISTANCES.min(axis=1)


class LexiconTrie:
    """A trie of terms, each with its own edit distance limit of at most ``MAX_EDITS``.

    The distance from a word to a stem such as ``idiot-`` is the minimum over all allowed ways to
    strip a suffix from the word, including stripping nothing.
    """

    def __init__(self, edit_limits: Mapping[str, int]):
        bare_terms = [term.removesuffix(STEM_MARK) for term in edit_limits]
        # Breadth-first order keeps the children of each node contiguous.
        prefixes = sorted(
            {""} | {term[: n + 1] for term in bare_terms for n in range(len(term))}
        )
        prefixes.sort(key=len)
        node_by_prefix = {prefix: node for node, prefix in enumerate(prefixes)}
        parents = [node_by_prefix[prefix[:-1]] for prefix in prefixes[1:]]
        self._first_child = 1 + np.searchsorted(parents, np.arange(len(prefixes) + 1))
        self._letter = np.array(
            [ord(prefix[-1:] or " ") for prefix in prefixes], np.uint32
        )
        self._budgets = np.array([*edit_limits.values(), -1])
        # Indices of the full word and the stem ending at each node, keyed by maximum suffix length.
        self._terms = {
            max_suffix: np.full(len(prefixes), -1) for max_suffix in (0, MAX_ENDING)
        }
        # Pruning bounds per subtree: the largest edit limit and the range of matching word lengths.
        self._most_edits, self._longest = np.zeros((2, len(prefixes)), np.int32)
        self._shortest = np.full(len(prefixes), np.iinfo(np.int32).max, np.int32)
        for term_id, (term, edit_limit) in enumerate(edit_limits.items()):
            bare_term, max_suffix = bare_terms[term_id], MAX_ENDING * term.endswith(
                STEM_MARK
            )
            path = [
                node_by_prefix[bare_term[:length]]
                for length in range(len(bare_term) + 1)
            ]
            self._terms[max_suffix][path[-1]] = term_id
            self._most_edits[path] = self._most_edits[path].clip(min=edit_limit)
            self._longest[path] = self._longest[path].clip(
                min=len(bare_term) + edit_limit + max_suffix
            )
            self._shortest[path] = self._shortest[path].clip(
                max=len(bare_term) - edit_limit
            )

    def nearest(self, words: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of the nearest term and the edit distance for each word.

        The index is -1 if no term is within its edit limit, and ties go to the first term. An edit
        inserts, deletes or substitutes one code point.
        """
        n_terms = len(self._budgets)
        best = np.full(len(words), _TOO_FAR * n_terms)
        for word, term, edits in self._intersect(words):
            np.minimum.at(best, word, edits.astype(np.int64) * n_terms + term)
        edits, terms = np.divmod(best, n_terms)
        return np.where(edits < _TOO_FAR, terms, -1), edits

    def _intersect(self, words: Sequence[str]) -> Iterator[tuple[np.ndarray, ...]]:
        lengths = np.fromiter(map(len, words), np.int32, len(words))
        code_points = np.frombuffer(
            ("\0" * _BAND).join(["", *words, ""]).encode("utf-32-le"), "<u4"
        )
        band_starts = np.cumsum(lengths + _BAND) - lengths - MAX_EDITS
        initial = np.zeros(len(words), np.int32)
        stack = [(0, np.arange(len(words)), initial, initial)]
        while stack:
            depth, word, node, state = stack.pop()
            child_counts = self._first_child[node + 1] - self._first_child[node]
            if child_counts.sum() > STEP_PAIRS and len(word) > 1:
                halves = (np.array_split(column, 2) for column in (word, node, state))
                stack += [(depth, *half) for half in zip(*halves, strict=True)]
                continue
            node = expand_ranges(self._first_child[node], child_counts)
            word, state = np.repeat(word, child_counts), np.repeat(state, child_counts)
            length_ok = (self._shortest[node] <= lengths[word]) & (
                lengths[word] <= self._longest[node]
            )
            word, node, state = word[length_ok], node[length_ok], state[length_ok]
            offsets = band_starts[word] + depth
            letter = self._letter[node]
            match_mask = 0
            for cell in range(_BAND):
                match_mask |= (code_points[cell:].take(offsets) == letter).view(
                    np.uint8
                ) << cell
            state = _MOVES[state, match_mask]
            can_match = _LEAST[state] <= self._most_edits[node]
            word, node, state = word[can_match], node[can_match], state[can_match]
            if len(word):
                yield from self._accepted(word, node, state, lengths[word] - depth - 1)
                stack.append((depth + 1, word, node, state))

    def _accepted(
        self,
        word: np.ndarray,
        node: np.ndarray,
        state: np.ndarray,
        length_diff: np.ndarray,
    ) -> Iterator[tuple[np.ndarray, ...]]:
        for max_suffix, terms in self._terms.items():
            terminal = np.flatnonzero(terms[node] >= 0)
            suffix_lengths = length_diff[terminal, None] + MAX_EDITS - np.arange(_BAND)
            allowed = (suffix_lengths >= 0) & (suffix_lengths <= max_suffix)
            edits = _DISTANCES[state[terminal]].min(
                axis=1, where=allowed, initial=_TOO_FAR
            )
            term = terms[node[terminal]]
            within_limit = edits <= self._budgets[term]
            yield word[terminal][within_limit], term[within_limit], edits[within_limit]
