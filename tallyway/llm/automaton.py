"""An array-backed Aho-Corasick automaton over word IDs (Aho and Corasick, 1975).

Patterns are slices of a single word array. A state is encoded as a depth in the first pattern that
has the state's words as a prefix, so transitions along that pattern are implicit. Only the edge
where a pattern branches off is stored. This takes five bytes per state, about a twentieth of the
memory of a pointer-based trie.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from tallyway.llm.rows import find_run_starts, expand_ranges

# ID for out-of-vocabulary words, which appear in no pattern.
UNKNOWN = -1
# Text is split into lanes of this many words, which are scanned in vectorized lockstep.
LANE_WORDS = 96

_ROOT, _WORD_BITS = 0, 32


@dataclass
class AhoCorasickAutomaton:
    """Matches the patterns ``words[start : start + width]``, each tagged with an owner ID.

    ``edges`` holds the sorted branch transitions as packed (state, word) keys, and ``targets`` their
    destination states. ``fallback`` holds the failure links. ``reports`` flags the states where a
    pattern ends, either directly or via failure links. ``finals`` holds the sorted accepting
    states, repeated once per owner, and ``holders`` the corresponding owner IDs.
    """

    words: np.ndarray
    starts: np.ndarray
    widths: np.ndarray
    longest: int
    fallback: np.ndarray
    reports: np.ndarray
    edges: np.ndarray
    targets: np.ndarray
    finals: np.ndarray | None = None
    holders: np.ndarray | None = None

    @classmethod
    def of(
        cls,
        words: np.ndarray,
        starts: np.ndarray,
        widths: np.ndarray,
        owners: np.ndarray,
    ) -> AhoCorasickAutomaton:
        """Build the automaton breadth-first."""
        max_width = int(widths.max(initial=0))
        num_states = max(len(starts), 1) * (max_width + 1)
        state_arrays = np.zeros(num_states, np.int32), np.zeros(num_states, bool)
        sentinel_edge = np.array([np.iinfo(np.int64).max]), np.zeros(1, np.int32)
        automaton = cls(
            words,
            np.int32(starts),
            np.int32(widths),
            max_width,
            *state_arrays,
            *sentinel_edge,
        )
        pattern_states = np.zeros(len(starts), np.int64)
        for depth in range(max_width):
            automaton._grow(pattern_states, depth)
        packed = np.sort(pattern_states << _WORD_BITS | owners)
        automaton.finals, automaton.holders = np.int32(
            np.divmod(packed[find_run_starts(packed)], 1 << _WORD_BITS)
        )
        return automaton

    def scan(self, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each match's last word position and the accepting state of its pattern."""
        states = self._states(text) if self.longest else np.zeros(len(text), np.int64)
        positions = np.flatnonzero(self.reports[states])
        states = states[positions]
        matches = [np.zeros((2, 0), np.int64)]
        while len(positions):
            is_final = (
                self.finals.take(self.finals.searchsorted(states), mode="clip")
                == states
            )
            matches.append([positions[is_final], states[is_final]])
            has_more = self.reports[self.fallback[states]]
            positions = positions[has_more]
            states = self.fallback[states[has_more]]
        return tuple(np.hstack(matches))

    def lengths(self, patterns: np.ndarray) -> np.ndarray:
        """Return the length in words of each pattern returned by ``scan``."""
        return patterns % (self.longest + 1)

    def owners(self, patterns: np.ndarray) -> np.ndarray:
        """Return the sorted, distinct owner IDs of patterns returned by ``scan``."""
        distinct = np.int32(np.unique(patterns))
        starts, ends = (
            self.finals.searchsorted(distinct, side) for side in ("left", "right")
        )
        return np.unique(self.holders[expand_ranges(starts, ends - starts)])

    def _grow(self, pattern_states: np.ndarray, depth: int) -> None:
        """Add the next trie level and advance ``pattern_states`` in place."""
        active = np.flatnonzero(self.widths > depth)
        edges = (
            pattern_states[active] << _WORD_BITS
            | self.words[self.starts[active] + depth]
        )
        edges, first_idx, inverse = np.unique(
            edges, return_index=True, return_inverse=True
        )
        parents, words = np.divmod(edges, 1 << _WORD_BITS)
        states = active[first_idx] * (self.longest + 1) + depth + 1
        if depth:
            self.fallback[states] = self._step(np.int64(self.fallback[parents]), words)
        is_branch = parents != states - 1
        insert_idx = self.edges.searchsorted(edges[is_branch])
        self.edges = np.insert(self.edges, insert_idx, edges[is_branch])
        self.targets = np.insert(self.targets, insert_idx, states[is_branch])
        pattern_states[active] = states[inverse]
        self.reports[states] = self.reports[self.fallback[states]]
        self.reports[pattern_states[self.widths == depth + 1]] = True

    def _states(self, text: np.ndarray) -> np.ndarray:
        """Return the state after each word. Lanes overlap so each starts in the correct state."""
        overlap = self.longest - 1
        padding = LANE_WORDS - len(text) % LANE_WORDS
        padded = np.pad(text, (overlap, padding), constant_values=UNKNOWN)
        states = np.zeros(((len(text) + padding) // LANE_WORDS, LANE_WORDS), np.int32)
        current = np.zeros(len(states), np.int64)
        for offset in range(overlap + LANE_WORDS):
            current = self._step(current, padded[offset::LANE_WORDS][: len(states)])
            states[:, max(offset - overlap, 0)] = current
        return states.ravel()[: len(text)]

    def _step(self, states: np.ndarray, words: np.ndarray) -> np.ndarray:
        """Advance each state by one word, following failure links until a transition exists."""
        result = np.zeros(len(states), np.int64)
        pending = np.flatnonzero(words != UNKNOWN)
        states, words = states[pending], words[pending]
        while len(pending):
            pattern, depth = np.divmod(states, self.longest + 1)
            expected = self.words.take(self.starts[pattern] + depth, mode="clip")
            follows_pattern = (expected == words) & (depth < self.widths[pattern])
            edge_idx = self.edges.searchsorted(edges := states << _WORD_BITS | words)
            branch_targets = self.targets[edge_idx] * (self.edges[edge_idx] == edges)
            result[pending] = targets = np.where(
                follows_pattern, states + 1, branch_targets
            )
            retry_idx = np.flatnonzero((targets == _ROOT) & (states != _ROOT))
            pending = pending[retry_idx]
            words = words[retry_idx]
            states = np.int64(self.fallback[states[retry_idx]])
        return result
