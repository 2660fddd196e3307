"""Tokenize batches of texts and classify each word's usage from its context window.

A word is a lowercased run of Unicode letters, marks and numbers. Masking symbols count as part of a
word when they occur inside it, as in ``st*pid``.
"""

from __future__ import annotations

import unicodedata
import zlib
from collections.abc import Collection, Sequence

import numpy as np
import pyarrow as pa

from tallyway.llm.rows import find_run_starts, expand_ranges

# Maximum distance, in words, from a word to its quotation marks and to a cue word.
WINDOW_WORDS, CUE_WORDS = 32, 4
# Usage types and the multiplier each applies to a term's weight to get its abuse weight.
USAGE_WEIGHTS = {"quoted": 0.1, "reported": 0.5, "addressed": 1.5, "plain": 1.0}

MASK_CHARS = "*@$"
QUOTATION_MARKS = "\"'`«»‘’‚“”„‹›「」『』"
# English, German, French and Spanish cues for reported speech or for mentioning a word as a word.
REPORTING_WORDS = (
    "said says called calls wrote writes quote quoted word words term slur insult"
    " sagte sagt nannte schrieb wort dit écrit appelé traité mot dijo escribió llamó palabra"
).split()
# Second-person forms in the same languages.
SECOND_PERSON_WORDS = (
    "you your yours yourself du dich dir dein deine tu toi vous tú eres usted ustedes"
).split()

_SHINGLE_WORDS = 5
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class TokenizedTexts:
    """The words of a batch, indexed consecutively across texts. ``codes`` index ``vocabulary``."""

    def __init__(self, texts: Sequence[str]):
        self._points = np.frombuffer(
            "\n".join(["", *texts, ""]).encode("utf-32-le"), "<u4"
        )
        self._text_starts = np.cumsum([1, *(len(text) + 1 for text in texts)])
        folded = _casefold_code_points(self._points)
        self._in_word = folded > 0
        boundaries = np.flatnonzero(np.diff(self._in_word)) + 1
        self._starts = boundaries[::2].copy()
        self._ends = boundaries[1::2]
        self.firsts = np.searchsorted(self._starts, self._text_starts)
        offsets = folded.itemsize * np.append(0, np.cumsum(self._ends - self._starts))
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(folded[self._in_word])]
        words = pa.Array.from_buffers(pa.large_binary(), len(self._starts), buffers)
        encoded = words.dictionary_encode()
        self.codes = encoded.indices.to_numpy()
        self.vocabulary = [
            word.decode("utf-32-le") for word in encoded.dictionary.to_pylist()
        ]

    def text_of(self, word_indices: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return np.searchsorted(self.firsts, word_indices, "right") - 1

    def distinct(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct (text index, word code) pairs as two parallel arrays."""
        text_indices = np.repeat(np.arange(len(self.firsts) - 1), np.diff(self.firsts))
        pairs = np.sort(text_indices << 32 | self.codes)
        pairs = pairs[find_run_starts(pairs)]
        return pairs >> 32, pairs & 0xFFFFFFFF

    def extents(self, word_indices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the half-open character range of each word within its text."""
        text_starts = self._text_starts[self.text_of(word_indices)]
        return (
            self._starts[word_indices] - text_starts,
            self._ends[word_indices] - text_starts,
        )

    def uses(self, word_indices: np.ndarray) -> np.ndarray:
        """Return, for each word, the index in ``USAGE_WEIGHTS`` of the first matching usage type.

        A word is *quoted* between opening and closing quotation marks or in a line that starts with
        ``>``, *reported* shortly after a reporting word, and *addressed* near a second-person word.
        """
        text_indices = self.text_of(word_indices)
        first = self.firsts[text_indices]
        last = self.firsts[text_indices + 1] - 1
        window_first = np.maximum(word_indices - CUE_WORDS, first)
        window_last = np.minimum(word_indices + CUE_WORDS, last)
        conditions = [
            self._between_marks(word_indices, text_indices)
            | self._in_quoted_line(word_indices),
            self._any_of(REPORTING_WORDS, window_first, word_indices - 1),
            self._any_of(SECOND_PERSON_WORDS, window_first, window_last),
        ]
        return np.select(conditions, range(len(conditions)), len(conditions))

    def families(self) -> np.ndarray:
        """Return each text's MinHash over five-word shingles, which near-duplicates usually share."""
        vocab_hashes = np.array(
            [zlib.crc32(word.encode()) for word in self.vocabulary], np.uint64
        )
        word_hashes = vocab_hashes[self.codes]
        word_counts = np.diff(self.firsts)
        positions = np.arange(len(word_hashes)) - np.repeat(
            self.firsts[:-1], word_counts
        )
        shingles = np.zeros(len(word_hashes), np.uint64)
        for lag in range(_SHINGLE_WORDS):
            shingles = (
                shingles
                ^ shingles >> 29
                ^ np.roll(word_hashes, lag) * (positions >= lag)
            ) * _HASH_MULTIPLIER
        is_complete = (
            positions
            >= np.repeat(word_counts.clip(max=_SHINGLE_WORDS), word_counts) - 1
        )
        shingles[~is_complete] = np.iinfo(np.uint64).max
        min_hashes = np.zeros(len(word_counts), np.uint64)
        min_hashes[word_counts > 0] = np.minimum.reduceat(
            shingles, self.firsts[:-1][word_counts > 0]
        )
        return min_hashes.view(np.int64)

    def _any_of(
        self, cues: Collection[str], first: np.ndarray, last: np.ndarray
    ) -> np.ndarray:
        is_cue = np.fromiter(map(set(cues).__contains__, self.vocabulary), bool)
        cue_indices = np.flatnonzero(is_cue[self.codes])
        return np.searchsorted(cue_indices, last, "right") > np.searchsorted(
            cue_indices, first
        )

    def _between_marks(
        self, word_indices: np.ndarray, text_indices: np.ndarray
    ) -> np.ndarray:
        quotes = np.flatnonzero(_is_in_charset(self._points, QUOTATION_MARKS))
        after_word = self._in_word[quotes - 1]
        before_word = self._in_word[quotes + 1]
        is_apostrophe = after_word & before_word
        # In French, the opening guillemet is followed by a space.
        is_opening = ~after_word & (before_word | (self._points[quotes] == ord("«")))
        quotes = np.r_[0, quotes[~is_apostrophe], len(self._points)]
        is_opening = np.r_[False, is_opening[~is_apostrophe], True]
        next_quote = np.searchsorted(quotes, self._starts[word_indices])
        left = quotes[next_quote - 1]
        right = quotes[next_quote]
        return (
            is_opening[next_quote - 1]
            & ~is_opening[next_quote]
            & (left >= self._text_starts[text_indices])
            & (right < self._text_starts[text_indices + 1])
            & (np.searchsorted(self._starts, left) >= word_indices - WINDOW_WORDS)
            & (np.searchsorted(self._starts, right) <= word_indices + WINDOW_WORDS + 1)
        )

    def _in_quoted_line(self, word_indices: np.ndarray) -> np.ndarray:
        newlines = np.flatnonzero(self._points == ord("\n"))
        line_starts = (
            newlines[np.searchsorted(newlines, self._starts[word_indices]) - 1] + 1
        )
        return self._points[line_starts] == ord(">")


def _casefold_code_points(code_points: np.ndarray) -> np.ndarray:
    """Lowercase the code points that belong to words and replace all others with 0."""
    table = np.zeros(max(128, code_points.max() + 1), np.uint32)
    for code_point in [
        *range(128),
        *np.unique(code_points[code_points > 127]).tolist(),
    ]:
        if unicodedata.category(chr(code_point))[0] in "LMN":
            table[code_point] = ord(chr(code_point).lower()[0])
    folded = table.take(code_points)
    mask_positions = np.flatnonzero(_is_in_charset(code_points, MASK_CHARS))
    run_indices = find_run_starts(mask_positions - np.arange(len(mask_positions)))
    run_starts = mask_positions[run_indices]
    run_lengths = np.diff(run_indices, append=len(mask_positions))
    is_inside_word = (folded[run_starts - 1] > 0) & (
        folded[run_starts + run_lengths] > 0
    )
    in_word_positions = expand_ranges(
        run_starts[is_inside_word], run_lengths[is_inside_word]
    )
    folded[in_word_positions] = code_points[in_word_positions]
    return folded


def _is_in_charset(code_points: np.ndarray, charset: str) -> np.ndarray:
    table = np.zeros(max(map(ord, charset)) + 2, bool)
    table[list(map(ord, charset))] = True
    return table.take(code_points, mode="clip")
