"""A common interface to third-party tokenizers, selected by the vocabulary file's extension."""

from __future__ import annotations

import base64
import re
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np

# Pre-tokenization pattern for byte-level BPE rank files, applied before merging.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
END_TOKEN = "<|endoftext|>"
# The lookahead needs a backtracking engine, which is slower and overflows on long whitespace runs.
_PLAIN_PATTERN = SPLIT_PATTERN.replace(r"\s+(?!\S)|", "")
# Runs of Unicode whitespace. Excludes the four separator controls that Python's \s also matches.
_WHITESPACE_RUN = re.compile(r"[^\S\x1c-\x1f][^\S\x1c-\x1f]+")


class Tokenizer(NamedTuple):
    """A loaded tokenizer. ``encode`` treats special tokens as plain text. Ids are below ``size``."""

    encode: Callable[[str], list[int] | np.ndarray]
    decode: Callable[[list[int]], str]
    end_id: int
    size: int


def load_tokenizer(suffix: str, vocabulary: bytes) -> Tokenizer:
    """Load a tokenizer from the bytes of a ``.tiktoken``, ``.json`` or SentencePiece ``.model`` file.

    Only the library for that format needs to be installed.
    """
    if suffix not in _LOADERS:
        raise ValueError(f"a vocabulary file must end in one of {sorted(_LOADERS)}")
    return _LOADERS[suffix](vocabulary)


def _load_tiktoken(vocabulary: bytes) -> Tokenizer:
    import tiktoken

    pairs = map(bytes.split, vocabulary.splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in pairs}
    end_id = max(ranks.values()) + 1
    bpe = tiktoken.Encoding(
        "bpe",
        pat_str=_PLAIN_PATTERN,
        mergeable_ranks=ranks,
        special_tokens={END_TOKEN: end_id},
    )

    def encode(text: str) -> np.ndarray:
        parts = _split_before_last_whitespace(text)
        return np.concatenate(
            [bpe.encode_to_numpy(part, disallowed_special=()) for part in parts]
        )

    return Tokenizer(encode, bpe.decode, end_id, end_id + 1)


def _split_before_last_whitespace(text: str) -> Iterator[str]:
    """Emulate the lookahead: split before the last character of each non-trailing whitespace run."""
    offsets = [
        run.end() - 1 for run in _WHITESPACE_RUN.finditer(text) if run.end() < len(text)
    ]
    return (
        text[start:end]
        for start, end in zip([0, *offsets], [*offsets, None], strict=True)
    )


def _load_huggingface(vocabulary: bytes) -> Tokenizer:
    import tokenizers

    model = tokenizers.Tokenizer.from_buffer(vocabulary)
    model.encode_special_tokens = True
    model.no_truncation()
    model.no_padding()
    vocab_size = model.get_vocab_size()
    end_id = model.token_to_id(END_TOKEN)

    def encode(text: str) -> list[int]:
        return model.encode(text, add_special_tokens=False).ids

    if end_id is None:
        return Tokenizer(encode, model.decode, vocab_size, vocab_size + 1)
    return Tokenizer(encode, model.decode, end_id, vocab_size)


def _load_sentencepiece(vocabulary: bytes) -> Tokenizer:
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_proto=vocabulary)
    end_id = model.eos_id() if model.eos_id() >= 0 else model.vocab_size()
    return Tokenizer(
        model.encode, model.decode, end_id, max(model.vocab_size(), end_id + 1)
    )


_LOADERS = {
    ".tiktoken": _load_tiktoken,
    ".json": _load_huggingface,
    ".model": _load_sentencepiece,
}
