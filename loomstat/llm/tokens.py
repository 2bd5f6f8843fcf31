"""Byte-pair encoding from a public tokenizer file, fast enough for whole corpora."""

from __future__ import annotations

import json
import os
import re
from functools import cached_property, lru_cache

import tiktoken
from tokenizers import Tokenizer

VOCABULARY_FILE = "byte_bpe_50k.json"
_SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
_LONG_BLANK = 100_000
_BLANKS = re.compile(rf"\s{{{_LONG_BLANK}}}")
"""White space that the fast encoder cannot be trusted with: it fails on runs of a million."""


def vocabulary_path(folder: str | None = None) -> str:
    """Path of the vocabulary in ``folder``, by default the one ``TOKENIZER_DIR`` names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)


def _byte_symbols() -> dict[str, int]:
    """The printable character that stands for each byte in a byte-level vocabulary file."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {**{chr(b): b for b in printable}, **{chr(256 + n): b for n, b in enumerate(others)}}


def _content(path: str) -> dict:
    with open(path, encoding="utf-8") as file:
        return json.load(file)


@lru_cache(maxsize=2)
def _added_tokens(path: str) -> dict[str, int]:
    return {t["content"]: t["id"] for t in _content(path)["added_tokens"]}


@lru_cache(maxsize=2)
def _vocabulary(path: str) -> dict[bytes, int]:
    content, special = _content(path), _added_tokens(path)
    symbols = _byte_symbols()
    return {bytes(symbols[c] for c in piece): number
            for piece, number in content["model"]["vocab"].items() if piece not in special}


class Encoder:
    """Gives the same ids as the ``tokenizers`` library does with a byte-level BPE file.

    Most texts go through an encoder that is about four times as fast. Texts that name an added
    token, such as an end-of-text mark, or hold very long white space go to the library itself.
    """

    def __init__(self, path: str):
        self._path = path
        self._added = tuple(_added_tokens(path))
        self._fast = tiktoken.Encoding(os.path.basename(path), pat_str=_SPLIT_PATTERN,
                                       mergeable_ranks=_vocabulary(path), special_tokens={})
        self.size = 1 + max(self._fast.max_token_value, *_added_tokens(path).values(), 0)

    @cached_property
    def _library(self) -> Tokenizer:
        return Tokenizer.from_file(self._path)

    def encode(self, text: str) -> list[int]:
        if any(name in text for name in self._added) or (len(text) >= _LONG_BLANK and _BLANKS.search(text)):
            return self._library.encode(text, add_special_tokens=False).ids
        return self._fast.encode_ordinary(text)


@lru_cache(maxsize=2)
def load_encoding(path: str) -> Encoder:
    return Encoder(path)


@lru_cache(maxsize=2)
def sentence_ends(path: str) -> frozenset[int]:
    """Ids of pieces after which a sentence or line is over."""
    closing = tuple(b".!?\n")
    return frozenset(number for piece, number in _vocabulary(path).items()
                     if piece.rstrip(b"\"')")[-1:] and piece.rstrip(b"\"')")[-1] in closing)
