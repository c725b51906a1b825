"""Token ids of whole batches of text, each different word encoded once.

Byte-pair encoding is slow next to reading the text, and a corpus repeats its
words. Texts are cut where the tokenizer is certain to cut as well: at white
space, and between a letter and an ASCII mark or digit. Each distinct piece is
encoded by the ``tokenizers`` library once and its ids are then copied.
"""

from __future__ import annotations

import os

import numpy as np
import pandas as pd
from tokenizers import Tokenizer, pre_tokenizers

from llm.text import LOWER, hash_spans

DEFAULT_FILE = "word_bpe_49k.json"
# Pieces remembered by one Python worker; past it the memory starts afresh. The worker keeps them
# between tasks, and adding to them copies them, so a larger memory costs space and time.
REMEMBERED = 300_000

_BYTES = np.arange(256)
_SPACE = np.isin(_BYTES, [0x20, *range(0x09, 0x0E)])
_LETTER = np.isin(_BYTES | 0x20, range(97, 123)) & (_BYTES < 128)
_MARK = (_BYTES > 0x20) & (_BYTES < 0x7F) & ~_LETTER


def tokenizer_json(path: str | None = None) -> str:
    """The tokenizer file at ``path``, by default the word-level one in the folder
    that the environment variable TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_FILE), encoding="utf-8") as f:
        return f.read()


class BatchTokenizer:
    """Encodes texts with a tokenizer that ignores case and white space.

    ``encode`` gives the ids that ``Tokenizer.encode(text,
    add_special_tokens=False)`` gives.
    """

    def __init__(self, definition: str):
        self._exact = Tokenizer.from_str(definition)
        ids = lambda text: self._exact.encode(text, add_special_tokens=False).ids
        if ids("One two, x1") != [i for part in ("one", "TWO", ",", "x", "1") for i in ids(part)]:
            raise ValueError("the tokenizer must ignore case and white space and split words from marks")
        # It shares the vocabulary, which takes most of a tokenizer's memory.
        self._words = Tokenizer(self._exact.model)
        self._words.add_tokens([token for _, token in sorted(self._exact.get_added_tokens_decoder().items())])
        self._words.pre_tokenizer = pre_tokenizers.Sequence(
            [pre_tokenizers.WhitespaceSplit(), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
        vocabulary = self._exact.get_vocab()
        self._last = np.zeros(max(vocabulary.values()) + 1, bool)
        self._last[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        self._forget()

    def _forget(self) -> None:
        self._keys = np.zeros(0, np.uint64)
        self._first, self._count = np.zeros(0, np.int64), np.zeros(0, np.int64)
        self._pool = np.zeros(0, np.uint32)

    def _learn(self, keys: np.ndarray, pieces: list[str]) -> None:
        plain = np.array([p.isalpha() and max(p) < "Ā" for p in pieces], bool)
        ids = np.array(self._words.encode(" ".join(p.lower() for p, ok in zip(pieces, plain) if ok),
                                          add_special_tokens=False).ids, np.uint32)
        ends = np.flatnonzero(self._last[ids]) + 1
        if len(ends) != plain.sum():
            raise ValueError("the tokenizer must mark the last token of each word with </w>")
        rest = [e.ids for e in self._exact.encode_batch_fast([p for p, ok in zip(pieces, plain) if not ok],
                                                             add_special_tokens=False)]
        count = np.zeros(len(pieces), np.int64)
        count[plain], count[~plain] = np.diff(ends, prepend=0), [len(r) for r in rest]
        order = np.concatenate((np.flatnonzero(plain), np.flatnonzero(~plain)))
        first = np.zeros(len(pieces), np.int64)
        first[order] = len(self._pool) + np.cumsum(count[order]) - count[order]
        self._pool = np.concatenate((self._pool, ids, np.array([i for r in rest for i in r], np.uint32)))
        keys, first, count = (np.concatenate(x) for x in
                              ((self._keys, keys), (self._first, first), (self._count, count)))
        order = np.argsort(keys)
        self._keys, self._first, self._count = keys[order], first[order], count[order]

    def _known(self, keys: np.ndarray) -> np.ndarray:
        at = np.searchsorted(self._keys, keys)
        at[at == len(self._keys)] = 0
        return self._keys[at] == keys if len(self._keys) else np.zeros(len(keys), bool)

    def _pieces(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Starts and ends of the pieces that can be encoded on their own."""
        inside = ~_SPACE[data]
        # A letter: an ASCII one, or a two-byte Latin one (but not the signs for times and divided by).
        letter = _LETTER[data]
        letter[1:] |= (data[:-1] == 0xC3) & (data[1:] != 0x97) & (data[1:] != 0xB7)
        start = inside.copy()
        start[1:] &= ~inside[:-1] | (letter[:-1] & _MARK[data[1:]])
        bounds = offsets[:-1][np.diff(offsets) > 0]
        start[bounds] = inside[bounds]
        # The strings of special tokens can hold marks, so such a text is one piece.
        for at in np.unique(np.searchsorted(offsets, np.flatnonzero((data[:-1] == 60) & (data[1:] == 124)), "right") - 1):
            a, b = offsets[at], offsets[at + 1]
            inside[a:b], start[a:b], start[a] = True, False, True
        ends = inside.copy()
        ends[:-1] &= ~inside[1:] | start[1:]
        ends[offsets[1:][np.diff(offsets) > 0] - 1] &= True
        return np.flatnonzero(start), np.flatnonzero(ends) + 1

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, and the offsets of each text's ids."""
        if not len(data):
            return np.zeros(0, np.uint32), np.zeros(len(offsets), np.int64)
        starts, ends = self._pieces(data, offsets)
        special = (data[:-1] == 60) & (data[1:] == 124)
        codes, keys = pd.factorize(hash_spans(data if special.any() else LOWER[data], starts, ends))
        if len(self._keys) > REMEMBERED:
            self._forget()
        new = np.flatnonzero(~self._known(keys))
        if len(new):
            example = np.zeros(len(keys), np.int64)
            example[codes[::-1]] = np.arange(len(codes))[::-1]
            raw, at = data.tobytes(), example[new]
            self._learn(keys[new], [raw[a:b].decode() for a, b in zip(starts[at], ends[at])])
        at = np.searchsorted(self._keys, keys)
        count = self._count[at][codes]
        to = np.concatenate(([0], np.cumsum(count)))
        ids = self._pool[np.repeat(self._first[at][codes] - to[:-1], count) + np.arange(to[-1])]
        return ids, to[np.searchsorted(starts, offsets)]


def batch_tokenizer(definition: str) -> BatchTokenizer:
    """This worker's tokenizer for ``definition``; it keeps the words it knows between tasks."""
    if definition not in _WORKER:
        _WORKER[definition] = BatchTokenizer(definition)
    return _WORKER[definition]


_WORKER: dict[str, BatchTokenizer] = {}
