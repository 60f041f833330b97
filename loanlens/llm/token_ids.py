"""Token ids of whole texts, encoding every distinct word once per Python worker."""

from __future__ import annotations

import os
import re
from itertools import chain

import numpy as np
import pyarrow as pa

from loanlens.llm.words import DistinctWords, find_words

WORD_BPE = "word_bpe_49k.json"
_KEPT_WORDS = 500_000

# Words of these letters pass the tokenizer's normalizer and splitter unchanged, so its model alone
# gives their ids, at less than half the time.
_PLAIN_LETTERS = "abcdefghijklmnopqrstuvwxyzßàáâãäåæçèéêëìíîïðñòóôõöøùúûüýþÿ"
_PLAIN = re.compile(f"[{_PLAIN_LETTERS}]+")

# What may stand on either side of a cut inside a word. The tokenizer ends a token there anyway.
# Apostrophes begin contractions and <, | and > special tokens, so there is no cut beside them.
_LETTER = np.zeros(256, dtype=bool)
_LETTER[[*range(ord("a"), ord("z") + 1), *range(ord("A"), ord("Z") + 1)]] = True
_MARK = np.zeros(256, dtype=bool)
_MARK[[ord(c) for c in "!\"#$%&()*+,-./:;=?@[]^_{}~"]] = True


def _cuts(data: np.ndarray) -> np.ndarray:
    out = np.zeros(len(data), dtype=bool)
    letter, mark = _LETTER[data], _MARK[data]
    out[1:] = letter[:-1] & mark[1:] | mark[:-1] & letter[1:]
    return out


class WordEncoder:
    """Encodes texts with a tokenizer that drops white space and so never joins two words.

    The ids of each distinct word are kept (up to half a million words, then the store starts
    afresh), which makes encoding a corpus many times cheaper than encoding its texts one by one.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel

        os.environ["TOKENIZERS_PARALLELISM"] = "false"     # Spark already runs a task per core
        self._tokenizer = Tokenizer.from_file(path)
        self._model = self._tokenizer.model
        to_bytes = ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
        self._as_bytes = {ord(c): to_bytes(c)[0][0] for c in _PLAIN_LETTERS}
        self._clear()

    def _clear(self) -> None:
        self._words = DistinctWords()
        self._ids = np.zeros(0, np.int32)
        self._first = np.zeros(1, np.int64)

    def _look_up(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Number and id count of every word, and the index of each text's first word."""
        if len(self._words) > _KEPT_WORDS:
            self._clear()
        words = find_words(texts, fold_case=True, cuts=_cuts)
        number, new = self._words.numbers(words)
        if len(new):
            sizes, ids = self._encode_words(words.texts(new))
            self._first = np.concatenate([self._first, self._first[-1] + np.cumsum(sizes)])
            self._ids = np.concatenate([self._ids, ids])
        return number, np.diff(self._first)[number], words.first

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids in a row, and the index of every text's first id (with the total at the end)."""
        number, sizes, first = self._look_up(texts)
        ends = np.concatenate([[0], np.cumsum(sizes)])
        take = np.arange(ends[-1]) + np.repeat(self._first[number] - ends[:-1], sizes)
        return self._ids[take], ends[first]

    def count(self, texts: pa.Array) -> np.ndarray:
        """The number of ids of every text."""
        _, sizes, first = self._look_up(texts)
        return np.diff(np.concatenate([[0], np.cumsum(sizes)])[first])

    def _encode_words(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The number of ids of each word, and all ids in a row."""
        ids = [[t.id for t in self._model.tokenize(x.translate(self._as_bytes))] if _PLAIN.fullmatch(x)
               else self._tokenizer.encode(x, add_special_tokens=False).ids for x in texts]
        sizes = np.fromiter(map(len, ids), np.int64, len(ids))
        return sizes, np.fromiter(chain.from_iterable(ids), np.int32, int(sizes.sum()))


_encoders: dict[str, WordEncoder] = {}


def word_encoder(folder: str) -> WordEncoder:
    """This Python worker's encoder for the word tokenizer in ``folder``."""
    path = os.path.join(folder, WORD_BPE)
    if path not in _encoders:
        _encoders[path] = WordEncoder(path)
    return _encoders[path]
