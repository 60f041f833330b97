"""Words and word shingles of a whole Arrow batch of texts, found and hashed with numpy.

A word is a run of characters other than space and the ASCII controls from tab to carriage
return. All of these are single bytes in UTF-8, so the texts' bytes are scanned as they lie in
the Arrow buffer, without making a Python string per word.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa

_BASE = np.uint64(0x9E3779B97F4A7C15)      # odd, so it has an inverse modulo 2**64
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 2**64))
_SPREAD = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))
_CHUNK_BYTES = 1 << 17                      # small enough for the CPU's caches


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, so that their order and remainders look random."""
    x = (x ^ (x >> np.uint64(30))) * _SPREAD[0]
    x = (x ^ (x >> np.uint64(27))) * _SPREAD[1]
    return x ^ (x >> np.uint64(31))


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * _BASE)
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_FOLDED = np.arange(256, dtype=np.uint8)
_FOLDED[ord("A"):ord("Z") + 1] += 32


@lru_cache(maxsize=2)
def _cached_powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def _powers(base: np.uint64, n: int) -> np.ndarray:
    """Powers 0 to n - 1; only a word longer than a chunk needs more than are kept."""
    if n <= _CHUNK_BYTES:
        return _cached_powers(int(base), _CHUNK_BYTES)[:n]
    return _cached_powers.__wrapped__(int(base), n)


def slices(batches: Iterable[pa.RecordBatch], column: str = "text",
           max_bytes: int = 3 << 20) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds few megabytes of ``column``, or a single longer text.

    At the end, memory that Arrow keeps for later is given back, as Spark's Python workers outlive their tasks.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        _, offsets = text_bytes(batch.column(column))
        at = 0
        while at < batch.num_rows:
            to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + max_bytes, side="right")) - 1)
            yield batch.slice(at, to - at)
            at = to
    pa.default_memory_pool().release_unused()


@dataclass
class Words:
    """The words of a batch: where each begins and ends in ``data``, its text and its hash."""

    data: np.ndarray
    text_starts: np.ndarray     # first byte of every text, and the end of the last one
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    first: np.ndarray           # index of every text's first word, and the number of words

    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def texts(self, which: np.ndarray) -> list[str]:
        data = self.data.tobytes() if len(which) else b""
        return [data[a:b].decode("utf-8") for a, b in zip(self.starts[which].tolist(), self.ends[which].tolist())]


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row and the offset of each; null texts are empty."""
    texts = texts.combine_chunks() if isinstance(texts, pa.ChunkedArray) else texts
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def find_words(texts: pa.Array, fold_case: bool = False,
               cuts: Callable[[np.ndarray], np.ndarray] | None = None) -> Words:
    """Find and hash the words of every text; ``fold_case`` lower-cases A to Z first.

    ``cuts`` may mark, for all bytes at once, those at which a further word begins.
    """
    data, text_starts = text_bytes(texts)
    if fold_case:
        data = _FOLDED[data]
    inside = ~_SPACE[data]
    begins, after = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    after[:-1] &= ~inside[1:]
    if cuts is not None:
        more = np.flatnonzero(cuts(data) & inside)
        begins[more] = True
        more = more[more > 0] - 1
        after[more] = inside[more]
    # A text's first and last byte also end words, as texts lie side by side.
    edges = text_starts[1:-1]
    edges = edges[(edges > 0) & (edges < len(data))]
    begins[edges] = inside[edges]
    after[edges - 1] = inside[edges - 1]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(after) + 1
    return Words(data, text_starts, starts, ends, hash_spans(data, starts, ends),
                 np.searchsorted(starts, text_starts))


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Polynomial hash of each span, from differences of running sums, a chunk at a time."""
    out = np.empty(len(starts), dtype=np.uint64)
    at = 0
    while at < len(starts):
        low = starts[at]
        to = max(at + 1, int(np.searchsorted(ends, low + _CHUNK_BYTES, side="right")))
        span = data[low:ends[to - 1]]
        sums = np.zeros(len(span) + 1, dtype=np.uint64)
        np.cumsum(_BYTE_VALUES[span] * _powers(_BASE, len(span)), out=sums[1:])
        unshift = _powers(_BASE_INVERSE, len(span))
        a, b = starts[at:to] - low, ends[at:to] - low
        out[at:to] = mix((sums[b] - sums[a]) * unshift[a] + (b - a).astype(np.uint64))
        at = to
    return out


def shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash every run of ``size`` words within a text: the hashes and each text's first index.

    A text with fewer words has one shingle, its whole word sequence; one without words has none.
    """
    n = words.counts()
    padded = np.concatenate([words.hashes, np.zeros(size, np.uint64)])
    rolled = np.zeros(len(words.hashes), dtype=np.uint64)
    for k in range(size):
        rolled = rolled * _BASE + padded[k:k + len(rolled)]
    short = np.flatnonzero((n > 0) & (n < size))
    for i in short:
        value = np.uint64(0)
        with np.errstate(over="ignore"):
            for w in words.hashes[words.first[i]:words.first[i + 1]]:
                value = value * _BASE + w
            rolled[words.first[i]] = value + np.uint64(n[i])
    per_text = np.where(n >= size, n - size + 1, np.minimum(n, 1))
    first = np.concatenate([[0], np.cumsum(per_text)])
    keep = np.arange(first[-1]) + np.repeat(words.first[:-1] - first[:-1], per_text)
    return mix(rolled[keep]), first


class DistinctWords:
    """Numbers distinct words as they turn up, so that work on a word's text is done only once."""

    def __init__(self) -> None:
        self._known = np.zeros(0, np.uint64)                # hashes in order
        self._number = np.zeros(0, np.int64)

    def __len__(self) -> int:
        return len(self._known)

    def numbers(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Every word's number, and an example of each new one; new numbers follow on in their order."""
        which, distinct = pd.factorize(words.hashes)
        at = np.searchsorted(self._known, distinct)
        new = np.ones(len(distinct), dtype=bool)
        there = at < len(self._known)
        new[there] = self._known[at[there]] != distinct[there]
        example = np.empty(len(distinct), np.int64)
        example[which[::-1]] = np.arange(len(which))[::-1]
        example = example[new]
        if len(example):
            number = np.concatenate([self._number, len(self._known) + np.arange(len(example))])
            known = np.concatenate([self._known, distinct[new]])
            order = np.argsort(known)
            self._known, self._number = known[order], number[order]
            at = np.searchsorted(self._known, distinct)
        return self._number[at][which], example
