"""Text quality: word and repetition counts, and compression bands.

Prose compresses to a range of ratios, compressed bytes over bytes, that falls as texts grow. Text far below that
range repeats itself, and text far above it is noise. Chunks of 4096 bytes, the last of which ends with the text,
show a bad stretch inside a long text. Languages and scripts differ too much for one upper limit on chunks, but any
prose repeats words and syllables. So a chunk that compresses no better than how often each byte occurs would allow
is encoded or random data.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.llm.words import Words, find_words, hash_spans, mix, shingles, slices
from loanlens.sources.tables import read_source

# Texts of up to so many bytes must have a ratio from the first to the second limit. Manuals, licences, change logs and
# tales in several scripts lie well within them.
WHOLE_TEXT_BANDS = (
    (300, 0.35, 99.0),
    (1_000, 0.30, 0.95),
    (3_000, 0.22, 0.76),
    (10_000, 0.16, 0.70),
    (30_000, 0.12, 0.70),
    (2**62, 0.08, 0.70),
)
CHUNK_BYTES = 4096
LEAST_CHUNK_RATIO = 0.08
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

_SYMBOL = np.zeros(256, dtype=bool)
_SYMBOL[[ord(c) for c in "#*$%&|<>"]] = True


def _sums(flags: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """How many of ``flags`` are set between one start and the next."""
    return np.diff(np.concatenate([[0], np.cumsum(flags)])[starts])


def _repeated_lines(words: Words) -> np.ndarray:
    """Per text, the lines with a word that equal an earlier line of the text."""
    n = len(words.text_starts) - 1
    if not len(words.data):
        return np.zeros(n, np.int64)
    breaks = np.flatnonzero(words.data == ord("\n"))
    starts = np.unique(np.concatenate([words.text_starts[:-1], breaks + 1]))
    starts = starts[starts < len(words.data)]
    ends = np.append(starts[1:], len(words.data))
    ends = ends - (words.data[ends - 1] == ord("\n"))
    with_word = np.searchsorted(words.starts, ends) > np.searchsorted(words.starts, starts)
    starts, ends = starts[with_word], ends[with_word]
    text = np.searchsorted(words.text_starts, starts, side="right") - 1
    keys = mix(hash_spans(words.data, starts, ends) ^ mix(text.astype(np.uint64)))
    _, first = np.unique(keys, return_index=True)
    return np.bincount(text, minlength=n) - np.bincount(text[first], minlength=n)


def _repeated_words(words: Words, window: int = 3) -> np.ndarray:
    """Per text, the words inside word windows that the text holds twice or more."""
    counts = words.counts()
    hashes, first = shingles(words, window)
    text = np.repeat(np.arange(len(counts)), np.diff(first))
    at = words.first[text] + np.arange(len(text)) - first[text]
    full = counts[text] >= window
    text, at, keys = text[full], at[full], hashes[full]
    keys = mix(keys ^ mix(text.astype(np.uint64)))
    order = np.argsort(keys)
    same = keys[order][1:] == keys[order][:-1]
    again = np.zeros(len(keys), dtype=bool)
    again[order[1:][same]] = True
    again[order[:-1][same]] = True
    covered = np.zeros(len(words.hashes) + window, dtype=bool)
    for k in range(window):
        covered[at[again] + k] = True
    return _sums(covered[:len(words.hashes)], words.first)


def _is_prose(chunk: np.ndarray, compressor) -> bool:
    """Whether a chunk compresses, by more than its single bytes' frequencies allow, but not to next to nothing."""
    size = len(compressor.compress(memoryview(chunk)))
    counts = np.bincount(chunk)
    counts = counts[counts > 0]
    by_frequency = -(counts * np.log2(counts / len(chunk))).sum() / 8
    return LEAST_CHUNK_RATIO * len(chunk) <= size < by_frequency


def _within_bands(data: np.ndarray, compressor) -> tuple[float, bool]:
    """The whole text's ratio, and whether it lies within its band and all chunks look like prose."""
    if not len(data):
        return 0.0, True
    whole = len(compressor.compress(memoryview(data))) / len(data)
    low, high = next((a, b) for size, a, b in WHOLE_TEXT_BANDS if len(data) <= size)
    last = len(data) - CHUNK_BYTES
    starts = (*range(0, last, CHUNK_BYTES), last) if last >= 0 else ()
    return whole, low <= whole <= high and all(_is_prose(data[at:at + CHUNK_BYTES], compressor) for at in starts)


def _judge(texts: pa.Array) -> dict[str, np.ndarray]:
    """All counts and verdicts for a batch of texts."""
    import zstandard

    words = find_words(texts)
    n_words = words.counts()
    inside = np.zeros(len(words.data) + 1, np.int8)
    inside[words.starts] += 1
    inside[words.ends] -= 1
    inside = np.cumsum(inside[:-1], dtype=np.int8).astype(bool)
    repeated = _repeated_words(words)
    failed = (n_words < MIN_WORDS) | (100 * repeated > MAX_REPEATED_PERCENT * n_words)
    compressor = zstandard.ZstdCompressor(level=3)
    data, ends = np.ascontiguousarray(words.data), words.text_starts.tolist()
    bands = [_within_bands(data[a:b], compressor) for a, b in zip(ends[:-1], ends[1:])]
    return {
        "n_words": n_words,
        "word_chars": _sums(inside & ((words.data & 0xC0) != 0x80), words.text_starts),
        "n_symbols": _sums(_SYMBOL[words.data], words.text_starts),
        "n_dup_lines": _repeated_lines(words),
        "n_repeat_words": repeated,
        "base_failed": failed,
        "kept": ~failed & np.array([fits for _, fits in bands], dtype=bool),
        "compression_ratio": np.array([ratio for ratio, _ in bands], dtype=float),
    }


def quality_report(documents: DataFrame) -> DataFrame:
    """Counts, compression ratio and verdict for every document, from its whole text.

    ``kept`` is false for texts of fewer than 50 words, for those with more than half of their words
    in repeated three-word windows (both ``base_failed``), and for those outside their compression
    bands. A null text counts as empty. Only ``doc_id`` and ``text`` are read.
    """
    def report(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            columns = _judge(batch.column("text"))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *map(pa.array, columns.values())],
                                             names=["doc_id", *columns])

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        report, "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, "
                "n_repeat_words long, base_failed boolean, kept boolean, compression_ratio double")


def of_good_quality(documents: DataFrame) -> DataFrame:
    """The documents, with all their columns, that :func:`quality_report` keeps."""
    def keep(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            yield batch.filter(pa.array(_judge(batch.column("text"))["kept"]))

    return documents.mapInArrow(keep, documents.schema)


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """The quality report of every document of ``documents``."""
    return quality_report(read_source(spark, root, "documents"))
