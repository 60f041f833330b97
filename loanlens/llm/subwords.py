"""Seeded merge-dropout for merge-type SentencePiece models.

Text is cut into units wherever two bytes meet that no piece of the model holds side by side, such as
a letter and the space after it, so that no merge can reach over a cut. A unit's pieces come from an
agenda of candidate merges, best score first; a hash keyed by seed, document and position decides for
each candidate whether it is skipped, so every occurrence of a word is split on its own. Skipping a
candidate only matters where it would have been merged. So a split is worked out once per Python worker
and serves all occurrences that skip none of its merges; the others go on to the split without those
that they skip. Any way decodes to the same text.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Container, Iterable, Iterator
from dataclasses import replace
from heapq import heappop, heappush
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.llm.words import DistinctWords, Words, hash_spans, mix, slices, text_bytes
from loanlens.sources.tables import read_source

MODEL = "piece_bpe_32k.model"
DROPOUT = 0.1
_SPACE_MARK = "▁"
_KEPT_SPLITS = 2_000_000
_FEW = 40                   # characters up to which units are merged side by side
_TOGETHER = 4096            # units at a time
_NEVER = 1 << 60
_PIECE_FACTOR, _PLACE_FACTOR = 0x9E3779B1, 0x85EBCA6B    # a candidate's code is made of its piece and place


class SubwordEncoder:
    """Encodes and decodes texts with the pieces and scores of a SentencePiece model file."""

    def __init__(self, path: str, dropout: float = DROPOUT, seed: int = 0):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        pieces = [model.id_to_piece(i) for i in range(model.get_piece_size())]
        ranks = {x: k for k, x in enumerate(sorted({model.get_score(i) for i in range(len(pieces))}, reverse=True))}
        self._merges, self._bytes, decoded = {}, {}, []
        self._joined = np.zeros((256, 256), dtype=bool)
        self._joined[:, 0x80:0xC0] = True                   # within a character
        for i, piece in enumerate(pieces):
            if model.is_byte(i):
                self._bytes[int(piece[3:5], 16)] = i
                decoded.append(bytes([int(piece[3:5], 16)]))
            elif model.is_control(i) or model.is_unknown(i):
                decoded.append(b"")
            else:
                self._merges[piece] = (ranks[model.get_score(i)], i)
                decoded.append(piece.replace(_SPACE_MARK, " ").encode())
                data = np.frombuffer(decoded[-1], np.uint8)
                self._joined[data[:-1], data[1:]] = True
        self._decoded = np.frombuffer(b"".join(decoded), np.uint8)
        self._decoded_first = np.concatenate([[0], np.cumsum([len(x) for x in decoded])])
        self._threshold = int(dropout * 2**32)
        self._seed = np.uint64(zlib.crc32(str(seed).encode()))
        self._index_pairs()
        self._clear()

    def _clear(self) -> None:
        self._splits = DistinctWords()
        nothing = np.zeros(1, np.int64)
        self._ids = np.zeros(0, np.int32), nothing
        self._merged = self._without = np.zeros(0, np.uint32), nothing      # codes of candidates

    def encode_unit(self, unit: str, skipped: Container[int] = ()) -> tuple[list[int], list[int]]:
        """Merge a unit's characters without the ``skipped`` candidates: its ids and the codes of its merges.

        Among equal scores the leftmost candidate goes first. Characters that are no pieces become bytes.
        """
        # A space mark that the text itself holds is kept apart from spaces by its bytes.
        pieces = [_SPACE_MARK if c == " " else "\0" + c if c == _SPACE_MARK else c for c in unit]
        merged = self._merge(pieces, skipped)
        ids: list[int] = []
        for piece in pieces:
            if piece:
                known = self._merges.get(piece)
                ids += [known[1]] if known else [self._bytes[x] for x in piece.lstrip("\0").encode() or b"\0"]
        return ids, merged

    def _merge(self, left: list[str], skipped: Container[int]) -> list[int]:
        """Merge in place with a heap as the agenda, so that long units take little more than linear time."""
        size = len(left)
        before, after = list(range(-1, size - 1)), list(range(1, size + 1))
        merges = self._merges.get
        rank_at = [-1] * size        # rank of the candidate that begins here, if it isn't skipped
        agenda: list[int] = []       # rank and place in one number
        piece_at, merged = [0] * size, []

        def propose(a: int, b: int) -> None:
            found = merges(left[a] + left[b])
            if found and not (skipped and found[1] * _PIECE_FACTOR + a * _PLACE_FACTOR & 0xFFFFFFFF in skipped):
                rank_at[a], piece_at[a] = found
                heappush(agenda, found[0] * size + a)
            else:
                rank_at[a] = -1

        for a in range(size - 1):
            propose(a, a + 1)
        while agenda:
            rank, a = divmod(heappop(agenda), size)
            if rank_at[a] != rank:
                continue
            b = after[a]
            left[a] += left[b]
            left[b], rank_at[a], rank_at[b] = "", -1, -1
            merged.append(piece_at[a] * _PIECE_FACTOR + a * _PLACE_FACTOR & 0xFFFFFFFF)
            after[a] = c = after[b]
            if c < size:
                before[c] = a
                propose(a, c)
            if before[a] >= 0:
                propose(before[a], a)
        return merged

    def _pair(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """What two pieces side by side merge to: its index in ``self._results``, or 0 for nothing."""
        key = left.astype(np.int64) << 32 | right
        slot = (mix(key.astype(np.uint64)) & np.uint64(len(self._pair_keys) - 1)).astype(np.int64)
        out, left_over = np.zeros(len(key), np.int64), np.arange(len(key))
        while len(left_over):
            found = self._pair_keys[slot]
            same = found == key[left_over]
            out[left_over[same]] = slot[same] + 1
            on = ~same & (found != -1)
            left_over, slot = left_over[on], (slot[on] + 1) & (len(self._pair_keys) - 1)
        return out

    def _index_pairs(self) -> None:
        """A hash table of all pairs of pieces that merge, so that many units can be merged side by side."""
        ids = {piece: i for piece, (_, i) in self._merges.items()}
        pairs = [(a << 32 | b, rank, i) for piece, (rank, i) in self._merges.items() for k in range(1, len(piece))
                 if (a := ids.get(piece[:k])) is not None and (b := ids.get(piece[k:])) is not None]
        size = 1 << (2 * len(pairs) + 1).bit_length()
        self._pair_keys, self._results = np.full(size, -1, np.int64), np.zeros((size + 1, 2), np.int64)
        self._results[0] = _NEVER, 0
        keys = np.array([p[0] for p in pairs] + [0], np.int64)[:-1]
        for (key, rank, i), slot in zip(pairs, (mix(keys.astype(np.uint64)) & np.uint64(size - 1)).tolist()):
            while self._pair_keys[slot] != -1:
                slot = (slot + 1) & (size - 1)
            self._pair_keys[slot], self._results[slot + 1] = key, (rank, i)
        self._letters = np.full(1 << 16, -1, np.int64)
        for piece, i in ids.items():
            if len(piece) == 1 and ord(piece) < len(self._letters):
                self._letters[ord(piece)] = i
        self._letters[ord(" ")], self._letters[ord(_SPACE_MARK)] = self._letters[ord(_SPACE_MARK)], -1

    def _merge_together(self, letters: np.ndarray, sizes: np.ndarray, skipped: np.ndarray) -> tuple[np.ndarray, ...]:
        """Merge units of similar length at once: each row's ids, how many, its merges' codes, and how many.

        ``letters`` holds a unit's pieces in each row, and ``skipped`` the codes of its candidates to leave out.
        """
        rows, width = letters.shape
        pieces, place = letters.copy(), np.arange(width)
        after, before = np.tile(place + 1, (rows, 1)), np.tile(place - 1, (rows, 1))
        rank, result = np.full((rows, width), _NEVER), np.zeros((rows, width), np.int64)

        def propose(row: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
            found = self._results[self._pair(pieces[row, a], pieces[row, b])]
            code = found[:, 1] * _PIECE_FACTOR + a * _PLACE_FACTOR & 0xFFFFFFFF
            rank[row, a] = np.where((skipped[row] == code[:, None]).any(axis=1), _NEVER, found[:, 0])
            result[row, a] = found[:, 1]

        row, a = np.nonzero(place[None] < sizes[:, None] - 1)
        propose(row, a, a + 1)
        merged, active = [(np.zeros(0, np.int64), np.zeros(0, np.int64))], np.arange(rows)
        while len(active):
            a = rank[active].argmin(axis=1)
            going = rank[active, a] < _NEVER
            active, a = active[going], a[going]
            b = after[active, a]
            merged.append((active, result[active, a] * _PIECE_FACTOR + a * _PLACE_FACTOR & 0xFFFFFFFF))
            pieces[active, a], pieces[active, b] = result[active, a], -1
            rank[active, a] = rank[active, b] = _NEVER
            c = after[active, a] = after[active, b]
            more = c < sizes[active]
            before[active[more], c[more]] = a[more]
            propose(active[more], a[more], c[more])
            more = before[active, a] >= 0
            propose(active[more], before[active, a][more], a[more])
        owner, codes = map(np.concatenate, zip(*merged))
        there = (pieces >= 0) & (place[None] < sizes[:, None])
        return pieces[there], there.sum(axis=1), codes[np.argsort(owner, kind="stable")], np.bincount(owner, minlength=rows)

    def _split(self, units: list[str], without: list[tuple[int, ...]]) -> tuple[list, list]:
        """For every unit its ids and the codes of its merges, the same as :meth:`encode_unit` gives."""
        ids, merged = [()] * len(units), [()] * len(units)
        codes = np.frombuffer("".join(units).encode("utf-32-le"), np.uint32)
        letters = np.where(codes < len(self._letters), self._letters[np.minimum(codes, len(self._letters) - 1)], -1)
        sizes = np.fromiter(map(len, units), np.int64, len(units))
        first = np.cumsum(sizes) - sizes
        known = np.diff(np.concatenate([[0], np.cumsum(letters < 0)])[np.append(first, len(letters))]) == 0
        few = known & (sizes <= _FEW)
        for i in np.flatnonzero(~few).tolist():
            ids[i], merged[i] = self.encode_unit(units[i], frozenset(without[i]))
        order = np.flatnonzero(few)
        order = order[np.argsort(sizes[order], kind="stable")]
        for at in range(0, len(order), _TOGETHER):
            some = order[at:at + _TOGETHER]
            width = int(sizes[some[-1]])
            place = np.minimum(first[some, None] + np.arange(width), len(letters) - 1)
            out = np.full((len(some), max([1, *(len(without[i]) for i in some.tolist())])), -1, np.int64)
            for row, i in enumerate(some.tolist()):
                out[row, :len(without[i])] = without[i]
            flat, n, made, m = self._merge_together(letters[place], sizes[some], out)
            for into, values, ends in ((ids, flat.tolist(), np.cumsum(n).tolist()), (merged, made.tolist(), np.cumsum(m).tolist())):
                for i, a, b in zip(some.tolist(), [0, *ends], ends):
                    into[i] = values[a:b]
        return ids, merged

    def encode(self, texts: pa.Array, doc_keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All ids in a row and the index of each text's first one; ``doc_keys`` vary the splits."""
        if len(self._splits) > _KEPT_SPLITS:
            self._clear()
        units = self._cut(texts)
        text = np.repeat(np.arange(len(texts)), units.counts())
        at = np.arange(len(text)) - units.first[text]
        keys = mix(mix(mix(doc_keys.astype(np.uint64)) + self._seed)[text] + at.astype(np.uint64))
        number = np.empty(len(text), np.int64)
        # Units still without a split; those of the round before, and what each skips of that one's merges.
        left, before, skipped = np.arange(len(text)), None, None
        while len(left):
            number[left], new = self._splits.numbers(replace(units, hashes=units.hashes[left]))
            if len(new):
                without = [()] * len(new)
                if before is not None:
                    without = [a + b for a, b in zip(_lists(self._without, before[new]), _lists(skipped, new))]
                ids, merged = self._split(units.texts(left[new]), without)
                self._ids = _extended(self._ids, ids)
                self._merged = _extended(self._merged, merged)
                self._without = _extended(self._without, without)
            codes, first = self._skipped(number[left], keys[left])
            again = np.flatnonzero(np.diff(first))
            sums = np.concatenate([[np.uint64(0)], np.cumsum(mix(codes.astype(np.uint64) + np.uint64(1)))])[first]
            left, before = left[again], number[left[again]]
            units.hashes[left] += np.diff(sums)[again]
            skipped = codes, np.append(first[again], first[-1])
        flat, ends = _gather(*self._ids, number)
        return flat, ends[units.first]

    def _skipped(self, number: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The merges of each numbered split that its key skips, and where each one's begin."""
        found, counts = [np.zeros(0, np.uint32)], [np.zeros(1, np.int64)]
        for at in range(0, len(number), 1 << 15):
            codes, ends = _gather(*self._merged, number[at:at + (1 << 15)])
            draw = mix(codes + np.repeat(keys[at:at + (1 << 15)], np.diff(ends))) >> np.uint64(32)
            skip = draw < np.uint64(self._threshold)
            found.append(codes[skip])
            counts.append(np.diff(np.concatenate([[0], np.cumsum(skip)])[ends]))
        return np.concatenate(found), np.cumsum(np.concatenate(counts))

    def _cut(self, texts: pa.Array) -> Words:
        """The units of all texts, with a space before each text that isn't empty."""
        texts = texts.cast(pa.large_string()).fill_null("")
        space, nothing = pa.scalar(" ", pa.large_string()), pa.scalar("", pa.large_string())
        texts = pc.if_else(pc.equal(texts, nothing), texts, pc.binary_join_element_wise(space, texts, nothing))
        data, text_starts = text_bytes(texts)
        begins = np.ones(len(data), dtype=bool)
        begins[1:] = ~self._joined[data[:-1], data[1:]]
        begins[text_starts[:-1][text_starts[:-1] < len(data)]] = True
        starts = np.flatnonzero(begins)
        ends = np.append(starts[1:], len(data)) if len(starts) else starts
        return Words(data, text_starts, starts, ends, hash_spans(data, starts, ends), np.searchsorted(starts, text_starts))

    def decode(self, ids: np.ndarray, first: np.ndarray) -> pa.Array:
        """The texts that the ids stand for, without the space that encoding puts first."""
        data, ends = _gather(self._decoded, self._decoded_first, ids)
        offsets = ends[first]
        texts = pa.LargeStringArray.from_buffers(len(first) - 1, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data))
        return pc.utf8_slice_codeunits(texts, 1)


def _gather(values: np.ndarray, first: np.ndarray, which: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The spans numbered ``which`` side by side, and where each begins (with the total at the end)."""
    sizes = np.diff(first)[which]
    ends = np.concatenate([[0], np.cumsum(sizes)])
    return values[np.arange(ends[-1]) + np.repeat(first[:-1][which] - ends[:-1], sizes)], ends


def _lists(values: tuple[np.ndarray, np.ndarray], which: np.ndarray) -> list[tuple[int, ...]]:
    """The spans numbered ``which``, each as a tuple."""
    flat, ends = _gather(*values, which)
    flat, ends = flat.tolist(), ends.tolist()
    return [tuple(flat[a:b]) for a, b in zip(ends[:-1], ends[1:])]


def _extended(values: tuple[np.ndarray, np.ndarray], more: list) -> tuple[np.ndarray, np.ndarray]:
    """``values`` with further spans at the end."""
    flat, first = values
    sizes = np.fromiter(map(len, more), np.int64, len(more))
    added = np.fromiter(chain.from_iterable(more), flat.dtype, int(sizes.sum()))
    return np.concatenate([flat, added]), np.concatenate([first, first[-1] + np.cumsum(sizes)])


_encoders: dict[tuple, SubwordEncoder] = {}


def subword_encoder(path: str, dropout: float = DROPOUT, seed: int = 0) -> SubwordEncoder:
    """This Python worker's encoder for a model file and a way of dropping merges."""
    key = path, dropout, seed
    if key not in _encoders:
        _encoders[key] = SubwordEncoder(path, dropout, seed)
    return _encoders[key]


def _by_text(documents: DataFrame, make, schema: str, tokenizer_dir: str | None, dropout: float, seed: int) -> DataFrame:
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], MODEL)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = subword_encoder(path, dropout, seed)
        for batch in slices(batches, max_bytes=4 << 20):
            doc_id = batch.column("doc_id")
            ids, first = encoder.encode(batch.column("text"), doc_id.fill_null(0).to_numpy())
            columns = make(encoder, batch, ids, first)
            yield pa.RecordBatch.from_arrays([doc_id, *columns.values()], names=["doc_id", *columns])

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, schema)


def encode_documents(documents: DataFrame, tokenizer_dir: str | None = None, dropout: float = DROPOUT,
                     seed: int = 0) -> DataFrame:
    """``doc_id`` and ``ids`` of every whole text, with their number, their CRC-32 and whether they decode to exactly it.

    Null and empty texts have no ids. The same seed and ``doc_id`` always give the same ids, also when a task is
    repeated or a row occurs more than once.
    """
    def describe(encoder, batch, ids, first):
        ids = ids.astype("<i4")
        texts = batch.column("text").cast(pa.large_string()).fill_null("")
        return {"ids": pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.array(ids)), "n_ids": pa.array(np.diff(first), pa.int64()),
                "ids_crc32": pa.array([zlib.crc32(ids[a:b]) for a, b in zip(first[:-1].tolist(), first[1:].tolist())], pa.int64()),
                "lossless": pc.equal(encoder.decode(ids, first), texts)}

    return _by_text(documents, describe, "doc_id long, ids array<int>, n_ids long, ids_crc32 long, lossless boolean",
                    tokenizer_dir, dropout, seed)


def segmented_documents(spark: SparkSession, root: str) -> DataFrame:
    """Encode every document of ``documents`` with merge-dropout and check that it decodes to its text."""
    return encode_documents(read_source(spark, root, "documents"))
