"""Best-fit packing of tokenized documents into training sequences, planned over length counts.

Best-fit decreasing looks at a piece's length only, so it runs on the histogram of lengths: at most
one count per length, whatever the size of the corpus. The plan says which ranks among the pieces
of a length go to which sequences, and pieces find their place by joining on rank within length.
"""

from __future__ import annotations

import os
import zlib
from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loanlens.llm.scratch import stored
from loanlens.llm.token_ids import word_encoder
from loanlens.llm.words import slices
from loanlens.sources.tables import read_source

SEQUENCE_TOKENS = 2048
END_ID = 0
_ROWS_PER_PART = 200_000


def token_pieces(documents: DataFrame, tokenizer_dir: str, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """Tokenize whole texts, end each with id 0 and cut those longer than ``size`` into pieces.

    A null or empty text is one piece that holds the end id alone. The ids themselves are not
    returned, only each piece's span and the CRC-32 of its ids as little-endian 32-bit values.
    """
    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer_dir)
        for batch in slices(batches):
            ids, first = encoder.encode(batch.column("text"))
            ids = np.insert(ids, first[1:], END_ID).astype("<u4")
            first = first + np.arange(len(first))
            total = np.diff(first)
            n = -(-total // size)
            row = np.repeat(np.arange(len(n)), n)
            piece = np.arange(len(row)) - np.repeat(np.cumsum(n) - n, n)
            start = piece * size
            length = np.minimum(size, total[row] - start)
            begin = first[row] + start
            crc = [zlib.crc32(ids[a:b]) for a, b in zip(begin.tolist(), (begin + length).tolist())]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(row)), pa.array(piece, pa.int32()),
                 pa.array(start, pa.int64()), pa.array(length, pa.int64()), pa.array(crc, pa.int64())],
                names=["doc_id", "piece", "start", "length", "ids_crc32"])

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        cut, "doc_id long, piece int, start long, length long, ids_crc32 long")


def plan_best_fit(counts: dict[int, int], size: int = SEQUENCE_TOKENS) -> list[tuple[int, int, int, int, int]]:
    """Best-fit decreasing over a histogram: (length, first rank, end rank, first sequence, offset).

    Ranks ``first`` to ``end - 1`` of a length go to as many sequences in a row from the first one,
    all at the same offset. Sequences that are filled alike stay together as one range.
    """
    slots, free, opened = [], {}, 0          # free: ranges of sequences by the room they have left
    rooms: list[int] = []
    for length in sorted(counts, reverse=True):
        rank, n = 0, counts[length]
        while rank < n:
            at = bisect_left(rooms, length)
            if at == len(rooms):
                more = -(-(n - rank) // (size // length))
                free[size] = [(opened, more)]
                rooms.append(size)
                opened += more
            room = rooms[at]
            sequence, width = free[room].pop()
            used = min(width, n - rank)
            if used < width:
                free[room].append((sequence + used, width - used))
            if not free[room]:
                del free[room]
                rooms.pop(at)
            slots.append((length, rank, rank + used, sequence, size - room))
            if left := room - length:
                if left not in free:
                    free[left] = []
                    insort(rooms, left)
                free[left].append((sequence, used))
            rank += used
    return slots


def pack(pieces: DataFrame, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """Give every piece its ``sequence_id`` and ``offset``; other columns stay as they are.

    ``pieces`` must have a ``length`` from 1 to ``size`` and is read more than once, so store it
    first. Pieces of one length are ranked in parts of bounded size, so a length that a third of all
    pieces share is still spread over many tasks.
    """
    spark = pieces.sparkSession
    columns = pieces.columns
    parts = pieces.count() // _ROWS_PER_PART + 1
    key = F.pmod(F.xxhash64(*columns), F.lit(parts))
    pieces = pieces.select(F.struct(*columns).alias("own"), F.col("length").alias("of_length"), key.alias("part"))
    counts = stored(pieces.groupBy("of_length", "part").agg(F.count(F.lit(1)).alias("n")), "piece-counts")
    histogram = {r[0]: r[1] for r in counts.groupBy("of_length").agg(F.sum("n")).collect()}
    slots = spark.createDataFrame(plan_best_fit(histogram, size) or [(0, 0, 0, 0, 0)],
                                  "at_length long, first_rank long, end_rank long, sequence long, at long")
    before = counts.select(
        F.col("of_length").alias("l"), F.col("part").alias("p"),
        (F.sum("n").over(Window.partitionBy("of_length").orderBy("part")) - F.col("n")).alias("before"))
    within = F.row_number().over(Window.partitionBy("of_length", "part").orderBy("own"))
    rank = F.col("before") + F.col("within") - 1
    return (pieces.withColumn("within", within)
            .join(before, (F.col("of_length") == F.col("l")) & (F.col("part") == F.col("p")))
            .withColumn("rank", rank)
            .join(F.broadcast(slots), (F.col("of_length") == F.col("at_length"))
                  & (F.col("rank") >= F.col("first_rank")) & (F.col("rank") < F.col("end_rank")))
            .select("own.*", (F.col("sequence") + F.col("rank") - F.col("first_rank")).alias("sequence_id"),
                    F.col("at").alias("offset")))


def pack_documents(documents: DataFrame, tokenizer_dir: str | None = None,
                   size: int = SEQUENCE_TOKENS) -> DataFrame:
    """Pack all documents: one row per piece with its span, CRC-32, sequence and offset.

    Documents need ``doc_id`` and ``text``; other columns are ignored. Null texts count as empty,
    repeated rows are packed each on their own, and an empty table gives no rows.
    """
    pieces = token_pieces(documents, tokenizer_dir or os.environ["TOKENIZER_DIR"], size)
    return pack(stored(pieces, "pieces"), size)


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document of ``documents``, packed into sequences of at most 2048 tokens."""
    return pack_documents(read_source(spark, root, "documents"))
