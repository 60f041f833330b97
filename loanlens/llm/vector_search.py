"""Nearest vectors by inner product, through an index of binary codes split into substrings.

Codes are the signs of rotated principal components, with the rotation learned so that signs lose
little. Two codes within a Hamming radius agree up to a share of it in at least one substring, so each
substring has a table of its own, and looking up what is close in any table finds every code within
the radius. It grows for each query until enough vectors are well inside, so that isolated ones find
their neighbours too. Only what is found is ranked, by exact inner products.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loanlens.sources.tables import read_source

NEAREST = 20
FIT_VECTORS = 20_000        # about so many vectors are used for learning, at any table size
CODE_BITS = 64
SUBSTRINGS = 4
FOUND_SHARE = 0.97          # of the true neighbours among the learning vectors that the radius takes in
MARGIN_BITS = 8             # that a query's radius reaches beyond its nearest codes, as codes order vectors roughly
BLOCK_ROWS = 8192           # vectors, and queries, that one task holds at a time
_BITS = np.array([bin(i).count("1") for i in range(1 << 16)], np.uint8)


@dataclass
class BinaryCodes:
    """Turns vectors into codes of ``SUBSTRINGS`` 16-bit parts; ``radius`` is the least distance searched."""

    mean: np.ndarray
    rotation: np.ndarray
    radius: int = 0

    def encode(self, vectors: np.ndarray) -> np.ndarray:
        bits = (vectors - self.mean) @ self.rotation > 0
        return np.packbits(bits, axis=1).view(np.uint16)


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return sum(_BITS[a[:, None, k] ^ b[None, :, k]].astype(np.uint8) for k in range(a.shape[1]))


def learn_codes(vectors: np.ndarray, nearest: int = NEAREST) -> BinaryCodes:
    """Learn rotation and radius from a sample of vectors."""
    random = np.random.default_rng(0)
    mean = vectors.mean(axis=0)
    _, _, axes = np.linalg.svd(vectors - mean, full_matrices=False)
    axes = axes[:CODE_BITS].T
    turn = np.linalg.qr(random.normal(size=(CODE_BITS, CODE_BITS)))[0][:axes.shape[1]]
    flat = (vectors - mean) @ axes
    for _ in range(30):
        left, _, right = np.linalg.svd(flat.T @ np.sign(flat @ turn), full_matrices=False)
        turn = left @ right
    codes = BinaryCodes(mean, axes @ turn)
    some = vectors[random.permutation(len(vectors))[:500]]
    near = np.argsort(-(some @ vectors.T), axis=1)[:, 1:nearest + 1]
    apart = np.take_along_axis(_distances(codes.encode(some), codes.encode(vectors)), near, axis=1)
    codes.radius = int(np.quantile(apart, FOUND_SHARE)) if apart.size else CODE_BITS
    return codes


def _near_codes(queries: np.ndarray, codes: np.ndarray, others: np.ndarray, radius: int, nearest: int) -> np.ndarray:
    """Which of the ``others`` of each query lie within its radius, by looking substrings up first.

    The radius starts at ``radius`` and grows until ``nearest`` codes, or all, are inside it by the margin.
    """
    tables = [np.unique(codes[:, k], return_inverse=True) for k in range(SUBSTRINGS)]
    wanted = np.minimum(nearest, others.sum(axis=1))
    near = np.zeros(others.shape, dtype=bool)
    short = np.arange(len(queries))
    while len(short):
        some = queries[short]
        found = np.zeros((len(short), len(codes)), dtype=bool)
        for k, (values, row) in enumerate(tables):
            found |= (_BITS[some[:, k, None] ^ values[None]] <= radius // SUBSTRINGS)[:, row]
        found &= others[short]
        query, code = np.nonzero(found)
        apart = _BITS[some[query] ^ codes[code]].sum(axis=1)
        found[query, code] = apart <= radius
        near[short] = found
        inside = np.bincount(query[apart + MARGIN_BITS <= radius], minlength=len(short))
        short = short[inside < wanted[short]]
        radius += 1
    return near


def _usable(vector: Column) -> Column:
    """Neither null, empty or zero, nor with null or non-finite components."""
    odd = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    return F.coalesce(F.exists(vector, lambda x: x != 0) & ~F.exists(vector, odd), F.lit(False))


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    flat = column.combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return flat.reshape(len(column), -1)


def nearest_vectors(vectors: DataFrame, queries: DataFrame, nearest: int = NEAREST,
                    fit_vectors: int = FIT_VECTORS) -> DataFrame:
    """The nearest vectors of every query: ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both tables have ``vec_id`` and ``embedding``; of rows with the same id the largest vector counts,
    and a query never finds its own id. Nulls, zero vectors, vectors with null or non-finite components
    and those of another than the usual length take no part. Equal scores go by ``vec_id``. With at
    most ``nearest`` other vectors, all are returned.

    Queries meet the vectors in blocks, so that a task holds only so many of each, and find enough in
    every block. Codes and the least radius are learned from about ``fit_vectors`` vectors, chosen by a hash of their ids.
    """
    spark = vectors.sparkSession
    clean = lambda df: (df.where(F.col("vec_id").isNotNull() & _usable(F.col("embedding")))
                        .groupBy(F.col("vec_id").cast("long").alias("vec_id"))
                        .agg(F.max(F.col("embedding").cast("array<double>")).alias("v")))
    vectors, queries = clean(vectors), clean(queries)
    lengths = vectors.groupBy(F.size("v").alias("size")).count().orderBy(F.desc("count"), "size").first()
    schema = "query_id long, vec_id long, score double"
    if lengths is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    usual = F.size("v") == lengths[0]
    n_vectors, n_queries = lengths[1], queries.where(usual).count()
    sample = vectors.where(usual & (F.pmod(F.xxhash64("vec_id"), F.lit(n_vectors)) < fit_vectors)).orderBy("vec_id").toPandas()
    codes = learn_codes(np.stack(sample["v"]) if len(sample) else np.zeros((1, lengths[0])), nearest)
    blocks, query_blocks = n_vectors // BLOCK_ROWS + 1, n_queries // BLOCK_ROWS + 1
    shared = spark.sparkContext.broadcast(codes)
    block = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    index = vectors.where(usual).select("vec_id", "v", block(blocks).alias("block"), every(query_blocks).alias("of"))
    asked = queries.where(usual).select("vec_id", "v", every(blocks).alias("block"), block(query_blocks).alias("of"))

    def search(asked: pa.Table, index: pa.Table) -> pa.Table:
        out = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0)]
        if asked.num_rows and index.num_rows:
            codes = shared.value
            x, ids = _matrix(index["v"]), index["vec_id"].to_numpy()
            q, query_ids = _matrix(asked["v"]), asked["vec_id"].to_numpy()
            x_codes = codes.encode(x)
            for at in range(0, len(q), 256):
                some = q[at:at + 256]
                others = query_ids[at:at + 256, None] != ids[None]
                near = _near_codes(codes.encode(some), x_codes, others, codes.radius, nearest)
                for query_id, vector, found in zip(query_ids[at:at + 256], some, near):
                    column = np.flatnonzero(found)
                    scores = x[column] @ vector
                    if len(column) > nearest:
                        column = column[scores >= np.partition(scores, -nearest)[-nearest] - 1e-9]
                    exact = (x[column] * vector).sum(axis=1)
                    order = np.lexsort((ids[column], -exact))[:nearest]
                    for to, values in zip(out, (np.full(len(order), query_id), ids[column[order]], exact[order])):
                        to.append(values)
        return pa.table(dict(zip(("query_id", "vec_id", "score"), map(np.concatenate, out))))

    found = asked.groupBy("block", "of").cogroup(index.groupBy("block", "of")).applyInArrow(search, schema)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= nearest).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest of all ``embeddings`` for each one whose id is divisible by 20."""
    vectors = read_source(spark, root, "embeddings")
    return nearest_vectors(vectors, vectors.where(F.col("vec_id") % 20 == 0))
