"""Linear correlation of every pair of columns, each over the rows where both have a value.

A column expression for each pair would need thousands of them, so each task sums products of whole columns at
once and returns one small row per pair. Values are centred and scaled by their column first, which keeps the
sums exact enough for columns of any size and doesn't change a correlation.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanlens.functions.numeric import nan_to_null

_SUMS = ("n", "a", "b", "aa", "bb", "ab")
_ENDS = ("low_a", "low_b", "high_a", "high_b")


def pairwise_correlations(df: DataFrame, columns: list[str]) -> DataFrame:
    """``column_a``, ``column_b``, ``n_rows`` and ``correlation`` for each pair, the names in text order.

    NaN counts as null. The correlation is null with fewer than two common rows, or if one column has a single value there.
    """
    names = sorted(set(columns))
    schema = "pair int, " + ", ".join(f"{c} double" for c in _SUMS + _ENDS)
    first, second = np.triu_indices(len(names), 1)
    pairs = df.sparkSession.createDataFrame([(k, names[i], names[j]) for k, (i, j) in enumerate(zip(first, second))],
                                            "pair int, column_a string, column_b string")
    values = df.select(*(nan_to_null(F.col(f"`{c}`").cast("double")).alias(f"c{i}") for i, c in enumerate(names)))
    known = values.agg(*(f(f"c{i}") for i in range(len(names)) for f in (F.avg, F.stddev_pop))).first() if names else ()
    middle = np.array([x or 0.0 for x in known[::2]])
    spread = np.array([x or 1.0 for x in known[1::2]])

    def add_up(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, low, high = np.zeros((len(_SUMS), len(first))), np.full((2, len(first)), np.inf), np.full((2, len(first)), -np.inf)
        for batch in batches:
            x = np.column_stack([c.to_numpy(zero_copy_only=False).astype(float) for c in batch.columns])
            there = ~np.isnan(x)
            z = np.where(there, (x - middle) / spread, 0.0)
            one = there.astype(float)
            either = z.T @ one, (z * z).T @ one              # sums of the row's column over rows where the other has a value
            sums += [(one.T @ one)[first, second], either[0][first, second], either[0][second, first],
                     either[1][first, second], either[1][second, first], (z.T @ z)[first, second]]
            least, most = np.empty((len(names),) * 2), np.empty((len(names),) * 2)
            for j in range(len(names)):
                least[:, j] = np.where(there, x, np.inf)[there[:, j]].min(axis=0, initial=np.inf)
                most[:, j] = np.where(there, x, -np.inf)[there[:, j]].max(axis=0, initial=-np.inf)
            low = np.minimum(low, [least[first, second], least[second, first]])
            high = np.maximum(high, [most[first, second], most[second, first]])
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(first)), pa.int32()), *map(pa.array, (*sums, *low, *high))],
                                         names=["pair", *_SUMS, *_ENDS])

    total = values.mapInArrow(add_up, schema).groupBy("pair").agg(
        *(F.sum(c).alias(c) for c in _SUMS), *(F.min(c).alias(c) for c in _ENDS[:2]), *(F.max(c).alias(c) for c in _ENDS[2:]))
    vary = (F.col("low_a") < F.col("high_a")) & (F.col("low_b") < F.col("high_b"))
    within = F.expr("(n * ab - a * b) / (sqrt(n * aa - a * a) * sqrt(n * bb - b * b))")
    return (pairs.join(total, "pair", "left")
            .select("column_a", "column_b", F.coalesce(F.col("n").cast("long"), F.lit(0)).alias("n_rows"),
                    F.when(vary, F.greatest(F.least(within, F.lit(1.0)), F.lit(-1.0))).alias("correlation"))
            .orderBy("column_a", "column_b"))
