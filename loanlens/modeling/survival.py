"""Default within the coming months, learned from loans of which many are unfinished.

A life table says how likely a loan is to default, or to be repaid, in each month on book if it got that far.
Unfinished loans count in it up to the day the data ends. Bands of loans with a similar score share its shape and
differ in level, so that even old loans, of which there are few, get a usable figure.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BANDS = 20
_POOLED_MONTHS = 12
_PRIOR_DEFAULTS = 5.0       # draws the level of a band with few defaults towards the average


def default_within(loans: DataFrame, horizon: int = 12, bands: int = BANDS) -> DataFrame:
    """Add ``pd``: the probability of defaulting in the ``horizon`` months after month ``age``, if still running then.

    ``loans`` has a ``risk`` that orders them, the months ``followed`` so far, how each ``ended`` in the last of them
    (``default``, ``repaid``, or null if it still runs) and the ``age`` from which to look ahead.
    """
    cuts = loans.agg(F.percentile_approx("risk", [k / bands for k in range(1, bands)], 10_000)).first()[0] or []
    cuts = sorted(set(cuts))
    band = F.size(F.filter(F.array(*map(F.lit, cuts)), lambda c: c <= F.col("risk"))) if cuts else F.lit(0)
    loans = loans.withColumn("_band", band)
    # One row per band and month, however many loans there are.
    exits = loans.groupBy("_band", "followed").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("ended") == "default").alias("defaults"),
        F.count_if(F.col("ended") == "repaid").alias("repaid")).toPandas()
    last = int(max([loans.agg(F.max("age")).first()[0] or 0, *exits["followed"]])) + horizon
    counts = np.zeros((3, len(cuts) + 1, last + 1))
    for r in exits.itertuples():
        counts[:, r[1], r.followed] += r.n, r.defaults, r.repaid
    at_risk = counts[0, :, ::-1].cumsum(axis=1)[:, ::-1]
    # Months that few loans reached take the average of the last months before them.
    ends = counts[1:].sum(axis=1)
    total = at_risk.sum(axis=0)
    chance = np.zeros_like(ends)
    for m in range(last + 1):
        some = slice(m, m + 1) if total[m] >= 100 else slice(max(0, m - _POOLED_MONTHS), m + 1)
        chance[:, m] = ends[:, some].sum(axis=1) / max(1.0, total[some].sum())
        if not total[m] and m:
            chance[:, m] = chance[:, m - 1]
    level = (counts[1].sum(axis=1) + _PRIOR_DEFAULTS) / ((at_risk * chance[0]).sum(axis=1) + _PRIOR_DEFAULTS)
    rows = []
    for b, factor in enumerate(level):
        default = np.minimum(chance[0] * factor, 1.0)
        stays = np.clip(1 - default - chance[1], 0.0, 1.0)
        for m in range(last - horizon + 1):
            until = np.concatenate([[1.0], stays[m:m + horizon - 1].cumprod()])
            rows.append((b, m, float(min(1.0, (until * default[m:m + horizon]).sum()))))
    table = loans.sparkSession.createDataFrame(rows, "_band int, age int, pd double")
    return loans.join(F.broadcast(table), ["_band", "age"]).select(*(c for c in loans.columns if c != "_band"), "pd")


def months_between(start: Column, end: Column) -> Column:
    """Whole calendar months from one date's month to another's."""
    return (F.year(end) - F.year(start)) * 12 + F.month(end) - F.month(start)
