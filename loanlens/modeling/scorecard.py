"""Scorecards: a default model as whole points per range of each feature, which anyone can add up.

Each feature is cut into bins, a bin is worth the log-odds of repaying among its training loans, and a logistic
regression weighs the features against each other. The result is a small table that scores loans on its own.
"""

from __future__ import annotations

import math

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanlens.functions.numeric import nan_to_null

BASE_SCORE, BASE_ODDS, DOUBLING = 600, 50, 20       # 600 points mean 50 repaid per default; 20 more double that
NUMERIC_BINS = 8
MIN_LEVEL_ROWS = 50
MAX_LEVELS = 20
_POINTS_PER_LOG_ODDS = DOUBLING / math.log(2)

Bin = tuple[float | None, float | None, list[str] | None]       # lower and upper bound, or levels; all null: the rest


def _choose_bins(train: DataFrame, numeric: list[str], text: list[str]) -> dict[str, list[Bin]]:
    """Ranges with about equally many training loans, and the most frequent levels; the rest comes last."""
    steps = [k / NUMERIC_BINS for k in range(1, NUMERIC_BINS)]
    value = {c: nan_to_null(F.col(c).cast("double")) for c in numeric}
    row = train.agg(*(F.struct(F.min(v).alias("least"), F.percentile_approx(v, steps).alias("cuts")).alias(c)
                      for c, v in value.items())).first() if numeric else {}
    bins: dict[str, list[Bin]] = {}
    for c in numeric:
        cuts = sorted({x for x in row[c]["cuts"] or [] if x > row[c]["least"]})
        bins[c] = [(a, b, None) for a, b in zip([None, *cuts], [*cuts, None])] if row[c]["least"] is not None else []
    for c in text:
        levels = (train.where(F.col(c).isNotNull()).groupBy(c).count().where(F.col("count") >= MIN_LEVEL_ROWS)
                  .orderBy(F.desc("count"), c).limit(MAX_LEVELS).collect())
        bins[c] = [(None, None, [r[0]]) for r in levels]
    return {c: [*b, (None, None, None)] for c, b in bins.items()}


def _bin_number(feature: str, bins: list[Bin]) -> Column:
    """Which bin a loan falls into."""
    out = F.lit(len(bins) - 1)
    for k, (lower, upper, levels) in reversed(list(enumerate(bins[:-1]))):
        if levels is not None:
            fits = F.col(feature).isin(levels)
        else:
            value = nan_to_null(F.col(feature).cast("double"))
            fits = value.isNotNull()
            fits = fits & (value >= lower) if lower is not None else fits
            fits = fits & (value < upper) if upper is not None else fits
        out = F.when(fits, k).otherwise(out)
    return out


def fit_scorecard(train: DataFrame, numeric: list[str], text: list[str], label: str = "default_flag") -> DataFrame:
    """One row per feature and bin, with its training loans and defaults and its points.

    A numeric bin holds values from ``lower`` to below ``upper`` (null: no limit), a text bin those in ``levels``.
    The last bin of a feature, ``is_rest``, takes all other values and nulls. The points of a loan's bins add up to
    its score.
    """
    bins = _choose_bins(train, numeric, text)
    features = list(bins)
    binned = train.select(F.col(label).cast("double").alias("label"), F.array(*(_bin_number(c, b) for c, b in bins.items())).alias("bins")).checkpoint()
    counts = {(r["feature"], r["bin"]): (r["n"], int(r["defaults"])) for r in
              binned.select("label", F.posexplode("bins").alias("feature", "bin")).groupBy("feature", "bin")
              .agg(F.count(F.lit(1)).alias("n"), F.sum("label").alias("defaults")).collect()}
    n = sum(counts.get((0, k), (0, 0))[0] for k in range(len(bins[features[0]]))) if features else 0
    defaults = sum(counts.get((0, k), (0, 0))[1] for k in range(len(bins[features[0]]))) if features else 0
    odds = math.log((n - defaults + 0.5) / (defaults + 0.5))

    def worth(feature: int, k: int) -> float:
        """How much higher the log-odds of repaying are in the bin than overall, drawn towards 0 in small ones."""
        size, bad = counts.get((feature, k), (0, 0))
        share = (defaults + 0.5) / (n + 1)
        return math.log((size - bad + 20 * (1 - share)) / (bad + 20 * share)) - odds if size else 0.0

    worths = [[worth(f, k) for k in range(len(bins[c]))] for f, c in enumerate(features)]
    inputs = F.array(*(F.element_at(F.array(*map(F.lit, w)), F.col("bins")[f] + 1) for f, w in enumerate(worths)))
    weights, start = [0.0] * len(features), odds
    if 0 < defaults < n:
        fitted = LogisticRegression(labelCol="repaid", featuresCol="x", regParam=0.002).fit(
            binned.select((1 - F.col("label")).alias("repaid"), array_to_vector(inputs).alias("x")))
        weights, start = fitted.coefficients.toArray().tolist(), fitted.intercept
    base = BASE_SCORE + _POINTS_PER_LOG_ODDS * (start - math.log(BASE_ODDS))
    rows, carried = [], 0.0
    for f, c in enumerate(features):
        share = round(base / len(features) + carried)        # whole points whose rounding doesn't add up
        carried += base / len(features) - share
        for k, (lower, upper, levels) in enumerate(bins[c]):
            size, bad = counts.get((f, k), (0, 0))
            rows.append((c, k + 1, lower, upper, levels, k == len(bins[c]) - 1, size, bad,
                         share + round(_POINTS_PER_LOG_ODDS * weights[f] * worths[f][k])))
    return train.sparkSession.createDataFrame(rows, "feature string, bin int, lower double, upper double, levels array<string>, "
                                                    "is_rest boolean, n_train long, n_defaults long, points int")


def score_loans(loans: DataFrame, scorecard: DataFrame) -> DataFrame:
    """Loans with their ``score`` and the ``pd`` that it stands for, by the scorecard's table alone."""
    bins: dict[str, list] = {}
    for r in scorecard.orderBy("feature", "is_rest", "bin").collect():
        bins.setdefault(r["feature"], []).append(r)
    score = F.lit(0)
    for feature, rows in bins.items():
        points = F.array(*(F.lit(r["points"]) for r in rows))
        score = score + F.element_at(points, _bin_number(feature, [(r["lower"], r["upper"], r["levels"]) for r in rows]) + 1)
    odds = F.lit(BASE_ODDS) * F.pow(F.lit(2.0), (F.col("score") - BASE_SCORE) / DOUBLING)
    return loans.withColumn("score", score).withColumn("pd", 1 / (1 + odds))
