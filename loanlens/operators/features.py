"""Feature derivation, winsorisation caps and state grouping.

Derivation is stateless: one projection appending seven columns. Caps and
state levels are fitted state and are fitted on training rows only; what
reaches the driver is a handful of numbers and at most ``top_n`` state codes.
Applying them is again a single projection, so none of these steps shuffles
the row-level data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loanlens.functions.features import (
    band_midpoint, credit_history_years, employment_years, installment_burden,
    loan_to_income, missing_indicator, revol_bal_to_income,
)
from loanlens.operators.ranking import exact_quantiles

DERIVED_COLUMNS = ["emp_length_yrs", "emp_length_missing", "fico_mid", "loan_to_income",
                   "installment_burden", "revol_bal_to_income", "credit_hist_yrs"]

# Income is capped at these training quantiles; utilisation at a fixed range.
INCOME_QUANTILES = (0.005, 0.995)
REVOL_UTIL_BOUNDS = (0.0, 120.0)

CAPS_SCHEMA = T.StructType([
    T.StructField("column_name", T.StringType(), False),
    T.StructField("lower", T.DoubleType(), True),
    T.StructField("upper", T.DoubleType(), True),
])


def derived_feature_columns() -> dict[str, Column]:
    """The seven derived features, in order, as expressions over cohort columns."""
    years = employment_years("emp_length")
    return {
        "emp_length_yrs": years,
        "emp_length_missing": missing_indicator(years),
        "fico_mid": band_midpoint("fico_range_low", "fico_range_high"),
        "loan_to_income": loan_to_income("loan_amnt", "annual_inc"),
        "installment_burden": installment_burden("installment", "annual_inc"),
        "revol_bal_to_income": revol_bal_to_income("revol_bal", "annual_inc"),
        "credit_hist_yrs": credit_history_years("issue_date", "earliest_cr_line"),
    }


def engineer_features(df: DataFrame) -> DataFrame:
    """Append the derived features to every row; all rows and columns are kept."""
    return df.withColumns(derived_feature_columns())


def fit_caps(train: DataFrame, income: str = "annual_inc", util: str = "revol_util",
             quantiles=INCOME_QUANTILES, util_bounds=REVOL_UTIL_BOUNDS) -> DataFrame:
    """Winsorisation bounds from training rows: ``(column_name, lower, upper)``.

    Income bounds are exact, linearly interpolated quantiles (NULL ignored,
    zeros count); utilisation gets fixed bounds. Two rows, lower <= upper.
    """
    q = exact_quantiles(train, income, list(quantiles), names=["lower", "upper"])
    spark = train.sparkSession
    fixed = spark.createDataFrame([(util, float(util_bounds[0]), float(util_bounds[1]))], CAPS_SCHEMA)
    fitted = q.select(F.lit(income).alias("column_name"),
                      F.least("lower", "upper").alias("lower"), F.greatest("lower", "upper").alias("upper"))
    empty = spark.createDataFrame([(income, None, None)], CAPS_SCHEMA)
    # An empty training set leaves the income column unbounded.
    income_row = fitted.unionByName(empty).groupBy("column_name").agg(
        F.max("lower").alias("lower"), F.max("upper").alias("upper"))
    return income_row.unionByName(fixed)


def collect_caps(caps: DataFrame) -> dict[str, tuple]:
    """The fitted bounds as ``{column: (lower, upper)}`` (a few numbers)."""
    return {r["column_name"]: (r["lower"], r["upper"]) for r in caps.collect()}


def clip(c: Column, lower, upper) -> Column:
    """Clip to ``[lower, upper]``; NULL stays NULL; a missing bound means no limit.

    Bounds given in reverse order are reordered.
    """
    if lower is not None and upper is not None and lower > upper:
        lower, upper = upper, lower
    out = c
    if upper is not None:
        out = F.when(c > F.lit(float(upper)), F.lit(float(upper))).otherwise(out)
    if lower is not None:
        out = F.when(c < F.lit(float(lower)), F.lit(float(lower))).otherwise(out)
    return out


def apply_caps(df: DataFrame, caps: dict) -> DataFrame:
    """Replace each capped column with its clipped value (one projection)."""
    return df.withColumns({name: clip(F.col(name), lo, hi) for name, (lo, hi) in caps.items()})


def top_categories(df: DataFrame, col: str = "addr_state", top_n: int = 10) -> list:
    """The ``top_n`` most frequent non-null values, ties by value (fitted levels)."""
    rows = (df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("n"))
            .orderBy(F.desc("n"), F.asc(col)).limit(top_n).collect())
    return [r[0] for r in rows]


def group_rare(c: Column, keep, other: str = "Other") -> Column:
    """Values outside ``keep`` -- NULL included -- become ``other``."""
    if not keep:
        return F.lit(other)
    return F.when(c.isin(*keep), c).otherwise(F.lit(other))


def state_groups(df: DataFrame, levels=None, col: str = "addr_state", top_n: int = 10,
                 group_col: str = "state_group") -> DataFrame:
    """Add ``state_group``: the state if among the fitted top states, else ``Other``."""
    if levels is None:
        levels = top_categories(df, col, top_n)
    return df.withColumn(group_col, group_rare(F.col(col), levels))


def one_hot(df: DataFrame, col: str, prefix: str, levels=None) -> DataFrame:
    """Replace ``col`` with one boolean ``<prefix>_<value>`` column per level, sorted.

    Without ``levels`` the observed values are used. The result is as wide as there are levels, so a
    column with many should be grouped first, as :func:`encode_state` does.
    """
    if levels is None:
        levels = [r[0] for r in df.select(col).where(F.col(col).isNotNull()).distinct().collect()]
    levels = sorted(levels)
    return df.withColumns({f"{prefix}_{v}": F.col(col).eqNullSafe(F.lit(v)) for v in levels}).drop(col)


def encode_state(df: DataFrame, top_n: int = 10, levels=None, col: str = "addr_state") -> DataFrame:
    """Group states into the top ``top_n`` plus ``Other`` and one-hot encode the group.

    ``levels`` lets test rows reuse the states fitted on training rows. Only
    groups that occur get a column, so ``state_Other`` appears only if some
    row falls in it; exactly one column is true per row.
    """
    if levels is None:
        levels = top_categories(df, col, top_n)
    grouped = state_groups(df, levels, col)
    present = [r[0] for r in grouped.select("state_group").distinct().collect()]
    return one_hot(grouped, "state_group", "state", present)
