"""Profiles of the raw loans and the cohort: shapes, missingness, distributions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.functions.text import fold_title
from loanlens.operators import profile as P
from loanlens.operators.correlation import pairwise_correlations
from loanlens.operators.ranking import exact_quantiles
from loanlens.plans.inputs import catalog, cohort, raw_loans, with_bureau_attributes


HISTOGRAM_COLUMNS = ["loan_amnt", "dti", "revol_util", "fico_range_low"]

# The 40 cohort columns with the highest NULL share.
COHORT_MISSINGNESS_TOP40_SQL = f"""
WITH
m AS (SELECT avg(CASE WHEN COLUMNS(*) IS NULL THEN 1.0 ELSE 0.0 END) FROM cohort)
SELECT column_name, CAST(missing_share AS DOUBLE) AS missing_share
FROM (UNPIVOT m ON COLUMNS(*) INTO NAME column_name VALUE missing_share)
ORDER BY missing_share DESC, column_name LIMIT 40
"""

# Whether the loan id identifies cohort rows uniquely.
LOAN_ID_UNIQUENESS_SQL = f"""
WITH k AS (SELECT id, count(*) AS c FROM cohort GROUP BY id)
SELECT CAST(coalesce(sum(c), 0) AS BIGINT) AS n_rows, count(*) AS n_distinct_ids,
       count(*) FILTER (WHERE c > 1) AS n_repeated_ids, count(*) FILTER (WHERE c > 1) = 0 AS is_unique
FROM k
"""

# Cohort rows with utilisation strictly above 120.
REVOL_UTIL_ABOVE_120_SQL = f"""
SELECT count(*) FILTER (WHERE revol_util > 120) AS n_above FROM cohort
"""

# The ten highest incomes of the cohort, ties by id.
TOP_INCOMES_SQL = f"""
SELECT id, annual_inc, emp_title, loan_amnt, grade FROM cohort
ORDER BY annual_inc DESC NULLS LAST, id LIMIT 10
"""

# The ten most frequent cohort states.
TOP_STATES_SQL = f"""
SELECT addr_state, count(*) AS n FROM cohort WHERE addr_state IS NOT NULL
GROUP BY 1 ORDER BY n DESC, addr_state LIMIT 10
"""

# Cohort income: moments, extremes and interpolated upper percentiles.
ANNUAL_INC_DESCRIBE_SQL = f"""
SELECT count(annual_inc) AS count, avg(annual_inc) AS mean, stddev_samp(annual_inc) AS std,
       min(annual_inc) AS min, quantile_cont(annual_inc, 0.5) AS p50, quantile_cont(annual_inc, 0.9) AS p90,
       quantile_cont(annual_inc, 0.99) AS p99, quantile_cont(annual_inc, 0.999) AS p999,
       max(annual_inc) AS max
FROM cohort
"""

# Cohort utilisation: moments, extremes and extreme upper percentiles.
REVOL_UTIL_DESCRIBE_SQL = f"""
SELECT count(revol_util) AS count, avg(revol_util) AS mean, stddev_samp(revol_util) AS std,
       min(revol_util) AS min, quantile_cont(revol_util, 0.5) AS p50, quantile_cont(revol_util, 0.99) AS p99,
       quantile_cont(revol_util, 0.999) AS p999, quantile_cont(revol_util, 0.9999) AS p9999,
       max(revol_util) AS max
FROM cohort
"""

# Fifty equal-width bins per column over its own range, empty bins kept.
_HISTOGRAM_SQL = """
WITH long AS (
  SELECT 'loan_amnt' AS column_name, loan_amnt AS v FROM cohort UNION ALL
  SELECT 'dti', dti FROM cohort UNION ALL
  SELECT 'revol_util', revol_util FROM cohort UNION ALL
  SELECT 'fico_range_low', fico_range_low FROM cohort),
vals AS (SELECT * FROM long WHERE v IS NOT NULL {extra}),
r0 AS (SELECT column_name, min(v) AS lo0, max(v) AS hi0 FROM vals GROUP BY 1),
r AS (SELECT column_name,
             CASE WHEN lo0 = hi0 THEN lo0 - 0.5 ELSE lo0 END AS lo,
             CASE WHEN lo0 = hi0 THEN hi0 + 0.5 ELSE hi0 END AS hi FROM r0),
w AS (SELECT column_name, lo, (hi - lo) / 50 AS w FROM r),
b AS (SELECT w.column_name, CAST(least(50, 1 + floor((v - lo) / w)) AS INTEGER) AS bin
      FROM vals JOIN w USING (column_name)),
c AS (SELECT column_name, bin, count(*) AS n FROM b GROUP BY 1, 2),
grid AS (SELECT column_name, lo, w, CAST(bin AS INTEGER) AS bin FROM w, range(1, 51) t(bin))
SELECT g.column_name, g.bin, g.lo + (g.bin - 1) * g.w AS lower, g.lo + g.bin * g.w AS upper,
       coalesce(c.n, 0) AS n
FROM grid g LEFT JOIN c USING (column_name, bin)
ORDER BY 1, 2
"""
COHORT_HISTOGRAMS_SQL = _HISTOGRAM_SQL.format(extra="")
REVOL_UTIL_HISTOGRAM_TO_120_SQL = _HISTOGRAM_SQL.format(
    extra="AND column_name = 'revol_util' AND v <= 120")


def column_summary(spark: SparkSession, root: str) -> DataFrame:
    """Exact profile of every raw loan column."""
    return P.column_summary(raw_loans(spark, root), exact=True)


def approx_column_summary(spark: SparkSession, root: str) -> DataFrame:
    """Fast profile of every raw loan column with sketched distinct counts and quartiles."""
    return P.column_summary(raw_loans(spark, root), exact=False)


def cohort_missingness_top40(spark: SparkSession, root: str) -> DataFrame:
    """The 40 cohort columns with the highest share of NULLs."""
    return P.missingness(cohort(spark, root), 40)


def string_cardinality_top15(spark: SparkSession, root: str) -> DataFrame:
    """The 15 text columns of the cohort with the most distinct values."""
    return P.string_cardinality(cohort(spark, root), 15)


def annual_inc_describe(spark: SparkSession, root: str) -> DataFrame:
    """Cohort income: count, moments, extremes and upper percentiles."""
    return P.describe(cohort(spark, root), "annual_inc",
                      {"p50": 0.5, "p90": 0.9, "p99": 0.99, "p999": 0.999})


def revol_util_describe(spark: SparkSession, root: str) -> DataFrame:
    """Cohort revolving utilisation with its extreme upper percentiles."""
    return P.describe(cohort(spark, root), "revol_util",
                      {"p50": 0.5, "p99": 0.99, "p999": 0.999, "p9999": 0.9999})


def cohort_histograms(spark: SparkSession, root: str) -> DataFrame:
    """Fifty equal-width bins for amount, debt-to-income, utilisation and FICO low bound."""
    return P.histogram(cohort(spark, root), HISTOGRAM_COLUMNS, 50)


def revol_util_histogram_to_120(spark: SparkSession, root: str) -> DataFrame:
    """Fifty-bin histogram of utilisation after dropping values above 120."""
    return P.histogram(cohort(spark, root), ["revol_util"], 50, at_most=120.0)


def loan_id_uniqueness(spark: SparkSession, root: str) -> DataFrame:
    """Whether the loan id identifies cohort rows uniquely."""
    return P.key_uniqueness(cohort(spark, root), "id")


def revol_util_above_120(spark: SparkSession, root: str) -> DataFrame:
    """Cohort rows with utilisation strictly above 120."""
    return P.count_above(cohort(spark, root), "revol_util", 120.0)


def top_incomes(spark: SparkSession, root: str) -> DataFrame:
    """The ten cohort loans with the highest reported income."""
    return P.top_rows(cohort(spark, root), "annual_inc",
                      ["id", "annual_inc", "emp_title", "loan_amnt", "grade"], 10, "id")


def top_states(spark: SparkSession, root: str) -> DataFrame:
    """The ten most frequent borrower states in the cohort."""
    return P.top_counts(cohort(spark, root), "addr_state", 10)


def approx_income_quantiles_by_grade(spark: SparkSession, root: str) -> DataFrame:
    """Approximate income deciles per grade over the raw loans (one sketch per grade)."""
    inc = F.col("annual_inc")
    return (raw_loans(spark, root).where(inc.isNotNull()).groupBy("grade")
            .agg(F.count(inc).alias("n"),
                 F.percentile_approx(inc, [0.1, 0.5, 0.9], 10000).alias("q"))
            .select("grade", "n", F.col("q")[0].alias("p10"), F.col("q")[1].alias("p50"),
                    F.col("q")[2].alias("p90"))
            .orderBy(F.asc_nulls_last("grade")))


def approx_distinct_titles_by_state(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct folded employment titles per borrower state."""
    return (raw_loans(spark, root).groupBy("addr_state")
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.approx_count_distinct(fold_title("emp_title"), 0.01).alias("approx_titles"))
            .orderBy(F.asc_nulls_last("addr_state")))


def exact_income_deciles_by_grade(spark: SparkSession, root: str) -> DataFrame:
    """Exact interpolated income deciles per grade (reference for the sketched version)."""
    return (exact_quantiles(raw_loans(spark, root), "annual_inc", [0.1, 0.5, 0.9], "grade",
                            ["p10", "p50", "p90"]).drop("n_distinct").orderBy(F.asc_nulls_last("grade")))


def feature_collinearity(spark: SparkSession, root: str) -> DataFrame:
    """Correlation of every two numeric columns known at origination, over the cohort and its bureau records.

    Pairs near 1 or -1 repeat each other, so a model needs only one of them.
    """
    numbers = catalog(spark, root).where("classification = 'Origination-time' AND data_type = 'DOUBLE'")
    loans = with_bureau_attributes(spark, root, cohort(spark, root))
    columns = [r[0] for r in numbers.select("column_name").distinct().collect() if r[0] in loans.columns]
    return pairwise_correlations(loans.select(*columns).checkpoint(), columns)
