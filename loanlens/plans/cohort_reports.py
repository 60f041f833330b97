"""Default-rate reports over the matured cohort and the raw loans."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.functions.features import band_midpoint, employment_years
from loanlens.functions.text import fold_title
from loanlens.operators import aggregates as agg
from loanlens.plans.inputs import cohort, raw_loans

# Percent rounded half up to 2 decimals, in integer arithmetic.
_PCT = "((20000 * sum(default_flag) + count(*)) // (2 * count(*))) / 100.0"

# Default rate per origination quarter.
VINTAGE_DEFAULT_RATES_SQL = f"""
SELECT CAST(date_trunc('quarter', issue_date) AS TIMESTAMP) AS vintage,
       count(*) AS n_loans, {_PCT} AS default_rate_pct
FROM cohort GROUP BY 1 ORDER BY 1
"""

# Unrounded default fraction per origination quarter.
VINTAGE_DEFAULT_CURVE_SQL = f"""
SELECT CAST(date_trunc('quarter', issue_date) AS TIMESTAMP) AS vintage,
       avg(default_flag) AS default_rate
FROM cohort GROUP BY 1 ORDER BY 1
"""

# Default rate per lender grade.
DEFAULT_RATES_BY_GRADE_SQL = f"""
SELECT grade, count(*) AS n_loans, {_PCT} AS default_rate_pct
FROM cohort GROUP BY 1 ORDER BY 1 NULLS LAST
"""

# Default rate per borrower state, largest first.
DEFAULT_RATES_BY_STATE_SQL = f"""
SELECT addr_state, count(*) AS n_loans, sum(default_flag) AS n_defaults, {_PCT} AS default_rate_pct
FROM cohort GROUP BY 1 ORDER BY n_loans DESC, addr_state NULLS LAST
"""

# Default rate per loan purpose.
DEFAULT_RATES_BY_PURPOSE_SQL = f"""
SELECT purpose, count(*) AS n_loans, sum(default_flag) AS n_defaults, {_PCT} AS default_rate_pct
FROM cohort GROUP BY 1 ORDER BY 1 NULLS LAST
"""

# Default rate per employment length in years (exact label lookup).
DEFAULT_RATES_BY_EMP_LENGTH_SQL = f"""
SELECT CAST(CASE emp_length WHEN '< 1 year' THEN 0 WHEN '1 year' THEN 1 WHEN '2 years' THEN 2
            WHEN '3 years' THEN 3 WHEN '4 years' THEN 4 WHEN '5 years' THEN 5 WHEN '6 years' THEN 6
            WHEN '7 years' THEN 7 WHEN '8 years' THEN 8 WHEN '9 years' THEN 9 WHEN '10+ years' THEN 10
            END AS INTEGER) AS emp_length_yrs,
       count(*) AS n_loans, sum(default_flag) AS n_defaults, {_PCT} AS default_rate_pct
FROM cohort GROUP BY 1 ORDER BY 1 NULLS LAST
"""

# Default rate per 20-point band of the FICO midpoint.
DEFAULT_RATES_BY_FICO_BAND_SQL = f"""
SELECT CAST(20 * floor((fico_range_low + fico_range_high) / 2 / 20) AS DOUBLE) AS band_start,
       count(*) AS n_loans, sum(default_flag) AS n_defaults, {_PCT} AS default_rate_pct
FROM cohort GROUP BY 1 ORDER BY 1 NULLS LAST
"""

# Mean interest rate and realised default fraction per sub-grade.
PRICING_BY_SUB_GRADE_SQL = f"""
SELECT sub_grade, count(*) AS n_loans, sum(default_flag) AS n_defaults,
       avg(int_rate) AS avg_int_rate, sum(default_flag) / count(*) AS default_rate
FROM cohort GROUP BY 1 ORDER BY 1 NULLS LAST
"""

# The 20 most common folded employment titles.
TOP_EMPLOYER_TITLES_SQL = f"""
WITH
keyed AS (SELECT NULLIF(lower(trim(regexp_replace(emp_title, '\\s+', ' ', 'g'))), '') AS title_key,
                 default_flag FROM cohort)
SELECT title_key, count(*) AS n_loans, sum(default_flag) AS n_defaults,
       sum(default_flag) / count(*) AS default_rate
FROM keyed WHERE title_key IS NOT NULL
GROUP BY 1 ORDER BY n_loans DESC, title_key LIMIT 20
"""

# Status mix per issue quarter and term over raw data rows.
STATUS_MIX_BY_VINTAGE_SQL = """
WITH d AS (
  SELECT CAST(date_trunc('quarter', strptime(issue_d, '%b-%Y')) AS TIMESTAMP) AS vintage,
         CAST(CASE trim(term) WHEN '36 months' THEN 36 WHEN '60 months' THEN 60 END AS INTEGER) AS term_months,
         loan_status
  FROM accepted_loans WHERE loan_amnt IS NOT NULL),
g AS (SELECT vintage, term_months, loan_status, count(*) AS n FROM d GROUP BY ALL)
SELECT vintage, term_months, loan_status, n,
       n / sum(n) OVER (PARTITION BY vintage, term_months) AS share
FROM g ORDER BY vintage NULLS LAST, term_months NULLS LAST, loan_status NULLS LAST
"""

# Raw data rows per status, largest first.
RAW_STATUS_COUNTS_SQL = """
SELECT loan_status, count(*) AS n FROM accepted_loans WHERE loan_amnt IS NOT NULL
GROUP BY 1 ORDER BY n DESC, loan_status NULLS LAST
"""

# Cohort rows and columns (every export column plus the two derived ones).
COHORT_SHAPE_SQL = f"""
SELECT count(*) AS n_rows,
       CAST((SELECT count(*) FROM (DESCRIBE SELECT * FROM cohort)) AS INTEGER) AS n_columns
FROM cohort
"""

# Sub-grade mix and default fraction per origination quarter.
SUB_GRADE_MIX_BY_VINTAGE_SQL = f"""
WITH
g AS (SELECT CAST(date_trunc('quarter', issue_date) AS TIMESTAMP) AS vintage, sub_grade,
             count(*) AS n_loans, sum(default_flag) AS n_defaults
      FROM cohort GROUP BY ALL)
SELECT vintage, sub_grade, n_loans, n_loans / sum(n_loans) OVER (PARTITION BY vintage) AS share,
       n_defaults, n_defaults / n_loans AS default_rate
FROM g ORDER BY vintage NULLS LAST, sub_grade NULLS LAST
"""

# Realised return of the matured cohort per sub-grade: repaid over funded.
REALISED_RETURN_BY_SUB_GRADE_SQL = f"""
WITH
g AS (SELECT sub_grade, count(*) AS n_loans,
             count_if(funded_amnt IS NOT NULL AND total_pymnt IS NOT NULL) AS n_priced,
             sum(CASE WHEN funded_amnt IS NOT NULL AND total_pymnt IS NOT NULL THEN funded_amnt END) AS funded_amnt,
             sum(CASE WHEN funded_amnt IS NOT NULL AND total_pymnt IS NOT NULL THEN total_pymnt END) AS total_pymnt,
             avg(int_rate) AS avg_int_rate
      FROM cohort GROUP BY 1)
SELECT sub_grade, n_loans, n_priced, funded_amnt, total_pymnt, avg_int_rate,
       total_pymnt / NULLIF(funded_amnt, 0) - 1 AS net_return,
       power(total_pymnt / NULLIF(funded_amnt, 0), 12.0 / 36) - 1 AS annual_return
FROM g ORDER BY sub_grade NULLS LAST
"""

# Loss given default of charged-off cohort loans per grade.
LOSS_GIVEN_DEFAULT_BY_GRADE_SQL = f"""
WITH
d AS (SELECT grade, funded_amnt - total_rec_prncp AS ead, recoveries - collection_recovery_fee AS rec
      FROM cohort WHERE default_flag = 1),
g AS (SELECT grade, count(*) AS n_defaults,
             count_if(ead IS NOT NULL AND rec IS NOT NULL AND ead > 0) AS n_exposed,
             sum(CASE WHEN ead IS NOT NULL AND rec IS NOT NULL AND ead > 0 THEN ead END) AS exposure,
             sum(CASE WHEN ead IS NOT NULL AND rec IS NOT NULL AND ead > 0 THEN rec END) AS net_recovery
      FROM d GROUP BY 1)
SELECT grade, n_defaults, n_exposed, exposure, net_recovery, 1 - net_recovery / NULLIF(exposure, 0) AS lgd
FROM g ORDER BY grade NULLS LAST
"""


def cohort_vintage_default_rates(spark: SparkSession, root: str) -> DataFrame:
    """Share of matured 36-month loans that defaulted, per origination quarter."""
    return agg.vintage_default_rates(cohort(spark, root))


def vintage_default_curve(spark: SparkSession, root: str) -> DataFrame:
    """Unrounded default fraction per origination quarter, for plotting."""
    return agg.vintage_default_curve(cohort(spark, root))


def cohort_default_rates_by_grade(spark: SparkSession, root: str) -> DataFrame:
    """Default rate of the cohort per lender grade."""
    return agg.default_rates_by(cohort(spark, root), "grade", with_defaults=False)


def default_rates_by_state(spark: SparkSession, root: str) -> DataFrame:
    """Default rate of the cohort per borrower state, largest state first."""
    return agg.default_rates_by(cohort(spark, root), "addr_state", order="size")


def default_rates_by_purpose(spark: SparkSession, root: str) -> DataFrame:
    """Default rate of the cohort per stated loan purpose."""
    return agg.default_rates_by(cohort(spark, root), "purpose")


def default_rates_by_emp_length(spark: SparkSession, root: str) -> DataFrame:
    """Default rate per employment length in years; unknown lengths form one group."""
    return agg.default_rates_by(cohort(spark, root), employment_years("emp_length"), "emp_length_yrs")


def default_rates_by_fico_band(spark: SparkSession, root: str) -> DataFrame:
    """Default rate per 20-point band of the FICO midpoint."""
    band = F.floor(band_midpoint() / 20).cast("double") * 20
    return agg.default_rates_by(cohort(spark, root), band, "band_start")


def pricing_by_sub_grade(spark: SparkSession, root: str) -> DataFrame:
    """Average interest rate against the realised default rate per sub-grade."""
    return (cohort(spark, root).groupBy("sub_grade")
            .agg(F.count(F.lit(1)).alias("n_loans"),
                 F.sum("default_flag").cast("bigint").alias("n_defaults"),
                 F.avg("int_rate").alias("avg_int_rate"))
            .withColumn("default_rate", F.col("n_defaults") / F.col("n_loans"))
            .orderBy(F.asc_nulls_last("sub_grade")))


def top_employer_titles(spark: SparkSession, root: str, top: int = 20) -> DataFrame:
    """The most common employment titles (case and spacing folded) and their default rates."""
    keyed = cohort(spark, root).select(fold_title("emp_title").alias("title_key"), "default_flag")
    return (keyed.where(F.col("title_key").isNotNull()).groupBy("title_key")
            .agg(F.count(F.lit(1)).alias("n_loans"),
                 F.sum("default_flag").cast("bigint").alias("n_defaults"))
            .withColumn("default_rate", F.col("n_defaults") / F.col("n_loans"))
            .orderBy(F.desc("n_loans"), "title_key").limit(top))


def status_mix_by_vintage(spark: SparkSession, root: str) -> DataFrame:
    """Status mix per issue quarter and term over all raw loans (censoring view)."""
    return agg.status_mix_by_vintage(raw_loans(spark, root))


def raw_status_counts(spark: SparkSession, root: str) -> DataFrame:
    """Raw loan rows per status, largest first."""
    return agg.status_counts(raw_loans(spark, root))


def raw_issue_date_range(spark: SparkSession, root: str) -> DataFrame:
    """Earliest and latest issue month over the raw loans."""
    return agg.issue_date_range(raw_loans(spark, root))


def cohort_shape(spark: SparkSession, root: str) -> DataFrame:
    """Row and column count of the cohort."""
    return agg.shape(cohort(spark, root))


def sub_grade_mix_by_vintage(spark: SparkSession, root: str) -> DataFrame:
    """Share and default fraction of each sub-grade per origination quarter (mix shift against risk shift)."""
    return agg.mix_by_vintage(cohort(spark, root), "sub_grade")


def realised_return_by_sub_grade(spark: SparkSession, root: str) -> DataFrame:
    """What matured loans paid back per sub-grade, next to the rate they were priced at."""
    return agg.realised_return_by(cohort(spark, root), "sub_grade")


def loss_given_default_by_grade(spark: SparkSession, root: str) -> DataFrame:
    """Share of the exposure at charge-off that was lost, per lender grade (the LGD beside the PD)."""
    return agg.loss_given_default_by(cohort(spark, root), "grade")
