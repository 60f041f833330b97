"""Rejected-application reports and acceptance ratios."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loanlens.operators import applications as A
from loanlens.plans.inputs import raw_loans, rejected

_DATED = """dated AS (SELECT *, CAST(try_strptime(application_date, '%Y-%m-%d') AS DATE) AS d
                      FROM rejected_applications)"""

# Monthly rejected applications and mean requested amount.
REJECTED_MONTHLY_VOLUME_SQL = f"""
WITH {_DATED}
SELECT CAST(date_trunc('month', d) AS DATE) AS month, count(*) AS n_applications,
       avg(amount_requested) AS avg_amount_requested,
       count(*) FILTER (WHERE amount_requested = 0) AS n_zero_amount
FROM dated WHERE d IS NOT NULL GROUP BY 1 ORDER BY 1
"""

# Yearly rejected risk-score coverage and mean.
REJECTED_RISK_SCORE_BY_YEAR_SQL = f"""
WITH {_DATED}
SELECT CAST(year(d) AS INTEGER) AS year, count(*) AS n, count(*) FILTER (WHERE risk_score IS NULL) AS n_missing_score,
       avg(risk_score) AS avg_risk_score
FROM dated WHERE d IS NOT NULL GROUP BY 1 ORDER BY 1
"""

# Yearly profile of the parsed debt-to-income text.
REJECTED_DTI_PROFILE_SQL = f"""
WITH {_DATED},
p AS (SELECT CAST(year(d) AS INTEGER) AS year,
             TRY_CAST(trim(regexp_replace(trim(dti_pct), '%$', '')) AS DOUBLE) AS dti
      FROM dated WHERE d IS NOT NULL)
SELECT year, count(*) AS n, count(*) FILTER (WHERE dti IS NULL) AS n_unparsed,
       count(*) FILTER (WHERE dti < 0) AS n_negative,
       quantile_cont(dti, 0.5) FILTER (WHERE dti >= 0) AS median_dti
FROM p GROUP BY 1 ORDER BY 1
"""

# The 20 most common folded rejected loan titles.
TOP_REJECTED_LOAN_TITLES_SQL = """
WITH k AS (SELECT NULLIF(lower(trim(regexp_replace(replace(loan_title, '_', ' '), '\\s+', ' ', 'g'))), '')
                  AS title_key, amount_requested FROM rejected_applications)
SELECT title_key, count(*) AS n, avg(amount_requested) AS avg_amount_requested
FROM k WHERE title_key IS NOT NULL GROUP BY 1 ORDER BY n DESC, title_key LIMIT 20
"""

# Accepted share of applications per month.
ACCEPTANCE_RATIO_BY_MONTH_SQL = f"""
WITH {_DATED},
a AS (SELECT CAST(strptime(issue_d, '%b-%Y') AS DATE) AS month, count(*) AS n_accepted
      FROM accepted_loans WHERE loan_amnt IS NOT NULL AND issue_d IS NOT NULL GROUP BY 1),
r AS (SELECT CAST(date_trunc('month', d) AS DATE) AS month, count(*) AS n_rejected
      FROM dated WHERE d IS NOT NULL GROUP BY 1)
SELECT month, coalesce(n_accepted, 0) AS n_accepted, coalesce(n_rejected, 0) AS n_rejected,
       coalesce(n_accepted, 0) / (coalesce(n_accepted, 0) + coalesce(n_rejected, 0)) AS accept_share
FROM a FULL OUTER JOIN r USING (month) ORDER BY month
"""

# Accepted share of applications per borrower state.
ACCEPTANCE_RATIO_BY_STATE_SQL = """
WITH a AS (SELECT addr_state, count(*) AS n_accepted FROM accepted_loans
           WHERE loan_amnt IS NOT NULL GROUP BY 1),
r AS (SELECT addr_state, count(*) AS n_rejected FROM rejected_applications GROUP BY 1)
SELECT coalesce(a.addr_state, r.addr_state) AS addr_state, coalesce(n_accepted, 0) AS n_accepted,
       coalesce(n_rejected, 0) AS n_rejected,
       coalesce(n_accepted, 0) / (coalesce(n_accepted, 0) + coalesce(n_rejected, 0)) AS accept_share
FROM a FULL OUTER JOIN r ON a.addr_state IS NOT DISTINCT FROM r.addr_state
ORDER BY 1 NULLS LAST
"""


def rejected_monthly_volume(spark: SparkSession, root: str) -> DataFrame:
    """Monthly count and mean requested amount of rejected applications."""
    return A.monthly_volume(rejected(spark, root))


def rejected_dti_profile(spark: SparkSession, root: str) -> DataFrame:
    """Yearly profile of rejected applicants' debt-to-income text."""
    return A.dti_profile_by_year(rejected(spark, root))


def rejected_risk_score_by_year(spark: SparkSession, root: str) -> DataFrame:
    """Yearly count, missing share and mean of rejected applicants' risk scores."""
    return A.risk_score_by_year(rejected(spark, root))


def top_rejected_loan_titles(spark: SparkSession, root: str) -> DataFrame:
    """The 20 most common rejected loan titles, folded."""
    return A.top_titles(rejected(spark, root), 20)


def acceptance_ratio_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Accepted share of applications per month."""
    return A.acceptance_by_month(raw_loans(spark, root), rejected(spark, root))


def acceptance_ratio_by_state(spark: SparkSession, root: str) -> DataFrame:
    """Accepted share of applications per borrower state."""
    return A.acceptance_by_state(raw_loans(spark, root), rejected(spark, root))
