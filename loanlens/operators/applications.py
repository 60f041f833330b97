"""Reports on rejected applications and on accepted versus rejected volume."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanlens.functions.dates import month_start, parse_iso_date, try_parse_month
from loanlens.functions.text import fold_title_underscores
from loanlens.operators.ranking import exact_quantiles


def dated(rejected: DataFrame, col: str = "application_date") -> DataFrame:
    """Rejected rows with a readable ``YYYY-MM-DD`` date, as ``app_date``."""
    return rejected.withColumn("app_date", parse_iso_date(col)).where(F.col("app_date").isNotNull())


def monthly_volume(rejected: DataFrame) -> DataFrame:
    """Applications, mean requested amount and zero-amount requests per month."""
    amt = F.col("amount_requested")
    return (dated(rejected).groupBy(month_start("app_date").alias("month"))
            .agg(F.count(F.lit(1)).alias("n_applications"), F.avg(amt).alias("avg_amount_requested"),
                 F.count_if(amt == 0).alias("n_zero_amount"))
            .orderBy("month"))


def parse_dti_pct(c) -> F.Column:
    """``'24.05%'`` to 24.05: trim, drop one trailing ``%``, read as a decimal number (NULL if not)."""
    text = F.trim(F.regexp_replace(F.trim(c), "%$", ""))
    return F.when(text.rlike(r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"), text.try_cast("double"))


def dti_profile_by_year(rejected: DataFrame) -> DataFrame:
    """Per application year: rows, unreadable and negative DTI, median of non-negative DTI."""
    base = dated(rejected).select(F.year("app_date").alias("year"),
                                  parse_dti_pct(F.col("dti_pct")).alias("dti"))
    counts = base.groupBy("year").agg(F.count(F.lit(1)).alias("n"),
                                      F.count_if(F.col("dti").isNull()).alias("n_unparsed"),
                                      F.count_if(F.col("dti") < 0).alias("n_negative"))
    med = (exact_quantiles(base.where(F.col("dti") >= 0), "dti", [0.5], "year", ["median_dti"])
           .drop("n", "n_distinct"))
    return counts.join(med, "year", "left").orderBy("year")


def risk_score_by_year(rejected: DataFrame) -> DataFrame:
    """Per application year: rows, missing risk scores and their mean."""
    score = F.col("risk_score")
    return (dated(rejected).groupBy(F.year("app_date").alias("year"))
            .agg(F.count(F.lit(1)).alias("n"), F.count_if(score.isNull()).alias("n_missing_score"),
                 F.avg(score).alias("avg_risk_score"))
            .orderBy("year"))


def top_titles(rejected: DataFrame, top: int = 20) -> DataFrame:
    """The most common loan titles after folding case, spaces and underscores."""
    return (rejected.select(fold_title_underscores("loan_title").alias("title_key"), "amount_requested")
            .where(F.col("title_key").isNotNull()).groupBy("title_key")
            .agg(F.count(F.lit(1)).alias("n"), F.avg("amount_requested").alias("avg_amount_requested"))
            .orderBy(F.desc("n"), "title_key").limit(top))


def acceptance_by_month(loans: DataFrame, rejected: DataFrame) -> DataFrame:
    """Accepted share of applications per month (issue month against application month).

    Both sides are aggregated to one row per month before they meet, so the
    join is between two month-level tables.
    """
    acc = (loans.select(try_parse_month("issue_d").alias("month")).where(F.col("month").isNotNull())
           .groupBy("month").agg(F.count(F.lit(1)).alias("n_accepted")))
    rej = (dated(rejected).groupBy(month_start("app_date").alias("month"))
           .agg(F.count(F.lit(1)).alias("n_rejected")))
    return _share(acc.join(rej, "month", "full_outer"), "month")


def acceptance_by_state(loans: DataFrame, rejected: DataFrame) -> DataFrame:
    """Accepted share of applications per borrower state (NULL its own group)."""
    acc = loans.groupBy(F.struct("addr_state").alias("k")).agg(F.count(F.lit(1)).alias("n_accepted"))
    rej = rejected.groupBy(F.struct("addr_state").alias("k")).agg(F.count(F.lit(1)).alias("n_rejected"))
    both = acc.join(rej, "k", "full_outer").select(F.col("k.addr_state").alias("addr_state"),
                                                   "n_accepted", "n_rejected")
    return _share(both, "addr_state")


def _share(both: DataFrame, key: str) -> DataFrame:
    a = F.coalesce("n_accepted", F.lit(0)).cast("long")
    r = F.coalesce("n_rejected", F.lit(0)).cast("long")
    return (both.select(key, a.alias("n_accepted"), r.alias("n_rejected"))
            .withColumn("accept_share", F.col("n_accepted") / (F.col("n_accepted") + F.col("n_rejected")))
            .orderBy(F.asc_nulls_last(key)))
