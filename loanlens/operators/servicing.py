"""Reports on loans as they are serviced: control totals, default timing and the open book."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanlens.functions.dates import try_parse_month
from loanlens.functions.numeric import nan_to_null
from loanlens.operators.cohort import TERM, filter_term

# A summary line of the export states the funded total of one policy code.
SUMMARY_LINE = r"(?i)^\s*total amount funded in policy code ([0-9]+): ([0-9]+)\s*$"
OPEN_STATUSES = ("Current", "In Grace Period", "Late (16-30 days)", "Late (31-120 days)", "Default")


def control_totals(rows: DataFrame) -> DataFrame:
    """Funded totals that the summary lines state against those of the loans, per policy code.

    Repeated lines and repeated loans count each time, so a loan that was lost or loaded twice shows
    as a difference. A line states whole dollars, so each may be off by one. Rows that are neither a
    loan nor such a line are left out; loans without a policy code are a group of their own.
    """
    loan = F.col("loan_amnt").isNotNull()
    line = ~loan & F.coalesce(F.col("id").rlike(SUMMARY_LINE), F.lit(False))
    # Decimals add up to the same sum in any order.
    funded = F.coalesce(nan_to_null(F.col("funded_amnt").cast("double")), F.lit(0.0)).cast("decimal(28,6)")
    stated = F.regexp_extract("id", SUMMARY_LINE, 2)
    found = rows.where(loan | line).select(
        F.when(loan, F.col("policy_code").cast("double"))
        .otherwise(F.regexp_extract("id", SUMMARY_LINE, 1).try_cast("double")).alias("policy_code"),
        loan.alias("loan"), F.when(loan, funded).alias("funded"),
        F.when(~loan, stated.try_cast("decimal(28,0)")).alias("stated"))
    total = lambda c: F.coalesce(F.sum(c).cast("double"), F.lit(0.0))
    sums = found.groupBy("policy_code").agg(
        F.count_if(~F.col("loan")).alias("n_lines"), total("stated").alias("stated_total"),
        F.count_if("loan").alias("n_loans"), total("funded").alias("loaded_total"))
    difference = F.col("loaded_total") - F.col("stated_total")
    return (sums.withColumn("difference", difference)
            .withColumn("reconciled", F.abs("difference") <= F.col("n_lines"))
            .orderBy(F.asc_nulls_last("policy_code")))


def default_incidence(loans: DataFrame, term: str = TERM) -> DataFrame:
    """Cumulative share of loans defaulted by months since issue, per issue year.

    ``loans`` has one row per loan. A loan is followed from its issue to its last payment (no months
    if that is unknown or earlier) and then has defaulted, was repaid or is still open. An open loan
    only leaves the loans at risk, as its outcome isn't known yet; a repaid one can't default any more.
    Loans whose issue month can't be read are left out.
    """
    issued, paid = try_parse_month("issue_d"), try_parse_month("last_pymnt_d")
    followed = (F.year(paid) - F.year(issued)) * 12 + F.month(paid) - F.month(issued)
    status = F.col("loan_status")
    counts = (filter_term(loans, term).where(issued.isNotNull())
              .groupBy(F.year(issued).alias("issue_year"),
                       F.greatest(F.coalesce(followed, F.lit(0)), F.lit(0)).alias("month_on_book"))
              .agg(F.count(F.lit(1)).alias("n"), F.count_if(status.endswith("Charged Off")).alias("defaults"),
                   F.count_if(status.endswith("Fully Paid")).alias("repaid")))
    months = counts.groupBy("issue_year").agg(F.max("month_on_book").alias("last")).select(
        "issue_year", F.explode(F.sequence(F.lit(0), F.col("last"))).alias("month_on_book"))
    count = lambda c: F.coalesce(F.col(c), F.lit(0)).cast("long")
    # From here on there is one row per year and month.
    year = Window.partitionBy("issue_year").orderBy("month_on_book")
    at_risk = (months.join(counts, ["issue_year", "month_on_book"], "left")
               .select("issue_year", "month_on_book",
                       F.sum(count("n")).over(year.rowsBetween(0, Window.unboundedFollowing)).alias("n_at_risk"),
                       count("defaults").alias("n_defaults"), count("repaid").alias("n_repaid")))
    stays = 1 - (F.col("n_defaults") + F.col("n_repaid")) / F.col("n_at_risk")
    before = F.coalesce(F.product(stays).over(year.rowsBetween(Window.unboundedPreceding, -1)), F.lit(1.0))
    return (at_risk.withColumn("now", before * F.col("n_defaults") / F.col("n_at_risk"))
            .withColumn("cumulative_default", F.sum("now").over(year.rowsBetween(Window.unboundedPreceding, 0)))
            .drop("now").orderBy("issue_year", "month_on_book"))


def open_loans(loans: DataFrame, term: str = TERM) -> DataFrame:
    """The loans of this term whose outcome is still open, late ones included."""
    return filter_term(loans, term).where(F.col("loan_status").isin(*OPEN_STATUSES))
