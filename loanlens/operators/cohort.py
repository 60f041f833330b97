"""Building the labelled cohort of matured loans.

A loan's outcome is known only once it has reached a terminal status. The
cohort keeps 36-month loans issued far enough before the export snapshot to
have matured (2012-01-01 to 2015-09-30), and only those that finished as
``Fully Paid`` or ``Charged Off``; a loan that is still open is dropped, never
labelled good. Every step is a filter or a projection, so the cohort is built
in the scan stage with no shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanlens.functions.dates import parse_month

TERM = "36 months"
TERMINAL_STATUSES = ("Fully Paid", "Charged Off")
DEFAULT_STATUS = "Charged Off"
WINDOW_START = dt.date(2012, 1, 1)
WINDOW_END = dt.date(2015, 9, 30)


def data_rows(df: DataFrame, required: str = "loan_amnt") -> DataFrame:
    """Drop export summary and blank lines: rows whose required column is NULL."""
    return df.where(F.col(required).isNotNull())


def filter_term(df: DataFrame, term: str = TERM, col: str = "term") -> DataFrame:
    """Keep rows whose term equals ``term`` after trimming spaces; NULL drops."""
    return df.where(F.trim(F.col(col)) == F.lit(term))


def window_end_exclusive(end: dt.date) -> dt.datetime:
    return dt.datetime.combine(end + dt.timedelta(days=1), dt.time())


def in_window(ts: Column, start: dt.date = WINDOW_START, end: dt.date = WINDOW_END) -> Column:
    """``ts`` lies from ``start`` (midnight) to the end of day ``end``."""
    lo = F.lit(dt.datetime.combine(start, dt.time())).cast("timestamp_ntz")
    hi = F.lit(window_end_exclusive(end)).cast("timestamp_ntz")
    return (ts >= lo) & (ts < hi)


def label_default(status: Column, bad: str = DEFAULT_STATUS) -> Column:
    """1 for the bad status, else 0 (NULL included), as an int."""
    return F.when(status == F.lit(bad), 1).otherwise(0).cast("int")


def build_cohort(df: DataFrame, term: str = TERM, statuses=TERMINAL_STATUSES,
                 start: dt.date = WINDOW_START, end: dt.date = WINDOW_END,
                 required: str = "loan_amnt") -> DataFrame:
    """The labelled cohort: every input column, then ``default_flag`` and ``issue_date``.

    Repeated rows stay (deduplication is a separate, explicit step). A month
    that can't be read fails the job on any data row: the month is looked at
    first, in one condition that the scan can't take apart.
    """
    matured = F.when(in_window(parse_month("issue_d"), start, end),
                     (F.trim("term") == F.lit(term)) & F.col("loan_status").isin(*statuses)).otherwise(False)
    return data_rows(df, required).where(matured).select(
        *df.columns, label_default(F.col("loan_status")).alias("default_flag"),
        parse_month("issue_d").alias("issue_date"))
