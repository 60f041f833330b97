"""Checks a user runs on the cohort and the column lists.

Each returns its evidence and a ``passed`` flag on every row, so a pass is
never an empty result.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loanlens.operators.catalog import LEAKY, MODEL_A, MODEL_B_EXTRA, clean_lists
from loanlens.operators.cohort import (
    TERM, TERMINAL_STATUSES, WINDOW_END, WINDOW_START, in_window,
)


class CheckFailed(AssertionError):
    """Raised after reporting when a validation check fails."""


def check_no_leakage(feature_lists: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per model feature name: is it on the leaky list, is it in the catalog."""
    lists = clean_lists(feature_lists)
    feats = lists.where(F.col("list_name").isin(MODEL_A, MODEL_B_EXTRA)).select("column_name").distinct()
    leaky = lists.where(F.col("list_name") == LEAKY).select("column_name").distinct() \
        .withColumn("is_leaky", F.lit(True))
    known = catalog.select("column_name").distinct().withColumn("in_catalog", F.lit(True))
    rows = (feats.join(leaky, "column_name", "left").join(known, "column_name", "left")
            .select("column_name", F.coalesce("is_leaky", F.lit(False)).alias("is_leaky"),
                    F.coalesce("in_catalog", F.lit(False)).alias("in_catalog")))
    passed = _scalar(rows.agg(F.coalesce(F.bool_and(~F.col("is_leaky") & F.col("in_catalog")),
                                         F.lit(True))))
    return rows.withColumn("passed", F.lit(bool(passed))).orderBy("column_name")


def _statuses(cohort: DataFrame, expected=TERMINAL_STATUSES, col: str = "loan_status") -> DataFrame:
    """Every status that is ``expected`` or ``present``."""
    exp = cohort.sparkSession.createDataFrame([(s, True) for s in expected],
                                              T.StructType([T.StructField("loan_status", T.StringType()),
                                                            T.StructField("expected", T.BooleanType())]))
    present = cohort.select(F.col(col).alias("loan_status")).distinct().withColumn("present", F.lit(True))
    return exp.join(present, exp["loan_status"].eqNullSafe(present["loan_status"]), "full_outer").select(
        F.coalesce(exp["loan_status"], present["loan_status"]).alias("loan_status"),
        F.coalesce("expected", F.lit(False)).alias("expected"),
        F.coalesce("present", F.lit(False)).alias("present"))


def check_terminal_statuses(cohort: DataFrame, expected=TERMINAL_STATUSES,
                            col: str = "loan_status") -> DataFrame:
    """Distinct statuses must equal the expected set: no more and no fewer."""
    both = _statuses(cohort, expected, col)
    passed = _scalar(both.agg(F.bool_and(F.col("expected") == F.col("present"))))
    return both.withColumn("passed", F.lit(bool(passed))).orderBy(F.asc_nulls_last("loan_status"))


def check_issue_window(cohort: DataFrame, start: dt.date = WINDOW_START, end: dt.date = WINDOW_END,
                       col: str = "issue_date") -> DataFrame:
    """Earliest and latest issue date, compared as timestamps with the window."""
    out = cohort.agg(F.min(col).alias("min_issue_date"), F.max(col).alias("max_issue_date"))
    passed = (F.col("min_issue_date").isNotNull() & F.col("max_issue_date").isNotNull()
              & in_window(F.col("min_issue_date"), start, end) & in_window(F.col("max_issue_date"), start, end))
    return out.withColumn("passed", F.coalesce(passed, F.lit(False)))


def validation_suite(cohort: DataFrame, feature_lists: DataFrame, key: str = "id") -> DataFrame:
    """All cohort checks, one row per check: ``(check_name, passed, n_violations)``.

    ``n_violations`` counts the offending list names, extra or missing
    statuses, rows outside the window, rows with another term, or repeated
    key values. An empty cohort fails every check but ``no_leakage``. Rows are
    tested for window and term in a single pass.
    """
    lists = clean_lists(feature_lists)
    feats = lists.where(F.col("list_name").isin(MODEL_A, MODEL_B_EXTRA)).select("column_name").distinct()
    leaky = lists.where(F.col("list_name") == LEAKY).select("column_name").distinct()

    def result(name: str | Column, df: DataFrame, n_rows=None) -> DataFrame:
        n = F.coalesce(F.col("n"), F.lit(0)).cast("long")
        ok = n == 0
        if n_rows is not None:
            ok = ok & (F.coalesce(F.col(n_rows), F.lit(0)) > 0)
        return df.select((F.lit(name) if isinstance(name, str) else name).alias("check_name"), ok.alias("passed"), n.alias("n_violations"))

    leak = feats.join(leaky, "column_name", "left_semi").agg(F.count(F.lit(1)).alias("n"))
    status = _statuses(cohort).agg(F.sum((F.col("expected") != F.col("present")).cast("long")).alias("n"))
    outside = lambda fits: F.count_if(~F.coalesce(fits, F.lit(False)))
    rows = cohort.agg(F.count(F.lit(1)).alias("rows"), outside(in_window(F.col("issue_date"))).alias("issue_window"),
                      outside(F.trim(F.col("term")) == TERM).alias("term"))
    of_rows = rows.select("rows", F.explode(F.create_map(*(x for c in ("issue_window", "term") for x in (F.lit(c), F.col(c)))))
                          .alias("check_name", "n"))
    repeats = (cohort.groupBy(key).agg(F.count(F.lit(1)).alias("c"))
               .agg(F.sum("c").alias("rows"), F.count_if(F.col("c") > 1).alias("n")))
    return (result("no_leakage", leak)
            .unionByName(result("terminal_statuses", status))
            .unionByName(result(F.col("check_name"), of_rows, "rows"))
            .unionByName(result("unique_id", repeats, "rows")))


def _scalar(df: DataFrame):
    return df.first()[0]


def require_all_passed(report: DataFrame, reported_only: tuple[str, ...] = ()) -> DataFrame:
    """Raise :class:`CheckFailed` naming every failed check; else return the report.

    The checks of ``reported_only`` may fail without stopping the job.
    """
    failed = [r["check_name"] for r in report.where(~F.col("passed")).collect()
              if r["check_name"] not in reported_only]
    if failed:
        raise CheckFailed(f"cohort checks failed: {failed}")
    return report
