"""Loading jobs over the given tables: load reports, snapshots and duplicates."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from loanlens.operators import dedup
from loanlens.operators.cohort import build_cohort
from loanlens.plans.inputs import accepted, raw_loans
from loanlens.sources import loaders
from loanlens.sources.tables import TableStore

log = logging.getLogger(__name__)

# Rows read, kept and dropped as non-data lines.
NON_DATA_ROW_REPORT_SQL = """
SELECT count(*) AS n_rows_read, count(*) FILTER (WHERE loan_amnt IS NOT NULL) AS n_rows_kept,
       count(*) FILTER (WHERE loan_amnt IS NULL) AS n_rows_dropped
FROM accepted_loans
"""

# Ids on two or more data rows: rows, distinct versions and sorted statuses.
DUPLICATE_LOAN_IDS_SQL = """
WITH d AS (SELECT * FROM accepted_loans WHERE loan_amnt IS NOT NULL),
v AS (SELECT id, count(*) AS n_versions FROM (SELECT DISTINCT * FROM d) GROUP BY id),
g AS (SELECT id, count(*) AS n_rows, coalesce(list_sort(list(DISTINCT loan_status) FILTER (WHERE loan_status IS NOT NULL)),
                                     []) AS statuses
      FROM d GROUP BY id HAVING count(*) > 1)
SELECT g.id, n_rows, n_versions, statuses
FROM g JOIN v ON g.id IS NOT DISTINCT FROM v.id
ORDER BY n_rows DESC, g.id NULLS LAST
"""

RAW_OUTPUT = ["id", "member_id", "loan_amnt", "funded_amnt", "term", "int_rate", "installment", "grade",
              "sub_grade", "emp_title", "emp_length", "home_ownership", "annual_inc", "verification_status",
              "issue_d", "loan_status", "purpose", "title", "addr_state", "dti", "earliest_cr_line",
              "fico_range_low", "fico_range_high", "revol_bal", "revol_util", "last_pymnt_d"]


def shown(df: DataFrame) -> DataFrame:
    """The listed raw-loan columns of a stored table (the table keeps all of them)."""
    return df.select(*[c for c in RAW_OUTPUT if c in df.columns])


def non_data_row_report(spark: SparkSession, root: str) -> DataFrame:
    """Rows the accepted-loans load reads, keeps and drops as non-data lines."""
    return loaders.non_data_rows(accepted(spark, root))


def build_cohort_table(spark: SparkSession, root: str, store: TableStore | None = None) -> DataFrame:
    """Build and store the cohort table; return its listed columns."""
    store = store or TableStore.default(spark)
    store.save(build_cohort(accepted(spark, root)), "cohort")
    out = store.load("cohort")
    return out.select(*[c for c in RAW_OUTPUT if c in out.columns], "default_flag", "issue_date")


def latest_loan_snapshot(spark: SparkSession, root: str, store: TableStore | None = None) -> DataFrame:
    """One current row per loan id, stored as ``loans_latest``; reports collapsed rows."""
    store = store or TableStore.default(spark)
    table, obs = dedup.latest_snapshot(raw_loans(spark, root))
    versions = {"loans_latest": store.write_version(table, "loans_latest")}
    n_in, n_out = int(obs.get["n_rows_in"]), int(obs.get["n_rows_out"])
    report = spark.createDataFrame([(n_in, n_out, n_in - n_out)],
                                   "n_rows_in bigint, n_rows_out bigint, n_rows_collapsed bigint")
    versions["loans_latest_report"] = store.write_version(report, "loans_latest_report")
    store.publish(versions)
    log.info("loans_latest: %d rows in, %d out, %d collapsed", n_in, n_out, n_in - n_out)
    return shown(store.load("loans_latest"))


def duplicate_loan_ids(spark: SparkSession, root: str) -> DataFrame:
    """Loan ids on more than one raw row, and whether the copies agree."""
    return dedup.duplicate_ids(raw_loans(spark, root))
