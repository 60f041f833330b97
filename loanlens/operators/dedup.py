"""Repeated loan rows: reporting them and collapsing them to one row per loan.

Export files are re-issued, so a loan can appear as identical copies or as
a later copy with a new status. Both operators group by the loan id. The report
counts hashes of rows. For the snapshot each loan's rows meet in one place after
one shuffle. There it sorts rows by id once and keeps the best one of each run,
so no group is ever buffered.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from loanlens.functions.dates import try_parse_month
from loanlens.operators.cohort import TERMINAL_STATUSES


def duplicate_ids(loans: DataFrame, key: str = "id", status: str = "loan_status") -> DataFrame:
    """Ids carried by two or more rows: row count, distinct versions, sorted statuses."""
    # Rows are told apart by 128 bits of hash, so that no whole row is shuffled. A hash skips nulls, hence the marks.
    values = [F.col(f"`{c}`") for c in loans.columns]
    marked = [*values, *(v.isNull() for v in values)]
    versions = (loans.select(key, status, F.xxhash64(*marked).alias("_h1"), F.xxhash64(F.lit(1), *marked).alias("_h2"))
                .groupBy(key, status, "_h1", "_h2").agg(F.count(F.lit(1)).alias("_n")))
    return (versions.groupBy(key)
            .agg(F.sum("_n").alias("n_rows"), F.count(F.lit(1)).alias("n_versions"), F.array_sort(F.collect_set(status)).alias("statuses"))
            .where("n_rows > 1").orderBy(F.desc("n_rows"), key))


def recency(columns: list[str], payment_month: str = "last_pymnt_d", status: str = "loan_status") -> Column:
    """Orders the rows of one loan: by payment month (NULL oldest), then terminal statuses last, then by row hash."""
    return F.struct(
        F.coalesce(try_parse_month(payment_month), F.lit("0001-01-01").cast("date")).alias("m"),
        F.col(status).isin(*TERMINAL_STATUSES).cast("int").alias("t"),
        F.xxhash64(*[F.col(f"`{c}`") for c in columns]).alias("h"))


def latest_snapshot(loans: DataFrame, key: str = "id", payment_month: str = "last_pymnt_d",
                    status: str = "loan_status") -> tuple[DataFrame, Observation]:
    """One current row per non-null id, and an observation of rows in and out.

    The kept row has the latest payment month (NULL oldest), then a terminal
    status; remaining ties go to the largest row hash, which is stable for
    identical rows. The observation's ``n_rows_in`` and ``n_rows_out`` are
    filled by whatever action first runs the returned table.
    """
    cols = loans.columns
    rank = recency(cols, payment_month, status)
    # Whole rows can't be aggregated by hashing, so without this they would be sorted before the shuffle as well.
    keyed = loans.where(F.col(key).isNotNull()).repartition(key)
    obs = Observation("latest_snapshot")
    latest = (keyed.groupBy(key)
              .agg(F.max_by(F.struct(*[F.col(f"`{c}`") for c in cols]), rank).alias("row"),
                   F.count(F.lit(1)).alias("_n"))
              .observe(obs, F.coalesce(F.sum("_n"), F.lit(0)).alias("n_rows_in"),
                       F.count(F.lit(1)).alias("n_rows_out")))
    return latest.select("row.*"), obs
