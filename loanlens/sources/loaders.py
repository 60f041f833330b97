"""Loading the exports into the raw tables and rebuilding the cohort.

``load_accepted`` reads the accepted-loans export, drops export summary and
blank lines (rows without a loan amount) and counts them in the same pass
with a Spark observation, then stores ``raw_accepted``. ``refresh_tables``
rebuilds ``raw_accepted``, ``raw_rejected`` and ``cohort`` in order and makes
all three visible together only after every write has succeeded.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loanlens.operators.cohort import build_cohort
from loanlens.sources.csv_export import read_export
from loanlens.sources.tables import TableStore

ACCEPTED_PINS = {"id": "string"}
# Application dates stay text as exported; reports parse them explicitly.
REJECTED_PINS = {"application_date": "string"}
REQUIRED = "loan_amnt"


@dataclass
class LoadReport:
    table: str
    path: str
    n_rows_read: int
    n_rows_kept: int
    n_rows_dropped: int

    def to_frame(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame(
            [(self.table, self.path, self.n_rows_read, self.n_rows_kept, self.n_rows_dropped)],
            "table_name string, path string, n_rows_read bigint, n_rows_kept bigint, n_rows_dropped bigint")


def _as_frame(spark: SparkSession, source, types, schema) -> DataFrame:
    if isinstance(source, DataFrame):
        return source
    # A gzip file is read by a single task; rebalancing before the write lets
    # adaptive execution cut the rows into evenly sized Parquet files.
    return read_export(spark, source, types, schema).hint("rebalance")


def clean_accepted(raw: DataFrame, observation: Observation | None = None) -> DataFrame:
    """Drop rows without a loan amount, counting read and dropped rows on the way."""
    if observation is not None:
        raw = raw.observe(observation, F.count(F.lit(1)).alias("n_read"),
                          F.count_if(F.col(REQUIRED).isNull()).alias("n_dropped"))
    return raw.where(F.col(REQUIRED).isNotNull())


def load_accepted(spark: SparkSession, source, store: TableStore, schema: T.StructType | None = None,
                  publish: bool = True) -> tuple[str, LoadReport]:
    """Read the accepted-loans export and store ``raw_accepted``.

    ``source`` is a path (or list of paths) of gzip CSV export files, or an
    already typed DataFrame. Returns the written version and the load report.
    """
    obs = Observation("accepted_load")
    kept = clean_accepted(_as_frame(spark, source, ACCEPTED_PINS, schema), obs)
    version = store.write_version(kept, "raw_accepted")
    m = obs.get
    report = LoadReport("raw_accepted", store.table_path("raw_accepted", version),
                        int(m["n_read"]), int(m["n_read"] - m["n_dropped"]), int(m["n_dropped"]))
    if publish:
        report_version = store.write_version(report.to_frame(spark), "raw_accepted_load_report")
        store.publish({"raw_accepted": version, "raw_accepted_load_report": report_version})
    return version, report


def load_rejected(spark: SparkSession, source, store: TableStore, schema: T.StructType | None = None,
                  publish: bool = True) -> tuple[str, LoadReport]:
    """Read the rejected-applications export as it is and store ``raw_rejected``."""
    obs = Observation("rejected_load")
    df = _as_frame(spark, source, REJECTED_PINS, schema).observe(obs, F.count(F.lit(1)).alias("n_read"))
    version = store.write_version(df, "raw_rejected")
    n = int(obs.get["n_read"])
    if publish:
        store.publish({"raw_rejected": version})
    return version, LoadReport("raw_rejected", store.table_path("raw_rejected", version), n, n, 0)


def non_data_rows(raw: DataFrame) -> DataFrame:
    """One row: rows read, kept and dropped as non-data lines."""
    return raw.agg(F.count(F.lit(1)).alias("n_rows_read"),
                   F.count_if(F.col(REQUIRED).isNotNull()).alias("n_rows_kept"),
                   F.count_if(F.col(REQUIRED).isNull()).alias("n_rows_dropped"))


def refresh_tables(spark: SparkSession, accepted_source, rejected_source, store: TableStore,
                   accepted_schema: T.StructType | None = None,
                   rejected_schema: T.StructType | None = None) -> DataFrame:
    """Rebuild ``raw_accepted``, ``raw_rejected`` and ``cohort`` and report their sizes.

    The cohort is built from the freshly written ``raw_accepted``. The three
    new versions are published in one log write at the end, so a failure at
    any step leaves the previous tables current.
    """
    acc_version, acc = load_accepted(spark, accepted_source, store, accepted_schema, publish=False)
    rej_version, rej = load_rejected(spark, rejected_source, store, rejected_schema, publish=False)
    fresh = spark.read.parquet(store.table_path("raw_accepted", acc_version))
    obs = Observation("cohort_build")
    cohort = build_cohort(fresh).observe(obs, F.count(F.lit(1)).alias("n"))
    cohort_version = store.write_version(cohort, "cohort")
    n_cohort = int(obs.get["n"])
    report_version = store.write_version(acc.to_frame(spark), "raw_accepted_load_report")
    store.publish({"raw_accepted": acc_version, "raw_rejected": rej_version, "cohort": cohort_version,
                   "raw_accepted_load_report": report_version})
    return spark.createDataFrame(
        [("raw_accepted", acc.n_rows_kept), ("raw_rejected", rej.n_rows_read), ("cohort", n_cohort)],
        "table_name string, n_rows bigint")
