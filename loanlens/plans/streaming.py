"""Streaming jobs over the accepted-loans export folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loanlens.plans.loading import shown
from loanlens.sources.tables import TableStore
from loanlens.streaming import accepted as S
from loanlens.streaming import loans as L


def _source(root: str) -> str:
    """Arriving exports, each a single file or a folder of part files."""
    return f"{root.rstrip('/')}/accepted_loans*.parquet"


def _schema(spark: SparkSession, root: str):
    return spark.read.parquet(f"{root.rstrip('/')}/accepted_loans.parquet").schema


def stream_load_accepted(spark: SparkSession, root: str) -> DataFrame:
    """Load arriving accepted-loans files into table ``raw_accepted`` (restart-safe).

    Table ``raw_accepted_dropped`` counts the non-data rows of each file.
    """
    store = TableStore.default(spark)
    table, drops = S.stream_load_accepted(spark, _source(root), store, _schema(spark, root))
    store.save(S.dropped_per_file(spark, drops), "raw_accepted_dropped")
    return shown(spark.read.parquet(table))


def stream_status_counts(spark: SparkSession, root: str) -> DataFrame:
    """Running count of raw loan rows per status."""
    store = TableStore.default(spark)
    name = S.stream_status_counts(spark, _source(root), store, _schema(spark, root))
    return store.load(name)


def stream_vintage_default_rates(spark: SparkSession, root: str) -> DataFrame:
    """Cohort default rate per origination quarter, maintained as rows arrive."""
    store = TableStore.default(spark)
    name = S.stream_vintage_default_rates(spark, _source(root), store, _schema(spark, root))
    return S.vintage_rates_from_counts(store.load(name))


def stream_loan_status_changes(spark: SparkSession, root: str) -> DataFrame:
    """Every change of a loan's status, from the current state of all loans that arriving files keep up to date."""
    loans = L.follow_loans(spark, _source(root), TableStore.default(spark), _schema(spark, root))
    return L.status_changes(L.current_versions(spark, loans))
