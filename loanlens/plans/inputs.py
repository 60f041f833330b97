"""Inputs shared by the jobs: the raw tables and the cohort derived from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.operators.cohort import build_cohort, data_rows
from loanlens.sources.tables import read_source


def accepted(spark: SparkSession, root: str) -> DataFrame:
    """Every row of the accepted-loans export, summary lines included."""
    return read_source(spark, root, "accepted_loans")


def raw_loans(spark: SparkSession, root: str) -> DataFrame:
    """Data rows of the accepted-loans export (summary and blank lines dropped)."""
    return data_rows(accepted(spark, root))


def rejected(spark: SparkSession, root: str) -> DataFrame:
    return read_source(spark, root, "rejected_applications")


def catalog(spark: SparkSession, root: str) -> DataFrame:
    return read_source(spark, root, "column_catalog")


def feature_lists(spark: SparkSession, root: str) -> DataFrame:
    return read_source(spark, root, "feature_lists")


def cohort(spark: SparkSession, root: str) -> DataFrame:
    """The labelled cohort of matured 36-month loans."""
    return build_cohort(accepted(spark, root))


def with_bureau_attributes(spark: SparkSession, root: str, loans: DataFrame) -> DataFrame:
    """Loans with their borrower's credit bureau columns; null for those without a bureau record.

    A record belongs to the loan whose id is its number in decimal digits. Columns that the loans have already stay theirs.
    """
    bureau = read_source(spark, root, "bureau_attributes")
    new = [c for c in bureau.columns if c not in loans.columns and c != "loan_id"]
    records = bureau.select(F.col("loan_id").cast("string").alias("id"), *new)
    return loans.join(records, "id", "left").select(*loans.columns, *new)
