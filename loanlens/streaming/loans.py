"""The current state of every loan, kept up to date as export files arrive.

For each batch of files the loans in it are appended to a stored table, with their latest row there and their distinct
versions, a payment month with a status. Nothing that is stored is written again, and nothing but the progress is kept
in memory between batches. Readers merge what they find of a loan, which gives the same in whatever order files arrive,
also if a batch is repeated after a restart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loanlens.functions.dates import try_parse_month
from loanlens.operators.cohort import TERMINAL_STATUSES
from loanlens.operators.dedup import recency
from loanlens.sources.tables import TableStore
from loanlens.streaming.accepted import _run, _tag, checkpoint_path, read_accepted_stream


def follow_loans(spark: SparkSession, source: str, store: TableStore, schema: T.StructType, fmt: str = "parquet",
                 max_files_per_trigger: int | None = None, glob: str | None = None) -> str:
    """Take in all files that have arrived; return the folder of loan states, which a restart goes on with.

    Rows without a loan amount or an id are left out.
    """
    path = f"{store.root}/stream/loan_states-{_tag(spark, source)}"
    rows = read_accepted_stream(spark, source, schema, fmt, max_files_per_trigger, glob).drop("_file")
    version = F.struct(try_parse_month("last_pymnt_d").alias("payment_month"),
                       F.coalesce(F.col("loan_status").isin(*TERMINAL_STATUSES), F.lit(False)).alias("ended"), "loan_status")
    columns = [F.struct(*rows.columns).alias("row"), recency(rows.columns).alias("recency"), version.alias("version")]

    def append(batch: DataFrame, batch_id: int) -> None:
        # Whole rows can't be aggregated by hashing, so without this they would be sorted before the shuffle as well.
        (batch.select("id", *columns).repartition("id").groupBy("id")
         .agg(F.max_by("row", "recency").alias("row"), F.max("recency").alias("recency"), F.collect_set("version").alias("versions"))
         .write.mode("append").parquet(path))

    _run(rows.where("loan_amnt IS NOT NULL AND id IS NOT NULL").writeStream.foreachBatch(append)
         .option("checkpointLocation", checkpoint_path(spark, "loan_states", source)).trigger(availableNow=True).start())
    return path


def current_versions(spark: SparkSession, path: str) -> DataFrame:
    """Each loan's latest ``row`` and all its ``versions`` so far."""
    return spark.read.parquet(path).groupBy("id").agg(
        F.max_by("row", "recency").alias("row"), F.array_distinct(F.flatten(F.collect_list("versions"))).alias("versions"))


def current_loans(spark: SparkSession, path: str) -> DataFrame:
    """One current row per loan."""
    return current_versions(spark, path).select("row.*")


def status_changes(loans: DataFrame) -> DataFrame:
    """``id``, ``payment_month``, ``old_status`` and ``new_status`` of each version that changed a loan's status.

    Versions go by payment month, null first, with terminal statuses last in a month, then by status.
    """
    ordered = loans.select("id", F.sort_array("versions").alias("v"))
    steps = F.transform(F.sequence(F.lit(2), F.size("v")), lambda k: F.struct(
        F.element_at("v", k)["payment_month"].alias("payment_month"), F.element_at("v", k - 1)["loan_status"].alias("old_status"),
        F.element_at("v", k)["loan_status"].alias("new_status")))
    return (ordered.where(F.size("v") > 1).select("id", F.inline(steps))
            .where(~F.col("old_status").eqNullSafe(F.col("new_status"))))
