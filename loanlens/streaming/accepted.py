"""Structured Streaming jobs over arriving accepted-loans export files.

Each job reads the export folder as a file stream, keeps its progress (and,
for aggregates, its state) in a checkpoint folder under the session's
``spark.checkpoint.dir``, and can be stopped and restarted at any time: the
checkpoint makes every file count exactly once. Jobs run with an
``availableNow`` trigger, which processes whatever has arrived and stops;
scheduled repeatedly (or with a processing-time trigger) they follow the
export as it grows.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loanlens.functions.dates import quarter_start
from loanlens.functions.numeric import pct_half_up
from loanlens.operators.cohort import build_cohort
from loanlens.session import ensure_checkpoint_dir, new_run_id
from loanlens.sources.tables import TableStore


def _tag(spark: SparkSession, source: str) -> str:
    # Outputs are tied to the checkpoint that tracks their progress: a job
    # started with a new checkpoint folder writes a new output as well.
    ident = f"{source}|{ensure_checkpoint_dir(spark)}"
    return hashlib.md5(ident.encode()).hexdigest()[:12]


def checkpoint_path(spark: SparkSession, job: str, source: str) -> str:
    """The checkpoint folder of one job over one source (stable across restarts)."""
    return f"{ensure_checkpoint_dir(spark)}/streams/{job}-{_tag(spark, source)}"


def read_accepted_stream(spark: SparkSession, source: str, schema: T.StructType, fmt: str = "parquet",
                         max_files_per_trigger: int | None = None, glob: str | None = None) -> DataFrame:
    """The export files under ``source`` as a stream of typed rows.

    For CSV, values are read as text and cast with ANSI rules, so a file with
    a value that does not parse fails its batch (and is retried on restart)
    instead of turning into NULL.
    """
    reader = spark.readStream.format(fmt)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if fmt == "csv":
        text = T.StructType([T.StructField(f.name, T.StringType(), True) for f in schema.fields])
        raw = (reader.option("header", "true").option("escape", '"').option("multiLine", "true")
               .schema(text).load(source))
        typed = raw.select(*[
            (F.col(f.name) if isinstance(f.dataType, T.StringType) else F.col(f.name).cast(f.dataType))
            .alias(f.name) for f in schema.fields], F.col("_metadata.file_path").alias("_file"))
        return typed
    return reader.schema(schema).load(source).withColumn("_file", F.col("_metadata.file_path"))


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def stream_load_accepted(spark: SparkSession, source: str, store: TableStore, schema: T.StructType,
                         fmt: str = "parquet", glob: str | None = None) -> tuple[str, str]:
    """Append arriving data rows to the streamed ``raw_accepted`` table.

    Rows without a loan amount are not stored; one marker per dropped row is
    written with its file name, so drops can be counted per file. Both
    outputs use Spark's exactly-once file sink. A restart goes on with the
    same version of the table, which ``store.load("raw_accepted")`` reads
    until a later full load replaces it. Returns the table and the drop-log
    paths.
    """
    tag = _tag(spark, source)
    progress = f"stream/raw_accepted-{tag}"
    version = store.current_version(progress)
    if version is None:
        version = new_run_id()
        store.publish({progress: version})
    table_path = store.table_path("raw_accepted", version)
    drops_path = f"{store.root}/stream/raw_accepted_dropped-{tag}"
    rows = read_accepted_stream(spark, source, schema, fmt, glob=glob)
    data = rows.where(F.col("loan_amnt").isNotNull()).drop("_file")
    drops = rows.where(F.col("loan_amnt").isNull()).select(F.col("_file").alias("file"))
    q1 = (data.writeStream.format("parquet").outputMode("append")
          .option("checkpointLocation", checkpoint_path(spark, "raw_accepted", source))
          .trigger(availableNow=True).start(table_path))
    q2 = (drops.writeStream.format("parquet").outputMode("append")
          .option("checkpointLocation", checkpoint_path(spark, "raw_accepted_dropped", source))
          .trigger(availableNow=True).start(drops_path))
    _run(q1)
    _run(q2)
    store.publish({"raw_accepted": version})
    return table_path, drops_path


def dropped_per_file(spark: SparkSession, drops_path: str) -> DataFrame:
    """Dropped non-data rows per export file."""
    return spark.read.schema("file string").parquet(drops_path).groupBy("file").agg(F.count(F.lit(1)).alias("n_dropped"))


def _complete_to_store(store: TableStore, name: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        store.save(batch, name)
    return write


def stream_status_counts(spark: SparkSession, source: str, store: TableStore, schema: T.StructType,
                         fmt: str = "parquet", glob: str | None = None) -> str:
    """Running count of data rows per status; the current counts are stored as a table."""
    name = f"stream_status_counts-{_tag(spark, source)}"
    rows = read_accepted_stream(spark, source, schema, fmt, glob=glob)
    counts = (rows.where(F.col("loan_amnt").isNotNull()).groupBy("loan_status")
              .agg(F.count(F.lit(1)).alias("n")))
    q = (counts.writeStream.outputMode("complete").foreachBatch(_complete_to_store(store, name))
         .option("checkpointLocation", checkpoint_path(spark, "status_counts", source))
         .trigger(availableNow=True).start())
    _run(q)
    return name


def stream_vintage_default_rates(spark: SparkSession, source: str, store: TableStore,
                                 schema: T.StructType, fmt: str = "parquet", glob: str | None = None) -> str:
    """Running cohort loans and defaults per origination quarter, stored as a table.

    Only the counts are state; each batch adds its new rows to them, so old
    rows are never reread.
    """
    name = f"stream_vintage_counts-{_tag(spark, source)}"
    rows = read_accepted_stream(spark, source, schema, fmt, glob=glob).drop("_file")
    counts = (build_cohort(rows).groupBy(quarter_start("issue_date").alias("vintage"))
              .agg(F.count(F.lit(1)).alias("n_loans"), F.sum("default_flag").cast("bigint").alias("n_defaults")))
    q = (counts.writeStream.outputMode("complete").foreachBatch(_complete_to_store(store, name))
         .option("checkpointLocation", checkpoint_path(spark, "vintage_counts", source))
         .trigger(availableNow=True).start())
    _run(q)
    return name


def vintage_rates_from_counts(counts: DataFrame) -> DataFrame:
    return (counts.select("vintage", "n_loans", pct_half_up("n_defaults", "n_loans").alias("default_rate_pct"))
            .orderBy("vintage"))
