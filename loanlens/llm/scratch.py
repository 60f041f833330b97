"""Intermediate tables in the shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from loanlens.session import checkpoint_root, new_run_id


def new_folder(df_or_spark, name: str) -> str:
    """A path for this run's own files, below the folder that all executors share."""
    spark = df_or_spark.sparkSession if isinstance(df_or_spark, DataFrame) else df_or_spark
    return f"{checkpoint_root(spark)}/loanlens/{name}-{new_run_id()}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once and read it back, so that later steps neither repeat its work nor lose it
    with an executor. The files stay until the checkpoint folder is cleaned."""
    path = new_folder(df, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
