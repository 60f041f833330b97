"""Reading the marketplace's gzip CSV exports.

The exports are quoted CSV with doubled quotes inside values and line breaks
inside quoted free text, and they end in summary lines that are short rows.
Types are inferred from every row, selected columns can be pinned (the loan
id must stay text so leading zeros survive), and a value that does not parse
as its column's type fails the read: the file is read as text and cast under
ANSI rules, instead of Spark's permissive mode that silently yields NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "multiLine": "true",
    "mode": "PERMISSIVE",
}

_TYPE_NAMES = {
    "string": T.StringType(), "varchar": T.StringType(), "double": T.DoubleType(),
    "int": T.IntegerType(), "integer": T.IntegerType(), "bigint": T.LongType(),
    "long": T.LongType(), "date": T.DateType(), "timestamp": T.TimestampType(),
    "timestamp_ntz": T.TimestampNTZType(), "boolean": T.BooleanType(),
}


def _as_type(t) -> T.DataType:
    return _TYPE_NAMES[t.lower()] if isinstance(t, str) else t


def infer_export_schema(spark: SparkSession, paths, types: dict | None = None,
                        schema: T.StructType | None = None) -> T.StructType:
    """The export's schema: given, or inferred from every row; pins applied."""
    if schema is None:
        schema = (spark.read.options(**CSV_OPTIONS)
                  .option("inferSchema", "true").option("samplingRatio", "1.0")
                  .csv(paths).schema)
    pins = {k: _as_type(v) for k, v in (types or {}).items()}
    return T.StructType([
        T.StructField(f.name, pins.get(f.name, f.dataType), True) for f in schema.fields
    ])


def read_export(spark: SparkSession, paths, types: dict | None = None,
                schema: T.StructType | None = None) -> DataFrame:
    """Read gzip (or plain) CSV export files into typed columns.

    ``types`` pins columns to a type (``{"id": "string"}``); ``schema`` skips
    the inference pass when the layout is known. Every value is read as text
    and cast, so a value that does not parse raises at execution.
    """
    target = infer_export_schema(spark, paths, types, schema)
    text_schema = T.StructType([T.StructField(f.name, T.StringType(), True) for f in target.fields])
    raw = spark.read.options(**CSV_OPTIONS).schema(text_schema).csv(paths)
    return raw.select([
        (F.col(f.name) if isinstance(f.dataType, T.StringType) else F.col(f.name).cast(f.dataType)).alias(f.name)
        for f in target.fields
    ])
