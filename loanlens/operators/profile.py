"""Column profiles of wide tables.

Per-column statistics are computed in a fixed number of scans whatever the
number of columns: cheap statistics (counts, nulls, moments, extremes) in one
aggregate over the wide rows, and statistics that need ordering or exact
distinct values over a long ``(column_name, value)`` form, where they are
grouped by column and value so repeated values collapse before the shuffle.
"""

from __future__ import annotations


from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loanlens.functions.numeric import nan_to_null
from loanlens.operators.ranking import exact_quantiles

SUMMARY_COLUMNS = ["column_name", "column_type", "min", "max", "approx_unique", "avg", "std",
                   "q25", "q50", "q75", "count", "null_percentage"]


def _q(name: str) -> Column:
    return F.col(f"`{name}`")


def _numeric(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.NumericType)]


def _strings(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]


def _long(df: DataFrame, cols: list[str], value_type: str, keep_nulls: bool = False) -> DataFrame:
    """``(column_name, value)`` rows for the values of ``cols`` (non-null unless asked)."""
    if not cols:
        return df.sparkSession.createDataFrame([], f"column_name string, value {value_type}")
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), _q(c).cast(value_type).alias("value"))
                      for c in cols])
    long = df.select(F.inline(pairs))
    return long if keep_nulls else long.where(F.col("value").isNotNull())


def missingness(df: DataFrame, top: int | None = 40) -> DataFrame:
    """``(column_name, missing_share)``: NULL share per column, highest first."""
    shares = df.agg(*[F.avg(_q(c).isNull().cast("double")).alias(c) for c in df.columns])
    out = (shares.unpivot([], [_q(c) for c in df.columns], "column_name", "missing_share")
           .orderBy(F.desc("missing_share"), "column_name"))
    return out.limit(top) if top else out


def string_cardinality(df: DataFrame, top: int | None = 15) -> DataFrame:
    """``(column_name, n_distinct)``: exact distinct non-null values of text columns."""
    long = _long(df, _strings(df), "string")
    out = (long.select("column_name", "value").distinct()
           .groupBy("column_name").agg(F.count(F.lit(1)).alias("n_distinct")))
    spark = df.sparkSession
    names = spark.createDataFrame([(c,) for c in _strings(df)], "column_name string")
    out = (names.join(out, "column_name", "left")
           .select("column_name", F.coalesce("n_distinct", F.lit(0)).cast("long").alias("n_distinct"))
           .orderBy(F.desc("n_distinct"), "column_name"))
    return out.limit(top) if top else out


def describe(df: DataFrame, col: str, percentiles: dict[str, float]) -> DataFrame:
    """Count, mean, sample deviation, min, exact interpolated percentiles and max."""
    v = nan_to_null(F.col(col).cast("double"))
    moments = df.agg(F.count(v).alias("count"), F.avg(v).alias("mean"),
                     F.stddev_samp(v).alias("std"), F.min(v).alias("min"), F.max(v).alias("max"))
    names = list(percentiles)
    q = exact_quantiles(df, col, [percentiles[n] for n in names], names=names).drop("n", "n_distinct")
    # Both sides have at most one row; the left join keeps the moments when all values are NULL.
    joined = moments.withColumn("_k", F.lit(1)).join(q.withColumn("_k", F.lit(1)), "_k", "left")
    return joined.select("count", "mean", "std", "min", *names, "max")


def histogram(df: DataFrame, cols: list[str], bins: int = 50, at_most: float | None = None) -> DataFrame:
    """``(column_name, bin, lower, upper, n)`` with equal-width bins per column.

    Bins span each column's own non-null range (a constant column spans
    +-0.5); the last bin includes the maximum; empty bins are kept with
    ``n = 0``; an all-NULL column gives no rows. ``at_most`` drops larger
    values before the range is measured.
    """
    long = _long(df, cols, "double").withColumn("value", nan_to_null(F.col("value"))) \
        .where(F.col("value").isNotNull())
    if at_most is not None:
        long = long.where(F.col("value") <= F.lit(float(at_most)))
    ranges = long.groupBy("column_name").agg(F.min("value").alias("lo0"), F.max("value").alias("hi0"))
    ranges = ranges.select(
        "column_name",
        F.when(F.col("lo0") == F.col("hi0"), F.col("lo0") - 0.5).otherwise(F.col("lo0")).alias("lo"),
        F.when(F.col("lo0") == F.col("hi0"), F.col("hi0") + 0.5).otherwise(F.col("hi0")).alias("hi"))
    ranges = ranges.withColumn("w", (F.col("hi") - F.col("lo")) / bins)
    # One row per column, so it is broadcast; a shuffle would send a column's every value to one task.
    binned = long.join(F.broadcast(ranges), "column_name").select(
        "column_name",
        F.least(F.lit(bins), F.lit(1) + F.floor((F.col("value") - F.col("lo")) / F.col("w")).cast("int"))
        .cast("int").alias("bin"))
    counts = binned.groupBy("column_name", "bin").agg(F.count(F.lit(1)).alias("n"))
    all_bins = ranges.select("column_name", "lo", "w", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    return (all_bins.join(counts, ["column_name", "bin"], "left")
            .select("column_name", F.col("bin").cast("int").alias("bin"),
                    (F.col("lo") + (F.col("bin") - 1) * F.col("w")).alias("lower"),
                    (F.col("lo") + F.col("bin") * F.col("w")).alias("upper"),
                    F.coalesce("n", F.lit(0)).cast("long").alias("n"))
            .orderBy("column_name", "bin"))


def key_uniqueness(df: DataFrame, key: str = "id") -> DataFrame:
    """Rows, distinct keys (NULL one value), repeated keys and whether the key is unique."""
    per_key = df.groupBy(key).agg(F.count(F.lit(1)).alias("c"))
    out = per_key.agg(F.coalesce(F.sum("c"), F.lit(0)).cast("long").alias("n_rows"),
                      F.count(F.lit(1)).alias("n_distinct_ids"),
                      F.count_if(F.col("c") > 1).alias("n_repeated_ids"))
    return out.withColumn("is_unique", F.col("n_repeated_ids") == 0)


def count_above(df: DataFrame, col: str, threshold: float, name: str = "n_above") -> DataFrame:
    """Rows whose value is strictly above ``threshold``; NULL and NaN never count."""
    v = nan_to_null(F.col(col).cast("double"))
    return df.agg(F.count_if(v > F.lit(float(threshold))).alias(name))


def top_rows(df: DataFrame, by: str, cols: list[str], n: int = 10, key: str = "id") -> DataFrame:
    """The ``n`` rows with the largest ``by`` (NULL last), ties by key."""
    return df.orderBy(F.desc_nulls_last(by), F.asc_nulls_last(key)).limit(n).select(*cols)


def top_counts(df: DataFrame, col: str, n: int = 10) -> DataFrame:
    """The ``n`` most frequent non-null values with their counts, ties by value."""
    return (df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("n"))
            .orderBy(F.desc("n"), F.asc(col)).limit(n))


def _wide_text_stats(df: DataFrame, texts: list[str]) -> DataFrame:
    """``(column_name, min, max, nn, rows)`` for text columns from one ungrouped aggregate."""
    if not texts:
        return df.sparkSession.createDataFrame(
            [], "column_name string, min string, max string, nn bigint, rows bigint")
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for i, c in enumerate(texts):
        v = _q(c).cast("string")
        aggs += [F.min(v).alias(f"mn{i}"), F.max(v).alias(f"mx{i}"), F.count(v).alias(f"nn{i}")]
    wide = df.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"mn{i}").alias("min"),
                              F.col(f"mx{i}").alias("max"), F.col(f"nn{i}").alias("nn"),
                              F.col("__rows").alias("rows")) for i, c in enumerate(texts)])
    return wide.select(F.inline(rows))


def _weighted_moments(counts: DataFrame) -> DataFrame:
    """``(column_name, min, max, nn, rows, avg, std)`` from ``(column_name, value, w)`` counts.

    The sample standard deviation takes two passes over the counts (mean,
    then squared deviations from it), which is as accurate as a streaming
    update; the per-column means joined back are one row per column.
    """
    known = F.col("value").isNotNull()
    base = counts.groupBy("column_name").agg(
        F.min("value").cast("string").alias("min"), F.max("value").cast("string").alias("max"),
        F.coalesce(F.sum(F.when(known, F.col("w"))), F.lit(0)).alias("nn"), F.sum("w").alias("rows"),
        (F.sum(F.col("value") * F.col("w")) / F.sum(F.when(known, F.col("w")))).alias("avg"))
    spread = (counts.where(known).join(F.broadcast(base.select("column_name", F.col("avg").alias("_mean"))),
                                       "column_name")
              .groupBy("column_name")
              .agg(F.sum(F.col("w") * (F.col("value") - F.col("_mean")) * (F.col("value") - F.col("_mean")))
                   .alias("_m2")))
    return (base.join(spread, "column_name", "left")
            .withColumn("std", F.when(F.col("nn") > 1, F.sqrt(F.col("_m2") / (F.col("nn") - 1))))
            .drop("_m2"))


def column_summary(df: DataFrame, exact: bool = True, relative_error: float = 0.01) -> DataFrame:
    """One profile row per column, in column order (see ``SUMMARY_COLUMNS``).

    Numeric values are turned into a long ``(column_name, value)`` form and
    aggregated per column name, so each task's partial aggregate holds one
    small state per column and the number of aggregate expressions does not
    grow with the table's width; text extremes come from one ungrouped
    aggregate over the wide rows.
    ``exact=True`` counts the distinct (column, value) pairs once (repeats
    collapse in the map-side partial aggregate) and takes every numeric
    statistic from those counts: moments, exact distinct counts and linearly
    interpolated quartiles, so the numeric columns are scanned once.
    ``exact=False`` uses HyperLogLog++ and ``percentile_approx`` sketches and
    skips that shuffle.
    """
    spark = df.sparkSession
    fields = df.schema.fields
    nums = _numeric(df)
    texts = [f.name for f in fields if f.name not in nums]
    num_all = _long(df, nums, "double", keep_nulls=True).withColumn("value", nan_to_null(F.col("value")))
    txt_all = _long(df, texts, "string", keep_nulls=True)
    txt_long = txt_all.where(F.col("value").isNotNull())
    accuracy = int(round(1 / relative_error)) * 10
    # Text extremes need string buffers, which Spark aggregates by sorting when
    # grouped; over the wide rows there is a single group and no sort.
    txt_stats = _wide_text_stats(df, texts)
    if exact:
        # One scan of the numeric columns: every statistic, the moments
        # included, comes from the counted (column, value) pairs.
        num_counts = (num_all.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("w"))
                      .checkpoint())
        num_stats = _weighted_moments(num_counts)
        num_exact = (exact_quantiles(num_counts.where(F.col("value").isNotNull()), "value", [0.25, 0.5, 0.75],
                                     "column_name", ["q25", "q50", "q75"], weight="w", counted=True)
                     .withColumnRenamed("n", "_n").withColumnRenamed("n_distinct", "approx_unique"))
        txt_distinct = (txt_long.distinct().groupBy("column_name")
                        .agg(F.count(F.lit(1)).alias("approx_unique")))
        num_stats = num_stats.join(num_exact.drop("_n"), "column_name", "left")
        txt_stats = txt_stats.join(txt_distinct, "column_name", "left")
    else:
        num_stats = num_all.groupBy("column_name").agg(
            F.min("value").cast("string").alias("min"), F.max("value").cast("string").alias("max"),
            F.count("value").alias("nn"), F.count(F.lit(1)).alias("rows"), F.avg("value").alias("avg"),
            F.stddev_samp("value").alias("std"), F.approx_count_distinct("value", 0.01).alias("approx_unique"),
            F.percentile_approx("value", [0.25, 0.5, 0.75], accuracy).alias("q"))
        num_stats = num_stats.select("*", F.col("q")[0].alias("q25"), F.col("q")[1].alias("q50"),
                                     F.col("q")[2].alias("q75")).drop("q")
        txt_sketch = txt_long.groupBy("column_name").agg(
            F.approx_count_distinct("value", 0.01).alias("approx_unique"))
        txt_stats = txt_stats.join(txt_sketch, "column_name", "left")
    nul = F.lit(None).cast("double")
    txt_stats = txt_stats.select("*", nul.alias("avg"), nul.alias("std"), nul.alias("q25"),
                                 nul.alias("q50"), nul.alias("q75"))
    stats = num_stats.unionByName(txt_stats)
    names = spark.createDataFrame(
        [(i, f.name, "double" if f.name in nums else f.dataType.simpleString()) for i, f in enumerate(fields)],
        "ordinal int, column_name string, column_type string")
    total = F.coalesce(F.col("rows"), F.lit(0))
    nn = F.coalesce(F.col("nn"), F.lit(0))
    out = (names.join(stats, "column_name", "left")
           .select("ordinal", "column_name", "column_type", "min", "max",
                   F.coalesce("approx_unique", F.lit(0)).cast("long").alias("approx_unique"),
                   "avg", "std", "q25", "q50", "q75", total.alias("count"),
                   F.when(total > 0, (total - nn) * 100.0 / total).alias("null_percentage")))
    return out.orderBy("ordinal").select(*SUMMARY_COLUMNS)
